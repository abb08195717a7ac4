"""Type, primary key and foreign key checks. Each returns its violations, or no rows if it passes."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.fields import (
    field_error_sql,
    is_well_formed,
    key_text,
    split_line,
)
from milepost.operators.joins import union_all
from milepost.schema import DATABASE_TABLES, Field, ForeignKey, Table


def has_null(columns: list[str]) -> str:
    return "(" + " OR ".join(f"{name} IS NULL" for name in columns) + ")"


def check_column_types(lines: DataFrame) -> DataFrame:
    """Return invalid fields in the seven tables' raw lines, given ``table_name`` and ``line_text``.

    A line with the wrong number of fields is reported once, as column ``*``. All tables are checked
    in one pass. Only malformed lines are exploded to validate each field against its column type.
    """
    fields = [field for table in DATABASE_TABLES.values() for field in table.fields]
    error_sql = _case_sql(
        "column.rule",
        {_validation_rule_name(f): field_error_sql(f, "raw_value") for f in fields},
    )
    is_valid_sql = _case_by_table_sql(
        lambda table: is_well_formed(table.fields, "line_text", "fields")
    )
    columns_sql = _case_by_table_sql(
        lambda table: f"array({', '.join(map(_field_metadata_sql, table.fields))})"
    )
    return (
        lines.withColumn("fields", F.expr(split_line("line_text")))
        .filter(f"NOT {is_valid_sql}")
        .withColumn("columns", F.expr(columns_sql))
        .withColumn("fits", F.expr("size(fields) = size(columns)"))
        .selectExpr(
            "*", "posexplode(if(fits, fields, array(line_text))) AS (place, raw_value)"
        )
        .withColumn("column", F.expr("columns[place]"))
        .selectExpr(
            *lines.drop("line_text").columns,
            "if(fits, column.name, '*') AS column_name",
            "raw_value",
            f"if(fits, {error_sql}, 'field_count') AS problem",
        )
        .filter("problem IS NOT NULL")
    )


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the primary keys that contain a null or are duplicated in any of the given tables."""
    return union_all(
        _find_primary_key_violations(df, DATABASE_TABLES[name])
        for name, df in tables.items()
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return values missing from the parent table for all seven foreign keys. Nulls are allowed."""
    return union_all(
        _find_foreign_key_violations(
            tables[table.name], tables[foreign_key.parent], foreign_key
        )
        for table in DATABASE_TABLES.values()
        for foreign_key in table.foreign_keys
    )


def _case_sql(operand: str, results_by_value: Mapping[str, str]) -> str:
    branches = " ".join(
        f"WHEN '{value}' THEN {result}" for value, result in results_by_value.items()
    )
    return f"CASE {operand} {branches} END"


def _case_by_table_sql(build_sql: Callable[[Table], str]) -> str:
    """Build a CASE on ``table_name`` with one branch per table; unknown tables evaluate to null."""
    return _case_sql(
        "table_name",
        {name: build_sql(table) for name, table in DATABASE_TABLES.items()},
    )


def _validation_rule_name(field: Field) -> str:
    """Return the rule name shared by fields of the same type and width."""
    return f"{field.kind}({field.width or ''})"


def _field_metadata_sql(field: Field) -> str:
    return f"struct('{field.name}' AS name, '{_validation_rule_name(field)}' AS rule)"


def _find_primary_key_violations(df: DataFrame, table: Table) -> DataFrame:
    return (
        df.groupBy(*table.key)
        .agg(F.count("*").alias("row_count"))
        .filter(f"row_count > 1 OR {has_null(table.key)}")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{key_text([table.field(name) for name in table.key])} AS key_text",
            f"if({has_null(table.key)}, 'null_key', 'duplicate') AS problem",
            "row_count",
        )
    )


def _find_foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    columns = foreign_key.columns
    parent_keys = parent_df.select(*DATABASE_TABLES[foreign_key.parent].key).toDF(
        *columns
    )
    key_1_sql, key_2_sql = [*(f"string({name})" for name in columns), "''"][:2]
    return (
        child_df.filter(f"NOT {has_null(columns)}")
        .groupBy(*columns)
        .agg(F.count("*").alias("row_count"))
        .join(parent_keys, columns, "left_anti")
        .selectExpr(
            f"'{foreign_key.name}' AS constraint_name",
            f"{key_1_sql} AS key_1",
            f"{key_2_sql} AS key_2",
            "row_count",
        )
    )
