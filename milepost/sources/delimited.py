"""Read and write headerless pipe-delimited text, mapping fields to typed columns by position.

Spark's CSV reader would convert empty fields to nulls and interpret quote characters, so lines are
read as plain text and split here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.fields import (
    field_text,
    field_value_sql,
    is_well_formed,
    split_line,
)
from milepost.schema import DATABASE_TABLES, Table


class MalformedLineError(ValueError):
    """Raised in strict mode when a line has the wrong field count or an invalid field."""


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Add ``is_well_formed`` and the table's typed columns (undefined for malformed lines)."""
    column_exprs = [
        f"{field_value_sql(field, f'get(_fields, {index})')} AS `{field.name}`"
        for index, field in enumerate(table.fields)
    ]
    return lines.withColumn("_fields", F.expr(split_line("line_text"))).selectExpr(
        *lines.columns,
        f"{is_well_formed(table.fields, 'line_text', '_fields')} AS is_well_formed",
        *column_exprs,
    )


def format_lines(df: DataFrame, table: Table) -> DataFrame:
    """Serialize each row to a pipe-delimited ``line_text`` column."""
    fields_sql = ", ".join(map(field_text, table.fields))
    return df.selectExpr(f"concat_ws('|', {fields_sql}) AS line_text")


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = "\n"
) -> DataFrame:
    """Read text files into ``line_text``. If ``line_sep`` is None, split on LF, CR or CRLF."""
    return spark.read.text(path, lineSep=line_sep).toDF("line_text")


def write_lines(lines: DataFrame, path: str) -> None:
    lines.select("line_text").write.text(path)


def load_delimited(
    spark: SparkSession,
    path: str,
    table_name: str,
    strict: bool = False,
    line_sep: str | None = "\n",
) -> DataFrame:
    """Load one table from delimited files. Drop malformed lines, or raise if ``strict`` is set."""
    table = DATABASE_TABLES[table_name]
    parsed = parse_lines(read_lines(spark, path, line_sep), table)
    if strict:
        malformed = parsed.filter("NOT is_well_formed").select("line_text").first()
        if malformed:
            raise MalformedLineError(
                f"not a row of {table_name}: {malformed.line_text!r}"
            )
    return parsed.filter("is_well_formed").select(*table.columns)
