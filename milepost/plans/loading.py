"""Jobs that load and export the database tables.

Jobs that read dumps accept either the ``dump_lines`` table or a folder of dump text files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import map_concurrently
from milepost.operators.admission import (
    add_block_statuses,
    add_line_keys,
    add_line_verdicts,
)
from milepost.operators.joins import union_all
from milepost.schema import DATABASE_TABLES
from milepost.sources.catalog import create_tables
from milepost.sources.delimited import (
    format_lines,
    load_delimited,
    read_lines,
    write_lines,
)
from milepost.sources.dumps import (
    BLOCK_KEY,
    LINE_KEY,
    build_block_index,
    filter_data_lines,
    parse_tables,
    read_dumps,
    stage_by_table,
)
from milepost.sources.exports import export
from milepost.sources.scratch import OutputPath, resolve_output_folder, stage
from milepost.sources.snapshots import SnapshotStore
from milepost.sources.tables import TableSource, open_output, read_database

OWN_NAMESPACE = "milepost"


def create_schema_tables(
    spark: SparkSession,
    data: TableSource,
    namespace: str = OWN_NAMESPACE,
    output: OutputPath = None,
    reset: bool = False,
) -> DataFrame:
    """Reset a namespace, create the seven tables and the pair view, and profile every column.

    The ``milepost`` namespace is always cleared. Any other namespace with managed tables is cleared
    only with ``reset``. In both cases, tables are dropped from the catalog and no files are deleted.
    """
    data, store = open_output(spark, data, output)
    tables = read_database(spark, data)
    create_tables(
        spark, namespace, tables, store.folder, reset or namespace == OWN_NAMESPACE
    )
    return union_all(
        _profile_columns(spark.table(f"{namespace}.{name}"), name)
        for name in DATABASE_TABLES
    )


def split_dump_blocks(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Write each known table's data lines to a separate folder and return the block index."""
    lines = stage_by_table(read_dumps(spark, data))
    _write_table_folders(lines, resolve_output_folder(spark, output))
    return build_block_index(lines)


def load_delimited_tables(
    spark: SparkSession,
    data: TableSource,
    strict: bool = False,
    output: OutputPath = None,
) -> DataFrame:
    """Split the dumps into delimited files per table and load them into one wide, typed DataFrame.

    Key constraints are not checked. Malformed lines are dropped, or fail the job if ``strict``.
    """
    folder = resolve_output_folder(spark, output)
    _write_table_folders(stage_by_table(read_dumps(spark, data)), folder)
    return union_all(
        load_delimited(spark, f"{folder}/{name}", name, strict).select(
            _table_name_column(name), "*"
        )
        for name in DATABASE_TABLES
    )


def load_dumps_strict(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Load each dump with database semantics: blocks are applied in order, and each is atomic.

    The loaded rows are published as seven typed tables, tagged with their ``dump_id``. Block
    statuses are published as ``blocks``.
    """
    lines = stage_by_table(read_dumps(spark, data))
    keyed_lines = stage(
        add_line_keys(parse_tables(lines)).drop("line_text"), partition_by="target"
    )
    blocks = add_block_statuses(build_block_index(lines).drop("end_line"), keyed_lines)
    loaded = keyed_lines.join(
        blocks.filter("status = 'loaded'"), BLOCK_KEY, "left_semi"
    )
    tables = {
        name: loaded.filter(F.col("target") == name).select("dump_id", *table.columns)
        for name, table in DATABASE_TABLES.items()
    }
    report = blocks.withColumn(
        "rows_loaded", F.expr("if(status = 'loaded', line_count, 0)")
    )
    return (
        SnapshotStore(spark, output).publish(tables | {"blocks": report}).read("blocks")
    )


def load_dumps_with_quarantine(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Load all dumps into one set of tables, enforcing key constraints, and return per-line verdicts.

    Rejected lines go to the ``quarantine`` table. All eight tables are published as one version, so
    an interrupted run is safe to retry.
    """
    lines = stage_by_table(read_dumps(spark, data))
    classified = add_line_verdicts(
        stage(add_line_keys(parse_tables(lines)), partition_by="target")
    )
    unmatched = filter_data_lines(lines).filter("target IS NULL")
    verdicts = union_all(
        [classified, unmatched.withColumn("verdict", F.lit("unknown_table"))]
    ).select(*LINE_KEY, "table_name", "verdict", "line_text")
    tables = {
        name: classified.filter(f"target = '{name}' AND verdict = 'loaded'").select(
            *table.columns
        )
        for name, table in DATABASE_TABLES.items()
    }
    SnapshotStore(spark, output).publish(
        tables | {"quarantine": verdicts.filter("verdict != 'loaded'")}
    )
    return verdicts.drop("line_text")


def export_delimited_tables(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Write the seven tables in the pipe-delimited load format and return the exported lines."""
    data, store = open_output(spark, data, output)
    tables = read_database(spark, data)
    _export_lines(
        spark,
        store.folder,
        lambda name: format_lines(tables[name], DATABASE_TABLES[name]),
    )
    return union_all(
        read_lines(spark, f"{store.folder}/{name}").select(
            _table_name_column(name), "line_text"
        )
        for name in DATABASE_TABLES
    )


def _table_name_column(name: str) -> Column:
    return F.lit(name).alias("table_name")


def _write_table_folders(lines: DataFrame, folder: str) -> None:
    _export_lines(
        lines.sparkSession, folder, lambda name: filter_data_lines(lines, name)
    )


def _export_lines(
    spark: SparkSession, folder: str, lines_of: Callable[[str], DataFrame]
) -> None:
    def write_tables(staging_dir: str) -> None:
        map_concurrently(
            spark,
            lambda name: write_lines(lines_of(name), f"{staging_dir}/{name}"),
            DATABASE_TABLES,
        )

    export(spark, folder, DATABASE_TABLES, write_tables)


def _profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    stats_sql = ", ".join(
        f"named_struct('column_name', '{column}', 'column_position', {position}, "
        f"'row_count', count(*), 'null_count', count(*) - count(`{column}`))"
        for position, column in enumerate(df.columns, start=1)
    )
    return df.selectExpr(f"array({stats_sql}) AS columns").select(
        _table_name_column(table_name), F.inline("columns")
    )
