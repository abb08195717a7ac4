r"""Parse load scripts ("dumps"): text files containing blocks of rows for multiple tables.

Outside a block, a line starting with ``COPY`` opens a block for the named table. All subsequent
lines are data until the terminator (a line that is exactly ``\.``) or the end of the file.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.operators.joins import lookup
from milepost.operators.ordering import ChunkedWindow
from milepost.schema import ALL_TABLES, DATABASE_TABLES
from milepost.sources.delimited import parse_lines
from milepost.sources.files import HadoopFileSystem
from milepost.sources.scratch import counted, stage
from milepost.sources.tables import TableSource, read_table, table_path

BLOCK_KEY = ["dump_id", "start_line"]
LINE_KEY = ["dump_id", "line_no"]

_IS_COPY = "lower(substring(line_text, 1, 5)) = 'copy '"
_IS_END = r"line_text = r'\.'"
_TABLE_NAME_EXPR = "lower(regexp_extract(line_text, '^.{4} +([^ ]*)', 1))"


def read_dumps(spark: SparkSession, data: TableSource) -> DataFrame:
    """Read the ``dump_lines`` table, or raw text files if ``data`` is a path with no tables."""
    exists = HadoopFileSystem(spark).exists
    if isinstance(data, Mapping) or any(
        exists(table_path(data, name)) for name in ALL_TABLES
    ):
        return read_table(spark, data, "dump_lines")
    return read_dump_files(spark, os.fspath(data)).drop("file")


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, assigning 1-based line numbers and 1-based dump IDs in path order.

    Large files are read in parallel. Lines get consecutive IDs within each file split, and the
    per-split row counts convert those IDs to line numbers. The IDs are materialized first so that
    a task retry cannot change them.
    """
    split_key = ["file", "piece"]
    lines = stage(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS piece",
            "monotonically_increasing_id() AS id",
            "value AS line_text",
        )
    )
    splits, split_count = counted(
        lines.groupBy(*split_key).agg(
            F.min("id").alias("first_id"), F.count("*").alias("size")
        )
    )
    file_window = Window.partitionBy("file").orderBy("piece")
    splits = splits.withColumn(
        "lines_before", F.sum("size").over(file_window) - F.col("size")
    )
    splits = ChunkedWindow(splits, [], split_key, split_count).running(
        splits, dump_id=(F.sum, (F.col("lines_before") == 0).cast("int"))
    )
    return lookup(lines, splits, split_key, "inner").selectExpr(
        "dump_id", "lines_before + id - first_id + 1 AS line_no", "line_text", "file"
    )


def extract_block_lines(dump_lines: DataFrame) -> DataFrame:
    """Return the lines of all ``COPY`` blocks with ``start_line``, ``table_name`` and ``role``.

    The role is ``open``, ``data`` or ``close``. No block is open after a terminator, so a line's
    block header is the first ``COPY`` line since the previous terminator. Two running aggregates
    find it, regardless of dump size.
    """
    dump_window = ChunkedWindow(dump_lines, ["dump_id"], ["line_no"])
    sectioned = dump_window.running(
        dump_lines, ends=(F.sum, F.expr(f"int({_IS_END})"))
    ).withColumn("section", F.expr(f"ends - int({_IS_END})"))
    header_sql = (
        f"struct(section, -line_no AS earliness, {_TABLE_NAME_EXPR} AS table_name)"
    )
    role_sql = (
        f"CASE WHEN line_no = -opener.earliness THEN 'open' WHEN {_IS_END} THEN 'close'"
    )
    return (
        dump_window.running(
            sectioned, opener=(F.max, F.expr(f"if({_IS_COPY}, {header_sql}, NULL)"))
        )
        .filter("opener.section = section")
        .selectExpr(
            "dump_id",
            "-opener.earliness AS start_line",
            "line_no",
            "line_text",
            f"{role_sql} ELSE 'data' END AS role",
            "opener.table_name",
        )
    )


def filter_data_lines(lines: DataFrame, table_name: str | None = None) -> DataFrame:
    """Filter ``extract_block_lines`` output to data lines, optionally for a single table."""
    data_lines = lines.filter("role = 'data'")
    return (
        data_lines
        if table_name is None
        else data_lines.filter(F.col("target") == table_name)
    )


def stage_by_table(dump_lines: DataFrame) -> DataFrame:
    """Stage ``extract_block_lines`` output, partitioned by ``target`` for partition pruning.

    ``target`` is the table name for the seven database tables, and null otherwise.
    """
    target = F.when(F.col("table_name").isin(*DATABASE_TABLES), F.col("table_name"))
    return stage(
        extract_block_lines(dump_lines).withColumn("target", target),
        partition_by="target",
    )


def build_block_index(lines: DataFrame) -> DataFrame:
    """Aggregate block lines to one row per block. ``end_line`` is null for unterminated blocks."""
    return lines.groupBy(*BLOCK_KEY, "table_name").agg(
        F.expr("count_if(role = 'data') AS line_count"),
        F.expr("max(if(role = 'close', line_no, NULL)) AS end_line"),
    )


def parse_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Parse the data lines from ``stage_by_table`` into a typed DataFrame per database table."""
    return {
        name: parse_lines(filter_data_lines(lines, name), table)
        for name, table in DATABASE_TABLES.items()
    }


def load_copy_dump(spark: SparkSession, data: TableSource) -> dict[str, DataFrame]:
    """Load each table's well-formed rows from a dump file, a folder of dumps or ``dump_lines``.

    Key constraints are not validated; see ``operators.admission`` for loads that enforce them.
    """
    parsed = parse_tables(stage_by_table(read_dumps(spark, data)))
    return {
        name: df.filter("is_well_formed").select(*DATABASE_TABLES[name].columns)
        for name, df in parsed.items()
    }
