"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import importlib
import importlib.util
import math
import os
import time
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.jobs import JOBS
from milepost.schema import ALL_TABLES
from milepost.sources.scratch import get_checkpoint_folder

# A Monday.
START = datetime(2024, 3, 4)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "decimal(4,1)": pa.decimal128(4, 1),
    "decimal(7,2)": pa.decimal128(7, 2),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
}


class TempFileTracker:
    """Track files that a local Spark session leaves on disk after the tracker is created."""

    def __init__(self, spark: SparkSession):
        manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        self._folders = [
            urlparse(get_checkpoint_folder(spark)).path,
            *manager.localDirsString(),
        ]
        self._earlier = self._files()

    def tables(self, *results: DataFrame) -> set[Path]:
        """Return the directories of new Parquet files that none of the ``results`` reads."""
        inputs = {
            Path(urlparse(uri).path)
            for result in results
            for uri in result.inputFiles()
        }
        return {path.parent for path in self._new(".parquet") - inputs}

    def shuffles(self) -> set[Path]:
        """Return new shuffle files, waiting briefly for Spark to clean up released ones."""
        deadline = time.monotonic() + 5
        while self._new(".data") and time.monotonic() < deadline:
            time.sleep(0.1)
        return self._new(".data")

    def _new(self, suffix: str) -> set[Path]:
        return {path for path in self._files() - self._earlier if path.suffix == suffix}

    def _files(self) -> set[Path]:
        entries = (entry for folder in self._folders for entry in os.walk(folder))
        return {Path(parent, name) for parent, _, names in entries for name in names}


def at(seconds: float = 0, **kwargs) -> datetime:
    return START + timedelta(seconds=seconds, **kwargs)


def write_file(path: Path, name: str, rows: list[tuple]) -> None:
    """Write table rows to Parquet, padding short rows with nulls. Decimal columns accept floats."""
    columns = {}
    for index, field in enumerate(ALL_TABLES[name].fields):
        values = [row[index] if index < len(row) else None for row in rows]
        if field.kind.startswith("decimal"):
            values = [
                None if value is None else Decimal(f"{value:.1f}") for value in values
            ]
        columns[field.name] = pa.array(values, _ARROW_TYPES[field.spark_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` and return its path. Unspecified tables are empty."""
    for name in ALL_TABLES:
        write_file(folder / f"{name}.parquet" / "0.parquet", name, tables.pop(name, []))
    assert not tables, f"no such tables: {list(tables)}"
    return str(folder)


def create_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_rows(folder: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    module = JOBS[job_name].__module__ + "_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for name in ALL_TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(result: DataFrame | list) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(_normalise_value, rows), key=_sort_key)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    columns, expected = run_sql(folder, sql)
    assert result.columns == columns
    assert_same_rows(result, expected)


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.10g}") if isinstance(value, float) else value,
        )
        for value in row
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(wanted, float) and got is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
