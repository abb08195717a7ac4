"""Read tables by name, resolving the latest version consistently across all jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.history import DATED_PHOTO_COLUMNS, with_photo_date
from milepost.schema import ALL_TABLES, DATABASE_TABLES, RAW_INPUTS
from milepost.sources.files import HadoopFileSystem
from milepost.sources.scratch import OutputPath
from milepost.sources.snapshots import SnapshotStore


@dataclass(frozen=True)
class SnapshotOverlay:
    """A table source in which tables published to ``store`` override those in ``given``."""

    given: TableSource
    store: SnapshotStore


# A folder with one ``<table>.parquet`` file or directory per table, a folder that a job has
# published tables to, or a mapping of table names to DataFrames.
TableSource = str | os.PathLike | Mapping[str, DataFrame] | SnapshotOverlay


def open_output(
    spark: SparkSession, data: TableSource, output: OutputPath
) -> tuple[SnapshotOverlay, SnapshotStore]:
    """Return the input overlay and snapshot store for a job that writes tables.

    Reads through the overlay see any tables already published to ``output``. The store also records
    the locations of the other tables, so ``output`` alone is a complete input for the next job.
    """
    store = SnapshotStore(spark, output)
    if isinstance(data, (str, os.PathLike)):
        input_folders = [
            HadoopFileSystem(spark).qualified(os.fspath(data)),
            *SnapshotStore(spark, data).sources,
        ]
        store.sources = _prune_shadowed_folders(spark, [*input_folders, *store.sources])
    return SnapshotOverlay(data, store), store


def read_table(spark: SparkSession, data: TableSource, name: str) -> DataFrame:
    """Read a table's latest snapshot, falling back to the input. Raise if the table is missing."""
    return _read_latest_table(spark, data, name).select(*ALL_TABLES[name].columns)


def read_dated_photos(spark: SparkSession, data: TableSource) -> DataFrame:
    """Read the photos with ``photo_date``. If that column is stored, it enables data skipping."""
    photos = _read_latest_table(spark, data, "photos")
    return (
        photos.select(*DATED_PHOTO_COLUMNS)
        if "photo_date" in photos.columns
        else with_photo_date(photos)
    )


def read_tables(spark: SparkSession, data: TableSource, *names: str) -> list[DataFrame]:
    return [read_table(spark, data, name) for name in names]


def read_database(spark: SparkSession, data: TableSource) -> dict[str, DataFrame]:
    """Read the seven database tables into a dict keyed by table name."""
    return {name: read_table(spark, data, name) for name in DATABASE_TABLES}


def stream_table(
    spark: SparkSession,
    data: TableSource,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source.

    If ``data`` is a mapping, the entry must already be a streaming DataFrame. Use this to plug in
    other streaming sources.
    """
    table = ALL_TABLES[name]
    if isinstance(data, SnapshotOverlay):
        return stream_table(spark, data.given, name, files_per_batch)
    if isinstance(data, Mapping):
        return data[name].select(*table.columns)
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data, name)
    if HadoopFileSystem(spark).is_file(path):
        # The file source only accepts folders and globs, so match the single file with a glob.
        path = path.removesuffix("parquet") + "{parquet}"
    return reader.parquet(path)


def table_path(folder: str | os.PathLike, name: str) -> str:
    return f"{os.fspath(folder)}/{name}.parquet"


def _read_latest_table(
    spark: SparkSession,
    data: TableSource,
    name: str,
    fallback_folders: Sequence[str] = (),
) -> DataFrame:
    """Read a table from ``data`` or ``fallback_folders``, so inputs can omit unchanged tables."""
    if isinstance(data, SnapshotOverlay):
        if name in data.store:
            return data.store.read(name)
        return _read_latest_table(
            spark, data.given, name, () if name in RAW_INPUTS else data.store.sources
        )
    if isinstance(data, Mapping):
        return data[name]
    reader = spark.read.schema(ALL_TABLES[name].ddl)
    primary_store = SnapshotStore(spark, data)
    exists = HadoopFileSystem(spark).exists
    search_folders = (
        [*primary_store.sources, *fallback_folders]
        if exists(primary_store.folder)
        else []
    )
    for store in chain(
        [primary_store], (SnapshotStore(spark, folder) for folder in search_folders)
    ):
        if name in store:
            return store.read(name)
        if exists(path := table_path(store.folder, name)):
            return reader.parquet(path)
    return reader.parquet(table_path(data, name))


def _prune_shadowed_folders(spark: SparkSession, folders: list[str]) -> list[str]:
    """Return the folders that provide at least one table not found in a preceding folder."""
    required_folders, missing_tables = [], set(ALL_TABLES)
    for folder in folders:
        store, file_names = SnapshotStore(spark, folder), HadoopFileSystem(
            spark
        ).names_in(folder)
        if found_tables := {
            name
            for name in missing_tables
            if name in store or f"{name}.parquet" in file_names
        }:
            required_folders.append(folder)
            missing_tables -= found_tables
    return required_folders
