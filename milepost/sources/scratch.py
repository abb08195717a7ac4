"""Materialize intermediate results so that they survive executor loss.

All results are stored in the shared folder configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from milepost.sources.files import HadoopFileSystem

# Output location for a job's tables. If None, they are deleted when the application exits.
OutputPath = str | os.PathLike | None

# Maps each checkpoint folder to this process's scratch folder inside it.
_app_scratch_folders: dict[str, str] = {}

# Maps each DataFrame returned by ``stage`` to the path it was written to.
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# DataFrames staged within the innermost ``releasing_staged`` block.
_staged_in_block: ContextVar[list[DataFrame]] = ContextVar("staged_in_block")

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_root = f"file:{tempfile.gettempdir()}"
        sc.setCheckpointDir(
            folder
            or HadoopFileSystem(spark).create_temporary_folder(temp_root, "milepost")
        )
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path that is deleted when the application exits."""
    checkpoint_folder = get_checkpoint_folder(spark)
    if checkpoint_folder not in _app_scratch_folders:
        _app_scratch_folders[checkpoint_folder] = HadoopFileSystem(
            spark
        ).create_temporary_folder(checkpoint_folder, "milepost")
    return f"{_app_scratch_folders[checkpoint_folder]}/{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: OutputPath) -> str:
    return new_scratch_folder(spark) if output is None else os.fspath(output)


def stage(
    rows: DataFrame,
    partition_by: str | None = None,
    reader: SparkSession | None = None,
    **options,
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``reader`` session if provided.

    Use this for large results that are read multiple times: each read benefits from column pruning
    and predicate pushdown, and the planner has accurate size statistics. ``options`` are passed to
    the Parquet writer.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_folder(spark)
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    staged = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    _staged_paths[staged] = path
    _staged_in_block.get([]).append(staged)
    return staged


def stage_partitions(
    rows: DataFrame, partition_expr: Column, num_partitions: int, **options
) -> list[DataFrame]:
    """Stage ``rows`` in one pass and return a DataFrame per zero-based ``partition_expr`` value.

    Each partition can be released independently.
    """
    staged = stage(
        rows.withColumn("_part", partition_expr), partition_by="_part", **options
    )
    partitions = [
        staged.filter(F.col("_part") == index).drop("_part")
        for index in range(num_partitions)
    ]
    for index, partition in enumerate(partitions):
        _staged_paths[partition] = f"{_staged_paths[staged]}/_part={index}"
    return partitions


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files of staged DataFrames that are no longer needed. Ignore unstaged ones."""
    for df in dfs:
        if path := _staged_paths.pop(df, None):
            HadoopFileSystem(df.sparkSession).remove(path)


@contextmanager
def releasing_staged() -> Iterator[None]:
    """On exit, release every DataFrame staged within the block."""
    staged_dfs: list[DataFrame] = []
    token = _staged_in_block.set(staged_dfs)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        release_staged(*staged_dfs)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files as soon as each action completes.

    Otherwise they accumulate until garbage collection runs on the driver.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Cheaper than ``stage`` for narrow results."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame, *metrics: Column, keep=pin) -> tuple:
    """Materialize ``rows`` using ``keep`` and return them with metrics observed in the same pass."""
    observation = Observation()
    names = [f"metric_{index}" for index in range(len(metrics))]
    aliased_metrics = [metric.alias(name) for metric, name in zip(metrics, names)]
    materialized = keep(rows.observe(observation, *aliased_metrics))
    return materialized, *(observation.get[name] for name in names)


def counted(rows: DataFrame, keep=pin) -> tuple[DataFrame, int]:
    return measured(rows, F.count("*"), keep=keep)
