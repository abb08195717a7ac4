"""Helpers for adding columns to document DataFrames with arbitrary schemas."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from milepost.llm.words import run_starts
from milepost.operators.joins import lookup

# Target bytes of text a task converts to arrays at once. Longer documents are not split.
SLICE_BYTES = 4 << 20

# Size limit for Arrow batches sent to Python workers. Spark's default is several times larger, and
# each batch is copied a few times off-heap.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class BroadcastValue:
    """A broadcast variable that uses cloudpickle to support instances of this package's classes."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    def get(self) -> Any:
        if self._value is None:
            self._value = pickle.loads(self._broadcast.value)
        return self._value


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to ``BATCH_BYTES`` unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size, releasing unused memory after each task."""

    def process_batches(batches):
        yield from func(batches)
        _free_unused_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into contiguous row slices of about ``slice_bytes`` of text each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts((np.cumsum(sizes) - sizes) // slice_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def annotate(
    docs: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    *extra_columns: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of rows.

    ``compute`` receives Arrow arrays for ``text`` and ``extra_columns``, and returns a mapping from
    output column name to values.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for rows in text_slices(columns[0]):
                values = compute(*(column[rows] for column in columns))
                arrays = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        _free_unused_memory()

    # Mark as nondeterministic so that a filter on the new columns does not re-evaluate the UDF.
    udf = F.arrow_udf(process_batches, fields).asNondeterministic()
    temp_column = temp_column_name()
    return (
        docs.withColumn(temp_column, udf(F.struct("text", *extra_columns)))
        .withColumns({name: F.col(temp_column)[name] for name in fields.names})
        .drop(temp_column)
    )


def join_lookup(docs: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Left join ``table`` by matching ``key`` to its first column, and add its other columns."""
    key_name, *value_columns = table.columns
    join_key = temp_column_name()
    keyed = docs.withColumn(join_key, key).drop(*value_columns)
    return lookup(keyed, table.withColumnRenamed(key_name, join_key), [join_key]).drop(
        join_key
    )


def set_aside(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and pack the rest into a ``_row`` struct for ``restore_columns``."""
    positional = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    names = [name.lower() for name in docs.columns]
    selected = [F.col(f"c{names.index(name)}").alias(name) for name in columns]
    packed = [f"c{i}" for i, name in enumerate(names) if name not in columns]
    return positional.select(
        *selected, F.struct(F.lit(0).alias("filler"), *packed).alias("_row")
    )


def restore_columns(df: DataFrame, docs: DataFrame, *added_columns: str) -> DataFrame:
    """Restore the columns of ``docs`` after ``set_aside`` and append ``added_columns``.

    Columns that were not packed into ``_row`` keep their current values from ``df``.
    """
    packed = df.schema["_row"].dataType.names
    columns = [
        F.col(f"_row.c{i}" if f"c{i}" in packed else name).alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_columns
    ]
    return df.select(*columns, *added_columns)


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def temp_column_name() -> str:
    return f"_{uuid4().hex}"


def replace_spans(text: str, spans: list[tuple[int, int]], replacement: str) -> str:
    """Replace each span with ``replacement``, merging overlapping spans."""
    segments, position = [], 0
    for start, end in sorted(spans):
        if start >= position:
            segments.append(text[position:start])
        position = max(position, end)
    return replacement.join([*segments, text[position:]])


def _free_unused_memory() -> None:
    """Release unused memory from both Arrow pools, which reused workers would otherwise retain."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
