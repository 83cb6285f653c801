"""Spark and Arrow utilities shared by the corpus operators."""

from __future__ import annotations

import ctypes
import math
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.scratch import materialize, create_scratch_dir, scratch_scope

# Bytes of text processed at a time in Python, regardless of Spark's batch size. Rows are never split, so
# task memory is bounded by the larger of this value and the task's longest document.
CHUNK_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, object]


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes aliased as ``text``, replacing nulls with empty bytes."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b"")).alias("text")


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``CHUNK_BYTES`` of ``text`` each."""
    for batch in batches:
        if "text" not in batch.schema.names:
            yield batch
            continue
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // CHUNK_BYTES, return_index=True
        )[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values := columns[field.name], pa.Array)
            else pa.array(values, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow chunks and return the output as a DataFrame with ``schema``."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            to_batch(columns, output_schema) for columns in func(iter_chunks(batches))
        )
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    func: Callable[[pa.RecordBatch], Columns],
) -> DataFrame:
    """Add the columns that ``func`` computes from chunks of ``inputs``, replacing any of the same name.

    All other columns stay in the JVM.
    """
    output_schema = arrow_schema(schema)

    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(map(pa.RecordBatch.from_struct_array, structs)):
            yield to_batch(func(chunk), output_schema).to_struct_array()
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for every filter on its result.
    udf = F.arrow_udf(compute_columns, StructType.fromDDL(schema)).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, udf(F.struct(*inputs)))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at ``CHUNK_BYTES`` unless it is already configured.

    Default-sized document batches use tens of megabytes of off-heap memory in both the JVM and Python.
    The setting is read at execution time, not when the plan is built, so it must remain set in the session.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(CHUNK_BYTES))


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the input rows, unchanged, whose columns derived from ``text`` by ``annotate`` satisfy ``condition``."""
    row_col = temp_column_name()
    return (
        annotate(docs.select("text", F.struct("*").alias(row_col)))
        .where(condition)
        .select(f"{row_col}.*")
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from ``values``, with one list per pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column, treating null lists as empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy()


def deduplicate_by_key(
    df: DataFrame, key: str, content_col: str
) -> tuple[DataFrame, int]:
    """Return one row per non-null ``key``, and the total size of ``content_col`` in bytes or elements.

    Among rows that share a key, the one with the greatest ``content_col`` value is kept.
    """
    df = df.where(F.col(key).isNotNull())
    is_array = df.schema[content_col].dataType.typeName() == "array"
    size = F.array_size(content_col) if is_array else F.octet_length(content_col)
    key_stats = df.groupBy(key).agg(
        F.count("*").alias("copies"), F.max(size).alias("size")
    )
    max_rows_per_key, total_size = key_stats.agg(F.max("copies"), F.sum("size")).first()
    if (max_rows_per_key or 0) > 1:
        row_col = temp_column_name()
        row_struct = F.struct("*")
        deduplicated = df.groupBy(key).agg(
            F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct))).alias(
                row_col
            )
        )
        df = deduplicated.select(f"{row_col}.*")
    return df, total_size or 0


def estimate_num_partitions(
    spark: SparkSession, total_size: float, partition_size: int
) -> int:
    """Return the partition count needed for ``total_size``, with ``spark.sql.shuffle.partitions`` as the minimum."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / partition_size),
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a shared table and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and delete its intermediate staged tables."""
    path = f"{create_scratch_dir(spark, 'result')}/data"
    with scratch_scope(), _shuffle_cleanup_enabled(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class WorkerCache:
    """Lazily build an object from broadcast data once per Python worker and cache it across tasks."""

    def __init__(self, spark: SparkSession, data: object, build: Callable):
        self._slot = spark.sparkContext.broadcast({"data": data})
        self._build = build

    def get(self):
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]
