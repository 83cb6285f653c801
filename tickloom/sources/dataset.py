"""Readers for a data directory that stores each table as ``NAME.parquet``, either a file or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.session import apply_plan_settings
from tickloom.sources.topics import FolderTopic, use_all_cores


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return (
        apply_plan_settings(spark)
        .read.schema(schemas.TABLE_SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def load_for_decoding(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a message table, partitioned so that payload parsing uses all cores."""
    return use_all_cores(load(spark, data_dir, table_name))


def as_topic(data_dir: str, table_name: str) -> FolderTopic:
    """Return a table as a source topic for a streaming job."""
    return FolderTopic(
        f"{data_dir}/{table_name}.parquet",
        schemas.TABLE_SCHEMAS[table_name],
        must_exist=True,
    )
