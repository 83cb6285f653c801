"""SparkSession creation and configuration for these jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance; no result depends on them.
PLAN_SETTINGS = {
    # Split join partitions skewed by a high-volume symbol, even if that adds a shuffle later.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    **PLAN_SETTINGS,
    # Decoded batches are cached too briefly for compression to be worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # A few jobs together reuse more plans than the default codegen cache holds, and a query
    # with an isolated class loader would recompile them all on every start.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression triples the time to build each batch's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the master set by spark-submit is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def apply_plan_settings(spark: SparkSession) -> SparkSession:
    """Apply ``PLAN_SETTINGS`` to an existing session without overriding values that are already set."""
    for key, value in PLAN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session without overriding values that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
