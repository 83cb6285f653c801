"""A live feed of synthetic quotes, for trying out and load-testing the other jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import quotes
from tickloom.sources.topics import Topic
from tickloom.streaming.job import BatchJob, JobSettings


class LoadTestJob(BatchJob):
    """Publishes ``per_second`` random quotes per second, round-robin across ``symbols``."""

    has_input = False

    def __init__(
        self,
        spark: SparkSession,
        symbols: Sequence[str],
        target: Topic,
        settings: JobSettings,
        *,
        seed: int = 0,
        per_second: int = 2,
    ):
        super().__init__(spark, settings)
        self.symbols = list(symbols)
        self.target = target
        self.seed = seed
        self.per_second = per_second

    def stream(self) -> DataFrame:
        rate_df = (
            self.spark.readStream.format("rate")
            .option("rowsPerSecond", self.per_second)
            .load()
        )
        symbol = F.get(
            F.lit(self.symbols), (F.col("value") % len(self.symbols)).cast("int")
        )
        ticks_df = rate_df.withColumn("symbol", symbol).withColumnsRenamed(
            {"value": "seq", "timestamp": "arrival_ts"}
        )
        return quotes.random_quotes(ticks_df, self.seed)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.target.publish(batch_df, label)
