"""Models trained on the feeds: price and volatility forecasts, symbol clustering and anomaly scoring."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.times import AVERAGE_WINDOW, DAY, SECOND
from tickloom.functions.values import clamp, is_positive
from tickloom.operators import daily
from tickloom.operators.relational import lookup_join, assign_overlapping_blocks
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.operators.timeline import Timeline, last_before
from tickloom.schemas import ARRIVAL_ORDER, OFFSET_COLUMNS
from tickloom.sources.scratch import materialize

# A larger relative move within five seconds is an outlier (a bad tick or news) that should not be fitted.
ERROR_CAP = 0.01
# A trading session lasts six and a half hours.
SESSION_SECONDS = 23_400
# Default daily volatility for a symbol with no history.
TYPICAL_DAILY_MOVE = 0.02
# Lower bounds on the spread, so noise in a very regular feed is not flagged as anomalous. All are on log scales.
MIN_SPREADS = {"move": 1e-4, "pause": 0.25, "delay": 0.5}
# Deriving the partition count from the row count makes k-means independent of the Spark cluster size.
_CLUSTER_PARTITION_ROWS = 100_000


@dataclass(frozen=True)
class Forecast:
    """Predictions for the holdout period, with the model error and the naive baseline error."""

    rows: DataFrame
    error: float | None
    baseline_error: float | None


def forecast_next_average(ticks: DataFrame, split_time: datetime) -> Forecast:
    """Forecast each 5-second average from ``split_time`` onwards, using a model trained on earlier data.

    The forecast is the last observed price, corrected by a linear model whose features are the log
    ratios of the three preceding averages to that price. The error is relative and capped at ``ERROR_CAP``.
    """
    window_averages = (
        filter_priced_ticks(ticks)
        .groupBy(
            "symbol",
            times.window_start("arrival_ts", AVERAGE_WINDOW).alias("window_start"),
        )
        .agg(
            F.avg("price").alias("actual"),
            F.max_by("price", F.struct(*ARRIVAL_ORDER)).alias("close"),
        )
    )
    block_window = Window.partitionBy("symbol", "block").orderBy("window_start")
    samples = materialize(
        assign_overlapping_blocks(
            window_averages, "window_start", DAY, before=3 * AVERAGE_WINDOW
        )
        .select(
            "symbol",
            "window_start",
            "actual",
            "is_copy",
            F.lag("close").over(block_window).alias("last_price"),
            F.lag("window_start", 3).over(block_window).alias("first_window"),
            *(
                F.lag("actual", lag).over(block_window).alias(f"average_{lag}")
                for lag in (1, 2, 3)
            ),
        )
        .where(
            ~F.col("is_copy")
            & (
                times.micros_between("first_window", "window_start")
                == 3 * AVERAGE_WINDOW
            )
        )
    )

    def log_return(col_name: str) -> Column:
        return F.log(col_name) - F.log("last_price")

    features = [
        clamp(log_return(f"average_{lag}"), -ERROR_CAP, ERROR_CAP) for lag in (1, 2, 3)
    ]
    is_train = F.col("window_start") < F.lit(split_time)
    train_df = samples.where(is_train & (F.abs(log_return("actual")) < ERROR_CAP))
    correction = clamp(
        _fit_linear(train_df, features, log_return("actual"), intercept=False),
        -ERROR_CAP,
        ERROR_CAP,
    )
    predictions = samples.where(~is_train).select(
        "symbol",
        "window_start",
        F.col("average_1").alias("previous"),
        "actual",
        (F.col("last_price") * F.exp(correction)).alias("forecast"),
    )

    def mean_error(prediction_col: str) -> Column:
        return F.avg(
            F.least(
                F.abs(F.col(prediction_col) / F.col("actual") - 1), F.lit(ERROR_CAP)
            )
        )

    return Forecast(
        predictions,
        *predictions.agg(mean_error("forecast"), mean_error("previous")).first(),
    )


def forecast_move_size(
    history: DataFrame, split_date: date, warm_up: int = 10
) -> Forecast:
    """Forecast each absolute daily return from ``split_date`` onwards, using a model trained on earlier data.

    The model is linear in a symbol's mean absolute return over several horizons, since volatility persists
    across all of them. The baseline predicts the training mean. Both errors are mean squared errors.
    """
    prior_days = daily.date_window().rowsBetween(Window.unboundedPreceding, -1)
    horizons = {
        "lifetime": prior_days,
        **{f"last_{n}": daily.date_window().rowsBetween(-n, -1) for n in (warm_up, 3)},
    }
    samples = materialize(
        daily.compute_daily_returns(history)
        .withColumn("actual", F.abs("move"))
        .withColumns(
            {
                "known": F.count("*").over(prior_days),
                **{n: F.avg("actual").over(w) for n, w in horizons.items()},
            }
        )
        .where(F.col("known") >= warm_up)
    )
    is_train = F.col("trade_date") < F.lit(split_date)
    train_df = samples.where(is_train)
    estimate = _fit_linear(
        train_df,
        [F.col(name) for name in horizons],
        F.col("actual"),
        untrained=F.col("lifetime"),
    )
    predictions = samples.where(~is_train).select(
        "stock_symbol",
        "trade_date",
        "actual",
        clamp(estimate, 0.0, daily.RETURN_LIMIT).alias("forecast"),
    )
    with_baseline = predictions.withColumn(
        "constant", train_df.agg(F.avg("actual")).scalar()
    )
    errors = [
        F.avg((F.col(name) - F.col("actual")) ** 2) for name in ("forecast", "constant")
    ]
    return Forecast(predictions, *with_baseline.agg(*errors).first())


def cluster_symbols(
    history: DataFrame, n_clusters: int = 8, min_returns: int = 10, n_init: int = 3
) -> DataFrame:
    """Cluster symbols with k-means on standardised mean absolute return, drift and activity."""
    daily_return = daily.clipped_return()
    profiles = materialize(
        daily.compute_daily_bars(history)
        .groupBy("stock_symbol")
        .agg(
            F.avg(F.abs(daily_return)).alias("mean_move"),
            (1 + F.avg(daily_return)).alias("mean_growth"),
            F.log(F.sum("n")).alias("activity"),
            F.count(daily_return).alias("n_returns"),
        )
        .where(F.col("n_returns") >= min_returns)
        .drop("n_returns")
    )
    feature_cols = profiles.columns[1:]
    n_symbols, *moments = profiles.agg(
        F.count("*"), *(F.struct(F.avg(c), F.stddev_pop(c)) for c in feature_cols)
    ).first()
    if not n_symbols:
        return profiles.withColumn("cluster_id", F.lit(0))
    # Round away the floating-point noise that makes sums differ between runs.
    scaled = [
        F.round((F.col(name) - mean) / stddev, 6) if stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, moments)
    ]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    n_partitions = math.ceil(n_symbols / _CLUSTER_PARTITION_ROWS)
    train_df = features_df.repartition(
        n_partitions, "stock_symbol"
    ).sortWithinPartitions("stock_symbol")
    models = [
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster_id", tol=1e-2).fit(
            train_df
        )
        for seed in range(n_init)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def score_anomalies(
    ticks: DataFrame, history: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Score each deduplicated tick by its deviation from the symbol's normal behaviour.

    ``move_score`` compares the price with the closer of the previous two prices, so the tick after a
    bad price is not flagged as well. The expected move is estimated from the feed, and widened for
    longer gaps using the symbol's daily volatility in ``history``. ``pause_score`` measures the time
    since the previous tick, and ``delay_score`` the latency from trade to arrival. All are robust
    z-scores, and ``score`` is their maximum. A tick without a valid price scores at least ``threshold``.
    """
    valid_price = F.when(is_positive("price"), F.col("price"))
    timeline = (
        Timeline.of(ticks, ["symbol"], ARRIVAL_ORDER, may_drop_copies=True)
        .mark_copies()
        .where(~F.col("is_copy"))
        .scan(price_1=last_before(valid_price), ts_before=last_before("arrival_ts"))
        .scan(price_2=last_before(F.when(valid_price.isNotNull(), F.col("price_1"))))
    )
    delay = times.micros_between("trade_time", "arrival_ts") / SECOND
    tick_metrics = materialize(
        timeline.rows.select(
            *OFFSET_COLUMNS,
            "symbol",
            "arrival_ts",
            "price",
            F.least(
                *(
                    F.abs(F.log(valid_price) - F.log(name))
                    for name in ("price_1", "price_2")
                )
            ).alias("move"),
            (times.micros_between("ts_before", "arrival_ts") / SECOND).alias(
                "pause_seconds"
            ),
            (F.signum(delay) * F.log1p(F.abs(delay))).alias("delay"),
        ).withColumn("pause", F.log1p("pause_seconds"))
    )
    # Wrap the symbol in a struct to get a null-safe join key.
    tick_metrics = tick_metrics.withColumn("feed", F.struct("symbol"))
    symbol_stats = tick_metrics.groupBy("feed", "symbol").agg(
        *_robust_stats(MIN_SPREADS)
    )
    returns = daily.compute_daily_returns(history).withColumnRenamed(
        "stock_symbol", "symbol"
    )
    volatility = returns.groupBy("symbol").agg(F.stddev_pop("move").alias("daily"))
    session_fraction = F.least(F.col("pause_seconds") / SESSION_SECONDS, F.lit(1.0))
    pause_volatility = F.coalesce("daily", F.lit(TYPICAL_DAILY_MOVE)) * F.sqrt(
        session_fraction
    )

    def deviation(name: str) -> Column:
        return F.col(name) - F.col(f"{name}_centre")

    scores = {
        "move": F.greatest(deviation("move"), F.lit(0.0))
        / F.hypot("move_spread", pause_volatility),
        "pause": F.greatest(deviation("pause"), F.lit(0.0)) / F.col("pause_spread"),
        "delay": F.coalesce(
            F.abs(deviation("delay")) / F.col("delay_spread"), F.lit(0.0)
        ),
    }
    causes = [
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("cause"))
        for name in scores
    ]
    bad_price = F.when(
        valid_price.isNull(),
        F.struct(F.lit(threshold).alias("score"), F.lit("bad_price").alias("cause")),
    )
    return (
        lookup_join(
            tick_metrics,
            symbol_stats.join(volatility, "symbol", "left").drop("symbol"),
            ["feed"],
        )
        .withColumns({f"{name}_score": score for name, score in scores.items()})
        .withColumn("worst", F.greatest(*causes, bad_price))
        .select(
            *OFFSET_COLUMNS,
            "symbol",
            "arrival_ts",
            "price",
            *(f"{name}_score" for name in scores),
            "worst.*",
        )
        .withColumn("is_anomaly", F.col("score") >= threshold)
    )


def _robust_stats(min_spreads: Mapping[str, float]) -> list[Column]:
    """Build aggregates for each column's median and its standard deviation, estimated from the interdecile range."""
    aggregates = []
    for name, min_spread in min_spreads.items():
        p10, median, p90 = (
            F.percentile_approx(name, [0.1, 0.5, 0.9], 200)[i] for i in range(3)
        )
        # The interdecile range of a normal distribution spans 2.563 standard deviations.
        spread = F.greatest((p90 - p10) / 2.563, F.lit(min_spread))
        aggregates += [median.alias(f"{name}_centre"), spread.alias(f"{name}_spread")]
    return aggregates


def _fit_linear(
    train_df: DataFrame,
    features: list[Column],
    label: Column,
    intercept: bool = True,
    untrained: Column | None = None,
) -> Column:
    """Fit a ridge regression and return it as a column expression, falling back to ``untrained`` on empty input.

    The regularisation has the weight of one sample per feature, so it only matters for small training sets.
    """
    samples = materialize(
        train_df.select(
            array_to_vector(F.array(*features)).alias("features"), label.alias("label")
        )
    )
    n_samples, label_stddev, label_mean = samples.agg(
        F.count("*"), F.stddev_pop("label"), F.avg("label")
    ).first()
    if not n_samples:
        return F.lit(0.0) if untrained is None else untrained
    if not label_stddev:
        # The label is constant, so there is no variance to explain.
        return F.lit(label_mean)
    # Spark divides the penalty by the label's standard deviation.
    penalty = label_stddev * len(features) / n_samples
    model = LinearRegression(
        solver="normal", fitIntercept=intercept, regParam=penalty
    ).fit(samples)
    # Round the weights so they do not depend on the floating-point summation order across tasks.
    terms = (
        round(float(weight), 6) * feature
        for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(round(model.intercept, 8)))
