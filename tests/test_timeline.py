"""Timeline scans match ordinary window functions without shuffling a hot key into a single task."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, create_df
from tickloom.operators.relational import repeat_rows
from tickloom.operators.subscriptions import filter_within_subscriptions
from tickloom.operators.timeline import (
    IS_SPLIT_COLUMN,
    SLICE_COLUMN,
    Timeline,
    count_before,
    first_after,
    last_before,
    max_before,
    sum_before,
)

SCHEMA = "key string, time bigint, tie bigint, value bigint"


def random_rows(num_rows):
    rng = random.Random(num_rows)
    keys = ["busy"] * 4 + [None, None, "", "quiet"]
    values = [None] * 30 + list(range(-5, 5))
    return [
        (rng.choice(keys), rng.choice([7, rng.randrange(50)]), i, rng.choice(values))
        for i in range(num_rows)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("size", [0, 2, 400])
def test_scans_match_reference_implementation(spark, tiny_slices, keys, size):
    rows = random_rows(size)
    expected = []
    for row in rows:
        partition = sorted(
            (other for other in rows if not keys or other[0] == row[0]),
            key=lambda other: other[1:3],
        )
        position = partition.index(row)
        preceding = [other[3] for other in partition[:position] if other[3] is not None]
        following = [
            other[3] for other in partition[position + 1 :] if other[3] is not None
        ]
        lag_and_lead = preceding[-1] if preceding else None, (
            following[0] if following else None
        )
        expected.append(
            (
                *row,
                position,
                sum(preceding),
                max(preceding, default=None),
                *lag_and_lead,
            )
        )
    timeline = Timeline.of(create_df(spark, rows, SCHEMA), keys, ["time", "tie"]).scan(
        place=count_before(),
        total=sum_before("value"),
        highest=max_before("value"),
        earlier=last_before("value"),
        later=first_after("value"),
    )
    assert timeline.has_cuts == (size > 2)
    assert_rows_equal(timeline.rows.drop(SLICE_COLUMN, IS_SPLIT_COLUMN), expected)


def test_hot_key_is_split_evenly_despite_tied_timestamps(spark):
    df = spark.range(900_000).select(
        F.when(F.col("id") % 3 == 0, "busy")
        .otherwise((F.col("id") % 1000).cast("string"))
        .alias("key"),
        F.lit(0).alias("time"),
        "id",
    )
    slice_sizes_df = (
        Timeline.of(df, ["key"], ["time", "id"])
        .rows.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 100_000


def test_heavily_duplicated_rows_are_deduplicated_only_when_allowed(spark, tiny_slices):
    df = create_df(spark, random_rows(100) + [("busy", 9, 1000, 1)] * 300, SCHEMA)
    full, deduplicated = (
        Timeline.of(df, ["key"], ["time", "tie"], may_drop_copies=flag)
        for flag in (False, True)
    )
    assert (
        full.is_piled_up,
        full.rows.count(),
        full.mark_copies().rows.where("is_copy").count(),
    ) == (True, 400, 299)
    assert (deduplicated.is_piled_up, deduplicated.rows.count()) == (False, 101)


def test_plan_stays_small_with_thousands_of_slices(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr("tickloom.operators.timeline.TARGET_ROWS", 4)
    df = spark.range(20_000).withColumn("key", F.lit("busy"))
    numbered_df = Timeline.of(df, ["key"], ["id"]).scan(place=count_before()).rows
    max_slice_id, n_mismatches = numbered_df.agg(
        F.max(SLICE_COLUMN), F.count_if(F.col("place") != F.col("id"))
    ).first()
    assert max_slice_id > 4000 and n_mismatches == 0


def test_rows_are_repeated_across_tasks(spark):
    repeated_df = repeat_rows(
        create_df(spark, [("a", 1), ("b", 10), ("c", 11)], "name string, n bigint"),
        "n",
        per_task=5,
    )
    assert_rows_equal(
        repeated_df.groupBy("name").count(), [("a", 1), ("b", 10), ("c", 11)]
    )


@pytest.mark.parametrize("distinct_ids", [1, 600])
def test_subscription_filter_keeps_all_rows_with_tied_timestamps(
    spark, tiny_slices, distinct_ids
):
    periods_df = create_df(
        spark,
        [("A", at(0), at(9))],
        "symbol string, valid_from timestamp, valid_to timestamp",
    )
    matched_rows = [("A", at(0), i % distinct_ids) for i in range(600)]
    unmatched_rows = [("A", at(9), 0), ("B", at(0), 0), (None, at(0), 0)]
    df = create_df(
        spark,
        matched_rows + unmatched_rows,
        "symbol string, arrival_ts timestamp, id bigint",
    )
    assert_rows_equal(filter_within_subscriptions(df, periods_df), matched_rows)
