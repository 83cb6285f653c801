"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tickloom.operators.relational import lookup_join
from tickloom.plans import charts, intraday, market, quotes, store, watchlist
from tickloom.session import PLAN_SETTINGS


@pytest.fixture
def plan_of(spark, sample_dir, capsys, monkeypatch):
    # Production scans have enough partitions to skip the repartition before decoding.
    monkeypatch.setattr("tickloom.sources.dataset.use_all_cores", lambda df: df)

    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_averages_parse_once_and_shuffle_only_partial_aggregates(plan_of):
    plan = plan_of(intraday.symbol_average)
    nodes = operators(plan)
    assert (
        nodes.count("Exchange") == 1
        and nodes[nodes.index("Exchange") - 1] == "HashAggregate"
    )
    assert not [node for node in nodes if "Python" in node]
    assert plan.count("StructField(LastTradePrice") == 1
    assert "ReadSchema: struct<arrival_ts:timestamp,payload:binary>" in plan


def test_decoding_evaluates_row_and_field_regexes_only_once(plan_of):
    plan = plan_of(quotes.decode_quotes)
    assert plan.count(r'"\s*+:\s*+[^"]') == 1 and plan.count("regexp_extract(") == 8


def test_rollup_scans_ticks_once(plan_of):
    assert operators(plan_of(intraday.average_rollup)).count("Scan") == 1


@pytest.mark.parametrize("query", [charts.last_n_points, market.top_movers])
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    nodes = operators(plan_of(query))
    assert nodes[nodes.index("WindowGroupLimit") + 1] == "Exchange"


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(trade_time" in plan_of(store.symbol_history)
    assert "EqualTo(channel,average-price)" in plan_of(charts.chart_points)


def test_history_filters_unwatched_symbols_before_shuffle_and_sort(plan_of):
    nodes = operators(plan_of(store.symbol_history))
    assert (
        nodes.index("BroadcastHashJoin")
        < nodes.index("Exchange")
        < nodes.index("Window")
    )


@pytest.mark.parametrize(
    "query",
    [
        watchlist.subscribed_ticks,
        watchlist.subscription_returns,
        watchlist.command_effects,
        market.max_drawdown,
    ],
)
def test_ordered_scans_partition_by_slice_without_nested_loop_joins(
    plan_of, tiny_slices, query
):
    plan = plan_of(query)
    assert re.search(r"hashpartitioning\([^)]*_slice", plan)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators(plan))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_between_aggregations_uses_skew_join(spark, capsys, how):
    session = spark.newSession()
    # Simulate production scale: too large to broadcast, and large enough for AQE to split skewed partitions.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    join_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 100)
    skewed_df = session.range(30_000, numPartitions=8).select(
        join_key.alias("key"), F.xxhash64("id").alias("value")
    )
    lookup_df = (
        skewed_df.groupBy("key")
        .agg(F.min("value").alias("lowest"))
        .where(F.col("lowest") % 2 == 0)
    )

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.count("*"), F.max("value"))

    result_df = aggregate_by_key(lookup_join(skewed_df, lookup_df, ["key"], how))
    assert sorted(result_df.collect()) == sorted(
        aggregate_by_key(skewed_df.join(lookup_df, "key", how)).collect()
    )
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_external_session_gets_plan_settings_only_for_unset_keys(spark, sample_dir):
    session = spark.newSession()
    skew_key, timestamp_key = PLAN_SETTINGS
    session.conf.unset(skew_key)
    session.conf.set(timestamp_key, "TIMESTAMP_MILLIS")
    intraday.average_rollup(session, sample_dir)
    assert (session.conf.get(skew_key), session.conf.get(timestamp_key)) == (
        "true",
        "TIMESTAMP_MILLIS",
    )


def test_query_cleans_up_temporary_namespace(spark, odd_dir):
    databases_before = spark.catalog.listDatabases()
    assert store.tick_history_retention(spark, odd_dir).count() > 0
    assert spark.catalog.listDatabases() == databases_before
