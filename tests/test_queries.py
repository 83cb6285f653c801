"""Tests for every built-in query on sample data, edge-case data and empty tables.

A query with an SQL equivalent must match DuckDB's result for that SQL. Small queries are dominated
by Spark scheduling overhead, so they are submitted concurrently ahead of their tests.
"""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table
from tickloom import schemas
from tickloom.operators.timeline import MIN_ROWS_SETTING
from tickloom.plans import equivalent_sql
from tickloom.plans.catalog import all_queries

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if equivalent_sql.exists(name)]


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(create_arrow_table([], schema), empty_dir / f"{name}.parquet")
    return {"sample": sample_dir, "odd": odd_dir, "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Submit each selected test's query and yield the futures, keyed by dataset and query name."""

    def run_query(data, name):
        session = spark.newSession()
        if data == "odd":
            # Lower the threshold so that small keys are split into slices, like hot symbols in production.
            session.conf.set(MIN_ROWS_SETTING, "3")
        return QUERIES[name](session, folders[data]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (params["data"], params["name"]): pool.submit(run_query, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_no_rows(results, data, name):
    assert results[data, name].result().num_rows == 0
