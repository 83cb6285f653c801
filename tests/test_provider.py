"""Tests for fetching quotes from URLs and for how the poller records failed requests."""

import urllib.request
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.support import START, assert_rows_equal, create_df, make_quote_payload
from tickloom.sources.provider import fetch_quotes, url_provider


def replies(spark, fetch, *symbols):
    return fetch_quotes(
        create_df(spark, [(symbol,) for symbol in symbols], "symbol string"),
        fetch,
        F.lit(START),
        60,
    )


def test_symbol_is_url_encoded(spark, tmp_path):
    for symbol in ("AAA", "B &?#é"):
        (tmp_path / f"{symbol}.json").write_bytes(make_quote_payload(symbol, "1"))
    rows = replies(
        spark,
        url_provider(tmp_path.as_uri() + "/{symbol}.json"),
        "AAA",
        "B &?#é",
        "GONE",
    ).collect()
    assert {row.symbol: row.http_status for row in rows} == {
        "AAA": 200,
        "B &?#é": 200,
        "GONE": None,
    }
    assert all(
        row.payload.encode() == make_quote_payload(row.symbol, "1")
        for row in rows
        if row.http_status
    )
    with pytest.raises(ValueError, match="expected a URL"):
        url_provider(tmp_path.as_uri())


def test_http_errors_keep_status_code_and_are_never_recorded_as_success(spark):
    def failing_fetch(symbol):
        if symbol == "UNKNOWN":
            raise HTTPError("https://example.org", 404, "Not Found", None, None)
        error = OSError(symbol)
        error.response = SimpleNamespace(
            status_code={"LIMITED": 429, "GARBLED": 200, "ODD": "five"}[symbol]
        )
        raise error

    statuses_df = replies(
        spark, failing_fetch, "UNKNOWN", "LIMITED", "GARBLED", "ODD"
    ).select("symbol", "http_status")
    assert_rows_equal(
        statuses_df,
        [("UNKNOWN", 404), ("LIMITED", 429), ("GARBLED", None), ("ODD", None)],
    )


def test_deserialized_provider_builds_opener_before_first_call(tmp_path, monkeypatch):
    (tmp_path / "AAA").write_text("[]")
    fetch = url_provider(tmp_path.as_uri() + "/{symbol}")
    assert fetch("AAA") == "[]"
    deserialized_fetch = cloudpickle.loads(cloudpickle.dumps(fetch))
    urllib.request.install_opener(None)
    monkeypatch.delattr(urllib.request, "build_opener")
    assert deserialized_fetch("AAA") == "[]"
