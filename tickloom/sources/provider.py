"""Fetch quotes from a provider for the symbols on the watchlist."""

from __future__ import annotations

import json
import math
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any
from urllib.parse import quote
from urllib.request import build_opener, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Takes a symbol and returns its quotes as a JSON string or a list of dicts. Raises on failure.
Fetch = Callable[[str], Any]

# Target partition size. Each task issues all of its requests concurrently.
SYMBOLS_PER_TASK = 250
# Threads cannot be killed, so a worker skips a symbol while it has this many requests pending for it.
MAX_PENDING_CALLS = 16
TIMED_OUT = "timeout"


class _UrlOpener:
    """Unpickles as a single shared urllib opener, built before the task starts its threads.

    With plain ``urlopen``, every thread on a new worker would build its own, and the polling round would time out.
    """

    open = staticmethod(urlopen)

    def __reduce__(self):
        return build_opener, ()


def url_provider(url_template: str, timeout_seconds: float = 1.0) -> Fetch:
    """Return a fetch function that requests ``url_template``, substituting the URL-encoded symbol for ``{symbol}``.

    The socket times out after ``timeout_seconds`` of inactivity, so abandoned requests also terminate.
    """
    if "{symbol}" not in url_template:
        raise ValueError(f"expected a URL with {{symbol}} in it, got {url_template!r}")
    opener = _UrlOpener()

    def fetch(symbol: str) -> str:
        with opener.open(
            url_template.replace("{symbol}", quote(symbol, safe="")),
            timeout=timeout_seconds,
        ) as response:
            return response.read().decode()

    return fetch


def partition_symbols(symbols_df: DataFrame) -> DataFrame:
    """Repartition the symbols for :func:`fetch_quotes`. Each partition occupies one core per polling round."""
    return symbols_df.select("symbol").repartition(
        max(1, math.ceil(symbols_df.count() / SYMBOLS_PER_TASK)), "symbol"
    )


def fetch_quotes(
    symbols_df: DataFrame, fetch: Fetch, round_ts: Column, timeout_seconds: float = 1.0
) -> DataFrame:
    """Call ``fetch`` on the executors once per symbol from :func:`partition_symbols`, and return the responses.

    Each request runs in its own thread, so none blocks another. If a request raises, the error becomes its
    payload, and the status is set only for HTTP errors. A request still running after ``timeout_seconds`` is
    abandoned with the payload ``TIMED_OUT``. Either failure affects only that symbol in that polling round.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = [
            symbol for batch in batches for symbol in batch["symbol"].to_pylist()
        ]
        responses = {}

        def fetch_symbol(symbol: str) -> None:
            try:
                quotes = fetch(symbol)
                responses[symbol] = 200, (
                    quotes
                    if quotes is None or isinstance(quotes, str)
                    else json.dumps(quotes)
                )
            except Exception as error:
                # urllib exposes the status on the exception; requests and httpx expose it on its response.
                status = getattr(error, "status", None) or getattr(
                    getattr(error, "response", None), "status_code", 0
                )
                responses[symbol] = status if status in range(300, 600) else None, repr(
                    error
                )

        pending_counts = Counter(thread.name for thread in threading.enumerate())
        threads = [
            threading.Thread(
                target=fetch_symbol, args=[symbol], name=f"fetch {symbol}", daemon=True
            )
            for symbol in symbols
        ]
        threads = [
            thread
            for thread in threads
            if pending_counts[thread.name] < MAX_PENDING_CALLS
        ]
        for thread in threads:
            thread.start()
        deadline = time.monotonic() + timeout_seconds
        for thread in threads:
            thread.join(max(0.0, deadline - time.monotonic()))
        if symbols:
            statuses, payloads = zip(
                *(responses.get(symbol, (None, TIMED_OUT)) for symbol in symbols)
            )
            columns = (
                pa.array(symbols, pa.string()),
                pa.array(statuses, pa.int32()),
                pa.array(payloads, pa.string()),
            )
            yield pa.record_batch(list(columns), ["symbol", "http_status", "payload"])

    responses_df = symbols_df.select("symbol").mapInArrow(
        fetch_partition, "symbol string, http_status int, payload string"
    )
    return responses_df.select(
        F.xxhash64("symbol", round_ts).alias("reply_id"),
        "symbol",
        round_ts.alias("round_ts"),
        "http_status",
        "payload",
    )
