"""Recursive indicators, where each tick's result depends on the result for the previous tick.

Window functions cannot express these, so a Python function processes each slice of a symbol's
timeline, one sorted Arrow batch at a time.
For a symbol split into several slices, the initial state of each slice is computed first, as in a
parallel prefix scan: every slice is reduced in parallel to compact summaries of its state transition,
and only the summaries are folded sequentially. The results match a single pass over the full history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.operators import daily
from tickloom.operators.timeline import IS_SPLIT_COLUMN, SLICE_COLUMN, Timeline
from tickloom.sources.scratch import materialize

_SLICE_KEY = ["stock_symbol", SLICE_COLUMN]
_POSITION_FIELD = pa.field("place", pa.int64())


def exponential_average(history: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Compute each symbol's exponential moving average: ``alpha * price + (1 - alpha) * previous``."""
    smoothed = _apply_recurrence(history, _EmaRecurrence(alpha))
    return smoothed.select(
        "stock_symbol",
        F.timestamp_micros("time").alias("trade_time"),
        "price",
        "smoothed",
    )


def find_swings(history: DataFrame, down: float = 0.95, up: float = 1.05) -> DataFrame:
    """Find each symbol's peaks and troughs, confirmed by a fall to ``down * peak`` or a rise to ``up * trough``.

    Every symbol starts in a rising leg, so peaks and troughs alternate, starting with a peak.
    """
    if not 0 < down < 1 < up or down * up >= 1:
        raise ValueError("expected 0 < down < 1 < up and down * up < 1")
    reversals = materialize(_apply_recurrence(history, _SwingRecurrence(down, up)))
    # The number of slices per symbol is bounded, so their counts fit in one window partition.
    prior_count = F.sum("count").over(
        Window.partitionBy("stock_symbol").orderBy(SLICE_COLUMN)
    ) - F.col("count")
    offsets = reversals.groupBy(*_SLICE_KEY).count().withColumn("earlier", prior_count)
    return reversals.join(offsets, _SLICE_KEY).select(
        "stock_symbol",
        (F.col("earlier") + F.col("place") + 1).alias("swing_no"),
        F.when(F.col("is_peak"), "peak").otherwise("trough").alias("kind"),
        F.timestamp_micros("time").alias("trade_time"),
        "price",
        F.timestamp_micros("confirmed").alias("confirmed_time"),
    )


class _Recurrence(Protocol):
    """A recurrence whose state is a dict matching the ``state`` schema, or None before a symbol's first tick."""

    state: pa.Schema
    description: pa.Schema
    output: pa.Schema

    def describe(self, prices: np.ndarray, times: np.ndarray) -> dict:
        """Summarise the state transition over the given ticks, independently of the initial state."""

    def skip(self, state: dict | None, summary: dict) -> dict:
        """Advance ``state`` past the summarised ticks and return the new state."""

    def run(
        self, state: dict | None, prices: np.ndarray, times: np.ndarray
    ) -> tuple[dict, dict]:
        """Process the given ticks and return the new state and the output columns."""


@dataclass(frozen=True)
class _EmaRecurrence:
    weight: float

    state = pa.schema({"level": pa.float64()})
    description = pa.schema(
        {"first": pa.float64(), "last": pa.float64(), "decay": pa.float64()}
    )
    output = pa.schema(
        {"time": pa.int64(), "price": pa.float64(), "smoothed": pa.float64()}
    )

    def describe(self, prices: np.ndarray, times: np.ndarray) -> dict:
        return {
            "first": prices[0],
            "last": self._smooth(prices)[-1],
            "decay": (1 - self.weight) ** len(prices),
        }

    def skip(self, state: dict | None, summary: dict) -> dict:
        # The summary's EMA was seeded with its own first price; the offset from the true state decays at a known rate.
        initial_offset = state["level"] - summary["first"] if state else 0.0
        return {"level": summary["last"] + initial_offset * summary["decay"]}

    def run(
        self, state: dict | None, prices: np.ndarray, times: np.ndarray
    ) -> tuple[dict, dict]:
        smoothed = (
            self._smooth(np.append(state["level"], prices))[1:]
            if state
            else self._smooth(prices)
        )
        return {"level": smoothed[-1]}, {
            "time": times,
            "price": prices,
            "smoothed": smoothed,
        }

    def _smooth(self, prices: np.ndarray) -> np.ndarray:
        return pd.Series(prices).ewm(alpha=self.weight, adjust=False).mean().to_numpy()


@dataclass(frozen=True)
class _SwingRecurrence:
    down: float
    up: float

    # The direction and running extreme of the current leg.
    state = pa.schema({"rises": pa.bool_(), "price": pa.float64(), "time": pa.int64()})
    # Either the final state, if it is independent of the initial state, or the few ticks needed to compute it.
    description = pa.schema(
        {
            "end": pa.struct(state),
            "prices": pa.list_(pa.float64()),
            "times": pa.list_(pa.int64()),
        }
    )
    output = pa.schema(
        {
            "is_peak": pa.bool_(),
            "time": pa.int64(),
            "price": pa.float64(),
            "confirmed": pa.int64(),
        }
    )

    def describe(self, prices: np.ndarray, times: np.ndarray) -> dict:
        """Summarise the ticks, keeping only the low and high of each segment without a reversal-sized move.

        If a segment ends in a reversal-sized fall, every initial state converges to a falling leg with
        that tick as its extreme. Earlier ticks are then irrelevant and the final state is computed directly.
        """

        def crosses_threshold(segment: np.ndarray) -> np.ndarray:
            highs = np.maximum.accumulate(segment)
            lows = np.minimum.accumulate(segment)
            return (segment <= self.down * highs) | (segment >= self.up * lows)

        pivot_indices, start = [], 0
        while True:
            end = start + _find_first_index(prices[start:], crosses_threshold)
            low_idx = start + prices[start:end].argmin()
            high_idx = start + prices[start:end].argmax()
            if end < len(prices) and prices[end] <= self.down * prices[high_idx]:
                falling_state = {
                    "rises": False,
                    "price": prices[end],
                    "time": times[end],
                }
                return {"end": self.run(falling_state, prices[end:], times[end:])[0]}
            pivot_indices += sorted({low_idx, high_idx})
            if end == len(prices):
                return {"prices": prices[pivot_indices], "times": times[pivot_indices]}
            pivot_indices.append(start := end)

    def skip(self, state: dict | None, summary: dict) -> dict:
        return (
            summary["end"]
            or self.run(state, np.array(summary["prices"]), np.array(summary["times"]))[
                0
            ]
        )

    def run(
        self, state: dict | None, prices: np.ndarray, times: np.ndarray
    ) -> tuple[dict, dict]:
        """Detect reversals. Each leg is vectorised with NumPy, so Python loops once per reversal, not per tick."""
        is_rising = state["rises"] if state else True
        if state:
            prices = np.append(state["price"], prices)
            times = np.append(state["time"], times)
        start, reversals = 0, []
        while True:
            end = start + _find_first_index(
                prices[start:], self._has_fallen if is_rising else self._has_risen
            )
            extreme_idx = start + (
                prices[start:end].argmax() if is_rising else prices[start:end].argmin()
            )
            if end == len(prices):
                columns = {
                    name: [row[i] for row in reversals]
                    for i, name in enumerate(self.output.names)
                }
                return {
                    "rises": is_rising,
                    "price": prices[extreme_idx],
                    "time": times[extreme_idx],
                }, columns
            reversals.append(
                (is_rising, times[extreme_idx], prices[extreme_idx], times[end])
            )
            is_rising, start = not is_rising, end

    def _has_fallen(self, leg: np.ndarray) -> np.ndarray:
        return leg <= self.down * np.maximum.accumulate(leg)

    def _has_risen(self, leg: np.ndarray) -> np.ndarray:
        return leg >= self.up * np.minimum.accumulate(leg)


def _find_first_index(
    values: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> int:
    """Return the first index where ``predicate`` is true, or ``len(values)`` if there is none.

    Searching exponentially growing prefixes keeps the cost proportional to the returned index.
    """
    prefix_size = 256
    while not (mask := predicate(values[:prefix_size])).any():
        if prefix_size >= len(values):
            return len(values)
        prefix_size *= 4
    return int(mask.argmax())


def _apply_recurrence(history: DataFrame, recurrence: _Recurrence) -> DataFrame:
    """Apply a recurrence to each symbol's prices, adding the slice key and the index within the slice (``place``)."""
    ticks = daily.get_valid_prices(history).select(
        "stock_symbol", F.unix_micros("trade_time").alias("time"), "price"
    )
    timeline = Timeline.of(ticks, ["stock_symbol"], ["time"])
    start_schema = pa.schema({"start": pa.struct(recurrence.state)})
    summary_schema, output_schema = (
        schema.append(_POSITION_FIELD)
        for schema in (recurrence.description, recurrence.output)
    )

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, prices, times, _ in _split_batches_by_slice(batches):
            summary = {**recurrence.describe(prices, times), "place": times[0]}
            yield _with_slice_key(
                pa.RecordBatch.from_pylist([summary], summary_schema), batch
            )

    def compute_start_states(summaries: pa.Table) -> pa.Table:
        start_states, state = {}, None
        for summary in summaries.sort_by("place").to_pylist():
            start_states.setdefault(summary[SLICE_COLUMN], state)
            state = recurrence.skip(state, summary)
        columns = pa.array(start_states.values(), start_schema[0].type), pa.repeat(
            summaries["stock_symbol"][0], len(start_states)
        )
        return pa.table(
            [*columns, pa.array(start_states.keys(), pa.int32())],
            ["start", *_SLICE_KEY],
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, prices, times, is_slice_start in _split_batches_by_slice(batches):
            if is_slice_start:
                state = (
                    batch["start"][0].as_py() if "start" in batch.schema.names else None
                )
                n_emitted = 0
            state, columns = recurrence.run(state, prices, times)
            positions = n_emitted + np.arange(len(columns["time"]))
            n_emitted += len(positions)
            yield _with_slice_key(
                pa.record_batch({**columns, "place": positions}, output_schema), batch
            )

    rows = timeline.rows
    if timeline.has_cuts:
        summaries_df = _partition_and_sort(rows.where(IS_SPLIT_COLUMN)).mapInArrow(
            summarise_batches, _schema_with_slice_key(summary_schema)
        )
        rows = timeline.attach(
            summaries_df.groupBy("stock_symbol").applyInArrow(
                compute_start_states, _schema_with_slice_key(start_schema)
            )
        )
    return _partition_and_sort(rows).mapInArrow(
        process_batches, _schema_with_slice_key(output_schema)
    )


def _partition_and_sort(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_SLICE_KEY).sortWithinPartitions(*_SLICE_KEY, "time")


def _split_batches_by_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, bool]]:
    """Split sorted batches at slice boundaries, yielding ``(batch, prices, times, is_slice_start)``."""
    previous_key = None
    for batch in filter(len, batches):
        symbol_codes = (
            batch["stock_symbol"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        boundaries = (
            np.flatnonzero(
                np.diff(symbol_codes) | np.diff(batch[SLICE_COLUMN].to_numpy())
            )
            + 1
        )
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
            chunk = batch.slice(start, end - start)
            key = [chunk[name][0].as_py() for name in _SLICE_KEY]
            yield chunk, chunk["price"].to_numpy(), chunk[
                "time"
            ].to_numpy(), key != previous_key
            previous_key = key


def _with_slice_key(
    result: pa.RecordBatch, source_batch: pa.RecordBatch
) -> pa.RecordBatch:
    for name in _SLICE_KEY:
        result = result.append_column(
            name, pa.repeat(source_batch[name][0], result.num_rows)
        )
    return result


def _schema_with_slice_key(schema: pa.Schema):
    return (
        from_arrow_schema(schema)
        .add("stock_symbol", "string")
        .add(SLICE_COLUMN, "integer")
    )
