"""Detect when each symbol's feed goes silent and when it resumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators.relational import assign_overlapping_blocks

LIVE, SILENT = "live", "silent"
# A symbol counts as silent once its last tick is older than this.
LIVENESS_TIMEOUT = 30 * times.SECOND


def detect_status_changes(
    bursts: DataFrame, timeout: int = LIVENESS_TIMEOUT
) -> DataFrame:
    """Return one row per ``status`` change of each ``symbol``, with its timestamp in ``changed_at``.

    A burst summarises the ticks from ``first_arrival`` to ``last_arrival`` in the 5-second window ending
    at ``window_end``. A symbol becomes live on a tick with no other tick in the preceding ``timeout``, and
    silent once ``timeout`` elapses without a new tick. Both depend only on the ``timeout`` interval before
    the change, so each task sorts an hour of a symbol's bursts rather than its full history.
    """
    overlap = timeout + times.AVERAGE_WINDOW
    block_window = Window.partitionBy("symbol", "block").orderBy("window_end")
    gaps = {
        "gap_before": times.micros_between(
            F.lag("last_arrival").over(block_window), "first_arrival"
        ),
        "gap_after": times.micros_between(
            "last_arrival", F.lead("first_arrival").over(block_window)
        ),
    }

    def build_change(changed_at: Column, status: str, gap_col: str) -> Column:
        return F.struct(
            changed_at.alias("changed_at"),
            F.lit(status).alias("status"),
            F.col(gap_col).alias("gap"),
        )

    candidate_changes = F.array(
        build_change(F.col("first_arrival"), LIVE, "gap_before"),
        build_change(times.add_micros("last_arrival", timeout), SILENT, "gap_after"),
    )
    return (
        assign_overlapping_blocks(
            bursts,
            "window_end",
            max(times.HOUR, overlap),
            before=overlap,
            after=overlap,
        )
        .withColumns(gaps)
        .where(~F.col("is_copy"))
        .select("symbol", F.inline(candidate_changes))
        .where(F.col("gap").isNull() | (F.col("gap") > timeout))
        .drop("gap")
    )
