"""Tests for the live quote board running over multiple days while the tick table is updated."""

import uuid

from tests.support import FakeClock, FileStreamFeed, assert_rows_equal, at, create_df
from tickloom import schemas
from tickloom.sources.tick_table import TickTable
from tickloom.streaming.boards import LiveQuoteBoardJob
from tickloom.streaming.job import JobSettings

DAY = 86_400


def test_previous_close_is_refreshed_daily_from_tick_table(spark, tmp_path):
    tick_table = TickTable(
        spark, f"market_{uuid.uuid4().hex}", "ticks", str(tmp_path / "market")
    )
    feed = FileStreamFeed(tmp_path / "ticks", schemas.TICK_SCHEMA)
    clock = FakeClock()
    settings = JobSettings(str(tmp_path / "home"), drain=True, clock=clock)
    job = LiveQuoteBoardJob(
        spark, feed.topic, tick_table, str(tmp_path / "board"), settings
    )
    for day, (price, previous_close) in enumerate(
        [(10.0, None), (20.0, 10.0), (30.0, 20.0)]
    ):
        clock.seconds, now = day * DAY, at(day * DAY)
        tick = (0, day, now, "AAA", price, now)
        feed.add([tick])
        assert_rows_equal(
            job.run().read().select("price", "previous_close"),
            [(price, previous_close)],
        )
        tick_table.upsert(create_df(spark, [tick], schemas.TICK_SCHEMA), f"day_{day}")
    assert len(job.side_output("closes").names()) == 1
