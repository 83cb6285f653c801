"""Test that the multi-hop shuffle routes records correctly and its blocks do not shrink as the partition count grows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tickloom.llm import exchange
from tickloom.llm.arrays import mix64
from tickloom.llm.exchange import ShuffleTopology, find_duplicate_keys


@pytest.mark.parametrize("partitions", [1, 8, 1024, 1025, 110_000, 11_000_000])
def test_fan_out_is_bounded_and_equal_keys_reach_same_partition(partitions):
    topology = ShuffleTopology.of(partitions)
    routing_keys = mix64(np.arange(200_000, dtype=np.uint64))
    assert partitions <= topology.partitions < 1.1 * partitions + 1
    destinations = []
    for sender in (0, 123_456_789):
        assert (
            len(np.unique(topology.next_stop(routing_keys, 0, sender)))
            <= exchange.MAX_FAN_OUT
        )
        partition_ids = np.full(len(routing_keys), sender, np.uint64)
        for hop in range(topology.hops):
            partition_ids = topology.next_stop(routing_keys, hop, partition_ids)
        destinations.append(partition_ids)
    assert (destinations[0] == destinations[1]).all() and destinations[
        0
    ].max() < topology.partitions
    assert len(np.unique(destinations[0])) > 0.8 * min(partitions, len(routing_keys))


def test_finds_duplicate_keys_across_three_hops(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 2)
    rng = random.Random(0)
    rows = [(rng.randrange(40), mark, rng.randrange(1500)) for mark in range(1000)]

    def extract_keys(batch):
        doc_ids, marks, keys = (column.to_numpy() for column in batch.columns)
        return {
            "doc_id": doc_ids,
            "mark": marks,
            "key": mix64(keys.view(np.uint64) + np.uint64(1)),
        }

    duplicates_df = find_duplicate_keys(
        spark.createDataFrame(rows, "doc_id long, mark long, key long"),
        len(rows),
        ["key"],
        extract_keys,
    )
    key_counts = Counter(key for *_, key in rows)
    expected = sorted(
        (doc_id, mark) for doc_id, mark, key in rows if key_counts[key] > 1
    )
    assert [
        (row.doc_id, mark)
        for row in sorted(duplicates_df.collect())
        for mark in row.marks
    ] == expected
