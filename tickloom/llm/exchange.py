"""Shuffle large numbers of small records as packed binary blocks.

A corpus produces a record for nearly every word. As Spark rows, these would be several times larger than the
text, so each task packs the records for one target partition into a single binary row. Spark shuffles those
rows, and the number of partitions scales with the input.

A task writing to millions of partitions would end up with one block per record. Fan-out is therefore capped at
``MAX_FAN_OUT``, and records are routed over as many hops as needed: two for up to a million partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    find_duplicate_indices,
    run_starts,
)
from tickloom.llm.frames import (
    Columns,
    to_list_array,
    map_batches,
    estimate_num_partitions,
)

# Number of records a Python task holds in memory at once, on the sending and receiving sides.
SEND_BATCH_RECORDS = 1_000_000
RECEIVE_PARTITION_RECORDS = 1_500_000
MAX_FAN_OUT = 1024

Records = dict[str, np.ndarray]

_BLOCKS_SCHEMA = "partition int, block binary"


class ShuffleTopology(NamedTuple):
    """Multi-hop shuffle layout. Partition ids have ``hops`` digits in base ``fan_out``, and each hop sets one digit."""

    fan_out: int
    hops: int

    @classmethod
    def of(cls, partitions: int) -> ShuffleTopology:
        """Return the topology with the fewest hops that has at least ``partitions`` partitions."""
        hops = 1
        while MAX_FAN_OUT**hops < partitions:
            hops += 1
        return cls(math.ceil(partitions ** (1 / hops)), hops)

    @property
    def partitions(self) -> int:
        return self.fan_out**self.hops

    def next_stop(
        self, routing_keys: np.ndarray, hop: int, at: int | np.ndarray
    ) -> np.ndarray:
        """Return the next partition for records in partition ``at``. Deterministic, so task retries route identically."""
        stride = self.fan_out ** (self.hops - hop - 1)
        return (
            (routing_keys >> 32) * np.uint64(self.partitions) >> 32
        ) // stride * stride + at % stride


def compute_marks_by_shuffle(
    rows: DataFrame,
    expected_records: float,
    record_schema: dict[str, str],
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, Records]]],
    reduce_fn: Callable[[Records], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Shuffle records by routing key, reduce each partition, and return the sorted ``marks`` per ``doc_id``.

    ``map_fn`` converts batches of ``rows`` into uniformly distributed 64-bit routing keys and records matching
    ``record_schema``, about ``expected_records`` in total. ``reduce_fn`` converts all records of a partition
    into document ids and 64-bit marks, which are then shuffled by document id, also in packed blocks.
    """
    topology = ShuffleTopology.of(
        estimate_num_partitions(
            rows.sparkSession, expected_records, RECEIVE_PARTITION_RECORDS
        )
    )
    # Multi-hop records carry the upper 32 bits of their routing key, the only bits used for routing.
    route_field = [("route", "u4")] * (topology.hops > 1)
    record_dtype = np.dtype([*record_schema.items(), *route_field])
    mark_dtype = np.dtype([("doc_id", "i8"), ("mark", "i8"), *route_field])

    def map_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for routing_keys, records in map_fn(batches):
            yield _pack_blocks(routing_keys, records, record_dtype, topology)

    def forward_records(
        dtype: np.dtype, hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for records in coalesce_record_batches(
            _unpack_blocks([batch], dtype) for batch in batches if len(batch)
        ):
            yield _pack_blocks(
                records["route"].astype(np.uint64) << 32, records, dtype, topology, hop
            )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if records := _unpack_blocks(batches, record_dtype):
            doc_ids, marks = reduce_fn(records)
            yield _pack_blocks(
                route_by_document(doc_ids),
                {"doc_id": doc_ids, "mark": marks},
                mark_dtype,
                topology,
            )

    def collect_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if records := _unpack_blocks(batches, mark_dtype):
            order = np.argsort(records["mark"])
            order = order[np.argsort(records["doc_id"][order], kind="stable")]
            doc_ids = records["doc_id"][order]
            starts = run_starts(doc_ids)
            yield {
                "doc_id": doc_ids[starts],
                "marks": to_list_array(
                    records["mark"][order], np.append(starts, len(order))
                ),
            }

    for first_hop_fn, dtype in [
        (map_records, record_dtype),
        (reduce_partition, mark_dtype),
    ]:
        for hop_fn in [
            first_hop_fn,
            *(partial(forward_records, dtype, hop) for hop in range(1, topology.hops)),
        ]:
            rows = map_batches(rows, _BLOCKS_SCHEMA, hop_fn).repartitionById(
                topology.partitions, "partition"
            )
    return map_batches(rows, "doc_id long, marks array<long>", collect_marks)


def _pack_blocks(
    routing_keys: np.ndarray,
    records: Records,
    dtype: np.dtype,
    topology: ShuffleTopology,
    hop: int = 0,
) -> Columns:
    next_partitions = topology.next_stop(
        routing_keys, hop, TaskContext.get().partitionId()
    )
    targets = next_partitions.astype(np.min_scalar_type(topology.partitions))
    order = np.argsort(targets, kind="stable")
    packed = np.empty(len(order), dtype)
    for name in dtype.names:
        packed[name] = (
            routing_keys[order] >> 32 if name == "route" else records[name][order]
        )
    starts = run_starts(targets[order])
    blocks = np.split(packed, starts[1:]) if len(starts) else []
    return {
        "partition": targets[order[starts]],
        "block": [_to_byte_planes(block) for block in blocks],
    }


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Records | None:
    blocks = [
        _from_byte_planes(block.as_buffer(), dtype)
        for batch in batches
        for block in batch["block"]
    ]
    return (
        {
            name: np.concatenate([block[name] for block in blocks])
            for name in dtype.names
        }
        if blocks
        else None
    )


def _to_byte_planes(records: np.ndarray) -> bytes:
    """Transpose records into byte planes (all first bytes, then all second bytes, etc.) so ids compress well in the shuffle."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def _from_byte_planes(block: pa.Buffer, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(block, np.uint8).reshape(dtype.itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def coalesce_record_batches(batches: Iterable[Records]) -> Iterator[Records]:
    """Concatenate small batches into batches of about ``SEND_BATCH_RECORDS`` records."""
    buffered, n_records = [], 0
    for batch in batches:
        buffered.append(batch)
        n_records += len(batch["doc_id"])
        if n_records >= SEND_BATCH_RECORDS:
            yield _joined(buffered)
            buffered, n_records = [], 0
    if n_records:
        yield _joined(buffered)


def _joined(batches: list[Records]) -> Records:
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def route_by_document(doc_ids: np.ndarray) -> np.ndarray:
    return doc_ids.view(np.uint64) * GOLDEN_RATIO_64


def find_duplicate_keys(
    rows: DataFrame,
    expected_records: float,
    keys: list[str],
    extract_fn: Callable[[pa.RecordBatch], Records],
) -> DataFrame:
    """Return, per ``doc_id``, the ``marks`` of occurrences whose key appears more than once in the input.

    ``extract_fn`` returns the occurrences in a batch: ``doc_id``, a caller-defined 64-bit ``mark``, and the
    hash fields named in ``keys``. Duplicates within a coalesced batch are resolved map-side. Only the first
    occurrence is sent to the key's partition, so hot keys do not cause skew.
    """
    first_flag = np.uint8(1)
    duplicate_flag = np.uint8(2)

    def group_by_key(
        records: Records, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key-sorted indices of records whose first hash repeats, and each key group's start and size."""
        # The high bits may have determined the partition, so rehash to restore a uniform distribution.
        indices = indices[find_duplicate_indices(mix64(records[keys[0]][indices]))]
        order = indices[np.lexsort([records[key][indices] for key in keys])]
        starts = run_starts(*(records[key][order] for key in keys))
        return order, starts, np.diff(starts, append=len(order))

    def emit_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Records]]:
        for records in coalesce_record_batches(map(extract_fn, batches)):
            order, starts, sizes = group_by_key(
                records, np.arange(len(records["doc_id"]))
            )
            state = np.full(len(records["doc_id"]), first_flag)
            state[order] = duplicate_flag
            state[order[starts]] = np.where(
                sizes > 1, first_flag | duplicate_flag, first_flag
            )
            for key in keys:
                records[key][state == duplicate_flag] = 0
            routing_keys = np.where(
                state == duplicate_flag,
                route_by_document(records["doc_id"]),
                records[keys[0]],
            )
            yield routing_keys, {**records, "state": state}

    def select_duplicates(records: Records) -> tuple[np.ndarray, np.ndarray]:
        order, _, sizes = group_by_key(
            records, np.flatnonzero(records["state"] & first_flag)
        )
        is_duplicate = records["state"] & duplicate_flag > 0
        is_duplicate[order[np.repeat(sizes > 1, sizes)]] = True
        return records["doc_id"][is_duplicate], records["mark"][is_duplicate]

    record_schema = {
        **dict.fromkeys(keys, "u8"),
        "doc_id": "i8",
        "mark": "i8",
        "state": "u1",
    }
    return compute_marks_by_shuffle(
        rows, expected_records, record_schema, emit_occurrences, select_duplicates
    )
