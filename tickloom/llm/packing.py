"""Pack tokenised documents into fixed-length training sequences.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into groups,
and each group is bin-packed independently using first-fit decreasing. Every group has roughly the length
distribution of the corpus, so the result is nearly as tight as a global packing, in bounded memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import expand_ranges
from tickloom.llm.frames import (
    Columns,
    WorkerCache,
    map_batches,
    deduplicate_by_key,
    estimate_num_partitions,
    text_bytes,
)
from tickloom.llm.texts import TextBuffer, to_binary_array
from tickloom.llm.tokenizing import TextTokenizer
from tickloom.llm.word_cache import MAX_CACHED_WORDS, ID_TYPE

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class FirstFitPacker:
    """First-fit bin packer using a tournament tree; each node stores the maximum free space of any bin below it."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough space; return the bin index and the item's offset in it."""
        if self._room[1] < size:
            self._grow()
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node >> 1:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _grow(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves *= 2
        free_space = self._room = [0] * self._leaves + bins
        for node in range(self._leaves - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    cached_words: int,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into ``max_length`` pieces plus any remainder."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = WorkerCache(
        docs.sparkSession,
        tokenizer_json,
        lambda config: TextTokenizer(config, cached_words),
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            encoded = tokenizer.get().encode(batch["text"]).cast(pa.binary())
            token_buffer = TextBuffer(
                pc.binary_join_element_wise(encoded, b"", eos_bytes)
            )
            token_counts = np.diff(token_buffer.bounds) // ID_TYPE.itemsize
            piece_counts = -(-token_counts // max_length)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            starts = (
                expand_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
            )
            byte_offsets = np.append(
                token_buffer.bounds[doc_indices] + starts * ID_TYPE.itemsize,
                token_buffer.bounds[-1],
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(byte_offsets) // ID_TYPE.itemsize,
                "doc_tokens": token_counts[doc_indices],
                "ids": to_binary_array(token_buffer.data, byte_offsets),
            }

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_bytes()),
        _PIECES_SCHEMA,
        split_batches,
    )


def assign_sequences(
    pieces: DataFrame, max_length: int, n_groups: int, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece. ``doc_id`` and ``start`` must form a unique key."""
    pieces = pieces.drop("sequence_id", "offset")
    # sequence_id initially holds the group id. Packing shifts it up and puts the bin index in the low 32 bits.
    grouped = pieces.withColumn(
        "sequence_id",
        F.pmod(F.xxhash64("doc_id", "start", F.lit(seed)), F.lit(n_groups)),
    )
    sorted_pieces = grouped.repartitionById(
        estimate_num_partitions(pieces.sparkSession, n_groups, 1),
        F.col("sequence_id").cast("int"),
    ).sortWithinPartitions("sequence_id", F.desc("length"), "doc_id", "start")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    packer = FirstFitPacker(max_length)
                bin_index, offset = packer.place(length)
                sequence_ids.append(group << 32 | bin_index)
                offsets.append(offset)
            assigned = batch.drop_columns("sequence_id").append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield assigned.append_column("offset", pa.array(offsets, pa.int64()))

    return sorted_pieces.mapInArrow(
        pack_partition,
        sorted_pieces.withColumn("offset", F.lit(None).cast("long")).schema,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 4096,
    eos_id: int = 2,
    group_bytes: int = 32 << 20,
    keep_ids: bool = True,
    seed: int = 0,
    cached_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per document piece.

    The columns are ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, the token
    ``ids`` (four little-endian bytes each) and their ``ids_crc32``, ``sequence_id`` and ``offset``.

    Each group holds about ``group_bytes`` of text. If ``keep_ids`` is false, ``ids`` is dropped before the
    shuffle and only the layout is returned. Ties in length are broken by ``doc_id``, so the result is
    deterministic. ``cached_words`` trades worker memory for speed and does not affect the token ids.

    A null or empty text yields only the EOS token, and a long one spans as many sequences as needed. Rows
    with a null ``doc_id`` are dropped; for duplicate ids, the maximum text is used. Other columns
    are ignored. Empty input produces empty output.
    """
    docs, n_bytes = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    # Include a fixed per-row overhead, which applies however short the text is.
    n_groups = max(1, math.ceil((n_bytes + 64 * docs.count()) / group_bytes))
    pieces = tokenise_and_split(
        docs, tokenizer_path, max_length, eos_id, cached_words
    ).withColumn("ids_crc32", F.crc32("ids"))
    return assign_sequences(
        pieces if keep_ids else pieces.drop("ids"), max_length, n_groups, seed
    )


def assemble_sequences(
    packed_pieces: DataFrame, max_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids`` and the ``lengths`` of its pieces for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        max_length * ID_TYPE.itemsize,
        F.lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("parts.length").alias("lengths")
    )
