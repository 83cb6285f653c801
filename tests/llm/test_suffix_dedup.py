"""Test column-wise suffix array construction and span deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
from itertools import groupby
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    index_by_id,
    make_corpus_with_duplicates,
    create_documents_df,
    random_words,
    read_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries, suffix_dedup
from tickloom.llm.collection_bwt import step_files, build_suffix_array
from tickloom.llm.suffix_dedup import remove_duplicate_spans
from tickloom.llm.texts import TextBuffer


def reference_suffix_dedup(texts, length=100):
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = [(run[0], run[-1] + 1) for run in runs], remaining
    return result


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.binary(max_size=12) | st.text("ab", max_size=20).map(str.encode),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([2, 7, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(strings, block_size):
    expected = sorted(
        (data[offset:], string_id, offset)
        for string_id, data in enumerate(strings)
        for offset in range(len(data))
    )
    with tempfile.TemporaryDirectory() as temp_dir, patch(
        "tickloom.llm.collection_bwt.BLOCK_SUFFIXES", block_size
    ):
        with step_files(temp_dir) as files:
            string_ids, offsets, lcp = build_suffix_array(
                TextBuffer(pa.array(strings, pa.binary())), files
            )
        assert not os.listdir(temp_dir)
    assert list(zip(string_ids, offsets)) == [
        (string_id, offset) for _, string_id, offset in expected
    ]
    suffixes = [b""] + [suffix for suffix, _, _ in expected]
    assert list(lcp) == [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


@pytest.mark.parametrize(
    "length, shard_bytes, anchor_strings",
    [(100, 1_000_000, 512), (100, 1600, 2), (12, 12_000, 20), (300, 50_000, 512)],
)
def test_removes_duplicate_spans_and_keeps_first_occurrence(
    spark, length, shard_bytes, anchor_strings
):
    texts = make_corpus_with_duplicates(length) | {
        2000: "é" * 80 + "漢" * 90,
        2001: "ü" + "é" * 70,
    }
    result = index_by_id(
        remove_duplicate_spans(
            create_documents_df(spark, texts), length, shard_bytes, anchor_strings
        )
    )
    actual = {
        doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in result.items()
    }
    assert actual == reference_suffix_dedup(texts, length)
    assert all(row.n_bytes == row.n_removed + len(row.kept) for row in result.values())


def test_splits_skewed_anchor_groups_with_longer_anchors(spark):
    rng, max_group_sizes = random.Random(0), []
    common_line = " ".join(random_words(rng, 16))[:94]
    texts = {
        doc_id: " ".join(
            [*random_words(rng, 25, 40), common_line, *random_words(rng, 25, 40)]
        )
        for doc_id in range(400)
    }

    def spy_search_shards(strings, loads, *sizes, original=suffix_dedup._search_shards):
        max_group_sizes.append(
            strings.groupBy("anchor").count().groupBy().max("count").first()[0]
        )
        return original(strings, loads, *sizes)

    with patch.object(suffix_dedup, "_search_shards", spy_search_shards):
        result = index_by_id(
            remove_duplicate_spans(create_documents_df(spark, texts), anchor_strings=30)
        )
    assert {
        doc_id: (list(map(tuple, row.spans)), row.kept)
        for doc_id, row in result.items()
    } == reference_suffix_dedup(texts)
    assert 1 < max_group_sizes[0] <= 30


def test_handles_edge_case_rows(spark):
    text = "".join(map(str, range(100)))
    rows = [(1, text), (1, text), (None, text), (2, None), (3, "a"), (3, "b")]
    rows += [(4, "0123456789" * 100_000), (5, text[:99])]
    result = index_by_id(
        remove_duplicate_spans(
            with_conflicting_columns(create_documents_df(spark, rows), "kept", "spans")
        )
    )
    deduplicated_texts = {
        doc_id: bytes(row.kept).decode() for doc_id, row in result.items()
    }
    assert deduplicated_texts == {1: text, 2: "", 3: "b", 4: text[:10], 5: text[:99]}
    assert remove_duplicate_spans(create_documents_df(spark, {})).count() == 0


def test_sample_documents_match_reference(spark, sample_dir):
    expected = reference_suffix_dedup(
        {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    )
    result = index_by_id(queries.later_copies(spark, sample_dir))
    assert {
        doc_id: (row.n_spans, row.kept_sha256) for doc_id, row in result.items()
    } == {
        doc_id: (len(spans), hashlib.sha256(remaining).hexdigest())
        for doc_id, (spans, remaining) in expected.items()
    }
