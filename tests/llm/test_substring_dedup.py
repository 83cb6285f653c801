"""Test anchor-based substring deduplication against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tests.llm.support import (
    index_by_id,
    make_corpus_with_duplicates,
    create_documents_df,
    random_words,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tickloom.llm import queries
from tickloom.llm.substring_dedup import (
    MAX_PERIOD,
    difference_cover,
    remove_repeated_passages,
)


def reference_remaining_words(texts, window=35):
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    ngrams = {
        doc_id: [
            tuple(doc_words[i : i + window]) for i in range(len(doc_words) - window + 1)
        ]
        for doc_id, doc_words in words.items()
    }
    counts = Counter(ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams)
    duplicate_starts = {
        doc_id: [i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        for doc_id, doc_ngrams in ngrams.items()
    }
    removed_positions = {
        doc_id: {start + offset for start in starts for offset in range(window)}
        for doc_id, starts in duplicate_starts.items()
    }
    return {
        doc_id: [
            word
            for i, word in enumerate(doc_words)
            if i not in removed_positions[doc_id]
        ]
        for doc_id, doc_words in words.items()
    }


@pytest.mark.parametrize("period", range(1, MAX_PERIOD + 1))
def test_difference_cover_covers_every_difference(period):
    cover = difference_cover(period)
    for difference in range(period):
        assert any(
            offset in cover and (offset + difference) % period in cover
            for offset in range(period)
        )


@pytest.mark.parametrize("window", [35, 7, 1])
def test_removes_exactly_the_repeated_windows(spark, window):
    texts = make_corpus_with_duplicates(window)
    result = index_by_id(
        remove_repeated_passages(create_documents_df(spark, texts), window)
    )
    assert {
        doc_id: split_words(row.text) for doc_id, row in result.items()
    } == reference_remaining_words(texts, window)
    for doc_id, row in result.items():
        assert (
            row.n_words
            == len(split_words(texts[doc_id]))
            == row.n_removed + len(split_words(row.text))
        )
        assert row.n_removed or row.text == texts[doc_id]


def test_removes_full_windows_and_keeps_shorter_passages_at_every_alignment(spark):
    rng, texts = random.Random(0), {}
    for pair_id in range(2 * MAX_PERIOD**2):
        passage = random_words(rng, 35 - pair_id % 2)
        for side, prefix_length in enumerate(divmod(pair_id // 2, MAX_PERIOD)):
            texts[2 * pair_id + side] = " ".join(
                [f"lead{side}x{pair_id}x{i}" for i in range(prefix_length)] + passage
            )
    result = index_by_id(remove_repeated_passages(create_documents_df(spark, texts)))
    assert {doc_id: row.n_removed for doc_id, row in result.items()} == {
        doc_id: 0 if doc_id // 2 % 2 else 35 for doc_id in texts
    }


def test_handles_edge_case_rows(spark):
    text = " ".join(random_words(random.Random(0), 50))
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, "a"),
        (3, "b"),
        (4, "la " * 1_000_000 + "end\n"),
    ]
    result = index_by_id(
        remove_repeated_passages(
            with_conflicting_columns(create_documents_df(spark, rows), "n_words")
        )
    )
    assert {
        doc_id: (row.text, row.n_words, row.marks) for doc_id, row in result.items()
    } == {
        1: (text, 50, "extra"),
        2: (None, 0, "extra"),
        3: ("b", 1, "extra"),
        4: ("end\n", 1_000_001, "extra"),
    }
    assert remove_repeated_passages(create_documents_df(spark, {})).count() == 0


def test_sample_documents_match_reference(spark, sample_dir):
    expected = reference_remaining_words(
        {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    )
    assert {
        doc_id: row.kept_sha256
        for doc_id, row in index_by_id(
            queries.repeated_passages(spark, sample_dir)
        ).items()
    } == {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in expected.items()
    }
