"""Test the quality rule cascade against reference implementations of its metrics."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus_with_duplicates,
    create_documents_df,
    random_words,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tickloom.llm import queries
from tickloom.llm.quality_rules import (
    DEFAULT_RULES,
    METRIC_FUNCTIONS,
    QualityRule,
    greedy_rule_order,
    judge_quality,
    order_rules,
    run_cascade,
)

REPORTED_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_metrics_match_reference(spark):
    texts = make_corpus_with_duplicates(1) | {
        2000: "a | b\n \n \na | b\na | b\r\n<p>",
        2001: "long text " * 400_000,
    }
    result = index_by_id(
        judge_quality(create_documents_df(spark, texts), report=REPORTED_METRICS)
    )
    assert {
        doc_id: [row[name] for name in REPORTED_METRICS]
        for doc_id, row in result.items()
    } == {doc_id: measures(text) for doc_id, text in texts.items()}


def reference_verdicts(text):
    """Return ``(base_failed, kept)``: whether the text is too short or repetitive, and whether it passes all default rules."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = measures(text)
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_adjacent_repeats = sum(map(str.__eq__, words, words[1:]))
    n_capitals = sum("A" <= char <= "Z" for char in text or "")
    base_failed = n_words < 10 or 100 * n_repeat_words > 20 * n_words
    ratio_checks = [
        (n_dup_lines, len(lines), 45),
        (n_adjacent_repeats, n_words, 40),
        (n_symbols, n_words, 25),
        (n_capitals, word_chars, 50),
    ]
    within_limits = all(
        100 * count <= max_percent * total for count, total, max_percent in ratio_checks
    )
    return (
        base_failed,
        not base_failed and within_limits and 2 * n_words <= word_chars <= 20 * n_words,
    )


def test_low_quality_texts_are_rejected_by_expected_rule():
    words = random_words(random.Random(0), 60)
    text_by_rule = {
        None: " ".join(words),
        "too_short": "only four words here",
        "repeated_phrases": " ".join(words * 2),
        "repeated_lines": "\n".join(
            f"menu\n{word}\nmenu" for word in map("x{}".format, range(30))
        ),
        "stuttering": " ".join(f"{word} {word} {word}" for word in words),
        "symbols": " | ".join(words),
        "shouting": " ".join(f"LOUDLY{word}" for word in words),
        "word_length": " ".join(word * 9 for word in words),
    }
    verdicts = run_cascade(
        pa.array([text.encode() for text in text_by_rule.values()]), DEFAULT_RULES
    )
    assert list(verdicts["rejected_by"]) == list(text_by_rule)


def test_cascade_is_order_independent_and_skips_rejected_rows():
    texts = pa.array(
        [(text or "").encode() for text in make_corpus_with_duplicates(2).values()]
    )
    input_sizes = []
    spy_rule = QualityRule(
        "spy",
        ("n_symbols",),
        lambda n_symbols: input_sizes.append(len(n_symbols))
        or np.zeros(len(n_symbols), bool),
    )
    keep_mask = run_cascade(texts, [*DEFAULT_RULES, spy_rule])["kept"]
    assert input_sizes == [keep_mask.sum()] and 0 < keep_mask.sum() < len(texts)
    assert (run_cascade(texts, DEFAULT_RULES[::-1])["kept"] == keep_mask).all()


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    expensive, cheap, redundant = (
        QualityRule(name, (name,), bool)
        for name in ("n_repeat_words", "n_symbols", "n_capitals")
    )
    rejection_patterns = [
        ((True, False, False), 50),
        ((False, True, True), 20),
        ((False, True, False), 5),
    ]
    cost_seconds = {
        METRIC_FUNCTIONS["n_repeat_words"]: 10,
        METRIC_FUNCTIONS["n_symbols"]: 1,
        METRIC_FUNCTIONS["n_capitals"]: 1,
    }
    assert greedy_rule_order(
        [expensive, cheap, redundant], rejection_patterns, cost_seconds
    ) == [cheap, expensive, redundant]
    for tied_rules in ([cheap, redundant], [redundant, cheap]):
        assert (
            greedy_rule_order(tied_rules, [((True, True), 9)], cost_seconds)
            == tied_rules
        )


def test_sampling_orders_most_selective_rule_first(spark):
    texts = {
        doc_id: " | ".join(random_words(random.Random(doc_id), 50))
        for doc_id in range(300)
    }
    assert order_rules(create_documents_df(spark, texts))[0].name == "symbols"


def test_handles_edge_case_rows(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS[:4]] * 2
    result = judge_quality(
        with_conflicting_columns(create_documents_df(spark, rows), "kept", "n_words")
    ).collect()
    assert [(row.kept, row["a.b"], row.n_words) for row in result] == [
        (False, "extra", "extra")
    ] * 8
    assert judge_quality(create_documents_df(spark, {})).count() == 0


def test_verdicts_match_reference_and_labels(spark, sample_dir):
    verdicts = index_by_id(queries.quality_verdicts(spark, sample_dir))
    expected = {
        row["doc_id"]: reference_verdicts(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    assert {
        doc_id: (row.base_failed, row.kept) for doc_id, row in verdicts.items()
    } == expected
    labelled = [
        (verdicts[label["doc_id"]], label["quality"])
        for label in read_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept == bool(quality)
                for row, quality in labelled
                if not row.base_failed
            ]
        )
        > 0.99
    )
