"""Rule-based quality filtering as a short-circuit cascade.

Each rule's cost and selectivity are profiled on a sample. The rules then run in descending order of
rejections per second, each only on the texts that passed all earlier rules. The order affects
the cost and which rule a rejection is attributed to, but never whether a text is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import count_covering_ranges, mix64, find_duplicate_indices
from tickloom.llm.frames import Columns, add_columns, map_batches, text_bytes
from tickloom.llm.texts import WHITESPACE_BYTES, TextBuffer, WordSpans

SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 5

Counts = dict[str, np.ndarray]


def _count_words(texts: TextBuffer) -> Counts:
    words = WordSpans(texts)
    is_space_or_continuation = ~texts.not_blank() | (texts.data >> 6 == 2)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.bounds) - texts.count(is_space_or_continuation),
    }


def _count_symbols(texts: TextBuffer) -> Counts:
    return {
        "n_symbols": texts.count(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        )
    }


def _count_capitals(texts: TextBuffer) -> Counts:
    return {"n_capitals": texts.count(texts.data - np.uint8(ord("A")) < 26)}


def _count_lines(texts: TextBuffer) -> Counts:
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip(WHITESPACE_BYTES)]
        for text in texts.column.to_pylist()
    )
    counts = np.array(
        [(len(lines), len(set(lines))) for lines in lines_per_text], np.int64
    ).reshape(-1, 2)
    return {"n_lines": counts[:, 0], "n_dup_lines": counts[:, 0] - counts[:, 1]}


def _count_repeats(texts: TextBuffer) -> Counts:
    words = WordSpans(texts)
    starts = words.window_starts(PHRASE_WORDS)
    repeat_starts = starts[
        find_duplicate_indices(
            words.hash_windows(starts, PHRASE_WORDS)
            ^ mix64(words.owners[starts].view(np.uint64))
        )
    ]
    bigram_starts = words.window_starts(2)
    return {
        "n_repeat_words": words.count(
            np.flatnonzero(
                count_covering_ranges(
                    repeat_starts, repeat_starts + PHRASE_WORDS, len(words)
                )
            )
        ),
        "n_echo_words": words.count(
            bigram_starts[
                words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
            ]
        ),
    }


# Maps each metric to the function that computes it. Metrics from the same function share its cost.
METRIC_FUNCTIONS: dict[str, Callable[[TextBuffer], Counts]] = {
    "n_words": _count_words,
    "word_chars": _count_words,
    "n_symbols": _count_symbols,
    "n_capitals": _count_capitals,
    "n_lines": _count_lines,
    "n_dup_lines": _count_lines,
    "n_repeat_words": _count_repeats,
    "n_echo_words": _count_repeats,
}


@dataclass(frozen=True)
class QualityRule:
    """A named filter. ``rejects`` takes one array per metric in ``measures`` and returns a mask of failing texts."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


def max_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> QualityRule:
    return QualityRule(
        name,
        (numerator, denominator),
        lambda counts, totals: 100 * counts > max_percent * totals,
    )


MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

DEFAULT_RULES = (
    QualityRule("too_short", ("n_words",), lambda words: words < MIN_WORDS),
    max_ratio_rule("repeated_phrases", "n_repeat_words", "n_words", MAX_REPEAT_PERCENT),
    max_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 45),
    max_ratio_rule("stuttering", "n_echo_words", "n_words", 40),
    max_ratio_rule("symbols", "n_symbols", "n_words", 25),
    max_ratio_rule("shouting", "n_capitals", "word_chars", 50),
    QualityRule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, words: (chars < 2 * words) | (chars > 20 * words),
    ),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_size: int = 2000,
) -> list[QualityRule]:
    """Order ``rules`` by rejections per unit of cost, profiled on a sample of about ``sample_size`` documents.

    A rule's score excludes texts that an earlier rule rejects, and the cost of metrics that an
    earlier rule has already computed. Tied rules keep their input order.
    """
    metric_fns = list(
        dict.fromkeys(
            METRIC_FUNCTIONS[name] for rule in rules for name in rule.measures
        )
    )

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts, metrics, seconds = TextBuffer(batch["text"]), {}, []
            for metric_fn in metric_fns:
                start_time = time.process_time()
                metrics |= metric_fn(texts)
                seconds.append((time.process_time() - start_time) / len(texts))
            reject_masks = [
                rule.rejects(*(metrics[name] for name in rule.measures))
                for rule in rules
            ]
            yield {
                "verdicts": np.transpose(reject_masks).tolist(),
                "seconds": [seconds] * len(texts),
            }

    if not rules:
        return []
    sample = docs.select(text_bytes()).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    profile = map_batches(
        sample, "verdicts array<boolean>, seconds array<double>", profile_rules
    )
    cost_sums = [F.sum(F.col("seconds")[i]) for i in range(len(metric_fns))]
    outcome_stats = (
        profile.groupBy("verdicts")
        .agg(F.count("*").alias("texts"), F.array(*cost_sums).alias("seconds"))
        .collect()
    )
    metric_costs = {
        metric_fn: sum(row.seconds[i] for row in outcome_stats)
        for i, metric_fn in enumerate(metric_fns)
    }
    return greedy_rule_order(
        rules, [(row.verdicts, row.texts) for row in outcome_stats], metric_costs
    )


def greedy_rule_order(
    rules: Sequence[QualityRule],
    outcome_counts: Sequence[tuple[Sequence[bool], int]],
    metric_costs: dict[Callable, float],
) -> list[QualityRule]:
    """Order rules greedily, given text counts per combination of rule outcomes and seconds per metric function."""
    remaining_costs = dict(metric_costs)
    remaining_indices = list(range(len(rules)))
    ordered_rules = []

    def score_rule(index: int) -> float:
        cost = sum(
            remaining_costs.get(metric_fn, 0)
            for metric_fn in {METRIC_FUNCTIONS[name] for name in rules[index].measures}
        )
        return (
            sum(n_texts for rejected, n_texts in outcome_counts if rejected[index])
            + 0.5
        ) / (cost + 1e-9)

    while remaining_indices:
        best_index = max(remaining_indices, key=score_rule)
        remaining_indices.remove(best_index)
        ordered_rules.append(rules[best_index])
        outcome_counts = [
            (rejected, n_texts)
            for rejected, n_texts in outcome_counts
            if not rejected[best_index]
        ]
        for name in rules[best_index].measures:
            remaining_costs.pop(METRIC_FUNCTIONS[name], None)
    return ordered_rules


def run_cascade(
    column: pa.Array, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> Columns:
    """Apply ``rules`` in order to a batch of texts. Metrics not in ``report`` are computed lazily, on the remaining texts."""
    texts, metrics = TextBuffer(column), {}

    def get_metric(name: str) -> np.ndarray:
        if name not in metrics:
            metrics.update(METRIC_FUNCTIONS[name](texts))
        return metrics[name]

    reported_metrics = {name: get_metric(name) for name in report}
    rejected_by = np.full(len(column), None, object)
    remaining_indices = np.arange(len(column))
    for rule in rules:
        failed = rule.rejects(*map(get_metric, rule.measures))
        if failed.any():
            rejected_by[remaining_indices[failed]] = rule.name
            remaining_indices = remaining_indices[~failed]
            if not len(remaining_indices):
                break
            texts = TextBuffer(texts.column.filter(~failed))
            metrics = {name: values[~failed] for name, values in metrics.items()}
    return {
        **reported_metrics,
        "rejected_by": rejected_by,
        "kept": np.equal(rejected_by, None),
    }


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first rule that the text fails), and the metrics named in ``report``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_lines`` the
    non-blank lines, ``n_dup_lines`` the lines that duplicate an earlier one, ``n_repeat_words`` the words
    in five-word phrases that occur more than once, and ``n_echo_words`` the words equal to the next word.

    Rows are evaluated independently on their full ``text``, so duplicate rows and null ids are preserved.
    A null text is treated as empty, which the default rules reject. Empty input produces empty output.
    Input columns with the same names as the added ones are replaced; all others pass through.
    """
    ordered_rules = order_rules(docs, rules, sample_size)
    schema = ", ".join(
        [*(f"{name} long" for name in report), "rejected_by string", "kept boolean"]
    )
    return add_columns(
        docs,
        [text_bytes()],
        schema,
        lambda batch: run_cascade(batch["text"], ordered_rules, report),
    )
