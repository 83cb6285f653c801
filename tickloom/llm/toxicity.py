"""Toxicity scoring with two Kneser-Ney bigram models, one trained on toxic text and one on ordinary text.

Each class uses its own discounted bigram counts and backs off to its discounted unigram continuation
counts. The mass discounted from both classes' continuation counts is pooled into shared counts, which
are the final backoff for both models. No n-grams are pruned from the counts.

As in modified Kneser-Ney, the discount depends on the counts: it is 1, plus the fraction of the remainder
that is probably noise rather than a class marker. A fixed discount would not work, because sampling noise
from hundreds of neutral words would outweigh the signal from a few toxic ones.

A text's margin is its toxic log-likelihood minus its ordinary log-likelihood, per word. A logistic function
converts the margin to a score, shrinking it toward neutral for short texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import GOLDEN_RATIO_64, KeySet, mix64
from tickloom.llm.frames import (
    Columns,
    WorkerCache,
    add_columns,
    map_batches,
    stage,
    text_bytes,
)
from tickloom.llm.texts import TextBuffer, WordSpans
from tickloom.operators.relational import lookup_join
from tickloom.sources.scratch import scratch_scope


class MarkerPrior(NamedTuple):
    """The prior ``odds`` that an n-gram is a class marker, i.e. ``ratio`` times as frequent in that class."""

    ratio: float
    odds: float


WORD_MARKER_PRIOR = MarkerPrior(30, 1e-3)
BIGRAM_MARKER_PRIOR = MarkerPrior(8, 1e-6)
# Pseudocount added to every context, so that rare contexts assign most of their probability mass to the backoff.
CONTEXT_STRENGTH = 1000
# Each text is scored as if padded with this many neutral words, which shrinks the margin of short texts.
NEUTRAL_WORDS = 100

_CLASSES = ("toxic", "ordinary")
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

LookupTable = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic-to-ordinary log probability ratios, as (hashes, values) lookup tables, plus calibration parameters."""

    pairs: LookupTable
    backoffs: LookupTable
    words: LookupTable
    shared: float
    slope: float = 0.0
    intercept: float = 0.0


def _words(column: pa.Array) -> WordSpans:
    texts = TextBuffer(column, lower=True)
    return WordSpans(texts, _IS_WORD_BYTE[texts.data])


def _context_hashes(words: WordSpans) -> np.ndarray:
    """Return the hash of each word's preceding word, or a start-of-text sentinel for the first word of a text."""
    contexts = np.roll(words.hashes, 1)
    contexts[words.bounds[:-1][words.counts > 0]] = GOLDEN_RATIO_64
    return contexts


def _bigram_keys(context_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return mix64(context_hashes * GOLDEN_RATIO_64 + word_hashes)


class _Scorer:
    def __init__(self, model: dict):
        self._model = model
        self._keys = {
            name: KeySet(model[name][0]) for name in ("pairs", "backoffs", "words")
        }

    def _find(self, table_name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions, entry_indices = self._keys[table_name].find(keys)
        return positions, self._model[table_name][1][entry_indices]

    def score(self, column: pa.Array) -> Columns:
        words = _words(column)
        default_log_ratio = self._model["shared"]
        contexts = _context_hashes(words)
        log_ratios = np.full(len(words), default_log_ratio)
        positions, values = self._find("words", words.hashes)
        log_ratios[positions] = values
        positions, values = self._find("backoffs", contexts)
        log_ratios[positions] += values
        positions, values = self._find("pairs", _bigram_keys(contexts, words.hashes))
        log_ratios[positions] = values
        totals = np.bincount(words.owners, log_ratios, len(column))
        margins = np.where(
            words.counts > 0, totals / np.maximum(words.counts, 1), default_log_ratio
        )
        smoothed_margins = (totals - default_log_ratio * words.counts) / (
            words.counts + NEUTRAL_WORDS
        )
        scores = _sigmoid(
            self._model["slope"] * smoothed_margins + self._model["intercept"]
        )
        return {"margin": margins, "lean": smoothed_margins, "score": scores}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``margin``, a ``score`` between 0 and 1, and ``predicted``, which is 1 when the score is at least 0.5.

    Only ``text`` is read, without truncation. Words are runs of letters and digits, with ASCII letters
    lowercased. Null or empty text gets the same score as neutral text. Duplicate rows and null ids are
    preserved, and empty input produces empty output. Existing columns with the same names as the added
    ones are overwritten; all others pass through.
    """
    scored = _add_score_columns(docs, model, "margin double, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _add_score_columns(docs: DataFrame, model: ToxicityModel, schema: str) -> DataFrame:
    scorer = WorkerCache(docs.sparkSession, vars(model), _Scorer)
    return add_columns(
        docs, [text_bytes()], schema, lambda batch: scorer.get().score(batch["text"])
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 20_000,
    max_bytes_per_class: int = 32 << 20,
) -> ToxicityModel:
    """Fit the models on a bounded sample of the documents labeled 1 or 0 in ``labels`` (doc_id, toxic).

    Up to ``max_per_class`` labeled documents are sampled per class by a hash of their id. Exact duplicates
    and most near-duplicates are removed by MinHash, so that a heavily duplicated text cannot dominate its
    class. Whole texts are then selected until the class reaches ``max_bytes_per_class``. This also bounds
    the size of the broadcast model, which only needs entries for n-grams that occur at least twice in the sample.

    Other label values are ignored, and a document with conflicting labels is treated as toxic. If either class
    has no text, every score is the smoothed fraction of toxic labels, which is below 0.5 if there are no labels.
    """
    valid_labels = labels.where(
        F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) == 1).alias("toxic")
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    toxic_rate = (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 3)
    with scratch_scope():
        sample = _limit_bytes_per_class(
            stage(
                _deduplicate_texts(_sample_per_class(docs, valid_labels, max_per_class))
            ),
            max_bytes_per_class,
        )
        model = _compute_log_ratios(fit_kneser_ney(stage(count_bigrams(sample))))
        calibration_data = (
            _add_score_columns(sample, model, "lean double")
            .select("lean", "toxic")
            .toArrow()
        )
    slope, intercept = _calibrate(
        calibration_data["lean"].to_numpy(),
        calibration_data["toxic"].to_numpy(),
        toxic_rate,
    )
    return replace(model, slope=slope, intercept=intercept)


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    toxic, ordinary = (
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (True, False)
    )
    return docs.select("doc_id", text_bytes()).join(
        F.broadcast(toxic.union(ordinary)), "doc_id"
    )


def _deduplicate_texts(sample: DataFrame) -> DataFrame:
    """Deduplicate by document id, then by MinHash signature within each class."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        words = _words(batch["text"])
        signatures = np.zeros(len(batch), np.uint64)
        np.add.at(signatures, words.owners, words.hashes)
        starts = words.window_starts(8)
        signatures[words.owners[starts]] = np.iinfo(np.uint64).max
        np.minimum.at(signatures, words.owners[starts], words.hash_windows(starts, 8))
        return {"signature": signatures.view(np.int64)}

    unique_docs = sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    with_signatures = add_columns(
        unique_docs, [F.col("text")], "signature long", compute_signatures
    )
    deduplicated = with_signatures.groupBy("signature", "toxic").agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    )
    return deduplicated.select("toxic", "first.*")


def _limit_bytes_per_class(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Keep whole texts until each class reaches ``max_bytes``. Only the bounded sample's sizes are sorted."""
    size = F.col("size")
    preceding_bytes = (
        F.sum(size).over(
            Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
        )
        - size
    )
    sizes = sample.select(
        "toxic", "doc_id", F.octet_length("text").alias("size")
    ).coalesce(1)
    selected_ids = (
        sizes.withColumn("before", preceding_bytes)
        .where(F.col("before") < max_bytes)
        .select("doc_id")
    )
    return sample.join(F.broadcast(selected_ids), "doc_id")


def count_bigrams(sample: DataFrame) -> DataFrame:
    """Count each bigram's document frequency per class, so that repetition within a text adds no weight."""

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = _words(batch["text"])
            contexts = _context_hashes(words)
            unique_idx = np.unique(
                _bigram_keys(contexts, words.hashes) + words.owners.view(np.uint64),
                return_index=True,
            )[1]
            yield {
                "context": contexts[unique_idx].view(np.int64),
                "word": words.hashes[unique_idx].view(np.int64),
                "is_toxic": batch["toxic"].take(words.owners[unique_idx]),
            }

    bigrams = map_batches(
        sample, "context long, word long, is_toxic boolean", extract_bigrams
    )
    return bigrams.groupBy("context", "word").agg(
        F.count_if("is_toxic").alias("toxic"),
        F.count_if(~F.col("is_toxic")).alias("ordinary"),
    )


class BigramModels(NamedTuple):
    """Probability tables for both models, with one column per class: ``toxic`` and ``ordinary``.

    P(word | context) is looked up in ``pairs``. If the bigram is missing, it is the context's weight in
    ``backoffs`` (default 1) times the word's probability in ``words`` (default ``unseen``).
    """

    pairs: DataFrame
    backoffs: DataFrame
    words: DataFrame
    unseen: dict[str, float]


def _per_class_columns(
    make_column: Callable[[str], Column], prefix: str = ""
) -> list[Column]:
    return [make_column(name).alias(prefix + name) for name in _CLASSES]


def _discounted_count(
    class_name: str, expected_share: Column, prior: MarkerPrior
) -> Column:
    """Return a class's discounted count, given the share of the combined count it would have by chance."""
    count = F.col(class_name)
    total = F.col("toxic") + F.col("ordinary")
    log_odds = (
        math.log(prior.odds)
        + count * math.log(prior.ratio)
        - total * F.log1p(expected_share * (prior.ratio - 1))
    )
    return F.greatest(count - 1, F.lit(0)) * (1 + F.tanh(log_odds / 2)) / 2


def fit_kneser_ney(counts: DataFrame) -> BigramModels | None:
    """Apply Kneser-Ney smoothing to the output of :func:`count_bigrams`. Return None if either class has no words."""
    unigrams = stage(
        counts.groupBy("word").agg(
            *_per_class_columns(lambda name: F.count_if(F.col(name) > 0))
        )
    )
    totals = unigrams.agg(*_per_class_columns(F.sum)).first()
    if not all(totals):
        return None
    is_repeated = F.greatest(*_CLASSES) > 1
    discounted = _per_class_columns(
        lambda name: _discounted_count(
            name, F.lit(totals[name] / sum(totals)), WORD_MARKER_PRIOR
        ),
        "own_",
    )
    unigrams = unigrams.select("*", *discounted, is_repeated.alias("is_repeated"))
    retained = unigrams.agg(
        *_per_class_columns(lambda name: F.sum(f"own_{name}"))
    ).first()
    # The shared counts are the mass discounted from both classes, plus one pseudocount for all unseen words.
    unseen = {
        name: (1 - retained[name] / totals[name]) / (sum(totals) - sum(retained) + 1)
        for name in _CLASSES
    }
    shared_count = sum(F.col(name) - F.col(f"own_{name}") for name in _CLASSES)
    interpolated = _per_class_columns(
        lambda name: F.col(f"own_{name}") / totals[name] + unseen[name] * shared_count
    )
    unigrams = unigrams.select("word", "is_repeated", *interpolated)

    def discounted_probability(name: str) -> Column:
        expected_share = F.col(f"after_{name}") / (
            F.col("after_toxic") + F.col("after_ordinary")
        )
        return _discounted_count(name, expected_share, BIGRAM_MARKER_PRIOR) / (
            F.col(f"after_{name}") + CONTEXT_STRENGTH
        )

    # A count of 1 is discounted to zero, so the backoff alone gives the exact probability of such a bigram.
    context_totals = counts.groupBy("context").agg(*_per_class_columns(F.sum, "after_"))
    bigrams = lookup_join(counts.where(is_repeated), context_totals, ["context"])
    bigrams = stage(
        bigrams.select(
            "context", "word", *_per_class_columns(discounted_probability, "own_")
        )
    )
    backoffs = bigrams.groupBy("context").agg(
        *_per_class_columns(lambda name: 1 - F.sum(f"own_{name}"))
    )
    bigrams = lookup_join(
        bigrams,
        backoffs.select("context", *_per_class_columns(F.col, "rest_")),
        ["context"],
    )
    interpolated = _per_class_columns(
        lambda name: F.col(f"own_{name}") + F.col(f"rest_{name}") * F.col(name)
    )
    bigrams = lookup_join(bigrams, unigrams, ["word"]).select(
        "context", "word", *interpolated
    )
    return BigramModels(bigrams, backoffs, unigrams, unseen)


def _compute_log_ratios(models: BigramModels | None) -> ToxicityModel:
    """Collect the log ratios needed for scoring. A word with only shared counts has the same ratio as an unseen one."""
    if models is None:
        empty_table = np.zeros(0, np.uint64), np.zeros(0)
        return ToxicityModel(empty_table, empty_table, empty_table, 0.0)

    def collect_log_ratios(df: DataFrame, *keys: str) -> list[np.ndarray]:
        *hashes, log_ratios = (
            df.select(*keys, F.log(F.col("toxic") / F.col("ordinary")))
            .toArrow()
            .columns
        )
        return [
            *(column.to_numpy().view(np.uint64) for column in hashes),
            log_ratios.to_numpy(),
        ]

    context_hashes, word_hashes, log_ratios = collect_log_ratios(
        models.pairs, "context", "word"
    )
    return ToxicityModel(
        pairs=(_bigram_keys(context_hashes, word_hashes), log_ratios),
        backoffs=tuple(collect_log_ratios(models.backoffs, "context")),
        words=tuple(collect_log_ratios(models.words.where("is_repeated"), "word")),
        shared=math.log(models.unseen["toxic"] / models.unseen["ordinary"]),
    )


def _calibrate(
    smoothed_margins: np.ndarray, is_toxic: np.ndarray, toxic_rate: float
) -> tuple[float, float]:
    """Fit a ridge logistic regression of the label on the smoothed margin, reweighted to the original class balance."""
    prior_log_odds = float(np.log(toxic_rate / (1 - toxic_rate)))
    if is_toxic.all() or not is_toxic.any():
        return 0.0, prior_log_odds
    order = np.lexsort([is_toxic, smoothed_margins])
    smoothed_margins = smoothed_margins[order]
    is_toxic = is_toxic[order]
    center = np.median(smoothed_margins[~is_toxic])
    scale = smoothed_margins[is_toxic].mean() - center
    if scale < 1e-9:
        return 0.0, prior_log_odds
    weights = np.where(
        is_toxic, toxic_rate / is_toxic.mean(), (1 - toxic_rate) / (1 - is_toxic.mean())
    )
    features = np.column_stack(
        [(smoothed_margins - center) / scale, np.ones(len(smoothed_margins))]
    )
    ridge = np.diag([0.01, 1e-6])
    coefficients = np.array([0.0, prior_log_odds])
    for _ in range(200):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - is_toxic)) + ridge @ coefficients
        step = np.linalg.solve(
            (features.T * (weights * scores * (1 - scores))) @ features + ridge,
            gradient,
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return float(coefficients[0] / scale), float(
        coefficients[1] - coefficients[0] * center / scale
    )
