"""Language identification using prediction by partial matching (PPM).

A text is assigned the language whose model compresses it best. Each language has a tree of byte contexts
with counts of the bytes that followed them. A byte is encoded in the longest context in the tree. If it
was never seen in that context, an escape is encoded and the model backs off to the next shorter one,
ending at a uniform distribution. Escapes use method C with exclusions (Moffat, "Implementing the PPM
Data Compression Scheme", 1990): the escape count is the number of distinct bytes seen in the context,
and those bytes are excluded from the shorter context.

The counts are frozen after fitting. A byte's code length then depends only on the n-gram ending at that
byte, so each distinct n-gram in a batch of texts is looked up once per tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.arrays import sizes_to_offsets, run_starts
from tickloom.llm.frames import (
    Columns,
    WorkerCache,
    add_columns,
    arrow_schema,
    map_batches,
    stage,
    text_bytes,
    to_batch,
)
from tickloom.llm.texts import TextBuffer
from tickloom.operators.relational import lookup_join, top_n_per_key
from tickloom.sources.scratch import scratch_scope

UNDETERMINED = "und"
# Limited because an n-gram and its text index are packed into 64 bits.
MAX_ORDER = 4

_TEXT_BITS = 64 - 8 * (MAX_ORDER + 1)
_GRAMS_PER_BLOCK = 1 << 20
_MODEL_SCHEMA = "order int, lang string, gram long, n long"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double, runner_up string, margin double"


@dataclass(frozen=True)
class LanguageModel:
    """Each language's distinct n-grams of ``order`` + 1 bytes, as big-endian integers, and their counts."""

    order: int
    counts: dict[str, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, order: int, table: pa.Table) -> LanguageModel:
        """Build a model from a table of counts ``n`` keyed by ``lang`` and ``gram``."""
        by_lang = {
            lang: table.filter(pc.field("lang") == lang)
            for lang in sorted(table["lang"].unique().to_pylist())
        }
        return cls(
            order,
            {
                lang: (rows["gram"].to_numpy(), rows["n"].to_numpy())
                for lang, rows in by_lang.items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        table = spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow()
        return cls.of(pc.max(table["order"]).as_py() or 0, table)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the counts to a new Parquet directory, so later loads of a corpus are scored with the same model."""
        schema = arrow_schema(_MODEL_SCHEMA)
        lang_columns = (
            {
                "order": pa.repeat(self.order, len(counts)),
                "lang": pa.repeat(lang, len(counts)),
                "gram": ngrams,
                "n": counts,
            }
            for lang, (ngrams, counts) in self.counts.items()
        )
        table = pa.Table.from_batches(
            [to_batch(columns, schema) for columns in lang_columns], schema
        )
        spark.createDataFrame(table, _MODEL_SCHEMA).write.parquet(path)


def _pad_text(order: int) -> Column:
    """Prepend ``order`` spaces to the text so that its first bytes also have a full context."""
    return F.concat(F.lit(b" " * order), text_bytes()).alias("text")


def _iter_ngram_counts(
    padded_texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (n-grams, text indices, counts) for each block of bytes, sorted by n-gram."""
    texts = TextBuffer(padded_texts)
    offsets = sizes_to_offsets(np.diff(texts.bounds) - order)
    for block_start in range(0, offsets[-1], _GRAMS_PER_BLOCK):
        sizes = np.diff(offsets.clip(block_start, block_start + _GRAMS_PER_BLOCK))
        text_indices = np.repeat(np.arange(len(texts)), sizes)
        ngrams = (
            texts.octets[
                np.arange(block_start, block_start + len(text_indices))
                + order * text_indices
            ].byteswap()
            >> 56 - 8 * order
        )
        packed = np.sort(ngrams << _TEXT_BITS | text_indices.view(np.uint64))
        starts = run_starts(packed)
        distinct = packed[starts]
        counts = np.diff(starts, append=len(packed))
        yield (distinct >> _TEXT_BITS).view(np.int64), distinct.view(np.int64) & (
            1 << _TEXT_BITS
        ) - 1, counts


class _ContextLevel(NamedTuple):
    """Code lengths for the contexts of one length: bits per observed n-gram and escape bits per context."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (1 << 8 * length) - 1


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` present in ``sorted_keys``, and the indices of those matches."""
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    found = sorted_keys[indices] == keys
    return found, indices[found]


class ContextTree:
    """PPM context tree for one language, stored by level. A context's parent is the context minus its first byte."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        # The root's parent is the uniform distribution: a context with a count of 1 for every byte and no escape.
        parent_ngrams = np.arange(256)
        parent_counts = np.ones(256)
        parent_totals = np.full(256, 256.0)
        for length in range(order + 1):
            level_ngrams, inverse = np.unique(
                _ngram_suffix(ngrams, length + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            context_starts = run_starts(level_ngrams >> 8)
            n_distinct = np.diff(context_starts, append=len(level_ngrams))
            escape_counts = np.where(n_distinct < 256, n_distinct, 0)
            totals = np.add.reduceat(level_counts, context_starts) + escape_counts
            # A context's bytes are a subset of its parent's. Excluding them from the parent shortens all remaining
            # codes by the same amount, so that amount is subtracted from the escape's code length instead.
            parent_indices = np.searchsorted(
                parent_ngrams, _ngram_suffix(level_ngrams, max(length, 1))
            )
            remaining_mass = (
                1
                - np.add.reduceat(parent_counts[parent_indices], context_starts)
                / parent_totals[parent_indices[context_starts]]
            )
            escape_bits = np.log2(
                np.where(
                    escape_counts > 0,
                    totals * remaining_mass / np.maximum(escape_counts, 1),
                    1,
                )
            )
            parent_ngrams = level_ngrams
            parent_counts = level_counts
            parent_totals = np.repeat(totals, n_distinct)
            self._levels.append(
                _ContextLevel(
                    level_ngrams,
                    np.log2(parent_totals / level_counts),
                    level_ngrams[context_starts] >> 8,
                    escape_bits,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _ngram_suffix(ngrams[pending], length + 1)
            is_seen, indices = _find(level.grams, suffixes)
            bits[pending[is_seen]] += level.bits[indices]
            pending = pending[~is_seen]
            has_context, indices = _find(level.contexts, suffixes[~is_seen] >> 8)
            bits[pending[has_context]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


def compute_code_lengths(
    padded_texts: pa.Array, trees: list[ContextTree], order: int
) -> np.ndarray:
    """Return code lengths in bits, with one row per tree and one column per text."""
    code_lengths = np.zeros((len(trees), len(padded_texts)))
    for ngrams, text_indices, counts in _iter_ngram_counts(padded_texts, order):
        starts = run_starts(ngrams)
        texts_per_ngram = np.diff(starts, append=len(ngrams))
        for total, tree in zip(code_lengths, trees):
            total += np.bincount(
                text_indices,
                np.repeat(tree.bits(ngrams[starts]), texts_per_ngram) * counts,
                len(padded_texts),
            )
    return code_lengths


def fit_language_model(
    docs: DataFrame, order: int = 4, max_texts: int = 1000, max_bytes: int = 8 << 20
) -> LanguageModel:
    """Fit n-gram counts for each ``lang`` on a bounded sample of its distinct, untruncated ``text`` values.

    Texts are sampled in hash order until a language reaches ``max_texts`` or its equal share of ``max_bytes``.
    A text longer than that share would dominate the sample, so it is skipped; if all of a language's sampled
    texts are too long, the shortest is used. The model, which is broadcast, has at most one entry per byte
    of the sample. Duplicate texts count once. Rows without a language or a text are ignored, as are all
    other columns; if no rows remain, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for language in batch["lang"].unique():
                for ngrams, _, counts in _iter_ngram_counts(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                ):
                    starts = run_starts(ngrams)
                    totals = np.add.reduceat(counts, starts)
                    yield {
                        "lang": pa.repeat(language, len(starts)),
                        "gram": ngrams[starts],
                        "n": totals,
                    }

    with scratch_scope():
        sample = _sample_training_texts(docs, max_texts, max_bytes).select(
            "lang", _pad_text(order)
        )
        partial_counts = map_batches(
            sample, "lang string, gram long, n long", count_ngrams
        )
        return LanguageModel.of(
            order,
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow(),
        )


def _sample_training_texts(
    docs: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    key_cols = ["lang", "hash"]
    texts = docs.select(
        F.col("lang").cast("string").alias("lang"),
        "text",
        F.xxhash64("text").alias("hash"),
    )
    texts = texts.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    sizes = stage(
        texts.groupBy(key_cols).agg(F.max(F.octet_length("text")).alias("size"))
    )
    lang_counts = stage(sizes.groupBy("lang").count())
    # Hashes are uniform, so prefiltering finds a language's lowest ones without shuffling all its texts to one task.
    is_low_hash = (F.col("hash") / 2.0**64 + 0.5) * F.col(
        "count"
    ) < 1.25 * max_texts + 50
    candidates = top_n_per_key(
        lookup_join(sizes, lang_counts, ["lang"]).where(is_low_hash),
        ["lang"],
        [F.asc("hash")],
        max_texts,
        "rank",
    )
    bytes_per_lang = max_bytes / max(lang_counts.count(), 1)
    min_size = F.min("size").over(Window.partitionBy("lang"))
    candidates = candidates.withColumn(
        "fits", F.col("size") <= F.greatest(min_size, F.lit(bytes_per_lang))
    ).where("fits")
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("rank")
    ) - F.col("size")
    sampled_keys = stage(
        candidates.withColumn("before", preceding_bytes)
        .where(F.col("before") < bytes_per_lang)
        .select(key_cols)
    )
    return (
        texts.join(sampled_keys, key_cols, "left_semi")
        .select("lang", "text")
        .distinct()
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language whose model encodes ``text`` in the fewest bits, and its ``bits_per_byte``.

    ``score`` is that language's posterior probability under a uniform prior. It is close to 1 for any long
    text, so filter on ``margin`` instead: the extra bits per byte that the ``runner_up`` needs, which is low
    for mixed-language text of any length. ``runner_up`` and ``margin`` are null for a single-language model.

    Ties go to the language that sorts first. A text that is null, empty or has no letters is ``UNDETERMINED``,
    with a score of 0 and nulls in the other added columns; so is every text if the model has no languages.

    Only ``text`` is read, without truncation; very long texts are processed in blocks. Rows are scored
    independently, so duplicate rows and null ids are preserved, and empty input produces empty output.
    Input columns with the same names as the added ones are replaced; all others pass through.
    """
    defaults = {
        field.name: F.lit(None).cast(field.dataType)
        for field in StructType.fromDDL(_PREDICTION_SCHEMA)
    }
    defaults |= {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
    if not model.counts:
        return docs.withColumns(defaults)
    order, languages = model.order, list(model.counts)
    trees = WorkerCache(
        docs.sparkSession,
        model.counts,
        lambda counts: [ContextTree(*counts[lang], order) for lang in counts],
    )

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        code_lengths = compute_code_lengths(batch["text"], trees.get(), order)
        sizes = np.maximum(pc.binary_length(batch["text"]).to_numpy() - order, 1)
        top_two = code_lengths.argsort(axis=0, kind="stable")[:2]
        bits = np.take_along_axis(code_lengths, top_two, 0)
        labels = pa.array(languages, pa.string())
        no_runner_up = top_two[0] == top_two[-1]
        return {
            "lang_pred": labels.take(top_two[0]),
            "score": 1 / np.exp2(bits[0] - code_lengths).sum(axis=0),
            "bits_per_byte": bits[0] / sizes,
            "runner_up": labels.take(pa.array(top_two[-1], mask=no_runner_up)),
            "margin": pa.array((bits[-1] - bits[0]) / sizes, mask=no_runner_up),
        }

    predictions = add_columns(
        docs, [_pad_text(order)], _PREDICTION_SCHEMA, predict_batch
    )
    has_letter = F.col("text").rlike(r"\p{L}")
    return predictions.withColumns(
        {
            name: F.when(has_letter, F.col(name)).otherwise(defaults[name])
            for name in defaults
        }
    )
