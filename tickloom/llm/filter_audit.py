"""Audit filter interactions: what each filter removes in every ordering, and what it alone removes.

All metrics derive from document counts per part and failure bitmask (the combination of filters that a
document fails). A streaming job maintains these counters by reading the corpus files in micro-batches,
so later runs process only new files.

The duplicate filter depends on other documents: a document is a duplicate if one with a lower id has the
same text. State keyed by text digest tracks the original, the document with the lowest id so far. When a
lower id arrives, the previous original's mask is retracted from its part's counters and re-added as a
duplicate. The counters are therefore correct after every batch, regardless of file arrival order.

Per-document masks are also persisted, so the audit can list the documents behind its counts and
recompute the counts with updated labels without rereading any text.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Mapping
from contextlib import ExitStack
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.frames import stage
from tickloom.operators.relational import evaluate_once, top_n_per_key
from tickloom.sources.folders import Folder
from tickloom.sources.keyed_table import REVISION, merge_by_aggregation
from tickloom.sources.scratch import create_scratch_dir
from tickloom.streaming.job import BatchJob, JobSettings

# The report has one row per step of every permutation, so its size is factorial in the number of filters.
MAX_FILTERS = 6

# Grouping keys of the counters table.
_GROUP_KEYS = ("part", "mask", "good", "toxic")
_COUNTERS_SCHEMA = "part string, mask int, good boolean, toxic boolean, n bigint"
_MASKS_SCHEMA = f"digest binary, doc_id bigint, {_COUNTERS_SCHEMA}"
_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, own: int, prior: int>>"


def standard_filters() -> dict[str, Column]:
    """Return the failure conditions of four common filters, defined on the ``text`` and ``words`` columns."""
    text = F.col("text")
    n_words = F.size("words").cast("long")
    return {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct("words")).cast("long") < 80 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 10 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


class FilterAuditJob(BatchJob):
    """Count documents (doc_id, text and the ``part`` column) by failure mask in the Parquet table at ``path``.

    ``filters`` maps a letter to a failure condition. ``copy_filter`` is the letter of the duplicate filter,
    which fails a document if one with a lower ``doc_id`` has the same text, in any part and whether or not
    that document is removed. ``labels`` (doc_id, quality, toxic) are read once, when the job is constructed.
    A home directory is tied to one set of filters and one ``part`` column. Starting with a different
    configuration raises an error, because its masks would be incompatible with the existing counters.

    Texts are read in full, regardless of length, and compared by SHA-256. Only the digests are shuffled, and
    large duplicate groups are reduced map-side. A null text or part is treated as an empty string, and a
    null condition does not count as a failure. Repeated rows are each counted, and all rows tied for a text's
    lowest id are originals. Rows with a null id are excluded from duplicate detection. A document is good or
    toxic if any corresponding label is 1. Other columns are ignored, and an empty table yields an empty report.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labels: DataFrame,
        settings: JobSettings,
        files_per_batch: int,
        filters: Mapping[str, Column] | None = None,
        copy_filter: str = "E",
        part: str = "lang",
    ):
        super().__init__(spark, settings)
        self.path = path
        self.files_per_batch = files_per_batch
        self.filters = standard_filters() if filters is None else filters
        self.letters = "".join([*self.filters, copy_filter])
        if (
            not len(set(self.letters))
            == len(self.letters)
            == len(self.filters) + 1
            <= MAX_FILTERS
        ):
            raise ValueError(
                f"expected at most {MAX_FILTERS} filters, each named by a letter of its own"
            )
        self.part = part
        self.labels = stage(_aggregate_label_flags(labels))
        self.masks = self.side_output("masks")
        self.counters = self.state_table(
            "counters", _COUNTERS_SCHEMA, merge_by_aggregation(_GROUP_KEYS, n=F.sum)
        )
        self.originals = self.state_table("originals", _MASKS_SCHEMA, _sum_counts)

    def open(self, resources: ExitStack) -> None:
        definition_dir = self.side_output("definition")
        fingerprint = self._definition()
        if definition_dir.names() not in ([], [fingerprint]):
            raise ValueError(
                f"the audit at {self.settings.home} counts other filters or parts; use a new home"
            )
        (definition_dir / fingerprint).create()
        super().open(resources)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.spark.read.parquet(self.path).schema)
        # With the default maxFileAge, the source would skip files much older than the newest one it has seen.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        if not Folder(self.spark, self.path).is_file():
            return reader.parquet(self.path)
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        parent, _, name = self.path.rpartition("/")
        return reader.parquet(f"{parent or '.'}/{{{name}}}")

    def process(self, batch: DataFrame, label: str) -> None:
        self.masks.write_once(label, self._masks(batch))
        docs = (self.masks / label).read(_MASKS_SCHEMA)
        changes = self.originals.rows_of(
            self.originals.upsert(self._changes_of_original(docs), label)
        )

        def to_counter_deltas(
            df: DataFrame, is_duplicate: Column, n: Column
        ) -> DataFrame:
            return df.withColumns({"mask": self._mask_if(is_duplicate), "n": n}).select(
                *_GROUP_KEYS, "n"
            )

        # Count every document with an id as a duplicate, then adjust for new and retracted originals.
        inserts = to_counter_deltas(docs, F.col("doc_id").isNotNull(), F.col("n"))
        adjustments = to_counter_deltas(changes, F.lit(False), F.col("n")).union(
            to_counter_deltas(changes, F.lit(True), -F.col("n"))
        )
        self.counters.upsert(inserts.union(adjustments), label)

    def mask_counts(self) -> DataFrame:
        """Return document counts (``n``) by part, label flags and mask. Mask bit i corresponds to ``letters[i]``."""
        return self.counters.read().where(F.col("n") != 0).drop(REVISION)

    def report(self) -> DataFrame:
        """Return the :func:`compute_filter_interactions` report for all files processed so far."""
        return compute_filter_interactions(self.mask_counts(), self.letters)

    def report_under(self, labels: DataFrame) -> DataFrame:
        """Recompute the :meth:`report` of a completed run using the given ``labels``.

        Labels often arrive after their documents, and the counters reflect only those known at ingestion.
        """
        docs = _join_label_flags(
            self._final_masks().drop("good", "toxic"), _aggregate_label_flags(labels)
        )
        return compute_filter_interactions(
            docs.groupBy(*_GROUP_KEYS).agg(F.sum("n").alias("n")), self.letters
        )

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``part``, ``failed`` (filter letters) and ``kept`` for each row of a completed run."""
        mask = F.col("mask")
        failed_letters = [
            F.when(mask.bitwiseAND(1 << bit) != 0, letter)
            for bit, letter in enumerate(self.letters)
        ]
        failed = F.concat_ws("", *failed_letters).alias("failed")
        return self._final_masks().select(
            "doc_id", "part", failed, (mask == 0).alias("kept")
        )

    def _final_masks(self) -> DataFrame:
        """Return the masks with duplicates flagged. The join key includes the id to avoid skew from duplicates."""
        join_keys = ["digest", "doc_id"]
        originals = (
            self.originals.read()
            .select(join_keys)
            .distinct()
            .withColumn("is_original", F.lit(True))
        )
        is_duplicate = F.col("doc_id").isNotNull() & F.col("is_original").isNull()
        return (
            self.masks.read(_MASKS_SCHEMA)
            .join(originals, join_keys, "left")
            .withColumn("mask", self._mask_if(is_duplicate))
        )

    def _mask_if(self, is_duplicate: Column) -> Column:
        return F.col("mask") + is_duplicate.cast("int") * (1 << len(self.filters))

    def _definition(self) -> str:
        """Return a fingerprint of the filter letters, part column and filter conditions."""
        # Strip lambda variable suffixes, which PySpark regenerates each time a condition is built.
        conditions = [
            re.sub(r"\b([xyz])_\d+\b", r"\1", str(condition))
            for condition in self.filters.values()
        ]
        return hashlib.sha256(
            json.dumps([self.letters, self.part, *conditions]).encode()
        ).hexdigest()

    def _masks(self, batch: DataFrame) -> DataFrame:
        texts = batch.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col(self.part).cast("string"), F.lit("")).alias("part"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        tokenised = evaluate_once(
            texts, "words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
        )
        bits = [
            F.when(condition, 1 << bit).otherwise(0)
            for bit, condition in enumerate(self.filters.values())
        ]
        digest = F.unhex(F.sha2("text", 256))
        masks = tokenised.select(
            "doc_id", "part", sum(bits, F.lit(0)).alias("mask"), digest.alias("digest")
        )
        return _join_label_flags(masks, self.labels).withColumn(
            "n", F.lit(1).cast("long")
        )

    def _changes_of_original(self, docs: DataFrame) -> DataFrame:
        """Return the batch's new originals, plus retractions (negative ``n``) for the originals they replace."""
        existing = self.originals.read(keys=docs.select("digest")).drop(REVISION)
        join_keys = ["digest", "doc_id"]
        min_ids = (
            docs.select(join_keys)
            .union(existing.select(join_keys))
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        retractions = existing.join(min_ids, join_keys, "left_anti").withColumn(
            "n", -F.col("n")
        )
        return docs.join(min_ids, join_keys, "left_semi").unionByName(retractions)


def _aggregate_label_flags(labels: DataFrame) -> DataFrame:
    flag_to_label = {"good": "quality", "toxic": "toxic"}
    flag_aggs = [
        F.bool_or(F.col(label).cast("int") == 1).alias(flag)
        for flag, label in flag_to_label.items()
    ]
    return labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*flag_aggs)


def _join_label_flags(docs: DataFrame, flags: DataFrame) -> DataFrame:
    return docs.join(flags, "doc_id", "left").fillna(False, ["good", "toxic"])


def _sum_counts(originals: DataFrame) -> DataFrame:
    return merge_by_aggregation(["digest", "doc_id", *_GROUP_KEYS], n=F.sum)(
        originals
    ).where(F.col("n") != 0)


def compute_filter_interactions(mask_counts: DataFrame, letters: str) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``kept`` counts documents remaining after the step, and ``removed`` those that it drops. ``redundant``
    counts those that fail its filter but were removed earlier, and ``unique_fails`` those that fail only its
    filter. ``good_lost`` and ``toxic_lost`` count the removed documents with each label. ``shapley`` is the
    filter's total removals across all orderings. A document that fails k filters is removed by each of them
    in 1/k of the orderings, so this total needs no second pass.
    """

    def to_bitmask(filter_letters: str) -> int:
        return sum(1 << letters.index(letter) for letter in filter_letters)

    steps = [
        {
            "filter_order": order,
            "step": i + 1,
            "own": to_bitmask(letter),
            "prior": to_bitmask(order[:i]),
        }
        for order in map("".join, permutations(letters))
        for i, letter in enumerate(order)
    ]
    # Use a single JSON literal to avoid building thousands of expressions.
    steps_array = F.from_json(F.lit(json.dumps(steps)), _STEPS_SCHEMA)
    mask, n = F.col("mask"), F.col("n")
    fails_current, fails_prior = (
        mask.bitwiseAND(F.col(name)) != 0 for name in ("own", "prior")
    )
    is_removed = fails_current & ~fails_prior
    orders_per_filter = F.call_function(
        "div", F.lit(math.factorial(len(letters))), F.bit_count(mask)
    )
    counts = {
        "kept": F.when(~fails_current & ~fails_prior, n),
        "removed": F.when(is_removed, n),
        "redundant": F.when(fails_current & fails_prior, n),
        "unique_fails": F.when(mask == F.col("own"), n),
        "good_lost": F.when(is_removed & F.col("good"), n),
        "toxic_lost": F.when(is_removed & F.col("toxic"), n),
        "shapley": F.when(fails_current, n * orders_per_filter),
    }
    totals = [F.sum(count.otherwise(0)).alias(name) for name, count in counts.items()]
    return (
        mask_counts.select("*", F.inline(steps_array))
        .groupBy("part", "filter_order", "step")
        .agg(*totals)
    )


def find_min_cost_orders(report: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the ``filter_order`` with the lowest ``cost`` for each ``part``, breaking ties alphabetically.

    All orderings keep the same documents. ``costs`` maps a filter's letter to its cost per input document
    (default 1). This accounts for overlap between filters, which sorting by rejections per unit cost would miss.
    """
    letter = F.substring("filter_order", F.col("step"), 1)
    unit_cost = F.coalesce(
        *(F.when(letter == name, float(cost)) for name, cost in costs.items()),
        F.lit(1.0),
    )
    totals = report.groupBy("part", "filter_order").agg(
        F.sum(unit_cost * (F.col("kept") + F.col("removed"))).alias("cost")
    )
    return top_n_per_key(
        totals, ["part"], [F.asc("cost"), F.asc("filter_order")], 1, "rank"
    ).drop("rank")


def audit_filters(
    spark: SparkSession,
    path: str,
    labels: DataFrame,
    home: str | None = None,
    batches: int = 4,
    **options,
) -> DataFrame:
    """Run a :class:`FilterAuditJob` over the table at ``path`` and return its report.

    Reusing the ``home`` of an earlier call processes only the files added since then. Each micro-batch
    scans the state once (about 50 bytes per distinct text), so the corpus is split into roughly
    ``batches`` micro-batches regardless of its size, instead of using a fixed batch size.
    """
    files_per_batch = max(
        1, math.ceil(len(spark.read.parquet(path).inputFiles()) / batches)
    )
    settings = JobSettings(home or create_scratch_dir(spark, "audit"), drain=True)
    return (
        FilterAuditJob(spark, path, labels, settings, files_per_batch, **options)
        .run()
        .report()
    )
