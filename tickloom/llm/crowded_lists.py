"""Generate candidate pairs from long posting lists without materializing a row for every pair.

Documents assembled from shared passages contain only frequent shingles, so almost every pair co-occurs in some
posting list even though very few match. Families on long lists are therefore grouped into pages. Each family
probes per-page summaries, and two pages that probe each other form a tile. Within a tile, each pair of the
families involved is compared once using token bitmaps.

A bit that is set for all members of one family and no member of the other implies a token on which every
cross-family pair of members differs. A pair is pruned only if it has too many such bits, so there are no false
negatives. The work within a dense cluster is still quadratic, at a few nanoseconds per pair and bitmap word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import Columns, flatten, map_batches, stage
from tickloom.operators.relational import lookup_join
from tickloom.operators.timeline import Timeline, count_before

# Maximum number of families, and of 64-bit bitmap words, per page.
FAMILIES_PER_PAGE = 512
WORDS_PER_PAGE = 16_384
# Minimum number of bitmap bits per token of a family's largest set.
BITS_PER_TOKEN = 2


def find_bitmap_candidate_pairs(
    postings: DataFrame, families: DataFrame, threshold_pct: int, probe_filter: Column
) -> DataFrame:
    """Return candidate family pairs ``a`` < ``b``.

    The result includes every pair that shares a token in ``postings`` and has matching members.
    ``probe_filter`` tests a posting's ``size`` and ``left`` against a page summary's ``other_size`` and ``other_left``.
    """
    sketches = stage(
        _with_bitmaps(stage(_assign_pages(postings, families, threshold_pct)), families)
    )
    postings = lookup_join(postings, sketches.select("family", "page"), ["family"])
    summaries = postings.groupBy("token", F.col("page").alias("other_page")).agg(
        F.min("size").alias("other_size"), F.max("left").alias("other_left")
    )
    probes = (
        lookup_join(postings, summaries, ["token"])
        .where(probe_filter)
        .select("family", "other_page")
        .distinct()
    )
    tile_key = F.least("page", "other_page"), F.greatest("page", "other_page")
    member = F.struct("family", "page", "slack", "words", "word", "any", "all")
    tiles = (
        lookup_join(probes, sketches, ["family"])
        .groupBy(*tile_key)
        .agg(F.collect_list(member).alias("members"))
    )

    def filter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            if pairs := [
                _filter_tile_pairs(members.values) for members in batch["members"]
            ]:
                yield dict(zip("ab", map(np.concatenate, zip(*pairs))))

    return map_batches(
        tiles.select("members").where(F.size("members") > 1),
        "a long, b long",
        filter_tiles,
    )


def _assign_pages(
    postings: DataFrame, families: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the bitmap length in ``words``, the ``slack`` and the ``page`` of each family in ``postings``.

    Two sets can match only if they differ in no more non-unique tokens than the sum of their slacks.
    Families with the same bitmap length are paged in order of their rarest token, to co-locate dense clusters.
    """
    size = F.col("size")
    members = lookup_join(
        families,
        postings.groupBy("family").agg(F.min("token").alias("rarest")),
        ["family"],
    )
    slack = size * (100 - threshold_pct) / (100 + threshold_pct) - (
        size - F.size("tokens")
    )
    n_words = F.pow(2, F.ceil(F.log2(F.ceil(F.max(size) * BITS_PER_TOKEN / 64)))).cast(
        "long"
    )
    family_stats = stage(
        members.groupBy("family", "rarest").agg(
            F.max(slack).alias("slack"), n_words.alias("words")
        )
    )
    ranked = (
        Timeline.of(family_stats, ["words"], ["rarest", "family"])
        .scan(rank=count_before())
        .rows
    )
    page_number = F.floor(
        F.col("rank")
        * F.greatest(F.lit(1 / FAMILIES_PER_PAGE), F.col("words") / WORDS_PER_PAGE)
    )
    return ranked.select(
        "family", "slack", "words", F.xxhash64("words", page_number).alias("page")
    )


def _with_bitmaps(paged: DataFrame, families: DataFrame) -> DataFrame:
    """Add two sparse token bitmaps per family, indexed by ``word``.

    ``any`` covers the union of the members' tokens, and ``all`` covers a subset of their intersection.
    """
    pivot_tokens = F.when(F.col("doc_id") == F.col("family"), F.col("tokens"))
    token_lists = F.posexplode(F.array(pivot_tokens, "added", "removed")).alias(
        "kind", "listed"
    )
    tokens = (
        lookup_join(families, paged, ["family"])
        .select(*paged.columns, token_lists)
        .withColumn("token", F.explode("listed"))
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("token") % 64).cast("int")
    )
    pivot, added, removed = (
        F.bit_or(F.when(F.col("kind") == kind, bit).otherwise(0)) for kind in range(3)
    )
    per_word = tokens.groupBy(
        *paged.columns, (F.shiftright("token", 6) % F.col("words")).alias("word")
    ).agg(
        pivot.bitwiseOR(added).alias("any"),
        pivot.bitwiseAND(F.bitwise_not(removed)).alias("all"),
    )
    per_family = per_word.groupBy(paged.columns).agg(
        F.collect_list(F.struct("word", "any", "all")).alias("bits")
    )
    return per_family.select(*paged.columns, "bits.word", "bits.any", "bits.all")


def _filter_tile_pairs(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    families, pages, slacks, n_words = (
        members.field(name).to_numpy() for name in ("family", "page", "slack", "words")
    )
    member_indices, word_indices = flatten(members.field("word"))
    # Bitmap lengths are powers of two, so longer bitmaps can be folded down to the shortest length.
    any_bitmaps, all_bitmaps = np.zeros((2, n_words.min(), len(members)), np.uint64)
    for bitmaps, name in [(any_bitmaps, "any"), (all_bitmaps, "all")]:
        np.bitwise_or.at(
            bitmaps,
            (word_indices % n_words.min(), member_indices),
            flatten(members.field(name))[1].view(np.uint64),
        )

    left = np.flatnonzero(pages == pages.min())
    right = np.flatnonzero(pages == pages.max())
    min_distances = np.zeros((len(left), len(right)), np.int32)
    for in_all, in_none in zip(all_bitmaps, ~any_bitmaps):
        min_distances += np.bitwise_count(
            in_all[left, None] & in_none[right] | in_none[left, None] & in_all[right]
        )
    rows, columns = np.nonzero(
        min_distances <= slacks[left, None] + slacks[right] + 1e-6
    )
    a = families[left[rows]]
    b = families[right[columns]]
    is_distinct_pair = a < b if pages.min() == pages.max() else a != b
    return np.minimum(a, b)[is_distinct_pair], np.maximum(a, b)[is_distinct_pair]
