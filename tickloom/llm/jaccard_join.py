"""An exact Jaccard self-join on word shingles that skips work through relations between sets.

It follows the two ideas of Wang et al., "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017), as DataFrame joins:

* Index-level skipping. The inverted lists of the sets' prefixes are cut into blocks by set size and
  position. A probe is tested against a block's summary, and meets its entries only if one could pass.
  On long lists whole blocks meet, in tiles that a bitmap bound screens (``crowded_lists``).
* Answer-level skipping. Highly similar sets form a family around a pivot and are kept as their
  differences from it. The index holds families, not sets. The overlap of two pivots is computed once,
  and their members' overlaps are derived from it by adding the effect of the differences.

A crowd of near copies is thus a few families, and costs about as much as that many documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import lowest_reachable
from tickloom.llm.crowded_lists import find_bitmap_candidate_pairs
from tickloom.llm.frames import (
    Columns,
    flatten,
    map_batches,
    deduplicate_by_key,
    stage,
    stage_result,
)
from tickloom.llm.shingle_sets import find_shared_shingles
from tickloom.operators.components import connected_components
from tickloom.operators.relational import evaluate_once, lookup_join

# A set follows a pivot within this Jaccard distance; those left over try once more with another.
FAMILY_RADIUS = 0.55
# A page of a family holds about this many members, and this many tokens of differences.
MEMBERS_PER_PAGE = 500
TOKENS_PER_PAGE = 250_000
# The pairs of a list with more families than this are screened in tiles before they become rows.
MAX_SHORT_POSTING_LIST = 32

_MATRIX_COLUMNS = 4096
_TILE_FIELDS = (("pivot", "tokens"), ("page", "members"))


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets link if their overlap is at least ``percent`` per cent of their union."""

    percent: int = 75

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 per cent")

    def links(self, overlap, size, other_size):
        """For columns or arrays alike."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def least_overlap(self, size: Column) -> Column:
        return F.ceil(size * self.percent / 100)


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id that links lead to.

    A document's set is its distinct shingles of ``width`` words, with A to Z lower-cased and words
    separated by ASCII white space. A shorter text is one shingle. A null or blank text has the empty
    set and links with nothing. A very long text counts whole; a task holds it and the hashes of the
    shingles that it shares with others. Links between sets that are already known to be connected are
    not looked for, which changes no component.

    Rows without ``doc_id`` are left out; of rows that share one, the greatest text counts. Other
    columns are ignored. An empty table gives an empty one.
    """

    def build() -> DataFrame:
        members, families = _build_membership_and_families(docs, width, similarity)
        links = _join_families(families, similarity, spanning=True)
        roots = connected_components(links).withColumnRenamed("node", "stand_in")
        rooted = lookup_join(
            families.select("doc_id", "stand_in"), roots, ["stand_in"], "left"
        )
        rooted = rooted.select(
            F.col("doc_id").alias("representative"),
            F.coalesce("root", "stand_in").alias("root"),
        )
        lowest = rooted.groupBy("root").agg(F.min("representative").alias("lowest"))
        labelled = lookup_join(
            members, lookup_join(rooted, lowest, ["root"]), ["representative"], "left"
        )
        return labelled.select(
            "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")
        )

    similarity = JaccardThreshold(percent)
    return stage_result(docs.sparkSession, build)


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Every link, for sets and odd rows as in ``near_duplicate_groups``.

    Returns the membership (``doc_id``, ``n_shingles``, ``representative``), in which documents with
    the same set share a representative, and the links (``a`` < ``b``, ``jaccard``) between representatives.
    """
    similarity = JaccardThreshold(percent)
    members, families = _build_membership_and_families(docs, width, similarity)
    return members, _join_families(families, similarity, spanning=False)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep, with all its columns, the document with the lowest id of each of the ``near_duplicate_groups``."""
    copies = find_near_duplicate_groups(docs, width, percent).where(
        F.col("doc_id") != F.col("component_id")
    )
    return deduplicate_by_key(docs, "doc_id", "text")[0].join(
        copies.select("doc_id"), "doc_id", "left_anti"
    )


def _build_membership_and_families(
    docs: DataFrame, width: int, similarity: JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """The membership of documents in classes of equal sets, and the families of the classes that can link."""
    docs, n_bytes = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    size, shared = F.col("size"), F.size("tokens")
    can_link = (size > 0) & (shared >= similarity.least_overlap(size))
    fingerprint = F.concat_ws(":", F.xxhash64("tokens"), F.xxhash64("size", "tokens"))
    sets = find_shared_shingles(docs, n_bytes, width).withColumns(
        {
            "tokens": F.when(can_link, F.col("tokens")),
            "fingerprint": F.when(can_link & (shared == size), fingerprint),
        }
    )
    sets = stage(sets)

    printed = sets.where(F.col("fingerprint").isNotNull()).select(
        "doc_id", "fingerprint"
    )
    lowest = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("representative"))
    copies = lookup_join(printed, lowest, ["fingerprint"]).where(
        F.col("doc_id") != F.col("representative")
    )
    copies = stage(copies.drop("fingerprint"))
    members = sets.join(copies, "doc_id", "left").select(
        "doc_id",
        size.alias("n_shingles"),
        F.coalesce("representative", "doc_id").alias("representative"),
    )

    distinct = sets.where(F.col("tokens").isNotNull()).join(
        copies, "doc_id", "left_anti"
    )
    first = stage(_assign_pivots(distinct, similarity, attempt=0))
    second = stage(_assign_pivots(first.where("alone"), similarity, attempt=1))
    return members, first.where(~F.col("alone")).unionByName(second)


def _intersection_size(tokens: str, other: str) -> Column:
    return F.size(F.array_intersect(tokens, other)).cast("long")


def _jaccard_distance(overlap: Column, size: Column, other_size: Column) -> Column:
    return 1 - overlap / (size + other_size - overlap)


def _assign_pivots(
    sets: DataFrame, similarity: JaccardThreshold, attempt: int
) -> DataFrame:
    """Describe each set by what it has ``added`` to and ``removed`` from the pivot of its ``family``.

    Sets with the same two min-hashes are offered the one with the fewest shingles of its own as their
    pivot. A set too far from that is ``alone``, a family by itself. In the graph of links, a set
    that links with its pivot has that as its ``stand_in``.
    """
    hashes = F.transform("tokens", lambda token: F.xxhash64(token, F.lit(attempt)))
    signed = sets.select(
        "doc_id",
        "size",
        "tokens",
        F.xxhash64(F.array_min(hashes), F.array_max(hashes)).alias("sign"),
    )
    purity = F.struct((F.col("size") - F.size("tokens")).alias("own"), "doc_id")
    pivots = signed.groupBy("sign").agg(
        F.min_by(F.struct("doc_id", "size", "tokens"), purity).alias("pivot")
    )
    offered = evaluate_once(
        lookup_join(signed, pivots, ["sign"]),
        "overlap",
        _intersection_size("tokens", "pivot.tokens"),
    )

    compared = F.col("overlap"), F.col("size"), F.col("pivot.size")
    is_other = F.col("doc_id") != F.col("pivot.doc_id")
    follows = is_other & (_jaccard_distance(*compared) <= FAMILY_RADIUS)
    own = F.col("doc_id")
    pivot = F.col("pivot.doc_id")
    nothing = F.array().cast("array<long>")
    return offered.select(
        "doc_id",
        "size",
        "tokens",
        (is_other & ~follows).alias("alone"),
        F.when(follows, pivot).otherwise(own).alias("family"),
        F.when(follows & similarity.links(*compared), pivot)
        .otherwise(own)
        .alias("stand_in"),
        F.when(follows, _jaccard_distance(*compared)).otherwise(0.0).alias("distance"),
        F.when(follows, F.array_except("tokens", "pivot.tokens"))
        .otherwise(nothing)
        .alias("added"),
        F.when(follows, F.array_except("pivot.tokens", "tokens"))
        .otherwise(nothing)
        .alias("removed"),
    )


def _find_candidate_family_pairs(
    families: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """The pairs of families ``a`` < ``b`` in which some members' prefixes meet early enough to link.

    If a token is the first that two sets share, their overlap is at most what either has ``left`` from
    there on. A family's entry has its members' smallest size and most left, so it loses no link.
    """
    prefix = F.slice(
        "tokens",
        1,
        (F.size("tokens") - similarity.least_overlap(F.col("size")) + 1).cast("int"),
    )
    shared = F.size("tokens").alias("shared")
    listed = families.select(
        "family", "size", shared, F.posexplode(prefix).alias("at", "token")
    )
    entries = listed.groupBy("token", "family").agg(
        F.min("size").alias("size"),
        F.max(F.col("shared") - F.col("at")).cast("long").alias("left"),
    )
    entries = stage(entries)
    long = stage(
        entries.groupBy("token")
        .count()
        .where(F.col("count") > MAX_SHORT_POSTING_LIST)
        .select("token")
    )
    may_link = similarity.links(
        F.least("left", "other_left"), F.col("size"), F.col("other_size")
    )
    pairs = _pairs_from_posting_lists(
        lookup_join(entries, long, ["token"], "left_anti"), may_link
    )
    if not long.isEmpty():
        crowded = lookup_join(entries, long, ["token"], "left_semi")
        pairs = pairs.union(
            find_bitmap_candidate_pairs(crowded, families, similarity.percent, may_link)
        )
    return pairs.distinct()


def _pairs_from_posting_lists(entries: DataFrame, may_link: Column) -> DataFrame:
    # A block spans three per cent in size and a sixty-fourth of the set in position.
    block = F.floor(F.log("size") / 0.03) * 1024 + F.least(
        F.floor(64 * F.col("left") / F.col("size")), F.lit(1023)
    )
    entries = entries.withColumn("block", block)
    blocks = entries.groupBy("token", "block").agg(
        F.min("size").alias("other_size"),
        F.max("left").alias("other_left"),
        F.min("family").alias("a"),
    )
    others = entries.withColumnsRenamed(
        {"size": "other_size", "left": "other_left", "family": "a"}
    )
    promising = (F.col("a") < F.col("family")) & may_link
    probes = (
        lookup_join(entries.drop("block"), blocks, ["token"])
        .where(promising)
        .drop("other_size", "other_left", "a")
    )
    met = lookup_join(probes, others, ["token", "block"]).where(promising)
    return met.select("a", F.col("family").alias("b"))


def _paginate_families(families: DataFrame) -> DataFrame:
    """Families in pages of bounded size. Members that link with their pivot have ``core`` pages of their own."""
    members = families.drop("tokens").withColumn(
        "core", F.col("stand_in") == F.col("family")
    )
    load = F.greatest(
        F.count("*") / MEMBERS_PER_PAGE,
        F.sum(F.size("added") + F.size("removed")) / TOKENS_PER_PAGE,
    )
    sizes = members.groupBy("family", "core").agg(F.ceil(load).alias("pages"))
    spread = F.pmod(F.xxhash64("doc_id"), "pages")
    paged = lookup_join(members, sizes, ["family", "core"]).withColumn(
        "page", F.when(F.col("doc_id") == F.col("family"), 0).otherwise(spread)
    )
    return paged.groupBy("family", "core", "page").agg(
        F.max("distance").alias("radius"),
        F.collect_list(
            F.struct("doc_id", "stand_in", "size", "added", "removed")
        ).alias("members"),
    )


def _join_families(
    families: DataFrame, similarity: JaccardThreshold, spanning: bool
) -> DataFrame:
    """All links between sets, or with ``spanning`` just enough links between stand-ins to connect the same."""
    needs_own_tiles = F.col("stand_in" if spanning else "doc_id") != F.col("family")
    within = (
        families.where(needs_own_tiles)
        .select(F.col("family").alias("a"), F.col("family").alias("b"))
        .distinct()
    )
    pairs = stage(
        _find_candidate_family_pairs(families, similarity).unionByName(within)
    )
    involved = pairs.select(F.explode(F.array("a", "b")).alias("family")).distinct()
    families = stage(lookup_join(families, involved, ["family"]))

    pivots = families.where(F.col("doc_id") == F.col("family"))
    pages = _paginate_families(families)
    for side in "ab":
        pivot = pivots.select(
            F.col("family").alias(side),
            F.struct("size", "tokens").alias(f"pivot_{side}"),
        )
        pairs = lookup_join(pairs, pivot, [side])
    tiles = evaluate_once(
        pairs, "overlap", _intersection_size("pivot_a.tokens", "pivot_b.tokens")
    )
    compared = F.col("overlap"), F.col("pivot_a.size"), F.col("pivot_b.size")
    same = F.col("a") == F.col("b")

    for side in "ab":
        page = F.struct("core", "page", "radius", "members").alias(f"page_{side}")
        tiles = lookup_join(
            tiles, pages.select(F.col("family").alias(side), page), [side]
        )
    # Jaccard distance is a metric, so two pages can be too far apart for any of their members to link.
    reach = (
        1
        - similarity.percent / 100
        + F.col("page_a.radius")
        + F.col("page_b.radius")
        + 1e-9
    )
    in_order = F.struct("page_a.core", "page_a.page") <= F.struct(
        "page_b.core", "page_b.page"
    )
    tiles = tiles.where(
        F.when(same, in_order).otherwise(_jaccard_distance(*compared) <= reach)
    )
    if spanning:
        # The cores of linked pivots are connected already; their first pages, which hold the pivots, say so.
        connected = (
            F.col("page_a.core")
            & F.col("page_b.core")
            & (same | similarity.links(*compared))
        )
        tiles = tiles.where(
            ~connected
            | (~same & (F.col("page_a.page") == 0) & (F.col("page_b.page") == 0))
        )

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            found = [
                _find_tile_edges(batch.slice(row, 1), similarity, spanning)
                for row in range(len(batch))
            ]
            if found:
                yield dict(zip(("a", "b", "jaccard"), map(np.concatenate, zip(*found))))

    inputs = [
        F.col(f"{kind}_{side}.{name}").alias(f"{name}_{side}")
        for side in "ab"
        for kind, name in _TILE_FIELDS
    ]
    links = map_batches(
        tiles.select("overlap", *inputs), "a long, b long, jaccard double", derive
    )
    return links.drop("jaccard") if spanning else links


class _Page:
    """The members of a page, with their differences from the pivot as a sparse matrix of 1 and -1."""

    def __init__(self, tile: pa.RecordBatch, side: str):
        members = tile[f"members_{side}"].flatten()
        self.pivot = tile[f"tokens_{side}"].flatten().to_numpy()
        self.doc_ids, self.stand_ins, self.sizes = (
            members.field(name).to_numpy() for name in ("doc_id", "stand_in", "size")
        )
        added = flatten(members.field("added"))
        removed = flatten(members.field("removed"))
        self.rows, self.tokens = map(np.concatenate, zip(added, removed))
        self.signs = np.repeat(np.float32([1, -1]), [len(added[0]), len(removed[0])])

    def gains(self, tokens: np.ndarray) -> np.ndarray:
        """How much more each member shares with ``tokens`` than its pivot does."""
        return np.bincount(
            self.rows, self.signs * np.isin(self.tokens, tokens), len(self.sizes)
        )

    def matrix(self, tokens: np.ndarray) -> np.ndarray:
        """The dense columns of the given sorted tokens."""
        columns = np.searchsorted(tokens, self.tokens).clip(max=len(tokens) - 1)
        present = tokens[columns] == self.tokens
        dense = np.zeros((len(self.sizes), len(tokens)), np.float32)
        dense[self.rows[present], columns[present]] = self.signs[present]
        return dense


def _find_tile_edges(
    tile: pa.RecordBatch, similarity: JaccardThreshold, spanning: bool
) -> tuple[np.ndarray, ...]:
    """With sets as vectors, (P + p)(Q + q) = PQ + pQ + Pq + pq, and PQ is known."""
    left, right = _Page(tile, "a"), _Page(tile, "b")
    overlaps = (
        float(tile["overlap"][0].as_py())
        + left.gains(right.pivot)[:, None]
        + right.gains(left.pivot)
    )
    in_both = np.intersect1d(left.tokens, right.tokens)
    for first in range(0, len(in_both), _MATRIX_COLUMNS):
        tokens = in_both[first : first + _MATRIX_COLUMNS]
        overlaps += left.matrix(tokens) @ right.matrix(tokens).T
    linked = similarity.links(overlaps, left.sizes[:, None], right.sizes)
    if np.isin(left.doc_ids[0], right.doc_ids):
        linked &= left.doc_ids[:, None] < right.doc_ids
    rows, columns = np.nonzero(linked)
    if spanning:
        nodes, roots = lowest_reachable(left.stand_ins[rows], right.stand_ins[columns])
        return nodes, roots, np.full(len(nodes), np.nan)
    a = left.doc_ids[rows]
    b = right.doc_ids[columns]
    overlap = overlaps[rows, columns]
    return (
        np.minimum(a, b),
        np.maximum(a, b),
        overlap / (left.sizes[rows] + right.sizes[columns] - overlap),
    )
