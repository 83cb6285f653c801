"""Test packed dot products against Python integer arithmetic, and mined triplets against a brute-force ranking."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import read_rows, with_conflicting_columns
from tickloom.llm.hard_negatives import mine_hard_negatives
from tickloom.llm.packed_products import PackedVectors, max_norm_bound
from tickloom.session import defaults


def vectors(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, label string, embedding array<double>"
    )


def reference_triplets(rows, anchor_stride):
    quantised = {
        vec_id: (label, [math.floor(256 * value) for value in vector])
        for vec_id, label, vector in rows
    }
    triplets = []
    for anchor, (anchor_label, anchor_vector) in quantised.items():
        if anchor % anchor_stride:
            continue
        scores = {
            vec_id: sum(a * b for a, b in zip(anchor_vector, vector))
            for vec_id, (_, vector) in quantised.items()
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [
            vec_id
            for vec_id in ranked
            if vec_id != anchor and quantised[vec_id][0] == anchor_label
        ][:5]:
            in_band = [
                vec_id
                for vec_id in ranked
                if 50 * scores[positive]
                <= 100 * scores[vec_id]
                <= 95 * scores[positive]
            ]
            for rank, negative in enumerate(
                [vec_id for vec_id in in_band if quantised[vec_id][0] != anchor_label][
                    :3
                ],
                1,
            ):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def collect_mined_triplets(df, anchor_stride, **options):
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                df, F.col("vec_id") % anchor_stride == 0, **options
            ).collect(),
        )
    )


@settings(max_examples=300, deadline=None)
@given(
    st.data(), st.sampled_from([1, 3, 256, 40_000, 1_500_000_000]), st.integers(0, 4)
)
def test_packed_products_are_exact(data, limit, dimensions):
    component = st.integers(-limit, limit) | st.sampled_from([-limit, limit])
    matrices = st.lists(
        st.lists(component, min_size=dimensions, max_size=dimensions),
        min_size=1,
        max_size=20,
    )
    anchors, candidates = (np.array(data.draw(matrices), np.int64) for _ in range(2))
    products = PackedVectors(candidates, max_norm_bound(anchors)).products(anchors)
    assert (
        products.tolist()
        == (anchors.astype(object) @ candidates.astype(object).T).tolist()
    )


def test_packs_three_unit_vectors_per_word_and_raises_on_overflow():
    unit_vectors = np.full((5, 64), -32)
    assert PackedVectors(unit_vectors, max_norm_bound(unit_vectors)).fields == 3
    with pytest.raises(OverflowError):
        PackedVectors(unit_vectors << 25, max_norm_bound(unit_vectors << 25))


def test_matches_reference_with_ties_across_blocks(spark):
    rng = random.Random(0)
    vec_ids = rng.sample(range(-300, 900), 600)
    rows = [
        (vec_id, rng.choice("aaabc"), [rng.randint(-3, 4) / 256 for _ in range(3)])
        for vec_id in vec_ids
    ]
    rows += [
        (1000, "pair", [0.02, 0.0, 0.0]),
        (1001, "pair", [0.02, 0.0, 0.0]),
        (1010, "alone", [0.01] * 3),
    ]
    assert (
        collect_mined_triplets(vectors(spark, rows), 10, block_components=600)
        == reference_triplets(rows, 10)
        != []
    )


def test_updates_top_k_and_breaks_ties_across_arrow_batches(spark):
    rng = random.Random(1)
    vec_ids = rng.sample(range(900), 900)
    rows = [
        (vec_id, rng.choice("ab"), [rng.randint(-2, 3) / 256 for _ in range(3)])
        for vec_id in vec_ids
    ]
    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            collect_mined_triplets(vectors(spark, rows), 300)
            == reference_triplets(rows, 300)
            != []
        )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, "a", [1e7, 1e6]),
        (1, "a", [1e7, -0.3]),
        (2, "b", [9e6]),
        (3, "b", []),
        (4, "a", [0.0, 0.0, 5.0]),
    ]
    invalid_rows = [
        (None, "b", [8e6]),
        (5, None, [8e6]),
        (6, "b", None),
        (7, "b", [8e6, None]),
        (8, "b", [8e6, 0.0, 1e30]),
    ]
    invalid_rows += [
        (9, "b", [8e6, math.nan]),
        (10, "a", [math.inf]),
        (2, "b", [7e6]),
        valid_rows[0],
    ]
    df = with_conflicting_columns(
        vectors(spark, valid_rows + invalid_rows),
        "vector",
        "asks",
        "rank",
        "score",
        "number",
    )
    assert collect_mined_triplets(df, 2) == reference_triplets(valid_rows, 2) != []
    assert (
        collect_mined_triplets(vectors(spark, []), 2)
        == collect_mined_triplets(vectors(spark, valid_rows[:1]), 2)
        == []
    )


def test_matches_reference_on_sample_embeddings(spark, sample_dir):
    rows = [
        (row["vec_id"], row["label"], row["embedding"])
        for row in read_rows(sample_dir, "embeddings")
    ]
    assert (
        collect_mined_triplets(
            spark.read.parquet(f"{sample_dir}/embeddings.parquet"), 50
        )
        == reference_triplets(rows, 50)
        != []
    )
