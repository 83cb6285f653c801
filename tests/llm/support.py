"""Synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickloom.llm.word_cache import get_tokenizer_path

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "ONE", "a b c d"]
EDGE_CASE_TEXTS += ["é\u00a0ü \x00 漢字 🙂", "x" * 5000, "ab " * 400, "x\r\ny\x0bz\x0c"]


def get_tokenizer_path_or_skip(name):
    """Return the path of a tokenizer file, or skip the calling module if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            "TOKENIZER_DIR does not name the folder of the tokenizer files",
            allow_module_level=True,
        )
    return get_tokenizer_path(name)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng, num_words, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def make_near_duplicate(rng, words, edit_rate):
    """Return a copy of ``words`` with each word replaced, dropped or repeated with probability ``edit_rate``."""
    edited = []
    for word in words:
        edited += (
            [word]
            if rng.random() >= edit_rate
            else rng.choice([[], [f"e{rng.randrange(10**6)}"], [word, word]])
        )
    return edited


def make_corpus_with_duplicates(seed, num_docs=90):
    """Generate texts keyed by random ids, with shared passages, exact and near-duplicates, repetition and edge cases."""
    rng = random.Random(seed)
    passages = [random_words(rng, rng.randrange(8, 70)) for _ in range(8)]
    texts = []
    for _ in range(num_docs):
        if texts and rng.random() < 0.35:
            texts.append(
                make_near_duplicate(
                    rng, rng.choice(texts), rng.choice([0, 0, 0.01, 0.05])
                )
            )
        else:
            parts = [
                (
                    rng.choice(passages)
                    if rng.random() < 0.4
                    else random_words(rng, rng.randrange(60))
                )
                for _ in range(4)
            ]
            texts.append(sum(parts, []))
    texts = (
        [rng.choice([" ", " ", " ", "\n"]).join(words) for words in texts]
        + EDGE_CASE_TEXTS
        + ["x" * 5000]
    )
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def create_documents_df(spark, texts, partitions=3):
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df, *extra_cols):
    common_cols = [
        "marks",
        "size",
        "tokens",
        "key",
        "count",
        "copies",
        "partition",
        "start",
        "a.b",
    ]
    return df.withColumns(
        {name: F.lit("extra") for name in [*common_cols, *extra_cols]}
    )


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def index_by_id(df, id_col="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}
