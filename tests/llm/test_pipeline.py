"""Test the corpus pipeline on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import index_by_id, random_words, with_conflicting_columns
from tests.llm.test_packing import assert_valid_packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, TOXIC = range(60), range(60, 90)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {doc_id: " ".join(random_words(rng, 150)) for doc_id in CLEAN}
    for doc_id in TOXIC:
        texts[doc_id] = " ".join(
            f"{word} insult" if i % 9 == 0 else word
            for i, word in enumerate(random_words(rng, 150))
        )
    passage = " ".join(random_words(rng, 60))
    texts |= {
        100: None,
        101: "",
        102: "buy now " * 50,
        103: texts[0],
        104: texts[1] + " more",
    }
    texts |= {
        doc_id: " ".join(random_words(rng, 100)) + f" end{doc_id}\n{passage}"
        for doc_id in (105, 106)
    }
    texts |= {107: " ".join(random_words(rng, 30_000, vocabulary=10**6)), 108: passage}
    rows = [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, " ".join(random_words(rng, 50)), "en", None, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir, texts


def test_each_stage_produces_expected_rows_and_preserves_schema(
    spark, corpus, tmp_path
):
    data_dir, texts = corpus
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        "kept",
        "score",
        "n_removed",
    )
    remaining_ids, expected_dtypes = set(texts), docs_df.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101, 102}, set(TOXIC), {103, 104}, set()]
    ):
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df, remaining_ids = (
            spark.read.parquet(str(tmp_path / name)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert {
            row.doc_id for row in docs_df.where(F.col("doc_id").isNotNull()).collect()
        } == remaining_ids
    result = index_by_id(docs_df)
    expected = {
        doc_id: (
            texts[doc_id].split("\n")[0] + "\n"
            if doc_id in (105, 106)
            else texts[doc_id]
        )
        for doc_id in remaining_ids
    } | {108: ""}
    assert {doc_id: row.text for doc_id, row in result.items()} == expected
    assert all(
        row.n_chars == len(row.text) and row.kept == row.n_removed == "extra"
        for row in result.values()
    )
    del expected[108]
    assert_valid_packing(corpus_pipeline.run(spark, data_dir).collect(), expected, 4096)


def test_empty_input_produces_empty_output(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), corpus[0]).count() == 0
