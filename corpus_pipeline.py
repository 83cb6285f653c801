"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input columns. Null text is treated as empty, so the first stage rejects it. From the
third stage on, rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Empty
input produces empty output, and extra columns pass through regardless of their names.

Every stage evaluates a very long document as a whole, and packing splits it into several chunks. A document
that contains only repeated passages has no words left after the fourth stage, so the last stage skips it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.frames import filter_documents, temp_column_name, stage_result
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality_rules import judge_quality
from tickloom.llm.queries import PACKING_TOKENIZER, read_table, toxicity_model
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.toxicity import score_toxicity
from tickloom.llm.word_cache import get_tokenizer_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules."""
    return filter_documents(docs, judge_quality, F.col("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents, using a model trained on the labelled documents in ``sf_dir``."""
    model = toxicity_model(spark, sf_dir)
    return filter_documents(
        docs, lambda texts_df: score_toxicity(texts_df, model), F.col("predicted") == 0
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 35 words or more and update ``n_chars``."""
    row_col = temp_column_name()
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias(row_col))
    )
    updated_row = F.col(row_col).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col(row_col)["n_chars"]
        )
        updated_row = updated_row.withField(
            "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(updated_row.alias(row_col)).select(f"{row_col}.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence."""
    non_blank_df = docs.where(F.col("text").rlike(r"\S"))
    # Limit the word cache: earlier stages have grown the executor heaps, leaving less memory for Python workers.
    return pack_documents(
        non_blank_df, get_tokenizer_path(PACKING_TOKENIZER), cached_words=200_000
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, lambda: stage_fn(spark, docs, sf_dir))
    return docs
