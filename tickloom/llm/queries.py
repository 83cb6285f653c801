"""Corpus operators with production settings, run on a directory that stores each table as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import quality_rules, url_filter
from tickloom.llm.chat_format import format_chats
from tickloom.llm.embedding_dedup import find_near_duplicate_vectors
from tickloom.llm.filter_audit import audit_filters
from tickloom.llm.jaccard_join import find_near_duplicate_groups
from tickloom.llm.language_id import fit_language_model, identify_language
from tickloom.llm.packing import pack_documents
from tickloom.llm.sentencepiece_codec import SentencePieceCodec
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.suffix_dedup import remove_duplicate_spans
from tickloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tickloom.llm.url_filter import ALLOW, BLOCK, UrlRule
from tickloom.llm.word_cache import get_tokenizer_path
from tickloom.sources.folders import Folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return a predicate for the deterministic holdout split used in model evaluation (20% by default)."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    return fit_toxicity(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").where(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and holdout flag."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "margin"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict and whether its host is in the 20% holdout set.

    The tree model is trained on the ``url_labels`` table (url, blocked) if it exists, and otherwise on
    labels derived from the page content.
    """
    pages_df = read_table(spark, data_dir, "pages")
    held_out = F.crc32(url_filter.extract_host()) % 5 == 0
    has_url_labels = Folder(spark, f"{data_dir}/url_labels.parquet").exists()
    labels_df = (
        read_table(spark, data_dir, "url_labels")
        if has_url_labels
        else url_filter.label_by_content(pages_df)
    )
    model = url_filter.fit_url_model(labels_df.where(~held_out))
    verdicts_df = url_filter.filter_urls(
        pages_df.select("page_id", "url"), URL_RULES, model
    )
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "score",
        held_out.alias("held_out"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized_df = SentencePieceCodec(
        spark, get_tokenizer_path(SENTENCEPIECE_MODEL)
    ).round_trip(_read_documents(spark, data_dir))
    return tokenized_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of words removed as repeated passages, and a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
        )
    )
    deduped_df = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations formatted as ChatML, along with the repairs applied to each."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's similarity links and near-duplicate group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, a too-short-or-repetitive flag, and the rule cascade's verdict."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_words = F.col("n_words")
    base_failed = (n_words < quality_rules.MIN_WORDS) | (
        100 * F.col("n_repeat_words") > quality_rules.MAX_REPEAT_PERCENT * n_words
    )
    verdicts_df = quality_rules.judge_quality(
        _read_documents(spark, data_dir), report=metric_cols
    )
    return verdicts_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def later_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of bytes that duplicate earlier corpus text, and a digest of the remaining bytes."""
    return remove_duplicate_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 4,096-token sequences."""
    packed_df = pack_documents(
        _read_documents(spark, data_dir),
        get_tokenizer_path(PACKING_TOKENIZER),
        keep_ids=False,
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of the five filters removes at each step of all 120 filter orderings."""
    return audit_filters(
        spark, f"{data_dir}/documents.parquet", read_table(spark, data_dir, "labels")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained with a deterministic 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=4, fold=2)
    predictions_df = identify_language(
        docs.select("doc_id", "text"), fit_language_model(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
