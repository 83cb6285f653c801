"""Test the streaming filter audit against a reference that applies the filters to every document in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, random_words, read_rows, split_words
from tests.support import FileStreamFeed
from tickloom.llm import queries
from tickloom.llm.filter_audit import (
    FilterAuditJob,
    audit_filters,
    find_min_cost_orders,
    compute_filter_interactions,
)
from tickloom.sources import keyed_table
from tickloom.streaming.job import JobSettings

SCHEMA = "doc_id long, text string, lang string, mask string, words string, part string"


def reference_report(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[col_index] == 1} - {None}
        for col_index in (1, 2)
    )
    docs_by_id_desc = sorted(
        ((doc_id, text or "") for doc_id, text, _ in docs if doc_id is not None),
        reverse=True,
    )
    min_id_by_text = {text: doc_id for doc_id, text in docs_by_id_desc}
    docs_by_lang = {}
    for doc_id, text, lang in docs:
        text, words = text or "", split_words(text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": doc_id is not None and min_id_by_text[text] < doc_id,
        }
        docs_by_lang.setdefault(lang or "", []).append(
            (doc_id, {filter_id for filter_id in failed if failed[filter_id]})
        )
    rows, shapley = [], Counter()
    for part, part_docs in docs_by_lang.items():
        for order in permutations("ABCDE"):
            remaining = part_docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                n_redundant = sum(
                    filter_id in failures for _, failures in part_docs
                ) - len(removed_ids)
                n_unique = sum(failures == {filter_id} for _, failures in part_docs)
                removed_by_label = [
                    sum(doc_id in label_ids for doc_id in removed_ids)
                    for label_ids in (good_ids, toxic_ids)
                ]
                rows.append(
                    (
                        part,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_unique,
                        *removed_by_label,
                    )
                )
                shapley[part, filter_id] += len(removed_ids)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def add_documents_file(corpus, docs):
    corpus.add((*row, "extra", "extra", "extra") for row in docs)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def corpus(tmp_path):
    return FileStreamFeed(tmp_path / "documents", SCHEMA)


def test_late_files_with_lower_ids_retract_masks_across_runs(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FAN_IN", 2)
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, rng.choice([99, 100, 150]), rng.choice([200, 9000])))
        for _ in range(30)
    ]
    texts = [
        rng.choice([text, text, text.upper()]) + rng.choice(["", "", "|"])
        for text in texts
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "long " * 500_000,
        "A" + "🙂" * 9,
        "A" + "🙂" * 8,
        "a b c d d",
    ]
    docs = [
        (doc_id, rng.choice(texts), rng.choice(["en", "de", "", None]))
        for doc_id in range(150, 0, -1)
    ]
    docs += [(200 + i, text, "odd") for i, text in enumerate(texts)]
    docs += [
        (None, texts[0], "en"),
        (None, "only here", "en"),
        (-1, texts[1], "en"),
        (-1, texts[1], "de"),
    ]
    files = [docs[:50] + docs[-1:], docs[50:100], docs[100:]]
    labels = [
        (rng.choice([None, *range(150)]), rng.choice([0, 1, None]), rng.choice([0, 1]))
        for _ in range(150)
    ]

    add_documents_file(corpus, files[0])
    state_dir = str(tmp_path / "home")
    labels_df = create_labels_df(spark, labels)
    assert collect_sorted_rows(
        audit_filters(spark, str(corpus.path), labels_df, state_dir)
    ) == reference_report(files[0], labels)
    add_documents_file(corpus, files[1])
    add_documents_file(corpus, files[2])
    assert collect_sorted_rows(
        audit_filters(spark, str(corpus.path), labels_df, state_dir)
    ) == reference_report(sum(files, []), labels)


def test_batch_is_counted_once_after_failure_between_state_and_counter_writes(
    spark, corpus, tmp_path
):
    def make_job():
        settings = JobSettings(str(tmp_path / "home"), drain=True)
        options = {"copy_filter": "c"}
        filters = {"s": F.size("words") < 2}
        return FilterAuditJob(
            spark,
            str(corpus.path),
            create_labels_df(spark, []),
            settings,
            1,
            filters,
            **options,
        )

    add_documents_file(corpus, [(9, "same", "en")])
    make_job().run()
    add_documents_file(corpus, [(1, "same", "de")])
    failing_job = make_job()
    failing_job.counters.upsert = lambda *_: 1 / 0
    with pytest.raises(StreamingQueryException):
        failing_job.run()
    job = make_job().run()
    assert collect_sorted_rows(job.mask_counts().select("part", "mask", "n")) == [
        ("de", 1, 1),
        ("en", 3, 1),
    ]
    assert collect_sorted_rows(job.originals.read().select("doc_id", "n")) == [(1, 1)]
    assert job.report().count() == 2 * 2 * 2


def test_resume_rejects_changed_filters_or_grouping_column(spark, corpus, tmp_path):
    def run_audit(longest=3, **options):
        filters = {"L": F.exists("words", lambda word: F.length(word) > longest)}
        state_dir = str(tmp_path / "home")
        return audit_filters(
            spark,
            str(corpus.path),
            create_labels_df(spark, []),
            state_dir,
            filters=filters,
            **options,
        )

    add_documents_file(corpus, [(1, "some words", "en")])
    initial_report = collect_sorted_rows(run_audit())
    for overrides in ({"longest": 9}, {"part": "mask"}):
        with pytest.raises(ValueError, match="other filters or parts"):
            run_audit(**overrides)
    assert collect_sorted_rows(run_audit()) == initial_report != []


def test_verdicts_and_relabelled_report_reflect_retractions(spark, corpus, tmp_path):
    long_text = " ".join(f"w{i}" for i in range(100))
    first_batch = [
        (9, long_text, "en"),
        (8, "SHOUT #", None),
        (None, long_text, "en"),
        (7, None, "de"),
    ]
    second_batch = [(1, long_text, "de"), (1, long_text, "de"), (10, "", "de")]
    add_documents_file(corpus, first_batch)
    add_documents_file(corpus, second_batch)
    settings = JobSettings(str(tmp_path / "home"), drain=True)
    job = FilterAuditJob(
        spark, str(corpus.path), create_labels_df(spark, [(8, 1, 0)]), settings, 1
    ).run()
    expected = [
        (9, "en", "E"),
        (8, "", "ACD"),
        (None, "en", ""),
        (7, "de", "A"),
        (10, "de", "AE"),
    ]
    expected += [(1, "de", "")] * 2
    assert Counter(map(tuple, job.verdicts().collect())) == Counter(
        (*row, not row[2]) for row in expected
    )
    new_labels = [(9, 1, 0), (8, 0, 1), (8, None, None), (None, 1, 1)]
    assert collect_sorted_rows(
        job.report_under(create_labels_df(spark, new_labels))
    ) == reference_report(first_batch + second_batch, new_labels)


def test_min_cost_order_puts_redundant_filter_last(spark):
    mask_counts = [
        ("en", 0b011, 50),
        ("en", 0b001, 10),
        ("en", 0b100, 30),
        ("en", 0, 10),
        ("clean", 0, 5),
    ]
    counts_df = spark.createDataFrame(mask_counts, "part string, mask int, n long")
    report_df = compute_filter_interactions(
        counts_df.withColumns({"good": F.lit(False), "toxic": F.lit(False)}), "ABC"
    )
    assert collect_sorted_rows(find_min_cost_orders(report_df, {})) == [
        ("clean", "ABC", 15),
        ("en", "ACB", 150),
    ]
    assert collect_sorted_rows(find_min_cost_orders(report_df, {"A": 10})) == [
        ("clean", "ABC", 60),
        ("en", "BCA", 350),
    ]
    assert find_min_cost_orders(report_df.limit(0), {}).count() == 0


def test_empty_input_produces_empty_report(spark, corpus):
    add_documents_file(corpus, [])
    assert (
        audit_filters(spark, str(corpus.path), create_labels_df(spark, [])).count() == 0
    )


def test_matches_reference_on_sample_documents(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_rows(sample_dir, "documents")
    ]
    labels = [
        (row["doc_id"], row["quality"], row["toxic"])
        for row in read_rows(sample_dir, "labels")
    ]
    assert collect_sorted_rows(
        queries.filter_interactions(spark, sample_dir)
    ) == reference_report(docs, labels)
