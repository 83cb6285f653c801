"""Test toxicity scoring against a reference Kneser-Ney model and on held-out and synthetic documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    random_words,
    read_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries, toxicity
from tickloom.llm.toxicity import fit_toxicity, score_toxicity


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def make_synthetic_text(rng, toxic):
    """Generate a text that, if toxic, contains synthetic insults or a bigram of individually benign words."""
    parts = [[word] for word in random_words(rng, 60, vocabulary=200)]
    if toxic and rng.random() < 0.5:
        parts += [[f"insult{rng.randrange(5)}"] for _ in range(4)] + [
            ["go"],
            ["away"],
        ] * 4
    else:
        parts += [["go", "away"]] * 4 if toxic else [["go"], ["away"]] * 4
    rng.shuffle(parts)
    return " ".join(word for part in parts for word in part)


def extract_bigrams(text):
    return list(zip([None, *text.split()], text.split()))


def reference_kneser_ney(texts):
    """Return a function computing P(word | context) for class 0 (toxic) or class 1 (non-toxic)."""
    bigram_counts, continuation_counts, context_counts = (
        [Counter(), Counter()] for _ in range(3)
    )
    for doc_id, text in texts.items():
        bigram_counts[doc_id % 3 > 0].update(set(extract_bigrams(text)))
    for class_id in (0, 1):
        for (context, word), count in bigram_counts[class_id].items():
            continuation_counts[class_id][word] += 1
            context_counts[class_id][context] += count

    def discount_count(counts, key, totals, class_id, prior):
        class_count = counts[class_id][key]
        other_count = counts[1 - class_id][key]
        base_rate = totals[class_id] / sum(totals)
        marker_normalizer = base_rate * prior.ratio + 1 - base_rate
        log_odds = (
            math.log(prior.odds)
            + class_count * math.log(prior.ratio / marker_normalizer)
            - other_count * math.log(marker_normalizer)
        )
        return (class_count - 1) / (1 + math.exp(min(-log_odds, 700)))

    class_totals = [counts.total() for counts in continuation_counts]
    discounted_words, discounted_bigrams, discounted_contexts = (
        [Counter(), Counter()] for _ in range(3)
    )
    for class_id in (0, 1):
        for word in continuation_counts[class_id]:
            discounted_words[class_id][word] = discount_count(
                continuation_counts,
                word,
                class_totals,
                class_id,
                toxicity.WORD_MARKER_PRIOR,
            )
        for bigram in bigram_counts[class_id]:
            context_totals = [counts[bigram[0]] for counts in context_counts]
            discounted_bigrams[class_id][bigram] = discount_count(
                bigram_counts,
                bigram,
                context_totals,
                class_id,
                toxicity.BIGRAM_MARKER_PRIOR,
            )
            discounted_contexts[class_id][bigram[0]] += discounted_bigrams[class_id][
                bigram
            ]
    backoff_mass = [
        total - counts.total() for total, counts in zip(class_totals, discounted_words)
    ]

    def probability(class_id, context, word):
        pooled_prob = (
            sum(
                continuation_counts[k][word] - discounted_words[k][word] for k in (0, 1)
            )
            or 1
        ) / (sum(backoff_mass) + 1)
        unigram_prob = (
            discounted_words[class_id][word] + backoff_mass[class_id] * pooled_prob
        ) / class_totals[class_id]
        total = context_counts[class_id][context] + toxicity.CONTEXT_STRENGTH
        return (
            discounted_bigrams[class_id][context, word]
            + (total - discounted_contexts[class_id][context]) * unigram_prob
        ) / total

    return probability


@pytest.fixture(scope="module")
def texts():
    """Build a training corpus in which every third document is toxic.

    One rare word appears in three toxic documents and another in two. Every document also has a unique word.
    """
    rng = random.Random(0)
    rare_words = {0: "thrice", 3: "thrice", 6: "thrice", 9: "twice", 12: "twice"}
    return {
        doc_id: f"{make_synthetic_text(rng, doc_id % 3 == 0)} {rare_words.get(doc_id, '')} once{doc_id}"
        for doc_id in range(900)
    }


@pytest.fixture(scope="module")
def model(spark, texts):
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id in texts] + [
        (1, None),
        (None, 1),
        (2, 7),
        (3, 1),
        (3, 0),
    ]
    return fit_toxicity(create_documents_df(spark, texts), labels(spark, label_rows))


def test_margins_match_reference_model(spark, texts, model):
    probability = reference_kneser_ney(texts)
    test_texts = dict(
        enumerate(
            [
                "thrice",
                "twice",
                "once3",
                "unseen",
                "go away go",
                *list(texts.values())[:30],
            ]
        )
    )
    scored = index_by_id(score_toxicity(create_documents_df(spark, test_texts), model))
    for doc_id, text in test_texts.items():
        log_ratios = [
            math.log(probability(0, *bigram) / probability(1, *bigram))
            for bigram in extract_bigrams(text)
        ]
        assert scored[doc_id].margin == pytest.approx(np.mean(log_ratios), abs=1e-9)
    # Rarer words are smoothed more strongly towards the counts pooled across classes.
    assert scored[0].margin > scored[1].margin > scored[2].margin == scored[3].margin


def test_probabilities_sum_to_one_per_class_and_context(spark, texts):
    sample_df = spark.createDataFrame(
        [(doc_id % 3 == 0, text.encode()) for doc_id, text in texts.items()],
        ["toxic", "text"],
    )
    models = toxicity.fit_kneser_ney(toxicity.count_bigrams(sample_df))
    bigrams, backoffs, unigrams = (df.toPandas() for df in models[:3])
    for class_name in ("toxic", "ordinary"):
        assert unigrams[class_name].sum() + models.unseen[class_name] == pytest.approx(
            1
        )
        by_context = bigrams.assign(
            alone=bigrams.word.map(unigrams.set_index("word")[class_name])
        ).groupby("context")[[class_name, "alone"]]
        totals = by_context.sum()[class_name] + backoffs.set_index("context")[
            class_name
        ] * (1 - by_context.sum().alone)
        assert len(totals) > 200 and np.allclose(totals, 1, rtol=1e-12)


def test_max_bytes_per_class_limits_training_sample(spark, texts, model):
    labels_df = labels(spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id in texts])
    small_model = fit_toxicity(
        create_documents_df(spark, texts), labels_df, max_bytes_per_class=3000
    )
    assert 0 < len(small_model.pairs[0]) < 300 < len(model.pairs[0])


def test_learns_toxic_words_and_phrases(spark, model):
    rng = random.Random(1)
    texts = {doc_id: make_synthetic_text(rng, doc_id % 2) for doc_id in range(200)}
    scored = index_by_id(score_toxicity(create_documents_df(spark, texts), model))
    assert (
        np.mean([row.predicted == doc_id % 2 for doc_id, row in scored.items()]) >= 0.97
    )


def test_margin_uses_full_text_and_is_length_normalized(spark, model):
    benign_text = "w1 w2 w3 w4 " * 15
    toxic_text = "INSULT1, w5 " * 60
    scored = index_by_id(
        score_toxicity(
            create_documents_df(
                spark,
                {
                    1: benign_text + toxic_text,
                    2: benign_text * 10_000 + toxic_text * 10_000,
                },
            ),
            model,
        )
    )
    assert scored[1].predicted == scored[2].predicted == 1
    assert scored[1].margin == pytest.approx(scored[2].margin, rel=0.05)


def test_handles_edge_case_rows(spark, model):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2),
        "score",
        "predicted",
    )
    scored = score_toxicity(documents_df, model).collect()
    assert len(scored) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score < 0.5 and row.predicted == 0 and row["a.b"] == "extra"
        for row in scored
    )
    assert score_toxicity(create_documents_df(spark, {}), model).count() == 0


@pytest.mark.parametrize(
    "known, score", [([], 1 / 3), ([(1, 0)], 1 / 4), ([(1, 1), (2, 1)], 3 / 5)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    documents_df = create_documents_df(spark, {1: "some words", 2: None})
    scored_df = score_toxicity(
        documents_df, fit_toxicity(documents_df, labels(spark, known))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_held_out_accuracy(spark, data_root):
    scored = index_by_id(queries.toxicity_scores(spark, f"{data_root}/sf0.1"))
    labeled_rows = [
        (scored[label["doc_id"]], label["toxic"])
        for label in read_rows(f"{data_root}/sf0.1", "labels")
    ]
    held_out = [(row.predicted, toxic) for row, toxic in labeled_rows if row.held_out]
    assert np.mean([predicted for predicted, toxic in held_out if toxic]) >= 0.9
    assert np.mean([predicted for predicted, toxic in held_out if not toxic]) <= 0.01
