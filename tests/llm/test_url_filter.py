"""Test URL parsing and rule matching on hand-written cases, and the tree model on held-out URLs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.llm.support import index_by_id, with_conflicting_columns
from tickloom.llm.queries import URL_RULES, url_verdicts
from tickloom.llm.url_filter import (
    apply_rules,
    filter_urls,
    fit_url_model,
    label_by_content,
    lexical_features,
    with_features,
)

# Synthetic URLs with their expected host, path and matching rule.
CASES = [
    ("http://a.COM/x?y=/en/#z", "a.com", "/x", "com/"),
    ("https://Shop.Example.com/en/1", "shop.example.com", "/en/1", "example.com/en/"),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/"),
    ("ftp://net/fr/a\nb#c", "net", "/fr/a\nb", "net/fr/"),
    ("http://a.com", "a.com", "", None),
    ("http://a.com:80/", "a.com:80", "/", None),
    ("http://É.net?u=http://b.com/", "É.net", "", None),
    ("://" + "a" * 50_000 + ".org/", "a" * 50_000 + ".org", "/", None),
    ("a.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def create_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_synthetic_url(rng, blocked):
    """Generate a URL that, if blocked, has a random hex host or a long query string on a ``.info`` domain."""
    name = "-".join(
        rng.sample(
            ["news", "wiki", "library", "recipes", "city", "my"], rng.randint(1, 3)
        )
    )
    suffix = rng.choice(["org", "info"])
    query = "?page=2"
    if blocked and rng.random() < 0.5:
        name = f"{rng.getrandbits(48):x}"
    elif blocked or (suffix == "org" and rng.random() < 0.5):
        suffix = "info" if blocked else "org"
        query = "?a=1&b=2&c=3&d=4"
    return f"https://{name}.{suffix}/{'topic/' * rng.randrange(4)}{rng.randrange(10**4)}{query}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(make_synthetic_url(rng, i % 3 == 0), i % 3 == 0) for i in range(900)] + [
        (None, True),
        ("x", None),
    ]
    return fit_url_model(
        spark.createDataFrame(rows, "url string, blocked boolean"), trees=8
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [case[0] for case in CASES]),
        "host",
        "rule",
        "verdict",
        "score",
    )
    result = index_by_id(filter_urls(pages_df, URL_RULES, model), "page_id")
    assert [
        (row.url, row.host, row.path, row.rule) for _, row in sorted(result.items())
    ] == CASES
    verdict_by_rule = {str(rule): rule.verdict for rule in URL_RULES}
    for row in result.values():
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.score >= 0.5 else "allow"
        )
        assert row["a.b"] == row["key"] == row["count"] == "extra"


def test_lexical_features_match_expected_values(spark):
    features = lexical_features(
        {"top_level": F.lit(0.9), "domain": F.lit(0.25), "extension": F.lit(0.25)}
    )
    row = (
        apply_rules(create_pages_df(spark, ["x://a-a1.org/b/c.HTML?d=2&e"]), ())
        .withColumns(features)
        .first()
    )
    assert (
        row.length,
        row.host_depth,
        row.path_depth,
        row.parameters,
        row.extension_length,
    ) == (27, 2, 2, 2, 4)
    assert (row.digit_ratio, row.top_level_blocked, row.domain_blocked) == (
        2 / 27,
        0.9,
        0.25,
    )
    assert row.host_entropy == pytest.approx(2 / 8 * 2 + 6 / 8 * math.log2(8))


def test_held_out_accuracy_without_python_udfs_or_shuffle(spark, model):
    rng = random.Random(1)
    result_df = filter_urls(
        create_pages_df(spark, [make_synthetic_url(rng, i % 2) for i in range(400)]),
        (),
        model,
    )
    assert (
        sum(
            (row.verdict == "block") == bool(row.page_id % 2)
            for row in result_df.collect()
        )
        >= 392
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "partitioning", "SinglePartition")
    )


def test_allows_benign_hyphenated_hosts(spark, model):
    urls = [
        f"https://{host}/topic/7?page=2"
        for host in ("my-town-museum.org", "a-b-c.info", "9f3a07c2e41b.org")
    ]
    assert [
        row.verdict
        for row in filter_urls(create_pages_df(spark, urls), (), model).collect()
    ] == ["allow", "allow", "block"]


def test_sql_scores_match_fitted_tree_probabilities(spark, model):
    rng = random.Random(2)
    pages_df = create_pages_df(
        spark,
        [make_synthetic_url(rng, i % 2) for i in range(200)]
        + [case[0] for case in CASES],
    )
    features_df = with_features(
        filter_urls(pages_df, (), model),
        "array",
        model.suffix_rates,
        model.blocked_share,
    )
    rows = model.trees.transform(
        features_df.withColumn("features", array_to_vector("array"))
    ).collect()
    assert [row.score for row in rows] == pytest.approx(
        [row.probability[1] for row in rows], abs=1e-12
    )


def test_computes_block_rate_for_every_sampled_suffix(spark):
    training_df = spark.createDataFrame(
        [(f"http://host{n}.org/", True) for n in range(500)],
        "url string, blocked boolean",
    )
    assert (
        fit_url_model(training_df).suffix_rates.where("kind = 'domain'").count() == 500
    )


def test_labels_depend_on_page_content_not_url(spark):
    text = " ".join(first + second for first in "abcdefgh" for second in "éjklmnop")
    blocked_by_html = {
        f"<p>{text}</p><footer>casino</footer>": False,
        f"<HEAD><title>{text}</title></head><script>{text}</script><!-- {text} --><p>thin</p><nav>{text}": True,
        f"<p>{text} {'again ' * 200}</p>": True,
        f"<p>{text} {'12345$ ' * 20}</p>": True,
        "<" * 200_000: True,
    }
    pages_df = spark.createDataFrame(
        [("http://casino-win.org/", html) for html in [*blocked_by_html, None]],
        ["url", "html"],
    )
    assert [row.blocked for row in label_by_content(pages_df).collect()] == list(
        blocked_by_html.values()
    )


def test_handles_empty_training_set_and_duplicate_rows(spark):
    empty_df = create_pages_df(spark, [])
    model = fit_url_model(label_by_content(empty_df.withColumn("html", F.col("url"))))
    assert filter_urls(empty_df, URL_RULES, model).count() == 0
    duplicates_df = spark.createDataFrame(
        [(None, "http://a.org/")] * 2, "page_id long, url string"
    )
    assert [
        row.verdict for row in filter_urls(duplicates_df, URL_RULES, model).collect()
    ] == ["allow", "allow"]


def test_model_trained_on_reviewed_labels_generalizes_to_held_out_hosts(
    spark, tmp_path
):
    rng = random.Random(3)
    pages_df = create_pages_df(
        spark, [make_synthetic_url(rng, i % 2) for i in range(1200)]
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    pages_df.select("url", (F.col("page_id") % 2 == 1).alias("blocked")).write.parquet(
        f"{tmp_path}/url_labels.parquet"
    )
    held_out = url_verdicts(spark, str(tmp_path)).where("held_out").collect()
    assert (
        sum((row.verdict == "block") == bool(row.page_id % 2) for row in held_out)
        >= 0.97 * len(held_out)
        > 100
    )


def test_held_out_sample_pages_score_no_worse_than_allow_all_baseline(spark, data_root):
    pages_df = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    true_labels = dict(
        label_by_content(pages_df.withColumn("url", F.col("page_id"))).collect()
    )
    held_out = url_verdicts(spark, f"{data_root}/sf0.1").where("held_out").collect()
    error_count = sum(
        (row.score >= 0.5) != true_labels[row.page_id] for row in held_out
    )
    assert held_out and error_count <= sum(
        true_labels[row.page_id] for row in held_out
    ) + 0.02 * len(held_out)
