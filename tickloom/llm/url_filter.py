"""URL filtering with explicit rules, falling back to gradient-boosted trees when no rule matches.

Parsing, rules, features and the fitted trees are all SQL expressions, so classification is a single pass
in the JVM with no shuffle. The trees are trained with Spark ML on a bounded sample of labeled URLs, which
also bounds the size of the broadcast table of suffix statistics.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import temp_column_name, stage
from tickloom.operators.relational import evaluate_once

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Each suffix's block rate is smoothed toward the overall rate with a prior weight of this many URLs.
_SUFFIX_PRIOR = 20
# Training URLs use out-of-fold suffix statistics to prevent target leakage.
_NUM_FOLDS = 5

# Matches HTML comments, boilerplate elements with their content, and all remaining tags.
_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(head|script|style|nav|header|footer|aside)\b.*?(?:</\1\s*>|\z)|<[^>]*+>?"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for ``host`` and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The fitted trees (None unless both classes were seen) and the block ``rate`` per ``kind`` and ``suffix``."""

    trees: GBTClassificationModel | None
    suffix_rates: DataFrame
    blocked_share: float


def _extract_url_part(group_index: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, group_index), F.lit(""))


def extract_host() -> Column:
    """Extract the host from the ``url`` column with ASCII letters lowercased, or an empty string if there is none."""
    return F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def _extract_suffixes() -> dict[str, Column]:
    return {
        "top_level": F.substring_index(extract_host(), ".", -1),
        "domain": F.substring_index(extract_host(), ".", -2),
        "extension": F.lower(
            F.regexp_extract(_extract_url_part(2), r"\.([A-Za-z0-9]{1,8})\z", 1)
        ),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of ``text`` in bits per character."""

    def entropy_term(character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character, F.lit(""))) / F.length(
            text
        )
        return -probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(
        characters, F.lit(0.0), lambda acc, character: acc + entropy_term(character)
    )


def lexical_features(suffix_rates: Mapping[str, Column]) -> dict[str, Column]:
    """Build features from the ``url``, ``host`` and ``path`` columns and the block rate of each kind of suffix."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    features = {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "host_hyphens": count_matches(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(_extract_url_part(3), "[^&]+"),
    }
    for kind, suffix in _extract_suffixes().items():
        features[f"{kind}_length"] = F.length(suffix)
        features[f"{kind}_blocked"] = suffix_rates[kind]
    return {name: value.cast("double") for name, value in features.items()}


def with_features(
    urls: DataFrame,
    output_col: str,
    rates: DataFrame,
    default_rate: float,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Add the feature array as ``output_col``.

    ``rates`` is joined on each suffix and ``join_keys``. Unmatched suffixes get ``default_rate``.
    """
    lookup_cols = {kind: temp_column_name() for kind in _extract_suffixes()}
    for kind, suffix in _extract_suffixes().items():
        rate_struct = F.col(lookup_cols[kind])
        kind_rates = rates.where(F.col("kind") == kind).select(
            F.struct("*").alias(lookup_cols[kind])
        )
        join_conditions = [
            suffix == rate_struct["suffix"],
            *(F.col(key) == rate_struct[key] for key in join_keys),
        ]
        urls = urls.join(F.broadcast(kind_rates), join_conditions, "left")
    features = lexical_features(
        {
            kind: F.coalesce(F.col(name)["rate"], F.lit(default_rate))
            for kind, name in lookup_cols.items()
        }
    )
    return evaluate_once(urls, output_col, F.array(*features.values())).drop(
        *lookup_cols.values()
    )


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``. Block rules take precedence on ties."""
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed = urls.withColumns({"host": extract_host(), "path": _extract_url_part(2)})
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def label_by_content(pages: DataFrame, min_words: int = 50) -> DataFrame:
    """Derive weak labels (url, blocked) from the ``html`` of crawled pages, for when no reviewed labels exist.

    A page is blocked if its main text, excluding menus, footers and scripts, is low quality: it has fewer
    than ``min_words`` words, less than a third of them are distinct, or letters make up less than 70% of its
    non-whitespace characters. Labels do not depend on the URL, so the trees learn only the real correlation
    between URLs and page quality, which may be weak. Pages with null ``html`` get no label.
    """
    texts = pages.where(F.col("html").isNotNull()).select("url", "html")
    texts = evaluate_once(texts, "text", F.regexp_replace("html", _MARKUP_PATTERN, " "))
    words = F.col("words")
    letter_count = F.length(F.array_join(words, ""))
    non_whitespace_count = F.length(F.regexp_replace("text", r"\s+", ""))
    is_repetitive = F.size(F.array_distinct(words)) < F.size(words) / 3
    is_low_quality = (
        (F.size(words) < min_words)
        | is_repetitive
        | (letter_count < 0.7 * non_whitespace_count)
    )
    tokenized = evaluate_once(
        texts, "words", F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0)
    )
    return tokenized.select("url", is_low_quality.alias("blocked"))


def fit_url_model(
    labeled_urls: DataFrame, max_rows: int = 50_000, trees: int = 20, max_depth: int = 4
) -> UrlModel:
    """Fit trees on up to ``max_rows`` distinct rows of ``labeled_urls`` (url, blocked), sampled by hash.

    Statistics are kept for every suffix in the sample. Rows containing nulls are ignored. Unless both
    classes are present, no trees are fitted and every URL's score is the smoothed fraction of blocked
    examples, which is below 0.5 if there are none.
    """
    examples = (
        labeled_urls.select("url", F.col("blocked").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    sampled_examples = examples.orderBy(F.xxhash64("url"), "url", "label").limit(
        max_rows
    )
    sample = stage(
        sampled_examples.withColumn(
            "fold", F.pmod(F.xxhash64("url"), F.lit(_NUM_FOLDS))
        )
    )
    sample_size, blocked_count = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (blocked_count + 1) / (sample_size + 3)
    rates = stage(_compute_suffix_rates(sample, base_rate))
    if blocked_count in (0, sample_size):
        return UrlModel(None, rates, base_rate)
    other_folds = F.array_remove(
        F.sequence(F.lit(0).cast("long"), F.lit(_NUM_FOLDS - 1)), F.col("fold")
    )
    out_of_fold_rates = stage(
        _compute_suffix_rates(
            sample.withColumn("fold", F.explode(other_folds)), base_rate, "fold"
        )
    )
    featurized = with_features(
        apply_rules(sample, ()), "features", out_of_fold_rates, base_rate, ["fold"]
    )
    training_data = stage(
        featurized.select(array_to_vector("features").alias("features"), "label")
    )
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=20, seed=0
    )
    return UrlModel(classifier.fit(training_data), rates, base_rate)


def _compute_suffix_rates(
    sample: DataFrame, base_rate: float, *group_keys: str
) -> DataFrame:
    suffixes = [
        F.struct(F.lit(kind).alias("kind"), suffix.alias("suffix"))
        for kind, suffix in _extract_suffixes().items()
    ]
    rate = (F.sum("label") + _SUFFIX_PRIOR * base_rate) / (F.count("*") + _SUFFIX_PRIOR)
    return (
        sample.select("label", *group_keys, F.inline(F.array(*suffixes)))
        .groupBy("kind", "suffix", *group_keys)
        .agg(rate.alias("rate"))
    )


def _ensemble_margin(trees: GBTClassificationModel, features_col: str) -> Column:
    """Compile the weighted sum of the trees into one SQL expression, avoiding ML vectors and UDF calls."""
    expressions = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in trees.trees
    ]
    terms = [
        f"{weight!r}D * {sql}" for weight, sql in zip(trees.treeWeights, expressions)
    ]
    return F.expr(" + ".join(terms).format(features=features_col))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next node of a Spark ML debug string to SQL: "Predict: v" or "If (feature n <= t)" ... "Else" ..."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\S+)", line):
        return f"({leaf[1]}D)"
    feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF({{features}}[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def filter_urls(
    urls: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the model's ``score`` between 0 and 1, and the ``verdict``.

    A matching rule determines the verdict; otherwise it is "block" for scores of at least 0.5 and "allow"
    for the rest. The host runs from the first "://" to the next "/", "?" or "#", with ASCII letters
    lowercased, and the path from there to "?" or "#". If ``url`` is null or has no "://", both are empty
    and no rule matches.

    Each row is classified independently on its full, untruncated URL, so duplicate rows and null ids are
    preserved. Empty input produces empty output. Existing columns with the same names as the added ones
    are overwritten; all others pass through.
    """
    annotated = apply_rules(urls, rules)
    features_col = temp_column_name()
    if model.trees:
        annotated = with_features(
            annotated, features_col, model.suffix_rates, model.blocked_share
        )
        # Spark ML's logistic loss uses labels of 1 and -1, so the margin is half the log odds.
        score = (1 + F.tanh(_ensemble_margin(model.trees, features_col))) / 2
    else:
        score = F.lit(model.blocked_share)
    scored = annotated.withColumn("score", score).drop(features_col)
    return scored.withColumn(
        "verdict",
        F.coalesce("verdict", F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)),
    )
