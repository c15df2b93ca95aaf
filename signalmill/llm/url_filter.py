"""Allow or block URLs using explicit rules, falling back to logistic regression when no rule matches.

Scoring is a single expression of built-in functions with the weights as a literal, so it needs no shuffle, join
or Python UDF. Only the bounded training sample goes through MLlib.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.arrays import bind_once
from signalmill.llm.texts import char_ngrams
from signalmill.operators.execution import materialize
from signalmill.operators.sampling import sample_fraction, random_sort_keys

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths with the prefix ``path`` on ``host`` (lowercase) and its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not '{self.verdict}'"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic model whose log-odds of blocking are ``intercept`` plus the ``weights`` of the hashed n-grams."""

    intercept: float
    weights: Sequence[float] = (0.0,)

    def block_probability(self, host: Column, path: Column) -> Column:
        def compute_log_odds(weights: Column) -> Column:
            # Compute the same feature index that HashingTF assigns to a 64-bit term.
            return F.aggregate(
                _ngram_hashes(host, path),
                F.lit(self.intercept),
                lambda acc, term: acc
                + weights[F.pmod(F.hash(term), len(self.weights))],
            )

        weights_literal = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )
        return 1 / (1 + F.exp(-bind_once(weights_literal, compute_log_odds)))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' up to '/', '?' or '#'; empty if there is no '://'."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to '?' or '#'; empty if there is no '://'."""
    return _extract_url_part(url, 2)


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``url`` and ``blocked`` for pages that match a rule, as training labels for generalizing the rules."""
    matched_df = _with_matching_rule(pages.select("url"), rules).filter(
        F.isnotnull("rule")
    )
    return matched_df.select("url", (F.col("rule.verdict") == BLOCK).alias("blocked"))


def train_url_model(
    labeled_df: DataFrame,
    max_rows: int = 10_000,
    num_features: int = 1 << 14,
    reg_param: float = 0.01,
) -> UrlModel:
    """Fit a model on ``url`` and boolean ``blocked``, using a deterministic sample of at most ``max_rows`` rows.

    Rows are deduplicated and rows with nulls are dropped. Unless both classes are present, the model is constant:
    it blocks only if the sample is non-empty and every example is blocked.
    """
    valid_df = labeled_df.select(
        F.col("url").cast("string"), F.col("blocked").cast("boolean")
    ).dropna()
    # Downsample first, so that only about twice the final sample size is shuffled and sorted.
    presampled_df = sample_fraction(
        valid_df,
        "url",
        2 * max_rows / max(valid_df.agg(F.approx_count_distinct("url")).first()[0], 1),
    )
    sample_df = (
        presampled_df.distinct()
        .orderBy(*random_sort_keys("url"), "blocked")
        .limit(max_rows)
    )
    terms = _ngram_hashes(url_host(F.col("url")), url_path(F.col("url")))
    train_df = materialize(
        sample_df.select(
            terms.alias("terms"), F.col("blocked").cast("double").alias("label")
        )
    )
    num_blocked, num_allowed = train_df.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not num_blocked or not num_allowed:
        return UrlModel(math.log((num_blocked + 1) / (num_allowed + 1)))
    features_df = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    ).transform(train_df)
    # Standardization would under-regularize rare n-grams and let the model overfit to individual URLs.
    model = LogisticRegression(regParam=reg_param, standardization=False, tol=1e-4).fit(
        features_df
    )
    return UrlModel(model.intercept, tuple(model.coefficients.toArray().tolist()))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each row.

    The longest matching rule applies; ties prefer the longer host, then the block rule. If no rule matches,
    ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``. A null, empty or malformed
    ``url`` has an empty host and path, which the model scores as usual. URLs are never truncated.
    Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    with_rule_df = _with_matching_rule(pages.select("page_id", "url"), rules)
    scored_df = with_rule_df.withColumn(
        "block_probability", model.block_probability(F.col("host"), F.col("path"))
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("rule.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict,
        "block_probability",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _HOST_AND_PATH_PATTERN, group
    )


def _with_matching_rule(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    )
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in rules_by_priority
    )
    parsed_df = df.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    return parsed_df.withColumn(
        "rule",
        F.coalesce(*matches, F.lit(None).cast("struct<name: string, verdict: string>")),
    )


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Hash the n-grams of the host and path, each wrapped in boundary markers and salted with its part name."""

    def hash_part(name: str, part: Column) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = F.concat(*(char_ngrams(padded, size) for size in NGRAM_SIZES))
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(name), ngram))

    return F.concat(hash_part("host", host), hash_part("path", path))
