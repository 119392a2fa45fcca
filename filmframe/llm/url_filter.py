"""Allowing and blocking URLs by rules and by a logistic regression, with built-in functions only.

The regression sees the character n-grams of host and path, hashed into a fixed number of features
(Weinberger et al., 2009). It decides wherever no rule does.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from filmframe.functions.sql import array_literal
from filmframe.llm.frames import bounded_sample
from filmframe.sources.tables import materialize_table

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
N_FEATURES = 1 << 14
MAX_EXAMPLES = 10_000
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and all its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule applies."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """One weight per hashed feature."""

    weights: tuple[float, ...]

    def probability(self, features: Column) -> Column:
        """How likely a URL with these :func:`url_features` is to be blocked. Long URLs weigh no more than short."""
        weights = array_literal(self.weights, "double")
        sums = aggregate(
            features,
            array(lit(0.0), lit(0.0)),
            lambda sums, feature: array(sums[0] + weights[feature], sums[1] + 1),
            lambda sums: sums[0] / sqrt(sums[1]),
        )
        return 1 / (1 + exp(-sums))


def url_parts(url: Column) -> list[Column]:
    """``host``, with A-Z lower-cased, and ``path``. Both are empty for a null URL or one without ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return [
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def url_features(host: Column, path: Column, n_features: int) -> Column:
    """Feature 0, which every URL has, and the feature of each n-gram of the whole host and the whole path."""

    def hashed(part: Column, name: str, size: int) -> Column:
        grams = regexp_extract_all(
            concat(lit("^"), part, lit("$")), lit(f"(?s)(?=(.{{{size}}}))."), 1
        )
        return transform(
            grams, lambda gram: pmod(F.hash(lit(name), gram), lit(n_features - 1)) + 1
        )

    parts = {
        "host": host,
        "path": translate(path, string.ascii_uppercase, string.ascii_lowercase),
    }
    grams = [
        hashed(part, name, size) for name, part in parts.items() for size in GRAM_SIZES
    ]
    return concat(array(lit(0)), *grams)


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_features: int = N_FEATURES,
    steps: int = 25,
    learning_rate: float = 0.5,
    l2: float = 1e-4,
) -> UrlModel:
    """Learn from at most ``max_examples`` different URLs of a table with ``url`` and a boolean ``blocked``.

    Each step sums the gradient in one aggregation and moves the weights by AdaGrad. The two classes
    weigh the same. Rows with a null are skipped, and a URL with both labels is blocked. Without
    examples every URL has probability 0.5, which allows it.
    """
    known = labelled.filter(col("url").isNotNull() & col("blocked").isNotNull())
    distinct = known.groupBy("url").agg(
        F.max(col("blocked").cast("boolean")).alias("blocked")
    )
    parts = bounded_sample(distinct, "url", max_examples).select(
        "blocked", *url_parts(col("url"))
    )
    features = url_features(col("host"), col("path"), n_features).alias("features")
    # The sample is bounded, and in one partition a step needs no shuffle.
    examples = materialize_table(
        parts.select("blocked", features), "url_examples"
    ).coalesce(1)
    blocked = col("blocked")
    n_blocked, n_allowed = examples.agg(count_if(blocked), count_if(~blocked)).first()
    scale = 2 * when(blocked, n_blocked).otherwise(n_allowed) * sqrt(F.size("features"))

    weights = [0.0] * n_features
    squares = [1e-6] * n_features
    for _ in range(steps if n_blocked + n_allowed else 0):
        error = (
            UrlModel(tuple(weights)).probability(col("features"))
            - blocked.cast("double")
        ) / scale
        terms = examples.withColumn("error", error).select(
            "error", explode("features").alias("feature")
        )
        for feature, slope in terms.groupBy("feature").sum("error").collect():
            gradient = slope + l2 * weights[feature]
            squares[feature] += gradient**2
            weights[feature] = round(
                weights[feature]
                - learning_rate * gradient / math.sqrt(squares[feature]),
                6,
            )
    return UrlModel(tuple(weights))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest rule that fits decides, the first listed on ties. Otherwise ``rule`` is null and the URL
    is blocked above a probability of 0.5. Null and malformed URLs are judged by their empty host and
    path, null ids are passed on, repeated rows are each judged, and an empty table gives no rows.
    Nothing is shuffled, so it does not matter how many rows a host has.
    """
    host, path = col("host"), col("path")
    fitting = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    judged = pages.select("page_id", *url_parts(col("url"))).withColumns(
        {
            "rule": coalesce(
                *fitting, lit(None).cast("struct<name: string, verdict: string>")
            ),
            "block_probability": model.probability(
                url_features(host, path, len(model.weights))
            ),
        }
    )
    learned = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = coalesce("rule.verdict", learned).alias("verdict")
    return judged.select(
        "page_id",
        host,
        path,
        col("rule.name").alias("rule"),
        verdict,
        "block_probability",
    )
