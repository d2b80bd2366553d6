"""Allow or block URLs using explicit rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host and path. Feature
extraction, training and scoring all run in Spark ML, and classification needs no shuffle.

Each input row produces one output row, regardless of its id. A URL that is null or has no ``://``
has an empty host and path, matches no rule and is scored by the intercept alone. Long URLs are not
truncated. If two matching rules have the same length, a block rule takes precedence. Empty input
produces an empty result.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        """Return whether the rule matches the ``host`` and ``path`` columns."""
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


def train_url_model(
    labelled_urls: DataFrame, num_features: int = 1 << 16, regularisation: float = 0.001
) -> PipelineModel:
    """Fit the classifier on rows where ``url`` and the boolean ``blocked`` label are non-null."""
    training_df = labelled_urls.select(
        *_extract_host_and_path(), F.col("blocked").cast("double"), "url"
    ).dropna()
    if training_df.select("blocked").distinct().count() < 2:
        raise ValueError("training needs both blocked and allowed URLs")
    hashing_tf = HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=num_features, binary=True
    )
    regression = LogisticRegression(
        labelCol="blocked",
        regParam=regularisation,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(
        training_df.withColumn("ngrams", _extract_ngrams())
    )


def classify_urls(
    pages: DataFrame,
    model: PipelineModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify the ``url`` of each ``page_id``.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` or null, the ``verdict``
    (``allow`` or ``block``) and the model's ``block_probability``. A URL that matches no rule is
    blocked if its probability exceeds ``threshold``.
    """
    rule_matches = [
        F.when(
            rule.fits(),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule)
        )
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    probability = vector_to_array(F.col("probability"))[1]
    model_verdict = F.when(probability > threshold, "block").otherwise("allow")
    urls = pages.select("page_id", *_extract_host_and_path()).withColumn(
        "ngrams", _extract_ngrams()
    )
    return model.transform(urls).select(
        "page_id",
        "host",
        "path",
        best_match["rule"].alias("rule"),
        F.coalesce(best_match["verdict"], model_verdict).alias("verdict"),
        probability.alias("block_probability"),
    )


def _extract_host_and_path() -> list[Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return [
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _extract_ngrams() -> Column:
    """Extract character n-grams from ``host`` and ``path``, prefixed with their source column."""

    def build_ngrams(column: str) -> Column:
        text = F.regexp_replace(
            F.concat(F.lit("."), F.lower(column), F.lit(".")), "[0-9]", "0"
        )
        ngram_arrays = [
            F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in NGRAM_SIZES
        ]
        return F.transform(
            F.concat(*ngram_arrays), lambda ngram: F.concat(F.lit(f"{column}:"), ngram)
        )

    return F.concat(build_ngrams("host"), build_ngrams("path"))
