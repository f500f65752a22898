"""Allow or block URLs using explicit rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams. Host and path are hashed and
L2-normalized separately, so that a long path cannot outweigh an informative host. Inference needs
no shuffle, and the model's size is fixed by the number of hash buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.frames import unwrap_columns, wrap_columns
from lapsewise.llm.urls import url_host, url_path
from lapsewise.sources.scratch import materialize, scratch_space

ALLOW = "allow"
BLOCK = "block"

_PARTS = ("host", "path")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.org/es/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlFeatures:
    """Feature hashing settings: character n-gram sizes and the bucket count per URL component."""

    gram_sizes: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 15

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` vector built from the ``host`` and ``path`` columns."""
        stages = []
        norm_cols = [f"{part}_unit" for part in _PARTS]
        for part, norm_col in zip(_PARTS, norm_cols):
            df = df.withColumn(f"{part}_grams", self._grams(part))
            hashing_tf = HashingTF(
                numFeatures=self.buckets, binary=True, inputCol=f"{part}_grams"
            )
            stages += [
                hashing_tf,
                Normalizer(inputCol=hashing_tf.getOutputCol(), outputCol=norm_col),
            ]
        stages.append(
            VectorAssembler(
                inputCols=norm_cols, outputCol="features", handleInvalid="keep"
            )
        )
        return PipelineModel(stages).transform(df)

    def _grams(self, column: str) -> Column:
        padded = F.concat(F.lit("^"), column, F.lit("$"))
        patterns = (F.lit(f"(?s)(?=(.{{{size}}}))") for size in self.gram_sizes)
        return F.concat(
            *(F.regexp_extract_all(padded, pattern, 1) for pattern in patterns)
        )


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted logistic regression, or a constant probability for single-class training data."""

    features: UrlFeatures
    regression: LogisticRegressionModel | None
    blocked_share: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``block_probability``, predicted from the ``host`` and ``path`` columns."""
        if self.regression is None:
            return df.withColumn("block_probability", F.lit(self.blocked_share))
        scored_df = self.regression.transform(self.features.add_to(df))
        return scored_df.withColumn(
            "block_probability", vector_to_array(F.col("probability"))[1]
        )


def fit_url_classifier(
    labelled_df: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    reg_param: float = 1e-4,
) -> UrlClassifier:
    """Train on all rows of ``url`` and boolean ``blocked``, with L2 penalty ``reg_param``.

    Unlabelled rows are ignored, and duplicates are kept. With single-class training data, every
    URL is assigned that class; with no training data, every URL is allowed.
    """
    label = F.col("blocked").cast("double").alias("label")
    df = labelled_df.select(
        url_host("url").alias("host"), url_path("url").alias("path"), label
    )
    with scratch_space(labelled_df.sparkSession):
        train_df = materialize(df.dropna(subset="label"), "url-examples")
        block_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
        if block_rate in (0.0, 1.0):
            return UrlClassifier(features, None, block_rate)
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-4
        )
        # Strip the vector metadata: it lists every bucket and is sent with each task of each pass.
        stripped = F.coalesce("features").alias("features")
        features_df = materialize(
            features.add_to(train_df).select("label", stripped), "url-features"
        )
        return UrlClassifier(features, estimator.fit(features_df), block_rate)


def classify_urls(
    pages_df: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches,
    ``rule`` is null and the classifier is used. A null, empty or scheme-less URL has an empty host
    and path, and URLs are never truncated. Every row is classified, including duplicates. Existing
    output columns are overwritten and others pass through. Empty input produces empty output.
    """
    if unknown_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"Unknown verdicts: {sorted(unknown_verdicts)}")
    host = F.col("host")
    path = F.col("path")
    probability = F.col("block_probability")
    rule_matches = (
        F.when(rule.fits(host, path), F.lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    prediction = F.array(
        F.lit(None), F.when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    )
    decision = F.coalesce(*rule_matches, prediction)
    return unwrap_columns(
        classifier.score(
            wrap_columns(pages_df, host=url_host("url"), path=url_path("url"))
        ),
        host=host,
        path=path,
        rule=decision[0],
        verdict=decision[1],
        block_probability=probability,
    )
