"""URL filtering: apply explicit rules first, then fall back to a classifier for URLs that match no rule.

The classifier is a logistic regression on hashed character n-grams of host and path. Parsing,
rule matching, hashing and scoring all run in the JVM as a single map stage.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.llm.texts import text_or_empty, temp_column_name
from stratafit.storage.scratch import cached, make_scratch_path

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
FEATURES_PER_PART = 2**15
MAX_EXAMPLES = 100_000
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule that matches a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty without `://`."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty without `://`."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlFilter:
    """A fitted URL filter. Without training data, `regression` is None and the classifier blocks nothing."""

    regression: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        url_col: str = "url",
        label_col: str = "blocked",
        penalty: float = 0.0003,
        max_examples: int = MAX_EXAMPLES,
    ) -> UrlFilter:
        """Fit on URLs with a Boolean label, using at most `max_examples` distinct non-null rows sampled by hash."""
        df = labelled_df.select(
            F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label")
        )
        sample_df = (
            df.dropna()
            .distinct()
            .orderBy(F.xxhash64("url"), "url", "label")
            .limit(max_examples)
        )
        # Use one partition: each sends a full gradient per iteration, which costs more than processing its few rows.
        with cached(sample_df.coalesce(1)) as train_df:
            if train_df.isEmpty():
                return cls(None)
            estimator = LogisticRegression(
                family="binomial", regParam=penalty, standardization=False, tol=1e-3
            )
            model = estimator.fit(
                _with_features(_with_host_and_path(train_df, "url"), "features")
            )
        # Save and reload to drop the model's reference to its training session, which is not always serializable.
        path = make_scratch_path(labelled_df.sparkSession)
        model.save(path)
        return cls(LogisticRegressionModel.load(path))

    def judge(
        self,
        pages_df: DataFrame,
        rules: Sequence[UrlRule] = (),
        url_col: str = "url",
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add `host`, `path`, `rule`, `verdict` and `block_probability`, replacing columns of those names.

        The longest matching rule takes precedence, with ties going to block rules. If no rule matches,
        `rule` is null and the URL is blocked when its probability is at least `threshold`. A null URL
        or one without `://` has an empty host and path. URLs are neither truncated nor deduplicated,
        and empty input produces empty output.
        The rules compile to a single expression, so use a small curated list rather than a bulk feed.
        """
        if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
            raise ValueError(f"A rule's verdict must be '{ALLOW}' or '{BLOCK}'.")
        matched = _first_matching_rule(
            sorted(
                rules,
                key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
            )
        )
        model_verdict = F.when(
            F.col("block_probability") >= threshold, BLOCK
        ).otherwise(ALLOW)
        return self._with_probability(
            _with_host_and_path(pages_df, url_col)
        ).withColumns(
            {
                "rule": matched["rule"],
                "verdict": F.coalesce(matched["verdict"], model_verdict),
            }
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        if self.regression is None:
            return df.withColumn("block_probability", F.lit(0.0))
        features_col = temp_column_name()
        prob_col = temp_column_name()
        model = (
            self.regression.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(prob_col)
        )
        scored_df = (
            model.setRawPredictionCol("")
            .setPredictionCol("")
            .transform(_with_features(df, features_col))
        )
        return scored_df.withColumn(
            "block_probability", vector_to_array(F.col(prob_col))[1]
        ).drop(features_col, prob_col)


def _with_host_and_path(df: DataFrame, url_col: str) -> DataFrame:
    return df.withColumns(
        {
            "host": url_host(text_or_empty(url_col)),
            "path": url_path(text_or_empty(url_col)),
        }
    )


def _with_features(df: DataFrame, output_col: str) -> DataFrame:
    """Hash host and path n-grams into separate halves of the feature vector, so each gets its own weights."""
    temp_cols = {
        part: (temp_column_name(), temp_column_name()) for part in ("host", "path")
    }
    for part, (terms_col, hashed_col) in temp_cols.items():
        # Add boundary markers, then use a lookahead to extract overlapping n-grams in one pass.
        marked = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{n}}}))."))
                for n in NGRAM_SIZES
            )
        )
        hashing_tf = HashingTF(
            inputCol=terms_col,
            outputCol=hashed_col,
            numFeatures=FEATURES_PER_PART,
            binary=True,
        )
        df = hashing_tf.transform(df.withColumn(terms_col, ngrams)).drop(terms_col)
    hashed_cols = [hashed_col for _, hashed_col in temp_cols.values()]
    return (
        VectorAssembler(inputCols=hashed_cols, outputCol=output_col)
        .transform(df)
        .drop(*hashed_cols)
    )


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
