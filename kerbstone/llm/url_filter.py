"""Allow or block URLs by the longest matching rule, falling back to logistic regression.

The model uses hashed character n-grams of the host and path, so it generalises from a small labelled
table to unseen URLs. Classification is a single pass without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from kerbstone.llm.expressions import null_to_empty
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.runtime.snapshots import snapshot

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 2**16

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is no `://`."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to `?` or `#`; empty if there is no `://`."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class UrlRules:
    """A short hand-written list of verdicts by `host/path`, such as `{"example.net/en/": "allow"}`.

    A rule fits its host and all subdomains if the URL's path starts with the rule's.
    """

    verdicts: Mapping[str, str]

    def __post_init__(self) -> None:
        for rule, verdict in self.verdicts.items():
            if "/" not in rule or verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"a rule is 'host/path' with {ALLOW!r} or {BLOCK!r}, not {rule!r} with {verdict!r}"
                )

    def decision(self, host: Column, path: Column) -> Column:
        """Return the `rule` and `verdict` of the longest match, or null if none. Ties go to the first rule listed."""
        best_match = lit(None).cast("struct<rule: string, verdict: string>")
        for rule in sorted(reversed(list(self.verdicts)), key=len):
            domain, _, prefix = rule.partition("/")
            is_match = (
                (host == domain) | host.endswith(f".{domain}")
            ) & path.startswith(f"/{prefix}")
            rule_match = struct(
                lit(rule).alias("rule"), lit(self.verdicts[rule]).alias("verdict")
            )
            best_match = when(is_match, rule_match).otherwise(best_match)
        return best_match

    def label(self, pages: DataFrame) -> DataFrame:
        """Return (url, verdict) rows for the pages that match a rule, as training examples for `UrlModel.fit`."""
        verdict = self.decision(extract_host(col("url")), extract_path(col("url")))[
            "verdict"
        ]
        return pages.select("url", verdict.alias("verdict")).filter(
            col("verdict").isNotNull()
        )


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression, or a constant block probability if the training data had only one class."""

    regression: LogisticRegressionModel | None
    blocked_share: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 5_000,
        regularisation: float = 1e-4,
    ) -> UrlModel:
        """Train on (url, verdict) rows, using at most `max_examples` distinct examples sampled by hash.

        Rows with a verdict other than allow or block are ignored. With no examples, the model allows every URL.
        """
        examples = snapshot(
            labelled.filter(col("verdict").isin(ALLOW, BLOCK))
            .select(
                *_host_and_path_columns(),
                (col("verdict") == BLOCK).cast("double").alias("label"),
            )
            .distinct()
            .orderBy(xxhash64("host", "path"), "host", "path", "label")
            .limit(max_examples),
            {"blocked_share": avg("label")},
        )
        blocked_share = examples.figures["blocked_share"] or 0.0
        if blocked_share in (0.0, 1.0):
            return cls(None, blocked_share)
        regression = LogisticRegression(
            regParam=regularisation, standardization=False, maxIter=60, tol=1e-5
        )
        # Save and reload: a freshly fitted model references its session, which cannot be serialized to tasks.
        path = new_scratch_path(labelled.sparkSession, "url-model")
        regression.fit(_with_features(examples.rows)).save(path)
        return cls(LogisticRegressionModel.load(path), blocked_share)

    def with_probability(self, urls: DataFrame) -> DataFrame:
        """Add `block_probability` to a DataFrame with `host` and `path` columns."""
        if self.regression is None:
            return urls.withColumn("block_probability", lit(self.blocked_share))
        scored = self.regression.transform(_with_features(urls))
        return scored.select(
            *urls.columns,
            vector_to_array(col("probability"))[1].alias("block_probability"),
        )


def classify_urls(
    pages: DataFrame, rules: UrlRules, model: UrlModel, max_probability: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability` for each input row.

    If no rule matches, `rule` is null and the URL is blocked if its probability exceeds
    `max_probability`. A URL that is null or lacks `://` is classified by the model with an empty
    host and path. Long URLs are not truncated, null ids and duplicate rows are preserved,
    and other columns are ignored.
    """
    rule_match = rules.decision(col("host"), col("path"))
    predicted = when(col("block_probability") > max_probability, BLOCK).otherwise(ALLOW)
    return model.with_probability(
        pages.select("page_id", *_host_and_path_columns())
    ).select(
        "page_id",
        "host",
        "path",
        rule_match["rule"].alias("rule"),
        coalesce(rule_match["verdict"], predicted).alias("verdict"),
        "block_probability",
    )


def _host_and_path_columns() -> list[Column]:
    return [
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    ]


def _with_features(urls: DataFrame) -> DataFrame:
    ngrams = urls.withColumn(
        "grams", concat(_character_ngrams("host"), _character_ngrams("path"))
    )
    counts = HashingTF(
        inputCol="grams", outputCol="counts", numFeatures=N_FEATURES
    ).transform(ngrams)
    return Normalizer(inputCol="counts", outputCol="features").transform(counts)


def _character_ngrams(col_name: str) -> Column:
    """Return a column's character n-grams with boundary markers, prefixed so host and path do not share weights."""
    padded = concat(lit("^"), col(col_name), lit("$"))
    # A lookahead finds overlapping n-grams in linear time, whereas each substring call would rescan from the start.
    ngrams = [
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in NGRAM_LENGTHS
    ]
    return transform(concat(*ngrams), lambda ngram: concat(lit(col_name[0]), ngram))
