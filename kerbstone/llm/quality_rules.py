"""Rule-based quality filtering using text statistics and a likelihood ratio against a trusted corpus.

Texts are represented as bags of hashed unigrams and bigrams. One multinomial is fitted to trusted texts and
one to the raw corpus, and each document is scored by its mean log-likelihood ratio, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). A threshold replaces their
resampling step, so results are deterministic. Only built-in Spark functions are used, and
scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    xxhash64,
)

from kerbstone.llm.expressions import WORD_PATTERN, let, extract_matches, null_to_empty

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Punctuation is a separate token and case is preserved, to distinguish prose from markup and all-caps text.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_WINDOW_WORDS = 3
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    `min_log_ratio` is in nats per n-gram. It is negative because, in a corpus as clean as the
    trusted texts, the log ratios are centred on zero and nothing should be filtered out.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log ratio of trusted-corpus probability to raw-corpus probability for each hash bucket."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: Column,
        raw: Column | None = None,
        n_buckets: int = 10_000,
    ) -> LikelihoodRatio:
        """Fit the weights from the n-gram counts of `text` in one pass, collecting only two counts per bucket.

        Rows matching `trusted` form the target corpus. Rows matching `raw`, or all rows by default, form
        the raw corpus. Raw counts use add-one smoothing, and trusted counts are smoothed towards the raw
        distribution, so a small trusted set shrinks the weights and an empty one gives zero weights.
        """
        raw_counts, trusted_counts = _bucket_counts(
            docs, lit(True) if raw is None else raw, trusted, n_buckets
        )
        raw_total = sum(raw_counts) + n_buckets
        trusted_total = sum(trusted_counts) + n_buckets
        return cls(
            tuple(
                math.log(
                    (trusted_count * raw_total / (raw_count + 1) + n_buckets)
                    / trusted_total
                )
                for raw_count, trusted_count in zip(raw_counts, trusted_counts)
            )
        )

    def mean_log_ratio(self, text: Column) -> Column:
        """Return the text's mean log-likelihood ratio per n-gram, or 0 if it has no n-grams."""
        # Use one string that Spark constant-folds into an array, instead of thousands of literals.
        weights = split(
            lit(",".join(f"{weight:.6f}" for weight in self.weights)), ","
        ).cast("array<double>")

        def add_weight(total: Column, ngram: Column) -> Column:
            return total + get(weights, pmod(ngram, lit(len(self.weights))))

        return let(
            ngram_hashes(text),
            lambda ngrams: aggregate(ngrams, lit(0.0), add_weight)
            / greatest(size(ngrams), lit(1)),
        )


def evaluate_quality(
    docs: DataFrame, ratio: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, text statistics, `base_failed`, `kept` and `log_ratio` for each input row.

    Words are delimited by ASCII whitespace. The statistics are `n_words`, `word_chars` (code points
    in words), `n_symbols` (characters in `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate
    an earlier line) and `n_repeat_words` (words in three-word windows that occur more than once).
    `base_failed` flags texts that are too short or too repetitive; the others are `kept` if their
    log ratio is greater than or equal to the threshold.

    Null text is treated as empty and therefore fails. Null ids and duplicate rows are evaluated like any
    other row, and other columns are ignored. The cost is O(n log n) in the text length.
    """
    return _apply_quality_rules(docs, col("doc_id"), ratio, rules).withColumnRenamed(
        "carried", "doc_id"
    )


def filter_by_quality(
    docs: DataFrame, ratio: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, preserving all columns."""
    return (
        _apply_quality_rules(docs, struct("*"), ratio, rules)
        .filter("kept")
        .select("carried.*")
    )


def ngram_hashes(text: Column) -> Column:
    """Return the text's unigram and bigram hashes; each bigram pairs a token with its predecessor."""
    return let(
        _token_hashes(text),
        lambda unigrams: concat(
            unigrams,
            transform(unigrams, lambda token, i: _pair_hash(unigrams, token, i)),
        ),
    )


def _token_hashes(text: Column) -> Column:
    return transform(extract_matches(text, _TOKEN_PATTERN), lambda token: F.hash(token))


def _pair_hash(unigrams: Column, token_hash: Column, index: Column) -> Column:
    return F.hash(get(unigrams, index - 1), token_hash)


def _bucket_counts(
    docs: DataFrame, raw: Column, trusted: Column, n_buckets: int
) -> list[tuple[int, ...]]:
    """Count `ngram_hashes` per bucket in the raw and trusted rows. Exploding lets bigram hashing use codegen."""
    flags = ("raw", "trusted")
    hashed = docs.select(
        raw.alias("raw"),
        trusted.alias("trusted"),
        _token_hashes(col("text")).alias("singles"),
    )
    # With a non-outer explode, Spark would add an empty-array filter that tokenises each text a second time.
    tokens = hashed.select("*", posexplode_outer("singles").alias("at", "own")).filter(
        "at IS NOT NULL"
    )
    bigram_hash = _pair_hash(col("singles"), col("own"), col("at"))
    ngrams = tokens.select(*flags, stack(lit(2), "own", bigram_hash).alias("ngram"))
    totals = ngrams.groupBy(pmod("ngram", lit(n_buckets))).agg(*map(count_if, flags))
    counts_by_bucket = {bucket: counts for bucket, *counts in totals.collect()}
    return list(
        zip(*[counts_by_bucket.get(bucket, (0, 0)) for bucket in range(n_buckets)])
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, ratio: LikelihoodRatio, rules: QualityRules
) -> DataFrame:
    text, words = col("text"), col("words")
    nonblank_lines = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": size(extract_matches(text, _SYMBOL_PATTERN)),
        "n_dup_lines": let(
            nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words, col("windows")),
    }
    stat_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    doc_stats = (
        docs.select(
            passthrough.alias("carried"),
            text,
            extract_matches(text, WORD_PATTERN).alias("words"),
        )
        # Keep this sort outside any lambda so that it uses codegen on a primitive array.
        .withColumn("windows", sort_array(_window_keys(words)))
        # A generator is evaluated once per row, whereas a struct expression would be inlined at every reference.
        .select(
            "carried",
            inline(
                array(struct(*stat_cols, ratio.mean_log_ratio(text).alias("log_ratio")))
            ),
        )
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passed = ~base_failed & (col("log_ratio") >= rules.min_log_ratio)
    return doc_stats.select(
        "carried",
        *counts,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio",
    )


def _window_words(words: Column, start: Column) -> list[Column]:
    return [
        get(words, start + offset if offset else start)
        for offset in range(_WINDOW_WORDS)
    ]


def _window_keys(words: Column) -> Column:
    """Return one key per window, with the hash of its words in the high bits and its start index in the low bits."""
    first_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    return transform(
        first_words,
        lambda _, start: shiftleft(
            xxhash64(*_window_words(words, start)), _START_BITS
        ).bitwiseOR(start),
    )


def _count_repeated_words(words: Column, sorted_keys: Column) -> Column:
    """Count the words in repeated windows. Only the few windows with matching hashes are compared by text."""

    def has_same_hash(left: Column, right: Column) -> Column:
        return shiftright(left.bitwiseXOR(right), _START_BITS) == 0

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        phrase = concat_ws(" ", *_window_words(words, start)).cast("binary")
        return struct(phrase.alias("phrase"), start.alias("start"))

    candidates = sort_array(
        transform(_adjacent_duplicates(sorted_keys, has_same_hash), decode_window)
    )
    windows = _adjacent_duplicates(
        candidates, lambda left, right: left["phrase"] == right["phrase"]
    )
    word_indices = transform(
        windows,
        lambda window: array(*[window["start"] + i for i in range(_WINDOW_WORDS)]),
    )
    return size(array_distinct(flatten(word_indices)))


def _adjacent_duplicates(
    sorted_array: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements of a sorted array that match an adjacent element according to `is_equal`."""

    def select_duplicates(elements: Column) -> Column:
        indices = sequence(lit(0), size(elements))
        match_indices = F.filter(
            indices, lambda i: is_equal(get(elements, i - 1), get(elements, i))
        )
        duplicate_indices = array_distinct(
            flatten(transform(match_indices, lambda i: array(i - 1, i)))
        )
        return transform(duplicate_indices, lambda i: get(elements, i))

    return let(sorted_array, select_duplicates)
