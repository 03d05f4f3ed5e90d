"""Tests for text statistics and the likelihood ratio, checked against pure-Python reference implementations."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from kerbstone.llm.quality_rules import (
    LikelihoodRatio,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
    ngram_hashes,
)
from kerbstone.llm.queries import judge_by_rules
from tests.comparing import assert_same_rows, fetch_sql_rows, values
from tests.llm.texts import prose, make_low_quality_text, split_words

NEUTRAL_LIKELIHOOD_RATIO = LikelihoodRatio((0.0,))


def reference_statistics(text):
    words = split_words(text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_reference_on_edge_cases(documents, odd_records):
    words = [f"w{i}" for i in range(76)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:75] + words[:25],
        words[:74] + words[:26],
    ]
    records = odd_records + [
        (100 + i, " ".join(case_words)) for i, case_words in enumerate(boundary_cases)
    ]
    results = evaluate_quality(documents(records), NEUTRAL_LIKELIHOOD_RATIO).collect()
    assert_same_rows(
        [row[:7] for row in results],
        [(doc_id, *reference_statistics(text)) for doc_id, text in records],
    )
    assert [row.kept for row in results[-4:]] == [False, True, True, False]


def test_likelihood_ratio_is_mean_log_ratio_of_two_multinomials(documents):
    raw_df = documents(
        [
            (seed, make_low_quality_text(seed) if seed < 6 else prose(seed))
            for seed in range(40)
        ]
    )
    ratio = LikelihoodRatio.fit(raw_df, expr("doc_id >= 20"), n_buckets=500)
    bags = [
        [ngram % 500 for ngram in ngrams]
        for ngrams in values(raw_df, ngram_hashes(col("text")))
    ]
    raw_counts, trusted_counts = (
        Counter(bucket for bag in corpus for bucket in bag)
        for corpus in (bags, bags[20:])
    )
    p_raw = [
        (raw_counts[bucket] + 1) / (raw_counts.total() + 500) for bucket in range(500)
    ]
    p_trusted = [
        (trusted_counts[bucket] + 500 * p_raw[bucket]) / (trusted_counts.total() + 500)
        for bucket in range(500)
    ]
    assert sum(p_trusted) == pytest.approx(1)

    results = evaluate_quality(raw_df, ratio).collect()
    expected = [
        sum(math.log(p_trusted[bucket] / p_raw[bucket]) for bucket in bag) / len(bag)
        for bag in bags
    ]
    assert [row.log_ratio for row in results] == pytest.approx(expected, abs=1e-6)
    assert [row.doc_id for row in results if not row.kept] == list(range(6))
    assert [
        row.doc_id for row in results if row.log_ratio < QualityRules().min_log_ratio
    ] == list(range(6))
    assert_same_rows(
        filter_by_quality(raw_df, ratio).collect(),
        raw_df.filter("doc_id >= 6").collect(),
    )


def test_clean_corpus_is_retained_with_or_without_trusted_documents(documents):
    clean_df = documents([(seed, prose(seed)) for seed in range(30)])
    for is_trusted in (expr("doc_id < 10"), lit(None).cast("boolean")):
        assert (
            filter_by_quality(
                clean_df, LikelihoodRatio.fit(clean_df, is_trusted)
            ).count()
            == 30
        )


def test_log_ratio_threshold_is_inclusive(documents):
    assert values(
        evaluate_quality(
            documents([(1, prose(1))]),
            NEUTRAL_LIKELIHOOD_RATIO,
            QualityRules(min_log_ratio=0.0),
        ),
        "kept",
    ) == [True]


def test_empty_input_returns_no_rows(documents):
    assert evaluate_quality(
        documents([]), LikelihoodRatio.fit(documents([]), lit(True))
    ).isEmpty()


def test_job_matches_labels_without_python_udfs_or_shuffles(spark, sample_dir, capsys):
    result_df = judge_by_rules(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    labels = dict(fetch_sql_rows("SELECT doc_id, quality FROM labels", sample_dir))
    labelled = [
        row
        for row in result_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert all(row.kept == labels[row.doc_id] for row in labelled)
