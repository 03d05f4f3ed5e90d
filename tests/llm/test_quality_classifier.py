"""Tests for the quality classifier's gradients, attention weights and accuracy on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from kerbstone.llm.attention import AttentionNetwork
from kerbstone.llm.passages import PassageBags, extract_passage_features
from kerbstone.llm.quality_classifier import QualityClassifier
from kerbstone.llm.queries import classify_quality
from tests.comparing import assert_same_rows, fetch_sql_rows, to_sorted_tuples, values
from tests.llm.texts import EDGE_CASE_TEXTS, prose, make_low_quality_text, split_words


def make_text_with_bad_passage(seed):
    """Generate six passages of prose. For odd seeds, the passage at index `seed % 6` is low quality."""
    passages = [prose(6 * seed + i, 64) for i in range(6)]
    if seed % 2:
        passages[seed % 6] = make_low_quality_text(3 * seed, 64)
    return "\n".join(passages)


@pytest.fixture(scope="module")
def training(documents, cluttered):
    labels = [
        *[(seed, 1 - seed % 2) for seed in range(120)],
        (0, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (999, 1),
    ]
    docs = documents(
        [(seed, make_text_with_bad_passage(seed)) for seed in [*range(120), 5]]
    )
    return docs, cluttered("doc_id bigint, quality int", labels)


@pytest.fixture(scope="module")
def classifier(training):
    return QualityClassifier.fit(*training, max_examples=100)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionNetwork(
        *[rng.normal(size=param.shape) for param in AttentionNetwork.initial(3, rng, 4)]
    )
    bags = PassageBags(rng.normal(size=(8, 3)), np.array([1, 4, 3]))
    labels = np.array([1, 0, 1])

    def compute_loss():
        probability = network.forward(bags).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for weights, gradients in zip(network, network.gradient(bags, labels)):
        for idx in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[idx] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradients[idx], abs=1e-4
            )


def test_passage_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, prose(0, 129), "one", "one"]
    batched = extract_passage_features(pa.array(texts))
    unbatched = [
        extract_passage_features(pa.array([text], pa.string())).features
        for text in texts
    ]
    assert np.array_equal(batched.features, np.vstack(unbatched))


def test_attention_identifies_bad_passage_in_unseen_documents(documents, classifier):
    scored = classifier.score(
        documents(
            [(seed, make_text_with_bad_passage(seed)) for seed in range(200, 240)]
        )
    ).collect()
    assert all(row.predicted == 1 - row.doc_id % 2 for row in scored)
    assert all(row.top_passage == row.doc_id % 6 for row in scored if row.doc_id % 2)


def test_scores_all_passages_of_edge_case_documents(documents, odd_records, classifier):
    docs = documents(odd_records)
    scored = classifier.score(docs).collect()
    expected = [
        (doc_id, max(1, -(-len(split_words(text)) // 64)))
        for doc_id, text in odd_records
    ]
    assert [(row.doc_id, row.n_passages) for row in scored] == expected
    assert all(0 <= row.score <= 1 for row in scored)
    accepted = [doc for doc, row in zip(docs.collect(), scored) if row.predicted]
    assert_same_rows(classifier.keep_good(docs).collect(), accepted)


def test_scores_are_unchanged_after_refit_and_reload(
    spark, training, classifier, tmp_path
):
    docs, labels = training
    refitted = QualityClassifier.fit(
        docs.repartition(5), labels.repartition(3), max_examples=100
    )
    refitted.save(spark, f"{tmp_path}/c.json")
    assert to_sorted_tuples(
        QualityClassifier.load(spark, f"{tmp_path}/c.json").score(docs)
    ) == to_sorted_tuples(classifier.score(docs))


def test_scores_are_neutral_without_training_examples(documents, training):
    docs, labels = training
    for untrained in (
        QualityClassifier.fit(documents([]), labels),
        QualityClassifier.fit(*training, max_text_bytes=9),
    ):
        assert set(values(untrained.score(docs), "score")) == {0.5}
    assert untrained.score(documents([])).isEmpty()


def test_job_meets_accuracy_target_on_held_out_documents(spark, sample_dir):
    labels = dict(fetch_sql_rows("SELECT doc_id, quality FROM labels", sample_dir))
    scored = classify_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )
