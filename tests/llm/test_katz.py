"""Tests for the Katz backoff model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from kerbstone.llm import katz, ngram_tables, word_codes
from kerbstone.llm.katz import KatzModel, good_turing_counts
from kerbstone.llm.ngram_tables import (
    ShardRouter,
    distinct,
    compress_matrix,
    compress_keys,
    decompress_matrix,
    decompress_keys,
)
from kerbstone.llm.queries import score_by_language_model
from tests.comparing import assert_same_rows, fetch_sql_rows, to_sorted_tuples
from tests.llm.texts import split_lowercase_words, prose

START = "\tstart"
END = "\tend"
UNKNOWN = "\tunknown"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for history, word in (ngram for text in texts for ngram in self.events(text)):
            for offset in range(order):
                self.followers[history[offset:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for history, counts in self.followers.items():
            counts_of_counts[len(history)].update(counts.values())
        self.discounted = [
            good_turing_counts([freqs[count] for count in range(7)])
            for freqs in counts_of_counts
        ]
        self.weights = cache(self.weigh)

    def events(self, text):
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def weigh(self, history):
        counts = self.followers[history]
        total = counts.total() + (min(counts.values()) > 5)
        probs = {
            word: (n if n > 5 else self.discounted[len(history)][n]) / total
            for word, n in counts.items()
        }
        normalizer = (
            1 - math.fsum(self.probability(history[1:], word) for word in probs)
            if history
            else len(probs) + 1
        )
        return probs, (1 - math.fsum(probs.values())) / normalizer

    def probability(self, history, word):
        if history not in self.followers:
            return self.probability(history[1:], word)
        probs, backoff = self.weights(history)
        return probs.get(word) or backoff * (
            self.probability(history[1:], word) if history else 1
        )

    def scores(self, text):
        ngrams = self.events(text)
        counts = self.followers[()]
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        unigram_score = math.fsum(
            math.log10((counts[word] + 0.5) / smoothed_total) for _, word in ngrams
        )
        score = math.fsum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(word in counts for _, word in ngrams),
            unigram_score,
            score,
        )


@pytest.fixture
def many_small_shards(monkeypatch):
    monkeypatch.setattr(katz, "TOKENS_PER_SHARD", 7_000)
    monkeypatch.setattr(word_codes, "BLOCK_BYTES", 100)
    monkeypatch.setattr(word_codes, "MAX_SHORT_CODES", 30)


def test_total_good_turing_discount_equals_singleton_count():
    counts_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounted = good_turing_counts(counts_of_counts)
    assert discounted[1] == pytest.approx((0.6 - 0.21) / 0.79)
    assert sum(
        counts_of_counts[count] * (count - discounted[count]) for count in range(6)
    ) == pytest.approx(1000)
    assert good_turing_counts([0, 0, 4, 0, 0, 0, 0]) == [0, 0.5, 1.5, 2.5, 3.5, 4.5]


@pytest.mark.usefixtures("many_small_shards")
@pytest.mark.parametrize(("order", "max_fan_out"), [(1, 512), (2, 2), (3, 512)])
def test_scores_match_reference_on_edge_cases(
    spark, documents, odd_records, tmp_path, monkeypatch, order, max_fan_out
):
    monkeypatch.setattr(ngram_tables, "MAX_FAN_OUT", max_fan_out)
    train_records = odd_records + [(50, "always then " * 9)]
    KatzModel.train(documents(train_records), order, str(tmp_path))
    eval_records = odd_records + [
        (60 + seed, f"{prose(seed)} always unheard then") for seed in range(10, 20)
    ]
    reference = ReferenceKatzModel([text for _, text in train_records], order)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in eval_records]
    assert_same_rows(
        KatzModel.load(spark, str(tmp_path)).score(documents(eval_records)).collect(),
        expected,
    )

    vocab = list(reference.followers[()])
    for history, _ in reference.events("always then ka unheard to mi"):
        oov_mass = (len(vocab) + 1) * reference.probability(history, UNKNOWN)
        assert math.fsum(
            reference.probability(history, word) for word in vocab
        ) + oov_mass == pytest.approx(1, 1e-12)


def test_handles_empty_training_and_scoring_data(documents):
    model = KatzModel.train(documents([]))
    assert to_sorted_tuples(model.score(documents([(1, "never seen")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents([])).isEmpty()


def test_load_rejects_incomplete_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KatzModel.load(spark, str(tmp_path))


def test_job_trains_on_four_folds_and_scores_all_documents(spark, small_dir):
    docs = fetch_sql_rows("SELECT doc_id, text FROM documents", small_dir)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs}
    reference = ReferenceKatzModel(
        [text for doc_id, text in docs if not held_out[doc_id]], order=2
    )
    scores = {doc_id: reference.scores(text) for doc_id, text in docs}
    n_train_tokens = reference.followers[()].total()
    expected = [
        (doc_id, held_out[doc_id], *stats[:2], n_train_tokens, *stats[2:])
        for doc_id, stats in scores.items()
    ]
    assert_same_rows(score_by_language_model(spark, small_dir).collect(), expected)


def test_key_deduplication_and_compression_are_lossless():
    rng = np.random.default_rng(0)
    words = rng.choice(np.array([0, 1, 300, 2**63 + 5, 2**64 - 1], np.uint64), (3, 400))
    keys, inverse_indices = distinct(words)
    assert np.array_equal(keys, np.unique(words, axis=1)) and np.array_equal(
        keys[:, inverse_indices], words
    )
    assert np.array_equal(decompress_keys(compress_keys(keys)), keys)
    matrix = rng.normal(size=(2, 100_000))
    assert np.array_equal(decompress_matrix(compress_matrix(matrix)), matrix)


def test_multi_hop_routing_limits_fan_out_and_reaches_same_shard():
    router = ShardRouter.covering(20_000_000)
    assert router.n_hops == 3 and 20_000_000 <= router.n_shards < 21_000_000
    keys = np.arange(50_000, dtype=np.uint64)[None]
    final_shards = set()
    for sender in (-5, 0, 123_456_789):
        hop_keys = keys
        for hop in range(router.n_hops):
            routes = router.deal(hop_keys, sender, hop)
            assert len(routes) <= router.fan_out
            sender, hop_keys = next(
                (receiver, hop_keys[:, idx])
                for receiver, idx in routes.items()
                if idx[0] == 0
            )
        final_shards.add(sender)
    assert len(final_shards) == 1
