"""Tests for SimHash fingerprints and near-duplicate groups, checked against an all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from kerbstone.llm import simhash
from kerbstone.llm.queries import group_near_duplicates
from kerbstone.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from kerbstone.operators import joins
from kerbstone.runtime.snapshots import snapshot
from tests.comparing import assert_same_rows, fetch_sql_rows, to_sorted_tuples
from tests.llm.plans import get_shuffled_columns
from tests.llm.texts import split_lowercase_words, prose

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, max_distance=2):
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance]
    )


def reference_rows(records):
    hashed = [(doc_id, reference_fingerprint(text)) for doc_id, text in records]
    components = reference_groups([fp for _, fp in hashed])
    rows_with_id = [(doc_id, fp) for doc_id, fp in hashed if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in hashed
    ]


def make_near_duplicate_chain():
    """Yield (doc_id, text) versions of a long document, each differing from the previous one by one word."""
    words = prose(9, 1500).split()
    for version in range(25):
        words[version * 50] = f"edit{version}"
        yield 200 - version, " ".join(words)


@pytest.mark.parametrize(
    ("max_distance", "crowded"),
    [(0, 16), (1, 16), (2, 1), (2, 16), (2, 10_000), (3, 4), (4, 60)],
)
def test_edges_match_reference_components_within_hamming_distance(
    table, monkeypatch, max_distance, crowded
):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(max_distance)
    centres = [0, UINT64_MASK, *[rng.getrandbits(64) for _ in range(60)]]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for centre in centres * 4 + centres[:3] * 120
    }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    signed_edges = build_fingerprint_edges(
        snapshot(table("fingerprint bigint", signed)), max_distance
    ).collect()
    edges = [(a & UINT64_MASK, b & UINT64_MASK) for a, b in signed_edges]
    assert all((a ^ b).bit_count() <= max_distance for a, b in edges)
    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, max_distance
    )


def test_edge_count_is_bounded_when_many_fingerprints_share_a_segment(spark):
    skewed_fingerprints = snapshot(spark.range(2**10).toDF("fingerprint"))
    edges = build_fingerprint_edges(skewed_fingerprints).collect()
    assert len(set(find_connected_components(range(2**10), edges).values())) == 1
    assert len(edges) < 65 * 2**10


@pytest.mark.parametrize("limits", [None, "nothing_is_small"])
def test_groups_match_reference_on_edge_cases_and_chains(
    documents, odd_records, request, monkeypatch, limits
):
    if limits:
        request.getfixturevalue(limits)
        monkeypatch.setattr(simhash, "TASK_LINKS", 2)
    records = [
        *odd_records,
        *make_near_duplicate_chain(),
        (300, "two\n  words"),
        (301, "ONE"),
    ]
    actual = near_duplicate_groups(documents(records)).collect()
    assert_same_rows(
        [
            (doc_id, fp & UINT64_MASK, component_id)
            for doc_id, fp, component_id in actual
        ],
        reference_rows(records),
    )
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


@pytest.mark.parametrize("limits", [None, "nothing_is_small"])
def test_deduplication_keeps_one_row_per_group(documents, request, limits):
    if limits:
        request.getfixturevalue(limits)
    a, b, c, d = map(prose, range(4))
    records = [
        (1, a),
        (1, a),
        (2, a),
        (3, b),
        (3, c),
        (0, c),
        (None, d),
        (None, d),
        (None, a),
        (8, None),
        (9, " "),
    ]
    docs = documents(records)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, d),
        (0, c),
        (1, a),
        (3, b),
        (8, None),
    ]


def test_deduplication_avoids_shuffling_text_when_duplicates_are_rare(
    documents, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    deduplicated_df = drop_near_duplicates(
        documents([(doc_id, prose(doc_id % 97)) for doc_id in range(100)])
    )
    assert get_shuffled_columns(deduplicated_df) == []
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(97)
    ]


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).isEmpty()


def test_job_matches_reference_groups(spark, small_dir):
    expected = reference_rows(
        fetch_sql_rows("SELECT doc_id, text FROM documents", small_dir)
    )
    actual = group_near_duplicates(spark, small_dir).collect()
    assert_same_rows(
        actual,
        [(doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected],
    )
