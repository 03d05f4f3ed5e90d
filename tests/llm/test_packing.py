"""Tests that sequence packing places every token exactly once, leaves no gaps and groups similar documents."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbstone.llm import packing
from kerbstone.llm.bpe import BpeTokenizer, resolve_tokenizer_path
from kerbstone.llm.curve import hilbert_index
from kerbstone.llm.packing import assemble_sequences, pack_documents
from kerbstone.llm.queries import pack_sequences
from kerbstone.llm.stages import BYTE_TOKENIZER
from tests.comparing import assert_same_rows, fetch_sql_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BpeTokenizer.load(spark, resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    hf_tokenizer = Tokenizer.from_buffer(tokenizer.definition.value)
    return lambda text: np.array(
        [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def validate_and_sort_pieces(pieces, sequence_length):
    """Return the pieces sorted by sequence and offset, asserting that there are no gaps or overlaps."""
    sorted_pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_edge_case_documents_round_trip_through_packing(
    documents, odd_records, tokenizer, ids_of
):
    restored = []
    for piece in validate_and_sort_pieces(
        pack_documents(documents(odd_records), tokenizer, 1, 100), 100
    ):
        if piece.start == 0:
            restored.append([piece.doc_id, piece.doc_tokens, b""])
        assert 4 * piece.start == len(restored[-1][2])
        restored[-1][2] += piece.ids
    assert_same_rows(
        restored,
        [
            (doc_id, len(ids_of(text)) // 4, ids_of(text))
            for doc_id, text in odd_records
        ],
    )


def test_layout_is_independent_of_partitioning_and_size_limits(
    documents, odd_records, tokenizer, request
):
    docs = documents(
        odd_records + [(doc_id, "the same text") for doc_id in range(100, 140)]
    )
    baseline = to_sorted_tuples(pack_documents(docs, tokenizer, 1, 100))
    request.getfixturevalue("nothing_is_small")
    assert (
        to_sorted_tuples(pack_documents(docs.repartition(5), tokenizer, 1, 100))
        == baseline
    )


def test_document_offsets_are_independent_of_run_size(
    documents, tokenizer, monkeypatch
):
    docs = documents(
        [(doc_id, f"word{doc_id} " * doc_id) for doc_id in range(60)]
    ).repartition(3)
    baseline = validate_and_sort_pieces(pack_documents(docs, tokenizer, 1, 100), 100)
    monkeypatch.setattr(packing, "RUN_ROWS", 4)
    assert (
        validate_and_sort_pieces(pack_documents(docs, tokenizer, 1, 100), 100)
        == baseline
    )


def test_documents_on_same_topic_are_packed_together(documents, tokenizer):
    topics = [
        "apple pear plum fig lime",
        "iron zinc lead tin gold",
        "red blue tan pink grey",
        "run walk hop swim fly",
    ]
    rng = random.Random(0)
    docs = documents(
        [
            (doc_id, " ".join(rng.choices(topics[doc_id % 4].split(), k=200)))
            for doc_id in range(120)
        ]
    )
    topic_ids = [
        piece.doc_id % 4
        for piece in validate_and_sort_pieces(pack_documents(docs, tokenizer, 1), 2048)
        if not piece.start
    ]
    assert sum(left != right for left, right in itertools.pairwise(topic_ids)) < 15


@pytest.mark.parametrize(("n_words", "n_padding"), [(18, 13), (19, 0), (31, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    documents, tokenizer, ids_of, n_words, n_padding
):
    text = " a" * n_words
    sequences = to_sorted_tuples(
        assemble_sequences(
            pack_documents(documents([(5, text)]), tokenizer, 1, 16), 7, 16
        )
    )
    assert (
        b"".join(row[1] for row in sequences)
        == ids_of(text) + np.full(n_padding, 7, "<u4").tobytes()
    )
    assert [row[2:] for row in sequences] == [(16, [5], [0]), (n_words - 15, [5], [0])]


def test_empty_input_returns_no_pieces(documents, tokenizer):
    assert pack_documents(documents([]), tokenizer, 1).isEmpty()


def test_job_returns_pieces_with_checksums(spark, small_dir, ids_of):
    ids = {
        doc_id: ids_of(text)
        for doc_id, text in fetch_sql_rows(
            "SELECT doc_id, text FROM documents", small_dir
        )
    }
    pieces = validate_and_sort_pieces(pack_sequences(spark, small_dir), 2048)
    assert 4 * sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
