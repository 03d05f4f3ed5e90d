"""Tests that BPE encoding and decoding match the `tokenizers` library."""

from __future__ import annotations

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from kerbstone.llm import bpe, merges
from kerbstone.llm.bpe import BpeTokenizer, BpeCodec, resolve_tokenizer_path
from kerbstone.llm.merges import MergeTable
from kerbstone.llm.queries import WORD_TOKENIZER, encode_and_decode
from kerbstone.llm.stages import BYTE_TOKENIZER
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.llm.texts import EDGE_CASE_TEXTS, prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.,<|>=_aszAZ09éàßİΣя×²\u0301\u0338中😀",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def codecs(request):
    definition = read_tokenizer_definition(request.param)
    return BpeCodec(definition), Tokenizer.from_buffer(definition)


def reference_encode_decode(reference_tokenizer, text):
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), reference_tokenizer.decode(
        ids, skip_special_tokens=False
    )


def assert_codecs_match_reference(codecs, texts):
    codec, reference_tokenizer = codecs
    ids = codec.encode(pa.array(texts, pa.string()))
    for text, *actual in zip(
        texts, ids.to_pylist(), codec.decode(ids).to_pylist(), strict=True
    ):
        assert tuple(actual) == reference_encode_decode(
            reference_tokenizer, text
        ), repr(text)


def test_matches_reference_on_edge_cases_and_long_words(codecs):
    long_word = "".join(random.Random(0).choices("etaoinsé", k=20_000))
    assert_codecs_match_reference(
        codecs,
        [
            *EDGE_CASE_TEXTS,
            "|>",
            "a" * 128,
            "a" * 129,
            "=" * 50_000,
            long_word,
            " " * 999,
            prose(0, 5_000),
        ],
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
        ).map("".join),
        max_size=8,
    )
)
def test_matches_reference_on_arbitrary_text(codecs, texts):
    assert_codecs_match_reference(codecs, texts)


def test_segmentation_matches_reference_through_last_whitespace_code_point(codecs):
    assert_codecs_match_reference(
        codecs,
        [f"a {chr(code)}.{chr(code)} {chr(code)}\n\nb" for code in range(0x3002)],
    )


def test_matches_reference_when_cache_is_full(codecs, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_SEGMENTS", 8)
    for seed in range(3):
        assert_codecs_match_reference(codecs, [prose(seed)])


def test_decode_skips_out_of_vocabulary_ids(codecs):
    codec, reference_tokenizer = codecs
    ids = [300, 999_999, 301]
    assert codec.decode(
        pa.array([np.array(ids, "<u4").tobytes(), None])
    ).to_pylist() == [reference_tokenizer.decode(ids), ""]


@pytest.mark.parametrize("short_word_parts", [0, 100])
def test_merges_lowest_rank_first_with_leftmost_tie_break(
    monkeypatch, short_word_parts
):
    monkeypatch.setattr(merges, "SHORT_WORD_PARTS", short_word_parts)
    merge_table = MergeTable([(1, 2, 12), (1, 1, 11), (1, 12, 112)])
    ids, n_ids = merge_table.apply(
        np.array([1, 1, 1, 1, 1, 2, 2, 2, 1]), np.array([3, 3, 1, 2])
    )
    assert (ids.tolist(), n_ids.tolist()) == ([11, 1, 112, 2, 2, 1], [2, 1, 1, 2])


def test_dataframe_round_trip_preserves_text(spark, documents, odd_records):
    tokenizer = BpeTokenizer.load(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    decoded_col = tokenizer.decode(tokenizer.encode(col("text")))
    rows = documents(odd_records).select("doc_id", decoded_col, "ids").collect()
    assert_same_rows(
        rows, [(doc_id, text or "", "extra") for doc_id, text in odd_records]
    )
    assert documents([]).select(decoded_col).isEmpty()


def test_load_rejects_unsupported_normalizer(spark, tmp_path):
    unsupported_definition = json.loads(read_tokenizer_definition(BYTE_TOKENIZER)) | {
        "normalizer": {"type": "Strip"}
    }
    (tmp_path / "strip.json").write_text(json.dumps(unsupported_definition))
    with pytest.raises(ValueError, match="Strip"):
        BpeTokenizer.load(spark, resolve_tokenizer_path("strip.json", str(tmp_path)))


def test_job_digests_match_reference(spark, small_dir):
    reference_tokenizer = Tokenizer.from_buffer(
        read_tokenizer_definition(WORD_TOKENIZER)
    )
    expected = []
    for doc_id, text in fetch_sql_rows("SELECT doc_id, text FROM documents", small_dir):
        ids, decoded = reference_encode_decode(reference_tokenizer, text)
        digests = [
            hashlib.sha256(payload).hexdigest() for payload in (ids, decoded.encode())
        ]
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_same_rows(encode_and_decode(spark, small_dir).collect(), expected)
