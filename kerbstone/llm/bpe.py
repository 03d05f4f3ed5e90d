"""Byte-pair encoding and decoding of DataFrame columns using a `tokenizer.json` vocabulary.

Merges are applied by `kerbstone.llm.merges`. Unicode normalisation and pre-tokenization are delegated to
the components configured in the file, because they must match the upstream Unicode tables. Token ids
match those of the `tokenizers` library without added special tokens, truncation or padding.

The ids of each text are packed into one binary value of little-endian unsigned 32-bit integers, which
Spark can measure, slice and hash directly, and which a trainer can memory-map.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbstone.llm.batches import (
    to_binary_array,
    make_batched_udf,
    sizes_to_offsets,
    raw_bytes,
    get_or_build_cached,
)
from kerbstone.llm.merges import MergeTable
from kerbstone.llm.segments import segment_texts
from kerbstone.runtime.files import read_bytes

ID_TYPE = np.dtype("<u4")
# Limits for the per-worker cache of encoded segments: number of entries and bytes per segment.
CACHED_SEGMENTS = 2**18
CACHED_SEGMENT_BYTES = 48

_WORDS_PER_CALL = 200
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizer and pre-tokenizer steps for which the split points of `kerbstone.llm.segments` are safe.
_SUPPORTED_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)
# The steps before and after merging do not need the vocabulary, so avoid holding it in memory twice.
_WITHOUT_VOCABULARY = {
    "model": {"type": "BPE", "vocab": {}, "merges": []},
    "added_tokens": [],
}
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def resolve_tokenizer_path(name: str, folder: str = "") -> str:
    """Return the path of `name` in `folder`, defaulting to `TOKENIZER_DIR` on the submitting machine."""
    return (
        f"{folder.rstrip('/')}/{name}"
        if folder
        else f"file://{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"
    )


@dataclass(frozen=True)
class BpeTokenizer:
    """Column functions for one tokenizer, which is broadcast as its raw file contents (a few megabytes).

    The functions are row-wise and do not shuffle, so duplicate rows, extra columns and empty tables need
    no special handling. Null text encodes to no ids, null ids decode to an empty string, and texts are
    never truncated. A special token's string in the input is encoded as that token.
    """

    spark: SparkSession
    definition: Broadcast[bytes]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BpeTokenizer:
        """Load a tokenizer file, raising `ValueError` unless it defines a supported byte-level BPE."""
        definition = read_bytes(spark, path)
        _validate_tokenizer_config(json.loads(definition))
        return cls(spark, spark.sparkContext.broadcast(definition))

    def encode(self, text: Column) -> Column:
        """Encode each text as packed token ids."""
        return self.function(BpeCodec.encode, "binary")(text)

    def decode(self, ids: Column) -> Column:
        """Decode ids with the configured decoder, or join their tokens with spaces if there is none.

        Special tokens are kept, and out-of-vocabulary ids are skipped.
        """
        return self.function(BpeCodec.decode, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the `ids` and their `decoded` text, which shows what a model actually sees."""

        def encode_and_decode(codec: BpeCodec, texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return self.function(encode_and_decode, "struct<ids: binary, decoded: string>")(
            text
        )

    def function(
        self, func: Callable[[BpeCodec, pa.Array], pa.Array], result_type: str
    ) -> Callable[[Column], Column]:
        """Build a UDF that calls `func` on each batch with the worker's codec, whose cache persists across tasks."""
        definition = self.definition

        def apply_with_codec(values: pa.Array) -> pa.Array:
            return func(get_or_build_cached(definition.value, BpeCodec), values)

        return make_batched_udf(
            self.spark, apply_with_codec, result_type, uses_resident=True
        )


class BpeCodec:
    """Encodes and decodes Arrow arrays within a single worker."""

    def __init__(self, definition: bytes) -> None:
        config = json.loads(definition)
        components = Tokenizer.from_str(json.dumps(config | _WITHOUT_VOCABULARY))
        self._normalizer = components.normalizer
        self._splitter = components.pre_tokenizer
        self._decoder = components.decoder

        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._symbols = np.zeros((2, ord(max(ByteLevel.alphabet())) + 1), np.int32)
        for character in ByteLevel.alphabet():
            self._symbols[:, ord(character)] = (
                vocab[character],
                vocab[character + suffix],
            )

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_ids = {
            token.encode(): np.array(token_id, ID_TYPE).tobytes()
            for token, token_id in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = (
            re.compile(b"(%b)" % b"|".join(map(re.escape, longest_first)))
            if added_tokens
            else None
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        segments, text_offsets = segment_texts(texts, self._special)
        dict_encoded = segments.dictionary_encode()
        unique_segments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(
            map(self._cache.get, unique_segments), object, len(unique_segments)
        )
        is_cache_miss = np.equal(ids, None)
        new_entries = self._encode_segments(unique_segments[is_cache_miss].tolist())
        ids[is_cache_miss] = np.fromiter(new_entries.values(), object, len(new_entries))
        self._remember(new_entries)
        content, sizes = raw_bytes(
            pa.array(ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return to_binary_array(content, sizes_to_offsets(sizes)[text_offsets]).cast(
            pa.binary()
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        content, sizes = raw_bytes(packed_ids)
        tokens = self._tokens.take(
            np.minimum(content.view(ID_TYPE), len(self._tokens) - 1)
        )
        offsets = sizes_to_offsets(sizes // ID_TYPE.itemsize)
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())

    def _remember(self, new_entries: dict[bytes, bytes]) -> None:
        self._cache.update(
            entry
            for entry in new_entries.items()
            if len(entry[0]) <= CACHED_SEGMENT_BYTES
        )
        if len(self._cache) > CACHED_SEGMENTS:
            # Evict the newest entries: they are the rarest, since frequent segments appear early.
            for _ in range(len(self._cache) - CACHED_SEGMENTS * 3 // 4):
                self._cache.popitem()

    def _encode_segments(self, segments: Sequence[bytes]) -> dict[bytes, bytes]:
        """Map each segment to its packed token ids, preserving input order."""
        segment_to_word = self._single_words(segments)
        segment_to_pieces = {
            segment: self._pieces(segment)
            for segment in segments
            if segment not in segment_to_word
        }
        words = list(
            {
                piece
                for pieces in segment_to_pieces.values()
                for piece in pieces
                if isinstance(piece, str)
            }
        )
        encoded_words = self._encode_words([*segment_to_word.values(), *words])
        piece_to_ids = self._special_ids | dict(
            zip(words, encoded_words[len(segment_to_word) :])
        )
        ids = dict.fromkeys(segments, b"")
        ids.update(zip(segment_to_word, encoded_words))
        ids.update(
            (segment, b"".join(map(piece_to_ids.get, pieces)))
            for segment, pieces in segment_to_pieces.items()
        )
        return ids

    def _single_words(self, segments: Sequence[bytes]) -> dict[bytes, str]:
        """Pre-tokenize single-word segments (a space followed by letters, the common case) in batches."""
        candidates = [
            segment
            for segment in segments
            if segment.startswith(b" ")
            and segment[1:].decode(errors="replace").isalpha()
        ]
        segment_to_word = {}
        for batch in batched(candidates, _WORDS_PER_CALL):
            words = self._words(b"".join(batch))
            if len(words) == len(batch):
                segment_to_word.update(zip(batch, words))
        return segment_to_word

    def _pieces(self, segment: bytes) -> list[str | bytes]:
        """Split a segment into words (as `str`) and special tokens (as `bytes`)."""
        parts = self._special.split(segment) if self._special else [segment]
        return [
            piece
            for part in parts
            for piece in ([part] if part in self._special_ids else self._words(part))
        ]

    def _words(self, content: bytes) -> list[str]:
        text = content.decode(errors="replace")
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _encode_words(self, words: Sequence[str]) -> np.ndarray:
        """Encode byte-level words (one character per byte) as packed token ids."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        is_word_end = np.zeros(len(code_points), np.uint8)
        is_word_end[np.cumsum(lengths) - 1] = 1
        ids, n_ids = self._merges.apply(
            self._symbols[is_word_end, code_points], lengths
        )
        return to_binary_array(
            ids.astype(ID_TYPE), sizes_to_offsets(n_ids) * ID_TYPE.itemsize
        ).to_numpy(zero_copy_only=False)


def _validate_tokenizer_config(config: dict[str, Any]) -> None:
    model = config["model"]
    steps = [
        *_get_component_steps(config["normalizer"], "normalizers"),
        *_get_component_steps(config["pre_tokenizer"], "pretokenizers"),
    ]
    unsupported = [
        *[
            step["type"]
            for step in steps
            if not any(
                supported.items() <= step.items() for supported in _SUPPORTED_STEPS
            )
        ],
        *filter(model.get, _UNSUPPORTED_OPTIONS),
        *[
            option
            for token in config["added_tokens"]
            for option in filter(token.get, _UNSUPPORTED_TOKEN_OPTIONS)
        ],
    ]
    if model.get("type") != "BPE" or not steps or steps[-1]["type"] != "ByteLevel":
        unsupported.append("a model other than byte-level BPE")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses what is not supported: {', '.join(unsupported)}"
        )


def _get_component_steps(
    component: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return [] if component is None else component.get(steps_key, [component])
