"""Pack documents into training sequences, ordered by a space-filling curve.

Documents are concatenated in Hilbert key order, and the token stream is split at every multiple of the
sequence length. Adjacent documents therefore tend to be similar, and only the final sequence needs
padding. The range sort shuffles only keys and lengths; token ids stay in a materialized table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from kerbstone.llm.batches import to_binary_array, sizes_to_offsets, raw_bytes
from kerbstone.llm.bpe import ID_TYPE, BpeTokenizer, BpeCodec
from kerbstone.llm.curve import compute_hilbert_keys
from kerbstone.llm.expressions import let
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.running_totals import with_exclusive_running_total
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.runtime.snapshots import snapshot

# Number of consecutive rows whose positions share one array, at eight bytes per document. Must be a power of two.
RUN_ROWS = 256


def pack_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    eos_id: int,
    sequence_length: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its source, destination and `ids`.

    Each document is tokenized and terminated with `eos_id`, which `doc_tokens` includes. A piece holds `length`
    tokens beginning at `start`, and is placed at `offset` in the sequence with the zero-based `sequence_id`.

    Null or empty text yields only the EOS token, and long text spans as many sequences as needed.
    Ties on the curve key are broken by `doc_id`, nulls first, and then by content hash. Duplicate rows
    are kept, other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    positioned_df = _with_positions(_tokenize_documents(docs, tokenizer, eos_id, seed))
    # Each reference to a binary column copies it, so bind it once and slice all pieces from that copy.
    pieces = let(col("ids"), lambda ids: _pieces(ids, sequence_length))
    return positioned_df.select("doc_id", "doc_tokens", "curve_key", inline(pieces))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with its `ids`, unpadded `n_tokens`, and its pieces' `doc_ids` and `offsets`.

    A short sequence is padded to `sequence_length`, unless its own length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_padding = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), n_padding.cast("int"))
    )
    token_bytes = unhex(array_join(transform("pieces.ids", lambda ids: F.hex(ids)), ""))
    return sequences.select(
        "sequence_id",
        concat(token_bytes, padding).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _pieces(ids: Column, sequence_length: int) -> Column:
    """Split a document's token ids into pieces at sequence boundaries."""
    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")

    def build_piece(sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        piece_start = greatest(doc_start, sequence_start)
        start = piece_start - doc_start
        length = least(doc_end, sequence_start + sequence_length) - piece_start
        return struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_start).alias("offset"),
            substr(ids, start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize).alias(
                "ids"
            ),
        )

    first_seq, last_seq = (
        call_function("div", pos, lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )
    return transform(sequence(first_seq, last_seq), build_piece)


def _tokenize_documents(
    docs: DataFrame, tokenizer: BpeTokenizer, eos_id: int, seed: int
) -> DataFrame:
    """Return a materialized table of each document's token ids, curve key and unique `row` id."""

    def tokenize(codec: BpeCodec, texts: pa.Array) -> pa.Array:
        token_bytes, n_bytes = raw_bytes(codec.encode(texts))
        ids = token_bytes.view(ID_TYPE)
        n_ids = n_bytes // ID_TYPE.itemsize
        ids_with_eos = to_binary_array(
            np.insert(ids, np.cumsum(n_ids), eos_id),
            sizes_to_offsets(n_bytes + ID_TYPE.itemsize),
        )
        return pa.StructArray.from_arrays(
            [ids_with_eos.cast(pa.binary()), compute_hilbert_keys(ids, n_ids, seed)],
            ["ids", "curve_key"],
        )

    tokens = tokenizer.function(tokenize, "struct<ids: binary, curve_key: bigint>")(
        col("text")
    )
    tokenized = docs.select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        "tokens.*",
        (F.length("tokens.ids") / ID_TYPE.itemsize).cast("long").alias("doc_tokens"),
        xxhash64("tokens.ids").alias("content"),
        monotonically_increasing_id().alias("row"),
    )
    path = new_scratch_path(docs.sparkSession, "tokens")
    # Half the bytes of a token id are zero, so only a codec with entropy coding compresses them well.
    tokenized.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(tokenized.schema).parquet(path)


def _with_positions(tokenized: DataFrame) -> DataFrame:
    """Add `position`, the number of tokens preceding the row in curve order. The other sort columns break ties."""
    sort_cols = ["curve_key", "doc_id", "content", "row"]
    positioned_df = with_exclusive_running_total(
        tokenized.drop("ids"), tokenized.count(), sort_cols, "doc_tokens", "position"
    )
    # Each task assigns consecutive row ids from a multiple of 2**33, so `row % RUN_ROWS` is the index within a run.
    run_id = expr(f"`row` DIV {RUN_ROWS}").alias("run")
    index = (col("row") % RUN_ROWS).cast("int")
    sorted_rows = sort_array(collect_list(struct("row", "position")))
    runs = snapshot(
        positioned_df.groupBy(run_id).agg(sorted_rows["position"].alias("positions"))
    )
    return lookup_join(
        tokenized.select("*", run_id), runs, ["run"], "inner"
    ).withColumn("position", get("positions", index))
