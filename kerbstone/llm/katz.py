"""An n-gram language model with Good-Turing discounting and backoff (Katz, 1987).

    P(w | h) = c*(h w) / total(h)         if the n-gram h w was seen
             = backoff(h) * P(w | h')     otherwise, where h' is h without its first word

c* is the discounted count. The backoff weight redistributes exactly the discounted mass to the words not
seen after h, so every distribution sums to one. At the unigram level, that mass is shared among unknown
words, whose number is assumed to be the vocabulary size plus one; as a single class they would be so likely
that gibberish would outscore prose. No word or n-gram is pruned.

Counts and weights are stored in hash-partitioned tables of any size. To score a corpus, each block of texts
fetches the entries it needs and then runs the recursion for every token, similar to Brants et al.,
"Large Language Models in Machine Translation" (2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from kerbstone.llm import word_codes
from kerbstone.llm.batches import map_batches, map_texts
from kerbstone.llm.ngram_tables import (
    SHARDS_SCHEMA,
    NgramTable,
    Record,
    ShardRouter,
    lookup_blocks,
    compress_matrix,
    build_partial_sums,
    records,
    merge_partial_sums,
    decompress_matrix,
    decompress_keys,
)
from kerbstone.llm.shuffles import shuffle_cleanup
from kerbstone.llm.word_codes import (
    END,
    CodeBook,
    count_words,
    ngrams,
    short_code_threshold,
)
from kerbstone.runtime.files import read_json, require_empty_folder, write_json
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.runtime.writing import get_overwrite_writer, write_table

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
TOKENS_PER_SHARD = 1_000_000

# Subtracted from a count whose Good-Turing estimate is unusable, as happens in tiny or repetitive corpora.
_FALLBACK_DISCOUNT = 0.5
# Additive smoothing constant for the unigram baseline.
_BASELINE_PRIOR = 0.5
_VOCABULARY_BATCHES = 100
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class KatzParams:
    """Model parameters, excluding the tables. `discounted[k][c]` is the discounted value of count c at order k + 1."""

    n_tokens: int
    n_types: int
    fan_out: int
    n_hops: int
    short_code_count: int
    unigram_total: float = 1.0
    unknown_probability: float = 1.0
    discounted: Sequence[Sequence[float]] = ()

    @property
    def order(self) -> int:
        """Maximum n-gram length."""
        return len(self.discounted)

    @property
    def routing(self) -> ShardRouter:
        """Shard router for the model's tables."""
        return ShardRouter(self.fan_out, self.n_hops)

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for the given n-gram order."""
        discounted_counts = np.asarray(self.discounted[order - 1])[
            np.minimum(counts, MAX_DISCOUNTED_COUNT).astype(np.intp)
        ]
        return np.where(counts > MAX_DISCOUNTED_COUNT, counts, discounted_counts)

    def probability(self, entries: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of each n-gram's last word, given the table entries for its `backoff_keys`."""
        order = (len(entries) + 1) // 2
        (counts,) = entries[-1]
        if order == 1:
            return np.where(
                counts > 0,
                self.kept(1, counts) / self.unigram_total,
                self.unknown_probability,
            )
        total, backoff_weight = entries[-2]
        backoff_probability = np.where(
            total > 0, backoff_weight, 1.0
        ) * self.probability(entries[:-2])
        return np.where(
            counts > 0,
            self.kept(order, counts) / np.maximum(total, 1),
            backoff_probability,
        )


def backoff_keys(ngram_codes: np.ndarray) -> list[np.ndarray]:
    """Return the lookup keys for the backoff recursion: the word, then the history and n-gram of each higher order."""
    return (
        [ngram_codes]
        if len(ngram_codes) == 1
        else [*backoff_keys(ngram_codes[1:]), ngram_codes[:-1], ngram_codes]
    )


def good_turing_counts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return Katz's discounted value for each count up to `MAX_DISCOUNTED_COUNT`.

    `counts_of_counts[c]` is the number of n-grams seen c times.
    """
    cutoff_correction = (
        (MAX_DISCOUNTED_COUNT + 1)
        * counts_of_counts[MAX_DISCOUNTED_COUNT + 1]
        / counts_of_counts[1]
        if counts_of_counts[1]
        else 1.0
    )
    discounted_counts = [0.0]
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        discounted = 0.0
        if counts_of_counts[count] and cutoff_correction < 1:
            estimate = (
                (count + 1) * counts_of_counts[count + 1] / counts_of_counts[count]
            )
            discounted = (estimate - count * cutoff_correction) / (
                1 - cutoff_correction
            )
        discounted_counts.append(
            discounted if 0 < discounted < count else count - _FALLBACK_DISCOUNT
        )
    return discounted_counts


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored in a folder. Tokens are ASCII-lowercased words, plus one end token per text."""

    spark: SparkSession
    path: str
    constants: KatzParams
    code_book: Broadcast[CodeBook]

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 2, path: str | None = None
    ) -> KatzModel:
        """Train on the `text` column and save the model to the new folder `path`, or to shared scratch space.

        Null text is treated as empty, duplicate rows are counted each time, and other columns are ignored.
        A model trained on no rows has an empty vocabulary and assigns every text probability one.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        path = path or new_scratch_path(spark, "katz")
        require_empty_folder(spark, path)
        with shuffle_cleanup(spark):
            vocabulary = write_table(
                count_words(docs), f"{path}/vocabulary", {"n_tokens": F.sum("count")}
            )
            n_tokens = vocabulary.figures["n_tokens"] or 0
            constants = KatzParams(
                n_tokens=n_tokens,
                n_types=vocabulary.n_rows,
                short_code_count=short_code_threshold(vocabulary.rows),
                **asdict(ShardRouter.covering(math.ceil(n_tokens / TOKENS_PER_SHARD))),
            )
            model = cls._opened(spark, path, constants)
            while model.constants.order < order:
                model = model._extended(docs)
        write_json(spark, f"{path}/model.json", asdict(model.constants))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a model saved by `train`."""
        constants = read_json(spark, f"{path}/model.json")
        if constants is None:
            raise FileNotFoundError(f"{path} holds no finished language model")
        return cls._opened(spark, path, KatzParams(**constants))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each input row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

        `score` is the log10 probability of the whole text and is always finite. `base_score` is the same
        under a unigram baseline with add-0.5 smoothing, and `n_known` counts the tokens seen in training.
        Null text is treated as empty and has only the end token. Null and duplicate ids pass through,
        other columns are ignored, and texts are never truncated.
        """
        constants = self.constants
        code_book = self.code_book

        def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            doc_ids = pa.ListArray.from_arrays([0, batch.num_rows], batch["doc_id"])
            yield pa.record_batch(
                {
                    "doc_ids": doc_ids,
                    "tokens": [
                        compress_matrix(code_book.value.tokens(batch["text"])[None])
                    ],
                }
            )

        def get_lookup_keys(block: Record) -> list[np.ndarray]:
            return backoff_keys(
                ngrams(
                    decompress_matrix(block["tokens"], np.uint64)[0], constants.order
                )
            )

        def score_block(block: Record, entries: list[np.ndarray]) -> pa.RecordBatch:
            ends = (
                np.flatnonzero(decompress_matrix(block["tokens"], np.uint64)[0] == END)
                + 1
            )
            starts = np.concatenate([[0], ends[:-1]])
            (counts,) = entries[0]
            baseline = (counts + _BASELINE_PRIOR) / (
                constants.n_tokens + _BASELINE_PRIOR * (constants.n_types + 1)
            )
            return pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "n_tokens": ends - starts,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(np.log10(baseline), starts),
                    "score": np.add.reduceat(
                        np.log10(constants.probability(entries)), starts
                    ),
                }
            )

        texts = docs.select(col("doc_id").cast("long"), "text")
        encoded = map_texts(
            texts,
            encode,
            "doc_ids array<bigint>, tokens binary",
            word_codes.BLOCK_BYTES,
        )
        # Hashing distributes the block ids evenly and is collision-free on 64-bit inputs.
        with_block_ids = encoded.withColumn(
            "block", xxhash64(monotonically_increasing_id())
        )
        blocks = write_table(
            with_block_ids, new_scratch_path(self.spark, "token-blocks")
        )
        return lookup_blocks(
            blocks.rows,
            blocks.n_rows,
            self._tables(),
            constants.routing,
            get_lookup_keys,
            score_block,
            _SCORES_SCHEMA,
        )

    @classmethod
    def _opened(
        cls, spark: SparkSession, path: str, constants: KatzParams
    ) -> KatzModel:
        code_book = CodeBook.of(
            _read_vocabulary(spark, path), constants.short_code_count
        )
        return cls(spark, path, constants, spark.sparkContext.broadcast(code_book))

    def _table(self, kind: str, order: int) -> NgramTable:
        shards = self.spark.read.schema(SHARDS_SCHEMA).parquet(
            f"{self.path}/{kind}/order={order}"
        )
        return NgramTable(shards, n_values=1 if kind == "counts" else 2)

    def _store(self, kind: str, order: int, shards: DataFrame) -> NgramTable:
        folder = f"{self.path}/{kind}/order={order}"
        get_overwrite_writer(shards, folder).parquet(folder, compression="none")
        return self._table(kind, order)

    def _tables(self) -> list[NgramTable]:
        """Return the lookup tables in the same order as `backoff_keys`."""
        higher_orders = range(2, self.constants.order + 1)
        return [
            self._table("counts", 1),
            *[
                self._table(kind, n)
                for n in higher_orders
                for kind in ("histories", "counts")
            ],
        ]

    def _extended(self, docs: DataFrame) -> KatzModel:
        """Train the next-order model, which backs off to this one."""
        order = self.constants.order + 1
        counts = self._store("counts", order, self._count_ngrams(docs, order))
        counts_of_counts = _counts_of_counts(counts)
        discounted = good_turing_counts(counts_of_counts)
        constants = replace(
            self.constants, discounted=[*self.constants.discounted, discounted]
        )
        if order == 1:
            unseen_mass = sum(
                counts_of_counts[count] * (count - value)
                for count, value in enumerate(discounted)
            )
            total, unseen_mass = map(
                float, _reserve_unseen_mass(constants.n_tokens, unseen_mass)
            )
            unknown_probability = unseen_mass / total / (constants.n_types + 1)
            constants = replace(
                constants, unigram_total=total, unknown_probability=unknown_probability
            )
        else:
            self._store("histories", order, self._weigh_histories(counts, constants))
        return replace(self, constants=constants)

    def _count_ngrams(self, docs: DataFrame, order: int) -> DataFrame:
        code_book = self.code_book
        router = self.constants.routing

        def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            tokens = code_book.value.tokens(batch["text"])
            yield build_partial_sums(
                ngrams(tokens, order), np.ones((1, len(tokens))), router
            )

        def encode_vocabulary(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for words in map(
                pa.Table.from_batches, batched(batches, _VOCABULARY_BATCHES)
            ):
                codes = code_book.value.codes(words["word"].to_numpy().view(np.uint64))
                yield build_partial_sums(
                    codes[None], words["count"].to_numpy()[None], router
                )

        if order == 1:
            return merge_partial_sums(
                map_batches(
                    _read_vocabulary(self.spark, self.path),
                    encode_vocabulary,
                    SHARDS_SCHEMA,
                ),
                router,
            )
        return merge_partial_sums(
            map_texts(
                docs.select("text"), count_batch, SHARDS_SCHEMA, word_codes.BLOCK_BYTES
            ),
            router,
        )

    def _weigh_histories(
        self, counts: NgramTable, higher_params: KatzParams
    ) -> DataFrame:
        """Compute the total count and backoff weight for each history of the next-order n-grams."""
        lower_params = self.constants
        router = self.constants.routing

        def get_lookup_keys(shard: Record) -> list[np.ndarray]:
            return backoff_keys(decompress_keys(shard["keys"])[1:])

        def sum_by_history(shard: Record, entries: list[np.ndarray]) -> pa.RecordBatch:
            (ngram_counts,) = decompress_matrix(shard["values"])
            sums = np.stack(
                [
                    ngram_counts,
                    ngram_counts
                    - higher_params.kept(higher_params.order, ngram_counts),
                    lower_params.probability(entries),
                ]
            )
            return build_partial_sums(decompress_keys(shard["keys"])[:-1], sums, router)

        def compute_backoff_weights(sums: np.ndarray) -> np.ndarray:
            history_counts, unseen_mass, lower_order_seen_mass = sums
            total, unseen_mass = _reserve_unseen_mass(history_counts, unseen_mass)
            return np.stack(
                [
                    total,
                    unseen_mass
                    / total
                    / np.maximum(1 - lower_order_seen_mass, np.finfo(float).eps),
                ]
            )

        shards = counts.shards.withColumnRenamed("shard", "block")
        partial_sums = lookup_blocks(
            shards,
            router.n_shards,
            self._tables(),
            router,
            get_lookup_keys,
            sum_by_history,
            SHARDS_SCHEMA,
        )
        return merge_partial_sums(partial_sums, router, compute_backoff_weights)


def _read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/vocabulary")


def _reserve_unseen_mass(
    seen: np.ndarray | float, unseen_mass: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount of one where nothing was discounted, so unseen words keep a nonzero probability."""
    pseudocount = np.equal(unseen_mass, 0)
    return seen + pseudocount, unseen_mass + pseudocount


def _counts_of_counts(counts: NgramTable) -> list[int]:
    """Return the number of n-grams seen 0, 1, ... `MAX_DISCOUNTED_COUNT` + 1 times."""
    n_bins = MAX_DISCOUNTED_COUNT + 2

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in records(batches):
            (ngram_counts,) = decompress_matrix(shard["values"])
            histogram = np.bincount(
                ngram_counts[ngram_counts < n_bins].astype(np.intp), minlength=n_bins
            )
            yield pa.record_batch({"seen": np.arange(n_bins), "n_grams": histogram})

    histograms = map_batches(
        counts.shards.select("values"), build_histograms, "seen bigint, n_grams bigint"
    )
    totals = dict(histograms.groupBy("seen").sum("n_grams").collect())
    return [totals.get(count, 0) for count in range(n_bins)]
