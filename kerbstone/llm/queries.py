"""Jobs that run the corpus operators on a data directory.

They read the tables `documents` (doc_id, text), `labels` (doc_id, quality), `pages` (page_id, url, html),
`embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, length, lit, sha2

from kerbstone.llm import chat, quality_rules, simhash, stages, warc
from kerbstone.llm.bpe import ID_TYPE, BpeTokenizer, resolve_tokenizer_path
from kerbstone.llm.expressions import assign_fold
from kerbstone.llm.katz import KatzModel
from kerbstone.llm.neighbours import NeighbourIndex
from kerbstone.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRules, classify_urls
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.sources.tables import read_table

LANGUAGE_MODEL_TEST_FOLD = 1
URL_RULES = UrlRules(
    {
        "net/": BLOCK,
        "example.net/en/": ALLOW,
        "example.com/de/": BLOCK,
        "org/fr/": ALLOW,
    }
)
WORD_TOKENIZER = "word_bpe_49k.json"


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and evaluate the quality rules, using documents labelled good as the trusted corpus."""
    docs = stages.read_documents(spark, data_dir)
    return quality_rules.evaluate_quality(
        docs, stages.fit_likelihood_ratio(spark, docs, data_dir)
    )


def score_by_language_model(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Score all documents with a Katz backoff model trained on four of five folds; the other is `held_out`."""
    docs = stages.read_documents(spark, data_dir)
    held_out = assign_fold(col("doc_id")) == LANGUAGE_MODEL_TEST_FOLD
    model = KatzModel.train(docs.filter(~held_out), order)
    train_tokens = lit(model.constants.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def filter_urls(
    spark: SparkSession, data_dir: str, labelled_urls: str = ""
) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the rules, falling back to a model.

    The model is trained on the Parquet table (url, verdict) at `labelled_urls` or, if no path is given,
    on the URLs that match a rule.
    """
    pages = read_table(spark, data_dir, "pages")
    labelled = (
        spark.read.parquet(labelled_urls) if labelled_urls else URL_RULES.label(pages)
    )
    return classify_urls(pages, URL_RULES, UrlModel.fit(labelled))


def archive_pages(spark: SparkSession, data_dir: str, archive: str = "") -> DataFrame:
    """Write all pages to a WARC archive (a scratch path by default), read it back and return the record metadata."""
    index = warc.write_archive(
        read_table(spark, data_dir, "pages"),
        archive or new_scratch_path(spark, "archive"),
    )
    return warc.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode every document, and return digests for comparing tokenizers."""
    tokenizer = BpeTokenizer.load(
        spark, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    results = stages.read_documents(spark, data_dir).select(
        "doc_id", tokenizer.round_trip(col("text")).alias("both")
    )
    return results.select(
        "doc_id",
        (length("both.ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("both.ids", 256).alias("ids_sha256"),
        sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; labels in the `held_out` fold (one of five) are excluded from training."""
    docs = stages.read_documents(spark, data_dir)
    scores = stages.fit_classifier(spark, docs, data_dir).score(docs)
    held_out = assign_fold(col("doc_id")) == stages.CLASSIFIER_TEST_FOLD
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_passages",
        "top_passage",
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return each chunk with a checksum of its token ids."""
    return stages.pack(
        spark, stages.read_documents(spark, data_dir), data_dir, tokenizer_dir
    ).drop("ids")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(stages.read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def find_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings, k).search(
        embeddings.filter(col("vec_id") % query_every == 0)
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation that is not a duplicate or a prefix of another."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))
