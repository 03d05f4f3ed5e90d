"""Joins between a large, possibly skewed DataFrame and a keyed lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from kerbstone.functions.columns import all_of, column, columns
from kerbstone.runtime.snapshots import Snapshot, snapshot

# Maximum memory a broadcast table may use on each executor.
BROADCAST_BYTES = 128 * 2**20
# Keys with more rows than this are hot, and are salted so that each salt value gets about this many rows.
HOT_KEY_ROWS = 50_000

_HASH_ENTRY_BYTES = 64
_SAMPLE_FRACTION = 0.01
# Salt counts are stored per hash slot, which bounds the size of their table regardless of the number of hot keys.
_SALT_SLOTS = 2**20
_MAX_SALTS = 8192
_ROW_SALT = "_row_salt"
_TABLE_SALT = "_table_salt"
_SLOT = "_salt_slot"
_N_SALTS = "_n_salts"


def can_broadcast(table: Snapshot) -> bool:
    """Return whether the table is small enough to broadcast, based on its measured size."""
    # A hash table stores a second copy of each key, plus lengths and pointers.
    return 2 * table.n_bytes + _HASH_ENTRY_BYTES * table.n_rows <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    table: Snapshot,
    keys: Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the non-key columns of `table` to `rows` using a null-safe join on `keys`.

    `table` must have a bounded number of rows per key, and `how` must be "left" or "inner". The table
    is broadcast if its measured size allows. Otherwise a shuffle join is used, with hot keys salted to
    spread them across tasks. Hot keys are detected in `rows`, or in `keys_from` if given, which should
    have the same keys and be cheaper to compute.
    """
    if not can_broadcast(table):
        return shuffle_lookup_join(rows, table.rows, keys, how, keys_from=keys_from)
    lookup_df, table_keys, join_condition = _alias_join_keys(table.rows, keys)
    return rows.join(broadcast(lookup_df), join_condition, how).drop(*table_keys)


def shuffle_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup_join` but never broadcast `table`, e.g. when it is as large as `rows`."""
    lookup_df, table_keys, join_condition = _alias_join_keys(table, keys)
    salt_counts = _estimate_salt_counts(rows if keys_from is None else keys_from, keys)
    if salt_counts.n_rows:
        n_salts = coalesce(column(_N_SALTS), lit(1))
        # Salting by partition ID also spreads identical rows and, unlike a random salt, is
        # deterministic across task retries.
        rows = _with_salt(
            rows, keys, salt_counts, (spark_partition_id() % n_salts).alias(_ROW_SALT)
        )
        lookup_df = _with_salt(
            lookup_df,
            table_keys,
            salt_counts,
            explode(sequence(lit(0), n_salts - 1)).alias(_TABLE_SALT),
        )
        join_condition &= column(_ROW_SALT) == column(_TABLE_SALT)
    # The merge hint stops Spark from broadcasting a table that is only small when compressed.
    return rows.join(lookup_df.hint("merge"), join_condition, how).drop(
        *table_keys, _ROW_SALT, _TABLE_SALT
    )


def _alias_join_keys(
    table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str], Column]:
    """Return the table with its join keys aliased, the aliases, and the null-safe join condition."""
    table_keys = [f"_table_key_{i}" for i in range(len(keys))]
    join_condition = all_of(
        column(key).eqNullSafe(column(table_key))
        for key, table_key in zip(keys, table_keys)
    )
    return (
        table.withColumnsRenamed(dict(zip(keys, table_keys))),
        table_keys,
        join_condition,
    )


def _estimate_salt_counts(rows: DataFrame, keys: Sequence[str]) -> Snapshot:
    """Estimate the salt count for each hash slot with a hot key. This affects performance, never results."""
    n_salts = least(ceil(F.max("n_rows") / HOT_KEY_ROWS), lit(_MAX_SALTS))
    return snapshot(
        rows.select(xxhash64(*columns(keys)).alias("key_hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key_hash")
        .agg((count("*") / _SAMPLE_FRACTION).alias("n_rows"))
        .filter(col("n_rows") > HOT_KEY_ROWS)
        .groupBy(pmod("key_hash", lit(_SALT_SLOTS)).alias(_SLOT))
        .agg(n_salts.cast("int").alias(_N_SALTS))
    )


def _with_salt(
    rows: DataFrame, keys: Sequence[str], salt_counts: Snapshot, salt: Column
) -> DataFrame:
    join_condition = pmod(xxhash64(*columns(keys)), lit(_SALT_SLOTS)) == column(_SLOT)
    return (
        rows.join(broadcast(salt_counts.rows), join_condition, "left")
        .select("*", salt)
        .drop(_SLOT, _N_SALTS)
    )
