"""Per-document boolean flags, stored as bitmaps that are small enough to broadcast.

A plain list of ids becomes too large to broadcast at about a million entries, and joining it would then
shuffle the texts. Here 64 consecutive integer ids share one entry, with one bit each. This never needs more
entries than the list, and with sequential ids a broadcast covers about seventy million documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from kerbstone.operators.joins import lookup_join
from kerbstone.runtime.snapshots import Snapshot, snapshot

_ENTRY_COLUMN = "_id_entry"
_BIT_INDEX_BITS = 6


@dataclass(frozen=True)
class IdBitmap:
    """A materialised table with one bitmask per flag, plus expressions for an id's entry key and bit index."""

    masks: Snapshot
    entry: Column
    place: Column

    @classmethod
    def of(cls, df: DataFrame, **flags: Column) -> IdBitmap:
        """Build a bitmap that flags a `doc_id` if the condition holds for any of its rows. Null is a valid id."""
        entry_key, bit_index = col("doc_id"), lit(0)
        if isinstance(df.select(entry_key).schema[0].dataType, IntegralType):
            numeric_id = entry_key.cast("long")
            entry_key = shiftright(numeric_id, _BIT_INDEX_BITS)
            bit_index = zeroifnull(
                numeric_id.bitwiseAND(2**_BIT_INDEX_BITS - 1)
            ).cast("int")
        bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
        masks = [
            bit_or(when(condition, bit)).alias(name)
            for name, condition in flags.items()
        ]
        flag_counts = {name: zeroifnull(F.sum(bit_count(name))) for name in flags}
        return cls(
            snapshot(
                df.groupBy(entry_key.alias(_ENTRY_COLUMN)).agg(*masks), flag_counts
            ),
            entry_key,
            bit_index,
        )

    def count(self, flag: str) -> int:
        """Return the number of ids that have the flag set."""
        return self.masks.figures[flag]

    def added_to(self, docs: DataFrame) -> DataFrame:
        """Add a boolean column per flag to `docs`, whose id type must be compatible. Unknown ids get false."""
        joined = lookup_join(
            docs.withColumn(_ENTRY_COLUMN, self.entry), self.masks, [_ENTRY_COLUMN]
        )
        flags = {
            name: bit_get(zeroifnull(name), self.place) == 1
            for name in self.masks.figures
        }
        return joined.withColumns(flags).drop(_ENTRY_COLUMN)
