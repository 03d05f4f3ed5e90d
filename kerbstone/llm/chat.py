"""Convert chat logs to training texts, dropping conversations that are a prefix of a longer one.

Services often log the whole conversation again after every turn, so early turns would be trained on
many times. Each turn gets a rolling hash of the conversation up to that point. A conversation whose final
hash appears in the middle of another is such a prefix, and an anti-join on the hashes alone removes it.
Texts are shuffled once, for rendering. Texts of dropped conversations are not shuffled at all if the list
of conversations to keep is small enough to broadcast. Only built-in Spark functions are used.

Input rows are (conv_id, turn, role, text). Turns are ordered by `turn`, nulls first, and gaps are ignored.
Ties are broken by role and then by a hash of the text. Duplicate rows count once, a null role becomes
`unknown`, a null text is treated as empty, all rows with a null `conv_id` form one conversation, and
other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from kerbstone.llm.expressions import null_to_empty
from kerbstone.operators.joins import can_broadcast, lookup_join
from kerbstone.operators.running_totals import with_exclusive_running_total
from kerbstone.runtime.snapshots import Snapshot, snapshot

# Conversations are processed and rendered in parts of this many turns, so none is too large for a task.
TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_TURN_KEYS = ("conversation", "turn", "role", "digest")
_PART_KEYS = ("conversation", "part")
# Use two independent 64-bit hashes, since a single one would collide across billions of prefixes.
_HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: `opening`, role, `separator`, text and `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render deduplicated conversations as `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `trained_spans`.

    A conversation of up to `TURNS_PER_PART` turns produces one row with part 0. A longer one produces
    several rows, whose texts concatenate in `part` order. `trained_spans` holds the (start, end) code point
    offsets of each turn of the trained role, from its text through its closing, for use as a loss mask.
    Texts are never truncated or escaped, and empty input produces empty output.
    """
    turns_with_parts, retained_parts = _deduplicate_parts(turns)
    return _collect_turns(turns_with_parts, retained_parts).select(
        "conversation.conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        "n_copies",
        _render_turns(col("turns"), template).alias("text"),
        _trained_spans(col("turns"), template).alias("trained_spans"),
    )


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return (conv_id, n_copies) for the conversations that are not a prefix of a longer one.

    Among `n_copies` identical conversations the smallest id is kept, with a null id sorting last.
    """
    _, retained_parts = _deduplicate_parts(turns)
    return retained_parts.rows.select("conversation.conv_id", "n_copies").distinct()


def _normalize_turns(turns: DataFrame) -> DataFrame:
    text = null_to_empty("text")
    return turns.select(
        # Structs with null fields compare equal, which makes this join key null-safe.
        struct(col("conv_id").isNull().alias("lacks_id"), "conv_id").alias(
            "conversation"
        ),
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        _digest(text).alias("digest"),
        text.alias("text"),
    )


def _digest(text: Column) -> Column:
    return struct(*[xxhash64(lit(name), text).alias(name) for name in _HASH_COLUMNS])


def _deduplicate_parts(turns: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Return all turns with their `part`, and the parts of the deduplicated conversations with `n_copies`."""
    normalized = _normalize_turns(turns)
    digests = snapshot(normalized.select(*_TURN_KEYS)).rows
    part_assignments = _split_long_conversations(digests)
    prefixes = snapshot(_prefix_hashes(_with_parts(digests, part_assignments))).rows

    by_final_hash = prefixes.filter("is_last").groupBy(*_HASH_COLUMNS)
    unique_conversations = by_final_hash.agg(
        F.min("conversation").alias("conversation"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter("NOT is_last").select(*_HASH_COLUMNS).distinct()
    retained = unique_conversations.join(
        proper_prefixes, list(_HASH_COLUMNS), "left_anti"
    ).select("conversation", "n_copies")
    parts = (
        prefixes.filter("opens_part").select(*_PART_KEYS).join(retained, "conversation")
    )
    return _with_parts(normalized, part_assignments), snapshot(parts)


def _collect_turns(turns: DataFrame, wanted: Snapshot) -> DataFrame:
    """Return each part in `wanted` with its `n_copies` and its sorted, distinct `turns`."""
    if can_broadcast(wanted):
        turns = turns.join(broadcast(wanted.rows), list(_PART_KEYS), "left_semi")

    def to_sortable_struct(message: Column) -> Column:
        fields = {
            "turn": message["turn"],
            "role": message["role"],
            "digest": _digest(message["text"]),
            "text": message["text"],
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    # Union both sides before aggregating, because a join afterwards would shuffle the texts a second time.
    return (
        turns.select(*_PART_KEYS, struct("turn", "role", "text").alias("said"))
        .unionByName(wanted.rows, allowMissingColumns=True)
        .groupBy(*_PART_KEYS)
        .agg(F.max("n_copies").alias("n_copies"), collect_set("said").alias("turns"))
        .filter("n_copies IS NOT NULL")
        .withColumn("turns", sort_array(transform("turns", to_sortable_struct)))
    )


def _split_long_conversations(turns: DataFrame) -> Snapshot | None:
    """Assign `part` and `last_part` to each turn of the conversations exceeding `TURNS_PER_PART` rows, if any."""
    long_conversations = snapshot(
        turns.groupBy("conversation")
        .count()
        .filter(col("count") > TURNS_PER_PART)
        .drop("count")
    )
    if not long_conversations.n_rows:
        return None
    turns_to_split = snapshot(
        lookup_join(turns, long_conversations, ["conversation"], "inner").distinct()
    )
    sizes = turns_to_split.rows.groupBy("conversation").agg(count("*").alias("size"))
    offsets = snapshot(
        with_exclusive_running_total(
            sizes, long_conversations.n_rows, ["conversation"], "size", "start"
        )
    )
    turns_with_offsets = lookup_join(
        turns_to_split.rows, offsets, ["conversation"], "inner"
    ).withColumn("one", lit(1))
    ranked = with_exclusive_running_total(
        turns_with_offsets, turns_to_split.n_rows, _TURN_KEYS, "one", "rank"
    )
    part_exprs = [
        f"(rank - start) DIV {TURNS_PER_PART} AS part",
        f"(size - 1) DIV {TURNS_PER_PART} AS last_part",
    ]
    return snapshot(ranked.selectExpr(*_TURN_KEYS, *part_exprs))


def _with_parts(turns: DataFrame, part_assignments: Snapshot | None) -> DataFrame:
    part_columns = ("part", "last_part")
    if part_assignments is None:
        return turns.withColumns(dict.fromkeys(part_columns, lit(0).cast("long")))
    return lookup_join(turns, part_assignments, _TURN_KEYS).withColumns(
        {name: zeroifnull(name) for name in part_columns}
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's prefix hash: the running XOR of the hashes of position, role and text.

    The running XOR is computed within each part, then combined with the totals of the preceding parts.
    """
    keys = (*_PART_KEYS, "last_part")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prior_parts_window = (
        Window.partitionBy("conversation")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_hashes = (
        turns.groupBy(*keys)
        # collect_set drops duplicate rows before the shuffle.
        .agg(sort_array(collect_set(struct("turn", "role", "digest"))).alias("turns"))
        .select(
            *keys,
            size("turns").alias("size"),
            posexplode("turns").alias("place", "said"),
        )
        .withColumns(
            {
                name: xxhash64("part", "place", "said.role", f"said.digest.{name}")
                for name in _HASH_COLUMNS
            }
        )
    )
    part_hashes = (
        turn_hashes.filter("last_part > 0")
        .groupBy(*_PART_KEYS)
        .agg(*[bit_xor(name).alias(name) for name in _HASH_COLUMNS])
    )
    prior_hashes = part_hashes.select(
        *_PART_KEYS,
        *[
            bit_xor(name).over(prior_parts_window).alias(f"carried_{name}")
            for name in _HASH_COLUMNS
        ],
    )
    running_hashes = turn_hashes.withColumns(
        {name: bit_xor(name).over(running_window) for name in _HASH_COLUMNS}
    )
    return running_hashes.join(prior_hashes, list(_PART_KEYS), "left").select(
        *_PART_KEYS,
        (col("place") == 0).alias("opens_part"),
        expr("part = last_part AND place = size - 1").alias("is_last"),
        *[
            col(name).bitwiseXOR(zeroifnull(f"carried_{name}")).alias(name)
            for name in _HASH_COLUMNS
        ],
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    opening, separator, closing = map(
        lit, (template.opening, template.separator, template.closing)
    )
    rendered = transform(
        turns,
        lambda turn: concat(opening, turn["role"], separator, turn["text"], closing),
    )
    return array_join(rendered, "")


def _trained_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["end"]
            + len(template.opening)
            + length(turn["role"])
            + len(template.separator)
        )
        end = start + length(turn["text"]) + len(template.closing)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    return aggregate(
        turns,
        struct(lit(0).cast("long").alias("end"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
