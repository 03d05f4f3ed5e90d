"""Tests that `IdBitmap` flags match plain set membership."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from kerbstone.llm.id_flags import IdBitmap
from kerbstone.operators import joins
from kerbstone.runtime.snapshots import snapshot
from tests.comparing import assert_same_rows
from tests.llm.plans import get_shuffled_columns

IDS = (None, 0, 1, 31, 32, 63, 64, 127, -1, -64, -65, 2**63 - 1, -(2**63), 2**40 + 63)


@pytest.mark.parametrize("limits", [None, "nothing_is_small"])
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_sets_flags_only_for_matching_ids(table, request, limits, kind):
    if limits:
        request.getfixturevalue(limits)
    ids = [
        doc_id if kind == "bigint" or doc_id is None else str(doc_id) for doc_id in IDS
    ]
    good_ids, bad_ids = ids[::2], ids[1:9]
    records = [
        *[(doc_id, True) for doc_id in good_ids * 2],
        *[(doc_id, False) for doc_id in bad_ids],
        (ids[11], None),
    ]
    bitmap = IdBitmap.of(
        table(f"doc_id {kind}, mark boolean", records),
        good=col("mark"),
        bad=~col("mark"),
    )
    flagged_df = bitmap.added_to(table(f"doc_id {kind}", ids * 2))
    assert_same_rows(
        flagged_df.collect(),
        [(doc_id, doc_id in good_ids, doc_id in bad_ids) for doc_id in ids * 2],
    )
    assert (bitmap.count("good"), bitmap.count("bad")) == (len(good_ids), len(bad_ids))


def test_empty_input_sets_no_flags(table):
    bitmap = IdBitmap.of(table("doc_id int", []), good=lit(True))
    assert bitmap.count("good") == 0
    assert bitmap.added_to(table("doc_id bigint", [1])).collect() == [(1, False)]


def test_avoids_shuffle_when_id_list_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 200_000)
    docs_df = spark.range(64_000).selectExpr("id AS doc_id", "string(id) AS text")
    selected_ids_df = docs_df.filter("doc_id % 3 = 0").select("doc_id")
    assert not joins.can_broadcast(snapshot(selected_ids_df))
    flagged_df = IdBitmap.of(selected_ids_df, chosen=lit(True)).added_to(docs_df)
    assert get_shuffled_columns(flagged_df) == []
    assert flagged_df.filter("chosen = (doc_id % 3 = 0)").count() == 64_000
