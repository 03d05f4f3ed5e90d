"""Tests for the cleaning rules, including inputs with missing columns."""

from __future__ import annotations

from dataclasses import replace

import pytest

from kerbstone.accidents import BALANCING_RULES, CLEANING_RULES, LENIENT_CLEANING_RULES
from kerbstone.plans.audit import get_rejected_rows, audit_row_counts
from kerbstone.plans.balancing import balance, clean_and_balance_raw
from kerbstone.plans.cleaning import clean
from kerbstone.sources.tables import read_table
from tests.comparing import assert_same_rows, to_sorted_tuples, values


@pytest.mark.parametrize(
    ("switches", "survivors"),
    [
        ({}, [0, 2, 3, 6]),
        ({"fold_keys": True}, [0, 3, 6]),
        ({"blank_as_missing": True}, [0, 2, 3]),
        ({"keep_keyless": True}, [0, 2, 3, 4, 5, 6, 7]),
    ],
)
def test_deduplication_respects_key_matching_options(table, switches, survivors):
    keys = ["A1", " A1 ", "a1", None, None, "Unknown", "", " "]
    raw_df = table("record_id bigint, accident_index string", enumerate(keys))
    cleaned = clean(raw_df, replace(CLEANING_RULES, **switches))
    assert [record_id for record_id, _ in to_sorted_tuples(cleaned)] == survivors


def test_deduplication_keeps_first_valid_record(table):
    raw_df = table(
        "record_id bigint, accident_index string, accident_severity string, latitude string",
        [
            (1, "A", None, "1"),
            (2, "A", "Fatal", "-90.5"),
            *[(3, "A", " ", "n/a")] * 2,
            (4, "A", "Slight", "1"),
        ],
    )
    assert to_sorted_tuples(clean(raw_df, CLEANING_RULES)) == [(3, "a", "", None)]
    assert to_sorted_tuples(
        get_rejected_rows(raw_df, CLEANING_RULES).select(
            "record_id", "reason", "kept_record_id"
        )
    ) == [
        (1, "missing_label", None),
        (2, "latitude", None),
        (3, "duplicate", 3),
        (4, "duplicate", 3),
    ]
    assert [
        row.rows_removed for row in audit_row_counts(raw_df, CLEANING_RULES).collect()
    ] == [1, 1, 2, 4]


@pytest.mark.parametrize(
    ("switches", "largest"),
    [({}, (3, 1)), ({"skip_flat": True}, (3, 7)), ({"rank_error": 0.01}, (3, 1))],
)
def test_capped_counts_are_truncated(table, switches, largest):
    raw_df = table(
        "record_id bigint, accident_index string, number_of_vehicles int, number_of_casualties int",
        [
            (1, "a", 1, 1),
            (2, "b", 1, 1),
            (3, "c", 2, 1),
            (4, "d", 2, 1),
            (5, "e", 99, 7),
        ],
    )
    assert to_sorted_tuples(clean(raw_df, replace(CLEANING_RULES, **switches)))[-1] == (
        5,
        "e",
        *largest,
    )


def test_deduplication_without_key_column_keeps_first_occurrence(table):
    raw_df = table(
        "record_id bigint, road_type string", [(3, "Ramp"), (2, " Ramp "), (4, "ramp")]
    )
    assert to_sorted_tuples(clean(raw_df, CLEANING_RULES)) == [(2, "ramp"), (4, "ramp")]


def test_deduplication_without_load_order_keeps_lowest_row_per_key(table):
    raw_df = table(
        "accident_index string, road_type string",
        [("A", "Track"), ("A", "Ramp"), ("B", None)],
    )
    assert to_sorted_tuples(clean(raw_df, CLEANING_RULES)) == [
        ("a", "ramp"),
        ("b", "unknown"),
    ]


@pytest.mark.parametrize(
    ("rules", "seed"), [(CLEANING_RULES, None), (LENIENT_CLEANING_RULES, 5)]
)
def test_early_balancing_matches_balancing_after_cleaning(
    spark, awkward_dir, rules, seed
):
    raw_df = read_table(spark, awkward_dir, "accidents")
    balancing = replace(BALANCING_RULES, seed=seed)
    actual = clean_and_balance_raw(raw_df.repartition(5), rules, balancing)
    expected = balance(clean(raw_df, rules), balancing)
    assert actual.report == expected.report
    assert_same_rows(actual.rows.collect(), expected.rows.collect())


def test_seeded_sample_spans_load_order(spark):
    cleaned = spark.range(1000).selectExpr(
        "id AS record_id", "IF(id % 20 = 0, 'fatal', 'slight') AS accident_severity"
    )
    sample_df = balance(cleaned, replace(BALANCING_RULES, seed=1)).rows
    slight_ids = values(sample_df.filter("accident_severity = 'slight'"), "record_id")
    assert len(slight_ids) == sample_df.count() / 2 == 50
    assert {record_id // 250 for record_id in slight_ids} == {0, 1, 2, 3}


def test_cleaned_and_rejected_rows_reconcile_with_input(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "accidents")
    rules = LENIENT_CLEANING_RULES
    combined_df = (
        clean(raw_df, rules)
        .select("record_id")
        .union(get_rejected_rows(raw_df, rules).select("record_id"))
    )
    assert to_sorted_tuples(combined_df) == to_sorted_tuples(raw_df.select("record_id"))
