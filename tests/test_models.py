"""Test that the severity models outperform chance on held-out data and are reproducible."""

from __future__ import annotations

from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import array, explode, expr, get, lit, pmod, when, xxhash64

from kerbstone.accidents import SEVERITY_CLASSES, REDUCTION_RULES, SEVERITY
from kerbstone.models.cross_validation import BALANCING_STRATEGIES, compare_balancing
from kerbstone.models.inputs import InputCoding
from kerbstone.models.trees import TreeModel, train
from kerbstone.operators import joins
from kerbstone.queries.models import (
    balance_cross_validation,
    severity_feature_importance,
    severity_risk_scores,
    severity_tree,
)
from kerbstone.queries.shared_sql import CLEANED_CTES, folded
from kerbstone.sources.tables import read_table
from tests.comparing import load_report, fetch_sql_rows, to_sorted_tuples

TEST_SET_ACCIDENTS_SQL = f"""
WITH {CLEANED_CTES}
SELECT record_id, accident_severity FROM cleaned
WHERE date_std >= '2018-01-01' AND accident_severity IN {SEVERITY_CLASSES} ORDER BY 1
"""
LABELLED_REPORTS_SQL = f"""
SELECT DISTINCT report_id, CASE {folded(SEVERITY)} WHEN 'slight' THEN 0 WHEN 'serious' THEN 1 WHEN 'fatal' THEN 1 END
FROM accident_feed ORDER BY 1
"""


def area_under_curve(scored_rows):
    negatives, positives = (
        np.sort([score for _, label, score in scored_rows if label == target])
        for target in (0, 1)
    )
    rank_sums = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return rank_sums.mean() / 2 / len(negatives)


def test_tree_meets_holdout_recall_threshold_and_is_saved(spark, sample_dir, tmp_path):
    rows = to_sorted_tuples(severity_tree(spark, sample_dir, str(tmp_path)))
    assert [row[:2] for row in rows] == fetch_sql_rows(
        TEST_SET_ACCIDENTS_SQL, sample_dir
    )
    recalls = {
        name: mean(predicted == name for _, label, predicted in rows if label == name)
        for name in SEVERITY_CLASSES
    }
    assert mean(recalls.values()) >= 0.42
    assert load_report(tmp_path)["recall"] == pytest.approx(recalls)
    loaded_model = TreeModel.load(spark, str(tmp_path / "model"))
    assert (
        loaded_model.coding.codes.rows.filter("column_name = 'road_type'").count() > 1
    )


def test_most_important_features_are_not_dropped(spark, sample_dir):
    ranked = sorted(severity_feature_importance(spark, sample_dir).collect())
    assert {row.column_name for row in ranked if row.role == "dropped"} == set(
        REDUCTION_RULES.dropped
    )
    assert sum(row.split_share for row in ranked) == pytest.approx(1)
    assert "speed_limit" in [row.column_name for row in ranked[:3]]
    assert all(row.role != "dropped" and row.importance > 0 for row in ranked[:3])


def inject_label_signal(raw_df, signal):
    """Triple the records with new IDs, hash them into 6,000 LSOAs and derive severity solely from `signal`."""
    record_id = expr("record_id * 3 + copy")
    replicated_df = raw_df.withColumn(
        "copy", explode(array(*map(lit, range(3))))
    ).withColumns(
        {
            "record_id": record_id,
            "accident_index": record_id.cast("string"),
            "lsoa_of_accident_location": pmod(xxhash64(record_id), lit(6000)).cast(
                "string"
            ),
        }
    )
    return replicated_df.withColumn(
        SEVERITY, when(signal, "Fatal").otherwise("Slight")
    ).drop("copy")


@pytest.mark.usefixtures("nothing_is_small")
def test_target_encoding_is_out_of_fold_and_handles_unseen_values(table):
    schema = "place string, coding_fold int, target int, n_rows bigint"
    train_df = table(
        schema, [("a", 0, 1, 5), ("a", 1, 0, 20), ("once", 2, 1, 1), (None, 0, 1, 14)]
    )
    encoder = InputCoding.fit(train_df, ["place"])
    encoded_train_df = encoder.with_inputs(train_df, training=True).select(
        "place", "coding_fold", "inputs"
    )
    assert to_sorted_tuples(encoded_train_df) == [
        (None, 0, [0.5]),
        ("a", 0, [10 / 40]),
        ("a", 1, [15 / 25]),
        ("once", 2, [0.5]),
    ]
    encoded_test_df = encoder.with_inputs(table("place string", ["a", "new", "once"]))
    assert to_sorted_tuples(encoded_test_df) == [
        ("a", [15 / 45]),
        ("new", [0.5]),
        ("once", [11 / 21]),
    ]


@pytest.mark.parametrize("training", [True, False])
@pytest.mark.parametrize(
    ("many_valued", "n_shuffled_joins"), [(["key"], 0), (["key", "area"], 1)]
)
def test_encoder_shuffles_only_when_required_encodings_exceed_broadcast_limit(
    spark, monkeypatch, capsys, training, many_valued, n_shuffled_joins
):
    df = spark.range(4000).selectExpr(
        "id",
        "string(IF(id % 97 = 0, id % 3, id)) AS key",
        "string(id % 701) AS area",
        "string(nullif(id % 4, 0)) AS road",
        "string(NULL) AS blank",
        "int(id % 5) AS coding_fold",
        "int(id % 7 < 3) AS target",
        "1L AS n_rows",
    )
    train_df = df.filter("id < 3000")
    feature_cols = [*many_valued, "road", "blank"]
    input_df = train_df if training else df.filter("id >= 3000")
    broadcast_rows = to_sorted_tuples(
        InputCoding.fit(train_df, feature_cols).with_inputs(input_df, training=training)
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    encoded_df = InputCoding.fit(train_df, feature_cols).with_inputs(
        input_df, training=training
    )
    encoded_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == n_shuffled_joins
    assert to_sorted_tuples(encoded_df) == broadcast_rows


def test_balancing_trades_accuracy_for_recall(spark, sample_dir, tmp_path):
    rows = sorted(balance_cross_validation(spark, sample_dir, str(tmp_path)).collect())
    expected_sql = f"SELECT record_id, {SEVERITY}, record_id % 5 FROM cleaned WHERE {SEVERITY} IN {SEVERITY_CLASSES} ORDER BY 1"
    assert [row[:3] for row in rows] == fetch_sql_rows(
        f"WITH {CLEANED_CTES} {expected_sql}", sample_dir
    )
    report = load_report(tmp_path)
    for strategy in BALANCING_STRATEGIES:
        counts = Counter((row[SEVERITY], row[f"predicted_{strategy}"]) for row in rows)
        assert report[strategy]["confusion"] == {
            label: {pred: counts[label, pred] for pred in SEVERITY_CLASSES}
            for label in SEVERITY_CLASSES
        }
        assert {pred for _, pred in counts} <= set(SEVERITY_CLASSES)
    assert (
        report["plain"]["accuracy"]
        >= mean(row[SEVERITY] == "slight" for row in rows) - 0.03
    )
    assert all(
        mean(report[strategy]["recall"].values()) >= 0.42
        for strategy in ("weighted", "balanced")
    )


def test_cross_validation_does_not_leak_held_out_labels(spark, awkward_dir, tmp_path):
    label = get(lit(["Fatal", "Slight"]), pmod("record_id", lit(5)).cast("int"))
    raw_df = read_table(spark, awkward_dir, "accidents").withColumn(SEVERITY, label)
    predictions_df = compare_balancing(raw_df, str(tmp_path)).rows
    assert to_sorted_tuples(predictions_df.drop("record_id").distinct()) == [
        ("fatal", 0, *["slight"] * 3),
        ("slight", 1, *["fatal"] * 3),
    ]


def test_empty_tables_produce_no_predictions_and_null_importances(spark, empty_dir):
    assert severity_tree(spark, empty_dir).isEmpty()
    assert severity_risk_scores(spark, empty_dir).isEmpty()
    assert balance_cross_validation(spark, empty_dir).isEmpty()
    assert {
        row.importance
        for row in severity_feature_importance(spark, empty_dir).collect()
    } == {None}
