"""Check physical plans for problems that only surface at cluster scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, expr, length, spark_partition_id

from kerbstone.accidents import (
    CATEGORICAL_COLUMNS,
    CLEANING_RULES,
    LAYOUT,
    MEASURE_COLUMNS,
    REDUCTION_RULES,
    TRANSFORMATION_RULES,
)
from kerbstone.operators import joins
from kerbstone.operators.dedup import first_per_key
from kerbstone.operators.encoding import CategoryDictionary
from kerbstone.operators.order_statistics import OrderStatistics
from kerbstone.operators.outliers import Fence, fit_fences
from kerbstone.plans.cleaning import capped, get_uncapped_rows
from kerbstone.plans.transformation import transform
from kerbstone.queries import audits, cleaning, features, profiles, reports, samples
from kerbstone.runtime.session import configured
from kerbstone.runtime.snapshots import (
    FETCH_ROW_BYTES,
    FETCH_ROWS,
    collect_if_small,
    snapshot_small_table,
    snapshot,
)
from kerbstone.sources.csv_exports import read_records
from kerbstone.sources.tables import read_table
from tests.comparing import assert_same_rows, values

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's `explain` output."""

    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        cleaning.standardize_text,
        cleaning.filter_valid_rows,
        cleaning.cast_numeric_text,
        cleaning.cap_outliers_exact,
        cleaning.cap_outliers_by_district,
        features.index_encode,
        features.time_features,
        features.risk_features,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(
    spark, small_dir, plan_of, query
):
    assert not re.search(
        r"\bExchange|Python|Pandas|Cartesian|NestedLoop",
        plan_of(query(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.clean_step_audit,
        profiles.hour_distribution,
        reports.severity_by_category,
        reports.district_monthly_trend,
    ],
)
def test_reports_prune_unused_columns(spark, small_dir, plan_of, query):
    assert "officer_notes" not in plan_of(query(spark, small_dir), "formatted")


def test_sample_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(samples.balance_severity(spark, small_dir), "formatted")
    pushed_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*officer_notes", plan
    )
    assert len(pushed_filters) == 1 and "LessThanOrEqual(record_id" in pushed_filters[0]


def test_partial_deduplication_runs_before_shuffle(spark, plan_of):
    plan = plan_of(
        first_per_key(spark.range(100, numPartitions=4), [expr("id % 3")], [col("id")])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_quartiles_of_mostly_integer_values_take_one_pass(spark, monkeypatch):
    monkeypatch.delattr(OrderStatistics, "_look_inside")
    speeds_df = spark.range(1000).selectExpr(
        "30 + id % 3 * 10 + IF(id % 99 = 0, 1e-9, 0) AS speed"
    )
    assert fit_fences(speeds_df, ["speed"]) == {"speed": Fence(30, 50)}


def test_skewed_join_salts_hot_key_across_tasks(spark, monkeypatch, plan_of):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup_join(
            df, snapshot(spark.range(90_000).toDF("key")), ["key"]
        )
        plan = plan_of(joined_df)
        assert "SortMergeJoin" in plan and all(
            "_salt_slot" in join for join in re.findall("Broadcast.*Join.*", plan)
        )
        rows_per_partition = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(rows_per_partition) == 90_000
    assert max(rows_per_partition) < 90_000 / 4


def test_skewed_join_salts_hundreds_of_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    df = spark.range(1_800_000, numPartitions=16).selectExpr("id % 600 AS key")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup_join(
            df, snapshot(spark.range(600).toDF("key")), ["key"], "inner"
        )
        partitions_per_key = values(
            joined_df.select("key", spark_partition_id())
            .distinct()
            .groupBy("key")
            .count(),
            "count",
        )
    assert len(partitions_per_key) == 600 and min(partitions_per_key) > 1


@pytest.mark.parametrize("n_rows", [10, FETCH_ROWS + 10])
def test_snapshot_small_table_reads_input_once(spark, n_rows):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    assert (
        snapshot_small_table(
            spark.range(n_rows).mapInArrow(count_rows, "id bigint")
        ).rows.count()
        == n_read.value
        == n_rows
    )


def test_lines_are_not_shuffled_when_many_files_share_a_header(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
    header = ",".join(field.header for field in LAYOUT)
    lines_df = spark.range(600).selectExpr(
        "id AS line_id", "id DIV 2 AS file_id", "id % 2 + 1 AS line_no"
    )
    records_df = read_records(
        lines_df.withColumn("raw_line", expr(f"IF(line_no = 1, '{header}', 'A1')")),
        LAYOUT,
    )
    assert not re.search(r"\bExchange", plan_of(records_df))
    assert values(records_df, "accident_index") == ["A1"] * 300


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "query", [features.index_encode_large, samples.balance_severity]
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, awkward_dir, query):
    df = query(spark, awkward_dir)
    expected = df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(df.collect(), expected)


def test_collect_if_small_enforces_row_count_and_size_limits(spark):
    assert collect_if_small(spark.range(FETCH_ROWS)).num_rows == FETCH_ROWS
    assert collect_if_small(spark.range(FETCH_ROWS + 1)) is None
    long_text_df = spark.range(3).selectExpr(
        f"repeat('x', int(id) * {FETCH_ROW_BYTES}) AS text"
    )
    assert collect_if_small(long_text_df) is None
    text_snapshot = snapshot_small_table(long_text_df)
    assert (
        text_snapshot.n_bytes
        >= sum(values(text_snapshot.rows, length("text")))
        == 3 * FETCH_ROW_BYTES
    )


def test_generated_code_stays_below_jit_limit(spark, small_dir, plan_of):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        uncapped_df = get_uncapped_rows(
            read_table(spark, small_dir, "accidents"), CLEANING_RULES
        )
        cleaned_df = capped(
            uncapped_df, dict.fromkeys(MEASURE_COLUMNS, Fence(1.0, 2.0)), CLEANING_RULES
        )
        dictionary = CategoryDictionary.of(
            spark, dict.fromkeys(CATEGORICAL_COLUMNS, ["a", "b"])
        )
        transformed_df = transform(
            cleaned_df.drop(*REDUCTION_RULES.dropped), TRANSFORMATION_RULES, dictionary
        )
        for df in (
            cleaned_df,
            transformed_df,
            read_records(read_table(spark, small_dir, "accident_lines"), LAYOUT),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")
            )
            assert max(map(int, method_sizes)) < JIT_LIMIT
