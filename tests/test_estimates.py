"""Test that approximate queries and random samples stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from kerbstone.accidents import SEVERITY_CLASSES
from kerbstone.queries.cleaning import cap_outliers_approx
from kerbstone.queries.profiles import column_cardinality_approx, quantiles_approx
from kerbstone.queries.samples import sample_balanced_random
from kerbstone.queries.shared_sql import folded, standardised
from kerbstone.sources.tables import read_table, table_path
from tests.comparing import assert_same_rows, fetch_sql_rows, to_sorted_tuples


def fetch_finite_values(data_dir, col_name):
    rows = fetch_sql_rows(
        f"SELECT {col_name} FROM accidents WHERE isfinite({col_name}::DOUBLE) ORDER BY 1",
        data_dir,
    )
    return [value for (value,) in rows]


def assert_near_rank(estimate, sorted_values, percent):
    if not sorted_values:
        assert estimate is None
        return
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    target_rank = percent * len(sorted_values) / 100
    tolerance = 0.01 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_approx_quartiles_have_rank_error_within_one_percent(spark, data_dir):
    rows = quantiles_approx(spark, data_dir).collect()
    assert len({(row.column_name, row.percent) for row in rows}) == len(rows) == 10
    for row in rows:
        sorted_values = fetch_finite_values(data_dir, row.column_name)
        assert row.n_values == len(sorted_values)
        assert_near_rank(row.value, sorted_values, row.percent)


def test_approx_outlier_capping_uses_reported_quartiles(spark, data_dir):
    rows = cap_outliers_approx(spark, data_dir).collect()
    for axis in ("easting", "northing"):
        col_name, expected = f"location_{axis}_osgr", []
        for record_id, value in fetch_sql_rows(
            f"SELECT record_id, {col_name} FROM accidents", data_dir
        ):
            q1 = rows[0][f"{axis}_q1"]
            q3 = rows[0][f"{axis}_q3"]
            lower = q1 - 1.5 * (q3 - q1)
            upper = q3 + 1.5 * (q3 - q1)
            capped = (
                None
                if value is None
                else upper if math.isnan(value) else min(max(value, lower), upper)
            )
            expected.append((record_id, value, q1, q3, capped))
        fields = ["record_id", col_name, f"{axis}_q1", f"{axis}_q3", f"{axis}_capped"]
        assert_same_rows([[row[field] for field in fields] for row in rows], expected)
        for row in rows[:1]:
            assert_near_rank(
                row[f"{axis}_q1"], fetch_finite_values(data_dir, col_name), 25
            )
            assert_near_rank(
                row[f"{axis}_q3"], fetch_finite_values(data_dir, col_name), 75
            )


def test_approx_cardinalities_are_within_ten_percent(spark, data_dir):
    exact_counts_sql = f"""
        SELECT {standardised("local_authority_district")} AS district, count(*),
               count(DISTINCT {folded("accident_index")}), count(DISTINCT {folded("lsoa_of_accident_location")})
        FROM accidents GROUP BY ROLLUP (district) ORDER BY district NULLS FIRST"""
    approx_rows = to_sorted_tuples(column_cardinality_approx(spark, data_dir))
    for (scope, *actual), expected in zip(
        approx_rows, fetch_sql_rows(exact_counts_sql, data_dir), strict=True
    ):
        assert (scope, *actual[:2]) == (
            "all" if expected[0] is None else "district",
            *expected[:2],
        )
        for estimate, exact in zip(actual[2:], expected[2:]):
            assert abs(estimate - exact) <= (max(0.1 * exact, 3) if exact else 0)


def test_random_sample_is_balanced_and_uniform_over_load_order(spark, data_dir):
    ids_by_label = defaultdict(list)
    sampled_ids = defaultdict(list)
    labels_sql = f"SELECT DISTINCT record_id, {folded('accident_severity')} AS label FROM accidents"
    for record_id, label in fetch_sql_rows(
        f"{labels_sql} WHERE label IN {SEVERITY_CLASSES} ORDER BY 1", data_dir
    ):
        ids_by_label[label].append(record_id)
    size = min(map(len, ids_by_label.values()), default=0)
    for record_id, label, class_rows, sample_rows in to_sorted_tuples(
        sample_balanced_random(spark, data_dir)
    ):
        assert (class_rows, sample_rows) == (len(ids_by_label[label]), size)
        sampled_ids[label].append(record_id)

    for label, ids in ids_by_label.items():
        assert (
            len(sampled_ids[label]) == len(set(sampled_ids[label]) & set(ids)) == size
        )
        cdf_diffs = [
            abs(bisect_right(sampled_ids[label], key) / size - rank / len(ids))
            for rank, key in enumerate(ids, 1)
        ]
        assert max(cdf_diffs) <= 2.5 / math.sqrt(size)


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir, tmp_path):
    read_table(spark, awkward_dir, "accidents").repartition(7).write.parquet(
        table_path(tmp_path, "accidents")
    )
    sample = to_sorted_tuples(sample_balanced_random(spark, awkward_dir, seed=1))
    assert (
        to_sorted_tuples(sample_balanced_random(spark, str(tmp_path), seed=1)) == sample
    )
    assert (
        to_sorted_tuples(sample_balanced_random(spark, awkward_dir, seed=2)) != sample
    )
