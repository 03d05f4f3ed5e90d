"""Test generic DataFrame operators against plain Python on both the small-table and large-table code paths."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, greatest, lit, zeroifnull

from kerbstone.operators.conversion import cast_numbers, standardize_text
from kerbstone.operators.dedup import (
    first_per_key,
    first_values,
    build_keys_with_fallback,
    get_duplicate_rows,
)
from kerbstone.operators.derivation import Feature, add_features
from kerbstone.operators.encoding import CategoryDictionary, fit_dictionary
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.order_statistics import OrderStatistics, get_values_at_ranks
from kerbstone.operators.outliers import Fence, cap_outliers, fit_fences
from kerbstone.operators.profiling import (
    compute_cardinalities,
    null_profile,
    compute_value_histograms,
)
from kerbstone.operators.quantiles import compute_exact_quantiles
from kerbstone.operators.sampling import plan_balance
from kerbstone.operators.summaries import rank_by_size
from kerbstone.runtime.snapshots import snapshot_small_table, snapshot
from tests.comparing import to_sorted_tuples, values

EXTREME_DOUBLES = [
    -1.7e308,
    -1e300,
    -5e-324,
    0.0,
    5e-324,
    1e-310,
    1.0,
    math.nextafter(1.0, 2),
    1e300,
    1.7e308,
]


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test once with the default size thresholds and once with lowered thresholds."""
    if request.param == "huge":
        request.getfixturevalue("nothing_is_small")


def test_integer_casts_truncate_and_count_failures(table):
    df = table(
        "a string, b double",
        [("3.5", -3.9), ("-3.5", math.nan), ("4294967295", 1e30), (None, None)],
    )
    cast_df = cast_numbers(
        df, {"a": "int", "b": "int", "absent": "int"}, failures="n_failed"
    )
    assert cast_df.collect() == [
        (3, -3, 0),
        (-3, None, 1),
        (None, None, 2),
        (None, None, 0),
    ]


def test_operators_support_special_characters_in_column_names(table):
    names = ["Junction.Layout", "a `b` (c)"]
    df = table(
        "a string, b double", [(" T ", 1.0), (None, 1.0), ("t", 2.0), ("x", 50.0)]
    ).toDF(*names)
    df = cap_outliers(standardize_text(df, "None"), fit_fences(df, names[1:]))
    encoded_df = fit_dictionary(df, names[:1]).encode(df)
    assert to_sorted_tuples(encoded_df) == [
        ("none", 1, 0),
        ("t", 1, 1),
        ("t", 2, 1),
        ("x", 3.5, 2),
    ]
    assert to_sorted_tuples(compute_cardinalities(df)) == [
        (names[0], 4, 3),
        (names[1], 4, 3),
    ]
    assert (
        null_profile(snapshot_small_table(df).rows).count()
        == compute_value_histograms(df, names[:1]).count()
        == 3
    )


@pytest.mark.parametrize("names", [["number"], ["id", "number"], ["text", "number"]])
def test_first_values_takes_all_columns_from_same_row(table, names):
    df = table(
        "id bigint, key string, number int, text string",
        [
            (2, "a", 20, "late"),
            (1, "a", None, None),
            (4, None, 40, "late"),
            (3, None, 30, "early"),
        ],
    )
    expected_df = df.filter("id IN (1, 3)").select(*names)
    assert to_sorted_tuples(
        first_values(df, [col("key")], "id", names)
    ) == to_sorted_tuples(expected_df)


def test_null_keys_are_deduplicated_by_fallback_key(table):
    df = table(
        "id int, key string", [(1, None), (1, None), (2, None), (4, "a"), (3, "a")]
    )
    deduplicated_df = first_per_key(
        df, build_keys_with_fallback(col("key"), col("id")), [col("id")]
    )
    assert to_sorted_tuples(deduplicated_df) == [(1, None), (2, None), (3, "a")]


@pytest.mark.usefixtures("any_size")
def test_get_duplicate_rows_returns_all_but_one_occurrence(table):
    df = table("x string", ["once", *["often"] * 11, None, None])
    assert Counter(values(get_duplicate_rows(df), "x")) == {"often": 10, None: 1}


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_skewed_and_null_keys_once(spark, table, how):
    join_key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 50 END")
    df = spark.range(3000, numPartitions=6).select("id", join_key.alias("key"))
    lookup = {None: "nobody", 7: "hot", 8: "rare", 99: "unused"}
    joined_df = lookup_join(
        df, snapshot(table("key bigint, name string", lookup.items())), ["key"], how
    )
    expected = [
        (*row, lookup.get(row.key))
        for row in df.collect()
        if how == "left" or row.key in lookup
    ]
    assert to_sorted_tuples(joined_df) == expected


@pytest.mark.usefixtures("any_size")
def test_order_statistics_match_full_sort(table):
    rng = random.Random(1)
    series = {
        "skewed": [rng.choice([3.0, rng.lognormvariate(0, 3)]) for _ in range(400)],
        "crowded": [1e15 + rng.randrange(999) for _ in range(400)],
        "extreme": rng.choices(EXTREME_DOUBLES, k=400),
    }
    df = table("skewed double, crowded double, extreme double", zip(*series.values()))
    target_ranks = [
        (name, rank) for name in series for rank in (1, *range(20, 401, 38))
    ]
    actual = OrderStatistics(df, {name: col(name) for name in series}).values_at(
        target_ranks
    )
    assert actual == [sorted(series[name])[rank - 1] for name, rank in target_ranks]


@pytest.mark.usefixtures("any_size")
def test_grouped_ranks_preserve_bigint_precision(table):
    groups = {
        None: [-(2**63) + n for n in range(9)],
        "a": [2**63 - 1 - 3 * n for n in range(60)],
        "b": [5],
    }
    df = table(
        "g string, value bigint",
        [(name, value) for name, ids in groups.items() for value in ids],
    )
    actual_df = get_values_at_ranks(df, ["g"], lambda size: [lit(2), size]).rows
    expected = [
        (name, rank, sorted(ids)[rank - 1])
        for name, ids in groups.items()
        for rank in (2, len(ids))
        if rank <= len(ids)
    ]
    assert to_sorted_tuples(actual_df) == expected


def test_quantiles_ignore_non_finite_values_and_apply_weights(table):
    weights = {1.0: 3, 2.0: 1, math.nan: 9, math.inf: 9}
    df = table(
        "x double, n int, none double", [(*pair, None) for pair in weights.items()]
    )
    quantiles = compute_exact_quantiles(df, ["x", "none"], [75, 76], weight=col("n"))
    assert quantiles == {"x": (4, {75: 1.0, 76: 2.0}), "none": (0, {})}
    with pytest.raises(ValueError, match="percents"):
        compute_exact_quantiles(df, ["x"], [0.25])


def test_zero_iqr_column_is_capped_to_constant_unless_skipped(table):
    df = table("x int", [1, 1, 1, 1, 9, None])
    assert fit_fences(df, ["x"]) == {"x": Fence(1.0, 1.0)}
    assert values(cap_outliers(df, {"x": Fence(1.0, 1.0)}), "x") == [
        1,
        1,
        1,
        1,
        1,
        None,
    ]
    assert fit_fences(df, ["x"], skip_flat=True) == {}


@pytest.mark.usefixtures("any_size")
def test_saved_dictionary_assigns_indices_in_code_point_order(spark, table, tmp_path):
    codes = ["", "Z", "z", "é", "～", "🚧", *(f"code {i}" for i in range(200))]
    train_df = table(
        "few string, many string, none string",
        [("ba"[i % 2], code, None) for i, code in enumerate(codes)],
    )
    fit_dictionary(train_df, train_df.columns).save(str(tmp_path))
    dictionary = CategoryDictionary.load(spark, str(tmp_path))
    assert dictionary.n_values == {"few": 2, "many": len(codes), "none": 0}

    unseen_df = table(
        "few string, many string, none string",
        [("new", "new", "new"), (None, None, None)],
    )
    encoded = dictionary.encode(train_df.union(unseen_df)).collect()
    unmapped = {"new": None, None: None}
    assert {row.many: row.many_idx for row in encoded} == {
        code: i for i, code in enumerate(sorted(codes))
    } | unmapped
    assert {row.few: row.few_idx for row in encoded} == {"a": 0, "b": 1} | unmapped
    assert [row.none_idx for row in encoded] == [None] * (len(codes) + 2)


@pytest.mark.parametrize(
    ("other_labels_limit", "kept"), [(False, [0, 1, 2, 4]), (True, [0, 2])]
)
def test_unknown_label_limits_sample_size_only_when_enabled(
    table, other_labels_limit, kept
):
    df = table("id int, label string", enumerate(["a", "a", "b", "a", "b", "stray"]))
    plan = plan_balance(
        df,
        "label",
        ["a", "b", "absent"],
        col("id"),
        other_labels_limit=other_labels_limit,
    )
    assert values(df.filter(plan.keeps), "id") == kept
    assert (plan.n_rows, plan.class_rows) == (6, {"a": 3, "b": 2})


def test_rank_by_size_assigns_same_rank_to_ties(table):
    ranked_df = rank_by_size(table("size bigint", [5, 9, 5, 1]), "size", "rank")
    assert to_sorted_tuples(ranked_df) == [(1, 4), (5, 2), (5, 2), (9, 1)]


@pytest.mark.parametrize(("propagate_nulls", "expected"), [(False, 0), (True, None)])
def test_add_features_skips_missing_inputs_and_optionally_propagates_nulls(
    table, propagate_nulls, expected
):
    features = [
        Feature("or_zero", ("x",), zeroifnull),
        Feature("skipped", ("x", "absent"), greatest),
    ]
    features_df = add_features(
        table("x int", [None, 5]), features, propagate_nulls=propagate_nulls
    )
    assert to_sorted_tuples(features_df) == [(None, expected), (5, 5)]
