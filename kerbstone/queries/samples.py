"""Class-balanced samples with equal numbers of slight, serious and fatal accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from kerbstone.accidents import (
    BALANCING_RULES,
    SEVERITY_CLASSES,
    CLEANING_RULES,
    DISTRICT,
    PLACEHOLDER,
    SEVERITY,
)
from kerbstone.functions.features import ordinal_score
from kerbstone.operators.conversion import standardize_text
from kerbstone.operators.sampling import (
    balance_by_stratum,
    plan_balance,
    random_sort_key,
)
from kerbstone.plans.balancing import (
    clean_and_balance_raw,
    describe_balance,
    describe_coverage,
)
from kerbstone.queries.inputs import load_cleaned_accidents
from kerbstone.runtime.snapshots import snapshot
from kerbstone.sources.tables import read_table


def balance_severity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample each cleaned class to the rarest label's row count, keeping the earliest-loaded records.

    A rare label excluded from the sample (e.g. blank) still sets the size; `balance_report` shows the limiting label.
    """
    return clean_and_balance_raw(
        read_table(spark, data_dir, "accidents"), CLEANING_RULES, BALANCING_RULES
    ).delivered(output)


def balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per label before and after balancing, and which label limits the sample size."""
    return describe_balance(
        load_cleaned_accidents(spark, data_dir, SEVERITY), BALANCING_RULES
    )


def balance_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the balanced sample's year coverage per class, to detect load-order bias."""
    cleaned_df = load_cleaned_accidents(
        spark, data_dir, "record_id", SEVERITY, "date_std"
    )
    years_df = cleaned_df.select(
        "record_id", SEVERITY, year("date_std").alias("date_year")
    )
    return describe_coverage(snapshot(years_df).rows, BALANCING_RULES, "date_year")


def sample_balanced_random(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Randomly sample the same number of raw records per class; deterministic for a given seed.

    Unlike `balance_severity`, this is not biased by load order, and unexpected labels do not reduce the sample size.
    """
    records_df = _load_distinct_records(spark, data_dir, SEVERITY)
    plan = plan_balance(
        records_df, SEVERITY, SEVERITY_CLASSES, random_sort_key(col("record_id"), seed)
    )
    return records_df.filter(plan.keeps).withColumns(
        {
            "class_rows": ordinal_score(col(SEVERITY), plan.class_rows).cast("bigint"),
            "sample_rows": lit(plan.sample_rows).cast("bigint"),
        }
    )


def balance_within_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance raw records by class within each district, keeping the earliest-loaded records.

    Each district is downsampled to its smallest class; classes absent from the district are ignored.
    """
    records_df = _load_distinct_records(spark, data_dir, DISTRICT, SEVERITY)
    return balance_by_stratum(
        records_df, [DISTRICT], SEVERITY, SEVERITY_CLASSES, col("record_id")
    )


def _load_distinct_records(
    spark: SparkSession, data_dir: str, *texts: str
) -> DataFrame:
    """Load deduplicated raw records with `texts` standardized, materialized because sampling reads them repeatedly."""
    raw_df = read_table(spark, data_dir, "accidents").select("record_id", *texts)
    return snapshot(standardize_text(raw_df.distinct(), PLACEHOLDER)).rows
