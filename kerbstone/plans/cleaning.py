"""Cleaning stage: drop invalid rows, deduplicate, standardise values and cap outliers.

Steps are skipped if their columns are missing. Rows are shuffled once, for deduplication; the
outlier fences are fitted in a separate pass that shuffles only the key and the capped columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, struct, trim, when

from kerbstone.functions.columns import column, columns, existing_columns, text_columns
from kerbstone.functions.text import empty_to_null, fill_and_trim, lower_case
from kerbstone.operators.conversion import (
    add_dates,
    add_times,
    cast_numbers,
    map_text,
    standardize_text,
)
from kerbstone.operators.dedup import (
    deduplicate_with_counts,
    first_per_key,
    first_values,
    build_keys_with_fallback,
)
from kerbstone.operators.outliers import Fence, cap_outliers, fit_fences
from kerbstone.operators.validation import RowChecks, keep_valid
from kerbstone.runtime.snapshots import snapshot

N_ROWS = "n_rows"


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for the cleaning stage.

    Attributes:
        checks: Row-level validation checks.
        key: The natural key. If this column is missing, deduplication compares entire rows.
        record_id: The load order column; the lowest id per key is kept. Rows with equal ids must be identical.
        placeholder: The fill value for missing strings.
        numbers: Columns to cast to numbers if they arrive as strings.
        capped: Columns to clamp to their outlier fences.
        integers: Columns to truncate to integers as the last step.
        dates: Mapping of source string columns to parsed date columns.
        date_formats: The accepted date formats.
        times: Mapping of source string columns to parsed time-of-day columns.
        time_formats: The accepted time formats.
        blank_as_missing: Also fill blank strings, instead of leaving them empty.
        fold_keys: Match keys case-insensitively.
        keep_keyless: Keep every record with a null or blank key, instead of treating them as duplicates.
        false_keys: With `keep_keyless`, a regex for placeholder keys to treat as missing.
        skip_flat: Leave a column uncapped if its IQR is zero, instead of clamping it to a constant.
        rank_error: If above 0, use approximate quartiles with this rank error.
    """

    checks: RowChecks
    key: str
    record_id: str
    placeholder: str
    numbers: tuple[str, ...]
    capped: tuple[str, ...]
    integers: tuple[str, ...]
    dates: Mapping[str, str]
    date_formats: tuple[str, ...]
    times: Mapping[str, str]
    time_formats: tuple[str, ...]
    blank_as_missing: bool = False
    fold_keys: bool = False
    keep_keyless: bool = False
    false_keys: str | None = None
    skip_flat: bool = False
    rank_error: float = 0.0


class CappingResult(NamedTuple):
    """Cleaned rows and the outlier fences used to cap them."""

    rows: DataFrame
    fences: dict[str, Fence]


def clean(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the cleaned table. Fences are fitted eagerly; the rows are evaluated lazily."""
    if not _has_key_and_id(raw_df, rules):
        # Deduplication needs every column here, so a separate pass for the fences could not prune any.
        return clean_columns(raw_df, rules).rows
    fences = fit_cleaning_fences(get_uncapped_rows(raw_df, rules, rules.capped), rules)
    return capped(get_uncapped_rows(raw_df, rules), fences, rules)


def clean_columns(
    raw_df: DataFrame, rules: CleaningRules, wanted: Sequence[str] | None = None
) -> CappingResult:
    """Clean the `wanted` columns (all by default), deduplicating only once."""
    df = get_uncapped_rows(raw_df, rules, wanted)
    if existing_columns(df, rules.capped):
        df = snapshot(df).rows
    fences = fit_cleaning_fences(df, rules)
    return CappingResult(capped(df, fences, rules), fences)


def clean_with_counts(
    raw_df: DataFrame, rules: CleaningRules, wanted: Sequence[str]
) -> CappingResult:
    """Like `clean_columns`, but group identical rows and store their count in `N_ROWS`.

    Categorical and small numeric columns have low cardinality, so reports and fits on them need
    very little storage and I/O. Rows that become identical only after capping are not merged.
    """
    return count_and_cap(get_uncapped_rows(raw_df, rules, wanted), rules)


def count_and_cap(uncapped_df: DataFrame, rules: CleaningRules) -> CappingResult:
    """Count identical rows in `N_ROWS`, then fit count-weighted fences and cap outliers."""
    counts_df = snapshot(
        uncapped_df.groupBy(*columns(uncapped_df.columns)).agg(count("*").alias(N_ROWS))
    ).rows
    fences = fit_cleaning_fences(counts_df, rules, column(N_ROWS))
    return CappingResult(capped(counts_df, fences, rules), fences)


def get_uncapped_rows(
    raw_df: DataFrame, rules: CleaningRules, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Validate, deduplicate and standardise without capping, optionally selecting only the `wanted` columns."""
    if wanted is None:
        return standardise_rows(validate_and_deduplicate(raw_df, rules), rules)
    source_by_target = {
        target: source for source, target in {**rules.dates, **rules.times}.items()
    }
    source_cols = existing_columns(
        raw_df, dict.fromkeys(source_by_target.get(name, name) for name in wanted)
    )
    df = standardise_rows(
        _validate_and_deduplicate_values(raw_df, rules, source_cols), rules
    )
    return df.select(*columns(existing_columns(df, dict.fromkeys(wanted))))


def validate_and_deduplicate(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Drop rows that fail validation, then remove duplicates."""
    valid_df = keep_valid(raw_df, rules.checks)
    has_id = rules.record_id in raw_df.columns
    if rules.key in raw_df.columns:
        order_cols = columns([rules.record_id] if has_id else raw_df.columns)
        return first_per_key(
            valid_df, build_dedup_keys(rules, struct(*order_cols)), order_cols
        )
    normalised_df = map_text(
        _cast_numeric_columns(valid_df, rules),
        lambda text: _fill_missing_text(text, rules),
    )
    if has_id:
        return deduplicate_with_counts(
            normalised_df, rules.record_id, "_n_copies"
        ).drop("_n_copies")
    return normalised_df.distinct()


def build_dedup_keys(rules: CleaningRules, fallback_key: Column) -> list[Column]:
    """Build the key expressions used to deduplicate raw rows."""
    raw_key = column(rules.key)
    key = (
        empty_to_null(trim(raw_key))
        if rules.keep_keyless
        else _fill_missing_text(raw_key, rules)
    )
    if rules.keep_keyless and rules.false_keys:
        key = when(~key.rlike(rf"\A(?:{rules.false_keys})\z"), key)
    if rules.fold_keys:
        key = lower_case(key)
    return build_keys_with_fallback(key, fallback_key) if rules.keep_keyless else [key]


def standardise_rows(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Cast numbers; fill, trim and lower-case strings; and parse dates and times. Supports streaming.

    Numbers are cast first, so that a missing coordinate stays null instead of getting the placeholder.
    """
    df = standardize_text(
        _cast_numeric_columns(df, rules),
        rules.placeholder,
        blank_as_missing=rules.blank_as_missing,
    )
    return add_times(
        add_dates(df, rules.dates, rules.date_formats), rules.times, rules.time_formats
    )


def fit_cleaning_fences(
    uncapped_df: DataFrame, rules: CleaningRules, weight: Column | None = None
) -> dict[str, Fence]:
    """Fit outlier fences for the columns in `rules.capped`."""
    return fit_fences(
        uncapped_df,
        rules.capped,
        rank_error=rules.rank_error,
        skip_flat=rules.skip_flat,
        weight=weight,
    )


def capped(
    df: DataFrame, fences: Mapping[str, Fence], rules: CleaningRules
) -> DataFrame:
    """Clamp columns to their fences, then truncate the integer columns."""
    return cast_numbers(cap_outliers(df, fences), dict.fromkeys(rules.integers, "int"))


def get_filled_columns(raw_df: DataFrame, rules: CleaningRules) -> list[str]:
    """Return the columns whose nulls are filled with the placeholder during cleaning."""
    return [name for name in text_columns(raw_df) if name not in rules.numbers]


def get_nullable_columns(raw_df: DataFrame, rules: CleaningRules) -> list[str]:
    """Return the columns that can contain nulls after cleaning."""
    parsed = {**rules.dates, **rules.times}
    filled = get_filled_columns(raw_df, rules)
    return [name for name in raw_df.columns if name not in filled] + [
        parsed[name] for name in existing_columns(raw_df, parsed)
    ]


def _has_key_and_id(raw_df: DataFrame, rules: CleaningRules) -> bool:
    return {rules.key, rules.record_id} <= set(raw_df.columns)


def _validate_and_deduplicate_values(
    raw_df: DataFrame, rules: CleaningRules, value_cols: Sequence[str]
) -> DataFrame:
    if not _has_key_and_id(raw_df, rules):
        return validate_and_deduplicate(raw_df, rules).select(*columns(value_cols))
    valid_df = _cast_numeric_columns(keep_valid(raw_df, rules.checks), rules)
    return first_values(
        valid_df,
        build_dedup_keys(rules, column(rules.record_id)),
        rules.record_id,
        value_cols,
    )


def _cast_numeric_columns(df: DataFrame, rules: CleaningRules) -> DataFrame:
    return cast_numbers(
        df, {name: "double" for name in text_columns(df) if name in rules.numbers}
    )


def _fill_missing_text(text: Column, rules: CleaningRules) -> Column:
    return fill_and_trim(
        text, rules.placeholder, blank_as_missing=rules.blank_as_missing
    )
