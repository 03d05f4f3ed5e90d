"""Target-encode string columns and impute nulls to build numeric features for tree models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    ifnull,
    lit,
    octet_length,
    pmod,
    when,
)

from kerbstone.functions.columns import column, text_columns
from kerbstone.functions.numbers import weighted_mean
from kerbstone.operators.joins import can_broadcast, lookup_join
from kerbstone.operators.reshaping import melt
from kerbstone.runtime.files import read_json, write_json
from kerbstone.runtime.snapshots import (
    Snapshot,
    create_local_table,
    snapshot_small_table,
    snapshot,
)

ENCODING_FOLD_COLUMN = "coding_fold"
N_ENCODING_FOLDS = 5
# Weight of the prior, in rows, when smoothing a category's target mean towards the global mean.
SMOOTHING_ROWS = 20

_ENCODINGS_SCHEMA = "column_name string, value string, codes array<double>"
# Memory per entry, excluding the string: the encodings plus six 8-byte words of offsets, lengths and padding.
_ENTRY_BYTES = 8 * (N_ENCODING_FOLDS + 1 + 6)


def coding_fold(record_id: Column) -> Column:
    """Assign a training record to a fold, whose labels are excluded from that record's target encodings."""
    return pmod(F.hash(record_id), lit(N_ENCODING_FOLDS))


@dataclass(frozen=True)
class InputCoding:
    """Encodes input columns as numeric features.

    Every category of a string column, however rare, is encoded as its smoothed target mean. The `codes`
    table holds one out-of-fold mean per fold for training, followed by the mean over all folds for
    prediction. Out-of-fold encoding prevents target leakage through rare categories. `neutral` maps
    each feature, in order, to the mean used to impute null and unseen values.
    """

    codes: Snapshot
    texts: Sequence[str]
    neutral: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, feature_cols: Sequence[str]) -> InputCoding:
        """Fit the encoder on `examples`, which must have an integer `target`, an encoding fold and an `n_rows` count."""
        text_cols = [name for name in feature_cols if name in text_columns(examples)]
        numeric_cols = [name for name in feature_cols if name not in text_cols]
        mean_exprs = [
            weighted_mean(column(name), col("n_rows"))
            for name in ["target", *numeric_cols]
        ]
        mean_target, *means = [
            mean or 0.0 for mean in examples.agg(*mean_exprs).first()
        ]
        # Round for reproducibility: the last digits depend on floating-point summation order.
        fill_values = dict.fromkeys(feature_cols, mean_target) | {
            name: round(mean, 2) for name, mean in zip(numeric_cols, means)
        }
        encodings = (
            snapshot_small_table(
                _compute_target_encodings(examples, text_cols, mean_target)
            )
            if text_cols
            else create_local_table(examples.sparkSession, [], _ENCODINGS_SCHEMA)
        )
        return cls(encodings, text_cols, fill_values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> InputCoding:
        """Load an encoder written by `save`."""
        metadata = read_json(spark, f"{path}/coding.json")
        encodings = Snapshot(
            spark.read.schema(_ENCODINGS_SCHEMA).parquet(f"{path}/dictionary"),
            metadata["n_codes"],
            metadata["n_bytes"],
        )
        return cls(encodings, metadata["texts"], metadata["neutral"])

    def save(self, path: str) -> None:
        """Save the encoder to a folder that does not already contain one."""
        encodings = self.codes
        encodings.rows.write.parquet(f"{path}/dictionary")
        metadata = {
            "texts": self.texts,
            "neutral": self.neutral,
            "n_codes": encodings.n_rows,
            "n_bytes": encodings.n_bytes,
        }
        write_json(encodings.rows.sparkSession, f"{path}/coding.json", metadata)

    def with_inputs(self, df: DataFrame, *, training: bool = False) -> DataFrame:
        """Add `inputs`, an array with one double per feature column.

        With `training`, `df` holds examples the encoder was fitted on and gets out-of-fold encodings.
        Rows are shuffled only for columns whose required encodings are too large to broadcast.
        """
        fold = col(ENCODING_FOLD_COLUMN) if training else lit(N_ENCODING_FOLDS)
        encoded_df = df
        encoded_cols = {name: f"_code_{i}" for i, name in enumerate(self.texts)}
        for name, encodings in self._column_codes.items():
            # A category absent from the other folds is encoded by the smoothing term alone, which can
            # differ from the fill value due to floating-point rounding.
            default = (
                SMOOTHING_ROWS * self.neutral[name] / SMOOTHING_ROWS
                if training
                else self.neutral[name]
            )
            lookup = (
                encodings
                if can_broadcast(encodings)
                else _select_required_encodings(encodings, df, name, fold, default)
            )
            encoded_value = when(
                column(name).isNotNull(), ifnull(get("_codes", fold), lit(default))
            )
            encoded_df = (
                lookup_join(encoded_df, lookup, [name], keys_from=df)
                .withColumn(encoded_cols[name], encoded_value)
                .drop("_codes")
            )
        features = [
            ifnull(column(encoded_cols.get(name, name)), lit(fill_value))
            for name, fill_value in self.neutral.items()
        ]
        return encoded_df.withColumn("inputs", array(*features)).drop(
            *encoded_cols.values()
        )

    @cached_property
    def _column_codes(self) -> dict[str, Snapshot]:
        """The encodings for each string column, sized separately if the full table is too large to broadcast."""
        encodings = self.codes
        encodings_by_column = {
            name: encodings.rows.filter(col("column_name") == name)
            .select("value", "codes")
            .toDF(name, "_codes")
            for name in self.texts
        }
        if can_broadcast(encodings):
            return {
                name: encodings.narrowed(df) for name, df in encodings_by_column.items()
            }
        sizes_df = encodings.rows.groupBy("column_name").agg(
            count("*"), F.sum(octet_length("value") + _ENTRY_BYTES)
        )
        sizes = {name: size for name, *size in sizes_df.collect()}
        return {
            name: Snapshot(df, *sizes.get(name, (0, 0)))
            for name, df in encodings_by_column.items()
        }


def _select_required_encodings(
    encodings: Snapshot, df: DataFrame, name: str, fold: Column, default: float
) -> Snapshot:
    """Keep the entries that give a row of `df` a non-default encoding. Few remain for key and free-text columns."""
    lookup_keys = df.select(
        column(name).alias("_value"), fold.alias("_fold")
    ).distinct()
    join_condition = (column(name) == col("_value")) & (
        get("_codes", col("_fold")) != default
    )
    return snapshot(
        encodings.rows.join(lookup_keys.hint("merge"), join_condition, "left_semi")
    )


def _compute_target_encodings(
    examples: DataFrame, text_cols: Sequence[str], mean_target: float
) -> DataFrame:
    def out_of_fold_mean(fold: int) -> Column:
        n_rows = when(col(ENCODING_FOLD_COLUMN) != fold, col("n_rows")).otherwise(0)
        return (F.sum(n_rows * col("target")) + SMOOTHING_ROWS * mean_target) / (
            F.sum(n_rows) + SMOOTHING_ROWS
        )

    return (
        melt(
            examples,
            {name: column(name) for name in text_cols},
            keep=["target", ENCODING_FOLD_COLUMN, "n_rows"],
        )
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(array(*map(out_of_fold_mean, range(N_ENCODING_FOLDS + 1))).alias("codes"))
    )
