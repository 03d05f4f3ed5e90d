"""Run the preparation pipeline as four checkpointed stages, so that an interrupted run can resume."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbstone.functions.columns import require_columns
from kerbstone.plans.accounted_stages import (
    METRICS_SCHEMA,
    STAGE_RUNNERS,
    build_metrics_table,
)
from kerbstone.plans.outcome import JobResult
from kerbstone.plans.preparation import PipelineConfig
from kerbstone.runtime.files import read_json, get_size_bytes, write_json
from kerbstone.runtime.snapshots import create_local_table
from kerbstone.runtime.writing import write_table
from kerbstone.sources.tables import files_fingerprint

STAGES = tuple(STAGE_RUNNERS)


def get_stage_path(output: str, stage: str) -> str:
    """Return the path of a stage's output table."""
    return f"{output}/{STAGES.index(stage) + 1}-{stage}"


def prepare_in_stages(
    spark: SparkSession,
    source_path: str,
    config: PipelineConfig,
    output: str,
    *,
    last_stage: str = STAGES[-1],
) -> JobResult:
    """Run the stages up to `last_stage` on the Parquet table at `source_path`, reusing completed ones.

    Each stage writes its table, its metrics and finally a manifest; reduction also writes the `summary`.
    A stage is complete if its manifest matches the input files, the config and the current size of
    its outputs. Otherwise it is recomputed and overwritten.
    """
    df = spark.read.parquet(source_path)
    require_columns(df, config.needed)
    fingerprint = hashlib.sha256(
        f"{files_fingerprint(spark, source_path)} {config}".encode()
    ).hexdigest()
    stages, reports = [], {}
    for stage in STAGES[: STAGES.index(last_stage) + 1]:
        path = get_stage_path(output, stage)
        manifest = read_json(spark, f"{path}.json") or {}
        reused = (manifest.get("origin"), manifest.get("n_bytes")) == (
            fingerprint,
            _get_stage_output_sizes(spark, output, stage),
        )
        if not reused:
            manifest = _run_stage(stage, df, config, output, fingerprint)
        df = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(path)
        stages.append(
            {
                "stage": stage,
                "n_rows": manifest["n_rows"],
                "n_columns": len(df.columns),
                "reused": reused,
            }
        )
        reports[stage] = manifest["report"]
    return JobResult(df, {"stages": stages, **reports})


def write_run_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Union the metrics of a completed run into `<output>/account`: stage, measure, item, subitem and value."""
    reader = spark.read.schema(METRICS_SCHEMA)
    stage_dfs = [
        reader.parquet(_get_metrics_path(output, stage)).select(
            lit(stage).alias("stage"), "*"
        )
        for stage in STAGES
    ]
    return write_table(reduce(DataFrame.union, stage_dfs), f"{output}/account").rows


def build_stage_table(result: JobResult) -> DataFrame:
    """Convert the report of `prepare_in_stages` to a DataFrame with one row per stage."""
    return create_local_table(
        result.rows.sparkSession,
        [
            (stage_no, *stage.values())
            for stage_no, stage in enumerate(result.report["stages"], start=1)
        ],
        "stage_no int, stage string, n_rows bigint, n_columns int, reused boolean",
    ).rows


def _run_stage(
    stage: str, df: DataFrame, config: PipelineConfig, output: str, fingerprint: str
) -> dict:
    spark = df.sparkSession
    path = get_stage_path(output, stage)
    result, metrics_df = STAGE_RUNNERS[stage](df, config, path, output)
    n_rows = result.rows.count()
    shape_df = build_metrics_table(
        spark, {"rows": {None: n_rows}, "columns": {None: len(result.rows.columns)}}
    )
    write_table(
        shape_df.union(metrics_df).hint("rebalance"), _get_metrics_path(output, stage)
    )
    manifest = {
        "origin": fingerprint,
        "n_rows": n_rows,
        "n_bytes": _get_stage_output_sizes(spark, output, stage),
        "schema": result.rows.schema.jsonValue(),
        "report": result.report,
    }
    write_json(spark, f"{path}.json", manifest)
    return manifest


def _get_metrics_path(output: str, stage: str) -> str:
    return f"{get_stage_path(output, stage)}-figures"


def _get_stage_output_sizes(spark: SparkSession, output: str, stage: str) -> list[int]:
    side_outputs = [f"{output}/summary"] if stage == "reduce" else []
    paths = [
        get_stage_path(output, stage),
        _get_metrics_path(output, stage),
        *side_outputs,
    ]
    return [get_size_bytes(spark, path) for path in paths]
