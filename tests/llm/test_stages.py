"""End-to-end tests that each pipeline stage applies its filter and that clean documents are retained."""

from __future__ import annotations

import pytest

from kerbstone.llm import stages
from tests.comparing import to_sorted_tuples, values
from tests.llm.texts import prose, make_low_quality_text

STAGES = [
    ("classified", stages.filter_by_classifier),
    ("ruled", stages.filter_by_rules),
    ("unique", stages.deduplicate),
    ("packed", stages.pack),
]


@pytest.fixture
def run(spark, documents, table, tmp_path):
    """Provide a function that runs the pipeline on documents and labels and returns each stage's output."""

    def run_pipeline(records, labels):
        docs = documents(records)
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        table("doc_id bigint, quality int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        stages.run_stages(spark, STAGES, str(tmp_path), f"{tmp_path}/output")
        results = [
            spark.read.parquet(f"{tmp_path}/output/{name}") for name, _ in STAGES
        ]
        assert all(result.dtypes == docs.dtypes for result in results[:-1])
        return results

    return run_pipeline


def test_stages_remove_low_quality_short_and_duplicate_documents(run):
    clean = [(doc_id, prose(doc_id, 30 if doc_id < 8 else 120)) for doc_id in range(80)]
    low_quality = [(doc_id, make_low_quality_text(doc_id)) for doc_id in range(80, 110)]
    duplicates = [
        (200, prose(10)),
        (201, prose(11).replace(". ", ".  ")),
        (12, prose(12)),
    ]
    results = run(
        clean + low_quality + duplicates,
        [(doc_id, int(doc_id < 80)) for doc_id in range(0, 110, 2)],
    )
    classified, rule_filtered, deduplicated, packed = (
        sorted(values(result, "doc_id")) for result in results
    )
    assert classified == sorted([*range(80), 12, 200, 201])
    assert rule_filtered == classified[8:]
    assert deduplicated == sorted(set(packed)) == list(range(8, 80))


def test_pipeline_handles_edge_cases_without_labels(run, odd_records):
    classified, rule_filtered, deduplicated, packed = run(odd_records, [])
    assert classified.count() == len(odd_records)
    assert all(
        set(values(result, "doc_id")) == {14, 15, None}
        for result in (rule_filtered, deduplicated, packed)
    )


def test_pipeline_handles_empty_input(run):
    assert all(result.isEmpty() for result in run([], [(1, 1)]))


def test_small_single_file_table_is_repartitioned_without_data_loss(
    spark, small_dir, monkeypatch
):
    original_df = stages.read_documents(spark, small_dir)
    monkeypatch.setattr(stages, "_LEAST_TASK_BYTES", 1)
    repartitioned_df = stages.read_documents(spark, small_dir)
    assert len(repartitioned_df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert to_sorted_tuples(repartitioned_df) == to_sorted_tuples(original_df)
