"""Tests for WARC archive round trips and coalesced range reads."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from kerbstone.llm import warc
from kerbstone.llm.queries import archive_pages
from kerbstone.llm.queries_sql import ARCHIVED_PAGES
from tests.comparing import assert_matches_sql, assert_same_rows, to_sorted_tuples
from tests.llm.texts import prose

# Synthetic pages. One payload mimics a record boundary, and one URL attempts header injection.
PAGES = [
    (1, "http://a.example/1", "é" * 500),
    (7, "http://a.example/7", "é" * 500),
    (3, None, "é" * 500),
    (3, None, "é" * 500),
    (None, "http://a.example/none", "é" * 500),
    (4, "", "x" * 999),
    (5, "http://a.example/ü b\r\nWARC-Type: revisit", "x" * 999),
    (6, "http://a.example/null", None),
    (-8, "http://a.example/trap", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (9, "http://a.example/long", prose(1, 300_000)),
]


@pytest.fixture
def pages(cluttered):
    return lambda records: cluttered("page_id bigint, url string, html string", records)


def assert_round_trip(index):
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        is_revisit = page_id in (1, 3, None)
        type_fields = ("revisit", 7) if is_revisit else ("response", None)
        payload_fields = (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None if is_revisit else payload,
        )
        expected.append((page_id, url, *type_fields, *payload_fields))
    assert_same_rows(warc.read_records(index).collect(), expected)
    assert_same_rows(
        warc.read_pages(index, index).collect(),
        [(*page[:2], page[2] or "") for page in PAGES],
    )


def test_edge_case_pages_round_trip(pages, tmp_path):
    assert_round_trip(warc.write_archive(pages(PAGES), str(tmp_path / "with space")))


@pytest.mark.usefixtures("nothing_is_small")
def test_round_trip_with_file_rollover_and_orphaned_files(
    spark, pages, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "FILE_BYTES", 1)
    warc.write_archive(pages(PAGES), str(tmp_path))
    (tmp_path / "records" / "abandoned.warc.gz").write_bytes(b"\x1f\x8b")
    index = warc.read_index(spark, str(tmp_path))
    assert index.select("file").distinct().count() == len(PAGES)
    assert_round_trip(index)
    with pytest.raises(FileExistsError):
        warc.write_archive(pages(PAGES), str(tmp_path))


def test_revisit_is_resolved_without_selecting_its_response(pages, tmp_path):
    index = warc.write_archive(pages(PAGES[:2]), str(tmp_path))
    assert (
        to_sorted_tuples(warc.read_pages(index, index.filter("page_id = 1")))
        == PAGES[:1]
    )


def test_range_reads_coalesce_nearby_records_and_skip_large_gaps(
    pages, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "MAX_GAP_BYTES", 1000)
    pages_df = pages(
        [(page_id, f"http://a/{page_id}", prose(page_id)) for page_id in range(30)]
    )
    index = warc.write_archive(pages_df.coalesce(1), str(tmp_path))
    selected = index.filter("page_id IN (2, 3, 5, 20, 21)")
    reads = sorted(warc.plan_reads(selected).collect())
    assert [[member.url[9:] for member in read.members] for read in reads] == [
        ["2", "3", "5"],
        ["20", "21"],
    ]

    (file,) = tmp_path.glob("records/*.warc.gz")
    content = bytearray(file.read_bytes())
    raw_warc = gzip.decompress(content)
    assert (
        raw_warc.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and raw_warc.count(b"\r\n\r\nWARC/1.1\r\n") == 29
    )
    content[reads[0].stop : reads[1].start] = bytes(reads[1].start - reads[0].stop)
    file.write_bytes(content)
    assert to_sorted_tuples(warc.read_records(selected).select("page_id")) == [
        (2,),
        (3,),
        (5,),
        (20,),
        (21,),
    ]
    with pytest.raises(PythonException, match="DamagedRecordError.*offset"):
        warc.read_records(index.filter("page_id = 10")).collect()


def test_empty_input_writes_empty_archive(pages, tmp_path):
    assert warc.read_records(warc.write_archive(pages([]), str(tmp_path))).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(archive_pages(spark, sample_dir), ARCHIVED_PAGES, sample_dir)
