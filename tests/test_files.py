"""Test readers and writers against real files. The edge-case strings are synthetic."""

from __future__ import annotations

import csv
import itertools
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbstone.accidents import LAYOUT
from kerbstone.runtime.session import configured
from kerbstone.runtime.writing import write_table
from kerbstone.sources.csv_exports import (
    ExportField,
    infer_extra_fields,
    headerless_files,
    extract_headers,
    read_records,
)
from kerbstone.sources.delimited import (
    read_csv,
    read_plain_text,
    write_csv,
    write_plain_text,
)
from kerbstone.sources.partitioned import PartitionedTable
from kerbstone.sources.text_lines import read_lines
from tests.comparing import get_file_mtimes, to_sorted_tuples

SPECIAL_STRINGS = [
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "\u2028",
    "\x1a",
    "🚧",
    "NULL",
]
TEXTS = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in itertools.product(SPECIAL_STRINGS, repeat=size)
]


def read_part_files(directory: Path) -> list[str]:
    return [
        part_file.read_bytes().decode()
        for part_file in sorted(directory.glob("part-*"))
    ]


@pytest.fixture
def texts(table):
    """Return a DataFrame with each edge-case string in both the first and last column."""
    return table(
        "first string, id int, last string",
        [(text, i, text) for i, text in enumerate([*TEXTS, None])],
    )


def test_quoted_csv_round_trips_and_is_readable_by_stdlib_csv(spark, texts, tmp_path):
    write_csv(texts, str(tmp_path))
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path), texts.schema)
    ) == to_sorted_tuples(texts)
    actual = []
    for part_file in tmp_path.glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            actual += [record["last"] for record in csv.DictReader(csv_file)]
    assert sorted(actual) == sorted([*TEXTS, ""])


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "one.csv").write_text("Year,Share,Area_(Old)\n2010,0.5,n/a\n2011,,7\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("Year", "int"),
        ("Share", "double"),
        ("Area_(Old)", "string"),
    ]


def test_plain_text_sanitises_commas_and_line_breaks(spark, texts, tmp_path):
    sanitised = [
        text.replace(",", ";").replace("\r", " ").replace("\n", " ") for text in TEXTS
    ]
    assert write_plain_text(texts, str(tmp_path)) == len(TEXTS) + 1
    files = [content.split("\n") for content in read_part_files(tmp_path)]
    assert {(lines[0], lines[-1]) for lines in files} == {("first,id,last", "")}
    written_rows = [line.split(",") for lines in files for line in lines[1:-1]]
    assert sorted(written_rows) == sorted(
        [text, str(i), text] for i, text in enumerate([*sanitised, ""])
    )
    loaded_rows = (
        read_plain_text(spark, str(tmp_path), texts.schema).orderBy("id").collect()
    )
    assert loaded_rows == [(text, i, text) for i, text in enumerate([*sanitised, None])]


def test_plain_text_writes_header_for_empty_dataframe(table, tmp_path):
    assert write_plain_text(table("`a,b` string, c int", []), str(tmp_path)) == 0
    assert read_part_files(tmp_path) == ["a;b,c\n"]


@pytest.mark.parametrize(
    ("write", "read"), [(write_csv, read_csv), (write_plain_text, read_plain_text)]
)
def test_rerun_overwrites_previous_and_partial_output(
    spark, table, tmp_path, write, read
):
    write(table("a int, b int", [(1, 1), (2, 2)]), str(tmp_path))
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-00099-unfinished.csv").write_text("a,b\n3,")
    write(table("a int, b int", [(4, 4)]), str(tmp_path))
    assert to_sorted_tuples(read(spark, str(tmp_path), "a int, b int")) == [(4, 4)]


@pytest.mark.parametrize("write", [write_table, write_csv, write_plain_text])
def test_directory_with_unrelated_files_is_not_overwritten(table, tmp_path, write):
    (tmp_path / "delivery.csv").write_text("precious")
    with pytest.raises(FileExistsError, match="delivery.csv"):
        write(table("a int", [1]), str(tmp_path))
    assert (tmp_path / "delivery.csv").read_text() == "precious"


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, table, tmp_path):
    df = table("id int, year int", [(1, 2018), (2, 2019), (3, 2019), (4, None)])
    partitioned_table = PartitionedTable(str(tmp_path), df.schema, "year")
    partitioned_table.publish(df)
    mtimes_2018 = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "year=2018" in str(path)
    }
    partitioned_table.replace_divisions(table("id int, year int", [(9, 2019)]))
    assert to_sorted_tuples(partitioned_table.read(spark)) == [
        (1, 2018),
        (4, None),
        (9, 2019),
    ]
    assert mtimes_2018 and mtimes_2018.items() <= get_file_mtimes(tmp_path).items()

    partitioned_table.publish(df.filter("id = 1"))
    assert to_sorted_tuples(partitioned_table.read(spark)) == [(1, 2018)]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "b.csv": [f"line {n}" if n % 9 else "" for n in range(1, 900)],
        "a/z.csv": ["head", "inner\rbreak", "é"],
    }
    (tmp_path / "a").mkdir()
    for (name, lines), line_ending in zip(files.items(), ["\n", "\r\n"]):
        (tmp_path / name).write_bytes(("\ufeff" + line_ending.join(lines)).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = (
            read_lines(spark, str(tmp_path))
            .orderBy("line_id")
            .select("file_id", "line_no", "raw_line")
            .collect()
        )
    assert actual == [
        (file_id, line_no, line)
        for file_id, name in enumerate(sorted(files), start=1)
        for line_no, line in enumerate(files[name], start=1)
    ]


def make_lines_df(table, files):
    rows = [
        (file_id, *line)
        for file_id, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return table("file_id bigint, line_no int, raw_line string", rows).withColumn(
        "line_id", F.hash("*")
    )


def test_extra_column_types_are_inferred_across_all_files(table):
    files = {
        1: ["Year,Lanes,Road.Width,road width,Unused", "2010,2,3,wide,"],
        2: ["Road.Width,LANES,Year,,Road.Width", "3.5,4,2011,x,twice"],
        3: ["Year", "2012"],
    }
    lines_df = make_lines_df(table, files)
    fields = infer_extra_fields(lines_df, extract_headers(lines_df), LAYOUT)
    assert fields == [
        ExportField("LANES", "extra_lanes", "int", ("Lanes",)),
        ExportField("Road.Width", "extra_road_width", "double"),
        ExportField("Unused", "extra_unused", "string"),
        ExportField("road width", "extra_road_width_", "string"),
    ]
    assert [
        row[:3]
        for row in to_sorted_tuples(read_records(lines_df, fields).drop("line_id"))
    ][:2] == [(1, 2, 3.0), (2, 4, 3.5)]


def test_headerless_files_are_reported_and_add_no_columns(table):
    files = {
        file_id: [f"A{file_id},{file_id},x{file_id}", "B,1,y"]
        for file_id in range(1, 601)
    }
    lines_df = make_lines_df(table, {0: ["Year,Lanes", "2010,2"], **files})
    assert infer_extra_fields(lines_df, extract_headers(lines_df), LAYOUT) == [
        ExportField("Lanes", "extra_lanes", "int")
    ]
    assert headerless_files(extract_headers(lines_df), LAYOUT) == {
        "n_files": 600,
        "first": list(range(1, 21)),
    }
