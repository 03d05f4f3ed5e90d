"""Generate small test tables that cover edge-case values.

All values, including the corrupted text, are synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kerbstone.accidents import LAYOUT

_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}
_FIELDS = [(field.name, _ARROW_TYPES[field.data_type]) for field in LAYOUT]
_ARCHIVE_STRING_COLUMNS = [
    "police_force",
    "accident_severity",
    "accident_date",
    "road_type",
    "weather_conditions",
]
_ARCHIVE_NUMERIC_COLUMNS = [
    field.name for field in LAYOUT if field.data_type != "string"
]
_LINEITEM_MEASURE_COLUMNS = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]

SCHEMAS = {
    "accidents": pa.schema([("record_id", pa.int64()), *_FIELDS]),
    "accident_feed": pa.schema(
        [("report_id", pa.int64()), ("reported_at", pa.timestamp("us")), *_FIELDS]
    ),
    "accident_lines": pa.schema(
        [
            ("line_id", pa.int64()),
            ("file_id", pa.int64()),
            ("line_no", pa.int32()),
            ("raw_line", pa.string()),
        ]
    ),
    "accident_archive": pa.schema(
        [
            (name, pa.string())
            for name in [*_ARCHIVE_STRING_COLUMNS, *_ARCHIVE_NUMERIC_COLUMNS]
        ]
    ),
    "events": pa.schema([("event_id", pa.int64()), ("value", pa.float64())]),
    "lineitem": pa.schema([(name, pa.float64()) for name in _LINEITEM_MEASURE_COLUMNS]),
}

_EDGE_CASE_STRINGS = [
    None,
    "",
    "  ",
    "Unknown",
    "unknown",
    "NULL",
    "ÉCLUSE I",
    "zebra\t",
    "zebra\xa0",
    "🚧",
    "～",
    "a,b",
]
_EDGE_CASE_NOTES = [
    '"',
    '""',
    'say "hi", twice',
    "a\r\nb",
    "\r",
    "\n",
    " x ",
    "\\",
    '\\"',
    "#1",
    "x,\n" * 9000,
    "\t",
]
_EDGE_CASE_NUMERIC_STRINGS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "46,5",
        "12°",
        "1d",
        "0x1p3",
        "\t4",
        "4\n",
        "٣",
        "1_0",
    ),
    *(
        ".",
        "-",
        "e5",
        "5.",
        ".5",
        "+40",
        "060",
        " -3.5 ",
        "-0.5",
        "-0",
        "4.1E+01",
        "150.5",
        "2147483648",
        "1e30",
    ),
]
_EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    150.0,
    150.5,
    30.1,
    5e-324,
    1e300,
]
_EDGE_CASE_INTS = [None, 0, -1, 8, 99, 200, 2**31 - 1, -(2**31)]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "7/5/2010",
        "31/02/2014",
        "29/02/2015",
        "2016-02-29",
        "2010/05/17",
        "2010-05-17 10:00",
        "tbc",
    ),
    *(
        "2011-12-30",
        " 30/12/2011 ",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "31/12/9999",
        "2010-05-17\n",
    ),
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "9:05",
    "17.42",
    "24:00",
    "23:59:59",
    "23:59:60",
    "00:00",
    " 04:59 ",
    "12:60",
    "12:30\n",
]
_CATEGORIES = {
    "police_force": ["North", "South"],
    "local_authority_district": ["Old Town", "Old Town", "St. Ann's, Upper", "Åby"],
    "local_authority_highway": ["Roads 1", "Roads 2"],
    "day_of_week": ["Monday", "Sunday"],
    "road_type": ["Ramp", "Two-way road", "Farm track"],
    "weather_conditions": ["Clear, calm", "Light rain", "Open terrain", "Fog"],
    "road_surface_conditions": ["Dry", "Wet", "Police tape"],
    "light_conditions": ["Full day", "Dark", "Midnight sun"],
    "urban_or_rural_area": ["Urban", "Rural"],
}


def write(output_dir: Path, n_rows: int = 900, seed: int = 0) -> str:
    """Write all tables with about `n_rows` rows each, and return the output directory."""
    generator = _EdgeCaseDataGenerator(seed)
    tables = {
        "accidents": generator.with_copies(
            [{"record_id": key, **generator.record()} for key in generator.ids(n_rows)]
        ),
        "accident_feed": generator.with_copies(
            [generator.report(key) for key in generator.ids(n_rows)]
        ),
        "accident_lines": generator.lines(n_rows),
        "accident_archive": generator.with_copies(
            [generator.archive_row() for _ in range(n_rows)]
        ),
        "events": [
            {"event_id": i % 50, "value": generator.measure()} for i in range(n_rows)
        ],
        "lineitem": [generator.item() for _ in range(n_rows)],
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
    return str(output_dir)


def write_table(
    output_dir: Path, name: str, rows: list[dict], n_files: int = 3
) -> None:
    """Write a table as a directory of Parquet files, filling missing columns with null."""
    table_dir = output_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    for part in range(n_files):
        pq.write_table(
            pa.Table.from_pylist(rows[part::n_files], SCHEMAS[name]),
            table_dir / f"{part}.parquet",
        )


class _EdgeCaseDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.25):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def spelled(self, text):
        return self.mostly(text, [text.upper(), text.lower(), f" {text}  "])

    def ids(self, count):
        boundary_ids = [-(2**63), 2**63 - 1, 2**63 - 2, 0]
        consecutive_ids = [2**62 + offset for offset in range(count // 3)]
        return [
            *boundary_ids,
            *consecutive_ids,
            *self.sample(range(-count * 2 - 1, count * 4, 2), count),
        ][:count]

    def with_copies(self, rows):
        rows_with_duplicates = (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + rows[:12] * (len(rows) // 100)
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def measure(self):
        return self.mostly(self.expovariate(0.1), _EDGE_CASE_DOUBLES, 0.1)

    def item(self):
        return dict(
            zip(
                _LINEITEM_MEASURE_COLUMNS,
                [self.measure(), 1e15 + self.random(), -self.random(), None],
            )
        )

    def place(self):
        lat, lon = self.choice(
            [
                (46, 0),
                (46, 0),
                (46.03, 0.02),
                (0, 0),
                (10, 180),
                (90, self.uniform(-180, 180)),
            ]
        )
        lat = lat - abs(self.gauss(0, 0.004))
        lon = lon + self.gauss(0, 0.008)
        return f"{lat:.4f}", f"{(lon + 180) % 360 - 180:.4f}"

    def record(self):
        timestamp = datetime(2016, 1, 1) + timedelta(
            days=self.randrange(1100), seconds=self.randrange(86400)
        )
        latitude, longitude = self.place()
        severity = self.choice(
            ["Slight"] * 4
            + ["Serious"] * 3
            + ["Fatal"] * 2
            + ["Damage only", " ", None]
        )
        return {
            **{
                name: self.mostly(self.spelled(self.choice(values)), _EDGE_CASE_STRINGS)
                for name, values in _CATEGORIES.items()
            },
            "accident_index": self.mostly(
                self.spelled(f"Key{self.randrange(1200)}"), _EDGE_CASE_STRINGS, 0.15
            ),
            "accident_severity": severity and self.spelled(severity),
            "accident_date": self.mostly(
                timestamp.strftime(self.choice(["%d/%m/%Y", "%Y-%m-%d"])),
                _EDGE_CASE_DATES,
            ),
            "accident_time": self.mostly(
                timestamp.strftime(self.choice(["%H:%M", "%H:%M:%S"])), _EDGE_CASE_TIMES
            ),
            "accident_year": self.mostly(timestamp.year, _EDGE_CASE_INTS),
            "latitude": self.mostly(
                latitude,
                [*_EDGE_CASE_NUMERIC_STRINGS, "90", "-90.5", "90.000001", "0"],
                0.12,
            ),
            "longitude": self.mostly(
                longitude,
                [*_EDGE_CASE_NUMERIC_STRINGS, "180", "-180", "-180.5", "0"],
                0.12,
            ),
            "location_easting_osgr": self.mostly(
                self.gauss(4e5, 1e3), _EDGE_CASE_DOUBLES
            ),
            "location_northing_osgr": self.mostly(
                float(self.randrange(-5, 5)), _EDGE_CASE_DOUBLES
            ),
            "lsoa_of_accident_location": self.mostly(
                f"Z{self.randrange(300)}", _EDGE_CASE_STRINGS
            ),
            "speed_limit": self.mostly(
                self.choice([30.0, 30.2, 40.0, 48.3]), _EDGE_CASE_DOUBLES, 0.12
            ),
            "number_of_vehicles": self.mostly(
                self.randint(1, 3), _EDGE_CASE_INTS, 0.15
            ),
            "number_of_casualties": self.mostly(
                self.choice([1, 1, 2, 8]), _EDGE_CASE_INTS, 0.15
            ),
            "officer_notes": self.mostly(
                None, [*_EDGE_CASE_STRINGS, *_EDGE_CASE_NOTES], 0.5
            ),
        }

    def report(self, report_id):
        reported_at = datetime(2020, 1, 1) + timedelta(
            days=self.randrange(0, 366, 40), microseconds=-self.randrange(2)
        )
        return {"report_id": report_id, "reported_at": reported_at, **self.record()}

    def archive_row(self):
        record = self.record()
        numeric_fields = {
            name: self.mostly(str(self.randint(1, 3)), _EDGE_CASE_NUMERIC_STRINGS)
            for name in _ARCHIVE_NUMERIC_COLUMNS
        }
        near_constant_fields = {
            "number_of_casualties": self.mostly("1", _EDGE_CASE_NUMERIC_STRINGS)
        }
        return (
            {name: record[name] for name in _ARCHIVE_STRING_COLUMNS}
            | numeric_fields
            | near_constant_fields
        )

    def lines(self, count):
        expected_columns = [field.header for field in LAYOUT]
        headers = {
            -7: expected_columns,
            2: [
                *self.sample(expected_columns, len(expected_columns)),
                "Junction.Layout",
                "Junction.Layout",
                "",
                "Time",
            ],
            3: [name for name in expected_columns if name != "Time"]
            + [" Time", "date"],
            4: [],
            2**40: expected_columns,
        }
        files = {}
        for file_id, columns in headers.items() if count else ():
            header = ",".join(f'"{name}"' if file_id == 2 else name for name in columns)
            body = [
                self.line(columns or expected_columns, header)
                for _ in range(count // len(headers))
            ]
            files[file_id] = list(enumerate([header, *body], start=1))
        if files:
            del files[2**40][0]
            files[5] = [
                (1, "Year,Wide,Huge,Ratio,Padded"),
                (3, "+1,2147483648,9223372036854775808,1e2, 7 "),
            ]
            files[6] = [(1, '"Accident_Index,Year')]
        rows = [(file_id, *line) for file_id, lines in files.items() for line in lines]
        return [
            dict(zip(SCHEMAS["accident_lines"].names, (key, *row)))
            for key, row in zip(self.ids(len(rows)), rows)
        ]

    def line(self, columns, header):
        record = self.record() | {
            "accident_year": self.mostly("2019", _EDGE_CASE_NUMERIC_STRINGS)
        }
        values = {field.header: record[field.name] for field in LAYOUT}
        line = ",".join(self.field(values.get(name, "T")) for name in columns)
        malformed_lines = [
            "",
            "  ",
            header,
            line[: self.randrange(len(line))],
            line + ",",
            f'"a"b"{line}',
            f' "{line}',
        ]
        return self.mostly(line, malformed_lines, 0.15)

    def field(self, value):
        text = "" if value is None else str(value).replace("\n", " ")
        if self.random() < 0.2 or (
            ("," in text or '"' in text) and self.random() < 0.97
        ):
            return '"' + text.replace('"', '""') + '"'
        return text
