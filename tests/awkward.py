"""Small test tables of edge-case rows. All readings, names and malformed text here are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridflow.schema import FIELDS, FILE_TYPES, HEADERS, TABLE_TYPES
from gridflow.sources.tables import FEED_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
_SCHEMAS = {
    "feed_lines": pa.schema(
        [("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
    ),
    "forecast_requests": pa.schema(
        [("region_code", pa.int64()), ("forecast_date", pa.date32())]
    ),
    "listed_times": pa.schema([("ts", pa.timestamp("us"))]),
}

HEADER = ";".join(HEADERS.values())
REGIONS = {11: "Nord", 24: "Île Basse", 32: "Côte", 44: "Sud"}
EDGE_CASE_NAMES = [
    "",
    " ",
    " nord ",
    "NORD",
    "Co\N{COMBINING CIRCUMFLEX ACCENT}te",
    "NA",
]
EDGE_CASE_TEXT = [
    None,
    *EDGE_CASE_NAMES,
    'a;"b";c',
    '"',
    '""',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "\\",
    "#1",
    "\t",
]
EDGE_CASE_VALUES = {
    "region_code": [None, 0, -1, 2**40],
    "reading_date": [
        None,
        "",
        "2023-02-30",
        "26/03/2023",
        "2023-1-5",
        " 2023-01-05",
        "2023-01-05\n",
        "٢٠٢٣-01-05",
    ],
    "reading_time": [
        None,
        "",
        "24:00",
        "25:61",
        "ND",
        "2:30",
        "02:30:00",
        "02:30 ",
        "02:30",
        "23:59",
        "00:07",
    ],
    "battery_charge": [
        None,
        "",
        "ND",
        "-",
        "2,5",
        "1.5",
        "+3",
        "1e3",
        ".5",
        "5.",
        " 4",
        "NaN",
    ],
    "int": [None, 0, -1, 2**31 - 1, -(2**31)],
    "double": [None, float("nan"), -0.0, 1e-7, 0.1 + 0.2, 1e15],
}
EDGE_CASE_NUMBERS = [
    "ND",
    "NA",
    "-",
    "1.5",
    "1 234",
    "12,5",
    "99999999999",
    "+7",
    "007",
    "1e3",
    "1d",
    "٣",
    "9" * 20,
]
EDGE_CASE_FIELDS = ["", *EDGE_CASE_NUMBERS, '"5"', '"a;b"', '""']


def make_reading(row_id: int = 0, **values) -> dict:
    """Build a feed row in which all unspecified fields are null."""
    return {"row_id": row_id, **dict.fromkeys(FIELDS), **values}


def at(
    row_id: int,
    timestamp: str,
    consumption: int | None,
    region_code: int | None = 11,
    **values,
) -> dict:
    """Build a feed row for a region at `timestamp`, given as `yyyy-MM-dd HH:mm`."""
    day, time = timestamp.split(" ")
    slot_fields = {
        "region_code": region_code,
        "region": REGIONS.get(region_code),
        "reading_date": day,
        "reading_time": time,
    }
    return make_reading(
        row_id, **{**slot_fields, "consumption_mw": consumption, **values}
    )


def to_arrow_table(
    rows: list[dict], column_types: dict[str, str] = FEED_TYPES
) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
        ),
    )


def to_dataframe(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows))


def make_valid_reading(
    rng: random.Random, region_code: int, timestamp: datetime
) -> dict:
    """Build a realistic reading whose consumption depends on the region and the hour."""
    consumption = 100 * region_code + 40 * timestamp.hour + rng.randrange(50)
    measures = {
        name: rng.randrange(500) for name in FIELDS if FILE_TYPES[name] == "int"
    }
    percentages = {
        name: round(rng.uniform(0, 100), 2)
        for name in FIELDS
        if FILE_TYPES[name] == "double"
    }
    return {
        **measures,
        **percentages,
        "region_code": region_code,
        "region": REGIONS[region_code],
        "nature": "checked",
        "reading_date": f"{timestamp:%Y-%m-%d}",
        "reading_time": f"{timestamp:%H:%M}",
        "date_time_raw": f"{timestamp:%Y-%m-%dT%H:%M}:00+01:00",
        "consumption_mw": consumption,
        "nuclear_mw": None if region_code == 11 else consumption // 2,
        "tco_nuclear_pct": None if region_code == 11 else 50.0,
        "battery_charge": str(rng.randrange(9)),
        "battery_discharge": "0",
        "trailing_empty": None,
    }


def _readings(
    rng: random.Random, start: datetime, n_timestamps: int, step: timedelta
) -> list[dict]:
    rows = [
        make_valid_reading(rng, code, start + step * index)
        for index in range(n_timestamps)
        for code in REGIONS
    ]
    for row in rng.sample(rows, len(rows) // 2):
        for name in rng.sample(FIELDS, 4):
            row[name] = rng.choice(
                EDGE_CASE_VALUES.get(name)
                or EDGE_CASE_VALUES.get(TABLE_TYPES[name])
                or EDGE_CASE_TEXT
            )
    for row in rng.sample(rows, len(rows) // 10):
        position = rng.randrange(len(rows))
        rows.insert(
            position,
            rng.choice([dict(row), {**row, "consumption_mw": rng.choice([None, 77])}]),
        )
    hot_key_row = dict(rows[len(rows) // 2])
    return [
        *rows,
        dict.fromkeys(FIELDS),
        *(dict(hot_key_row) for _ in range(len(rows) // 2)),
    ]


def _assign_row_ids(rng: random.Random, rows: list[dict], start_id: int) -> list[dict]:
    rows_with_ids = [
        {"row_id": start_id + 7 * index + rng.randrange(7), **row}
        for index, row in enumerate(rows)
    ]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def as_line(row: dict) -> str:
    return ";".join("" if row[name] is None else str(row[name]) for name in FIELDS)


def _lines(rng: random.Random) -> list[dict]:
    header_names = list(HEADERS.values())
    swapped_names = [
        *header_names[:9],
        header_names[10],
        header_names[9],
        *header_names[11:],
    ]
    headers_by_file = {
        "b.csv": HEADER,
        "B.csv": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + HEADER.replace("Column 68", "Column 30"),
        "é 100%*+~!.csv": ";".join(swapped_names),
        "_dir/a=b.csv": ";".join(header_names[:-1]),
        "": HEADER + ";Extra;Date",
        "007": "",
        "no header.csv": None,
    }
    rows = [{"file_name": "only header.csv", "line_no": 1, "line": HEADER}]
    for file_name, header in headers_by_file.items():
        lines = []
        for index in range(25):
            timestamp = datetime(2023, 3, 25) + timedelta(hours=2 * index)
            fields = as_line(
                make_valid_reading(rng, rng.choice(list(REGIONS)), timestamp)
            ).split(";")
            if index % 2:
                fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
            lines.append(";".join(fields))
        quoted_line = lines[0].replace("checked", '"say ""a"";b"')
        lines += [
            "",
            "   ",
            "\t",
            ";" * 29,
            HEADER,
            "11;Nord",
            lines[0] + ";x;y",
            lines[0].replace(";", ","),
        ]
        lines += [
            lines[2],
            quoted_line,
            lines[4].replace("checked", "a\rb"),
            lines[6].replace("checked", " #c\\ "),
        ]
        lines += [lines[8].replace("2023-03-25", "2023-02-30")]
        rng.shuffle(lines)
        numbered_lines = [(1, header)] * (header is not None) + list(
            enumerate(lines, start=2)
        )
        rows += [
            {"file_name": file_name, "line_no": line_no, "line": line}
            for line_no, line in numbered_lines
        ]
    rng.shuffle(rows)
    return rows


def _write(folder: Path, tables: dict[str, list[dict]]) -> str:
    history_schemas = {
        "history_2020": {
            name: dtype
            for name, dtype in TABLE_TYPES.items()
            if not name.startswith("battery")
        },
        "history_2021": dict(reversed(TABLE_TYPES.items())),
        "history_2022": TABLE_TYPES,
    }
    for name, rows in tables.items():
        if name in _SCHEMAS:
            table = pa.Table.from_pylist(rows, _SCHEMAS[name])
        else:
            table = to_arrow_table(rows, history_schemas.get(name, FEED_TYPES))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=100)
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    """Write all tables with malformed text, extreme values, corrections and skew (a third of rows are one record)."""
    rng = random.Random(7)
    feed = _readings(rng, datetime(2023, 3, 25, 23, 30), 90, timedelta(minutes=90))
    feed += _readings(rng, datetime(2023, 3, 26, 1, 30), 10, timedelta(minutes=15))
    refresh = [dict(row) for row in rng.sample(feed, 120)]
    refresh += _readings(rng, datetime(2023, 3, 31, 5, 30), 20, timedelta(minutes=90))
    forecast_dates = [
        None,
        date(2023, 1, 17),
        date(2023, 3, 26),
        date(2023, 3, 27),
        date(2024, 2, 29),
    ]
    timestamps = [
        None,
        None,
        *(datetime(year, 3, 29, 2, 30) for year in (2020, 2021, 2021, 1999)),
    ]
    return _write(
        folder,
        {
            "feed_readings": _assign_row_ids(rng, feed, -50),
            "feed_refresh": _assign_row_ids(rng, refresh, 2**62),
            "feed_lines": _lines(rng),
            **{
                f"history_{year}": _readings(
                    rng, datetime(year, 3, 29, 2, 30), 50, timedelta(hours=13)
                )
                for year in (2020, 2021, 2022)
            },
            "forecast_requests": [
                {"region_code": code, "forecast_date": day}
                for code in (11, 11, 24, 999, None)
                for day in forecast_dates
            ],
            "listed_times": [{"ts": ts} for ts in timestamps],
        },
    )


def write_empty_tables(folder: Path) -> str:
    table_names = (
        "feed_readings",
        "feed_refresh",
        "history_2020",
        "history_2021",
        "history_2022",
        *_SCHEMAS,
    )
    return _write(folder, dict.fromkeys(table_names, []))
