"""All file contents here, including malformed values, are synthetic test data."""

import itertools

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridflow.operators.features import (
    union_readings,
    to_numeric_table,
    cast_field_types,
)
from gridflow.operators.lines import record_lines
from gridflow.schema import HEADERS
from gridflow.sources.delimited import (
    ROUND_TRIP_READ_OPTIONS,
    archive_files,
    read_delimited,
    read_with_inferred_schema,
    read_raw,
    write_delimited,
)
from gridflow.sources.quarantine import QuarantineLoader
from gridflow.sources.tables import load_lines
from gridflow.workspace import session_settings
from tests.awkward import HEADER
from tests.comparing import to_sorted_rows


def assert_round_trip(spark, output_dir, values: list[tuple]) -> None:
    types = {
        "region": "string",
        "nature": "string",
        "tco_wind_pct": "double",
        "row_id": "bigint",
    }
    rows = [(*row, row_id) for row_id, row in enumerate(values)]
    schema = pa.schema(zip(types, [pa.string(), pa.string(), pa.float64(), pa.int64()]))
    write_delimited(
        spark.createDataFrame(pa.table(list(map(list, zip(*rows))), schema=schema)),
        str(output_dir),
    )
    actual = sorted(
        read_delimited(spark, str(output_dir), types).collect(),
        key=lambda row: row["row_id"],
    )
    expected = [
        (region or None, nature or None, *rest) for region, nature, *rest in rows
    ]
    assert [repr(tuple(row)) for row in actual] == list(map(repr, expected))


def test_all_short_special_character_sequences_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product('a;"\\\n\r \0', repeat=length)
    ]
    assert_round_trip(spark, tmp_path, [(text, text, None) for text in texts])


SPECIAL_CHAR_STRATEGY = st.none() | st.text(
    alphabet="a;\"\\\n\r\t #'\0é\N{ZERO WIDTH NO-BREAK SPACE}𝄞", max_size=8
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            SPECIAL_CHAR_STRATEGY, SPECIAL_CHAR_STRATEGY, st.none() | st.floats()
        ),
        min_size=60,
        max_size=60,
    )
)
def test_arbitrary_strings_and_floats_round_trip(spark, tmp_path, values):
    assert_round_trip(spark, tmp_path, values)


def test_fields_map_by_position_and_malformed_field_does_not_affect_others(
    spark, tmp_path
):
    lines = [
        "any;header",
        "1;a",
        "ND;b",
        "1.5;c",
        "5",
        '6;"x"";y";n;d;t;r;7' + ";" * 40,
    ]
    (tmp_path / "feed.csv").write_text("\r\n".join(lines))
    typed_df = cast_field_types(read_raw(spark, str(tmp_path)))
    assert set(
        to_sorted_rows(typed_df.select("region_code", "region", "consumption_mw"))
    ) == {
        (1, "a", None),
        (None, "b", None),
        (None, "c", None),
        (5, None, None),
        (6, 'x";y', 7),
    }
    assert to_sorted_rows(typed_df.select("consumption_mw").dropna()) == [(7,)]


def test_read_raw_reserves_no_characters_and_treats_only_first_line_as_header(
    spark, tmp_path
):
    characters = [
        chr(code)
        for code in [*range(0xD800), *range(0xE000, 0x10010)]
        if chr(code) not in '\n\r;"'
    ]
    lines = [f"{character}a;{character * 2};b{character}" for character in characters]
    (tmp_path / "feed.csv").write_bytes("\n".join([lines[9], *lines]).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        actual = (
            read_raw(spark, str(tmp_path))
            .select("region_code", "region", "nature")
            .collect()
        )
    assert sorted(map(";".join, actual)) == sorted(lines)


def test_header_validation_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "good.csv").write_text(f"{HEADER}\n11\n", encoding="utf-8")
    assert len(read_raw(spark, str(tmp_path), enforceSchema=False).collect()) == 1
    (tmp_path / "reordered.csv").write_text(
        ";".join(reversed(HEADERS.values())) + "\n11\n", encoding="utf-8"
    )
    with pytest.raises(Exception, match="header"):
        read_raw(spark, str(tmp_path), enforceSchema=False).collect()


def test_schema_inference_keeps_times_as_strings_and_aligns_years_by_header(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "Date;Heure;Consommation (MW);Ech. physiques (MW);Column 30\n2020-01-01;00:30;10;NA;\n2020-01-01;01:00;;-4;\n"
    )
    (tmp_path / "b.csv").write_text(
        "Consommation (MW);Heure;Date;Stockage batterie\nND;02:30;2021-03-28;3\n12.5;03:00;2021-03-28;4\n"
    )
    first_df, second_df = (
        read_with_inferred_schema(spark, str(tmp_path / name))
        for name in ("a.csv", "b.csv")
    )
    assert dict(first_df.dtypes) == {
        "reading_date": "string",
        "reading_time": "string",
        "consumption_mw": "int",
        "exchange_mw": "int",
        "trailing_empty": "string",
    }
    numeric_df = to_numeric_table(union_readings([first_df, second_df])).orderBy("ts")
    assert list(
        map(
            tuple,
            numeric_df.select(
                "hour", "consumption_mw", "exchange_mw", "battery_charge"
            ).collect(),
        )
    ) == [
        (0, 10, None, None),
        (1, None, -4, None),
        (2, None, None, 3),
        (3, 12.5, None, 4),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, ROUND_TRIP_READ_OPTIONS],
    ids=["line by line", "with quoted line breaks"],
)
def test_schema_inference_handles_very_wide_line(spark, tmp_path, options):
    (tmp_path / "wide.csv").write_text(
        "Date;Consommation (MW)\n2020-01-01;5" + ";x" * 25_000 + "\n2020-01-02\n"
    )
    df = read_with_inferred_schema(spark, str(tmp_path), **options)
    assert df.dtypes == [("reading_date", "string"), ("consumption_mw", "int")]
    assert to_sorted_rows(df) == [("2020-01-01", 5), ("2020-01-02", None)]


def test_schema_inference_widens_types_across_files_and_uses_per_file_headers(
    spark, tmp_path
):
    first_lines = [
        "\N{BYTE ORDER MARK}small;big;a.`b`;text;none;small",
        '1;2;3;4;NA;"x;y"',
        "+2;NA;ND;2,5;;z",
    ]
    second_lines = ["", "a.`b`;big;Eolien (MW)", "1e-3;99999999999;", "-inf;;NA"]
    for name, lines in (
        ("a.csv", first_lines),
        ("b.csv", second_lines),
        ("c.csv", ["extra"]),
    ):
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    df = read_with_inferred_schema(spark, str(tmp_path), missing=["NA", "ND"])
    assert dict(df.dtypes) == {
        **{"small": "int", "big": "bigint", "a.`b`": "double", "wind_mw": "int"},
        **dict.fromkeys(["text", "none", "small.6", "extra"], "string"),
    }
    rows = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in df.collect()
    ]
    assert sorted(rows, key=len) == [
        {"a.`b`": float("-inf")},
        {"a.`b`": 0.001, "big": 99999999999},
        {"small": 2, "text": "2,5", "small.6": "z"},
        {"small": 1, "big": 2, "a.`b`": 3.0, "text": "4", "small.6": "x;y"},
    ]


def test_archived_lines_are_numbered_across_splits(spark, tmp_path):
    files = {
        "long one+.csv": [f"line {i}" if i % 7 else "" for i in range(1, 400)],
        "short.csv": ["only"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("".join(f"{line}\n" for line in lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 300,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        archived = archive_files(
            spark, str(tmp_path / "in"), str(tmp_path / "lines")
        ).collect()
    assert sorted(
        (name.rsplit("/", 1)[1], line_no, line) for name, line_no, line in archived
    ) == sorted(
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    )


def test_quarantine_loader_is_idempotent_and_accepts_or_rejects_each_record_once(
    spark, awkward_dir, tmp_path
):
    lines_df = load_lines(spark, awkward_dir)
    loader = QuarantineLoader(spark, str(tmp_path))
    loader.write(lines_df)
    loader.write(lines_df)
    key_columns = ["file_name", "line_no"]
    loaded_df = (
        loader.accepted()
        .select(key_columns)
        .union(loader.rejected().select(key_columns))
    )
    assert to_sorted_rows(loaded_df) == to_sorted_rows(
        record_lines(lines_df).select(key_columns)
    )
    assert dict(loader.accepted().dtypes)["consumption_mw"] == "int"
    assert loader.accepted().filter("region_code IS NULL").isEmpty()
    reasons = {row["reason"] for row in loader.rejected().collect()}
    assert reasons == {"field_count", "bad_number", "no_region", "bad_time"}
