"""Tests for record equality semantics across all operators that compare records."""

import pytest

from gridflow.operators.repeats import (
    find_new_records,
    record_hash,
    find_duplicate_keys,
)
from tests.awkward import to_dataframe, at

NAN = float("nan")
EQUAL_PAIRS = [
    ({}, {}),
    ({"tco_wind_pct": NAN}, {"tco_wind_pct": -NAN}),
    ({"tco_wind_pct": 0.0}, {"tco_wind_pct": -0.0}),
]
DIFFERING_PAIRS = [
    ({"tco_wind_pct": NAN}, {}),
    ({"tco_wind_pct": 0.3}, {"tco_wind_pct": 0.1 + 0.2}),
    ({"nature": ""}, {}),
    ({"nature": "a"}, {"nature": "A"}),
    ({"nature": "a"}, {"nature": "a "}),
    ({"nature": "é"}, {"nature": "e\N{COMBINING ACUTE ACCENT}"}),
    ({"wind_mw": 1}, {"solar_mw": 1}),
    (
        {"battery_charge": "1", "battery_discharge": "23"},
        {"battery_charge": "12", "battery_discharge": "3"},
    ),
]


@pytest.fixture(scope="module")
def sides(spark):
    """Return two DataFrames with the left and right record of each pair, using the pair's index as region code."""
    pairs = list(enumerate(EQUAL_PAIRS + DIFFERING_PAIRS))
    return [
        to_dataframe(
            spark,
            [
                at(2 * code + side, "2023-01-01 00:00", 1, code, **pair[side])
                for code, pair in pairs
            ],
        )
        for side in (0, 1)
    ]


DIFFERING_CODES = set(range(len(EQUAL_PAIRS), len(EQUAL_PAIRS) + len(DIFFERING_PAIRS)))


def codes(df) -> set[int]:
    return {row["region_code"] for row in df.collect()}


def test_find_new_records_returns_only_differing_records(sides):
    assert codes(find_new_records(*sides)) == DIFFERING_CODES


def test_find_duplicate_keys_counts_distinct_versions(sides):
    assert (
        codes(find_duplicate_keys(sides[0].union(sides[1])).filter("n_versions = 2"))
        == DIFFERING_CODES
    )


def test_record_hash_matches_only_for_equal_records(sides):
    hashes_df = sides[0].union(sides[1]).select("region_code", record_hash()).distinct()
    assert (
        codes(hashes_df.groupBy("region_code").count().filter("count = 2"))
        == DIFFERING_CODES
    )
