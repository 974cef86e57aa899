"""Tests for the region lookup table and region repair against hand-computed results. All names are fictional."""

import pytest

from gridflow.operators import regions
from gridflow.plans.regions import repaired_feed
from gridflow.sources.tables import load_feed
from gridflow.workspace import create_local_dataframe, lookup_table
from tests.comparing import assert_same_rows, to_sorted_rows

DECOMPOSED_NAME = " CO\N{COMBINING CIRCUMFLEX ACCENT}TE "
# (input code, input name, expected code, expected name, expected status)
CASES = [
    (1, "Côte", 1, "Côte", "unchanged"),
    (1, "Côte", 1, "Côte", "unchanged"),
    (1, "CÔTE", 1, "Côte", "renamed"),
    (1, None, 1, "Côte", "renamed"),
    (1, "Sud", 1, "Côte", "renamed"),
    (None, DECOMPOSED_NAME, 1, "Côte", "code_filled"),
    (None, "\tCôte", None, "\tCôte", "unresolved"),
    (None, "Cote", None, "Cote", "unresolved"),
    (2, "sud", 2, "Sud", "renamed"),
    (2, "Sud", 2, "Sud", "unchanged"),
    (3, " SUD", 3, " SUD", "unchanged"),
    (None, "Sud", None, "Sud", "unresolved"),
    (4, "  ", 4, "  ", "unresolved"),
    (4, "", 4, "", "unresolved"),
    (5, "null", 5, "null", "unchanged"),
    (None, "", None, "", "unresolved"),
    (None, None, None, None, "unresolved"),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = [(row_id, code, name) for row_id, (code, name, *_) in enumerate(CASES)]
    return create_local_dataframe(
        spark, rows, "row_id bigint, region_code bigint, region string"
    )


def test_lookup_picks_most_frequent_name_and_first_on_ties(readings):
    lookup_df = regions.build_region_lookup(readings)
    assert to_sorted_rows(lookup_df) == [
        (1, "Côte", 2, 3),
        (2, "Sud", 1, 2),
        (3, " SUD", 1, 1),
        (5, "null", 1, 1),
    ]


@pytest.mark.parametrize("max_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_each_row_is_repaired_or_left_unchanged(readings, monkeypatch, max_bytes):
    monkeypatch.setattr(regions, "lookup_table", lambda df: lookup_table(df, max_bytes))
    repaired_df = regions.repair_regions(
        readings, regions.build_region_lookup(readings)
    )
    assert [tuple(row)[1:] for row in repaired_df.orderBy("row_id").collect()] == [
        case[2:] for case in CASES
    ]


def test_repaired_feed_changes_only_region_columns(spark, awkward_dir, tmp_path):
    repaired_feed(spark, awkward_dir, str(tmp_path))
    stored_df, lookup_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("readings", "directory")
    )
    changed_cols = ["region_code", "region", "status"]
    assert_same_rows(
        stored_df.drop(*changed_cols), load_feed(spark, awkward_dir).drop(*changed_cols)
    )
    resolved_df = stored_df.filter("status != 'unresolved'").select(changed_cols[:2])
    assert set(to_sorted_rows(resolved_df)) <= set(
        to_sorted_rows(lookup_df.select(changed_cols[:2]))
    )
