"""Tests for versioned tables: compaction, lookups by day, and version retention."""

import random
import re

from gridflow.sources.stored import BatchTable, KeyedTable
from gridflow.workspace import create_local_dataframe
from tests.comparing import to_sorted_rows

ROW_SCHEMA = "day string, slot int, value int"
DAYS = ["2023-01-05", "2023-01-06", "2023-02-30", "2023-02-01x", "26/03/2023"]


def list_versions(table_dir) -> set[int]:
    return {int(path.name.split("=")[1]) for path in table_dir.glob("version=*")}


def test_upsert_keeps_latest_row_per_key_and_storage_stays_bounded(spark, tmp_path):
    rng, expected = random.Random(4), {(DAYS[0], slot): 0 for slot in range(20_000)}
    table = KeyedTable(
        spark, str(tmp_path), ["day", "slot"], "day", compact_after=3, kept_versions=2
    )
    table.upsert(
        create_local_dataframe(
            spark, [(*key, value) for key, value in expected.items()], ROW_SCHEMA
        ),
        0,
    )
    for version in range(1, 15):
        updates = {(day, rng.randrange(3)): rng.choice([None, version]) for day in DAYS}
        table.upsert(
            create_local_dataframe(
                spark, [(*key, value) for key, value in updates.items()], ROW_SCHEMA
            ),
            version,
        )
        expected |= updates
        assert (
            len(list_versions(tmp_path)) <= 6
            and len(list(tmp_path.glob("_log/*.json"))) <= 2
        )

    assert {
        (row.day, row.slot): row.value for row in table.read().collect()
    } == expected
    assert table.read().count() == len(expected)
    # Every fourth version is compacted into a full snapshot; the others store only deltas.
    row_counts = dict(
        spark.read.parquet(str(tmp_path)).groupBy("version").count().collect()
    )
    assert (
        row_counts.keys() == {12, 13, 14}
        and row_counts[12] > 20_000
        and row_counts[13] == row_counts[14] == len(DAYS)
    )
    assert table.written_after(11).count() == 3 * len(DAYS)
    lookup_rows = [
        (DAYS[0], 1, 0),
        (DAYS[3], 2, 0),
        (DAYS[4], 0, 0),
        ("2024-01-01", 1, 0),
    ]
    matched_df = table.matching(
        create_local_dataframe(spark, lookup_rows, ROW_SCHEMA)
    ).select("day", "slot", "value")
    assert set(to_sorted_rows(matched_df)) == {
        (*row[:2], expected[row[:2]]) for row in lookup_rows if row[:2] in expected
    }


def test_lookup_prunes_month_partitions_and_pushes_down_day_filter(
    spark, tmp_path, capsys
):
    table = KeyedTable(spark, str(tmp_path), ["day", "slot"], "day")
    table.upsert(
        create_local_dataframe(spark, [(day, 1, 1) for day in DAYS], ROW_SCHEMA), 0
    )
    matched_df = table.matching(
        create_local_dataframe(spark, [(DAYS[1], 1, 0)], ROW_SCHEMA)
    )
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(day,2023-01-06)" in plan
    assert re.search(r"PartitionFilters: .*calendar_month#\d+ = 2023-01\)", plan)


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    BatchTable(spark, str(tmp_path)).write(spark.range(1), 0)
    table = BatchTable(spark, str(tmp_path), kept_versions=2)
    for version in range(1, 6):
        table.write(spark.range(version), version)
    assert list_versions(tmp_path) == {0, 4, 5}
    assert [table.read(version).count() for version in (0, 4, None)] == [1, 4, 5]
