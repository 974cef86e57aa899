import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridflow.operators.ranking import (
    KEY_RANGE_COL,
    KeyRanges,
    Ranking,
    filter_first_n_rows,
    nulls_last,
)

N_ROWS = 3000


@pytest.fixture(scope="module")
def rows():
    """Return rows with IDs in two distant clusters; a third of the timestamps are null, the rest microseconds apart."""
    rng = random.Random(1)
    ids = [-(2**63) + index for index in range(N_ROWS // 2)] + [
        2**63 - 1 - 3 * index for index in range(N_ROWS // 2)
    ]
    rng.shuffle(ids)
    start = datetime(2023, 3, 26, 2, 30)
    return [
        {
            "id": id_,
            "ts": (
                None
                if index % 3 == 0
                else start + timedelta(microseconds=rng.randrange(40))
            ),
        }
        for index, id_ in enumerate(ids)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), "id bigint, ts timestamp_ntz"
    ).repartition(5)


def collect_row_numbers_and_ids(numbered_df):
    pairs = sorted(
        (row["number"], row["id"])
        for row in numbered_df.select("number", "id").collect()
    )
    return [number for number, _ in pairs], [id_ for _, id_ in pairs]


def test_row_numbers_follow_composite_key_with_nulls_last(table, rows):
    expected = sorted(
        rows, key=lambda row: (row["ts"] is None, row["ts"] or datetime.min, row["id"])
    )
    row_numbers, ids = collect_row_numbers_and_ids(
        Ranking(table, [*nulls_last("ts"), "id"]).numbered("number")
    )
    assert row_numbers == list(range(N_ROWS))
    assert ids == [row["id"] for row in expected]


def test_numbered_slice_matches_global_row_numbers(table, rows):
    expected = [
        row["id"]
        for row in sorted(rows, key=lambda row: (row["ts"] or datetime.min, row["id"]))
    ]
    ranking = Ranking(table, ["ts", "id"])
    for start, stop in [(0, 1), (900, 1100), (1777, 2999), (2999, 5000), (40, 40)]:
        row_numbers, ids = collect_row_numbers_and_ids(
            ranking.numbered("number", start, stop)
        )
        assert row_numbers == list(range(N_ROWS))[start:stop]
        assert ids == expected[start:stop]


def test_skewed_leading_key_is_split_across_ranges(table):
    range_sizes_df = (
        KeyRanges(table, ["ts", "id"]).assign(table).groupBy(KEY_RANGE_COL).count()
    )
    assert range_sizes_df.agg(F.max("count")).first()[0] < N_ROWS / 10


@pytest.mark.parametrize("n", [0, 1, 1500, 1501, N_ROWS, N_ROWS + 1])
def test_filter_first_n_rows(table, rows, n):
    actual_ids = sorted(
        row["id"] for row in filter_first_n_rows(table, ["id"], n).collect()
    )
    assert actual_ids == sorted(row["id"] for row in rows)[:n]
