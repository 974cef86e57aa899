import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from gridflow.operators import sampling
from gridflow.operators.features import with_timestamp
from gridflow.plans import splits, sql_parts
from gridflow.sources.tables import load_history
from gridflow.workspace import session_settings
from tests.comparing import to_sorted_rows, run_sql
from tests.faults import fail_first_task_attempts


def test_sample_by_id_depends_on_seed_not_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "row_id")
    sample = to_sorted_rows(sampling.sample_by_id(df, 137))
    assert len(set(sample)) == len(sample) == 137
    assert to_sorted_rows(sampling.sample_by_id(df.repartition(7), 137)) == sample
    assert to_sorted_rows(sampling.sample_by_id(df, 137, seed=1)) != sample


def test_draw_rows_depends_on_seed_not_partitioning_time_zone_or_task_retries(spark):
    columns = (
        "nullif(id % 3, 0) AS a",
        "nullif(id % 2, 0) AS `b.c`",
        "timestamp(id % 50) AS t",
    )
    df = spark.range(1000).selectExpr(*columns)
    sample_counts = Counter(sampling.draw_rows(df.coalesce(1), 100).collect())
    assert sample_counts.total() == 100 and sample_counts <= Counter(df.collect())
    flaky_df = fail_first_task_attempts(df.toDF("a", "b", "t").repartition(8)).toDF(
        *df.columns
    )
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": 7, "spark.sql.session.timeZone": "Asia/Tokyo"},
    ):
        assert Counter(sampling.draw_rows(flaky_df, 100).collect()) == sample_counts
    assert sample_counts < Counter(sampling.draw_rows(df, 300).collect())
    assert Counter(sampling.draw_rows(df, 100, seed=1).collect()) != sample_counts


def test_duplicate_rows_are_sampled_individually_regardless_of_block_size(
    spark, monkeypatch
):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, -1, id) AS value")
    sample = to_sorted_rows(sampling.draw_rows(df, 1500))
    assert abs(sample.count((-1,)) - 500) < 5 * math.sqrt(1500 * 2 / 9)
    monkeypatch.setattr(sampling, "_COPIES_PER_BLOCK", 7)
    assert to_sorted_rows(sampling.draw_rows(df, 1500)) == sample
    assert to_sorted_rows(sampling.draw_rows(df, 6000)) == to_sorted_rows(df)


@pytest.mark.parametrize("draw", [sampling.sample_by_id, sampling.draw_rows])
def test_sample_size_cannot_exceed_row_count(spark, draw):
    df = spark.range(5).withColumnRenamed("id", "row_id")
    assert len(set(to_sorted_rows(draw(df, 5)))) == 5
    assert draw(df, 0).isEmpty()
    with pytest.raises(ValueError, match="6 of 5"):
        draw(df, 6)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_split_by_draw_holds_out_all_rows_of_sampled_timestamps(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    timestamp_splits = splits.split_by_draw(spark, data_dir).collect()
    expected_counts = Counter(
        run_sql(data_dir, f"WITH {sql_parts.HISTORY_CTE} SELECT ts FROM history")[
            "ts"
        ].to_pylist()
    )
    assert {row["ts"]: row["n_rows"] for row in timestamp_splits} == expected_counts
    sample_size = expected_counts.total() // 5
    assert sum(row["n_drawn"] for row in timestamp_splits) == sample_size
    for row in timestamp_splits:
        assert row["n_drawn"] <= row["n_rows"]
        assert row["split"] == ("test" if row["n_drawn"] else "train")
        assert row["n_selected"] == row["n_rows"] * max(row["n_drawn"], 1)
    for year in (2020, 2021, 2022):
        year_rows = [
            row for row in timestamp_splits if row["ts"] and row["ts"].year == year
        ]
        expected_share = (
            sum(row["n_rows"] for row in year_rows) / expected_counts.total()
        )
        sampled_share = sum(row["n_drawn"] for row in year_rows) / sample_size
        assert abs(sampled_share - expected_share) <= 5 * math.sqrt(
            expected_share * (1 - expected_share) / sample_size
        )


def test_splits_are_disjoint_by_timestamp_and_hold_out_about_20_percent(
    spark, sample_dir
):
    timestamp_splits = (
        with_timestamp(load_history(spark, sample_dir))
        .select("ts", sampling.holdout_split_label())
        .distinct()
        .collect()
    )
    assert len(timestamp_splits) == len({row["ts"] for row in timestamp_splits})
    assert (
        0.15
        < sum(row["split"] == "test" for row in timestamp_splits)
        / len(timestamp_splits)
        < 0.25
    )


def test_listed_time_filter_duplicates_rows_only_when_repeat_is_enabled(spark):
    df = spark.sql(
        "SELECT ts, explode(array('a', 'b')) AS region FROM VALUES (1), (2), (3), (NULL) t(ts)"
    )
    listed_df = spark.sql("SELECT * FROM VALUES (1), (1), (2), (9) t(ts)")
    assert sampling.filter_by_listed_times(df, listed_df).count() == 6
    assert sampling.filter_by_listed_times(df, listed_df, repeat=False).count() == 4
    assert to_sorted_rows(sampling.find_unlisted_times(df, listed_df)) == [
        (3, 2),
        (None, 2),
    ]
    assert to_sorted_rows(
        sampling.find_unlisted_times(
            df, listed_df.union(spark.range(1).select(lit(None)))
        )
    ) == [(3, 2)]
