"""Sampling jobs and train/test splits of the history tables."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.operators import sampling
from gridflow.operators.features import union_years, with_timestamp
from gridflow.plans import sql_parts as sql
from gridflow.schema import LABEL, READING_KEY
from gridflow.sources.tables import (
    load_feed,
    load_history,
    load_listed_times,
    load_history_by_year,
)


def feed_sample(
    spark: SparkSession,
    data_dir: str,
    size: int | None = None,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Return a deterministic sample of exactly `size` feed readings (default 20%). Fails if the feed has fewer rows."""
    feed = load_feed(spark, data_dir).select("row_id", *READING_KEY, LABEL)
    return sampling.sample_by_id(
        feed, feed.count() // 5 if size is None else size, seed=seed
    )


FEED_SAMPLE_SQL = f"""
SELECT row_id, {sql.READING_KEY_LIST}, consumption_mw FROM feed_readings
QUALIFY row_number() OVER (ORDER BY md5('42:' || row_id), row_id) <= count(*) OVER () // 5
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each history row as train or test, holding out about 20% of the timestamps for testing."""
    return with_timestamp(load_history(spark, data_dir)).select(
        sampling.holdout_split_label(), "ts", "region_code", LABEL
    )


HOLDOUT_SPLIT_SQL = (
    f"WITH {sql.HISTORY_CTE} SELECT split, ts, region_code, consumption_mw FROM history"
)


def split_by_draw(
    spark: SparkSession, data_dir: str, draw: int = sampling.DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Sample `draw` history rows (capped at 20%) and label their timestamps as test, all others as train."""
    history = with_timestamp(load_history(spark, data_dir))
    return sampling.split_by_sampled_times(history, min(draw, history.count() // 5))


SPLIT_BY_DRAW_SQL = f"""
WITH {sql.HISTORY_CTE}, tickets AS (
    SELECT ts, md5(
        '42:' || row_number() OVER (PARTITION BY ts) || ':{{'
        || coalesce('"ts":"' || strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') || '"', '') || '}}'
    ) AS ticket FROM history
), marked AS (
    SELECT ts, row_number() OVER (ORDER BY ticket) <= least({sampling.DEFAULT_SAMPLE_SIZE}, count(*) OVER () // 5) AS drawn
    FROM tickets
)
SELECT ts, count(*) AS n_rows, count(*) FILTER (drawn) AS n_drawn, if(n_drawn > 0, 'test', 'train') AS split,
    n_rows * greatest(n_drawn, 1) AS n_selected
FROM marked GROUP BY ts
"""


def split_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each history row as test if its timestamp is in `listed_times`, and as train otherwise."""
    history = with_timestamp(load_history(spark, data_dir))
    split_df = sampling.split_by_listed_times(
        history, load_listed_times(spark, data_dir)
    )
    return split_df.select("split", "ts", "region_code", LABEL)


SPLIT_BY_LIST_SQL = f"""
WITH {sql.HISTORY_CTE}
SELECT if(EXISTS (FROM listed_times WHERE listed_times.ts IS NOT DISTINCT FROM history.ts), 'test', 'train') AS split,
    ts, region_code, consumption_mw
FROM history
"""


def rows_at_listed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows of all regions at the listed timestamps, once per matching `listed_times` entry."""
    history = with_timestamp(union_years(load_history_by_year(spark, data_dir)))
    matched_df = sampling.filter_by_listed_times(
        history, load_listed_times(spark, data_dir)
    )
    return matched_df.select("ts", "n_listed", "source_year", "region_code", LABEL)


ROWS_AT_LISTED_TIMES_SQL = f"""
WITH {sql.HISTORY_CTE}, listed AS (SELECT ts, count(*) OVER (PARTITION BY ts) AS n_listed FROM listed_times)
SELECT history.ts, n_listed, source_year, region_code, consumption_mw
FROM history JOIN listed ON history.ts IS NOT DISTINCT FROM listed.ts
"""


def unlisted_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history timestamps that are not in `listed_times`, i.e. the training timestamps."""
    return sampling.find_unlisted_times(
        with_timestamp(load_history(spark, data_dir)),
        load_listed_times(spark, data_dir),
    )


UNLISTED_TIMES_SQL = f"""
WITH {sql.HISTORY_CTE}
SELECT history.ts, count(*) AS n_rows
FROM history ANTI JOIN listed_times ON history.ts IS NOT DISTINCT FROM listed_times.ts GROUP BY ALL
"""
