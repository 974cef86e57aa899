"""Batch aggregations over the current feed."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.operators import rollups
from gridflow.operators.ranking import Ranking
from gridflow.plans import sql_parts as sql
from gridflow.schema import SUM_COLUMNS
from gridflow.sources.chunks import CHUNK_ROWS, assign_chunks, count_chunks
from gridflow.sources.tables import load_feed


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean consumption and reading count per day."""
    return rollups.daily_consumption(load_feed(spark, data_dir))


DAILY_CONSUMPTION_SQL = """
SELECT reading_date, avg(consumption_mw) AS avg_consumption_mw, count(*) AS n_rows FROM feed_readings GROUP BY ALL
"""


def daily_region_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reading count, consumption and generation by source per day and region."""
    return rollups.daily_region_mix(load_feed(spark, data_dir))


DAILY_REGION_MIX_COLUMNS = f"""reading_date, region, count(*) AS n_rows,
    sum(consumption_mw)::BIGINT AS total_consumption_mw, avg(consumption_mw) AS avg_consumption_mw, {sql.MIX_TOTAL_AGGS}"""
DAILY_REGION_MIX_SQL = (
    f"SELECT {DAILY_REGION_MIX_COLUMNS} FROM feed_readings GROUP BY ALL"
)


def region_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total consumption and generation by source per region."""
    return rollups.region_mix(load_feed(spark, data_dir))


REGION_MIX_SQL = f"SELECT region, {sql.TOTAL_AGGS} FROM feed_readings GROUP BY ALL"


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total consumption and generation by source as a single row."""
    return rollups.grand_totals(load_feed(spark, data_dir))


GRAND_TOTALS_SQL = f"SELECT {sql.TOTAL_AGGS} FROM feed_readings"


def snapshots_by_chunk(
    spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute cumulative region totals after each chunk of the feed, to audit or backfill a monitor's snapshots."""
    ranking = Ranking(load_feed(spark, data_dir), ["row_id"])
    return rollups.build_region_snapshots(
        assign_chunks(ranking, chunk_rows), count_chunks(ranking.n_rows, chunk_rows)
    )


SNAPSHOTS_BY_CHUNK_SQL = f"""
WITH chunked AS (
    SELECT *, (row_number() OVER (ORDER BY row_id) - 1) // {CHUNK_ROWS} AS arrived_in FROM feed_readings
), added AS (
    SELECT arrived_in, region, count(*) AS n, {sql.format_each(SUM_COLUMNS, "sum({0}) AS {0}")} FROM chunked GROUP BY ALL
)
SELECT chunk_id, region, sum(if(arrived_in = chunk_id, n, 0))::BIGINT AS n_new, sum(n)::BIGINT AS n_rows, {sql.TOTAL_AGGS}
FROM added JOIN (SELECT DISTINCT arrived_in AS chunk_id FROM added) ON arrived_in <= chunk_id
GROUP BY ALL
"""
