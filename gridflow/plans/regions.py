"""Job that reconciles region codes and names in the feed."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.operators import regions
from gridflow.plans import sql_parts as sql
from gridflow.sources.tables import HISTORY_YEARS, load_feed, load_history
from gridflow.workspace import new_output_path, store


def repaired_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a region lookup table, use it to repair the feed, write both, and return each row's repair status."""
    feed_df = load_feed(spark, data_dir)
    output = output or new_output_path(spark, "regions")
    all_readings_df = feed_df.drop("row_id").unionByName(load_history(spark, data_dir))
    lookup_df = store(
        regions.build_region_lookup(all_readings_df), f"{output}/directory"
    )
    repaired_df = store(
        regions.repair_regions(feed_df, lookup_df), f"{output}/readings"
    )
    return repaired_df.select("row_id", "region_code", "region", "status")


_REGION_NAME_TABLES = ["feed_readings", *(f"history_{year}" for year in HISTORY_YEARS)]
REPAIRED_FEED_SQL = f"""
WITH directory AS (
    SELECT region_code, region FROM ({sql.format_each(_REGION_NAME_TABLES, "SELECT region_code, region FROM {}", " UNION ALL ")})
    WHERE region_code IS NOT NULL AND trim(region, ' ') <> '' GROUP BY region_code, region
    QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY count(*) DESC, region) = 1
), unambiguous AS (
    SELECT *, nfc_normalize(lower(trim(region, ' '))) AS name_key FROM directory
    QUALIFY count(*) OVER (PARTITION BY name_key) = 1
)
SELECT row_id, coalesce(feed.region_code, named.region_code) AS region_code,
    coalesce(listed.region, named.region, feed.region) AS region,
    CASE WHEN named.region IS NOT NULL THEN 'code_filled' WHEN listed.region IS NULL THEN 'unresolved'
        WHEN listed.region = feed.region THEN 'unchanged' ELSE 'renamed' END AS status
FROM feed_readings AS feed
LEFT JOIN directory AS listed ON feed.region_code = listed.region_code
LEFT JOIN unambiguous AS named
    ON name_key = if(feed.region_code IS NULL, nfc_normalize(lower(trim(feed.region, ' '))), NULL)
"""
