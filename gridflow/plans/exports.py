"""Jobs that split the feed into chunks for export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gridflow.functions.numbers import parse_integer
from gridflow.operators.features import with_timestamp
from gridflow.operators.ranking import Ranking, filter_first_n_rows, nulls_last
from gridflow.operators.repeats import simulate_subtract_export
from gridflow.operators.rollups import row_count
from gridflow.plans import sql_parts as sql
from gridflow.schema import LABEL
from gridflow.sources import chunks
from gridflow.sources.archive import (
    RESTORED_READ_OPTIONS,
    make_archive_file_order,
    restore_files,
)
from gridflow.sources.chunks import CHUNK_ROWS
from gridflow.sources.delimited import read_raw
from gridflow.sources.tables import load_feed, load_lines
from gridflow.workspace import new_output_path, scratch_folder, store


def plan_chunks(
    spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute the row and chunk counts for a feed export without writing it."""
    return chunks.build_chunk_plan(load_feed(spark, data_dir), chunk_rows)


CHUNK_PLAN_SQL = f"""
SELECT n_rows, n_chunks, n_rows - greatest(n_chunks - 1, 0) * {CHUNK_ROWS} AS last_chunk_rows
FROM (SELECT count(*) AS n_rows, ceil(count(*) / {CHUNK_ROWS})::BIGINT AS n_chunks FROM feed_readings)
"""


def first_chunk(
    spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return the first `chunk_rows` rows of the feed by arrival order."""
    return filter_first_n_rows(load_feed(spark, data_dir), ["row_id"], chunk_rows)


FIRST_CHUNK_SQL = f"SELECT * FROM feed_readings ORDER BY row_id LIMIT {CHUNK_ROWS}"


def chunks_by_time(
    spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Assign each reading a chunk and position for exporting a backlog oldest first, with invalid timestamps last."""
    readings = with_timestamp(load_feed(spark, data_dir)).select(
        "row_id", "ts", "region_code"
    )
    ranking = Ranking(
        readings, [*nulls_last("ts"), *nulls_last("region_code"), "row_id"]
    )
    return chunks.assign_chunks(ranking, chunk_rows).drop("region_code")


CHUNKS_BY_TIME_SQL = f"""
WITH {sql.FEED_CTE}
SELECT row_id, ts, number // {CHUNK_ROWS} AS chunk_id, (number % {CHUNK_ROWS})::INT AS position
FROM (SELECT *, row_number() OVER (ORDER BY ts NULLS LAST, region_code NULLS LAST, row_id) - 1 AS number FROM feed)
"""


def summarize_raw_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read back a raw export and return each chunk's row count, remaining row count and total consumption."""
    # Raw records are single lines, and disabling multiLine lets Spark prune unused columns.
    by_chunk = chunks.read_chunks(
        spark, export_dir, chunks.RAW_EXPORT_TYPES, multiLine=False
    ).groupBy("chunk_id")
    chunk_stats = by_chunk.agg(
        row_count(), F.sum(expr(parse_integer(LABEL))).alias("total_consumption_mw")
    )
    return chunks.add_remaining_count(chunk_stats).select(
        "chunk_id", "n_rows", "n_remaining", "total_consumption_mw"
    )


def export_raw_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Split the source files into chunk directories without parsing values, and return a per-chunk summary."""
    output = output or new_output_path(spark, "raw-chunks")
    lines = load_lines(spark, data_dir)
    with scratch_folder(spark, "restored") as scratch_dir:
        restore_files(lines, f"{scratch_dir}/files")
        records = read_raw(spark, f"{scratch_dir}/files", **RESTORED_READ_OPTIONS)
        chunks.export_records(
            records, output, chunk_rows, make_archive_file_order(lines)
        )
    return summarize_raw_export(spark, output)


RAW_CHUNKS_SQL = f"""
WITH {sql.RECORDS_CTE}, chunked AS (
    SELECT *, (row_number() OVER (ORDER BY file_name, line_no) - 1) // {CHUNK_ROWS} AS chunk_id FROM records
)
SELECT chunk_id, count(*) AS n_rows, (sum(count(*)) OVER (ORDER BY chunk_id DESC) - count(*))::BIGINT AS n_remaining,
    sum({sql.parse_value_sql(LABEL, "int")})::BIGINT AS total_consumption_mw
FROM chunked GROUP BY chunk_id
"""


def summarize_feed_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read back a feed export and return each chunk's row count, `row_id` range and total consumption."""
    return (
        chunks.read_chunks(spark, export_dir)
        .groupBy("chunk_id")
        .agg(
            row_count(),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.sum(LABEL).alias("total_consumption_mw"),
        )
    )


def resume_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Export the feed in arrival order, or resume an interrupted export in `output`, and return a per-chunk summary."""
    export = chunks.ResumableExport(
        spark, output or new_output_path(spark, "chunks"), chunk_rows
    )
    export.run(load_feed(spark, data_dir))
    return summarize_feed_export(spark, export.folder).withColumn(
        "finished_in_run", export.finished_in_run()
    )


def drain_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Export the feed in a single pass, as if repeatedly taking a chunk and subtracting it until no rows remain."""
    output = output or new_output_path(spark, "drained-chunks")
    with scratch_folder(spark, "drained") as scratch_dir:
        export_rows = store(
            simulate_subtract_export(load_feed(spark, data_dir), chunk_rows),
            f"{scratch_dir}/rows",
        )
        chunks.export_table(export_rows, output, chunk_rows=chunk_rows)
    return chunks.add_remaining_count(
        summarize_feed_export(spark, output).drop("total_consumption_mw")
    )


DRAINED_CHUNKS_SQL = f"""
WITH first_chunk AS (SELECT row_id FROM feed_readings ORDER BY row_id LIMIT {CHUNK_ROWS}),
rest AS (
    SELECT min(row_id) AS row_id FROM feed_readings GROUP BY {sql.ALL_FIELDS} EXCEPT SELECT row_id FROM first_chunk
), chunked AS (
    SELECT row_id, 0 AS chunk_id FROM first_chunk
    UNION ALL SELECT row_id, 1 + (row_number() OVER (ORDER BY row_id) - 1) // {CHUNK_ROWS} FROM rest
)
SELECT chunk_id::BIGINT AS chunk_id, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    (sum(count(*)) OVER (ORDER BY chunk_id DESC) - count(*))::BIGINT AS n_remaining
FROM chunked GROUP BY chunked.chunk_id
"""
