"""Handle duplicate records and corrections (rows with the same region, date and time but different values).

Records are compared on all thirty fields. Null equals null, NaN equals NaN and strings are compared exactly. All
deduplication uses aggregations, so partial aggregation reduces duplicates to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, max_by, struct, xxhash64

from gridflow.operators.ranking import Ranking
from gridflow.operators.rollups import row_count
from gridflow.schema import FIELDS, FILE_TYPES, LABEL, READING_KEY
from gridflow.workspace import lookup_table


def has_reading_key() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in READING_KEY))


def latest_value_aggs(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that take each column, even if null, from the group's row with the highest `row_id`."""
    return [expr(f"max_by({name}, row_id) AS {name}") for name in columns]


def current_rows(readings: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """Return the latest row for each key by arrival order, dropping `row_id`."""
    value_types = {
        name: dtype for name, dtype in readings.dtypes if name not in (*key, "row_id")
    }
    if "string" not in value_types.values():
        return readings.groupBy(*key).agg(*latest_value_aggs(list(value_types)))
    # String columns rule out hash aggregation, and sort aggregation is much faster on one struct than on many columns.
    latest = max_by(struct(*value_types), "row_id").alias("newest")
    return readings.groupBy(*key).agg(latest).select(*key, "newest.*")


def record_hash() -> Column:
    """Return the SHA-256 of a record's thirty fields. Hashes match exactly when the records are equal."""
    # Adding zero normalizes -0.0 to 0.0, so these equal values get the same hash.
    fields = ", ".join(
        f"{name} + 0 AS {name}" if FILE_TYPES[name] == "double" else name
        for name in FIELDS
    )
    return expr(f"unhex(sha2(to_json(struct({fields})), 256))")


def _slot_hash() -> Column:
    return xxhash64(*READING_KEY)


def _filter_by_key_hashes(readings: DataFrame, key_hashes: DataFrame) -> DataFrame:
    """Keep readings whose key hash is in `key_hashes`. Filtering first avoids shuffling most of the wide rows."""
    return readings.join(
        lookup_table(key_hashes), _slot_hash() == col("_slot_hash"), "left_semi"
    )


def find_new_records(download: DataFrame, exported: DataFrame) -> DataFrame:
    """Return the distinct records in `download` that are not in `exported`.

    Uses an aggregation to avoid skew: an anti-join would send every exported duplicate of a record to the same task.
    """
    exported = _filter_by_key_hashes(
        exported, download.select(_slot_hash().alias("_slot_hash")).distinct()
    )
    flagged = download.select(*FIELDS, lit(False).alias("known")).union(
        exported.select(*FIELDS, lit(True))
    )
    return (
        flagged.groupBy(*FIELDS)
        .agg(bool_or("known").alias("known"))
        .filter(~col("known"))
        .drop("known")
    )


def deduplicate_records(readings: DataFrame, order_column: str = "row_id") -> DataFrame:
    """Deduplicate on all fields, keeping the minimum `order_column` value for each record."""
    return readings.groupBy(*FIELDS).agg(F.min(order_column).alias(order_column))


def simulate_subtract_export(readings: DataFrame, chunk_rows: int) -> DataFrame:
    """Return the rows written by an export that repeatedly takes a chunk and subtracts it from the remaining records.

    The first chunk keeps its duplicates. Subtracting it (EXCEPT DISTINCT) also deduplicates the remaining records, so
    later subtractions drop no additional rows and can be skipped.
    """
    in_first_chunk = Ranking(readings, ["row_id"]).among_first(chunk_rows)
    return readings.filter(in_first_chunk).unionByName(
        deduplicate_records(readings).filter(~in_first_chunk)
    )


def find_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Return reading keys with multiple rows. `n_versions` is 1 for exact duplicates and higher after corrections."""
    keyed_readings = readings.filter(has_reading_key())
    hash_counts = keyed_readings.groupBy(_slot_hash().alias("_slot_hash")).count()
    candidates = _filter_by_key_hashes(
        keyed_readings, hash_counts.filter("count > 1").drop("count")
    )
    versions = candidates.groupBy(*FIELDS).agg(
        row_count(), F.max("row_id").alias("row_id")
    )
    key_stats = versions.groupBy(*READING_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        row_count("n_versions"),
        F.min(LABEL).alias("min_consumption_mw"),
        F.max(LABEL).alias("max_consumption_mw"),
        F.max("row_id").alias("last_row_id"),
    )
    return key_stats.filter(col("n_rows") > 1)
