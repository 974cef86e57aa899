"""Build a lookup of region codes and names, and use it to standardize readings.

The monitor aggregates by region name while the model forecasts by region code. Their results can only be joined if
each code has one canonical name and every row has a code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    min_by,
    reflect,
    struct,
    trim,
    when,
)

from gridflow.operators.rollups import row_count
from gridflow.workspace import lookup_table


def build_region_lookup(readings: DataFrame) -> DataFrame:
    """Return each `region_code` with its most frequent name, that name's row count, and the number of spellings.

    Names are compared exactly, and ties are broken by code point order. Blank names are ignored, so a code with only
    blank names is omitted.
    """
    named_readings = readings.filter(
        col("region_code").isNotNull() & (trim("region") != "")
    )
    name_counts = named_readings.groupBy("region_code", "region").agg(row_count())
    modal_name = min_by("region", struct(-col("n_rows"), "region")).alias("region")
    return name_counts.groupBy("region_code").agg(
        modal_name, F.max("n_rows").alias("n_rows"), row_count("n_spellings")
    )


def name_key(name: Column) -> Column:
    """Return the join key for a name: trimmed, lowercased and NFC-normalized."""
    # Spark has no function for Unicode normalization, but it ships the ICU library.
    return reflect(
        lit("com.ibm.icu.text.Normalizer"),
        lit("compose"),
        lower(trim(name)),
        lit(False),
    )


def _match_regions_by_name(names: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Return the distinct `_name` values that match exactly one lookup entry, with that entry's code and name."""
    entry = F.min(struct("region_code", "region")).alias("_entry")
    keyed = (
        region_lookup.withColumn("key", name_key(col("region")))
        .groupBy("key")
        .agg(entry, row_count("n_entries"))
    )
    matched = names.withColumn("key", name_key(col("_name"))).join(
        keyed.filter("n_entries = 1"), "key"
    )
    return matched.select("_name", "_entry")


def repair_regions(readings: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Standardize region names by code, and fill in the code and canonical name by name where the code is null.

    Adds `status`: 'unchanged', 'renamed', 'code_filled' or 'unresolved'. A row is unresolved and left as is when its
    code is not in the lookup, or its name matches zero or multiple entries. Non-null codes and all other columns are
    preserved. Only distinct names are normalized, and the readings are not shuffled as long as both lookups can be
    broadcast.
    """
    code, name = col("region_code"), col("region")
    code_lookup = lookup_table(
        region_lookup.select(code.alias("_code"), name.alias("_listed"))
    )
    names_without_code = (
        readings.filter(code.isNull() & name.isNotNull())
        .select(name.alias("_name"))
        .distinct()
    )
    name_lookup = lookup_table(
        _match_regions_by_name(names_without_code, region_lookup)
    )
    joined = readings.join(code_lookup, code == col("_code"), "left")
    joined = joined.join(name_lookup, code.isNull() & (name == col("_name")), "left")

    status = (
        when(col("_entry").isNotNull(), "code_filled")
        .when(col("_listed").isNull(), "unresolved")
        .when(col("_listed") == name, "unchanged")
        .otherwise("renamed")
    )
    repaired_columns = {
        "region_code": coalesce(code, "_entry.region_code"),
        "region": coalesce("_listed", "_entry.region", name),
        "status": status,
    }
    return joined.withColumns(repaired_columns).drop(
        *code_lookup.columns, *name_lookup.columns
    )
