"""Exact-size sampling, and train/test splits that keep all rows with the same timestamp in the same split."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    md5,
    sequence,
    struct,
    to_json,
    when,
)

from gridflow.operators.ranking import LOSSLESS_JSON_OPTIONS, Ranking
from gridflow.operators.rollups import row_count
from gridflow.workspace import checkpoint

TRAIN, TEST = "train", "test"
SEED = 42
DEFAULT_SAMPLE_SIZE = 126_000

_COPIES_PER_BLOCK = 1 << 16


def _seeded_hash(seed: int, *columns: Column) -> Column:
    return md5(concat(lit(f"{seed}:"), *columns))


def _hash_threshold(fraction: float) -> str:
    """Return a string threshold that approximately `fraction` of all hex hashes sort below."""
    return f"{int(fraction * 16**8):08x}" if fraction < 1 else "g"


def _validate_sample_size(n: int, n_rows: int) -> None:
    if not 0 <= n <= n_rows:
        raise ValueError(f"Cannot draw {n} of {n_rows} rows without replacement")


def sample_by_id(
    rows: DataFrame, n: int, id_column: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Sample exactly `n` rows by hashing a unique ID, so the result is independent of partitioning and row order."""
    ranking = Ranking(
        rows, [_seeded_hash(seed, col(id_column).cast("string")), id_column]
    )
    _validate_sample_size(n, ranking.n_rows)
    return rows.filter(ranking.among_first(n))


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Repeat each `row` `n_copies` times, adding a 1-based `copy` index.

    Copies beyond the first block are generated in blocks repartitioned across all tasks, so a heavily duplicated row
    does not cause skew.
    """
    block_start = explode(
        sequence(lit(_COPIES_PER_BLOCK + 1), "n_copies", lit(_COPIES_PER_BLOCK))
    )
    overflow = row_counts.filter(col("n_copies") > _COPIES_PER_BLOCK).withColumn(
        "first", block_start
    )
    n_partitions = int(row_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = row_counts.withColumn("first", lit(1).cast("bigint")).union(
        overflow.repartition(n_partitions, "row", "first")
    )
    block_end = least("n_copies", col("first") + _COPIES_PER_BLOCK - 1)
    return blocks.select("row", explode(sequence("first", block_end)).alias("copy"))


def draw_rows(rows: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `n` rows uniformly without replacement, without requiring an ID column.

    Each row is hashed on its values and its index among duplicates, and the `n` lowest hashes are selected. The sample
    therefore depends only on the data and the seed, not on partitioning or task retries, and a larger sample contains
    every smaller one. Candidates are prefiltered by a hash threshold with a margin of ten standard deviations. The
    threshold is doubled whenever too few rows pass.
    """
    row_counts = checkpoint(
        rows.select(struct("*").alias("row")).groupBy("row").agg(row_count("n_copies"))
    )
    n_rows = row_counts.agg(F.sum("n_copies")).first()[0] or 0
    _validate_sample_size(n, n_rows)
    row_json = to_json("row", {**LOSSLESS_JSON_OPTIONS, "timeZone": "UTC"})
    row_hash = _seeded_hash(seed, col("copy").cast("string"), lit(":"), row_json)
    hashed_rows = _explode_copies(row_counts).select("row", row_hash.alias("ticket"))
    fraction = (n + 10 * math.sqrt(n) + 10) / max(n_rows, 1)
    while True:
        candidates = checkpoint(
            hashed_rows.filter(col("ticket") < _hash_threshold(fraction))
        )
        ranking = Ranking(candidates, ["ticket"])
        if ranking.n_rows >= n:
            return candidates.filter(ranking.among_first(n)).select("row.*")
        fraction *= 2


def holdout_split_label(test_share: float = 0.2, seed: int = SEED) -> Column:
    """Return the `split` column: 'test' for about `test_share` of valid timestamps, otherwise 'train'. Requires `ts`.

    The label depends only on the row's own date and time, so adding or removing rows never reassigns other rows.
    """
    if not 0 <= test_share < 1:
        raise ValueError("test_share must be at least 0 and below 1")
    is_test = _seeded_hash(
        seed, col("reading_date"), lit(" "), col("reading_time")
    ) < _hash_threshold(test_share)
    return when(col("ts").isNotNull() & is_test, TEST).otherwise(TRAIN).alias("split")


def split_by_sampled_times(rows: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample `n` rows and assign their timestamps to the test split. Return one row per `ts`, including null.

    `n_selected` is the number of rows a timestamp contributes to its split when each sampled row is joined back on
    `ts`. With many regions per timestamp, this leaves far less training data than the sample size suggests.
    """
    times = rows.select("ts")
    flagged = times.withColumn("drawn", lit(False)).union(
        draw_rows(times, n, seed).withColumn("drawn", lit(True))
    )
    counts = flagged.groupBy("ts").agg(
        count_if(~col("drawn")).alias("n_rows"), count_if("drawn").alias("n_drawn")
    )
    return counts.withColumns(
        {
            "split": when(col("n_drawn") > 0, TEST).otherwise(TRAIN),
            "n_selected": col("n_rows") * greatest("n_drawn", lit(1)),
        }
    )


def split_by_listed_times(
    rows: DataFrame, listed_times: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Add `split`: 'test' for rows whose `ts` is in `listed_times` (null-safe match), otherwise 'train'.

    If set, `count_as` names an extra column holding the number of times the row's `ts` is listed, or 1 for train rows.
    """
    time_counts = listed_times.groupBy(col("ts").alias("_listed")).agg(
        row_count("_n_listed")
    )
    new_columns = {"split": when(col("_n_listed").isNull(), TRAIN).otherwise(TEST)}
    if count_as:
        new_columns[count_as] = coalesce("_n_listed", lit(1))
    joined = rows.join(time_counts, col("ts").eqNullSafe(col("_listed")), "left")
    return joined.withColumns(new_columns).drop("_listed", "_n_listed")


def filter_by_listed_times(
    rows: DataFrame, listed_times: DataFrame, repeat: bool = True
) -> DataFrame:
    """Keep rows whose `ts` is in `listed_times` (null-safe match), adding its occurrence count as `n_listed`.

    If `repeat` is true, each row is returned `n_listed` times.
    """
    time_counts = listed_times.groupBy(col("ts").alias("_listed")).agg(
        row_count("n_listed")
    )
    matched = rows.join(time_counts, col("ts").eqNullSafe(col("_listed"))).drop(
        "_listed"
    )
    if not repeat:
        return matched
    return matched.withColumn("_copy", explode(sequence(lit(1), "n_listed"))).drop(
        "_copy"
    )


def find_unlisted_times(rows: DataFrame, listed_times: DataFrame) -> DataFrame:
    """Return each distinct `ts` that is not in `listed_times` (null-safe match), with its row count."""
    flagged = rows.select("ts", lit(False).alias("listed")).union(
        listed_times.select("ts", lit(True))
    )
    counts = flagged.groupBy("ts").agg(row_count(), bool_or("listed").alias("listed"))
    return counts.filter(~col("listed")).drop("listed")
