"""Convert historical readings into a numeric table with missing values imputed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from gridflow.operators.completeness import (
    observe_nulls,
    require_fillable,
    require_no_nulls,
)
from gridflow.operators.features import fill_nulls, to_numeric_table
from gridflow.operators.medians import collect_medians
from gridflow.operators.sampling import (
    draw_rows,
    holdout_split_label,
    split_by_listed_times,
)
from gridflow.schema import FEATURES, LABEL, NUMERIC_COLUMNS
from gridflow.sources.outputs import OutputFolder
from gridflow.workspace import create_local_dataframe, materialize, store

N_SCORINGS = "n_scorings"

_IMPUTATION_REPORT_SCHEMA = (
    "column_name string, median double, n_missing_before bigint, n_missing_after bigint"
)

# Timestamps to hold out: a DataFrame with a `ts` column, a number of rows to sample, or None for a 20% hash split.
Holdout = DataFrame | int | None


@dataclass(frozen=True)
class PreparedHistory:
    """Rows with no missing values in the label or `features`, and the medians used to impute them."""

    rows: DataFrame
    medians: dict[str, float]
    features: tuple[str, ...]


def prepare(
    readings: DataFrame,
    keep: Sequence[Column | str] = (),
    features: Sequence[str] = FEATURES,
    skip_empty: bool = False,
    held_out: Holdout = None,
) -> PreparedHistory:
    """Impute the label and features with their medians over all rows, and add `ts`, `split` and the `keep` columns.

    The readings are parsed once and materialized, since medians, means, training and scoring each need a pass. With an
    explicit or sampled holdout, `n_scorings` counts how often a row's timestamp occurs in it, and is 1 for training
    rows. An all-null column raises `IncompleteTableError`. With `skip_empty`, an all-null feature is dropped instead.
    """
    excluded_features = [name for name in FEATURES if name not in features]
    split_cols = [holdout_split_label()] if held_out is None else []
    df = materialize(
        to_numeric_table(readings, keep=["ts", *split_cols, *keep]).drop(
            *excluded_features
        ),
        "prepared",
    )
    medians = collect_medians(df, [LABEL, *features])
    if skip_empty:
        medians = {
            name: median
            for name, median in medians.items()
            if median is not None or name == LABEL
        }
    require_fillable(medians)
    if held_out is not None:
        holdout_df = (
            held_out
            if isinstance(held_out, DataFrame)
            else draw_rows(df.select("ts"), held_out)
        )
        df = split_by_listed_times(df, holdout_df, count_as=N_SCORINGS)
    empty_features = [name for name in features if name not in medians]
    used_features = tuple(name for name in features if name in medians)
    return PreparedHistory(
        fill_nulls(df.drop(*empty_features), medians), medians, used_features
    )


def write_prepared(readings: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the imputed table to `folder`/table and an imputation report to `folder`/medians, and return both.

    The report lists each column's median and its null counts before and after imputation, both observed during the
    write. If any nulls remain, `IncompleteTableError` is raised and any existing table is left unchanged.
    """
    spark = readings.sparkSession
    numeric_df = to_numeric_table(readings)
    medians = collect_medians(numeric_df, NUMERIC_COLUMNS)
    require_fillable(medians)
    observed_before = observe_nulls(numeric_df, NUMERIC_COLUMNS)
    observed_after = observe_nulls(
        fill_nulls(observed_before.rows, medians), NUMERIC_COLUMNS
    )
    with OutputFolder(spark, folder, "table", "medians").draft() as staging_dir:
        store(observed_after.rows, f"{staging_dir}/table")
        nulls_before = observed_before.values()
        nulls_after = observed_after.values()
        require_no_nulls(nulls_after)
        report_rows = [
            (name, medians[name], nulls_before[name], nulls_after[name])
            for name in NUMERIC_COLUMNS
        ]
        store(
            create_local_dataframe(
                spark, report_rows, _IMPUTATION_REPORT_SCHEMA
            ).coalesce(1),
            f"{staging_dir}/medians",
        )
    imputed_df = spark.read.schema(numeric_df.schema).parquet(f"{folder}/table")
    return imputed_df, spark.read.schema(_IMPUTATION_REPORT_SCHEMA).parquet(
        f"{folder}/medians"
    )


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with `n_rows` and the mean of each column, aliased to the column's name."""
    return df.agg(
        count("*").alias("n_rows"),
        *(expr(f"avg({name}) AS {name}") for name in columns),
    )
