"""Yearly history files built from the feed, in the format the model training job expects."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from gridflow.operators.features import union_readings, to_numeric_table
from gridflow.operators.observed import ObservedCounts
from gridflow.operators.resampling import resample_half_hourly
from gridflow.schema import FIELDS, FILE_TYPES, MEASURES, YEARLY_PLACEHOLDER_HEADER
from gridflow.sources import files
from gridflow.sources.delimited import read_with_inferred_schema, write_delimited
from gridflow.sources.outputs import OutputFolder

_YEAR_COL = "source_year"
_REPORT_FILE = "_report.json"


@dataclass(frozen=True)
class ResamplingReport:
    """Row counts for a resampling run. The first three counts sum to the number of input rows."""

    n_unplaced: int
    n_superseded: int
    n_current: int
    n_half_hours: int

    def __str__(self) -> str:
        return (
            f"{self.n_half_hours} half hours from {self.n_current} current readings; {self.n_superseded} rows were "
            f"superseded and {self.n_unplaced} lack a region or a valid time"
        )


def _format_plain_decimal(number: Column) -> Column:
    """Format a double at full precision without scientific notation, which is not parsed as numeric in text fields."""
    text = number.cast("string")
    fixed_point = format_string("%.340f", number)
    return when(
        text.contains("E"), regexp_replace(fixed_point, r"\.?0+\z", "")
    ).otherwise(text)


def _to_history_schema(half_hourly_df: DataFrame) -> DataFrame:
    """Project to the 30 history fields plus the year, replacing line breaks so that the files stay splittable."""
    string_measures = {
        name: _format_plain_decimal(col(name))
        for name in MEASURES
        if FILE_TYPES[name] == "string"
    }
    metadata_cols = {
        "region": regexp_replace("region", r"[\r\n]+", " "),
        "nature": lit("half-hour mean"),
        "date_time_raw": format_string("%sT%s:00", "reading_date", "reading_time"),
        "trailing_empty": lit(None).cast("string"),
        _YEAR_COL: substring("reading_date", 1, 4).cast("int"),
    }
    history = half_hourly_df.withColumns(string_measures | metadata_cols).select(
        *FIELDS, _YEAR_COL
    )
    return history.withColumnRenamed("trailing_empty", YEARLY_PLACEHOLDER_HEADER)


@dataclass(frozen=True)
class YearlyFiles:
    """A folder of delimited files partitioned by `source_year`, plus a report of the run that wrote them."""

    spark: SparkSession
    folder: str

    def replace(self, downloads: Sequence[DataFrame]) -> ResamplingReport:
        """Write `resample_half_hourly(downloads)`, replacing all years and the report together or not at all."""
        is_valid = col("region_code").isNotNull()
        counts = ObservedCounts(
            resample_half_hourly(downloads),
            n_unplaced=F.sum(when(~is_valid, col("n_rows"))),
            n_superseded=F.sum(when(is_valid, col("n_rows") - col("n_readings"))),
            n_current=F.sum(when(is_valid, col("n_readings"))),
            n_half_hours=count("region_code"),
        )
        with OutputFolder(
            self.spark, self.folder, f"{_YEAR_COL}="
        ).draft() as staging_dir:
            write_delimited(
                _to_history_schema(counts.rows.filter(is_valid)), staging_dir, _YEAR_COL
            )
            report = ResamplingReport(**counts.values())
            files.write_bytes(
                self.spark,
                f"{staging_dir}/{_REPORT_FILE}",
                json.dumps(asdict(report)).encode(),
            )
        return report

    def report(self) -> ResamplingReport:
        return ResamplingReport(
            **json.loads(files.read_text(self.spark, f"{self.folder}/{_REPORT_FILE}"))
        )

    def read(self) -> DataFrame:
        """Read the files as the training job does, returning `source_year`, `region_code`, `ts` and the measures."""
        history = union_readings(
            [read_with_inferred_schema(self.spark, self.folder, with_path=True)]
        )
        year = (
            regexp_extract("file_path", rf"/{_YEAR_COL}=(\d+)/[^/]+\z", 1)
            .cast("int")
            .alias(_YEAR_COL)
        )
        numeric_df = to_numeric_table(
            history, keep=[year, col("region_code").cast("bigint").alias("code"), "ts"]
        )
        return numeric_df.select(
            _YEAR_COL, col("code").alias("region_code"), "ts", *MEASURES
        )
