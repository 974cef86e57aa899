"""Strict loading that writes valid records to one table and quarantines rejected lines in another."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gridflow.operators.lines import validate_records
from gridflow.schema import FILE_TYPES, to_ddl
from gridflow.sources.files import Listing
from gridflow.workspace import overwrite_partitioned_table

_LINEAGE_SCHEMA = "file_name string, line_no bigint"


@dataclass(frozen=True)
class QuarantineLoader:
    """Loads records into the `status=accepted` and `status=rejected` partitions of a folder.

    A single job parses each line once and writes both partitions, so together they always hold exactly the records
    of one run.
    """

    spark: SparkSession
    folder: str

    def write(self, lines: DataFrame) -> None:
        """Validate and write the records in `lines`, overwriting any previous load."""
        is_rejected = col("reason").isNotNull()
        validated_df = validate_records(lines).withColumns(
            {
                "line": when(is_rejected, col("line")),
                "status": when(is_rejected, "rejected").otherwise("accepted"),
            }
        )
        overwrite_partitioned_table(validated_df, self.folder, "status")

    def accepted(self) -> DataFrame:
        """Return the valid, typed records with their source file name and line number."""
        return self._read("accepted", f"{_LINEAGE_SCHEMA}, {to_ddl(FILE_TYPES)}")

    def rejected(self) -> DataFrame:
        """Return the quarantined raw lines with their source file name, line number and rejection reason."""
        return self._read("rejected", f"{_LINEAGE_SCHEMA}, reason string, line string")

    def _read(self, status: str, schema: str) -> DataFrame:
        partitions = Listing(self.spark, self.folder, f"status={status}")
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}" for name in partitions)
        )
