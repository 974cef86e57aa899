"""Restore archived lines to delimited files, so past deliveries can be reloaded or replayed as a stream.

Each archived file is split into one or more parts, each starting with the file's header. This lets many tasks
write and read a single large file in parallel.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lpad,
    pmod,
    sha1,
    struct,
    substring_index,
    when,
)

from gridflow.functions.fields import SEPARATOR
from gridflow.operators.lines import header_lines, record_lines
from gridflow.sources.delimited import BLANK_LINE_PATTERN, FileOrder
from gridflow.workspace import lookup_table

LINES_PER_PART = 200_000

# Read options for restored files, where a carriage return is line content rather than a line terminator.
RESTORED_READ_OPTIONS = {"lineSep": "\n"}

# Part folders are named with the zero-padded part number and the SHA-1 of the file name, so any name length fits.
_PADDING_WIDTH = 15


def _part_folder() -> Column:
    return substring_index(substring_index("file_path", "/", -2), "/", 1)


def make_file_name_resolver(lines: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds the archived `file_name` to a batch or stream of restored parts, by `file_path`."""
    name_lookup = lookup_table(
        lines.select("file_name").distinct().withColumn("_name_hash", sha1("file_name"))
    )
    join_condition = substring_index(_part_folder(), "-", -1) == col("_name_hash")
    return lambda restored_df: restored_df.join(
        name_lookup, join_condition, "left"
    ).drop("_name_hash")


def make_archive_file_order(lines: DataFrame) -> FileOrder:
    """Return a `FileOrder` that sorts restored parts by archived file name, then by part number."""
    add_file_name = make_file_name_resolver(lines)
    return lambda parts: add_file_name(parts).withColumn(
        "file_key", struct("file_name", _part_folder().alias("part"))
    )


def restore_files(
    lines: DataFrame,
    folder: str,
    deliveries: int = 1,
    lines_per_part: int = LINES_PER_PART,
    verbatim: bool = False,
) -> None:
    """Write archived records to a new `folder`, partitioned as `delivery=N/part=N-HASH`.

    Parts are hash-distributed across `deliveries` folders. Unless `verbatim` is set, a separator is appended to
    blank lines that Spark's readers would otherwise skip. This preserves the line without adding a field value.
    """
    part_number = expr(f"greatest(line_no, 0) div {lines_per_part}")
    records = record_lines(lines).withColumns(
        {"part": part_number, "is_record": lit(True)}
    )
    headers = (
        lines.select("file_name", part_number.alias("part"))
        .distinct()
        .join(header_lines(lines), "file_name", "left")
        .fillna("", "line")
        .withColumn("is_record", lit(False))
    )
    line = col("line")
    output_line = (
        line
        if verbatim
        else when(
            line.rlike(BLANK_LINE_PATTERN), concat(line, lit(SEPARATOR))
        ).otherwise(line)
    )
    partition_cols = {
        "delivery": pmod(F.hash("file_name", "part"), lit(deliveries)),
        "part": concat_ws(
            "-",
            lpad(col("part").cast("string"), _PADDING_WIDTH, "0"),
            sha1("file_name"),
        ),
    }
    (
        records.unionByName(headers)
        .repartition("file_name", "part")
        .withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, "is_record", "line_no")
        .select(*partition_cols, output_line.alias("line"))
        .write.partitionBy(*partition_cols)
        .text(folder)
    )
