"""Read and write semicolon-delimited UTF-8 files with a header line."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from gridflow.functions.fields import SEPARATOR, split_fields
from gridflow.operators.features import cast_field_types
from gridflow.operators.lines import (
    infer_common_types,
    deduplicate_header_names,
    parse_fields_by_header,
    parse_fields_by_position,
    parse_header_names,
)
from gridflow.operators.ranking import add_cumulative_offsets
from gridflow.schema import HEADER_TO_COLUMN, FIELDS, FILE_TYPES, HEADERS
from gridflow.sources.arrivals import FilePolicy
from gridflow.sources.outputs import OutputFolder
from gridflow.workspace import (
    batched_listing,
    checkpoint,
    lookup_table,
    session_settings,
    store,
)

_CSV_DIALECT = {
    "sep": SEPARATOR,
    "header": True,
    # Quotes inside quoted fields are escaped by doubling. If unset, the second option makes NUL an escape character.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Files with quoted line breaks are not splittable, so cap their size.
    "maxRecordsPerFile": 250_000,
}

# Read options for `write_delimited` output, where quoted fields may contain line breaks. Source files are read
# line by line instead, so they stay splittable and an unbalanced quote cannot corrupt subsequent records.
ROUND_TRIP_READ_OPTIONS = {"multiLine": True, "lineSep": "\n"}

# Read whole lines with the CSV source, since Spark's text source cannot skip each file's header by position. Input is
# split on line feeds before parsing, so using "\n" as the delimiter, quote and escape leaves no special characters.
_LINE_READ_OPTIONS = {
    "header": True,
    "sep": "\n",
    "quote": "\n",
    "escape": "\n",
    "recursiveFileLookup": True,
}
# Multiline records can only be parsed by the CSV parser, which fails on records with more than `maxColumns` fields.
_PARSE_OPTIONS = {**_CSV_DIALECT, "maxColumns": 1 << 18, "recursiveFileLookup": True}
# Spark's readers skip lines containing only spaces and control characters, including before the header.
BLANK_LINE_PATTERN = r"\A[\x00-\x20]*+\z"

Reader = DataFrameReader | DataStreamReader

LINEAGE_COLUMNS = ("file_path", "split_start")

# A transform that adds `file_key`, the sort key for files, to a DataFrame with a `file_path` column.
FileOrder = Callable[[DataFrame], DataFrame]


def in_path_order(files: DataFrame) -> DataFrame:
    return files.withColumn("file_key", col("file_path"))


def _build_file_schema(types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{HEADERS.get(name, name)}` {data_type}" for name, data_type in types.items()
    )


def _lineage_exprs() -> list[Column]:
    return [
        col("_metadata.file_path"),
        col("_metadata.file_block_start").alias("split_start"),
    ]


def decode_file_path(file_path: Column) -> Column:
    """Decode the percent-encoded `file_path` of a file scan."""
    return url_decode(replace(file_path, lit("+"), lit("%2B")))


def read_lines(reader: Reader, path: str, **options) -> DataFrame:
    """Read a file, folder or glob as `LINEAGE_COLUMNS` plus `line`, including header and blank lines."""
    lines = reader.options(**{"recursiveFileLookup": True, **options}).text(path)
    return lines.select(*_lineage_exprs(), col("value").alias("line"))


def _read_record_lines(reader: Reader, path: str, **options) -> DataFrame:
    return (
        reader.schema("line string")
        .options(**{**_LINE_READ_OPTIONS, **options})
        .csv(path)
        .select(*_lineage_exprs(), "*")
    )


def _read_text_fields(
    spark: SparkSession, reader: Reader, path: str, **options
) -> DataFrame:
    """Read all fields as strings. The CSV parser limits the field count, so use it only if an option requires it."""
    with batched_listing(spark):
        if options.get("multiLine") or not options.get("enforceSchema", True):
            csv_reader = reader.schema(
                _build_file_schema(dict.fromkeys(FIELDS, "string"))
            ).options(**{**_PARSE_OPTIONS, **options})
            return (
                csv_reader.csv(path)
                .select(*_lineage_exprs(), "*")
                .toDF(*LINEAGE_COLUMNS, *FIELDS)
            )
        return parse_fields_by_position(
            _read_record_lines(reader, path, **options), keep=LINEAGE_COLUMNS
        )


def read_raw(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the records in a file, folder or glob as `LINEAGE_COLUMNS` plus the 30 fields as strings.

    Fields are mapped by position. Short lines are padded with nulls, extra fields are dropped and empty fields are null.
    A line may contain any character and any number of fields.
    Pass `enforceSchema=False` to fail on a file whose header does not match the expected schema.
    """
    return _read_text_fields(spark, spark.read, path, **options)


def stream_readings(
    spark: SparkSession, path: str, policy: FilePolicy = FilePolicy(), **options
) -> DataFrame:
    """Stream typed records from files as they arrive under `path`. Each file is read once and parsed as in `read_raw`."""
    return cast_field_types(
        _read_text_fields(
            spark, spark.readStream, path, **{**policy.options(), **options}
        )
    )


def _read_file_headers(spark: SparkSession, path: str, **options) -> DataFrame:
    """Return one row per file, with its path as `file_name` and its header columns as `names`."""
    lines = (
        read_lines(spark.read, path, **options)
        .filter("split_start = 0")
        .filter(~col("line").rlike(BLANK_LINE_PATTERN))
    )
    indexed_lines = lines.withColumn("place", monotonically_increasing_id())
    first_lines = indexed_lines.groupBy(col("file_path").alias("file_name")).agg(
        min_by("line", "place").alias("line")
    )
    return checkpoint(
        deduplicate_header_names(
            first_lines.select(
                "file_name", parse_header_names(col("line")).alias("names")
            )
        )
    )


def _read_split_records(
    spark: SparkSession, path: str, headers: DataFrame, **options
) -> DataFrame:
    """Return one row per record, with its file path as `file_name` and its fields as the `parts` array."""
    if not options.get("multiLine"):
        lines = _read_record_lines(spark.read, path, **options)
        return lines.select(
            col("file_path").alias("file_name"),
            split_fields(col("line")).alias("parts"),
        )
    field_cols = [
        f"field{i}" for i in range(headers.agg(F.max(size("names"))).first()[0] or 1)
    ]
    csv_reader = spark.read.schema(
        _build_file_schema(dict.fromkeys(field_cols, "string"))
    ).options(**{**_PARSE_OPTIONS, **options})
    return csv_reader.csv(path).select(
        col("_metadata.file_path").alias("file_name"), array(field_cols).alias("parts")
    )


def read_with_inferred_schema(
    spark: SparkSession,
    path: str,
    missing: Sequence[str] = ("NA",),
    with_path: bool = False,
    **options,
) -> DataFrame:
    """Read a file, folder or glob using each file's own header, inferring numeric types from all values.

    Columns are matched by header name and are null for files that lack them. Empty fields and values in `missing`
    become null, and fields beyond the header are dropped. Each column gets the narrowest of int, bigint, double and
    string that fits its values across all files. Known string fields stay strings, and a known field with no values
    falls back to its declared type. `with_path` adds each record's `file_path` as the first column.
    """
    with batched_listing(spark):
        headers = _read_file_headers(spark, path, **options)
        records = _read_split_records(spark, path, headers, **options)
    inferred_types = infer_common_types(headers, records, missing)
    header_by_col = {f"field{i}": header for i, header in enumerate(inferred_types)}

    def cast_field(field_col: str, header: str) -> Column:
        name = HEADER_TO_COLUMN.get(header, header)
        declared_type = FILE_TYPES.get(name)
        data_type = (
            "string"
            if declared_type == "string"
            else inferred_types[header] or declared_type or "string"
        )
        return when(
            ~col(field_col).isin("", *missing), col(field_col).cast(data_type)
        ).alias(name)

    path_cols = [col("file_name").alias("file_path")] if with_path else []
    return parse_fields_by_header(headers, records, header_by_col).select(
        *path_cols, *(cast_field(*item) for item in header_by_col.items())
    )


def _build_writer(
    df: DataFrame, partition_by: str | None, **options
) -> DataFrameWriter:
    writer = df.toDF(*(HEADERS.get(name, name) for name in df.columns)).write.options(
        **{**_WRITE_OPTIONS, **options}
    )
    return writer.partitionBy(partition_by) if partition_by else writer


def write_delimited(
    df: DataFrame, folder: str, partition_by: str | None = None, **options
) -> None:
    """Write `df` with the source headers. Strings are preserved exactly, except that empty strings become null.

    Existing output is replaced only once the new output is complete, and is left intact if the write fails.
    """
    with OutputFolder(
        df.sparkSession, folder, f"{partition_by}=" if partition_by else "part-"
    ).writing() as write_dir:
        _build_writer(df, partition_by, **options).mode("append").csv(write_dir)


def overwrite_partitions(df: DataFrame, folder: str, partition_by: str) -> None:
    """Write like `write_delimited`, but with dynamic partition overwrite: partitions not in `df` are left untouched."""
    _build_writer(df, partition_by, partitionOverwriteMode="dynamic").mode(
        "overwrite"
    ).csv(folder)


def read_delimited(
    spark: SparkSession, folder: str, types: Mapping[str, str], **options
) -> DataFrame:
    """Read `write_delimited` output as the columns in `types`, followed by any partition columns."""
    with batched_listing(spark):
        df = (
            spark.read.schema(_build_file_schema(types))
            .options(**{**_CSV_DIALECT, **ROUND_TRIP_READ_OPTIONS, **options})
            .csv(folder)
        )
    return df.toDF(*types, *df.columns[len(types) :])


@contextmanager
def stable_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits identical across all scans in the block, even if executors are added or removed."""
    conf_key = "spark.sql.files.minPartitionNum"
    with session_settings(
        spark,
        {
            conf_key: spark.conf.get(conf_key, None)
            or spark.sparkContext.defaultParallelism
        },
    ):
        yield


def add_scan_row_numbers(
    records: DataFrame,
    output_col: str,
    file_order: FileOrder = in_path_order,
    per_file: bool = False,
) -> DataFrame:
    """Add 0-based row numbers to a file scan without shuffling its rows, across files in `file_order` or `per_file`.

    The first scan counts the rows in each split, and the second applies each split's offset. Call this function and
    consume its result inside `stable_splits`.
    """
    indexed_df = records.withColumn("_scanned", monotonically_increasing_id())
    splits = indexed_df.groupBy(*LINEAGE_COLUMNS).agg(
        F.min("_scanned").alias("_first"), count("*").alias("_size")
    )
    if per_file:
        file_window = Window.partitionBy("file_path").orderBy("split_start")
        splits = splits.withColumn(
            "_before", F.sum("_size").over(file_window) - col("_size")
        )
    else:
        splits = add_cumulative_offsets(
            checkpoint(file_order(splits)),
            ["file_key", *LINEAGE_COLUMNS],
            "_size",
            "_before",
        )
    offsets = lookup_table(
        splits.select(
            *LINEAGE_COLUMNS, (col("_before") - col("_first")).alias("_shift")
        )
    )
    row_number = col("_scanned") + col("_shift")
    return indexed_df.join(offsets, list(LINEAGE_COLUMNS)).select(
        *records.columns, row_number.alias(output_col)
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert `read_lines` output to `file_name`, 1-based `line_no` and `line`. Use inside `stable_splits`."""
    numbered_df = add_scan_row_numbers(lines, "index", per_file=True)
    line_no = col("index") + 1
    return numbered_df.select(
        decode_file_path(col("file_path")).alias("file_name"),
        line_no.alias("line_no"),
        "line",
    )


def archive_files(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Archive the lines of source files as a table of `file_name`, `line_no` and `line`, and return it."""
    with stable_splits(spark):
        return store(add_line_numbers(read_lines(spark.read, path)), folder)
