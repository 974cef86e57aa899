"""Command-line entry points for delimited files and the built-in jobs: `python -m gridflow COMMAND --help`."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gridflow import plans
from gridflow.model import forecast, preparation, training
from gridflow.model.deep_forest import DeepForest, DeepSettings
from gridflow.model.forest import ForestSettings
from gridflow.model.store import ModelStore
from gridflow.operators import lines, regions
from gridflow.operators.sampling import DEFAULT_SAMPLE_SIZE
from gridflow.plans.exports import summarize_feed_export, summarize_raw_export
from gridflow.sources.arrivals import FilePolicy
from gridflow.sources.chunks import CHUNK_ROWS, ResumableExport, export_records
from gridflow.sources.delimited import (
    ROUND_TRIP_READ_OPTIONS,
    archive_files,
    read_raw,
    stream_readings,
)
from gridflow.sources.ingest import FileIngest
from gridflow.sources.outputs import OutputFolder
from gridflow.sources.quarantine import QuarantineLoader
from gridflow.sources.stored import RETAINED_VERSIONS
from gridflow.sources.tables import read_history_files
from gridflow.sources.yearly import YearlyFiles
from gridflow.streaming.intake import FILES_PER_BATCH, FileIntake
from gridflow.streaming.monitor import RollupMonitor, SeparateRollups
from gridflow.streaming.supervision import BatchLog, supervise_queries
from gridflow.workspace import (
    batched_listing,
    create_local_dataframe,
    scratch_folder,
    store,
)

Arguments = argparse.Namespace


def export(spark: SparkSession, args: Arguments) -> None:
    """Split delimited files into numbered chunk directories, replacing any previous export."""
    export_records(
        read_raw(spark, args.input),
        args.output,
        args.chunk_rows,
        distinct=args.distinct,
    )
    report_df = summarize_raw_export(spark, args.output)
    n_records, n_chunks = report_df.agg(F.sum("n_rows"), count("*")).first()
    print(f"{n_records or 0} records in {n_chunks} chunks")
    report_df.orderBy("chunk_id").show()


def export_table(spark: SparkSession, args: Arguments) -> None:
    """Export a Parquet table of readings in row_id order, or resume an interrupted export in the output directory."""
    n_written = ResumableExport(spark, args.output, args.chunk_rows).run(
        spark.read.parquet(args.input)
    )
    print(f"{n_written} chunks written")
    summarize_feed_export(spark, args.output).orderBy("chunk_id").show()


def restore(spark: SparkSession, args: Arguments) -> None:
    """Roll a directory back to the output that the last run replaced. Running this again undoes the rollback."""
    OutputFolder(spark, args.output).restore()


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Stream a directory of delimited files, publish the four rollups after every batch, and log each batch's input."""
    max_age = None if args.max_age is None else timedelta(days=args.max_age)
    policy = FilePolicy(max_age, args.archive, args.files_per_batch)
    readings_df = stream_readings(
        spark, args.input, policy, **(ROUND_TRIP_READ_OPTIONS if args.multiline else {})
    )
    trigger = (
        {"availableNow": True}
        if args.until_idle
        else {"processingTime": f"{args.every} seconds"}
    )
    rollups = (SeparateRollups if args.separate else RollupMonitor)(
        spark, args.output, echo=True, kept=args.keep
    )
    batch_log = BatchLog(spark, f"{args.output}/batches")
    with batched_listing(spark):
        supervise_queries(
            spark, lambda: rollups.watch(readings_df, **trigger), print, batch_log.add
        )


def intake(spark: SparkSession, args: Arguments) -> None:
    """Load all delimited files currently in a directory, regardless of age, and move them to an archive."""
    loader = FileIntake(spark, args.input, args.output, args.archive)
    previous_version = loader.batches.last_version()
    loader.run(args.files_per_batch)
    if loader.batches.last_version() == previous_version:
        print("No new files")
    else:
        loader.batches.read_all().filter(col("version") > previous_version).orderBy(
            "version"
        ).show()


def repair(spark: SparkSession, args: Arguments) -> None:
    """Build a region lookup table from a Parquet table of readings, repair the readings with it, and write both."""
    readings_df = spark.read.parquet(args.input)
    region_names_df = spark.read.schema("region_code bigint, region string").parquet(
        args.input, *args.names_from
    )
    lookup_df = store(
        regions.build_region_lookup(region_names_df), f"{args.output}/directory"
    )
    store(
        regions.repair_regions(readings_df, lookup_df), f"{args.output}/readings"
    ).groupBy("status").count().show()


def resample(spark: SparkSession, args: Arguments) -> None:
    """Resample Parquet downloads of the feed into yearly files of half-hourly readings for `prepare` and `train`."""
    print(
        YearlyFiles(spark, args.output).replace(
            [spark.read.parquet(path) for path in args.downloads]
        )
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Archive delimited files, check their headers and types, and load them strictly, quarantining invalid records."""
    lines_df = archive_files(spark, args.input, f"{args.output}/lines")
    headers_df = store(lines.check_headers(lines_df), f"{args.output}/headers")
    store(lines.infer_column_types(lines_df), f"{args.output}/column_types")
    if args.by_header:
        store(lines.load_by_header(lines_df), f"{args.output}/by_header")
    loader = QuarantineLoader(spark, f"{args.output}/records")
    loader.write(lines_df)
    headers_df.groupBy("status").agg(
        count("*").alias("n_files"), F.sum("n_records").alias("n_records")
    ).show()
    loader.rejected().groupBy("reason").count().show()


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Incrementally ingest new delimited files into tables of current readings, daily totals and rejected lines."""
    file_ingest = FileIngest(spark, args.output)
    with scratch_folder(spark, "lines") as scratch_dir:
        file_ingest.take_in(archive_files(spark, args.input, scratch_dir))
    file_ingest.account().orderBy("file_name").show()


def prepare(spark: SparkSession, args: Arguments) -> None:
    """Write yearly histories as one imputed numeric table, along with its medians and missing-value counts."""
    _, report_df = preparation.write_prepared(
        read_history_files(spark, args.years), args.output
    )
    report_df.show(100)


def _resolve_holdout(spark: SparkSession, args: Arguments) -> preparation.Holdout:
    return (
        spark.read.parquet(args.hold_out_times)
        if args.hold_out_times
        else args.hold_out_rows
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save the random forest, and forecast one day for one region before and after reloading it."""
    if DeepForest.is_in(spark, args.model):
        raise FileExistsError(
            f"{args.model} holds a deep forest, which forecasts would go on using"
        )
    settings = ForestSettings(n_trees=args.trees, max_depth=args.depth)
    model = training.train_and_evaluate(
        read_history_files(spark, args.years), settings, _resolve_holdout(spark, args)
    )
    training.evaluation_table(spark, model).show()
    training.forecast_before_and_after_saving(
        spark, model, ModelStore(spark, args.model), args.region, args.day
    ).show()


def train_deep(spark: SparkSession, args: Arguments) -> None:
    """Train a random forest with no depth limit, save it as tables for `forecast`, and show its error metrics."""
    history = preparation.prepare(
        read_history_files(spark, args.years), held_out=_resolve_holdout(spark, args)
    )
    settings = DeepSettings(n_trees=args.trees, min_leaf_rows=args.leaf_rows)
    training.evaluate_splits(
        training.fit_deep_on_training_split(history, args.model, settings), history
    ).show()


def forecast_days(spark: SparkSession, args: Arguments) -> None:
    """Forecast a table of requests, or one day for one region, with the current saved model."""
    if args.requests:
        requests_df = spark.read.parquet(args.requests)
    else:
        requests_df = create_local_dataframe(
            spark, [(args.region, args.day)], forecast.REQUEST_SCHEMA
        )
    is_deep = DeepForest.is_in(spark, args.model)
    model = (
        DeepForest.load(spark, args.model)
        if is_deep
        else ModelStore(spark, args.model).load()
    )
    _write_or_show(
        forecast.daily_forecast(model, forecast.requested_days(requests_df)),
        args.output,
    )


def find_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `gridflow.plans` that take `(spark, data_dir)`, keyed by `module.function`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs[f"{module_info.name}.{name}"] = function
    return jobs


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in job on a directory of Parquet tables. Use the `jobs` command to list the available jobs."""
    _write_or_show(find_jobs()[args.job](spark, args.data_dir), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the ready-made jobs.")

    def add_command(
        name: str, action: Callable[[SparkSession, Arguments], None], *positional: str
    ):
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    export_parser = add_command("export", export, "input", "output")
    export_parser.add_argument(
        "--distinct",
        action="store_true",
        help="export only the first copy of a repeated record",
    )
    for subparser in (
        export_parser,
        add_command("export-table", export_table, "input", "output"),
    ):
        subparser.add_argument("--chunk-rows", type=int, default=CHUNK_ROWS)

    add_command("restore", restore, "output")

    monitor_parser = add_command("monitor", monitor, "input", "output")
    monitor_parser.add_argument(
        "--every", type=int, default=10, metavar="SECONDS", help="time between batches"
    )
    monitor_parser.add_argument(
        "--until-idle",
        action="store_true",
        help="stop once the files present have been read",
    )
    monitor_parser.add_argument("--files-per-batch", type=int)
    monitor_parser.add_argument(
        "--keep",
        type=int,
        default=RETAINED_VERSIONS,
        metavar="N",
        help="snapshots of this run to keep",
    )
    monitor_parser.add_argument(
        "--multiline",
        action="store_true",
        help="allow quoted line breaks, as export-table writes",
    )
    monitor_parser.add_argument(
        "--max-age",
        type=float,
        metavar="DAYS",
        help="skip files this much older than the newest",
    )
    # With four separate queries, one could archive files that the others have not read yet.
    exclusive_group = monitor_parser.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--separate",
        action="store_true",
        help="run four queries instead of one shared scan",
    )
    exclusive_group.add_argument(
        "--archive",
        metavar="FOLDER",
        help="move a batch's files there when the next batch starts",
    )

    intake_parser = add_command("intake", intake, "input", "output")
    intake_parser.add_argument(
        "--archive",
        metavar="FOLDER",
        help="where the files go; by default into the output folder",
    )
    intake_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    repair_parser = add_command("repair", repair, "input", "output")
    repair_parser.add_argument(
        "--names-from",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="more tables of readings",
    )

    add_command("resample", resample, "output").add_argument(
        "downloads", nargs="+", help="tables, oldest first"
    )

    load_parser = add_command("load", load, "input", "output")
    load_parser.add_argument(
        "--by-header",
        action="store_true",
        help="also load each file under its own header",
    )

    add_command("ingest", ingest, "input", "output")

    prepare_parser = add_command("prepare", prepare, "output")
    train_parser = add_command("train", train, "model")
    train_deep_parser = add_command("train-deep", train_deep, "model")
    for subparser in (prepare_parser, train_parser, train_deep_parser):
        subparser.add_argument(
            "years", nargs="+", help="one .parquet table or delimited file per year"
        )
    for subparser in (train_parser, train_deep_parser):
        subparser.add_argument("--trees", type=int, default=ForestSettings.n_trees)
        holdout_group = subparser.add_mutually_exclusive_group()
        holdout_group.add_argument(
            "--hold-out-times",
            metavar="TABLE",
            help="test on the times in this Parquet table's ts",
        )
        holdout_group.add_argument(
            "--hold-out-rows",
            type=int,
            nargs="?",
            const=DEFAULT_SAMPLE_SIZE,
            help="test on drawn rows' times",
        )
    train_parser.add_argument("--depth", type=int, default=ForestSettings.max_depth)
    train_deep_parser.add_argument(
        "--leaf-rows",
        type=int,
        default=DeepSettings.min_leaf_rows,
        help="least rows in a leaf",
    )

    forecast_parser = add_command("forecast", forecast_days, "model")
    forecast_parser.add_argument(
        "--requests", help="Parquet table of region_code and forecast_date"
    )
    for subparser in (train_parser, forecast_parser):
        subparser.add_argument("--region", type=int, default=forecast.DEFAULT_REGION)
        subparser.add_argument(
            "--day", type=date.fromisoformat, default=forecast.DEFAULT_DAY
        )

    run_parser = add_command("run", run)
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    for subparser in (forecast_parser, run_parser):
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name:40} {job.__doc__.splitlines()[0]}")
    else:
        args.action(
            SparkSession.builder.appName(f"gridflow {args.command}").getOrCreate(), args
        )
