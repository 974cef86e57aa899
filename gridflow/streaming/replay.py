"""Replay stored data as a stream of file deliveries, to backfill a query or test it on historical data.

The data is staged once. Each delivery is then moved into the watched folder as a unit, and the next one follows
once all queries have processed it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from gridflow.sources.archive import RESTORED_READ_OPTIONS, restore_files
from gridflow.sources.arrivals import FilePolicy
from gridflow.sources.delimited import stream_readings
from gridflow.sources.files import Listing, write_text_atomically, make_folder, move
from gridflow.workspace import batched_listing, scratch_folder

DEFAULT_NUM_DELIVERIES = 3

QueryStarter = Callable[[DataFrame], StreamingQuery | Sequence[StreamingQuery]]


class LandingZone:
    """A watched folder with a sibling staging folder for pending deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.watched = f"{folder}/watched"
        self.staged = f"{folder}/staged"
        make_folder(spark, self.watched)

    def deliver(self, name: str) -> None:
        move(self._spark, f"{self.staged}/{name}", f"{self.watched}/{name}")

    def play(self, stream: DataFrame, start_queries: QueryStarter) -> None:
        """Start the queries, feed them the staged deliveries one at a time, then stop them."""
        deliveries = sorted(
            Listing(self._spark, self.staged), key=lambda name: int(name.split("=")[1])
        )
        started = start_queries(stream)
        queries = [started] if isinstance(started, StreamingQuery) else started
        try:
            if not deliveries:
                # An empty file still triggers a batch, so results such as a grand total get published.
                write_text_atomically(self._spark, self.watched, "empty", "")
            for name in deliveries or [None]:
                if name:
                    self.deliver(name)
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()


@contextmanager
def new_inbox(spark: SparkSession) -> Iterator[LandingZone]:
    with scratch_folder(spark, "inbox") as folder, batched_listing(spark):
        yield LandingZone(spark, folder)


def stream_parquet(
    template_df: DataFrame, folder: str, policy: FilePolicy = FilePolicy()
) -> DataFrame:
    """Stream the Parquet files that arrive under `folder`, using the schema of `template_df`."""
    reader = template_df.sparkSession.readStream.schema(template_df.schema)
    return reader.options(recursiveFileLookup=True, **policy.options()).parquet(folder)


def replay_table(
    df: DataFrame,
    start_queries: QueryStarter,
    columns: Sequence[str] = (),
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay all rows of `df` in `row_id` order, in deliveries of similar size, optionally selecting `columns`."""
    percentiles = [index / num_deliveries for index in range(1, num_deliveries + 1)]
    upper_bounds = (
        df.agg(percentile_approx("row_id", percentiles, 100)).first()[0] or []
    )
    delivery_index = sum(
        ((col("row_id") > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    columns = list(columns or df.columns)
    with new_inbox(df.sparkSession) as landing_zone:
        df.select(*columns, delivery_index.alias("delivery")).write.partitionBy(
            "delivery"
        ).parquet(landing_zone.staged)
        landing_zone.play(
            stream_parquet(df.select(columns), landing_zone.watched), start_queries
        )


def replay_archive(
    lines: DataFrame,
    start_queries: QueryStarter,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Restore archived lines as delimited files and replay them all as a stream of typed readings."""
    with new_inbox(lines.sparkSession) as landing_zone:
        restore_files(lines, landing_zone.staged, num_deliveries)
        landing_zone.play(
            stream_readings(
                lines.sparkSession, landing_zone.watched, **RESTORED_READ_OPTIONS
            ),
            start_queries,
        )
