"""Streaming aggregates published in full after every batch. State is never evicted, so late rows always count."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gridflow.operators.rollups import (
    ROLLUPS,
    compute_partial_totals,
    stack_partials,
    union_rollups,
)
from gridflow.sources.stored import RETAINED_VERSIONS, BatchTable
from gridflow.streaming.runner import start_foreach_batch
from gridflow.workspace import cached


class RunningResult:
    """Stores the latest snapshots of a streaming aggregate and, if `echo` is set, prints them to the console."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        echo: bool = False,
        kept: int | None = RETAINED_VERSIONS,
    ):
        self.snapshots = BatchTable(spark, f"{folder}/snapshots", kept)
        self._folder = folder
        self._echo = echo

    def start(
        self,
        aggregate: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Run `aggregate` in complete mode, applying the optional `transform` to each snapshot before publishing."""

        def publish(snapshot: DataFrame, batch_id: int) -> None:
            if transform is None:
                self.snapshots.write(snapshot, batch_id)
            else:
                # count() evaluates the whole batch once, which the state store needs whatever `transform` reads.
                with cached(snapshot):
                    snapshot.count()
                    self.snapshots.write(transform(snapshot), batch_id)
            if self._echo:
                self._show(self.read(), batch_id)

        return start_foreach_batch(
            aggregate, self._folder, publish, self.snapshots, mode="complete", **trigger
        )

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self.snapshots.read()

    def _show(self, snapshot: DataFrame, batch_id: int) -> None:
        print(f"{self._folder}, batch {batch_id}")
        snapshot.show()


class RollupMonitor(RunningResult):
    """Publishes the rollups by day, by day and region, by region and overall as a single snapshot.

    One query maintains the sums per day and region and derives the rest, so each file is parsed once instead of four
    times and all four rollups always cover the same files. The trade-off is that a failure in one stops them all.
    """

    def watch(self, readings: DataFrame, **trigger) -> StreamingQuery:
        return self.start(compute_partial_totals(readings), stack_partials, **trigger)

    def _show(self, snapshot: DataFrame, batch_id: int) -> None:
        for grain in ROLLUPS:
            print(f"{grain}, batch {batch_id}")
            snapshot.filter(col("grain") == grain).show()


class SeparateRollups:
    """Runs the same four rollups as separate queries with their own checkpoints, so they can advance independently."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        echo: bool = False,
        kept: int | None = RETAINED_VERSIONS,
    ):
        self.results = {
            grain: RunningResult(spark, f"{folder}/{grain}", echo, kept)
            for grain in ROLLUPS
        }

    def watch(self, readings: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start all four queries, ideally under `supervise_queries`. If one fails to start, stop the others."""
        queries = []
        try:
            for grain, rollup in ROLLUPS.items():
                queries.append(self.results[grain].start(rollup(readings), **trigger))
        except Exception:
            for query in queries:
                query.stop()
            raise
        return queries

    def read(self) -> DataFrame:
        return union_rollups(
            {grain: aggregate.read() for grain, aggregate in self.results.items()}
        )
