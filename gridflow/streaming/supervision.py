"""Supervise streaming queries through listener events: report every batch and stop all queries if one fails."""

import hashlib
import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from queue import Empty, SimpleQueue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from gridflow.sources import files

# Spark drops events when listeners fall far behind, so poll the queries directly after this long without an event.
_EVENT_TIMEOUT_SECONDS = 30
_REPORT_SCHEMA = "query string, batch_id long, started_at timestamp, n_input_rows long, n_state_rows long, seconds double"


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one batch of a query: input rows, state rows after the batch, and duration."""

    query: str
    batch_id: int
    started_at: str
    n_input_rows: int
    n_state_rows: int
    seconds: float

    def __str__(self) -> str:
        return f"{self.query}, batch {self.batch_id}: {self.n_input_rows} input rows in {self.seconds:.1f} s"


class BatchLog:
    """Stores reports as one small JSON file per batch. A batch rerun after a restart keeps its first report."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        files.make_folder(spark, folder)

    def add(self, report: BatchReport) -> None:
        file_name = f"{hashlib.sha256(report.query.encode()).hexdigest()[:16]}-{report.batch_id}.json"
        if not files.exists(self._spark, f"{self._folder}/{file_name}"):
            files.write_text_atomically(
                self._spark, self._folder, file_name, json.dumps(asdict(report))
            )

    def read(self) -> DataFrame:
        return self._spark.read.schema(_REPORT_SCHEMA).json(self._folder)


class _QueryEventListener(StreamingQueryListener):
    """Enqueues `(run_id, report)` for each batch and `(run_id, None)` on termination.

    No other work is done on Spark's listener thread.
    """

    def __init__(self):
        self.queue: SimpleQueue[tuple[str, BatchReport | None]] = SimpleQueue()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        # A trigger that finds no input also reports progress, but runs no batch.
        if "addBatch" in progress.durationMs:
            report = BatchReport(
                query=progress.name or str(progress.id),
                batch_id=progress.batchId,
                started_at=progress.timestamp,
                n_input_rows=progress.numInputRows,
                n_state_rows=sum(
                    state.numRowsTotal for state in progress.stateOperators
                ),
                seconds=progress.batchDuration / 1000,
            )
            self.queue.put((str(progress.runId), report))

    def onQueryTerminated(self, event) -> None:
        self.queue.put((str(event.runId), None))


def supervise_queries(
    spark: SparkSession,
    start_queries: Callable[[], StreamingQuery | Collection[StreamingQuery]],
    *reporters: Callable[[BatchReport], None],
) -> None:
    """Run the queries from `start_queries` until all terminate, passing each batch's report to the `reporters`.

    The first failure in a query or reporter stops all of the queries and is re-raised. Other queries in the
    session are neither reported nor stopped.
    """
    listener, queries = _QueryEventListener(), []
    spark.streams.addListener(listener)
    try:
        started = start_queries()
        queries = [started] if isinstance(started, StreamingQuery) else list(started)
        running = {query.runId: query for query in queries}
        while running:
            for run_id, report in _poll_events(listener, running):
                if report is None:
                    running.pop(run_id).awaitTermination()
                else:
                    for reporter in reporters:
                        reporter(report)
    finally:
        for query in queries:
            query.stop()
        spark.streams.removeListener(listener)


def _poll_events(
    listener: _QueryEventListener, running: dict[str, StreamingQuery]
) -> list[tuple[str, BatchReport | None]]:
    try:
        run_id, report = listener.queue.get(timeout=_EVENT_TIMEOUT_SECONDS)
    except Empty:
        return [
            (run_id, None) for run_id, query in running.items() if not query.isActive
        ]
    return [(run_id, report)] if run_id in running else []
