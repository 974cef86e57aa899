"""Fault injection helpers for tests."""

from pyspark import TaskContext
from pyspark.sql import DataFrame


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task fail on its first attempt after emitting all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of this task")

    return df.mapInArrow(yield_then_fail, df.schema)
