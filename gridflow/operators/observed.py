"""Collect counts during a write with Spark's Observation API, avoiding a second scan."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array


class ObservedCounts:
    """Counts or sums collected as observed metrics during the first action on `rows`.

    Do not add a shuffle downstream of `rows`. Spark counts each final-stage task once regardless of retries, but
    would double-count earlier-stage tasks that are rerun after an executor is lost.
    """

    def __init__(self, df: DataFrame, **counts: Column):
        self._names = list(counts)
        self._observation = Observation()
        self.rows = df.observe(
            self._observation, array(*counts.values()).alias("counts")
        )

    def values(self) -> dict[str, int]:
        """Return the counts by name once the action has finished. Null sums are returned as 0."""
        return {
            name: count or 0
            for name, count in zip(self._names, self._observation.get["counts"])
        }
