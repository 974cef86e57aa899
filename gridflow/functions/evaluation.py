"""Helpers that control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown inlines a column's expression into every filter pushed below its projection, but the optimizer
    never pushes down a filter on a generator's output.
    """
    return explode(array(expr))
