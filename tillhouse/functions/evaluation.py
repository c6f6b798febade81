"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap a top-level column expression so downstream filters reuse its value instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    doesn't push filters on a generator's output, so the explode acts as a barrier.
    """
    return F.explode(F.array(expression))
