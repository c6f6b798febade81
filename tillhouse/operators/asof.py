"""As-of join: match each row to the latest observation for its key on or before its date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.session import materialize


def as_of_join(
    df: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    day_col: str,
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with the day and values of the latest observation as of each row, or null if none.

    ``observations`` must have one row per key and day. It is unioned with the distinct keys and days
    in ``df`` and forward-filled, so each window partition has at most two rows per calendar day, and
    no row matches more than one observation.
    """
    value_cols = [column for column in observations.columns if column not in keys]
    observed = observations.select(
        *keys,
        day_col,
        F.struct(*value_cols).alias(output_col),
        F.lit(False).alias("_asked"),
    )
    lookup_keys = df.select(*keys, day_col).distinct().withColumn("_asked", F.lit(True))
    window = (
        Window.partitionBy(*keys)
        .orderBy(day_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = observed.unionByName(lookup_keys, allowMissingColumns=True)
    filled = (
        timeline.withColumn(
            output_col, F.last(output_col, ignorenulls=True).over(window)
        )
        .filter("_asked")
        .drop("_asked")
    )
    return lookup_join(df, materialize(filled), [*keys, day_col], "left")
