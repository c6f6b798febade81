"""Slowly changing dimensions: turn daily observations into versions with validity ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_scd2_versions(
    daily_df: DataFrame, key_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Collapse each key's consecutive observations with identical attributes into SCD Type 2 versions.

    ``daily_df`` has one row per key and day, so the number of days bounds the window size. Days without
    an observation don't end a version. ``version`` starts at 1; ``valid_to`` is exclusive, and null for
    the version flagged ``is_current``.
    """
    attributes = [
        name for name in daily_df.columns if name != date_col and name not in key_cols
    ]
    window = Window.partitionBy(*key_cols).orderBy(date_col)
    is_unchanged = F.struct(*attributes).eqNullSafe(
        F.lag(F.struct(*attributes)).over(window)
    )
    changes = daily_df.withColumn("_repeats", is_unchanged).filter("NOT _repeats")
    valid_to = F.lead(date_col).over(window)
    return changes.select(
        *key_cols,
        F.row_number().over(window).alias("version"),
        *attributes,
        F.col(date_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
