"""Monetary arithmetic that is deterministic regardless of partitioning.

Amounts are represented as doubles, whose sums depend on the order of addition. They are therefore
summed as decimals and cast back to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"
# Amounts and prices at or above these magnitudes overflow the decimal types used to sum them.
AMOUNT_LIMIT = 1e26
PRICE_LIMIT = 1e15


def to_money(column: str) -> Column:
    """Cast an amount to a decimal with two decimal places."""
    return F.col(column).cast(MONEY_TYPE)


def sum_money(column: str) -> Column:
    """Sum amounts as decimals, for use in further aggregation. Returns null if all inputs are null."""
    return F.sum(to_money(column))


def revenue(column: str) -> Column:
    """Sum amounts exactly and cast the total to double for output."""
    return sum_money(column).cast("double")


def weighted_mean(price_column: str, weight_column: str) -> Column:
    """Compute the mean of non-null prices weighted by ``weight_column``. Prices are rounded to nine decimal places."""
    weighted_sum = F.sum(
        F.col(price_column).cast("decimal(24,9)")
        * F.col(weight_column).cast("decimal(13,0)")
    )
    return weighted_sum.cast("double") / F.sum(
        F.when(F.col(price_column).isNotNull(), F.col(weight_column))
    )
