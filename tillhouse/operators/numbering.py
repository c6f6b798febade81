"""Gapless row numbers, ranks and running totals without moving all rows to one partition.

An unpartitioned window would send every row to a single task. Instead, rows are range-partitioned into
sorted blocks, numbered within each block, and offset by the sizes of the preceding blocks. The
blocks are materialized first: range bounds are sampled, so a recomputation could change them.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, sum_money
from tillhouse.operators.lookup import lookup_join
from tillhouse.session import materialize, materialize_to_parquet


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last; Spark's default would put them first."""
    return [F.asc_nulls_last(column) for column in columns]


def desc_nulls_last(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [F.desc_nulls_last(column) for column in columns]


def add_row_numbers(
    df: DataFrame, name: str, order_by: Sequence[Column] = (), after: int = 0
) -> DataFrame:
    """Add the bigint column ``name`` with consecutive row numbers starting at ``after + 1``.

    Without ``order_by``, rows are numbered in their existing partitions, with no shuffle. The sort
    order should have no ties, because tied rows end up in the same block.
    """
    return _number_rows_from_blocks(
        _materialize_blocks(df, order_by), name, after
    ).drop("_block")


def add_group_row_numbers(
    df: DataFrame, name: str, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Number the rows of each group from 1. A large group can span multiple blocks."""
    indexed = add_row_numbers(
        df, name, [*asc_nulls_last(*group_by), *order_by]
    ).withColumn("_group", F.struct(*group_by))
    group_starts = materialize(
        indexed.groupBy("_group").agg(F.min(name).alias("_first"))
    )
    numbered = lookup_join(indexed, group_starts, ["_group"]).withColumn(
        name, F.col(name) - F.col("_first") + 1
    )
    return numbered.drop("_group", "_first")


def add_rank_and_running_total(
    df: DataFrame, order_by: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add each row's ``position``, the exact ``running_total`` of ``amount_col`` and its ``grand_total``."""
    blocks = _materialize_blocks(df, order_by)
    offsets, total = {}, Decimal(0)
    for block, block_total in sorted(
        blocks.groupBy("_block").agg(sum_money(amount_col)).collect()
    ):
        offsets[block] = str(total)
        total += block_total or 0
    running_window = (
        Window.partitionBy("_block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sum = F.coalesce(sum_money(amount_col).over(running_window), F.lit(0))
    totals = {
        "running_total": _get_block_value(offsets, MONEY_TYPE) + local_sum,
        "grand_total": F.lit(total).cast(MONEY_TYPE),
    }
    return (
        _number_rows_from_blocks(blocks, "position", 0)
        .withColumns(totals)
        .drop("_block")
    )


def top_k_per_group(
    df: DataFrame,
    name: str,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return (
        df.withColumn(name, row_number)
        .filter(F.col(name) <= k)
        .withColumn(name, F.col(name).cast("bigint"))
    )


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the column's maximum, or 0 for an empty table, as the offset for new IDs."""
    return df.agg(F.max(column)).first()[0] or 0


def _materialize_blocks(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    id_cols = {
        "_block": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    if order_by:
        return materialize(
            df.repartitionByRange(*order_by)
            .sortWithinPartitions(*order_by)
            .withColumns(id_cols)
        )
    # Unordered input may be a whole fact table. Parquet is compact, and counting the rows reads only two columns.
    return materialize_to_parquet(df.withColumns(id_cols))


def _number_rows_from_blocks(blocks: DataFrame, name: str, after: int) -> DataFrame:
    """Assign gapless row numbers by adding a per-block offset to ``_place``, which is consecutive within a block."""
    offsets, next_number = {}, after + 1
    for block, first_id, row_count in sorted(
        blocks.groupBy("_block").agg(F.min("_place"), F.count("*")).collect()
    ):
        offsets[block] = next_number - first_id
        next_number += row_count
    return blocks.withColumn(
        name, F.col("_place") + _get_block_value(offsets, "bigint")
    ).drop("_place")


def _get_block_value(values: Mapping[int, int | str], dtype: str) -> Column:
    """Look up the value for each row's block. JSON encoding keeps all values in a single query plan literal."""
    dense_values = [values.get(block) for block in range(max(values, default=0) + 1)]
    return F.get(
        F.from_json(F.lit(json.dumps(dense_values)), f"array<{dtype}>"), F.col("_block")
    )
