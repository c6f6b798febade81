"""Test that intermediate tables, and no others, are deleted once the result is materialized."""

from __future__ import annotations

import pytest

from tillhouse.llm.scratch import keeping_only_the_result, materialize
from tillhouse.session import get_working_dir
from tillhouse.sources.filesystem import SharedPath


def test_cleanup_retains_only_input_and_result(spark):
    @keeping_only_the_result
    def double_ids(df, depth):
        doubled_df = materialize(df.selectExpr("2 * id AS id"))
        return (
            double_ids(doubled_df, depth - 1)
            if depth > 1
            else doubled_df.selectExpr(f"id DIV {depth} AS id")
        )

    input_df = materialize(spark.range(3))
    working_dir = SharedPath(spark, get_working_dir(spark))
    initial_paths = set(working_dir.children())
    assert sorted(double_ids(input_df, 2).collect()) == [(0,), (4,), (8,)]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        double_ids(input_df, 0)
    assert input_df.count() == 3
    assert len(set(working_dir.children()) - initial_paths) == 1
