"""Checkpoints for the corpus operators: intermediate tables that survive executor loss and are deleted after use."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame

from tillhouse.session import new_temp_path, session_settings
from tillhouse.sources.filesystem import SharedPath

Arguments = ParamSpec("Arguments")

STEP_SETTINGS = {
    # A step's shuffle files are never read after its table is written, so Spark can clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_checkpoint_paths: ContextVar[list[SharedPath]] = ContextVar("written")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``rows`` once, as a table in a new folder under ``spark.checkpoint.dir``."""
    spark = df.sparkSession
    path = new_temp_path(spark, "step")
    _checkpoint_paths.get([]).append(SharedPath(spark, path))
    with session_settings(spark, STEP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keeping_only_the_result(
    compute: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result, then delete the intermediate tables it wrote with ``materialize``."""

    @wraps(compute)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        paths: list[SharedPath] = []
        token = _checkpoint_paths.set(paths)
        try:
            result = materialize(compute(*args, **kwargs))
            result_path = paths.pop()
        finally:
            _checkpoint_paths.reset(token)
            for path in paths:
                path.remove()
        _checkpoint_paths.get([]).append(result_path)
        return result

    return wrapper
