"""Model evaluation metrics on held-out data, stored in tables so that runs can be compared."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import create_small_dataframe, get_working_dir
from tillhouse.sources.store import TableStore

log = logging.getLogger(__name__)

METRICS_SUFFIX = "_metrics"


def get_default_metrics_store(spark: SparkSession) -> TableStore:
    """Return the metrics store in the working directory, used when the caller does not provide one."""
    return TableStore(spark, f"{get_working_dir(spark)}/model-reports")


def record_metrics(store: TableStore, model_name: str, **metrics: float | None) -> None:
    """Append ``model``, ``metric``, ``value`` and ``measured_at`` for each metric; ``value`` is null if undefined."""
    rows = [(model_name, metric, value) for metric, value in metrics.items()]
    df = create_small_dataframe(
        store.spark, rows, "model string, metric string, value double"
    )
    with store.change() as change:
        change.append(
            model_name + METRICS_SUFFIX,
            df.withColumn("measured_at", F.current_timestamp()).coalesce(1),
        )
    log.info("%s: %s, stored in %s", model_name, metrics, store.root)


def read_metrics(store: TableStore, model_name: str) -> DataFrame:
    """Return the metrics from all runs of a model."""
    return store[model_name + METRICS_SUFFIX]
