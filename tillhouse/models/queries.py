"""Queries that fit the models to a data directory.

Predictive models also record evaluation metrics in ``reports``, by default ``metrics.get_default_metrics_store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import categories, customers, forecast, products
from tillhouse.models.metrics import (
    record_metrics,
    read_metrics,
    get_default_metrics_store,
)
from tillhouse.operators.sets import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import read_arrivals
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.feed import read_feed
from tillhouse.warehouse.star import StagedStar


def rating_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of ratings with sales per category, as coefficients rather than rating bands."""
    return products.compute_rating_correlation(StagedStar.read(spark, data_dir))


def sales_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in units sold per additional rating star, review or unit of price, by least squares."""
    return products.fit_volume_model(StagedStar.read(spark, data_dir))


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, reports: TableStore | None = None
) -> DataFrame:
    """Backtest the four-week forecast, returning predicted and actual revenue per category for the last 28 days."""
    results = forecast.backtest(read_feed(spark, data_dir))
    errors = dict(
        zip(
            ("squared_error", "baseline_squared_error"),
            forecast.sum_squared_errors(results),
            strict=True,
        )
    )
    record_metrics(
        reports or get_default_metrics_store(spark),
        "category_revenue_forecast",
        **errors,
    )
    return results.drop("baseline_revenue")


def product_category_prediction(
    spark: SparkSession, data_dir: str, reports: TableStore | None = None
) -> DataFrame:
    """Predict categories for new or uncategorized products from their names and descriptions."""
    suggestions = categories.suggest_categories(
        read_feed(spark, data_dir), read_arrivals(spark, data_dir)
    )
    accuracy = categories.accuracy(suggestions)
    record_metrics(
        reports or get_default_metrics_store(spark),
        "product_category_prediction",
        accuracy=accuracy,
    )
    return suggestions


def repeat_purchase_prediction(
    spark: SparkSession, data_dir: str, reports: TableStore | None = None
) -> DataFrame:
    """Predict each customer's probability of buying again within three months, to target win-back campaigns."""
    scores = customers.score_repeat_purchases(
        read_feed(spark, data_dir), read_arrivals(spark, data_dir)
    )
    auc = customers.area_under_curve(scores)
    record_metrics(
        reports or get_default_metrics_store(spark),
        "repeat_purchase_prediction",
        area_under_curve=auc,
    )
    return scores


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three predictive models on this dataset and return their held-out metrics in one table."""
    reports = TableStore.temporary(spark, "model-reports")
    models = (
        category_revenue_forecast,
        product_category_prediction,
        repeat_purchase_prediction,
    )
    run_concurrently(spark, lambda model: model(spark, data_dir, reports), models)
    return union_all(read_metrics(reports, model.__name__) for model in models).drop(
        "measured_at"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchasing behaviour, for targeted marketing."""
    return customers.segment_customers(read_feed(spark, data_dir))
