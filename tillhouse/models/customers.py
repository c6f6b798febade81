"""Customer models based on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue
from tillhouse.session import materialize
from tillhouse.warehouse.feed import all_not_null, filter_valid_dates
from tillhouse.warehouse.model import CUSTOMER

HORIZON_DAYS = 92
SEGMENTS = 5
# K-means has converged once no centroid moves by more than this many standard deviations.
CENTROID_TOLERANCE = 1e-3
MAX_STEPS = 300
MAX_STARTS = 8

_CUSTOMER_KEY_NAMES = CUSTOMER.to_table_names(*CUSTOMER.natural_key)


class ConvergenceError(RuntimeError):
    """Raised when no k-means initialization converges to a usable clustering."""


def score_repeat_purchases(
    feed: DataFrame, arrivals: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each customer's ``probability`` of buying within ``horizon`` days after the last staged sale.

    Trains a logistic regression with labels from the last ``horizon`` days of staged data and features from
    the period before. ``arrivals`` only supplies the evaluation label ``bought_again``.
    """
    last_day = _get_last_sale_day(feed)
    features = (
        _purchase_features(last_day).alias("now"),
        _purchase_features(last_day - horizon).alias("earlier"),
    )
    customers = materialize(
        _get_customer_purchases(feed).groupBy(*CUSTOMER.natural_key).agg(*features)
    )
    train_df = customers.filter("earlier.orders > 0").select(
        _to_feature_vector("earlier").alias("features"),
        (F.col("now.recency") < horizon).cast("double").alias("label"),
    )
    scored = _with_probability(
        train_df, customers.withColumn("features", _to_feature_vector("now"))
    )
    later_buyers = (
        arrivals.select(*CUSTOMER.natural_key)
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    scores = scored.join(later_buyers, list(CUSTOMER.natural_key), "left").selectExpr(
        *_CUSTOMER_KEY_NAMES,
        "now.orders AS order_count",
        "now.recency AS recency_days",
        "returned IS NOT NULL AS bought_again",
        "probability",
    )
    return materialize(scores)


def area_under_curve(scores: DataFrame) -> float | None:
    """Return the ROC AUC of ``probability`` against ``bought_again``, or None unless both classes are present."""
    if not scores.selectExpr("min(bought_again) < max(bought_again)").first()[0]:
        return None
    labelled = scores.selectExpr(
        "probability AS rawPrediction", "double(bought_again) AS label"
    )
    return BinaryClassificationEvaluator().evaluate(labelled)


def segment_customers(feed: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Cluster customers by k-means on the standardized logarithms of orders, spend and recency.

    Segment 1 has the highest typical spend. Raises ``ConvergenceError`` if no run converges without empty segments.
    """
    customers = materialize(
        _get_customer_purchases(feed)
        .groupBy(*CUSTOMER.natural_key)
        .agg(
            F.count("*").alias("order_count"),
            F.zeroifnull(revenue("sale_total_price")).alias("spend"),
            (_get_last_sale_day(feed) - F.max("day")).alias("recency_days"),
        )
    )
    output_cols = (
        *map(F.expr, _CUSTOMER_KEY_NAMES),
        "order_count",
        "spend",
        "recency_days",
    )
    if customers.isEmpty():
        return customers.select(*output_cols, F.lit(1).alias("segment"))
    features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("spend", "order_count", "recency_days")
    ]
    scaled = customers.withColumn("point", _standardize(customers, features))
    centroids = sorted(
        _fit_kmeans(scaled.groupBy("point").count(), num_segments), reverse=True
    )
    distances = F.array(
        *[
            sum((F.col("point")[i] - x) ** 2 for i, x in enumerate(centroid))
            for centroid in centroids
        ]
    )
    return scaled.select(
        *output_cols,
        F.array_position(distances, F.array_min(distances))
        .cast("int")
        .alias("segment"),
    )


def _get_customer_purchases(feed: DataFrame) -> DataFrame:
    return filter_valid_dates(
        feed.filter(all_not_null(CUSTOMER.natural_key))
    ).withColumn("day", F.unix_date("sale_day"))


def _get_last_sale_day(feed: DataFrame) -> int:
    return (
        filter_valid_dates(feed.select("sale_date").distinct())
        .agg(F.max(F.unix_date("sale_day")))
        .first()[0]
        or 0
    )


def _purchase_features(as_of: int) -> Column:
    """Aggregate a customer's total orders, orders in the last year, recency and tenure as of the given day."""
    age = F.when(F.col("day") <= as_of, as_of - F.col("day"))
    return F.struct(
        F.count(age).alias("orders"),
        F.count_if(age < 365).alias("orders_last_year"),
        F.min(age).alias("recency"),
        F.max(age).alias("tenure"),
    )


def _to_feature_vector(struct_col: str) -> Column:
    log_features = [
        F.log1p(f"{struct_col}.{name}")
        for name in ("orders", "orders_last_year", "recency", "tenure")
    ]
    return array_to_vector(F.array(*log_features, F.sqrt(f"{struct_col}.recency")))


def _with_probability(train_df: DataFrame, customers: DataFrame) -> DataFrame:
    total, positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return customers.withColumn("probability", F.lit((positives + 1) / (total + 2)))
    model = LogisticRegression(regParam=0.01, tol=1e-4, probabilityCol="chances").fit(
        train_df
    )
    # Round because the trailing digits depend on task completion order.
    return model.transform(customers).withColumn(
        "probability", F.round(vector_to_array(F.col("chances"))[1], 6)
    )


def _standardize(rows: DataFrame, features: Sequence[Column]) -> Column:
    """Return an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    moments = rows.agg(
        *[F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    ).first()
    scaled = [
        (x - mean) / stddev if varies else F.lit(0.0)
        for x, (mean, stddev, varies) in zip(features, moments)
    ]
    return F.array(*scaled)


def _fit_kmeans(points: DataFrame, k: int) -> list[list[float]]:
    """Fit centroids to distinct points weighted by ``count``, restarting on non-convergence or an empty cluster."""
    points = materialize(points)
    if points.count() <= k:
        return [row.point for row in points.collect()]
    k_means = KMeans(
        k=k, weightCol="count", initSteps=k, tol=CENTROID_TOLERANCE, maxIter=MAX_STEPS
    )
    for seed in range(MAX_STARTS):
        model = k_means.setSeed(seed).fit(
            points.withColumn("features", array_to_vector(F.col("point")))
        )
        if all(model.summary.clusterSizes) and model.summary.numIter < MAX_STEPS:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise ConvergenceError(
        f"None of {MAX_STARTS} starts settled on {k} segments within {MAX_STEPS} steps"
    )
