"""Correlation and regression of product sales against rating, reviews and price, with one observation per product."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import create_small_dataframe
from tillhouse.warehouse.marts import compute_member_totals
from tillhouse.warehouse.model import PRODUCT
from tillhouse.warehouse.star import StarSchema

VOLUME_MODEL_FEATURES = {
    "rating": "product_rating",
    "reviews": "product_reviews",
    "price": "product_price",
}

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-12


def compute_rating_correlation(star: StarSchema) -> DataFrame:
    """Compute the Pearson correlation of rating with units sold and with revenue, per category.

    Unrated products are excluded. A coefficient is null if either variable is constant.
    """
    products = compute_member_totals(
        star, PRODUCT, "product_category", "product_rating"
    )
    rated = products.filter("product_rating > 0").dropna(
        subset=["total_revenue", "units"]
    )
    return rated.groupBy("product_category").agg(
        F.count("*").alias("product_count"),
        _safe_correlation("product_rating", "units").alias("volume_correlation"),
        _safe_correlation("product_rating", "total_revenue").alias(
            "revenue_correlation"
        ),
    )


def fit_volume_model(star: StarSchema) -> DataFrame:
    """Return least-squares coefficients of units sold on rating, reviews and price, for rated and priced products."""
    products = compute_member_totals(star, PRODUCT, *VOLUME_MODEL_FEATURES.values())
    train_df = products.filter(
        "product_rating > 0 AND product_price > 0 AND units IS NOT NULL"
    )
    count, coefficients = fit_least_squares(
        train_df, list(VOLUME_MODEL_FEATURES.values()), "units"
    )
    terms = ["intercept", *VOLUME_MODEL_FEATURES]
    rows = [
        (term, value, count)
        for term, value in zip(terms, coefficients or [None] * len(terms), strict=True)
    ]
    return create_small_dataframe(
        train_df.sparkSession,
        rows,
        "term string, coefficient double, product_count bigint",
    )


def fit_least_squares(
    df: DataFrame, predictors: Sequence[str], target: str
) -> tuple[int, list[float] | None]:
    """Return the row count and the coefficients (intercept, then slopes), which are None if the fit is not unique.

    A single aggregation computes the means and covariances, leaving a linear system with one equation
    per predictor. MLlib's regression would instead silently pick one of many solutions.
    """
    columns = [*predictors, target]
    count, all_non_constant, means, covariances = df.agg(
        F.count("*"),
        F.array_min(F.array(*map(_is_non_constant, predictors))),
        F.array(*map(F.avg, columns)),
        F.array(
            *[
                F.array(*[F.covar_pop(predictor, column) for column in columns])
                for predictor in predictors
            ]
        ),
    ).first()
    if count < len(columns) or not all_non_constant:
        return count, None
    covariances = np.array(covariances)
    stddevs = np.sqrt(np.diag(covariances))
    correlations = covariances[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() < COLLINEARITY_TOLERANCE:
        return count, None
    slopes = np.linalg.solve(correlations, covariances[:, -1] / stddevs) / stddevs
    return count, [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def _is_non_constant(column: str) -> Column:
    """Check that min < max, since floating-point error can give a constant column a small nonzero variance."""
    return F.min(column) < F.max(column)


def _safe_correlation(x: str, y: str) -> Column:
    return F.when(
        _is_non_constant(x) & _is_non_constant(y),
        F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y)),
    )
