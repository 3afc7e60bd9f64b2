"""Least-squares regressions from aggregated moments, for price sensitivity and rating drivers."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.pricing import PRICE, get_lowest_daily_prices
from clickloom.operators.review_insights import get_overall_ratings
from clickloom.operators.reviews import QUESTIONS, REVIEW_ID, aggregate_review_ratings
from clickloom.operators.sessions import flag_ordered_products
from clickloom.operators.slots import DATE
from clickloom.sources.literals import create_literal_df
from clickloom.sources.scratch import materialize

# Predictors whose correlation matrix has an eigenvalue below this are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-11


def price_sensitivity(
    pageviews: DataFrame, checkouts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Regress daily conversion rate on log price for each product with more than one price.

    Days are weighted by their viewing sessions. Each window partition holds one row per day.
    """
    daily_counts = materialize(
        pageviews.filter(F.col("product").isNotNull())
        .select("product", DATE, "session_key")
        .distinct()
        .transform(flag_ordered_products, checkouts, "won")
        .groupBy("product", DATE)
        .agg(F.count("*").alias("viewers"), F.sum("won").alias("buyers"))
    )
    with_prices = daily_counts.join(
        get_lowest_daily_prices(daily_counts, prices.filter(F.col(PRICE) > 0)),
        ["product", DATE],
    )
    viewers = F.col("viewers")
    buyers = F.col("buyers")
    log_price = F.log("lowest_price")
    product_window = Window.partitionBy("product")
    with_means = with_prices.withColumns(
        {
            "centre": F.sum(viewers * log_price).over(product_window)
            / F.sum(viewers).over(product_window),
            "rate": F.sum(buyers).over(product_window)
            / F.sum(viewers).over(product_window),
        }
    )
    centred_log_price = log_price - F.col("centre")
    excess_buyers = buyers - viewers * F.col("rate")
    slope = F.try_divide(
        F.sum(centred_log_price * excess_buyers),
        F.sum(viewers * centred_log_price * centred_log_price),
    )
    return (
        with_means.groupBy("product")
        .agg(
            F.count("*").alias("day_count"),
            F.sum(viewers).alias("viewing_sessions"),
            F.min("rate").alias("conversion_rate"),
            F.round(slope, 9).alias("slope"),
            F.round(F.min("rate") - slope * F.min("centre"), 9).alias("intercept"),
            (F.min("lowest_price") < F.max("lowest_price")).alias("repriced"),
        )
        .filter("repriced")
        .drop("repriced")
    )


def least_squares(df: DataFrame, predictors: Sequence[str], target: str) -> DataFrame:
    """Fit an ordinary least-squares model with an intercept and return one row per term.

    The fit uses the covariance matrix, computed in a single pass. The coefficients and
    ``r_squared`` are null without a unique solution; ``r_squared`` is also null for a constant target.
    """
    columns = [*predictors, target]
    count, means, covariances, has_variance = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*[F.covar_pop(a, b) for a in columns for b in columns]),
        F.array(*[F.min(column) < F.max(column) for column in columns]),
    ).first()
    coefficients, r_squared = [None] * len(columns), None
    if all(has_variance[:-1]):
        cov_matrix = np.reshape(covariances, (len(columns), len(columns)))
        cov_xx = cov_matrix[:-1, :-1]
        cov_xy = cov_matrix[:-1, -1]
        stddevs = np.sqrt(cov_xx.diagonal())
        if (
            np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
            > _COLLINEARITY_TOLERANCE
        ):
            slopes = np.linalg.solve(cov_xx, cov_xy)
            coefficients = [means[-1] - slopes @ means[:-1], *slopes]
            r_squared = (
                slopes @ cov_xy / cov_matrix[-1, -1] if has_variance[-1] else None
            )
    return create_literal_df(
        df.sparkSession,
        [
            (*term, count, r_squared)
            for term in zip(["intercept", *predictors], coefficients)
        ],
        "term string, coefficient double, observations bigint, r_squared double",
    )


def rating_drivers(reviews: DataFrame, answers: DataFrame) -> DataFrame:
    """Regress the overall rating on the four question ratings, using reviews that have all four."""
    ratings = get_overall_ratings(reviews).join(
        aggregate_review_ratings(answers), REVIEW_ID
    )
    question_ratings = [F.col(f"{name}_rating").alias(name) for name in QUESTIONS]
    observations = ratings.select(*question_ratings, "overall_rating").dropna()
    return least_squares(observations, list(QUESTIONS), "overall_rating")
