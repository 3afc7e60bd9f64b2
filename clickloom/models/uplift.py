"""Uplift model: the test arm's effect on each visitor's demand, given pre-experiment behaviour."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import is_order_line, is_product_page
from clickloom.functions.money import line_demand
from clickloom.operators.joins import union_all
from clickloom.settings import TEST, Period
from clickloom.sources.scratch import materialize

COVARIATES = (
    "views",
    "product_share",
    "searches",
    "mobile_share",
    "deals_share",
    "spend",
)

# The ridge penalty acts as a prior of this many visitors for whom all covariate effects are zero.
_PRIOR_VISITORS = 200


def add_covariates(
    visitors: DataFrame,
    pageviews: DataFrame,
    searches: DataFrame,
    checkouts: DataFrame,
    period: Period,
) -> DataFrame:
    """Add ``COVARIATES`` using only data from before ``period``, so treatment cannot affect them."""

    def aggregate_pre_period(
        df: DataFrame, date_key: str, **covariates: Column
    ) -> DataFrame:
        by_visitor = df.filter(F.col(date_key) < period.start_key).groupBy(
            "visitor_key"
        )
        return by_visitor.agg(
            *[covariate.alias(name) for name, covariate in covariates.items()]
        )

    def share_where(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    log_count = F.log1p(F.count("*"))
    histories = [
        aggregate_pre_period(
            pageviews,
            "session_pageview_date_key",
            views=log_count,
            product_share=share_where(is_product_page()),
        ),
        aggregate_pre_period(
            searches,
            "session_search_date_key",
            searches=log_count,
            mobile_share=share_where(F.col("device_type") == "mobile"),
            deals_share=share_where(F.col("search_refinement_type") == "deals"),
        ),
        aggregate_pre_period(
            checkouts.filter(is_order_line()),
            "order_date_key",
            spend=F.log1p(F.greatest(F.sum(line_demand()), F.lit(0))),
        ),
    ]
    for history in histories:
        visitors = visitors.join(history, "visitor_key", "left")
    return visitors.fillna(0.0, list(COVARIATES))


def estimate_uplift(
    visitors: DataFrame, covariates: Sequence[str] = COVARIATES, num_folds: int = 3
) -> DataFrame:
    """Estimate each visitor's expected demand under control and the ``uplift`` from the test arm.

    The ridge regression includes a treatment term and its interaction with every covariate.
    Visitors are scored out of fold, so comparing the arms among those flagged ``roll_out`` is not
    biased by leakage from their own outcomes.
    """
    terms = [F.lit(1.0), *map(F.col, covariates)]
    treatment = F.when(F.col("experience") == TEST, 0.5).otherwise(-0.5)
    features = array_to_vector(
        F.array(*terms[1:], *[treatment * term for term in terms])
    )
    visitors = materialize(
        visitors.withColumn("fold", F.pmod(F.xxhash64("visitor_key"), F.lit(num_folds)))
    )
    label = F.col("demand").cast("double")

    def score_fold(fold: int) -> DataFrame:
        training = visitors.filter(F.col("fold") != fold)
        training_size, has_both_arms, mean, stddev = training.agg(
            F.count("*"),
            F.min(treatment) < F.max(treatment),
            F.avg(label),
            F.stddev_pop(label),
        ).first()
        mean_demand = F.lit(mean or 0.0)
        uplift = F.lit(0.0)
        if has_both_arms and stddev:
            # Spark scales the label to unit variance and divides the penalty by the label's stddev.
            ridge = LinearRegression(
                solver="normal", regParam=stddev * _PRIOR_VISITORS / training_size
            )
            model = ridge.fit(
                training.select(features.alias("features"), label.alias("label"))
            )
            weights = [model.intercept, *map(float, model.coefficients)]
            mean_demand = sum(weight * term for weight, term in zip(weights, terms))
            uplift = sum(
                weight * term for weight, term in zip(weights[len(terms) :], terms)
            )
        return visitors.filter(F.col("fold") == fold).select(
            "visitor_key",
            "experience",
            label.alias("demand"),
            (mean_demand - uplift / 2).alias("expected_control_demand"),
            uplift.alias("uplift"),
            (uplift > 0).alias("roll_out"),
        )

    return union_all(map(score_fold, range(num_folds)))
