"""Statistics for comparing experiment arms. The unit of analysis is the exposed visitor."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import as_date
from clickloom.functions.events import is_order_line
from clickloom.functions.money import line_demand
from clickloom.functions.stats import sample_variance, sum_or_zero
from clickloom.operators.joins import skew_join
from clickloom.settings import CONTROL, TEST, Period

METRICS = ("converted", "orders", "demand")

# Maps each funnel rate to its (numerator, denominator) columns.
STEP_RATES = {
    "carted_per_viewed": ("atc_count", "pdp_count"),
    "ordered_per_viewed": ("ordered_product_count", "pdp_count"),
    "exits_per_viewed": ("pdp_exit_count", "pdp_count"),
    "demand_per_ordered": ("demand", "ordered_product_count"),
}

_ARMS = {"control": CONTROL, "test": TEST}

# Chi-square critical value for one degree of freedom at p = 0.001.
SRM_CHI_SQUARE_THRESHOLD = 10.828


def get_post_exposure_order_lines(
    members: DataFrame, checkouts: DataFrame, period: Period
) -> DataFrame:
    """Return the order lines that ``members`` placed in the period after their first exposure."""
    order_lines = checkouts.filter(is_order_line() & period.has_key("order_date_key"))
    after_exposure = F.col("order_datetime") > F.col("first_test_date_time")
    return skew_join(order_lines, members, ["visitor_key"], condition=after_exposure)


def compute_visitor_outcomes(
    members: DataFrame, checkouts: DataFrame, period: Period
) -> DataFrame:
    """Add ``converted``, ``orders`` and ``demand`` to each member, using 0 if they have no orders."""
    buyer_outcomes = (
        get_post_exposure_order_lines(members, checkouts, period)
        .groupBy("visitor_key")
        .agg(
            F.lit(1).alias("converted"),
            F.count_distinct("order_id").alias("orders"),
            F.sum(line_demand()).alias("demand"),
        )
    )
    return members.join(buyer_outcomes, "visitor_key", "left").fillna(0, list(METRICS))


def with_prior_demand(
    visitors: DataFrame, checkouts: DataFrame, period: Period
) -> DataFrame:
    """Add ``prior_demand``, each visitor's total demand before the period."""
    prior_demand = (
        checkouts.filter(is_order_line() & (F.col("order_date_key") < period.start_key))
        .groupBy("visitor_key")
        .agg(F.sum(line_demand()).alias("prior_demand"))
    )
    return visitors.join(prior_demand, "visitor_key", "left").fillna(
        0, ["prior_demand"]
    )


def compare_arms(
    outcomes: DataFrame, by: Sequence[str] = (), metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the arm means, lift and Welch's z-score for each metric and ``by`` group.

    If ``by`` is empty, the result has one row per metric even when there are no visitors.
    """

    def summarize_metric(metric: str) -> Column:
        fields = [F.lit(metric).alias("metric")]
        for prefix, arm in _ARMS.items():
            value = F.when(F.col("experience") == arm, F.col(metric).cast("double"))
            variance_of_mean = F.try_divide(sample_variance(value), F.count(value))
            fields += _arm_summary_columns(
                prefix, F.count(value), F.avg(value), variance_of_mean
            )
        return F.struct(*fields)

    summaries = outcomes.groupBy(*by).agg(
        F.array(*map(summarize_metric, metrics)).alias("metrics")
    )
    return _compute_lift_stats(
        summaries.select(*by, F.inline("metrics")), *by, "metric"
    )


def compare_step_rates(funnel: DataFrame) -> DataFrame:
    """Compare the arms on the funnel ratio metrics in ``STEP_RATES``.

    Randomization is by visitor, not product, and a visitor's product rows are correlated. Treating
    them as independent would understate the standard error, so the delta method is used.
    """
    columns = dict.fromkeys(column for pair in STEP_RATES.values() for column in pair)
    visitors = funnel.groupBy("visitor_key", "experience").agg(
        *[sum_or_zero(column).cast("double").alias(column) for column in columns]
    )

    def summarize_metric(metric: str) -> Column:
        fields = [F.lit(metric).alias("metric")]
        for prefix, arm in _ARMS.items():
            numer, denom = (
                F.when(F.col("experience") == arm, F.col(c)) for c in STEP_RATES[metric]
            )
            n = F.count(denom)
            y = F.sum(numer)
            x = F.sum(denom)
            # Expanded form of sum((numer * x - denom * y) ** 2), which is exact for counts.
            sum_squares = (
                x**2 * F.sum(numer**2)
                - 2 * x * y * F.sum(numer * denom)
                + y**2 * F.sum(denom**2)
            )
            ratio_variance = F.try_divide(F.abs(sum_squares) * n, (n - 1) * x**4)
            fields += _arm_summary_columns(
                prefix, n, F.try_divide(y, x), ratio_variance
            )
        return F.struct(*fields)

    summaries = visitors.agg(
        F.array(*map(summarize_metric, STEP_RATES)).alias("metrics")
    )
    return _compute_lift_stats(summaries.select(F.inline("metrics")), "metric")


def compare_cumulative_conversion(
    members: DataFrame, checkouts: DataFrame, period: Period
) -> DataFrame:
    """Compare the arms' cumulative conversion at the end of each day, including inactive days.

    Each visitor has one exposure date and at most one conversion date, so running sums avoid
    computing a separate readout for each day.
    """
    exposures = members.select(
        "experience", as_date("first_test_date_time").alias("day")
    )
    conversions = (
        get_post_exposure_order_lines(members, checkouts, period)
        .groupBy("visitor_key", "experience")
        .agg(as_date(F.min("order_datetime")).alias("day"))
    )
    daily_aggs = []
    summaries = []
    cumulative_window = Window.orderBy("day")
    for prefix, arm in _ARMS.items():
        in_arm = F.col("experience") == arm
        is_exposure = F.isnull("visitor_key")
        daily_aggs.append(F.count_if(in_arm & is_exposure).alias(f"{prefix}_entries"))
        daily_aggs.append(
            F.count_if(in_arm & ~is_exposure).alias(f"{prefix}_conversions")
        )
        n = F.sum(f"{prefix}_entries").over(cumulative_window)
        rate = F.try_divide(F.sum(f"{prefix}_conversions").over(cumulative_window), n)
        summaries += _arm_summary_columns(
            prefix, n, rate, F.try_divide(rate * (1 - rate), n - 1)
        )
    date_spine = F.explode(F.sequence(F.lit(period.start), F.lit(period.end))).alias(
        "day"
    )
    events = exposures.unionByName(conversions, allowMissingColumns=True).unionByName(
        members.sparkSession.range(1).select(date_spine), allowMissingColumns=True
    )
    return _compute_lift_stats(
        events.groupBy("day").agg(*daily_aggs).select("day", *summaries), "day"
    )


def _arm_summary_columns(
    prefix: str, visitors: Column, mean: Column, variance_of_mean: Column
) -> list[Column]:
    """Alias an arm's sample size, mean and variance of the mean for ``_compute_lift_stats``."""
    stats = {"visitors": visitors, "mean": mean, "noise": variance_of_mean}
    return [stat.alias(f"{prefix}_{name}") for name, stat in stats.items()]


def _compute_lift_stats(summaries: DataFrame, *keys: str) -> DataFrame:
    std_error = F.sqrt(F.col("control_noise") + F.col("test_noise"))
    return summaries.select(
        *keys,
        "control_visitors",
        "test_visitors",
        "control_mean",
        "test_mean",
        (F.try_divide("test_mean", "control_mean") - 1).alias("lift"),
        std_error.alias("std_error"),
        F.try_divide(F.col("test_mean") - F.col("control_mean"), std_error).alias(
            "z_score"
        ),
    )


def compute_cuped_demand(outcomes: DataFrame) -> DataFrame:
    """Compute each arm's raw and CUPED-adjusted demand, with ``prior_demand`` as the covariate.

    The adjustment is linear, so the adjusted mean and variance follow from the per-arm and pooled
    moments. A single pass computes all three rows.
    """
    x = F.col("prior_demand").cast("double")
    y = F.col("demand").cast("double")
    moments = outcomes.rollup("experience").agg(
        F.count("*").alias("visitors"),
        F.avg(x).alias("prior_mean"),
        F.avg(y).alias("raw_mean"),
        sample_variance(x).alias("prior_variance"),
        sample_variance(y).alias("raw_variance"),
        F.covar_samp(x, y).alias("covariance"),
    )

    def get_pooled(value: Column) -> Column:
        return F.max(F.when(F.isnull("experience"), value)).over(Window.partitionBy())

    theta = F.coalesce(
        get_pooled(F.try_divide("covariance", "prior_variance")), F.lit(0.0)
    )
    mean = F.col("raw_mean") - theta * (
        F.col("prior_mean") - get_pooled(F.col("prior_mean"))
    )
    explained_variance = theta * (
        2 * F.col("covariance") - theta * F.col("prior_variance")
    )
    variance = F.col("raw_variance") - explained_variance
    return moments.select(
        "experience",
        "visitors",
        theta.alias("theta"),
        "raw_mean",
        "raw_variance",
        mean.alias("adjusted_mean"),
        F.when(variance < 0, 0.0).otherwise(variance).alias("adjusted_variance"),
    ).filter(F.col("experience").isNotNull())


def bootstrap_demand(
    outcomes: DataFrame, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute each arm's mean demand with a bootstrap standard error and 95% confidence interval.

    Uses the Poisson bootstrap, deriving each weight from a hash of the visitor and resample.
    Tasks need no coordination, retries are deterministic, and each task shuffles only one row per
    arm and resample. Resample 0 is the observed data.
    """
    resample = F.col("resample")
    weight = F.when(resample == 0, 1).otherwise(_uniform_to_poisson(F.col("lot")))
    means = (
        # Rows are small but expensive to process, so parallelism must not depend on input size.
        outcomes.repartition(
            outcomes.sparkSession.sparkContext.defaultParallelism, "visitor_key"
        )
        .select(
            "experience",
            "visitor_key",
            (F.col("demand") * 100).cast("bigint").alias("cents"),
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("lot", F.xxhash64(F.lit(seed), "visitor_key", "resample"))
        .withColumn("draws", weight)
        .groupBy("experience", "resample")
        .agg(
            F.sum("draws").alias("size"),
            F.sum(F.col("draws") * F.col("cents")).alias("cents"),
        )
        .withColumn("mean", F.try_divide("cents", "size") / 100)
    )
    resampled_mean = F.when(resample > 0, F.col("mean"))
    # Fix the summation order so floating-point results are exactly reproducible.
    sorted_means = means.repartition("experience").sortWithinPartitions("resample")
    return sorted_means.groupBy("experience").agg(
        F.min_by("size", resample).alias("visitors"),
        F.min_by("mean", resample).alias("mean_demand"),
        F.stddev(resampled_mean).alias("std_error"),
        F.percentile(resampled_mean, 0.025).alias("ci_low"),
        F.percentile(resampled_mean, 0.975).alias("ci_high"),
    )


def _uniform_to_poisson(uniform: Column) -> Column:
    """Convert a uniform 64-bit integer to a Poisson count with mean 1."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    return sum(
        (uniform >= int((probability - 0.5) * 2**64)).cast("int") for probability in cdf
    )


def check_sample_ratio(members: DataFrame) -> DataFrame:
    """Compute daily and cumulative arm sizes and test for sample ratio mismatch against 50/50.

    The unpartitioned window processes only one row per day.
    """
    cumulative_window = Window.orderBy("exposure_date")
    control = F.col("total_control")
    test = F.col("total_test")
    return (
        members.groupBy(as_date("first_test_date_time").alias("exposure_date"))
        .agg(
            F.count_if(F.col("experience") == CONTROL).alias("new_control"),
            F.count_if(F.col("experience") == TEST).alias("new_test"),
        )
        .withColumn("total_control", F.sum("new_control").over(cumulative_window))
        .withColumn("total_test", F.sum("new_test").over(cumulative_window))
        .withColumn("chi_square", F.pow(control - test, 2) / (control + test))
        .withColumn("mismatch", F.col("chi_square") > SRM_CHI_SQUARE_THRESHOLD)
    )


def build_segment_cube(funnel: DataFrame) -> DataFrame:
    """Aggregate the funnel by arm and every combination of device, category and impact flag.

    ``rolled_up`` is a bitmask of the omitted dimensions: device (4), category (2), impact flag (1).
    Pre-aggregating to one row per cell and visitor turns four distinct counts into plain counts.
    """
    segments = ["device_type", "navigation_category_type", "top_two_rows_impact_flag"]
    steps = {
        "viewers": "pdp_count",
        "carters": "atc_count",
        "buyers": "ordered_product_count",
    }
    masked_segments = [
        F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(segment)).alias(segment)
        for segment, bit in zip(segments, (4, 2, 1))
    ]
    amount_aggs = [
        sum_or_zero("demand").alias("demand"),
        sum_or_zero("cogs").alias("cogs"),
    ]
    return (
        funnel.filter(F.col("experience").isNotNull())
        .withColumn("rolled_up", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy("visitor_key", "experience", "rolled_up", *masked_segments)
        .agg(*[F.max(column).alias(column) for column in steps.values()], *amount_aggs)
        .groupBy("experience", "rolled_up", *segments)
        .agg(
            F.count("*").alias("visitors"),
            *[
                F.count_if(F.col(column) > 0).alias(name)
                for name, column in steps.items()
            ],
            *amount_aggs,
        )
    )
