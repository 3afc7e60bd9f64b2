"""Experiment readouts: arm comparisons and validity checks."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import cohorts, readouts
from clickloom.operators.joins import flag_matches
from clickloom.plans.experiment import (
    CLEAN_COHORT_SQL,
    EXPERIMENT_FUNNEL_SQL,
    IMPACTED_VISITORS_SQL,
    IN_TEST,
    ORDER_LINES,
    build_funnel,
)
from clickloom.settings import AVAILABILITY_TEST, Experiment
from clickloom.sources.warehouse import Warehouse


def build_outcomes(tables: Warehouse, experiment: Experiment) -> DataFrame:
    """Compute post-exposure order outcomes for each visitor in either arm."""
    members = cohorts.arm_members(tables.hits, experiment)
    return readouts.compute_visitor_outcomes(
        members, tables.checkouts, experiment.period
    )


VISITOR_OUTCOMES_SQL = f"""
select member.visitor_key, experience, (count(order_id) > 0)::double as converted,
       count(distinct order_id)::double as orders, coalesce(sum(line_demand), 0)::double as demand
from ({CLEAN_COHORT_SQL}) member left join {ORDER_LINES} line
  on line.visitor_key = member.visitor_key and order_date_key {IN_TEST}
 and order_datetime > first_test_date_time
where experience is not null
group by all
"""


def experiment_readout(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Compare arms on conversion, orders and demand per exposed visitor, with lift and z-score."""
    return readouts.compare_arms(
        build_outcomes(Warehouse.at(spark, data_dir), experiment)
    )


_LIFT_STATS_SQL = """
    count(control) as control_visitors, count(test) as test_visitors,
    avg(control) as control_mean, avg(test) as test_mean,
    test_mean / nullif(control_mean, 0) - 1 as lift,
    sqrt(var_samp(control) / control_visitors + var_samp(test) / test_visitors) as std_error,
    (test_mean - control_mean) / nullif(std_error, 0) as z_score"""

_AMOUNT_BY_ARM_SQL = """
    if(experience = 'CONTROL', amount, null) as control,
    if(experience = 'TEST', amount, null) as test
"""

_UNPIVOTED_OUTCOMES_SQL = f"""(
    select visitor_key, metric, {_AMOUNT_BY_ARM_SQL}
    from ({VISITOR_OUTCOMES_SQL}) unpivot (amount for metric in (converted, orders, demand)))"""

EXPERIMENT_READOUT_SQL = f"""
select metric, {_LIFT_STATS_SQL}
from (values ('converted'), ('orders'), ('demand')) metrics(metric)
left join {_UNPIVOTED_OUTCOMES_SQL} using (metric)
group by metric
"""


def experiment_impact_readout(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Segment the readout by whether a visitor's top two result rows differed between arms.

    Any treatment effect should appear among the impacted visitors. The flag is post-treatment:
    it depends on searches made during the test, which the arm may itself influence.
    """
    tables = Warehouse.at(spark, data_dir)
    impacted = cohorts.impacted_visitors(tables.searches, tables.result_diffs)
    flag_col = "top_two_rows_impact_flag"
    outcomes = flag_matches(
        build_outcomes(tables, experiment), impacted, ["visitor_key"], flag_col
    )
    return readouts.compare_arms(outcomes, by=[flag_col])


EXPERIMENT_IMPACT_READOUT_SQL = f"""
select top_two_rows_impact_flag, metric, {_LIFT_STATS_SQL}
from (select *, (visitor_key in ({IMPACTED_VISITORS_SQL}))::int as top_two_rows_impact_flag
      from {_UNPIVOTED_OUTCOMES_SQL})
group by top_two_rows_impact_flag, metric
"""


def experiment_conversion_by_day(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Compute cumulative conversion lift by day to help detect novelty effects."""
    tables = Warehouse.at(spark, data_dir)
    members = cohorts.arm_members(tables.hits, experiment)
    return readouts.compare_cumulative_conversion(
        members, tables.checkouts, experiment.period
    )


EXPERIMENT_CONVERSION_BY_DAY_SQL = f"""
with member as (
    select experience, first_test_date_time::date as entered,
           (select min(order_datetime)::date from {ORDER_LINES} line
            where line.visitor_key = cohort.visitor_key and order_date_key {IN_TEST}
              and order_datetime > first_test_date_time) as converted
    from ({CLEAN_COHORT_SQL}) cohort where experience is not null
), known as (
    select day, coalesce(converted <= day, false)::double as amount, {_AMOUNT_BY_ARM_SQL}
    from (select unnest([entered, converted]) as day from member
          union select unnest(
              generate_series(date '2020-10-06', date '2020-10-21', interval 1 day))::date)
    left join member on entered <= day
    where day is not null
)
select day, {_LIFT_STATS_SQL} from known group by day
"""


def experiment_step_rates(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Compare funnel step rates between arms: cart adds, orders and exits per product viewed."""
    funnel = build_funnel(Warehouse.at(spark, data_dir), experiment)
    return readouts.compare_step_rates(funnel)


_STEP_TOTALS = " union all ".join(
    f"""select '{metric}' as metric, experience, coalesce(sum({numerator}), 0) as top, sum({denominator}) as base
        from funnel group by visitor_key, experience"""
    for metric, (numerator, denominator) in readouts.STEP_RATES.items()
)

EXPERIMENT_STEP_RATES_SQL = f"""
with funnel as ({EXPERIMENT_FUNNEL_SQL}), pooled as (
    select *, sum(top) over arm / nullif(sum(base) over arm, 0) as rate, avg(base) over arm as usual
    from ({_STEP_TOTALS}) window arm as (partition by metric, experience)
), arm as (
    select metric, experience, count(*) as visitors, min(rate) as mean,
           var_samp((top - rate * base) / usual) / count(*) as noise
    from pooled group by all
)
select metric, ifnull(a.visitors, 0) as control_visitors, ifnull(b.visitors, 0) as test_visitors,
       a.mean as control_mean, b.mean as test_mean, b.mean / nullif(a.mean, 0) - 1 as lift,
       sqrt(a.noise + b.noise) as std_error, (b.mean - a.mean) / nullif(std_error, 0) as z_score
from unnest({list(readouts.STEP_RATES)}) metrics(metric)
left join (from arm where experience = 'CONTROL') a using (metric)
left join (from arm where experience = 'TEST') b using (metric)
"""


def experiment_adjusted_demand(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Compute CUPED-adjusted demand per arm, using pre-experiment demand to reduce variance."""
    tables = Warehouse.at(spark, data_dir)
    outcomes = build_outcomes(tables, experiment)
    return readouts.compute_cuped_demand(
        readouts.with_prior_demand(outcomes, tables.checkouts, experiment.period)
    )


EXPERIMENT_ADJUSTED_DEMAND_SQL = f"""
with visitor as (
    select experience, demand as y,
           (select coalesce(sum(line_demand), 0)::double from {ORDER_LINES} line
            where line.visitor_key = outcome.visitor_key and order_date_key < 20201006) as x
    from ({VISITOR_OUTCOMES_SQL}) outcome
), adjusted as (
    select *, coalesce(covar_pop(x, y) over () / nullif(var_pop(x) over (), 0), 0) as slope,
           x - avg(x) over () as surplus
    from visitor
)
select experience, count(*) as visitors, min(slope) as theta,
       avg(y) as raw_mean, var_samp(y) as raw_variance,
       avg(y - slope * surplus) as adjusted_mean, var_samp(y - slope * surplus) as adjusted_variance
from adjusted
group by experience
"""


def experiment_bootstrap(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Bootstrap a confidence interval for each arm's demand per visitor, which is non-normal."""
    outcomes = build_outcomes(Warehouse.at(spark, data_dir), experiment)
    return readouts.bootstrap_demand(outcomes)


def sample_ratio_check(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Check daily cumulative arm sizes for sample ratio mismatch (SRM) against a 50/50 split."""
    hits = Warehouse.at(spark, data_dir).hits
    return readouts.check_sample_ratio(cohorts.arm_members(hits, experiment))


SAMPLE_RATIO_CHECK_SQL = f"""
select first_test_date_time::date as exposure_date,
       count(*) filter (experience = 'CONTROL') as new_control,
       count(*) filter (experience = 'TEST') as new_test,
       (sum(new_control) over (order by exposure_date))::bigint as total_control,
       (sum(new_test) over (order by exposure_date))::bigint as total_test,
       pow(total_control - total_test, 2) / (total_control + total_test) as chi_square,
       chi_square > 10.828 as mismatch
from ({CLEAN_COHORT_SQL})
where experience is not null
group by exposure_date
"""


def experiment_segment_cube(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Aggregate each arm's funnel by every combination of device, category and impact flag."""
    return readouts.build_segment_cube(
        build_funnel(Warehouse.at(spark, data_dir), experiment)
    )


EXPERIMENT_SEGMENT_CUBE_SQL = f"""
select experience,
       grouping(device_type, navigation_category_type, top_two_rows_impact_flag)::int as rolled_up,
       device_type, navigation_category_type, top_two_rows_impact_flag,
       count(distinct visitor_key) as visitors,
       count(distinct visitor_key) filter (pdp_count > 0) as viewers,
       count(distinct visitor_key) filter (atc_count > 0) as carters,
       count(distinct visitor_key) filter (ordered_product_count > 0) as buyers,
       coalesce(sum(demand), 0) as demand, coalesce(sum(cogs), 0) as cogs
from ({EXPERIMENT_FUNNEL_SQL})
where experience is not null
group by experience, cube (device_type, navigation_category_type, top_two_rows_impact_flag)
"""


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the arms of all experiments to detect contamination and interference."""
    return cohorts.experiment_overlap(Warehouse.at(spark, data_dir).hits)


EXPERIMENT_OVERLAP_SQL = """
with tagged as (
    select visitor_key,
           unnest(regexp_extract(post_evar43, '(?s)^(.+)(Control|Test)$', ['experiment', 'ending']))
    from hit_data
    where exclude_hit <= 0 and hit_source not in (5, 7, 8, 9)
), member as (
    select visitor_key, experiment,
           if(count(distinct ending) = 2, 'BOTH', upper(min(ending))) as arm
    from tagged where experiment <> '' group by all
)
select a.experiment as experiment_a, a.arm as arm_a, b.experiment as experiment_b, b.arm as arm_b,
       count(*) as visitors
from member a join member b on a.visitor_key = b.visitor_key and a.experiment <= b.experiment
group by all
"""
