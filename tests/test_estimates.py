"""Tests comparing sketch, sampling and bootstrap estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.operators import readouts, sketches
from clickloom.operators.traffic import sample_visitors
from clickloom.plans import search, traffic
from clickloom.plans.first_page import list_entries_sql
from clickloom.plans.readouts import VISITOR_OUTCOMES_SQL, experiment_bootstrap
from tests.messy_data import calendar
from tests.support import collect_sorted_rows, run_sql, get_sample_dir

IMPRESSIONS_SUBQUERY = (
    f"(from {list_entries_sql('session_pageview')} where listed <> '')"
)


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_dir):
    return get_sample_dir("sf0.01") if request.param == "sample" else messy_dir


def test_reach_approximates_distinct_session_count(spark, folder):
    exact = run_sql(
        folder,
        f"""select fiscal_year, fiscal_month, listed, count(distinct date_key),
                   count(distinct session_key)
            from {IMPRESSIONS_SUBQUERY} join fiscal_calendar on date_key = session_pageview_date_key
            group by all order by all""",
    )
    estimated = collect_sorted_rows(search.approx_product_reach(spark, folder))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    session_counts = [row[4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        session_counts, rel=0.05, abs=2
    )


def test_reach_sketches_have_bounded_size_and_merge_across_days(spark, table):
    views = spark.range(300_000).selectExpr(
        "id div 3 as session_key",
        "20200106 + id % 3 as session_pageview_date_key",
        "1 as page_name_key",
        "';1,;1' as product_list",
    )
    daily_sketches = sketches.build_daily_reach_sketches(views)
    assert all(len(row.sessions) < 10_000 for row in daily_sketches.collect())
    reach = sketches.estimate_monthly_reach(
        daily_sketches, table("fiscal_calendar", calendar())
    ).first()
    assert (reach.days_shown, reach.sessions_estimate) == (
        3,
        pytest.approx(100_000, rel=0.05),
    )


def test_finds_all_heavy_hitters(spark, folder):
    exact = dict(
        run_sql(
            folder, f"select listed, count(*) from {IMPRESSIONS_SUBQUERY} group by all"
        )
    )
    total = sum(exact.values())
    heavy_hitters = collect_sorted_rows(search.approx_heavy_products(spark, folder))
    assert {row[0] for row in heavy_hitters} >= {
        name for name, n in exact.items() if n >= 0.005 * total
    }
    for product, estimate, reported_total in heavy_hitters:
        assert exact[product] >= 0.004 * total and reported_total == total
        assert estimate == pytest.approx(exact[product], abs=0.001 * total)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "if(id % 200 = 0, 'heavy', if(id % 260 = 1, 'light', string(id)))"
    views = spark.range(200_000).selectExpr(f"';' || {product_expr} as product_list")
    [(name, estimate, total)] = sketches.find_frequent_products(
        views, shards=1
    ).collect()
    assert (name, estimate, total) == ("heavy", pytest.approx(1000, abs=200), 200_000)


def test_dwell_quantiles_are_within_rank_error(spark, folder):
    dwell_times = run_sql(
        folder,
        """with kept as (
               select distinct on (session_key, clickstream_visit_page_num) *,
                      epoch(session_pageview_datetime) as moment
               from session_pageview order by moment, page_template)
           select page_template, list(dwell order by dwell) from (
               select *, lead(moment) over (partition by session_key
                                            order by clickstream_visit_page_num) - moment as dwell
               from kept qualify dwell >= 0)
           group by all order by page_template nulls first""",
    )
    estimated = collect_sorted_rows(traffic.approx_dwell_quantiles(spark, folder))
    assert [row[:2] for row in estimated] == [
        (name, len(values)) for name, values in dwell_times
    ]
    for (_, count, *estimates), (_, values) in zip(estimated, dwell_times):
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(values, estimate) / count <= quantile + 0.005
            assert bisect_right(values, estimate) / count >= quantile - 0.005


def test_audience_overlap_covers_every_pair_of_top_terms(spark, folder):
    top_terms = run_sql(
        folder,
        """select navigation_search_term as term, list(visitor_key) from session_search
           where term is not null and visitor_key is not null
           group by term order by count(*) desc, term limit 20""",
    )
    exact = [
        (
            term_a,
            term_b,
            len({*visitors_a, *visitors_b}),
            len({*visitors_a} & {*visitors_b}),
        )
        for (term_a, visitors_a), (term_b, visitors_b) in combinations(
            sorted(top_terms), 2
        )
    ]
    assert collect_sorted_rows(search.approx_audience_overlap(spark, folder)) == exact


def test_estimates_overlap_when_audiences_exceed_sketch_capacity(spark):
    searches = spark.range(200_000).selectExpr(
        "if(id < 100000, 'a', 'b') as navigation_search_term",
        "id % 150000 as visitor_key",
    )
    [pair] = sketches.estimate_audience_overlap(searches).collect()
    assert pair.union_estimate == pytest.approx(150_000, rel=0.05)
    assert pair.shared_estimate == pytest.approx(50_000, rel=0.1)


def test_bootstrap_matches_numpy_resampling(spark):
    data_dir = get_sample_dir("sf0.01")
    demand_sql = (
        f"select experience, list(demand) from ({VISITOR_OUTCOMES_SQL}) group by all"
    )
    demand_by_arm = dict(run_sql(data_dir, demand_sql))
    arms = experiment_bootstrap(spark, data_dir).collect()
    assert {arm.experience for arm in arms} == {"CONTROL", "TEST"}
    for arm in arms:
        values = np.sort(demand_by_arm[arm.experience])
        means = (
            np.random.default_rng(0).choice(values, (20_000, len(values))).mean(axis=1)
        )
        assert (arm.visitors, arm.mean_demand) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert arm.std_error == pytest.approx(means.std(), rel=0.1)
        assert 0.01 < (means < arm.ci_low).mean() < 0.045
        assert 0.01 < (means > arm.ci_high).mean() < 0.045


def test_bootstrap_is_independent_of_partitioning_and_handles_single_visitor(spark):
    outcomes = spark.range(300).selectExpr(
        "id as visitor_key",
        "if(id = 9, 'TEST', 'CONTROL') as experience",
        "cast(id % 7 * 1.01 - 1 as decimal(12, 2)) as demand",
    )
    baseline = collect_sorted_rows(readouts.bootstrap_demand(outcomes.repartition(1)))
    assert (
        collect_sorted_rows(readouts.bootstrap_demand(outcomes.repartition(7)))
        == baseline
    )
    assert baseline[1] == pytest.approx(("TEST", 1, 1.02, 0, 1.02, 1.02))


def test_sample_includes_all_rows_of_sampled_visitors(spark, folder):
    population = run_sql(
        folder,
        """select visitor_key, count(a), count(b), count(c) from (
               select visitor_key, 1 as a from session_pageview
               union all by name select visitor_key, 1 as b from hit_data
               union all by name select visitor_key, 1 as c from checkout_lines)
           where visitor_key is not null group by all""",
    )
    sample = collect_sorted_rows(traffic.visitor_sample(spark, folder))
    assert set(sample) <= set(population)
    assert (
        abs(len(sample) - len(population) / 10) <= 1.5 * math.sqrt(len(population)) + 1
    )


def test_sampling_depends_only_on_visitor_key(spark):
    visitors = spark.range(20_000).toDF("visitor_key")
    in_subset = F.col("visitor_key") < 5000
    sample = sample_visitors(visitors.repartition(5), 0.1)
    assert sample.count() == pytest.approx(2000, abs=150)
    assert collect_sorted_rows(
        sample_visitors(spark.range(5000).toDF("visitor_key"), 0.1)
    ) == collect_sorted_rows(sample.filter(in_subset))
