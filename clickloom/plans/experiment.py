"""Query plans for the A/B test funnel and each of its stages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import cohorts, funnel
from clickloom.operators.joins import Join, per_key, union_all
from clickloom.operators.sessions import exclude_bots, flag_exits
from clickloom.settings import AVAILABILITY_TEST, Experiment, Period
from clickloom.sources.catalog import publish_view
from clickloom.sources.schemas import SLOT_FLAGS
from clickloom.sources.scratch import get_results_dir
from clickloom.sources.tables import VersionedTable
from clickloom.sources.warehouse import Warehouse

_INPUTS = (
    "hit_data",
    "session_pageview",
    "session_search",
    "session_customer",
    "checkout_lines",
    "result_diffs",
)
# Tables joined on session_key, mapped to the date key that filters them to the experiment period.
_SESSION_LOGS = {
    "session_pageview": "session_start_date_key",
    "session_search": "session_search_date_key",
    "session_customer": "session_start_date_key",
}
# Skew threshold: within a co-located session, every results page is compared with every search.
_MAX_SESSION_ROWS = 4096


def build_funnel(
    tables: Warehouse,
    experiment: Experiment = AVAILABILITY_TEST,
    credit: funnel.CreditMode = "first",
    match: funnel.MatchMode = "substring",
    visitor_key: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Aggregate products viewed, carted and ordered from search, and their value, per exposed visitor.

    If given, ``visitor_key`` derives each hit's key from ``visitor_id``, overriding the stored key.
    """
    tables.require(*_INPUTS)
    if visitor_key:
        derived_key = visitor_key(F.col("visitor_id"))
        tables = tables.replacing(
            hit_data=tables.hits.withColumn("visitor_key", derived_key)
        )
    impacted_df = cohorts.impacted_visitors(tables.searches, tables.result_diffs)
    return funnel.visitor_scorecard(
        _build_attributed_searches(tables, experiment, credit, match), impacted_df
    )


def _build_attributed_searches(
    tables: Warehouse,
    experiment: Experiment,
    credit: funnel.CreditMode,
    match: funnel.MatchMode,
) -> DataFrame:
    def build_searches_with_exit_flag(
        session_tables: Warehouse, join: Join
    ) -> DataFrame:
        human_searches = _get_human_searches(session_tables, experiment, join)
        searches = flag_exits(
            human_searches,
            session_tables.sessions,
            "search_exit_flag",
            experiment.period,
            join,
        )
        return _build_exposed_searches(session_tables, searches, experiment, join)

    exposed_df = _per_session(build_searches_with_exit_flag, tables, experiment.period)
    return funnel.last_touch_search(
        exposed_df, _build_view_outcomes(tables, experiment, credit), match
    )


def _per_session(
    build: Callable[[Warehouse, Join], DataFrame], tables: Warehouse, period: Period
) -> DataFrame:
    """Use ``per_key`` to handle skew when joining a period's page views, searches and sessions."""

    def build_for_sessions(session_filter: Column, join: Join) -> DataFrame:
        filtered_tables = {
            name: tables.table(name).filter(session_filter) for name in _SESSION_LOGS
        }
        return build(tables.replacing(**filtered_tables), join)

    session_keys = union_all(
        tables.table(name).filter(period.has_key(date_key)).select("session_key")
        for name, date_key in _SESSION_LOGS.items()
    )
    return per_key(build_for_sessions, session_keys, "session_key", _MAX_SESSION_ROWS)


def _get_human_searches(
    tables: Warehouse, experiment: Experiment, join: Join
) -> DataFrame:
    searches = funnel.default_sort_searches(tables.searches, experiment.period)
    return exclude_bots(searches, tables.sessions, experiment.period, join)


def _build_exposed_searches(
    tables: Warehouse, searches: DataFrame, experiment: Experiment, join: Join
) -> DataFrame:
    cohort = cohorts.clean_cohort(cohorts.exposure_times(tables.hits, experiment))
    return funnel.exposed_searches(
        tables.pageviews, searches, cohort, experiment.period, join
    )


def _build_view_outcomes(
    tables: Warehouse, experiment: Experiment, credit: funnel.CreditMode
) -> DataFrame:
    period = experiment.period
    views = funnel.last_views(
        funnel.referred_views(tables.pageviews, tables.sessions, period)
    )
    orders = funnel.order_value(tables.checkouts, period)
    return funnel.attribute_orders_to_views(
        funnel.mark_carted(views, tables.hits, period), orders, credit
    )


def visitor_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each visitor ID to a portable numeric key and its stored warehouse key."""
    return cohorts.visitor_key_map(Warehouse.at(spark, data_dir).hits)


VISITOR_KEY_MAP_SQL = """
select visitor_id,
       ('0x' || left(md5(visitor_id), 15))::bigint as portable_key,
       min(visitor_key) as stored_key,
       count(distinct visitor_key) as stored_keys,
       min(date_time) as first_seen
from hit_data
where visitor_id is not null
group by visitor_id
"""


def first_exposure(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Return each visitor's first exposure time for each experiment arm."""
    hits = Warehouse.at(spark, data_dir).hits
    return cohorts.first_exposure(cohorts.exposure_times(hits, experiment))


IN_TEST = "between 20201006 and 20201021"

FIRST_EXPOSURE_SQL = f"""
select visitor_key,
       case post_evar43 when 'SkuAvailabilityControl' then 'CONTROL'
                        when 'SkuAvailabilityTest' then 'TEST' end as experience,
       min(date_time) as first_test_date_time
from hit_data
where visitor_key is not null and date_key {IN_TEST} and starts_with(post_evar43, 'SkuAvailability')
  and exclude_hit <= 0 and hit_source not in (5, 7, 8, 9)
group by all
"""


def clean_cohort(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Return exposures for visitors seen in exactly one arm."""
    hits = Warehouse.at(spark, data_dir).hits
    return cohorts.clean_cohort(cohorts.exposure_times(hits, experiment))


CLEAN_COHORT_SQL = f"""
select * from ({FIRST_EXPOSURE_SQL}) qualify count(experience) over (partition by visitor_key) = 1
"""


def exposed_searches(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Return the cohort's default-sort searches from first exposure onward, excluding bot sessions."""

    def build_distinct_searches(session_tables: Warehouse, join: Join) -> DataFrame:
        return _build_exposed_searches(
            session_tables,
            _get_human_searches(session_tables, experiment, join),
            experiment,
            join,
        ).distinct()

    return _per_session(
        build_distinct_searches, Warehouse.at(spark, data_dir), experiment.period
    )


EXPOSED_SEARCHES_SQL = f"""
with shown as (
    select visitor_key, session_key, clickstream_visit_page_num, page_name_key, search_page_num,
           split_part(page_name, ':', 3) as search_term, session_start_date_key,
           session_pageview_datetime as search_datetime, page_name, page_url,
           replace(product_list, ';', '') as prod_list
    from session_pageview
    where session_start_date_key {IN_TEST} and regexp_matches(page_name, '(?s)^(nav|user).search')
      and session_key not in (
          select session_key from session_customer
          where session_bot_flag = 1 and strftime(session_start_date, '%Y%m%d')::int {IN_TEST})
), asked as (
    select session_key, clickstream_visit_page_num, page_name_key, search_page_num, device_type,
           navigation_search_term as search_term,
           case when search_refinement_type = 'deals' then 'Deals Facet'
                when contains(page_name, 'deals') then 'Deals Search'
                else navigation_category_type end as navigation_category_type
    from session_search
    where session_search_date_key {IN_TEST} and search_sort_type = 'default'
)
select distinct shown.*, experience, first_test_date_time, device_type, navigation_category_type
from shown natural join asked join ({CLEAN_COHORT_SQL}) using (visitor_key)
where search_datetime >= first_test_date_time
"""


def view_to_cart(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Return search-referred product views, flagged if later added to cart and ranked newest first."""
    tables = Warehouse.at(spark, data_dir)
    views = funnel.referred_views(tables.pageviews, tables.sessions, experiment.period)
    return funnel.view_to_cart(views, tables.hits, experiment.period)


PAGE_IS_EXIT = f"""exists (
    from session_customer ending
    where ending.session_key = page.session_key and ending.exit_page_key = page.page_name_key
      and ending.session_start_date_key {IN_TEST})::int"""

_NEWEST_FIRST = (
    "view_datetime desc, previous_page_name, previous_page_name_key, pdp_exit_flag"
)

VIEW_TO_CART_SQL = f"""
with marked as (
    select distinct visitor_key, session_pageview_datetime as view_datetime, previous_page_name,
           previous_page_name_key, page_name, product as pdp_product,
           if(exists (
               from hit_data click
               where click.visitor_key = page.visitor_key and click.product_list[2:] = page.product
                 and click.date_time > page.session_pageview_datetime and click.date_key {IN_TEST}
                 and click.link_click_name like 'pdp_add to cart%'), product, null) as atc_product,
           {PAGE_IS_EXIT} as pdp_exit_flag
    from session_pageview page
    where session_start_date_key {IN_TEST} and page_template = 'prod_page'
      and regexp_matches(previous_page_name, '(?s)^(nav|user).search')
)
select *, row_number() over (partition by visitor_key, page_name, pdp_product, atc_product
                             order by {_NEWEST_FIRST}) as recency
from marked
"""


def order_value(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Sum demand and cost of goods by visitor, order time and product over the experiment period."""
    return funnel.order_value(
        Warehouse.at(spark, data_dir).checkouts, experiment.period
    )


ORDER_LINES = """(
    select *, customer_demand_line_qty as units,
           units * enterprise_demand_net_amt as line_demand,
           units * customer_demand_cogs_amt as line_cogs
    from checkout_lines where order_id is not null)"""

ORDER_VALUE_SQL = f"""
select visitor_key, order_date_key, order_datetime, product as ordered_product,
       sum(line_demand) as demand, sum(line_cogs) as cogs
from {ORDER_LINES}
where order_date_key {IN_TEST}
group by all
"""


def view_to_order(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Attribute the next order to each visitor's latest search-referred view of a product page."""
    return _build_view_outcomes(Warehouse.at(spark, data_dir), experiment, "first")


def _view_outcomes_sql(attribution_clause: str) -> str:
    return f"""
    with bought as ({ORDER_VALUE_SQL}), last_view as (
        select distinct on (visitor_key, page_name, pdp_product)
               visitor_key, page_name, pdp_product, view_datetime, previous_page_name,
               previous_page_name_key, pdp_exit_flag, atc_product
        from ({VIEW_TO_CART_SQL}) order by {_NEWEST_FIRST}
    )
    select * from last_view, lateral (
        select min(ordered_product) as ordered_product, sum(demand) as demand, sum(cogs) as cogs
        from (from bought
              where bought.visitor_key = last_view.visitor_key
                and ordered_product = pdp_product and order_datetime > view_datetime
              {attribution_clause}))
    """


VIEW_TO_ORDER_SQL = _view_outcomes_sql(
    "order by order_datetime, order_date_key limit 1"
)


def last_touch_search(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Attribute each viewed, carted or ordered product to the latest prior search that listed it."""
    tables = Warehouse.at(spark, data_dir)
    return _build_attributed_searches(tables, experiment, "first", "substring")


def _last_touch_sql(views: str, product_list_expr: str) -> str:
    return f"""
    with searched as (
        select *, {PAGE_IS_EXIT} as search_exit_flag from ({EXPOSED_SEARCHES_SQL}) page
    ), link as (
        select searched.visitor_key, session_start_date_key, search_datetime, search_page_num,
               searched.page_name, page_name_key, experience, first_test_date_time, device_type,
               navigation_category_type, prod_list, pdp_product, pdp_exit_flag, atc_product,
               ordered_product, demand, cogs, search_exit_flag
        from searched left join ({views}) viewed
          on viewed.visitor_key = searched.visitor_key and previous_page_name_key = page_name_key
         and view_datetime > search_datetime and contains({product_list_expr}, pdp_product)
    )
    (select distinct on (visitor_key, experience, device_type, pdp_product) *
     from link where pdp_product is not null order by search_datetime desc, link)
    union
    (from link where pdp_product is null)
    """


LAST_TOUCH_SEARCH_SQL = _last_touch_sql(VIEW_TO_ORDER_SQL, "prod_list")


def impacted_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors who made a search whose top two result rows differed between arms."""
    tables = Warehouse.at(spark, data_dir)
    return cohorts.impacted_visitors(tables.searches, tables.result_diffs)


IMPACTED_VISITORS_SQL = """
select distinct visitor_key
from (select *, navigation_search_term as search_term,
             user_search_results_returned_count as search_results_count from session_search)
join (select *, list_value(*columns('_slot_')) as slot_flags from result_diffs)
using (session_search_date, page_url, page_template, breadcrumb, search_term, search_results_count)
where visitor_key is not null and same_top_rows_flag = 0
  and list_count(slot_flags) = 6 and list_sum(slot_flags) < 6
"""


def arm_result_comparison(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = AVAILABILITY_TEST,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare each search's top slots between arms and write the result in the ``result_diffs`` schema."""
    tables = Warehouse.at(spark, data_dir)
    members = cohorts.arm_members(tables.hits, experiment)
    comparison_df = cohorts.compare_top_rows(
        tables.searches, tables.pageviews, members, experiment.period
    )
    table = VersionedTable(
        spark, f"{output_dir or get_results_dir(spark, data_dir)}/result_diffs"
    )
    table.replace(comparison_df)
    return table.read()


_SEARCH = ", ".join(cohorts.SEARCH_KEYS)
_SAME_SLOTS = ", ".join(
    f"(split_part(control_top, ',', {slot}) = split_part(test_top, ',', {slot}))::int as {flag}"
    for slot, flag in enumerate(SLOT_FLAGS, 1)
)

ARM_RESULT_COMPARISON_SQL = f"""
with made as (
    select * exclude (visitor_key), navigation_search_term as search_term,
           user_search_results_returned_count as search_results_count
    from session_search
    where session_search_date_key {IN_TEST} and search_page_num = 1 and search_sort_type = 'default'
), shown as (
    select session_key, clickstream_visit_page_num, page_name_key, experience,
           array_to_string([split_part(split_part(product_list, ',', slot), ';', 2)
                            for slot in range(1, 7)], ',') as top
    from session_pageview join ({CLEAN_COHORT_SQL}) using (visitor_key)
    where product_list <> '' and session_pageview_datetime >= first_test_date_time
), usual as (
    select distinct on ({_SEARCH}, experience) {_SEARCH}, experience, top
    from made join shown using (session_key, clickstream_visit_page_num, page_name_key)
    group by {_SEARCH}, experience, top
    order by count(distinct session_key) desc, top
)
select *, (control_top = test_top)::int as same_top_rows_flag, {_SAME_SLOTS}
from (select {_SEARCH}, top as control_top from usual where experience = 'CONTROL')
join (select {_SEARCH}, top as test_top from usual where experience = 'TEST') using ({_SEARCH})
"""


def experiment_funnel(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = AVAILABILITY_TEST,
    view: str = "experiment_funnel",
) -> DataFrame:
    """Build the per-visitor experiment funnel and publish it as a view, replacing it on reruns."""
    return publish_view(build_funnel(Warehouse.at(spark, data_dir), experiment), view)


def _funnel_sql(attributed_searches_sql: str) -> str:
    return f"""
    select visitor_key, experience, device_type, navigation_category_type,
           (visitor_key in ({IMPACTED_VISITORS_SQL}))::int as top_two_rows_impact_flag,
           count(distinct pdp_product) as pdp_count,
           count(distinct atc_product) as atc_count,
           count(distinct ordered_product) as ordered_product_count,
           sum(search_exit_flag)::bigint as exit_count,
           sum(pdp_exit_flag)::bigint as pdp_exit_count,
           sum(demand) as demand, sum(cogs) as cogs
    from ({attributed_searches_sql})
    group by visitor_key, experience, device_type, navigation_category_type
    """


EXPERIMENT_FUNNEL_SQL = _funnel_sql(LAST_TOUCH_SEARCH_SQL)


def experiment_funnel_full_credit(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Build the funnel with exact product ID matching, attributing all later orders of a product."""
    tables = Warehouse.at(spark, data_dir)
    return build_funnel(tables, experiment, credit="all", match="token")


EXPERIMENT_FUNNEL_FULL_CREDIT_SQL = _funnel_sql(
    _last_touch_sql(_view_outcomes_sql(""), "string_split(prod_list, ',')")
)
