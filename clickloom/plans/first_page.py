"""Query plans for the first-page slot report, its intermediate stages and its variants."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.events import SEARCH_TEMPLATES
from clickloom.functions.money import PRICE_ENDINGS
from clickloom.operators import pricing, slot_reports, slots
from clickloom.operators.joins import with_fiscal_dates
from clickloom.settings import FIRST_PAGE, WINTER_SEASON, Grid, Period
from clickloom.sources.catalog import publish_table
from clickloom.sources.scratch import new_scratch_path, get_results_dir
from clickloom.sources.tables import VersionedTable
from clickloom.sources.warehouse import Warehouse

# Fact tables that grow with traffic, mapped to the date key that assigns rows to a report week.
_DATE_KEYS = {
    "session_pageview": "session_pageview_date_key",
    "session_search": "session_search_date_key",
    "checkout_lines": "order_date_key",
}
_FEEDS = ("session_pageview", "session_search")


def build_first_pages(tables: Warehouse, period: Period) -> DataFrame:
    """Return the results page of each session's first category search per term."""
    searches = slots.get_first_searches(tables.searches, period)
    return slots.get_first_pages(tables.pageviews, searches, period)


def build_slot_report(
    tables: Warehouse,
    period: Period = WINTER_SEASON,
    grid: Grid = FIRST_PAGE,
    weight: slot_reports.Weight = "impression",
    endings: Mapping[str, str] = PRICE_ENDINGS,
) -> DataFrame:
    """Aggregate weekly traffic, price mix and conversions by product and first-page slot."""
    tables.require(*_DATE_KEYS, "sku_price", "fiscal_calendar")
    pages = build_first_pages(tables, period)
    session_counts = slot_reports.count_product_day_sessions(
        tables.pageviews, tables.checkouts, period
    )
    return slot_reports.slot_performance(
        pages,
        tables.prices,
        session_counts,
        tables.calendar,
        period,
        grid,
        weight,
        endings,
    )


def get_slot_report_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the report table, partitioned by fiscal week because updates overwrite whole weeks."""
    return VersionedTable(
        spark, f"{output_dir}/slot_performance", partition_by="fiscal_week"
    )


def update_slot_report(
    report: VersionedTable,
    tables: Warehouse,
    loaded_after: date,
    period: Period = WINTER_SEASON,
    endings: Mapping[str, str] = PRICE_ENDINGS,
) -> set[int]:
    """Rebuild the partitions affected by rows loaded after ``loaded_after``; return their weeks.

    All joins in the report match within a single day, so each week can be rebuilt independently.
    The affected date keys are passed to the input scans as literals to enable partition pruning.
    """
    pageview_dates, search_dates = (
        tables.table(feed)
        .filter((F.col("load_date") > loaded_after) & period.has_key(_DATE_KEYS[feed]))
        .select(F.col(_DATE_KEYS[feed]).alias("date_key"))
        for feed in _FEEDS
    )
    calendar = tables.calendar.filter(period.has_key("date_key"))
    weeks = report.partitions_of(
        with_fiscal_dates(pageview_dates.union(search_dates), calendar, "date_key")
    )
    if weeks:
        days = [
            row.date_key
            for row in calendar.filter(F.col("fiscal_week").isin(weeks)).collect()
        ]
        pruned_tables = {
            name: tables.table(name).filter(F.col(date_key).isin(days))
            for name, date_key in _DATE_KEYS.items()
        }
        report_df = build_slot_report(
            tables.replacing(**pruned_tables), period, endings=endings
        )
        report.replace_partitions(report_df, weeks)
    return weeks


def _build_effective_prices(tables: Warehouse, period: Period) -> DataFrame:
    impression_counts = slot_reports.count_impressions(
        build_first_pages(tables, period)
    )
    return pricing.get_effective_prices(impression_counts, tables.prices, period)


def first_searches(
    spark: SparkSession, data_dir: str, period: Period = WINTER_SEASON
) -> DataFrame:
    """Return each session's first unrefined category search per term, with its occurrence count."""
    return slots.get_first_searches(Warehouse.at(spark, data_dir).searches, period)


def typed_first_searches(
    spark: SparkSession, data_dir: str, period: Period = WINTER_SEASON
) -> DataFrame:
    """Return first searches including typed queries, preserving the visitor's spelling."""
    searches = Warehouse.at(spark, data_dir).searches
    return slots.get_first_searches(
        searches, period, SEARCH_TEMPLATES, categories=("cat", "query")
    )


SEASON_FILTER_SQL = "between 20191229 and 20200308"


def _first_searches_sql(templates: str, categories: str) -> str:
    return f"""
    select session_key, session_search_date_key, page_template as search_type,
           if(page_template = 'nav_search', navigation_search_term, user_search_term)
               as search_term,
           page_name_key,
           count(distinct clickstream_visit_page_num) as count_times,
           min(clickstream_visit_page_num) as first_time
    from session_search
    where session_search_date_key {SEASON_FILTER_SQL} and page_template in ({templates})
      and navigation_category_type in ({categories}) and search_page_num = 1
      and search_refinement_type = '' and user_search_results_returned_count > 0
    group by session_key, session_search_date_key, search_type, search_term, page_name_key
    """


FIRST_SEARCHES_SQL = _first_searches_sql("'nav_search'", "'cat'")
TYPED_FIRST_SEARCHES_SQL = _first_searches_sql(
    "'nav_search', 'user_search'", "'cat', 'query'"
)


def slot_impressions(
    spark: SparkSession, data_dir: str, period: Period = WINTER_SEASON
) -> DataFrame:
    """Return one row per product impression in a first search, with its slot and grid position."""
    return slots.build_slot_impressions(
        build_first_pages(Warehouse.at(spark, data_dir), period)
    )


def list_entries_sql(pages_sql: str) -> str:
    """Return SQL that explodes each page's product list into ``list_position`` and ``listed``."""
    return f"""(
        select *, generate_subscripts(string_split(product_list, ','), 1)::int as list_position,
               split_part(unnest(string_split(product_list, ',')), ';', 2) as listed
        from {pages_sql})"""


_FIRST_PAGE_ENTRIES = list_entries_sql(f"""(
    from session_pageview join (
        select * rename (session_search_date_key as session_pageview_date_key,
                         first_time as clickstream_visit_page_num) from ({FIRST_SEARCHES_SQL}))
    using (session_key, page_name_key, session_pageview_date_key, clickstream_visit_page_num)
    where session_start_date_key {SEASON_FILTER_SQL})""")

SLOT_IMPRESSIONS_SQL = f"""
select session_key, clickstream_visit_page_num, session_pageview_date_key, session_pageview_date,
       page_name_key, search_type, search_term, listed as product,
       list_position as search_slot_number,
       (list_position - 1) // 3 + 1 as row_id, (list_position - 1) % 3 + 1 as column_id
from {_FIRST_PAGE_ENTRIES}
where list_position <= 30
"""


def slots_by_offset(
    spark: SparkSession, data_dir: str, period: Period = WINTER_SEASON
) -> DataFrame:
    """Number slots by each ID's first offset in the product list, making duplicates adjacent."""
    return slots.number_slots_by_offset(
        build_first_pages(Warehouse.at(spark, data_dir), period)
    )


SLOTS_BY_OFFSET_SQL = f"""
select session_key, clickstream_visit_page_num, session_pageview_date_key, page_name_key,
       search_term, (row_number() over page)::int as search_slot_number, listed as product,
       list_position
from {_FIRST_PAGE_ENTRIES}
window page as (partition by session_key, clickstream_visit_page_num, session_pageview_date_key,
                             page_name_key, search_term
                order by greatest(strpos(product_list, listed), 1), list_position, listed)
qualify search_slot_number <= 30
"""


def effective_prices(
    spark: SparkSession, data_dir: str, period: Period = WINTER_SEASON
) -> DataFrame:
    """Return effective SKU prices per product and impression date, classified by price ending."""
    return _build_effective_prices(Warehouse.at(spark, data_dir), period)


def price_class_sql(price_expr: str) -> str:
    return f"""case regexp_extract({price_expr}::varchar, '(9|93|83|73)$')
        when '9' then 'Sale' when '93' then 'Clearance' when '83' then 'Super Clearance'
        when '73' then 'Outlet' else 'Regular' end"""


EFFECTIVE_PRICES_SQL = f"""
select shown.*, sku, sku_status_desc, current_corp_price,
       {price_class_sql("current_corp_price")} as price_type, eff_start_datetime, eff_end_datetime
from (select distinct session_pageview_date_key, session_pageview_date, product
      from ({SLOT_IMPRESSIONS_SQL})) shown
join sku_price using (product)
where eff_start_datetime <= session_pageview_date
  and eff_end_datetime >= greatest(session_pageview_date, date '2019-12-29')
"""


def price_mix(
    spark: SparkSession, data_dir: str, period: Period = WINTER_SEASON
) -> DataFrame:
    """Compute each displayed product's daily price range and SKU count per price class."""
    return pricing.compute_price_mix(
        _build_effective_prices(Warehouse.at(spark, data_dir), period)
    )


PRICE_MIX_SQL = f"""
select session_pageview_date_key, session_pageview_date, product,
       min(price) as min_sku_price, max(price) as max_sku_price,
       (sign(sum(price)) * ((abs(sum(price) * 2000000)::hugeint // count(price) + 1) // 2)::bigint
        * 0.000001)::decimal(16, 6) as avg_sku_price,
       count(distinct sku) as total_sku,
       count(distinct sku) filter (price_type = 'Sale') as sale_sku,
       count(distinct sku) filter (price_type = 'Super Clearance') as super_clearance_sku,
       count(distinct sku) filter (price_type = 'Clearance') as clearance_sku,
       count(distinct sku) filter (price_type = 'Regular') as regular_sku,
       count(distinct sku) filter (price_type = 'Outlet') as outlet_sku
from (select *, current_corp_price as price from ({EFFECTIVE_PRICES_SQL}))
group by all
"""


def product_day_sessions(
    spark: SparkSession, data_dir: str, period: Period = WINTER_SEASON
) -> DataFrame:
    """Count viewing sessions and converting sessions by product and day."""
    tables = Warehouse.at(spark, data_dir)
    return slot_reports.count_product_day_sessions(
        tables.pageviews, tables.checkouts, period
    )


PRODUCT_DAY_SESSIONS_SQL = f"""
select product, date_key, count(distinct viewer) as sessions_pdp,
       count(distinct buyer) as sessions_convert
from (select product, session_pageview_date_key as date_key, session_key as viewer
      from session_pageview
      union all by name
      select product, order_date_key as date_key, session_key as buyer
      from checkout_lines where order_id is not null)
where product is not null and date_key {SEASON_FILTER_SQL}
group by all
"""


def slot_performance(
    spark: SparkSession,
    data_dir: str,
    period: Period = WINTER_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Fully refresh and publish the ``slot_performance`` table, then return its contents."""
    report_df = build_slot_report(Warehouse.at(spark, data_dir), period)
    report = get_slot_report_table(
        spark, output_dir or get_results_dir(spark, data_dir)
    )
    report.replace(report_df)
    publish_table(report, "slot_performance")
    return report.read()


_PLACEMENT_COLUMNS_SQL = (
    "fiscal_week, fiscal_month, search_type, search_term, product, search_slot_number"
)
_PRICE_MIX_COLUMNS_SQL = ", ".join(pricing.PRICE_MIX_COLUMNS)


def _slot_report_sql(set_quantifier: str) -> str:
    return f"""
    select * exclude (days), list_sum([day.pdp for day in days])::bigint as sessions_pdp,
           list_sum([day.converted for day in days])::bigint as sessions_convert
    from (
        select {_PLACEMENT_COLUMNS_SQL}, row_id, column_id, {_PRICE_MIX_COLUMNS_SQL},
               count(distinct session_key) as searches,
               list({set_quantifier} struct_pack(date_key, pdp := coalesce(sessions_pdp, 0),
                                               converted := coalesce(sessions_convert, 0))) as days
        from (select *, session_pageview_date_key as date_key from ({SLOT_IMPRESSIONS_SQL}))
        join ({PRICE_MIX_SQL}) using (session_pageview_date_key, product)
        join fiscal_calendar using (date_key)
        left join ({PRODUCT_DAY_SESSIONS_SQL}) using (date_key, product)
        group by all)
    """


SLOT_PERFORMANCE_SQL = _slot_report_sql("all")


def slot_performance_day_weighted(
    spark: SparkSession, data_dir: str, period: Period = WINTER_SEASON
) -> DataFrame:
    """Build the slot report, counting a product's sessions once per day, not per impression."""
    return build_slot_report(Warehouse.at(spark, data_dir), period, weight="day")


SLOT_PERFORMANCE_DAY_WEIGHTED_SQL = _slot_report_sql("distinct")


def slot_performance_incremental(
    spark: SparkSession,
    data_dir: str,
    period: Period = WINTER_SEASON,
    loaded_after: date = date(2020, 2, 26),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored slot report and return each row with its change type.

    If the table does not exist, initialize it from rows loaded on or before ``loaded_after``.
    """
    tables = Warehouse.at(spark, data_dir)
    report = get_slot_report_table(
        spark, output_dir or new_scratch_path(spark, "reports")
    )
    if not report.exists():
        cutoff_filter = F.col("load_date") <= loaded_after
        initial_tables = tables.replacing(
            **{feed: tables.table(feed).filter(cutoff_filter) for feed in _FEEDS}
        )
        report.replace(build_slot_report(initial_tables, period))
    previous_df = report.read()
    update_slot_report(report, tables, loaded_after, period)
    return slot_reports.with_change_type(report.read(), previous_df)


SLOT_PERFORMANCE_INCREMENTAL_SQL = f"""
with early_views as (from session_pageview where load_date <= date '2020-02-26'),
early_searches as (from session_search where load_date <= date '2020-02-26'),
earlier as (
    with session_pageview as (from early_views), session_search as (from early_searches)
    select row({_PLACEMENT_COLUMNS_SQL}, {_PRICE_MIX_COLUMNS_SQL}) as report_key,
           [searches, sessions_pdp, sessions_convert] as figures
    from ({SLOT_PERFORMANCE_SQL})
)
select report.*,
       case when figures is null then 'inserted'
            when figures = [searches, sessions_pdp, sessions_convert] then 'unchanged'
            else 'updated' end as change_type
from ({SLOT_PERFORMANCE_SQL}) report
left join earlier on report_key is not distinct from row({_PLACEMENT_COLUMNS_SQL}, {_PRICE_MIX_COLUMNS_SQL})
"""


def dropped_impressions(
    spark: SparkSession, data_dir: str, period: Period = WINTER_SEASON
) -> DataFrame:
    """Count impressions excluded from the slot report, by product and reason."""
    tables = Warehouse.at(spark, data_dir)
    pages = build_first_pages(tables, period)
    return slot_reports.count_dropped_impressions(
        pages, tables.prices, tables.calendar, period
    )


DROPPED_IMPRESSIONS_SQL = f"""
select product,
       case when fiscal_week is null then 'no_calendar_day'
            when product not in (select product from sku_price where product is not null)
                then 'unknown_product'
            else 'no_price_in_force' end as reason,
       count(*) as impressions, count(distinct session_key) as sessions,
       min(session_pageview_date_key) as first_date_key,
       max(session_pageview_date_key) as last_date_key
from ({SLOT_IMPRESSIONS_SQL})
left join (select distinct session_pageview_date_key, product, true as priced
           from ({PRICE_MIX_SQL})) using (session_pageview_date_key, product)
left join fiscal_calendar on date_key = session_pageview_date_key
where fiscal_week is null or priced is null
group by all
"""


def price_class_exposure(
    spark: SparkSession, data_dir: str, period: Period = WINTER_SEASON
) -> DataFrame:
    """Compute each price class's weekly impression share per grid row."""
    tables = Warehouse.at(spark, data_dir)
    pages = build_first_pages(tables, period)
    return slot_reports.compute_price_class_exposure(
        pages, tables.prices, tables.calendar, period
    )


PRICE_CLASS_EXPOSURE_SQL = f"""
with taken as (
    select *, count(*) over (partition by fiscal_year, fiscal_week, row_id) as row_total
    from ({SLOT_IMPRESSIONS_SQL})
    join (select session_pageview_date_key, product, list(distinct price_type) as classes
          from ({EFFECTIVE_PRICES_SQL}) group by all) using (session_pageview_date_key, product)
    join fiscal_calendar on date_key = session_pageview_date_key
)
select fiscal_year, fiscal_week, row_id, price_type, count(*) as impressions,
       count(distinct product) as products, count(*) / min(row_total) as impression_share
from (select *, unnest(classes) as price_type from taken)
group by all
"""
