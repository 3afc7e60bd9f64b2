"""Experiment cohorts: participating visitors, their arms and their first exposure times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column
from clickloom.functions.events import PAGE_NUMBER, is_included_hit, is_tracked_hit
from clickloom.functions.lists import entry_product, list_entries
from clickloom.functions.text import portable_key
from clickloom.operators.joins import skew_join
from clickloom.settings import BOTH, CONTROL, TEST, Experiment, Period
from clickloom.sources.schemas import SLOT_FLAGS

# Columns that identify the same search across visitors.
SEARCH_KEYS = [
    "session_search_date",
    "page_url",
    "page_template",
    "search_term",
    "breadcrumb",
    "search_results_count",
]
_SEARCH_COLUMN_RENAMES = {
    "navigation_search_term": "search_term",
    "user_search_results_returned_count": "search_results_count",
}

_ARM_TAG_PATTERN = r"(?s)\A(.+)(Control|Test)\z"


def arm_status(saw_control: Column, saw_test: Column) -> Column:
    """Return a visitor's arm, ``BOTH`` if exposed to both arms, or null if exposed to neither."""
    return (
        F.when(saw_control & saw_test, BOTH)
        .when(saw_control, CONTROL)
        .when(saw_test, TEST)
    )


def exposure_times(
    hits: DataFrame, experiment: Experiment, key: ColumnOrName = "visitor_key"
) -> DataFrame:
    """Return each visitor's ``status`` and first exposure to control, test and unknown tags.

    ``key`` can be an expression over ``visitor_id``, provided it uses the same function that
    generated the keys of the other tables. Also supports streaming DataFrames.
    """
    tag = F.col("post_evar43")
    hit_time = F.col("date_time")
    is_control = tag == experiment.control_tag
    is_test = tag == experiment.test_tag
    return (
        hits.filter(
            experiment.period.has_key("date_key")
            & tag.startswith(experiment.tag_prefix)
        )
        .filter(is_included_hit() & is_tracked_hit(experiment.excluded_sources))
        .filter(as_column(key).isNotNull())
        .groupBy(as_column(key).alias("visitor_key"))
        .agg(
            F.min(F.when(is_control, hit_time)).alias("first_control"),
            F.min(F.when(is_test, hit_time)).alias("first_test"),
            F.min(F.when(~is_control & ~is_test, hit_time)).alias("first_unknown"),
        )
        .withColumn(
            "status",
            arm_status(F.isnotnull("first_control"), F.isnotnull("first_test")),
        )
    )


def first_exposure(visitor_exposures: DataFrame) -> DataFrame:
    """Unpivot ``exposure_times`` to one row per visitor and arm. Unknown tags get a null arm."""
    arms = F.stack(
        F.lit(3),
        *(F.lit(CONTROL), "first_control"),
        *(F.lit(TEST), "first_test"),
        *(F.lit(None), "first_unknown"),
    )
    exposures = visitor_exposures.select(
        "visitor_key", arms.alias("experience", "first_test_date_time")
    )
    return exposures.filter(F.col("first_test_date_time").isNotNull())


def clean_cohort(visitor_exposures: DataFrame) -> DataFrame:
    """Return exposures of visitors seen in exactly one arm, including their unknown-arm rows."""
    return first_exposure(visitor_exposures.filter(F.col("status") != BOTH))


def arm_members(hits: DataFrame, experiment: Experiment) -> DataFrame:
    """Return one row per visitor in the clean cohort, with their arm and first exposure time."""
    return (
        exposure_times(hits, experiment)
        .filter(F.col("status") != BOTH)
        .select(
            "visitor_key",
            F.col("status").alias("experience"),
            F.coalesce("first_control", "first_test").alias("first_test_date_time"),
        )
    )


def impacted_visitors(
    searches: DataFrame, diffs: DataFrame, slot_flags: Sequence[str] = SLOT_FLAGS
) -> DataFrame:
    """Return visitors with a search, on any date, whose top results differed between arms."""
    matching_slot_count = sum(F.col(flag).cast("bigint") for flag in slot_flags)
    changed_results = diffs.filter(
        (F.col("same_top_rows_flag") == 0) & (matching_slot_count < len(slot_flags))
    )
    visitor_searches = searches.filter(
        F.col("visitor_key").isNotNull()
    ).withColumnsRenamed(_SEARCH_COLUMN_RENAMES)
    # The diffs cover only a few dates. Collect them as literals to enable predicate pushdown.
    diff_dates = changed_results.agg(F.collect_set("session_search_date")).first()[0]
    visitor_searches = visitor_searches.filter(
        F.col("session_search_date").isin(diff_dates)
    )
    impacted_searches = skew_join(
        visitor_searches,
        changed_results.select(*SEARCH_KEYS).distinct(),
        SEARCH_KEYS,
        "left_semi",
    )
    return impacted_searches.select("visitor_key").distinct()


def compare_top_rows(
    searches: DataFrame, pageviews: DataFrame, members: DataFrame, period: Period
) -> DataFrame:
    """Compare the top results slot by slot for each search made in both arms of ``arm_members``.

    Each arm is represented by the top results seen in the most sessions, with ties broken in
    ascending lexicographic order. The output has the ``result_diffs`` columns plus
    ``control_top`` and ``test_top``.
    """
    page_keys = ["session_key", PAGE_NUMBER, "page_name_key"]
    first_pages = searches.filter(
        period.has_key("session_search_date_key")
        & (F.col("search_page_num") == 1)
        & (F.col("search_sort_type") == "default")
    )
    distinct_searches = (
        first_pages.withColumnsRenamed(_SEARCH_COLUMN_RENAMES)
        .select(*page_keys, *SEARCH_KEYS)
        .dropna()
        .distinct()
    )
    slots = range(len(SLOT_FLAGS))
    entries = list_entries("product_list", len(SLOT_FLAGS))
    products = [
        F.coalesce(entry_product(F.get(entries, slot)), F.lit("")) for slot in slots
    ]
    views = pageviews.filter(F.col("product_list") != "").select(
        *page_keys,
        "visitor_key",
        "session_pageview_datetime",
        F.concat_ws(",", *products).alias("top"),
    )
    is_exposed = F.col("session_pageview_datetime") >= F.col("first_test_date_time")
    sort_key = F.struct((-F.col("sessions")).alias("fewer"), "top")
    top_result_aggs = [
        F.min(F.when(F.col("experience") == arm, sort_key))["top"].alias(
            f"{arm.lower()}_top"
        )
        for arm in (CONTROL, TEST)
    ]
    control = F.split("control_top", ",")
    test = F.split("test_top", ",")
    flags = [
        (control[slot] == test[slot]).cast("int").alias(SLOT_FLAGS[slot])
        for slot in slots
    ]
    return (
        skew_join(views, members, ["visitor_key"], condition=is_exposed)
        .transform(skew_join, distinct_searches, page_keys)
        .groupBy(*SEARCH_KEYS, "experience", "top")
        .agg(F.count_distinct("session_key").alias("sessions"))
        .groupBy(*SEARCH_KEYS)
        .agg(*top_result_aggs)
        .dropna()
        .select("*", F.least(*flags).alias("same_top_rows_flag"), *flags)
    )


def experiment_overlap(hits: DataFrame) -> DataFrame:
    """Count visitors per pair of experiment arms, including each experiment paired with itself.

    Visitors are pre-aggregated by arm profile (one entry per experiment), so only the distinct
    profiles are exploded into pairs.
    """
    tag = F.col("post_evar43")
    arm = arm_status(
        F.bool_or(tag.endswith("Control")), F.bool_or(tag.endswith("Test"))
    )
    profiles = (
        hits.filter(
            is_included_hit() & is_tracked_hit() & F.col("visitor_key").isNotNull()
        )
        .filter(tag.rlike(_ARM_TAG_PATTERN))
        .groupBy(
            "visitor_key",
            F.regexp_extract(tag, _ARM_TAG_PATTERN, 1).alias("experiment"),
        )
        .agg(arm.alias("arm"))
        .groupBy("visitor_key")
        .agg(F.sort_array(F.collect_list(F.struct("experiment", "arm"))).alias("arms"))
        .groupBy("arms")
        .count()
    )
    arms_from_position = F.slice("arms", F.col("position") + 1, F.size("arms"))
    return (
        profiles.select("*", F.posexplode("arms").alias("position", "a"))
        .select("count", "a", F.explode(arms_from_position).alias("b"))
        .groupBy(
            F.col("a.experiment").alias("experiment_a"),
            F.col("a.arm").alias("arm_a"),
            F.col("b.experiment").alias("experiment_b"),
            F.col("b.arm").alias("arm_b"),
        )
        .agg(F.sum("count").alias("visitors"))
    )


def visitor_key_map(hits: DataFrame) -> DataFrame:
    """Map each cookie ID to its portable key and a summary of its stored keys."""
    return (
        hits.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            portable_key("visitor_id").alias("portable_key"),
            F.min("visitor_key").alias("stored_key"),
            F.count_distinct("visitor_key").alias("stored_keys"),
            F.min("date_time").alias("first_seen"),
        )
    )
