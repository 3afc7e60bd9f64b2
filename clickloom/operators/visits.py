"""Sessionization: group each visitor's hits into visits using an inactivity timeout.

Hits in a time slice as long as the timeout always belong to the same visit. Hits are therefore
pre-aggregated to one fragment per visitor and slice, and only fragments are sorted per visitor: at
most 48 a day with the default timeout, even for a continuously active visitor such as a kiosk.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import time_block

INACTIVITY_TIMEOUT = timedelta(minutes=30)


def build_visit_fragments(
    hits: DataFrame, keys: Sequence[str], pause: timedelta
) -> DataFrame:
    """Aggregate the output of ``deduplicate_hits`` by ``keys`` and time ``slice``."""
    return hits.groupBy(*keys, time_block("date_time", pause).alias("slice")).agg(
        F.min("date_time").alias("visit_start"),
        F.max("date_time").alias("visit_end"),
        F.count("*").alias("hits"),
        F.count_if("is_link_click").alias("link_clicks"),
    )


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Return distinct hits with a visitor key, keeping only the columns sessionization needs."""
    is_link_click = F.col("link_click_name").isNotNull().alias("is_link_click")
    valid_hits = hits.filter(F.col("visitor_key").isNotNull())
    return valid_hits.select(
        "hit_id", "visitor_key", "date_time", is_link_click
    ).distinct()


def assign_visit_numbers(
    fragments: DataFrame, keys: Sequence[str], pause: timedelta
) -> DataFrame:
    """Add the ``visit_number`` each fragment belongs to. Fragments may overlap."""
    window = Window.partitionBy(*keys).orderBy("visit_start")
    preceding_max_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_visit_flag = F.when(
        F.col("visit_start") - preceding_max_end <= pause, 0
    ).otherwise(1)
    flagged = fragments.withColumn("visit_number", new_visit_flag)
    return flagged.withColumn("visit_number", F.sum("visit_number").over(window))


def merge_fragments(
    fragments: DataFrame, keys: Sequence[str], pause: timedelta
) -> DataFrame:
    """Merge fragments, or whole visits, that are at most ``pause`` apart."""
    return (
        assign_visit_numbers(fragments, keys, pause)
        .groupBy(*keys, "visit_number")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("hits").alias("hits"),
            F.sum("link_clicks").alias("link_clicks"),
        )
        .drop("visit_number")
    )


def sessionize(hits: DataFrame, pause: timedelta = INACTIVITY_TIMEOUT) -> DataFrame:
    """Assign each distinct hit a visit number, visit start time and hit number within the visit."""
    hits = deduplicate_hits(hits)
    visit_window = Window.partitionBy("visitor_key", "visit_number").orderBy("slice")
    fragments = build_visit_fragments(hits, ["visitor_key"], pause)
    slices = assign_visit_numbers(fragments, ["visitor_key"], pause).select(
        "visitor_key",
        "slice",
        "visit_number",
        (F.sum("hits").over(visit_window) - F.col("hits")).alias("hits_before"),
        F.min("visit_start").over(visit_window).alias("visit_start"),
    )
    slice_window = Window.partitionBy("visitor_key", "slice").orderBy(
        "date_time", "hit_id"
    )
    hits_with_slice = hits.withColumn("slice", time_block("date_time", pause))
    return hits_with_slice.join(slices, ["visitor_key", "slice"]).select(
        "hit_id",
        "visitor_key",
        "visit_number",
        (F.col("hits_before") + F.row_number().over(slice_window)).alias("hit_number"),
        "visit_start",
    )
