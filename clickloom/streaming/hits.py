"""Streaming jobs over raw hits: ingestion, experiment cohort tracking and sessionization."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import WEEK
from clickloom.functions.events import is_included_hit, is_tracked_hit
from clickloom.operators.cohorts import arm_status, exposure_times
from clickloom.operators.visits import (
    INACTIVITY_TIMEOUT,
    deduplicate_hits,
    merge_fragments,
    build_visit_fragments,
)
from clickloom.settings import AVAILABILITY_TEST, Experiment
from clickloom.sources.schemas import SCHEMAS
from clickloom.streaming.job import TIME_BLOCK_COLUMN, StreamingJob, cached

ACCEPTED = "accepted"


class HitIngest(StreamingJob):
    """Deduplicates hits, appending valid ones to ``hits`` by day and the rest to ``quarantine``.

    Duplicate hits are identical in every column, so only a hit's own partition needs checking.
    """

    inputs = {"hit_data": list(SCHEMAS["hit_data"])}

    def __init__(
        self, spark: SparkSession, output_dir: str, block: timedelta = WEEK
    ) -> None:
        super().__init__(spark, output_dir, block)
        self.accepted = self.table("hits", partition_by="date_key")
        self.quarantine = self.table("quarantine")

    def prepare(self, hits: DataFrame) -> DataFrame:
        outcome = (
            F.when(~is_included_hit().eqNullSafe(True), "excluded")
            .when(~is_tracked_hit().eqNullSafe(True), "bad_source")
            .when(F.isnull("visitor_key"), "no_visitor")
            .otherwise(ACCEPTED)
        )
        return hits.withColumn("outcome", outcome)

    def apply(self, batch: DataFrame, label: str) -> None:
        is_valid = F.col("outcome") == ACCEPTED
        for table, hits in (
            (self.accepted, batch.filter(is_valid).drop("outcome")),
            (
                self.quarantine,
                batch.filter(~is_valid).select("*", self.block_of("date_time")),
            ),
        ):
            new_hits = table.unseen(
                hits.distinct(), ["hit_id"], table.partitions_of(hits)
            )
            table.append(new_hits, label)

    def result(self) -> DataFrame:
        """Return the hit count and latest hit time per day and outcome."""
        accepted = self.accepted.read().withColumn("outcome", F.lit(ACCEPTED))
        return (
            accepted.unionByName(self.quarantine.read().drop(TIME_BLOCK_COLUMN))
            .groupBy("date_key", "outcome")
            .agg(F.count("*").alias("hits"), F.max("date_time").alias("last_date_time"))
        )


class CohortTracker(StreamingJob):
    """Maintains one row per exposed visitor in ``cohort``, with first exposure times and status.

    The running minima live in Spark's state store, which stops growing when the experiment ends.
    """

    inputs = {
        "hit_data": [
            "visitor_key",
            "date_time",
            "date_key",
            "post_evar43",
            "exclude_hit",
            "hit_source",
        ]
    }

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        experiment: Experiment = AVAILABILITY_TEST,
    ) -> None:
        super().__init__(spark, output_dir)
        self.experiment = experiment
        self.cohort = self.table(
            "cohort", partition_by=None, merge=_get_earliest_exposures
        )

    def prepare(self, hits: DataFrame) -> DataFrame:
        is_tagged = F.col("post_evar43").isin(
            self.experiment.control_tag, self.experiment.test_tag
        )
        return exposure_times(hits.filter(is_tagged), self.experiment).drop(
            "first_unknown"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self.cohort.append(batch, label)
        # A retried batch skips the write, so force evaluation to make the state store commit.
        batch.count()

    def result(self) -> DataFrame:
        return self.cohort.read()


def _get_earliest_exposures(rows: DataFrame) -> DataFrame:
    exposure_cols = ["first_control", "first_test"]
    earliest = rows.groupBy("visitor_key").agg(
        *[F.min(name).alias(name) for name in exposure_cols]
    )
    return earliest.withColumn("status", arm_status(*map(F.isnotnull, exposure_cols)))


class VisitBuilder(StreamingJob):
    """Sessionizes hits into visit summaries, merging visits when a late hit fills the gap.

    A visit has no maximum length, so it is stored as fragments, and each batch appends its own.
    Fragments are merged within each time block, then across blocks for the few near a boundary.
    """

    inputs = {"hit_data": ["hit_id", "visitor_key", "date_time", "link_click_name"]}

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        block: timedelta = WEEK,
        pause: timedelta = INACTIVITY_TIMEOUT,
    ) -> None:
        super().__init__(spark, output_dir, block)
        self.pause = pause
        self._join_up = partial(
            merge_fragments, keys=["visitor_key", TIME_BLOCK_COLUMN], pause=pause
        )
        self.pieces = self.table("visit_pieces", merge=self._join_up)
        self.counted = self.table("counted_hits")

    def prepare(self, hits: DataFrame) -> DataFrame:
        return hits.filter(F.col("visitor_key").isNotNull()).select(
            *self.inputs["hit_data"]
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        partitions = self.counted.partitions_of(
            batch.select(self.block_of("date_time"))
        )
        hits = deduplicate_hits(batch).select("*", self.block_of("date_time"))
        with cached(self.counted.unseen(hits, ["hit_id"], partitions)) as new_hits:
            fragments = build_visit_fragments(
                new_hits, ["visitor_key", TIME_BLOCK_COLUMN], self.pause
            )
            # Mark hits as counted last, so a retry still treats them as new.
            self.pieces.append(self._join_up(fragments), label)
            self.counted.append(new_hits.select("hit_id", TIME_BLOCK_COLUMN), label)

    def result(self) -> DataFrame:
        lower_bound = F.col("visit_start") - self.pause
        upper_bound = F.col("visit_end") + self.pause
        is_near_boundary = self.block_of(lower_bound) != self.block_of(upper_bound)
        fragments = self.pieces.read().drop(TIME_BLOCK_COLUMN)
        merged = merge_fragments(
            fragments.filter(is_near_boundary), ["visitor_key"], self.pause
        )
        return merged.unionByName(fragments.filter(~is_near_boundary))
