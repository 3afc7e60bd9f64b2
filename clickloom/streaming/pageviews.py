"""Ingest raw page-view files in JSON Lines format, which distinguishes nulls from empty strings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.stats import sum_or_zero
from clickloom.operators.joins import union_all
from clickloom.operators.slots import DATE_KEY
from clickloom.sources.schemas import SCHEMAS, get_schema_ddl
from clickloom.streaming.job import UNLIMITED_FILE_AGE_OPTIONS, StreamingJob, cached

FEED_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

_COLUMNS = list(SCHEMAS["session_pageview"])
_IDENTITY = [column for column in _COLUMNS if column != "load_date"]
_LAYOUT = (DATE_KEY, "session_start_date_key", "session_key", "row_hash")
# Small enough for a task to group and sort in memory.
_ROWS_PER_TASK = 200_000
# Approximate row threshold for a skewed session, and the sample fraction used to detect one.
_BUSY_SESSION_ROWS, _PROBED_SHARE = 20_000, 0.001
# Parquet omits all statistics for a column with very long strings unless min/max can be truncated.
_STATISTICS_BYTES = 1024
_REQUIRED = (
    "session_key",
    "clickstream_visit_page_num",
    "session_start_date_key",
    "session_pageview_date_key",
    "session_pageview_date",
    "session_pageview_datetime",
    "load_date",
)
_PRODUCT_ID = r"\A[0-9]{6}\z"
# Matches a comma that is not followed by an entry whose second field is a product ID.
_BAD_ENTRY = r",(?![^,;]*;[0-9]{6}(?:[,;]|\z))"


def read_pageview_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream JSON files from ``folder``, capturing corrupt records in ``raw_line``."""
    reader = spark.readStream.schema(
        f"{get_schema_ddl('session_pageview')}, raw_line string"
    )
    options = {
        "columnNameOfCorruptRecord": "raw_line",
        **FEED_OPTIONS,
        **UNLIMITED_FILE_AGE_OPTIONS,
        **options,
    }
    return reader.options(**options).json(folder)


def rejection_reason() -> Column:
    """Return the first validation failure for a row, or null if the row is valid."""
    is_incomplete = F.array_contains(F.array(*map(F.isnull, _REQUIRED)), True)
    product_list = F.col("product_list")
    return (
        F.when(F.col("raw_line").isNotNull() | is_incomplete, "unreadable")
        .when(F.isnull("page_name") | F.isnull("page_name_key"), "no_page")
        .when(~F.col("product").rlike(_PRODUCT_ID), "bad_product")
        .when(
            (product_list != "") & F.concat(F.lit(","), product_list).rlike(_BAD_ENTRY),
            "bad_list",
        )
    )


class PageviewLoader(StreamingJob):
    """Loads each file once into ``pageviews`` by day, excluding invalid rows and duplicates.

    Each day is subpartitioned by session start date, which the funnel filters on. Invalid rows go
    to ``quarantine`` with their rejection reason, in partition 0 if their date is unreadable.

    Among rows identical except for ``load_date``, the earliest loaded is kept and the rest are
    counted in ``repeats``. Rows are stored with a hash, so deduplication reads only narrow columns.
    A partition is overwritten only if a duplicate arrives with an earlier load date.
    """

    inputs = {"session_pageview": _COLUMNS}

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.loaded = self.table(
            "pageviews",
            DATE_KEY,
            split_by="session_start_date_key",
            clustered_appends=True,
        )
        self.quarantine = self.table("quarantine", partition_by="day")
        self.repeats = self.table("repeats", partition_by=None)

    def load(self, folder: str, batch_bytes: int = 2**38) -> None:
        """Load the unprocessed files in ``folder`` in batches.

        Files may be compressed, like ``*.json.gz``. ``batch_bytes`` refers to their size on disk.
        """
        self.catch_up(
            read_pageview_files(self.spark, folder, maxBytesPerTrigger=str(batch_bytes))
        )

    def prepare(self, pageviews: DataFrame) -> DataFrame:
        return pageviews.withColumn("outcome", rejection_reason())

    def apply(self, batch: DataFrame, label: str) -> None:
        # A streaming query has its own session, so this setting does not affect the caller's.
        batch.sparkSession.conf.set(
            "parquet.statistics.truncate.length", _STATISTICS_BYTES
        )
        rejected = batch.filter(F.col("outcome").isNotNull())
        self.quarantine.append(
            rejected.withColumn("day", F.zeroifnull(DATE_KEY)), label
        )
        with cached(
            self._deliveries(batch.filter(F.isnull("outcome")))
        ) as deduplicated:
            is_new = F.isnull("stored_load_date")
            duplicates = deduplicated.withColumns(
                {
                    "outcome": F.lit("repeat"),
                    "copies": F.col("copies") - is_new.cast("int"),
                    "load_date": F.greatest("last_load_date", "stored_load_date"),
                }
            ).filter(F.col("copies") > 0)
            # Write page views last, so a retry classifies new rows and duplicates the same way.
            self.repeats.append(_tally(duplicates, F.col("copies")), label)

            # Before the first write this predicate folds to false, so Spark skips the scan.
            table_exists = F.lit(self.loaded.exists())
            is_earlier = table_exists & (F.col("load_date") < F.col("stored_load_date"))
            df = deduplicated.filter(is_new | is_earlier).select(*_COLUMNS, "row_hash")
            if days_to_rewrite := self.loaded.partitions_of(
                deduplicated.filter(is_earlier)
            ):
                df = df.unionByName(
                    self.loaded.read(days_to_rewrite).join(df, "row_hash", "anti")
                )
            self.loaded.replace_partitions(df, days_to_rewrite, label)

    def _deliveries(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate a batch, adding each page view's occurrence count and any stored load date.

        A single range repartition by day and session co-locates duplicates and clusters the rows
        for writing: a low-volume day fits in one task, and a high-volume day spans many.
        """
        row_count, days, skewed_sessions = _profile_batch(valid_df)
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            row_count // _ROWS_PER_TASK + 1, min(len(days), parallelism)
        )
        incoming = valid_df.select(
            *_COLUMNS,
            _row_hash(_IDENTITY).alias("row_hash"),
            F.col("load_date").alias("last_load_date"),
            F.lit(1).alias("copies"),
            F.lit(None).cast("date").alias("stored_load_date"),
        )
        df = _deduplicate_skewed_sessions(incoming, skewed_sessions)
        if not self.loaded.exists():
            return _merge_duplicates(df.repartitionByRange(num_partitions, *_LAYOUT))
        existing = self.loaded.read(days).withColumnRenamed(
            "load_date", "stored_load_date"
        )
        existing_matches = existing.select(*_LAYOUT, "stored_load_date").join(
            incoming.select("row_hash").distinct(), "row_hash", "semi"
        )
        # Attach stored load dates with a union and window; a join would reshuffle the page views.
        df = df.unionByName(existing_matches, allowMissingColumns=True)
        stored_load_date = F.max("stored_load_date").over(Window.partitionBy(*_LAYOUT))
        return (
            _merge_duplicates(df.repartitionByRange(num_partitions, *_LAYOUT))
            .withColumn("stored_load_date", stored_load_date)
            .filter(F.col("copies").isNotNull())
        )

    def pageviews(self) -> DataFrame:
        """Return the loaded page views with only their source columns."""
        return self.loaded.read().select(*_COLUMNS)

    def result(self) -> DataFrame:
        """Return load statistics per day and outcome."""
        loaded_stats = self.loaded.statistics(
            nulls_of="product_list", max_of="load_date"
        ).select(
            DATE_KEY,
            F.lit("loaded").alias("outcome"),
            F.col("rows").alias("row_count"),
            F.col("nulls").alias("null_lists"),
            F.col("max").alias("last_load_date"),
        )
        return (
            union_all(
                [
                    loaded_stats,
                    _tally(self.quarantine.read(), F.lit(1)),
                    self.repeats.read(),
                ]
            )
            .groupBy(DATE_KEY, "outcome")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("null_lists").alias("null_lists"),
                F.max("last_load_date").alias("last_load_date"),
            )
        )


def _merge_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*_IDENTITY, "row_hash").agg(
        F.min("load_date").alias("load_date"),
        F.max("last_load_date").alias("last_load_date"),
        F.sum("copies").alias("copies"),
        F.max("stored_load_date").alias("stored_load_date"),
    )


def _profile_batch(df: DataFrame) -> tuple[int, list[int], list[int]]:
    """Return the row count, distinct date keys and sessions skewed on any day, in a single pass.

    Sampling only determines which sessions are pre-aggregated. The row count is exact.
    """
    sampled_key = F.when(F.rand(0) < _PROBED_SHARE, F.col("session_key"))
    counts = df.withColumn("probed", sampled_key).groupBy(DATE_KEY, "probed").count()
    hot_key = F.when(
        F.col("count") >= _BUSY_SESSION_ROWS * _PROBED_SHARE, F.col("probed")
    )
    return counts.agg(
        sum_or_zero("count"), F.collect_set(DATE_KEY), F.collect_set(hot_key)
    ).first()


def _deduplicate_skewed_sessions(
    df: DataFrame, skewed_sessions: list[int]
) -> DataFrame:
    """Pre-aggregate duplicates in skewed sessions, as range partitioning cannot split a hot key."""
    if not skewed_sessions:
        return df
    is_skewed = F.col("session_key").isin(skewed_sessions)
    return df.filter(~is_skewed).unionByName(_merge_duplicates(df.filter(is_skewed)))


def _row_hash(columns: list[str]) -> Column:
    """Compute a 128-bit row hash. Null flags are included because Spark's hashes skip nulls."""
    values = [*columns, *map(F.isnull, columns)]
    return F.struct(
        *[F.xxhash64(F.lit(half), *values).alias(half) for half in ("high", "low")]
    )


def _tally(df: DataFrame, copies: Column) -> DataFrame:
    return df.groupBy(DATE_KEY, "outcome").agg(
        F.sum(copies).alias("row_count"),
        F.sum(F.when(F.isnull("product_list"), copies).otherwise(0)).alias(
            "null_lists"
        ),
        F.max("load_date").alias("last_load_date"),
    )
