"""Access to the shop's source tables in a directory or catalog."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from clickloom.concurrency import map_concurrently
from clickloom.sources.schemas import enforce_schema

CATALOG_PREFIX = "catalog:"


def _table_property(name: str, grain: str) -> property:
    return property(
        lambda warehouse: warehouse.table(name), doc=f"``{name}``: {grain}."
    )


class Warehouse:
    """Loads each table lazily and validates its schema, so a job fails before it writes."""

    pageviews = _table_property("session_pageview", "one page view")
    searches = _table_property("session_search", "one results page shown")
    sessions = _table_property(
        "session_customer", "one version of a session, with its bot score"
    )
    hits = _table_property("hit_data", "one raw tracking hit")
    checkouts = _table_property("checkout_lines", "one line of a checkout")
    result_diffs = _table_property(
        "result_diffs", "one comparison of both arms' results for a search"
    )
    prices = _table_property("sku_price", "one price period of a SKU")
    calendar = _table_property("fiscal_calendar", "one day")
    reviews = _table_property("sku_review", "one review under one SKU")
    answers = _table_property("review_answers", "one feature rating or tag of a review")
    courses = _table_property("course_sessions", "one scheduled session of a course")
    registrations = _table_property("registrations", "one seat booked")

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Create a warehouse from a directory path or a ``catalog:<namespace>`` location."""
        if location.startswith(CATALOG_PREFIX):
            return cls.in_catalog(spark, location.removeprefix(CATALOG_PREFIX))
        return cls.in_folder(spark, location)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Read tables from ``<folder>/<table>.parquet``, each a file or a partitioned directory."""
        return cls(spark, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))

    @classmethod
    def in_catalog(
        cls,
        spark: SparkSession,
        namespace: str = "",
        names: Mapping[str, str] | None = None,
    ) -> "Warehouse":
        """Read tables from a catalog. ``names`` overrides the fully qualified name per table."""
        prefix = f"{namespace}." if namespace else ""
        return cls(
            spark, lambda name: spark.table((names or {}).get(name, prefix + name))
        )

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = enforce_schema(self._open_table(name), name)
        return self._tables[name]

    def require(self, *names: str) -> None:
        """Validate tables eagerly, loading them concurrently because file listing can be slow."""
        map_concurrently(
            self.spark, self.table, sorted(set(names) - self._tables.keys())
        )

    def replacing(self, **overrides: DataFrame) -> "Warehouse":
        """Return a copy with the given tables overridden, for example by filtered versions."""
        return Warehouse(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
        )
