"""Data quality checks: referential integrity, late-arriving data and control totals."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.events import PAGE_NUMBER
from clickloom.functions.stats import sum_or_zero
from clickloom.operators.joins import union_all
from clickloom.sources.literals import create_literal_df

# (child table, parent table, mapping of child key columns to parent key columns)
ForeignKey = tuple[str, str, Mapping[str, str]]


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Return one row per foreign key, counting the child rows with null or orphaned keys.

    Each table is scanned once, regardless of how many foreign keys involve it. Child and parent
    keys are unioned and aggregated instead of joined, so duplicates are combined map-side before
    the only large shuffle. Corresponding key columns must have the same type.
    """
    keys = union_all(_select_join_keys(tables, foreign_keys))
    per_key = keys.groupBy(*keys.drop("is_child").columns).agg(
        F.sum("is_child").alias("rows"), (F.min("is_child") == 1).alias("parentless")
    )
    foreign_key_names = create_literal_df(
        keys.sparkSession, zip(foreign_keys), "link string"
    )
    is_orphan = ~F.col("has_null") & F.col("parentless")
    return (
        per_key.unionByName(foreign_key_names, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            sum_or_zero("rows").alias("child_rows"),
            sum_or_zero(F.when(F.col("has_null"), F.col("rows"))).alias("null_rows"),
            sum_or_zero(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _select_join_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, ForeignKey]
) -> Iterator[DataFrame]:
    """Yield all join keys of each table. Key parts with the same position and type share a column."""
    specs_by_table = defaultdict(list)
    key_indices = {}
    for name, (child, parent, keys) in foreign_keys.items():
        child_types, parent_types = dict(tables[child].dtypes), dict(
            tables[parent].dtypes
        )
        if any(
            child_types[child_key] != parent_types[parent_key]
            for child_key, parent_key in keys.items()
        ):
            raise TypeError(f"the keys of link {name} differ in type")
        indices = [
            key_indices.setdefault(part, len(key_indices))
            for part in enumerate(map(child_types.get, keys))
        ]
        specs_by_table[child].append((name, 1, dict(zip(indices, keys))))
        specs_by_table[parent].append((name, 0, dict(zip(indices, keys.values()))))

    def build_key_struct(
        name: str, is_child: int, columns: Mapping[int, str]
    ) -> Column:
        parts = (
            F.col(columns[index]) if index in columns else F.lit(None)
            for index in key_indices.values()
        )
        return F.struct(
            F.lit(name).alias("link"),
            F.lit(is_child).alias("is_child"),
            reduce(or_, map(F.isnull, columns.values())).alias("has_null"),
            *(part.alias(f"key_{index}") for index, part in enumerate(parts)),
        )

    for table, specs in specs_by_table.items():
        yield tables[table].select(
            F.inline(F.array(*(build_key_struct(*spec) for spec in specs)))
        )


def compute_arrival_delays(name: str, feed: DataFrame, event_date: str) -> DataFrame:
    """Count events by days until their first load, with the feed's cumulative completeness."""
    cumulative_window = Window.partitionBy("feed").orderBy("delay_days")
    feed_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event_count = F.sum("event_count")
    return (
        feed.groupBy("session_key", PAGE_NUMBER, event_date)
        .agg(F.min("load_date").alias("arrived"), F.count("*").alias("rows"))
        .groupBy(
            F.lit(name).alias("feed"),
            F.datediff("arrived", event_date).alias("delay_days"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.sum(F.col("rows") - 1).alias("extra_rows"),
        )
        .withColumn(
            "complete_share",
            event_count.over(cumulative_window) / event_count.over(feed_window),
        )
    )


def compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    """Compute row and null counts per report column, plus sums for int, bigint and decimal types."""

    def build_stats_expr(position: int, column: str, dtype: str) -> str:
        is_exact_numeric = dtype in ("int", "bigint") or dtype.startswith("decimal")
        total = (
            f"sum(cast(`{column}` as decimal(38,6)))"
            if is_exact_numeric
            else "null::decimal(38,6)"
        )
        return f"""struct('{column}' as column_name, {position} as column_position,
            count(*) as row_count, count_if(`{column}` is null) as null_count, {total} as total)"""

    columns = ", ".join(
        build_stats_expr(position, *column)
        for position, column in enumerate(report.dtypes, 1)
    )
    totals = report.selectExpr(f"array({columns}) as columns")
    return totals.select(F.lit(name).alias("report"), F.inline("columns"))
