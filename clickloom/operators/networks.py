"""Identity resolution over shared accounts and PageRank over page navigation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.stats import sum_or_zero
from clickloom.operators.graphs import connected_components, pagerank
from clickloom.operators.joins import skew_join
from clickloom.sources.scratch import materialize


def identity_groups(sessions: DataFrame) -> DataFrame:
    """Group visitors transitively linked by shared accounts, keyed by the minimum visitor key.

    Each account is represented by its minimum visitor key. The many single-visitor accounts
    therefore produce no edges, and only shared accounts are passed to ``connected_components``.
    """
    visitor_accounts = materialize(
        sessions.filter(F.col("visitor_key").isNotNull())
        .select("visitor_key", "customer_key")
        .distinct()
    )
    signed_in = visitor_accounts.filter(F.col("customer_key").isNotNull())
    owners = signed_in.groupBy("customer_key").agg(F.min("visitor_key").alias("owner"))
    edges = (
        skew_join(signed_in, owners, ["customer_key"])
        .filter(F.col("visitor_key") != F.col("owner"))
        .select(F.col("visitor_key").alias("a"), F.col("owner").alias("b"))
    )
    components = connected_components(edges).withColumnRenamed("node", "visitor_key")
    account_counts = owners.groupBy(F.col("owner").alias("visitor_key")).count()
    members = materialize(
        visitor_accounts.select("visitor_key")
        .distinct()
        .join(account_counts, "visitor_key", "left")
        .join(components, "visitor_key", "left")
        .withColumn("component", F.coalesce("component", "visitor_key"))
    )
    groups = members.groupBy("component").agg(
        F.min("visitor_key").alias("group_key"),
        F.count("*").alias("group_visitors"),
        sum_or_zero("count").alias("group_customers"),
    )
    return skew_join(members, groups, ["component"]).drop("component", "count")


def page_importance(pageviews: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's PageRank, weighting edges by their distinct session count."""
    source = F.col("previous_page_name_key")
    target = F.col("page_name_key")
    pages = (
        pageviews.select(F.explode(F.array(source, target)).alias("node"))
        .dropna()
        .distinct()
    )
    edges = (
        pageviews.filter(source != target)
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(F.count_distinct("session_key").alias("weight"))
    )
    return pagerank(pages, edges, damping).withColumnRenamed("node", "page_name_key")
