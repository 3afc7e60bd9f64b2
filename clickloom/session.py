"""Build a Spark session with the recommended settings. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Packed lists and price periods fan out after a shuffle, so small partitions can be expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Sketches are only a few KB each. By default, aggregation falls back to sorting at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # A report compiles more classes than the default cache holds; streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site per expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``.

    ``settings``, ``--conf`` and cluster defaults all override the recommended settings.
    """
    overrides = SparkConf().set("spark.ui.showConsoleProgress", "false")
    overrides.setAll(list((settings or {}).items()))
    if master:
        overrides.setMaster(master)
    # A new SparkConf only picks up spark-submit settings after the JVM has started.
    SparkContext._ensure_initialized(conf=overrides)
    conf = SparkConf().setAll(overrides.getAll())
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName("clickloom").getOrCreate()
