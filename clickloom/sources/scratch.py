"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.folders import ManagedDirectory

_MATERIALIZED_DIRS: weakref.WeakKeyDictionary[DataFrame, ManagedDirectory] = (
    weakref.WeakKeyDictionary()
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_results_dir(spark: SparkSession, data_dir: str) -> str:
    """Return a deterministic scratch path for this application and input directory."""
    data_dir_hash = uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex
    return f"{get_scratch_root(spark)}/results-{spark.sparkContext.applicationId}-{data_dir_hash}"


def create_temp_dir(spark: SparkSession, prefix: str) -> ManagedDirectory:
    """Create a directory under the scratch root that is deleted when the application exits."""
    temp_dir = ManagedDirectory(spark, get_scratch_root(spark), f"{prefix}-")
    temp_dir.remove_at_exit()
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read it back, for reuse or to truncate lineage.

    Unlike a checkpoint, Parquet is compressed, supports column pruning and gives the optimizer
    accurate size statistics. The files are deleted on ``release`` or when the application exits.
    """
    spark = rows.sparkSession
    temp_dir = create_temp_dir(spark, "step")
    rows.write.mode("append").parquet(temp_dir.path)
    materialized = spark.read.schema(rows.schema).parquet(temp_dir.path)
    _MATERIALIZED_DIRS[materialized] = temp_dir
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read again."""
    for df in dfs:
        _MATERIALIZED_DIRS.pop(df).remove()
