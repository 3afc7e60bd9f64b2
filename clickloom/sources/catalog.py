"""Register results in the catalog so SQL users and dashboards can query them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.concurrency import map_concurrently
from clickloom.sources.folders import Folder
from clickloom.sources.schemas import SCHEMAS
from clickloom.sources.tables import VersionedTable, TableVersion


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(table: VersionedTable, name: str) -> DataFrame:
    """Publish the current version of ``table`` as a permanent view and return it as a DataFrame.

    The view points to one of two external tables, ``<name>__a`` and ``<name>__b``. The inactive
    table is created first, then the view is switched atomically. Readers always see a complete old
    or new version, even if publishing fails. Only metadata changes.
    """
    spark, version = table.spark, table.current()
    if (
        table.merge
        or table.split_by
        or len(set(version.folders.values())) < len(version.folders)
    ):
        raise ValueError(
            f"a catalog takes one plain folder per partition, unlike {table.path}"
        )
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "VIEW":
        raise ValueError(f"{name} exists and is not a lasting view")
    target_suffix = "b" if exists and _view_points_to_table_a(spark, name) else "a"
    _create_external_table(table, version, f"{name}__{target_suffix}")
    columns = ", ".join(
        f"`{column}`" for column in StructType.fromJson(version.schema).names
    )
    # Use ALTER VIEW for an existing view, since CREATE OR REPLACE would drop it first.
    command = "alter" if exists else "create"
    spark.sql(f"{command} view {name} as select {columns} from {name}__{target_suffix}")
    return spark.table(name)


def register_inputs(spark: SparkSession, data_dir: str, namespace: str) -> None:
    """Register the inputs in ``data_dir`` as external tables in ``namespace``. Copies no data."""
    spark.sql(f"create namespace if not exists {namespace}")
    root = Folder(spark, data_dir).qualified()

    def register_table(table: str) -> None:
        location = _location_clause(f"{root}/{table}.parquet")
        spark.sql(
            f"create table if not exists {namespace}.{table} using parquet {location}"
        )
        if Folder(spark, f"{root}/{table}.parquet").names("*=*"):
            spark.catalog.recoverPartitions(f"{namespace}.{table}")
        spark.catalog.refreshTable(f"{namespace}.{table}")

    map_concurrently(spark, register_table, SCHEMAS)


def _view_points_to_table_a(spark: SparkSession, view: str) -> bool:
    return spark.sql(f"show create table {view}").first()[0].rstrip().endswith("__a")


def _create_external_table(
    table: VersionedTable, version: TableVersion, name: str
) -> None:
    """Create or replace an external table. Reject managed tables, as DROP deletes their files."""
    spark = table.spark
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"drop table {name}")

    schema = StructType.fromJson(version.schema)
    create_sql = f"create table {name} ({schema.toNullable().toDDL()}) using parquet"
    # The catalog would resolve a relative path against its warehouse directory.
    root = Folder(spark, table.data_dir).qualified()
    locations = {
        value: _location_clause(f"{root}/{subdir}")
        for subdir, value in version.folders.items()
    }
    if partition_col := table.partition_by:
        spark.sql(
            f"{create_sql} partitioned by ({partition_col}) {_location_clause(root)}"
        )
        if locations:
            partition_specs = [
                f"partition ({partition_col} = {value}) {location}"
                for value, location in locations.items()
            ]
            spark.sql(f"alter table {name} add {' '.join(partition_specs)}")
    else:
        spark.sql(f"{create_sql} {locations[None]}")


def _location_clause(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"location '{escaped}'"
