"""Versioned Parquet tables with atomic commits.

Spark's overwrite deletes the old files before the new ones are in place. Here each write goes to
a new directory and becomes visible only once a small version file references it::

    <path>/data/commit=<id>/[<partition column>=<value>/]part-*.parquet
    <path>/versions/<number>.json

A table supports one writer at a time. The writer deletes only directories that it created, and
only once no retained version references them.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.sources.folders import Folder, ManagedDirectory

MergeFunction = Callable[[DataFrame], DataFrame]

# Only Spark's V2 Parquet reader supports aggregate pushdown to file footer statistics.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``folders`` maps each data directory to its partition value."""

    number: int
    label: str | None
    schema: dict
    folders: dict[str, int | None]

    def commits(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders}


class VersionedTable:
    """A table under ``path``, optionally partitioned by a non-null integer such as a date key.

    A write may carry a ``label``, such as a batch ID, as an idempotency key. Repeating the latest
    label is a no-op, so a batch that failed between writes to two tables is safe to retry.

    ``merge`` enables merge-on-read: an update appends only the changed keys, and the function
    combines each key's rows at read time. Its result must not depend on row order or on how often
    it is applied. A partition that reaches ``max_folders`` directories is compacted and merged by
    the next write.

    ``split_by`` adds a second partition level. ``keep_versions`` sets the retention: a reader must
    finish within that many subsequent writes.

    With ``clustered_appends``, the caller is responsible for clustering rows by partition, and
    append-only writes skip the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        max_folders: int = 64,
        *,
        merge: MergeFunction | None = None,
        split_by: str | None = None,
        keep_versions: int = 48,
        clustered_appends: bool = False,
    ) -> None:
        if keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.max_folders = max_folders
        self.merge = merge
        self.split_by = split_by
        self.keep_versions = keep_versions
        self.clustered_appends = clustered_appends
        self.data_dir = f"{path}/data"
        self._versions = Folder(spark, f"{path}/versions")
        self._latest: TableVersion | None = None
        self._last_used: dict[ManagedDirectory, int] = {}

    def latest(self) -> TableVersion | None:
        """Find the latest version by exponential search. Return None before the first write."""
        cached_number = number = self._latest.number if self._latest else 0
        stride = 1
        while stride:
            if self._versions.has(f"{number + stride}.json"):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number != cached_number:
            self._latest = self.version(number)
        return self._latest

    def current(self) -> TableVersion:
        """Return the latest version, or raise ``FileNotFoundError`` if there is none."""
        if version := self.latest():
            return version
        raise FileNotFoundError(f"no table has been written at {self.path}")

    def version(self, number: int) -> TableVersion:
        return TableVersion(**json.loads(self._versions.read_text(f"{number}.json")))

    def exists(self) -> bool:
        return self.latest() is not None

    def has_label(self, label: str | None) -> bool:
        latest = self.latest()
        return label is not None and latest is not None and latest.label == label

    def read(
        self,
        partitions: Collection[int] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read a snapshot of the current or given version, isolated from later writes."""
        version = version or self.current()
        selected_folders = [
            folder
            for folder, value in version.folders.items()
            if partitions is None or value in partitions
        ]
        return self._merged(self._scan(version, selected_folders))

    def statistics(self, nulls_of: str, max_of: str) -> DataFrame:
        """Return each partition's row count, ``nulls_of`` null count and ``max_of`` maximum.

        The values come from Parquet footers where possible and describe the stored rows before any
        merge. A separate session isolates the aggregate pushdown settings from the caller.
        """
        version = self.current()
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.data_dir}/{name}" for name in version.folders]

        def compute_stats(spark: SparkSession) -> DataFrame:
            df = (
                spark.read.schema(schema)
                .option("basePath", self.data_dir)
                .parquet(*paths)
            )
            # Aggregate pushdown applies only when grouping by all partition columns.
            partition_cols = {"commit", self.partition_by, self.split_by}.intersection(
                df.columns
            )
            folder_stats = df.groupBy(*sorted(partition_cols)).agg(
                F.count("*").alias("rows"),
                F.count(nulls_of).alias("filled"),
                F.max(max_of).alias("max"),
            )
            return folder_stats.groupBy(self.partition_by).agg(
                F.sum("rows").alias("rows"),
                F.sum(F.col("rows") - F.col("filled")).alias("nulls"),
                F.max("max").alias("max"),
            )

        stats = compute_stats(_clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS))
        try:
            return self.spark.createDataFrame(stats.toArrow(), stats.schema)
        except Py4JJavaError as error:
            if "Number of nulls not set" not in str(error):
                raise
            # Fall back to a scan if any file was written without statistics.
            return compute_stats(self.spark)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``, collecting only one per partition."""
        return set(df.agg(F.collect_set(self.partition_by)).first()[0])

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self._commit(df, None, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._commit(df, (), label)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], label: str | None = None
    ) -> None:
        """Overwrite the given partitions with ``df``. A partition without new rows is emptied."""
        self._commit(df, partitions, label)

    def unseen(
        self, df: DataFrame, keys: Sequence[str], partitions: Collection[int]
    ) -> DataFrame:
        """Return rows whose keys are not in the given partitions, using a null-safe anti join."""
        if not self.exists():
            return df
        existing = self.read(partitions)
        return df.join(
            existing, [df[key].eqNullSafe(existing[key]) for key in keys], "left_anti"
        )

    def obsolete_folders(self) -> list[str]:
        """List commit directories unreferenced by the current version, for cleanup between runs."""
        latest = self.latest()
        active = latest.commits() if latest else set()
        data = Folder(self.spark, self.data_dir)
        return [
            f"{data.path}/{name}"
            for name in data.names("commit=*")
            if name not in active
        ]

    def _commit(
        self, df: DataFrame, replaced: Collection[int] | None, label: str | None
    ) -> None:
        if self.has_label(label):
            return
        previous = self.latest()
        retained = {}
        clustered = self.clustered_appends and replaced is not None and not replaced
        if previous and replaced is not None:
            schema = StructType.fromJson(previous.schema)
            if {field.name: field.dataType.simpleString() for field in schema} != dict(
                df.dtypes
            ):
                raise ValueError(
                    f"{self.path} holds {schema.simpleString()}, not {df.dtypes}"
                )
            df = df.select(*schema.names)
            retained = {
                name: part
                for name, part in previous.folders.items()
                if part not in replaced
            }
            if to_compact := self._scattered(retained):
                df = self._merged(self._scan(previous, to_compact).union(df))
                retained = {
                    name: part
                    for name, part in retained.items()
                    if name not in to_compact
                }
                clustered = False
        number = previous.number + 1 if previous else 1
        target = ManagedDirectory(self.spark, self.data_dir, "commit=c")
        self._last_used[target] = number
        new_folders = self._write(df, target, clustered)
        version = TableVersion(
            number, label, df.schema.jsonValue(), retained | new_folders
        )
        self._versions.create_text(f"{number}.json", json.dumps(asdict(version)))
        self._latest = version
        self._expire(version)

    def _scan(self, version: TableVersion, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.data_dir)
        return reader.parquet(*[f"{self.data_dir}/{name}" for name in folders]).select(
            schema.names
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df).select(df.columns) if self.merge else df

    def _scattered(self, folders: dict[str, int | None]) -> set[str]:
        """Select directories to compact, skipping the largest while it exceeds the rest in size."""
        folders_by_partition = defaultdict(list)
        to_compact = set()
        for name, part in folders.items():
            folders_by_partition[part].append(name)
        for names in folders_by_partition.values():
            if len(names) >= self.max_folders:
                data = Folder(self.spark, self.data_dir)
                by_size = sorted((data.size(name), name) for name in names)
                while len(by_size) > 2 and by_size[-1][0] > sum(
                    size for size, _ in by_size[:-1]
                ):
                    by_size.pop()
                to_compact.update(name for _, name in by_size)
        return to_compact

    def _write(
        self, df: DataFrame, target: ManagedDirectory, clustered: bool
    ) -> dict[str, int | None]:
        if self.partition_by is None:
            df.write.parquet(target.path, "append")
            return {target.name: None}
        partition_cols = [
            column for column in (self.partition_by, self.split_by) if column
        ]
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        output_df = df if clustered else df.hint("rebalance", *partition_cols)
        output_df.write.parquet(target.path, "append", partition_cols)
        new_folders = target.names(f"{self.partition_by}=*")
        return {
            f"{target.name}/{name}": int(name.partition("=")[2]) for name in new_folders
        }

    def _expire(self, version: TableVersion) -> None:
        active = version.commits()
        for folder, last_used_version in list(self._last_used.items()):
            if folder.name in active:
                self._last_used[folder] = version.number
            elif version.number - last_used_version >= self.keep_versions:
                folder.remove()
                del self._last_used[folder]


def _clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a session with the config of ``spark``, such as credentials, plus ``overrides``."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
