"""File utilities for any file system Spark supports: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._root).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        entries = self._files.globStatus(self._child(pattern)) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(self._child(temp_name), self._child(name))

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def move(self, name: str, destination: "Folder") -> None:
        self._files.mkdirs(destination._root)
        self._rename(self._child(name), destination._child(name))

    def _rename(self, source, target) -> None:
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        if not self._files.rename(source, target):
            raise OSError(
                f"could not rename {source.toString()} to {target.toString()}"
            )

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class ManagedDirectory(Folder):
    """A newly created, randomly named directory. The only ``Folder`` that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._root)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
