"""Small-file I/O and listings via the Hadoop FileSystem API, which works wherever Spark can write."""

import uuid
from copy import copy

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class SharedPath:
    """A path on any of the cluster's file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._fs, self._path = _resolve_hadoop_path(spark, path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy(self)
        child._text, child._path = f"{self._text}/{name}", self._path.suffix(f"/{name}")
        return child

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def glob(self, pattern: str) -> dict[str, int]:
        """Map each path matching ``pattern``, relative to this directory, to its size in bytes."""
        depth = pattern.count("/") + 1
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
            for status in self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        }

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, which must not exist. No-op if the source is missing."""
        if not self.exists():
            return
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"another writer created {target} first")

    def copy_to(self, target: "SharedPath") -> None:
        """Copy this file or directory, which should be small, to a ``target`` that does not exist."""
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._fs, self._path, target._fs, target._path, False, self._fs.getConf()
        )

    def remove(self) -> None:
        """Recursively delete this path. Intended for paths created by the current run."""
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        parent_dir = self._text.rpartition("/")[0]
        temp_path = SharedPath(self._spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)


class TemporaryFolder:
    """A temporary directory created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/stillshelf-{uuid.uuid4().hex}"
        self._fs, self._own = _resolve_hadoop_path(spark, self.path)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._own, True)
        self._fs.cancelDeleteOnExit(self._own)
