"""Directory operations on the file system that Spark is configured to use."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Thin wrapper around Hadoop FileSystem calls that PySpark does not expose."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(hadoop_conf)
        self.root = self._fs.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return the sorted names of the entries directly under ``path``."""
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(path))
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def rename(self, path: str, new_path: str) -> None:
        # If the destination directory exists, Hadoop moves the source into it instead of failing.
        if self.exists(new_path) or not self._fs.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"cannot rename {path} to {new_path}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)
