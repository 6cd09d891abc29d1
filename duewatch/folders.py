"""Path helpers for any Hadoop-compatible file system (HDFS, an object store, a shared mount)."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path with the file system metadata operations that the DataFrame reader and writer lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """List the names of this folder's direct children; empty if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        # Fetch as one string, "{folder/a,folder/b}": a JVM call per entry is slow for long logs.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        prefix = f"{file_system.makeQualified(path).toString()}/"
        return [entry[:-1] for entry in listing.split(prefix)[1:]]

    def partition_values(self, column: str) -> list[int]:
        """Return the integer values of the `column=N` partition directories, in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(n.removeprefix(prefix)) for n in self.names() if n.startswith(prefix)
        )

    def create(self) -> None:
        """Create this folder and any missing parents."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class TemporaryFolder(Folder):
    """A uniquely named folder owned by this application, and so the only kind it may delete."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, (parent / f"{label}-{uuid4().hex}").path)
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        file_system, path = self._resolve()
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)
