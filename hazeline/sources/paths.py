"""Path utilities for lightweight metadata operations on any file system accessible to Spark."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

from hazeline.parallel import parallel_for_each

# Holds files soft-deleted from a table, store or export. Readers ignore it, and only its owner purges it.
RETIRED_DIR = "_retired"


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


class StoragePath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_handles(self._spark.sparkContext)
        path = path_class(self._text)
        return path.getFileSystem(hadoop_conf), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def modification_times(self) -> dict[str, int]:
        """Return each non-hidden entry's modification time. Directory times are not meaningful on object stores."""
        fs, path = self._resolve()
        mtimes = {
            status.getPath().getName(): status.getModificationTime()
            for status in fs.listStatus(path)
        }
        return {
            name: mtime
            for name, mtime in mtimes.items()
            if not name.startswith(("_", "."))
        }

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion on application exit."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self._text)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        fs, path = self._resolve()
        stream = fs.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        fs, path = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"Could not move {self} to {target}.")

    def move_files_to(self, folder: StoragePath) -> None:
        """Move this directory's files into `folder` in parallel. If interrupted, a retry moves the remaining files."""
        fs, path = self._resolve()
        _, destination = folder._resolve()

        def move_file(status) -> None:
            if not fs.rename(status.getPath(), destination):
                raise OSError(f"Could not move {status.getPath()} to {folder}.")

        if not fs.exists(destination):
            self.move_to(folder)
        elif fs.exists(path):
            parallel_for_each(move_file, fs.listStatus(path))

    def remove(self) -> None:
        """Recursively delete a temporary directory. Use only on directories the caller created in this run."""
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
