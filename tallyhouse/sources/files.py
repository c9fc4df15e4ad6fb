"""File utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import posixpath
import threading
from uuid import uuid4

from pyspark.sql import SparkSession

# HDFS refuses to rename onto an existing file. Other file systems need an existence check first.
_NAMING_LOCK = threading.Lock()


class Location:
    """A path on a shared file system."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path)

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, child))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isDirectory(path)

    def absolute(self) -> str:
        """Return the normalized, fully qualified path."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def glob(self, pattern: str) -> list[Location]:
        """Return the child paths matching `pattern`, sorted by name."""
        return [self._child(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> Location | None:
        """Return the last matching child path in name order, or None if nothing matches."""
        matches = self._matches(pattern)
        return self._child(matches[len(matches) - 1]) if len(matches) else None

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_rows(self) -> int:
        """Return the row count from a Parquet file's footer."""
        file_system, path = self._resolve()
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        reader = reader_class.open(file_system.getConf(), path)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def create_text(self, content: str) -> None:
        self.create(content.encode())

    def create(self, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        file_system, temp_path = temp_file._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _NAMING_LOCK:
            renamed = not self.exists() and file_system.rename(
                temp_path, self._resolve()[1]
            )
        if not renamed:
            file_system.delete(temp_path, False)
            raise FileExistsError(self.path)

    def _hadoop(self, class_name: str):
        # Using the fully qualified name avoids a classpath lookup for each package segment.
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _resolve(self):
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _matches(self, pattern: str):
        file_system, path = (self / pattern)._resolve()
        return file_system.globStatus(path) or []

    def _child(self, status) -> Location:
        return self / status.getPath().getName()


class ManagedDir(Location):
    """A folder with a unique random name. It is the only kind of folder the library deletes."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, parent / f"{prefix}{uuid4().hex}")

    def hand_over(self, pattern: str, target: Location) -> None:
        """Atomically rename the single matching file to `target`, overwriting any existing file."""
        (staged_file,) = self.glob(pattern)
        (file_system, source), (_, destination) = (
            staged_file._resolve(),
            target._resolve(),
        )
        if file_system.getScheme() == "file":
            # Leave Hadoop's local checksum file behind, or later edits would fail verification.
            if not file_system.getRawFileSystem().rename(source, destination):
                raise OSError(f"cannot write {target}")
            return
        rename_option = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(source, destination, options)

    def discard(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
