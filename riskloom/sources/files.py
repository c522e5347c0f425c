"""File utilities for any Hadoop-compatible file system that Spark is configured for."""

import contextlib
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory. ``str()`` returns the path for Spark readers; ``/`` returns a child."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes at or under this location."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def row_groups(self) -> int:
        """Count the Parquet row groups at or under this location. Opens every file."""
        if self._fs.getFileStatus(self._path).isDirectory():
            return sum((self / name).row_groups() for name in self.children())
        reader_class = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with contextlib.closing(
            reader_class.open(self._fs.getConf(), self._path)
        ) as reader:
            return reader.getRowGroups().size()

    def set_modified(self, mtime_ms: int) -> None:
        """Set a file's modification time. Raises where unsupported, such as on object stores."""
        self._fs.setTimes(self._path, mtime_ms, -1)
        if self._fs.getFileStatus(self._path).getModificationTime() != mtime_ms:
            raise OSError(f"the file system does not keep the time given to {self}")

    def move_to(self, target: "Location") -> None:
        """Rename this location. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete recursively. Use only on locations that the caller created in this run."""
        self._fs.delete(self._path, True)

    def read_json(self) -> Any:
        with contextlib.closing(self._fs.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, value: Any) -> None:
        """Atomically create a single-line JSON file."""
        tmp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        with contextlib.closing(self._fs.create(tmp_file._path, False)) as stream:
            stream.write(json.dumps(value).encode() + b"\n")
        try:
            tmp_file.move_to(self)
        except OSError:
            tmp_file.remove()
            raise
