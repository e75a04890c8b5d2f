"""Hadoop FileSystem wrapper for file operations that the DataFrame API doesn't provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, url: str):
        self.url = str(url).rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.url)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        return Location(self._spark, f"{self.url}/{name}")

    def qualified_url(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's path and size, skipping directories hidden from Spark."""
        stack = list(self._files.globStatus(self._path) or [])
        while stack:
            for status in self._files.listStatus(stack.pop().getPath()):
                if status.isFile():
                    yield status.getPath().toString(), status.getLen()
                elif not status.getPath().getName().startswith(("_", ".")):
                    stack.append(status)

    def child_names(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def make_temporary_child(self, name: str) -> "Location":
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self.child(name)
        if temp_dir.exists():
            raise FileExistsError(temp_dir.url)
        self._files.mkdirs(temp_dir._path)
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_child(self, name: str) -> Iterator["Location"]:
        """Create a temporary subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = self.make_temporary_child(name)
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)
            self._files.cancelDeleteOnExit(temp_dir._path)

    def copy_to(self, target: "Location") -> None:
        """Copy this file to ``target`` without overwriting."""
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        source = (self._files, self._path)
        hadoop_conf = self._files.getConf()
        copy(*source, target._files, target._path, False, False, hadoop_conf)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target`` without overwriting."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.url)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_child(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file in this directory. Fails if it already exists."""
        temp_file = self.child(f".{name}.{uuid.uuid4().hex}")
        target = self.child(name)
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(target)
