"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(path))
        self._file_system = root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._file_system.makeQualified(root)
        self.path = self._root.toString()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        path = self._new_path(self._root, subfolder)
        if not self._file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._file_system.listStatus(path)
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._file_system.exists(self._new_path(self._root, name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder; raise FileExistsError if the target exists or the rename fails."""
        source, target = (
            self._new_path(self._root, relative_path)
            for relative_path in (name, new_name)
        )
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise FileExistsError(target.toString())

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Create a text file atomically; raise FileExistsError if it already exists."""
        temp_path = posixpath.join(
            posixpath.dirname(name), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._file_system.create(self._new_path(self._root, temp_path), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        self.rename(temp_path, name)
