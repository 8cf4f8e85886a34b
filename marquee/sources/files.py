"""Basic file operations for any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def file_size(self) -> int:
        """Return the file size in bytes, or 0 for a folder."""
        status = self._system.getFileStatus(self._path)
        return status.getLen() if status.isFile() else 0

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(
                getattr(self._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a new file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._system.delete(temp_path, False)
            raise FileExistsError(self._path.toString())

    def create_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete a folder created by this run."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
