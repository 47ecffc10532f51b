"""Small-file I/O and directory listing through the Hadoop FileSystem API, using the session's configuration."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified, Arrow-compatible URI, which resolves the same way on every node."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://")
        )

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the entire file as UTF-8."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path.toString()} was written by another run")

    def set_modified(self, seconds: int) -> None:
        """Set the file's modification time, in seconds since the Unix epoch."""
        self._files.setTimes(self._path, seconds * 1000, -1)

    def create_folder(self) -> None:
        """Create this folder if it does not exist."""
        self._files.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. Raise `FileExistsError` if the path already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.create_folder()
        self._files.deleteOnExit(self._path)

    def release_temporary_folder(self) -> None:
        """Delete this folder now, but only if this application created it with `create_temporary_folder`."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)
