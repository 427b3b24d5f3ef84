"""Basic file operations for any file system that Spark can read."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `location`. Exposes no delete operation."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names directly under `folder`, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        entries = self._hadoop.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def depth(self, path: str) -> int:
        """Return the depth of `path` relative to the file system root."""
        return self._hadoop.makeQualified(self._path(path)).depth()

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def describe(self, path: str) -> str:
        """Return a fingerprint of the names, sizes and modification times of files at `path`."""
        status = self._hadoop.getFileStatus(self._path(path))
        fingerprint = (
            f"{status.getLen()} bytes, modified at {status.getModificationTime()}"
        )
        if status.isDirectory():
            # Spark lists large directories in parallel and opens no files for metadata columns.
            files = self._spark.read.load(path, "binaryFile", recursiveFileLookup=True)
            digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            fingerprint = "{} files, digest {}".format(
                *files.agg(F.count("*"), digest).first()
            )
        return f"{status.getPath().toString()} ({fingerprint})"

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def create(self, path: str, text: str = "") -> None:
        """Create a small text file. Fails if the path already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self, path: str) -> str:
        """Read a small file as text."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
