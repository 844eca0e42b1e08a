"""File system operations missing from the DataFrame API, for any storage Spark supports."""

import re
import uuid
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import SparkSession

# Bulk loaders treat every object under a staging prefix as data, so omit the _SUCCESS marker.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Many clusters default to dynamic partition overwrite, which would leave stale partitions behind.
REPLACE_ALL_PARTITIONS = {"partitionOverwriteMode": "static"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def depth(self) -> int:
        """Count the slashes in the fully qualified URI, as Spark reports it for input files."""
        return self._storage.makeQualified(self._path).toString().rstrip("/").count("/")

    def entries(self) -> Iterator[str]:
        """Yield entry names in arbitrary order, skipping those that Spark treats as hidden.

        A missing folder yields nothing. Listings are paginated on HDFS and object stores.
        """
        if not self.exists():
            return
        listing = self._storage.listStatusIterator(self._path)
        while listing.hasNext():
            name = listing.next().getPath().getName()
            if not name.startswith((".", "_")):
                yield name

    def names(self, limit: int | None = None) -> list[str]:
        """Return the sorted ``entries``. A ``limit`` selects an arbitrary subset before sorting."""
        return sorted(islice(self.entries(), limit))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._storage.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._storage.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        parent = self._path.getParent()
        temp_path = parent.suffix(f"/_draft-{uuid.uuid4().hex}")
        stream = self._storage.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._storage.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def move_to(self, target: "Location") -> None:
        """Move the file or folder to ``target``, which must not already exist."""
        self._storage.mkdirs(target._path.getParent())
        if target.exists() or not self._storage.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths the caller created in the same run."""
        self._storage.delete(self._path, True)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder. Only that subfolder is deleted when Spark exits."""
        folder = self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._storage.mkdirs(folder)
        self._storage.deleteOnExit(folder)
        return folder.toString()
