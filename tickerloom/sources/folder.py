"""File system operations that DataFrame readers and writers do not provide."""

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its Arrow equivalent."""
    scheme, colon, rest = uri.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def get_task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve ``Folder.uri()`` to a file system and path for Python tasks, which cannot call Hadoop."""
    fs, path = FileSystem.from_uri(to_arrow_uri(uri))
    return fs, path.rstrip("/")


def read_partition_in_task(uri: str, partition: str) -> pa.Table | None:
    """Read one small partition of the Parquet dataset at ``Folder.uri()`` from within a task.

    Returns ``None`` if the partition does not exist. Raises if the task cannot access the dataset
    directory, rather than treating it as empty.
    """
    fs, root = get_task_filesystem(uri)
    path = f"{root}/{partition}"
    root_info, partition_info = fs.get_file_info([root, path])
    if (
        root_info.type == FileType.Directory
        and partition_info.type == FileType.NotFound
    ):
        return None
    return pq.read_table(path, filesystem=fs, partitioning=None, use_threads=False)


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory is missing."""
        if not self.has(""):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(""))
        )

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_path = self._at(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._at(name)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(temp_path, target_path):
            raise OSError(f"could not create {self.path}/{name}")
