"""File and folder operations on any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_FILE_STATUS_PATTERN = re.compile(
    r"Status\{path=(.*?); isDirectory=(\w+)(?:; length=(\d+))?.*?; modification_time=(-?\d+)",
    re.S,
)


class FolderEntry(NamedTuple):
    """Metadata of a file or subfolder."""

    path: str
    is_folder: bool
    size: int
    modified_millis: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    return [posixpath.basename(entry.path) for entry in list_folder(spark, path)]


def list_folder(spark: SparkSession, path: str) -> list[FolderEntry]:
    """Return a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    # Serialize the listing to a string in the JVM to avoid several Py4J calls per entry.
    listing = _get_jvm_class(
        spark, "org.apache.commons.collections4.IteratorUtils"
    ).getIterator(statuses)
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.StringUtils").join(
        listing, "\n"
    )
    return [
        FolderEntry(path, is_folder == "true", int(size or 0), int(millis))
        for path, is_folder, size, millis in _FILE_STATUS_PATTERN.findall(listing)
    ]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Return the content of a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            _get_jvm_class(spark, "org.apache.commons.io.IOUtils").toByteArray(stream)
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. The target path must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def temporary_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named subfolder in ``parent`` and delete only that subfolder on exit."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


class FolderWriter:
    """Writes subfolders atomically.

    Existing data is never overwritten, and only subfolders created by this instance can be deleted.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self._spark = spark
        self._path = path
        self._file_format = file_format
        self._made: dict[str, str] = {}

    def write_once(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to the subfolder ``name``, unless it exists from an earlier attempt."""
        writer = df.write.format(self._file_format).option("ignoreNullFields", False)
        self.fill_once(name, writer.save)

    def fill_once(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Unless ``name`` exists, call ``write_fn`` on a hidden staging path and move it there."""
        target = f"{self._path}/{name}"
        if exists(self._spark, target):
            return
        staging_name = f"_writing-{uuid.uuid4().hex}"
        self._made[staging_name] = f"{self._path}/{staging_name}"
        try:
            write_fn(self._made[staging_name])
            move(self._spark, self._made[staging_name], target)
            self._made[name] = target
        finally:
            self.drop_if_own(staging_name)

    def drop_if_own(self, name: str) -> None:
        """Delete the subfolder ``name`` if this writer created it."""
        if name in self._made:
            fs, hadoop_path = _get_filesystem_and_path(
                self._spark, self._made.pop(name)
            )
            fs.delete(hadoop_path, True)


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
