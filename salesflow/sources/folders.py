"""Readers for landing folders populated by upstream systems.

Each path is read once, so writers should give a file its final name only when it is complete.
Spark's file source skips files that are empty or whose names start with a dot or an underscore.
These are found by listing the folder and ingested separately, so that no file is missed.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesflow.frames import literal_frame
from salesflow.scratch import materialize
from salesflow.storage.files import (
    FolderEntry,
    list_folder,
    exists,
    make_folder,
    read_bytes,
)
from salesflow.storage.tables import BatchTable

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
# By default a stream silently skips files more than a week older than the newest one it has seen.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
_FILE_NAME = "substring_index(path, '/', -1)"
_BYTES_PER_GROUP = 32 * 2**20


class WatchedFolder:
    """A streaming source for the files that arrive in a folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = folder
        self._shape = transform
        self._copies: BatchTable | None = None
        self._checked: set[FolderEntry] = set()

    def open(self, staging_folder: str) -> DataFrame:
        """Return the stream, including skipped files copied to a table in ``staging_folder``."""
        make_folder(self._spark, self._folder)
        self._copies, self._checked = (
            BatchTable(self._spark, staging_folder, _BINARY_FILE_SCHEMA),
            set(),
        )
        files = self._spark.readStream.load(
            self._folder,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            ignoreMissingFiles=True,
            **_NO_AGE_LIMIT_OPTIONS,
        )
        return self._shape(
            files.union(watch_table(self._spark, staging_folder, _BINARY_FILE_SCHEMA))
        )

    def reconcile(self) -> None:
        """Add files skipped by Spark to the stream, unless they were already ingested."""
        skipped = _list_skipped_files(self._spark, self._folder)
        if unchecked := [file._asdict() for file in skipped - self._checked]:
            paths_df = literal_frame(self._spark, unchecked, "path STRING")
            new_paths = {
                row.path
                for row in paths_df.join(self._copies.read(), "path", "anti").collect()
            }
            for df in _read_in_groups(
                self._spark, (file for file in skipped if file.path in new_paths)
            ):
                self._copies.append(self._copies.next_batch(), df)
        self._checked = skipped


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as one row of ``file_name``, ``modified_at`` and ``content``."""
    files = spark.read.load(folder, format="binaryFile")
    for skipped_df in _read_in_groups(spark, _list_skipped_files(spark, folder)):
        files = files.union(materialize(skipped_df))
    return _files_to_documents(files)


def watch_documents(spark: SparkSession, folder: str) -> WatchedFolder:
    """Stream the files that arrive in a folder, with the same schema as ``read_documents``."""
    return WatchedFolder(spark, folder, _files_to_documents)


def watch_request_files(spark: SparkSession, folder: str) -> WatchedFolder:
    """Stream SOAP requests, one body per file, using a hash of the path as the offset."""
    return WatchedFolder(spark, folder, _files_to_requests)


def watch_table(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in a folder or any of its subfolders."""
    make_folder(spark, folder)
    return spark.readStream.load(
        folder, "parquet", schema, recursiveFileLookup=True, **_NO_AGE_LIMIT_OPTIONS
    )


def _list_skipped_files(spark: SparkSession, folder: str) -> set[FolderEntry]:
    return {
        entry
        for entry in list_folder(spark, folder)
        if not entry.is_folder
        and (entry.size == 0 or posixpath.basename(entry.path)[0] in "._")
    }


def _read_in_groups(
    spark: SparkSession, files: Iterable[FolderEntry]
) -> Iterator[DataFrame]:
    """Read the files that Spark's readers skip, in size-bounded groups on the driver."""

    def read_group(group: list[FolderEntry]) -> DataFrame:
        columns = {
            "path": [file.path for file in group],
            "millis": [file.modified_millis for file in group],
            "content": [read_bytes(spark, file.path) for file in group],
        }
        return spark.createDataFrame(pa.table(columns)).selectExpr(
            "path",
            "timestamp_millis(millis) AS modificationTime",
            "bigint(length(content)) AS length",
            "content",
        )

    group, group_bytes = [], 0
    for file in (file for file in files if exists(spark, file.path)):
        group.append(file)
        group_bytes += file.size
        if group_bytes >= _BYTES_PER_GROUP:
            yield read_group(group)
            group, group_bytes = [], 0
    if group:
        yield read_group(group)


def _files_to_documents(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        f"{_FILE_NAME} AS file_name",
        "modificationTime AS modified_at",
        "make_valid_utf8(string(content)) AS content",
    )


def _files_to_requests(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "xxhash64(path) AS offset_no",
        f"{_FILE_NAME} AS msg_key",
        "content AS body",
        "modificationTime AS arrived_at",
    )
