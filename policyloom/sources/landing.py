"""The landing zone for incoming JSON files."""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, try_validate_utf8
from pyspark.sql.streaming import DataStreamReader

from policyloom.sources.files import FileStore, resolve_task_file_system

logger = logging.getLogger(__name__)

# Spark's file sources skip files and folders with such names, and cannot open a file whose name contains a colon.
_HIDDEN_PATH_PATTERN = re.compile(r"\.|_[^=]*\Z")
# Hidden files that must not be ingested: checksums and files that are still being written.
_TEMP_FILE_PATTERN = re.compile(r"[._].*\.(crc|draft|tmp|_COPYING_)\Z", re.DOTALL)

# By default Spark ignores a file that is a week older than the newest one it has seen.
_UNLIMITED_MAX_FILE_AGE = "36500d"

# The binary file source opens a file many times faster than the text source does.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def write_landing_files(files: DataFrame, folder: str) -> int:
    """Write each row's `body` to a file called `file_name` in `folder`, and return the number of files written.

    Executors write each file atomically, and task retries are idempotent. An existing file with the same
    name is overwritten. Slashes in file names are encoded as `%2F`.
    """
    store = FileStore(files.sparkSession, folder)
    store.make_folder(folder)
    location = store.qualified(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_file_system(location)
        for batch in batches:
            for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(body.as_buffer())
                fs.move(temp_path, f"{root}/{name.replace('/', '%2F')}")
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = files.select("file_name", "body").mapInArrow(
        write_partition, "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


@dataclass(frozen=True)
class LandingZone:
    """Reads the files under `folder` recursively as rows of `source_path` and `body` (null if not valid UTF-8).

    All files are ingested except hidden temporary or checksum files (such as `.tmp`, `.draft` or `.crc`) and
    files in hidden subfolders. Paths that Spark would skip are recorded in a manifest table in the folder
    `odd_names`, and tasks open those files directly. Streaming the manifest yields each path once, like any
    other file. A file that is deleted before it is read is skipped, so that it cannot block the stream.
    """

    spark: SparkSession
    folder: str
    odd_names: str

    def stream(self, max_files_per_batch: int) -> DataFrame:
        """Return the files as a streaming DataFrame. Each path is read only once."""
        self._list_odd_names()
        return self._files(
            self.spark.readStream.options(
                maxFileAge=_UNLIMITED_MAX_FILE_AGE,
                maxFilesPerTrigger=max_files_per_batch,
            )
        )

    def read(self) -> DataFrame:
        """Batch-read all files that the latest `stream` has yielded or will yield."""
        return self._files(self.spark.read)

    def _files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        location = FileStore(self.spark, self.folder).qualified(self.folder)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                fs, root = resolve_task_file_system(location)
                with suppress(FileNotFoundError), fs.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    yield pa.record_batch(
                        {"path": [f"{location}/{name}"], "content": [file.read()]}
                    )

        reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
        binary_files_df = reader.load(self.folder, "binaryFile", _BINARY_FILE_SCHEMA)
        regular_files_df = binary_files_df.filter(
            ~col("_metadata.file_name").contains(":")
        ).select("path", "content")
        manifest_df = reader.load(self.odd_names, "parquet", "name string")
        skipped_files_df = manifest_df.mapInArrow(
            read_files, "path string, content binary"
        )
        body = try_validate_utf8(col("content").cast("string"))
        return regular_files_df.union(skipped_files_df).select(
            col("path").alias("source_path"), body.alias("body")
        )

    def _list_odd_names(self) -> None:
        FileStore(self.spark, self.odd_names).make_folder(self.odd_names)
        try:
            fs, root = resolve_task_file_system(
                FileStore(self.spark, self.folder).qualified(self.folder)
            )
        except (pa.ArrowInvalid, OSError) as error:
            logger.warning(
                "Files in %s whose names Spark hides are not ingested: %s",
                self.folder,
                error,
            )
            return
        files = fs.get_file_info(
            FileSelector(root, allow_not_found=True, recursive=True)
        )
        if skipped_names := [
            name
            for file in files
            if file.is_file
            and _is_skipped_data_file(name := file.path[len(root) + 1 :])
        ]:
            manifest_df = self.spark.read.schema("name string").parquet(self.odd_names)
            new_names_df = self.spark.createDataFrame(
                pa.table({"name": skipped_names})
            ).join(manifest_df, "name", "left_anti")
            if not new_names_df.isEmpty():
                new_names_df.write.mode("append").parquet(self.odd_names)


def file_name(source_path: Column | str = "source_path") -> Column:
    """Extract the base file name from a path."""
    return substring_index(source_path, "/", -1)


def _is_skipped_data_file(relative_path: str) -> bool:
    *folders, name = relative_path.split("/")
    is_skipped_by_spark = bool(_HIDDEN_PATH_PATTERN.match(name)) or ":" in name
    return (
        is_skipped_by_spark
        and not _TEMP_FILE_PATTERN.match(name)
        and not any(map(_HIDDEN_PATH_PATTERN.match, folders))
    )
