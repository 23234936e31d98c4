"""Parquet tables with atomic commits.

Spark can neither update plain Parquet nor overwrite a folder that it is reading. Each commit therefore
writes to a new folder, then publishes a small manifest that lists the table's folders and any files in
them that later commits replaced. A job that fails before publishing leaves the table unchanged. A table
opened by `TableName` is also registered as a view in the session catalog, so it can be queried with SQL.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from policyloom.errors import ConcurrentWriteError
from policyloom.sources.catalog import TableName, quote_identifier, quote_literal
from policyloom.sources.files import FileStore

Transform = Callable[[DataFrame], DataFrame]
CommitMetadata = Mapping[str, Any] | None

# Files split across tasks only by row group. With the 128 MB default, one task would scan and rewrite a whole file.
ROW_GROUP_BYTES = 8 * 2**20

# Normalize local file URIs, which Spark reports as either `file:///` or `file:/`.
_FILE_PATH_SQL = "replace(_metadata.file_path, ':///', ':/')"


class _Segment(NamedTuple):
    """The output of one write: its `folder`, `columns` as DDL, number of `files`, and files `replaced` since."""

    folder: str
    columns: str
    files: int
    replaced: list[str]


class Table:
    """A handle on a table snapshot, as of when it was opened or last written through this handle.

    Writing raises `ConcurrentWriteError` if another writer has committed since that snapshot. `notes` are small
    metadata values stored with a commit, such as a stream's last batch ID. `version` counts all commits, and
    `revision` only those that changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | TableName,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._name = location if isinstance(location, TableName) else None
        folder = self._name.folder(spark) if self._name else location
        self._store = FileStore(spark, folder)
        self.path = self._store.qualified(folder)
        self.version = self._latest_version()
        self._state = {"revision": 0, "partition_by": [], "parts": [], "notes": {}}
        if self.version:
            self._state = json.loads(self._store.read_text(self._pointer(self.version)))
        self._show()
        self.partition_by = tuple(partition_by or self._state["partition_by"])

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def revision(self) -> int:
        return self._state["revision"]

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return StructType.fromJson(self._state["schema"])

    @property
    def notes(self) -> dict[str, Any]:
        return dict(self._state["notes"])

    @property
    def file_count(self) -> int:
        return sum(segment.files - len(segment.replaced) for segment in self._parts)

    def files(self) -> DataFrame:
        """List the URI (`file`) and size (`bytes`) of each data file without opening it."""
        if not self._parts:
            return self.spark.sql("SELECT '' AS file, 0L AS bytes WHERE false")
        files_df = self.spark.read.load(
            [segment.folder for segment in self._parts],
            "binaryFile",
            recursiveFileLookup=True,
        )
        return files_df.filter(_build_live_file_predicate(self._parts)).selectExpr(
            f"{_FILE_PATH_SQL} AS file", "length AS bytes"
        )

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given data files."""
        return self._scan(files).drop("_file")

    def adopt(self, parquet_path: str, schema: StructType | None = None) -> "Table":
        """Create the table from existing Parquet files, which are never copied or modified.

        If `schema` is omitted, it is inferred from the files, including partition columns.
        """
        if self.exists:
            raise FileExistsError(f"There is a table at {self.path} already")
        folder = FileStore(self.spark, parquet_path).qualified(parquet_path)
        schema = schema or self.spark.read.parquet(folder).schema
        return self._publish(schema, [self._part(folder, schema)], None, True)

    def overwrite(self, df: DataFrame, notes: CommitMetadata = None) -> "Table":
        """Replace all rows and the schema, creating the table if it does not exist."""
        return self._publish(df.schema, [self._write(df)], notes, True)

    def append(self, df: DataFrame, notes: CommitMetadata = None) -> "Table":
        """Append rows, creating the table if it does not exist. New columns are merged into the schema."""
        return self.replace_files((), df, notes)

    def annotate(self, notes: CommitMetadata) -> "Table":
        """Record `notes` in a metadata-only commit."""
        return self._publish(self.schema, self._parts, notes, False)

    def merge(
        self,
        affected: Transform,
        change: Transform,
        added: DataFrame | None = None,
        notes: CommitMetadata = None,
    ) -> "Table":
        """Update, delete and insert rows in a single copy-on-write commit.

        `affected` filters the table down to the rows that need to change. The files containing those
        rows are passed through `change` and rewritten; all other files are left untouched.
        """
        if not self.exists:
            return self.append(added, notes)
        affected_files = [
            row[0]
            for row in affected(self._scan()).select("_file").distinct().collect()
        ]
        merged_df = change(self.read(affected_files)).select(*self.schema.names)
        if added is not None:
            merged_df = merged_df.unionByName(added, allowMissingColumns=True)
        return self.replace_files(affected_files, merged_df, notes)

    def replace_files(
        self,
        files: Collection[str],
        df: DataFrame,
        notes: CommitMetadata = None,
        changes_rows: bool = True,
    ) -> "Table":
        """Replace the given data files with `df`. If a column's type changes, older files are cast to it on read."""
        segments = [
            segment._replace(
                replaced=sorted(
                    {*segment.replaced, *_filter_segment_files(segment, files)}
                )
            )
            for segment in self._parts
        ]
        fields_by_name = {
            field.name: field
            for field in [*(self.schema if self.exists else ()), *df.schema]
        }
        return self._publish(
            StructType(list(fields_by_name.values())),
            [*segments, self._write(df)],
            notes,
            changes_rows,
        )

    @property
    def _parts(self) -> list[_Segment]:
        return [_Segment(*segment) for segment in self._state["parts"]]

    def _scan(self, files: Collection[str] | None = None) -> DataFrame:
        """Read rows with their `_file`. Consecutive segments with the same schema and base path share one scan."""

        def get_scan_key(segment: _Segment) -> tuple[str, str]:
            return segment.columns, (
                data_path
                if segment.folder.startswith(f"{data_path}/")
                else segment.folder
            )

        schema = self.schema
        data_path = f"{self.path}/data"
        scans = []
        for (schema_ddl, base_path), group in groupby(self._parts, get_scan_key):
            segments = list(group)
            paths_per_segment = (
                (
                    [segment.folder]
                    if files is None
                    else map(unquote, _filter_segment_files(segment, files))
                )
                for segment in segments
            )
            if paths := [
                path for segment_paths in paths_per_segment for path in segment_paths
            ]:
                reader = self.spark.read.schema(schema_ddl)
                df = (
                    reader
                    if paths == [base_path]
                    else reader.option("basePath", base_path)
                ).parquet(*paths)
                projection = (
                    *_build_schema_projection(df.columns, schema),
                    f"{_FILE_PATH_SQL} AS _file",
                )
                scans.append(
                    df.filter(_build_live_file_predicate(segments)).selectExpr(
                        *projection
                    )
                )
        if not scans:
            return (
                self.spark.range(0)
                .limit(0)
                .selectExpr(*_build_schema_projection([], schema), "'' AS _file")
            )
        return reduce(DataFrame.union, scans)

    def _write(self, df: DataFrame) -> _Segment:
        # Naming the folder like a partition lets one scan cover many writes.
        folder = f"{self.path}/data/table_write=w{uuid.uuid4().hex}"
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
            *self.partition_by
        ).parquet(folder)
        return self._part(folder, df.schema)

    def _part(self, folder: str, schema: StructType) -> _Segment:
        schema_ddl = schema.toNullable().toDDL()
        return _Segment(
            folder,
            schema_ddl,
            len(self.spark.read.schema(schema_ddl).parquet(folder).inputFiles()),
            [],
        )

    def _publish(
        self,
        schema: StructType,
        segments: list[_Segment],
        notes: CommitMetadata,
        changes_rows: bool,
    ) -> "Table":
        state = {
            "revision": self.revision + changes_rows,
            "schema": schema.toNullable().jsonValue(),
            "partition_by": self.partition_by,
            "parts": [
                segment for segment in segments if segment.files > len(segment.replaced)
            ],
            "notes": {**self.notes, **(notes or {})},
        }
        try:
            self._store.publish_text(self._pointer(self.version + 1), json.dumps(state))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {self.version}"
            ) from error
        self.version, self._state = self.version + 1, state
        self._show()
        return self

    def _show(self) -> None:
        """Refresh the catalog view if it is stale, including in a new session or after a crash following a commit."""
        if self._name and self._name.shown_version(self.spark) < self.version:
            segment_queries = [
                f"SELECT {', '.join(_build_schema_projection(StructType.fromDDL(segment.columns).names, self.schema))} "
                f"FROM parquet.{quote_identifier(segment.folder)} WHERE {_build_live_file_predicate([segment])}"
                for segment in self._parts
            ]
            empty_query = f"SELECT {', '.join(_build_schema_projection([], self.schema))} WHERE false"
            self._name.show(
                self.spark,
                " UNION ALL ".join(segment_queries) or empty_query,
                self.version,
            )

    def _pointer(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers having no gaps."""
        version, stride = 0, 1
        while stride:
            if self._store.exists(self._pointer(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def _filter_segment_files(segment: _Segment, files: Collection[str]) -> list[str]:
    return [
        file for file in files if f"{unquote(file)}/".startswith(f"{segment.folder}/")
    ]


def _build_live_file_predicate(segments: list[_Segment]) -> str:
    """Build a predicate excluding replaced files. Spark applies it during file listing, so they are never opened."""
    replaced_files = [
        quote_literal(file) for segment in segments for file in segment.replaced
    ]
    return (
        f"{_FILE_PATH_SQL} NOT IN ({', '.join(replaced_files)})"
        if replaced_files
        else "true"
    )


def _build_schema_projection(
    source_columns: Collection[str], target_schema: StructType
) -> list[str]:
    """Build SQL expressions that cast `source_columns` to `target_schema`, filling missing columns with null."""
    quoted_columns = {name: quote_identifier(name) for name in source_columns}
    return [
        f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in target_schema
    ]
