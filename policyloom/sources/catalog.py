"""Session catalog views that expose stored tables to Spark SQL."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from policyloom.sources.files import FileStore

_VERSION_PROPERTY = "policyloom.version"


def quote_identifier(identifier: str) -> str:
    """Escape and backtick-quote `identifier` for use in SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableName:
    """A schema-qualified table name. A missing schema is created in `schema_folder`, or the warehouse by default."""

    schema: str
    table: str
    schema_folder: str | None = None

    def __str__(self) -> str:
        return f"{quote_identifier(self.schema)}.{quote_identifier(self.table)}"

    def folder(self, spark: SparkSession) -> str:
        """Return the table's path under its schema's catalog location, creating the schema if needed."""
        location_clause = ""
        if self.schema_folder:
            location_clause = f" LOCATION {quote_literal(FileStore(spark, self.schema_folder).qualified(self.schema_folder))}"
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(self.schema)}{location_clause}"
        )
        return f"{unquote(spark.catalog.getDatabase(quote_identifier(self.schema)).locationUri)}/{self.table.lower()}"

    def shown_version(self, spark: SparkSession) -> int:
        """Return the table version that the view exposes, or 0 if there is no view.

        Raises `ValueError` if the name belongs to a table or view that this library does not manage.
        """
        if not spark.catalog.tableExists(str(self)):
            return 0
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {self}").collect())
        if _VERSION_PROPERTY not in properties:
            raise ValueError(f"{self} exists, and is not one of this library's tables")
        return int(properties[_VERSION_PROPERTY])

    def show(self, spark: SparkSession, query: str, version: int) -> None:
        """Create or update the view from `query`. An existing view is altered in place, so it stays available."""
        properties_clause = f"TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}')"
        if spark.catalog.tableExists(str(self)):
            spark.sql(f"ALTER VIEW {self} AS {query}")
            spark.sql(f"ALTER VIEW {self} SET {properties_clause}")
        else:
            spark.sql(f"CREATE VIEW {self} {properties_clause} AS {query}")
