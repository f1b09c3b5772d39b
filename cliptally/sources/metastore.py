"""Persistent tables and views in the session catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cliptally.sources.files import conform_to_schema
from cliptally.sources.warehouse import quoted
from cliptally.storage import Location

_PUBLISHED_TABLE_MARKER = "Published by cliptally"


@dataclass(frozen=True)
class Schema:
    """A schema (database) in the shared metastore."""

    spark: SparkSession
    name: str

    def create(self) -> "Schema":
        self.spark.sql(f"create schema if not exists {quoted(self.name)}")
        return self

    def qualified(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"

    def read_source(self, name: str) -> DataFrame:
        """Refresh a raw table's file listing, then read it from the catalog with its declared types."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return conform_to_schema(self.spark.table(self.qualified(name)), name)

    def replace_view(self, name: str, query: str) -> None:
        self.spark.sql(f"create or replace view {self.qualified(name)} as {query}")

    def point_table(self, name: str, location: Location, schema: StructType) -> None:
        """Register an external table over the Parquet files at `location`. No files are moved or deleted.

        An existing table is repointed atomically unless its schema changes. Raises `FileExistsError` if the
        existing table was not created by this method.
        """
        table = self.qualified(name)
        catalog = self.spark.catalog
        path_literal = (
            "'"
            + location.absolute_uri().replace("\\", "\\\\").replace("'", "\\'")
            + "'"
        )
        if catalog.tableExists(table):
            metadata = catalog.getTable(table)
            if (metadata.tableType, metadata.description) != (
                "EXTERNAL",
                _PUBLISHED_TABLE_MARKER,
            ):
                raise FileExistsError(
                    f"The catalog already has a {table} that was not published from here"
                )
            self.spark.sql(f"alter table {table} set location {path_literal}")
            if self.spark.table(table).schema.simpleString() == schema.simpleString():
                return
            self.spark.sql(f"drop table {table}")
        ddl = schema.toNullable().toDDL()
        self.spark.sql(
            f"create table {table} ({ddl}) using parquet location {path_literal} comment '{_PUBLISHED_TABLE_MARKER}'"
        )
