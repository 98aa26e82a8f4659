"""Catalog tables and views in the raw, staging and marts layers."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import to_sql_literal
from tallyhouse.sources.files import (
    qualify_path,
    exists,
    list_names,
    location_clause,
    write_text_atomic,
    read_text,
)
from tallyhouse.sources.scratch import new_scratch_path


class TableDescription(NamedTuple):
    """Catalog comments for a table or view and its columns."""

    summary: str
    columns: Mapping[str, str]


@dataclass(frozen=True)
class Warehouse:
    """Three catalog schemas whose table data is stored under `root`.

    Table and view names are given as `schema.name`; a schema is created when it is first used.
    """

    spark: SparkSession
    root: str
    raw: str = "raw"
    staging: str = "staging"
    marts: str = "marts"

    @classmethod
    def for_job(cls, spark: SparkSession, job_name: str) -> "Warehouse":
        """Create a warehouse in the shared scratch directory, with schemas prefixed by the job name."""
        return cls(
            spark,
            new_scratch_path(spark, job_name),
            f"{job_name}_raw",
            f"{job_name}_staging",
            f"{job_name}_marts",
        )

    def replace_table(
        self, name: str, df: DataFrame, description: TableDescription | None = None
    ) -> DataFrame:
        """Overwrite a table and return it as read from the catalog.

        Data is written to a new directory, and the catalog is updated only after the write
        succeeds. A failed write therefore leaves the previous data readable, and in-flight
        queries can finish. Cleanup of old directories is left to the storage retention policy.
        """
        location = f"{self._folder_of(name)}/{_new_sortable_id()}"
        df.write.parquet(location)
        return self.attach_table(name, location, df.schema, description)

    def attach_table(
        self,
        name: str,
        location: str,
        table_schema: StructType,
        description: TableDescription | None = None,
    ) -> DataFrame:
        """Point a table at existing Parquet files, without copying them, and return the table."""
        if not exists(self.spark, location):
            raise FileNotFoundError(
                f"there is nothing at {location} for the table {name}"
            )
        self._register(name, location, table_schema, description)
        write_text_atomic(
            self.spark,
            f"{self._folder_of(name)}/locations/{_new_sortable_id()}",
            qualify_path(self.spark, location),
        )
        return self.spark.table(name)

    def replace_view(
        self, name: str, query: str, description: TableDescription | None = None
    ) -> DataFrame:
        """Create or replace a non-materialized view and return it."""
        self._create_schema_of(name)
        view_comment, column_comments = description or (None, {})
        columns_ddl = ", ".join(
            f"`{column}` {_comment_clause(column_comments.get(column))}"
            for column in self.spark.sql(query).columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({columns_ddl}) {_comment_clause(view_comment)} AS {query}"
        )
        return self.spark.table(name)

    def description_of(self, name: str) -> TableDescription:
        """Read the description of a table or view from the catalog."""
        fields = self.spark.table(name).schema
        column_comments = {
            field.name: field.metadata["comment"]
            for field in fields
            if "comment" in field.metadata
        }
        return TableDescription(
            self.spark.catalog.getTable(name).description, column_comments
        )

    def recover_tables(
        self, descriptions: Mapping[str, TableDescription] | None = None
    ) -> None:
        """Register tables missing from the catalog, each at its latest location recorded under `root`.

        Without a metastore, table definitions are lost when the Spark application ends.
        """
        for schema in (self.raw, self.marts):
            for name in (
                f"{schema}.{table}"
                for table in list_names(self.spark, self._folder_of(schema))
            ):
                pointer_files = list_names(
                    self.spark, f"{self._folder_of(name)}/locations"
                )
                if pointer_files and not self.spark.catalog.tableExists(name):
                    location = read_text(
                        self.spark,
                        f"{self._folder_of(name)}/locations/{pointer_files[-1]}",
                    )
                    table_schema = self.spark.read.parquet(location).schema
                    self._register(
                        name, location, table_schema, (descriptions or {}).get(name)
                    )

    def _register(
        self,
        name: str,
        location: str,
        table_schema: StructType,
        description: TableDescription | None,
    ) -> None:
        catalog = self.spark.catalog
        location_sql = location_clause(self.spark, location)
        self._create_schema_of(name)
        if catalog.tableExists(name):
            if (
                self.spark.table(name).schema.simpleString()
                == table_schema.simpleString()
            ):
                self.spark.sql(f"ALTER TABLE {name} SET {location_sql}")
                if description and description != self.description_of(name):
                    self._redescribe(name, description)
                return
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} has other columns, and dropping it would delete its files"
                )
            self.spark.sql(f"DROP TABLE {name}")
        table_comment, column_comments = description or (None, {})
        column_metadata = {
            column: {"comment": comment} for column, comment in column_comments.items()
        }
        fields = [
            StructField(
                field.name, field.dataType, metadata=column_metadata.get(field.name)
            )
            for field in table_schema
        ]
        self.spark.sql(
            f"CREATE TABLE {name} ({StructType(fields).toDDL()}) USING parquet {location_sql} {_comment_clause(table_comment)}"
        )

    def _redescribe(self, name: str, description: TableDescription) -> None:
        self.spark.sql(
            f"COMMENT ON TABLE {name} IS {to_sql_literal(description.summary)}"
        )
        for column in description.columns.keys() & self.spark.table(name).columns:
            self.spark.sql(
                f"ALTER TABLE {name} ALTER COLUMN `{column}` {_comment_clause(description.columns[column])}"
            )

    def _folder_of(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def _create_schema_of(self, name: str) -> None:
        schema = name.rpartition(".")[0]
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} {location_clause(self.spark, self._folder_of(schema))}"
        )


def _comment_clause(text: str | None) -> str:
    return f"COMMENT {to_sql_literal(text)}" if text else ""


def _new_sortable_id() -> str:
    """Generate a unique ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
