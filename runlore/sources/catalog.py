"""Catalog tables that are created once and refreshed by full overwrite."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runlore.errors import IntegrityError
from runlore.frames import RowCounter
from runlore.functions.columns import sql_string_literal
from runlore.schemas import schema_to_ddl
from runlore.sources.storage import Folder
from runlore.sources.tables import conform_to_schema, open_table, require_row_count

log = logging.getLogger(__name__)


def ensure_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create the catalog schema if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} {_create_location(spark, location)}")


def _create_location(spark: SparkSession, path: str) -> str:
    """Create the directory and return its ``LOCATION`` clause.

    The path is fully qualified because the catalog resolves relative paths differently.
    """
    folder = Folder(spark, path)
    folder.create()
    return f"LOCATION {sql_string_literal(folder.location)}"


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table definition. The table is external, so a new catalog can reuse its data."""

    spark: SparkSession
    name: str
    location: str
    schema: StructType
    comment: str
    properties: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table, raising ``MissingInputError`` if it does not exist."""
        return open_table(self.spark, self.name, self.schema)

    def ensure(self) -> None:
        """Create the table if it does not exist and verify that it has the declared properties."""
        pairs = [
            f"{sql_string_literal(k)} = {sql_string_literal(v)}"
            for k, v in self.properties.items()
        ]
        properties_clause = f"TBLPROPERTIES ({', '.join(pairs)})" if pairs else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_to_ddl(self.schema)}) "
            f"USING {self.file_format} {_create_location(self.spark, self.location)} "
            f"COMMENT {sql_string_literal(self.comment)} {properties_clause}"
        )
        if pairs and not self.properties.items() <= self.stored_properties().items():
            raise IntegrityError(
                f"{self.name} lacks a required property. "
                f"Run: ALTER TABLE {self.name} SET {properties_clause}"
            )

    def move_to(self, location: str) -> None:
        """Point the table at ``location`` without moving any data."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET {_create_location(self.spark, location)}"
        )

    def stored_properties(self) -> dict[str, str]:
        """Return the table properties stored in the catalog."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the data, keeping the comment and properties; return the verified row count."""
        counter = RowCounter(conform_to_schema(df, self.schema))
        counter.rows.write.insertInto(self.name, overwrite=True)
        require_row_count(self.spark.table(self.name), counter.count, self.name)
        log.info("Stored %d rows in %s.", counter.count, self.name)
        return counter.count
