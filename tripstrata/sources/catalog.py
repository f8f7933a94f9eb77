"""Keep Spark session catalog entries in sync with current table versions and view definitions."""

import json
import threading
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tripstrata.sources.table import Table

# Held across the version lookup and catalog update, so a stale version never replaces a newer one.
CATALOG_UPDATE_LOCK = threading.RLock()


class CatalogEntry:
    """An external table or view that is updated in place, and only when stale.

    Only a schema change or a switch between table and view drops and recreates the entry,
    leaving it briefly unavailable.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.name = name

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def show_table(self, table: Table) -> None:
        with CATALOG_UPDATE_LOCK:
            version = table.version()
            metadata = self._describe()
            location = table.pattern(version)
            schema_string = version.schema.simpleString()
            if (
                metadata.get("type") != "EXTERNAL"
                or metadata.get("comment") != schema_string
            ):
                self._drop(metadata)
                options = {
                    "schema": version.schema,
                    "description": schema_string,
                } | table.reader_options()
                self._spark.catalog.createTable(
                    self.name, location, "parquet", **options
                )
            elif location not in (metadata["location"], unquote(metadata["location"])):
                self._spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(location)}"
                )

    def show_query(self, sql: str) -> None:
        with CATALOG_UPDATE_LOCK:
            metadata = self._describe()
            if metadata.get("type") != "VIEW":
                self._drop(metadata)
                self._spark.sql(f"CREATE VIEW {self.name} AS {sql}")
            elif metadata["view_text"] != sql.strip():
                self._spark.sql(f"ALTER VIEW {self.name} AS {sql}")

    def _describe(self) -> dict:
        if not self.exists():
            return {}
        return json.loads(
            self._spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )

    def _drop(self, metadata: dict) -> None:
        """Drop an external table or view. Reject other types, as dropping them would delete data."""
        if metadata and metadata["type"] not in ("EXTERNAL", "VIEW"):
            raise ValueError(f"the catalog name {self.name} is taken by another table")
        if metadata:
            self._spark.sql(
                f"DROP {'VIEW' if metadata['type'] == 'VIEW' else 'TABLE'} {self.name}"
            )


def list_table_names(spark: SparkSession, namespace: str) -> list[str]:
    """List a namespace's tables and views, excluding temporary and underscore-prefixed ones."""
    if not spark.catalog.databaseExists(namespace):
        return []
    tables = spark.sql(f"SHOW TABLES IN {namespace}").where("NOT isTemporary").collect()
    return sorted(row.tableName for row in tables if not row.tableName.startswith("_"))


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
