"""Access tables by name through a Spark catalog namespace backed by a warehouse folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripstrata.settings import Settings, SettingsError
from tripstrata.sources.catalog import (
    CATALOG_UPDATE_LOCK,
    CatalogEntry,
    list_table_names,
    quote_sql_string,
)
from tripstrata.sources.folder import Folder
from tripstrata.sources.overlay import MergeOnReadTable
from tripstrata.sources.plugin import CatalogTable, CatalogWarehouse
from tripstrata.sources.scratch import create_scratch_folder
from tripstrata.sources.table import Table
from tripstrata.sources.versions import NotStored


class Warehouse:
    """Versioned Parquet tables under `location`, named `namespace.table` in the session catalog.

    A table is registered when first read by name, and its entry is refreshed after every commit.
    """

    def __init__(self, spark: SparkSession, location: str, namespace: str):
        self.spark = spark
        self.location = location
        self.namespace = namespace

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory, isolated from other runs."""
        folder = create_scratch_folder(spark, label)
        return cls(spark, folder.location, folder.name.replace("-", "_"))

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def names(self) -> list[str]:
        """List the tables and views in the namespace, excluding internal ones."""
        for name in Folder(self.spark, self.location).names():
            if self.table(name).exists():
                self._publish(name)
        return list_table_names(self.spark, self.namespace)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return the base table, without any uncompacted changes from its `overlay`."""
        return Table(
            self.spark, self.path(name), partition_by, lambda: self._follow(name)
        )

    def overlay(self, name: str, partition_by: Sequence[str] = ()) -> MergeOnReadTable:
        change_log = Table(
            self.spark, self.path(f"{name}/changes"), (), lambda: self._follow(name)
        )
        return MergeOnReadTable(self.table(name, partition_by), change_log)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table, including its schema, and return its new contents.

        Changes already in the table's change log also apply to the new rows.
        """
        self.table(name, partition_by).replace(df)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows through the catalog, including pending changes."""
        table, entry = self.table(name), self._entry(name)
        if table.exists():
            self._publish(name)
            # Restore the column order, since the catalog lists partition columns last.
            return self.spark.table(entry.name).to(table.version().schema)
        if not entry.exists():
            raise NotStored(f"no table {name} in {self.location}")
        return self.spark.table(entry.name)

    def _entry(self, name: str) -> CatalogEntry:
        return CatalogEntry(self.spark, f"{self.namespace}.{name}")

    def _follow(self, name: str) -> None:
        if self._entry(name).exists():
            self._publish(name)

    def _publish(self, name: str) -> None:
        overlay = self.overlay(name)
        with CATALOG_UPDATE_LOCK:
            if not self.spark.catalog.databaseExists(self.namespace):
                self.spark.sql(
                    f"CREATE SCHEMA {self.namespace} LOCATION {quote_sql_string(self.location)}"
                )
            if overlay.pending_deliveries():
                base_entry = self._entry(f"_{name}_stored")
                log_entry = self._entry(f"_{name}_changes")
                base_entry.show_table(overlay.stored)
                log_entry.show_table(overlay.log)
                self._entry(name).show_query(
                    overlay.sql(base_entry.name, log_entry.name)
                )
            else:
                self._entry(name).show_table(overlay.stored)


AnyWarehouse = Warehouse | CatalogWarehouse
AnyTable = Table | CatalogTable


def open_warehouse(spark: SparkSession, settings: Settings) -> AnyWarehouse:
    """Open the configured catalog plugin if there is one, otherwise the warehouse folder."""
    if settings.catalog:
        return CatalogWarehouse(spark, f"{settings.catalog.name}.{settings.namespace}")
    return open_versioned_warehouse(spark, settings)


def open_versioned_warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    """Open the configured warehouse folder, for jobs that need this library's table versioning."""
    if settings.catalog:
        raise SettingsError(
            "this needs a warehouse folder; a catalog has its own tools for it"
        )
    if not settings.warehouse:
        raise SettingsError("the settings name no warehouse folder")
    return Warehouse(
        spark, f"{settings.warehouse}/{settings.namespace}", settings.namespace
    )
