"""Deployment settings: table locations, and object store and database connections."""

import os
import re
import tomllib
from dataclasses import dataclass, field, fields
from pathlib import Path

from pyspark.sql import SparkSession

DATABASE_CONF_PREFIX = "spark.tripstrata.database."


class SettingsError(Exception):
    """Raised when settings cannot be loaded or a required setting is missing."""


@dataclass(frozen=True)
class ObjectStoreSettings:
    """Connection settings for an S3-compatible object store, accessed through `s3a://` paths."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True
    region: str | None = None
    timeout_seconds: float = 30

    def spark_conf(self) -> dict[str, str]:
        options = {
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
            "connection.timeout": round(1000 * self.timeout_seconds),
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        return _prefix_options("spark.hadoop.fs.s3a.", options)


@dataclass(frozen=True)
class CatalogSettings:
    """Settings for a Spark catalog plugin, such as a table format's, that manages table storage."""

    name: str
    implementation: str
    extensions: str | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def spark_conf(self) -> dict[str, str]:
        catalog_key = f"catalog.{self.name}"
        options = {catalog_key: self.implementation, "extensions": self.extensions}
        return _prefix_options(
            "spark.sql.", options | _prefix_options(f"{catalog_key}.", self.options)
        )


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC settings for the database that serves the gold tables. Credentials have no defaults."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    schema: str = "datamart"

    def spark_conf(self) -> dict[str, str]:
        return _prefix_options(DATABASE_CONF_PREFIX, vars(self))

    @classmethod
    def from_session(cls, spark: SparkSession) -> "DatabaseSettings | None":
        """Load database settings from the session config, or return None if no URL is set."""
        values = {
            f.name: spark.conf.get(DATABASE_CONF_PREFIX + f.name, None)
            for f in fields(cls)
        }
        configured = {
            name: value for name, value in values.items() if value is not None
        }
        return cls(**configured) if "url" in configured else None


@dataclass(frozen=True)
class Settings:
    """Top-level deployment configuration for an entry point."""

    warehouse: str | None = None
    namespace: str = "trips"
    object_store: ObjectStoreSettings | None = None
    catalog: CatalogSettings | None = None
    database: DatabaseSettings | None = None

    @classmethod
    def from_file(cls, path: str | Path) -> "Settings":
        """Load settings from a TOML file, expanding `${NAME}` environment variables in values."""
        section_types = {
            "object_store": ObjectStoreSettings,
            "catalog": CatalogSettings,
            "database": DatabaseSettings,
        }
        try:
            values = _expand_env_vars(
                tomllib.loads(Path(path).read_text(encoding="utf-8"))
            )
            sections = {
                name: section_types[name](**values[name])
                for name in section_types.keys() & values
            }
            return cls(**values | sections)
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot use {path}: {error}") from error

    def spark_conf(self) -> dict[str, str]:
        sections = filter(None, (self.object_store, self.catalog, self.database))
        return {
            key: value
            for section in sections
            for key, value in section.spark_conf().items()
        }


def _prefix_options(prefix: str, options: dict) -> dict[str, str]:
    return {
        prefix + key: str(value) for key, value in options.items() if value is not None
    }


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
    return value


def _resolve_env_var(placeholder: re.Match) -> str:
    name = placeholder[1]
    if name not in os.environ:
        raise SettingsError(f"the environment variable {name} is not set")
    return os.environ[name]
