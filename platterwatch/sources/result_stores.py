"""Storage backends for named results: CSV directories, JSON directories or a document database."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from platterwatch.sources.formats import load, store

STORE_TYPES = ("hdfs", "json", "mongo")
CREDENTIAL_ENV_VARS = ("MONGO_USERNAME", "MONGO_PASSWORD")
DEFAULT_DATABASE = "spark"


class ResultStore(Protocol):
    """Interface for reading and writing tables by name."""

    def write(self, df: DataFrame, name: str, mode: str) -> None:
        """Save ``df`` as ``name``. ``mode`` is ``overwrite`` or ``append``."""

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Read the table saved as ``name``."""


@dataclass(frozen=True)
class FolderStore:
    """Stores each table in its own directory. In JSON, each row is one document."""

    root: str
    file_format: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str) -> None:
        store(df, self.path(name), mode, self.file_format)

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        return load(spark, self.path(name), schema, self.file_format, multiline=True)


@dataclass(frozen=True)
class ConnectorStore:
    """Stores each table as a collection, via any Spark connector with a ``collection`` option."""

    connector: str
    options: Mapping[str, str] = field(repr=False)

    def write(self, df: DataFrame, name: str, mode: str) -> None:
        df.write.format(self.connector).options(**self.options, collection=name).mode(
            mode
        ).save()

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        reader = spark.read.format(self.connector).schema(schema)
        return reader.options(**self.options, collection=name).load()


def create_mongo_store(
    host: str, options: Mapping[str, str] | None = None
) -> ConnectorStore:
    """Create a MongoDB store with credentials from the environment. Needs the Spark connector."""
    missing_vars = [name for name in CREDENTIAL_ENV_VARS if not os.environ.get(name)]
    if missing_vars:
        raise ValueError(f"Set {' and '.join(missing_vars)} to save to MongoDB")
    user, password = (quote(os.environ[name], safe="") for name in CREDENTIAL_ENV_VARS)
    uri = f"mongodb://{user}:{password}@{host}/"
    return ConnectorStore(
        "mongodb",
        {"connection.uri": uri, "database": DEFAULT_DATABASE, **(options or {})},
    )


def open_store(
    store_type: str, target: str, options: Mapping[str, str] | None = None
) -> ResultStore:
    """Create a store of the given type. ``target`` is its root directory or database host."""
    match store_type:
        case "hdfs":
            return FolderStore(target, "csv")
        case "json":
            return FolderStore(target, "json")
        case "mongo":
            return create_mongo_store(target, options)
    raise ValueError(
        f"Unknown location {store_type!r}; expected one of {', '.join(STORE_TYPES)}"
    )
