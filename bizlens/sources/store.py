"""Stored tables: sinks for the jobs that materialise a table.

A stored table is a Parquet folder registered in the session catalog as an external table.
Every write of a whole table goes to a fresh version folder under the store root and the
catalog entry is re-pointed to it, so

* "replace" drops the catalog entry (metadata only) and no earlier row stays visible,
* a failed write never touches the version readers see, and
* nothing is ever deleted: old versions stay on storage for the retention policy to handle.

The store root is taken from the argument or, by default, from the shared folder the
cluster names in ``spark.checkpoint.dir`` (the same place lineage cuts are written).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: ``spark.checkpoint.dir`` if set, else the
    context's checkpoint folder. Without either, nothing says where executors can share
    files, and this fails."""
    value = (spark.conf.get("spark.checkpoint.dir", None)
             or spark.sparkContext.getCheckpointDir())
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at storage that all "
                           "executors share, or pass an explicit folder")
    return value.rstrip("/")


def new_version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"v{stamp}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Catalog-registered Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/tables").rstrip("/")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(name)

    def _write_version(self, df: DataFrame, name: str) -> str:
        location = f"{self.root}/{name}/{new_version_name()}"
        df.write.mode("errorifexists").parquet(location)
        return location

    def _register(self, name: str, location: str) -> None:
        self.spark.catalog.createTable(name, path=location, source="parquet")

    def create(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise ``df`` as a new table; fails if the table already exists."""
        if self.exists(name):
            raise ValueError(f"table {name!r} already exists")
        self._register(name, self._write_version(df, name))
        return self.read(name)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Drop the table if present, create it again and load ``df`` into it. A stop between
        these two leaves no table, but the new version's files; running it again mends that."""
        location = self._write_version(df, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._register(name, location)
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append rows by column name; creates the table on first use."""
        if not self.exists(name):
            return self.create(df, name)
        columns = self.read(name).columns
        df.select(*columns).write.mode("append").saveAsTable(name)
        self.spark.catalog.refreshTable(name)
        return self.read(name)
