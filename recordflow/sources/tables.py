"""Catalog tables and views: namespaces, snapshots, full rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` if it is missing, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def source_table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A batch snapshot of table ``name``, including one that a stream is appending to.

    The file listing is refreshed first, so rows committed since the table was last
    read are seen. A table fed by a file stream sink is read through its commit log,
    which holds whole micro-batches only.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)


def materialize_table(df: DataFrame, name: str, fmt: str | None = None) -> DataFrame:
    """Rebuild table ``name`` in full from ``df``, replacing its rows and schema; returns the table."""
    writer = df.write.mode("overwrite")
    if fmt:
        writer = writer.format(fmt)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def materialize_view(spark: SparkSession, name: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Create or replace view ``name`` as ``query``, with table ``properties``; it is resolved again on every read."""
    noted = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)}{f' TBLPROPERTIES ({noted})' if noted else ''} AS {query}")
    return spark.table(name)


def register_files(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Make the ``fmt`` files at ``path`` readable as catalog object ``name`` (a view), without copying them."""
    location = path.replace("`", "``")
    return materialize_view(spark, name, f"SELECT * FROM {fmt}.`{location}`")


def select_all_sql(name: str) -> str:
    """The query of a view that passes every row and column of ``name`` through."""
    return f"SELECT * FROM {_quote(name)}"
