"""Catalog publication of Gold tables.

An external table ``ext_<table>`` names a Gold folder without copying it; a BI
table ``<table>_bi`` is a snapshot copy in the database's folder that dashboards read,
so it keeps its content until the next publication even if the Gold folder changes.
"""

from __future__ import annotations

import logging

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("recobro")


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    ddl = f"CREATE DATABASE IF NOT EXISTS {_quote(database)}"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def register_external_table(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Register ``database.table`` over Parquet files at ``location``; leave an existing table alone.

    Only "already exists" is tolerated (through ``IF NOT EXISTS``); any other error
    surfaces.  The table is refreshed so files replaced since registration are seen.
    """
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(f"{database}.{table}")
    return f"{database}.{table}"


def materialize_bi_table(spark: SparkSession, database: str, source: str, target: str) -> int:
    """Replace ``database.target`` with a full snapshot of ``database.source``; return its row count.

    The row count is observed while the snapshot is written, so publishing
    costs one pass over the source.  Files that an earlier session or a stopped
    publication left at the table's path are replaced.
    """
    obs = Observation(f"publish_{target}")
    src = spark.table(f"{_quote(database)}.{_quote(source)}").observe(obs, F.count(F.lit(1)).alias("rows"))
    path = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{target}"
    src.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"{_quote(database)}.{_quote(target)}")
    n = obs.get["rows"]
    log.info("published %s.%s: %d rows", database, target, n)
    return n
