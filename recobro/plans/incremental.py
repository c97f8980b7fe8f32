"""Keep Silver and the customer KPI table current as extracts arrive, without rebuilding them from all history.

Rows are stored by load and by a hash bucket of their customer.  A load adds its own
folder to each Silver table, then the KPIs are rebuilt for the buckets in which it has
rows: only these are read from Silver and replaced in the KPI table.  New facts of an old
customer and old facts of a new customer are therefore both seen, in any order of loads.

A load is known by its name.  Applied again, it replaces its own folders and the same
buckets, so a load that was stopped midway, or delivered twice, can simply be repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from recobro.operators.kpis import kpi_cliente
from recobro.operators.silver import clean
from recobro.plans.medallion import run_concurrently
from recobro.sources.storage import layer_path
from recobro.specs import RAW_SCHEMAS

log = logging.getLogger("recobro")

TABLES = ("clientes", "deuda", "pagos", "gestiones_cobranza")
#: Customer buckets of a lake; a lake must be rebuilt to change their number.
BUCKETS = 64
LOAD, BUCKET = "carga", "cubeta"


def _in_buckets(rows: DataFrame) -> DataFrame:
    """Rows with their customer's bucket, gathered by it so that few files are written; large buckets stay split."""
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")).hint("rebalance", BUCKET)


def _no_rows(spark: SparkSession, table: str) -> DataFrame:
    return clean(spark.createDataFrame([], RAW_SCHEMAS[table]), table)


def _read(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Stored rows with their load and bucket; the schema is given, as a load without rows leaves no file."""
    return spark.read.schema(StructType([*like.schema.fields, StructField(LOAD, StringType()), StructField(BUCKET, IntegerType())])).parquet(path)


def _stored_silver(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    return _read(spark, layer_path(lake_root, "silver", table), _no_rows(spark, table))


def read_silver(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    """All Silver rows of the loads so far."""
    return _stored_silver(spark, lake_root, table).drop(LOAD, BUCKET)


def read_kpi_cliente(spark: SparkSession, lake_root: str) -> DataFrame:
    """The customer KPIs after the last load."""
    like = kpi_cliente(*[_no_rows(spark, t) for t in TABLES])
    return _read(spark, layer_path(lake_root, "gold", "kpi_cliente"), like).drop(LOAD, BUCKET)


def add_to_silver(raw: DataFrame, lake_root: str, table: str, load: str) -> set[int]:
    """Clean one table's new rows and store them as the folder of this load; return the buckets that have some."""
    spark = raw.sparkSession
    path = f"{layer_path(lake_root, 'silver', table)}/{LOAD}={load}"
    _in_buckets(clean(raw, table)).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    return {r[0] for r in _read(spark, path, _no_rows(spark, table)).select(BUCKET).distinct().collect()}


def refresh_kpi_buckets(spark: SparkSession, lake_root: str, buckets: list[int]) -> None:
    """Rebuild the KPIs of all customers in some buckets from stored Silver."""
    touched = [_stored_silver(spark, lake_root, t).where(F.col(BUCKET).isin(buckets)) for t in TABLES]
    kpis = _in_buckets(kpi_cliente(*touched))
    writer = kpis.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET)
    writer.parquet(layer_path(lake_root, "gold", "kpi_cliente"))


def apply_load(spark: SparkSession, lake_root: str, load: str, rows: Mapping[str, DataFrame]) -> None:
    """Bring the stored Silver tables and ``kpi_cliente`` up to date with newly arrived raw rows.

    ``rows`` has the new rows of ``clientes``, ``deuda``, ``pagos`` and ``gestiones_cobranza``
    and may be empty for any of them.  ``load`` names the delivery, as in ``2025-01-31``; the
    same name must stand for the same rows.  Repeated rows count as often as they are delivered.
    """
    found = run_concurrently({t: (lambda t=t: add_to_silver(rows[t], lake_root, t, load)) for t in TABLES})
    buckets = sorted(set().union(*found.values()))
    log.info("load %s touches %d of %d customer buckets", load, len(buckets), BUCKETS)
    refresh_kpi_buckets(spark, lake_root, buckets)
