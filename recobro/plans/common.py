"""Shared steps for jobs that start from a raw root of ``<table>.parquet`` extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recobro.operators.silver import clean, drop_duplicate_rows
from recobro.sources.storage import read_raw


def raw(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    return read_raw(spark, raw_root, table)


def silver(spark: SparkSession, raw_root: str, table: str, keep_load_time: bool = False) -> DataFrame:
    """Typed Silver rows of one raw extract, computed on the fly."""
    return clean(raw(spark, raw_root, table), table, keep_load_time=keep_load_time)


def silver_distinct(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """Typed Silver rows reduced to distinct rows (all Silver columns compared)."""
    return drop_duplicate_rows(silver(spark, raw_root, table))
