"""Paths, existence checks and the Parquet layer reader and writer.

A lake root holds one folder per layer (``bronze``, ``silver``, ``gold``) with one
folder per table.  Raw extracts live under a raw root as ``<table>.parquet``.
Every path is a Hadoop URI, so the same code runs on a local disk, HDFS or an
object store.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("recobro")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def require_paths(spark: SparkSession, paths: list[str]) -> None:
    """Fail before anything is read when an input is missing, naming every missing path."""
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"input not found: {', '.join(missing)}")


def raw_path(raw_root: str, table: str, file_format: str = "parquet") -> str:
    return f"{raw_root.rstrip('/')}/{table}.{file_format}"


def layer_path(lake_root: str, layer: str, table: str) -> str:
    return f"{lake_root.rstrip('/')}/{layer}/{table}"


def stored_path(spark: SparkSession, root: str, table: str) -> str:
    """Where ``root`` holds a table: as a raw extract ``<table>.parquet`` or as a layer folder ``<table>``."""
    folder = f"{root.rstrip('/')}/{table}"
    return folder if path_exists(spark, folder) else raw_path(root, table)


def read_raw(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """Read one raw extract with its stored schema."""
    path = raw_path(raw_root, table)
    require_paths(spark, [path])
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer table with its stored schema."""
    require_paths(spark, [path])
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs, under the cluster's shared checkpoint folder.

    The checkpoint folder named by the session (``spark.checkpoint.dir``) is shared
    by every executor, so outputs written there survive the loss of any one
    machine.  Only when the session names none, as in a local run, a folder is
    created and registered as the checkpoint folder.
    """
    base = checkpoint_root(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="recobro-")
    log.info("no checkpoint folder configured; using %s", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local

