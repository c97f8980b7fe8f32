"""The Bronze → Silver → Gold → BI refresh, stage by stage and as one job.

Design choices for large inputs:

* Every input path is checked before anything is read, so a missing extract
  fails the run without leaving half-written layers.
* Each Silver table is written once; its row counts and NULL-key audit are
  gathered with ``observe`` during that write instead of separate counting jobs.
* Gold is built from the stored Silver tables, not from the raw lineage, so a lost
  executor recomputes from Silver and the raw extracts are scanned only once.
* Independent tables are written by concurrent Spark jobs, so small tables do
  not leave the cluster idle while one task reads them.
* Publication to the catalog happens only after both Gold tables are written.
* Every write replaces its table, so a rerun after a stop replaces partial outputs.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import InheritableThread
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recobro.operators.kpis import kpi_cliente, kpi_deuda_categoria
from recobro.operators.silver import clean_audited, promote_generic
from recobro.sources.catalog import ensure_database, materialize_bi_table, register_external_table
from recobro.sources.csv import land_csv_folder, read_csv_typed
from recobro.sources.storage import layer_path, raw_path, read_table, require_paths, stored_path, write_parquet
from recobro.specs import GENERIC_TABLES, RAW_SCHEMAS, SILVER_SPECS

log = logging.getLogger("recobro")

SILVER_TABLES = tuple(SILVER_SPECS)
GOLD_TABLES = ("kpi_cliente", "kpi_deuda_categoria")


def _log_audit(table: str, before: dict, after: dict, audited: tuple[str, ...]) -> None:
    log.info("silver %s: %d raw rows, %d silver rows", table, before["rows"], after["rows"])
    for c in audited:
        nb, na = before[f"null_{c}"], after[f"null_{c}"]
        if nb:
            log.warning("silver %s: %d NULL %s before the key filter, %d after", table, nb, c, na)


def read_extract(spark: SparkSession, raw_root: str, table: str, file_format: str) -> DataFrame:
    """One raw extract: ``<table>.parquet``, or a headed ``<table>.csv`` bound to the declared schema by position."""
    path = raw_path(raw_root, table, file_format)
    require_paths(spark, [path])
    return read_csv_typed(spark, path, RAW_SCHEMAS[table]) if file_format == "csv" else spark.read.parquet(path)


def write_silver_table(spark: SparkSession, raw_root: str, lake_root: str, table: str, file_format: str = "parquet") -> dict:
    """Clean one raw extract, write it to ``silver/<table>`` and return its audit."""
    spec = SILVER_SPECS[table]
    raw = read_extract(spark, raw_root, table, file_format)
    silver, before, after = clean_audited(raw, spec)
    write_parquet(silver, layer_path(lake_root, "silver", table))
    b, a = before.get, after.get
    _log_audit(table, b, a, spec.audited)
    log.info("silver %s: %d columns", table, len(spec.columns))
    return {"table_name": table, "before": b, "after": a}


def run_concurrently(tasks: dict):
    """Run independent Spark actions from threads; results keep the order of ``tasks``.

    Every task runs to its end and the first error, if any, is raised once they
    are all done, so no write is left half-way because a sibling failed.
    ``InheritableThread`` carries the caller's Spark job properties into each
    thread and releases its JVM thread when done.
    """
    results: dict = {}
    errors: dict = {}

    def run(name, fn):
        try:
            results[name] = fn()
        except BaseException as exc:  # re-raised below in task order
            errors[name] = exc

    threads = [InheritableThread(target=run, args=(name, fn)) for name, fn in tasks.items()]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    for name in tasks:
        if name in errors:
            raise errors[name]
    return {name: results[name] for name in tasks}


def silver_typed_refresh_run(spark: SparkSession, raw_root: str, lake_root: str, file_format: str = "parquet") -> list[dict]:
    """Clean and write all six typed Silver tables; fail naming the path if any input is missing."""
    require_paths(spark, [raw_path(raw_root, t, file_format) for t in SILVER_TABLES])
    done = run_concurrently(
        {t: (lambda t=t: write_silver_table(spark, raw_root, lake_root, t, file_format)) for t in SILVER_TABLES}
    )
    return [done[t] for t in SILVER_TABLES]


def silver_summary(spark: SparkSession, audits: list[dict]) -> DataFrame:
    rows = [
        (a["table_name"], a["before"]["rows"], a["after"]["rows"], a["before"]["rows"] - a["after"]["rows"])
        for a in audits
    ]
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint, rows_dropped bigint")


def _write_gold(df: DataFrame, path: str, name: str, null_column: str) -> int:
    obs = Observation(f"{name}_audit")
    audited = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(null_column).isNull()).alias("nulls"))
    write_parquet(audited, path)
    m = obs.get
    log.info("gold %s: %d rows, %d NULL %s", name, m["rows"], m["nulls"], null_column)
    if name == "kpi_deuda_categoria" and m["nulls"]:
        log.warning("gold %s: the NULL category is present (unknown or uncategorised products)", name)
    return m["rows"]


def write_kpi_cliente(df: DataFrame, path: str) -> int:
    """Write kpi_cliente, replacing the previous version; log its row count and NULL customer ids."""
    return _write_gold(df, path, "kpi_cliente", "customer_id")


def write_kpi_deuda_categoria(df: DataFrame, path: str) -> int:
    """Write kpi_deuda_categoria, replacing the previous version; warn when the NULL category is present."""
    return _write_gold(df, path, "kpi_deuda_categoria", "categoria")


def gold_kpi_refresh_run(spark: SparkSession, lake_root: str) -> dict[str, int]:
    """Build both KPI tables from the stored Silver tables and write them to the Gold layer."""
    s = {t: read_table(spark, layer_path(lake_root, "silver", t)) for t in ("clientes", "deuda", "pagos", "gestiones_cobranza", "productos")}
    return run_concurrently(
        {
            "kpi_cliente": lambda: write_kpi_cliente(
                kpi_cliente(s["clientes"], s["deuda"], s["pagos"], s["gestiones_cobranza"]),
                layer_path(lake_root, "gold", "kpi_cliente"),
            ),
            "kpi_deuda_categoria": lambda: write_kpi_deuda_categoria(
                kpi_deuda_categoria(s["deuda"], s["productos"]),
                layer_path(lake_root, "gold", "kpi_deuda_categoria"),
            ),
        }
    )


def gold_publish_bi_run(spark: SparkSession, lake_root: str, database: str) -> dict[str, int]:
    """Register ``ext_<table>`` over each Gold folder if absent, then replace ``<table>_bi`` with a snapshot."""
    require_paths(spark, [layer_path(lake_root, "gold", t) for t in GOLD_TABLES])
    ensure_database(spark, database, layer_path(lake_root, "warehouse", f"{database}.db"))
    for t in GOLD_TABLES:
        register_external_table(spark, database, f"ext_{t}", layer_path(lake_root, "gold", t))
    return run_concurrently(
        {f"{t}_bi": (lambda t=t: materialize_bi_table(spark, database, f"ext_{t}", f"{t}_bi")) for t in GOLD_TABLES}
    )


def medallion_full_refresh_run(
    spark: SparkSession, raw_root: str, lake_root: str, database: str, file_format: str = "parquet"
) -> DataFrame:
    """Full refresh from raw extracts to BI tables; returns (layer, table_name, n_rows) per written table.

    ``file_format`` is ``parquet`` or ``csv``; from there on, both give the same tables.
    """
    audits = silver_typed_refresh_run(spark, raw_root, lake_root, file_format)
    gold = gold_kpi_refresh_run(spark, lake_root)
    bi = gold_publish_bi_run(spark, lake_root, database)
    rows = [("silver", a["table_name"], a["after"]["rows"]) for a in audits]
    rows += [("gold", t, n) for t, n in gold.items()]
    rows += [("bi", t, n) for t, n in bi.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, n_rows bigint")


def silver_column_profile(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows, filled cells and exact distinct values of every column of the stored Silver tables."""
    frames = []
    for table in SILVER_TABLES:
        stored = read_table(spark, layer_path(lake_root, "silver", table))
        columns = [
            F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n_filled"), F.count_distinct(c).alias("n_distinct"))
            for c in stored.columns
        ]
        measured = stored.agg(F.count("*").alias("n_rows"), F.array(*columns).alias("columns"))
        frames.append(
            measured.select(F.lit(table).alias("table_name"), "n_rows", F.inline("columns")).select(
                "table_name", "column_name", "n_rows", "n_filled", "n_distinct"
            )
        )
    return reduce(DataFrame.unionByName, frames)


def silver_generic_refresh_run(spark: SparkSession, bronze_root: str, silver_root: str, tables=GENERIC_TABLES) -> DataFrame:
    """Schema-free promotion of each table in order; stops at the first failing table.

    ``bronze_root`` may hold raw extracts, landed Bronze tables or an earlier result of this job.

    Writes under ``silver_root``, which must differ from the typed Silver root so
    the two never overwrite or mix with each other.
    """
    rows = []
    for t in tables:
        src = read_table(spark, stored_path(spark, bronze_root, t))
        obs_in, obs_out = Observation(f"{t}_in"), Observation(f"{t}_out")
        counted = src.observe(obs_in, F.count(F.lit(1)).alias("rows"))
        promoted = promote_generic(counted).observe(obs_out, F.count(F.lit(1)).alias("rows"))
        write_parquet(promoted, f"{silver_root.rstrip('/')}/{t}")
        rows.append((t, obs_in.get["rows"], obs_out.get["rows"]))
        log.info("generic silver %s: %d rows in, %d rows out", t, rows[-1][1], rows[-1][2])
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


GENERIC_LAYER = "silver_generic"


def promote_bronze_run(spark: SparkSession, lake_root: str, tables=GENERIC_TABLES) -> DataFrame:
    """Promote landed Bronze tables to the de-duplicated Silver layer of the same lake, apart from typed Silver."""
    return silver_generic_refresh_run(spark, layer_path(lake_root, "bronze", ""), layer_path(lake_root, GENERIC_LAYER, ""), tables)


def promotion_check(spark: SparkSession, lake_root: str, tables=GENERIC_TABLES) -> DataFrame:
    """Columns and rows of each stored Bronze table and rows of its promoted copy, as read back from the lake."""
    paths = {t: [layer_path(lake_root, layer, t) for layer in ("bronze", GENERIC_LAYER)] for t in tables}
    require_paths(spark, [p for pair in paths.values() for p in pair])
    rows = []
    for t, (bronze, silver) in paths.items():
        stored = spark.read.parquet(bronze)
        rows.append((t, len(stored.columns), stored.count(), spark.read.parquet(silver).count()))
    return spark.createDataFrame(rows, "table_name string, n_columns bigint, bronze_rows bigint, silver_rows bigint")


def raw_folder_to_silver_run(
    spark: SparkSession, raw_folder: str, lake_root: str, multi_line: bool | None = None, tables=GENERIC_TABLES
) -> DataFrame:
    """Land a folder of CSV files as Bronze, promote them to de-duplicated Silver and check what was stored.

    Each stage reads only what the one before has stored, so it can also be run alone:
    ``land_csv_folder``, ``promote_bronze_run`` and ``promotion_check``.
    """
    require_paths(spark, [raw_path(raw_folder, t, "csv") for t in tables])
    land_csv_folder(spark, raw_folder, lake_root, multi_line)
    promote_bronze_run(spark, lake_root, tables)
    return promotion_check(spark, lake_root, tables)


QUARANTINE_REASONS = (
    "null_key",
    "unknown_customer",
    "bad_due_date",
    "bad_payment_date",
    "bad_amount",
    "unknown_product",
    "unknown_debt",
)


def write_quarantine(tagged: DataFrame, root: str) -> dict:
    """Write tagged rows once, split into ``root/tabla=cuarentena`` (a reason) and ``root/tabla=valida``.

    The split is a partitioned write, so the rule joins run once and the data is
    written once; counts per reason are gathered by ``observe`` in the same pass
    and logged.
    """
    obs = Observation("quarantine_reasons")
    metrics = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reason").isNull()).alias("valid")]
    metrics += [F.count_if(F.col("reason") == r).alias(r) for r in QUARANTINE_REASONS]
    split = F.when(F.col("reason").isNull(), "valida").otherwise("cuarentena").alias("tabla")
    out = tagged.observe(obs, *metrics).select("*", split)
    out.write.mode("overwrite").partitionBy("tabla").parquet(root)
    counts = obs.get
    for name in ("valid", *QUARANTINE_REASONS):
        if counts.get(name):
            log.info("quarantine %s: %d rows", name, counts[name])
    return counts


def quarantine_path(root: str) -> str:
    return f"{root.rstrip('/')}/tabla=cuarentena"


def valid_path(root: str) -> str:
    return f"{root.rstrip('/')}/tabla=valida"
