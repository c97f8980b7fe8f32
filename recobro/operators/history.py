"""Current-state and history tables built from re-delivered extracts.

``latest_by_key`` keeps the newest delivery of each key; ``scd2_versions``
turns a stream of customer snapshots into type-2 validity intervals.  Both are
aggregations keyed by the business key, so they shuffle once and never gather
a whole key's history in memory beyond one struct per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recobro.functions.dates import parse_date_multi
from recobro.operators.quality import utc_date
from recobro.sources import keyed

PAYMENT_TIEBREAK = ("monto_pago", "debt_id", "customer_id", "fecha_pago")


def latest_by_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (NULL lowest), ties broken by the remaining columns."""
    rest = [c for c in rows.columns if c != key and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def current_payments(pagos_raw: DataFrame) -> DataFrame:
    """Current state of raw payments keyed by payment_id: latest load wins, then the greatest values."""
    rows = pagos_raw.filter(F.col("payment_id").isNotNull() & F.col("customer_id").isNotNull())
    latest = latest_by_key(rows, "payment_id", ["fecha_carga", *PAYMENT_TIEBREAK])
    return latest.select(
        "payment_id",
        "debt_id",
        "customer_id",
        "monto_pago",
        parse_date_multi("fecha_pago").alias("fecha_pago"),
        "fecha_carga",
    )


def merge_latest(current_raw: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Upsert a batch of raw payment rows into the current raw state: matched keys update, new keys insert.

    Merging is associative: applying batches one by one in load order gives the
    same table as applying their union at once, and re-applying a batch changes
    nothing.
    """
    rows = current_raw.unionByName(batch_raw).filter(F.col("payment_id").isNotNull() & F.col("customer_id").isNotNull())
    return latest_by_key(rows, "payment_id", ["fecha_carga", *PAYMENT_TIEBREAK]).select(*current_raw.columns)


SCD2_ATTRIBUTES = ("dni", "nombre", "telefono", "direccion", "fecha_registro")
SCD2_TIEBREAK = ("telefono", "direccion", "dni", "nombre", "fecha_registro")


def customer_snapshots(clientes_raw: DataFrame) -> DataFrame:
    """One row per customer and load: the greatest by phone, address, ID, name and sign-up text (NULL lowest)."""
    return (
        clientes_raw.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "fecha_carga")
        .agg(F.max(F.struct(*SCD2_TIEBREAK)).alias("_v"))
        .select("customer_id", "fecha_carga", *[F.col(f"_v.{c}").alias(c) for c in SCD2_ATTRIBUTES])
    )


def scd2_versions(clientes_raw: DataFrame) -> DataFrame:
    """Type-2 history: one validity interval per version of a customer's attributes.

    Rows loaded at the same time are reduced to one first; a version starts
    whenever any attribute differs from the previous load (NULL equal to NULL),
    and ends where the next version starts.

    The comparisons with the previous load and the next version run per
    (customer, load day); the few values that cross a day boundary come from
    per-day summaries, so a customer with a very long history is spread over
    many tasks.
    """
    attrs = F.struct(*SCD2_ATTRIBUTES)
    snaps = customer_snapshots(clientes_raw).withColumn("_day", utc_date("fecha_carga"))
    in_day = Window.partitionBy("customer_id", "_day").orderBy("fecha_carga")
    by_day = Window.partitionBy("customer_id").orderBy("_day")

    day_last = snaps.groupBy("customer_id", "_day").agg(F.max_by(attrs, F.col("fecha_carga")).alias("_last"))
    day_prev = day_last.select("customer_id", "_day", F.lag("_last").over(by_day).alias("_prev_day"))
    compared = (
        snaps.withColumn("_prev", F.lag(attrs).over(in_day))
        .join(day_prev, ["customer_id", "_day"])
        .withColumn("_prev", F.coalesce("_prev", "_prev_day"))
    )
    starts = compared.filter(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(attrs)).drop("_prev", "_prev_day")

    day_first = starts.groupBy("customer_id", "_day").agg(F.min("fecha_carga").alias("_first"))
    next_day_first = day_first.select("customer_id", "_day", F.lead("_first").over(by_day).alias("_next_day"))
    ended = (
        starts.withColumn("_next", F.lead("fecha_carga").over(in_day))
        .join(next_day_first, ["customer_id", "_day"])
        .withColumn("valid_to", F.coalesce("_next", "_next_day"))
    )
    return ended.select(
        "customer_id",
        "dni",
        "nombre",
        "telefono",
        "direccion",
        F.col("fecha_carga").alias("valid_from"),
        "valid_to",
        "fecha_registro",
    ).withColumn("is_current", F.col("valid_to").isNull())


SCD2_COLUMNS = ["customer_id", "dni", "nombre", "telefono", "direccion", "valid_from", "valid_to", "is_current"]


def upsert_payments(spark: SparkSession, batch_raw: DataFrame, table_root: str) -> DataFrame:
    """Upsert a batch of raw payment rows into the stored current-state table at ``table_root``.

    Matched payment ids take the newer delivery, new ids are inserted, and re-applying a
    batch leaves the table as it was.  Only buckets with payments of the batch are
    rewritten.  Returns the whole table; ``fecha_pago_texto`` is the date as delivered,
    which decides between deliveries of one load.
    """
    batch = batch_raw.select("payment_id", "debt_id", "customer_id", "monto_pago", "fecha_pago", "fecha_carga").filter(
        F.col("payment_id").isNotNull() & F.col("customer_id").isNotNull()
    )
    touched = keyed.touched_buckets(batch, ["payment_id"])
    stored = keyed.read(spark, table_root, touched)
    known = batch.limit(0) if stored is None else stored.drop("fecha_pago").withColumnRenamed("fecha_pago_texto", "fecha_pago")
    merged = merge_latest(known.select(*batch.columns), batch).withColumn("fecha_pago_texto", F.col("fecha_pago"))
    keyed.replace_buckets(merged.withColumn("fecha_pago", parse_date_multi("fecha_pago")), table_root, ["payment_id"], touched)
    return keyed.read(spark, table_root)


def merge_customer_history(spark: SparkSession, batch_raw: DataFrame, table_root: str) -> DataFrame:
    """Merge a batch of raw customer rows into the stored type-2 history at ``table_root``.

    Current versions of changed customers are closed and new versions inserted.  Batches may
    come in any order: every load's row of a customer is kept under ``cargas``, so an extract
    that arrives late splits the version it falls into.  Only buckets with customers of the
    batch are rebuilt.  A merge that was stopped midway is completed by repeating it.
    Returns the whole history.
    """
    loads, versions = f"{table_root.rstrip('/')}/cargas", f"{table_root.rstrip('/')}/versiones"
    batch = customer_snapshots(batch_raw)
    touched = keyed.touched_buckets(batch, ["customer_id"])
    stored = keyed.read(spark, loads, touched)
    merged = batch if stored is None else customer_snapshots(stored.unionByName(batch))
    keyed.replace_buckets(merged, loads, ["customer_id"], touched)
    keyed.replace_buckets(scd2_versions(keyed.read(spark, loads, touched)), versions, ["customer_id"], touched)
    return keyed.read(spark, versions)
