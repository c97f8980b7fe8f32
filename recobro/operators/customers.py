"""Customer-level views: the wide case-worker row and the ordered activity timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recobro.operators.sequencing import row_number_by_key

TIMELINE_KIND_ORDER = ("deuda", "gestion", "promesa", "pago")


def latest_names(clientes_raw: DataFrame) -> DataFrame:
    """One row per customer id with the name on its latest load (ties: greatest name, NULL lowest)."""
    return (
        clientes_raw.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(F.struct("fecha_carga", "nombre")).alias("_latest"))
        .select("customer_id", F.col("_latest.nombre").alias("nombre"))
    )


def latest_outcome(gestiones: DataFrame) -> DataFrame:
    """Outcome of each customer's latest-dated contact (ties: largest gestion_id, then greatest outcome)."""
    return (
        gestiones.filter(F.col("fecha_gestion").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(F.struct("fecha_gestion", "gestion_id", "resultado")).alias("_latest"))
        .select("customer_id", F.col("_latest.resultado").alias("ultimo_resultado"))
    )


def customer_360(
    clientes_raw: DataFrame, kpis_dedup: DataFrame, promesas_kpis: DataFrame, gestiones: DataFrame
) -> DataFrame:
    """One wide row per customer id: debt, payment, contact, promise and latest-outcome measures.

    Every input is first reduced to one row per customer id, so the joins are
    one-to-one and no customer's facts multiply another's.
    """
    # Repeated customer rows carry the same measures, so any aggregate picks them;
    # max keeps the choice deterministic.
    measures = kpis_dedup.groupBy("customer_id").agg(
        F.max("total_deuda").alias("total_deuda"),
        F.max("total_pagado").alias("total_pagado"),
        F.max("deuda_pendiente").alias("deuda_pendiente"),
        F.max("num_gestiones").alias("num_gestiones"),
    )
    promises = promesas_kpis.select("customer_id", "n_promesas", "tasa_cumplimiento")
    return (
        latest_names(clientes_raw)
        .join(measures, "customer_id", "left")
        .join(promises, "customer_id", "left")
        .join(latest_outcome(gestiones), "customer_id", "left")
        .select(
            "customer_id",
            "nombre",
            "total_deuda",
            "total_pagado",
            "deuda_pendiente",
            "num_gestiones",
            F.coalesce(F.col("n_promesas"), F.lit(0)).alias("n_promesas"),
            "tasa_cumplimiento",
            "ultimo_resultado",
        )
    )


def customer_activity_timeline(
    deuda_distinct: DataFrame, pagos_distinct: DataFrame, gestiones_distinct: DataFrame, promesas_distinct: DataFrame
) -> DataFrame:
    """One ordered timeline per customer of debts falling due, payments, contacts and promises.

    Events are numbered per customer by date, kind, id, amount and label.  The
    numbering is done per (customer, day) and offset by earlier days, so an
    auto-dialled account with a large share of all contacts is spread over many
    tasks instead of one.
    """

    def events(df: DataFrame, kind: str, key: str, date: str, amount: str | None, label: str | None) -> DataFrame:
        return df.filter(F.col(date).isNotNull()).select(
            "customer_id",
            F.lit(kind).alias("kind"),
            F.col(key).alias("event_id"),
            F.col(date).alias("event_date"),
            (F.col(amount) if amount else F.lit(None)).cast("double").alias("amount"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        )

    all_events = (
        events(deuda_distinct, "deuda", "debt_id", "fecha_vencimiento", "monto_deuda", "estado")
        .unionByName(events(pagos_distinct, "pago", "payment_id", "fecha_pago", "monto_pago", None))
        .unionByName(events(gestiones_distinct, "gestion", "gestion_id", "fecha_gestion", None, "resultado"))
        .unionByName(events(promesas_distinct, "promesa", "promesa_id", "fecha_promesa", "monto_prometido", None))
    )
    kind_rank = F.array_position(F.array(*[F.lit(k) for k in TIMELINE_KIND_ORDER]), F.col("kind"))
    order = [
        F.col("event_date").asc(),
        kind_rank.asc(),
        F.col("event_id").asc(),
        F.col("amount").asc_nulls_first(),
        F.col("label").asc_nulls_first(),
    ]
    numbered = row_number_by_key(all_events, key="customer_id", chunk="event_date", order=order, out="seq")
    return numbered.select("customer_id", "seq", "kind", "event_id", "event_date", "amount", "label")
