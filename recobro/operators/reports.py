"""Collection reports over Silver tables.

All reports are grouped aggregations that Spark computes with a partial
aggregate before the shuffle, so a hot customer or a hot status collapses to one
row per input partition.  Joins against reference tables (calendar, products,
debt ids) either broadcast a table of fixed size through Spark's own size check,
or join pre-aggregated rows, never raw facts against raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recobro.functions.numeric import money_sum


def month_of(c: str):
    return F.trunc(F.col(c), "month")


def monthly_collections(pagos_distinct: DataFrame) -> DataFrame:
    """Cash collected per calendar month of payment date, reversals included."""
    return (
        pagos_distinct.filter(F.col("fecha_pago").isNotNull())
        .groupBy(month_of("fecha_pago").alias("month"))
        .agg(
            money_sum("monto_pago").alias("total_cobrado"),
            F.count_distinct("payment_id").alias("n_pagos"),
            F.count_distinct("customer_id").alias("n_clientes"),
        )
    )


def monthly_debt_due(deuda_distinct: DataFrame) -> DataFrame:
    """Debt falling due per calendar month and normalised status."""
    return (
        deuda_distinct.filter(F.col("fecha_vencimiento").isNotNull())
        .groupBy(month_of("fecha_vencimiento").alias("month"), "estado")
        .agg(money_sum("monto_deuda").alias("total_deuda"), F.count_distinct("debt_id").alias("n_deudas"))
    )


def debts_by_estado(deuda: DataFrame) -> DataFrame:
    """Debt count and amount per normalised status."""
    return deuda.groupBy("estado").agg(
        money_sum("monto_deuda").alias("total_deuda"),
        F.count_distinct("debt_id").alias("n_deudas"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _share_within(df: DataFrame, group: str, count_col: str, share_col: str) -> DataFrame:
    # The window runs over already-aggregated rows (one per label pair), never over facts.
    return df.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(Window.partitionBy(group)))


def contact_outcomes_by_channel(gestiones: DataFrame) -> DataFrame:
    """Contact volume per (channel, outcome) with each pair's share of its channel."""
    agg = gestiones.groupBy("canal", "resultado").agg(
        F.count(F.lit(1)).alias("n_gestiones"), F.count_distinct("customer_id").alias("n_clientes")
    )
    return _share_within(agg, "canal", "n_gestiones", "share_in_channel")


def channel_mix_monthly(gestiones: DataFrame) -> DataFrame:
    """Monthly contact volume per channel and the channel's share of the month."""
    agg = (
        gestiones.filter(F.col("fecha_gestion").isNotNull())
        .groupBy(month_of("fecha_gestion").alias("month"), "canal")
        .agg(F.count(F.lit(1)).alias("n_gestiones"), F.count_distinct("customer_id").alias("n_clientes"))
    )
    return _share_within(agg, "month", "n_gestiones", "share")


def collections_by_day_type(pagos_distinct: DataFrame, calendario_distinct: DataFrame) -> DataFrame:
    """Payments by weekday and holiday status through the calendar dimension.

    The calendar has one row per day of a fixed range, so Spark's size check
    broadcasts it and the payments are never shuffled for the join.
    """
    pays = pagos_distinct.filter(F.col("fecha_pago").isNotNull()).withColumn(
        "fecha", F.date_format("fecha_pago", "yyyy-MM-dd")
    )
    cal = calendario_distinct.select("fecha", "dia_semana", "es_feriado")
    return (
        pays.join(cal, "fecha", "inner")
        .groupBy("dia_semana", "es_feriado")
        .agg(
            F.count(F.lit(1)).alias("n_pagos"),
            money_sum("monto_pago").alias("total_cobrado"),
            F.count_distinct("fecha_pago").alias("n_dias"),
        )
    )


def debt_rollup_category_status(debts_categorised: DataFrame) -> DataFrame:
    """Debt totals per (category, status), per category, and overall, told apart by ``level``."""
    return (
        debts_categorised.rollup("categoria", "estado")
        .agg(
            money_sum("monto_deuda").alias("total_deuda"),
            F.count_distinct("debt_id").alias("n_deudas"),
            F.grouping_id().alias("_gid"),
        )
        .select(
            F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int").alias("level"),
            "categoria",
            "estado",
            "total_deuda",
            "n_deudas",
        )
    )


def without_match(facts: DataFrame, key: str, reference_keys: DataFrame) -> DataFrame:
    """Fact rows whose ``key`` is NULL or matches no non-NULL key of the reference.

    NULL keys are split off before the anti join: they can never match, and
    sending them through the shuffle would pile them onto a single task.
    """
    keys = reference_keys.select(F.col(key)).filter(F.col(key).isNotNull()).distinct()
    unmatched = facts.filter(F.col(key).isNotNull()).join(keys, key, "left_anti")
    return facts.filter(F.col(key).isNull()).unionByName(unmatched)


def unknown_product_debts(deuda: DataFrame, productos_raw: DataFrame) -> DataFrame:
    """Debt exposure that no catalogue product explains, per raw product_id (NULL one group)."""
    return (
        without_match(deuda, "product_id", productos_raw)
        .groupBy("product_id")
        .agg(F.count_distinct("debt_id").alias("n_debts"), money_sum("monto_deuda").alias("total_deuda"))
    )


def payments_without_debt(pagos: DataFrame, deuda_raw: DataFrame) -> DataFrame:
    """Unapplied cash per customer: payments with no debt id or an unknown one."""
    return (
        without_match(pagos, "debt_id", deuda_raw)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("payment_id").alias("n_payments"),
            money_sum("monto_pago").alias("total_unapplied"),
            F.count_if(F.col("debt_id").isNotNull()).alias("n_unknown_debt"),
        )
    )


def digits_only(c: str):
    """ASCII digits of a text column."""
    return F.regexp_replace(F.col(c), "[^0-9]", "")


def padded_dni(c: str = "dni"):
    """National ID key: ASCII digits left-padded with '0' to 8; NULL when there is no digit."""
    d = digits_only(c)
    return F.when(F.length(d) == 0, F.lit(None)).when(F.length(d) >= 8, d).otherwise(F.lpad(d, 8, "0"))


def phone_key(c: str = "telefono"):
    """Phone key: the last nine ASCII digits; NULL with fewer than nine."""
    d = digits_only(c)
    return F.when(F.length(d) >= 9, F.substring(d, -9, 9))


def customer_identity_conflicts(clientes_raw: DataFrame) -> DataFrame:
    """National IDs held by two or more customer ids."""
    return (
        clientes_raw.filter(F.col("customer_id").isNotNull() & F.col("dni").isNotNull())
        .select(padded_dni().alias("dni"), "customer_id")
        .filter(F.col("dni").isNotNull())
        .groupBy("dni")
        .agg(
            F.count_distinct("customer_id").alias("n_customers"),
            F.min("customer_id").alias("min_customer_id"),
            F.max("customer_id").alias("max_customer_id"),
        )
        .filter(F.col("n_customers") >= 2)
    )


def ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with their position as ``rank``.

    Spark plans ``orderBy().limit()`` as a per-partition top-k merged on one task,
    so only ``k`` rows per partition ever move; the final numbering runs over at
    most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_debtors(kpi_rows: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest outstanding balance."""
    order = [
        F.col("deuda_pendiente").desc(),
        F.col("customer_id").asc(),
        F.col("dni").asc_nulls_last(),
        F.col("nombre").asc_nulls_last(),
    ]
    return ranked_top(kpi_rows.distinct(), order, k).select(
        "rank", "customer_id", "nombre", "total_deuda", "total_pagado", "deuda_pendiente"
    )


def top_debtors_per_category(deuda_distinct: DataFrame, productos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most debt in each product category.

    The rank filter lets Spark insert a partial per-partition limit before the
    shuffle, so a large category never ships more than ``k`` rows per partition.
    """
    products = productos.groupBy("product_id").agg(F.max("categoria").alias("categoria"))
    per_customer = (
        deuda_distinct.join(products, "product_id", "left")
        .groupBy("categoria", "customer_id")
        .agg(money_sum("monto_deuda").alias("total_deuda"))
        .filter(F.col("total_deuda").isNotNull())
    )
    w = Window.partitionBy("categoria").orderBy(F.col("total_deuda").desc(), F.col("customer_id").asc())
    return (
        per_customer.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("categoria", "rank", "customer_id", "total_deuda")
    )
