"""Per-key fact aggregates that feed the Gold KPIs.

Each aggregate is computed before any join, one row per key, so facts of
different tables never multiply each other.  Spark plans them as a partial
(map-side) aggregate followed by a shuffle on the key; a customer holding a large
share of the rows is collapsed to one row per input partition before the shuffle,
so it does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recobro.functions.numeric import money_sum


def debts_by_customer(deuda: DataFrame) -> DataFrame:
    """Total debt, distinct debts and due-date range per customer id of Silver debts."""
    return deuda.groupBy("customer_id").agg(
        money_sum("monto_deuda").alias("total_deuda"),
        F.count_distinct("debt_id").alias("num_deudas"),
        F.min("fecha_vencimiento").alias("min_fecha_vencimiento"),
        F.max("fecha_vencimiento").alias("max_fecha_vencimiento"),
    )


def payments_by_customer(pagos: DataFrame) -> DataFrame:
    """Total paid, distinct payments and payment-date range per customer id, whatever debt they name."""
    return pagos.groupBy("customer_id").agg(
        money_sum("monto_pago").alias("total_pagado"),
        F.count_distinct("payment_id").alias("num_pagos"),
        F.min("fecha_pago").alias("min_fecha_pago"),
        F.max("fecha_pago").alias("max_fecha_pago"),
    )


def contacts_by_customer(gestiones: DataFrame) -> DataFrame:
    """Contact rows, distinct channels and latest contact date per customer id."""
    return gestiones.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_gestiones"),
        F.count_distinct("canal").alias("num_canales"),
        F.max("fecha_gestion").alias("ultima_gestion"),
    )


def debts_with_category(deuda: DataFrame, productos: DataFrame) -> DataFrame:
    """Silver debts left-joined to the product catalogue; a product listed twice matches twice.

    The catalogue is small and fixed, so Spark's size check normally broadcasts it;
    if it ever grows past the broadcast threshold the planner falls back to a
    shuffle join without any change here.
    """
    return deuda.join(productos.select("product_id", "categoria"), "product_id", "left")


def debts_by_category(debts_categorised: DataFrame) -> DataFrame:
    """Total debt and distinct debts per normalised category, NULL a group of its own."""
    return debts_categorised.groupBy("categoria").agg(
        money_sum("monto_deuda").alias("total_deuda_categoria"),
        F.count_distinct("debt_id").alias("num_deudas_categoria"),
    )
