"""Gold KPI tables.

``kpi_cliente``: one row per Silver customer row with debt, payment, recovery
and contact measures.  ``kpi_deuda_categoria``: debt exposure per product
category.  Both keep the rules of the dashboards they feed: facts are not
de-duplicated, payments count by customer whatever debt they name, only the two
totals and the two contact counts are zero-filled, and nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from recobro.functions.numeric import fill_zero, safe_divide
from recobro.operators.aggregates import (
    contacts_by_customer,
    debts_by_category,
    debts_by_customer,
    debts_with_category,
    payments_by_customer,
)
from recobro.operators.silver import clean, drop_duplicate_rows

KPI_CLIENTE_COLUMNS = [
    "customer_id",
    "dni",
    "nombre",
    "total_deuda",
    "num_deudas",
    "min_fecha_vencimiento",
    "max_fecha_vencimiento",
    "total_pagado",
    "num_pagos",
    "min_fecha_pago",
    "max_fecha_pago",
    "deuda_pendiente",
    "tasa_recuperacion",
    "num_gestiones",
    "num_canales",
    "ultima_gestion",
]


def kpi_cliente(clientes: DataFrame, deuda: DataFrame, pagos: DataFrame, gestiones: DataFrame) -> DataFrame:
    """Per-customer KPIs from the four Silver tables.

    The three fact aggregates each come out hash-partitioned on ``customer_id``
    and grow with the customer base, so they are joined with sort-merge joins
    that reuse that partitioning: only the customer side is shuffled, once, and
    nothing that grows with the data is broadcast.
    """
    customers = clientes.select("customer_id", "dni", "nombre")
    joined = (
        customers.join(debts_by_customer(deuda).hint("merge"), "customer_id", "left")
        .join(payments_by_customer(pagos).hint("merge"), "customer_id", "left")
        .join(contacts_by_customer(gestiones).hint("merge"), "customer_id", "left")
    )
    total_deuda = fill_zero("total_deuda")
    total_pagado = fill_zero("total_pagado")
    return joined.select(
        "customer_id",
        "dni",
        "nombre",
        total_deuda.alias("total_deuda"),
        "num_deudas",
        "min_fecha_vencimiento",
        "max_fecha_vencimiento",
        total_pagado.alias("total_pagado"),
        "num_pagos",
        "min_fecha_pago",
        "max_fecha_pago",
        (total_deuda - total_pagado).alias("deuda_pendiente"),
        safe_divide(total_pagado, total_deuda).alias("tasa_recuperacion"),
        fill_zero("num_gestiones", 0).alias("num_gestiones"),
        fill_zero("num_canales", 0).alias("num_canales"),
        "ultima_gestion",
    )


def kpi_deuda_categoria(deuda: DataFrame, productos: DataFrame) -> DataFrame:
    """Debt exposure per normalised product category; unknown products fall in the NULL category."""
    return debts_by_category(debts_with_category(deuda, productos))


def kpi_cliente_dedup(
    clientes_raw: DataFrame, deuda_raw: DataFrame, pagos_raw: DataFrame, gestiones_raw: DataFrame
) -> DataFrame:
    """Customer KPIs after keeping one copy of raw rows equal in every column, load time included."""
    return kpi_cliente(
        clean(drop_duplicate_rows(clientes_raw), "clientes"),
        clean(drop_duplicate_rows(deuda_raw), "deuda"),
        clean(drop_duplicate_rows(pagos_raw), "pagos"),
        clean(drop_duplicate_rows(gestiones_raw), "gestiones_cobranza"),
    )


def one_row_per_customer(kpis: DataFrame) -> DataFrame:
    """Reduce KPI rows to one per customer id.

    Repeated customer rows carry equal measures (they are aggregated by customer
    id), so callers that use only the measures get the same result whichever row
    is kept; the identity columns may come from any of the repeats.
    """
    return kpis.dropDuplicates(["customer_id"])
