"""Households: customers linked through shared phones or national IDs, summed up as one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recobro.functions.numeric import money_sum
from recobro.operators.components import connected_components, contact_edges
from recobro.operators.kpis import one_row_per_customer


def latest(name: str) -> Column:
    """The non-NULL value with the latest load time, beside that time; of several loaded then, the greatest text."""
    return F.max(F.when(F.col(name).isNotNull(), F.struct("fecha_carga", name))).alias(name)


def household_exposure(clientes_raw: DataFrame, kpis: DataFrame) -> DataFrame:
    """One row per household: current contact data, total exposure and the customer who owes most.

    ``kpis`` are customer KPIs; of repeated customers one row counts.  A customer without
    links is a household alone.
    """
    customers = clientes_raw.where("customer_id is not null")
    linked = connected_components(contact_edges(customers)).withColumnRenamed("component", "component_id")
    # Contact data and KPIs are brought to one row per customer before they meet.
    contact = customers.groupBy("customer_id").agg(latest("telefono"), latest("direccion"))
    amounts = one_row_per_customer(kpis).select("customer_id", "total_deuda", "total_pagado", "deuda_pendiente")
    members = contact.join(amounts, "customer_id", "left").join(linked, "customer_id", "left")
    owes = F.struct(F.lit(0.0) - F.round("deuda_pendiente", 2), "customer_id")
    return members.groupBy(F.coalesce("component_id", "customer_id").alias("component_id")).agg(
        F.count("*").alias("n_customers"),
        F.max("telefono")["telefono"].alias("telefono"),
        F.max("direccion")["direccion"].alias("direccion"),
        *[money_sum(c).alias(c) for c in ("total_deuda", "total_pagado", "deuda_pendiente")],
        F.min_by("customer_id", owes).alias("principal_id"),
    )
