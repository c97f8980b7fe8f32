"""Whether the installments of promises to pay were met in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recobro.functions.dates import parse_date_multi
from recobro.functions.numeric import MONEY_DECIMAL
from recobro.sources.storage import checkpoint_root

GRACE_DAYS = 7


def clean_installments(cuotas: DataFrame) -> DataFrame:
    """Distinct installments with their due date parsed."""
    due = parse_date_multi(F.col("fecha_cuota")).alias("fecha_cuota")
    return cuotas.select("promesa_id", "num_cuota", due, "monto_cuota").distinct()


def paid_until(payments: DataFrame, days: DataFrame) -> DataFrame:
    """What each customer had paid in all up to each of ``days`` (``customer_id``, ``day``), that day included.

    Payments are summed per customer and day first, so a customer has one row per calendar
    day at most, however many payments and days are asked for.
    """
    paid = payments.where("fecha_pago is not null").groupBy("customer_id", F.col("fecha_pago").alias("day"))
    sums = paid.agg(F.sum(F.col("monto_pago").cast(MONEY_DECIMAL)).alias("amount"))
    asked = days.where("day is not null").distinct().withColumn("asked", F.lit(True))
    both = sums.join(asked, ["customer_id", "day"], "full")
    total = F.sum("amount").over(Window.partitionBy("customer_id").orderBy("day"))
    zero = F.lit(0).cast(MONEY_DECIMAL)
    return both.withColumn("total", F.coalesce(total, zero)).where("asked").select("customer_id", "day", "total")


def installment_compliance(promises: DataFrame, cuotas: DataFrame, payments: DataFrame) -> DataFrame:
    """Each promise's installments with the amount due so far, the amount paid so far and whether that is enough.

    Takes distinct Silver promises and payments and raw installments.  Paid is what the
    customer paid from the promise date to ``GRACE_DAYS`` after the due date: the difference
    of two running totals, so no payment is paired with an installment.  As both amounts
    count from the first installment on, money never meets two installments.
    """
    checkpoint_root(promises.sparkSession)
    up_to = Window.partitionBy("promesa_id").orderBy("fecha_cuota")
    amount = F.when(F.col("fecha_cuota").isNotNull(), F.col("monto_cuota").cast(MONEY_DECIMAL))
    due = clean_installments(cuotas).withColumn(
        "exigido", F.when(F.col("fecha_cuota").isNotNull(), F.sum(amount).over(up_to)).cast("double")
    )
    rows = (
        promises.select("promesa_id", "customer_id", "fecha_promesa")
        .join(due, "promesa_id")
        .withColumns({"first": F.date_sub("fecha_promesa", 1), "last": F.date_add("fecha_cuota", GRACE_DAYS)})
        .checkpoint()
    )
    days = rows.select("customer_id", F.col("first").alias("day")).unionByName(rows.select("customer_id", F.col("last").alias("day")))
    totals = paid_until(payments, days).checkpoint()

    def at(day: str) -> DataFrame:
        return totals.withColumnsRenamed({"day": day, "total": f"paid_{day}"})

    def cents(c: Column | str) -> Column:
        return F.round(c, 2)

    paid = F.when(F.col("last") > F.col("first"), (F.col("paid_last") - F.col("paid_first")).cast("double"))
    known = F.col("fecha_promesa").isNotNull() & F.col("fecha_cuota").isNotNull() & F.col("monto_cuota").isNotNull()
    return (
        rows.join(at("first"), ["customer_id", "first"], "left")
        .join(at("last"), ["customer_id", "last"], "left")
        .withColumn("pagado", F.coalesce(paid, F.lit(0.0)))
        .select(
            "promesa_id", "customer_id", "num_cuota", "fecha_cuota", "monto_cuota", "exigido", "pagado",
            F.when(known, cents("pagado") >= cents("exigido")).alias("cumplida"),
        )
    )
