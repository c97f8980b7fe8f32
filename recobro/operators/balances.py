"""Debt-level balances: payments matched by debt id, aging, allocation and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recobro.functions.numeric import MONEY_DECIMAL, money_sum
from recobro.operators.sequencing import running_sum_by_key

# Collection aging buckets by days past due, with the largest day count of each
# bucket but the last.
AGING_BUCKETS = ("current", "1-30", "31-60", "61-90", "91-180", "181-360", ">360")
AGING_LIMITS = (0, 30, 60, 90, 180, 360)


def debt_balance_by_debt(deuda_distinct: DataFrame, pagos_distinct: DataFrame) -> DataFrame:
    """Outstanding balance per debt id, with payments matched by debt id.

    Both sides are reduced to one row per debt id before they meet, so the join
    is one-to-one whatever the skew of debts per customer or payments per debt.
    The earliest and latest parsed due dates ride along for aging and cohorts.
    """
    debts = deuda_distinct.groupBy("debt_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.max("monto_deuda").alias("monto_deuda"),
        F.min("fecha_vencimiento").alias("first_due"),
        F.max("fecha_vencimiento").alias("last_due"),
    )
    paid = (
        pagos_distinct.filter(F.col("debt_id").isNotNull())
        .groupBy("debt_id")
        .agg(money_sum("monto_pago").alias("total_pagado"), F.count_distinct("payment_id").alias("n_pagos"))
    )
    joined = debts.join(paid, "debt_id", "left")
    total = F.coalesce(F.col("total_pagado"), F.lit(0.0))
    return joined.select(
        "debt_id",
        "customer_id",
        "monto_deuda",
        total.alias("total_pagado"),
        (F.col("monto_deuda") - total).alias("saldo"),
        F.coalesce(F.col("n_pagos"), F.lit(0)).alias("n_pagos"),
        "first_due",
        "last_due",
    )


BALANCE_COLUMNS = ["debt_id", "customer_id", "monto_deuda", "total_pagado", "saldo", "n_pagos"]


def aging_bucket(days):
    bucket = F.lit(AGING_BUCKETS[-1])
    for limit, label in reversed(list(zip(AGING_LIMITS, AGING_BUCKETS))):
        bucket = F.when(days <= limit, label).otherwise(bucket)
    return bucket


def debt_aging_buckets(balances: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Outstanding balance by days past due as of ``as_of``, in standard collection buckets."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_due"))
    return (
        balances.filter(F.col("last_due").isNotNull() & (F.col("saldo") > 0))
        .groupBy(aging_bucket(days).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_deudas"), money_sum("saldo").alias("saldo_total"))
    )


def payment_allocation_oldest_first(balances: DataFrame, pagos_distinct: DataFrame) -> DataFrame:
    """Allocate each customer's payment pool to their debts, oldest due date first.

    The pool is the customer's total payments floored at zero.  The running total
    of earlier debts is computed per customer in chunks of one due date, so a
    customer holding a large share of all debts is spread over many tasks.
    """
    debts = balances.filter(F.col("monto_deuda") > 0).select("debt_id", "customer_id", "monto_deuda", "last_due")
    pools = pagos_distinct.groupBy("customer_id").agg(F.sum(F.col("monto_pago").cast(MONEY_DECIMAL)).alias("_paid"))
    with_before = running_sum_by_key(
        debts,
        key="customer_id",
        chunk="last_due",
        order=[F.col("last_due").asc_nulls_last(), F.col("debt_id").asc()],
        value="monto_deuda",
        out="_before",
    )
    totals = debts.groupBy("customer_id").agg(F.sum(F.col("monto_deuda").cast(MONEY_DECIMAL)).alias("_owed"))
    zero = F.lit(0).cast(MONEY_DECIMAL)
    pool = F.greatest(F.coalesce(F.col("_paid"), zero), zero)
    amount = F.col("monto_deuda").cast(MONEY_DECIMAL)
    assigned = F.least(amount, F.greatest(zero, pool - F.col("_before")))
    return (
        with_before.join(pools, "customer_id", "left")
        .join(totals, "customer_id", "left")
        .select(
            "debt_id",
            "customer_id",
            "monto_deuda",
            assigned.cast("double").alias("asignado"),
            (amount - assigned).cast("double").alias("pendiente"),
            F.greatest(pool - F.col("_owed"), zero).cast("double").alias("sobrante"),
        )
    )


def recovery_cohort_by_due_month(balances: DataFrame, pagos_distinct: DataFrame) -> DataFrame:
    """Cumulative recovery of debts grouped by due month, by months since due.

    Payments are reduced to one row per (debt, payment month) before they meet
    the debts, and the cohort triangle is built from per-(cohort, age) totals, so
    the windows at the end run over a few thousand rows at most.
    """
    debts = balances.filter(F.col("first_due").isNotNull() & (F.col("monto_deuda") > 0)).select(
        "debt_id", F.trunc("first_due", "month").alias("cohort"), "monto_deuda"
    )
    cohort_debt = debts.groupBy("cohort").agg(money_sum("monto_deuda").alias("deuda_cohorte"))
    paid = (
        pagos_distinct.filter(F.col("fecha_pago").isNotNull() & F.col("debt_id").isNotNull())
        .groupBy("debt_id", F.trunc("fecha_pago", "month").alias("_pay_month"))
        .agg(F.sum(F.col("monto_pago").cast(MONEY_DECIMAL)).alias("_paid"))
    )
    age = F.greatest(F.lit(0), F.months_between("_pay_month", "cohort").cast("int"))
    per_age = (
        paid.join(debts.select("debt_id", "cohort"), "debt_id", "inner")
        .groupBy("cohort", age.alias("age"))
        .agg(F.sum("_paid").alias("_paid"))
    )
    grid = per_age.groupBy("cohort").agg(F.max("age").alias("_max")).select(
        "cohort", F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("age")
    )
    cumulative = F.sum(F.coalesce(F.col("_paid"), F.lit(0).cast(MONEY_DECIMAL))).over(
        Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        grid.join(per_age, ["cohort", "age"], "left")
        .join(cohort_debt, "cohort", "inner")
        .select("cohort", F.col("age").cast("int").alias("age"), "deuda_cohorte", cumulative.cast("double").alias("pagado_acumulado"))
        .withColumn("tasa", F.col("pagado_acumulado") / F.col("deuda_cohorte"))
    )


def customer_monthly_balance(deuda: DataFrame, pagos: DataFrame) -> DataFrame:
    """Running balance per customer at the end of every month with debt falling due or a payment.

    Takes one row per debt and per payment, as delivered last: a debt that comes
    again with a new status is still owed once.  Debts count in the month they
    fall due and payments in the month they are dated; rows without a date are
    left out.  Movements are first reduced to one
    row per customer and month, so the running window per customer covers at
    most one row per month of history, however many rows the customer has.
    """
    debt = (
        deuda.filter(F.col("fecha_vencimiento").isNotNull())
        .groupBy("customer_id", F.trunc("fecha_vencimiento", "month").alias("month"))
        .agg(F.sum(F.col("monto_deuda").cast(MONEY_DECIMAL)).alias("deuda_mes"))
    )
    paid = (
        pagos.filter(F.col("fecha_pago").isNotNull())
        .groupBy("customer_id", F.trunc("fecha_pago", "month").alias("month"))
        .agg(F.sum(F.col("monto_pago").cast(MONEY_DECIMAL)).alias("pagado_mes"))
    )
    zero = F.lit(0).cast(MONEY_DECIMAL)
    moves = debt.join(paid, ["customer_id", "month"], "full").select(
        "customer_id", "month", F.coalesce("deuda_mes", zero).alias("deuda_mes"), F.coalesce("pagado_mes", zero).alias("pagado_mes")
    )
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    deuda_acum, pagado_acum = F.sum("deuda_mes").over(w), F.sum("pagado_mes").over(w)
    return moves.select(
        "customer_id",
        "month",
        F.col("deuda_mes").cast("double").alias("deuda_mes"),
        F.col("pagado_mes").cast("double").alias("pagado_mes"),
        deuda_acum.cast("double").alias("deuda_acumulada"),
        pagado_acum.cast("double").alias("pagado_acumulado"),
        (deuda_acum - pagado_acum).cast("double").alias("saldo"),
    )
