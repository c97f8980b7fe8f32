"""Time-window matching between facts of the same customer.

Promise compliance and last-touch attribution both match a row to other rows of
the same customer within a few days.  A plain join on the customer with a date
condition would pair every payment with every contact of that customer, which
explodes for an auto-dialled account holding a tenth of all contacts.  Both
operators here keep the work proportional to the input instead:

* promise compliance joins each promise to per-(customer, day) payment totals on
  the eight days of its window, an equi-join on (customer, day);
* attribution runs an as-of lookup with a window over (customer, 30-day period),
  where each contact is also offered to the following period, so every window
  holds at most two periods of one customer's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recobro.functions.numeric import MONEY_DECIMAL, money_sum, safe_divide

PROMISE_WINDOW_DAYS = 7
ATTRIBUTION_WINDOW_DAYS = 30


def promise_compliance(promesas_distinct: DataFrame, pagos_distinct: DataFrame, window_days: int = PROMISE_WINDOW_DAYS) -> DataFrame:
    """Whether each promise was kept: customer payments within ``window_days`` after the promise date cover it."""
    daily = (
        pagos_distinct.filter(F.col("fecha_pago").isNotNull())
        .groupBy("customer_id", F.col("fecha_pago").alias("_day"))
        .agg(F.sum(F.col("monto_pago").cast(MONEY_DECIMAL)).alias("_paid"))
    )
    promise_cols = promesas_distinct.columns
    offsets = F.sequence(F.lit(0), F.lit(window_days))
    days = promesas_distinct.filter(F.col("fecha_promesa").isNotNull()).select(
        *promise_cols, F.explode(offsets).alias("_k")
    ).withColumn("_day", F.date_add("fecha_promesa", F.col("_k")))
    matched = (
        days.join(daily, ["customer_id", "_day"], "left")
        .groupBy(*promise_cols)
        .agg(F.sum("_paid").alias("_paid"))
    )
    undated = promesas_distinct.filter(F.col("fecha_promesa").isNull()).withColumn("_paid", F.lit(None).cast(MONEY_DECIMAL))
    pagado = F.coalesce(F.col("_paid").cast("double"), F.lit(0.0))
    return (
        matched.unionByName(undated)
        .withColumn("pagado_ventana", pagado)
        .withColumn(
            "cumplida",
            F.when(F.col("fecha_promesa").isNull() | F.col("monto_prometido").isNull(), F.lit(None).cast("boolean")).otherwise(
                F.col("pagado_ventana") >= F.col("monto_prometido")
            ),
        )
        .select("promesa_id", "customer_id", "debt_id", "monto_prometido", "fecha_promesa", "pagado_ventana", "cumplida")
    )


def kpi_promesas_cliente(compliance: DataFrame) -> DataFrame:
    """Promises made, amount promised and share kept, per customer with at least one promise."""
    return compliance.groupBy("customer_id").agg(
        F.count_distinct("promesa_id").alias("n_promesas"),
        money_sum("monto_prometido").alias("total_prometido"),
        F.count_if(F.col("cumplida")).alias("n_cumplidas"),
        safe_divide(F.count_if(F.col("cumplida")).cast("double"), F.count("cumplida").cast("double")).alias("tasa_cumplimiento"),
    )


def _epoch_day(c: str):
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def payment_contact_attribution(
    pagos_distinct: DataFrame, gestiones_distinct: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Each payment with the customer's latest contact in the ``window_days`` days up to its date.

    Ties on the contact date go to the largest gestion_id.  Payments without a
    date, or without a contact in range, keep NULL contact columns.  Payment
    columns travel through the lookup, so no row identifier or re-join is needed.
    """
    pay_cols = ["payment_id", "customer_id", "monto_pago", "fecha_pago"]
    pays = pagos_distinct.select(*pay_cols)
    contacts = gestiones_distinct.filter(F.col("fecha_gestion").isNotNull())
    period = F.floor(_epoch_day("fecha_gestion") / window_days)
    no_contact = [
        F.lit(None).cast("bigint").alias("gestion_id"),
        F.lit(None).cast("string").alias("canal"),
        F.lit(None).cast("date").alias("fecha_gestion"),
    ]
    payment_events = pays.filter(F.col("fecha_pago").isNotNull()).select(
        *pay_cols,
        F.floor(_epoch_day("fecha_pago") / window_days).alias("_period"),
        F.col("fecha_pago").alias("_date"),
        F.lit(1).alias("_kind"),
        *no_contact,
    )
    contact_events = contacts.select(
        F.lit(None).cast("bigint").alias("payment_id"),
        "customer_id",
        F.lit(None).cast("double").alias("monto_pago"),
        F.lit(None).cast("date").alias("fecha_pago"),
        F.explode(F.array(period, period + 1)).alias("_period"),
        F.col("fecha_gestion").alias("_date"),
        F.lit(0).alias("_kind"),
        "gestion_id",
        "canal",
        "fecha_gestion",
    )
    w = (
        Window.partitionBy("customer_id", "_period")
        .orderBy("_date", "_kind", "gestion_id", F.col("canal").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.last(F.when(F.col("_kind") == 0, F.struct("gestion_id", "canal", "fecha_gestion")), ignorenulls=True).over(w)
    hit = F.when(F.datediff("fecha_pago", F.col("_hit.fecha_gestion")) <= window_days, F.col("_hit"))
    attributed = (
        payment_events.unionByName(contact_events)
        .withColumn("_hit", latest)
        .filter(F.col("_kind") == 1)
        .withColumn("_hit", hit)
        .select(
            *pay_cols,
            F.col("_hit.gestion_id").alias("gestion_id"),
            F.col("_hit.canal").alias("canal"),
            F.datediff("fecha_pago", F.col("_hit.fecha_gestion")).cast("int").alias("dias_desde_gestion"),
        )
    )
    undated = pays.filter(F.col("fecha_pago").isNull()).select(
        *pay_cols, *no_contact[:2], F.lit(None).cast("int").alias("dias_desde_gestion")
    )
    return attributed.unionByName(undated)


def channel_attribution_summary(attribution: DataFrame) -> DataFrame:
    """Collected cash credited to each contact channel by last-touch attribution; NULL is no contact."""
    return attribution.groupBy("canal").agg(
        F.count(F.lit(1)).alias("n_pagos"),
        money_sum("monto_pago").alias("total_atribuido"),
        F.avg("dias_desde_gestion").alias("avg_dias"),
    )


def contact_payment_conversion(gestiones_distinct: DataFrame, pagos_distinct: DataFrame, window_days: int = PROMISE_WINDOW_DAYS) -> DataFrame:
    """Per channel: contacts followed by a positive payment of the same customer within ``window_days``.

    A contact converts when the customer has a payment with a positive amount
    dated from the contact date to ``window_days`` days after it, inclusive.
    Time is cut into periods as long as that window, so a payment concerns contacts
    of its own period and of the one before.  Each contact meets one row, with the few
    paying days that concern its period, and is never repeated.
    """
    days = window_days + 1
    paying_period = F.floor(_epoch_day("fecha_pago") / days)
    paying_days = (
        pagos_distinct.filter(F.col("fecha_pago").isNotNull() & (F.col("monto_pago") > 0))
        .select("customer_id", "fecha_pago", F.explode(F.array(paying_period - 1, paying_period)).alias("_period"))
        .groupBy("customer_id", "_period")
        .agg(F.collect_set("fecha_pago").alias("_paying_days"))
    )
    contacts = gestiones_distinct.filter(F.col("fecha_gestion").isNotNull()).select(
        "customer_id", "canal", "fecha_gestion", F.floor(_epoch_day("fecha_gestion") / days).alias("_period")
    )
    in_window = F.exists("_paying_days", lambda day: F.datediff(day, F.col("fecha_gestion")).between(0, window_days))
    converted = contacts.join(paying_days, ["customer_id", "_period"], "left").select(
        "canal", F.coalesce(in_window, F.lit(False)).alias("_converted")
    )
    return converted.groupBy("canal").agg(
        F.count(F.lit(1)).alias("n_gestiones"),
        F.count_if("_converted").alias("n_convertidas"),
        (F.count_if("_converted") / F.count(F.lit(1))).alias("tasa_conversion"),
    )


_CONTACT_HIT = "struct<fecha_gestion:date,gestion_id:bigint,canal:string>"


def promise_followup_gap(compliance: DataFrame, gestiones_distinct: DataFrame, window_days: int = PROMISE_WINDOW_DAYS) -> DataFrame:
    """For each broken promise, the customer's first contact after the promise window and the gap in days.

    The window ends ``window_days`` after the promise date; the follow-up is the
    earliest dated contact from the next day on (ties: smallest gestion_id, then
    channel), with ``dias_sin_gestion`` counted from the window's end; both NULL
    when no later contact exists.

    The forward lookup runs per (customer, month) with a window, and a promise
    whose month holds no later contact takes the first contact of the customer's
    next month that has one, from a per-month summary.  No promise is paired with
    all of its customer's contacts.
    """
    broken = compliance.filter(F.col("cumplida") == F.lit(False)).select(
        "promesa_id", "customer_id", "fecha_promesa", F.date_add("fecha_promesa", window_days + 1).alias("_from")
    )
    contacts = gestiones_distinct.filter(F.col("fecha_gestion").isNotNull()).select(
        "customer_id", "fecha_gestion", "gestion_id", "canal"
    )
    hit = F.struct("fecha_gestion", "gestion_id", "canal")
    events = broken.select(
        "customer_id",
        F.col("_from").alias("_date"),
        F.lit(0).alias("_kind"),
        "promesa_id",
        "fecha_promesa",
        F.lit(None).cast(_CONTACT_HIT).alias("_contact"),
    ).unionByName(
        contacts.select(
            "customer_id",
            F.col("fecha_gestion").alias("_date"),
            F.lit(1).alias("_kind"),
            F.lit(None).cast("bigint").alias("promesa_id"),
            F.lit(None).cast("date").alias("fecha_promesa"),
            hit.alias("_contact"),
        )
    ).withColumn("_month", F.trunc("_date", "month"))
    # Both windows run backwards in time: a frame that grows with each row is read once,
    # while one that shrinks is read again for every row.
    ahead = (
        Window.partitionBy("customer_id", "_month")
        .orderBy(F.desc("_date"), F.desc("_kind"), F.desc("_contact.gestion_id"), F.col("_contact.canal").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = events.withColumn("_next", F.last("_contact", ignorenulls=True).over(ahead)).filter(F.col("_kind") == 0)
    per_month = events.groupBy("customer_id", "_month").agg(F.min("_contact").alias("_first"))
    later = Window.partitionBy("customer_id").orderBy(F.desc("_month")).rowsBetween(Window.unboundedPreceding, -1)
    next_month = per_month.select("customer_id", "_month", F.last("_first", ignorenulls=True).over(later).alias("_later"))
    found = local.join(next_month, ["customer_id", "_month"]).withColumn("_hit", F.coalesce("_next", "_later"))
    return found.select(
        "promesa_id",
        "customer_id",
        "fecha_promesa",
        F.col("_hit.fecha_gestion").alias("siguiente_gestion"),
        F.col("_hit.canal").alias("canal"),
        F.datediff(F.col("_hit.fecha_gestion"), F.date_add("fecha_promesa", window_days)).cast("int").alias("dias_sin_gestion"),
    )
