"""Reports over the history of debt statuses: monthly migration between them, and cures of past-due debts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recobro.functions.dates import parse_date_multi
from recobro.functions.labels import normalize_label
from recobro.sources.storage import checkpoint_root

CURE_DAYS = 90
PAST_DUE, CURED = "VENCIDA", ("PAGADA", "VIGENTE")


def status_rows(estados_deuda: DataFrame) -> DataFrame:
    """Raw status changes with the date parsed, the status normalised and its month added."""
    return estados_deuda.select(
        "debt_id",
        "customer_id",
        normalize_label(F.col("estado")).alias("estado"),
        parse_date_multi(F.col("fecha_estado")).alias("fecha_estado"),
        "fecha_carga",
    ).withColumn("mes", F.trunc("fecha_estado", "month"))


def monthly_migration(estados_deuda: DataFrame) -> DataFrame:
    """How many debts moved from each status to each, or stayed, per calendar month with a change.

    Debts are not repeated for every month in which they keep their status.  Only the months
    in which a debt has rows are kept; these moves are counted, and the debts that stay follow
    from running totals per status: those that had it before the month less those with a move.
    """
    checkpoint_root(estados_deuda.sparkSession)
    rows = status_rows(estados_deuda).where("debt_id is not null and estado is not null and mes is not null")
    latest = F.max_by("estado", F.struct("fecha_estado", "fecha_carga", "estado"))
    month_ends = rows.groupBy("debt_id", "mes").agg(latest.alias("estado"))
    before = F.lag("estado").over(Window.partitionBy("debt_id").orderBy("mes"))
    moves = (
        month_ends.withColumn("estado_previo", before)
        .groupBy("mes", "estado_previo", "estado")
        .agg(F.count("*").alias("n_deudas"))
        .checkpoint()
    )
    # From here on there are at most months times statuses rows.
    nothing = F.lit(0).cast("long")
    gained = moves.select("mes", "estado", F.col("n_deudas").alias("gained"), nothing.alias("left"))
    left = moves.where("estado_previo is not null").select(
        "mes", F.col("estado_previo").alias("estado"), nothing.alias("gained"), F.col("n_deudas").alias("left")
    )
    months = F.collect_set("mes").over(Window.partitionBy(F.lit(0)))
    every = moves.withColumn("months", months).select("estado", F.explode("months").alias("mes")).distinct()
    flows = gained.unionByName(left).unionByName(every.select("mes", "estado", nothing.alias("gained"), nothing.alias("left")))
    so_far = Window.partitionBy("estado").orderBy("mes").rowsBetween(Window.unboundedPreceding, -1)
    stayed = (
        flows.groupBy("mes", "estado")
        .agg(F.sum("gained").alias("gained"), F.sum("left").alias("left"))
        .withColumn("had", F.coalesce(F.sum(F.col("gained") - F.col("left")).over(so_far), nothing))
        .select("mes", F.col("estado").alias("estado_previo"), "estado", (F.col("had") - F.col("left")).alias("n_deudas"))
    )
    return (
        moves.unionByName(stayed)
        .groupBy("mes", "estado_previo", "estado")
        .agg(F.sum("n_deudas").alias("n_deudas"))
        .where("n_deudas > 0")
    )


def past_due_cases(estados_deuda: DataFrame) -> DataFrame:
    """One row per customer, debt and month in which the debt fell past due, and whether it was cured in time.

    The case starts on the month's first past-due date; a paid or current status 1 to
    ``CURE_DAYS`` days later cures it.
    """
    rows = status_rows(estados_deuda).where("debt_id is not null and customer_id is not null and mes is not null")
    days = rows.groupBy("customer_id", "debt_id", "mes", "fecha_estado").agg(
        F.max(F.col("estado") == PAST_DUE).alias("past_due"), F.max(F.col("estado").isin(*CURED)).alias("cured")
    )
    soon = Window.partitionBy("customer_id", "debt_id").orderBy(F.unix_date("fecha_estado")).rangeBetween(1, CURE_DAYS)
    return (
        days.withColumn("cured_soon", F.coalesce(F.max("cured").over(soon), F.lit(False)))
        .where("past_due")
        .groupBy("customer_id", "debt_id", "mes")
        .agg(F.min_by("cured_soon", "fecha_estado").alias("cured"))
    )


def cure_rate_by_segment(estados_deuda: DataFrame, segments: DataFrame, n_segments: int = 5) -> DataFrame:
    """Past-due cases and the share cured in time per segment and month; every segment in every month with a case.

    ``segments`` has ``customer_id``, ``cluster`` and the centre ``c1``, ``c2``, ``c3`` of the cluster.
    """
    checkpoint_root(segments.sparkSession)
    centres = segments.groupBy("cluster").agg(*[F.first(c).alias(c) for c in ("c1", "c2", "c3")])
    # Cases are summed per customer first, so a customer with very many debts is one row per month in the join.
    cases = past_due_cases(estados_deuda).groupBy("customer_id", "mes").agg(
        F.count("*").alias("n"), F.count_if("cured").alias("n_cured")
    )
    counts = (
        cases.join(segments.select("customer_id", "cluster"), "customer_id")
        .groupBy("mes", "cluster")
        .agg(F.sum("n").alias("n"), F.sum("n_cured").alias("n_cured"))
        .checkpoint()
    )
    every = counts.select("mes").distinct().withColumn("cluster", F.explode(F.sequence(F.lit(0), F.lit(n_segments - 1))))
    n = F.coalesce("n", F.lit(0).cast("long"))
    cured = F.coalesce("n_cured", F.lit(0).cast("long"))
    return (
        every.join(centres, "cluster")
        .join(counts, ["cluster", "mes"], "left")
        .select(
            "cluster", "mes", "c1", "c2", "c3", n.alias("n_vencidas"), cured.alias("n_curadas"), F.try_divide(cured, n).alias("tasa_cura")
        )
    )
