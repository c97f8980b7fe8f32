"""Approximate and sampled summaries for dashboards over all history.

Sketches bound their error by construction: HyperLogLog++ for distinct counts
and Greenwald-Khanna style summaries (``percentile_approx``) for quantiles.
Both merge partial sketches across partitions, so a month or a customer that
holds a large share of rows costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recobro.operators.kpis import one_row_per_customer
from recobro.operators.reports import month_of, ranked_top

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# monthly estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_contacted_monthly(gestiones: DataFrame) -> DataFrame:
    """Estimated distinct customers contacted per month, with the exact contact count."""
    return (
        gestiones.filter(F.col("fecha_gestion").isNotNull())
        .groupBy(month_of("fecha_gestion").alias("month"))
        .agg(
            F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("n_clientes_aprox"),
            F.count(F.lit(1)).alias("n_gestiones"),
        )
    )


def approx_payment_quantiles_monthly(pagos: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment amount per month."""
    q = F.percentile_approx("monto_pago", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        pagos.filter(F.col("fecha_pago").isNotNull() & F.col("monto_pago").isNotNull())
        .groupBy(month_of("fecha_pago").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_top_contacted_customers(gestiones: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most contacted customers by contact rows.

    Per-customer counts come from a partially aggregated group-by, which is exact
    and as cheap as a sketch here: the hot account collapses to one row per
    partition before the shuffle.  Only the top ``k`` rows per partition reach
    the final merge.
    """
    counts = gestiones.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_aprox"))
    return ranked_top(counts, [F.col("n_aprox").desc(), F.col("customer_id").asc()], k).select("rank", "customer_id", "n_aprox")


def recovery_rate_quantiles(kpi_rows: DataFrame) -> DataFrame:
    """Approximate deciles of the customer recovery rate, one customer counted once."""
    rates = one_row_per_customer(kpi_rows).filter(F.col("tasa_recuperacion").isNotNull())
    summary = rates.agg(
        F.percentile_approx("tasa_recuperacion", DECILES, QUANTILE_ACCURACY).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    return summary.select(
        F.posexplode("_v").alias("_i", "value"), "n"
    ).select((F.round((F.col("_i") + 1) / 10.0, 1)).alias("q"), "value", "n")


def stratified_sample(rows: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably for a given ``seed``.

    The draw is a hash of the row's values and the seed, so the same rows are
    chosen however the table is partitioned, and every stratum is sampled at the
    same rate without collecting its size first.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns], F.lit(seed)), F.lit(buckets))
    return rows.filter(draw < F.lit(int(round(fraction * buckets))))
