"""Customer segmentation and scoring models on Spark ML.

Segmentation runs k-means on three log-scaled intensity features.  Spark ML's
k-means|| picks the starting centres; Lloyd steps then run until the centres
stop moving, so the result is a fixed point: every customer sits in its nearest
cluster and every centre is the mean of its members.  Each step is one
distributed aggregation whose result is ``k`` rows.

The two scoring models are logistic regressions on point-in-time features:
only rows dated before the cutoff (or before the promise) feed the features, so
the score never sees the outcome it predicts.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recobro.operators.kpis import one_row_per_customer
from recobro.operators.sequencing import running_sums_by_key

log = logging.getLogger("recobro")

SEGMENT_FEATURES = ("x1", "x2", "x3")
# Distances closer than this are ties, resolved to the lower cluster number.
TIE_TOLERANCE = 1e-9


def segment_features(kpi_rows: DataFrame) -> DataFrame:
    """One row per customer id: log-scaled debt, payment and contact intensity."""
    one = one_row_per_customer(kpi_rows)
    return one.select(
        "customer_id",
        F.log1p(F.greatest(F.col("total_deuda"), F.lit(0.0))).alias("x1"),
        F.log1p(F.greatest(F.col("total_pagado"), F.lit(0.0))).alias("x2"),
        F.log1p(F.col("num_gestiones").cast("double")).alias("x3"),
    )


def _nearest(centres: list[tuple[float, ...]]) -> Column:
    dists = [
        F.sqrt(reduce(lambda a, b: a + b, [(F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(SEGMENT_FEATURES)]))
        for c in centres
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    choice = F.lit(len(dists) - 1)
    for k in range(len(dists) - 2, -1, -1):
        choice = F.when(dists[k] <= best + F.lit(TIE_TOLERANCE), F.lit(k)).otherwise(choice)
    return choice.cast("int")


def _cluster_means(features: DataFrame, centres: list[tuple[float, ...]]) -> list[tuple[float, ...] | None]:
    """Mean feature vector of each cluster under ``centres``, in one global aggregation pass."""
    cluster = _nearest(centres)
    aggs = []
    for k in range(len(centres)):
        member = cluster == k
        aggs.append(F.count_if(member).alias(f"n{k}"))
        aggs += [F.sum(F.when(member, F.col(f))).alias(f"s{k}_{f}") for f in SEGMENT_FEATURES]
    row = features.agg(*aggs).first()
    return [
        tuple(row[f"s{k}_{f}"] / row[f"n{k}"] for f in SEGMENT_FEATURES) if row[f"n{k}"] else None for k in range(len(centres))
    ]


def kmeans_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """(customer_id, cluster, c1, c2, c3) at a fixed point of Lloyd's algorithm.

    Spark ML's k-means runs the bulk of the iterations; exact Lloyd steps then
    continue until no centre moves by more than ``TIE_TOLERANCE``, as sums of doubles
    differ in their last digits from run to run.  The features are checkpointed to the
    shared checkpoint folder and cached, so each step is one scan of memory.
    """
    features = features.checkpoint().cache()
    vec = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-4, initSteps=1, featuresCol="features").fit(vec)
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    moved = float("inf")
    while moved > TIE_TOLERANCE:
        means = _cluster_means(features, centres)
        updated = [m if m is not None else c for m, c in zip(means, centres)]
        moved = max(abs(a - b) for old, new in zip(centres, updated) for a, b in zip(old, new))
        centres = updated
        log.info("k-means: the farthest centre moved by %g", moved)
    assigned = features.withColumn("cluster", _nearest(centres))
    member_means = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f"c{i + 1}") for i, f in enumerate(SEGMENT_FEATURES)])
    return assigned.join(F.broadcast(member_means), "cluster").select("customer_id", "cluster", "c1", "c2", "c3")


def _logistic_scores(train: DataFrame, test: DataFrame, feature_cols: list[str], label: str) -> DataFrame:
    """Fit a standardised logistic regression on ``train``; add ``score`` = P(label) to ``test``.

    Scoring applies the fitted coefficients as a plain column expression, so the
    held-out rows are scored inside generated code and no model object is
    shipped to the executors.
    """
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    t = assembler.transform(train.withColumn("_label", F.col(label).cast("double")))
    scaler_model = scaler.fit(t)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=100, regParam=0.01)
    model = lr.fit(scaler_model.transform(t))
    means, stds, weights = scaler_model.mean.toArray(), scaler_model.std.toArray(), model.coefficients.toArray()
    margin = F.lit(float(model.intercept))
    for name, m, sd, w in zip(feature_cols, means, stds, weights):
        if sd > 0:
            margin = margin + F.lit(float(w / sd)) * (F.col(name) - F.lit(float(m)))
    return test.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


def payment_propensity(
    clientes: DataFrame, deuda: DataFrame, pagos: DataFrame, gestiones: DataFrame, promesas: DataFrame, cutoff: str = "2024-12-31"
) -> DataFrame:
    """Chance of a positive payment in the year after ``cutoff``, per customer, for call prioritisation.

    Features use only rows dated on or before the cutoff.  Customers whose id is
    not a multiple of five train the model; the rest are scored.
    """
    cut = F.lit(cutoff).cast("date")
    customers = clientes.select("customer_id").distinct()
    p = pagos.filter(F.col("fecha_pago") <= cut)
    pay = p.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_pay"),
        F.sum(F.greatest(F.col("monto_pago"), F.lit(0.0))).alias("paid"),
        F.count_if(F.col("fecha_pago") > F.date_sub(cut, 365)).alias("n_pay_1y"),
        F.sum(F.when(F.col("fecha_pago") > F.date_sub(cut, 365), F.greatest(F.col("monto_pago"), F.lit(0.0)))).alias("paid_1y"),
        F.count_if(F.col("fecha_pago") > F.date_sub(cut, 90)).alias("n_pay_90d"),
        F.datediff(cut, F.max("fecha_pago")).alias("days_since_pay"),
    )
    debt = deuda.filter(F.col("fecha_vencimiento") <= cut).groupBy("customer_id").agg(
        F.count_distinct("debt_id").alias("n_debt"),
        F.sum(F.greatest(F.col("monto_deuda"), F.lit(0.0))).alias("owed"),
        F.datediff(cut, F.max("fecha_vencimiento")).alias("days_since_due"),
    )
    g = gestiones.filter(F.col("fecha_gestion") <= cut)
    contact = g.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_contact"),
        F.count_if(F.col("fecha_gestion") > F.date_sub(cut, 180)).alias("n_contact_180d"),
        F.count_if(F.col("resultado").isin("CONTACTADO", "PROMESA DE PAGO", "PAGO INFORMADO")).alias("n_reached"),
        F.count_if(F.col("resultado").isin("NÚMERO EQUIVOCADO", "RECHAZA DEUDA")).alias("n_refused"),
        F.datediff(cut, F.max("fecha_gestion")).alias("days_since_contact"),
    )
    prom = promesas.filter(F.col("fecha_promesa") <= cut).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_prom"))
    label = (
        pagos.filter((F.col("monto_pago") > 0) & (F.col("fecha_pago") > cut) & (F.col("fecha_pago") <= F.date_add(cut, 365)))
        .select("customer_id")
        .distinct()
        .withColumn("pago_12m", F.lit(True))
    )
    table = (
        customers.join(pay, "customer_id", "left")
        .join(debt, "customer_id", "left")
        .join(contact, "customer_id", "left")
        .join(prom, "customer_id", "left")
        .join(label, "customer_id", "left")
        .fillna(0, subset=["n_pay", "paid", "n_pay_1y", "paid_1y", "n_pay_90d", "n_debt", "owed", "n_contact", "n_contact_180d", "n_reached", "n_refused", "n_prom"])
        .fillna(9999, subset=["days_since_pay", "days_since_due", "days_since_contact"])
        .withColumn("pago_12m", F.coalesce(F.col("pago_12m"), F.lit(False)))
    )
    logs = {c: F.log1p(F.col(c).cast("double")) for c in ("n_pay", "paid", "n_pay_1y", "paid_1y", "n_pay_90d", "n_debt", "owed", "n_contact", "n_contact_180d", "n_reached", "n_refused", "n_prom", "days_since_pay", "days_since_due", "days_since_contact")}
    table = table.withColumns(logs).checkpoint()
    held_out = (F.col("customer_id") % 5) == 0
    scored = _logistic_scores(table.filter(~held_out), table.filter(held_out), list(logs), "pago_12m")
    return scored.select("customer_id", "pago_12m", "score")


def promise_kept(compliance: DataFrame, pagos: DataFrame, gestiones: DataFrame, deuda: DataFrame) -> DataFrame:
    """Chance that each promise is kept, from the customer's history strictly before the promise date.

    History is gathered with running sums per customer over one merged, dated
    event list, computed in day-sized chunks so the auto-dialled account does
    not load one task.  Promises whose id is not a multiple of five train the
    model; the rest are scored, one output row per promise row.
    """
    rows = compliance.filter(F.col("cumplida").isNotNull()).withColumn("_pid", F.monotonically_increasing_id()).checkpoint()

    def ev(df: DataFrame, date: str, kind: int, **values: Column) -> DataFrame:
        base = {
            "_pid": F.lit(None).cast("bigint"),
            "pay_n": F.lit(0.0),
            "pay_sum": F.lit(0.0),
            "contact_n": F.lit(0.0),
            "reached_n": F.lit(0.0),
            "debt_n": F.lit(0.0),
            "debt_sum": F.lit(0.0),
        }
        base.update(values)
        return df.filter(F.col(date).isNotNull()).select(
            "customer_id", F.col(date).alias("_date"), F.lit(kind).alias("_kind"), *[v.alias(k) for k, v in base.items()]
        )

    events = reduce(
        DataFrame.unionByName,
        [
            ev(rows, "fecha_promesa", 0, _pid=F.col("_pid")),
            ev(pagos, "fecha_pago", 1, pay_n=F.lit(1.0), pay_sum=F.greatest(F.col("monto_pago"), F.lit(0.0))),
            ev(
                gestiones,
                "fecha_gestion",
                1,
                contact_n=F.lit(1.0),
                reached_n=F.col("resultado").isin("CONTACTADO", "PROMESA DE PAGO", "PAGO INFORMADO").cast("double"),
            ),
            ev(deuda, "fecha_vencimiento", 1, debt_n=F.lit(1.0), debt_sum=F.greatest(F.col("monto_deuda"), F.lit(0.0))),
        ],
    )
    values = ["pay_n", "pay_sum", "contact_n", "reached_n", "debt_n", "debt_sum"]
    history = running_sums_by_key(
        events, key="customer_id", chunk="_date", order=[F.col("_date"), F.col("_kind")], values=values, value_type="double"
    ).filter(F.col("_pid").isNotNull())
    feats = rows.join(history.select("_pid", *[F.col(f"{v}_before").alias(v) for v in values]), "_pid")
    logs = {v: F.log1p(F.greatest(F.col(v), F.lit(0.0))) for v in values}
    logs["amount"] = F.log1p(F.greatest(F.col("monto_prometido"), F.lit(0.0)))
    logs["cover"] = F.log1p(F.col("pay_sum") / (F.col("pay_n") + 1.0)) - F.log1p(F.greatest(F.col("monto_prometido"), F.lit(0.0)))
    logs["weekday"] = F.dayofweek("fecha_promesa").cast("double")
    table = feats.withColumns(logs).checkpoint()
    held_out = (F.col("promesa_id") % 5) == 0
    scored = _logistic_scores(table.filter(~held_out), table.filter(held_out), list(logs), "cumplida")
    return scored.select("promesa_id", "cumplida", "score")
