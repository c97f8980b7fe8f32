"""Laws and acceptance rules for jobs whose result is not one fixed table."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recobro.operators import history
from recobro.operators.silver import drop_duplicate_rows, promote_generic
from recobro.plans import queries as q
from recobro.plans.common import raw, silver_distinct
from tests.compare import normalized


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_generic_promotion_is_idempotent(spark, root):
    once = promote_generic(raw(spark, root, "gestores"))
    twice = promote_generic(once)
    assert once.count() == twice.count() == once.distinct().count()


def test_dedup_has_no_equal_rows(spark, root):
    out = q.drop_duplicate_rows_job(spark, root)
    assert out.count() == out.distinct().count()
    assert drop_duplicate_rows(out).count() == out.count()


def test_upsert_merge_any_batch_split(spark, root):
    pagos = raw(spark, root, "pagos")
    whole = history.merge_latest(pagos.limit(0), pagos)
    cut1, cut2 = "2021-01-01", "2023-06-01"
    state = pagos.limit(0)
    for lo, hi in ((None, cut1), (cut1, cut2), (cut2, None)):
        batch = pagos
        if lo:
            batch = batch.filter(F.col("fecha_carga") >= F.lit(lo).cast("timestamp"))
        if hi:
            batch = batch.filter(F.col("fecha_carga") < F.lit(hi).cast("timestamp"))
        state = history.merge_latest(state, batch).checkpoint()
    assert normalized(whole.collect()) == normalized(state.collect())
    again = history.merge_latest(state, pagos.filter(F.col("fecha_carga") >= F.lit(cut2).cast("timestamp")))
    assert normalized(again.collect()) == normalized(state.collect())


def test_late_customer_extract_splits_the_version_it_falls_into(spark, tmp_path):
    """Made-up loads of one customer whose phone was briefly another; that extract arrives last."""
    schema = "customer_id long, dni string, nombre string, telefono string, direccion string, fecha_registro string, fecha_carga timestamp"

    def load(day, phone):
        return spark.createDataFrame([(1, "d", "n", phone, None, None, dt.datetime(2024, 1, day))], schema)

    for day, phone in ((1, "111"), (2, "111"), (4, "111"), (5, "111"), (3, "222")):
        stored = history.merge_customer_history(spark, load(day, phone), str(tmp_path / "clientes"))
    got = sorted((r.valid_from.day, r.telefono, r.is_current) for r in stored.collect())
    assert got == [(1, "111", False), (3, "222", False), (4, "111", True)]


def _union_find_components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(set)
    for cid, key in rows:
        by_key[key].add(cid)
        find(cid)
    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}


def test_components_match_union_find(spark, root):
    from recobro.operators.components import contact_edges

    edges = [tuple(r) for r in contact_edges(raw(spark, root, "clientes")).collect()]
    expected = _union_find_components(edges)
    got = {r.customer_id: (r.component_id, r.size) for r in q.shared_contact_components(spark, root).collect()}
    assert got == expected


def test_components_on_made_up_chain(spark):
    from recobro.operators.components import connected_components

    # Invented links for this test: a chain 1-2-3-4 through alternating keys, plus a lone pair.
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (8, "z"), (9, "z")], "customer_id long, key string")
    got = {r.customer_id: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 8: 8, 9: 8}


def test_kmeans_is_a_fixed_point(spark, root):
    from recobro.operators.models import segment_features

    rows = q.customer_segments_kmeans(spark, root).collect()
    feats = {r.customer_id: (r.x1, r.x2, r.x3) for r in segment_features(q.kpi_cliente_dedup(spark, root)).collect()}
    centres = {r.cluster: (r.c1, r.c2, r.c3) for r in rows}
    assert set(centres) <= set(range(5)) and len(rows) == len(feats)
    sums = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for r in rows:
        x = feats[r.customer_id]
        d = {k: sum((x[i] - c[i]) ** 2 for i in range(3)) for k, c in centres.items()}
        best = min(k for k in d if d[k] <= min(d.values()) + 1e-9)
        assert best == r.cluster
        s = sums[r.cluster]
        for i in range(3):
            s[i] += x[i]
        s[3] += 1
    for k, s in sums.items():
        for i in range(3):
            assert abs(s[i] / s[3] - centres[k][i]) <= 1e-6


def _auc(rows, label, score):
    pos = sorted(r[score] for r in rows if r[label])
    neg = sorted(r[score] for r in rows if not r[label])
    import bisect

    total = 0.0
    for p in pos:
        lo, hi = bisect.bisect_left(neg, p), bisect.bisect_right(neg, p)
        total += lo + 0.5 * (hi - lo)
    return total / (len(pos) * len(neg))


def test_payment_propensity_quality(spark, root):
    rows = q.payment_propensity_model(spark, root).collect()
    assert all(r.customer_id % 5 == 0 and 0.0 <= r.score <= 1.0 for r in rows)
    assert _auc(rows, "pago_12m", "score") >= 0.62


def test_promise_kept_quality(spark, root):
    rows = q.promise_kept_model(spark, root).collect()
    assert all(r.promesa_id % 5 == 0 and 0.0 <= r.score <= 1.0 for r in rows)
    assert _auc(rows, "cumplida", "score") >= 0.6


def test_approx_distinct_within_five_percent(spark, root):
    exact = {
        r.month: r.n
        for r in q.silver(spark, root, "gestiones_cobranza")
        .filter(F.col("fecha_gestion").isNotNull())
        .groupBy(F.trunc("fecha_gestion", "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    for r in q.approx_distinct_contacted_monthly(spark, root).collect():
        assert abs(r.n_clientes_aprox - exact[r.month]) <= 0.05 * exact[r.month]


def test_approx_quantile_ranks(spark, root):
    amounts = defaultdict(list)
    for r in q.silver(spark, root, "pagos").filter("fecha_pago IS NOT NULL AND monto_pago IS NOT NULL").select(
        F.trunc("fecha_pago", "month").alias("m"), "monto_pago"
    ).collect():
        amounts[r.m].append(r.monto_pago)
    for r in q.approx_payment_quantiles_monthly(spark, root).collect():
        vals = sorted(amounts[r.month])
        n = len(vals)
        assert r.n == n
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_recovery_rate_quantile_ranks(spark, root):
    rates = sorted(
        r.tasa_recuperacion
        for r in q.kpi_cliente_dedup(spark, root).dropDuplicates(["customer_id"]).filter("tasa_recuperacion IS NOT NULL").collect()
    )
    n = len(rates)
    for r in q.recovery_rate_quantiles(spark, root).collect():
        assert r.n == n
        ranks = [i + 1 for i, x in enumerate(rates) if x == r.value]
        assert ranks and min(abs(k - math.ceil(r.q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_stratified_sample_bounds_and_repeatable(spark, root):
    population = silver_distinct(spark, root, "deuda")
    sizes = Counter(r.estado for r in population.select("estado").collect())
    sample = q.stratified_debt_sample(spark, root)
    rows = sample.collect()
    assert len(rows) == len(set(map(tuple, rows)))
    kept = Counter(r.estado for r in rows)
    for stratum, n in sizes.items():
        assert abs(kept.get(stratum, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert normalized(q.stratified_debt_sample(spark, root).collect()) == normalized(rows)
    assert sample.exceptAll(population).count() == 0


def test_gold_does_not_depend_on_partitioning(spark, root):
    from recobro.operators.kpis import kpi_cliente

    def build(n):
        tables = [q.silver(spark, root, t).repartition(n) for t in ("clientes", "deuda", "pagos", "gestiones_cobranza")]
        return normalized(kpi_cliente(*tables).collect())

    assert build(1) == build(7)


def test_category_totals_sum_to_debt_total_with_unique_products(spark, root):
    from recobro.functions.numeric import money_sum
    from recobro.operators.kpis import kpi_deuda_categoria

    deuda = q.silver(spark, root, "deuda")
    productos = q.silver(spark, root, "productos").dropDuplicates(["product_id"])
    by_category = kpi_deuda_categoria(deuda, productos)
    total = deuda.agg(money_sum("monto_deuda")).first()[0]
    assert abs(by_category.agg(F.sum("total_deuda_categoria")).first()[0] - total) < 1e-6 * max(1.0, abs(total))
    assert by_category.agg(F.sum("num_deudas_categoria")).first()[0] >= deuda.select("debt_id").distinct().count()


def test_stored_merges_batch_by_batch_equal_one_shot(spark, root, tmp_path):
    pagos, clientes = raw(spark, root, "pagos"), raw(spark, root, "clientes")
    cuts = [None, "2021-01-01", "2023-06-01", None]

    def batches(df):
        for lo, hi in zip(cuts, cuts[1:]):
            b = df
            if lo:
                b = b.filter(F.col("fecha_carga") >= F.lit(lo).cast("timestamp"))
            if hi:
                b = b.filter(F.col("fecha_carga") < F.lit(hi).cast("timestamp"))
            yield b

    for b in batches(pagos):
        stored = history.upsert_payments(spark, b, str(tmp_path / "pagos"))
    again = history.upsert_payments(spark, pagos.filter(F.col("fecha_carga") >= F.lit(cuts[2]).cast("timestamp")), str(tmp_path / "pagos"))
    one_shot = history.current_payments(pagos)
    stored, again = stored.select(*one_shot.columns), again.select(*one_shot.columns)
    assert normalized(stored.collect()) == normalized(one_shot.collect()) == normalized(again.collect())

    for b in batches(clientes):
        hist = history.merge_customer_history(spark, b, str(tmp_path / "clientes"))
    full = history.scd2_versions(clientes.dropDuplicates())
    cols = history.SCD2_COLUMNS
    assert normalized(hist.select(*cols).collect()) == normalized(full.select(*cols).collect())


def test_monthly_balance_counts_a_redelivered_debt_once(spark, tmp_path):
    """A made-up debt delivered twice, the second time as paid."""
    from recobro.specs import RAW_SCHEMAS, with_load_time

    debts = [(7, 1, 1, 80.0, "2024-01-10", status, dt.datetime(2024, 2, day)) for status, day in (("vigente", 1), ("pagada", 2))]
    spark.createDataFrame(debts, with_load_time(RAW_SCHEMAS["deuda"])).write.parquet(str(tmp_path / "deuda.parquet"))
    spark.createDataFrame([], with_load_time(RAW_SCHEMAS["pagos"])).write.parquet(str(tmp_path / "pagos.parquet"))
    assert [r.saldo for r in q.customer_monthly_balance(spark, str(tmp_path)).collect()] == [80.0]
