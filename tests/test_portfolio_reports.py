"""Reports on households, cures and installments against plain counting over small tables."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from recobro.operators import households, installments, status_changes
from recobro.plans import queries as q

DAY = dt.date(2024, 1, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    return path


def test_household_totals_add_up_to_customer_totals(spark, root):
    groups = q.household_exposure(spark, root).collect()
    customers = {r.customer_id: r for r in q.kpi_cliente_dedup(spark, root).collect()}
    linked = {r.customer_id: r.component_id for r in q.shared_contact_components(spark, root).collect()}
    members = defaultdict(list)
    for customer in customers:
        members[linked.get(customer, customer)].append(customer)
    assert {r.component_id: r.n_customers for r in groups} == {k: len(v) for k, v in members.items()}
    for r in groups:
        own = [customers[c] for c in members[r.component_id]]
        assert r.deuda_pendiente == pytest.approx(sum(x.deuda_pendiente for x in own), abs=0.01)
        assert r.principal_id == min(own, key=lambda x: (-round(x.deuda_pendiente, 2), x.customer_id)).customer_id


def test_household_contact_data_is_the_latest(spark):
    schema = "customer_id long, dni string, nombre string, telefono string, direccion string, fecha_carga timestamp"
    at = lambda k: dt.datetime(2024, 1, k)
    rows = [
        (1, "11", "made up", "900000001", "old", at(1)), (2, "11", "made up", "900000002", None, at(5)), (2, "11", "made up", None, "new", at(3)),
        (2, "11", "made up", "900000003", None, at(5)), (7, None, None, None, None, at(1)), (None, "11", None, "900000009", "x", at(9)),
    ]
    kpis = [(c, float(c), 0.0, float(c)) for c in (1, 2, 2, 7)]
    kpis = spark.createDataFrame(kpis, "customer_id long, total_deuda double, total_pagado double, deuda_pendiente double")
    got = households.household_exposure(spark.createDataFrame(rows, schema), kpis).orderBy("component_id").collect()
    assert [tuple(r) for r in got] == [(1, 2, "900000003", "new", 3.0, 0.0, 3.0, 2), (7, 1, None, None, 7.0, 0.0, 7.0, 7)]


def test_cures_within_ninety_days(spark):
    schema = "debt_id long, customer_id long, estado string, fecha_estado string, fecha_carga timestamp"
    on = lambda debt, label, day: (debt, 1, label, str(DAY + dt.timedelta(day)), None)
    rows = [
        on(1, "vencida", 0), on(1, " PAGADA", 90), on(2, "VENCIDA", 0), on(2, "PAGADA", 91), on(3, "VENCIDA", 3), on(3, "VIGENTE", 3),
        on(4, "VENCIDA", 0), on(4, "VIGENTE", 10), on(4, "VENCIDA", 20), on(4, "VENCIDA", 40), on(5, "PAGADA", 1), (6, 1, "VENCIDA", "n/a", None),
    ]
    got = status_changes.past_due_cases(spark.createDataFrame(rows + rows[:3], schema)).collect()
    assert sorted((r.debt_id, r.mes.month, r.cured) for r in got) == [(1, 1, True), (2, 1, False), (3, 1, False), (4, 1, True), (4, 2, False)]


def test_cure_counts_do_not_depend_on_segments(spark, root):
    rates = q.cure_rate_by_segment(spark, root).collect()
    months = {r.mes for r in rates}
    assert len(rates) == 5 * len(months) and {r.cluster for r in rates} == set(range(5))
    customers = q.kpi_cliente_dedup(spark, root).select("customer_id").distinct()
    cases = status_changes.past_due_cases(spark.read.parquet(f"{root}/estados_deuda.parquet")).join(customers, "customer_id").collect()
    expected = defaultdict(lambda: [0, 0])
    for r in cases:
        expected[r.mes][0] += 1
        expected[r.mes][1] += r.cured
    assert {m: [sum(r.n_vencidas for r in rates if r.mes == m), sum(r.n_curadas for r in rates if r.mes == m)] for m in months} == dict(expected)


def test_money_meets_one_installment_only(spark):
    promises = spark.createDataFrame([(1, 5, DAY)], "promesa_id long, customer_id long, fecha_promesa date")
    due = [(1, k, str(DAY + dt.timedelta(30 * k)), 100.0, None) for k in (1, 2)] + [(1, 3, "2023-01-01", 10.0, None), (9, 1, "2024-02-01", 1.0, None)]
    cuotas = spark.createDataFrame(due, "promesa_id long, num_cuota long, fecha_cuota string, monto_cuota double, fecha_carga timestamp")
    paid = spark.createDataFrame([(5, DAY + dt.timedelta(37), 110.0), (5, DAY - dt.timedelta(1), 500.0)], "customer_id long, fecha_pago date, monto_pago double")
    got = installments.installment_compliance(promises, cuotas, paid).orderBy("num_cuota").collect()
    assert [(r.exigido, r.pagado, r.cumplida) for r in got] == [(110.0, 110.0, True), (210.0, 110.0, False), (10.0, 0.0, False)]
