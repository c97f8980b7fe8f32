"""Physical plans stay on the JVM, prune columns at the scan and never form a cartesian product."""

import pytest

from recobro.plans import queries as q

JOBS = [
    "kpi_cliente_dedup",
    "debts_by_customer",
    "payment_contact_attribution",
    "promise_compliance",
    "customer_activity_timeline",
    "payment_allocation_oldest_first",
    "orphan_facts_report",
    "top_debtors_per_category",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian_nodes(spark, data_dir, name):
    text = plan_text(getattr(q, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(q.contacts_by_customer(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<gestion_id:bigint,customer_id:bigint,canal:string,fecha_gestion:string>" in text


def test_silver_scan_pushes_key_filters(spark, data_dir):
    from recobro.plans.common import silver

    text = plan_text(silver(spark, f"{data_dir}/sf0.001", "deuda"))
    assert "PushedFilters: [IsNotNull(debt_id), IsNotNull(customer_id)]" in text


def test_kpi_joins_are_sort_merge_without_broadcast(spark, data_dir):
    from recobro.operators import kpis
    from recobro.plans.common import silver

    root = f"{data_dir}/sf0.001"
    df = kpis.kpi_cliente(*[silver(spark, root, t) for t in ("clientes", "deuda", "pagos", "gestiones_cobranza")])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("SortMergeJoin") == 3
    assert "BroadcastExchange" not in text and "BroadcastHashJoin" not in text


def test_conversion_does_not_repeat_contacts(spark, data_dir):
    text = plan_text(q.contact_payment_conversion(spark, f"{data_dir}/sf0.001"))
    repeated = [line for line in text.splitlines() if "Generate explode" in line]
    assert repeated and not any("fecha_gestion" in line for line in repeated)


def test_followup_windows_never_shrink(spark, data_dir):
    """A frame up to the last row is read again for every row, which takes a busy customer's month squared time."""
    text = plan_text(q.promise_followup_gap(spark, f"{data_dir}/sf0.001"))
    assert "unboundedpreceding" in text and "unboundedfollowing" not in text
