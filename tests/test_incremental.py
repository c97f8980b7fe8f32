"""The KPI table kept current load by load equals one full build."""

import pytest
from pyspark.sql import functions as F

from recobro.operators.kpis import kpi_cliente
from recobro.operators.silver import clean
from recobro.plans import incremental
from tests.compare import assert_same


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    tables = {t: spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").cache() for t in incremental.TABLES}
    yield tables
    for table in tables.values():
        table.unpersist()


@pytest.fixture(scope="module")
def full_build(raw):
    return kpi_cliente(*[clean(raw[t], t) for t in incremental.TABLES]).collect()


def part_of(raw, number, n):
    """One of ``n`` loads; a hash of the row keeps copies together, its key does not keep a customer together."""
    return {t: df.where(F.pmod(F.xxhash64(*df.columns[:2], F.lit(7)), F.lit(n)) == number) for t, df in raw.items()}


@pytest.mark.parametrize("order", [[0], [2, 0, 1]])
def test_any_loads_in_any_order_equal_one_build(spark, tmp_path, raw, full_build, order):
    for k in order:
        incremental.apply_load(spark, str(tmp_path), f"carga-{k}", part_of(raw, k, len(order)))
    assert_same(incremental.read_kpi_cliente(spark, str(tmp_path)).collect(), full_build)
    silver = incremental.read_silver(spark, str(tmp_path), "pagos")
    assert_same(silver.collect(), clean(raw["pagos"], "pagos").collect())


def test_stopped_and_repeated_loads_can_be_applied_again(spark, tmp_path, raw, full_build):
    first, second = (part_of(raw, k, 2) for k in (0, 1))
    lake = str(tmp_path)
    incremental.apply_load(spark, lake, "1", first)
    incremental.add_to_silver(second["deuda"], lake, "deuda", "2")  # as if stopped after one table
    incremental.apply_load(spark, lake, "2", second)
    incremental.apply_load(spark, lake, "2", second)
    incremental.apply_load(spark, lake, "1", first)
    assert_same(incremental.read_kpi_cliente(spark, lake).collect(), full_build)


def test_only_buckets_of_touched_customers_are_rewritten(spark, tmp_path, raw):
    lake = str(tmp_path)
    incremental.apply_load(spark, lake, "1", raw)
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "gold/kpi_cliente").rglob("*.parquet")}
    before = files()
    customer = raw["clientes"].where("customer_id is not null").first().customer_id
    schema = raw["pagos"].schema
    paid = spark.createDataFrame([(1, None, customer, 5.0, "2025-01-02", None)], schema)
    rows = {t: df.limit(0) for t, df in raw.items()} | {"pagos": paid}
    total = lambda: incremental.read_kpi_cliente(spark, lake).where(F.col("customer_id") == customer).first().total_pagado
    old = total()
    incremental.apply_load(spark, lake, "2", rows)
    assert total() == pytest.approx(old + 5)
    gone = {p.parent.name for p in before.keys() - files().keys()}
    assert len(gone) == 1 and len({p.parent.name for p in before}) > 10


def test_loads_without_rows(spark, tmp_path, raw):
    incremental.apply_load(spark, str(tmp_path), "1", {t: df.limit(0) for t, df in raw.items()})
    assert incremental.read_kpi_cliente(spark, str(tmp_path)).count() == 0
