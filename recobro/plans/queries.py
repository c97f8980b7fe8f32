"""Runnable jobs: each takes a session and a raw root of ``<table>.parquet`` extracts.

Every function here reads the raw extracts under ``raw_root`` and returns a
DataFrame.  Jobs that must store tables write them under a fresh folder inside
the session's checkpoint folder (see ``recobro.sources.storage.work_root``) and
return a lazy read of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from recobro.operators import (
    agents,
    aggregates,
    approx,
    attribution,
    balances,
    components,
    customers,
    history,
    households,
    installments,
    kpis,
    models,
    quality,
    reports,
    status_changes,
)
from recobro.operators.silver import drop_duplicate_rows
from recobro.plans import incremental, medallion
from recobro.plans.common import raw, silver, silver_distinct
from recobro.sources.storage import layer_path, work_root
from recobro.specs import EVENT_DATE, LOAD_TIME, SILVER_SPECS, TABLE_KEY

# ---------------------------------------------------------------- Silver tables


def _silver_job(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    lake = work_root(spark, f"silver_{table}")
    medallion.write_silver_table(spark, raw_root, lake, table)
    return spark.read.parquet(layer_path(lake, "silver", table))


def silver_clientes(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed Silver customers: dates parsed, rows without customer_id dropped, written and audited."""
    return _silver_job(spark, raw_root, "clientes")


def silver_deuda(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed Silver debts: due date parsed, status normalised, rows without both keys dropped."""
    return _silver_job(spark, raw_root, "deuda")


def silver_pagos(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed Silver payments: payment date parsed, rows without both keys dropped."""
    return _silver_job(spark, raw_root, "pagos")


def silver_gestiones(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed Silver collection contacts: outcome and channel normalised, contact date parsed."""
    return _silver_job(spark, raw_root, "gestiones_cobranza")


def silver_productos(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed Silver products: name trimmed, category normalised, rows without product_id dropped."""
    return _silver_job(spark, raw_root, "productos")


def silver_promesas(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed Silver promises to pay: promise date parsed, rows without both keys dropped."""
    return _silver_job(spark, raw_root, "promesas_pago")


# ---------------------------------------------------------------- Gold tables


def kpi_cliente(spark: SparkSession, raw_root: str) -> DataFrame:
    """Flagship Gold table: per-customer debt, payment, recovery and contact KPIs, written to Gold."""
    lake = work_root(spark, "kpi_cliente")
    path = layer_path(lake, "gold", "kpi_cliente")
    df = kpis.kpi_cliente(
        silver(spark, raw_root, "clientes"),
        silver(spark, raw_root, "deuda"),
        silver(spark, raw_root, "pagos"),
        silver(spark, raw_root, "gestiones_cobranza"),
    )
    medallion.write_kpi_cliente(df, path)
    return spark.read.parquet(path)


def gold_incremental_refresh(spark: SparkSession, raw_root: str, split: str = "2025-01-01") -> DataFrame:
    """kpi_cliente after two loads: the extracts delivered before ``split`` (UTC), then the rest."""
    lake = work_root(spark, "gold_incremental")
    before = F.col(LOAD_TIME) < F.to_timestamp(F.lit(f"{split}T00:00:00Z"))
    for load, delivered in (("hasta", before), ("desde", ~before)):
        rows = {t: raw(spark, raw_root, t).where(delivered) for t in incremental.TABLES}
        incremental.apply_load(spark, lake, f"{load}-{split}", rows)
    return incremental.read_kpi_cliente(spark, lake)


def kpi_deuda_categoria(spark: SparkSession, raw_root: str) -> DataFrame:
    """Second Gold table: debt exposure per product category, written to Gold."""
    lake = work_root(spark, "kpi_deuda_categoria")
    path = layer_path(lake, "gold", "kpi_deuda_categoria")
    df = kpis.kpi_deuda_categoria(silver(spark, raw_root, "deuda"), silver(spark, raw_root, "productos"))
    medallion.write_kpi_deuda_categoria(df, path)
    return spark.read.parquet(path)


def kpi_cliente_dedup(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer KPIs after dropping exact repeated raw rows, so re-delivered rows are not summed twice."""
    return kpis.kpi_cliente_dedup(
        raw(spark, raw_root, "clientes"),
        raw(spark, raw_root, "deuda"),
        raw(spark, raw_root, "pagos"),
        raw(spark, raw_root, "gestiones_cobranza"),
    )


def debts_by_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Debt totals per customer id of Silver debts, known customer or not."""
    return aggregates.debts_by_customer(silver(spark, raw_root, "deuda"))


def payments_by_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Payment totals per customer id of Silver payments, whatever debt they name."""
    return aggregates.payments_by_customer(silver(spark, raw_root, "pagos"))


def contacts_by_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Contact counts, channel variety and latest contact per customer id."""
    return aggregates.contacts_by_customer(silver(spark, raw_root, "gestiones_cobranza"))


# ---------------------------------------------------------------- pipeline stages


def silver_typed_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean and write all six typed Silver tables; one row per table with rows in, out and dropped."""
    lake = work_root(spark, "silver_typed_refresh")
    return medallion.silver_summary(spark, medallion.silver_typed_refresh_run(spark, raw_root, lake))


def gold_kpi_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store Silver, then build and write both Gold tables from the stored Silver; rows per Gold table."""
    lake = work_root(spark, "gold_kpi_refresh")
    medallion.silver_typed_refresh_run(spark, raw_root, lake)
    counts = medallion.gold_kpi_refresh_run(spark, lake)
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")


def gold_output_check(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write both Gold tables, then read them back and count their stored rows."""
    lake = work_root(spark, "gold_output_check")
    medallion.silver_typed_refresh_run(spark, raw_root, lake)
    medallion.gold_kpi_refresh_run(spark, lake)
    return quality.output_row_counts(spark, lake, "gold", medallion.GOLD_TABLES)


def _database_for(lake: str) -> str:
    return "recobro_" + lake.rstrip("/").rsplit("-", 1)[-1]


def gold_publish_bi(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write Gold, register external tables over it and replace the BI snapshot tables."""
    lake = work_root(spark, "gold_publish_bi")
    medallion.silver_typed_refresh_run(spark, raw_root, lake)
    medallion.gold_kpi_refresh_run(spark, lake)
    counts = medallion.gold_publish_bi_run(spark, lake, _database_for(lake))
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")


def medallion_full_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Full refresh from raw extracts through Silver and Gold to the BI tables, as one job."""
    lake = work_root(spark, "medallion")
    return medallion.medallion_full_refresh_run(spark, raw_root, lake, _database_for(lake))


def silver_generic_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Schema-free promotion of the eight tables to their own Silver root; rows in and out per table."""
    lake = work_root(spark, "silver_generic")
    return medallion.silver_generic_refresh_run(spark, raw_root, layer_path(lake, "silver_generic", "").rstrip("/"))


def _generic_one(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    lake = work_root(spark, f"silver_generic_{table}")
    root = layer_path(lake, "silver_generic", "").rstrip("/")
    medallion.silver_generic_refresh_run(spark, raw_root, root, tables=(table,))
    return spark.read.parquet(f"{root}/{table}")


def silver_gestores_generic(spark: SparkSession, raw_root: str) -> DataFrame:
    """Agent roster promoted without a schema: names lower-cased, exact repeats dropped."""
    return _generic_one(spark, raw_root, "gestores")


def silver_calendario_generic(spark: SparkSession, raw_root: str) -> DataFrame:
    """Calendar promoted without a schema: names lower-cased, exact repeats dropped."""
    return _generic_one(spark, raw_root, "dim_calendario")


# ---------------------------------------------------------------- collection reports


def monthly_collections(spark: SparkSession, raw_root: str) -> DataFrame:
    """Cash collected per calendar month of payment date."""
    return reports.monthly_collections(silver_distinct(spark, raw_root, "pagos"))


def monthly_debt_due(spark: SparkSession, raw_root: str) -> DataFrame:
    """Debt falling due per calendar month and normalised status."""
    return reports.monthly_debt_due(silver_distinct(spark, raw_root, "deuda"))


def debts_by_estado(spark: SparkSession, raw_root: str) -> DataFrame:
    """Debt count and amount per normalised debt status."""
    return reports.debts_by_estado(silver(spark, raw_root, "deuda"))


def contact_outcomes_by_channel(spark: SparkSession, raw_root: str) -> DataFrame:
    """Contact volume per channel and outcome: the contact-centre matrix."""
    return reports.contact_outcomes_by_channel(silver(spark, raw_root, "gestiones_cobranza"))


def channel_mix_monthly(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly contact volume per channel and each channel's share of the month."""
    return reports.channel_mix_monthly(silver(spark, raw_root, "gestiones_cobranza"))


def collections_by_day_type(spark: SparkSession, raw_root: str) -> DataFrame:
    """Payments by weekday and holiday status through the calendar dimension."""
    return reports.collections_by_day_type(
        silver_distinct(spark, raw_root, "pagos"), drop_duplicate_rows(raw(spark, raw_root, "dim_calendario"))
    )


def debt_rollup_category_status(spark: SparkSession, raw_root: str) -> DataFrame:
    """Debt totals by category and status with per-category subtotals and a grand total."""
    return reports.debt_rollup_category_status(
        aggregates.debts_with_category(silver(spark, raw_root, "deuda"), silver(spark, raw_root, "productos"))
    )


def unknown_product_debts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Debt exposure that no catalogue product explains, per raw product_id."""
    return reports.unknown_product_debts(silver(spark, raw_root, "deuda"), raw(spark, raw_root, "productos"))


def payments_without_debt(spark: SparkSession, raw_root: str) -> DataFrame:
    """Unapplied cash per customer: payments with no debt id or an unknown one."""
    return reports.payments_without_debt(silver(spark, raw_root, "pagos"), raw(spark, raw_root, "deuda"))


def customer_identity_conflicts(spark: SparkSession, raw_root: str) -> DataFrame:
    """National IDs shared by several customer ids: likely the same person registered twice."""
    return reports.customer_identity_conflicts(raw(spark, raw_root, "clientes"))


def top_debtors(spark: SparkSession, raw_root: str) -> DataFrame:
    """The 100 customers with the largest outstanding balance."""
    return reports.top_debtors(kpi_cliente_dedup(spark, raw_root))


def top_debtors_per_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """The ten customers with the most debt in each product category."""
    return reports.top_debtors_per_category(silver_distinct(spark, raw_root, "deuda"), silver(spark, raw_root, "productos"))


# ---------------------------------------------------------------- balances and allocation


def _balances(spark: SparkSession, raw_root: str) -> DataFrame:
    return balances.debt_balance_by_debt(silver_distinct(spark, raw_root, "deuda"), silver_distinct(spark, raw_root, "pagos"))


def debt_balance_by_debt(spark: SparkSession, raw_root: str) -> DataFrame:
    """Outstanding balance per debt, matching payments by debt id."""
    return _balances(spark, raw_root).select(*balances.BALANCE_COLUMNS)


def debt_aging_buckets(spark: SparkSession, raw_root: str, as_of: str = "2025-12-31") -> DataFrame:
    """Outstanding balance by days past due as of a date, in collection buckets."""
    return balances.debt_aging_buckets(_balances(spark, raw_root), as_of)


def payment_allocation_oldest_first(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each customer's payments allocated to their debts, oldest due date first."""
    return balances.payment_allocation_oldest_first(_balances(spark, raw_root), silver_distinct(spark, raw_root, "pagos"))


def recovery_cohort_by_due_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Cumulative recovery by due-month cohort and months since due."""
    return balances.recovery_cohort_by_due_month(_balances(spark, raw_root), silver_distinct(spark, raw_root, "pagos"))


def customer_monthly_balance(spark: SparkSession, raw_root: str) -> DataFrame:
    """Running balance per customer at the end of each month with debt due or payments."""
    debts = history.latest_by_key(silver(spark, raw_root, "deuda", keep_load_time=True), "debt_id", ["fecha_carga"])
    return balances.customer_monthly_balance(debts, history.current_payments(raw(spark, raw_root, "pagos")))


# ---------------------------------------------------------------- promises and attribution


def promise_compliance(spark: SparkSession, raw_root: str) -> DataFrame:
    """Whether each promise to pay was kept within seven days."""
    return attribution.promise_compliance(silver_distinct(spark, raw_root, "promesas_pago"), silver_distinct(spark, raw_root, "pagos"))


def kpi_promesas_cliente(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per-customer promises made, amount promised and share kept."""
    return attribution.kpi_promesas_cliente(promise_compliance(spark, raw_root))


def payment_contact_attribution(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each payment credited to the customer's latest contact in the previous 30 days."""
    return attribution.payment_contact_attribution(
        silver_distinct(spark, raw_root, "pagos"), silver_distinct(spark, raw_root, "gestiones_cobranza")
    )


def channel_attribution_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Collected cash credited to each contact channel by last-touch attribution."""
    return attribution.channel_attribution_summary(payment_contact_attribution(spark, raw_root))


def contact_payment_conversion(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per channel, the share of contacts followed by a payment within seven days."""
    return attribution.contact_payment_conversion(
        silver_distinct(spark, raw_root, "gestiones_cobranza"), silver_distinct(spark, raw_root, "pagos")
    )


def promise_followup_gap(spark: SparkSession, raw_root: str) -> DataFrame:
    """For each broken promise, the first later contact and the days without one."""
    return attribution.promise_followup_gap(promise_compliance(spark, raw_root), silver_distinct(spark, raw_root, "gestiones_cobranza"))


# ---------------------------------------------------------------- customer views


def customer_360(spark: SparkSession, raw_root: str) -> DataFrame:
    """One wide row per customer for case workers."""
    return customers.customer_360(
        raw(spark, raw_root, "clientes"),
        kpi_cliente_dedup(spark, raw_root),
        kpi_promesas_cliente(spark, raw_root),
        silver(spark, raw_root, "gestiones_cobranza"),
    )


def customer_activity_timeline(spark: SparkSession, raw_root: str) -> DataFrame:
    """One ordered timeline per customer of debts, payments, contacts and promises."""
    return customers.customer_activity_timeline(
        silver_distinct(spark, raw_root, "deuda"),
        silver_distinct(spark, raw_root, "pagos"),
        silver_distinct(spark, raw_root, "gestiones_cobranza"),
        silver_distinct(spark, raw_root, "promesas_pago"),
    )


def customer_scd2_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Type-2 history of customer contact data, stored by merging the extract into an empty history."""
    lake = work_root(spark, "customer_scd2_history")
    stored = history.merge_customer_history(spark, raw(spark, raw_root, "clientes"), layer_path(lake, "silver", "clientes_historia"))
    return stored.select(*history.SCD2_COLUMNS)


def extract_upsert_merge(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current-state Silver payments keyed by payment_id, latest load wins, stored by upsert."""
    lake = work_root(spark, "extract_upsert_merge")
    stored = history.upsert_payments(spark, raw(spark, raw_root, "pagos"), layer_path(lake, "silver", "pagos_actual"))
    return stored.select("payment_id", "debt_id", "customer_id", "monto_pago", "fecha_pago", "fecha_carga")


# ---------------------------------------------------------------- quality audits


def table_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Row and column counts of every raw table and its Silver version."""
    frames = []
    for t in SILVER_SPECS:
        frames.append(quality.table_profile(raw(spark, raw_root, t), "raw", t))
        frames.append(quality.table_profile(silver(spark, raw_root, t), "silver", t))
    return quality.union_all(frames)


def null_key_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    """NULL required keys per table before and after the Silver key filter."""
    return quality.union_all([quality.null_key_audit(raw(spark, raw_root, t), spec) for t, spec in SILVER_SPECS.items()])


_REFERENCES = (
    ("deuda", "customer_id", "clientes", "customer_id"),
    ("pagos", "customer_id", "clientes", "customer_id"),
    ("gestiones_cobranza", "customer_id", "clientes", "customer_id"),
    ("promesas_pago", "customer_id", "clientes", "customer_id"),
    ("pagos", "debt_id", "deuda", "debt_id"),
    ("promesas_pago", "debt_id", "deuda", "debt_id"),
    ("deuda", "product_id", "productos", "product_id"),
)


def orphan_facts_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Fact rows whose customer, debt or product reference points to no row."""
    return quality.union_all(
        [
            quality.orphan_references(raw(spark, raw_root, t), t, c, raw(spark, raw_root, target), tc)
            for t, c, target, tc in _REFERENCES
        ]
    )


def duplicate_key_conflicts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Keys delivered more than once per fact table, and whether their copies disagree."""
    return quality.union_all([quality.duplicate_key_conflicts(raw(spark, raw_root, t), t, k) for t, k in TABLE_KEY.items()])


def date_parse_quality(spark: SparkSession, raw_root: str) -> DataFrame:
    """Share of unparseable dates per raw date column."""
    return quality.union_all([quality.date_parse_quality(raw(spark, raw_root, t), t, c) for t, c in EVENT_DATE.items()])


def late_rows_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load delay after the event date, per table and load month."""
    tables = ("deuda", "pagos", "gestiones_cobranza", "promesas_pago")
    return quality.union_all([quality.late_rows(raw(spark, raw_root, t), t, EVENT_DATE[t]) for t in tables])


def data_freshness(spark: SparkSession, raw_root: str) -> DataFrame:
    """Latest load time and latest event date per raw table."""
    return quality.union_all([quality.data_freshness(raw(spark, raw_root, t), t, c) for t, c in EVENT_DATE.items()])


def header_normalization(spark: SparkSession, raw_root: str) -> DataFrame:
    """How each raw column header maps under both header rules, with collisions flagged."""
    tables = ("gestores", "dim_calendario", "pagos")
    return quality.header_normalization(spark, {t: raw(spark, raw_root, t).columns for t in tables})


_LABELS = (("deuda", "estado"), ("gestiones_cobranza", "resultado"), ("gestiones_cobranza", "canal"), ("productos", "categoria"))


def label_vocabulary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Normalised values of every label column with the raw spellings that map to them."""
    return quality.union_all([quality.label_vocabulary(raw(spark, raw_root, t), c) for t, c in _LABELS])


def parse_date_multi(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every distinct raw date text of the fact extracts with its parsed date."""
    texts = quality.union_all([raw(spark, raw_root, t).select(F.col(c).alias("raw_text")) for t, c in EVENT_DATE.items()])
    return quality.date_text_mapping(texts)


def drop_duplicate_rows_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw payment extract with exact repeated rows removed."""
    return drop_duplicate_rows(raw(spark, raw_root, "pagos"))


def _quarantine_job(spark: SparkSession, tagged: DataFrame, name: str) -> DataFrame:
    root = layer_path(work_root(spark, f"quarantine_{name}"), "quarantine", name)
    counts = medallion.write_quarantine(tagged, root)
    parts = []
    if counts["rows"] - counts["valid"]:
        parts.append(spark.read.parquet(medallion.quarantine_path(root)))
    if counts["valid"]:
        parts.append(spark.read.parquet(medallion.valid_path(root)))
    return quality.union_all(parts) if parts else tagged.limit(0)


def quarantine_invalid_debts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw debts split into valid rows and a quarantine tagged with the first failing rule."""
    tagged = quality.quarantine_debts(raw(spark, raw_root, "deuda"), raw(spark, raw_root, "clientes"), raw(spark, raw_root, "productos"))
    return _quarantine_job(spark, tagged, "deuda")


def quarantine_invalid_payments(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw payments split into valid rows and a quarantine tagged with the first failing rule."""
    tagged = quality.quarantine_payments(raw(spark, raw_root, "pagos"), raw(spark, raw_root, "clientes"), raw(spark, raw_root, "deuda"))
    return _quarantine_job(spark, tagged, "pagos")


# ---------------------------------------------------------------- approximate and sampled


def approx_distinct_contacted_monthly(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate distinct customers contacted per month."""
    return approx.approx_distinct_contacted_monthly(silver(spark, raw_root, "gestiones_cobranza"))


def approx_payment_quantiles_monthly(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment per month."""
    return approx.approx_payment_quantiles_monthly(silver(spark, raw_root, "pagos"))


def approx_top_contacted_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """The 20 most contacted customers."""
    return approx.approx_top_contacted_customers(silver(spark, raw_root, "gestiones_cobranza"))


def recovery_rate_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate deciles of the customer recovery rate."""
    return approx.recovery_rate_quantiles(kpi_cliente_dedup(spark, raw_root))


def stratified_debt_sample(spark: SparkSession, raw_root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable 1% sample of distinct Silver debts, every status sampled at the same rate."""
    return approx.stratified_sample(silver_distinct(spark, raw_root, "deuda"), fraction, seed)


# ---------------------------------------------------------------- graphs and models


def shared_contact_components(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers linked through shared phones or national IDs, transitively, with component id and size."""
    return components.shared_contact_components(raw(spark, raw_root, "clientes"))


def customer_segments_kmeans(spark: SparkSession, raw_root: str) -> DataFrame:
    """Five customer segments by debt, payment and contact intensity."""
    return models.kmeans_segments(models.segment_features(kpi_cliente_dedup(spark, raw_root)))


def payment_propensity_model(spark: SparkSession, raw_root: str) -> DataFrame:
    """Held-out customers scored for the chance of paying in the year after the cutoff."""
    return models.payment_propensity(
        silver(spark, raw_root, "clientes"),
        silver(spark, raw_root, "deuda"),
        silver(spark, raw_root, "pagos"),
        silver(spark, raw_root, "gestiones_cobranza"),
        silver(spark, raw_root, "promesas_pago"),
    )


def promise_kept_model(spark: SparkSession, raw_root: str) -> DataFrame:
    """Held-out promises scored for the chance of being kept, from history before each promise."""
    return models.promise_kept(
        promise_compliance(spark, raw_root),
        silver(spark, raw_root, "pagos"),
        silver(spark, raw_root, "gestiones_cobranza"),
        silver(spark, raw_root, "deuda"),
    )


# ---------------------------------------------------------------- streaming
# Each streaming job treats the raw root as the landing folder of one extract
# and runs until everything landed so far is processed.


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    lake = work_root(spark, name)
    return layer_path(lake, "silver", name), layer_path(lake, "_checkpoints", name)


# ---------------------------------------------------------------- Status changes, installments, households, agents


def debt_status_migration(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly matrix of debts by their status before and after, the basis of roll rates."""
    return status_changes.monthly_migration(raw(spark, raw_root, "estados_deuda"))


def cure_rate_by_segment(spark: SparkSession, raw_root: str) -> DataFrame:
    """Share of past-due debts paid or current again within 90 days, per customer segment and month."""
    segments = customer_segments_kmeans(spark, raw_root).checkpoint()
    return status_changes.cure_rate_by_segment(raw(spark, raw_root, "estados_deuda"), segments)


def installment_compliance(spark: SparkSession, raw_root: str) -> DataFrame:
    """Whether each installment of a promise to pay was met in time."""
    return installments.installment_compliance(
        silver_distinct(spark, raw_root, "promesas_pago"),
        raw(spark, raw_root, "cuotas_promesa"),
        silver_distinct(spark, raw_root, "pagos"),
    )


def household_exposure(spark: SparkSession, raw_root: str) -> DataFrame:
    """Contact data, exposure and main debtor of each household of linked customers."""
    return households.household_exposure(raw(spark, raw_root, "clientes"), kpi_cliente_dedup(spark, raw_root))


def agent_productivity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Contacts made and promises obtained per collection agent."""
    return agents.agent_productivity(
        raw(spark, raw_root, "gestores"), silver(spark, raw_root, "gestiones_cobranza"), raw(spark, raw_root, "gestiones_gestor")
    )
