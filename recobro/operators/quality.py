"""Data-quality reports over raw and Silver tables.

Each report is one aggregation pass per table; reports that span tables union
small per-table results, so the cost grows with the data and never with the
number of checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recobro.functions.dates import matches_day_first, parse_date_multi
from recobro.functions.labels import normalize_label
from recobro.functions.names import lower_name, snake_name
from recobro.operators.silver import keys_present
from recobro.sources.storage import layer_path, read_table


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count(df: DataFrame, **labels) -> DataFrame:
    """One row: the given label columns and ``n_rows``."""
    cols = [F.lit(v).alias(k) for k, v in labels.items()]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(*cols, "n_rows")


def table_profile(df: DataFrame, layer: str, table: str) -> DataFrame:
    """Row and column count of one table, as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table_name"),
        "n_rows",
        F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
    )


def output_row_counts(spark: SparkSession, lake_root: str, layer: str, tables) -> DataFrame:
    """Read stored tables of a layer back and count their rows."""
    return union_all([row_count(read_table(spark, layer_path(lake_root, layer, t)), table_name=t) for t in tables])


def utc_date(ts: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def null_key_audit(raw: DataFrame, spec) -> DataFrame:
    """NULLs per audited column before and after the Silver key filter, in one pass over the raw rows."""
    kept = keys_present(spec)
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(kept).alias("_kept")]
    for c in spec.audited:
        after = normalize_label(c) if c in spec.labels else F.col(c)
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"b_{c}"))
        aggs.append(F.count_if(kept & after.isNull()).alias(f"a_{c}"))
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', b_{c}, a_{c}" for c in spec.audited)
    return wide.selectExpr(
        f"'{spec.name}' AS table_name",
        f"stack({len(spec.audited)}, {stack}) AS (column_name, nulls_before, nulls_after)",
        "_rows - _kept AS rows_dropped",
    ).withColumn("warn", F.col("nulls_before") > 0)


def orphan_references(facts: DataFrame, table: str, column: str, target_keys: DataFrame, target_column: str) -> DataFrame:
    """Rows of ``facts`` whose ``column`` points to no non-NULL key of the target.

    The facts are first reduced to one row per referenced value with its row
    count, so a value held by a large share of the rows is a single row by the
    time it meets the target keys in the join.
    """
    per_value = facts.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = target_keys.select(F.col(target_column).alias("_v")).filter(F.col("_v").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    flagged = per_value.join(keys, "_v", "left")
    orphan = F.col("_v").isNotNull() & F.col("_hit").isNull()
    return flagged.agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("n_orphan"),
        F.count_if(orphan).alias("n_distinct_orphan"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "n_rows", "n_null", "n_orphan", "n_distinct_orphan")


def duplicate_key_conflicts(raw: DataFrame, table: str, key: str, load_time: str = "fecha_carga") -> DataFrame:
    """Keys delivered on two or more rows, with how many distinct versions their copies carry."""
    others = [c for c in raw.columns if c != load_time]
    versions = (
        raw.filter(F.col(key).isNotNull())
        .groupBy(*others)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(load_time).alias("_first"), F.max(load_time).alias("_last"))
    )
    return (
        versions.groupBy(F.col(key).alias("key_value"))
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("_first").alias("first_load"),
            F.max("_last").alias("last_load"),
        )
        .filter(F.col("n_rows") >= 2)
        .select(
            F.lit(table).alias("table_name"),
            "key_value",
            "n_rows",
            "n_versions",
            (F.col("n_versions") > 1).alias("conflicting"),
            "first_load",
            "last_load",
        )
    )


def date_parse_quality(raw: DataFrame, table: str, column: str) -> DataFrame:
    """Share of date texts that the date rule cannot parse, for one raw column."""
    text = F.col(column)
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(text.isNull()).alias("n_null"),
        F.count_if(text.isNotNull() & parse_date_multi(text).isNull()).alias("n_unparsed"),
        F.count_if(text.isNotNull() & matches_day_first(text)).alias("n_day_first"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        "n_rows",
        "n_null",
        "n_unparsed",
        "n_day_first",
        F.try_divide(F.col("n_unparsed").cast("double"), (F.col("n_rows") - F.col("n_null")).cast("double")).alias("unparsed_share"),
    )


def late_rows(raw: DataFrame, table: str, date_column: str, load_time: str = "fecha_carga", late_after_days: int = 30) -> DataFrame:
    """Load delay after the event date, per load month of one raw table."""
    load_day = utc_date(load_time)
    rows = raw.select(parse_date_multi(date_column).alias("_event"), load_day.alias("_load_day")).filter(F.col("_event").isNotNull())
    delay = F.datediff("_load_day", "_event")
    return (
        rows.groupBy(F.trunc("_load_day", "month").alias("load_month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(delay > late_after_days).alias("n_late"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
        .select(F.lit(table).alias("table_name"), "load_month", "n_rows", "n_late", "max_delay_days")
    )


def data_freshness(raw: DataFrame, table: str, date_column: str, load_time: str = "fecha_carga") -> DataFrame:
    """Latest load, latest event date and rows loaded on the latest load day, for one raw table.

    Rows are first reduced to one per load day; the final step reads that small
    per-day summary, so the table is scanned once.
    """
    per_day = raw.groupBy(utc_date(load_time).alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(load_time).alias("_last"), F.max(parse_date_multi(date_column)).alias("_event")
    )
    return per_day.agg(
        F.max("_last").alias("last_load"), F.max("_event").alias("last_event"), F.max_by("_n", "_day").alias("n_rows_last_load_day")
    ).select(F.lit(table).alias("table_name"), "last_load", "last_event", "n_rows_last_load_day")


def header_normalization(spark: SparkSession, tables: dict[str, list[str]]) -> DataFrame:
    """How each column header maps under the snake and lower rules, flagging collisions within a table."""
    rows = []
    for table, columns in tables.items():
        snakes = [snake_name(c) for c in columns]
        lowers = [lower_name(c) for c in columns]
        for i, c in enumerate(columns):
            collides = snakes.count(snakes[i]) > 1 or lowers.count(lowers[i]) > 1
            rows.append((table, c, snakes[i], lowers[i], collides))
    return spark.createDataFrame(rows, "table_name string, raw_name string, snake_name string, lower_name string, collides boolean")


def label_vocabulary(raw: DataFrame, column: str) -> DataFrame:
    """Raw spellings of a label column with their normalised value and row counts."""
    return (
        raw.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(column).alias("column_name"), "raw_value", normalize_label("raw_value").alias("normalized"), "n_rows")
    )


def date_text_mapping(texts: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw date text with its parsed date and row count.

    Texts are counted first and parsed afterwards, so the date rule runs once per
    distinct text rather than once per row.
    """
    return (
        texts.filter(F.col("raw_text").isNotNull())
        .groupBy("raw_text")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("raw_text", parse_date_multi("raw_text").alias("parsed"), "n_rows")
    )


def quarantine_debts(deuda_raw: DataFrame, clientes_raw: DataFrame, productos_raw: DataFrame) -> DataFrame:
    """Every raw debt row tagged with its first failing rule, or NULL when it passes them all.

    Rules, in order: null_key, unknown_customer, bad_due_date, bad_amount,
    unknown_product.  Reference ids are reduced to distinct keys before the
    joins; rows with a NULL reference skip the join entirely.
    """
    customers = _known(clientes_raw, "customer_id", "_known_customer")
    products = _known(productos_raw, "product_id", "_known_product")
    tagged = _flag(_flag(deuda_raw, customers, "customer_id", "_known_customer"), products, "product_id", "_known_product")
    reason = (
        F.when(F.col("debt_id").isNull() | F.col("customer_id").isNull(), "null_key")
        .when(~F.col("_known_customer"), "unknown_customer")
        .when(parse_date_multi("fecha_vencimiento").isNull(), "bad_due_date")
        .when(F.col("monto_deuda").isNull() | (F.col("monto_deuda") <= 0), "bad_amount")
        .when(~F.col("_known_product"), "unknown_product")
    )
    return tagged.select(
        "debt_id", "customer_id", "product_id", "monto_deuda", "fecha_vencimiento", "fecha_carga", reason.alias("reason")
    )


def quarantine_payments(pagos_raw: DataFrame, clientes_raw: DataFrame, deuda_raw: DataFrame) -> DataFrame:
    """Every raw payment row tagged with its first failing rule, or NULL when it passes them all.

    Rules, in order: null_key, unknown_customer, bad_payment_date, bad_amount
    (NULL or zero; reversals pass), unknown_debt (a NULL debt id passes).
    """
    customers = _known(clientes_raw, "customer_id", "_known_customer")
    debts = _known(deuda_raw, "debt_id", "_known_debt")
    tagged = _flag(_flag(pagos_raw, customers, "customer_id", "_known_customer"), debts, "debt_id", "_known_debt")
    reason = (
        F.when(F.col("payment_id").isNull() | F.col("customer_id").isNull(), "null_key")
        .when(~F.col("_known_customer"), "unknown_customer")
        .when(parse_date_multi("fecha_pago").isNull(), "bad_payment_date")
        .when(F.col("monto_pago").isNull() | (F.col("monto_pago") == 0), "bad_amount")
        .when(F.col("debt_id").isNotNull() & ~F.col("_known_debt"), "unknown_debt")
    )
    return tagged.select("payment_id", "debt_id", "customer_id", "monto_pago", "fecha_pago", "fecha_carga", reason.alias("reason"))


def _known(reference: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct keys; stored, so that a join with them is an ordinary one in which Spark can split a large key."""
    return reference.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True)).checkpoint()


def _flag(facts: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` is among the known keys (False for NULL keys).

    NULL keys bypass the join.  As ``known`` is stored, AQE's skew handling can split a
    key that holds a large share of the fact rows across several tasks.
    """
    matched = facts.filter(F.col(key).isNotNull()).join(known, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return matched.unionByName(facts.filter(F.col(key).isNull()).withColumn(flag, F.lit(False)))
