"""Reference SQL for the jobs, in DuckDB's dialect, over the raw tables as views.

Each constant states in plain SQL what one job returns, so tests can run it on
an independent engine and compare results.  The Silver rules are spelled out as
SQL expressions that behave like the Spark ones on the extracts:

* the date rule guards each explicit layout with a pattern, since DuckDB's
  parser is more lenient than Spark's, and mimics Spark's plain date cast;
* the label rule trims U+0020 only (DuckDB's bare ``trim`` strips more);
* money is summed in decimal and converted back to double, like ``money_sum``;
* a zero denominator gives NULL through ``NULLIF``, not infinity.
"""

from __future__ import annotations

_TRIMMED = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def date_rule(x: str) -> str:
    """SQL for the date rule applied to text column ``x``."""
    t = _TRIMMED.format(x=x)
    return (
        "coalesce("
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d')::DATE END, "
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({x}, '%d/%m/%Y')::DATE END, "
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({x}, '%m/%d/%Y')::DATE END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T].*)?') "
        f"THEN try_strptime(regexp_extract({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'), '%Y-%m-%d')::DATE END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}') THEN try_strptime({t} || '-01', '%Y-%m-%d')::DATE END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}') THEN try_strptime({t} || '-01-01', '%Y-%m-%d')::DATE END)"
    )


def label_rule(x: str) -> str:
    return f"upper(trim({x}, ' '))"


def money(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"


def silver_select(table: str, source: str | None = None, load_time: bool = False) -> str:
    """SELECT producing the typed Silver rows of ``table`` from ``source`` (default: the raw view)."""
    src = source or table
    lt = ", fecha_carga" if load_time else ""
    if table == "clientes":
        return f"SELECT customer_id, dni, nombre, telefono, direccion, {date_rule('fecha_registro')} AS fecha_registro{lt} FROM {src} WHERE customer_id IS NOT NULL"
    if table == "deuda":
        return (
            f"SELECT debt_id, customer_id, product_id, monto_deuda, {date_rule('fecha_vencimiento')} AS fecha_vencimiento, "
            f"{label_rule('estado')} AS estado{lt} FROM {src} WHERE debt_id IS NOT NULL AND customer_id IS NOT NULL"
        )
    if table == "pagos":
        return (
            f"SELECT payment_id, debt_id, customer_id, monto_pago, {date_rule('fecha_pago')} AS fecha_pago{lt} "
            f"FROM {src} WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL"
        )
    if table == "gestiones_cobranza":
        return (
            f"SELECT gestion_id, customer_id, {label_rule('resultado')} AS resultado, {label_rule('canal')} AS canal, "
            f"{date_rule('fecha_gestion')} AS fecha_gestion{lt} FROM {src} WHERE gestion_id IS NOT NULL AND customer_id IS NOT NULL"
        )
    if table == "productos":
        return f"SELECT product_id, trim(producto, ' ') AS producto, {label_rule('categoria')} AS categoria FROM {src} WHERE product_id IS NOT NULL"
    if table == "promesas_pago":
        return (
            f"SELECT promesa_id, customer_id, debt_id, monto_prometido, {date_rule('fecha_promesa')} AS fecha_promesa{lt} "
            f"FROM {src} WHERE promesa_id IS NOT NULL AND customer_id IS NOT NULL"
        )
    raise KeyError(table)


def _silver_ctes(dedup: bool = False) -> str:
    parts = []
    for t, alias in (("clientes", "s_cli"), ("deuda", "s_deu"), ("pagos", "s_pag"), ("gestiones_cobranza", "s_ges"), ("productos", "s_pro"), ("promesas_pago", "s_prm")):
        src = f"(SELECT DISTINCT * FROM {t})" if dedup else t
        parts.append(f"{alias} AS ({silver_select(t, src)})")
    return ",\n".join(parts)


SILVER_CTES = _silver_ctes()
SILVER_CTES_DEDUP = _silver_ctes(dedup=True)

DEBTS_BY_CUSTOMER_BODY = (
    "SELECT customer_id, " + money("monto_deuda") + " AS total_deuda, CAST(count(DISTINCT debt_id) AS BIGINT) AS num_deudas, "
    "min(fecha_vencimiento) AS min_fecha_vencimiento, max(fecha_vencimiento) AS max_fecha_vencimiento FROM s_deu GROUP BY customer_id"
)
PAYMENTS_BY_CUSTOMER_BODY = (
    "SELECT customer_id, " + money("monto_pago") + " AS total_pagado, CAST(count(DISTINCT payment_id) AS BIGINT) AS num_pagos, "
    "min(fecha_pago) AS min_fecha_pago, max(fecha_pago) AS max_fecha_pago FROM s_pag GROUP BY customer_id"
)
CONTACTS_BY_CUSTOMER_BODY = (
    "SELECT customer_id, CAST(count(*) AS BIGINT) AS num_gestiones, CAST(count(DISTINCT canal) AS BIGINT) AS num_canales, "
    "max(fecha_gestion) AS ultima_gestion FROM s_ges GROUP BY customer_id"
)


def _kpi_cliente(ctes: str) -> str:
    return f"""WITH {ctes},
a1 AS ({DEBTS_BY_CUSTOMER_BODY}),
a2 AS ({PAYMENTS_BY_CUSTOMER_BODY}),
a3 AS ({CONTACTS_BY_CUSTOMER_BODY}),
j AS (
  SELECT c.customer_id, c.dni, c.nombre,
         coalesce(a1.total_deuda, 0.0) AS total_deuda, a1.num_deudas, a1.min_fecha_vencimiento, a1.max_fecha_vencimiento,
         coalesce(a2.total_pagado, 0.0) AS total_pagado, a2.num_pagos, a2.min_fecha_pago, a2.max_fecha_pago,
         coalesce(a3.num_gestiones, 0) AS num_gestiones, coalesce(a3.num_canales, 0) AS num_canales, a3.ultima_gestion
  FROM s_cli c LEFT JOIN a1 USING (customer_id) LEFT JOIN a2 USING (customer_id) LEFT JOIN a3 USING (customer_id))
SELECT customer_id, dni, nombre, total_deuda, num_deudas, min_fecha_vencimiento, max_fecha_vencimiento,
       total_pagado, num_pagos, min_fecha_pago, max_fecha_pago, total_deuda - total_pagado AS deuda_pendiente,
       total_pagado / NULLIF(total_deuda, 0.0) AS tasa_recuperacion, num_gestiones, num_canales, ultima_gestion
FROM j"""


KPI_CLIENTE_SQL = _kpi_cliente(SILVER_CTES)
KPI_CLIENTE_DEDUP_SQL = _kpi_cliente(SILVER_CTES_DEDUP)

KPI_DEUDA_CATEGORIA_SQL = f"""WITH {SILVER_CTES}
SELECT p.categoria, {money('d.monto_deuda')} AS total_deuda_categoria,
       CAST(count(DISTINCT d.debt_id) AS BIGINT) AS num_deudas_categoria
FROM s_deu d LEFT JOIN s_pro p USING (product_id)
GROUP BY p.categoria"""

DEBTS_BY_CUSTOMER_SQL = f"WITH {SILVER_CTES}\n{DEBTS_BY_CUSTOMER_BODY}"
PAYMENTS_BY_CUSTOMER_SQL = f"WITH {SILVER_CTES}\n{PAYMENTS_BY_CUSTOMER_BODY}"
CONTACTS_BY_CUSTOMER_SQL = f"WITH {SILVER_CTES}\n{CONTACTS_BY_CUSTOMER_BODY}"

SILVER_CLIENTES_SQL = silver_select("clientes")
SILVER_DEUDA_SQL = silver_select("deuda")
SILVER_PAGOS_SQL = silver_select("pagos")
SILVER_GESTIONES_SQL = silver_select("gestiones_cobranza")
SILVER_PRODUCTOS_SQL = silver_select("productos")
SILVER_PROMESAS_SQL = silver_select("promesas_pago")

_SILVER_KEYS = {
    "clientes": "customer_id IS NOT NULL",
    "deuda": "debt_id IS NOT NULL AND customer_id IS NOT NULL",
    "pagos": "payment_id IS NOT NULL AND customer_id IS NOT NULL",
    "gestiones_cobranza": "gestion_id IS NOT NULL AND customer_id IS NOT NULL",
    "productos": "product_id IS NOT NULL",
    "promesas_pago": "promesa_id IS NOT NULL AND customer_id IS NOT NULL",
}

SILVER_TYPED_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) FILTER (WHERE {k}) AS BIGINT) AS rows_out, "
    f"CAST(count(*) FILTER (WHERE NOT ({k})) AS BIGINT) AS rows_dropped FROM {t}"
    for t, k in _SILVER_KEYS.items()
)

GOLD_ROW_COUNTS_SQL = f"""WITH {SILVER_CTES}
SELECT 'kpi_cliente' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM s_cli
UNION ALL
SELECT 'kpi_deuda_categoria', CAST(count(DISTINCT coalesce(p.categoria, '<NULL>')) AS BIGINT) FROM s_deu d LEFT JOIN s_pro p USING (product_id)"""

GOLD_BI_ROW_COUNTS_SQL = f"""WITH {SILVER_CTES}
SELECT 'kpi_cliente_bi' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM s_cli
UNION ALL
SELECT 'kpi_deuda_categoria_bi', CAST(count(DISTINCT coalesce(p.categoria, '<NULL>')) AS BIGINT) FROM s_deu d LEFT JOIN s_pro p USING (product_id)"""

MEDALLION_FULL_REFRESH_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT 'silver' AS layer, '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {t} WHERE {k}" for t, k in _SILVER_KEYS.items()
    )
    + "\nUNION ALL\nSELECT 'gold', table_name, n_rows FROM ("
    + GOLD_ROW_COUNTS_SQL.replace("WITH ", "WITH ", 1)
    + ")\nUNION ALL\nSELECT 'bi', table_name || '_bi', n_rows FROM ("
    + GOLD_ROW_COUNTS_SQL
    + ")"
)

SILVER_GENERIC_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {t}) AS rows_in, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t})) AS rows_out"
    for t in ("clientes", "deuda", "pagos", "productos", "gestores", "gestiones_cobranza", "promesas_pago", "dim_calendario")
)

SILVER_GESTORES_GENERIC_SQL = "SELECT DISTINCT * FROM gestores"
SILVER_CALENDARIO_GENERIC_SQL = "SELECT DISTINCT * FROM dim_calendario"


def _distinct(table: str) -> str:
    return f"(SELECT DISTINCT * FROM ({silver_select(table)}))"


UTC_DAY = "CAST(timezone('UTC', {x}) AS DATE)"

MONTHLY_COLLECTIONS_SQL = f"""SELECT CAST(date_trunc('month', fecha_pago) AS DATE) AS month, {money('monto_pago')} AS total_cobrado,
  CAST(count(DISTINCT payment_id) AS BIGINT) AS n_pagos, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_clientes
FROM {_distinct('pagos')} WHERE fecha_pago IS NOT NULL GROUP BY 1"""

MONTHLY_DEBT_DUE_SQL = f"""SELECT CAST(date_trunc('month', fecha_vencimiento) AS DATE) AS month, estado, {money('monto_deuda')} AS total_deuda,
  CAST(count(DISTINCT debt_id) AS BIGINT) AS n_deudas
FROM {_distinct('deuda')} WHERE fecha_vencimiento IS NOT NULL GROUP BY 1, 2"""

DEBTS_BY_ESTADO_SQL = f"""SELECT estado, {money('monto_deuda')} AS total_deuda, CAST(count(DISTINCT debt_id) AS BIGINT) AS n_deudas,
  CAST(count(*) AS BIGINT) AS n_rows FROM ({SILVER_DEUDA_SQL}) GROUP BY estado"""

CONTACT_OUTCOMES_BY_CHANNEL_SQL = f"""SELECT canal, resultado, n_gestiones, n_clientes,
  n_gestiones / CAST(sum(n_gestiones) OVER (PARTITION BY canal) AS DOUBLE) AS share_in_channel
FROM (SELECT canal, resultado, CAST(count(*) AS BIGINT) AS n_gestiones, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_clientes
      FROM ({SILVER_GESTIONES_SQL}) GROUP BY canal, resultado)"""

CHANNEL_MIX_MONTHLY_SQL = f"""SELECT month, canal, n_gestiones, n_clientes,
  n_gestiones / CAST(sum(n_gestiones) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM (SELECT CAST(date_trunc('month', fecha_gestion) AS DATE) AS month, canal, CAST(count(*) AS BIGINT) AS n_gestiones,
             CAST(count(DISTINCT customer_id) AS BIGINT) AS n_clientes
      FROM ({SILVER_GESTIONES_SQL}) WHERE fecha_gestion IS NOT NULL GROUP BY 1, 2)"""

COLLECTIONS_BY_DAY_TYPE_SQL = f"""SELECT c.dia_semana, c.es_feriado, CAST(count(*) AS BIGINT) AS n_pagos, {money('p.monto_pago')} AS total_cobrado,
  CAST(count(DISTINCT p.fecha_pago) AS BIGINT) AS n_dias
FROM {_distinct('pagos')} p JOIN (SELECT DISTINCT * FROM dim_calendario) c ON c.fecha = strftime(p.fecha_pago, '%Y-%m-%d')
WHERE p.fecha_pago IS NOT NULL GROUP BY 1, 2"""

DEBT_ROLLUP_CATEGORY_STATUS_SQL = f"""WITH {SILVER_CTES}
SELECT CAST(CASE grouping(p.categoria, d.estado) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
  p.categoria, d.estado, {money('d.monto_deuda')} AS total_deuda, CAST(count(DISTINCT d.debt_id) AS BIGINT) AS n_deudas
FROM s_deu d LEFT JOIN s_pro p USING (product_id)
GROUP BY ROLLUP (p.categoria, d.estado)"""

UNKNOWN_PRODUCT_DEBTS_SQL = f"""SELECT product_id, CAST(count(DISTINCT debt_id) AS BIGINT) AS n_debts, {money('monto_deuda')} AS total_deuda
FROM ({SILVER_DEUDA_SQL}) d
WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM productos p WHERE p.product_id = d.product_id)
GROUP BY product_id"""

PAYMENTS_WITHOUT_DEBT_SQL = f"""SELECT customer_id, CAST(count(DISTINCT payment_id) AS BIGINT) AS n_payments, {money('monto_pago')} AS total_unapplied,
  CAST(count(*) FILTER (WHERE debt_id IS NOT NULL) AS BIGINT) AS n_unknown_debt
FROM ({SILVER_PAGOS_SQL}) p
WHERE debt_id IS NULL OR NOT EXISTS (SELECT 1 FROM deuda d WHERE d.debt_id = p.debt_id)
GROUP BY customer_id"""


def padded_dni_sql(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({d}) = 0 THEN NULL WHEN length({d}) >= 8 THEN {d} ELSE lpad({d}, 8, '0') END"


CUSTOMER_IDENTITY_CONFLICTS_SQL = f"""SELECT dni, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers, min(customer_id) AS min_customer_id,
  max(customer_id) AS max_customer_id
FROM (SELECT {padded_dni_sql('dni')} AS dni, customer_id FROM clientes WHERE customer_id IS NOT NULL AND dni IS NOT NULL)
WHERE dni IS NOT NULL GROUP BY dni HAVING count(DISTINCT customer_id) >= 2"""

TOP_DEBTORS_SQL = f"""WITH k AS (SELECT DISTINCT * FROM ({KPI_CLIENTE_DEDUP_SQL}))
SELECT CAST(row_number() OVER (ORDER BY deuda_pendiente DESC, customer_id, dni NULLS LAST, nombre NULLS LAST) AS INTEGER) AS rank,
  customer_id, nombre, total_deuda, total_pagado, deuda_pendiente
FROM k ORDER BY deuda_pendiente DESC, customer_id, dni NULLS LAST, nombre NULLS LAST LIMIT 100"""

TOP_DEBTORS_PER_CATEGORY_SQL = f"""WITH pr AS (SELECT product_id, max(categoria) AS categoria FROM ({SILVER_PRODUCTOS_SQL}) GROUP BY product_id),
t AS (SELECT pr.categoria, d.customer_id, {money('d.monto_deuda')} AS total_deuda
      FROM {_distinct('deuda')} d LEFT JOIN pr USING (product_id) GROUP BY 1, 2)
SELECT categoria, rank, customer_id, total_deuda FROM (
  SELECT categoria, CAST(row_number() OVER (PARTITION BY categoria ORDER BY total_deuda DESC, customer_id) AS INTEGER) AS rank,
         customer_id, total_deuda FROM t WHERE total_deuda IS NOT NULL)
WHERE rank <= 10"""

_BALANCES_CTE = f"""deb AS (SELECT debt_id, min(customer_id) AS customer_id, max(monto_deuda) AS monto_deuda,
                min(fecha_vencimiento) AS first_due, max(fecha_vencimiento) AS last_due
         FROM {_distinct('deuda')} GROUP BY debt_id),
paid AS (SELECT debt_id, {money('monto_pago')} AS total_pagado, CAST(count(DISTINCT payment_id) AS BIGINT) AS n_pagos
         FROM {_distinct('pagos')} WHERE debt_id IS NOT NULL GROUP BY debt_id),
bal AS (SELECT deb.debt_id, deb.customer_id, deb.monto_deuda, coalesce(paid.total_pagado, 0.0) AS total_pagado,
               deb.monto_deuda - coalesce(paid.total_pagado, 0.0) AS saldo, coalesce(paid.n_pagos, 0) AS n_pagos,
               deb.first_due, deb.last_due
        FROM deb LEFT JOIN paid USING (debt_id))"""

DEBT_BALANCE_BY_DEBT_SQL = f"WITH {_BALANCES_CTE}\nSELECT debt_id, customer_id, monto_deuda, total_pagado, saldo, n_pagos FROM bal"

DEBT_AGING_BUCKETS_SQL = f"""WITH {_BALANCES_CTE},
aged AS (SELECT saldo, date_diff('day', last_due, DATE '2025-12-31') AS days FROM bal WHERE last_due IS NOT NULL AND saldo > 0)
SELECT CASE WHEN days <= 0 THEN 'current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
            WHEN days <= 180 THEN '91-180' WHEN days <= 360 THEN '181-360' ELSE '>360' END AS bucket,
  CAST(count(*) AS BIGINT) AS n_deudas, {money('saldo')} AS saldo_total
FROM aged GROUP BY 1"""

PAYMENT_ALLOCATION_OLDEST_FIRST_SQL = f"""WITH {_BALANCES_CTE},
d AS (SELECT debt_id, customer_id, monto_deuda, CAST(monto_deuda AS DECIMAL(38,6)) AS amt,
             coalesce(sum(CAST(monto_deuda AS DECIMAL(38,6))) OVER (PARTITION BY customer_id ORDER BY last_due NULLS LAST, debt_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(CAST(monto_deuda AS DECIMAL(38,6))) OVER (PARTITION BY customer_id) AS owed
      FROM bal WHERE monto_deuda > 0),
pool AS (SELECT customer_id, greatest(coalesce(sum(CAST(monto_pago AS DECIMAL(38,6))), 0), 0) AS pool FROM {_distinct('pagos')} GROUP BY customer_id),
a AS (SELECT d.*, coalesce(pool.pool, 0) AS pool FROM d LEFT JOIN pool USING (customer_id))
SELECT debt_id, customer_id, monto_deuda,
  CAST(least(amt, greatest(0, pool - before)) AS DOUBLE) AS asignado,
  CAST(amt - least(amt, greatest(0, pool - before)) AS DOUBLE) AS pendiente,
  CAST(greatest(pool - owed, 0) AS DOUBLE) AS sobrante
FROM a"""

RECOVERY_COHORT_BY_DUE_MONTH_SQL = f"""WITH {_BALANCES_CTE},
d AS (SELECT debt_id, CAST(date_trunc('month', first_due) AS DATE) AS cohort, monto_deuda FROM bal WHERE first_due IS NOT NULL AND monto_deuda > 0),
cd AS (SELECT cohort, {money('monto_deuda')} AS deuda_cohorte FROM d GROUP BY cohort),
pa AS (SELECT d.cohort, greatest(0, date_diff('month', d.cohort, CAST(date_trunc('month', p.fecha_pago) AS DATE))) AS age,
              sum(CAST(p.monto_pago AS DECIMAL(38,6))) AS paid
       FROM {_distinct('pagos')} p JOIN d USING (debt_id) WHERE p.fecha_pago IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT cohort, unnest(range(0, max(age) + 1)) AS age FROM pa GROUP BY cohort)
SELECT g.cohort, CAST(g.age AS INTEGER) AS age, cd.deuda_cohorte,
  CAST(sum(coalesce(pa.paid, 0)) OVER (PARTITION BY g.cohort ORDER BY g.age) AS DOUBLE) AS pagado_acumulado,
  CAST(sum(coalesce(pa.paid, 0)) OVER (PARTITION BY g.cohort ORDER BY g.age) AS DOUBLE) / cd.deuda_cohorte AS tasa
FROM grid g LEFT JOIN pa ON pa.cohort = g.cohort AND pa.age = g.age JOIN cd ON cd.cohort = g.cohort"""

PROMISE_COMPLIANCE_SQL = f"""WITH pr AS {_distinct('promesas_pago')}, pg AS {_distinct('pagos')},
m AS (SELECT pr.promesa_id, pr.customer_id, pr.debt_id, pr.monto_prometido, pr.fecha_promesa,
             sum(CAST(pg.monto_pago AS DECIMAL(38,6))) AS paid
      FROM pr LEFT JOIN pg ON pg.customer_id = pr.customer_id AND pg.fecha_pago BETWEEN pr.fecha_promesa AND pr.fecha_promesa + 7
      GROUP BY ALL)
SELECT promesa_id, customer_id, debt_id, monto_prometido, fecha_promesa, coalesce(CAST(paid AS DOUBLE), 0.0) AS pagado_ventana,
  CASE WHEN fecha_promesa IS NULL OR monto_prometido IS NULL THEN NULL ELSE coalesce(CAST(paid AS DOUBLE), 0.0) >= monto_prometido END AS cumplida
FROM m"""

KPI_PROMESAS_CLIENTE_SQL = f"""SELECT customer_id, CAST(count(DISTINCT promesa_id) AS BIGINT) AS n_promesas, {money('monto_prometido')} AS total_prometido,
  CAST(count(*) FILTER (WHERE cumplida) AS BIGINT) AS n_cumplidas,
  CAST(count(*) FILTER (WHERE cumplida) AS DOUBLE) / NULLIF(CAST(count(cumplida) AS DOUBLE), 0) AS tasa_cumplimiento
FROM ({PROMISE_COMPLIANCE_SQL}) GROUP BY customer_id"""

PAYMENT_CONTACT_ATTRIBUTION_SQL = f"""WITH p AS (SELECT row_number() OVER () AS rid, payment_id, customer_id, monto_pago, fecha_pago FROM {_distinct('pagos')}),
g AS (SELECT gestion_id, customer_id, canal, fecha_gestion FROM {_distinct('gestiones_cobranza')} WHERE fecha_gestion IS NOT NULL),
c AS (SELECT p.*, g.gestion_id, g.canal, g.fecha_gestion,
             row_number() OVER (PARTITION BY p.rid ORDER BY g.fecha_gestion DESC, g.gestion_id DESC, g.canal DESC NULLS LAST) AS k
      FROM p LEFT JOIN g ON g.customer_id = p.customer_id AND g.fecha_gestion BETWEEN p.fecha_pago - 30 AND p.fecha_pago)
SELECT payment_id, customer_id, monto_pago, fecha_pago, gestion_id, canal,
  CAST(date_diff('day', fecha_gestion, fecha_pago) AS INTEGER) AS dias_desde_gestion
FROM c WHERE k = 1"""

CHANNEL_ATTRIBUTION_SUMMARY_SQL = f"""SELECT canal, CAST(count(*) AS BIGINT) AS n_pagos, {money('monto_pago')} AS total_atribuido,
  avg(dias_desde_gestion) AS avg_dias FROM ({PAYMENT_CONTACT_ATTRIBUTION_SQL}) GROUP BY canal"""

CUSTOMER_360_SQL = f"""WITH names AS (
  SELECT customer_id, nombre FROM (SELECT customer_id, nombre,
    row_number() OVER (PARTITION BY customer_id ORDER BY fecha_carga DESC, nombre DESC NULLS LAST) AS k FROM clientes WHERE customer_id IS NOT NULL)
  WHERE k = 1),
kp AS (SELECT customer_id, any_value(total_deuda) AS total_deuda, any_value(total_pagado) AS total_pagado,
              any_value(deuda_pendiente) AS deuda_pendiente, any_value(num_gestiones) AS num_gestiones
       FROM ({KPI_CLIENTE_DEDUP_SQL}) GROUP BY customer_id),
pr AS ({KPI_PROMESAS_CLIENTE_SQL}),
lr AS (SELECT customer_id, resultado AS ultimo_resultado FROM (SELECT customer_id, resultado,
         row_number() OVER (PARTITION BY customer_id ORDER BY fecha_gestion DESC, gestion_id DESC, resultado DESC NULLS LAST) AS k
       FROM ({SILVER_GESTIONES_SQL}) WHERE fecha_gestion IS NOT NULL) WHERE k = 1)
SELECT n.customer_id, n.nombre, kp.total_deuda, kp.total_pagado, kp.deuda_pendiente, kp.num_gestiones,
  coalesce(pr.n_promesas, 0) AS n_promesas, pr.tasa_cumplimiento, lr.ultimo_resultado
FROM names n LEFT JOIN kp USING (customer_id) LEFT JOIN pr USING (customer_id) LEFT JOIN lr USING (customer_id)"""

CUSTOMER_ACTIVITY_TIMELINE_SQL = f"""WITH e AS (
  SELECT customer_id, 'deuda' AS kind, debt_id AS event_id, fecha_vencimiento AS event_date, monto_deuda AS amount, estado AS label, 1 AS kr
    FROM {_distinct('deuda')} WHERE fecha_vencimiento IS NOT NULL
  UNION ALL SELECT customer_id, 'pago', payment_id, fecha_pago, monto_pago, NULL, 4 FROM {_distinct('pagos')} WHERE fecha_pago IS NOT NULL
  UNION ALL SELECT customer_id, 'gestion', gestion_id, fecha_gestion, NULL, resultado, 2 FROM {_distinct('gestiones_cobranza')} WHERE fecha_gestion IS NOT NULL
  UNION ALL SELECT customer_id, 'promesa', promesa_id, fecha_promesa, monto_prometido, NULL, 3 FROM {_distinct('promesas_pago')} WHERE fecha_promesa IS NOT NULL)
SELECT customer_id,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY event_date, kr, event_id, amount NULLS FIRST, label NULLS FIRST) AS INTEGER) AS seq,
  kind, event_id, event_date, CAST(amount AS DOUBLE) AS amount, label
FROM e"""

CUSTOMER_SCD2_HISTORY_SQL = """WITH r AS (SELECT DISTINCT * FROM clientes WHERE customer_id IS NOT NULL),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, fecha_carga
        ORDER BY telefono DESC NULLS LAST, direccion DESC NULLS LAST, dni DESC NULLS LAST, nombre DESC NULLS LAST, fecha_registro DESC NULLS LAST) AS k FROM r)
      WHERE k = 1),
c AS (SELECT *, lag(struct_pack(dni, nombre, telefono, direccion, fecha_registro)) OVER (PARTITION BY customer_id ORDER BY fecha_carga) AS prev FROM s),
v AS (SELECT * FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(dni, nombre, telefono, direccion, fecha_registro))
SELECT customer_id, dni, nombre, telefono, direccion, fecha_carga AS valid_from,
  lead(fecha_carga) OVER (PARTITION BY customer_id ORDER BY fecha_carga) AS valid_to,
  lead(fecha_carga) OVER (PARTITION BY customer_id ORDER BY fecha_carga) IS NULL AS is_current
FROM v"""

EXTRACT_UPSERT_MERGE_SQL = f"""SELECT payment_id, debt_id, customer_id, monto_pago, {date_rule('fecha_pago')} AS fecha_pago, fecha_carga FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY fecha_carga DESC, monto_pago DESC NULLS LAST, debt_id DESC NULLS LAST,
                                customer_id DESC NULLS LAST, fecha_pago DESC NULLS LAST) AS k
  FROM pagos WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL)
WHERE k = 1"""

_RAW_COLUMNS = {"clientes": 7, "deuda": 7, "pagos": 6, "gestiones_cobranza": 6, "productos": 3, "promesas_pago": 6}
_SILVER_COLUMNS = {"clientes": 6, "deuda": 6, "pagos": 5, "gestiones_cobranza": 5, "productos": 3, "promesas_pago": 5}

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT 'raw' AS layer, '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST({_RAW_COLUMNS[t]} AS BIGINT) AS n_columns FROM {t}\n"
    f"UNION ALL SELECT 'silver', '{t}', CAST(count(*) FILTER (WHERE {k}) AS BIGINT), CAST({_SILVER_COLUMNS[t]} AS BIGINT) FROM {t}"
    for t, k in _SILVER_KEYS.items()
)

_AUDITED = {
    "clientes": ["customer_id"],
    "deuda": ["debt_id", "customer_id"],
    "pagos": ["payment_id", "customer_id"],
    "gestiones_cobranza": ["gestion_id", "customer_id"],
    "productos": ["product_id", "categoria"],
    "promesas_pago": ["promesa_id", "customer_id"],
}

NULL_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls_before, "
    f"CAST(count(*) FILTER (WHERE ({_SILVER_KEYS[t]}) AND {c} IS NULL) AS BIGINT) AS nulls_after, "
    f"CAST(count(*) FILTER (WHERE NOT ({_SILVER_KEYS[t]})) AS BIGINT) AS rows_dropped, "
    f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS warn FROM {t}"
    for t, cols in _AUDITED.items()
    for c in cols
)

_REFERENCES = (
    ("deuda", "customer_id", "clientes", "customer_id"),
    ("pagos", "customer_id", "clientes", "customer_id"),
    ("gestiones_cobranza", "customer_id", "clientes", "customer_id"),
    ("promesas_pago", "customer_id", "clientes", "customer_id"),
    ("pagos", "debt_id", "deuda", "debt_id"),
    ("promesas_pago", "debt_id", "deuda", "debt_id"),
    ("deuda", "product_id", "productos", "product_id"),
)

ORPHAN_FACTS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE f.{c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(count(*) FILTER (WHERE f.{c} IS NOT NULL AND k.v IS NULL) AS BIGINT) AS n_orphan, "
    f"CAST(count(DISTINCT CASE WHEN f.{c} IS NOT NULL AND k.v IS NULL THEN f.{c} END) AS BIGINT) AS n_distinct_orphan "
    f"FROM {t} f LEFT JOIN (SELECT DISTINCT {tc} AS v FROM {target} WHERE {tc} IS NOT NULL) k ON k.v = f.{c}"
    for t, c, target, tc in _REFERENCES
)

_KEYS = {"clientes": "customer_id", "deuda": "debt_id", "pagos": "payment_id", "gestiones_cobranza": "gestion_id", "promesas_pago": "promesa_id"}

DUPLICATE_KEY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, a.{k} AS key_value, a.n_rows, v.n_versions, v.n_versions > 1 AS conflicting, a.first_load, a.last_load "
    f"FROM (SELECT {k}, CAST(count(*) AS BIGINT) AS n_rows, min(fecha_carga) AS first_load, max(fecha_carga) AS last_load FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2) a "
    f"JOIN (SELECT {k}, CAST(count(*) AS BIGINT) AS n_versions FROM (SELECT DISTINCT * EXCLUDE (fecha_carga) FROM {t} WHERE {k} IS NOT NULL) GROUP BY {k}) v "
    f"USING ({k})"
    for t, k in _KEYS.items()
)

_EVENT_DATE = {
    "clientes": "fecha_registro",
    "deuda": "fecha_vencimiento",
    "pagos": "fecha_pago",
    "gestiones_cobranza": "fecha_gestion",
    "promesas_pago": "fecha_promesa",
}

DATE_PARSE_QUALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {date_rule(c)} IS NULL) AS BIGINT) AS n_unparsed, "
    f"CAST(count(*) FILTER (WHERE regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime({c}, '%d/%m/%Y') IS NOT NULL) AS BIGINT) AS n_day_first, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {date_rule(c)} IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) FILTER (WHERE {c} IS NOT NULL) AS DOUBLE), 0) AS unparsed_share "
    f"FROM {t}"
    for t, c in _EVENT_DATE.items()
)

LATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(date_trunc('month', ld) AS DATE) AS load_month, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE date_diff('day', ev, ld) > 30) AS BIGINT) AS n_late, CAST(max(date_diff('day', ev, ld)) AS INTEGER) AS max_delay_days "
    f"FROM (SELECT {date_rule(c)} AS ev, {UTC_DAY.format(x='fecha_carga')} AS ld FROM {t}) WHERE ev IS NOT NULL GROUP BY 1, 2"
    for t, c in _EVENT_DATE.items()
    if t != "clientes"
)

DATA_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max(fecha_carga) AS last_load, max({date_rule(c)}) AS last_event, "
    f"CAST(count(*) FILTER (WHERE {UTC_DAY.format(x='fecha_carga')} = (SELECT max({UTC_DAY.format(x='fecha_carga')}) FROM {t})) AS BIGINT) AS n_rows_last_load_day FROM {t}"
    for t, c in _EVENT_DATE.items()
)

HEADER_NORMALIZATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, raw_name, snake_name, lower_name, "
    f"(count(*) OVER (PARTITION BY snake_name) > 1) OR (count(*) OVER (PARTITION BY lower_name) > 1) AS collides FROM ("
    f"SELECT column_name AS raw_name, replace(lower(trim(column_name)), ' ', '_') AS snake_name, lower(trim(column_name)) AS lower_name "
    f"FROM (DESCRIBE SELECT * FROM {t}))"
    for t in ("gestores", "dim_calendario", "pagos")
)

LABEL_VOCABULARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, {label_rule(c)} AS normalized, CAST(count(*) AS BIGINT) AS n_rows FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
    for t, c in (("deuda", "estado"), ("gestiones_cobranza", "resultado"), ("gestiones_cobranza", "canal"), ("productos", "categoria"))
)

PARSE_DATE_MULTI_SQL = (
    f"SELECT raw_text, {date_rule('raw_text')} AS parsed, CAST(count(*) AS BIGINT) AS n_rows FROM ("
    + " UNION ALL ".join(f"SELECT {c} AS raw_text FROM {t}" for t, c in _EVENT_DATE.items())
    + ") WHERE raw_text IS NOT NULL GROUP BY raw_text"
)

DROP_DUPLICATE_PAYMENT_ROWS_SQL = "SELECT DISTINCT * FROM pagos"

QUARANTINE_INVALID_DEBTS_SQL = f"""SELECT debt_id, customer_id, product_id, monto_deuda, fecha_vencimiento, fecha_carga,
  CASE WHEN debt_id IS NULL OR customer_id IS NULL THEN 'null_key'
       WHEN NOT EXISTS (SELECT 1 FROM clientes c WHERE c.customer_id = d.customer_id) THEN 'unknown_customer'
       WHEN {date_rule('fecha_vencimiento')} IS NULL THEN 'bad_due_date'
       WHEN monto_deuda IS NULL OR monto_deuda <= 0 THEN 'bad_amount'
       WHEN product_id IS NULL OR NOT EXISTS (SELECT 1 FROM productos p WHERE p.product_id = d.product_id) THEN 'unknown_product'
  END AS reason
FROM deuda d"""

QUARANTINE_INVALID_PAYMENTS_SQL = f"""SELECT payment_id, debt_id, customer_id, monto_pago, fecha_pago, fecha_carga,
  CASE WHEN payment_id IS NULL OR customer_id IS NULL THEN 'null_key'
       WHEN NOT EXISTS (SELECT 1 FROM clientes c WHERE c.customer_id = p.customer_id) THEN 'unknown_customer'
       WHEN {date_rule('fecha_pago')} IS NULL THEN 'bad_payment_date'
       WHEN monto_pago IS NULL OR monto_pago = 0 THEN 'bad_amount'
       WHEN debt_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM deuda d WHERE d.debt_id = p.debt_id) THEN 'unknown_debt'
  END AS reason
FROM pagos p"""

TOP_CONTACTED_CUSTOMERS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY n_aprox DESC, customer_id) AS INTEGER) AS rank, customer_id, n_aprox
FROM (SELECT customer_id, CAST(count(*) AS BIGINT) AS n_aprox FROM ({SILVER_GESTIONES_SQL}) GROUP BY customer_id)
ORDER BY n_aprox DESC, customer_id LIMIT 20"""


STREAM_PAGOS_TO_SILVER_SQL = silver_select("pagos", load_time=True)
STREAM_PROMESAS_TO_SILVER_SQL = silver_select("promesas_pago", load_time=True)

STREAM_GESTIONES_DEDUP_SQL = f"""SELECT gestion_id, customer_id, {label_rule('resultado')} AS resultado, {label_rule('canal')} AS canal,
  {date_rule('fecha_gestion')} AS fecha_gestion, fecha_carga
FROM (SELECT *, row_number() OVER (PARTITION BY gestion_id ORDER BY fecha_carga, rn) AS k
      FROM (SELECT *, row_number() OVER () AS rn FROM gestiones_cobranza) WHERE gestion_id IS NOT NULL AND customer_id IS NOT NULL)
WHERE k = 1"""

STREAM_DAILY_COLLECTIONS_SQL = f"""SELECT fecha_pago, {money('monto_pago')} AS total_cobrado, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT payment_id) AS BIGINT) AS n_pagos
FROM ({SILVER_PAGOS_SQL}) WHERE fecha_pago IS NOT NULL GROUP BY fecha_pago"""

STREAM_CUSTOMER_RUNNING_TOTALS_SQL = """SELECT customer_id, coalesce(CAST(sum(CAST(monto AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS total_pagado,
  CAST(sum(is_pago) AS BIGINT) AS n_pagos, CAST(sum(is_gestion) AS BIGINT) AS n_gestiones, max(fecha_carga) AS last_load
FROM (SELECT customer_id, monto_pago AS monto, 1 AS is_pago, 0 AS is_gestion, fecha_carga FROM pagos WHERE customer_id IS NOT NULL AND payment_id IS NOT NULL
      UNION ALL
      SELECT customer_id, NULL, 0, 1, fecha_carga FROM gestiones_cobranza WHERE customer_id IS NOT NULL AND gestion_id IS NOT NULL)
GROUP BY customer_id"""

STREAM_CONTACT_OVERLOAD_ALERTS_SQL = f"""SELECT customer_id, fecha_gestion, CAST(count(DISTINCT gestion_id) AS BIGINT) AS n_gestiones,
  CAST(count(DISTINCT canal) AS BIGINT) AS n_canales
FROM (SELECT gestion_id, customer_id, {label_rule('canal')} AS canal, {date_rule('fecha_gestion')} AS fecha_gestion FROM gestiones_cobranza
      WHERE gestion_id IS NOT NULL AND customer_id IS NOT NULL)
WHERE fecha_gestion IS NOT NULL
GROUP BY customer_id, fecha_gestion HAVING count(DISTINCT gestion_id) > 5"""


LATEST_DEBTS = f"""SELECT * FROM ({silver_select('deuda', load_time=True)})
QUALIFY row_number() OVER (PARTITION BY debt_id ORDER BY fecha_carga DESC NULLS LAST, customer_id DESC, product_id DESC NULLS LAST,
                           monto_deuda DESC NULLS LAST, fecha_vencimiento DESC NULLS LAST, estado DESC NULLS LAST) = 1"""

CUSTOMER_MONTHLY_BALANCE_SQL = f"""WITH d AS (SELECT customer_id, CAST(date_trunc('month', fecha_vencimiento) AS DATE) AS month,
                  sum(CAST(monto_deuda AS DECIMAL(38,6))) AS deuda_mes
           FROM ({LATEST_DEBTS}) WHERE fecha_vencimiento IS NOT NULL GROUP BY 1, 2),
p AS (SELECT customer_id, CAST(date_trunc('month', fecha_pago) AS DATE) AS month, sum(CAST(monto_pago AS DECIMAL(38,6))) AS pagado_mes
      FROM ({EXTRACT_UPSERT_MERGE_SQL}) WHERE fecha_pago IS NOT NULL GROUP BY 1, 2),
m AS (SELECT customer_id, month, coalesce(d.deuda_mes, 0) AS deuda_mes, coalesce(p.pagado_mes, 0) AS pagado_mes
      FROM d FULL JOIN p USING (customer_id, month)),
c AS (SELECT *, sum(deuda_mes) OVER w AS da, sum(pagado_mes) OVER w AS pa FROM m
      WINDOW w AS (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT customer_id, month, CAST(deuda_mes AS DOUBLE) AS deuda_mes, CAST(pagado_mes AS DOUBLE) AS pagado_mes,
  CAST(da AS DOUBLE) AS deuda_acumulada, CAST(pa AS DOUBLE) AS pagado_acumulado, CAST(da - pa AS DOUBLE) AS saldo
FROM c"""

CONTACT_PAYMENT_CONVERSION_SQL = f"""WITH g AS (SELECT row_number() OVER () AS rid, * FROM {_distinct('gestiones_cobranza')} WHERE fecha_gestion IS NOT NULL),
pd AS (SELECT DISTINCT customer_id, fecha_pago FROM {_distinct('pagos')} WHERE fecha_pago IS NOT NULL AND monto_pago > 0),
c AS (SELECT g.rid, any_value(g.canal) AS canal, count(pd.fecha_pago) > 0 AS converted
      FROM g LEFT JOIN pd ON pd.customer_id = g.customer_id AND pd.fecha_pago BETWEEN g.fecha_gestion AND g.fecha_gestion + 7
      GROUP BY g.rid)
SELECT canal, CAST(count(*) AS BIGINT) AS n_gestiones, CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS n_convertidas,
  CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS tasa_conversion
FROM c GROUP BY canal"""


PROMISE_FOLLOWUP_GAP_SQL = f"""WITH b AS (SELECT row_number() OVER () AS rid, promesa_id, customer_id, fecha_promesa FROM ({PROMISE_COMPLIANCE_SQL}) WHERE cumplida = false),
g AS (SELECT customer_id, fecha_gestion, gestion_id, canal FROM {_distinct('gestiones_cobranza')} WHERE fecha_gestion IS NOT NULL),
m AS (SELECT b.*, g.fecha_gestion, g.canal,
             row_number() OVER (PARTITION BY b.rid ORDER BY g.fecha_gestion, g.gestion_id, g.canal NULLS FIRST) AS k
      FROM b LEFT JOIN g ON g.customer_id = b.customer_id AND g.fecha_gestion >= b.fecha_promesa + 8)
SELECT promesa_id, customer_id, fecha_promesa, fecha_gestion AS siguiente_gestion, canal,
  CAST(date_diff('day', fecha_promesa + 7, fecha_gestion) AS INTEGER) AS dias_sin_gestion
FROM m WHERE k = 1"""


STATUS_ROWS = f"""SELECT debt_id, customer_id, {label_rule('estado')} AS estado, {date_rule('fecha_estado')} AS fecha, fecha_carga
FROM estados_deuda"""

DEBT_STATUS_MIGRATION_SQL = f"""WITH e AS (SELECT * FROM ({STATUS_ROWS}) WHERE debt_id IS NOT NULL AND estado IS NOT NULL AND fecha IS NOT NULL),
m AS (SELECT DISTINCT CAST(date_trunc('month', fecha) AS DATE) AS mes FROM e),
now AS (SELECT mes, debt_id, arg_max(estado, (fecha, fecha_carga, estado)) AS estado
        FROM m JOIN e ON e.fecha < mes + INTERVAL 1 MONTH GROUP BY ALL),
before AS (SELECT mes, debt_id, arg_max(estado, (fecha, fecha_carga, estado)) AS estado_previo
           FROM m JOIN e ON e.fecha < mes GROUP BY ALL)
SELECT mes, estado_previo, estado, CAST(count(*) AS BIGINT) AS n_deudas
FROM now LEFT JOIN before USING (mes, debt_id) GROUP BY ALL"""

INSTALLMENT_COMPLIANCE_SQL = f"""WITH pr AS {_distinct('promesas_pago')}, pg AS {_distinct('pagos')},
c AS (SELECT DISTINCT promesa_id, num_cuota, {date_rule('fecha_cuota')} AS fecha_cuota, monto_cuota FROM cuotas_promesa),
r AS (SELECT row_number() OVER () AS rid, promesa_id, customer_id, fecha_promesa, num_cuota, fecha_cuota, monto_cuota FROM pr JOIN c USING (promesa_id)),
x AS (SELECT r.*,
        (SELECT CAST(sum(CAST(o.monto_cuota AS DECIMAL(38,6))) AS DOUBLE) FROM c o
         WHERE o.promesa_id = r.promesa_id AND o.fecha_cuota <= r.fecha_cuota) AS exigido,
        coalesce((SELECT CAST(sum(CAST(pg.monto_pago AS DECIMAL(38,6))) AS DOUBLE) FROM pg
         WHERE pg.customer_id = r.customer_id AND pg.fecha_pago >= r.fecha_promesa AND pg.fecha_pago <= r.fecha_cuota + 7), 0.0) AS pagado
      FROM r)
SELECT promesa_id, customer_id, num_cuota, fecha_cuota, monto_cuota, exigido, pagado,
  CASE WHEN fecha_promesa IS NOT NULL AND fecha_cuota IS NOT NULL AND monto_cuota IS NOT NULL
       THEN round(pagado, 2) >= round(exigido, 2) END AS cumplida
FROM x"""

AGENT_PRODUCTIVITY_SQL = f"""WITH a AS (SELECT gestion_id, arg_max(gestor_id, (fecha_carga, -gestor_id)) AS gestor_id FROM gestiones_gestor
  WHERE gestion_id IS NOT NULL AND gestor_id IS NOT NULL GROUP BY 1),
c AS (SELECT gestion_id, coalesce(bool_or(resultado = 'PROMESA DE PAGO'), false) AS promised FROM ({SILVER_GESTIONES_SQL}) GROUP BY 1),
w AS (SELECT gestor_id, count(*) AS n, count(*) FILTER (WHERE promised) AS p FROM c JOIN a USING (gestion_id) GROUP BY 1),
g AS (SELECT gestor_id, min(nombre) AS nombre FROM gestores GROUP BY 1)
SELECT gestor_id, nombre, CAST(coalesce(n, 0) AS BIGINT) AS n_gestiones, CAST(coalesce(p, 0) AS BIGINT) AS n_promesas
FROM g FULL JOIN w USING (gestor_id)"""
