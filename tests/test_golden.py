"""Hand-built extracts with one of each awkward case, run through Silver and both Gold tables."""

import datetime as dt

import pytest

from recobro.operators.kpis import KPI_CLIENTE_COLUMNS, kpi_cliente, kpi_deuda_categoria
from recobro.operators.silver import clean
from recobro.sources.csv import read_csv_typed
from recobro.specs import RAW_SCHEMAS

# Invented records, made up for this test.
FILES = {
    "clientes": """customer_id,dni,nombre,telefono,direccion,fecha_registro
1,00000001,Ana,900000001,Calle 1,2024-01-15
2,00000002,Beto,900000002,Calle 2,03/04/2024
3,00000003,Cris,,Calle 3,12/25/2024
4,00000004,Dani,900000004,Calle 4,n/a
5,00000005,Eli,900000005,Calle 5,2024-3-4
,00000006,Sin id,900000006,Calle 6,2024-01-01
""",
    "deuda": """debt_id,customer_id,product_id,monto_deuda,fecha_vencimiento,estado
10,1,1,100.0,2024-02-01," vencida "
10,1,1,100.0,2024-02-01," vencida "
11,1,2,300.0,15/03/2024,Pagada
12,2,99,50.0,2024-04-01,vigente
13,4,3,0.0,31/02/2024,vigente
14,9,1,70.0,2024-05-01,vencida
15,,1,999.0,2024-05-01,vencida
x,1,1,999.0,2024-05-01,vencida
""",
    "pagos": """payment_id,debt_id,customer_id,monto_pago,fecha_pago
100,10,1,25.0,2024-02-10
101,,1,100.0,20/03/2024
102,12,2,75.0,2024-04-02
103,77,5,10.0,2024-06-01
,10,1,999.0,2024-06-01
""",
    "gestiones_cobranza": """gestion_id,customer_id,resultado,canal,fecha_gestion
200,1,contactado,sms,2024-02-02
201,1,promesa," SMS ",2024-02-05
202,1,sin respuesta,llamada,06/02/2024
203,2,contactado,,2024-04-03
204,,contactado,sms,2024-04-04
""",
    "productos": """product_id,producto,categoria
1," Producto_1 ",Consumo
2,Producto_2," crédito"
3,Producto_3,Crédito
,Producto_4,Tarjeta
""",
    "promesas_pago": """promesa_id,customer_id,debt_id,monto_prometido,fecha_promesa
300,1,10,75.0,2024-03-01
301,2,,20.0,04/13/2024
302,,12,5.0,2024-03-01
""",
}

SILVER_COUNTS = {"clientes": 5, "deuda": 6, "pagos": 4, "gestiones_cobranza": 4, "productos": 3, "promesas_pago": 2}

D = dt.date
KPI_CLIENTE = {
    1: ("00000001", "Ana", 500.0, 2, D(2024, 2, 1), D(2024, 3, 15), 125.0, 2, D(2024, 2, 10), D(2024, 3, 20), 375.0, 0.25, 3, 2, D(2024, 2, 6)),
    2: ("00000002", "Beto", 50.0, 1, D(2024, 4, 1), D(2024, 4, 1), 75.0, 1, D(2024, 4, 2), D(2024, 4, 2), -25.0, 1.5, 1, 0, D(2024, 4, 3)),
    3: ("00000003", "Cris", 0.0, None, None, None, 0.0, None, None, None, 0.0, None, 0, 0, None),
    4: ("00000004", "Dani", 0.0, 1, None, None, 0.0, None, None, None, 0.0, None, 0, 0, None),
    5: ("00000005", "Eli", 0.0, None, None, None, 10.0, 1, D(2024, 6, 1), D(2024, 6, 1), -10.0, None, 0, 0, None),
}
KPI_CATEGORIA = {"CONSUMO": (270.0, 2), "CRÉDITO": (300.0, 2), None: (50.0, 1)}


@pytest.fixture(scope="module")
def silver_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    out = {}
    for table, text in FILES.items():
        path = folder / f"{table}.csv"
        path.write_text(text, encoding="utf-8")
        out[table] = clean(read_csv_typed(spark, str(path), RAW_SCHEMAS[table]), table)
    return out


def test_silver_counts(silver_tables):
    assert {t: df.count() for t, df in silver_tables.items()} == SILVER_COUNTS


def test_kpi_cliente_golden(silver_tables):
    s = silver_tables
    df = kpi_cliente(s["clientes"], s["deuda"], s["pagos"], s["gestiones_cobranza"])
    assert df.columns == KPI_CLIENTE_COLUMNS
    rows = df.collect()
    assert {r.customer_id: tuple(r)[1:] for r in rows} == KPI_CLIENTE
    assert len(rows) == 5


def test_kpi_deuda_categoria_golden(silver_tables):
    rows = kpi_deuda_categoria(silver_tables["deuda"], silver_tables["productos"]).collect()
    assert {r.categoria: (r.total_deuda_categoria, r.num_deudas_categoria) for r in rows} == KPI_CATEGORIA
