"""Table specifications: declared raw schemas and the Silver cleaning rules.

Table and column names are Spanish because they are the data contract shared with
the source systems and the dashboards:

* ``clientes`` customers, ``deuda`` debts, ``pagos`` payments,
  ``gestiones_cobranza`` collection contacts, ``productos`` products,
  ``promesas_pago`` promises to pay, ``gestores`` collection agents,
  ``dim_calendario`` calendar.

Each typed Silver table is one ``SilverSpec``: the declared columns in file order,
which text columns hold dates, which hold labels, which are trimmed, and which keys
must be present for a row to reach Silver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

LOAD_TIME = "fecha_carga"


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


L, D, S = LongType(), DoubleType(), StringType()

# Declared Bronze schemas, in file order, as the source CSV extracts carry them.
RAW_SCHEMAS: dict[str, StructType] = {
    "clientes": _schema(("customer_id", L), ("dni", S), ("nombre", S), ("telefono", S), ("direccion", S), ("fecha_registro", S)),
    "deuda": _schema(("debt_id", L), ("customer_id", L), ("product_id", L), ("monto_deuda", D), ("fecha_vencimiento", S), ("estado", S)),
    "pagos": _schema(("payment_id", L), ("debt_id", L), ("customer_id", L), ("monto_pago", D), ("fecha_pago", S)),
    "gestiones_cobranza": _schema(("gestion_id", L), ("customer_id", L), ("resultado", S), ("canal", S), ("fecha_gestion", S)),
    "productos": _schema(("product_id", L), ("producto", S), ("categoria", S)),
    "promesas_pago": _schema(("promesa_id", L), ("customer_id", L), ("debt_id", L), ("monto_prometido", D), ("fecha_promesa", S)),
}


def with_load_time(schema: StructType) -> StructType:
    """The declared schema plus the extract load time, as landed extracts carry it."""
    return StructType(list(schema.fields) + [StructField(LOAD_TIME, TimestampType(), True)])


@dataclass(frozen=True)
class SilverSpec:
    name: str
    keys: tuple[str, ...]
    dates: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    trims: tuple[str, ...] = ()
    audit: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return RAW_SCHEMAS[self.name].fieldNames()

    @property
    def audited(self) -> tuple[str, ...]:
        """Columns whose NULLs are counted: the required keys and any extra audited column."""
        return self.keys + tuple(c for c in self.audit if c not in self.keys)


SILVER_SPECS: dict[str, SilverSpec] = {
    "clientes": SilverSpec("clientes", keys=("customer_id",), dates=("fecha_registro",)),
    "deuda": SilverSpec("deuda", keys=("debt_id", "customer_id"), dates=("fecha_vencimiento",), labels=("estado",)),
    "pagos": SilverSpec("pagos", keys=("payment_id", "customer_id"), dates=("fecha_pago",)),
    "gestiones_cobranza": SilverSpec(
        "gestiones_cobranza", keys=("gestion_id", "customer_id"), dates=("fecha_gestion",), labels=("resultado", "canal")
    ),
    "productos": SilverSpec("productos", keys=("product_id",), labels=("categoria",), trims=("producto",), audit=("categoria",)),
    "promesas_pago": SilverSpec("promesas_pago", keys=("promesa_id", "customer_id"), dates=("fecha_promesa",)),
}

# Tables promoted without a declared schema, in promotion order.
GENERIC_TABLES = (
    "clientes",
    "deuda",
    "pagos",
    "productos",
    "gestores",
    "gestiones_cobranza",
    "promesas_pago",
    "dim_calendario",
)

# Event date column of each raw table that carries a load time.
EVENT_DATE = {
    "clientes": "fecha_registro",
    "deuda": "fecha_vencimiento",
    "pagos": "fecha_pago",
    "gestiones_cobranza": "fecha_gestion",
    "promesas_pago": "fecha_promesa",
}

# Own key of each fact table.
TABLE_KEY = {
    "clientes": "customer_id",
    "deuda": "debt_id",
    "pagos": "payment_id",
    "gestiones_cobranza": "gestion_id",
    "promesas_pago": "promesa_id",
}
