"""CSV extracts: typed reads by position, type inference and folder landing.

Typed reads bind a declared schema to the columns by position; the header row
is skipped, not matched.  A cell that does not parse as its type becomes NULL,
short rows are padded with NULL and extra cells are dropped.  An empty cell is
NULL, quoted or not; any other text is kept exactly.

A quoted cell may hold line breaks.  Spark then reads each file in one task, so the
readers first look whether any record spans lines; if none does, large files are
split among tasks.

Type inference reads every cell as text and decides each column's type in one
aggregation pass: ``bigint`` when every value is an integer, ``double`` when
every value is a number and one is not an integer, ``boolean`` when every value
is true or false in any case, ``string`` otherwise.  Dates stay text.  A column
with no values at all is ``double``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from recobro.sources.storage import layer_path, require_paths, write_parquet

log = logging.getLogger("recobro")

# Cell texts read as missing values, besides the empty cell.
MISSING_TOKENS = ("NA", "N/A", "n/a", "null", "NaN", "nan")

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A line that is one record by itself: cells without quotes or wholly in quotes, inner ones doubled.
# Lines of mere white space are left out, as Spark keeps them only when it reads a file in one task.
_CELL = r'(?:(?:"[^"\r]*+")++|[^",\r]*+)'
_RECORD = rf"^(?![\x00-\x20]+$){_CELL}(?:,{_CELL})*+\r?$"


def records_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a CSV may hold records of several lines, so that it cannot be read line by line."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return bool(lines.agg(F.bool_or(~F.col("value").rlike(_RECORD))).first()[0])


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, multi_line: bool | None = None) -> DataFrame:
    """Read a headed CSV with a declared schema, binding columns by position.

    Fails before any read, naming the path, when the file is missing.
    ``multi_line`` tells whether quoted cells hold line breaks, at the cost of
    reading each file in one task; by default the files are searched for it.
    """
    require_paths(spark, [path])
    if multi_line is None:
        multi_line = records_span_lines(spark, path)
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    # Spark reads a quoted empty cell as an empty string.
    text = {f.name: F.nullif(F.col(f"`{f.name}`"), F.lit("")) for f in schema if f.dataType == StringType()}
    return rows.withColumns(text)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Every cell as text under the header names as written; quoted fields may span lines.

    ``multi_line`` tells whether any does; by default the files are searched for it.
    """
    if multi_line is None:
        multi_line = records_span_lines(spark, path)
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .csv(path)
    )


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "") | c.isin(*MISSING_TOKENS)


def _value(name: str) -> Column:
    c = F.col(f"`{name}`")
    return F.when(~_missing(c), c)


# What a column's cells have been found to be, as bits: whole numbers, other numbers, booleans and other text.
_WHOLE, _DECIMAL, _BOOLEAN, _TEXT = 1, 2, 4, 8
_TYPES = {0: "double", _WHOLE: "bigint", _DECIMAL: "double", _WHOLE | _DECIMAL: "double", _BOOLEAN: "boolean"}


def _kind(name: str) -> Column:
    c = F.col(f"`{name}`")
    return (
        F.when(_missing(c), 0)
        .when(c.rlike(_INTEGER) & c.try_cast("bigint").isNotNull(), _WHOLE)
        .when(c.rlike(_NUMBER) & c.try_cast("double").isNotNull(), _DECIMAL)
        .when(F.lower(c).isin("true", "false"), _BOOLEAN)
        .otherwise(_TEXT)
    )


def infer_types(text: DataFrame) -> dict[str, str]:
    """Inferred type per column of an all-text frame, computed in one aggregation pass."""
    if not text.columns:
        return {}
    found = text.agg(*[F.bit_or(_kind(name)).alias(f"k{i}") for i, name in enumerate(text.columns)]).first()
    return {name: _TYPES.get(found[i] or 0, "string") for i, name in enumerate(text.columns)}


def apply_types(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each text column to its inferred type; missing tokens become NULL."""
    cols = []
    for name in text.columns:
        v = _value(name)
        t = types[name]
        if t == "boolean":
            c = F.lower(v) == "true"
        elif t == "string":
            c = v
        else:
            c = v.try_cast(t)
        cols.append(c.alias(name))
    return text.select(*cols)


def infer_csv_schema(spark: SparkSession, path: str, table_name: str, multi_line: bool | None = None) -> DataFrame:
    """One row per column of a headed CSV with its inferred type."""
    require_paths(spark, [path])
    types = infer_types(read_csv_text(spark, path, multi_line))
    rows = [(table_name, c, t) for c, t in types.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, inferred_type string")


def list_csv_files(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """(name, path, size) of the extracts directly in ``folder`` whose name ends in lower-case ``.csv``.

    An extract is one file, or a folder of part files as Spark writes it.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.endswith(".csv"):
            size = status.getLen() if status.isFile() else fs.getContentSummary(status.getPath()).getLength()
            out.append((name[: -len(".csv")], status.getPath().toString(), int(size)))
    return sorted(out)


def land_csv_file(
    spark: SparkSession, path: str, bronze_root: str, table: str, multi_line: bool | None = None
) -> tuple[int, int] | None:
    """Land one CSV as ``bronze/<table>`` Parquet with inferred types; None when it has no data rows."""
    text = read_csv_text(spark, path, multi_line)
    if not text.columns or text.isEmpty():
        log.info("bronze landing: %s has no data rows; skipped", path)
        return None
    typed = apply_types(text, infer_types(text))
    obs = Observation(f"land_{table}")
    write_parquet(typed.observe(obs, F.count(F.lit(1)).alias("rows")), layer_path(bronze_root, "bronze", table))
    n_rows = obs.get["rows"]
    log.info("bronze landing: %s -> %d rows, %d columns", table, n_rows, len(typed.columns))
    return n_rows, len(typed.columns)


def land_csv_folder(spark: SparkSession, raw_folder: str, lake_root: str, multi_line: bool | None = None) -> DataFrame:
    """Land every ``*.csv`` directly in ``raw_folder`` as a Bronze table named after the file.

    Files without data rows (header-only or zero bytes) are skipped and logged;
    any other read error fails the job.  A missing folder is logged and gives
    no rows.  Large files are read by many tasks unless quoted fields hold line
    breaks, which ``multi_line`` can tell beforehand.
    """
    schema = "table_name string, n_rows bigint, n_columns bigint"
    files = list_csv_files(spark, raw_folder)
    if not files:
        log.info("bronze landing: no CSV files in %s", raw_folder)
        return spark.createDataFrame([], schema)
    rows = []
    for table, path, size in files:
        if size == 0:
            log.info("bronze landing: %s is empty; skipped", path)
            continue
        landed = land_csv_file(spark, path, lake_root, table, multi_line)
        if landed:
            rows.append((table, *landed))
    return spark.createDataFrame(rows, schema)
