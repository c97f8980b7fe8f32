import datetime as dt

import pytest
from pyspark.sql import functions as F

from recobro.functions import lowercase_names, normalize_label, normalize_names, parse_date_multi, safe_divide
from recobro.operators.silver import drop_duplicate_rows

DATE_CASES = [
    ("2024-03-04", dt.date(2024, 3, 4)),
    ("03/04/2024", dt.date(2024, 4, 3)),
    ("25/12/2024", dt.date(2024, 12, 25)),
    ("12/25/2024", dt.date(2024, 12, 25)),
    ("2024-3-4", dt.date(2024, 3, 4)),
    ("2024-03-04 10:11:12", dt.date(2024, 3, 4)),
    ("2024-03-04T10:11:12", dt.date(2024, 3, 4)),
    (" 2024-03-04 ", dt.date(2024, 3, 4)),
    ("2024-03", dt.date(2024, 3, 1)),
    ("2024", dt.date(2024, 1, 1)),
    ("3/4/2024", None),
    (" 03/04/2024", None),
    ("31/02/2024", None),
    ("2024/03/04", None),
    ("20240304", None),
    ("04-03-2024", None),
    ("n/a", None),
    ("", None),
    ("00/00/0000", None),
    ("2024-13-01", None),
    (None, None),
]


def test_date_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
    got = {r.s: r.d for r in df.select("s", parse_date_multi("s").alias("d")).collect()}
    assert got == {s: d for s, d in DATE_CASES}


def test_label_rule(spark):
    rows = [("  Crédito ",), ("   ",), ("\ta\t",), ("vencida ",), (None,)]
    got = [r.n for r in spark.createDataFrame(rows, "s string").select(normalize_label("s").alias("n")).collect()]
    assert got == ["CRÉDITO", "", "\tA\t", "VENCIDA ", None]


def test_safe_divide(spark):
    df = spark.createDataFrame([(5.0, -2.0), (1.0, 0.0), (1.0, None), (1.0, -0.0)], "n double, d double")
    got = [r.q for r in df.select(safe_divide("n", "d").alias("q")).collect()]
    assert got == [-2.5, None, None, None]


def test_header_rules(spark):
    df = spark.createDataFrame([(1, 2)], ["' Monto Deuda '".strip("'"), "A  B"])
    assert normalize_names(df).columns == ["monto_deuda", "a__b"]
    assert lowercase_names(df).columns == ["monto deuda", "a  b"]


def test_header_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], ["ID", " id"])
    with pytest.raises(ValueError, match="collide"):
        normalize_names(df)
    with pytest.raises(ValueError, match="collide"):
        lowercase_names(df)


def test_drop_duplicate_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (1, "A")], "k int, v string")
    out = drop_duplicate_rows(df)
    assert out.count() == 3
    assert drop_duplicate_rows(out).count() == 3
    assert out.agg(F.count_distinct("v")).first()[0] == 2
