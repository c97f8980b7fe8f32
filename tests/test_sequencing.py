"""Chunked row numbers and running sums equal plain per-key windows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from recobro.operators.sequencing import row_number_by_key, running_sum_by_key, running_sums_by_key
from tests.compare import normalized


def made_up_events(spark):
    # Made-up events for this test: key 1 holds about a third of all rows, spread
    # over many days; some rows have no day (the NULL chunk sorts last).
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rng.randint(2, 60)
        day = None if rng.random() < 0.05 else dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 90))
        rows.append((key, day, i, float(rng.randint(-500, 5000)) / 100))
    return spark.createDataFrame(rows, "k long, d date, id long, v double")


def test_row_number_matches_plain_window(spark):
    df = made_up_events(spark)
    order = [F.col("d").asc_nulls_last(), F.col("id")]
    plain = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("int"))
    chunked = row_number_by_key(df, key="k", chunk="d", order=order)
    assert normalized(chunked.select("k", "id", "seq").collect()) == normalized(plain.select("k", "id", "seq").collect())


def test_running_sums_match_plain_window(spark):
    df = made_up_events(spark).withColumn("w", F.col("v") * 2)
    order = [F.col("d").asc_nulls_last(), F.col("id")]
    before = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select(
        "k",
        "id",
        F.coalesce(F.sum(F.col("v").cast("decimal(38,6)")).over(before), F.lit(0).cast("decimal(38,6)")).alias("v_before"),
        F.coalesce(F.sum(F.col("w").cast("decimal(38,6)")).over(before), F.lit(0).cast("decimal(38,6)")).alias("w_before"),
    )
    chunked = running_sums_by_key(df, key="k", chunk="d", order=order, values=["v", "w"]).select("k", "id", "v_before", "w_before")
    assert normalized(chunked.collect()) == normalized(plain.collect())
    single = running_sum_by_key(df, key="k", chunk="d", order=order, value="v", out="v_before").select("k", "id", "v_before")
    assert normalized(single.collect()) == normalized(plain.select("k", "id", "v_before").collect())
