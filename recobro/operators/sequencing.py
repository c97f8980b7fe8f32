"""Row numbers and running sums per key that stay balanced when one key is huge.

A window partitioned by a key puts every row of that key in one task, so a
customer with a third of all rows would stall the job.  These helpers split each
key into chunks that follow the ordering (for example the event date), number
or sum rows within each (key, chunk) with a window, and add an offset per chunk
taken from a per-chunk summary.  The summary has one row per (key, chunk); its
own window runs per key over chunk totals only, which stay small even for the
largest key.

The chunk column must be non-decreasing along the requested order, so every row
of an earlier chunk precedes every row of a later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _chunk_order(chunk: str, nulls_last: bool) -> Column:
    return F.col(chunk).asc_nulls_last() if nulls_last else F.col(chunk).asc_nulls_first()


def _offsets(local: DataFrame, key: str, chunk: str, totals: dict[str, str], chunk_nulls_last: bool) -> DataFrame:
    """Per (key, chunk): the sum of each chunk total over the key's earlier chunks.

    Reads one row per chunk from the local window output, so the input is not
    scanned or shuffled a second time.
    """
    firsts = local.filter(F.col("_first")).select(key, chunk, *totals.values())
    w = Window.partitionBy(key).orderBy(_chunk_order(chunk, chunk_nulls_last)).rowsBetween(Window.unboundedPreceding, -1)
    return firsts.select(key, chunk, *[F.sum(t).over(w).alias(f"_o_{name}") for name, t in totals.items()])


def _join_offsets(local: DataFrame, offsets: DataFrame, key: str, chunk: str) -> DataFrame:
    cond = [local[key].eqNullSafe(offsets[key]), local[chunk].eqNullSafe(offsets[chunk])]
    return local.join(offsets, cond, "inner").select(local["*"], *[offsets[c] for c in offsets.columns if c.startswith("_o_")])


def row_number_by_key(
    df: DataFrame, key: str, chunk: str, order: list[Column], out: str = "seq", chunk_nulls_last: bool = True
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key, by ``order``."""
    local_w = Window.partitionBy(key, chunk).orderBy(*order)
    local = df.select(
        "*",
        F.row_number().over(local_w).alias("_local"),
        F.count(F.lit(1)).over(Window.partitionBy(key, chunk)).alias("_t_n"),
    ).withColumn("_first", F.col("_local") == 1)
    joined = _join_offsets(local, _offsets(local, key, chunk, {"n": "_t_n"}, chunk_nulls_last), key, chunk)
    return joined.withColumn(out, (F.col("_local") + F.coalesce(F.col("_o_n"), F.lit(0))).cast("int")).drop(
        "_local", "_t_n", "_first", "_o_n"
    )


def running_sums_by_key(
    df: DataFrame,
    key: str,
    chunk: str,
    order: list[Column],
    values: list[str],
    value_type: str = "decimal(38,6)",
    chunk_nulls_last: bool = True,
    suffix: str = "_before",
) -> DataFrame:
    """Add ``<value><suffix>`` for each value: its sum over earlier rows of the same key.

    One window pass per (key, chunk) gives the running sums inside the chunk and
    the chunk totals; the chunk totals then give each chunk's offset.  Values are
    summed as ``value_type`` so totals do not depend on how rows are split.
    """
    zero = F.lit(0).cast(value_type)
    cast = {v: F.coalesce(F.col(v).cast(value_type), zero) for v in values}
    local_w = Window.partitionBy(key, chunk).orderBy(*order)
    before_w = local_w.rowsBetween(Window.unboundedPreceding, -1)
    whole_w = Window.partitionBy(key, chunk)
    local = df.select(
        "*",
        F.row_number().over(local_w).alias("_local"),
        *[F.sum(cast[v]).over(before_w).alias(f"_l_{v}") for v in values],
        *[F.sum(cast[v]).over(whole_w).alias(f"_t_{v}") for v in values],
    ).withColumn("_first", F.col("_local") == 1)
    offsets = _offsets(local, key, chunk, {v: f"_t_{v}" for v in values}, chunk_nulls_last)
    joined = _join_offsets(local, offsets, key, chunk)
    out = joined.select(
        *[c for c in df.columns],
        *[(F.coalesce(F.col(f"_l_{v}"), zero) + F.coalesce(F.col(f"_o_{v}"), zero)).alias(f"{v}{suffix}") for v in values],
    )
    return out


def running_sum_by_key(
    df: DataFrame,
    key: str,
    chunk: str,
    order: list[Column],
    value: str,
    out: str,
    value_type: str = "decimal(38,6)",
    chunk_nulls_last: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same key strictly before each row."""
    summed = running_sums_by_key(df, key, chunk, order, [value], value_type, chunk_nulls_last, suffix="__before")
    return summed.withColumnRenamed(f"{value}__before", out)
