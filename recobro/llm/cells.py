"""Split large groups into cells, so that any two members meet in one task but no task gets a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_cells(rows: DataFrame, group: list[str], member: str, limit: int) -> DataFrame:
    """``rows`` with ``part``, ``low`` and ``high``, repeated for each cell that a member belongs to.

    A group of up to ``limit`` rows is one cell.  A larger one is divided into parts by a
    hash of ``member``, and each pair of parts (``low`` <= ``high``) is a cell.  Groups of one
    row are left out, as nothing meets there.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    parts = F.ceil(F.col("size") / limit).cast("int")
    return (
        rows.join(sizes, group)
        .withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("size", "other")
    )
