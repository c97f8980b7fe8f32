"""Mix sources to target weights by capped water-filling and seeded repetition.

Every source gets a share of the word budget in proportion to its weight, but never
more than ``max_epochs`` passes over its own words; what a capped source cannot take
is shared again among the others until no target is above its cap.  A target is then
reached with whole repetitions of all documents plus one seeded sample for the
remaining fraction.

The sample is a prefix of the source's documents in hash order, so it is fixed by the
seed and described by one threshold per source: texts are never shuffled.  Documents
above ``LARGE_SHARE`` of their source are sampled first and the others make up what
those leave, which keeps the error within half a small document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recobro.sources.storage import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
#: A document is large above this share of its source, so a source has at most 100 of them.
LARGE_SHARE = 0.01
#: Keys have 63 bits; their top 12 bits give 4096 ranges, summed per source before single documents are looked at.
RANGE_SHIFT = 51
RESULT = ("size", "source_size", "target", "copies", "taken")


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; NULL counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """Targets by water-filling, one row per source.

    ``sources`` has one row per source (``source``, ``source_size``); weights repeat
    over the sources in code-point order, NULL last.  With sources sorted by cap over
    weight, the final water level is the highest of the levels that follow from
    filling each prefix to its cap.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(
        order.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _sample_ends(rows: DataFrame) -> DataFrame:
    """Per source, where the seeded sample ends: the key up to which words come nearest to ``wanted``.

    ``rows`` has ``source``, ``key``, ``size`` and the source's ``wanted`` words.  Only the
    documents of the key range in which the sample ends are sorted one by one.
    """
    ranged = rows.withColumn("range", F.shiftright("key", RANGE_SHIFT))
    by_range = Window.partitionBy("source").orderBy("range")
    last = (
        ranged.groupBy("source", "range")
        .agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
        .withColumn("start", F.sum("words").over(by_range) - F.col("words"))
        .where(F.col("start") <= F.col("wanted"))
        .groupBy("source")
        .agg(F.max("range").alias("last_range"), F.max("start").alias("start"))
    )
    by_key = Window.partitionBy("source").orderBy("key")
    inside = (
        _with(ranged, last)
        .where(F.col("range") == F.col("last_range"))
        .groupBy("source", "key")
        .agg(F.sum("size").alias("size"), F.first("start").alias("start"), F.first("wanted").alias("wanted"))
        .withColumn("upto", F.col("start") + F.sum("size").over(by_key))
        .where(F.col("upto") - F.col("size") / 2 <= F.col("wanted"))
        .groupBy("source")
        .agg(F.max("key").alias("end"), F.max("upto").alias("upto"))
    )
    range_start = F.shiftleft(F.col("last_range").cast("long"), RANGE_SHIFT)
    return _with(last, inside).select(
        "source",
        F.coalesce("end", range_start - 1).alias("end"),
        F.coalesce("upto", "start").alias("words"),
    )


def mix_sources(
    docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """All documents with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are kept, and one
    that has the name of a result column is replaced.  ``copies`` says how often the
    mix repeats the document (0 leaves it out) and ``taken`` is ``copies * size``.
    NULL sources form one source of their own.  Empty and NULL texts have size 0; they are
    repeated like others, but never beyond ``max_epochs``.
    Rows that repeat another row entirely are taken or left together.
    """
    checkpoint_root(docs.sparkSession)
    kept = [c for c in docs.columns if c not in RESULT]
    sized = docs.select(
        *[F.col(f"`{c}`").alias(f"in_{c}") for c in kept],
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias("key"),
    )
    slim = sized.select("source", "size", "key").checkpoint()
    totals = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (
        source_targets(totals, weights, share, max_epochs)
        .withColumn("whole", F.floor(rate + 1e-9))
        .withColumn("fraction", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .checkpoint()
    )
    is_large = F.col("size") > F.col("source_size") * LARGE_SHARE
    rows = _with(slim, targets)
    large = rows.where(is_large)
    large_words = large.groupBy("source").agg((F.sum("size") * F.first("fraction")).alias("wanted"))
    large_ends = _sample_ends(_with(large, large_words)).withColumnsRenamed({"end": "large_end", "words": "large_words"})
    small = _with(rows.where(~is_large), large_ends).withColumn(
        "wanted", F.col("source_size") * F.col("fraction") - F.coalesce("large_words", F.lit(0))
    )
    ends = _with(_with(targets, large_ends), _sample_ends(small)).checkpoint()
    end = F.when(is_large, F.col("large_end")).otherwise(F.col("end"))
    return (
        _with(sized, ends)
        .withColumn("copies", F.col("whole") + F.when((F.col("fraction") > 0) & (F.col("key") <= end), 1).otherwise(0))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(*[F.col(f"`in_{c}`").alias(c) for c in kept], *RESULT)
    )


def _with(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``source`` in which NULL equals NULL."""
    right = right.withColumnRenamed("source", "right_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("right_source")), "left").drop("right_source")
