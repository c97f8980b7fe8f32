"""Build a training corpus: drop poor texts, near copies, repeated passages and benchmark leaks, then mix sources.

Each stage takes (spark, docs, sf_dir) and returns the documents that go on; its result
is stored as Parquet before the next stage reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recobro.llm import decontamination, mixing, ngram_join, quality, repeats
from recobro.llm.queries import MIX_WEIGHTS, QUALITY_THRESHOLD
from recobro.sources.storage import read_raw, work_root

#: A passage of over 50 words is longer than this.
PASSAGE_BYTES = 150


def _nested(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns of ``docs`` beside a struct ``row`` of all, so that a step can add columns of any name."""
    return docs.select(*columns, F.struct("*").alias("row"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, learned from the labelled ones, do not reject.

    NULL and empty texts are judged as texts without words; labels without a document are ignored.
    """
    labels = read_raw(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(_nested(docs, "text"), quality.fit(docs, labels))
    return scored.where(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word sequences.

    Ids can be missing or name several texts, so rows are told apart by a hash of id and text.
    Rows that are equal in both are one document.  Texts without words all stay.
    """
    key = F.xxhash64("doc_id", "text")
    groups = ngram_join.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    groups = groups.groupBy(F.col("doc_id").alias("key")).agg(F.first("component_id").alias("group"))
    ids = docs.groupBy(key.alias("key")).agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    members = groups.join(ids, "key")
    first = members.groupBy("group").agg(F.min_by("key", order).alias("first"))
    others = members.join(first, "group").where("key != first OR n > 1").select("key", F.expr("key = first").alias("repeated"))
    # Stored, its size is known: Spark sends a short list to the documents and shuffles them only for a long one.
    folder = work_root(spark, "near-copies")
    others.write.parquet(folder)
    others = spark.read.parquet(folder)
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    kept = keyed.join(others, "key", "left_anti")
    repeated = others.where("repeated")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing remains are dropped."""
    cut = repeats.remove_repeats(docs, PASSAGE_BYTES)
    rest = cut.where((F.col("n_removed") == 0) | (F.trim("kept") != ""))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return rest.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; NULL and empty texts contain none."""
    leaks = decontamination.contained_items(F.col("text"), read_raw(spark, sf_dir, "benchmark"))
    return docs.where(F.size(leaks) == 0)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for.

    A column ``copy`` numbers the repetitions from 1; if there is one already, the number is
    in ``copy_2``.  Documents without a source are a source of their own.
    """
    mixed = mixing.mix_sources(_nested(docs, "doc_id", "text", "source"), MIX_WEIGHTS).where("copies > 0")
    number = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.select("row.*", number.alias("copy_2" if "copy" in docs.columns else "copy"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = read_raw(spark, sf_dir, "documents"), work_root(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
