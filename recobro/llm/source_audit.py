"""Compare the word frequencies of text sources, to find those that differ and the terms that set them apart.

A first pass over the texts counts in how many documents of its language each term
occurs and keeps the frequent ones.  The kept terms are dealt to shards, and each shard
gets a minimal perfect hash: a function that numbers its terms without gaps.  A second
pass counts every kept term of every group in an array with one slot per term; a slot's
stored key tells whether a word is the slot's term or an unknown one.  Hashes are
broadcast in groups of bounded size, each in a pass of its own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recobro.sources.storage import work_root

#: Letters, in UTF-8 with A-Z in lower case; every character beyond ASCII counts as one.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Terms of a shard, and shards that are broadcast together; a term takes about 20 bytes there.
SHARD_TERMS = 16_384
SHARDS_PER_PASS = 128
#: A task hands its counts on when they fill this many slots.
HELD_SLOTS = 4_000_000
#: Terms hashed to one displacement, on average.
BUCKET_TERMS = 4
#: Shares are per thousand million, with this much added to every count.
SCALE, PRIOR = 1_000_000_000, 5
#: Slots times sources that are compared in one task.
MATRIX_CELLS = 2_000_000

COUNTS = "lang string, source string, shard int, slot int, n long"


def terms(text: str) -> list[bytes]:
    return TERM.findall(text.encode("utf-8", "replace").lower())


def term_keys(words: list[bytes]) -> np.ndarray:
    """A 128-bit key for each term, as two columns."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


@dataclass(frozen=True)
class PerfectHash:
    """Numbers a fixed set of keys from 0 without gaps.

    Keys are hashed into buckets.  A bucket's displacement is chosen so that its keys fall
    on free slots; a bucket with a single key just names its slot (as -1 - slot).
    """

    displacement: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        n = len(keys)
        displacement = np.zeros(-(-n // BUCKET_TERMS), np.int64)
        bucket = (keys[:, 0] % np.uint64(len(displacement))).astype(np.int64)
        free, slots = np.ones(n, bool), np.zeros(n, np.int64)
        order = np.argsort(bucket, kind="stable")
        members = np.split(order, np.cumsum(np.bincount(bucket, minlength=len(displacement)))[:-1])
        tries = np.arange(64, dtype=np.int64)
        for own in sorted((x for x in members if len(x) > 1), key=len, reverse=True):
            start = 0
            while True:
                at = cls._slot(keys[own, 1], tries[:, None] + start, n)
                at_order = np.sort(at, axis=1)
                fits = free[at].all(axis=1) & (at_order[:, 1:] != at_order[:, :-1]).all(axis=1)
                if fits.any():
                    break
                start += len(tries)
            k = int(fits.argmax())
            displacement[bucket[own[0]]], slots[own] = start + k, at[k]
            free[at[k]] = False
        single = np.array([x[0] for x in members if len(x) == 1], np.int64)
        slots[single] = np.flatnonzero(free)
        displacement[bucket[single]] = -1 - slots[single]
        stored = np.empty_like(keys)
        stored[slots] = keys
        return cls(displacement, stored)

    @staticmethod
    def _slot(key: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
        return (_spread(key + _spread(displacement.astype(np.uint64) + np.uint64(1))) % np.uint64(n)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for keys that are not in the set."""
        found = self.displacement[(keys[:, 0] % np.uint64(len(self.displacement))).astype(np.int64)]
        slots = np.where(found < 0, -1 - found, self._slot(keys[:, 1], np.maximum(found, 0), len(self.keys)))
        return np.where((self.keys[slots] == keys).all(axis=1), slots, -1)


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang`` and ``term`` of every term that at least ``min_docs`` documents of the language hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found[lang].update(set(terms(text)))
            for lang, counts in found.items():
                columns = pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["lang", "term", "n"])

    counts = docs.select("lang", "text").mapInArrow(count, "lang string, term string, n long")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("lang", "term")


def _shards(kept: DataFrame) -> DataFrame:
    """A perfect hash for each shard of a language's terms: ``lang``, ``shard``, ``displacement``, ``keys`` and ``terms`` by slot."""

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        words = shard["term"].to_numpy()
        keys = term_keys([x.encode() for x in words])
        table = PerfectHash.of(keys)
        by_slot = np.empty(len(words), object)
        by_slot[table.slots(keys)] = words
        return pd.DataFrame(
            {
                "lang": shard["lang"].iloc[:1],
                "shard": shard["shard"].iloc[:1],
                "displacement": [table.displacement.tobytes()],
                "keys": [table.keys.tobytes()],
                "terms": [by_slot],
            }
        )

    n_shards = kept.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).alias("n_shards"))
    shard = F.pmod(F.xxhash64("term"), F.col("n_shards")).cast("int")
    return (
        kept.join(n_shards, "lang")
        .select("lang", "term", shard.alias("shard"))
        .groupBy("lang", "shard")
        .applyInPandas(build, "lang string, shard int, displacement binary, keys binary, terms array<string>")
    )


def _recount(docs: DataFrame, shards: list) -> DataFrame:
    """How often each group uses each term of the given shards: the columns of ``COUNTS``."""
    tables: dict[str, dict[int, PerfectHash]] = defaultdict(dict)
    for x in shards:
        keys = np.frombuffer(x["keys"], np.uint64).reshape(-1, 2)
        tables[x["lang"]][x["shard"]] = PerfectHash(np.frombuffer(x["displacement"], np.int64), keys)
    shared = docs.sparkSession.sparkContext.broadcast(dict(tables))

    def rows(held: dict[tuple[str, str, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source, shard), counts in held.items():
            slots = np.flatnonzero(counts)
            alike = [pa.array([x]).take(pa.array(np.zeros(len(slots), np.int32))) for x in (lang, source)]
            numbers = [pa.array(np.full(len(slots), shard, np.int32)), pa.array(slots.astype(np.int32)), pa.array(counts[slots])]
            yield pa.RecordBatch.from_arrays(alike + numbers, ["lang", "source", "shard", "slot", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str, int], np.ndarray] = {}
        for batch in batches:
            found: dict[tuple[str, str], Counter] = defaultdict(Counter)
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                if lang in shared.value:
                    found[lang, source].update(terms(text))
            for (lang, source), words in found.items():
                if not words:
                    continue
                keys, times = term_keys(list(words)), np.fromiter(words.values(), np.int64, len(words))
                for shard, table in shared.value[lang].items():
                    slots = table.slots(keys)
                    if (lang, source, shard) not in held:
                        held[lang, source, shard] = np.zeros(len(table.keys), np.int64)
                    held[lang, source, shard][slots[slots >= 0]] += times[slots >= 0]
                if sum(map(len, held.values())) > HELD_SLOTS:
                    yield from rows(held)
                    held = {}
        yield from rows(held)

    counts = docs.select("lang", "source", "text").mapInArrow(count, COUNTS)
    return counts.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + SCALE * (count + PRIOR) div (total + PRIOR * n_terms), exact for counts of any size."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + PRIOR).cast("decimal(20,0)")
    part = F.call_function("div", scaled, (total + PRIOR * n_terms).cast("decimal(20,0)"))
    return part + 1


def _pair_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` for each two sources of a language: their shares' absolute differences, summed over its terms.

    ``shares`` has the terms that a source uses; ``groups`` has every source and its share
    ``unused`` of any other term.  Slots are compared in ranges, all sources of one range at once.
    """

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        sources, row = np.unique(part["source"].to_numpy(str), return_inverse=True)
        every = part["slot"].isna().to_numpy()
        used = part[~every]
        slots, column = np.unique(used["slot"].to_numpy(np.int64), return_inverse=True)
        unused = np.zeros(len(sources), np.int64)
        unused[row[every]] = part["share"].to_numpy(np.int64)[every]
        table = np.repeat(unused[:, None], len(slots), axis=1)
        table[row[~every], column] = used["share"]
        value = np.stack([np.abs(table - x).sum(axis=1) for x in table])
        a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
        return pd.DataFrame({"lang": part["lang"].iloc[0], "source": sources[a], "item": sources[b], "value": value[a, b]})

    width = F.greatest(F.lit(1), F.floor(F.lit(MATRIX_CELLS) / F.col("n_sources")))
    ranged = shares.select("lang", "source", "shard", F.floor(F.col("slot") / width).alias("range"), "slot", "share")
    ranges = ranged.select("lang", "shard", "range").distinct()
    # A range without slots stands for languages without terms.
    none = groups.select("lang", F.lit(None).cast("int").alias("shard"), F.lit(None).cast("long").alias("range")).distinct()
    every = groups.join(ranges.unionByName(none), "lang").select(
        "lang", "source", "shard", "range", F.lit(None).cast("int").alias("slot"), F.col("unused").alias("share")
    )
    return (
        ranged.unionByName(every)
        .groupBy("lang", "shard", "range")
        .applyInPandas(compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How far the sources of each language differ in their use of terms, and each source's most typical terms.

    ``docs`` has ``text``, ``lang`` and ``source``; NULLs count as ''.  Only terms that at
    least ``min_docs`` documents of the language hold are compared.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, greatest value first, ties by item):

    * part ``pair``: each other source of the language, with the sum of absolute differences in share;
    * part ``term``: up to ``top_terms`` terms that the source uses more than its language does, with the difference.

    Shares are parts of 10**9.  A source without any kept term has ``pair`` rows only.  A
    language with one source has no pairs.  Repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    folder = work_root(spark, "term-counts")
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    shards = _shards(frequent_terms(docs, min_docs)).checkpoint()
    spark.createDataFrame([], COUNTS).write.parquet(folder)
    for part in batched(shards.drop("terms").toLocalIterator(), SHARDS_PER_PASS):
        _recount(docs, part).write.mode("append").parquet(folder)
    counts = spark.read.schema(COUNTS).parquet(folder)

    vocabulary = shards.select("lang", "shard", F.posexplode("terms").alias("slot", "term"))
    n_terms = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = Window.partitionBy("lang")
    groups = (
        docs.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(n_terms, "lang", "left")
        .fillna(0, ["total", "n_terms"])
        .withColumn("n_sources", F.count("*").over(by_lang))
        .withColumn("lang_total", F.sum("total").over(by_lang))
        .withColumn("unused", F.when(F.col("n_terms") > 0, _share(F.lit(0), F.col("total"), F.col("n_terms"))).otherwise(0))
        .checkpoint()
    )
    of_lang = counts.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("lang_n"))
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("n_terms")))
    typical = (
        shares.join(of_lang, ["lang", "shard", "slot"])
        .withColumn("value", F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")))
        .where("value > 0")
        .join(vocabulary, ["lang", "shard", "slot"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    )
    pairs = _pair_distances(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(typical).where(F.col("rank") <= top_terms))
