"""Rank documents for text queries, reading impact-sorted term lists without random access (NRA).

A first pass over the documents counts how many hold each query term.  A second one
searches them in shards: every Arrow batch becomes a small inverted index whose lists
start with the documents that a term lifts most.  The lists of a query are read side by
side from the top.  What has been read of a document gives its lowest possible score;
the next unread entry of each other list limits what it can still gain.  Reading ends
once every document that can reach the best ``k`` has one exact score, so members, ties
and scores are final.  A task carries its best scores from shard to shard as the bar
for the next one and returns ``k`` rows per query, whatever the number of documents.

Queries are searched in groups of bounded size, each in passes of its own.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recobro.sources.storage import work_root

#: Letters and digits, in UTF-8 with A-Z in lower case; every character beyond ASCII belongs to a term.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: A group of queries is searched once its texts reach this size.
GROUP_BYTES = 4 << 20
#: Entries read from each list in the first round; every further round reads four times as deep.
FIRST_READ = 64
#: Partial rankings of one query are merged in this many parts before the last merge.
MERGE_PARTS = 32


def terms(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode("utf-8", "replace").lower())


@dataclass(frozen=True)
class Queries:
    """Queries by number as (term number, repeats); ``vocabulary`` numbers their terms."""

    ids: list[int | None]
    terms: list[tuple[np.ndarray, np.ndarray]]
    vocabulary: dict[bytes, int]

    @classmethod
    def of(cls, items: list[tuple[int | None, str | None]]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        counted = []
        for _, text in items:
            counts = Counter(terms(text))
            numbers = [vocabulary.setdefault(term, len(vocabulary)) for term in counts]
            counted.append((np.array(numbers, np.int64), np.array(list(counts.values()), np.int64)))
        return cls([item_id for item_id, _ in items], counted, vocabulary)


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, their terms with repeats, and the weight of each query term."""

    n_docs: int
    n_terms: int
    weights: np.ndarray

    def half_length(self, length: int) -> int:
        """The document length that slows the gain from repeated terms, relative to the mean (100)."""
        return 100 - 75 + 75 * length * self.n_docs // self.n_terms


def collection_statistics(docs: DataFrame, queries: Queries) -> Statistics:
    shared = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        found, n_docs, n_terms = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"].to_pylist():
                words = terms(text)
                n_docs, n_terms = n_docs + bool(words), n_terms + len(words)
                found.update(vocabulary.keys() & set(words))
        rows = {-1: n_docs, -2: n_terms} | {vocabulary[x]: n for x, n in found.items()}
        yield pa.RecordBatch.from_pydict({"term": pa.array(rows.keys(), pa.int64()), "n": pa.array(rows.values(), pa.int64())})

    totals = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    n_docs = totals.get(-1, 0)
    weights = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * totals.get(k, 0) + 1))) for k in range(len(queries.vocabulary))
    ]
    shared.destroy()
    return Statistics(n_docs, totals.get(-2, 0), np.array(weights, np.int64))


@dataclass(frozen=True)
class Shard:
    """An inverted index of some documents; each term's entries start with the greatest impact."""

    n_docs: int
    starts: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], vocabulary: dict[bytes, int], statistics: Statistics) -> Shard:
        n, entries = len(texts), [np.zeros(0, np.int64)]
        half = np.zeros(n, np.int64)
        for k, text in enumerate(texts):
            words = terms(text)
            if words:
                half[k] = statistics.half_length(len(words))
                found = np.array([vocabulary[x] for x in words if x in vocabulary], np.int64)
                entries.append(found * n + k)
        keys, times = np.unique(np.concatenate(entries), return_counts=True)
        term, doc = np.divmod(keys, max(n, 1))
        impact = 1_000_000_000 * times // (1000 * times + 8 * half[doc])
        order = np.lexsort((-impact, term))
        return cls(n, np.searchsorted(term, np.arange(len(vocabulary) + 1)), doc[order], impact[order])

    def best(self, numbers: np.ndarray, weights: np.ndarray, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best ``k`` with a score of at least ``bar``, and their exact scores.

        Scores stay far below 2**53, so sums of doubles are exact.
        """
        first, length = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        used = (length > 0) & (weights > 0)
        first, length, weights = first[used], length[used], weights[used]
        if not len(first):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = np.zeros(self.n_docs)
        read_docs, read_lists, done, depth = [], [], 0, FIRST_READ
        while True:
            sizes = np.clip(length, done, depth) - done
            lists = np.repeat(np.arange(len(first)), sizes)
            places = np.arange(len(lists)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[lists] + done
            low += np.bincount(self.docs[places], self.impacts[places] * weights[lists], self.n_docs)
            read_docs.append(self.docs[places])
            read_lists.append(lists)
            # No unread entry of a list adds more than the next one.
            more = length > depth
            next_gain = np.where(more, self.impacts[np.where(more, first + depth, 0)] * weights, 0)
            known = np.bincount(np.concatenate(read_docs), next_gain[np.concatenate(read_lists)], self.n_docs)
            high = low + next_gain.sum() - known
            kth = np.partition(low, -k)[-k] if self.n_docs >= k else 0
            able = np.flatnonzero(high >= max(kth, bar, 1))
            if (high[able] == low[able]).all():
                return able, low[able].astype(np.int64)
            done, depth = depth, 4 * depth


def _order(found: tuple[int, int | None]) -> tuple:
    score, doc_id = found
    return -score, doc_id is None, doc_id or 0


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Each task's best ``k`` documents of every query: ``item``, ``doc_id`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, collection_statistics(docs, queries)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, statistics = shared.value
        best: list[list[tuple[int, int | None]]] = [[] for _ in queries.ids]
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            shard = Shard.of(batch["text"].to_pylist(), queries.vocabulary, statistics)
            for item, (numbers, times) in enumerate(queries.terms):
                bar = best[item][-1][0] if len(best[item]) == k else 0
                found, scores = shard.best(numbers, statistics.weights[numbers] * times, k, bar)
                if len(found):
                    new = [(score, doc_ids[doc]) for doc, score in zip(found.tolist(), scores.tolist())]
                    best[item] = sorted(best[item] + new, key=_order)[:k]
        rows = [(item, doc_id, score) for item, found in enumerate(best) for score, doc_id in found]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["item", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, "item long, doc_id long, score long")


def _query_groups(items: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    group, size = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        group.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by
    ascending ``doc_id``, NULL last.  A document scores for each query term it holds: more
    for rare terms, for repeats and for short documents.  Only scores above 0 count, so
    NULL texts and texts without terms never appear, and queries without terms get no row.
    Repeated rows of ``docs`` rank side by side.  Equal rows of ``items`` are one query;
    different texts under one ``item_id`` compete for one ranking.
    """
    spark = docs.sparkSession
    found, schema = work_root(spark, "rankings"), "item_id long, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(found)
    for group in _query_groups(items):
        queries = Queries.of(group)
        numbered = spark.createDataFrame(list(enumerate(queries.ids)), "item long, item_id long")
        _search(docs, queries, k).join(F.broadcast(numbered), "item").drop("item").write.mode("append").parquet(found)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id", "score"), F.lit(MERGE_PARTS))
    return (
        spark.read.schema(schema).parquet(found)
        .withColumn("part", part)
        .withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order)))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )
