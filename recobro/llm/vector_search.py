"""Find the vectors with the largest inner products by randomly rotated one-bit codes.

Vectors are kept in lists around coarse centres.  What is left of a vector after
subtracting its centre is rotated at random and only the sign of each component is
stored, packed into bits, with two correction scalars.  From these codes a search
estimates inner products together with a bound on the error; only vectors whose bound
reaches the best exact values so far are read in full and ranked exactly.

How many lists a query has to visit is measured on a sample, against brute force, so
clustered vectors need few lists and shapeless ones need most of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recobro.llm.vector_dedup import k_means, nearest
from recobro.sources.storage import checkpoint_root

#: A list is meant to hold about this many vectors.
LIST_VECTORS = 8000
#: Vectors and queries of one list that meet in one task.
CELL_VECTORS, CELL_QUERIES = 8000, 1000
#: Shorter vectors get codes of this many bits all the same, which makes estimates more precise.
LEAST_BITS = 256
#: An estimate is trusted within this many standard deviations.
DEVIATIONS = 2.5
#: Share of the true neighbours within the sample that the visited lists must hold.
SAMPLE_RECALL = 0.98
SAMPLE_QUERIES = 500


@dataclass(frozen=True)
class Codebook:
    """Coarse centres (rows), how many lists a query visits, and a rotation into the space of the codes."""

    centres: np.ndarray
    visits: int
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, k: int, seed: int = 5) -> Codebook:
        draw = np.random.default_rng(seed)
        centres = k_means(sample, n_lists, seed)
        length = sample.shape[1]
        rotation = np.linalg.qr(draw.normal(size=(max(LEAST_BITS, -(-length // 8) * 8), length)))[0]
        queries = sample[draw.choice(len(sample), min(SAMPLE_QUERIES, len(sample)), replace=False)]
        products = queries @ sample.T
        closest = np.argpartition(-products, min(k, len(sample) - 1), axis=1)[:, : k + 1]
        # Place of each neighbour's list in the order in which its query visits lists.
        place = np.argsort(np.argsort(-(queries @ centres.T), axis=1), axis=1)
        places = np.take_along_axis(place, nearest(sample, centres)[closest], axis=1)
        return cls(centres, int(np.quantile(places, SAMPLE_RECALL, method="higher")) + 1, rotation)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """List, packed signs, correction factor and error factor of each vector."""
        home = nearest(vectors, self.centres)
        rest = vectors - self.centres[home]
        size = np.linalg.norm(rest, axis=1)
        turned = rest @ self.rotation.T
        bits = turned.shape[1]
        # Cosine between the rotated vector and its signs.
        match = np.abs(turned).sum(axis=1) / np.maximum(size * np.sqrt(bits), 1e-300)
        match = np.where(size > 0, match, 1.0)
        error = size * np.sqrt(np.maximum(1 - match**2, 0)) / (match * np.sqrt(bits - 1))
        return home, np.packbits(turned > 0, axis=1), size / (match * np.sqrt(bits)), error

    def estimate(self, queries: np.ndarray, home: int, codes: np.ndarray, factor: np.ndarray, error: np.ndarray) -> tuple:
        """Estimated inner product of each query (rows) with each coded vector, and the bound on its error."""
        signs = np.unpackbits(codes, axis=1) * 2.0 - 1
        estimate = (queries @ self.centres[home])[:, None] + (queries @ self.rotation.T @ signs.T) * factor
        return estimate, DEVIATIONS * np.linalg.norm(queries, axis=1)[:, None] * error + 1e-9 * np.abs(estimate)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _codebooks(vectors: DataFrame, k: int, fit_rows: int) -> dict[int, Codebook]:
    """One codebook for each vector length, fitted on about ``fit_rows`` vectors of that length."""
    books = {}
    for length, n in vectors.groupBy("length").count().collect():
        alike = vectors.where(F.col("length") == length)
        draw = F.pmod(F.xxhash64("embedding"), F.lit(1_000_003)) / 1_000_003
        sample = alike.where(draw < fit_rows / n).select("embedding").toPandas()["embedding"]
        if not len(sample):
            sample = alike.select("embedding").limit(fit_rows).toPandas()["embedding"]
        books[length] = Codebook.fit(_matrix(sample), max(1, min(n // LIST_VECTORS, len(sample) // 32)), k)
    return books


def _best(candidates: DataFrame, query: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each query, numbered by ``rank``."""
    return candidates.withColumn("rank", F.row_number().over(Window.partitionBy(query).orderBy(*order))).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, fit_rows: int = 20_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the exact inner product in double precision; equal scores rank
    by ascending ``vec_id``.  A row is never its own neighbour, but equal vectors under other
    ids are.  NULL ids and vectors, zero vectors and vectors with NULL or non-finite
    components take no part, nor do vectors of another length than the query's.  Repeated
    rows count once; of several vectors under one id, one is used.

    Codebooks are fitted on about ``fit_rows`` vectors of each length; all vectors are indexed.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    )
    # Copies are searched once: any number of them is one vector here and fans out at the end.
    distinct = (
        valid.groupBy("embedding")
        .agg(F.max("is_query").alias("asks"))
        .select(F.monotonically_increasing_id().alias("vector"), F.size("embedding").alias("length"), "embedding", "asks")
        .checkpoint()
    )
    members = (
        valid.join(distinct.select("embedding", "vector"), "embedding")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
        .checkpoint()
    )
    shared = spark.sparkContext.broadcast(_codebooks(distinct, k, fit_rows))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, alike in batch.groupby("length"):
                home, codes, factor, error = shared.value[length].encode(_matrix(alike["embedding"]))
                yield alike.assign(list=home, code=[x.tobytes() for x in codes], factor=factor, error=error).drop(columns="asks")

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, alike in batch.groupby("length"):
                book = shared.value[length]
                order = np.argsort(-(_matrix(alike["embedding"]) @ book.centres.T), axis=1)
                yield alike.assign(lists=list(order[:, : book.visits])).drop(columns="asks")

    kind = vectors.schema["embedding"].dataType.simpleString()
    base = f"vector long, length int, embedding {kind}"
    index = distinct.mapInPandas(encode, f"{base}, list int, code binary, factor double, error double").checkpoint()
    visits = distinct.where("asks").mapInPandas(visit, f"{base}, lists array<int>").withColumn("list", F.explode("lists")).drop("lists")

    # A list with many vectors or queries is divided, and each part of its vectors meets each part of its queries.
    place = ["length", "list"]
    parts = (
        index.groupBy(*place).agg(F.ceil(F.count("*") / CELL_VECTORS).cast("int").alias("vector_parts"))
        .join(visits.groupBy(*place).agg(F.ceil(F.count("*") / CELL_QUERIES).cast("int").alias("query_parts")), place)
        .checkpoint()
    )

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        # One row for each list, of which the sample bounds the number.
        return (
            rows.join(F.broadcast(parts), place)
            .withColumn(own, F.pmod(F.xxhash64("vector"), F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
            .drop("vector_parts", "query_parts")
        )

    def search(stored: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(stored) or not len(asking):
            return pd.DataFrame({"query": [], "vector": [], "score": []})
        book = shared.value[int(stored["length"].iloc[0])]
        whole, queries = _matrix(stored["embedding"]), _matrix(asking["embedding"])
        codes = np.frombuffer(b"".join(stored["code"]), np.uint8).reshape(len(stored), -1)
        estimate, slack = book.estimate(
            queries, int(stored["list"].iloc[0]), codes, stored["factor"].to_numpy(), stored["error"].to_numpy()
        )
        rows: list[np.ndarray] = []
        for query, guess, error in zip(queries, estimate, slack):
            # One more than k, as the query itself is among the vectors.
            first = np.argpartition(-guess, k)[: k + 1] if len(guess) > k + 1 else np.arange(len(guess))
            bar = (whole[first] @ query).min() if len(first) > k else -np.inf
            able = np.flatnonzero(guess + error >= bar)
            scores = np.einsum("ij,j->i", whole[able], query)
            if len(able) > k + 1:
                chosen = scores >= np.partition(scores, -k - 1)[-k - 1]
                able, scores = able[chosen], scores[chosen]
            rows.append((able, scores))
        return pd.DataFrame(
            {
                "query": np.repeat(asking["vector"].to_numpy(), [len(x) for x, _ in rows]),
                "vector": stored["vector"].to_numpy()[np.concatenate([x for x, _ in rows])],
                "score": np.concatenate([x for _, x in rows]),
            }
        )

    cell = [*place, "vector_part", "query_part"]
    found = (
        dealt(index, "vector_part", "query_part").groupBy(*cell)
        .cogroup(dealt(visits, "query_part", "vector_part").groupBy(*cell))
        .applyInPandas(search, "query long, vector long, score double")
    )
    # Vectors that tie for the last place all stay, as their ids decide.
    by_score = Window.partitionBy("query").orderBy(F.desc("score"))
    near = found.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= k + 1).drop("place")
    # Of equal vectors only the smallest ids can be among the nearest.
    named = _best(members.select("vector", "vec_id"), "vector", [F.asc("vec_id")], k + 1).drop("rank")
    order = [F.desc("score"), F.asc("vec_id")]
    answers = _best(near.join(named, "vector").drop("vector"), "query", order, k + 1).drop("rank").checkpoint()
    asked = members.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    return _best(asked.join(answers, "query").where("query_id != vec_id"), "query_id", order, k).select("query_id", "rank", "vec_id", "score")
