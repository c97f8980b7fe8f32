"""Find near-duplicate vectors with an inverted index of product-quantised codes.

A bounded sample gives coarse centres and, for what is left after subtracting the
nearest centre, a codebook for each of several subspaces.  Every vector belongs to the
list of its nearest centre and probes all lists in which a similar vector may lie: one
list after another has its own limit, which follows from the directions in which the
sample's vectors differ from their centres.  In a list, inner products are
estimated from lookup tables and codes.  Each code's own error bounds the estimate, so
only pairs that can reach the threshold are left for the exact cosine.

Only vectors of the same length can be compared, so each length has an index of its own.
Lengths that would fill a single list need none: their vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recobro.llm.cells import in_cells
from recobro.operators.components import linked_components

SUBSPACES = 8
CODES = 64
#: Vectors that meet in one task.
CELL_VECTORS = 1500
#: A list is meant to hold about this many vectors.
LIST_VECTORS = 2000
MATRIX_PAIRS = 200_000
#: Similar vectors are taken to differ by up to this many standard deviations in any direction.
DEVIATIONS = 3.0


@dataclass(frozen=True)
class VectorIndex:
    """Coarse centres (rows) and a codebook for each subspace; ``edges`` bound the subspaces.

    ``spread`` tells for each two centres how far apart a pair of similar vectors can be in
    the direction from one to the other, as a share of their whole distance.
    """

    centres: np.ndarray
    spread: np.ndarray
    edges: list[int]
    codebooks: list[np.ndarray]

    def visits(self, units: np.ndarray, home: np.ndarray, cosine: float) -> np.ndarray:
        """Which lists (columns) may hold a vector that is at least that similar to a vector (row) of list ``home``."""
        near = units @ self.centres.T
        lead = near[np.arange(len(units)), home][:, None] - near
        return lead <= np.sqrt(2 - 2 * cosine) * self.spread[home] + 1e-9

    def code(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest list, codes and length of the quantisation error of unit vectors."""
        home = (vectors @ self.centres.T).argmax(axis=1)
        rest = vectors - self.centres[home]
        codes = np.empty((len(vectors), len(self.codebooks)), np.uint8)
        error = np.zeros(len(vectors))
        for k, (a, b, book) in enumerate(zip(self.edges, self.edges[1:], self.codebooks)):
            codes[:, k] = nearest(rest[:, a:b], book)
            error += ((rest[:, a:b] - book[codes[:, k]]) ** 2).sum(axis=1)
        return home, codes, np.sqrt(error)

    def estimate(self, queries: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Inner product of each query with each coded member of one list, from lookup tables."""
        total = np.repeat((queries @ self.centres[centre])[:, None], len(codes), axis=1)
        for k, (a, b, book) in enumerate(zip(self.edges, self.edges[1:], self.codebooks)):
            total += (queries[:, a:b] @ book.T)[:, codes[:, k]]
        return total


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres**2).sum(axis=1) / 2
    parts = np.array_split(points, -(-len(points) // 4096) or 1)
    return np.concatenate([(x @ centres.T - half).argmax(axis=1) for x in parts])


def k_means(points: np.ndarray, k: int, seed: int, steps: int = 10) -> np.ndarray:
    centres = points[np.random.default_rng(seed).choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(steps):
        own = nearest(points, centres)
        count = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        used = np.flatnonzero(count)
        centres[used] = np.add.reduceat(points[order], (np.cumsum(count) - count)[used]) / count[used, None]
    return centres


def fit(units: np.ndarray, n_lists: int, seed: int = 11) -> VectorIndex:
    """Learn an index from a sample of unit vectors."""
    centres = k_means(units, n_lists, seed)
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    rest = units - centres[(units @ centres.T).argmax(axis=1)]
    # Variance of what is left along the line between two centres; no difference exceeds the line's length.
    inner, turned = centres @ centres.T, rest @ centres.T
    variance = turned.T @ turned / max((rest**2).sum(), 1e-12)
    across = [np.sqrt(np.maximum(np.add.outer(np.diag(x), np.diag(x)) - 2 * x, 0)) for x in (inner, variance)]
    spread = np.minimum(across[0], DEVIATIONS * across[1])
    edges = np.linspace(0, units.shape[1], min(SUBSPACES, units.shape[1]) + 1).astype(int).tolist()
    return VectorIndex(centres, spread, edges, [k_means(rest[:, a:b], CODES, seed) for a, b in zip(edges, edges[1:])])


def _units(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def near_duplicates(vectors: DataFrame, cosine: float = 0.93, fit_rows: int = 20_000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Rows (``vec_id``, ``embedding``, ``label``) link if their labels are equal and their
    cosine is at least ``cosine``.  NULL labels or vectors, zero vectors and vectors with
    NULL or non-finite components link with nothing, nor do vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur.  Each index is
    fitted on about ``fit_rows`` vectors; all rows are searched.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", "label")
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.where(F.col("label").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
    distinct = (
        valid.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("length", F.size("embedding"))
        .checkpoint()
    )
    lengths = distinct.groupBy("length").agg(F.count("*").alias("n"))
    most = lengths.agg(F.max("n")).first()[0]
    if most is None:
        return rows.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    indexes = {}
    for length, n in lengths.where(F.col("n") >= min(most, 2 * LIST_VECTORS)).collect():
        alike = distinct.where(F.col("length") == length)
        chosen = F.pmod(F.xxhash64("id", "embedding"), F.lit(1_000_003)) < 1_000_003 * fit_rows / n
        sample = alike.where(chosen).select("embedding").toPandas()["embedding"]
        if not len(sample):
            sample = alike.select("embedding").limit(fit_rows).toPandas()["embedding"]
        indexes[length] = fit(_units(sample), max(1, min(n // LIST_VECTORS, len(sample) // 32)))
    shared = spark.sparkContext.broadcast(indexes)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, alike in batch.groupby("length"):
                alike = alike.copy()
                if length in shared.value:
                    index, units = shared.value[length], _units(alike["embedding"])
                    home = (units @ index.centres.T).argmax(axis=1)
                    # The list with the lower number visits the other one, so a pair meets once.
                    visits = index.visits(units, home, cosine) & (np.arange(len(index.centres)) >= home[:, None])
                    alike["home"], alike["list"] = home, [np.flatnonzero(x) for x in visits]
                else:
                    alike["home"], alike["list"] = 0, [[0]] * len(alike)
                yield alike

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        units, part = _units(cell["embedding"]), cell["part"].to_numpy()
        ids, copies = cell["id"].to_numpy(), cell["copies"].to_numpy()
        members = np.flatnonzero(cell["home"] == cell["list"])
        index = shared.value.get(int(cell["length"].iloc[0]))
        if index:
            _, codes, error = index.code(units[members])
            able = index.estimate(units, int(cell["list"].iloc[0]), codes) + error >= cosine - 1e-9
        else:
            able = units @ units[members].T >= cosine - 1e-9
        guest = np.ones(len(cell), bool)
        guest[members] = False
        within = cell["low"].iloc[0] == cell["high"].iloc[0]
        able &= (part[:, None] != part[members]) | within
        able &= guest[:, None] | (np.arange(len(cell))[:, None] < members)
        a, b = np.nonzero(able)
        b = members[b]
        linked = np.concatenate(
            [np.zeros(0, bool)]
            + [
                np.einsum("ij,ij->i", units[a[k : k + MATRIX_PAIRS]], units[b[k : k + MATRIX_PAIRS]]) >= cosine
                for k in range(0, len(a), MATRIX_PAIRS)
            ]
        )
        a, b = a[linked], b[linked]
        n_links = np.bincount(a, copies[b], len(cell)) + np.bincount(b, copies[a], len(cell))
        root = _first_linked(a, b, len(cell))
        used = n_links > 0
        return pd.DataFrame({"id": ids[used], "root": ids[root[used]], "n_links": n_links[used].astype(np.int64)})

    visits = distinct.mapInPandas(
        assign, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema) + ", home int, list array<int>"
    ).withColumn("list", F.explode("list"))
    found = (
        in_cells(visits.checkpoint(), ["label", "length", "list"], "id", CELL_VECTORS)
        .groupBy("label", "length", "list", "low", "high")
        .applyInPandas(link, "id long, root long, n_links long")
        .checkpoint()
    )
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = linked_components(found, "id", "root").withColumnRenamed("node", "id")
    groups = (
        distinct.join(counts, "id", "left")
        .join(components, "id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .checkpoint()
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _first_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the first node that links ``a``-``b`` lead to."""
    label = np.arange(n)
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
