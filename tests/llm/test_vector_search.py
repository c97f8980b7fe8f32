import numpy as np
import pytest
from pyspark.sql import functions as F

from recobro.llm import vector_search
from recobro.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, asks, k):
    """Neighbours of each query by exact inner products, ties by id."""
    sound = {i: np.array(v, np.float64) for i, v, _ in rows}
    out = {}
    for query in filter(asks, sound):
        scored = [(-float(sound[query] @ v), i) for i, v in sound.items() if i != query and len(v) == len(sound[query])]
        out[query] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


def found(spark, rows, k):
    got = {}
    for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


@pytest.mark.parametrize("directions", [0, 8, 48])
def test_recall_against_brute_force(spark, monkeypatch, directions):
    """Vectors without structure, in few directions, and in clusters of different lengths."""
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 200)
    monkeypatch.setattr(vector_search, "CELL_VECTORS", 150)
    monkeypatch.setattr(vector_search, "CELL_QUERIES", 40)
    draw = np.random.default_rng(3)
    points = draw.normal(size=(2000, 48))
    if directions:
        points = draw.normal(size=(2000, directions)) @ draw.normal(size=(directions, 48)) + 0.1 * points
        points *= draw.uniform(0.5, 2, size=(2000, 1))
    rows = [(k, x.tolist(), None) for k, x in enumerate(points.astype(np.float32))]
    got, expected = found(spark, rows, 10), brute_force(rows, lambda i: i % 5 == 0, 10)
    assert set(got) == set(expected) and all(len(x) == 10 for x in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected]
    assert np.mean(hits) >= 9.5
    exact = {i: np.array(v) for i, v, _ in rows}
    assert all(s == pytest.approx(exact[q] @ exact[i]) for q, near in got.items() for i, s in near)


def test_copies_ties_and_odd_rows(spark):
    draw = np.random.default_rng(8)
    rows = [(k, x.tolist(), "x") for k, x in enumerate(draw.integers(-2, 3, size=(60, 4)).astype(float)) if x.any()]
    rows += [(100 + k, [2.0, 2.0, -2.0, 2.0], None) for k in range(30)]
    rows += [(200, [1.0, 1.0], None), (205, [1.0, 2.0], None), (210, [3.0] * 7, None)]
    expected = brute_force(rows, lambda i: i % 5 == 0, 6)
    odd = [
        (300, None, "x"), (305, [0.0] * 4, "x"), (310, [None, 1.0, 1.0, 1.0], "x"), (315, [float("nan")] * 4, "x"),
        (320, [float("inf")] * 4, "x"), (None, [1.0] * 4, "x"), (325, [], "x"),
    ]
    got = found(spark, rows + rows[:20] + odd, 6)
    assert got == {q: near for q, near in expected.items() if near}


def test_no_usable_vector(spark):
    rows = spark.createDataFrame([(5, None, "x")], SCHEMA)
    assert nearest_vectors(rows, F.lit(True)).count() == 0
    assert nearest_vectors(rows.limit(0), F.lit(True)).count() == 0
