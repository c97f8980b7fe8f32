from itertools import combinations

import numpy as np
import pytest

from recobro.llm import vector_dedup
from recobro.llm.vector_dedup import near_duplicates
from tests.llm.text_samples import smallest_linked

SCHEMA = "vec_id long, embedding array<float>, label string"


def test_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(60, 32))
    points = (centres[np.arange(600) % 60] + draw.normal(scale=0.27, size=(600, 32))).astype(np.float32)
    rows = [(k, p.tolist(), "ab"[k % 120 // 60]) for k, p in enumerate(points)]
    rows += [(700, rows[0][1], "a"), (701, rows[0][1], "b"), (702, [2 * x for x in rows[0][1]], "a")]
    sound = {i: np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)) for i, v, _ in rows}
    label = {i: name for i, _, name in rows}
    links = [(a, b) for a, b in combinations(sound, 2) if label[a] == label[b] and sound[a] @ sound[b] >= 0.93]
    odd = [
        (800, None, "a"), (801, [0.0] * 32, "a"), (802, [None] + [1.0] * 31, "a"), (803, [float("nan")] * 32, "a"),
        (804, [float("inf")] * 32, "a"), (805, rows[0][1], None), (806, [1.0], "a"),
    ]
    n_links = {i: sum(i in pair for pair in links) for i in [*sound, *(x[0] for x in odd)]}
    component = smallest_linked(list(n_links), links)
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert len(links) > 300 and set(got) == set(n_links)
    found = sum(r.n_links for r in got.values())
    assert 0.99 * 2 * len(links) <= found <= 2 * len(links)
    assert all(r.n_links <= n_links[i] and r.kept == (i == r.component_id) for i, r in got.items())
    assert np.mean([r.component_id == component[i] for i, r in got.items()]) > 0.99
    assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in odd)


@pytest.mark.parametrize(("length", "directions"), [(64, 64), (64, 8), (384, 16), (768, 12), (1024, 8)])
def test_similar_vectors_meet_in_a_list(length, directions):
    """Vectors that use few of their directions, each with a made-up neighbour at a cosine of about 0.95."""
    draw = np.random.default_rng(6)
    base = np.linalg.qr(draw.normal(size=(length, directions)))[0].T
    points = draw.normal(size=(8000, directions))
    near = points + 0.33 * draw.normal(size=points.shape)
    units, others = (x @ base / np.linalg.norm(x, axis=1, keepdims=True) for x in (points, near))
    similar = (units * others).sum(axis=1) >= 0.93
    units, others = units[similar], others[similar]
    index = vector_dedup.fit(np.concatenate([units, others]), 20)
    homes = [(x @ index.centres.T).argmax(axis=1) for x in (units, others)]
    each = np.arange(len(units))
    # The vector of the list with the lower number does the visiting.
    meets = np.where(
        homes[0] <= homes[1],
        index.visits(units, homes[0], 0.93)[each, homes[1]],
        index.visits(others, homes[1], 0.93)[each, homes[0]],
    )
    assert len(each) > 3000 and meets.mean() > 0.98


def test_vectors_of_every_length_are_searched(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LIST_VECTORS", 50)  # several lists for the two longer tables, none for the last
    draw, rows = np.random.default_rng(5), []
    for n, length, label in ((150, 48, "a"), (100, 64, "b"), (10, 32, "a")):
        for point in draw.normal(size=(n, length)):
            for copy in (point, point + draw.normal(scale=0.01, size=length)):
                rows.append((len(rows), copy.tolist(), label))
    rows += [(len(rows), [1.0, 2.0], "b"), (len(rows) + 1, [1.0, 2.0], "b")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(k, 1, k - k % 2) for k in range(len(rows))]


def test_tables_without_usable_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    row = near_duplicates(spark.createDataFrame([(1, None, "a")], SCHEMA)).first()
    assert tuple(row) == (1, 0, 1, True)
