import pytest

from recobro.llm.mixing import mix_sources, source_targets
from tests.llm.text_samples import words

SCHEMA = "doc_id long, text string, source string, target string"


def fill(sizes: dict, weights: dict, budget: float) -> dict:
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    target, open_ = {}, dict(sizes)
    while open_:
        level = (budget - sum(target.values())) / sum(weights[s] for s in open_)
        above = [s for s in open_ if level * weights[s] > 2 * sizes[s]]
        if not above:
            return target | {s: level * weights[s] for s in open_}
        for s in above:
            target[s] = 2.0 * sizes[s]
            del open_[s]
    return target


def test_targets_equal_step_by_step_filling(spark):
    sizes = {"a": 10, "b": 4000, "c": 300, "d": 900, "e": 5, None: 70}
    weights = dict(zip(sizes, [5, 2, 1, 5, 2, 1]))
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, [5.0, 2.0, 1.0], 1.5, 2.0).collect()}
    assert got == pytest.approx(fill(sizes, weights, 1.5 * sum(sizes.values())))


def test_words_taken_come_near_the_targets(spark):
    rows = [(k, " ".join(words(k, 5 + k % 40)), ("a", "b", "c", None)[k % 7 % 4], "x") for k in range(1200)]
    rows += [(2000, None, "a", None), (2001, "", None, None), (None, "no id", "b", None), (3, rows[3][1], rows[3][2], "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs, [5.0, 2.0, 1.0]).collect()
    assert len(got) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sum(len((r.text or "").split()) for r in own)}
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=45)
    assert all(r.taken == r.copies * r.size <= 2 * r.size for r in got)
    again = mix_sources(docs.repartition(5), [5.0, 2.0, 1.0]).collect()
    key = lambda r: (str(r.doc_id), r.copies)
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), [1.0]).count() == 0
