import math
import re
from collections import Counter

import numpy as np
import pytest

from recobro.llm import text_search
from recobro.llm.text_search import rank_documents
from tests.llm.text_samples import words

DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string"


def split(text):
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, k):
    """Score every document for every item."""
    held = [(doc_id, Counter(split(text))) for doc_id, text, _ in docs]
    n_docs = sum(bool(x) for _, x in held)
    n_terms = sum(sum(x.values()) for _, x in held)
    df = Counter(term for _, x in held for term in x)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, found in held:
            length = 25 + 75 * sum(found.values()) * n_docs // n_terms
            gain = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (
                10**9 * found[t] // (1000 * found[t] + 8 * length)
            )
            scored.append((-sum(gain(t) for t in split(text) if found[t]), doc_id))
        best = sorted(x for x in scored if x[0] < 0)[:k]
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(out)


@pytest.fixture
def texts():
    docs = [(k, " ".join(words(k, 5 + 7 * (k % 13))), None) for k in range(300)]
    docs += [(400 + k, docs[7][1].upper(), "x") for k in range(30)]  # copies, so many equal scores
    docs += [(500, None, "x"), (501, "", "x"), (502, "... --", "x"), (503, "Ñandú día-día 42 ñandú", "x"), (504, "ka " * 50_000 + "zor", "x")]
    items = [(k, " ".join(words(1000 + k, 3 + k % 9))) for k in range(40)]
    items += [(50, docs[7][1]), (51, None), (52, ""), (53, "ñandú DÍA día 42"), (54, "unheard of"), (55, "ka"), (None, "zorpex")]
    return docs, items


@pytest.mark.parametrize("first_read", [1, 64])
def test_equals_scoring_every_document(spark, texts, monkeypatch, first_read):
    monkeypatch.setattr(text_search, "FIRST_READ", first_read)
    monkeypatch.setattr(text_search, "GROUP_BYTES", 900)  # several groups of items
    docs, items = texts
    got = rank_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), k=10)
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    expected = brute_force(docs, items[:-1], 10) + [(None, *x[1:]) for x in brute_force(docs, [(0, "zorpex")], 10)]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected, key=key)


def test_shard_below_the_bar_gives_nothing(texts):
    docs, _ = texts
    queries = text_search.Queries.of([(1, "zorpex ka")])
    statistics = text_search.Statistics(300, 9000, np.array([4000, 1]))
    shard = text_search.Shard.of([x for _, x, _ in docs], queries.vocabulary, statistics)
    numbers, times = queries.terms[0]
    found, scores = shard.best(numbers, statistics.weights * times, k=3, bar=0)
    assert len(found) >= 3
    again, _ = shard.best(numbers, statistics.weights * times, k=3, bar=int(scores.max()) + 1)
    assert not len(again)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "ka lo", "x"), (1, "ka lo", "x"), (1, "ka lo", "x"), (2, "mi", "x")], DOCS)
    items = spark.createDataFrame([(1, "lo")], ITEMS)
    assert [tuple(x)[1:3] for x in rank_documents(docs, items).orderBy("rank").collect()] == [(1, 1), (2, 1), (3, None)]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
