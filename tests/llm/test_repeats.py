import hashlib

import numpy as np
import pytest

from recobro.llm.repeats import common_prefix_intervals, remove_repeats
from tests.llm.text_samples import words


def brute_force(docs: list[tuple], size: int) -> dict:
    """Every window looked up in every earlier document."""
    data = {i: (text or "").encode() for i, text in docs}
    windows = {i: {x[k : k + size] for k in range(len(x) - size + 1)} for i, x in data.items()}
    out = {}
    for i, text in data.items():
        earlier = set().union(*[windows[j] for j in data if j < i])
        removed = [False] * len(text)
        for k in range(len(text) - size + 1):
            if text[k : k + size] in earlier:
                removed[k : k + size] = [True] * size
        spans = sum(r and not before for r, before in zip(removed, [False, *removed]))
        kept = bytes(b for b, r in zip(text, removed) if not r)
        out[i] = (len(text), sum(removed), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_equals_brute_force(spark):
    passages = [" ".join(words(k, 14)) for k in range(6)]
    docs = [(k, " ".join([*words(100 + k, 15), passages[k % 6], *words(200 + k, 9), passages[k * 5 % 6][: 40 + k]])) for k in range(40)]
    docs += [(50, docs[3][1]), (51, docs[3][1] * 3), (52, "é" * 60), (53, "ñé" + "é" * 70), (54, ""), (55, None), (56, "a" * 49), (57, "a" * 200), (58, "a" * 50)]
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == brute_force(docs, 50)


def test_rows_with_equal_or_no_id_do_not_affect_each_other(spark):
    text = " ".join(words(1, 30))
    rows = [(1, text, 7), (1, text, 8), (None, text, 9), (2, text, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_removed long")).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in got) == [(0, False), (1, False), (1, False), (2, True)]


def test_empty_table(spark):
    got = remove_repeats(spark.createDataFrame([], "doc_id long, text string"))
    assert got.columns[:2] == ["doc_id", "text"] and got.count() == 0


@pytest.mark.parametrize("text", ["banana$", "mississippi$", "aaaaaa$"])
def test_interval_tree(text):
    """Each interval is the set of suffixes that share a prefix, and none longer."""
    suffixes = sorted(text[k:] for k in range(len(text)))
    common = lambda a, b: next(k for k in range(len(a) + 1) if a[: k + 1] != b[: k + 1] or k == len(a))
    lcp = np.array([0] + [common(a, b) for a, b in zip(suffixes, suffixes[1:])])
    found = {tuple(x) for x in common_prefix_intervals(lcp, 1).tolist()}
    expected = set()
    for size in range(1, len(text)):
        for prefix in {s[:size] for s in suffixes if len(s) >= size}:
            own = [k for k, s in enumerate(suffixes) if s.startswith(prefix)]
            if len(own) > 1:
                expected.add((min(lcp[own[0] + 1 : own[-1] + 1]), own[0], own[-1]))
    assert found == expected
