import re
from collections import Counter

import numpy as np
import pytest

from recobro.llm import source_audit
from recobro.llm.source_audit import PerfectHash, audit_sources, term_keys
from tests.llm.text_samples import words

SCHEMA = "text string, lang string, source string, term string, n long"


def brute_force(docs, min_docs, top):
    """The audit by counting everything in memory."""
    split = lambda x: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), x))
    docs = [tuple(x or "" for x in row[:3]) for row in docs]
    out = []
    for lang in {x[1] for x in docs}:
        own = [(split(text), source) for text, of, source in docs if of == lang]
        df = Counter(term for text, _ in own for term in set(text))
        kept = sorted(term for term, n in df.items() if n >= min_docs)
        counts = {source: Counter() for _, source in own}
        for text, source in own:
            counts[source].update(x for x in text if df[x] >= min_docs)
        total = {source: sum(x.values()) for source, x in counts.items()}
        whole = sum(counts.values(), Counter())
        share = lambda n, size: 1 + 10**9 * (n + 5) // (size + 5 * len(kept))
        for source, found in counts.items():
            pairs = [
                (-sum(abs(share(found[t], total[source]) - share(other[t], total[name])) for t in kept), name)
                for name, other in counts.items()
                if name != source
            ]
            typical = [(share(whole[t], sum(total.values())) - share(found[t], total[source]), t) for t in kept if found[t]]
            typical = sorted((x for x in typical if x[0] < 0), key=lambda x: (x[0], x[1].encode()))[:top]
            for part, rows in (("pair", sorted(pairs)), ("term", typical)):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(rows, 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_equals_counting_in_memory(spark, monkeypatch, small):
    if small:  # many shards, passes, hand-overs and ranges
        for name, value in (("SHARD_TERMS", 9), ("SHARDS_PER_PASS", 2), ("HELD_SLOTS", 20), ("MATRIX_CELLS", 12)):
            monkeypatch.setattr(source_audit, name, value)
    rows = [(" ".join(words(k, 4 + k % 40)[: 4 + k % 7 * 9]), "ab"[k % 3 == 0], f"s{k % 5}", None, k) for k in range(400)]
    rows += [("Ñu día DÍA ka-ka 7lo", "a", None, "x", 1)] * 12
    rows += [(None, "a", "empty", None, None), ("12 34", "b", "digits", None, 1), ("rare words", "c", "s1", None, 1), ("", "c", "s2", None, 1), (None, None, None, None, None)]
    rows += [("ka " * 60_000, "a", "long", None, 1)]
    got = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=10, top_terms=7)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, 7)


@pytest.mark.parametrize("n", [1, 2, 5, 4000])
def test_perfect_hash_numbers_its_keys_without_gaps(n):
    keys = term_keys([b"w%d" % k for k in range(n)])
    table = PerfectHash.of(keys)
    assert sorted(table.slots(keys)) == list(range(n))
    assert (table.slots(term_keys([b"x%d" % k for k in range(500)])) == -1).all()


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
