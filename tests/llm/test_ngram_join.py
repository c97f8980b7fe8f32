import re
from itertools import combinations

import pytest

from recobro.llm.ngram_join import near_duplicates
from tests.llm.text_samples import smallest_linked, words


def shingles(text: str | None, size: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_equals_brute_force(spark, size, percent):
    docs = []
    for k in range(60):
        text = words(k // 6, 90)
        for change in range(k % 6):
            text[(change * 31 + k) % 90] = f"new{k}"
        docs.append((k, " ".join(text).upper() if k % 5 == 0 else "\n".join(text)))
    docs += [(100, "one two"), (101, "One  two "), (102, "one"), (103, ""), (104, None), (105, " \t "), (106, "É x y"), (107, "é x y")]
    sets = {i: shingles(text, size) for i, text in docs}
    links = [
        (a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert links
    expected = smallest_linked(list(sets), links)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(words(3, 20))
    rows = [(5, text, "x"), (5, text, "x"), (None, text, "y"), (4, text, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert len(got) == 4 and {r.component_id for r in got} == {4}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
