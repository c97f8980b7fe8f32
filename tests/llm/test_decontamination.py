from recobro.llm.decontamination import find_items
from tests.llm.text_samples import words


def distance(item: list, text: list) -> int:
    """Fewest word edits between the item and any stretch of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        new = [k]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def test_equals_brute_force(spark):
    items = [(k, " ".join(words(k, 12 + k))) for k in range(12)]
    docs = []
    for k in range(72):
        passage = words(k % 12, 12 + k % 12)
        for edit in range(k // 12):
            at = (7 * edit + k) % len(passage)
            if edit % 3 == 0:
                passage[at] = "changed"
            elif edit % 3 == 1:
                passage.insert(at, "added")
            else:
                del passage[at]
        docs.append((k, ", ".join([*words(500 + k, 30), *passage, *words(900 + k, 20)]).title()))
    expected = {}
    for i, text in docs:
        for j, item in items:
            edits = distance(item.split(), text.lower().replace(",", "").split())
            if edits <= 0.2 * len(item.split()) + 1e-9:
                expected[i, j] = edits
    rows = [*docs, (100, None), (101, ""), (102, "?!")]
    odd_items = [*items, (50, None), (51, ""), (52, "...")]
    got = find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(odd_items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r.edits for r in got.collect()}
    assert set(found) <= set(expected) and len(found) >= 0.97 * len(expected) and len(expected) > 30
    assert all(found.get(k) == 0 for k, edits in expected.items() if edits == 0)


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert find_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
