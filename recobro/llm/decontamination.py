"""Find benchmark items in documents, with a few words changed, added or left out.

Both an item and a window of a document are embedded by random walks: a walk reads a
word, writes it down and moves on or stays, as a random bit for this step and word says.
After an edit two walks soon fall into step again, so a small edit distance becomes a
small Hamming distance.  Bit-sampling hash tables over the embeddings then find similar
pairs with the wanted recall, and the exact edit distance decides.

Windows are as long as the item.  They are placed where a word sequence of the item
occurs, as every passage within the allowed distance keeps one unchanged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recobro.llm.repeats import ranges
from recobro.llm.text_arrays import mix, shingle_hashes, span_hashes, word_spans

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LONGEST_SEED = 4
#: Independent walks, and sampled positions in each hash table.
WALKS = 4
SAMPLED = 3
#: Share of positions in which the embeddings of a passage within the allowed distance may differ.
EMBEDDED_DISTANCE = 0.6
#: Items are searched for in groups of this size, so what each task holds is bounded.
ITEMS_PER_PASS = 20_000
WORDS_PER_STEP = 1 << 20


def text_words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, in lower case and without punctuation."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    return span_hashes(data, *word_spans(data, SEPARATORS))


def seed_length(n_words: int, edits: int) -> int:
    """Words in a row that must be unchanged in a passage of ``n_words`` with so many edits."""
    return max(1, min(LONGEST_SEED, -(-(n_words - edits) // (edits + 1))))


def embed(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, walk: int) -> np.ndarray:
    """Random-walk embeddings, 3 positions per word, of the windows of ``words``; 0 after a window's end."""
    at = np.zeros(len(starts), np.int64)
    out = np.zeros((len(starts), 3 * int(lengths.max(initial=0))), np.uint64)
    for step in range(out.shape[1]):
        read = words[np.minimum(starts + at, len(words) - 1)]
        read = np.where(at < lengths, read, np.uint64(0))
        out[:, step] = read
        at += (mix(read + np.uint64((step + 1) * 0x9E3779B1 + walk)) & np.uint64(1)).astype(np.int64)
    return out


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``text``."""
    row = np.zeros(len(text) + 1, np.int64)  # the stretch may start anywhere
    steps = np.arange(len(text) + 1)
    for k, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[k], best]) - steps) + steps
    return int(row.min())


@dataclass(frozen=True)
class ItemIndex:
    """Benchmark items with their seeds (by length) and sampled embeddings."""

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    embeddings: np.ndarray
    samples: np.ndarray

    @classmethod
    def build(cls, ids: list, texts: list[str | None], similarity: float, recall: float) -> ItemIndex:
        items = [text_words(x) for x in texts]
        lengths = np.array([len(x) for x in items], np.int64)
        words, starts = np.concatenate(items), np.cumsum(lengths) - lengths
        edits = np.floor(lengths * (1 - similarity) + 1e-9).astype(np.int64)
        seeds: dict[int, list] = {}
        for k, own in enumerate(items):
            size = seed_length(len(own), int(edits[k]))
            found = shingle_hashes(own, size)
            seeds.setdefault(size, []).append((found, np.full(len(found), k), np.arange(len(found))))
        table = {}
        for size, found in seeds.items():
            hashes, item, offset = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(hashes, kind="stable")
            table[size] = hashes[order], item[order], offset[order]
        tables = math.ceil(math.log(1 - recall) / math.log(1 - (1 - EMBEDDED_DISTANCE) ** SAMPLED))
        samples = np.random.default_rng(3).random((WALKS, -(-tables // WALKS), SAMPLED))
        embeddings = np.stack([embed(words, starts, lengths, w) for w in range(WALKS)])
        return cls(np.array(ids), words, starts, lengths, edits, table, embeddings, samples)

    def windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and start of each window of ``words`` in which a seed of the item stands in its place."""
        found = []
        for size, (hashes, item, offset) in self.seeds.items():
            if len(words) < size:
                continue
            own = shingle_hashes(words, size)
            first = np.searchsorted(hashes, own)
            hit = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == own)
            times = np.searchsorted(hashes, own[hit], "right") - first[hit]
            entry = ranges(first[hit], times)
            found.append(np.stack([item[entry], np.repeat(hit, times) - offset[entry]]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pairs[0], pairs[1]

    def collide(self, words: np.ndarray, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether a window shares a bucket with its item in any of the hash tables."""
        lengths, hit = self.lengths[item], np.zeros(len(item), bool)
        for walk, tables in enumerate(self.samples):
            own = embed(words, start, lengths, walk)
            for sample in tables:
                at = (sample[None, :] * 3 * lengths[:, None]).astype(np.int64)
                rows = np.arange(len(item))[:, None]
                hit |= (own[rows, at] == self.embeddings[walk][item[:, None], at]).all(axis=1)
        return hit


def contained_items(text: Column, items: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> Column:
    """Array of (``item_id``, ``edits``, ``n_words``), one for each of ``items`` that a text contains.

    An item (``item_id``, ``text``) is contained if at most ``1 - similarity`` of its words must
    be edited to find it in the text; case and punctuation do not matter.  ``edits`` is the
    smallest number.  NULL, empty and word-free texts contain nothing and are contained in
    nothing.  Repeated items are reported for each row.
    """
    rows = [(r["item_id"], r["text"]) for r in items.select("item_id", "text").toLocalIterator() if len(text_words(r["text"]))]
    groups = [rows[k : k + ITEMS_PER_PASS] for k in range(0, len(rows), ITEMS_PER_PASS)]
    found = [_search(text, items.sparkSession.sparkContext.broadcast(ItemIndex.build(*zip(*x), similarity, recall))) for x in groups]
    none = F.array().cast("array<struct<item_id:bigint,edits:int,n_words:int>>")
    return F.concat(none, *[F.arrays_zip(*[x[c].alias(c) for c in ("item_id", "edits", "n_words")]) for x in found])


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``n_words`` for each item that a row of ``docs`` contains."""
    found = contained_items(F.col("text"), items, similarity, recall)
    return docs.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def _search(text: Column, shared: Broadcast) -> Column:
    @F.pandas_udf("item_id array<long>, edits array<int>, n_words array<int>")
    def search(texts: pd.Series) -> pd.DataFrame:
        index: ItemIndex = shared.value
        found: list[tuple] = []
        held, n_words = [], 0
        for row, one in enumerate(texts):
            words = text_words(one)
            item, start = index.windows(words)
            if len(item):
                held.append((row, words, item, start))
                n_words += len(words) + len(item)
            if n_words >= WORDS_PER_STEP:
                found += _matches(index, held)
                held, n_words = [], 0
        lists = [([], [], []) for _ in range(len(texts))]
        for row, *match in found + _matches(index, held):
            for values, value in zip(lists[row], match):
                values.append(value)
        return pd.DataFrame(lists, columns=["item_id", "edits", "n_words"])

    return search(text)


def _matches(index: ItemIndex, docs: list[tuple]) -> list[tuple]:
    """Row, item, edits and length of each item in ``docs`` (row, words, item and start of each window)."""
    gap = np.zeros(int(index.lengths.max()), np.uint64)
    found = []
    if docs:
        words = np.concatenate([x for _, own, _, _ in docs for x in (gap, own)] + [gap])
        ends = np.cumsum([len(gap) + len(own) for _, own, _, _ in docs])
        item = np.concatenate([x[2] for x in docs])
        begin = np.concatenate([end - len(own) + start for end, (_, own, _, start) in zip(ends, docs)])
        hit = np.split(index.collide(words, item, begin), np.cumsum([len(x[2]) for x in docs])[:-1])
        for (row, own, items, starts), near in zip(docs, hit):
            best: dict[int, int] = {}
            for i, start in zip(items[near].tolist(), starts[near].tolist()):
                if best.get(i) == 0:
                    continue
                wanted = index.words[index.starts[i] : index.starts[i] + index.lengths[i]]
                most = int(index.edits[i])
                edits = edit_distance(wanted, own[max(0, start - most) : start + len(wanted) + most])
                if edits <= most:
                    best[i] = min(edits, best.get(i, edits))
            found += [(row, index.ids[i], edits, int(index.lengths[i])) for i, edits in best.items()]
    return found
