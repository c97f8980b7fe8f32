"""Remove long byte strings that an earlier document has already, found with enhanced suffix arrays.

A string of ``min_bytes`` bytes has an anchor: the short substring in it with the
smallest hash.  Equal strings have equal anchors, so the text around an anchor, its
fragment, only has to be compared with fragments of the same anchor.  Anchors that
occur in one document are dropped first; the other fragments are dealt out by anchor.

Each task sorts the suffixes of its fragments into a suffix array with the lengths of
common prefixes.  A stack scan of these lengths yields the tree of common-prefix
intervals.  An interval whose occurrences are preceded by different bytes cannot be
extended to the left and is a maximal repeat, with all of its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recobro.llm import blocks
from recobro.llm.text_arrays import mix, span_hashes, window_hashes, windows_min
from recobro.sources.storage import work_root

ANCHOR_BYTES = 20
#: Low bits of an anchor's sort key hold its position, so the leftmost of equal anchors wins.
POSITION_BITS = 31
#: Long texts are searched for anchors in pieces of this size.
PIECE_BYTES = 1 << 20
#: Fragments are compared in slices of about this size; equal anchors fall into the same slice.
SLICE_BYTES = 1 << 19
RESULT = ("kept", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def fragments(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and anchor hash of each fragment; every string of ``min_bytes`` lies whole in just one."""
    found = []
    low = np.uint64((1 << POSITION_BITS) - 1)
    for piece in range(0, len(data) - min_bytes + 1, PIECE_BYTES):
        part = data[piece : piece + PIECE_BYTES + min_bytes - 1]
        hashes = mix(window_hashes(part, ANCHOR_BYTES))
        keys = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (windows_min(keys, min_bytes - ANCHOR_BYTES + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        found.append((first + piece, last + piece + min_bytes, hashes[anchors[first]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def common_prefix_intervals(lcp: np.ndarray, min_length: int) -> np.ndarray:
    """Rows (length, first, last) of the interval tree of a suffix array, inner intervals first.

    ``lcp[i]`` is the length of the common prefix of suffixes ``i - 1`` and ``i``.
    """
    found, stack = [], []
    for i, length in enumerate([*lcp[1:].tolist(), -1], 1):
        left = i - 1
        while stack and stack[-1][0] > length:
            depth, left = stack.pop()
            found.append((depth, left, i - 1))
        if length >= min_length and (not stack or stack[-1][0] < length):
            stack.append((length, left))
    return np.array(found, np.int64).reshape(-1, 3)


def maximal_repeats(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, copied: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats of at least ``min_bytes`` among different fragments of ``data``.

    ``copied`` marks fragments that stand for several equal ones; each is a repeat by itself.
    Returns the length and number of occurrences of each repeat, and the fragment and
    position of each occurrence, repeat by repeat.
    """
    n_windows = ends - starts - min_bytes + 1
    window, owner = ranges(starts, n_windows), np.repeat(np.arange(len(starts)), n_windows)
    before = np.where(window == starts[owner], 256, data[window - 1].astype(np.int64))
    # Windows that occur once, or always after the same byte, start no maximal repeat.
    hashes = window_hashes(data, min_bytes)[window]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    group = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    size = np.diff(np.append(group, len(order)))
    highest = np.maximum.reduceat(before[order], group)
    starts_repeat = (size > 1) & ((highest == 256) | (highest != np.minimum.reduceat(before[order], group)))
    suffix = order[np.repeat(starts_repeat, size)]

    width = -(-int((ends - starts).max()) // 8) * 8
    length = ends[owner[suffix]] - window[suffix]
    text = np.append(data, np.zeros(width, np.uint8))[window[suffix][:, None] + np.arange(width)]
    text[np.arange(width) >= length[:, None]] = 0
    words = text.view(">u8")
    sort = np.lexsort((length, *words.T[::-1]))
    suffix, text, length = suffix[sort], text[sort], length[sort]
    differs = text[1:] != text[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    lcp = np.concatenate([[0], np.minimum(common, np.minimum(length[1:], length[:-1]))])[: len(suffix)]

    depth, first, last = common_prefix_intervals(lcp, min_bytes).T
    at_start = np.append(0, np.cumsum(before[suffix] == 256))
    changes = np.cumsum(np.diff(before[suffix], prepend=-1) != 0)
    left_diverse = (at_start[last + 1] > at_start[first]) | (changes[last] > changes[first]) if len(first) else first > 0
    depth, first, last = depth[left_diverse], first[left_diverse], last[left_diverse]
    occurrence = suffix[ranges(first, last - first + 1)]
    whole = np.flatnonzero(copied)
    return (
        np.concatenate([depth, (ends - starts)[whole]]),
        np.concatenate([last - first + 1, np.ones(len(whole), np.int64)]),
        np.concatenate([owner[occurrence], whole]),
        np.concatenate([window[occurrence], starts[whole]]),
    )


class _Block:
    """The fragments of a block's documents that may repeat, equal ones counted once."""

    def __init__(self, rows: pa.Table, counts: list[bytes] | None, min_bytes: int, n_parts: int) -> None:
        self.texts = [np.frombuffer((x or "").encode("utf-8", "replace"), np.uint8) for x in rows["text"].to_pylist()]
        ids = rows["doc_id"].to_pylist()
        self.ids = np.array([0 if x is None else x for x in ids], np.int64)
        known = [k for k, x in enumerate(ids) if x is not None]
        found = [(k, *fragments(self.texts[k], min_bytes)) for k in known]
        anchors = np.concatenate([x[3] for x in found] or [np.zeros(0, np.uint64)])
        self.doc = np.repeat(np.array([x[0] for x in found], np.int64), [len(x[3]) for x in found])
        self.start = np.concatenate([x[1] for x in found] or [self.doc])
        self.end = np.concatenate([x[2] for x in found] or [self.doc])
        self.anchors = anchors
        if counts is None:
            return
        per_value = np.frombuffer(b"".join(counts), np.uint8)
        shared = per_value[np.unique(anchors, return_inverse=True)[1]] > 1 if len(anchors) else np.zeros(0, bool)
        self.doc, self.start, self.end = self.doc[shared], self.start[shared], self.end[shared]
        anchors = anchors[shared]
        first = np.flatnonzero(np.diff(self.doc, prepend=-1))
        bounds = np.append(first, len(self.doc))
        hashes = [
            span_hashes(self.texts[self.doc[a]], self.start[a:b], self.end[a:b]) for a, b in zip(bounds[:-1], bounds[1:])
        ]
        hashes = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        part = (anchors >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)
        order = np.lexsort((hashes, part))
        new = np.diff(hashes[order].view(np.int64), prepend=0) != 0
        new[:1] = True
        self.kind = np.empty(len(order), np.int64)  # number of the distinct fragment
        self.kind[order] = np.cumsum(new) - 1
        self.sample = order[new]  # an occurrence of each distinct fragment
        self.part = part[self.sample].astype(np.int64)
        self.slot = anchors[self.sample].astype(np.uint8)

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors, and how many documents have each."""
        order = np.lexsort((self.doc, self.anchors))
        anchors, doc = self.anchors[order], self.doc[order]
        new = np.ones(len(order), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
        return np.unique(anchors[new], return_counts=True)


def _send(block: int, found: _Block) -> pd.DataFrame:
    """A row for each part that has fragments of this block."""
    ids = found.ids[found.doc]
    lowest = np.full(len(found.sample), np.iinfo(np.int64).max)
    np.minimum.at(lowest, found.kind, ids)
    highest = np.full(len(found.sample), np.iinfo(np.int64).min)
    np.maximum.at(highest, found.kind, ids)
    lengths = (found.end - found.start)[found.sample].astype(np.int32)
    rows = []
    bounds = np.append(np.flatnonzero(np.diff(found.part, prepend=-1)), len(found.part))
    for a, b in zip(bounds[:-1], bounds[1:]):
        text = b"".join(found.texts[found.doc[k]][found.start[k] : found.end[k]].tobytes() for k in found.sample[a:b])
        content = b"".join(x[a:b].tobytes() for x in (lowest, highest, lengths, found.slot)) + text
        rows.append((int(found.part[a]), block, int(a), int(b - a), len(content), pa.compress(content, "zstd", asbytes=True)))
    return pd.DataFrame(rows, columns=["part", "block", "first_kind", "n", "size", "fragments"])


def _received(group: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """``lowest``, ``highest``, ``lengths``, slots and text of all fragments that :func:`_send` packed."""
    columns = []
    for n, size, packed in zip(group["n"], group["size"], group["fragments"]):
        content, at, own = pa.decompress(packed, size, "zstd", asbytes=True), 0, []
        for kind in (np.int64, np.int64, np.int32, np.uint8):
            own.append(np.frombuffer(content, kind, n, at))
            at += own[-1].nbytes
        columns.append([*own, np.frombuffer(content, np.uint8, offset=at)])
    return tuple(np.concatenate(x) for x in zip(*columns))


def _earliest(group: pd.DataFrame, min_bytes: int) -> pd.DataFrame:
    """For each block's fragments, the repeats in them and the smallest document that has each."""
    lowest, highest, sizes, slots, data = _received(group)
    sizes = sizes.astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    n_slices = min(256, -(-len(data) // SLICE_BYTES))
    slice_of = slots.astype(np.int64) * n_slices >> 8
    found = []
    for own in (np.flatnonzero(slice_of == k) for k in range(n_slices)):
        if len(own):
            text = data[ranges(starts[own], sizes[own])]
            entry, *rest = _repeats_in(text, sizes[own], lowest[own], highest[own], min_bytes)
            found.append(np.stack([own[entry], *rest]))
    table = np.concatenate(found, axis=1)
    table = table[:, np.argsort(table[0], kind="stable")]
    rows, at = [], 0
    bounds = np.searchsorted(table[0], np.cumsum([0, *group["n"]]))
    for k, (block, first_kind, n) in enumerate(zip(group["block"], group["first_kind"], group["n"])):
        if bounds[k] < bounds[k + 1]:
            own = table[:, bounds[k] : bounds[k + 1]].copy()
            own[0] += first_kind - at
            rows.append((block, pa.compress(own.tobytes(), "zstd", asbytes=True), own.nbytes))
        at += n
    return pd.DataFrame(rows, columns=["block", "repeats", "size"])


def _repeats_in(
    data: np.ndarray, sizes: np.ndarray, lowest: np.ndarray, highest: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fragment, offset, length and smallest document of each repeat that an earlier document has.

    ``data`` holds fragments of the given ``sizes``, each found in documents from ``lowest`` to ``highest``.
    """
    ends = np.cumsum(sizes)
    _, sample, kind = np.unique(span_hashes(data, ends - sizes, ends), return_index=True, return_inverse=True)
    first_doc = np.full(len(sample), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, kind, lowest)
    last_doc = np.full(len(sample), np.iinfo(np.int64).min)
    np.maximum.at(last_doc, kind, highest)
    keep = ranges((ends - sizes)[sample], sizes[sample])
    own_ends = np.cumsum(sizes[sample])
    own_starts = own_ends - sizes[sample]
    length, count, fragment, position = maximal_repeats(data[keep], own_starts, own_ends, last_doc > first_doc, min_bytes)
    earliest = np.minimum.reduceat(first_doc[fragment], np.cumsum(count) - count) if len(count) else count
    length, earliest = np.repeat(length, count), np.repeat(earliest, count)
    useful = earliest < last_doc[fragment]
    length, earliest, fragment, position = length[useful], earliest[useful], fragment[useful], position[useful]
    order = np.argsort(fragment, kind="stable")
    begin = np.searchsorted(fragment[order], np.arange(len(sample) + 1))
    # Back from distinct fragments to those that were given.
    entry = np.repeat(np.arange(len(kind)), np.diff(begin)[kind])
    repeat = order[ranges(begin[kind], np.diff(begin)[kind])]
    useful = earliest[repeat] < highest[entry]
    entry, repeat = entry[useful], repeat[useful]
    return entry, position[repeat] - own_starts[fragment[repeat]], length[repeat], earliest[repeat]


def covered(found: _Block, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of each stretch that an earlier document has."""
    kind, offset, length, earliest = np.concatenate([*tables, np.zeros((4, 0), np.int64)], axis=1)
    order = np.argsort(kind, kind="stable")
    begin = np.searchsorted(kind[order], np.arange(len(found.sample) + 1))
    times = np.diff(begin)[found.kind]
    occurrence = np.repeat(np.arange(len(found.kind)), times)
    repeat = order[ranges(begin[found.kind], times)]
    later = earliest[repeat] < found.ids[found.doc[occurrence]]
    occurrence, repeat = occurrence[later], repeat[later]
    start = found.start[occurrence] + offset[repeat]
    return found.doc[occurrence], start, start + length[repeat]


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Every row of ``docs`` with ``kept``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Texts are read as UTF-8 bytes, NULL as empty.  A byte is removed if a string of
    ``min_bytes`` bytes covers it that also occurs in a document with a smaller ``doc_id``.
    ``n_spans`` counts the maximal removed stretches and ``kept_sha256`` is the digest of the
    other bytes; ``kept`` is their text, without characters that were cut in half.
    Rows with the same ``doc_id`` do not affect each other, and a NULL ``doc_id`` keeps all.
    Input columns with the name of a result column are replaced.
    """
    kept_columns = [c for c in docs.columns if c not in RESULT]
    packed = blocks.pack(docs.select(*[f"`{c}`" for c in kept_columns]), "text", work_root(docs.sparkSession, "repeat-blocks"))
    n_parts = max(1, packed.count())
    counts = blocks.document_counts(packed, lambda rows: _Block(rows, None, min_bytes, 1).anchor_counts()).checkpoint()
    # Only the counts are stored; both uses of this join read the same shuffled texts.
    counted = packed.join(counts, "block", "left")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows, counts in batch[["block", "rows", "counts"]].itertuples(index=False):
                yield _send(block, _Block(blocks.unpack(rows), counts if counts is not None else [], min_bytes, n_parts))

    repeats = (
        counted.mapInPandas(send, "part long, block long, first_kind long, n long, size long, fragments binary")
        .groupBy("part")
        .applyInPandas(lambda group: _earliest(group, min_bytes), "block long, repeats binary, size long")
        .groupBy("block")
        .agg(F.collect_list("repeats").alias("repeats"), F.collect_list("size").alias("sizes"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                packed_rows, counts, tables, sizes = (batch[c][k].as_py() for c in ("rows", "counts", "repeats", "sizes"))
                rows = blocks.unpack(packed_rows)
                found = _Block(rows, counts or [], min_bytes, n_parts)
                tables = [pa.decompress(x, n, "zstd") for x, n in zip(tables or [], sizes or [])]
                doc, start, end = covered(found, [np.frombuffer(x, np.int64).reshape(4, -1) for x in tables])
                order = np.argsort(doc, kind="stable")
                bounds = np.searchsorted(doc[order], np.arange(len(found.texts) + 1))
                owned = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                results = zip(*[_cut(text, start[own], end[own]) for text, own in zip(found.texts, owned)])
                for name, values in zip(RESULT, results):
                    rows = rows.append_column(name, pa.array(values))
                yield from rows.combine_chunks().to_batches(max_chunksize=1000)

    schema = StructType([docs.schema[c] for c in kept_columns])
    for name in RESULT:
        schema = schema.add(name, "string" if name.startswith("kept") else "long")
    return counted.join(repeats, "block", "left").select("rows", "counts", "repeats", "sizes").mapInArrow(cut, schema)


def _cut(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[str, int, int, int, str]:
    """The values of ``RESULT`` for a text without the given stretches."""
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    removed = np.cumsum(depth[:-1]) > 0
    kept = text[~removed].tobytes()
    n_spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
    return kept.decode("utf-8", "ignore"), len(text), int(removed.sum()), n_spans, hashlib.sha256(kept).hexdigest()
