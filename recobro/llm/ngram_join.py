"""Link documents whose word n-gram sets have a high Jaccard similarity, by a grouped prefix join.

With the n-grams of every set in one common order, rarest first, two sets can only be
similar enough if their first few n-grams, the prefixes, share one.  Sets with the same
prefix and size form one group.  Groups without any n-gram in common with another are
done; the others are brought together in cells, expanded to their sets and verified
exactly.  N-grams that occur in one document only can never match, so a prefix keeps
just the others, and most documents need no join at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recobro.llm import blocks
from recobro.llm.cells import in_cells
from recobro.llm.text_arrays import LOWER, mix, shingle_hashes, span_hashes, word_spans
from recobro.operators.components import connected_components, linked_components
from recobro.sources.storage import work_root

#: Sets that meet in one task; a larger cluster is verified in cells of two such parts.
CELL_SETS = 256
MATRIX_COLUMNS = 8192


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct hashes of the text's n-grams of ``size`` words, ascending; A-Z count as a-z."""
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    return np.unique(shingle_hashes(span_hashes(data, *word_spans(data)), size))


def prefix_length(size: int, percent: int) -> int:
    """How many n-grams of a set must be looked at to meet every set of at least that similarity."""
    return size - -(-size * percent // 100) + 1


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Square matrix: whether 100 * intersection >= percent * union, for each two of ``sets``."""
    sizes = np.array([len(x) for x in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [start, start + MATRIX_COLUMNS])
        part = np.zeros((len(sets), min(MATRIX_COLUMNS, width - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common >= percent * union


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each node of a square link matrix, the first node of its component."""
    label = np.arange(len(linked))
    while True:
        lowest = np.where(linked, label[None, :], len(label)).min(axis=1)
        lowest = np.minimum(label, lowest)
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def _document_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per document: ``doc_id``, set size ``n``, set hash ``id`` and, where it may have partners, its set.

    ``prefix`` holds the prefix's n-grams that other documents have too, ``whole_prefix`` a
    hash of all of it; of equal sets in one block only the first carries its n-grams.
    """
    packed = blocks.pack(docs.select("doc_id", "text"), "text", work_root(docs.sparkSession, "ngram-blocks"))

    def block_values(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = [shingle_set(x, words) for x in rows["text"].to_pylist()]
        return np.unique(np.concatenate(sets), return_counts=True)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed_rows, counts in zip(batch["rows"], batch["counts"]):
                rows = blocks.unpack(packed_rows)
                sets = [shingle_set(x, words) for x in rows["text"].to_pylist()]
                counts = np.frombuffer(b"".join(counts if counts is not None else []), np.uint8)
                found = counts[np.unique(np.concatenate(sets), return_inverse=True)[1]]
                end, seen, out = 0, set(), []
                for doc_id, own in zip(rows["doc_id"].to_pylist(), sets):
                    n, end = len(own), end + len(own)
                    id_ = int(mix(mix(own).sum(keepdims=True) + np.uint64(n))[0].view(np.int64)) if n else None
                    prefix = whole_prefix = None
                    if n and id_ not in seen:
                        seen.add(id_)
                        frequency = found[end - n : end]
                        first = np.lexsort((own, frequency))[: prefix_length(n, percent)]
                        common = own[first[frequency[first] > 1]]
                        if len(common):
                            prefix = common.view(np.int64)
                            whole_prefix = int(mix(own[first]).sum().view(np.int64))
                    out.append((doc_id, n, id_, prefix, whole_prefix, None if prefix is None else own.tobytes()))
                yield pd.DataFrame(out, columns=["doc_id", "n", "id", "prefix", "whole_prefix", "grams"]).astype(
                    {"doc_id": "Int64", "id": "Int64", "whole_prefix": "Int64"}
                )

    return packed.join(blocks.document_counts(packed, block_values), "block", "left").mapInPandas(
        describe, "doc_id long, n long, id long, prefix array<long>, whole_prefix long, grams binary"
    )


def _verified_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all similar sets into the right components."""
    groups = sets.groupBy("whole_prefix", "n").agg(F.min("id").alias("group"), F.first("prefix").alias("prefix"))
    postings = groups.select("group", F.explode("prefix").alias("gram"))
    clusters = connected_components(postings, "group", "gram").withColumnRenamed("component", "cluster")
    members = sets.join(groups.drop("prefix"), ["whole_prefix", "n"]).join(clusters, "group").select("cluster", "id")
    # The n-grams outweigh all else, so they join when the cells are known.
    cells = sets.select("id", "grams").join(in_cells(members, ["cluster"], "id", CELL_SETS), "id")

    def verify(cell: pd.DataFrame) -> pd.DataFrame:
        ids = cell["id"].to_numpy()
        linked = similar_pairs([np.frombuffer(x, np.uint64) for x in cell["grams"]], percent)
        first = spanning_links(linked)
        joined = first != np.arange(len(first))
        return pd.DataFrame({"a": ids[joined], "b": ids[first[joined]]})

    return cells.groupBy("cluster", "low", "high").applyInPandas(verify, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if 100 * intersection >= ``percent`` * union of their sets of
    ``words``-word n-grams; a shorter text is one n-gram.  ``component_id`` is the smallest
    ``doc_id`` that links lead to.  NULL and empty texts have no n-gram and stand alone.
    Equal texts are always linked; rows with a NULL ``doc_id`` are compared, but never name a component.
    """
    documents = _document_sets(docs, words, percent).checkpoint()
    sets = (
        documents.where("grams is not null")
        .groupBy("id")
        .agg(*[F.first(c).alias(c) for c in ("n", "prefix", "whole_prefix", "grams")])
    )
    components = linked_components(_verified_links(sets, percent)).withColumnRenamed("node", "id")
    smallest = documents.where("n > 0").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
    named = smallest.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.select("id", "component").join(names, "component").select("id", "component_id").checkpoint()
    return documents.join(by_set, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
