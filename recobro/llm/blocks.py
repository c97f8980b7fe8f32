"""Documents packed into blocks, and how many documents share a hashed value.

Some operators need to know for every n-gram of every document whether it occurs
elsewhere.  One row per n-gram would outweigh the texts many times.  Instead,
documents are packed into compressed blocks; a block sends the distinct hashes of its
documents as packed arrays, dealt by hash range, and gets one byte back for each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A block is closed when its texts reach this size; one longer document makes a block of its own.
BLOCK_BYTES = 2 << 20
#: Hash ranges per block: a range gathers about as many values as eight blocks hold.
RANGES_PER_BLOCK = 1 / 8


def pack(rows: DataFrame, text: str, folder: str) -> DataFrame:
    """Write ``rows`` as blocks to a new ``folder`` and return them as (``block``, ``rows``)."""

    def close(batches: list[pa.RecordBatch]) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for batch in batches:
                out.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, number = TaskContext.get().partitionId() << 32, 0
        held: list[pa.RecordBatch] = []
        size = 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": [first + number], "rows": [close(held)]})

        for batch in batches:
            lengths = pa.compute.fill_null(pa.compute.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
            ends, start = np.cumsum(lengths, dtype=np.int64), 0
            while start < len(ends):
                done = int(ends[start - 1]) if start else 0
                end = max(start + 1, int(np.searchsorted(ends, done + BLOCK_BYTES - size, "right")))
                end = min(end, len(ends))
                held.append(batch.slice(start, end - start))
                size += int(ends[end - 1]) - done
                start = end
                if size >= BLOCK_BYTES or start < len(ends):
                    yield block()
                    held, size, number = [], 0, number + 1
        if held:
            yield block()

    rows.mapInArrow(blocks, "block long, rows binary").write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def unpack(block: bytes) -> pa.Table:
    with pa.ipc.open_stream(block) as stream:
        return stream.read_all()


def _range_starts(values: np.ndarray, n: int) -> list[int]:
    """Where each of ``n`` equal hash ranges starts in the ascending ``values``, and their end."""
    bounds = np.array([k * 2**64 // n for k in range(n)], np.uint64)
    return [*np.searchsorted(values, bounds).tolist(), len(values)]


def document_counts(blocks: DataFrame, values_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``block`` and ``counts``: for each distinct value of the block, how many documents have it.

    ``values_of`` returns the block's distinct 64-bit hashes in ascending order and the
    number of its documents with each.  ``counts`` has one byte per value in the same
    order, with 255 for more.  Within a range, values are told apart by 32 further bits.
    A block without any value has no row.
    """
    n = max(1, math.ceil(blocks.count() * RANGES_PER_BLOCK))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, rows in zip(batch["block"], batch["rows"]):
                values, counts = values_of(unpack(rows))
                starts = _range_starts(values, n)
                low = (values * np.uint64(n) >> np.uint64(32)).astype(np.uint32)
                counts = np.minimum(counts, 255).astype(np.uint8)
                found = [k for k in range(n) if starts[k] < starts[k + 1]]
                yield pd.DataFrame(
                    {
                        "part": found,
                        "block": number,
                        "low": [low[starts[k] : starts[k + 1]].tobytes() for k in found],
                        "counts": [counts[starts[k] : starts[k + 1]].tobytes() for k in found],
                    }
                )

    def count(group: pd.DataFrame) -> pd.DataFrame:
        low = np.frombuffer(b"".join(group["low"]), np.uint32)
        counts = np.frombuffer(b"".join(group["counts"]), np.uint8)
        order = np.argsort(low, kind="stable")
        ordered = low[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        totals = np.minimum(np.add.reduceat(counts[order].astype(np.int64), starts), 255).astype(np.uint8)
        out = np.empty(len(low), np.uint8)
        out[order] = np.repeat(totals, np.diff(np.append(starts, len(low))))
        ends = np.cumsum([len(x) for x in group["counts"]])
        return pd.DataFrame(
            {
                "part": group["part"],
                "block": group["block"],
                "counts": [out[e - len(x) : e].tobytes() for e, x in zip(ends, group["counts"])],
            }
        )

    return (
        blocks.mapInPandas(send, "part int, block long, low binary, counts binary")
        .groupBy("part")
        .applyInPandas(count, "part int, block long, counts binary")
        .groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("part", "counts"))).alias("parts"))
        .select("block", F.col("parts.counts").alias("counts"))
    )
