"""Packing tokenised documents into training sequences of near-equal length.

A document is tokenised once and cut at every full window; full windows need no
padding. The remainders, cut again so that windows can be levelled, are packed
by multiway differencing: each starts as a
partial partition with one filled window, and the two partial partitions with
the largest imbalance are merged again and again, the fullest windows of one
with the emptiest of the other. The result has near-equal windows. Where one is
over capacity, the number of windows rises and the group is packed again.

Remainders are packed in groups of bounded size, dealt out by hash, so no group
grows with the input or with one long document. A null text is empty and yields
its end token alone. Rows that repeat a ``doc_id`` are packed like others. An
empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm.tables import read_table, stored
from sirenflow.llm.word_bpe import WordEncoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def piece_bounds(tokens: int, capacity: int, largest_part: int) -> Iterator[tuple[int, int]]:
    """Starts and ends of full windows, then of what is left in parts of at most ``largest_part``."""
    left = tokens - tokens % capacity
    yield from ((at, at + capacity) for at in range(0, left, capacity))
    yield from ((at, min(at + largest_part, tokens)) for at in range(left, tokens, largest_part))


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, largest_part: int, end_id: int,
                     with_ids: bool = False) -> DataFrame:
    """Each document's ids and end token, cut into pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                for start, stop in piece_bounds(len(ids) // 4, capacity, largest_part):
                    piece = ids[4 * start:4 * stop]
                    rows.append((doc_id, start, stop - start, zlib.crc32(piece), len(ids) // 4)
                                + ((piece,) if with_ids else ()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    types = [pa.int64()] * 5 + [pa.binary()] * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES + ", ids binary" * with_ids)


def differencing(lengths: list[int], windows: int) -> np.ndarray:
    """The window of each length, with near-equal window sums, by multiway differencing."""
    n = len(lengths)
    # A partial partition has its window sums in descending order, and a node for each filled window: an
    # item, or two nodes that were merged. Node 0 is an empty window.
    heap = []
    for i, length in enumerate(lengths):
        sums, nodes = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[0], nodes[0] = length, i + 1
        heap.append((-length if windows > 1 else 0, i, sums, nodes))
    heapq.heapify(heap)
    merges, nodes_made = [], n + 1
    for order in range(n, 2 * n - 1):
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, other_sums, other_nodes = heapq.heappop(heap)
        sums, other_nodes = sums + other_sums[::-1], other_nodes[::-1]
        both = np.flatnonzero((nodes > 0) & (other_nodes > 0))
        joined = nodes + other_nodes
        if len(both):
            joined[both] = np.arange(nodes_made, nodes_made + len(both))
            merges.append((joined[both], nodes[both], other_nodes[both]))
            nodes_made += len(both)
        by_sum = np.argsort(-sums)
        sums = sums[by_sum]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), order, sums, joined[by_sum]))
    window = np.zeros(nodes_made, np.int64)
    if heap:
        window[heap[0][3]] = np.arange(windows)
    for made, left, right in reversed(merges):
        window[left] = window[right] = window[made]
    return window[1:n + 1]


def packed_windows(lengths: list[int], capacity: int) -> np.ndarray:
    """As ``differencing``, with the fewest windows for which none is over capacity."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        placed = differencing(lengths, windows)
        if not lengths or np.bincount(placed, weights=lengths).max() <= capacity:
            return placed
        windows += 1


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, largest_part: int = 512, end_id: int = 1,
         group_size: int = 400, with_ids: bool = False) -> DataFrame:
    """One row per piece with its sequence and its offset there; with ``ids`` on request.

    ``largest_part`` bounds the pieces of remainders, and ``group_size`` is about how many are packed together.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer_file, capacity, largest_part, end_id, with_ids), "token-pieces")
    groups = max(1, pieces.filter(F.col("length") < capacity).count() // group_size)

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], kind="stable").reset_index(drop=True)
        full = rows["length"] == capacity
        window = np.zeros(len(rows), np.int64)
        window[~full] = packed_windows(rows["length"][~full].tolist(), capacity)
        window[full] = np.arange(full.sum()) + (window[~full].max() + 1 if (~full).any() else 0)
        rows["sequence_id"] = rows["part"] * 2**32 + window
        rows["offset"] = rows["length"].groupby(rows["sequence_id"]).cumsum() - rows["length"]
        return rows.drop(columns="part")

    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).alias("part")
    schema = PIECES + ", ids binary" * with_ids + ", sequence_id long, offset long"
    return pieces.select("*", part).groupBy("part").applyInPandas(place, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder packed into sequences of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), vocabulary)
