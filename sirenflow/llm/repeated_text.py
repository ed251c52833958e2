"""Removal of long passages that repeat across documents, by refined suffix buckets.

Suffixes are put into buckets by their first byte, and a bucket is refined with
the bucket identifiers of later offsets: two suffixes agree on 2n bytes when
their n-byte buckets agree at both offsets 0 and n. Identifiers of short buckets
are reused for longer ones in this way until they cover the whole match length.
Identifiers are 64-bit hashes, so tasks agree on them without exchanging ranks.

Documents stand on shelves, ranges of ``doc_id`` that a task can hold. Shelves
compare buckets in three steps. Each window of full length is filed under the least
short bucket inside it, so equal windows are always filed alike. Shelves first
exchange these few short buckets. Next come runs, neighbouring windows filed alike:
one that an earlier shelf has whole is repeated whole. Only the windows of the other
runs, at the edges of repeats, are compared one by one. A shelf sends a bucket once,
however many copies it holds, and gets back one flag for it. So no bucket gathers
more rows than there are shelves.

A null text is empty. Where documents repeat a passage, the one with the least
``doc_id`` keeps it; rows that share a ``doc_id`` don't count as repeats of each
other. Rows with a null ``doc_id`` are left as they are. An empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm.tables import read_table, whole_text

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, with evenly spread bits
PART_ID = np.uint32  # enough for short buckets: a false match only has more windows compared
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def joined_buckets(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Identifiers of the buckets in which both given ones agree."""
    mixed = (first ^ (first >> np.uint64(32))) * MIX + second
    return (mixed ^ (mixed >> np.uint64(29))) * MIX


def refined(buckets: np.ndarray, covered: int, length: int) -> np.ndarray:
    """Buckets of ``length`` bytes from those of ``covered`` bytes at the same and later offsets."""
    while covered < length:
        step = min(covered, length - covered)
        buckets, covered = joined_buckets(buckets[:-step], buckets[step:]), covered + step
    return buckets


def least_of_neighbours(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


class Shelf:
    """The windows of some documents, in runs that are filed under the same short bucket."""

    def __init__(self, texts: list[bytes], length: int):
        part = max(1, length // 2)
        self.length, self.part = length, part
        self.shorts, firsts, self.sizes = [], [], []
        for text in texts:
            if len(text) < length:
                self.shorts.append(None)
                self.sizes.append(0)
                continue
            short = refined((np.frombuffer(text, np.uint8) + np.uint64(1)) * MIX, 1, part)
            filed = least_of_neighbours(short, length - part + 1)
            starts = np.flatnonzero(np.concatenate([[True], filed[1:] != filed[:-1]]))
            self.shorts.append(short)
            self.sizes.append(len(filed))
            firsts.append((filed[starts] * MIX, np.diff(np.append(starts, len(filed))), np.full(len(starts), len(self.sizes) - 1)))
        self.filed, self.run_sizes, self.run_docs = (
            np.concatenate([np.zeros(0, kind), *column]) for kind, column in zip((np.uint64, np.int64, np.int64), zip(*firsts) if firsts else ((), (), ())))
        self.parts, self.part_of_run = np.unique(self.filed, return_inverse=True)

    def windows(self) -> np.ndarray:
        """The full bucket of every window, document after document."""
        return np.concatenate([np.zeros(0, np.uint64), *(refined(s, self.part, self.length) for s in self.shorts if s is not None)])

    def runs(self, windows: np.ndarray) -> np.ndarray:
        """One bucket for all windows of each run."""
        if not len(windows):
            return windows
        return joined_buckets(np.add.reduceat(windows, np.cumsum(self.run_sizes) - self.run_sizes), self.filed)

    def in_runs(self, runs: np.ndarray) -> np.ndarray:
        """Whether each window is in one of the flagged ``runs``."""
        return np.repeat(runs, self.run_sizes)


def _earlier_here(buckets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Whether a bucket also occurs at a lower rank; ``ranks`` ascend."""
    distinct, at = np.unique(buckets, return_inverse=True)
    first = np.zeros(len(distinct), np.int64)
    first[at[::-1]] = ranks[::-1]  # the first occurrence is written last
    return first[at] < ranks


def _dealt(shelf: int, buckets: np.ndarray, slots: int, kind: type = np.uint64) -> pa.Table:
    """Sorted ``buckets`` of a shelf, cut into one row for each slot, an equal range of identifiers.

    A narrower ``kind`` sends their low bits alone.
    """
    edges = np.searchsorted(buckets, np.arange(1, slots, dtype=np.uint64) * np.uint64((2**64 - 1) // slots))
    rows = [(slot, part.astype(kind).tobytes()) for slot, part in enumerate(np.split(buckets, edges)) if len(part)]
    return pa.table({"shelf": pa.array([shelf] * len(rows), pa.int32()), "slot": pa.array([s for s, _ in rows], pa.int32()),
                     "buckets": pa.array([b for _, b in rows], pa.binary())})


def _compared(asked: DataFrame, step: str) -> DataFrame:
    """For each shelf and slot, flags that tell which buckets an earlier shelf has, or any other one for ``parts``."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shelf")
        sent = [np.frombuffer(b, PART_ID if step == "parts" else np.uint64) for b in rows["buckets"].to_pylist()]
        buckets = np.concatenate(sent)
        order = np.argsort(buckets, kind="stable")
        equal = buckets[order][1:] == buckets[order][:-1]
        found = np.zeros(len(buckets), bool)
        found[order[1:]] = equal
        if step == "parts":
            found[order[:-1]] |= equal
        flags = [part.tobytes() for part in np.split(found, np.cumsum([len(s) for s in sent])[:-1])]
        return pa.table({"shelf": rows["shelf"], "slot": rows["slot"], "step": pa.array([step] * len(flags)),
                         "flags": pa.array(flags, pa.binary())})

    return asked.groupBy("slot").applyInArrow(compare, "shelf int, slot int, step string, flags binary")


def _flags(answers: pa.Table, step: str) -> np.ndarray:
    """The flags of one step in the order in which the shelf's buckets were sent."""
    rows = sorted((r["slot"], r["flags"]) for r in answers.to_pylist() if r["step"] == step)
    return np.frombuffer(b"".join(flags for _, flags in rows), bool)


def _runs_elsewhere(shelf: Shelf, runs: np.ndarray, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Runs that an earlier shelf has whole, and other runs of which another shelf may have windows."""
    shared = _flags(answers, "parts")[shelf.part_of_run]
    whole = np.zeros(len(runs), bool)
    whole[shared] = _flags(answers, "runs")[np.unique(runs[shared], return_inverse=True)[1]]
    return whole, shared & ~whole


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The maximal runs of bytes that windows at the sorted ``starts`` cover."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.concatenate([[0], breaks + 1])].tolist(), (starts[np.append(breaks, len(starts) - 1)] + length).tolist()))


def _on_shelves(docs: DataFrame, shelf_bytes: int) -> tuple[DataFrame, int]:
    """Columns shelf, doc_id and text as bytes, and the number of shelves."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shelves = size // shelf_bytes + 1
    cuts = docs.agg(F.percentile_approx("doc_id", [i / shelves for i in range(1, shelves)] or [0.5], 20 * shelves + 10_000)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def shelf(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64)).astype(np.int32))

    return docs.select(shelf("doc_id").alias("shelf"), "doc_id", F.encode("text", "UTF-8").alias("text")), shelves


def without_repeats(docs: DataFrame, length: int = 50, shelf_bytes: int = 4_000_000) -> DataFrame:
    """Columns doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    ``shelf_bytes`` is the mean size of the text that a task holds at once. It needs some 50 times as much memory.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    shelved, shelves = _on_shelves(texts.filter("doc_id is not null"), shelf_bytes)
    slots = shelves // 2 + 1
    asked = "shelf int, slot int, buckets binary"

    def ask_parts(rows: pa.Table) -> pa.Table:
        return _dealt(rows["shelf"][0].as_py(), Shelf(rows["text"].to_pylist(), length).parts, slots, PART_ID)

    def ask_runs(rows: pa.Table, answers: pa.Table) -> pa.Table:
        shelf = Shelf(rows["text"].to_pylist(), length)
        shared = _flags(answers, "parts")[shelf.part_of_run]
        return _dealt(rows["shelf"][0].as_py(), np.unique(shelf.runs(shelf.windows())[shared]), slots)

    def ask_windows(rows: pa.Table, answers: pa.Table) -> pa.Table:
        shelf = Shelf(rows["text"].to_pylist(), length)
        windows = shelf.windows()
        _, partly = _runs_elsewhere(shelf, shelf.runs(windows), answers)
        return _dealt(rows["shelf"][0].as_py(), np.unique(windows[shelf.in_runs(partly)]), slots)

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        all_texts, ids = rows["text"].to_pylist(), rows["doc_id"].to_numpy()
        shelf, ranks = Shelf(all_texts, length), np.unique(ids, return_inverse=True)[1]
        repeated = np.zeros(sum(shelf.sizes), bool)
        if len(repeated):
            windows, of_window = shelf.windows(), np.repeat(ranks, shelf.sizes)
            whole, partly = map(shelf.in_runs, _runs_elsewhere(shelf, shelf.runs(windows), answers))
            repeated[whole] = True
            repeated[partly] = _flags(answers, "windows")[np.unique(windows[partly], return_inverse=True)[1]]
            several = np.zeros(len(shelf.parts), bool)
            several[shelf.part_of_run[_earlier_here(shelf.filed, ranks[shelf.run_docs])]] = True
            here = shelf.in_runs(several[shelf.part_of_run])
            repeated[here] |= _earlier_here(windows[here], of_window[here])
        result = []
        for doc_id, text, marks in zip(ids.tolist(), all_texts, np.split(repeated, np.cumsum(shelf.sizes)[:-1])):
            spans = _spans(np.flatnonzero(marks), length)
            ends = [0] + [b for _, b in spans]
            kept = b"".join(text[a:b] for a, b in zip(ends, [a for a, _ in spans] + [len(text)]))
            result.append((doc_id, len(text), len(text) - len(kept), len(spans), kept))
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*result), kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    by_shelf = shelved.groupBy("shelf")
    parts = _compared(by_shelf.applyInArrow(ask_parts, asked), "parts")
    runs = _compared(by_shelf.cogroup(parts.groupBy("shelf")).applyInArrow(ask_runs, asked), "runs")
    answers = parts.unionByName(runs)
    windows = _compared(by_shelf.cogroup(answers.groupBy("shelf")).applyInArrow(ask_windows, asked), "windows")
    rest = by_shelf.cogroup(answers.unionByName(windows).groupBy("shelf")).applyInArrow(remove, RESULT)
    unnamed = texts.filter("doc_id is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.encode("text", "UTF-8").alias("kept"))
    return rest.unionByName(unnamed)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the folder without passages of 50 bytes that an earlier one has."""
    rest = without_repeats(read_table(spark, folder, "documents"), length=50)
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
