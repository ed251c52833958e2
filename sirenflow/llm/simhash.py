"""Near-duplicate documents by SimHash and ball hashing.

Every distinct fingerprint emits all variants of itself within half the allowed
distance. Two fingerprints within the distance then share a variant, so a
shuffle on variants brings them together without comparing pairs. Members of a
variant are linked to one of them, which keeps links linear in the members, and
each link is checked against the full distance.

For distance 3 the halves are 1 and 2. An odd distance lies between an odd and
an even number of set bits, so only even fingerprints flip two bits; and of
three differing bits two lie in the same half of the word, so only such pairs
are flipped. That leaves 1,057 variants of an even fingerprint and 65 of an odd
one, and misses no pair.

A null text is empty; texts without words have fingerprint zero and are linked
like any other. Rows with a null ``doc_id`` are fingerprinted and count for a
group only where it has no other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm.components import component_roots
from sirenflow.llm.tables import read_table, stored

SEED = 42
BIT_VALUES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0] + [e + 1 for e in ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle_words - 1:])]
                      or [digest(joined, SEED)], dtype="<u8")
    # How often each byte value occurs at each of the eight byte places gives the count of every bit.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BIT_VALUES
    bits = np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Columns doc_id and fingerprint (long), one row per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def flips(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit masks whose flips make the variants of even and of odd fingerprints."""
    one = [0] + [1 << i for i in range(64)]
    if max_distance not in (1, 2, 3):
        raise ValueError("max_distance must be 1, 2 or 3")
    two = [1 << i | 1 << j for i, j in combinations(range(64), 2) if (i < 32) == (j < 32)]
    even = one + two if max_distance == 3 else one
    return np.array(even, np.uint64), np.array(one, np.uint64)  # the second is how the first begins


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b), a > b, that join exactly the fingerprints connected within ``max_distance``."""
    even, odd = flips(max_distance)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            is_odd = np.bitwise_count(values) % 2 == 1
            for group, masks in ((values[is_odd], odd), (values[~is_odd], even)):
                for part in np.array_split(group, len(group) * len(masks) // 500_000 + 1):
                    made = (part[:, None] ^ masks).ravel()
                    number = np.tile(np.arange(len(masks), dtype=np.int32), len(part))
                    yield pa.RecordBatch.from_arrays([pa.array(made.view(np.int64)), pa.array(number)],
                                                     names=["variant", "flip"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_v, held_f = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        for batch in batches:
            v = np.concatenate([held_v, batch.column("variant").to_numpy().view(np.uint64)])
            f = np.concatenate([held_f, even[batch.column("flip").to_numpy()]])
            last = np.flatnonzero(v != v[-1])[-1] + 1 if (v != v[-1]).any() else 0
            yield starred(v[:last], f[:last])
            held_v, held_f = v[last:], f[last:]
        yield starred(held_v, held_f)

    def starred(v: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
        """Link the members of each run of equal variants to its least member that is near enough to all of them."""
        same = v[1:] == v[:-1]
        shared = np.zeros(len(v), bool)
        shared[1:] |= same
        shared[:-1] |= same
        v, f = v[shared], f[shared]
        a = b = v
        if len(v):
            own = v ^ f
            starts = np.flatnonzero(np.concatenate([[True], v[1:] != v[:-1]]))
            is_near = np.bitwise_count(f) <= min(1, max_distance - 1)
            near, sizes = np.where(is_near, own, np.uint64(2**64 - 1)), np.diff(np.append(starts, len(v)))
            hub = np.repeat(np.minimum.reduceat(near, starts), sizes)
            has_hub = np.repeat(np.logical_or.reduceat(is_near, starts), sizes)
            linked = has_hub & (own != hub) & (np.bitwise_count(own ^ hub) <= max_distance)
            a, b = np.maximum(own, hub)[linked].view(np.int64), np.minimum(own, hub)[linked].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    emitted = prints.select("fingerprint").distinct().mapInArrow(variants, "variant long, flip int")
    met = emitted.repartition("variant").sortWithinPartitions("variant").mapInArrow(meet, "a long, b long")
    return met.distinct().select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Columns doc_id, fingerprint (long) and component_id, the least doc_id that links reach."""
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    roots = component_roots(links(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    placed = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    heads = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.select("fingerprint", "root").join(heads, "root").drop("root")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` with the least doc_id of their group; rows without doc_id stay."""
    found = near_duplicates(docs.filter("doc_id is not null"), shingle_words, max_distance)
    dropped = found.filter("doc_id != component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    dropped = stored(dropped, "simhash-dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def as_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of the folder."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return found.withColumn("fingerprint", as_hex(F.col("fingerprint")))
