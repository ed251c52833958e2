"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Text is split into the pieces of this pattern, without running a regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every code point has a symbol, and every symbol is a transition function on the
state of the open piece. Composing functions is associative, and any four in a
row compose to a constant, because no more than three code points decide whether
an apostrophe opens a contraction. So four array look-ups give the state after
every code point at once, and a table of states and symbols gives the piece
boundaries. Each piece's ids are kept for reuse, since pieces recur. Every id comes with
the offset of its piece, so that a range of a text can be decoded without the rest.

A null text is empty and has no ids. Repeated rows are encoded like others. An
empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm.tables import read_table

MAX_CACHED_PIECES = 500_000

# Symbols: a plain space, other white space, letters, numbers, anything else, an apostrophe, and the
# letters of contractions: s t m d end one, r v need an e, and l needs an l.
SPACE, BLANK, LETTER, NUMBER, OTHER, QUOTE, ENDS, NEEDS_E, E, L = range(10)
# States: the symbol class of the open piece, an apostrophe that opened a piece, that apostrophe with r or v
# or with l, and a finished contraction.
QUOTED, QUOTED_R, QUOTED_L, DONE = 5, 6, 7, 8
STATES = 9


def _next_state(state: int, symbol: int) -> int:
    if symbol in (SPACE, BLANK, NUMBER, OTHER):
        return symbol
    if symbol == QUOTE:
        return OTHER if state in (OTHER, QUOTED, SPACE) else QUOTED
    after_quote = {ENDS: DONE, NEEDS_E: QUOTED_R, L: QUOTED_L}
    if state == QUOTED:
        return after_quote.get(symbol, LETTER)
    return DONE if (state, symbol) in ((QUOTED_R, E), (QUOTED_L, L)) else LETTER


def _opens_piece(state: int, symbol: int) -> bool:
    """Whether a code point begins a piece; contractions and the last blank of a run are settled later."""
    if symbol in (SPACE, BLANK):
        return state not in (SPACE, BLANK)
    if state == SPACE:
        return False
    if symbol == NUMBER:
        return state != NUMBER
    if symbol in (OTHER, QUOTE):
        return state not in (OTHER, QUOTED)
    return state not in (LETTER, QUOTED_R, QUOTED_L)


NEXT = np.array([[_next_state(s, x) for x in range(10)] for s in range(STATES)], np.uint8).ravel()
OPENS = np.array([[_opens_piece(s, x) for x in range(10)] for s in range(STATES)]).ravel()


@lru_cache(1)
def symbols() -> np.ndarray:
    """The symbol of every code point."""
    by_category = {"L": LETTER, "N": NUMBER}
    table = np.array([by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[[*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    for chars, symbol in ((" ", SPACE), ("'", QUOTE), ("stmd", ENDS), ("rv", NEEDS_E), ("e", E), ("l", L)):
        table[[ord(c) for c in chars]] = symbol
    return table


def piece_starts(text: str) -> np.ndarray:
    """Offsets, in code points, at which the pieces of ``text`` begin."""
    found = symbols()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    if not len(found):
        return found
    state, step = np.full(len(found), BLANK, np.uint8), found.copy()
    for _ in range(4):
        # After the k-th look-up each state is the composition of the last k functions.
        step[0], step[1:] = BLANK * 10 + found[0], state[:-1] * 10 + found[1:]
        state = NEXT[step]
    step[1:] = state[:-1] * 10 + found[1:]
    opens = OPENS[step]
    opens[0] = True
    # A letter after an opening apostrophe begins a piece unless the contraction is completed.
    opens &= state != DONE
    pending = np.flatnonzero((state[:-1] == QUOTED_R) | (state[:-1] == QUOTED_L))
    opens[pending[state[pending + 1] == DONE]] = False
    # The last blank before a word stands alone, or joins the word if it is a plain space.
    blank = found <= BLANK
    last = np.flatnonzero(blank[:-1] & ~blank[1:])
    opens[last] = True
    return np.flatnonzero(opens)


class BytePairEncoder:
    """Encodes and decodes with the merge ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        # A pattern that takes all it is given leaves only the merging of pairs to the library.
        self.merge = tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids, and for each the offset, in code points, at which its piece begins."""
        starts = piece_starts(text)
        bounds = starts.tolist() + [len(text)]
        pieces = [text[start:stop] for start, stop in zip(bounds, bounds[1:])]
        known = self.known
        if len(known) > MAX_CACHED_PIECES:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = np.array(self.merge(piece), np.int32).tobytes()
        found = [known[piece] for piece in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.int32), np.repeat(starts.astype(np.int32), sizes)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def decode_range(self, ids: np.ndarray, offsets: np.ndarray, start: int, stop: int) -> str:
        """The code points from ``start`` to before ``stop``; only the pieces that hold them are decoded."""
        if start >= stop or not len(ids):
            return ""
        begins = int(offsets[np.searchsorted(offsets, start, "right") - 1])
        first, last = np.searchsorted(offsets, [begins, stop])
        return self.decode(ids[first:last]).decode()[start - begins:stop - begins]


def encoded(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Columns doc_id, ids and offsets, one row per document; ``offsets`` says where the piece of each id begins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks_file)
        for batch in batches:
            ids, offsets = zip(*(encoder.encode(t.as_py() or "") for t in batch.column("text")))
            ends = pa.array(np.cumsum([0] + [len(i) for i in ids]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(part))) for part in (ids, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], names=["doc_id", "ids", "offsets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, offsets array<int>")


def decoded(rows: DataFrame, ranks_file: str) -> DataFrame:
    """Columns doc_id, ids and the ``bytes`` they stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks_file)
        for batch in batches:
            texts = [encoder.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())],
                                             names=["doc_id", "ids", "bytes"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def decoded_range(rows: DataFrame, ranks_file: str, start: int, stop: int) -> DataFrame:
    """Columns doc_id and ``text``: the code points of each document from ``start`` to before ``stop``, from ids and offsets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks_file)
        for batch in batches:
            texts = [encoder.decode_range(ids.values.to_numpy(), offsets.values.to_numpy(), start, stop) if ids.is_valid else None
                     for ids, offsets in zip(batch.column("ids"), batch.column("offsets"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return rows.select("doc_id", "ids", "offsets").mapInArrow(run, "doc_id long, text string")


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of the folder; digests of the ids and of the decoded bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = decoded(encoded(read_table(spark, folder, "documents"), ranks), ranks)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("bytes", 256).alias("decoded_sha256"))
