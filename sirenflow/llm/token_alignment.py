"""How the tokens of two vocabularies line up in the same texts.

Tokens of both vocabularies cover the same bytes, a space and the text. Where both end
a token at the same byte, the text falls into groups. Within a group, tokens of one
vocabulary and of the other that share bytes are linked. How many documents hold a
pair of ids linked tells which token of one vocabulary stands for which of the other.

The work is columnar. A block's texts are cut at spaces that follow other characters,
where both tokenizers always cut, and each distinct piece is encoded once. The lists
of ids are flattened with their parents' numbers; segmented running sums of the token
lengths give every token's end in its piece; and a hash join on piece and end finds
where both end. Documents are lists of pieces. A block groups its links by document
and by pair into partial counts, which Spark merges, and the merged counts come back to
the block they are for.

A text that is null or empty, or that a vocabulary can't give back byte by byte, has no
tokens: its counts are 0 and its groups are ''. Repeated rows count as documents of
their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenflow.llm.blocks import text_blocks
from sirenflow.llm.tables import read_table, stored
from sirenflow.llm.word_bpe import byte_names

# A space that follows something other than white space, and one that follows other white space.
CUT = re.compile(r"(?<=\S) ")
AFTER_BLANK = re.compile(r"[^\S ] ")
# Pieces whose characters have had the same kinds in every version of Unicode, without white space at the end.
PLAIN = re.compile(r"[\x00-\u024F]*[!-\x7E\xC0-\u024F]")
SPACE_PIECE = "▁"
# How byte-level BPE vocabularies of this kind split texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

DOCUMENTS = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "place array<int>, times array<int>, pairs array<struct<a: int, b: int, docs: int>>")


class BytePairVocabulary:
    """A ``tokenizers`` file of byte-level BPE.

    Plain pieces are encoded together, by the same merges and a faster library.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        names, special = byte_names(), self.tokenizer.get_added_tokens_decoder()
        tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        told = [t.encode() if i in special else bytes(map(names.__getitem__, t)) for i, t in enumerate(tokens)]
        self.tokens = pa.array(told, pa.binary())
        # Ids of this kind of vocabulary follow the order of merges.
        self.together = tiktoken.Encoding("pieces", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            t: i for i, t in enumerate(told) if i not in special}).encode_ordinary

    def encode(self, pieces: list[str]) -> pa.ListArray:
        plain = np.array([PLAIN.fullmatch(p) is not None for p in pieces], bool)
        joined = [p for p, ok in zip(pieces, plain) if ok]
        ids = np.array(self.together("".join(joined)), np.int32)
        ends = np.cumsum(pc.binary_length(self.tokens.take(pa.array(ids))).to_numpy(), dtype=np.int64)
        stops = np.cumsum(pc.binary_length(pa.array(joined, pa.string())).to_numpy(), dtype=np.int64)
        offsets = np.append(0, np.searchsorted(ends, stops, side="right")).astype(np.int32)
        others = self.tokenizer.encode_batch_fast([p for p, ok in zip(pieces, plain) if not ok], add_special_tokens=False)
        both = pa.concat_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                                 pa.array([e.ids for e in others], pa.list_(pa.int32()))])
        return both.take(pa.array(np.where(plain, np.cumsum(plain) - 1, len(joined) + np.cumsum(~plain) - 1)))


class SentencePieceVocabulary:
    """A ``sentencepiece`` model that puts a space before each text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.space = [self.model.piece_to_id(SPACE_PIECE)]
        ids = range(self.model.get_piece_size())
        self.tokens = pa.array([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_PIECE, " ").encode()
                                for i, p in zip(ids, self.model.id_to_piece(list(ids)))], pa.binary())

    def encode(self, pieces: list[str]) -> pa.ListArray:
        """Ids of pieces that begin with a space, which the model adds itself."""
        found = self.model.encode([p[1:] for p in pieces], num_threads=1)
        return pa.array([ids if p != " " else self.space for p, ids in zip(pieces, found)], pa.list_(pa.int32()))


@lru_cache(4)
def vocabulary(path: str) -> BytePairVocabulary | SentencePieceVocabulary:
    """The vocabulary of a file, read once by each worker."""
    return (SentencePieceVocabulary if path.endswith(".model") else BytePairVocabulary)(path)


def token_ends(lists: pa.ListArray, tokens: pa.Array, pieces: pa.Array) -> tuple[pa.Table, np.ndarray]:
    """A row for each token: the ``key`` of its piece and end, and its ``id``; and whether its bytes give each piece."""
    flat, parent = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    parts = tokens.take(flat)
    ends = np.cumsum(pc.binary_length(parts).to_numpy(), dtype=np.int64)
    starts = np.append(0, ends)[lists.offsets.to_numpy()[:-1]]  # running sums restart at every piece
    joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, parts), b"")
    table = pa.table({"key": (parent.astype(np.int64) << 32) + ends - starts[parent], "id": flat})
    return table, pc.equal(joined, pieces).to_numpy(zero_copy_only=False)


class AlignedPieces:
    """Distinct pieces of text with their tokens' groups and links."""

    def __init__(self, pieces: list[str], first: str, second: str):
        a, b = vocabulary(first), vocabulary(second)
        told = pa.array(pieces, pa.string()).cast(pa.binary())
        table_a, right_a = token_ends(a.encode(pieces), a.tokens, told)
        table_b, right_b = token_ends(b.encode(pieces), b.tokens, told)
        self.right = right_a & right_b
        n = len(pieces)
        # All ends in order. A link is a stretch between two ends: both tokens that cover it end there or later.
        ends = table_a.join(table_b, "key", join_type="full outer", right_suffix="_b", use_threads=False).sort_by("key").combine_chunks()
        key, id_a, id_b = (ends.column(c).combine_chunks() for c in ("key", "id", "id_b"))
        owner = key.to_numpy() >> 32
        self.links_a, self.links_b = (pc.fill_null(pc.fill_null_backward(x), 0).to_numpy() for x in (id_a, id_b))
        both = pc.and_(id_a.is_valid(), id_b.is_valid()).to_numpy(zero_copy_only=False)
        self.link_size = np.bincount(owner, minlength=n)
        self.n_a, self.n_b = (np.bincount(t.column("key").to_numpy() >> 32, minlength=n) for t in (table_a, table_b))
        self.n_groups = np.bincount(owner[both], minlength=n)
        self.groups = self._as_text(id_a, id_b, both, owner, n)

    def _as_text(self, id_a: pa.Array, id_b: pa.Array, both: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
        """Each piece's groups as ``a1,a2|b1;a3|b2``; of no use for pieces that aren't given back right."""
        group = np.cumsum(both) - both
        sides = []
        for ids in (id_a, id_b):
            there = ids.is_valid().to_numpy(zero_copy_only=False)
            size = np.bincount(group[there], minlength=int(both.sum()))[:int(both.sum())]
            offsets = np.append(0, np.cumsum(size)).astype(np.int32)
            sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.cast(ids.drop_null(), pa.string())), ","))
        texts = pc.binary_join_element_wise(*sides, "|")
        offsets = np.append(0, np.cumsum(np.bincount(owner[both], minlength=n))).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), texts), ";")


def cut_words(text: str) -> list[str]:
    """The text cut where both tokenizers cut, without the space before each piece."""
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " " or AFTER_BLANK.search(text):
        return CUT.split(text)
    return text.split(" ")


def align_block(texts: list[str], first: str, second: str) -> tuple[dict[str, np.ndarray | pa.Array | list], pa.Table]:
    """Each text's counts, groups and links, the latter as places in the block's table of id pairs."""
    lists = list(map(cut_words, texts))
    sizes = np.array([len(own) for own in lists])
    words = pa.array([w for own in lists for w in own], pa.string()).dictionary_encode()
    pieces = AlignedPieces([" " + w for w in words.dictionary.to_pylist()], first, second)
    doc, flat = np.repeat(np.arange(len(texts)), sizes), words.indices.to_numpy()
    usable = np.bincount(doc[~pieces.right[flat]], minlength=len(texts)) == 0
    doc, flat, sizes = doc[usable[doc]], flat[usable[doc]], sizes * usable
    columns = {name: np.bincount(doc, weights=values[flat], minlength=len(texts)).astype(np.int64)
               for name, values in (("n_a", pieces.n_a), ("n_b", pieces.n_b), ("n_groups", pieces.n_groups), ("n_links", pieces.link_size))}
    ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    groups = pc.binary_join(pa.ListArray.from_arrays(ends, pieces.groups.take(pa.array(flat))), ";")
    columns["groups_sha256"] = [hashlib.sha256(g.as_buffer()).hexdigest() if n else "" for g, n in zip(groups, sizes)]
    # The links of every document, and how many documents of the block hold each pair.
    each, first_link = pieces.link_size[flat], np.cumsum(pieces.link_size) - pieces.link_size
    at = np.repeat(first_link[flat] - np.cumsum(each) + each, each) + np.arange(each.sum())
    pair = (pieces.links_a.astype(np.int64) << 32 | pieces.links_b)
    codes = pa.array(pair).dictionary_encode()
    links = pa.table({"doc": np.repeat(doc, each).astype(np.int32), "place": codes.indices.to_numpy()[at]})
    held = links.group_by(["doc", "place"], use_threads=False).aggregate([([], "count_all")])
    held = held.take(np.argsort(held.column("doc").to_numpy(), kind="stable"))
    partial = np.bincount(held.column("place").to_numpy(), minlength=len(codes.dictionary))
    columns["held"] = np.bincount(held.column("doc").to_numpy(), minlength=len(texts))
    columns["place"], columns["times"] = held.column("place").to_numpy(), held.column("count_all").to_numpy()
    ids = codes.dictionary.to_numpy()
    return columns, pa.table({"a": ids >> 32, "b": ids & 0xFFFFFFFF, "docs": partial})


def aligned_blocks(docs: DataFrame, first: str, second: str, block_bytes: int = 8_000_000) -> DataFrame:
    """A row for each document, and one without ``doc_id`` for the id pairs of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in text_blocks(batches, block_bytes):
            found, pairs = align_block([t or "" for t in block.column("text").to_pylist()], first, second)
            n, ends = len(block), np.append(0, np.cumsum(found["held"])).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(found[c], pa.int32())) for c in ("place", "times")]
            counts = [pa.array(found[c], pa.int64()) for c in names[2:6]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * n), block.column("doc_id"), *counts, pa.array(found["groups_sha256"], pa.string()), *lists,
                 pa.nulls(n, pa.list_(kind))], names=names)
            rows = pa.StructArray.from_arrays([pairs.column(f.name).combine_chunks().cast(pa.int32()) for f in kind], fields=list(kind))
            nulls = [pa.nulls(1, t) for t in [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), *nulls, pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], names=names)

    kind = pa.struct([(c, pa.int32()) for c in ("a", "b", "docs")])
    names = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "place", "times", "pairs"]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, DOCUMENTS)


def add_counts(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of a block with the counts of their linked pairs."""
    size = int(pc.max(pairs.column("pos")).as_py() or 0) + 1 if pairs.num_rows else 1
    count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    place = pairs.column("pos").to_numpy()
    count[place], best[place] = pairs.column("docs").to_numpy(), pairs.column("best").to_numpy(zero_copy_only=False)
    lists = docs.column("place").combine_chunks()
    flat, times = lists.flatten().to_numpy(), docs.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
    ends = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))

    def summed(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(values[flat] * times))[ends]))

    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", summed(best)).append_column("count_sum", summed(count)).append_column(
        "groups_sha256", docs.column("groups_sha256"))


def alignments(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per document: its tokens, groups and links in two vocabularies, and how common its links are.

    ``n_best`` counts the links whose pair is in as many documents as any pair with the same first id;
    ``count_sum`` sums over the links how many documents hold the pair.
    """
    blocks = stored(aligned_blocks(docs, first, second), "token-links")
    entries = blocks.filter("doc_id is null and pairs is not null").select(
        F.col("block").alias("of_block"), F.posexplode("pairs").alias("pos", "pair")).select("of_block", "pos", "pair.*")
    counts = entries.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    # An id has no more partners than the other vocabulary has ids.
    most = F.max("docs").over(Window.partitionBy("a"))
    counts = stored(counts.withColumn("best", F.col("docs") == most), "pair-counts")
    told = entries.drop("docs").join(counts, ["a", "b"]).select("of_block", "pos", "docs", "best")
    return (blocks.filter("pairs is null").drop("pairs").groupBy("block").cogroup(told.groupBy("of_block")).applyInArrow(
        add_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder, aligned between a byte-level BPE and a sentencepiece vocabulary."""
    place = os.environ["TOKENIZER_DIR"]
    return alignments(read_table(spark, folder, "documents"), os.path.join(place, "byte_bpe_50k.json"),
                      os.path.join(place, "piece_bpe_32k.model"))
