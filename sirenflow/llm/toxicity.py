"""Toxic spans and document scores from a linear-chain conditional random field.

Labels are given per document. Words and word beginnings that are far more
frequent in toxic documents than in clean ones are cues; a toxic document's
words with a cue are the labelled toxic tokens. The model is trained on a
bounded sample of labelled documents. Whole texts are then tagged in chains of
``CHAIN`` words: forward-backward marginals give each word's probability, whose
sum and maximum give the document's score, and the likely words' offsets.

A null or empty text gets the score of a text without any toxic word. Repeated
rows get equal scores. An empty table gives an empty result. Training needs
labelled documents of both classes and raises ValueError otherwise.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm import crf
from sirenflow.llm.tables import read_table

CHAIN = 64
MAX_CACHED_WORDS = 1_000_000
WORD = re.compile(r"\S+")
EDGES = ".,;:!?\"'()[]{}<>*_-"


@dataclass
class ToxicityModel:
    """A chain model over words, and the logistic weights of (1, log of the sum, maximum) of their marginals."""

    chain: crf.ChainModel
    weights: np.ndarray

    def tag(self, texts: list[str], known: dict[str, float]) -> list[np.ndarray]:
        """The probability of each white-space separated word of each text to be toxic.

        ``known`` keeps the scores of words from call to call.
        """
        if len(known) > MAX_CACHED_WORDS:
            known.clear()
        score, sizes, flat = self.chain.score, [], []
        for text in texts:
            words = text.lower().split()
            for word in set(words).difference(known):
                known[word] = score(word_features(word))
            flat.append(np.fromiter(map(known.__getitem__, words), float, len(words)))
            sizes.append(-(-len(words) // CHAIN))
        found = np.zeros((sum(sizes), CHAIN))
        ends = np.cumsum(sizes)
        lengths = np.zeros(len(found), int)
        for end, size, scores in zip(ends, sizes, flat):
            found[end - size:end].ravel()[:len(scores)] = scores
            lengths[end - size:end] = np.minimum(CHAIN, len(scores) - CHAIN * np.arange(size))
        for at in range(0, len(found), 20_000):
            part = slice(at, at + 20_000)
            found[part] = crf.marginals(found[part], lengths[part], self.chain.steps)[0]
        return [found[end - size:end].ravel()[:len(s)] for end, size, s in zip(ends, sizes, flat)]

    def score(self, marginals: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-summary(marginals) @ self.weights))


def word_features(word: str) -> set[str]:
    """The word without punctuation at its edges, and its beginnings."""
    word = word.strip(EDGES)
    return {f"word {word}"} | {f"begins {word[:n]}" for n in (4, 5) if len(word) > n}


def summary(marginals: list[np.ndarray]) -> np.ndarray:
    return np.array([[1.0, np.log(1e-3 + m.sum()), m.max(initial=0.0)] for m in marginals]).reshape(-1, 3)


def without_copies(texts: list[str], toxic: list[int]) -> tuple[list[str], list[int]]:
    """One of the texts that share their least three-word checksum, as copies and near copies mostly do."""
    firsts: dict[int, tuple[str, int]] = {}
    for text, label in zip(texts, toxic):
        words = text.encode("utf-8", "surrogatepass").lower().split()
        least = min(map(zlib.crc32, map(b" ".join, zip(words, words[1:], words[2:]))), default=zlib.crc32(b" ".join(words)))
        firsts.setdefault(least, (text, label))
    return [t for t, _ in firsts.values()], [label for _, label in firsts.values()]


def fit(texts: list[str], toxic: list[int], base_rate: float = 0.5, min_share: float = 0.01,
        times_likelier: float = 15.0) -> ToxicityModel:
    """Train on labelled texts; ``base_rate`` is the share of toxic documents where the model is used.

    A cue occurs in at least ``min_share`` of the toxic texts and is ``times_likelier`` there than in clean
    ones. Copies count once, or the words of a much copied toxic text would all be cues.
    """
    texts, toxic = without_copies(texts, toxic)
    truth = np.array(toxic)
    if not 0 < truth.sum() < len(truth):
        raise ValueError("training needs toxic and clean documents")
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        seen[label].update(set().union(*map(word_features, set(text.lower().split()))))
    bad, clean = truth.sum(), len(truth) - truth.sum()
    frequent = {f for f, n in (seen[0] + seen[1]).items() if n >= min_share * len(truth)} | {
        f for f, n in seen[1].items() if n >= max(2, min_share * bad)}
    cues = {f for f in frequent if seen[1][f] >= max(2, min_share * bad)
            and seen[1][f] / bad > times_likelier * (seen[0][f] + 0.5) / clean}
    chains, labels = [], []
    for text, label in zip(texts, toxic):
        words = text.lower().split()
        for at in range(0, len(words), CHAIN):
            features = [word_features(w) & frequent for w in words[at:at + CHAIN]]
            told = [int(label == 1 and not cues.isdisjoint(f)) for f in features]
            if any(told) or at // CHAIN % 8 == 0:  # chains without a toxic word are many and alike
                chains.append(features)
                labels.append(told)
    model = ToxicityModel(crf.train(chains, labels, rounds=60), np.zeros(3))
    inputs = summary(model.tag(texts, {}))
    for _ in range(50):  # Newton's method for logistic regression
        p = 1 / (1 + np.exp(-inputs @ model.weights))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(3)
        model.weights = model.weights + np.linalg.solve(curve, inputs.T @ (truth - p) - 0.1 * model.weights)
    model.weights[0] += np.log(base_rate / (1 - base_rate)) - np.log(bad / clean)
    return model


def fit_on_sample(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each class, chosen by the hash of their id."""
    told = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1) and doc_id is not null")
    counts = {r["toxic"]: r["count"] for r in told.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        raise ValueError("training needs toxic and clean documents")
    chosen = told.filter("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).unionByName(
        told.filter("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
    # At most 2 * per_class rows of two numbers, so the broadcast is bounded.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return fit([r["text"] or "" for r in rows], [r["toxic"] for r in rows], counts[1] / (counts[0] + counts[1]))


def scored(docs: DataFrame, model: ToxicityModel, likely: float = 0.5) -> DataFrame:
    """Columns doc_id, score and spans: offsets (start, stop) of words that are toxic with that probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger, known = shared.value, {}
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                texts = [t or "" for t in part.column("text").to_pylist()]
                found = tagger.tag(texts, known)
                spans = [[] if m.max(initial=0.0) < likely else [
                    {"start": w.start(), "stop": w.end()} for w, p in zip(WORD.finditer(t), m) if p >= likely]
                    for t, m in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(tagger.score(found)), pa.array(spans, kind)],
                    names=["doc_id", "score", "spans"])

    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, spans array<struct<start: int, stop: int>>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in four, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


TOLD = "doc_id long, held_out boolean, score double, predicted int, spans array<struct<start: int, stop: int>>"


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents of the folder, by a model trained on the labels outside the held-out fold."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    if docs.isEmpty():
        return spark.createDataFrame([], TOLD)
    model = fit_on_sample(docs, labels.filter(~held_out(F.col("doc_id"))))
    return scored(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")
