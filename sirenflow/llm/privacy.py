"""Removal of personal data and of the terms that give it away.

Fixed patterns find protected entities: e-mail addresses, IP addresses, card
numbers and phone numbers. All words of their documents are then weighed by
co-occurrence over the whole corpus. How likely is an entity where a term occurs?
A lower confidence bound of that share says how many bits a reader of the term
still lacks to know the entity. Terms that leave few bits are generalised, those
that leave hardly any are removed, wherever they stand in the entity's documents.
Thin evidence masks nothing, however large the corpus is: a word seen once beside
an address stays. Equal texts count once.

A null text is empty. Repeated rows get the same spans. Texts are searched
whole, in time that grows with their length. An empty table gives an empty
result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm.tables import read_table, stored, whole_text

KINDS = ("email", "ip", "card", "phone", "term", "revealing")
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]", "revealing": ""}

EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
DIGITS = re.compile(r"[^0-9]+")
EMAIL_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

BITS = 2**23  # size of the filter of candidate terms: one megabyte at any corpus size


@dataclass(frozen=True)
class Disclosure:
    """When a term says too much about an entity.

    ``generalise_within`` and ``remove_within`` are the bits that a reader of the term still lacks,
    ``least_gain`` the bits that the term must add to knowing the corpus alone, and ``sureness`` the
    standard errors by which the estimate is lowered.
    """

    generalise_within: float = 1.0
    remove_within: float = 0.15
    least_gain: float = 1.0
    sureness: float = 1.645

    @property
    def least_mentions(self) -> float:
        """No term can reveal an entity that is in fewer texts, even if it always occurs with it."""
        share = 2 ** -self.generalise_within
        return self.sureness ** 2 * share / (1 - share) * (1 - 1e-9)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, number of the kind, end) in order; those of one kind don't overlap."""
    spans = []
    end = 0
    for m in EMAIL_HOST.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in EMAIL_NAME_CHARS:
            start -= 1
        if start < m.start():
            end = m.end()
            spans.append((start, 0, end))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = DIGITS.sub("", m.group())
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(DIGITS.sub("", m.group())) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def term_places(text: str, spans: list[tuple[int, int, int]]) -> dict[str, list[tuple[int, int]]]:
    """Each term (lower case) of a text, with its places (start, end) outside the ordered ``spans``."""
    places: dict[str, list[tuple[int, int]]] = {}
    at = covered = 0
    for m in TERM.finditer(text):
        start, end = m.span()
        while at < len(spans) and spans[at][0] < end:
            covered = max(covered, spans[at][2])
            at += 1
        found = places.setdefault(m.group().lower(), [])
        if start >= covered:
            found.append((start, end))
    return places


SCANNED = ("doc_id long, text_key long, spans array<struct<start: int, kind: int, stop: int>>, entities array<string>, "
           "terms array<struct<term: string, places: array<struct<start: int, stop: int>>>>")


def scan(docs: DataFrame) -> DataFrame:
    """Entities of each text and, where it has any, all its terms, with offsets in code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_spans, all_entities, all_terms = [], [], []
            for value in batch.column("text"):
                text = value.as_py()
                spans = find_entities(text)
                all_spans.append([dict(start=a, kind=k, stop=b) for a, k, b in spans])
                all_entities.append(list({f"{KINDS[k]}:{text[a:b].lower() if k < 2 else DIGITS.sub('', text[a:b])}"
                                          for a, k, b in spans}))
                all_terms.append(list(term_places(text, spans).items()) if spans else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(all_spans, span_type),
                 pa.array(all_entities, pa.list_(pa.string())), pa.array(all_terms, term_type)],
                names=["doc_id", "text_key", "spans", "entities", "terms"])

    span_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())]))
    place_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    term_type = pa.list_(pa.struct([("term", pa.string()), ("places", place_type)]))
    text = whole_text()
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text")).mapInArrow(
        run, SCANNED)


def _holding(docs: DataFrame, terms: DataFrame, copies: DataFrame) -> DataFrame:
    """In how many different texts each of ``terms`` occurs (term, holding).

    Each of n equal texts counts as 1/n; ``copies`` lists (text_key, n) for n above 1.
    A bit array of fixed size lets most other words go before the shuffle; the join drops the rest.
    """
    bit = F.pmod(F.crc32(F.col("term")), F.lit(BITS))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))
    slots = (terms.select(F.floor(bit / 32).cast("int").alias("slot"), flag.alias("flag"))
             .groupBy("slot").agg(F.bit_or("flag").alias("bits")).toPandas())
    array = np.zeros(BITS // 32, np.uint32)
    array[slots["slot"]] = slots["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(np.unpackbits(array.view(np.uint8), bitorder="little").tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, crc = shared.value, zlib.crc32
        for batch in batches:
            once: Counter[str] = Counter()
            shared_texts: defaultdict[str, float] = defaultdict(float)
            for value, n in zip(batch.column("text"), batch.column("n").to_pylist()):
                words = {w.lower() for w in set(TERM.findall(value.as_py()))}
                if n is None:
                    once.update(words)
                else:
                    for w in words:
                        shared_texts[w] += 1 / n
            found = {w: once[w] + shared_texts.get(w, 0.0) for w in once.keys() | shared_texts.keys()
                     if wanted[crc(w.encode("utf-8", "surrogatepass")) % BITS]}
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.float64())],
                                             names=["term", "n"])

    text = whole_text()
    weighed = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text")).join(copies, "text_key", "left")
    counted = weighed.select("text", "n").mapInArrow(run, "term string, n double")
    return counted.groupBy("term").agg(F.round(F.sum("n")).alias("holding")).join(terms, "term", "left_semi")


def surely_with(together: Column, holding: Column, sureness: float) -> Column:
    """Lower bound (Wilson's) of the share of texts with a term that also have the entity."""
    share, z2 = F.least(F.lit(1.0), together / holding), sureness ** 2
    spread = F.sqrt(share * (1 - share) / holding + z2 / (4 * holding * holding))
    return (share + z2 / (2 * holding) - sureness * spread) / (1 + z2 / holding)


def revealing_terms(docs: DataFrame, scanned: DataFrame, rules: Disclosure) -> DataFrame:
    """Per text with entities: its terms that reveal one, with the fewest bits (``lacking``) that they leave."""
    entities = scanned.select("text_key", F.explode("entities").alias("entity")).distinct()
    mentions = stored(entities.groupBy("entity").agg(F.count(F.lit(1)).alias("mentions"))
                      .filter(F.col("mentions") >= rules.least_mentions), "entity-mentions")
    most = mentions.agg(F.max("mentions")).first()[0]
    if most is None:
        return scanned.select("text_key", F.lit("").alias("term"), F.lit(0.0).alias("lacking")).limit(0)
    texts = scanned.groupBy("text_key").agg(F.count(F.lit(1)).alias("n"))
    total = texts.count()
    copies = stored(texts.filter("n > 1"), "equal-texts")
    named = stored(entities.join(mentions, "entity"), "known-entities")
    terms = (scanned.join(named.select("text_key").distinct(), "text_key", "left_semi")
             .select("text_key", F.explode("terms.term").alias("term")).distinct())
    # A term in more texts than this leaves too many bits, even if all texts with the entity hold it.
    spread = 2 ** rules.generalise_within * (1 + 1e-9)

    # Common words go before they meet the entities, so the pairs stay few.
    rare = stored(_holding(docs, terms.select("term").distinct(), copies).filter(F.col("holding") <= spread * most), "rare-terms")
    held = stored(terms.join(rare, "term"), "held-terms")
    pairs = held.join(named, "text_key").filter(F.col("holding") <= spread * F.col("mentions"))
    lacking = -F.log2(surely_with(F.col("together"), F.col("holding"), rules.sureness))
    revealed = stored(
        pairs.groupBy("entity", "term", "mentions", "holding").agg(F.count(F.lit(1)).alias("together"))
        .withColumn("lacking", lacking)
        .filter((F.col("lacking") <= rules.generalise_within)
                & (F.log2(total / F.col("mentions")) - F.col("lacking") >= rules.least_gain))
        .select("entity", "term", "lacking"), "revealing-terms")
    return (pairs.select("text_key", "entity", "term").join(revealed, ["entity", "term"])
            .groupBy("text_key", "term").agg(F.min("lacking").alias("lacking")))


def private_spans(docs: DataFrame, rules: Disclosure = Disclosure()) -> DataFrame:
    """Per document: doc_id, text_key and all ``spans`` (start, kind, stop) to be masked, in order."""
    scanned = stored(scan(docs), "private-spans")
    kind = F.when(F.col("lacking") <= rules.remove_within, KINDS.index("revealing")).otherwise(KINDS.index("term"))
    kinds = stored(revealing_terms(docs, scanned, rules).groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("term", kind.alias("kind")))).alias("kinds")), "revealing-by-text")
    found = F.filter("terms", lambda t: F.map_contains_key("kinds", t["term"]))
    more = F.flatten(F.transform(found, lambda t: F.transform(t["places"], lambda p: F.struct(
        p["start"].alias("start"), F.element_at("kinds", t["term"]).alias("kind"), p["stop"].alias("stop")))))
    return scanned.join(kinds, "text_key", "left").select("doc_id", "text_key", F.when(F.col("kinds").isNull(), F.col("spans"))
                                                          .otherwise(F.sort_array(F.concat("spans", more))).alias("spans"))


def mask(text: str, spans: list) -> str:
    """The text with each span replaced by its kind's mask; of overlapping spans the first names the mask."""
    parts, at = [], 0
    for start, kind, stop in spans:
        if start >= at:
            parts += [text[at:start], MASKS[KINDS[kind]]]
        at = max(at, stop)
    return "".join(parts) + text[at:]


def sanitised(docs: DataFrame, rules: Disclosure = Disclosure()) -> DataFrame:
    """The rows of ``docs`` with personal data masked in ``text``; other columns stay as they were."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else mask(t, [(x["start"], x["kind"], x["stop"]) for x in s])
                          for t, s in zip(texts, spans)], dtype=object)

    found = stored(private_spans(docs, rules).filter(F.size("spans") > 0).distinct(), "private-found")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(whole_text()).alias("key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return rows.join(found, same, "left").select(
        F.col("row").withField("text", masked(F.col("row.text"), F.col("spans"))).alias("row")).select("row.*")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document of the folder."""
    found = private_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] < 4)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
