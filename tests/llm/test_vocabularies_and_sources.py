"""Token alignment, source differences and learned URL rules against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections import Counter

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from sirenflow.llm import token_alignment, url_filter
from sirenflow.llm.word_bpe import byte_names

PLACE = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = os.path.join(PLACE, "byte_bpe_50k.json"), os.path.join(PLACE, "piece_bpe_32k.model")
# Made-up texts with white space, control strings and rare characters where tokenizers differ.
ODD_TEXTS = [" ", "  ", "a ", " a", "x\n y", "x \n y", "x\n\n  y", "tab\t end \t", "<|endoftext|> <s></s>", "▁ piece", "it's we'll", "é é",
             "　 wide\xa0 space", "日本 語😀 😀", "\x00 \x1c x", "<0x0A>", "ꟈ\U00013455 new", "a  b   c    d"]


def brute_alignment(texts: list[str | None]) -> list[tuple]:
    """Tokens of whole texts, and links from comparing every pair of tokens."""
    first, second = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    names = byte_names()

    def spans(parts: list[bytes]) -> list[tuple[int, int]]:
        ends = [sum(map(len, parts[:i + 1])) for i in range(len(parts))]
        return list(zip([0, *ends], ends))

    def piece_bytes(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    told, held = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts_a = [bytes(names[c] for c in first.id_to_token(i)) for i in a]
        parts_b = [piece_bytes(i) for i in b]
        if not text or b"".join(parts_a) != f" {text}".encode() or b"".join(parts_b) != f" {text}".encode():
            told.append(None)
            continue
        spans_a, spans_b = spans(parts_a), spans(parts_b)
        links = [(i, j) for i, (s, e) in zip(a, spans_a) for j, (t, f) in zip(b, spans_b) if s < f and t < e]
        held.update(set(links))
        both = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups = [(",".join(str(i) for i, (_, e) in zip(a, spans_a) if lo < e <= hi) + "|"
                   + ",".join(str(i) for i, (_, e) in zip(b, spans_b) if lo < e <= hi)) for lo, hi in zip([0, *both], both)]
        told.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (i, _), n in held.items():
        best[i] = max(best.get(i, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if t is None else
            (*t[:3], len(t[3]), sum(held[x] == best[x[0]] for x in t[3]), sum(held[x] for x in t[3]), t[4]) for t in told]


def test_alignment_equals_brute_force(spark, docs, rows, no_docs):
    texts = [r[1] if r[1] is None else r[1][:3000] for r in rows] + ODD_TEXTS
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.alignments(table, FIRST, SECOND).collect()}
    want = brute_alignment(texts)
    assert [got[i] for i in range(len(texts))] == want
    assert token_alignment.alignments(no_docs, FIRST, SECOND).count() == 0
    long = token_alignment.alignments(docs.filter("length(text) > 50000"), FIRST, SECOND).first()
    assert long.n_links == long.n_a + long.n_b - long.n_groups


def test_small_blocks_give_the_same_counts(docs):
    whole = token_alignment.aligned_blocks(docs, FIRST, SECOND).filter("pairs is not null").selectExpr("inline(pairs)")
    cut = token_alignment.aligned_blocks(docs, FIRST, SECOND, block_bytes=500).filter("pairs is not null").selectExpr("inline(pairs)")
    counts = [{(r.a, r.b): r.n for r in df.groupBy("a", "b").agg({"docs": "sum"}).toDF("a", "b", "n").collect()} for df in (whole, cut)]
    assert counts[0] == counts[1]


def test_longest_site_rule_decides(spark):
    cases = {  # Made-up addresses.
        "https://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://EXAMPLE.org/en/17?x=/es/": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "http://x.com?u=http://y.org/": ("x.com", "", None, "allow"),
        "\nline://org": ("org", "", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*cases, *cases])], "page_id long, url string, rule string")
    rules = url_filter.learned_rules(spark.createDataFrame([], "url string, bad boolean"))
    got = [tuple(r)[1:] for r in url_filter.judged(pages, rules).orderBy("page_id").collect()]
    assert got == [*cases.values()] * 2
    assert url_filter.judged(pages.limit(0), rules).count() == 0


def test_learned_rules_block_bad_combinations_only(spark):
    # Made-up sites: "cheap" and "pills" are bad together, and fine apart.
    hosts = {"cheap-pills": True, "cheap-books": False, "sea-pills": False, "news": False}
    labelled = [(f"http://w{i % 3}.{h}.net/en/{i}", bad) for i in range(60) for h, bad in hosts.items()] + [(None, True), ("http://x.net", None)]
    rules = url_filter.learned_rules(spark.createDataFrame(labelled, "url string, bad boolean"), 0.02, 0.9)
    table = {tuple(r.tokens): (r.confidence, r.support) for r in rules.collect()}
    for tokens, (confidence, support) in table.items():
        having = [bad for u, bad in labelled if u and bad is not None and all(t[2:] in re.split("[^a-z0-9]+", u) for t in tokens)]
        assert confidence == sum(having) / len(having) >= 0.9 and abs(support - sum(having) / 240) < 1e-9
    assert ("h cheap", "h pills") in table and ("h cheap",) not in table
    pages = [f"https://new.{h}.net/de/{i}" for i, h in enumerate([*hosts, "pills-cheap", "cheap-cheap"])]
    got = url_filter.judged(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), rules).orderBy("page_id")
    assert [r.verdict for r in got.collect()] == ["block", "allow", "allow", "allow", "block", "allow"]
