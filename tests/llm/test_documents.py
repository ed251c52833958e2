"""Operators on documents against brute-force versions, with odd rows and empty tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sirenflow.llm import byte_bpe, exact_dedup, packing, privacy, quality, repeated_text, simhash
from sirenflow.llm.components import component_roots
from sirenflow.llm.word_bpe import WordEncoder

SPACE = re.compile(r"[\x20\x09-\x0D]+")
VOCABULARIES = os.environ["TOKENIZER_DIR"]


def words_of(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def repeated_words(words: list[str]) -> int:
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    return len({i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)})


def test_quality_measures_and_columns(docs, rows, no_docs):
    found = {r.row.doc_id: r for r in quality.judge(quality.measure(docs)).collect()}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        assert (found[doc_id].n_words, found[doc_id].n_repeat_words) == (len(words), repeated_words(words))
        assert found[doc_id].word_chars == sum(map(len, words))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert quality.keep_good(no_docs).count() == 0


def test_host_is_rejected_only_on_many_failures(spark):
    rows = [(i, "too short", "http://Bad.example/x") for i in range(300)] + [(1000, "too short", "rare.example")]
    rows += [(2000 + i, " ".join(f"w{i}x{k}" for k in range(80)), f"good{i % 5}.example") for i in range(100)]
    judged = quality.judge(quality.measure(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert {r.host for r in judged.filter("host_rate is not null").select("host").distinct().collect()} == {"bad.example"}


def test_junk_is_rejected_on_a_clean_host_and_few_copied_lines_only_on_a_bad_one(spark):
    def words(i: int) -> str:
        return " ".join(f"w{i}x{k}" for k in range(60))

    # Made-up documents: "junk" is a tenth and more symbols, "third" repeats one line of three.
    def third(i: int) -> str:
        return f"{words(i)}\nmore\nmore"

    rows = [(i, words(i), f"good{i % 4}.example") for i in range(200)] + [(1000, words(1) + " #$%" * 20, "good1.example")]
    rows += [(1001, third(1), "good1.example"), (1002, third(2), None), (1003, words(2) + " #$%" * 20, None)]
    rows += [(2000 + i, third(i) if i % 4 else words(i), "bad.example") for i in range(200)]
    judged = quality.judge(quality.measure(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()
    assert not any(r.host_rate for r in judged)
    dropped = {r.row.doc_id for r in judged if not r.kept}
    assert dropped == {1000, 1003} | {2000 + i for i in range(200) if i % 4}


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_exact_copies_even_when_digests_collide(docs, rows, digest):
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(SPACE.sub(" ", text or ""), []).append(doc_id)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    got = exact_dedup.verdicts(docs, digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want and len(got) == len(rows)


def test_deduplicated_keeps_columns_and_one_of_repeated_rows(docs, rows, no_docs):
    twice = docs.unionByName(docs)
    kept = exact_dedup.deduplicated(twice)
    assert kept.columns == docs.columns
    assert kept.count() == len({SPACE.sub(" ", r[1] or "") for r in rows})
    assert exact_dedup.deduplicated(no_docs).count() == 0


def test_later_deliveries_meet_what_earlier_ones_left(spark, tmp_path):
    def deliver(*texts: tuple[int, str]) -> dict:
        docs = spark.createDataFrame(texts, "doc_id long, text string")
        return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.verdicts(docs, state=str(tmp_path)).collect()}

    assert deliver((5, "a b"), (6, "a  b"), (7, "c")) == {5: (5, 2, True), 6: (5, 2, False), 7: (7, 1, True)}
    # A smaller id that comes later doesn't replace the document that stayed, nor does the same row sent again.
    assert deliver((1, "a b"), (7, "c"), (8, "d")) == {1: (5, 3, False), 7: (7, 2, False), 8: (8, 1, True)}
    assert deliver((9, "d"), (10, "e")) == {9: (8, 2, False), 10: (10, 1, True)}


def test_simhash_groups_equal_brute_force(spark, docs, rows, no_docs):
    def brute(text: str | None) -> int:
        words = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == {r[0]: brute(r[1]) for r in rows}
    assert simhash.one_per_group(no_docs).count() == 0
    assert simhash.one_per_group(docs).columns == docs.columns


def test_simhash_leaves_columns_with_the_names_it_uses(spark):
    twice = spark.createDataFrame([(1, "a b c d", 7), (2, "a b c d", 8)], "doc_id long, text string, dropped_id int")
    assert [tuple(r) for r in simhash.one_per_group(twice).collect()] == [(1, "a b c d", 7)]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_simhash_links_join_all_within_distance(spark, distance):
    rng = np.random.default_rng(3)
    seeds = rng.integers(-2**63, 2**63, 40)
    values = sorted({int(np.int64(np.uint64(s % 2**64) ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False)))))
                     for s in map(int, seeds) for k in (0, 1, 2, 3, 3, 4, 5)} | {0, -1, 3, 4, 6, 7})
    parent = {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b) % 2**64 and ((a ^ b) % 2**64).bit_count() <= distance:
                parent[max(top(a), top(b))] = min(top(a), top(b))
    links = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    got = {r.node: r.root for r in component_roots(links).collect()}
    assert {v: got.get(v, v) for v in values} == {v: top(v) for v in values}


def test_entities_are_found_and_masked(spark, no_docs):
    # Made-up addresses and numbers.
    text = "mail a.b@x-y.example.org_c@d.ef or 10.0.0.1 and 10.0.0.999, card 4111 1111 1111 1111, call +1 (202) 555-0143 now"
    found = [(privacy.KINDS[k], text[a:b]) for a, k, b in privacy.find_entities(text)]
    assert found == [("email", "a.b@x-y.example.org"), ("email", "_c@d.ef"), ("ip", "10.0.0.1"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")]
    # "zanzibar" is only ever said beside one address; "river" is everywhere.
    rows = [(i, f"note{'abcdefgh'[i]} river zanzibar joe@corp.example river {'abcdefgh'[i] * 4}", "x") for i in range(6)]
    rows += [(100 + i, f"river number{i} flows on", "y") for i in range(200)] + [(900, None, None), (901, "", None)]
    clean = {r.doc_id: r for r in privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    assert "zanzibar" not in clean[0].text and "[EMAIL]" in clean[0].text and "river" in clean[0].text
    assert clean[100].text == rows[6][1] and clean[900].text is None and clean[901].text == "" and clean[0].spans == "x"
    assert privacy.sanitised(no_docs).count() == 0


@pytest.mark.parametrize("others", [1_000, 100_000])
def test_only_terms_with_much_evidence_are_masked_at_any_corpus_size(spark, others):
    # Made-up addresses. "Quillon" stands far from one in eight texts, at both ends. "Zephyr" is in one text only,
    # which has 50 copies. "Marlow" is in as many texts with the address as without it.
    far = " river" * 100
    rows = [(i, f"Quillon says {'abcdefgh'[i] * 4}{far} ann@corp.example{far} by quillon{' marlow' * (i < 4)}") for i in range(8)]
    rows += [(10 + i, f"Zephyr says river bob@corp.example{far} flows") for i in range(50)]
    rows += [(100 + i, f"river marlow flows {'abcdefgh'[i] * 5}") for i in range(8)]
    made = spark.range(others).selectExpr("id + 1000 as doc_id", "concat('river says it flows by ', translate(id, '0123456789', 'abcdefghij'), 'xyz') as text")
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(made)
    clean = {r.doc_id: r.text for r in privacy.sanitised(docs).filter("doc_id < 1100").collect()}
    assert all(clean[i] == f"[TERM] says {'abcdefgh'[i] * 4}{far} [EMAIL]{far} by [TERM]{' marlow' * (i < 4)}" for i in range(8))
    assert all(clean[10 + i] == f"Zephyr says river [EMAIL]{far} flows" for i in range(50))
    assert all(clean[i] == text for i, text in rows[58:]) and "[" not in clean[1050]


def test_packing_places_every_id_once(docs, rows, no_docs):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    encoder = WordEncoder(path)
    windows: dict[int, list] = {}
    covered: dict[int, int] = {}
    for r in packing.pack(docs, path, with_ids=True).collect():
        ids = encoder.tokenizer.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.start:r.start + r.length] and r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(r.ids)
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
        covered[r.doc_id] = covered.get(r.doc_id, 0) + r.length
    assert all(sum(n for _, n in w) <= 2048 and [a for a, _ in sorted(w)] == np.cumsum([0] + [n for _, n in sorted(w)])[:-1].tolist()
               for w in windows.values())
    assert len(covered) == len(rows)
    assert packing.pack(no_docs, path).count() == 0


def test_byte_pairs_round_trip_and_pieces_equal_the_pattern(docs, rows, no_docs):
    import regex

    pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    rng = np.random.default_rng(5)
    for text in ["".join(rng.choice(list("''stmdrevl xS19.\né "), n)) for n in rng.integers(0, 15, 5000)]:
        assert byte_bpe.piece_starts(text).tolist() == [m.start() for m in pattern.finditer(text)]
    ranks = os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken")
    out = byte_bpe.decoded(byte_bpe.encoded(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.bytes).decode() for r in out} == {r[0]: r[1] or "" for r in rows}
    for start, stop in ((0, 7), (5, 40), (300, 10**6), (3, 3)):
        parts = byte_bpe.decoded_range(byte_bpe.encoded(docs, ranks), ranks, start, stop).collect()
        assert {r.doc_id: r.text for r in parts} == {r[0]: (r[1] or "")[start:stop] for r in rows}
    assert byte_bpe.encoded(no_docs, ranks).count() == 0


@pytest.mark.parametrize("shelf_bytes", [4_000_000, 20_000])
def test_repeated_passages_equal_brute_force(docs, rows, no_docs, shelf_bytes):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    first: dict[bytes, int] = {}
    for doc_id, text in texts:
        for k in range(len(text) - 49):
            first.setdefault(text[k:k + 50], doc_id)
    want = {}
    for doc_id, text in texts:
        gone = set()
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < doc_id:
                gone.update(range(k, k + 50))
        want[doc_id] = hashlib.sha256(bytes(b for i, b in enumerate(text) if i not in gone)).hexdigest()
    got = repeated_text.without_repeats(docs, shelf_bytes=shelf_bytes).collect()
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in got} == want
    assert repeated_text.without_repeats(no_docs).count() == 0


def test_repeated_passages_leave_rows_without_an_id_and_rows_of_one_id(spark):
    text = "the same made-up passage, long enough to count as one that repeats"
    rows = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text), (9, None)], "doc_id long, text string")
    got = repeated_text.without_repeats(rows).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in got) == [(0, 0, 0), (4, 0, 0), (4, 0, 0), (9, 0, 0), (9, len(text), 1)]
