"""The corpus pipeline from raw documents to token ids, and on empty tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sirenflow.llm import toxicity
from sirenflow.llm.tables import stored


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def test_sequences_hold_the_ids_of_the_kept_texts(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, folder), "stage")
        assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    found: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(found.setdefault(p.doc_id, [])) and len(ids) == p.length
        found[p.doc_id] += ids
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()} and len(found) > 5
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2048


def test_empty_tables_give_empty_results(spark, no_docs, folder):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
    assert toxicity.toxic_documents(spark, folder).count() == 0
