"""The whole pipeline on documents made up here, with an address and a benchmark passage made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from vitalis.llm import packing

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, bucket string"
VOCABULARY = ["".join(random.Random(i).choices("abcdefghijklmnop", k=3 + i % 6)) for i in range(3000)]


def prose(seed: int, n: int = 160) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=n)


def land(spark, folder, texts: list, items: list) -> str:
    rows = [(i, t, "en", "s", t and len(t), "b") for i, t in texts]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path, monkeypatch):
    spark.conf.set("vitalis.lake.root", str(tmp_path / "lake"))
    clean = [(i, " ".join(prose(i, 140 + i % 40))) for i in range(60)]
    near, question = prose(0, 140), prose(900, 40)
    near[70] = "changed"
    secret = prose(902)
    secret[50] = "ana.made.up@mailbox.example"
    texts = [
        *clean, clean[5],
        (100, None), (101, "too short"), (102, " ".join(near)),
        (103, " ".join([*prose(901, 60), *question, *prose(903, 60)])), (104, " ".join(secret)),
    ]
    packed_texts = {}

    def remember(docs):
        packed_texts.update({r.doc_id: r.text for r in docs.collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "bucket"]
        assert all(r.n_chars == len(r.text) for r in docs.collect())
        return pack(docs)

    pack = packing.pack_documents
    monkeypatch.setattr(packing, "pack_documents", remember)
    packed = corpus_pipeline.run(spark, land(spark, tmp_path, texts, [("q1", " ".join(question)), ("q2", None)]))
    kept = [r.doc_id for r in packed.collect()]
    assert len(kept) == len(set(kept)) and set(kept) == packed_texts.keys()
    assert len({0, 102} & set(kept)) == 1
    assert set(kept) - {0, 102} == {*range(1, 60), 104}
    assert "mailbox" not in packed_texts[104] and packed_texts[7] == clean[7][1]


def test_no_documents(spark, tmp_path):
    spark.conf.set("vitalis.lake.root", str(tmp_path / "lake"))
    assert corpus_pipeline.run(spark, land(spark, tmp_path, [], [])).count() == 0
