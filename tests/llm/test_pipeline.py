"""The whole pipeline on small tables, and without any document."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "the a river town market old new people said that it was from with over under after before house road bridge water stone light year day winter summer small large".split()


def _prose(seed: int, sentences: int = 12) -> str:
    """Made-up sentences of ordinary length."""
    rng = random.Random(seed)
    return " ".join(" ".join([*rng.choices(WORDS, k=rng.randint(8, 14)), f"name{rng.randrange(9999)}"]).capitalize() + "." for _ in range(sentences))


def _folder(spark, path, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_copies_leaks_and_junk_go_and_the_rest_is_packed(spark, tmp_path):
    texts = {k: _prose(k) for k in range(40)}
    texts |= {50: texts[3], 51: texts[4] + " More.", 52: f"{_prose(52)} {_prose(900, 3)} {_prose(53)}", 54: "$$$ ### buy buy buy " * 40, 55: None, 56: ""}
    docs = [(k, t, "en", f"site{k % 9}", len(t or "")) for k, t in texts.items()]
    packed = corpus_pipeline.run(spark, _folder(spark, tmp_path, docs, [(1, _prose(900, 3))])).collect()
    assert {r.doc_id for r in packed} == set(range(40))
    assert all(sum(r.length for r in packed if r.doc_id == k) == next(r.doc_tokens for r in packed if r.doc_id == k) for k in range(40))


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [], [])).collect() == []
