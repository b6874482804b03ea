"""Benchmark items of few words."""

from __future__ import annotations

from pagegraph.llm import decontaminate


def test_short_items_match_as_a_whole(spark):
    items = {n: " ".join(f"i{n}w{k}" for k in range(n)) for n in (1, 3, 5, 6, 9, 12)}
    around = " ".join(f"word{k}" for k in range(20))
    rows = [(n, f"{around} {text.upper()} {around} {text}") for n, text in items.items()] + [(100 + n, text) for n, text in items.items()]
    rows += [(200 + n, f"{around} {text.rpartition(' ')[0]} other {around}") for n, text in items.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.contaminated(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.n_agree) for r in found.collect()) == sorted((d + n, n, n) for n in items for d in (0, 100))
