"""Samples of labelled texts with many copies among them."""

from __future__ import annotations

from pagegraph.llm.sampling import sample_per_label


def test_copies_take_no_other_text_s_place(spark):
    rows = [(f"text {k}", "a") for k in range(400)] + [("copied", "a")] * 4000 + [("copied", "b")] * 500 + [("other", "b")]
    sample = sample_per_label(spark.createDataFrame(rows, "text string, label string"), "text", "label", 100)
    chosen = [r.text for r in sample if r.label == "a"]
    assert 60 <= len(chosen) <= 160 and len(set(chosen)) == len(chosen)
    assert [r.text for r in sample if r.label == "b"] == ["copied", "other"]
