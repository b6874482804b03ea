"""Widespread lines of few words, or of scripts without spaces between words."""

from __future__ import annotations

import random

from pagegraph.llm import line_dedup


def test_short_widespread_lines_are_removed(spark):
    wide = ["Read more", "All rights reserved.", "版权所有，未经许可不得转载"]
    rows = [(k, "\n".join([*wide, "", "　", f"own {k}"]), f"site{k}") for k in range(6)]
    rows += [(10 + k, "Only four", f"site{k}") for k in range(4)]
    out = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out[0] == (rows[0][1], 0)
    assert all(out[k] == (f"\n　\nown {k}", 3) for k in range(1, 6))
    assert all(out[10 + k] == ("Only four", 0) for k in range(4))


def test_against_plain_count_of_sites(spark):
    """Lines near the threshold, repeated within and over documents; the first occurrence stays."""
    rng = random.Random(8)
    docs = [(k, "\n".join(rng.choices([f"line {n}" for n in range(40)] + ["", " "], k=rng.randrange(12))), rng.choice(["a", "b", "c", "d", "e", "f", None])) for k in range(70)]
    sites, first = {}, {}
    for k, text, site in docs:
        for at, line in enumerate(text.split("\n")):
            if line.strip():
                sites.setdefault(line, set()).update({site} - {None})
                first.setdefault(line, (k, at))
    gone = lambda k, at, line: len(sites.get(line, ())) >= 5 and first[line] != (k, at)
    expected = {k: "\n".join(line for at, line in enumerate(text.split("\n")) if not gone(k, at, line)) for k, text, _ in docs}
    found = line_dedup.remove_widespread_lines(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in found} == expected and any(len(s) in (4, 5) for s in sites.values())
