"""The prefix trie against a plain recursive count.  All turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

from pagegraph.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, conv long"


def _plainly(talks):
    """Every node of the trie of ``talks``, a list of turns for each id."""
    members, ends = {}, {}
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members.setdefault(tuple(talks[c][:d]), []).append(c)
        ends.setdefault(tuple(talks[c]), []).append(c)
    sums, found = {}, set()
    for start in sorted(members, key=len, reverse=True):
        below = [s for s in members if s[:-1] == start and s]
        leaves = sum(sums[s][0] for s in below) or 1
        saved = sum(sums[s][1] for s in below) + (len(members[start]) - 1) * (len(start[-1][1]) if start else 0)
        sums[start] = leaves, saved
        digest = sha256(",".join(map(str, ends.get(start, []))).encode()).hexdigest()
        found.add((members[start][0], len(start), members[start[:-1]][0] if start else None, len(members[start]), len(below), leaves, saved, digest))
    return found


def test_against_plain_count(spark):
    """Short and long talks that part at, before and behind the ends of blocks, copies, and silent ones."""
    chance = random.Random(5)
    talks = {}
    for c in chance.sample(range(1000), 60):
        base = talks[chance.choice(list(talks))] if talks and chance.random() < 0.8 else []
        talks[c] = base[: chance.randrange(14)] + [(chance.choice(["user", "", "bot"]), chance.choice(["", "yes", "no é", "yes" * 50])) for _ in range(chance.choice([0, 0, 1, 3, 9]))]
    rows = [(c, k or None, role or None, text or None, "clash", 0) for c, said in talks.items() for k, (role, text) in enumerate(said)]
    chance.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "", 0)], SCHEMA), ids).collect()
    assert {tuple(r) for r in found} == _plainly(talks) and len(found) == len({(r.conv_id, r.depth) for r in found})


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, "user", "hi", "", 0)] * 2 + [(2, 5, "user", "hi", "", 0)]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == _plainly({1: [("user", "hi")] * 2, 2: [("user", "hi")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
