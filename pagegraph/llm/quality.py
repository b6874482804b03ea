"""Document quality from rules that vote, weighed by how far they can be trusted.

Each rule reads a few counts of a document and votes for good, for bad, or not at
all.  Expectation-maximisation over the counts of all vote patterns estimates how
often each rule is right, without any labels; a document's votes, each weighed by its
rule's accuracy, then give the probability that it is good.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.session import write_table_once

_BLANKS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
GOOD, BAD, NONE = 1, -1, 0


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules read; null texts count as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``
    (words within three-word sequences that the text holds more than once),
    ``n_upper``, ``n_marks`` (exclamation and question marks) and ``n_lines``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    worded = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(_BLANKS))) > 0)
    solid = F.translate(text, _BLANKS, "")
    docs = docs.withColumns(
        {
            "_words": F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \t-\r]+")).otherwise(F.array().cast("array<string>")),
            "_worded": worded,
            "_solid": solid,
        }
    )
    words, solid = F.col("_words"), F.col("_solid")
    # A three-word sequence is its hash, rounded down to a multiple of the word count, plus its position:
    # equal ones sort together.
    docs = docs.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(solid).cast("long"),
            "n_symbols": (F.length(solid) - F.length(F.translate(solid, _SYMBOLS, ""))).cast("long"),
            "n_upper": (F.length(solid) - F.length(F.translate(solid, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long"),
            "n_marks": (F.length(solid) - F.length(F.translate(solid, "!?", ""))).cast("long"),
            "n_lines": F.size("_worded").cast("long"),
            "n_dup_lines": (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"),
            "_room": F.greatest(F.size(words), F.lit(1)).cast("long"),
            "_threes": F.slice(F.transform(words, lambda w, i: F.shiftright(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), 1)), 1, F.greatest(F.size(words) - 2, F.lit(0))),
        }
    )
    room = F.col("_room")
    placed = F.sort_array(F.transform("_threes", lambda h, i: h - F.pmod(h, room) + i))
    docs = docs.withColumn("_placed", placed)
    head = lambda x: x - F.pmod(x, room)
    twice = F.filter("_placed", lambda x, i: F.coalesce(head(x) == head(F.get("_placed", i + 1)), F.lit(False)) | F.coalesce(head(x) == head(F.get("_placed", i - 1)), F.lit(False)))
    at = F.sort_array(F.transform(twice, lambda x: F.pmod(x, room)))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(at, start, lambda s, x: F.struct((x + 3).alias("end"), (s.n + 3 - F.greatest(s.end - x, F.lit(0))).alias("n")), lambda s: s.n)
    return docs.withColumn("n_repeat_words", covered).drop("_words", "_worded", "_solid", "_room", "_threes", "_placed")


def rules() -> dict[str, Column]:
    """The rules by name: each votes GOOD, BAD or NONE from a document's counts.

    Only two rules speak for a document, so that one well-founded objection can outweigh them.
    """
    words, lines, chars = (F.greatest(c, F.lit(1)) for c in ("n_words", "n_lines", "word_chars"))
    symbols, marks, upper = F.col("n_symbols") / words, F.col("n_marks") / words, F.col("n_upper") / chars
    against = lambda doubt: F.when(doubt, BAD).otherwise(NONE)
    return {
        "plain_characters": F.when((symbols >= 0.15) | (marks >= 0.3) | (upper >= 0.3), BAD)
        .when((symbols <= 0.02) & (marks <= 0.05) & (upper <= 0.1), GOOD)
        .otherwise(NONE),
        "length": F.when(F.col("n_words") < 20, BAD).when(F.col("n_words") >= 50, GOOD).otherwise(NONE),
        "repeats": against(F.col("n_repeat_words") / words >= 0.3),
        "capitals": against(upper >= 0.3),
        "marks": against(marks >= 0.3),
        "repeated_lines": against(F.col("n_dup_lines") / lines >= 0.5),
        "word_length": against(~(chars / words).between(2, 15)),
    }


def estimate_accuracies(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 50) -> list[float]:
    """How often each rule is right when it votes, from every combination of votes and its number of documents.

    A document starts as good unless some rule votes against it; good and bad are taken
    as equally likely before any vote.  Nine right votes in ten are added for each rule,
    so that one that never votes has an accuracy too.
    """
    good = [0.02 if BAD in votes else 0.98 for votes, _ in patterns]
    accuracies: list[float] = []
    for _ in range(rounds):
        accuracies = []
        for rule in range(len(patterns[0][0]) if patterns else 0):
            cast = [(g if votes[rule] == GOOD else 1 - g, n) for g, (votes, n) in zip(good, patterns) if votes[rule] != NONE]
            accuracies.append((sum(right * n for right, n in cast) + 9) / (sum(n for _, n in cast) + 10))
        weights = [vote_weight(a) for a in accuracies]
        good = [1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, votes)))) for votes, _ in patterns]
    return accuracies


def vote_weight(accuracy: float) -> float:
    """Log-odds that one vote of a rule adds."""
    return math.log(accuracy / (1 - accuracy))


def judge(docs: DataFrame, text_col: str = "text", columns: Sequence[str] | None = None) -> DataFrame:
    """Add the counts, ``quality`` (probability of being good), ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of them in
    repeated three-word sequences; these are never kept.  Others are kept from a
    probability of one half on.  ``columns`` names the columns to carry along (default:
    all); columns with the names of results are replaced.  Null texts count as empty and
    fail.  Rows may repeat.  The vote patterns sent to Spark's driver number at most
    three to the power of the rules, whatever the input.
    """
    results = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines", "quality", "base_failed", "kept", "votes"}
    carried = [c for c in (docs.columns if columns is None else columns) if c not in results]
    counted = with_counts(docs.select(*carried, *([] if text_col in carried else [text_col])), text_col)
    votes = rules()
    counted = counted.withColumn("votes", F.array(*votes.values()))
    counted = write_table_once(counted if text_col in carried else counted.drop(text_col), "counted")

    patterns = [(r.votes, r["count"]) for r in counted.groupBy("votes").count().orderBy("votes").collect()]
    odds = F.lit(0.0)
    for k, accuracy in enumerate(estimate_accuracies(patterns)):
        odds += F.get("votes", F.lit(k)) * vote_weight(accuracy)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.withColumns({"quality": 1 / (1 + F.exp(-odds)), "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop("votes")
