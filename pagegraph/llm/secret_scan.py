"""Find credentials in texts: by their known forms, and by how random they look.

Matches are spans of code points, found inside Spark's own string functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms by kind: the pattern, and where a match also needs a long enough value, that value's group and least length.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 0),
    "hex": (r"[0-9a-f]{24,}", 0, 0),
}
#: Strings that may be random, and the window over which their entropy is taken.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
WINDOW = 20
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Strings without digits; words among them are told by their letter pairs.
LETTERS = "^[A-Za-z+/_-]+$"
#: Character classes in order of choice: the form of a string of that class, and the bits a character from which it looks random.
#: Of random strings of 20 digits or 20 letters, 98 in 100 reach theirs.
CLASSES = [("^[0-9]+$", 2.55), ("^([0-9a-f]+|[0-9A-F]+)$", 3.0), (LETTERS, 3.2), ("(?=.*[0-9])(?=.*[A-Za-z])", 3.7)]
#: Letter pairs common in European languages: most of those in words, and a fifth of those in random letters.
PAIRS = (
    "th he in er an re nd on en at ou ed ha to or it is hi es ng ti ar te se st as le al ve co me de ne ic ro ri li io ea ra ce ll ch "
    "ma om ur si ta la el ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na "
    "ul ni ts mo ow pa im mi ai sh ir su id os iv ia am ci vi pl ig tu ev ry ab ei be ck sc au eu nt ht ft ue qu da do ag op ap"
).split()
#: Harmless strings that look random: UUIDs, digests named as such, times down to a second's fractions, runs of the alphabet, documented examples.
ALLOWED = [
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "(?i)^(md5|sha[0-9]+)[-_]",
    "^(19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9][0-9]{6,9}$",
    "(?i)abcdefghij|0123456789",
    "EXAMPLE",
]
_MARK, _OTHER = "\x01", "\x02"
_SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _spans(text: Column, kind: str, rank: int, pattern: str, accept) -> Column:
    """Spans of a pattern's matches that ``accept`` holds for: marks are put around all matches, and the text cut there."""
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("matched"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        end = state.at + F.length(part)
        span = F.struct(state.at.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(state.matched & accept(part), F.concat(state.spans, F.array(span))).otherwise(state.spans)
        return F.struct(end.alias("at"), (~state.matched).alias("matched"), spans.alias("spans"))

    return F.aggregate(parts, start, step, lambda state: state.spans)


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``window`` characters in a row, 31 at most.

    Moving on by one character changes two counts.  The fold keeps all counts, five bits
    each, and the sum of ``n * log2(n)`` over them, so time grows with the length of the
    text alone.  Characters that no candidate has count as one.
    """
    slot = F.transform(F.split(text, ""), lambda c: F.position(c, F.lit(SYMBOLS)))
    moves = F.zip_with(slot, F.slice(F.concat(F.array_repeat(F.lit(-1), window), slot), F.lit(1), F.size(slot)), lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    weight = F.lit([n * log2(n) if n else 0.0 for n in range(window + 2)])
    place, shift = lambda c: F.floor(c / 12).cast("int"), lambda c: (c % 12 * 5).cast("int")
    count = lambda counts, c: F.call_function("shiftright", F.get(counts, place(c)), shift(c)).bitwiseAND(31).cast("int")
    one = lambda c, k: F.when(place(c) == k, F.call_function("shiftleft", F.lit(1).cast("long"), shift(c))).otherwise(0)
    start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("sum"), F.lit(window * 99.0).alias("low"), F.array_repeat(F.lit(0).cast("long"), len(SYMBOLS) // 12 + 1).alias("counts"))

    def step(s: Column, move: Column) -> Column:
        gone = count(s.counts, move.old)
        n = count(s.counts, move.new) - F.when(move.old == move.new, 1).otherwise(0)
        total = s["sum"] - F.when(move.old >= 0, F.get(weight, gone) - F.get(weight, gone - 1)).otherwise(0.0) + F.get(weight, n + 1) - F.get(weight, n)
        counts = F.transform(s.counts, lambda x, k: x + one(move.new, k) - F.when(move.old >= 0, one(move.old, k)).otherwise(0))
        low = F.when(s["at"] >= window - 1, F.least(s.low, total)).otherwise(s.low)
        return F.struct((s["at"] + 1).alias("at"), total.alias("sum"), low.alias("low"), counts.alias("counts"))

    return F.aggregate(moves, start, step, lambda s: F.log2(F.lit(float(window))) - s.low / window)


def _made_of_words(part: Column) -> Column:
    """Whether a string without digits has common letter pairs for half of its pairs or more."""
    count = lambda pairs: F.regexp_count(F.lower(part), F.lit(f"(?={pairs})"))
    return part.rlike(LETTERS) & (count("|".join(PAIRS)) * 2 >= count("[a-z][a-z]"))


def _looks_random(part: Column, allowed: Sequence[str]) -> Column:
    least = F.lit(99.0)
    for form, bits in reversed(CLASSES):
        least = F.when(part.rlike(form), bits).otherwise(least)
    harmless = F.lit(False)
    for pattern in allowed:
        harmless |= part.rlike(pattern)
    return F.when((least > 9) | harmless | _made_of_words(part), False).otherwise(highest_entropy(part) >= least)


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: Sequence[str] = tuple(ALLOWED)) -> DataFrame:
    """Add ``secrets``: every found span as ``start``, ``rank``, ``kind`` and ``end`` (exclusive), in order.

    Kinds are those of ``FORMS``, which are always reported, and ``entropy`` for strings
    that look random for their class of characters, lie in no other span and match none
    of the ``allowed`` patterns.  Null and empty texts have no spans.  Rows may repeat;
    all columns are kept, and one named ``secrets`` is replaced.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), _MARK, _OTHER)
    known = []
    for rank, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        long_enough = (lambda part, p=pattern, g=group, n=least: F.length(F.regexp_extract(part, p, g)) >= n) if group else (lambda part: F.lit(True))
        known.append(_spans(text, kind, rank, pattern, long_enough))
    docs = docs.withColumns({"_known": F.concat(*known), "_random": _spans(text, "entropy", len(FORMS), CANDIDATE, lambda part: _looks_random(part, allowed))})
    new = F.filter("_random", lambda r: ~F.exists("_known", lambda k: (k.start <= r.start) & (k.end >= r.end)))
    return docs.withColumn("secrets", F.array_sort(F.concat("_known", new))).drop("_known", "_random")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
