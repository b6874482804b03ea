"""Column expressions that read titles and links out of page-dump lines.

Every function here returns a Spark Column built from built-in expressions, so
extraction stays inside whole-stage code generation and runs on the executors.

Two title rules exist:

* the regex rule: the first capture of ``<title.*?>(.*?)</title>``, tabs
  removed, null when the line has no match;
* the slice rule: the text between the first literal ``<title>`` and the last
  ``</title>``, counting character offsets, with fixed fall-backs when either
  tag is missing.

Links are the non-overlapping captures of ``\\[\\[(.*?)\\]\\]`` in order.  Java's
``.`` stops at every line terminator; the per-record rule lets it stop only at
a line feed (the ``(?d)`` flag).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title and link patterns of the page-dump format.
TITLE_PATTERN = r"<title.*?>(.*?)</title>"
LINK_PATTERN = r"\[\[(.*?)\]\]"
LINK_PATTERN_LINE_FEED_ONLY = r"(?d)\[\[(.*?)\]\]"

# The title pattern with one more group around the capture and the closing tag:
# that group is non-empty exactly when the line matches, so one regex pass tells
# "no title" (empty group) from the empty title "<title></title>".
_TITLE_WITH_CLOSE_TAG = r"<title.*?>((.*?)</title>)"
_CLOSE_TAG = "</title>"
_OPEN_TAG = "<title>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tabs(c: Column | str) -> Column:
    """Remove every tab character."""
    return F.translate(_col(c), "\t", "")


def regex_title(value: Column | str) -> Column:
    """First capture of the title pattern, tabs removed; null when there is none."""
    m = F.regexp_extract(_col(value), _TITLE_WITH_CLOSE_TAG, 1)
    title = m.substr(F.lit(1), F.length(m) - len(_CLOSE_TAG))
    return F.when(m != "", strip_tabs(title))


def slice_title(value: Column | str) -> Column:
    """Title by character offsets, as the per-record variant cuts it.

    Starts just after the first ``<title>`` (offset 6 when absent) and ends at
    the last ``</title>`` (length - 1 when absent); empty when the end is not
    after the start.  A null line counts as empty.  Tabs are kept.
    """
    v = F.coalesce(_col(value), F.lit(""))
    first_open = F.instr(v, _OPEN_TAG)
    start = F.when(first_open > 0, first_open - 1 + len(_OPEN_TAG)).otherwise(F.lit(6))
    # The whole line is left when the tag is absent.
    after_close = F.length(F.substring_index(v, _CLOSE_TAG, -1))
    end = F.when(after_close < F.length(v), F.length(v) - after_close - len(_CLOSE_TAG)).otherwise(F.length(v) - 1)
    n = end - start
    return F.when(n > 0, v.substr(start + 1, n)).otherwise(F.lit(""))


def raw_links(value: Column | str, line_feed_only: bool = False) -> Column:
    """All link captures in order, untouched; null for a null line."""
    pattern = LINK_PATTERN_LINE_FEED_ONLY if line_feed_only else LINK_PATTERN
    return F.regexp_extract_all(_col(value), F.lit(pattern), 1)


def links(value: Column | str) -> Column:
    """All link targets in order with tabs removed; empty for a null line."""
    arr = F.transform(raw_links(value), lambda x: strip_tabs(x))
    return F.coalesce(arr, F.array().cast("array<string>"))


def per_record_links(value: Column | str) -> Column:
    """Link targets as the per-record variant finds them: tabs kept, '.' stops only at line feeds."""
    return F.coalesce(raw_links(F.coalesce(_col(value), F.lit("")), True), F.array().cast("array<string>"))


def link_base(target: Column | str) -> Column:
    """Canonical form of a link target: text before the first '|' or '#',
    outer spaces removed, first character upper-cased."""
    before = F.split(_col(target), r"[|#]", 2).getItem(0)
    trimmed = F.trim(before)
    return F.concat(F.upper(F.substring(trimmed, 1, 1)), trimmed.substr(F.lit(2), F.length(trimmed)))
