"""Bring conversations of different layouts into one chat template, with a loss mask.

Records are JSON objects.  The hash of those of a record's nested field paths that any
mapping uses is its layout's fingerprint, which selects a mapping to canonical turns;
other fields do not matter.  Mappings are data, so a new layout needs no code.  Turns are written with control strings around them, and such
strings inside texts are escaped so that reading back restores every character.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before a role, between role and text, and after a text.
OPEN, MIDDLE, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"
#: Strings that chat templates give a meaning to.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_PLAIN = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
#: Names of the side that the model learns to speak for, and of the others.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: Field paths of a layout, and its turns: each a role and the fields that make its text.
#: ``path[]`` goes through a list; a role beginning with ``@`` is read from that field.
LAYOUTS: list[tuple[tuple[str, ...], list[tuple[str, tuple[str, ...]]]]] = [
    (("role", "text"), [("@role", ("text",))]),
    (("messages[].content", "messages[].role"), [("@messages[].role", ("messages[].content",))]),
    (("conversations[].from", "conversations[].value"), [("@conversations[].from", ("conversations[].value",))]),
    (("completion", "prompt"), [("user", ("prompt",)), ("assistant", ("completion",))]),
    (("prompt", "response"), [("user", ("prompt",)), ("assistant", ("response",))]),
    (("instruction", "output"), [("user", ("instruction",)), ("assistant", ("output",))]),
    (("input", "instruction", "output"), [("user", ("instruction", "input")), ("assistant", ("output",))]),
]


def field_paths(value: Any, at: str = "") -> set[str]:
    """Paths of all leaves of a JSON value; a list adds ``[]``, whatever its length."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: Iterable[str]) -> int:
    return zlib.crc32("\n".join(sorted(paths)).encode())


_USED = {path for paths, _ in LAYOUTS for path in paths}
_BY_FINGERPRINT: dict[int, list[tuple[str, tuple[str, ...]]] | None] = {fingerprint(paths): turns for paths, turns in LAYOUTS}


def _mapping(paths: set[str]) -> list[tuple[str, tuple[str, ...]]] | None:
    """The turns of the layout with most fields among those that a record has all fields of, or None."""
    used = paths & _USED
    key = fingerprint(used)
    if key not in _BY_FINGERPRINT:
        _, _BY_FINGERPRINT[key] = max(((len(fields), turns) for fields, turns in LAYOUTS if used.issuperset(fields)), key=lambda fit: fit[0], default=(0, None))
    return _BY_FINGERPRINT[key]


def _values(record: Any, path: str) -> list[Any]:
    found = [record]
    for name in path.split("."):
        found = [v.get(name.removesuffix("[]")) if isinstance(v, dict) else None for v in found]
        if name.endswith("[]"):
            found = [x for v in found for x in v or []]
    return found


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """(role, text) of a record's turns, or None where it is no JSON or of an unknown layout."""
    try:
        parsed = json.loads(record or "")
    except ValueError:
        return None
    mapping = _mapping(field_paths(parsed))
    if mapping is None:
        return None
    turns = []
    for role, fields in mapping:
        texts = zip(*(_values(parsed, f) for f in fields))
        texts = ["\n\n".join(str(t) for t in parts if t) if len(parts) > 1 else str("" if parts[0] is None else parts[0]) for parts in texts]
        names = _values(parsed, role[1:]) if role.startswith("@") else [role] * len(texts)
        turns += [(ROLES.get(n, n) if n is not None else "", t) for n, t in zip(names, texts)]
    return turns


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string, and of those already escaped."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][:-1], text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where in it the text that counts for the loss begins and ends."""
    head, body = f"{OPEN}{escape(role)}{MIDDLE}", escape(text)
    return head + body + CLOSE, len(head), len(head) + (len(body) if role == "assistant" else 0)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn; a role has no line feed."""
    role, _, text = formatted.removeprefix(OPEN).removesuffix(CLOSE).partition(MIDDLE)
    return unescape(role), unescape(text)


def format_conversations(records: DataFrame, key_col: str = "conv_id", order_col: str = "turn", record_col: str = "record") -> DataFrame:
    """One row for each turn: ``key_col``, ``order_col``, ``record`` (its record's digest and row, null for
    records of one turn), ``part`` (its place in its record), ``formatted``,
    and ``loss_begin`` and ``loss_end``, the characters of it that count for the loss.

    A conversation is one record or several, in the order of ``order_col`` (nulls first).
    Records with equal ones follow by their digest, those of one turn by their text.  The
    conversation's text is its rows' ``formatted`` in that order.  A
    null text is empty, and so is a null role.  Records that are null, no JSON or of an
    unknown layout give one row with a null ``formatted``, to be looked into.  Rows may repeat.
    """
    rows = records.select(F.col(key_col).cast("long").alias("key"), F.col(order_col).cast("long").alias("at"), F.col(record_col).alias("record"), F.monotonically_increasing_id().alias("row"))

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, at, record, row in zip(*(c.to_pylist() for c in batch.columns)):
                found = canonical_turns(record)
                several = f"{hashlib.md5(record.encode()).hexdigest()}-{row}" if found and len(found) > 1 else None
                out += [(key, at, several, k, *format_turn(*turn)) for k, turn in enumerate(found)] if found is not None else [(key, at, None, 0, None, None, None)]
            columns = list(zip(*out)) or [()] * 7
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "at", "record", "part", "formatted", "loss_begin", "loss_end"])

    made = rows.mapInArrow(turns, "key long, at long, record string, part long, formatted string, loss_begin long, loss_end long")
    return made.withColumnsRenamed({"key": key_col, "at": order_col})


def conversation_digests(formatted: DataFrame, key_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """Read formatted conversations back and sum each up in one row, to compare them with their source.

    ``n_turns``; ``turns_sha256`` of role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask; and
    ``formatted_chars``.  Turns stream through in order, so a conversation of any length
    takes no more memory than one batch.  Rows without ``formatted`` are left out.
    """
    columns = [F.col(key_col).alias("key"), F.col(order_col).alias("at"), "record", "part", "formatted", "loss_begin", "loss_end"]
    rows = formatted.where("formatted is not null").select(*columns).repartition("key")
    rows = rows.sortWithinPartitions("key", "at", F.coalesce("record", "formatted"), "part").drop("at", "record", "part")
    schema = pa.schema([("key", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        result = lambda s: (s["key"], s["turns"], s["all"].hexdigest(), s["chars"], s["loss"].hexdigest(), s["formatted"])
        for batch in batches:
            for key, text, begin, end in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now["key"] != key:
                    done += [result(now)] if now else []
                    now = {"key": key, "turns": 0, "all": hashlib.sha256(), "chars": 0, "loss": hashlib.sha256(), "formatted": 0}
                now["all"].update("".join(f"{x}\n" for x in read_turn(text)).encode())
                learned = unescape(text[begin:end])
                now["loss"].update(learned.encode())
                now["turns"], now["chars"], now["formatted"] = now["turns"] + 1, now["chars"] + len(learned), now["formatted"] + len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(result(now), schema)], schema=schema)

    made = rows.mapInArrow(digest, "key long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return made.withColumnRenamed("key", key_col)
