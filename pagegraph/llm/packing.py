"""Pack tokenized documents into sequences that never cross a document.

Each document's tokens are cut into pieces whose lengths are powers of two: as many
of the longest as fit, then the binary digits of the rest.  Every piece is a
sequence of its own, and sequences of one length share a bucket, so batches are
drawn from one bucket at a time and need no padding at all.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE splits text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts without adjacent spaces, where looking ahead decides nothing and costs half the time.
_SPLIT_SINGLE = _SPLIT.replace(r"|\s+(?!\S)", "")
_ADJACENT = re.compile(r"\s\s")
#: Documents tokenized before their pieces are handed on.
_ROWS = 500

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("tokens", pa.binary())]
)


@lru_cache(maxsize=2)
def _encoders(ranks: bytes, added: tuple[tuple[str, int], ...]):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return [tiktoken.Encoding("documents", pat_str=p, mergeable_ranks=table, special_tokens=dict(added)) for p in (_SPLIT, _SPLIT_SINGLE)]


def token_ids(text: str, ranks: bytes, added: tuple[tuple[str, int], ...] = ()) -> list[int]:
    """Token ids of a text under a byte-level BPE vocabulary and its ``added`` tokens, which are found whole."""
    general, single = _encoders(ranks, added)
    encoder = general if _ADJACENT.search(text) else single
    if any(token in text for token, _ in added):
        return encoder.encode(text, allowed_special="all")
    return encoder.encode_ordinary(text)


def added_tokens(vocabulary_path: str) -> tuple[tuple[str, int], ...]:
    """The tokens that a vocabulary's JSON file adds to its merges, such as the end of a text, with their ids."""
    with open(vocabulary_path, encoding="utf-8") as file:
        return tuple((t["content"], t["id"]) for t in json.load(file)["added_tokens"])


def piece_lengths(total: int, longest: int) -> list[int]:
    """``total`` as a sum of powers of two, none above ``longest``, from the largest down."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, ranks_path: str, longest: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", added: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """One row for each piece: ``doc_id``, ``start`` in the document's tokens, ``length``,
    ``doc_tokens`` (all of the document's, with its end), ``tokens`` (little-endian
    unsigned 32-bit ids), ``bucket`` (binary logarithm of the length), ``sequence_id``
    and ``offset`` in that sequence, always 0.

    ``ranks_path`` is a ``.tiktoken`` rank file that Spark's driver can read; ``longest``
    is a power of two; strings of ``added`` tokens have the ids given there, and are
    ordinary text otherwise.  Each document ends with ``end_id``, so null and empty texts give
    one piece of length 1.  Ids may be null or repeat; every row is packed on its own.
    Columns other than the two named are ignored.  No row is shuffled.
    """
    if longest & longest - 1 or longest < 1:
        raise ValueError("longest must be a power of two")
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                rows = []
                for doc, text in zip(*(batch.column(k).slice(first, _ROWS).to_pylist() for k in (0, 1))):
                    tokens = np.array([*token_ids(text or "", shared.value, added), end_id], "<u4").tobytes()
                    total, start = len(tokens) // 4, 0
                    for length in piece_lengths(total, longest):
                        rows.append((doc, start, length, total, tokens[4 * start : 4 * (start + length)]))
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    pieces = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, tokens binary"
    )
    return pieces.withColumns({"bucket": F.log2("length").cast("int"), "sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
