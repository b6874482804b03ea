"""Column expressions for object names, paths and request checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operations the file manager accepts, spelled exactly.
VALID_OPS = ("upload", "download", "delete", "ls", "stats")
# Operations that act on one named object.
NAMED_OPS = ("upload", "download", "delete")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_from_path(path: Column | str) -> Column:
    """Last path segment after the final '/', with %XX escapes decoded as UTF-8.

    A '+' stays a '+' (only percent escapes are decoded), and so does a '%' that
    begins no escape.  A segment whose escapes are no UTF-8 is kept as it is.
    """
    seg = F.substring_index(_col(path), "/", -1)
    escaped = F.regexp_replace(F.replace(seg, F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25")
    decoded = F.try_url_decode(escaped)
    return F.coalesce(decoded, seg)


def top_folder(name: Column | str) -> Column:
    """Name up to, not including, the first '/'; the whole name when it has none."""
    return F.substring_index(_col(name), "/", 1)


def byte_length(content: Column | str) -> Column:
    """Byte length of a binary column as BIGINT."""
    return F.octet_length(_col(content)).cast("bigint")


def request_verdict(op: Column | str = "op", name: Column | str = "name", content: Column | str = "content") -> Column:
    """'valid', 'bad_op', 'missing_name' or 'missing_content' for one logged request."""
    op, name, content = _col(op), _col(name), _col(content)
    return (
        F.when(op.isNull() | ~op.isin(*VALID_OPS), F.lit("bad_op"))
        .when(op.isin(*NAMED_OPS) & (name.isNull() | (name == "")), F.lit("missing_name"))
        .when((op == "upload") & content.isNull(), F.lit("missing_content"))
        .otherwise(F.lit("valid"))
    )
