"""Real files of any name: loaded, cut into lines, exported."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re

import pytest

from pagegraph.plans import jobs as J
from pagegraph.plans import object_queries as OQ
from pagegraph.sources.files import read_files, read_text_lines
from tests.conftest import data_root


def test_load_folder(spark, tmp_path):
    files = {"_hidden": b"a", ".dot": b"", "deep/er/100%20 é?.gz": b"\x00\xff", "deep/_x": b"b" * 100_000, "deep/er/_x": b"c"}
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    (tmp_path / "in" / "empty folder").mkdir()
    J.load_folder(spark, str(tmp_path / "in"), str(tmp_path / "pool"))
    found = spark.read.parquet(str(tmp_path / "pool")).collect()
    assert sorted((r.name, r.length, bytes(r.content)) for r in found) == sorted((n.split("/")[-1], len(c), c) for n, c in files.items())
    with pytest.raises(FileNotFoundError):
        J.load_folder(spark, str(tmp_path / "none"), str(tmp_path / "pool2"))


def test_unreadable_file_is_named(spark, tmp_path):
    """A file that is gone by the time it is read."""
    (tmp_path / "fleeting").write_bytes(b"x")
    files = read_files(spark, str(tmp_path))
    (tmp_path / "fleeting").unlink()
    with pytest.raises(Exception, match="cannot read .*fleeting"):
        files.collect()


@pytest.mark.parametrize("split", [1, 2, 3, 7, 1000])
def test_text_lines_over_any_split(spark, tmp_path, split):
    chance = random.Random(split)
    text = "".join(chance.choice(["a", "é", "long line", "\n", "\r", "\r\n"]) for _ in range(120)) + chance.choice(["", "\n", "\r\n", "end"])
    (tmp_path / "_dump.gz").write_bytes(text.encode())
    lines = re.split("\r\n?|\n", text)
    expected = sorted(lines if lines[-1] else lines[:-1])
    assert sorted(r.value for r in read_text_lines(spark, str(tmp_path / "_dump.gz"), split).collect()) == expected
    (tmp_path / "packed").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "empty").write_bytes(b"")
    assert sorted(r.value for r in read_text_lines(spark, str(tmp_path), split).collect()) == sorted(expected * 2)


def test_export_pool(spark, tmp_path):
    names = ["a", "a/b", "a/b/c d é", "x/../y", "/abs", "end/", "..", "z" * 256, "é" * 127, "_h/.i", "e", "nul\0"]
    pool = spark.createDataFrame([(n, f"{k}".encode() if n != "e" else b"") for k, n in enumerate(names)], "name string, content binary")
    found = {r.name: r for r in J.export_pool(pool, str(tmp_path / "out")).collect()}
    fit = {"a/b/c d é", "é" * 127, "_h/.i", "e"}
    assert {n for n, r in found.items() if r.exported} == fit and found.keys() == set(names)
    written = {os.path.relpath(os.path.join(d, f), tmp_path / "out") for d, _, fs in os.walk(tmp_path / "out") for f in fs}
    assert written == fit
    for name, row in found.items():
        content = (tmp_path / "out" / name).read_bytes() if row.exported else None
        assert (row.num_bytes, row.content_md5) == ((len(content), hashlib.md5(content).hexdigest()) if row.exported else (None, None))
    with pytest.raises(FileExistsError):
        J.export_pool(pool, str(tmp_path / "out"))


def test_export_query_keeps_every_object(spark):
    folder = os.path.join(data_root(), "odd")
    found = OQ.export_pool_to_folder_query(spark, folder)
    assert found.count() == OQ.pool(spark, folder).count()
