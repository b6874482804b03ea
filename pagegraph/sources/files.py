"""Real files of any name: listed, read, cut into lines and written by Spark tasks.

Spark's own file sources skip empty files and names that begin with ``_`` or ``.``, and
unpack or not by a name's ending.  These readers look at no name.  Paths are those of a
file system that pyarrow opens on every executor: a shared folder, HDFS, S3 or GCS.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.session import write_table_once

#: Bytes of a text file that one task reads, and bytes of files handed to Spark at a time.
SPLIT_BYTES, BATCH_BYTES = 64 << 20, 32 << 20
_GZIP = b"\x1f\x8b"
_END = re.compile(rb"\r\n?|\n")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it; names are taken literally, without escapes."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    host, _, inside = rest.removeprefix("//").partition("/")
    store, base = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return store, f"{base.rstrip('/')}/{inside}"


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, modificationTime, length)`` of the file at ``path``, or of all files below that folder at any depth.

    Folders of one level are listed in parallel, then those found in them.  A path that
    doesn't exist is an error; links that lead nowhere are no files.
    """
    store, inside = open_store(path)
    kind = store.get_file_info(inside).type
    if kind == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    single = kind == fs.FileType.File
    schema = pa.schema([("path", pa.string()), ("modificationTime", pa.timestamp("us", "UTC")), ("length", pa.int64())])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parent in batch.column("path").to_pylist():
                store, inside = open_store(parent)
                found = store.get_file_info([inside] if single else fs.FileSelector(inside))
                name = lambda f: parent if single else f"{parent.rstrip('/')}/{f.base_name}"
                yield _rows(schema, [(name(f), f.mtime or datetime.datetime.fromtimestamp(0, datetime.UTC), None if f.type == fs.FileType.Directory else f.size or 0) for f in found])

    folders, levels = spark.createDataFrame([(path,)], "path string"), []
    while True:
        level = write_table_once(folders.mapInArrow(listed, "path string, modificationTime timestamp, length long"), "listing")
        levels.append(level.where("length is not null"))
        folders = level.where("length is null").select("path")
        if folders.isEmpty():
            return reduce(DataFrame.union, levels)
        folders = folders.repartition(spark.sparkContext.defaultParallelism)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, modificationTime, length, content)`` of every file below ``path``; one that can't be read fails the job by name."""
    schema = pa.schema([("path", pa.string()), ("modificationTime", pa.timestamp("us", "UTC")), ("length", pa.int64()), ("content", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for name, time in zip(batch.column("path").to_pylist(), batch.column("modificationTime").to_pylist()):
                try:
                    store, inside = open_store(name)
                    with store.open_input_stream(inside, compression=None) as file:
                        content = file.read()
                except OSError as error:
                    raise OSError(f"cannot read {name}: {error}") from error
                rows.append((name, time, len(content), content))
                size += len(content)
                if size >= BATCH_BYTES:
                    yield _rows(schema, rows)
                    rows, size = [], 0
            yield _rows(schema, rows)

    listing = list_files(spark, path)
    return listing.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(read, "path string, modificationTime timestamp, length long, content binary")


def _lines_begun_in(file: pa.NativeFile, begin: int, end: int) -> list[bytes]:
    """The lines whose first byte lies from ``begin`` to before ``end``, without their LF, CR or CR LF."""
    file.seek(max(0, begin - 1))
    data = file.read(end - max(0, begin - 1))
    start = 0
    if begin:
        before, data = data[:1], data[1:]
        if before == b"\r" and data[:1] == b"\n":
            start = 1
        elif before not in (b"\r", b"\n"):
            first = _END.search(data)
            start = first.end() if first else len(data)
    if start >= len(data):
        return []
    parts = [data[start:]]
    while not parts[-1].endswith((b"\r", b"\n")) and (more := file.read(1 << 20)):
        stop = re.search(rb"[\r\n]", more)
        parts.append(more[: stop.end()] if stop else more)
    lines = _END.split(b"".join(parts))
    return lines if lines[-1] else lines[:-1]


def read_text_lines(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """``value``: every line of the text file at ``path``, or of all files below that folder.

    Lines end with LF, CR or CR LF.  Text is UTF-8; broken characters are replaced.  Large
    files are read by several tasks.  A file that begins as gzip does is unpacked, by one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, begin, length in zip(*(batch.column(c).to_pylist() for c in ("path", "begin", "length"))):
                store, inside = open_store(name)
                with store.open_input_file(inside) as file:
                    packed = file.read(2) == _GZIP
                    if not packed:
                        lines = _lines_begun_in(file, begin, min(length, begin + split_bytes))
                    elif begin == 0:
                        file.seek(0)
                        lines = _END.split(pa.CompressedInputStream(file, "gzip").read())
                        lines = lines if lines[-1] else lines[:-1]
                    else:
                        lines = []
                if begin == 0 and lines:
                    lines[0] = lines[0].removeprefix(b"\xef\xbb\xbf")
                for k in range(0, len(lines), 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array([x.decode("utf-8", "replace") for x in lines[k : k + 10_000]], pa.string())], names=["value"])

    listing = list_files(spark, path).where("length > 0")
    parts = listing.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("begin"))
    return parts.repartition(spark.sparkContext.defaultParallelism * 4, "path", "begin").mapInArrow(read, "value string")


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to the file ``name`` below ``folder``; '/' in a name starts a subfolder.

    Returns ``(name, num_bytes, content_md5)`` of the files as read back.  Names must be
    unique and fit for files.  A task that runs again writes the same files.  A file that
    can't be written fails the job by name.
    """
    schema = pa.schema([("name", pa.string()), ("num_bytes", pa.int64()), ("content_md5", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content")):
                try:
                    store, inside = open_store(f"{folder.rstrip('/')}/{name}")
                    store.create_dir(inside.rpartition("/")[0], recursive=True)
                    with store.open_output_stream(inside, compression=None) as file:
                        file.write(content.as_buffer())
                    with store.open_input_stream(inside, compression=None) as file:
                        back = file.read()
                except OSError as error:
                    raise OSError(f"cannot write {name}: {error}") from error
                rows.append((name, len(back), hashlib.md5(back).hexdigest()))
            yield _rows(schema, rows)

    return write_table_once(files.select("name", "content").mapInArrow(write, "name string, num_bytes long, content_md5 string"), "written-files")
