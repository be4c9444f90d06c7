"""Whole files as rows: each written under a key of its own, or read back, by the tasks that hold them.

Spark's own readers skip names that start with ``_`` or ``.``, even when such a file is asked for by
its path, and its writers choose file names themselves. Roots and paths are paths or URIs that all
executors reach.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T

# Characters that Spark writes as %XX in the folder names of partitions.
_ESCAPED = str.maketrans({c: f"%{ord(c):02X}" for c in [*map(chr, range(1, 32)), *"\"#%'*/:=?\\{[]^\x7f"]})
LINES_AT_ONCE = 1 << 16


def file_path(key: str) -> str:
    """Where a key lies below the store's root: the key itself, as long as a file system can tell it apart.

    Empty parts, ``.`` and ``..`` would lead to another key's file, or out of the store. They, and
    parts that start with ``%``, get a ``%`` in front.
    """
    return "/".join(f"%{part}" if part in ("", ".", "..") or part.startswith("%") else part for part in key.split("/"))


def _store(store: fs.FileSystem, path: str, content: bytes) -> bytes | None:
    """Write one file unless there is one; return what the file then holds, null if it can't be written."""
    try:
        if store.get_file_info(path).type == fs.FileType.NotFound:
            store.create_dir(path.rpartition("/")[0], recursive=True)
            part = f"{path}.{uuid.uuid4().hex}.part"
            with store.open_output_stream(part) as out:
                out.write(content)
            store.move(part, path)
        with store.open_input_file(path) as file:
            return file.read()
    except OSError:
        return None


def write_each(rows: DataFrame, root: str, key: str, content: str) -> DataFrame:
    """Write each row's binary ``content`` to the file of its ``key``; the column then holds what was read back.

    Rows without content are passed on. A file appears whole or not at all, so a task that runs again finds its own file and goes on. A file
    that is there already is never replaced: what it holds is returned, and the caller sees whether
    that is the content it wanted there. Run the result once and store it.
    """
    at, columns = rows.columns.index(content), rows.columns
    if not isinstance(rows.schema[content].dataType, T.BinaryType):
        raise TypeError(f"{content} must be binary")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            kept = [None if c is None else _store(store, f"{base}/{file_path(k)}", c)
                    for k, c in zip(batch.column(key).to_pylist(), batch.column(content).to_pylist(), strict=True)]
            yield pa.record_batch([pa.array(kept, pa.binary()) if i == at else c for i, c in enumerate(batch.columns)], names=columns)

    return rows.mapInArrow(write, rows.schema)


def partition_path(names: Iterable[str], values: Iterable[str | None]) -> str:
    """The folder in which Spark looks for rows with these values of the partition columns."""
    return "/".join(f"{n}={v.translate(_ESCAPED) if v else '__HIVE_DEFAULT_PARTITION__'}" for n, v in zip(names, values, strict=True))


def write_lines(rows: DataFrame, root: str, place: list[str], order: list[str], line: str) -> None:
    """Write ``line`` of all rows as text, one file for each value of ``place``, in the folders of a partitioned table.

    What ``root`` held before is replaced. Tasks put each file in its final place themselves, so any number of
    files costs the driver nothing. They stream a file's lines from their sorted input and hold no group in
    memory. A file appears whole or not at all; a task that runs again leaves those of its first run alone.
    """
    rows.select(*place, line).limit(0).write.mode("overwrite").partitionBy(*place).text(root)
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(part: Iterable[Row]) -> None:
        store, base = fs.FileSystem.from_uri(root)
        for values, group in groupby(part, key=lambda row: row[:-1]):
            folder = f"{base}/{partition_path(place, values)}"
            path = f"{folder}/lines.txt"
            if store.get_file_info(path).type != fs.FileType.NotFound:
                continue
            store.create_dir(folder, recursive=True)
            unfinished = f"{folder}/.{uuid.uuid4().hex}.part"
            with store.open_output_stream(unfinished, buffer_size=LINES_AT_ONCE) as out:
                for row in group:
                    out.write(f"{row[-1]}\n".encode())
            store.move(unfinished, path)

    # A fixed number of parts: small tables with many files would otherwise be written by one task.
    rows.repartition(width, *place).sortWithinPartitions(*place, *order).select(*place, line).foreachPartition(write)


def read_each(rows: DataFrame, path: str) -> DataFrame:
    """Add ``content``, the bytes of the file at each row's ``path``. A file that can't be read is an error."""
    schema = T.StructType([*rows.schema.fields, T.StructField("content", T.BinaryType())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, uri in enumerate(batch.column(path).to_pylist()):
                store, place = fs.FileSystem.from_uri(uri)
                with store.open_input_file(place) as file:
                    content = pa.array([file.read()], pa.binary())
                yield pa.record_batch([*batch.slice(i, 1).columns, content], names=schema.names)

    return rows.mapInArrow(read, schema)


def entries(store: fs.FileSystem, folder: str, recursive: bool = False) -> list[fs.FileInfo]:
    """What a folder holds. Links in it that lead nowhere are listed too, so that opening them fails."""
    found = store.get_file_info(fs.FileSelector(folder, recursive=recursive))
    if isinstance(store, fs.LocalFileSystem):
        lost = set(os.listdir(folder)) - {f.path[len(folder):].strip("/").partition("/")[0] for f in found}
        found += store.get_file_info([f"{folder}/{name}" for name in sorted(lost)])
    return found


def list_each(folders: DataFrame, depth: int) -> DataFrame:
    """(folder, path): the folders ``depth`` levels below each ``folder``; ``path`` is the part below it.

    One level is listed at a time, each folder by the task that holds it, so no task or driver holds a whole tree.
    """
    width = int(folders.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def below(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, base = fs.FileSystem.from_uri(folder)
                found = store.get_file_info(fs.FileSelector(f"{base}/{path}".rstrip("/")))
                names = [f"{path}/{f.base_name}".lstrip("/") for f in found if f.type == fs.FileType.Directory]
                yield pa.record_batch([pa.array([folder] * len(names), pa.string()), pa.array(names, pa.string())], names=["folder", "path"])

    found = folders.selectExpr("folder", "'' AS path")
    for _ in range(depth):
        found = found.mapInArrow(below, "folder string, path string").repartition(width)
    return found
