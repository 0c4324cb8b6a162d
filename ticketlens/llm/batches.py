"""Helpers for tasks that work on Arrow batches of texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spark runs a task on every core; threads of the tokenizer would only add memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_slices(batches, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` into pieces whose ``column`` holds about ``size`` bytes of text.

    Rows are never split, so a single longer text makes a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, null as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def token_ids(tokenizer, words: list[str], step: int = 5000) -> Iterator[list[int]]:
    """Each word's ids from a ``tokenizers`` tokenizer, a few words at a time: their encodings are large."""
    for start in range(0, len(words), step):
        for found in tokenizer.encode_batch_fast(words[start:start + step], add_special_tokens=False):
            yield found.ids


class Remembered(dict):
    """Results by word. Of words not used for long, at most ``keep`` are held besides ``keep`` recent ones."""

    def __init__(self, keep: int):
        super().__init__()
        self.keep, self.older = keep, {}

    def make_room(self) -> None:
        """To call before each batch: what a batch has asked for stays until the next one."""
        if len(self) > self.keep:
            self.older = dict(self)
            self.clear()

    def missing(self, words: set[str]) -> list[str]:
        """Those of ``words`` without a result; the others are recent from now on."""
        new = words - self.keys()
        known = new & self.older.keys()
        self.update((w, self.older[w]) for w in known)
        return list(new - known)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's URI or plain path."""
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, data: bytes) -> None:
    system, path = open_folder(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path) as out:
        out.write(data)


def map_file(uri: str) -> pa.Buffer:
    """The file's bytes: memory-mapped where the folder is mounted, else read."""
    system, path = open_folder(uri)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with system.open_input_file(path) as source:
        return source.read_buffer()
