"""Token files: every document's ids in ascending doc_id order, as packed binary files.

A file is a run of segments. A segment holds whole documents: its byte
lengths, the documents' ids (i64, the smallest value for null), their token
counts and their tokens, the last two coded by ``packed_ints``. Each task
writes one file under a fresh name; a manifest, committed by Spark, lists the
files of the attempts that count, so lost executors and repeated attempts
leave no wrong data.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.batches import map_file, open_folder, text_slices, texts
from ticketlens.llm.packed_ints import PackedInts, pack
from ticketlens.llm.word_ids import word_encoder

NULL_ID = -(1 << 63)
MANIFEST = "part int, path string, n_documents long, n_tokens long"


def _segment(ids: list, counts: list[int], tokens: np.ndarray) -> bytes:
    parts = [np.array([NULL_ID if i is None else i for i in ids], "<i8").tobytes(),
             pack(np.array(counts, "<u4")), pack(tokens)]
    return np.array([len(p) for p in parts], "<u8").tobytes() + b"".join(parts)


def segments(data):
    """Per segment of a file's bytes: the documents' ids, their token counts, the coded tokens."""
    view, at = memoryview(data), 0
    while at < len(view):
        sizes = np.frombuffer(view, "<u8", 3, at).tolist()
        at += 24
        parts = []
        for size in sizes:
            parts.append(view[at:at + size])
            at += size
        yield np.frombuffer(parts[0], "<i8"), PackedInts(parts[1]).read(), PackedInts(parts[2])


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each document with ``end_id``, and write the files.

    Returns the manifest: part (files in ascending doc_id order), path,
    n_documents, n_tokens. A null text counts as empty, a null doc_id sorts
    first, and an empty table gives an empty manifest. Rows that share a
    doc_id stay beside each other. Other columns are ignored.
    """

    def write(batches):
        encoder = word_encoder(tokenizer_path)
        path, documents, total, out = f"{folder}/{uuid.uuid4().hex}.tokens", 0, 0, None
        end = np.array([end_id], "<u4").tobytes()
        for piece in text_slices(batches, "text"):
            coded = [x + end for x in encoder.encode(texts(piece, "text"))]
            counts = [len(x) // 4 for x in coded]
            if out is None:
                system, local = open_folder(path)
                system.create_dir(local.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(local)
            out.write(_segment(piece.column("doc_id").to_pylist(), counts, np.frombuffer(b"".join(coded), "<u4")))
            documents, total = documents + len(coded), total + sum(counts)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path],
                 "n_documents": [documents], "n_tokens": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start (tokens before it), n_tokens, ids_crc32.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                for ids, counts, coded in segments(map_file(path)):
                    data = memoryview(coded.read().astype("<u4", copy=False)).cast("B")
                    ends = np.cumsum(counts, dtype=np.int64)
                    sums = [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, mask=ids == NULL_ID), pa.array(start + ends - counts),
                         pa.array(counts.astype(np.int64)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
                    start += int(ends[-1])

    files = max(1, manifest.count())
    # The manifest has one row per file, each of them large.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole corpus as token files and read back each document's place and checksum."""
    from ticketlens.session import new_run_dir

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    manifest = write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), new_run_dir(spark, "token-files"))
    return read_token_files(manifest)
