"""SentencePiece encoding and decoding through a table of distinct chunks.

The model writes a space as a marker. Where none of its pieces has a marker
behind another character, no merge crosses from one word into the next one's
marker. A text is then a row of chunks, each a run of markers and the
characters up to the next run, and every chunk has the same ids wherever it
stands. So each distinct chunk is segmented once by the library, and its ids
are joined back by position.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from ticketlens.llm.batches import Remembered, column, text_slices, texts
from ticketlens.llm.token_files import tokenizer_file

MARKER = "▁"
CHUNK = re.compile(" +[^ ]*")
#: Chunks without further spaces, line ends or bytes of their own can share one call of the library.
PLAIN_CHUNK = re.compile(" [!-~¡-ɏ]+")


class ChunkEncoder:
    """Ids as the library gives them for whole texts, as little-endian int32 bytes."""

    def __init__(self, model_path: str, keep: int = 200_000):
        self.model = SentencePieceProcessor(model_file=model_path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError(f"pieces of {model_path} cross white space, so its texts cannot be cut into chunks")
        if self.model.encode(" ", out_type=str) != [2 * MARKER]:
            raise ValueError(f"{model_path} changes white space, so its texts cannot be cut into chunks")
        self.opens = np.array([p.startswith(MARKER) for p in pieces])
        self.marker = np.array([self.model.piece_to_id(MARKER)], "<i4").tobytes()
        self.table = Remembered(keep)

    def segment(self, chunks: list[str], step: int = 500) -> None:
        """Add distinct ``chunks`` to the table. Plain ones go together as one text, cut where a piece has a marker."""
        plain = [c for c in chunks if PLAIN_CHUNK.fullmatch(c)]
        for start in range(0, len(plain), step):
            some = plain[start:start + step]
            ids = np.array(self.model.encode("".join(some)[1:]), "<i4")
            ends = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), ids.nbytes]
            coded = ids.tobytes()
            self.table.update(zip(some, (coded[a:b] for a, b in zip(ends, ends[1:])), strict=True))
        others = [c for c in chunks if c not in self.table]
        # The library puts a marker before each text, which stands for the chunk's first space.
        self.table.update((c, np.array(ids, "<i4").tobytes()) for c, ids in
                          zip(others, self.model.encode([c[1:] for c in others], num_threads=1)))
        if " " in others:  # of an empty text it makes nothing
            self.table[" "] = self.marker

    def encode(self, texts: list[str]) -> list[bytes]:
        # A marker in the text itself is the same character to the model as a space.
        split = [CHUNK.findall(" " + t.replace(MARKER, " ")) if t else [] for t in texts]
        self.table.make_room()
        self.segment(self.table.missing(set().union(*split)))
        ids = self.table.__getitem__
        return [b"".join(map(ids, chunks)) for chunks in split]


@lru_cache(1)
def chunk_encoder(model_path: str) -> ChunkEncoder:
    """The encoder of this Python worker: its table serves all tasks that run here."""
    return ChunkEncoder(model_path)


def encode_pieces(docs: DataFrame, model_path: str, end: bool = True) -> DataFrame:
    """``docs`` with the column ids (array of int) in place of text; with ``end``, the end id comes last.

    A null text counts as empty, so it has the end id only. Rows are neither
    merged nor dropped. All other columns stay, but one named ids is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "ids")]

    def encode(batches):
        encoder = chunk_encoder(model_path)
        last = np.array([encoder.model.eos_id()] if end else [], "<i4").tobytes()
        for piece in text_slices(batches, "text"):
            coded = [x + last for x in encoder.encode(texts(piece, "text"))]
            ends = np.cumsum([0, *map(len, coded)], dtype=np.int64) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.RecordBatch.from_arrays([*map(piece.column, others), ids], [*others, "ids"])

    schema = StructType([*[docs.schema[c] for c in others], StructField("ids", ArrayType(IntegerType()))])
    return docs.select(*map(column, others), "text").mapInArrow(encode, schema)


def decode_pieces(rows: DataFrame, model_path: str) -> DataFrame:
    """``rows`` with the column text: the library's text of the column ids, empty for null."""
    others = [c for c in rows.columns if c != "text"]

    def decode(batches):
        model = chunk_encoder(model_path).model
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = model.decode([ids or [] for ids in part.column("ids").to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, others), pa.array(found if part.num_rows else [], pa.string())],
                    [*others, "text"])

    schema = StructType([*[rows.schema[c] for c in others], StructField("text", StringType())])
    return rows.select(*map(column, others)).mapInArrow(decode, schema)


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document of the corpus: doc_id, n_tokens, and checksums of ids and decoded text.

    ``ids_sha256`` is that of the decimal ids joined by one space.
    """
    model = tokenizer_file("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
