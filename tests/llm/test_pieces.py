"""Piece encoding against the library on whole texts; all texts are made up."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ticketlens.llm import pieces

SCHEMA = "doc_id long, text string, ids string, `content-type` string"


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(2)
    letters = "   ▁abtheßé\n\t\r\x00\x1c日本😀\xa0　.,'<>s/0x"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(4000)]
    return texts + ["", " ", "  ", "▁", "a ", " a", "<s> </s> <unk> <0x0A>", "word " * 20_000, "é" * 3000]


def test_ids_equal_those_of_whole_texts(model_path):
    encoder, library = pieces.ChunkEncoder(model_path, keep=500), SentencePieceProcessor(model_file=model_path)
    texts = odd_texts()
    found = [ids for i in range(0, len(texts), 300) for ids in encoder.encode(texts[i:i + 300])]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in found] == library.encode(texts)


def test_documents_go_to_ids_and_back(spark, model_path):
    texts = [*odd_texts()[-300:], None, "twice", "twice"]
    docs = spark.createDataFrame([(i // 2, t, "old", str(i)) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    coded = pieces.encode_pieces(docs, model_path)
    back = pieces.decode_pieces(coded, model_path)
    assert back.columns == ["doc_id", "content-type", "ids", "text"]
    library = SentencePieceProcessor(model_file=model_path)
    rows = back.collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[int(row["content-type"])] or "", add_eos=True)
        assert (row.ids, row.text) == (ids, library.decode(ids))
    assert all(not r.ids or r.ids[-1] != library.eos_id() for r in pieces.encode_pieces(docs, model_path, end=False).collect())


def test_no_documents_give_no_rows(spark, model_path):
    coded = pieces.encode_pieces(spark.createDataFrame([], SCHEMA), model_path)
    assert pieces.decode_pieces(coded, model_path).count() == 0
