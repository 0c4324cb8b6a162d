"""A word lexicon as a minimal acyclic transducer, and BPE encoding and decoding with it.

Frequent words are compiled into the smallest acyclic automaton that accepts
them: words share their prefixes and, through merged equal states, their
suffixes. Each arc carries a number; their sum along a word is the word's
rank, which leads to its token ids. The automaton is one file that every task
maps into memory. Words outside it are merged by the tokenizer itself, so the
ids always equal the tokenizer's own.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from ticketlens.llm.batches import Remembered, map_file, text_slices, texts, token_ids, write_file

#: Separators that str.split() takes for white space but the tokenizer keeps as characters.
KEPT_CONTROLS = "\x1c\x1d\x1e\x1f"
PLAIN_SPACES = re.compile(r"[^ \t\n\r\x0b\x0c]+")
#: Words of which it is certain where the tokenizer cuts them before merging, and these pieces.
SIMPLE_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ0-9!-&(-/:;=-@\[-`{-~]+")
PIECE = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+")
#: How the vocabulary marks the last token of a piece.
PIECE_END = "</w>"


def words_of(text: str) -> list[str]:
    """Runs of characters between white space, which this tokenizer drops."""
    if any(c in text for c in KEPT_CONTROLS):
        return PLAIN_SPACES.findall(text)
    return text.split()


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal acyclic automaton of distinct ``words``, given in ascending order.

    Arrays: ``arcs`` (state * 256 + byte, ascending), ``target``, ``output``
    (per arc) and ``accepts`` (per state). The last state is the start.
    """
    register: dict[tuple, int] = {}
    below: list[int] = []  # words that each state leads to
    arcs, target, output, accepts = [], [], [], []

    def settle(final: bool, edges: dict[int, int]) -> int:
        key = (final, *edges.items())
        state = register.get(key)
        if state is None:
            state = register[key] = len(accepts)
            accepts.append(final)
            count = int(final)
            for byte, to in edges.items():
                arcs.append(state << 8 | byte)
                target.append(to)
                output.append(count)
                count += below[to]
            below.append(count)
        return state

    path: list[list] = [[False, {}]]  # the last word's states, not yet settled
    last = b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        for depth in range(len(last), shared, -1):
            path[depth - 1][1][last[depth - 1]] = settle(*path.pop())
        for byte in word[shared:]:
            path.append([False, {}])
        if word:
            path[-1][0] = True
        last = word
    register.clear()  # the start is a state of its own, and the last
    settle(*path[0])
    order = np.argsort(np.array(arcs, np.int64))
    return {"arcs": np.array(arcs, np.int64)[order], "target": np.array(target, np.int32)[order],
            "output": np.array(output, np.int32)[order], "accepts": np.array(accepts, np.int8)}


def save_lexicon(path: str, words: list[str], ids: list[list[int]]) -> None:
    """Write the automaton of ``words`` with their token ids as one Arrow file."""
    ordered = sorted(zip((w.encode() for w in words), ids))
    columns = compile_words([w for w, _ in ordered])
    columns["starts"] = np.cumsum([0, *(len(x) for _, x in ordered)], dtype=np.int64)
    columns["ids"] = np.array([i for _, x in ordered for i in x], np.int32)
    batch = pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a)) for a in columns.values()],
        list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as out:
        out.write_batch(batch)
    write_file(path, sink.getvalue().to_pybytes())


class Lexicon:
    """The mapped automaton: ranks of many words at once."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.BufferReader(map_file(path))).get_batch(0)
        for name in batch.schema.names:
            setattr(self, name, batch.column(name).values.to_numpy())

    def ranks(self, words: list[str]) -> np.ndarray:
        """Each word's rank in the lexicon, -1 where it is not in it. All words advance byte by byte together."""
        coded = [w.encode() for w in words]
        lengths = np.array([len(w) for w in coded], np.int64)
        data = np.frombuffer(b"".join(coded), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state = np.full(len(words), len(self.accepts) - 1, np.int64)
        rank = np.zeros(len(words), np.int64)
        alive = np.flatnonzero(lengths > 0) if len(self.arcs) else np.empty(0, np.int64)
        state[lengths == 0] = -1
        if not len(self.arcs):
            state[:] = -1
        step = 0
        while len(alive):
            arc = state[alive] << 8 | data[starts[alive] + step]
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            hit = self.arcs[at] == arc
            state[alive] = np.where(hit, self.target[at], -1)
            rank[alive] += self.output[at]
            step += 1
            alive = alive[hit & (lengths[alive] > step)]
        return np.where((state >= 0) & (self.accepts[state] == 1), rank, -1)


@lru_cache(1)
def lexicon_tokenizer(lexicon_path: str, tokenizer_path: str) -> LexiconTokenizer:
    """The tokenizer of this Python worker: its memory serves all tasks that run here."""
    return LexiconTokenizer(lexicon_path, tokenizer_path)


def frequent_words(docs: DataFrame, entries: int, path: str) -> list[str]:
    """The most frequent words of ``docs``, at most ``entries`` of them.

    Counts of all words are written to the new folder ``path``. A histogram of
    them, of some thousand rows at any size, gives the least count at which no
    more than ``entries`` words are left; only those words reach the driver.
    """

    def count(batches):
        counts: Counter = Counter()

        def flush():
            return pa.RecordBatch.from_arrays(
                [pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for piece in text_slices(batches, "text"):
            for text in texts(piece, "text"):
                counts.update(words_of(text))
            if len(counts) > 200_000:
                yield flush()
                counts.clear()
        yield flush()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts.write.parquet(path)
    counts = docs.sparkSession.read.schema("word string, n long").parquet(path)
    steps = counts.groupBy(F.floor(F.log2("n") * 64).alias("step")).agg(F.min("n").alias("least"), F.count("*").alias("words"))
    least, words = None, 0
    for step in sorted(steps.collect(), reverse=True):
        words += step.words
        if words > entries:
            break
        least = step.least
    return [r.word for r in counts.where(F.col("n") >= least).select("word").collect()] if least else []


def build_lexicon(docs: DataFrame, tokenizer_path: str, path: str, entries: int = 50_000) -> str:
    """Compile the most frequent words of ``docs``, at most ``entries``, into the file ``path``.

    ``entries`` bounds what reaches the driver and what each task maps.
    """
    words = frequent_words(docs, entries, f"{path}.counts")
    save_lexicon(path, words, list(token_ids(Tokenizer.from_file(tokenizer_path), words)))
    return path


class LexiconTokenizer:
    """Encodes texts through the lexicon and decodes ids, as the tokenizer itself does.

    For a tokenizer that drops white space and never joins characters across it.
    """

    def __init__(self, lexicon_path: str, tokenizer_path: str, keep: int = 200_000):
        self.lexicon = Lexicon(lexicon_path)
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = Remembered(keep)  # ids by word
        self.parts = Remembered(keep)  # ids and tokens as text, by word
        self.tokens = {i: token for token, i in self.tokenizer.get_vocab().items()}
        self.closes = np.array([self.tokens.get(i, "").endswith(PIECE_END) for i in range(max(self.tokens) + 1)])
        bounds, ids = self.lexicon.starts.tolist(), self.lexicon.ids.tolist()
        self.by_rank = [tuple(ids[a:b]) for a, b in zip(bounds, bounds[1:])]

    def word_ids(self, words: list[str]) -> list[tuple[int, ...]]:
        """Token ids of distinct ``words``: from the lexicon, or merged anew."""
        found = [self.by_rank[r] if r >= 0 else None for r in self.lexicon.ranks(words).tolist()]
        unseen = [w for w, ids in zip(words, found) if ids is None]
        simple = [w for w in unseen if SIMPLE_WORD.fullmatch(w)]
        merged = dict(zip(simple, self.merge_together(simple), strict=True))
        others = [w for w in unseen if w not in merged]
        merged.update(zip(others, map(tuple, token_ids(self.tokenizer, others))))
        return [merged[w] if ids is None else ids for w, ids in zip(words, found)]

    def merge_together(self, words: list[str], step: int = 500) -> Iterator[tuple[int, ...]]:
        """Ids of simple words, merged many at a time as one text and cut after each word's last piece."""
        for start in range(0, len(words), 10 * step):
            some = [words[i:i + step] for i in range(start, min(start + 10 * step, len(words)), step)]
            for part, ids in zip(some, token_ids(self.tokenizer, [" ".join(part) for part in some])):
                pieces = np.cumsum([len(PIECE.findall(w)) for w in part])
                ends = (np.flatnonzero(self.closes[ids])[pieces - 1] + 1).tolist()
                yield from (tuple(ids[a:b]) for a, b in zip([0, *ends], ends))

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = [words_of(t) for t in texts]
        self.known.make_room()
        new = self.known.missing(set().union(*split))
        self.known.update(zip(new, self.word_ids(new)))
        return [[i for ids in map(self.known.__getitem__, words) for i in ids] for words in split]

    def as_text(self, texts: list[str]) -> list[tuple[str, str]]:
        """Each text's ids in decimal and its decoded text, both joined by a space, put together word by word."""
        split = [words_of(t) for t in texts]
        self.parts.make_room()
        new = self.parts.missing(set().union(*split))
        # With a space behind each token, a word's part can be joined to the next as it is.
        self.parts.update((w, ("".join([f"{i} " for i in ids]), self.decode(ids) + " " if ids else ""))
                          for w, ids in zip(new, self.word_ids(new)))
        rows = [zip(*map(self.parts.__getitem__, words)) if words else ((), ()) for words in split]
        return [tuple("".join(part)[:-1] for part in row) for row in rows]

    def decode(self, ids) -> str:
        """The tokens' strings, joined by a space, as a tokenizer without a decoder gives them."""
        return " ".join([t for t in map(self.tokens.get, ids) if t is not None])


def encode_documents(docs: DataFrame, lexicon_path: str, tokenizer_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document's token ids: doc_id, the columns named in ``keep``, ids (array of int).

    A null or empty text has no ids; rows are neither merged nor dropped, and
    other columns are ignored.
    """

    def encode(batches):
        tokenizer = lexicon_tokenizer(lexicon_path, tokenizer_path)
        for piece in text_slices(batches, "text"):
            coded = tokenizer.encode(texts(piece, "text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").cast(pa.int64()), *map(piece.column, keep), pa.array(coded, pa.list_(pa.int32()))],
                ["doc_id", *keep, "ids"])

    schema = StructType([StructField("doc_id", LongType()), *[StructField(c, docs.schema[c].dataType) for c in keep],
                         StructField("ids", ArrayType(IntegerType()))])
    return docs.select("doc_id", *keep, "text").mapInArrow(encode, schema)


def token_digests(docs: DataFrame, lexicon_path: str, tokenizer_path: str) -> DataFrame:
    """Encode and decode each document and keep checksums only.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by a space) and
    decoded_sha256.
    """

    def digest(batches):
        tokenizer = lexicon_tokenizer(lexicon_path, tokenizer_path)
        for piece in text_slices(batches, "text", 2 << 20):
            rows = [(ids.count(" ") + bool(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (ids, decoded)))
                    for ids, decoded in tokenizer.as_text(texts(piece, "text"))]
            counts, first, second = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(first),
                 pa.array(second)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def lexicon_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compile the corpus's frequent words, then encode and decode every document with them."""
    from ticketlens.llm.token_files import tokenizer_file
    from ticketlens.session import new_run_dir

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    path = build_lexicon(docs, tokenizer_path, f"{new_run_dir(spark, 'lexicon')}/words.arrow")
    return token_digests(docs, path, tokenizer_path)
