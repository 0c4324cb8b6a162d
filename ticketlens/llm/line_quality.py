"""Quality rules over lines: a conditional random field marks content and boilerplate.

A linear-chain model scores each line by coarse features of its form and each
step from one line to the next by whether the label changes. Viterbi decoding
finds a document's best labelling as a whole; the share of its words that lie
in content lines decides whether it is kept. Counts of words, symbols and
repeats come with it, and two of them reject a document outright.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ticketlens.llm.batches import column, text_slices, texts
from ticketlens.llm.sampling import sample_rows

SYMBOLS = re.compile(r"[#*$%&|<>]")
BOILERPLATE, CONTENT = 0, 1
#: Levels of each line feature; see ``line_form``.
LEVELS = (5, 2, 4, 4, 3, 2, 2)
#: Labelled documents that the model is fitted on, and lines of one training sequence.
SAMPLE, SEQUENCE = 2000, 32
MIN_WORDS, MAX_REPEATED = 50, 0.5
MIN_CONTENT = 0.5

LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalpha())
PLAIN = LETTERS + b"0123456789 .,;:'\"!?()-"


def line_form(words: list[bytes], line: bytes, repeated: bool) -> tuple[int, ...]:
    """Coarse features of a line: length, closing mark, symbols, digits, word length, sameness, repetition."""
    n = len(words)
    odd = len(line.translate(None, PLAIN)) / n
    digits = len(line.translate(None, LETTERS)) - len(line.translate(None, LETTERS + b"0123456789"))
    mean = len(line) / n
    return (0 if n < 3 else 1 if n < 6 else 2 if n < 12 else 3 if n < 25 else 4,
            int(line.rstrip()[-1:] in b".!?:;\"')"),
            0 if not odd else 1 if odd < 0.1 else 2 if odd < 0.4 else 3,
            0 if not digits else 1 if digits < n / 4 else 2 if digits < n else 3,
            0 if mean < 4 else 1 if mean < 12 else 2,
            int(n > 3 and len(set(words)) * 2 < n), int(repeated))


def document_lines(text: str) -> tuple[list[tuple[int, ...]], list[int], int]:
    """Features and word counts of the lines with a word, and how many of them repeat an earlier one."""
    forms, sizes, seen, repeats = [], [], set(), 0
    for line in text.encode().split(b"\n"):
        words = line.split()
        if words:
            again = line in seen
            seen.add(line)
            repeats += again
            forms.append(line_form(words, line, again))
            sizes.append(len(words))
    return forms, sizes, repeats


class LineModel:
    """Weights of each feature level (content less boilerplate) and of each step between labels."""

    def __init__(self, weights: np.ndarray | None = None, steps: np.ndarray | None = None):
        self.weights = np.zeros(sum(LEVELS)) if weights is None else weights
        self.steps = np.zeros((2, 2)) if steps is None else steps
        self.offsets = np.cumsum([0, *LEVELS[:-1]]).tolist()
        self.score = lru_cache(None)(self._score)  # there are only as many forms as combinations of levels

    def __reduce__(self):
        return LineModel, (self.weights, self.steps)

    def _score(self, form: tuple[int, ...]) -> float:
        return float(sum(self.weights[o + level] for o, level in zip(self.offsets, form)))

    def decode(self, forms: list[tuple[int, ...]]) -> list[int]:
        """The best labelling of a document's lines (Viterbi); ties go to content."""
        (stay_out, enter), (leave, stay_in) = self.steps.tolist()
        out, into, back = 0.0, 0.0, []
        for form in forms:
            # Best way to reach each label here, and where it comes from.
            from_out, from_in = out + enter, into + stay_in
            also_out, also_in = out + stay_out, into + leave
            back.append((int(also_in >= also_out), int(from_in >= from_out)))
            out, into = max(also_out, also_in), max(from_out, from_in) + self.score(form)
        label, labels = int(into >= out), []
        for origin in reversed(back):
            labels.append(label)
            label = origin[label]
        return labels[::-1]


def fit_sequences(forms: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.1,
                  decay: float = 1e-3) -> LineModel:
    """Fit by gradient ascent on the likelihood of whole labellings.

    ``forms`` is sequences x lines x features (levels), ``labels`` sequences x lines.
    """
    count, length, _ = forms.shape
    flat = forms + np.cumsum([0, *LEVELS[:-1]])
    weights, steps = np.zeros(sum(LEVELS)), np.zeros((2, 2))
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, steps)]
    for turn in range(1, rounds + 1):
        score = np.zeros((count, length, 2))
        score[:, :, CONTENT] = weights[flat].sum(axis=2)
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, length):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1)
        for t in range(length - 2, -1, -1):
            backward[:, t] = np.logaddexp.reduce(steps + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        content = np.exp(forward[:, :, CONTENT] + backward[:, :, CONTENT] - total[:, None])
        both = np.exp(forward[:, :-1, :, None] + steps + (score[:, 1:] + backward[:, 1:])[:, :, None, :]
                      - total[:, None, None, None]).sum(axis=(0, 1))
        missed = np.bincount(flat.ravel(), np.repeat((labels - content).ravel(), len(LEVELS)), sum(LEVELS))
        for x, slope, (mean, square) in zip((weights, steps), (missed / labels.size - decay * weights,
                                                               (pairs - both) / labels.size - decay * steps), moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            x += rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return LineModel(weights, steps)


def fit_line_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineModel:
    """Fit on the lines of at most ``sample`` documents that ``labels`` (doc_id, quality 0/1) covers.

    A line takes its document's label. Documents follow each other in one long
    run of lines, so sequences hold both kinds. Without labelled lines every
    line counts as content.
    """
    labels = labels.where("quality is not null")
    chosen = labels.join(F.broadcast(sample_rows(labels, "doc_id", sample)), "doc_id").select("doc_id", "quality")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").collect()
    rows.sort(key=lambda r: hash_order(r.text or ""))
    lines = [(form, r.quality) for r in rows for form in document_lines(r.text or "")[0]]
    if len({label for _, label in lines}) < 2:
        return LineModel()
    lines += lines[:-len(lines) % SEQUENCE]
    forms, kinds = zip(*lines)
    return fit_sequences(np.array(forms).reshape(-1, SEQUENCE, len(LEVELS)), np.array(kinds).reshape(-1, SEQUENCE))


def hash_order(text: str) -> int:
    """A repeatable order that mixes documents of either label."""
    import zlib

    return zlib.crc32(text.encode())


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, until = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, until)
            until = i + 3
    return total


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words"]


def measure(text: str, model: LineModel) -> tuple[int, ...]:
    """The text's counts, and its words in lines that the model marks as content."""
    words = text.encode().split()
    forms, sizes, repeats = document_lines(text)
    content = sum(n for n, label in zip(sizes, model.decode(forms)) if label == CONTENT)
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    return len(words), len(text) - spaces, len(SYMBOLS.findall(text)), repeats, repeated_words(words), content


def judge_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` as a struct column ``row`` with the counts, base_failed and kept.

    base_failed: fewer than 50 words, or over half of them in repeated
    three-word windows. Otherwise a document is kept if at least half of its
    words are in content lines. A null or empty text has no words and fails.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few dozen numbers

    def judge(batches):
        beside = (pa.RecordBatch.from_arrays([b.column("row"), b.column("row").field("text")], ["row", "text"])
                  for b in batches)  # the same texts, not a copy
        for piece in text_slices(beside, "text"):
            found = [measure(t, shared.value) for t in texts(piece, "text")]
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), *(pa.array(x, pa.int64()) for x in zip(*found))], ["row", *NAMES])

    rows = docs.select(F.struct(*map(column, docs.columns)).alias("row"))
    measured = rows.mapInArrow(judge, StructType([*rows.schema, *[StructField(n, LongType()) for n in NAMES]]))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("content_words") >= MIN_CONTENT * F.col("n_words")))


def keep_content(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all columns."""
    return judge_documents(docs, fit_line_model(docs, labels)).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # Only the id goes along with the text.
    judged = judge_documents(docs.select("doc_id", "text"), model)
    return judged.select("row.doc_id", *NAMES, "base_failed", "kept")
