"""Quality classifier without labels: noisy heuristics teach a linear scorer.

Several heuristics vote on each document: good, bad or no opinion.
Expectation-maximisation over the counts of all vote patterns estimates how
often each heuristic is right for good and for bad documents, and with that
the probability that a document is good given its votes. These probabilities
are the targets of a logistic model on hashed features, which then scores
every document, including those on which no heuristic has an opinion.
"""

from __future__ import annotations

import re
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.batches import text_slices, texts
from ticketlens.llm.sampling import sample_rows

BAD, NONE, GOOD = 0, 1, 2
#: Hashed features, and documents that the scorer is fitted on.
FEATURES, SAMPLE = 4096, 3000
MARKS = b"#*$%&|<>=_{}[]\\^~@"
LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
#: A word of letters, with one usual mark behind it at most.
PLAIN_WORDS = re.compile(rb"(?<!\S)[A-Za-z'\x80-\xff-]+[.,;:!?]?(?!\S)")
SENTENCE_ENDS = re.compile(rb"[A-Za-z\x80-\xff][.?!](?!\S)")


def votes(text: str) -> tuple[int, ...]:
    """Each heuristic's vote on a text; most can only object."""
    data = text.encode()
    words = data.split()
    n = len(words)
    if not n:
        return BAD, NONE, NONE, NONE, NONE, NONE, NONE, NONE
    sentences = len(SENTENCE_ENDS.findall(data)) / n
    letters = len(data) - len(data.translate(None, LETTERS))
    return (
        BAD if n < 5 else NONE,
        BAD if letters < 0.9 * sum(map(len, words)) else NONE,
        BAD if len(PLAIN_WORDS.findall(data)) < 0.7 * n else NONE,
        BAD if len(data) - len(data.translate(None, MARKS)) > 0.2 * n else NONE,
        BAD if sum(map(bytes.isupper, words)) > 0.3 * n else NONE,
        BAD if sum(map(eq, words, words[1:])) > 0.1 * n else NONE,
        BAD if n > 20 and len(set(words)) < 0.2 * min(n, 500) else NONE,
        GOOD if 0.02 < sentences < 0.4 else BAD if n > 100 else NONE,
    )


HEURISTICS = len(votes(""))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (patterns x heuristics) and their counts.

    Returns each pattern's probability of being good, and the heuristics' vote
    rates as heuristic x (bad, good) x vote. It starts by doubting patterns with more
    objections than usual, which also decides which of the two classes is the good one.
    """
    objections = (patterns == BAD).sum(axis=1)
    good = 1 / (1 + np.exp(2 * (objections - np.average(objections, weights=counts)) - 1))
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        rates = np.stack([np.stack([np.bincount(column, w, 3) for w in weight]) for column in patterns.T]) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        logs = np.log(weight.sum(axis=1) + 1)[:, None] + sum(
            np.log(rates[i][:, column]) for i, column in enumerate(patterns.T))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return good, rates


def features(text: str) -> np.ndarray:
    """Hashed features of a text: shares of its three-byte strings, and of words that repeat the one before."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    found = np.zeros(FEATURES, np.float32)
    if len(data) >= 3:
        codes = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35).astype(np.uint32)
        codes ^= codes >> np.uint32(15)
        found += np.bincount(codes & np.uint32(FEATURES - 1), minlength=FEATURES) / len(codes)
    words = text.split()
    found[0] += sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(found)


def fit_scorer(rows: np.ndarray, targets: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as targets, by gradient descent with momentum estimates."""
    weights, mean, square = (np.zeros(rows.shape[1] + 1, np.float32) for _ in range(3))
    for turn in range(1, rounds + 1):
        error = 1 / (1 + np.exp(-(rows @ weights[:-1] + weights[-1]))) - targets
        slope = np.append(rows.T @ error / len(rows) + decay * weights[:-1], error.mean())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        weights -= 0.1 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return weights[:-1], float(weights[-1])


def vote_patterns(docs: DataFrame) -> DataFrame:
    """How many documents have each pattern of votes (digits, one for each heuristic)."""

    def cast(batches):
        for piece in text_slices(batches, "text"):
            found, n = np.unique(["".join(map(str, votes(t))) for t in texts(piece, "text")], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pattern": found.tolist(), "n": pa.array(n)})

    counts = docs.select("text").mapInArrow(cast, "pattern string, n long")
    return counts.groupBy("pattern").agg(F.sum("n").alias("n"))


def score_quality(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Each row's doc_id, quality (0 to 1) and kept (quality of at least a half).

    Heuristics vote on all documents; the scorer is fitted on at most
    ``sample`` of them. A null or empty text scores as one without features.
    An empty table gives an empty result. Other columns are ignored.
    """
    rows = vote_patterns(docs).collect()  # at most 3 ** HEURISTICS patterns
    weights, bias = np.zeros(FEATURES, np.float32), 0.0
    if rows:
        patterns = np.array([[int(v) for v in r.pattern] for r in rows])
        good, _ = estimate(patterns, np.array([r.n for r in rows], float))
        by_pattern = {tuple(p): g for p, g in zip(patterns.tolist(), good)}
        chosen = docs.join(F.broadcast(sample_rows(docs, "doc_id", sample)), "doc_id").select("text").collect()
        if chosen:
            known = [r.text or "" for r in chosen]
            weights, bias = fit_scorer(np.stack([features(t) for t in known]),
                                       np.array([by_pattern[votes(t)] for t in known], np.float32))
    shared = docs.sparkSession.sparkContext.broadcast((weights, bias))  # FEATURES numbers

    def score(batches):
        weights, bias = shared.value
        for piece in text_slices(batches, "text"):
            logit = np.array([features(t) @ weights + bias for t in texts(piece, "text")], float)
            quality = 1 / (1 + np.exp(-logit))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), pa.array(quality),
                                              pa.array(quality >= 0.5)], ["doc_id", "quality", "kept"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, quality double, kept boolean")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The classifier's score for every document of the corpus."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
