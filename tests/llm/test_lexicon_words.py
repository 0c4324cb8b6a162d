"""Which words enter the lexicon."""

import os
from collections import Counter

import pytest
from ticketlens.llm.lexicon import frequent_words


@pytest.mark.parametrize("entries", [0, 1, 7, 30, 1000])
def test_most_frequent_words_within_the_bound(spark, scratch_dir, entries):
    texts = [" ".join(f"w{i}" for i in range(40) if k % (i + 1) == 0) for k in range(60)] + [None, "", "  "]
    counts = Counter(w for t in texts if t for w in t.split())
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = frequent_words(docs, entries, os.path.join(scratch_dir, "counts"))
    assert len(words) == len(set(words)) <= entries
    left = [n for w, n in counts.items() if w not in words]
    # Nothing left out is more frequent, and all words fit when there is room.
    assert not words or not left or max(left) < min(counts[w] for w in words)
    assert entries < len(counts) or len(words) == len(counts)


def test_no_documents(spark, scratch_dir):
    assert frequent_words(spark.createDataFrame([], "text string"), 10, os.path.join(scratch_dir, "counts")) == []
