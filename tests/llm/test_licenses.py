"""Licence notices against a plain search over all runs of words; the texts around them are made up."""

import random
import time

import pytest

from ticketlens.llm import licenses


def found_plainly(text, least=licenses.LIKENESS):
    """License and likeness at each place of a text, comparing every template with every run."""
    words = licenses.words_of(text)
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    runs = []
    for name, template in licenses.NOTICES:
        known, size = set(licenses.word_pairs(template)), len(licenses.words_of(template)) - 1
        for start in range(len(pairs)):
            run = set(pairs[start:start + size])
            likeness = 2 * len(run & known) / (len(run) + len(known))
            if pairs[start] in known and likeness >= least:
                runs.append((start, -likeness, start + size - 1, name))
    places = []
    for start, unlike, end, name in sorted(runs):
        if not places or start > places[-1][0]:
            places.append((end, name, -unlike))
        elif (-unlike, end) > (places[-1][2], places[-1][0]):
            places[-1] = (end, name, -unlike)
    return places


def summary(places):
    names = {name for _, name, _ in places}
    return {(n, max(x for _, m, x in places if m == n), sum(m == n for _, m, _ in places)) for n in names}


def test_notices_are_found_as_in_a_plain_search(spark):
    rng = random.Random(3)
    texts = [None, "", "license", "version 3 of the license"]
    for _ in range(80):
        parts = []
        for _ in range(rng.randint(1, 4)):
            words = rng.choice(licenses.NOTICES)[1].split()
            for _ in range(rng.randint(0, len(words) // 6)):
                words[rng.randrange(len(words))] = rng.choice(["", "other", "the the"])
            parts += [" ".join(words), " ".join(rng.choices(["river", "software", "the", "license"], k=rng.randint(0, 9)))]
        texts.append("\n# ".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {}
    for row in licenses.find_licenses(docs).collect():
        found.setdefault(row.doc_id, set()).add((row.license, row.likeness, row.n_places))
    assert found == {i: summary(p) for i, t in enumerate(texts) if (p := found_plainly(t or ""))}


@pytest.mark.parametrize("name, text", licenses.NOTICES)
def test_each_notice_is_named_by_its_own_licence(name, text):
    assert summary(found_plainly("Some words before. " + text + " And after it.")) == {(name, 1.0, 1)}


def test_a_long_file_of_notices_takes_seconds(spark):
    text = "\n".join(text for _, text in licenses.NOTICES * 100)
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    start = time.monotonic()
    found = {r.license: r.n_places for r in licenses.find_licenses(docs).collect()}
    assert found["GPL-2.0"] == 200 and found["LGPL-2.1"] == 100
    assert time.monotonic() - start < 60
