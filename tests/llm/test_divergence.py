"""Source comparison against a plain recount; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ticketlens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def recount(rows, least_docs, most_terms):
    """The same comparison with Python's own integers, all pairs and all terms at once."""
    counts, spread, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        spread[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in spread[lang].items() if n >= least_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}

        of_lang, of_source = share(whole), {s: share(counts[lang, s]) for s in sources}
        for source, p in of_source.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), s) for s, q in of_source.items() if s != source]
            terms = [((p[t] - of_lang[t]) ** 2 // of_lang[t], t) for t in kept
                     if counts[lang, source][t] and p[t] > of_lang[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, most_terms)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(8)
    words = ["river", "River", "stone", "été", "ÉTÉ", "日本", "a", "the", "x1y", "don't", "\x7f", "12"]
    words += ["".join(rng.choices("abé", k=3)) for _ in range(60)]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 80))), rng.choice(["en", "fr"]), f"s{rng.randint(0, 4)}")
            for _ in range(120)]
    rows += [(None, "en", "s1"), ("the river", None, "s1"), ("the", "en", None), ("", "fr", "empty"),
             ("one two", "xx", "alone"), (" 12 ", "yy", "a"), ("", "yy", "b"), ("stone " * 5000, "en", "s0")]
    return rows + rows[:20]


@pytest.mark.parametrize("shard_terms, cells", [(divergence.SHARD_TERMS, divergence.CELLS), (7, 15)])
def test_sources_compare_as_in_a_plain_recount(spark, scratch_dir, monkeypatch, shard_terms, cells):
    monkeypatch.setattr(divergence, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(divergence, "CELLS", cells)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *row, "other", i) for i, row in enumerate(rows)], SCHEMA).repartition(3)
    found = divergence.source_divergence(docs, scratch_dir, least_docs=3, most_terms=15)
    assert sorted(map(tuple, found.select("lang", "source", "part", "item", "value", "rank").collect())) == \
        recount(rows, 3, 15)


def test_no_documents_give_no_rows(spark, scratch_dir):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA), scratch_dir).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = [0, 7, 10**13, 9 * 10**14], 9 * 10**15
    assert divergence.shares(np.array(counts), total).tolist() == [1 + 10**9 * (n + 1) // total for n in counts]
