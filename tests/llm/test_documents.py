"""Corpus operators against brute force, exact round trips and held-out rows, with odd rows among them.

All texts, URLs and labels here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ticketlens.llm import (
    licenses, lexicon, line_quality, mixing, packed_ints, repeats, shingle_sketch, simhash, token_files, url_filter,
    weak_labels)
from ticketlens.llm.word_ids import WordEncoder

SCHEMA = "doc_id long, text string, source string, slot string, fingerprint int, row int"
WORDS = ["river", "stone", "Über", "été", "the", "of", "it's", "12", "box,", "end."]


def made_up_texts():
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) + rng.choice(["", ".", "\nnext line"]) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " more", None, "", " ", "a  b\t c\n\n", "x　y \x1c z", "no break ",
              "a<|endoftext|>b x1y22.3 don't {z}~ ß-Å 12ab µª",  # words of several pieces
              "<|endoftext|> here", "emoji 👩‍👩‍👧 ok", "word " * 3000, "é" * 400, texts[2] + texts[3]]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls in every column, repeated and very long texts, columns named like those the operators add."""
    rows = [(i * 7 % 101 + i // 101, t, None if i % 9 == 0 else f"s{i % 3}", None, None, i)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packed_integers_round_trip():
    rng = np.random.default_rng(1)
    for n, top in ((0, 5), (1, 1), (127, 9), (128, 2**32), (1000, 50_000), (5000, 3)):
        values = rng.integers(0, top, n, np.uint32)
        values[::97] = 2**32 - 1
        coded = packed_ints.PackedInts(packed_ints.pack(values))
        assert (coded.read() == values).all()
        assert (coded.read(n // 3, n // 2) == values[n // 3:n // 2]).all()


def test_token_files_hold_the_tokenizer_s_ids(docs, empty, scratch_dir):
    path = tokenizer_path("byte_bpe_50k.json")
    got = {r.doc_id: tuple(r[1:]) for r in token_files.read_token_files(
        token_files.write_token_files(docs, path, f"{scratch_dir}/tokens")).collect()}
    tokenizer, start, expected = Tokenizer.from_file(path), 0, {}
    for doc_id, text in sorted(texts_of(docs).items()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == expected
    assert token_files.read_token_files(token_files.write_token_files(empty, path, f"{scratch_dir}/none")).isEmpty()


def test_encoder_with_little_memory_gives_the_same_ids():
    path = tokenizer_path("byte_bpe_50k.json")
    encoder, tokenizer = WordEncoder(path, keep=3), Tokenizer.from_file(path)
    for text in made_up_texts():
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text or ""])[0], "<u4").tolist() == expected


def test_lexicon_encodes_and_decodes_as_the_tokenizer(docs, empty, scratch_dir):
    path = tokenizer_path("word_bpe_49k.json")
    words = lexicon.build_lexicon(docs, path, f"{scratch_dir}/words.arrow", entries=8)
    tokenizer = Tokenizer.from_file(path)
    encoded = {r.doc_id: r.ids for r in lexicon.encode_documents(docs, words, path).collect()}
    digests = {r.doc_id: tuple(r[1:]) for r in lexicon.token_digests(docs, words, path).collect()}
    for doc_id, text in texts_of(docs).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        both = " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)
        assert encoded[doc_id] == ids
        assert digests[doc_id] == (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in both))
    assert lexicon.encode_documents(empty, lexicon.build_lexicon(empty, path, f"{scratch_dir}/0.arrow"), path).isEmpty()


def test_automaton_is_minimal_and_ranks_words():
    words = sorted(w.encode() for w in ["tap", "taps", "top", "tops", "stop"])
    found = lexicon.compile_words(words)
    assert len(found["accepts"]) == 8  # all words share the endings from "op" and "p" on
    assert lexicon.compile_words([])["accepts"].tolist() == [0]


def test_sketches_estimate_and_merge(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    first, second = map(shingle_sketch.sketch_text, (a, b))
    assert abs(shingle_sketch.resemblance_of(first, second) - 1 / 3) < 0.15
    assert abs(shingle_sketch.containment_of(first, second) - 1 / 2) < 0.2
    assert abs(shingle_sketch.distinct_of(first) / 1996 - 1) < 0.3
    assert shingle_sketch.resemblance_of("", "") == 1 and shingle_sketch.resemblance_of("", first) == 0
    merged = spark.createDataFrame([([first, second],)], "s array<string>").select(shingle_sketch.merge_sketches("s"))
    assert merged.first()[0] == shingle_sketch.merge_texts(first, second)
    rows = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert [r[0] for r in rows.select(shingle_sketch.sketch("text")).collect()][:2] == ["", ""]


def groups_by_brute_force(prints, differ=3):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= differ and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_near_duplicate_groups(docs, empty):
    prints = {i: simhash.fingerprint(t) for i, t in texts_of(docs).items()}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    group = groups_by_brute_force(prints)
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(empty).isEmpty()


def test_crowded_keys_lose_no_link(spark):
    rng = random.Random(3)
    prints = {i: sum(1 << b for b in rng.sample(range(64), 4)) for i in range(150)}
    rows = spark.createDataFrame([(p,) for p in {p - (1 << 64) if p >> 63 else p for p in prints.values()}],
                                 "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.close_pairs(rows, crowded=5).collect()]
    assert all((a ^ b).bit_count() <= 64 for a, b in links)
    joined = {p: p for p in prints.values()}
    for _ in range(len(joined)):
        for a, b in links:
            joined[a] = joined[b] = min(joined[a], joined[b])
    exact = groups_by_brute_force({p: p for p in prints.values()})
    assert joined == exact


def removed_by_brute_force(texts, length=50):
    first = {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        for p in range(len(data) - length + 1):
            first.setdefault(data[p:p + length], doc_id)
    out = {}
    for doc_id, text in texts.items():
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < doc_id:
                gone[p:p + length] = b"\1" * length
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out[doc_id] = (kept, len(data), sum(gone), len([g for g in bytes(gone).split(b"\0") if g]))
    return out


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 23])
def test_repeated_passages(docs, empty, shard_bytes):
    found = repeats.find_repeats(docs, shard_bytes=shard_bytes).select("row.doc_id", "kept", "n_bytes", "n_removed",
                                                                      "n_spans")
    got = {r.doc_id: (bytes(r.kept), *r[2:]) for r in found.collect()}
    assert got == removed_by_brute_force(texts_of(docs))
    assert repeats.remove_repeats(docs).columns == docs.columns
    assert repeats.find_repeats(empty).isEmpty()


def test_mix_keeps_all_rows(docs, empty):
    mixed = mixing.mix_sources(docs, block=500, stretch=7)
    assert mixed.count() == docs.count() and set(mixed.columns) == {*docs.columns, "block_no"}
    assert mixed.where("slot is null").isEmpty() and mixing.mix_sources(empty).isEmpty()
    ordered = mixing.in_mixed_order(docs)
    assert ordered.columns == [*[c for c in docs.columns if c != "slot"], "slot"]
    assert ordered.drop("slot").exceptAll(docs.drop("slot")).isEmpty() and ordered.count() == docs.count()


@pytest.mark.parametrize("weights", [
    {"a": 1, "b": 1, "c": 1}, {"a": 5, "b": 3, "c": 1.7, "d": 0.3}, {"a": 0.9} | {f"s{i}": 0.001 for i in range(100)}])
def test_mix_stays_within_a_block_of_the_weights(weights):
    total = sum(weights.values())
    blocks = {s: int(20_000 * w / total) + 1 for s, w in weights.items()}
    placed, n = dict.fromkeys(weights, 0), 0
    for source, block_no, slot in mixing.Schedule(blocks, weights).fill(0, 19_000):
        assert (block_no, slot) == (placed[source], n)
        # Before this slot a waiting source is furthest behind, and after it the source itself is furthest ahead.
        assert n % 50 or all(abs(placed[s] - n * w / total) < 1 for s, w in weights.items())
        placed[source], n = placed[source] + 1, n + 1
        assert abs(placed[source] - n * weights[source] / total) < 1
    assert n == 19_000


def test_tokens_keep_the_mix_when_read_again(spark, scratch_dir):
    rows = [(i, f"{WORDS[i % 10]} " * 20_000, f"s{min(i % 7, 2)}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    expected = {r.doc_id: r.slot for r in mixing.mix_sources(docs).select("doc_id", "slot").collect()}
    for stage in (corpus_pipeline.mix_sources, corpus_pipeline.encode):
        folder = f"{scratch_dir}/{stage.__name__}"
        stage(spark, docs, scratch_dir).repartition(6).write.parquet(folder)
        docs = spark.read.parquet(folder)
    assert len(set(expected.values())) > 20 and docs.where("size(ids) = 0").isEmpty()
    assert {r.doc_id: r.slot for r in docs.collect()} == expected


def test_mix_is_the_same_in_stretches():
    rng = random.Random(8)
    for sources in (1, 2, 9, 1500):
        blocks = {f"s{i}": rng.choice([1, 2, 30, 400 if sources < 10 else 3]) for i in range(sources)}
        for weights in ({s: n ** 0.5 for s, n in blocks.items()}, {s: rng.choice([0, 0.1, 1, 7]) for s in blocks}):
            schedule = mixing.Schedule(blocks, weights)
            whole = list(schedule.fill(0, schedule.length))
            assert sorted(x[:2] for x in whole) == sorted((s, k) for s, n in blocks.items() for k in range(n))
            step = 37 if sources < 10 else 500
            assert [x for t in range(0, schedule.length, step) for x in schedule.fill(t, t + step)] == whole


def test_url_rules_and_models(spark):
    rows = [(0, "https://Www.Site.NET/en?x", 0), (1, "http://a.example.net/en/1", 0), (2, "ftp://example.com/de/#", 0),
            (3, None, 0), (4, "no scheme", 0), (5, "https://new-casino.example.com/a?b", None)]
    rng = random.Random(1)
    known = [(f"{''.join(rng.choices('abcdefgh', k=6))}.example.com/{i}", True) for i in range(400)]
    known += [(f"{rng.choice(['big', 'my', 'top'])}-casino{i}.example.com/{i}", False) for i in range(200)]
    model = url_filter.fit_url_model(spark.createDataFrame(known, "url string, accepted boolean"))
    got = {r.page_id: tuple(r[1:5]) for r in url_filter.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, host int"), url_filter.RULES, model).collect()}
    assert got[0] == ("www.site.net", "/en", "net/", "block")
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("example.com", "/de/", "example.com/de/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5] == ("new-casino.example.com", "/a", None, "block")
    untrained = url_filter.fit_url_model(spark.createDataFrame([], "url string, accepted boolean"))
    assert untrained.scores(["any"]).tolist() == [0]


def test_url_model_knows_both_kinds_without_unwanted_pages(spark):
    hosts = ["downloads.example.com", "alphabets.example.com", "pokerface-records.example.com", "news.example.com"]
    pages = [(i, f"https://{hosts[i % 4]}/en/page-{i}") for i in range(2000)]
    new = [(-1, "https://royal-casinobonus.com/free-slots"), (-2, "https://cheap-viagra-online.net/buy-pills")]
    table = spark.createDataFrame(pages, "page_id long, url string")
    known = url_filter.known_urls(table)
    assert known.where("url like '%.example.com/%' and not accepted").isEmpty()
    judged = url_filter.judge_urls(spark.createDataFrame(pages + new, table.schema), [], url_filter.fit_url_model(known))
    assert {r.page_id for r in judged.where("verdict = 'block'").collect()} == {-1, -2}


PROSE = [a + b for a in ("river", "stone", "cloud", "green", "slow") for b in ("s", "ly", "ing", "side", "ward", "fall")]


def prose(rng):
    return "\n".join(" ".join(rng.choices(PROSE, k=12)).capitalize()
                     + "." + f" Then {rng.random()} came." for _ in range(8))


def junk(rng):
    return "\n".join(" ".join(f"{w}{rng.choice(['%%%', '###', ' |'])}" for w in rng.choices(WORDS, k=8)) for _ in range(10))


def test_classifiers_on_held_out_documents(spark, empty):
    rng = random.Random(6)
    rows = [(i, prose(rng) if i % 4 else junk(rng), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = weak_labels.score_quality(table.select("doc_id", "text"), sample=100)
    assert {r.doc_id for r in scored.where("kept").collect()} == {i for i, _, q in rows if q}
    model = line_quality.fit_line_model(table, table.where("doc_id < 100").select("doc_id", "quality"))
    judged = line_quality.judge_documents(table.where("doc_id >= 100"), model).where("kept")
    assert {r[0] for r in judged.select("row.doc_id").collect()} == {i for i, _, q in rows if q and i >= 100}
    assert weak_labels.score_quality(empty).isEmpty()
    assert line_quality.judge_documents(empty, line_quality.LineModel()).isEmpty()


def test_line_counts():
    text = "a b c a b c x\nsame line\nother #\nsame line\n\n"
    counts = line_quality.measure(text, line_quality.LineModel())
    assert counts == (13, 29, 1, 1, 6, 13)
    assert line_quality.measure("", line_quality.LineModel()) == (0,) * 6


def test_licence_notices(spark, docs, empty):
    rows = [(1, "Some text.\nReleased under the MIT license!\nmore", 0), (2, None, 0), (3, "the license of a driver", 0),
            (4, "Permission is hereby granted, free of charge,\nto any person", 0),
            (5, licenses.NOTICES[3][1].replace(", ", ",\n"), 0)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license int"))
    assert {(r.doc_id, r.license, r.likeness) for r in found.collect()} == {(1, "MIT", 1.0), (5, "MIT", 1.0)}
    assert licenses.find_licenses(docs).isEmpty() and licenses.find_licenses(empty).isEmpty()


def test_licence_notices_within_other_text(spark):
    gpl = next(text for name, text in licenses.NOTICES if text.startswith("This program is free"))
    words = f"Frobnicate, a tool for tests. {gpl} It comes without any warranty. See the file for details.".split()
    header = "\n#\n".join("# " + " ".join(words[i:i + 9]) for i in range(0, len(words), 9))
    line = ("We wrote all of this over one long summer by the sea. This work is licensed under the GNU General Public "
            "License, version 3. Please send us your thoughts on the text and on the pictures in it.")
    apache = next(text for _, text in licenses.NOTICES if "(the" in text)
    rows = [(1, header + "\nimport os"), (2, line), (3, f"{apache} {apache}"), (4, "of the " * 5000 + "license version")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, "GPL-3.0", 1.0, 1), (2, "GPL-3.0", 1.0, 1), (3, "Apache-2.0", 1.0, 2)}
