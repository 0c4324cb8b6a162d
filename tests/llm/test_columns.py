"""Operators that hand whole rows on keep every column, whatever its name, and leave other text alone."""

from ticketlens.llm import line_quality, repeats

SCHEMA = "doc_id long, text string, `content-type` string, `a.b` int, n_words string"


def test_a_removed_passage_takes_no_other_character(spark):
    passage = "this made-up passage of more than fifty bytes is in both documents"
    # The cut falls inside é, whose first byte the earlier document's è shares.
    texts = [f"{passage}è", f"odd � mark, {passage}é and � more", passage]
    docs = spark.createDataFrame([(i, t, "html", i, "x") for i, t in enumerate(texts)], SCHEMA)
    found = repeats.remove_repeats(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [
        (0, texts[0], "html", 0, "x"), (1, "odd � mark,  and � more", "html", 1, "x")]


def test_quality_rules_keep_all_columns(spark):
    docs = spark.createDataFrame([(1, " ".join(f"word{i} is here." for i in range(60)), "html", 1, "x")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert line_quality.keep_content(docs, labels).columns == docs.columns
