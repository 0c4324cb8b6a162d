"""Infilling texts against Python's own matching of the units; all texts are made up."""

import hashlib
import re

from pyspark.sql import functions as F

from ticketlens.llm import infilling

TEXTS = [None, "", "a", "<P>", "has <M> inside", "almost <P <S", "The cat, sat.\r\n\tOn 2 mats…", "😀 été naïve <b>", " ",
         "$1 \\1 \\E", "x" * 200_000, ". " * 60_000, "word " * 2_500, "word " * 2_500, "ab c\u0085d"]


def expected(key, text, percent, suffix_first, seed):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or c % 100 >= percent:
        return len(units), "plain", text
    if d % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_units_and_restored(spark):
    # Keys repeat, one is null, and two columns have names that the result uses itself.
    rows = [(None if i == 6 else i % 50, text, "old", i) for i, text in enumerate(TEXTS * 6)]
    docs = spark.createDataFrame(rows, "`doc-id` long, text string, form string, `a.b` int")
    made = infilling.fill_in_middle(docs, "doc-id", percent=80, suffix_first=40, seed=3)
    assert made.columns == ["doc-id", "a.b", "text", "n_units", "form"]
    found = made.withColumn("restored", infilling.restore(F.col("text"), F.col("form"))).collect()
    assert len(found) == len(rows)
    forms = set()
    for row in found:
        key, text = rows[row["a.b"]][:2]
        assert (row.n_units, row.form, row.text) == expected(key, text, 80, 40, 3)
        assert row.restored == (text or "")
        forms.add(row.form)
    assert forms == {"plain", "spm", "psm"}


def test_no_documents_give_no_rows(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
