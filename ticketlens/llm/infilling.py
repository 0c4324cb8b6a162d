"""Fill-in-the-middle training texts: the middle of a text is moved behind the rest, between markers.

A model then learns to fill a gap from what stands before and after it. The
cuts fall between units (a run of letters, or any other single character), so
no word is cut in two. One regular expression for each row, with the row's own
counts of units, takes the three parts apart in a single match; its possessive
quantifiers never go back, so long texts need neither time nor stack for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.batches import column

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"
UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
#: Units that are counted as one match in a first pass, so that no list of all units is held.
BLOCK = 1000


def count_units(text: Column) -> Column:
    """Number of units of a text."""
    blocks = rf"\G{UNIT}{{{BLOCK}}}+"
    rest = F.regexp_replace(text, blocks, "")
    return (F.regexp_count(text, F.lit(blocks)) * BLOCK + F.regexp_count(rest, F.lit(UNIT))).cast("long")


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four repeatable random numbers below 2 ** 32 for each key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    return [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", percent: int = 90, suffix_first: int = 20,
                   seed: int = 1) -> DataFrame:
    """``docs`` with text rearranged for infilling in ``percent`` of the rows.

    Two cuts fall at random between units, from the text's start to its end.
    Of the rearranged rows, ``suffix_first`` percent read suffix, prefix,
    middle (form ``spm``), the others prefix, suffix, middle (``psm``). The
    draws depend on ``key`` and ``seed`` alone, so a repeated run gives the
    same texts. Rows whose text is empty or has a marker itself stay as they
    are (``plain``). A null text counts as empty; a null key draws like an
    empty one, and rows that share a key share its draws.

    Returns the other columns, text, n_units and form. Columns of ``docs``
    with the last two names are replaced.
    """
    names = [c for c in docs.columns if c not in ("text", "n_units", "form")]
    first, second, third, fourth = draws(F.coalesce(column(key).cast("string"), F.lit("")), seed)
    text = F.coalesce("text", F.lit(""))
    kept = (text == "") | text.rlike(MARKERS) | (third % 100 >= percent)
    form = F.when(kept, "plain").when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    counted = docs.select(*map(column, names), text.alias("text"), count_units(text).alias("n_units"),
                          form.alias("form"), first.alias("__first"), second.alias("__second"))
    cuts = [F.col(c) % (F.col("n_units") + 1) for c in ("__first", "__second")]
    before, after = F.least(*cuts), F.greatest(*cuts)
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*)\z", before, after - before)
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(
        f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    moved = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return counted.select(*map(column, names), moved.alias("text"), "n_units", "form")


def parts(text: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a rearranged text as a struct; null for a plain one."""
    cut = F.split(text, MARKERS)
    prefix, suffix = (F.when(form == "psm", cut[i]).otherwise(cut[j]) for i, j in ((1, 2), (2, 1)))
    return F.when(form != "plain", F.struct(prefix.alias("prefix"), cut[3].alias("middle"), suffix.alias("suffix")))


def restore(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` started from."""
    found = parts(text, form)
    return F.when(form == "plain", text).otherwise(F.concat(found["prefix"], found["middle"], found["suffix"]))


def infilling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange every document of the corpus and restore it: sizes of the parts and checksums of both texts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    made = fill_in_middle(docs)
    found = parts(F.col("text"), F.col("form"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form",
        F.char_length(found["prefix"]).cast("long").alias("prefix_chars"),
        F.char_length(found["middle"]).cast("long").alias("middle_chars"),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
