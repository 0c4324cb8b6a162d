"""How far the sources of each language differ in their choice of words.

Terms are counted column by column inside Arrow: texts are lower-cased, split
by a pattern, coded through a dictionary and grouped by hash, so a task sends
each term once for each piece of text and source. Spark merges these partial
counts term by term, however common a term is. The terms that a language keeps
are then dealt into shards of bounded size; each shard compares all of the
language's sources in whole columns, and the shards' sums add up.

All arithmetic is exact, on integers. A term's share p in a source counts in
billionths, with one occurrence added for every kept term, and rounds down.
The distance of p from another share q is floor((p - q) ** 2 / q).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.batches import text_slices
from ticketlens.session import new_run_dir

#: What lies between terms: ASCII characters other than letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Kept terms of a shard, and cells (terms by sources) that are compared at a time.
SHARD_TERMS = 50_000
CELLS = 1 << 21
#: The whole, of which shares are parts.
WHOLE = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial counts of ``docs``: lang, source, term, n (occurrences), docs (documents with the term).

    A group may have several rows for a term. Null texts have no terms.
    """

    def count(batches):
        for piece in text_slices(batches, "text", 4 << 20):
            lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(piece.column("text"), "")), BETWEEN)
            terms = pc.list_flatten(lists).dictionary_encode()
            table = pa.table({"row": pc.list_parent_indices(lists), "term": terms.indices})
            by_row = table.group_by(["row", "term"]).aggregate([([], "count_all")])
            group = [piece.column(c).dictionary_encode() for c in ("lang", "source")]
            rows = by_row.column("row")
            merged = pa.table({"lang": group[0].indices.take(rows), "source": group[1].indices.take(rows),
                               "term": by_row.column("term"), "n": by_row.column("count_all")}).group_by(
                ["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")])
            found = pa.table({"lang": group[0].dictionary.take(merged.column("lang")),
                              "source": group[1].dictionary.take(merged.column("source")),
                              "term": terms.dictionary.take(merged.column("term")),
                              "n": merged.column("n_sum"), "docs": merged.column("n_count")})
            yield from found.filter(pc.not_equal(found.column("term"), "")).to_batches(max_chunksize=50_000)

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(WHOLE * (counts + 1) / total), by long division in three steps: no product leaves 64 bits."""
    rest, found = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // total
        rest %= total
    return found + 1


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def compare_shard(terms: pa.Table, groups: pa.Table, most: int) -> pa.Table:
    """One shard of a language: distances between sources summed over its terms, and each source's leading terms."""
    lang, sources = groups.column("lang")[0].as_py(), groups.column("source").to_pylist()
    totals = groups.column("total").to_numpy() + groups.column("kept")[0].as_py()
    whole = groups.column("total").to_numpy().sum() + groups.column("kept")[0].as_py()
    sums = np.zeros((len(sources), len(sources)), np.int64)
    leading = [[] for _ in sources]
    step = max(1, CELLS // len(sources))
    for start in range(0, terms.num_rows, step):
        part = terms.slice(start, step)
        names, per_source = part.column("term").combine_chunks(), part.column("counts").combine_chunks()
        cells = per_source.flatten()
        place = pc.index_in(cells.field("source"), pa.array(sources, pa.string())).to_numpy(zero_copy_only=False)
        counts = np.zeros((len(sources), part.num_rows), np.int64)
        counts[place, pc.list_parent_indices(per_source).to_numpy()] = cells.field("n").to_numpy()
        of_lang = shares(counts.sum(axis=0), whole)
        p = np.stack([shares(row, total) for row, total in zip(counts, totals)])
        for i in range(len(sources)):
            sums[i] += distances(p[i], p).sum(axis=1)
            ahead = np.flatnonzero((counts[i] > 0) & (p[i] > of_lang))
            favoured = pa.table({"item": names.take(pa.array(ahead)), "value": distances(p[i][ahead], of_lang[ahead])})
            leading[i].append(favoured.sort_by([("value", "descending"), ("item", "ascending")]).slice(0, most))
    pairs = [(i, j) for i in range(len(sources)) for j in range(len(sources)) if i != j]
    tables = [_rows(lang, [sources[i] for i, _ in pairs], "pair", pa.array([sources[j] for _, j in pairs], pa.string()),
                    pa.array([sums[i, j] for i, j in pairs], pa.int64()))]
    tables += [_rows(lang, [source] * len(t), "term", t.column("item"), t.column("value"))
               for source, parts in zip(sources, leading) for t in parts]
    return pa.concat_tables(tables)


def _rows(lang: str, source: list[str], part: str, item, value) -> pa.Table:
    return pa.table({"lang": pa.array([lang] * len(item), pa.string()), "source": pa.array(source, pa.string()),
                     "part": pa.array([part] * len(item), pa.string()), "item": item, "value": value})


def source_divergence(docs: DataFrame, folder: str, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by the terms in at least ``least_docs`` of its documents.

    Returns lang, source, part, item, value, rank. Part ``pair`` has a row for
    each other source of the language: the sum over all kept terms of their
    distances from the other source's shares. Part ``term`` has the
    ``most_terms`` terms that the source favours most over its whole language.
    Ranks start at 1 in each part of a source, by value downwards, then item.

    A null text, lang or source counts as empty. A source without terms is
    compared like any other, a language with one source has no pairs, and an
    empty table gives no rows. Other columns are ignored. Merged counts are
    written to ``folder``.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Dealt by language and term alone, so that both groupings run where the rows are.
    merged = (term_counts(docs).repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"),
                                           F.sum("docs").alias("docs"))
              .where(F.col("docs") >= least_docs).select("lang", "term", "counts"))
    merged.write.parquet(f"{folder}/terms")
    terms = spark.read.schema(merged.schema).parquet(f"{folder}/terms")
    totals = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(
        F.sum("c.n").alias("total"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(kept, "lang", "left").fillna(0, ["total", "kept"]))
    shards = F.ceil(F.greatest("kept", F.lit(1)) / SHARD_TERMS)
    dealt = terms.join(kept, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), shards)).drop("kept")
    spread = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return compare_shard(left, right, most_terms)

    found = dealt.groupBy("lang", "shard").cogroup(spread.groupBy("lang", "shard")).applyInArrow(
        compare, "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where(
        (F.col("part") == "pair") | (F.col("rank") <= most_terms))


def corpus_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the sources of the whole corpus, language by language."""
    found = source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "divergence"))
    return found.select("lang", "source", "part", "item", "value", "rank")
