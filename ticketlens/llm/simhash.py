"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Each bit of a fingerprint is the majority of that bit over the hashes of the
document's word shingles. Two fingerprints that differ in at most three bits
agree on at least three of six blocks, whichever bits differ. So every
fingerprint is filed under each choice of three blocks, fingerprints that
share such a key are compared, and the links are joined into groups.

A key under which very many different fingerprints are filed is not compared
as a whole: its members are filed again by the blocks of the bits still free.
After two such steps at most 256 different fingerprints can share a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ticketlens.llm.batches import text_slices, texts
from ticketlens.llm.components import connected_components
from ticketlens.session import new_run_dir, shared_dir

SEED = 42
MAX_BITS = 3
SHINGLE = 3
#: Different fingerprints that are compared with each other under one key.
CROWDED = 1000


def fingerprint(text: str, words: int = SHINGLE) -> int:
    """The SimHash of a text; zero without words. Only A-Z are lower-cased; words end at ASCII white space."""
    split = text.encode().lower().split()
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)) + 1) - 1
    words = min(words, len(split))
    starts = [0, *(ends[:len(split) - words] + 1).tolist()]
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1:].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (a signed long with the 64 bits) for every row of ``docs``."""

    def compute(batches):
        for piece in text_slices(batches, "text"):
            found = np.array([fingerprint(t, words) for t in texts(piece, "text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), pa.array(found)],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def finer_masks(mask: int, differ: int) -> list[int]:
    """Masks that keep ``mask`` and half of the blocks into which its other bits are cut.

    Values that agree under ``mask`` and differ in at most ``differ`` other
    bits agree under at least one of them.
    """
    free = [b for b in range(64) if not mask >> b & 1]
    blocks = [sum(1 << b for b in free[i::2 * differ]) for i in range(2 * differ)]
    return [mask | sum(kept) for kept in combinations(blocks, differ)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def spanning_links(values: np.ndarray, differ: int) -> list[tuple[int, int]]:
    """Links from one member of each group of close ``values`` to the others; closeness passes on."""
    out, rest = [], values
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= differ
            found, rest = rest[near], rest[~near]
            reached.extend(found)
            out.extend((root, f) for f in found)
    return out


def close_pairs(prints: DataFrame, differ: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` within ``differ`` bits of each other.

    Within a key a chain of close fingerprints gets one link for each member,
    not one for each pair.
    """
    spark = prints.sparkSession
    shared_dir(spark)

    def compare(batches):
        for batch in batches:
            found = [x for members in batch.column("members")
                     for x in spanning_links(members.values.to_numpy().view(np.uint64), differ)]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["a", "b"])

    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, links = [0], None
    for step in range(3):
        finer = {m: finer_masks(m, differ) for m in masks}
        masks = sorted({m for found in finer.values() for m in found})
        # At most 20, 400 or 8,000 masks.
        table = spark.createDataFrame([(_signed(m), [_signed(f) for f in found]) for m, found in finer.items()],
                                      "mask long, finer array<long>")
        rows = rows.join(F.broadcast(table), "mask").select("fingerprint", F.explode("finer").alias("mask"))
        rows = rows.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))).distinct()
        shared = rows.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        rows = rows.join(shared, ["mask", "key"]).checkpoint()
        few = rows if step == 2 else rows.where(F.col("n") <= crowded)
        found = (few.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members")).select("members")
                 .mapInArrow(compare, "a long, b long"))
        links = found if links is None else links.union(found)
        rows = rows.where(F.col("n") > crowded)
        if step == 2 or rows.isEmpty():
            return links


def near_duplicates(docs: DataFrame, words: int = SHINGLE, differ: int = MAX_BITS) -> DataFrame:
    """Every row of ``docs`` with its fingerprint and group.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that links of at most ``differ`` bits reach, itself
    included. A null or empty text has fingerprint zero and is linked like any
    other. Rows that share a doc_id each keep their own fingerprint; a null
    doc_id never names a group, so component_id is null where all are null.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'simhash')}/fingerprints"
    fingerprints(docs, words).write.parquet(path)
    prints = spark.read.parquet(path)
    each = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    reached = connected_components(close_pairs(each.select("fingerprint"), differ))
    each = each.join(reached, each.fingerprint == reached.node, "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    least = each.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = each.join(least, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE, differ: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id.

    All columns stay. Rows without a doc_id stay, and rows that share a doc_id
    stay or go together.
    """
    found = near_duplicates(docs.select("doc_id", "text"), words, differ)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
