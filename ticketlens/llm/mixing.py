"""Mixing sources to target weights by fair scheduling.

Each source's documents are cut into blocks of equal text, and each slot of the
mix takes one block. If all sources ran side by side, each at its weight's share
of those not yet used up, a block would begin and end at exact points of the
mix. It is released at the slot in which it would begin and due by the end of
that in which it would end; in every slot the released block with the earliest
deadline goes next. So at any point of the mix each source is less than one
block away from its share, however long the mix is.

The slots are filled in stretches that do not wait for each other. A stretch
starts filling a little earlier, before any block on the way at its first slot
was released: from there on, what was placed before makes no difference.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Characters of a block, and slots that one task fills.
BLOCK = 100_000
STRETCH = 1 << 17
#: Each source is dealt into 2 ** PART_BITS parts, so that no task orders a whole source.
PART_BITS = 10


class Schedule:
    """The slot of every block, from each source's number of blocks and weight. All arithmetic is exact.

    A source of weight 0 comes when the others are used up.
    """

    def __init__(self, blocks: dict[str, int], weights: dict[str, float]):
        self.length = sum(blocks.values())
        exact = {s: Fraction(str(weights[s])) for s in blocks}  # 0.1 is a tenth
        unit = math.lcm(*(w.denominator for w in exact.values())) * max(1, self.length)
        whole = {s: int(w * unit) or 1 for s, w in exact.items()}
        # In the order in which they are used up.
        self.sources = sorted(blocks, key=lambda s: (Fraction(blocks[s], whole[s]), s))
        self.blocks = [blocks[s] for s in self.sources]
        self.weights = [whole[s] for s in self.sources]
        #: For each number of used-up sources: their blocks, and the weight of the others.
        self.used = [0, *accumulate(self.blocks)]
        self.active = [*accumulate(reversed(self.weights), initial=0)][::-1]
        self.ends = [-(-self._point(i, n)[0] // self.weights[i]) for i, n in enumerate(self.blocks)]

    def _point(self, i: int, k: int) -> tuple[int, int]:
        """Where source i would have k blocks, times its weight; and how many sources are used up there."""
        w = self.weights[i]
        gone = bisect_right(range(len(self.blocks)), 0, key=lambda j: self.blocks[j] * w - k * self.weights[j])
        return self.used[gone] * w + k * self.active[gone], gone

    def release(self, i: int, k: int) -> int:
        return self._point(i, k)[0] // self.weights[i]

    def deadline(self, i: int, k: int) -> int:
        return -(-self._point(i, k + 1)[0] // self.weights[i])

    def progress(self, slot: int) -> list[tuple[int, bool]]:
        """Each source's whole blocks before ``slot`` if all ran side by side, and whether it is within a block."""
        gone = bisect_right(self.ends, slot)
        parts = [divmod(w * (slot - self.used[gone]), self.active[gone]) for w in self.weights[gone:]]
        return [(n, False) for n in self.blocks[:gone]] + [(k, rest > 0) for k, rest in parts]

    def fill(self, first: int, end: int) -> Iterator[tuple[str, int, int]]:
        """Source, block and slot for the slots from ``first`` to before ``end``."""
        end = min(end, self.length)
        if first >= end:
            return
        start = min(self.release(i, k) for i, (k, _) in enumerate(self.progress(first)) if k < self.blocks[i])
        at = self.progress(start)
        done = [k for k, _ in at]
        for _, i in sorted((self.deadline(i, k), i) for i, (k, within) in enumerate(at) if within)[:start - sum(done)]:
            done[i] += 1
        waiting = [(self.release(i, k), i, k) for i, k in enumerate(done) if k < self.blocks[i]]
        heapq.heapify(waiting)
        ready: list[tuple[int, int, int]] = []
        for slot in range(start, end):
            while waiting and waiting[0][0] <= slot:
                _, i, k = heapq.heappop(waiting)
                heapq.heappush(ready, (self.deadline(i, k), i, k))
            _, i, k = heapq.heappop(ready)
            if slot >= first:
                yield self.sources[i], k, slot
            if k + 1 < self.blocks[i]:
                heapq.heappush(waiting, (self.release(i, k + 1), i, k + 1))


def place_blocks(spark: SparkSession, schedule: Schedule, stretch: int = STRETCH) -> DataFrame:
    """The whole schedule as rows: source, block_no, slot."""
    def fill(batches):
        for batch in batches:
            for first in batch["id"]:
                yield pd.DataFrame(schedule.fill(int(first), int(first) + stretch), columns=["source", "block_no", "slot"])

    tasks = max(1, -(-schedule.length // stretch))
    return spark.range(0, schedule.length, stretch, tasks).mapInPandas(fill, "source string, block_no long, slot long")


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, size: str = "char_length(text)",
                block: int = BLOCK, stretch: int = STRETCH) -> DataFrame:
    """``docs`` with two more columns, block_no (within the source) and slot: the mix is ascending slot.

    ``weights`` gives every source's target share; without it each source
    counts with the square root of its text, which lifts small sources.
    ``size`` is the expression that measures a document. Every document stays. Documents of a source are ordered by a hash of doc_id, and
    belong to the block in which their text begins. A null source is a source
    of its own, null and empty texts take no room, and all columns stay; a
    column called block_no or slot is replaced.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # keeps null apart from ''
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(others.alias("row"), name.alias("source"), F.xxhash64("doc_id").alias("place"),
                       F.coalesce(F.expr(size), F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("part", F.shiftright("place", 64 - PART_BITS))  # ascending with place
    sizes = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("start", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    # One row for each source that is mixed.
    totals = dict(sizes.groupBy("source").agg(F.sum("part_size")).collect())
    given = {"" if s is None else f"={s}": w for s, w in (weights or {}).items()}
    blocks = {s: n // block + 1 for s, n in totals.items()}
    shares = {s: given[s] if weights else max(1, n) ** 0.5 for s, n in totals.items()}
    # Each part gets the slots of the blocks that it reaches into, so that documents need no further exchange.
    reached = starts.select("source", "part", "start", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("part_size")) / block))).alias("block_no"))
    slots = (reached.join(place_blocks(docs.sparkSession, Schedule(blocks, shares), stretch), ["source", "block_no"])
             .groupBy("source", "part", "start")
             .agg(F.min("block_no").alias("first_block"),
                  F.transform(F.array_sort(F.collect_list(F.struct("block_no", "slot"))), lambda b: b.slot).alias("slots")))
    within = Window.partitionBy("source", "part").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(slots, ["source", "part"])
              .withColumn("block_no", F.floor((F.col("start") + F.col("inner")) / block)))
    slot = F.get("slots", (F.col("block_no") - F.col("first_block")).cast("int"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("block_no", "slot")]
    return placed.select(*kept, "block_no", slot.alias("slot"))


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """``docs``, all rows and columns, and each one's slot: partitions and their rows ascend by slot.

    Files written from this are not read back in that order; sort by slot where it matters.
    """
    rows = docs.select(F.struct("*").alias("all"), "doc_id", "source", F.char_length("text").alias("size"))
    order = ["slot", F.xxhash64("doc_id")]
    mixed = mix_sources(rows, weights, "size").repartitionByRange(*order).sortWithinPartitions(*order)
    return mixed.select(*[F.col("all").getField(c).alias(c) for c in docs.columns if c != "slot"], "slot")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document of the corpus in a mix that lifts small sources."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source", F.char_length("text").alias("size"))
    return mix_sources(docs, size="size").select("doc_id", "source", "block_no", "slot")
