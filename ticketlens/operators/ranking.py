"""Positions within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.session import materialize


def number_rows(rows: DataFrame, group: list[str], order: list[str | Column], name: str) -> DataFrame:
    """``rows`` with the column ``name``: each row's position (from 1) in its ``group`` by ``order``.

    The rows are sorted in ranges, so a large group spreads over several. Each
    range counts its own rows, and the counts of the ranges before it are added.
    """
    keys = [*group, *order]
    placed = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("__range", F.spark_partition_id()).withColumn("__at", F.monotonically_increasing_id()))
    before = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(*group, "__range").agg(F.min("__at").alias("first"), F.count("*").alias("n"))
              .select(*group, "__range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (placed.join(starts, [*group, "__range"])
            .select(*rows.columns, (F.col("__at") + F.col("shift") + 1).cast("int").alias(name)))
