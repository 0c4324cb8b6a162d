"""Figures kept current batch by batch, in one Parquet table with a partition for each batch.

Each batch writes its own partial figures. A batch that is replayed after a
stop has the same rows and overwrites its own partition, so it counts once.
Readers combine the partials of all batches by key. Rows may arrive any number
of days late, and a write costs the size of its batch, not of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH = "batch_id"


def create_table(spark: SparkSession, table: str) -> None:
    """Make the table's folder, so that it can be read before its first batch. An existing table stays as it is."""
    nothing = spark.createDataFrame([], f"rows long, {BATCH} string")
    nothing.write.mode("append").partitionBy(BATCH).parquet(table)


def write_batch(partials: DataFrame, table: str, batch_id) -> None:
    """Write one batch's partial figures as its own partition, in place of an earlier attempt's.

    Attempts at a batch have the same rows. One that gives no figures at all leaves the partition as it is.
    """
    (partials.selectExpr("*", f"'{batch_id}' as {BATCH}").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(table))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The partial figures of all batches, with the columns of ``schema``."""
    return spark.read.schema(f"{schema}, {BATCH} string").parquet(table).drop(BATCH)
