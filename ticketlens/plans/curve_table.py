"""A maintained per-event daily sales table, merged batch by batch.

A merge counts its batch of bookings and writes the counts as the batch's own
partition; reading sums the partitions. Merging a batch again replaces its
counts, so a replay changes nothing and an interrupted merge is just repeated.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ticketlens.functions.timefns import LOCAL_TZ
from ticketlens.operators.sales import HORIZON, sales_curve_per_event
from ticketlens.streaming.bookings import read_counts
from ticketlens.streaming.counts import create_table, write_batch

_BATCH_ID = re.compile(r"[A-Za-z0-9_.-]+")


def read_curve_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """event_id, days_on_sale and purchases over all merged batches."""
    return read_counts(spark, table_dir, ["event_id", "days_on_sale"], "purchases")


def merge_bookings_batch(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: str, catalog: DataFrame,
                         tz: str = LOCAL_TZ, horizon: int = HORIZON) -> None:
    """Merge one batch of booking rows into the table."""
    if not _BATCH_ID.fullmatch(batch_id):
        raise ValueError(f"batch ids may use letters, digits, '_', '-' and '.': {batch_id!r}")
    create_table(spark, table_dir)
    write_batch(sales_curve_per_event(batch, catalog, tz, horizon), table_dir, batch_id)
