"""Streaming jobs over booking files as they land in a folder.

Progress lives in each query's checkpoint folder, so a stopped job resumes
where it left off. Two sink patterns are used:

* Row sinks (ingest, de-duplication) append to a Parquet file sink, whose
  commit log makes every micro-batch land exactly once.
* Count sinks (daily curve, payment mix, hourly counts) write each
  micro-batch's partial counts as its own partition (see ``counts``), and
  readers sum them. No state store and no watermark are needed, so rows
  arriving any number of days late are still counted, and a hot event only
  adds rows to one micro-batch's partials.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlens.functions.labels import payment_code, payment_label
from ticketlens.functions.timefns import LOCAL_TZ, local_date, local_hour_start
from ticketlens.operators.payments import payment_rows
from ticketlens.operators.sales import HORIZON, sales_curve_per_event
from ticketlens.sources import read_stream
from ticketlens.streaming.counts import create_table, read_batches, write_batch

# Key columns of the count tables that are not longs.
KEY_TYPES = {"payment_code": "string", "window_start": "timestamp_ntz"}
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def bookings_stream(spark: SparkSession, folder: str, file_glob: str = "bookings*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Booking files landing in ``folder`` as a stream with the declared schema.

    ``file_glob`` matches files and folders of part files alike. Files are
    taken oldest first, so file order is arrival order.
    """
    return read_stream(spark, f"{folder}/{file_glob}", "bookings", max_files_per_trigger)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_bookings(stream: DataFrame, table: str, checkpoint: str, tz: str = LOCAL_TZ,
                    available_now: bool = True) -> StreamingQuery:
    """Append every arriving booking row to a table partitioned by local payment date.

    Rows are kept exactly as they arrive (repeats included) plus
    ``paid_date_local``; null payment times land in the null-date partition.
    """
    rows = stream.withColumn("paid_date_local", local_date(F.col("paid_at"), tz))
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("paid_date_local").option("path", table)
    return _run(writer, checkpoint, available_now)


def dedup_bookings(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Deliver each distinct whole booking row once, however far apart its replays arrive.

    The set of rows seen lives in the state store (RocksDB when the session
    names no other provider), partitioned across executors by row hash and
    checkpointed with the query.
    """
    spark = stream.sparkSession
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    distinct = stream.dropDuplicates(["booking_id", "event_id", "paid_at", "payment_method"])
    writer = distinct.writeStream.format("parquet").outputMode("append").option("path", table)
    return _run(writer, checkpoint, available_now)


def read_counts(spark: SparkSession, table: str, keys: list[str], count: str) -> DataFrame:
    """Current totals of a table of partial counts."""
    schema = ", ".join(f"{name} {KEY_TYPES.get(name, 'long')}" for name in [*keys, count])
    return read_batches(spark, table, schema).groupBy(*keys).agg(F.sum(count).alias(count))


def stream_partial_counts(stream: DataFrame, table: str, checkpoint: str, aggregate: Callable[[DataFrame], DataFrame],
                          available_now: bool = True) -> StreamingQuery:
    """Write ``aggregate`` of every micro-batch to ``table`` under the batch's id."""
    create_table(stream.sparkSession, table)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch(aggregate(batch), table, batch_id))
    return _run(writer, checkpoint, available_now)


def sales_curve_counts(catalog: DataFrame, tz: str = LOCAL_TZ, horizon: int = HORIZON):
    """Per-batch partial daily sales counts (anchor, strict-after and day-window rules)."""
    def aggregate(batch: DataFrame) -> DataFrame:
        return sales_curve_per_event(batch, catalog, tz, horizon)
    return aggregate


def payment_mix_counts(catalog: DataFrame):
    """Per-batch partial payment-group counts (activation anchor, non-null method)."""
    def aggregate(batch: DataFrame) -> DataFrame:
        return (payment_rows(batch, catalog)
                .groupBy("event_id", payment_code(F.col("payment_method")).alias("payment_code"))
                .agg(F.count(F.lit(1)).alias("purchases")))
    return aggregate


def hourly_counts(tz: str = LOCAL_TZ):
    """Per-batch partial counts per event and local wall-clock hour (null times left out)."""
    def aggregate(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("paid_at").isNotNull())
                .groupBy("event_id", local_hour_start(F.col("paid_at"), tz).alias("window_start"))
                .agg(F.count(F.lit(1)).alias("bookings")))
    return aggregate


def with_payment_labels(counts: DataFrame) -> DataFrame:
    return counts.select("event_id", "payment_code", payment_label(F.col("payment_code")).alias("payment_method"),
                         "purchases")


# DuckDB statements of the finished streams' results, used as independent oracles in the tests.
BOOKINGS_INGEST_INCREMENTAL_SQL = """
select booking_id, event_id, paid_at, payment_method,
       cast(timezone('America/Mexico_City', timezone('UTC', paid_at)) as date) as paid_date_local
from bookings
"""

STREAM_DEDUP_BOOKINGS_SQL = "select distinct booking_id, event_id, paid_at, payment_method from bookings"

STREAM_HOURLY_BOOKINGS_SQL = """
select event_id, date_trunc('hour', timezone('America/Mexico_City', timezone('UTC', paid_at))) as window_start,
       cast(count(*) as bigint) as bookings
from bookings where paid_at is not null group by all
"""
