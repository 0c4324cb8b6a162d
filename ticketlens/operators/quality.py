"""Booking data quality: row defects per event and reconciliation with stored counters.

Both reports aggregate booking rows before any join with the catalog, so only
per-event rows meet the catalog. Whole-row counting groups on every column
(nulls compare equal in grouping), which spreads a hot event's rows over
many shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE_ROW = ["event_id", "booking_id", "paid_at", "payment_method"]


def bookings_quality_report(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per event id in bookings: repeats, conflicting ids, missing or out-of-window times, missing methods.

    Columns: event_id, rows, repeat_rows, conflicting_ids, null_paid_at,
    before_open, after_start, null_method, no_separator, in_catalog.
    Out-of-window counts are 0 for events missing from the catalog.

    One pass over bookings: rows collapse to distinct whole rows with their
    copy counts (map-side combining removes replays early), and every count
    is a sum of copies over the distinct rows.
    """
    windows = catalog.select("event_id", F.coalesce("first_booking_intended_at", "created_at").alias("opening"),
                             "started_at", F.lit(True).alias("in_catalog"))
    distinct_rows = bookings.select(*WHOLE_ROW).groupBy(*WHOLE_ROW).agg(F.count(F.lit(1)).alias("copies"))
    method = F.col("payment_method")
    copies = F.col("copies")

    def copies_where(cond):
        return F.sum(F.when(cond, copies).otherwise(F.lit(0)))

    per_id = (distinct_rows.join(windows, "event_id", "left")
              .groupBy("event_id", "booking_id")
              .agg(F.count(F.lit(1)).alias("variants"), F.sum(copies).alias("rows"),
                   copies_where(F.col("paid_at").isNull()).alias("null_paid_at"),
                   copies_where(F.col("paid_at") <= F.col("opening")).alias("before_open"),
                   copies_where(F.col("paid_at") > F.col("started_at")).alias("after_start"),
                   copies_where(method.isNull()).alias("null_method"),
                   copies_where(method.isNotNull() & ~method.contains("::")).alias("no_separator"),
                   F.max(F.coalesce("in_catalog", F.lit(False))).alias("in_catalog")))
    per_event = per_id.groupBy("event_id").agg(
        F.sum("rows").alias("rows"), F.sum("variants").alias("distinct_rows"),
        F.count(F.when(F.col("variants") >= 2, 1)).alias("conflicting_ids"),
        *[F.sum(c).alias(c) for c in ("null_paid_at", "before_open", "after_start", "null_method", "no_separator")],
        F.max("in_catalog").alias("in_catalog"))
    return per_event.select(
        "event_id", F.col("rows").cast("long"), (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeat_rows"),
        F.col("conflicting_ids").cast("long"),
        *[F.col(c).cast("long") for c in ("null_paid_at", "before_open", "after_start", "null_method", "no_separator")],
        "in_catalog")


def catalog_totals_reconciliation(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored completed-bookings counter against booking rows and distinct ids, per catalog event."""
    per_id = bookings.groupBy("event_id", "booking_id").agg(F.count(F.lit(1)).alias("copies"))
    per_event = per_id.groupBy("event_id").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"))
    joined = catalog.select("event_id", F.col("bookings_completed").alias("stored")).join(per_event, "event_id", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    distinct_ids = F.coalesce("distinct_ids", F.lit(0)).cast("long")
    return joined.select("event_id", "stored", rows.alias("rows"), distinct_ids.alias("distinct_ids"),
                         (F.col("stored") - distinct_ids).alias("diff"),
                         (F.col("stored") - distinct_ids == 0).alias("matches"))


# DuckDB statements of the standard jobs, used as independent oracles in the tests.
BOOKINGS_QUALITY_REPORT_SQL = """
with d as (
  select event_id, booking_id, count(*) as variants
  from (select distinct event_id, booking_id, paid_at, payment_method from bookings) t
  group by all
),
ids as (select event_id, sum(variants) as distinct_rows, count(*) filter (where variants >= 2) as conflicting_ids from d group by event_id),
r as (
  select b.event_id, count(*) as rows,
    count(*) filter (where b.paid_at is null) as null_paid_at,
    count(*) filter (where b.paid_at <= coalesce(c.first_booking_intended_at, c.created_at)) as before_open,
    count(*) filter (where b.paid_at > c.started_at) as after_start,
    count(*) filter (where b.payment_method is null) as null_method,
    count(*) filter (where b.payment_method is not null and not contains(b.payment_method, '::')) as no_separator,
    bool_or(c.event_id is not null) as in_catalog
  from bookings b left join event_catalog c on c.event_id = b.event_id
  group by b.event_id
)
select r.event_id, cast(r.rows as bigint) as rows, cast(r.rows - ids.distinct_rows as bigint) as repeat_rows,
  cast(ids.conflicting_ids as bigint) as conflicting_ids, cast(null_paid_at as bigint) as null_paid_at,
  cast(before_open as bigint) as before_open, cast(after_start as bigint) as after_start,
  cast(null_method as bigint) as null_method, cast(no_separator as bigint) as no_separator, in_catalog
from r join ids on ids.event_id = r.event_id
"""

CATALOG_TOTALS_RECONCILIATION_SQL = """
with b as (select event_id, count(*) as rows, count(distinct booking_id) as distinct_ids from bookings group by event_id)
select c.event_id, c.bookings_completed as stored, cast(coalesce(b.rows, 0) as bigint) as rows,
  cast(coalesce(b.distinct_ids, 0) as bigint) as distinct_ids,
  cast(c.bookings_completed - coalesce(b.distinct_ids, 0) as bigint) as diff,
  c.bookings_completed - coalesce(b.distinct_ids, 0) = 0 as matches
from event_catalog c left join b on b.event_id = c.event_id
"""
