"""Bookings cleaned once for every report, and catalog labels in one spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens import schemas
from ticketlens.operators.peers import DEFAULT_BAND, peer_counts

#: Why a booking row cannot be used; the first reason that applies counts.
NO_TIME, UNKNOWN_EVENT, BEFORE_CREATION = "no_time", "unknown_event", "before_creation"


def sort_bookings(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every purchase in its latest version, and every unusable row under its reason, as one table.

    Columns: booking_id, event_id, paid_at, payment_method, versions (rows of
    the purchase), reason (null for purchases). Rows with the same event and
    booking are versions of one purchase; the latest payment time wins, then
    the greatest method, null lowest. Unusable rows stay apart, repeats too.

    One read and one exchange of the bookings serve both kinds of rows.
    """
    events = catalog.select("event_id", "created_at", F.lit(True).alias("known"))
    reason = (F.when(F.col("paid_at").isNull(), NO_TIME).when(F.col("known").isNull(), UNKNOWN_EVENT)
              .when(F.col("paid_at") <= F.col("created_at"), BEFORE_CREATION))
    version = F.struct("paid_at", "payment_method")
    tagged = (bookings.select("booking_id", "event_id", "paid_at", "payment_method").join(events, "event_id", "left")
              .select("booking_id", "event_id", reason.alias("reason"), version.alias("version")))
    # Unusable rows are grouped with their equals only, so that each can be written as often as it came.
    grouped = (tagged.groupBy("event_id", "booking_id", "reason",
                              F.when(F.col("reason").isNotNull(), F.col("version")).alias("apart"))
               .agg(F.max("version").alias("latest"), F.count("*").alias("n")))
    unusable = F.col("reason").isNotNull()
    copies = F.sequence(F.lit(1).cast("long"), F.when(unusable, F.col("n")).otherwise(1))
    return (grouped.withColumn("copy", F.explode(copies))
            .select("booking_id", "event_id", "latest.paid_at", "latest.payment_method",
                    F.when(unusable, F.lit(1).cast("long")).otherwise(F.col("n")).alias("versions"), "reason"))


def load_clean_bookings(bookings: DataFrame, catalog: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the sorted bookings under ``folder``; returns the clean purchases and the quarantined rows.

    Both are parts of one Parquet table with a partition for each reason, so
    neither reads the other's files. Purchases lie under ``reason=ok``.
    """
    spark = bookings.sparkSession
    rows = sort_bookings(bookings, catalog).fillna("ok", ["reason"])
    rows.write.partitionBy("reason").parquet(folder)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.BOOKINGS.fields)
    table = spark.read.schema(f"{fields}, versions long, reason string").parquet(folder)
    return table.where("reason = 'ok'").drop("reason"), table.where("reason <> 'ok'").drop("versions")


# DuckDB statement of the clean purchases.
BOOKINGS_CLEAN_LOAD_SQL = """
select booking_id, event_id, paid_at, payment_method, versions
from (
  select b.*, count(*) over (partition by b.event_id, b.booking_id) as versions,
         row_number() over (partition by b.event_id, b.booking_id
                            order by b.paid_at desc, b.payment_method desc nulls last) as place
  from bookings b join event_catalog c on b.event_id = c.event_id
  where b.paid_at > c.created_at
) t where place = 1
"""


def clean_labels(catalog: DataFrame, column: str = "subcategory") -> DataFrame:
    """``catalog`` with one spelling for each label of ``column``: the most frequent, then the smallest.

    Labels are equal when they differ only in letter case and in white space
    at their ends. Null stays null. Cleaning a clean catalog changes nothing.
    """
    trimmed = F.regexp_replace(column, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    rows = catalog.withColumn("__label", F.lower(trimmed))
    spellings = rows.groupBy("__label", trimmed.alias("spelling")).agg(F.count("*").alias("n"))
    best = spellings.where("__label is not null").groupBy("__label").agg(
        F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("__clean"))
    return rows.join(best, "__label", "left").select(
        *[F.col("__clean").alias(c) if c == column else F.col(c) for c in catalog.columns])


def label_cleanup_report(catalog: DataFrame, cleaned: DataFrame, band=DEFAULT_BAND, as_of=None) -> DataFrame:
    """Per event, its subcategory as stored and cleaned, and its comparable events with either.

    Columns: event_id, subcategory, subcategory_clean, peers_stored, peers_clean.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return peer_counts(rows, band=band, as_of=as_of).select(F.col("focal_id").alias("event_id"), F.col("peers").alias(name))

    clean = cleaned.select("event_id", F.col("subcategory").alias("subcategory_clean"))
    return (catalog.select("event_id", "subcategory").join(clean, "event_id")
            .join(counted(catalog, "peers_stored"), "event_id", "left")
            .join(counted(cleaned, "peers_clean"), "event_id", "left").fillna(0, ["peers_stored", "peers_clean"]))


# DuckDB statement of the standard cleanup (band 0.1, cut-off 2025-01-01), comparing every pair of events.
CATALOG_LABEL_CLEANUP_SQL = r"""
with t as (
  select *, regexp_replace(subcategory, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') as spelling from event_catalog
),
best as (
  select label, spelling as clean from (
    select lower(spelling) as label, spelling, row_number() over (partition by lower(spelling) order by count(*) desc, spelling) as place
    from t where spelling is not null group by spelling) x
  where place = 1
),
c as (select t.*, clean from t left join best on lower(t.spelling) = best.label),
pairs as (
  select f.event_id, e.subcategory = f.subcategory as stored, e.clean = f.clean as cleaned
  from c f join c e
    on e.clean = f.clean and e.channel_type = f.channel_type and e.event_id <> f.event_id
   and e.average_ticket_price between f.average_ticket_price * 0.9 and f.average_ticket_price * 1.1
  where e.tickets_sold_with_cost > 0 and e.ended_at < timestamp '2025-01-01 00:00:00'
)
select event_id, subcategory, clean as subcategory_clean,
       (select count(*) from pairs p where p.event_id = c.event_id and stored) as peers_stored,
       (select count(*) from pairs p where p.event_id = c.event_id) as peers_clean
from c
"""
