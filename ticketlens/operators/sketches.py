"""Approximate and histogram-based summaries of bookings.

* Distinct booking ids are estimated by theta sketches in one pass, which are
  exact for events with few ids. No event goes through a full distinct.
* Purchase-day quantiles are read off the per-event daily histogram (at most
  181 buckets per event), which is exact and far smaller than the rows.
* Heavy events are found from per-event counts taken with map-side partial
  aggregation; the grand total is a single-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Binary logarithm of the ids a sketch keeps: counts are exact up to about 2 ** LOG_IDS.
LOG_IDS = 15


def approx_distinct_booking_ids(bookings: DataFrame, log_ids: int = LOG_IDS) -> DataFrame:
    """Rows and estimated distinct booking ids per event, from one pass over ``bookings``.

    Columns: event_id, rows, est_distinct_ids.
    """
    return bookings.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("booking_id", log_ids)).cast("long").alias("est_distinct_ids"))


def purchase_day_quantiles(curve: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Per event, the q-quantiles of the sales day of its purchases from the daily histogram.

    The q-quantile is the smallest day d with at least ceil(q * n) purchases
    on days <= d. Columns: event_id, n, p50, p90 (named by percent).
    """
    w = Window.partitionBy("event_id").orderBy("days_on_sale").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = curve.select("event_id", "days_on_sale", F.sum("purchases").over(w).alias("cum"),
                       F.sum("purchases").over(Window.partitionBy("event_id")).alias("n"))
    aggs = [F.min(F.when(F.col("cum") >= F.ceil(F.lit(q) * F.col("n")), F.col("days_on_sale"))).alias(f"p{round(q * 100)}")
            for q in quantiles]
    return cum.groupBy("event_id").agg(F.max("n").cast("long").alias("n"), *aggs)


def top_events_by_bookings(bookings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Events holding at least ``min_share`` of all booking rows, with counts and shares.

    Columns: event_id, est_rows, share.
    """
    per_event = bookings.groupBy("event_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = bookings.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("k", F.lit(1))
    # The grand total is one row by construction, so broadcasting it is bounded.
    joined = per_event.withColumn("k", F.lit(1)).join(F.broadcast(total), "k")
    return (joined.where(F.col("est_rows") >= F.lit(min_share) * F.col("total_rows"))
            .select("event_id", "est_rows", (F.col("est_rows") / F.col("total_rows")).alias("share")))


# DuckDB statements of the standard jobs, used as independent oracles in the tests.
# Both summaries below are exact, so exact statements describe them.
APPROX_PURCHASE_DAY_QUANTILES_SQL = """
with curve as (
  select event_id, days_on_sale, count(*) as purchases
  from (
    select b.event_id,
           date_diff('day',
             cast(timezone('America/Mexico_City', timezone('UTC', coalesce(c.first_booking_intended_at, c.created_at))) as date),
             cast(timezone('America/Mexico_City', timezone('UTC', b.paid_at)) as date)) as days_on_sale
    from bookings b join event_catalog c on b.event_id = c.event_id
    where b.paid_at > coalesce(c.first_booking_intended_at, c.created_at)
  ) t where days_on_sale between 0 and 180 group by all
),
cum as (
  select event_id, days_on_sale, sum(purchases) over (partition by event_id order by days_on_sale) as c,
         sum(purchases) over (partition by event_id) as n
  from curve
)
select event_id, cast(n as bigint) as n,
       cast(min(days_on_sale) filter (where c >= ceil(0.5 * n)) as bigint) as p50,
       cast(min(days_on_sale) filter (where c >= ceil(0.9 * n)) as bigint) as p90
from cum group by event_id, n
"""

APPROX_TOP_EVENTS_BY_BOOKINGS_SQL = """
with c as (select event_id, count(*) as est_rows from bookings group by event_id),
t as (select count(*) as total from bookings)
select event_id, cast(est_rows as bigint) as est_rows, est_rows / total as share
from c, t where est_rows >= 0.01 * total
"""
