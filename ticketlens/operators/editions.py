"""Series of events: each edition's sales against the edition before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.timefns import LOCAL_TZ, local_days_between
from ticketlens.operators.peers import as_of_column
from ticketlens.operators.ranking import number_rows
from ticketlens.operators.sales import HORIZON, SALES_CURVE_PER_EVENT_SQL


def edition_growth(curve: DataFrame, catalog: DataFrame, as_of=None, tz: str = LOCAL_TZ,
                   horizon: int = HORIZON) -> DataFrame:
    """Purchases of each edition after the first, and of the one before it, by the same day after opening.

    Events with one subdomain are a series, in the order of their start. Both
    are compared up to the last day that each had been on sale for at
    ``as_of``, ``horizon`` at most; pairs with an event that had not opened by
    then are left out. Columns: event_id, edition, previous_id, to_day,
    purchases, previous_purchases, change_pct (null without earlier sales).
    """
    cut = as_of_column(as_of)
    opening = F.coalesce("first_booking_intended_at", "created_at")
    events = (catalog.where("subdomain is not null")
              .select("event_id", "subdomain", "started_at", (opening < cut).alias("opened"),
                      F.least(local_days_between(opening, cut, tz), F.lit(horizon).cast("long")).alias("days")))
    numbered = number_rows(events, ["subdomain"], ["started_at", "event_id"], "edition")
    previous = numbered.select("subdomain", (F.col("edition") + 1).alias("edition"), F.col("event_id").alias("previous_id"),
                               F.col("opened").alias("previous_opened"), F.col("days").alias("previous_days"))
    pairs = (numbered.join(previous, ["subdomain", "edition"]).where("opened and previous_opened")
             .select("event_id", "edition", "previous_id", F.least("days", "previous_days").alias("to_day")))
    # An event is asked for twice at most: as an edition, and as the one before the next.
    sides = F.array(F.struct(F.col("event_id").alias("seller"), F.lit(True).alias("own")),
                    F.struct(F.col("previous_id").alias("seller"), F.lit(False).alias("own")))
    sold = (pairs.select("event_id", "to_day", F.inline(sides))
            .join(curve.withColumnRenamed("event_id", "seller"), "seller").where("days_on_sale <= to_day")
            .groupBy("event_id").agg(F.sum(F.when(F.col("own"), F.col("purchases"))).alias("purchases"),
                                     F.sum(F.when(~F.col("own"), F.col("purchases"))).alias("previous_purchases")))
    out = pairs.join(sold, "event_id", "left").fillna(0, ["purchases", "previous_purchases"])
    change = (F.col("purchases") - F.col("previous_purchases")) / F.col("previous_purchases") * 100
    return out.select("event_id", "edition", "previous_id", "to_day", "purchases", "previous_purchases",
                      F.when(F.col("previous_purchases") > 0, change).alias("change_pct"))


# DuckDB statement of the standard job (cut-off 2025-01-01).
EDITION_GROWTH_SQL = f"""
with curve as ({SALES_CURVE_PER_EVENT_SQL}),
e as (
  select event_id, coalesce(first_booking_intended_at, created_at) as anchor,
         row_number() over w as edition, lag(event_id) over w as previous_id,
         lag(coalesce(first_booking_intended_at, created_at)) over w as previous_anchor
  from event_catalog where subdomain is not null
  window w as (partition by subdomain order by started_at, event_id)
),
pairs as (
  select event_id, edition, previous_id,
         least(180, date_diff('day', cast(timezone('America/Mexico_City', timezone('UTC', greatest(anchor, previous_anchor))) as date),
                              date '2024-12-31')) as to_day
  from e where edition > 1 and anchor < timestamp '2025-01-01' and previous_anchor < timestamp '2025-01-01'
),
sold as (
  select *, (select coalesce(sum(purchases), 0) from curve c where c.event_id = p.event_id and days_on_sale <= to_day) as purchases,
         (select coalesce(sum(purchases), 0) from curve c where c.event_id = p.previous_id and days_on_sale <= to_day) as previous_purchases
  from pairs p
)
select event_id, cast(edition as integer) as edition, previous_id, cast(to_day as bigint) as to_day,
       cast(purchases as bigint) as purchases, cast(previous_purchases as bigint) as previous_purchases,
       case when previous_purchases > 0 then (purchases - previous_purchases) / previous_purchases * 100.0 end as change_pct
from sold
"""
