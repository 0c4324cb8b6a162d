"""Purchases per calendar month at several levels, with the same month a year before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.timefns import LOCAL_TZ, local_date

#: Which of the two grouping columns each level leaves out, as Spark numbers grouping sets.
LEVELS = {0: "detail", 1: "subcategory", 2: "state", 3: "total"}


def monthly_sales_rollup(bookings: DataFrame, catalog: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Purchases and selling events per local month, by subcategory and state, by each alone, and in total.

    Columns: month (its first day), level, subcategory, state, purchases,
    events, year_before (purchases of the same group twelve months earlier, 0
    if none), change_pct (null without them). Bookings without a payment time
    or of unknown events don't count. A null subcategory or state is a group
    of its own.

    Bookings are read once and counted by event and month. An event has one
    subcategory and state, so at every level its events are a plain count.
    """
    counts = (bookings.where("paid_at is not null")
              .groupBy("event_id", F.trunc(local_date(F.col("paid_at"), tz), "month").alias("month"))
              .agg(F.count("*").alias("purchases")))
    known = counts.join(catalog.select("event_id", "subcategory", "state"), "event_id")
    level = F.grouping_id()
    levels = (known.groupingSets([["month", "subcategory", "state"], ["month", "subcategory"], ["month", "state"], ["month"]],
                                 "month", "subcategory", "state")
              .agg(level.alias("level"), F.sum("purchases").alias("purchases"), F.count("*").alias("events")))
    # Each figure goes to its own month, and to the same month of the next year.
    own = F.struct("month", "purchases", "events", F.lit(0).cast("long").alias("year_before"))
    later = F.struct(F.add_months("month", 12).alias("month"), F.lit(0).cast("long").alias("purchases"),
                     F.lit(0).cast("long").alias("events"), F.col("purchases").alias("year_before"))
    spread = levels.select("level", "subcategory", "state", F.inline(F.array(own, later)))
    summed = (spread.groupBy("month", "level", "subcategory", "state")
              .agg(*[F.sum(c).alias(c) for c in ("purchases", "events", "year_before")]).where("purchases > 0"))
    change = F.when(F.col("year_before") > 0,
                    (F.col("purchases") - F.col("year_before")) / F.col("year_before") * 100)
    names = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])
    return summed.select("month", names[F.col("level").cast("int")].alias("level"), "subcategory", "state", "purchases",
                         "events", "year_before", change.alias("change_pct"))


# DuckDB statement of the standard job: one query per level over the booking rows themselves.
_LEVEL_SQL = """
  select month, '{level}' as level, {subcategory} as subcategory, {state} as state, count(*) as purchases,
         count(distinct event_id) as events
  from rows group by all
"""
MONTHLY_SALES_ROLLUP_SQL = f"""
with rows as (
  select b.event_id, c.subcategory, c.state,
         cast(date_trunc('month', timezone('America/Mexico_City', timezone('UTC', b.paid_at))) as date) as month
  from bookings b join event_catalog c on b.event_id = c.event_id where b.paid_at is not null
),
levels as (
  {_LEVEL_SQL.format(level="detail", subcategory="subcategory", state="state")} union all
  {_LEVEL_SQL.format(level="subcategory", subcategory="subcategory", state="null")} union all
  {_LEVEL_SQL.format(level="state", subcategory="null", state="state")} union all
  {_LEVEL_SQL.format(level="total", subcategory="null", state="null")}
)
select a.month, a.level, a.subcategory, a.state, a.purchases, a.events, coalesce(b.purchases, 0) as year_before,
       (a.purchases - b.purchases) / b.purchases * 100.0 as change_pct
from levels a left join levels b on a.level = b.level and b.month = a.month - interval 12 month
  and a.subcategory is not distinct from b.subcategory and a.state is not distinct from b.state
"""
