"""Events that compete for the same city's audience around the same date.

Rivals are counted, never listed: a city's events are summed by calendar day
first, and a sliding range of days then adds up a few numbers for each day. So
the work of a city grows with its days, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.timefns import LOCAL_TZ, local_date

PLACE = ["city", "state"]


def date_clashes(catalog: DataFrame, days: int = 7, tz: str = LOCAL_TZ) -> DataFrame:
    """Per event, the other events of its city and state that start at most ``days`` local calendar days away.

    Columns: event_id, rivals, same_subcategory (rivals of the event's own
    subcategory), rival_tickets (tickets they sold), nearest_days (distance to
    the closest rival, null without one). City, state and subcategory compare
    exactly, and null matches nothing.
    """
    events = catalog.select("event_id", *PLACE, "subcategory", F.coalesce("tickets_sold", F.lit(0)).alias("tickets"),
                            F.unix_date(local_date(F.col("started_at"), tz)).alias("day"))

    def around(keys: list[str]):
        return Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, days)

    kinds = events.groupBy(*PLACE, "subcategory", "day").agg(F.count("*").alias("n"), F.sum("tickets").alias("tickets"))
    placed = kinds.where("city is not null and state is not null and day is not null")
    same = (placed.where("subcategory is not null")
            .select(*PLACE, "subcategory", "day", F.sum("n").over(around([*PLACE, "subcategory"])).alias("alike")))
    order = Window.partitionBy(*PLACE).orderBy("day")
    gap = F.least(F.col("day") - F.lag("day").over(order), F.lead("day").over(order) - F.col("day"))
    daily = (placed.groupBy(*PLACE, "day").agg(F.sum("n").alias("n"), F.sum("tickets").alias("tickets"))
             .select(*PLACE, "day", F.sum("n").over(around(PLACE)).alias("near"),
                     F.sum("tickets").over(around(PLACE)).alias("near_tickets"),
                     F.when(F.col("n") > 1, 0).when(gap <= days, gap).alias("nearest")))
    return (events.join(daily, [*PLACE, "day"], "left").join(same, [*PLACE, "subcategory", "day"], "left")
            .select("event_id", F.coalesce(F.col("near") - 1, F.lit(0)).alias("rivals"),
                    F.coalesce(F.col("alike") - 1, F.lit(0)).alias("same_subcategory"),
                    F.coalesce(F.col("near_tickets") - F.col("tickets"), F.lit(0)).alias("rival_tickets"),
                    F.col("nearest").cast("long").alias("nearest_days")))


# DuckDB statement of the standard job, comparing every pair of events.
DATE_CLASHES_SQL = """
with e as (
  select event_id, city, state, subcategory, tickets_sold,
         cast(timezone('America/Mexico_City', timezone('UTC', started_at)) as date) as day
  from event_catalog
)
select a.event_id, count(b.event_id) as rivals,
       count(b.event_id) filter (where b.subcategory = a.subcategory) as same_subcategory,
       cast(coalesce(sum(b.tickets_sold), 0) as bigint) as rival_tickets,
       min(abs(date_diff('day', a.day, b.day))) as nearest_days
from e a left join e b on a.city = b.city and a.state = b.state and a.event_id <> b.event_id
  and abs(date_diff('day', a.day, b.day)) <= 7
group by a.event_id
"""
