"""Tickets and money from the ticket lines of purchases, and the busiest minutes of sales.

Purchases are the usable rows of ``cleaning.sort_bookings``: one per event and
booking. A ticket line belongs to the purchase with its event and booking;
repeated lines count once and refunds are lines with negative figures.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.timefns import LOCAL_TZ
from ticketlens.operators.cleaning import sort_bookings
from ticketlens.operators.peers import DEFAULT_BAND
from ticketlens.operators.sales import HORIZON, cohort_compare, dated_bookings, own_facts, pooled_peer_facts

PURCHASE = ["event_id", "booking_id"]
TOTALS = ["bookings_completed", "tickets_sold", "tickets_sold_with_cost", "total_ticket_sales"]


def purchases(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per purchase: booking_id, event_id, paid_at, payment_method."""
    return sort_bookings(bookings, catalog).where("reason is null").drop("reason", "versions")


def unmatched_lines(lines: DataFrame, bought: DataFrame) -> DataFrame:
    """Distinct ticket lines that belong to no purchase."""
    return lines.distinct().join(bought.select(*PURCHASE), PURCHASE, "left_anti")


def rebuilt_totals(catalog: DataFrame, bought: DataFrame, lines: DataFrame) -> DataFrame:
    """Per catalog event, its totals and average price from purchases and ticket lines.

    Columns: event_id, bookings_completed, tickets_sold,
    tickets_sold_with_cost (lines that cost something), total_ticket_sales,
    average_ticket_price (null without tickets), unmatched_lines.

    Lines are summed per purchase before they meet the purchases, so the join
    has at most one row of each side per key, however large an event is.
    """
    paid = F.when(F.col("amount") != 0, F.col("tickets")).otherwise(0)
    per_booking = lines.distinct().groupBy(*PURCHASE).agg(
        F.sum("tickets").alias("tickets"), F.sum(paid).alias("paid_tickets"), F.sum("amount").alias("amount"),
        F.count("*").alias("lines"))
    both = bought.select(*PURCHASE, F.lit(1).alias("bought")).join(per_booking, PURCHASE, "full")
    known = F.col("bought").isNotNull()
    money = "decimal(38,2)"
    sums = both.groupBy("event_id").agg(
        F.sum("bought").alias("bookings_completed"), F.sum(F.when(known, F.col("tickets"))).alias("tickets_sold"),
        F.sum(F.when(known, F.col("paid_tickets"))).alias("tickets_sold_with_cost"),
        F.sum(F.when(known, F.col("amount"))).cast(money).alias("total_ticket_sales"),
        F.sum(F.when(~known, F.col("lines"))).alias("unmatched_lines"))
    filled = catalog.select("event_id").join(sums, "event_id", "left").select(
        "event_id", *[F.coalesce(name, F.lit(0).cast(money if name == "total_ticket_sales" else "long")).alias(name)
                      for name in [*TOTALS, "unmatched_lines"]])
    price = F.when(F.col("tickets_sold") != 0,
                   F.round(F.col("total_ticket_sales").cast("decimal(28,2)") / F.col("tickets_sold").cast("decimal(18,0)"), 2))
    return filled.select("event_id", *TOTALS, price.cast(money).alias("average_ticket_price"), "unmatched_lines")


def with_totals(catalog: DataFrame, totals: DataFrame) -> DataFrame:
    """``catalog`` with the figures of ``rebuilt_totals`` in place of the stored ones, all else unchanged."""
    new = [*TOTALS, "average_ticket_price"]
    types = dict(catalog.dtypes)
    fresh = totals.select("event_id", *[F.col(name).cast(types[name]).alias(f"__{name}") for name in new])
    return catalog.join(fresh, "event_id").select(
        *[F.col(f"__{name}").alias(name) if name in new else F.col(f"`{name}`") for name in catalog.columns])


def daily_takings(bought: DataFrame, lines: DataFrame, catalog: DataFrame, tz: str = LOCAL_TZ,
                  horizon: int = HORIZON) -> DataFrame:
    """Tickets and revenue per event and local day since sales opened, by the day of the purchase.

    Columns: event_id, days_on_sale, tickets, revenue. Purchases without lines have no part in it.
    """
    per_booking = lines.distinct().groupBy(*PURCHASE).agg(F.sum("tickets").alias("tickets"), F.sum("amount").alias("amount"))
    sold = bought.join(per_booking, PURCHASE)
    return (dated_bookings(sold, catalog, tz, horizon, ["tickets", "amount"]).groupBy("event_id", "days_on_sale")
            .agg(F.sum("tickets").alias("tickets"), F.sum("amount").cast("decimal(38,2)").alias("revenue")))


def compare_takings(daily: DataFrame, catalog: DataFrame, focal: DataFrame | None = None, band=DEFAULT_BAND,
                    as_of=None, peer_ids=None) -> DataFrame:
    """Each focal event's daily tickets and revenue beside the sums of its comparable events.

    ``peer_ids`` replaces matched peers by a fixed list. Columns: focal_id,
    cohort, days_on_sale, tickets, revenue, revenue_to_date, revenue_share (of
    the cohort's revenue in the whole window; null where that is 0).
    """
    # Whole cents are exact and take a third of the room of wide decimals.
    sums = ["tickets", "cents"]
    facts = daily.select("event_id", "days_on_sale", "tickets", (F.col("revenue") * 100).cast("long").alias("cents"))
    pooled = pooled_peer_facts(catalog, facts, ["days_on_sale"], sums, focal, band, as_of, peer_ids)
    rows = cohort_compare(own_facts(catalog, facts, focal), pooled, ["days_on_sale"], sums)
    cohort = Window.partitionBy("focal_id", "cohort")
    to_date = F.sum("cents").over(cohort.orderBy("days_on_sale").rowsBetween(Window.unboundedPreceding, 0))

    def money(cents: Column) -> Column:
        return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)")

    sold = rows.select("focal_id", "cohort", "days_on_sale", "tickets", money(F.col("cents")).alias("revenue"),
                       money(to_date).alias("revenue_to_date"), money(F.sum("cents").over(cohort)).alias("total"))
    share = F.when(F.col("total") != 0, F.col("revenue_to_date").cast("double") / F.col("total").cast("double"))
    return sold.withColumn("revenue_share", share).drop("total")


def busiest_span(bought: DataFrame, minutes: int = 10) -> DataFrame:
    """The most purchases within any span of ``minutes``, per event and for all events together (event_id null).

    Columns: event_id, purchases, peak, peak_start (the earliest purchase from
    which a span holds the peak). A span includes its start, not its end.

    Time is cut into slots of six spans, and each slot is swept backwards: a
    purchase enters at its time and leaves one span earlier. Those of the next
    slot's first span, which is all that a slot's spans can reach, are copied
    in. So neither a popular event nor the whole platform is sorted by one task.
    """
    span, slot = F.expr(f"interval {int(minutes)} minutes"), f"{6 * int(minutes)} minutes"
    at = F.col("at")
    # Each purchase counts for its event and, under a null id, for the platform.
    both = bought.select(F.explode(F.array("event_id", F.lit(None))).alias("event_id"), F.col("paid_at").alias("at"))
    slotted = both.select("event_id", "at", F.window("at", slot)["start"].alias("own_slot"),
                          F.window(at - span, slot)["start"].alias("slot_before"))
    placed = (slotted.select("event_id", "at", "own_slot", F.explode(F.array_distinct(F.array("own_slot", "slot_before"))).alias("slot"))
              .select("event_id", "slot", "at", (F.col("slot") == F.col("own_slot")).alias("own")).repartition("event_id", "slot"))
    enters = F.struct("at", F.lit(1).alias("n"), "own")
    leaves = F.struct((at - span).alias("at"), F.lit(-1).alias("n"), F.lit(False).alias("own"))
    inside = at - span >= F.col("slot")
    entries = placed.select("event_id", "slot", F.inline(F.when(inside, F.array(enters, leaves)).otherwise(F.array(enters))))
    # Purchases that leave at an instant are gone before those of that instant are counted.
    backwards = Window.partitionBy("event_id", "slot").orderBy(F.desc("at"), "own").rowsBetween(Window.unboundedPreceding, 0)
    counted = entries.withColumn("within", F.sum("n").over(backwards)).where("own")
    # The largest count, and of its instants the earliest.
    best = F.min(F.struct((-F.col("within")).alias("less"), "at"))
    peaks = counted.groupBy("event_id", "slot").agg(F.count("*").alias("n"), best.alias("best"))
    return (peaks.groupBy("event_id").agg(F.sum("n").alias("purchases"), F.min("best").alias("best"))
            .select("event_id", "purchases", (-F.col("best.less")).alias("peak"), F.col("best.at").alias("peak_start")))


# DuckDB statements of the results, with the standard band and cut-off where peers are compared.
_PURCHASES_SQL = """
with p as (
  select b.event_id, b.booking_id, max(b.paid_at) as paid_at
  from bookings b join event_catalog c on b.event_id = c.event_id where b.paid_at > c.created_at group by all
),
i as (select distinct * from booking_items)
"""

CATALOG_TOTALS_REBUILD_SQL = _PURCHASES_SQL + """
, s as (
  select i.event_id, sum(tickets) filter (p.booking_id is not null) as tickets,
         sum(tickets) filter (p.booking_id is not null and amount <> 0) as paid_tickets,
         sum(amount) filter (p.booking_id is not null) as amount, count(*) filter (p.booking_id is null) as unmatched
  from i left join p on i.event_id = p.event_id and i.booking_id = p.booking_id group by i.event_id
)
select c.event_id, (select count(*) from p where p.event_id = c.event_id) as bookings_completed,
       cast(coalesce(tickets, 0) as bigint) as tickets_sold, cast(coalesce(paid_tickets, 0) as bigint) as tickets_sold_with_cost,
       cast(coalesce(amount, 0) as decimal(38,2)) as total_ticket_sales,
       case when tickets <> 0 then cast(sign(amount) * sign(tickets) * ((abs(cast(amount * 100 as hugeint)) * 2 + abs(tickets))
            // (2 * abs(tickets))) as decimal(38,2)) / 100 end::decimal(38,2) as average_ticket_price,
       coalesce(unmatched, 0) as unmatched_lines
from event_catalog c left join s on s.event_id = c.event_id
"""

REVENUE_PEER_REPORT_SQL = _PURCHASES_SQL + """
, d as (
  select p.event_id, tickets, amount,
         date_diff('day', cast(timezone('America/Mexico_City', timezone('UTC', coalesce(first_booking_intended_at, created_at))) as date),
                   cast(timezone('America/Mexico_City', timezone('UTC', paid_at)) as date)) as days_on_sale
  from p join i on i.event_id = p.event_id and i.booking_id = p.booking_id join event_catalog c on c.event_id = p.event_id
  where paid_at > coalesce(first_booking_intended_at, created_at)
),
f as (
  select event_id as focal_id, event_id, 'own' as side from event_catalog
  union all
  select f.event_id, e.event_id, 'peers' from event_catalog f join event_catalog e
    on e.subcategory = f.subcategory and e.channel_type = f.channel_type and e.event_id <> f.event_id
   and e.average_ticket_price between f.average_ticket_price * 0.9 and f.average_ticket_price * 1.1
  where e.tickets_sold_with_cost > 0 and e.ended_at < timestamp '2025-01-01 00:00:00'
),
r as (
  select focal_id, side, days_on_sale, sum(tickets) as tickets, sum(amount) as revenue
  from f join d on f.event_id = d.event_id where days_on_sale between 0 and 180 group by all
)
select focal_id, case side when 'own' then 'Este evento' else 'Similares' end as cohort, days_on_sale, cast(tickets as bigint) as tickets,
       revenue, sum(revenue) over (partition by focal_id, side order by days_on_sale) as revenue_to_date,
       cast(sum(revenue) over (partition by focal_id, side order by days_on_sale) as double)
         / nullif(cast(sum(revenue) over (partition by focal_id, side) as double), 0) as revenue_share
from r
"""

BUSIEST_TEN_MINUTES_SQL = _PURCHASES_SQL + """
, q as (select event_id, paid_at from p union all select null, paid_at from p),
w as (
  select *, count(*) over (partition by event_id order by paid_at
                           range between current row and interval 599999999 microseconds following) as within
  from q
)
select event_id, count(*) as purchases, max(within) as peak,
       min(paid_at) filter (within = top) as peak_start
from (select *, max(within) over (partition by event_id) as top from w) group by event_id
"""
