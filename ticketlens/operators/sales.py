"""Sales curves: purchases per local day since sales opened, per event and pooled.

The anchor of an event's curve is its planned sales opening, or its creation
time when no opening was planned. A booking counts when it was paid strictly
after the anchor and within ``horizon`` local calendar days of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.labels import OWN_COHORT, PEER_COHORT
from ticketlens.functions.timefns import LOCAL_TZ, local_date, local_days_between
from ticketlens.operators.peers import (
    DEFAULT_BAND, as_of_column, fixed_peer_members, focal_events, pool_over_members, pool_over_peers)
from ticketlens.operators.ranking import number_rows
from ticketlens.session import materialize

HORIZON = 180


def curve_anchor(catalog: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """event_id, the curve anchor (planned opening, else creation time) and its local date."""
    anchor = F.coalesce("first_booking_intended_at", "created_at")
    return catalog.select("event_id", anchor.alias("anchor"), local_date(anchor, tz).alias("anchor_date"))


def _days_rows(bookings: DataFrame, catalog: DataFrame, tz: str, extra: Sequence[str] = ()) -> DataFrame:
    """Booking rows paid strictly after their event's anchor, with unbounded ``days_on_sale``.

    The anchor's local date is computed once per event on the catalog side;
    each booking row converts only its own payment time. The catalog side is
    a three-column projection that adaptive execution broadcasts when its
    measured size allows; otherwise both sides shuffle and hot events are
    split by the skew-join rule.
    """
    rows = bookings.select("event_id", "paid_at", *extra).join(curve_anchor(catalog, tz), "event_id")
    days = F.datediff(local_date(F.col("paid_at"), tz), F.col("anchor_date")).cast("long")
    return rows.where(F.col("paid_at") > F.col("anchor")).select(
        "event_id", "paid_at", *extra, days.alias("days_on_sale"))


def dated_bookings(bookings: DataFrame, catalog: DataFrame, tz: str = LOCAL_TZ, horizon: int = HORIZON,
                   extra: Sequence[str] = ()) -> DataFrame:
    """Booking rows of catalog events with their ``days_on_sale`` and the columns named in ``extra``, kept rows only."""
    return _days_rows(bookings, catalog, tz, extra).where(F.col("days_on_sale").between(0, horizon))


def sales_curve_per_event(bookings: DataFrame, catalog: DataFrame, tz: str = LOCAL_TZ,
                          horizon: int = HORIZON) -> DataFrame:
    """Purchases per event and local day since opening (days 0..horizon), not cumulative.

    Columns: event_id, days_on_sale, purchases.
    """
    # A filter on the day would be moved below the count, where each row's local day is computed anew for every use.
    inside = F.when(F.col("days_on_sale").between(0, horizon), 1)
    return (_days_rows(bookings, catalog, tz).groupBy("event_id", "days_on_sale")
            .agg(F.count(inside).alias("purchases")).where("purchases > 0"))


def cohort_compare(own: DataFrame, pooled: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Stack a focal event's own facts and its peers' pooled facts with a cohort column."""
    own_rows = own.select(F.col("event_id").alias("focal_id"), F.lit(OWN_COHORT).alias("cohort"), *keys, *sums)
    peer_rows = pooled.select("focal_id", F.lit(PEER_COHORT).alias("cohort"), *keys, *sums)
    return own_rows.unionByName(peer_rows)


def pooled_peer_facts(catalog: DataFrame, facts: DataFrame, keys: list[str], sums: list[str],
                      focal: DataFrame | None = None, band=DEFAULT_BAND, as_of=None,
                      peer_ids=None) -> DataFrame:
    """Peer-cohort facts: matched peers, or the fixed list when one is configured."""
    if peer_ids:
        members = fixed_peer_members(catalog, peer_ids, focal)
        return pool_over_members(members, facts, keys, sums)
    return pool_over_peers(catalog, facts, keys, sums, focal, band, as_of)


def own_facts(catalog: DataFrame, facts: DataFrame, focal: DataFrame | None) -> DataFrame:
    return facts.join(focal_events(catalog, focal).select("event_id"), "event_id", "left_semi")


def compare_sales_curve(bookings: DataFrame, catalog: DataFrame, focal: DataFrame | None = None,
                        band=DEFAULT_BAND, as_of=None, tz: str = LOCAL_TZ, horizon: int = HORIZON,
                        peer_ids=None, curve: DataFrame | None = None) -> DataFrame:
    """Each focal event's daily curve beside its peers' pooled (summed) curve.

    Columns: focal_id, cohort, days_on_sale, purchases.
    """
    curve = materialize(curve if curve is not None else sales_curve_per_event(bookings, catalog, tz, horizon))
    pooled = pooled_peer_facts(catalog, curve, ["days_on_sale"], ["purchases"], focal, band, as_of, peer_ids)
    return cohort_compare(own_facts(catalog, curve, focal), pooled, ["days_on_sale"], ["purchases"])


def sales_curve_by_subcategory(bookings: DataFrame, catalog: DataFrame, tz: str = LOCAL_TZ,
                               horizon: int = HORIZON) -> DataFrame:
    """Benchmark curve per subcategory: pooled purchases and contributing events per day."""
    curve = sales_curve_per_event(bookings, catalog, tz, horizon)
    return (curve.join(catalog.select("event_id", "subcategory"), "event_id")
            .groupBy("subcategory", "days_on_sale")
            .agg(F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("events")))


def cumulative_curve_gap(compared: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per focal event and day, cumulative share of sales of the event and of its peers.

    Only focal events where both cohorts sold something qualify; each gets
    every day 0..horizon.
    """
    def sold(cohort: str) -> Column:
        return F.sum(F.when(F.col("cohort") == cohort, F.col("purchases")).otherwise(0))

    # All rows of a focal event are brought together once, at most one per cohort and day.
    by_day = (compared.repartition("focal_id").groupBy("focal_id", "days_on_sale")
              .agg(sold(OWN_COHORT).alias("own"), sold(PEER_COHORT).alias("peers")))
    event = Window.partitionBy("focal_id")
    w = event.orderBy("days_on_sale")
    to_date = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    selling = (by_day.withColumns({"own_total": F.sum("own").over(event), "peers_total": F.sum("peers").over(event)})
               .where((F.col("own_total") > 0) & (F.col("peers_total") > 0) & F.col("days_on_sale").between(0, horizon)))
    shares = selling.select(
        "focal_id", F.col("days_on_sale").alias("day"), (F.sum("own").over(to_date) / F.col("own_total")).alias("own"),
        (F.sum("peers").over(to_date) / F.col("peers_total")).alias("peers"),
        # A day's shares hold until the next day with sales; the first day also stands for those before it.
        F.when(F.row_number().over(w) == 1, 0).otherwise(F.col("days_on_sale")).alias("from_day"),
        (F.lead("days_on_sale", 1, horizon + 1).over(w) - 1).alias("to_day"))
    begun = F.col("days_on_sale") >= F.col("day")
    out = shares.withColumn("days_on_sale", F.explode(F.sequence("from_day", "to_day"))).select(
        "focal_id", "days_on_sale", F.when(begun, F.col("own")).otherwise(0.0).alias("own_cum_share"),
        F.when(begun, F.col("peers")).otherwise(0.0).alias("peers_cum_share"))
    return out.withColumn("gap", F.col("own_cum_share") - F.col("peers_cum_share"))


def event_sales_days_to_half(curve: DataFrame) -> DataFrame:
    """Days after opening at which each event reached half and nine tenths of its window sales."""
    w = Window.partitionBy("event_id").orderBy("days_on_sale").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = curve.select("event_id", "days_on_sale", "purchases", F.sum("purchases").over(w).alias("cum"),
                       F.sum("purchases").over(Window.partitionBy("event_id")).alias("total"))
    return (cum.groupBy("event_id")
            .agg(F.first("total").alias("total_purchases"),
                 F.min(F.when(2 * F.col("cum") >= F.col("total"), F.col("days_on_sale"))).alias("day_half"),
                 F.min(F.when(10 * F.col("cum") >= 9 * F.col("total"), F.col("days_on_sale"))).alias("day_ninety")))


def configured_pace(on_sale: DataFrame, curve: DataFrame, catalog: DataFrame, peer_ids, horizon: int) -> DataFrame:
    """``on_sale`` (focal_id, day_now) with what a fixed list of events had sold by day_now and in all.

    The list is summed once, day by day, whatever the number of focal events.
    """
    listed = catalog.where(F.col("event_id").isin(sorted({int(i) for i in peer_ids}))).select("event_id")
    sold = curve.join(listed, "event_id", "left_semi").select("days_on_sale", "purchases")
    # The list's curve has one row per day of the window, so it is summed in one place.
    until = F.explode(F.sequence(F.col("days_on_sale"), F.lit(horizon).cast("long")))
    by_day = sold.select(until.alias("day_now"), "purchases").groupBy("day_now").agg(F.sum("purchases").alias("peer_purchases"))
    total = sold.agg(F.sum("purchases")).first()[0]
    return on_sale.join(by_day, "day_now", "left").withColumns({"peers": F.lit(listed.count()), "peer_total": F.lit(total or 0)})


def pace_vs_peers(curve: DataFrame, catalog: DataFrame, as_of, band=DEFAULT_BAND, tz: str = LOCAL_TZ,
                  horizon: int = HORIZON, peer_ids=None) -> DataFrame:
    """``on_sale_pace_vs_peers`` from a daily curve, with peer_total: the peers' sales in the whole window."""
    cut = as_of_column(as_of)
    curve = materialize(curve)
    anchor = F.coalesce("first_booking_intended_at", "created_at")
    on_sale = (catalog.where((anchor < cut) & (cut <= F.col("started_at")))
               .select(F.col("event_id").alias("focal_id"),
                       F.least(local_days_between(anchor, cut, tz), F.lit(horizon).cast("long")).alias("day_now")))
    so_far = F.col("days_on_sale") <= F.col("day_now")
    own = (curve.join(on_sale.withColumnRenamed("focal_id", "event_id"), "event_id").where(so_far)
           .groupBy(F.col("event_id").alias("focal_id")).agg(F.sum("purchases").alias("own_purchases")))
    if peer_ids:
        paced = configured_pace(on_sale, curve, catalog, peer_ids, horizon)
    else:
        focal = on_sale.select("focal_id")
        pooled = pool_over_peers(catalog, curve, ["days_on_sale"], ["purchases"], focal, band, as_of)
        peer_sales = (pooled.join(on_sale, "focal_id").groupBy("focal_id")
                      .agg(F.sum(F.when(so_far, F.col("purchases"))).alias("peer_purchases"),
                           F.sum("purchases").alias("peer_total")))
        ones = catalog.select("event_id", F.lit(1).cast("long").alias("peers"))
        peer_n = pool_over_peers(catalog, ones, [], ["peers"], focal, band, as_of).select("focal_id", "peers")
        paced = on_sale.join(peer_n, "focal_id", "left").join(peer_sales, "focal_id", "left")
    figures = ["own_purchases", "peers", "peer_purchases", "peer_total"]
    return paced.join(own, "focal_id", "left").select(
        "focal_id", "day_now", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures])


def on_sale_pace_vs_peers(bookings: DataFrame, catalog: DataFrame, as_of, band=DEFAULT_BAND,
                          tz: str = LOCAL_TZ, horizon: int = HORIZON, curve: DataFrame | None = None,
                          peer_ids=None) -> DataFrame:
    """For events on sale at ``as_of``: sales so far against what peers had sold by the same day.

    ``peer_ids`` replaces the matched peers by a fixed list of events.
    Columns: focal_id, day_now, own_purchases, peers, peer_purchases.
    """
    curve = curve if curve is not None else sales_curve_per_event(bookings, catalog, tz, horizon)
    return pace_vs_peers(curve, catalog, as_of, band, tz, horizon, peer_ids).drop("peer_total")


def on_sale_watch(curve: DataFrame, catalog: DataFrame, as_of, peer_ids, band=DEFAULT_BAND, tz: str = LOCAL_TZ,
                  horizon: int = HORIZON) -> DataFrame:
    """Events on sale at ``as_of``, slowest sellers first, against matched peers and against a fixed list.

    Columns: focal_id, peer_set ('matched' or 'configured'), rank, day_now,
    own_purchases, peers, peer_purchases, pace_ratio (own sales over a peer's
    average by the same day), forecast (window purchases: own sales so far,
    and what an average peer still sold from that day on, scaled by the pace).
    The last two are null where the peers had sold nothing by then.
    """
    curve = materialize(curve)
    both = [pace_vs_peers(curve, catalog, as_of, band, tz, horizon, ids).withColumn("peer_set", F.lit(name))
            for name, ids in (("matched", None), ("configured", peer_ids))]
    rows = both[0].unionByName(both[1])
    own, average = F.col("own_purchases"), F.col("peer_purchases") / F.col("peers")
    # One purchase on either side keeps the pace of an event without sales above zero.
    ahead = (own + 1) / (average + 1) * (F.col("peer_total") - F.col("peer_purchases")) / F.col("peers")
    sold = F.col("peer_purchases") > 0
    rows = rows.withColumn("pace_ratio", F.when(sold, own * F.col("peers") / F.col("peer_purchases")))
    rows = rows.withColumn("forecast", F.when(sold, own + ahead)).withColumn("unpaced", F.col("pace_ratio").isNull())
    return number_rows(rows, ["peer_set"], ["unpaced", "pace_ratio", "focal_id"], "rank").select(
        "focal_id", "peer_set", "rank", "day_now", "own_purchases", "peers", "peer_purchases", "pace_ratio", "forecast")


# DuckDB statements of the standard jobs, used as independent oracles in the tests.
SALES_CURVE_PER_EVENT_SQL = """
select event_id, days_on_sale, cast(count(*) as bigint) as purchases
from (
  select b.event_id,
         date_diff('day',
           cast(timezone('America/Mexico_City', timezone('UTC', coalesce(c.first_booking_intended_at, c.created_at))) as date),
           cast(timezone('America/Mexico_City', timezone('UTC', b.paid_at)) as date)) as days_on_sale
  from bookings b join event_catalog c on b.event_id = c.event_id
  where b.paid_at > coalesce(c.first_booking_intended_at, c.created_at)
) t
where days_on_sale between 0 and 180
group by event_id, days_on_sale
"""

_PEERS_SQL = """
select f.event_id as focal_id, e.event_id
from event_catalog f
join event_catalog e
  on e.subcategory = f.subcategory and e.channel_type = f.channel_type
 and e.average_ticket_price between f.average_ticket_price * 0.9 and f.average_ticket_price * 1.1
 and e.event_id <> f.event_id
where e.tickets_sold_with_cost > 0 and e.ended_at < timestamp '2025-01-01 00:00:00'
"""

COMPARE_SALES_CURVE_SQL = f"""
with curve as ({SALES_CURVE_PER_EVENT_SQL}), peers as ({_PEERS_SQL})
select event_id as focal_id, 'Este evento' as cohort, days_on_sale, purchases from curve
union all
select p.focal_id, 'Similares' as cohort, c.days_on_sale, cast(sum(c.purchases) as bigint) as purchases
from peers p join curve c on c.event_id = p.event_id
group by p.focal_id, c.days_on_sale
"""

SALES_CURVE_BY_SUBCATEGORY_SQL = f"""
with curve as ({SALES_CURVE_PER_EVENT_SQL})
select e.subcategory, c.days_on_sale, cast(sum(c.purchases) as bigint) as purchases,
       cast(count(distinct c.event_id) as bigint) as events
from curve c join event_catalog e on e.event_id = c.event_id
group by e.subcategory, c.days_on_sale
"""

CUMULATIVE_CURVE_GAP_SQL = f"""
with cmp as ({COMPARE_SALES_CURVE_SQL}),
tot as (
  select focal_id,
         sum(purchases) filter (where cohort = 'Este evento') as own_total,
         sum(purchases) filter (where cohort = 'Similares') as peers_total
  from cmp group by focal_id
  having own_total > 0 and peers_total > 0
),
grid as (select t.*, d.days_on_sale from tot t cross join (select cast(i as bigint) as days_on_sale from range(0, 181) r(i)) d),
cum as (
  select g.focal_id, g.days_on_sale,
    (select coalesce(sum(purchases), 0) from cmp c where c.focal_id = g.focal_id and c.cohort = 'Este evento' and c.days_on_sale <= g.days_on_sale) / g.own_total as own_cum_share,
    (select coalesce(sum(purchases), 0) from cmp c where c.focal_id = g.focal_id and c.cohort = 'Similares' and c.days_on_sale <= g.days_on_sale) / g.peers_total as peers_cum_share
  from grid g
)
select focal_id, days_on_sale, cast(own_cum_share as double) as own_cum_share,
       cast(peers_cum_share as double) as peers_cum_share,
       cast(own_cum_share as double) - cast(peers_cum_share as double) as gap
from cum
"""

EVENT_SALES_DAYS_TO_HALF_SQL = f"""
with curve as ({SALES_CURVE_PER_EVENT_SQL}),
cum as (
  select event_id, days_on_sale,
         sum(purchases) over (partition by event_id order by days_on_sale) as c,
         sum(purchases) over (partition by event_id) as total
  from curve
)
select event_id, cast(max(total) as bigint) as total_purchases,
       min(days_on_sale) filter (where 2 * c >= total) as day_half,
       min(days_on_sale) filter (where 10 * c >= 9 * total) as day_ninety
from cum group by event_id
"""

ON_SALE_PACE_VS_PEERS_SQL = f"""
with curve as ({SALES_CURVE_PER_EVENT_SQL}), peers as ({_PEERS_SQL}),
focal as (
  select event_id as focal_id,
         least(180, date_diff('day',
           cast(timezone('America/Mexico_City', timezone('UTC', coalesce(first_booking_intended_at, created_at))) as date),
           cast(timezone('America/Mexico_City', timezone('UTC', timestamp '2025-01-01 00:00:00')) as date))) as day_now
  from event_catalog
  where coalesce(first_booking_intended_at, created_at) < timestamp '2025-01-01 00:00:00'
    and timestamp '2025-01-01 00:00:00' <= started_at
)
select f.focal_id, cast(f.day_now as bigint) as day_now,
  cast(coalesce((select sum(purchases) from curve c where c.event_id = f.focal_id and c.days_on_sale <= f.day_now), 0) as bigint) as own_purchases,
  cast((select count(*) from peers p where p.focal_id = f.focal_id) as bigint) as peers,
  cast(coalesce((select sum(c.purchases) from peers p join curve c on c.event_id = p.event_id
                 where p.focal_id = f.focal_id and c.days_on_sale <= f.day_now), 0) as bigint) as peer_purchases
from focal f
"""
