"""Connected groups of comparable events.

Peer links join events into groups: two events are in one group when a chain
of peer links (in either direction) connects them. The pair list can grow
quadratically with the catalog, so groups are derived from the structure of
the links instead, with no iteration.

Within a (subcategory, channel) block, sort the distinct prices of
qualifying events ("levels") and number them. An event with at least one
peer ("linked") is linked to every qualifying event whose level lies in its
band, and those levels form a contiguous range of level numbers. So:

* qualifying events on one level are always in one group (each one's band
  holds its own price, so they are peers of each other);
* a linked event, and every level in its range, are in one group;
* two ranges that share a level are in one group, and ranges that share
  none are not: every link joins a linked event to a level inside its own
  range.

Groups are therefore the unions of overlapping level ranges, found by a sort
and a running maximum per block. Every window runs per block over distinct
prices (never over events or pairs), and the result needs no rounds of
propagation. Events neither linked nor on a covered level are alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.peers import BLOCK, DEFAULT_BAND, _cents, band_decimal, pool_over_peers, qualifying_peers


def _block_window(*order):
    return Window.partitionBy(*BLOCK).orderBy(*order)


def peer_groups_connected(catalog: DataFrame, band=DEFAULT_BAND, as_of=None) -> DataFrame:
    """Group id (smallest event id of the group) and group size per catalog event."""
    t = band_decimal(band)
    price = F.col("average_ticket_price")

    qualifying = (qualifying_peers(catalog, as_of).where(price >= 0)
                  .select("event_id", *BLOCK, _cents(price).alias("cents")))
    levels = (qualifying.select(*BLOCK, "cents").distinct()
              .withColumn("level", F.dense_rank().over(_block_window("cents"))))

    ones = catalog.select("event_id", F.lit(1).cast("long").alias("events"))
    linked_ids = pool_over_peers(catalog, ones, [], ["events"], None, band, as_of).select(
        F.col("focal_id").alias("event_id"))
    linked = (catalog.join(linked_ids, "event_id", "left_semi")
              .select("event_id", *BLOCK, _cents(price).alias("profile"),
                      F.ceil(price * F.lit(1 - t) * F.lit(100)).cast("long").alias("lo"),
                      F.floor(price * F.lit(1 + t) * F.lit(100)).cast("long").alias("hi")))
    profiles = linked.select(*BLOCK, "profile", "lo", "hi").distinct()

    # Level range of each profile's band: first level at or above lo, last
    # level at or below hi, read off one sorted pass over levels and bounds.
    points = (levels.select(*BLOCK, F.col("cents").alias("pos"), F.lit(1).alias("ord"), "level",
                            F.lit(None).cast("long").alias("profile"))
              .unionByName(profiles.select(*BLOCK, F.col("lo").alias("pos"), F.lit(0).alias("ord"),
                                           F.lit(None).cast("int").alias("level"), "profile"))
              .unionByName(profiles.select(*BLOCK, F.col("hi").alias("pos"), F.lit(2).alias("ord"),
                                           F.lit(None).cast("int").alias("level"), "profile")))
    after = _block_window("pos", "ord").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = _block_window("pos", "ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounds = points.select(*BLOCK, "ord", "profile",
                           F.min("level").over(after).alias("first_level"),
                           F.max("level").over(before).alias("last_level"))
    ranges = (bounds.where(F.col("ord") != 1)
              .groupBy(*BLOCK, "profile")
              .agg(F.max(F.when(F.col("ord") == 0, F.col("first_level"))).alias("start"),
                   F.max(F.when(F.col("ord") == 2, F.col("last_level"))).alias("stop")))

    # Merge overlapping ranges: a range opens a new group when it starts past
    # every earlier range's end.
    reach = F.max("stop").over(_block_window("start", "stop", "profile")
                               .rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("opens", F.when(reach.isNull() | (F.col("start") > reach), 1).otherwise(0))
    grouped = opened.withColumn("grp", F.sum("opens").over(
        _block_window("start", "stop", "profile").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = grouped.groupBy(*BLOCK, "grp").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))

    # Levels inside a group's span belong to it.
    marks = (spans.select(*BLOCK, F.col("start").alias("pos"), F.lit(0).alias("ord"), "grp", "stop")
             .unionByName(levels.select(*BLOCK, F.col("level").alias("pos"), F.lit(1).alias("ord"),
                                        F.lit(None).cast("long").alias("grp"), F.lit(None).cast("int").alias("stop"))))
    upto = _block_window("pos", "ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = (marks.select(*BLOCK, "pos", "ord", F.last("grp", ignorenulls=True).over(upto).alias("grp"),
                            F.last("stop", ignorenulls=True).over(upto).alias("stop"))
               .where((F.col("ord") == 1) & (F.col("pos") <= F.col("stop")))
               .select(*BLOCK, F.col("pos").alias("level"), "grp"))
    level_groups = levels.join(covered, [*BLOCK, "level"], "left").select(*BLOCK, "cents", "grp")

    def key(kind, *cols):
        return F.to_json(F.struct(F.lit(kind).alias("k"), *cols))

    by_profile = (linked.join(grouped.select(*BLOCK, "profile", "grp"), [*BLOCK, "profile"])
                  .select("event_id", key("g", *[F.col(c) for c in BLOCK], F.col("grp")).alias("component")))
    by_level = (qualifying.join(level_groups, [*BLOCK, "cents"])
                .join(linked_ids, "event_id", "left_anti")
                .select("event_id", F.when(F.col("grp").isNotNull(), key("g", *[F.col(c) for c in BLOCK], F.col("grp")))
                        .otherwise(key("l", *[F.col(c) for c in BLOCK], F.col("cents"))).alias("component")))
    assigned = by_profile.unionByName(by_level)
    everyone = (catalog.select("event_id").join(assigned, "event_id", "left")
                .select("event_id", F.coalesce("component", key("e", F.col("event_id"))).alias("component")))
    groups = everyone.groupBy("component").agg(F.min("event_id").alias("group_id"),
                                                F.count(F.lit(1)).alias("group_size"))
    return everyone.join(groups, "component").select("event_id", "group_id", "group_size")


# DuckDB statement of the standard job, used as an independent oracle in the tests:
# reachability over the explicit pair list, feasible on small catalogs only.
PEER_GROUPS_CONNECTED_SQL = """
with recursive pairs as (
  select f.event_id as a, e.event_id as b
  from event_catalog f
  join event_catalog e
    on e.subcategory = f.subcategory and e.channel_type = f.channel_type
   and e.average_ticket_price between f.average_ticket_price * 0.9 and f.average_ticket_price * 1.1
   and e.event_id <> f.event_id
  where e.tickets_sold_with_cost > 0 and e.ended_at < timestamp '2025-01-01 00:00:00'
),
links as (select a, b from pairs union select b, a from pairs),
reach(a, b) as (
  select event_id, event_id from event_catalog
  union
  select r.a, l.b from reach r join links l on l.a = r.b
)
select a as event_id, min(b) as group_id, cast(count(*) as bigint) as group_size
from reach group by a
"""
