"""Comparable ("peer") events and pooling of facts over them.

An event's peers share its subcategory and channel exactly, have a price
within a relative band around *its* price (inclusive, exact decimals), sold
paid tickets and ended before a cut-off. Only the peer side is tested for
paid tickets and end date, so the relation is not symmetric.

Two ways to use peers:

* ``similar_events`` lists the (focal, peer) pairs. The list itself is the
  answer there, so its size is the output size. The join is routed through
  geometric price bins, so the hot (subcategory, channel) block is never
  compared all-against-all.
* ``pool_over_peers`` sums per-event facts (daily sales, weekday counts,
  payment groups, audience brackets) over each focal event's peers *without*
  building the pairs. Peers depend only on the focal event's
  (subcategory, channel, price) profile, and within a block they form a price
  range. Facts are summed once over fixed ranges of 1, 2, 4, ... cents, and
  each profile's band is put together from the few of them that cover it
  exactly. The focal event's own contribution is then subtracted. Work grows
  with events x buckets, not with pairs, and no task holds a whole block.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BAND = 0.1
# Price bins used to route the pairs join: each bin spans a factor of 1.1.
PRICE_BIN_RATIO = 1.1
ZERO_PRICE_BIN = -1_000_000
MIN_POSITIVE_PRICE = Decimal("0.01")
BLOCK = ["subcategory", "channel_type"]
# Most pairs of one price bin that are compared together, and pairs per task on average.
PAIRS_TOGETHER = 4_000_000
# Price ranges span up to 2 ** MAX_LEVEL cents.
MAX_LEVEL = 62
# Most events of one price profile that are put beside their pool together.
CROWD = 1000


def band_decimal(band: float | str | Decimal) -> Decimal:
    """A relative band in [0, 1] as an exact decimal with at most 8 places."""
    value = Decimal(str(band))
    if value < 0 or value > 1:
        raise ValueError(f"band must lie in [0, 1], got {band}")
    if value != value.quantize(Decimal("1e-8")):
        raise ValueError(f"band may have at most 8 decimal places, got {band}")
    return value


def as_of_column(as_of) -> Column:
    """The end-date cut-off: a literal timestamp, or the current time when None."""
    if as_of is None:
        return F.localtimestamp().cast("timestamp_ntz")
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def qualifying_peers(catalog: DataFrame, as_of=None) -> DataFrame:
    """Catalog events that may be somebody's peer: paid tickets, ended before ``as_of``."""
    return (catalog
            .where((F.col("tickets_sold_with_cost") > 0) & (F.col("ended_at") < as_of_column(as_of)))
            .where(F.col("subcategory").isNotNull() & F.col("channel_type").isNotNull()
                   & F.col("average_ticket_price").isNotNull()))


def as_focal(spark, focal) -> DataFrame | None:
    """Focal events as a ``focal_id`` DataFrame: pass a DataFrame through, turn a list of ids into one."""
    if focal is None or isinstance(focal, DataFrame):
        return focal
    return spark.createDataFrame([(int(i),) for i in focal], "focal_id long")


def focal_events(catalog: DataFrame, focal: DataFrame | None = None) -> DataFrame:
    """Catalog rows of the focal events (all events when ``focal`` is None).

    ``focal`` has a ``focal_id`` column; repeats and unknown ids are harmless.
    """
    if focal is None:
        return catalog
    ids = focal.select(F.col("focal_id").alias("event_id"))
    return catalog.join(ids, "event_id", "left_semi")


def _with_band_bounds(df: DataFrame, band: Decimal) -> DataFrame:
    price = F.col("average_ticket_price")
    return (df.withColumn("lo", price * F.lit(Decimal(1) - band))
              .withColumn("hi", price * F.lit(Decimal(1) + band)))


def _price_bin(price: Column) -> Column:
    return F.when(price == 0, F.lit(ZERO_PRICE_BIN)).otherwise(
        F.floor(F.log(PRICE_BIN_RATIO, price.cast("double"))).cast("long"))


def similar_events(catalog: DataFrame, focal: DataFrame | None = None, band=DEFAULT_BAND,
                   as_of=None) -> DataFrame:
    """Every (focal event, peer) pair with the peer's descriptive columns.

    Columns: focal_id, event_id, name, subcategory, city, state,
    average_ticket_price, channel_type.
    """
    t = band_decimal(band)
    f = (_with_band_bounds(focal_events(catalog, focal), t)
         .where(F.col("subcategory").isNotNull() & F.col("channel_type").isNotNull()
                & (F.col("average_ticket_price") >= 0))
         .select(F.col("event_id").alias("focal_id"), *BLOCK, "lo", "hi"))
    # Each focal row visits every bin its band can touch. A higher price never
    # has a lower bin, whatever the rounding, so the bins of both ends enclose
    # the band; the exact decimal test below decides membership.
    lo_bin = _price_bin(F.greatest(F.col("lo"), F.lit(MIN_POSITIVE_PRICE)))
    hi_bin = _price_bin(F.greatest(F.col("hi"), F.lit(MIN_POSITIVE_PRICE)))
    bins = F.when(F.col("hi") <= 0, F.array(F.lit(ZERO_PRICE_BIN).cast("long"))).otherwise(
        F.when(F.col("lo") <= 0, F.concat(F.array(F.lit(ZERO_PRICE_BIN).cast("long")), F.sequence(lo_bin, hi_bin)))
        .otherwise(F.sequence(lo_bin, hi_bin)))
    f = f.withColumn("price_bin", F.explode(bins))
    p = (qualifying_peers(catalog, as_of)
         .where(F.col("average_ticket_price") >= 0)
         .select("event_id", "name", *BLOCK, "city", "state", "average_ticket_price",
                 _price_bin(F.col("average_ticket_price")).alias("price_bin")))
    # Few bytes on both sides make very many pairs. In a crowded bin both sides are split, and each part of the focal
    # events meets each part of the peers in a place of its own. The places are dealt over as many tasks as the pairs need.
    place = [*BLOCK, "price_bin"]
    crowds = (f.groupBy(*place).agg(F.count(F.lit(1)).alias("focals"))
              .join(p.groupBy(*place).agg(F.count(F.lit(1)).alias("peers")), place)
              .withColumn("pairs", F.col("focals") * F.col("peers")))
    tasks = max(catalog.sparkSession.sparkContext.defaultParallelism,
                (crowds.agg(F.sum("pairs")).first()[0] or 0) // PAIRS_TOGETHER)
    side = math.isqrt(PAIRS_TOGETHER)
    crowded = crowds.where(F.col("pairs") > PAIRS_TOGETHER).select(
        *place, *[F.ceil(F.col(c) / side).cast("int").alias(c) for c in ("focals", "peers")])

    def part_of(event: str, parts: str) -> Column:
        return F.pmod(F.hash(event), F.coalesce(parts, F.lit(1)))

    def every_part(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.coalesce(parts, F.lit(1)) - 1))

    f = f.join(crowded, place, "left").withColumn("focal_part", part_of("focal_id", "focals"))
    f = f.withColumn("peer_part", every_part("peers")).drop("focals", "peers")
    p = p.join(crowded, place, "left").withColumn("peer_part", part_of("event_id", "peers"))
    p = p.withColumn("focal_part", every_part("focals")).drop("focals", "peers")
    place += ["focal_part", "peer_part"]
    pairs = (f.repartition(tasks, *place).join(p.repartition(tasks, *place).hint("merge"), place)
             .where((F.col("event_id") != F.col("focal_id"))
                    & F.col("average_ticket_price").between(F.col("lo"), F.col("hi"))))
    return pairs.select("focal_id", "event_id", "name", "subcategory", "city", "state",
                        "average_ticket_price", "channel_type")


def events_by_ids(catalog: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Descriptive columns of the listed events; unknown ids vanish, repeats count once."""
    wanted = sorted({int(i) for i in ids})
    return (catalog.where(F.col("event_id").isin(wanted))
            .select("event_id", "name", "subcategory", "city", "state", "average_ticket_price", "channel_type"))


def fixed_peer_members(catalog: DataFrame, peer_ids: Sequence[int], focal: DataFrame | None = None) -> DataFrame:
    """A configured peer list for every focal event, replacing the matching rules.

    The list is a driver-side setting, so its length bounds the fan-out: each
    focal row is expanded by an array literal, with no join against the list.
    Ids missing from the catalog vanish; the focal event may be its own peer.
    """
    wanted = sorted({int(i) for i in peer_ids})
    listed = events_by_ids(catalog, wanted).select("event_id")
    pairs = (focal_events(catalog, focal)
             .select(F.col("event_id").alias("focal_id"),
                     F.explode(F.array(*[F.lit(i).cast("long") for i in wanted])).alias("event_id")))
    return pairs.join(listed, "event_id", "left_semi").select("focal_id", "event_id")


def resolve_peers(catalog: DataFrame, focal: DataFrame | None = None, peer_ids: Sequence[int] | None = None,
                  band=DEFAULT_BAND, as_of=None) -> DataFrame:
    """Peers with descriptive columns: the fixed list when given, else matched peers."""
    if peer_ids:
        members = fixed_peer_members(catalog, peer_ids, focal)
        described = events_by_ids(catalog, peer_ids)
        return members.join(described, "event_id").select(
            "focal_id", "event_id", "name", "subcategory", "city", "state", "average_ticket_price", "channel_type")
    return similar_events(catalog, focal, band, as_of)


def pool_over_members(members: DataFrame, facts: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Sum per-event facts over explicit (focal_id, event_id) memberships.

    Returns focal_id, keys, sums and ``n`` (fact rows pooled). Used for fixed
    peer lists, whose size is bounded by configuration.
    """
    joined = members.join(facts, "event_id")
    return (joined.groupBy("focal_id", *keys)
            .agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in sums], F.count(F.lit(1)).alias("n")))


def _cents(price: Column) -> Column:
    """A two-decimal price as whole cents."""
    return (price * F.lit(100)).cast("long")


def _with_nodes(data: DataFrame, widest: Decimal) -> DataFrame:
    """Each row of ``data`` once for every price range (level, node) around its ``pos`` that a band can need.

    Ranges of level j span 2 ** j cents. A band that reaches ``pos`` is at most
    2b / (1 - b) times as wide, which bounds the levels.
    """
    top = F.lit(MAX_LEVEL)
    if widest < 1:
        factor = float(2 * widest / (1 - widest)) * 1.001
        top = F.least(F.ceil(F.log2(F.col("pos") * F.lit(factor) + 2)), top)
    return (data.withColumn("level", F.explode(F.sequence(F.lit(0), top.cast("int"))))
            .withColumn("node", F.expr("shiftright(pos, level)")))


def _with_cover(ranges: DataFrame) -> DataFrame:
    """Each row of ``ranges`` (lo, hi in cents, inclusive) once for every (level, node) of its smallest exact cover."""
    top = F.least(F.ceil(F.log2(F.col("hi") - F.col("lo") + 2)), F.lit(MAX_LEVEL)).cast("int")
    return (ranges.where("lo <= hi").withColumn("level", F.explode(F.sequence(F.lit(0), top)))
            .withColumn("first", F.expr("shiftright(lo + shiftleft(1L, level) - 1, level)"))
            .withColumn("end", F.expr("shiftright(hi + 1, level)"))
            .where("first < end")
            .withColumn("node", F.explode(F.expr("filter(array(if(first % 2 = 1, first, null), "
                                                 "if(end % 2 = 1, end - 1, null)), x -> x is not null)")))
            .drop("lo", "hi", "first", "end"))


def _peer_levels(catalog: DataFrame, as_of) -> DataFrame:
    """Qualifying peers with their price in cents as ``pos``."""
    return (qualifying_peers(catalog, as_of).where(F.col("average_ticket_price") >= 0)
            .select("event_id", *BLOCK, _cents(F.col("average_ticket_price")).alias("pos")))


def _profiles(catalog: DataFrame, focal: DataFrame | None, bands: Sequence[Decimal]) -> tuple[DataFrame, DataFrame]:
    """Focal events with their price profile, and each distinct profile's band in whole cents.

    Prices carry two decimals, so a price lies in a band exactly when its
    cents lie in [ceil(100 lo), floor(100 hi)].
    """
    price = F.col("average_ticket_price")
    rows = (focal_events(catalog, focal)
            .where(F.col("subcategory").isNotNull() & F.col("channel_type").isNotNull() & (price >= 0)))
    ranges = (rows.select(*BLOCK, "average_ticket_price").distinct()
              .withColumn("band", F.explode(_band_array(bands)))
              .select(*BLOCK, "band", _cents(price).alias("profile"),
                      F.ceil(price * (F.lit(Decimal(1)) - F.col("band")) * F.lit(100)).cast("long").alias("lo"),
                      F.floor(price * (F.lit(Decimal(1)) + F.col("band")) * F.lit(100)).cast("long").alias("hi")))
    return rows.select(F.col("event_id").alias("focal_id"), *BLOCK, _cents(price).alias("profile")), ranges


def _band_array(bands: Sequence[Decimal]) -> Column:
    return F.array(*[F.lit(b).cast("decimal(10,8)") for b in bands])


def pool_over_peers(catalog: DataFrame, facts: DataFrame, keys: Sequence[str], sums: Sequence[str],
                    focal: DataFrame | None = None, band=DEFAULT_BAND, as_of=None,
                    bands: Sequence | None = None) -> DataFrame:
    """Sum per-event ``facts`` over each focal event's matched peers.

    ``facts`` has ``event_id``, the grouping ``keys`` and numeric ``sums``.
    Returns focal_id, keys, sums and ``n`` (fact rows pooled), one row per
    (focal_id, keys) that at least one peer contributes to. With ``bands``,
    pools once per band and adds a ``band`` column.
    """
    band_list = [band_decimal(b) for b in (bands if bands is not None else [band])]
    focal_profiles, ranges = _profiles(catalog, focal, band_list)
    levels = _peer_levels(catalog, as_of)
    # One row per (block, price, keys) first, so that few rows are spread over the ranges.
    data = (facts.join(levels, "event_id").groupBy(*BLOCK, "pos", *keys)
            .agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in sums], F.count(F.lit(1)).alias("n")))
    totals = [*[F.sum(c).alias(c) for c in sums], F.sum("n").alias("n")]
    nodes = _with_nodes(data, max(band_list)).groupBy(*BLOCK, "level", "node", *keys).agg(*totals)
    # Each profile's pool travels as one list. Sizes are estimated without the copies that covers make, so a join
    # left to the planner could send millions of rows through the driver to every machine.
    # Covers are many rows from few bytes, so they are spread by an explicit number of parts.
    spread = catalog.sparkSession.sparkContext.defaultParallelism
    ranges = ranges.repartition(spread, *BLOCK, "profile", "band")
    pooled = (_with_cover(ranges).hint("merge").join(nodes, [*BLOCK, "level", "node"]).repartition(*BLOCK, "profile")
              .groupBy(*BLOCK, "profile", "band", *keys).agg(*totals))
    types = dict(pooled.dtypes)
    pools = pooled.groupBy(*BLOCK, "profile").agg(F.collect_list(F.struct("band", *keys, *sums, "n")).alias("pool"))
    # A focal event that is itself a qualifying peer sits inside its own
    # profile's pool; take its own facts back out.
    own = (facts.join(levels.select("event_id"), "event_id").groupBy(F.col("event_id").alias("focal_id"))
           .agg(F.collect_list(F.struct(*keys, *[(-F.coalesce(F.col(c), F.lit(0))).cast(types[c]).alias(c) for c in sums],
                                        F.lit(-1).cast("long").alias("n"))).alias("own")))
    # The many events of a popular price are split into parts, each with a copy of the pool.
    crowds = (focal_profiles.groupBy(*BLOCK, "profile").agg(F.ceil(F.count(F.lit(1)) / CROWD).cast("int").alias("parts"))
              .where("parts > 1"))
    place = [*BLOCK, "profile", "part"]
    members = (focal_profiles.join(crowds, [*BLOCK, "profile"], "left")
               .withColumn("part", F.coalesce(F.pmod(F.hash("focal_id"), "parts"), F.lit(0))).drop("parts")
               .join(own, "focal_id", "left"))
    copies = (pools.join(crowds, [*BLOCK, "profile"], "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts"))
    taken_out = F.flatten(F.transform(_band_array(band_list), lambda b: F.transform(
        F.coalesce("own", F.array()), lambda x: F.struct(b.alias("band"), *[x[c].alias(c) for c in [*keys, *sums, "n"]]))))
    # Grouping by the place of the join as well keeps an event's rows where they are.
    result = (members.hint("merge").join(copies, place)
              .select("focal_id", *place, F.inline(F.concat("pool", taken_out)))
              .groupBy(*place, "focal_id", "band", *keys).agg(*totals).where(F.col("n") > 0).drop(*place))
    return result.drop("band") if bands is None else result


def peer_counts(catalog: DataFrame, focal: DataFrame | None = None, band=DEFAULT_BAND, as_of=None) -> DataFrame:
    """How many peers each focal event has, and their price range.

    Each profile's band is looked up below, at and above its own price, so the
    event itself can be left out exactly.
    Columns: focal_id, peers, min_peer_price, max_peer_price, has_peers.
    """
    t = band_decimal(band)
    focal_profiles, ranges = _profiles(catalog, focal, [t])
    levels = _peer_levels(catalog, as_of)
    nodes = (_with_nodes(levels.groupBy(*BLOCK, "pos").agg(F.count(F.lit(1)).alias("events")), t)
             .groupBy(*BLOCK, "level", "node")
             .agg(F.sum("events").alias("events"), F.min("pos").alias("least"), F.max("pos").alias("most")))
    parts = F.expr("inline(array(struct(-1 as side, lo, profile - 1 as hi), struct(0 as side, profile as lo, "
                   "profile as hi), struct(1 as side, profile + 1 as lo, hi)))")
    found = _with_cover(ranges.select(*BLOCK, "profile", parts)).join(nodes, [*BLOCK, "level", "node"])
    beside = F.col("side") != 0
    stats = found.groupBy(*BLOCK, "profile").agg(
        F.sum(F.when(~beside, F.col("events")).otherwise(0)).alias("at_price"),
        F.sum(F.when(beside, F.col("events")).otherwise(0)).alias("others"),
        F.min(F.when(beside, F.col("least"))).alias("least"), F.max(F.when(beside, F.col("most"))).alias("most"))
    own = levels.select(F.col("event_id").alias("focal_id"), F.lit(1).alias("own"))
    each = (focal_profiles.join(stats, [*BLOCK, "profile"]).join(own, "focal_id", "left")
            .withColumn("at_price", F.col("at_price") - F.coalesce("own", F.lit(0))))
    same = F.when(F.col("at_price") > 0, F.col("profile"))

    def price(cents: Column) -> Column:
        return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")

    each = each.select("focal_id", (F.col("at_price") + F.col("others")).alias("peers"),
                       price(F.least("least", same)).alias("min_peer_price"),
                       price(F.greatest("most", same)).alias("max_peer_price"))
    everyone = focal_events(catalog, focal).select(F.col("event_id").alias("focal_id"))
    return (everyone.join(each, "focal_id", "left")
            .select("focal_id", F.coalesce("peers", F.lit(0)).cast("long").alias("peers"),
                    "min_peer_price", "max_peer_price",
                    (F.coalesce("peers", F.lit(0)) > 0).alias("has_peers")))


def min_band_for_peers(catalog: DataFrame, focal: DataFrame | None = None, as_of=None, min_peers: int = 5,
                       step: str = "0.05") -> DataFrame:
    """Narrowest candidate band (steps of ``step`` up to 1) giving at least ``min_peers`` peers.

    Columns: event_id, band (null when even the widest band falls short),
    peers_at_band (count at that band, else at the widest band).
    """
    s = Decimal(step)
    candidates = [s * i for i in range(1, int(Decimal(1) / s) + 1)]
    ones = catalog.select("event_id", F.lit(1).cast("long").alias("events"))
    pooled = pool_over_peers(catalog, ones, [], ["events"], focal, as_of=as_of, bands=candidates)
    # A wider band never has fewer peers, so the widest one with any has the most.
    found = F.struct("band", "events")
    per_event = pooled.groupBy("focal_id").agg(
        F.min(F.when(F.col("events") >= min_peers, found)).alias("hit"), F.max("events").alias("most"))
    everyone = focal_events(catalog, focal).select(F.col("event_id").alias("focal_id"))
    # Every event has a row on both sides, so neither is sent to every machine.
    return everyone.join(per_event.hint("merge"), "focal_id", "left").select(
        F.col("focal_id").alias("event_id"), F.col("hit.band").cast("decimal(3,2)").alias("band"),
        F.coalesce("hit.events", "most", F.lit(0)).cast("long").alias("peers_at_band"))


# DuckDB statements of the standard jobs (band 0.1, cut-off 2025-01-01), used
# as independent oracles in the tests. Tables are registered as views.
SIMILAR_EVENTS_SQL = """
select f.event_id as focal_id, e.event_id, e.name, e.subcategory, e.city, e.state,
       e.average_ticket_price, e.channel_type
from event_catalog f
join event_catalog e
  on e.subcategory = f.subcategory and e.channel_type = f.channel_type
 and e.average_ticket_price between f.average_ticket_price * 0.9 and f.average_ticket_price * 1.1
 and e.event_id <> f.event_id
where e.tickets_sold_with_cost > 0 and e.ended_at < timestamp '2025-01-01 00:00:00'
"""

EVENTS_BY_IDS_SQL = """
select event_id, name, subcategory, city, state, average_ticket_price, channel_type
from event_catalog where event_id in (100007, 100011, 100011, 100013, 99)
"""

RESOLVE_PEERS_FIXED_LIST_SQL = f"""
select f.event_id as focal_id, l.*
from event_catalog f cross join ({EVENTS_BY_IDS_SQL}) l
"""

PEER_COUNTS_SQL = f"""
with pairs as ({SIMILAR_EVENTS_SQL})
select c.event_id as focal_id, cast(count(p.event_id) as bigint) as peers,
       min(p.average_ticket_price) as min_peer_price, max(p.average_ticket_price) as max_peer_price,
       count(p.event_id) > 0 as has_peers
from event_catalog c left join pairs p on p.focal_id = c.event_id
group by c.event_id
"""

MIN_BAND_FOR_PEERS_SQL = """
with bands as (select cast(i * 0.05 as decimal(3,2)) as band from range(1, 21) t(i)),
counts as (
  select f.event_id, b.band, count(e.event_id) as n
  from event_catalog f cross join bands b
  left join event_catalog e
    on e.subcategory = f.subcategory and e.channel_type = f.channel_type
   and e.average_ticket_price between f.average_ticket_price * (1 - b.band) and f.average_ticket_price * (1 + b.band)
   and e.event_id <> f.event_id and e.tickets_sold_with_cost > 0
   and e.ended_at < timestamp '2025-01-01 00:00:00'
  group by f.event_id, b.band
),
hit as (select event_id, min(band) filter (where n >= 5) as band from counts group by event_id)
select h.event_id, h.band,
       cast(coalesce(c1.n, c2.n) as bigint) as peers_at_band
from hit h
left join counts c1 on c1.event_id = h.event_id and c1.band = h.band
left join counts c2 on c2.event_id = h.event_id and c2.band = 1.00
"""


def price_band_sensitivity(catalog: DataFrame, as_of=None, step: str = "0.05", widest: str = "0.50") -> DataFrame:
    """Per subcategory and band, how many events have comparable events and how many on average.

    Bands run from ``step`` to ``widest`` in steps of ``step``. Every catalog
    event is focal. Columns: subcategory, band, events, events_with_peers,
    mean_peers (over all the subcategory's events, zero-peer events included).
    """
    s, top = Decimal(step), Decimal(widest)
    candidates = [s * i for i in range(1, int(top / s) + 1)]
    ones = catalog.select("event_id", F.lit(1).cast("long").alias("peers"))
    pooled = pool_over_peers(catalog, ones, [], ["peers"], None, as_of=as_of, bands=candidates)
    # Events without peers in a band are missing from its pool; they count through their subcategory's size.
    sizes = (catalog.groupBy("subcategory").agg(F.count(F.lit(1)).alias("events"))
             .withColumn("band", F.explode(_band_array(candidates))))
    with_peers = (pooled.join(catalog.select(F.col("event_id").alias("focal_id"), "subcategory").hint("merge"), "focal_id")
                  .groupBy("subcategory", "band").agg(F.count(F.lit(1)).alias("found"), F.sum("peers").alias("peers")))
    same = sizes["subcategory"].eqNullSafe(with_peers["subcategory"]) & (sizes["band"] == with_peers["band"])
    return sizes.join(with_peers.hint("merge"), same, "left").select(
        sizes["subcategory"], sizes["band"].cast("decimal(3,2)").alias("band"), "events",
        F.coalesce("found", F.lit(0)).cast("long").alias("events_with_peers"),
        (F.coalesce("peers", F.lit(0)) / F.col("events")).alias("mean_peers"))
