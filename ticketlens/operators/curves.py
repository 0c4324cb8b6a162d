"""Sales-curve shapes: nearest neighbours, clusters and a day-180 forecast.

An event's shape is its cumulative sales curve over the window,
c(d) = purchases on days 0..d / purchases on days 0..180, for d = 0..180,
held as an array of doubles.

Nearest neighbours are exact without comparing every pair of a subcategory.
The L1 distance between two shapes is at least the L1 distance between their
block sums (the curve summed over a few day ranges), and in particular at
least the difference of their totals. Events are put in groups of similar
totals. Each first finds its nearest within its own group, which bounds the
distance of its true neighbours; then it visits only the groups whose totals
lie within that bound, and the block sums rule out most events there before
the full distance is computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.timefns import LOCAL_TZ, local_days_between
from ticketlens.operators.peers import DEFAULT_BAND, as_of_column
from ticketlens.operators.ranking import number_rows
from ticketlens.operators.sales import HORIZON, pooled_peer_facts
from ticketlens.session import materialize

# Day ranges whose curve sums give the cheap lower bound on distances.
BOUND_BLOCKS = 20
# Events of similar totals that are compared with one another first.
SEED_GROUP = 4096


def curve_shapes(curve: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Cumulative share curve (array of horizon + 1 doubles) per event with sales in the window.

    Columns: event_id, total, counts (cumulative purchases per day, longs),
    shape (counts / total).
    """
    totals = curve.groupBy("event_id").agg(F.sum("purchases").alias("total")).where(F.col("total") > 0)
    days = totals.select("event_id", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(horizon).cast("long")))
                         .alias("days_on_sale"))
    w = Window.partitionBy("event_id").orderBy("days_on_sale").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (days.join(curve.select("event_id", "days_on_sale", "purchases"), ["event_id", "days_on_sale"], "left")
           .withColumn("cum", F.sum(F.coalesce("purchases", F.lit(0))).over(w).cast("long")))
    counts = F.transform(F.sort_array(F.collect_list(F.struct("days_on_sale", "cum"))), lambda s: s["cum"])
    out = cum.groupBy("event_id").agg(F.first("total").cast("long").alias("total"), counts.alias("counts"))
    return out.withColumn("shape", F.transform("counts", lambda c: c / F.col("total")))


def exact_l1_numerator(counts_a: Column, total_a: Column, counts_b: Column, total_b: Column) -> Column:
    """Sum over days of |cum_a * total_b - cum_b * total_a|, in exact integer arithmetic.

    Divided by total_a * total_b it is the L1 distance between the two
    shapes, so equal distances compare equal whatever the order of addition.
    """
    def total(kind: str) -> Column:
        a, b = total_a.cast(kind), total_b.cast(kind)
        terms = F.zip_with(counts_a, counts_b, lambda x, y: F.abs(x.cast(kind) * b - y.cast(kind) * a))
        return F.aggregate(terms, F.lit(0).cast("decimal(38,0)" if kind != "long" else kind),
                           lambda acc, x: (acc + x).cast("decimal(38,0)") if kind != "long" else acc + x)

    # Longs hold the sum unless both events are very large.
    fits = total_a.cast("double") * total_b.cast("double") * F.size(counts_a) < 2.0 ** 62
    return F.when(fits, total("long").cast("double")).otherwise(total("decimal(18,0)").cast("double"))


def l1_distances(counts: np.ndarray, total: int, others: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """L1 distances from one shape to others, by the same exact arithmetic as ``exact_l1_numerator``."""
    if len(totals) and float(total) * float(totals.max()) * len(counts) >= 2.0 ** 62:
        # Only very large events need integers of any length.
        counts, others, totals, total = counts.astype(object), others.astype(object), totals.astype(object), int(total)
    numerators = np.abs(others * total - counts * totals[:, None]).sum(axis=1)
    return numerators.astype(float) / (float(total) * totals.astype(float))


def _block_sums(shape: Column, horizon: int) -> Column:
    size = horizon + 1
    step = -(-size // BOUND_BLOCKS)
    sums = [F.aggregate(F.slice(shape, start + 1, min(step, size - start)), F.lit(0.0), lambda acc, x: acc + x)
            for start in range(0, size, step)]
    return F.array(*sums)


def _pair_distances(pairs: DataFrame, shapes: DataFrame, left: str, right: str) -> DataFrame:
    """Exact distances for (left, right) id pairs, fetching each side's cumulative counts by id."""
    a = shapes.select(F.col("event_id").alias(left), F.col("total").alias("a_total"), F.col("counts").alias("a_counts"))
    b = shapes.select(F.col("event_id").alias(right), F.col("total").alias("b_total"), F.col("counts").alias("b_counts"))
    joined = pairs.join(a, left).join(b, right)
    numerator = exact_l1_numerator(F.col("a_counts"), F.col("a_total"), F.col("b_counts"), F.col("b_total"))
    return joined.select(left, right, (numerator / (F.col("a_total").cast("double") * F.col("b_total"))).alias("distance"))


NEIGHBOURS = "event_id long, neighbor_id long, distance double"


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Ids, totals, curve sums, cumulative counts and block sums of a group of events, by curve sum."""
    table = table.sort_by("m")
    lists = [table[c].combine_chunks().flatten().to_numpy().reshape(len(table), -1) for c in ("counts", "blocks")]
    return *[table[c].to_numpy() for c in ("event_id", "total", "m")], *lists


def _nearest(events: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of ``others`` for each of ``events``, of those within its ``radius`` (null: any distance)."""
    found = []
    if len(events) and len(others):
        ids, totals, m, counts, blocks = _columns(others)
        radii = events.sort_by("m")["radius"].to_numpy()
        for e, total, at, own, own_blocks, radius in zip(*_columns(events), radii):
            reach = np.inf if np.isnan(radius) else radius * (1 + 1e-9) + 1e-9
            start, end = np.searchsorted(m, at - reach), np.searchsorted(m, at + reach, "right")
            near = np.arange(start, end)[ids[start:end] != e]
            least = np.abs(blocks[near] - own_blocks).sum(axis=1)
            if np.isnan(radius) and len(near) > k:
                # Any k distances bound the k-th nearest.
                some = near[np.argpartition(least, k)[:k]]
                reach = l1_distances(own, total, counts[some], totals[some]).max() * (1 + 1e-9) + 1e-9
            near = near[least <= reach]
            distances = l1_distances(own, total, counts[near], totals[near])
            best = np.lexsort((ids[near], distances))[:k]
            found.append((np.full(len(best), e), ids[near][best], distances[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pa.table({"event_id": pa.array(columns[0], pa.int64()), "neighbor_id": pa.array(columns[1], pa.int64()),
                     "distance": pa.array(columns[2], pa.float64())})


def nearest_curve_peers(curve: DataFrame, catalog: DataFrame, as_of=None, k: int = 5,
                        horizon: int = HORIZON) -> DataFrame:
    """For each finished event, the ``k`` events of its subcategory with the closest curve shape.

    Eligible: ended before ``as_of``, non-null subcategory, sales in the
    window. Ties go to the smaller event id. Columns: event_id, rank,
    neighbor_id, distance.

    Tasks compare one group of events with another, so neither a large
    subcategory nor the pairs of its events are ever in one place.
    """
    eligible = (catalog.where((F.col("ended_at") < as_of_column(as_of)) & F.col("subcategory").isNotNull())
                .select("event_id", "subcategory"))
    shapes = materialize(
        curve_shapes(curve.join(eligible.select("event_id"), "event_id", "left_semi"), horizon)
        .join(eligible, "event_id")
        .withColumn("m", F.aggregate("shape", F.lit(0.0), lambda acc, x: acc + x))
        .withColumn("blocks", _block_sums(F.col("shape"), horizon))
        .select("event_id", "subcategory", "total", "counts", "m", "blocks"))

    place = number_rows(shapes.select("event_id", "subcategory", "m"), ["subcategory"], ["m", "event_id"], "place")
    grouped = materialize(shapes.join(
        place.select("event_id", F.floor((F.col("place") - 1) / SEED_GROUP).alias("group")), "event_id"))
    # Distance work is heavy per row but light in bytes, so adaptive execution
    # would merge it into very few tasks; the number of tasks follows the groups instead.
    spread = curve.sparkSession.sparkContext.defaultParallelism
    group = ["subcategory", "group"]
    inside = materialize(
        grouped.withColumn("radius", F.lit(None).cast("double")).repartition(spread + grouped.count() // SEED_GROUP, *group)
        .groupBy(*group).applyInArrow(lambda events: _nearest(events, events, k), NEIGHBOURS))

    # Shapes lie in [0, 1], so no distance exceeds horizon + 1.
    bounds = inside.groupBy("event_id").agg(F.when(F.count("*") >= k, F.max("distance")).alias("radius"))
    bounded = (grouped.join(bounds, "event_id", "left")
               .withColumn("radius", F.coalesce("radius", F.lit(float(horizon + 1)))))
    # Widened, so that rounding in the sums can only admit further events, never drop a true neighbour.
    reach = F.col("radius") * (1 + 1e-6) + 1e-6
    ranges = grouped.groupBy(*group).agg(F.min("m").alias("least"), F.max("m").alias("most"))
    others = ranges.withColumnRenamed("group", "other")
    visits = materialize(bounded.select("event_id", *group, (F.col("m") - reach).alias("lo"), (F.col("m") + reach).alias("hi"))
                         .join(others, "subcategory")
                         .where("group <> other and most >= lo and least <= hi").select("event_id", *group, "other"))
    pairs = visits.select(*group, "other").distinct()
    pair = ["subcategory", "group", "other"]
    tasks = spread + pairs.count() // 4
    visitors = bounded.drop(*group).join(visits, "event_id").repartition(tasks, *pair)
    visited = grouped.withColumnRenamed("group", "other").join(pairs, ["subcategory", "other"]).repartition(tasks, *pair)
    visited = visited.select(*[F.col(c).alias(c) for c in visited.columns])  # both sides stem from the same rows
    outside = visitors.groupBy(*pair).cogroup(visited.groupBy(*pair)).applyInArrow(
        lambda events, others: _nearest(events, others, k), NEIGHBOURS)
    w = Window.partitionBy("event_id").orderBy("distance", "neighbor_id")
    closest = (inside.unionByName(outside).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select("event_id", "neighbor_id"))
    return (_pair_distances(closest, shapes, "event_id", "neighbor_id").withColumn("rank", F.row_number().over(w))
            .select("event_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance"))


def event_curve_clusters(curve: DataFrame, catalog: DataFrame, as_of=None, k: int = 6, seed: int = 7,
                         horizon: int = HORIZON, step: int = 10) -> DataFrame:
    """Cluster finished events by curve shape with distributed k-means.

    Shapes are sampled every ``step`` days. Columns: event_id, subcategory,
    cluster, cluster_events, share_day_30, share_day_90, centre_day_30,
    centre_day_90, distance (Euclidean, to the cluster centre).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    finished = catalog.where(F.col("ended_at") < as_of_column(as_of)).select("event_id", "subcategory")
    shapes = curve_shapes(curve.join(finished.select("event_id"), "event_id", "left_semi"), horizon)
    points = list(range(0, horizon + 1, step))
    sampled = shapes.select("event_id", F.array(*[F.col("shape")[d] for d in points]).alias("x"))
    features = materialize(sampled.withColumn("features", array_to_vector("x")))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    centre_rows = features.sparkSession.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    assigned = model.transform(features).select("event_id", "x", F.col("cluster").cast("int"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_events"))
    i30, i90 = points.index(30), points.index(90)
    dist = F.sqrt(F.aggregate(F.zip_with("x", "centre", lambda p, q: (p - q) * (p - q)), F.lit(0.0),
                              lambda acc, v: acc + v))
    out = (assigned.join(F.broadcast(centre_rows), "cluster").join(sizes, "cluster").join(finished, "event_id"))
    return out.select("event_id", "subcategory", "cluster", "cluster_events",
                      F.col("x")[i30].alias("share_day_30"), F.col("x")[i90].alias("share_day_90"),
                      F.col("centre")[i30].alias("centre_day_30"), F.col("centre")[i90].alias("centre_day_90"),
                      dist.alias("distance"))


def final_sales_forecast(curve: DataFrame, catalog: DataFrame, as_of, band=DEFAULT_BAND, tz: str = LOCAL_TZ,
                         horizon: int = HORIZON, peer_ids=None) -> DataFrame:
    """Forecast each on-sale event's purchases by the end of the window.

    For an event on sale at ``as_of`` (opened before it, not yet started),
    the share of window sales its peers had made by the same day since
    opening estimates how far along it is; purchases so far divided by that
    share is the forecast. Without peer sales by that day the pooled curve
    of finished events of its subcategory is used, and without either the
    forecast is the purchases so far. ``peer_ids`` replaces the matched peers
    by a fixed list of events.

    Columns: focal_id, day_now, own_purchases, completion, forecast_purchases, method.
    """
    cut = as_of_column(as_of)
    curve = materialize(curve)
    anchor = F.coalesce("first_booking_intended_at", "created_at")
    on_sale = (catalog.where((anchor < cut) & (cut <= F.col("started_at")))
               .select(F.col("event_id").alias("focal_id"), "subcategory",
                       F.least(local_days_between(anchor, cut, tz), F.lit(horizon).cast("long")).alias("day_now")))
    focal = on_sale.select("focal_id")
    own = (curve.join(on_sale.withColumnRenamed("focal_id", "event_id"), "event_id")
           .where(F.col("days_on_sale") <= F.col("day_now"))
           .groupBy(F.col("event_id").alias("focal_id")).agg(F.sum("purchases").alias("own_purchases")))
    pooled = pooled_peer_facts(catalog, curve, ["days_on_sale"], ["purchases"], focal, band, as_of, peer_ids)
    peer = (pooled.join(on_sale.select("focal_id", "day_now"), "focal_id")
            .groupBy("focal_id")
            .agg(F.sum(F.when(F.col("days_on_sale") <= F.col("day_now"), F.col("purchases"))).alias("peer_now"),
                 F.sum("purchases").alias("peer_total")))
    finished = catalog.where(F.col("ended_at") < cut).select("event_id", "subcategory")
    bench = (curve.join(finished, "event_id").groupBy("subcategory", "days_on_sale")
             .agg(F.sum("purchases").alias("purchases")))
    days = bench.select("subcategory").distinct().select(
        "subcategory", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(horizon).cast("long"))).alias("days_on_sale"))
    bw = Window.partitionBy("subcategory").orderBy("days_on_sale").rowsBetween(Window.unboundedPreceding,
                                                                                Window.currentRow)
    bench_cum = (days.join(bench, ["subcategory", "days_on_sale"], "left")
                 .select("subcategory", F.col("days_on_sale").alias("day_now"),
                         (F.sum(F.coalesce("purchases", F.lit(0))).over(bw)
                          / F.sum(F.coalesce("purchases", F.lit(0))).over(Window.partitionBy("subcategory")))
                         .alias("bench_share")))
    joined = (on_sale.join(own, "focal_id", "left").join(peer, "focal_id", "left")
              .join(bench_cum, ["subcategory", "day_now"], "left"))
    peer_share = F.when(F.col("peer_now") > 0, F.col("peer_now") / F.col("peer_total"))
    bench_share = F.when(F.col("bench_share") > 0, F.col("bench_share"))
    completion = F.coalesce(peer_share, bench_share)
    method = (F.when(peer_share.isNotNull(), F.lit("peers"))
              .when(bench_share.isNotNull(), F.lit("subcategory")).otherwise(F.lit("so_far")))
    own_now = F.coalesce("own_purchases", F.lit(0)).cast("long")
    return joined.select(
        "focal_id", "day_now", own_now.alias("own_purchases"), completion.cast("double").alias("completion"),
        F.coalesce(own_now / completion, own_now.cast("double")).alias("forecast_purchases"), method.alias("method"))


# DuckDB statement of the standard nearest-shape job (cut-off 2025-01-01), a
# brute-force comparison of every same-subcategory pair, used as an
# independent oracle in the tests.
NEAREST_CURVE_PEERS_SQL = """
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
elig as (
  select c.event_id, c.subcategory, sum(k.purchases) as total
  from event_catalog c join curve k on k.event_id = c.event_id
  where c.ended_at < timestamp '2025-01-01 00:00:00' and c.subcategory is not null
  group by all
),
grid as (select e.event_id, e.subcategory, e.total, d.d from elig e cross join (select cast(i as bigint) as d from range(0, 181) r(i)) d),
shape as (
  select g.event_id, g.subcategory, g.d, g.total,
         sum(coalesce(k.purchases, 0)) over (partition by g.event_id order by g.d) as k
  from grid g left join curve k on k.event_id = g.event_id and k.days_on_sale = g.d
),
dist as (
  select a.event_id, b.event_id as neighbor_id,
         cast(sum(abs(a.k * b.total - b.k * a.total)) as double) / (any_value(a.total) * any_value(b.total)) as distance
  from shape a join shape b on a.subcategory = b.subcategory and a.d = b.d and a.event_id <> b.event_id
  group by a.event_id, b.event_id
)
select event_id, cast(rank as integer) as rank, neighbor_id, distance
from (select *, row_number() over (partition by event_id order by distance, neighbor_id) as rank from dist) r
where rank <= 5
"""


def forecast_backtest(curve: DataFrame, catalog: DataFrame, as_of=None, band=DEFAULT_BAND,
                      cut_days: tuple[int, ...] = (30, 60, 90, 180), horizon: int = HORIZON,
                      peer_ids=None) -> DataFrame:
    """How well the day-180 forecast would have done on finished events, cut at several days.

    For each finished event with window sales and each cut day d, the
    forecast uses only the event's own purchases on days 0..d and the share
    of window sales its peers (or, without peer sales by d, the other events
    of its subcategory) had made by day d, exactly as for events on sale.
    The event itself never counts toward its own benchmark.

    Columns: event_id, cut_day, own_purchases, completion, forecast_purchases,
    actual_purchases, abs_error, method.
    """
    cut = as_of_column(as_of)
    curve = materialize(curve)
    finished = catalog.where(F.col("ended_at") < cut).select("event_id", "subcategory")
    totals = (curve.join(finished, "event_id").groupBy("event_id", "subcategory")
              .agg(F.sum("purchases").alias("actual")))
    cuts = totals.select("event_id", "subcategory", "actual",
                         F.explode(F.array(*[F.lit(d).cast("long") for d in cut_days])).alias("cut_day"))
    own = (cuts.join(curve, "event_id").where(F.col("days_on_sale") <= F.col("cut_day"))
           .groupBy("event_id", "cut_day").agg(F.sum("purchases").alias("own_now")))
    focal = totals.select(F.col("event_id").alias("focal_id"))
    pooled = pooled_peer_facts(catalog, curve, ["days_on_sale"], ["purchases"], focal, band, as_of, peer_ids)
    peer = (pooled.join(cuts.select(F.col("event_id").alias("focal_id"), "cut_day"), "focal_id")
            .groupBy(F.col("focal_id").alias("event_id"), "cut_day")
            .agg(F.sum(F.when(F.col("days_on_sale") <= F.col("cut_day"), F.col("purchases"))).alias("peer_now"),
                 F.sum("purchases").alias("peer_total")))
    bench = (curve.join(finished, "event_id").groupBy("subcategory", "days_on_sale")
             .agg(F.sum("purchases").alias("purchases")))
    bench_cut = (cuts.select("subcategory", "cut_day").distinct().join(bench, "subcategory")
                 .groupBy("subcategory", "cut_day")
                 .agg(F.sum(F.when(F.col("days_on_sale") <= F.col("cut_day"), F.col("purchases"))).alias("bench_now"),
                      F.sum("purchases").alias("bench_total")))
    joined = (cuts.join(own, ["event_id", "cut_day"], "left").join(peer, ["event_id", "cut_day"], "left")
              .join(bench_cut, ["subcategory", "cut_day"], "left"))
    own_now = F.coalesce("own_now", F.lit(0)).cast("long")
    peer_share = F.when(F.col("peer_now") > 0, F.col("peer_now") / F.col("peer_total"))
    rest_now = F.col("bench_now") - own_now
    rest_total = F.col("bench_total") - F.col("actual")
    bench_share = F.when((rest_now > 0) & (rest_total > 0), rest_now / rest_total)
    completion = F.coalesce(peer_share, bench_share)
    method = (F.when(peer_share.isNotNull(), F.lit("peers"))
              .when(bench_share.isNotNull(), F.lit("subcategory")).otherwise(F.lit("so_far")))
    forecast = F.coalesce(own_now / completion, own_now.cast("double"))
    return joined.select("event_id", "cut_day", own_now.alias("own_purchases"),
                         completion.cast("double").alias("completion"), forecast.alias("forecast_purchases"),
                         F.col("actual").cast("long").alias("actual_purchases"),
                         F.abs(forecast - F.col("actual")).alias("abs_error"), method.alias("method"))
