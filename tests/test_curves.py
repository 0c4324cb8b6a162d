"""Curve shapes: exact nearest neighbours, clusters and the forecast's held-out accuracy."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from sample_folders import data_dir
from pyspark.sql import functions as F

from ticketlens.operators import curves, sales
from ticketlens.sources import load_tables

AS_OF = dt.datetime(2025, 1, 1)


def brute_force_neighbours(curve_rows, subcats, k=5, horizon=180):
    per = defaultdict(dict)
    for e, d, p in curve_rows:
        per[e][d] = p
    shapes = {}
    for e, days in per.items():
        total = sum(days.values())
        run, shape = 0, []
        for d in range(horizon + 1):
            run += days.get(d, 0)
            shape.append(Fraction(run, total))
        shapes[e] = shape
    out = {}
    for a in shapes:
        cands = sorted((sum(abs(x - y) for x, y in zip(shapes[a], shapes[b])), b)
                       for b in shapes if b != a and subcats[b] == subcats[a])
        out[a] = [b for _, b in cands[:k]]
    return out


@pytest.mark.parametrize("seed_group", [256, 2])
def test_nearest_shapes_match_brute_force(spark, monkeypatch, seed_group):
    monkeypatch.setattr(curves, "SEED_GROUP", seed_group)
    # Made-up daily sales for 40 finished events in two subcategories, with
    # repeated shapes so that ties occur.
    rnd = random.Random(5)
    rows, subcats = [], {}
    for e in range(1, 41):
        subcats[e] = "A" if e % 3 else "B"
        days = rnd.choice([[0], [0, 10], [5, 6, 7], [30], list(range(0, 180, 20)), [1, 90, 179]])
        for d in days:
            rows.append((e, d, rnd.choice([1, 2, 3]) if e % 4 else 2))
    curve = spark.createDataFrame(rows, "event_id long, days_on_sale long, purchases long")
    catalog = spark.createDataFrame([(e, s, dt.datetime(2024, 1, 1)) for e, s in subcats.items()],
                                    "event_id long, subcategory string, ended_at timestamp_ntz")
    got = defaultdict(list)
    for r in curves.nearest_curve_peers(curve, catalog, as_of=AS_OF).orderBy("event_id", "rank").collect():
        got[r.event_id].append(r.neighbor_id)
    assert dict(got) == brute_force_neighbours(rows, subcats)


def test_each_event_sits_in_its_nearest_cluster(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    curve = sales.sales_curve_per_event(t.bookings, t.event_catalog)
    out = curves.event_curve_clusters(curve, t.event_catalog, as_of=AS_OF, k=3).collect()
    assert out
    sizes = Counter(r.cluster for r in out)
    assert all(sizes[r.cluster] == r.cluster_events for r in out)
    shapes = {r.event_id: np.array(r.shape[::10]) for r in curves.curve_shapes(curve).collect()}
    centres = {c: np.mean([shapes[r.event_id] for r in out if r.cluster == c], axis=0) for c in sizes}
    for r in out:
        distances = {c: np.linalg.norm(shapes[r.event_id] - centre) for c, centre in centres.items()}
        # The centres here are those of the final clusters, a last small step after the assignment.
        assert distances[r.cluster] <= min(distances.values()) + 0.05
        assert abs(r.distance - distances[r.cluster]) < 0.05


def test_forecast_beats_sales_so_far_on_held_out_events(spark):
    """Finished events cut at day 30: the forecast must land nearer their day-180 total than sales so far."""
    t = load_tables(spark, data_dir("sf0.01"))
    catalog = t.event_catalog
    curve = sales.sales_curve_per_event(t.bookings, catalog)
    anchor = F.coalesce("first_booking_intended_at", "created_at")
    # Pretend the cut-off is 30 local days after each event's opening by
    # moving start and end past a common cut-off and shifting nothing else.
    cut = dt.datetime(2023, 7, 1)
    # A quarter of the finished events (by id hash) is held out; the rest stay finished peers.
    held_out = F.pmod(F.xxhash64("event_id"), F.lit(4)) == 0
    shifted = (catalog.where((F.col("ended_at") < F.lit(cut)) & (anchor < F.lit(cut)) & held_out)
               .withColumn("delta", F.lit(cut).cast("timestamp_ntz") - (anchor + F.expr("INTERVAL 30 DAYS"))))
    moved = shifted.select(
        "event_id", "name", "subcategory", "city", "state", "subdomain", "channel_type", "average_ticket_price",
        "bookings_completed", "tickets_sold", "tickets_sold_with_cost", "total_ticket_sales",
        (F.col("created_at") + F.col("delta")).alias("created_at"), "activated_at",
        (F.col("first_booking_intended_at") + F.col("delta")).alias("first_booking_intended_at"),
        F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz").alias("started_at"), "ended_at")
    held = moved.select(F.col("event_id").alias("held_id"))
    # Held-out events keep their own curve (days since opening do not move);
    # every other event stays a finished peer.
    others = catalog.join(held.withColumnRenamed("held_id", "event_id"), "event_id", "left_anti")
    test_catalog = others.unionByName(moved.withColumn("ended_at", F.lit(dt.datetime(2030, 1, 2)).cast("timestamp_ntz")))
    truncated = curve.join(held.withColumnRenamed("held_id", "event_id"), "event_id", "left_anti").unionByName(
        curve.join(held.withColumnRenamed("held_id", "event_id"), "event_id").where(F.col("days_on_sale") <= 30))
    fc = curves.final_sales_forecast(truncated, test_catalog, as_of=cut)
    totals = curve.groupBy("event_id").agg(F.sum("purchases").alias("actual"))
    scored = fc.join(totals.withColumnRenamed("event_id", "focal_id"), "focal_id").where(F.col("own_purchases") > 0)
    errs = scored.agg(F.avg(F.abs(F.col("forecast_purchases") - F.col("actual"))).alias("fc"),
                      F.avg(F.abs(F.col("own_purchases") - F.col("actual"))).alias("so_far"),
                      F.count(F.lit(1)).alias("n")).first()
    assert errs.n >= 20
    assert errs.fc < errs.so_far


def test_backtest_is_exact_at_day_180_and_peer_shares_match_pairs(spark):
    from ticketlens.operators import peers

    t = load_tables(spark, data_dir("sf0.001"))
    curve = sales.sales_curve_per_event(t.bookings, t.event_catalog)
    rows = curves.forecast_backtest(curve, t.event_catalog, as_of=AS_OF).collect()
    assert rows
    for r in rows:
        if r.cut_day == 180:
            assert r.forecast_purchases == r.actual_purchases
    days = defaultdict(dict)
    for c in curve.collect():
        days[c.event_id][c.days_on_sale] = c.purchases
    members = defaultdict(list)
    for p in peers.similar_events(t.event_catalog, as_of=AS_OF).collect():
        members[p.focal_id].append(p.event_id)
    for r in rows:
        if r.method != "peers":
            continue
        now = sum(v for e in members[r.event_id] for d, v in days[e].items() if d <= r.cut_day)
        total = sum(v for e in members[r.event_id] for v in days[e].values())
        assert abs(r.completion - now / total) < 1e-12


def test_distances_of_very_large_events_are_exact():
    # Made-up totals whose products do not fit into 64 bits.
    total, others = 3 * 10 ** 9, np.array([6 * 10 ** 9, 9 * 10 ** 9])
    counts = np.array([10 ** 9, total])
    got = curves.l1_distances(counts, total, np.array([[2 * 10 ** 9, others[0]], [6 * 10 ** 9, others[1]]]), others)
    assert list(got) == [0.0, float(Fraction(1, 3))]
