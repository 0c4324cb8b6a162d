"""Approximate summaries against exact counts."""

from sample_folders import data_dir
from pyspark.sql import functions as F

from ticketlens.operators import sketches
from ticketlens.sources import load_tables


def test_distinct_ids_within_tolerance_and_exact_when_small(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    est = sketches.approx_distinct_booking_ids(t.bookings)
    exact = t.bookings.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("booking_id").alias("d"))
    rows = est.join(exact, "event_id").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.rows == r.n
        if r.d <= 1000:
            assert r.est_distinct_ids == r.d
        else:
            assert abs(r.est_distinct_ids - r.d) <= 0.05 * r.d
    within = sum(1 for r in rows if abs(r.est_distinct_ids - r.d) <= 0.02 * r.d)
    assert within >= 0.99 * len(rows)


def test_quantiles_follow_the_exact_definition(spark):
    rows = [(1, 0, 5), (1, 3, 5), (2, 7, 1), (3, 0, 1), (3, 180, 9)]
    curve = spark.createDataFrame(rows, "event_id long, days_on_sale long, purchases long")
    got = {r.event_id: (r.n, r.p50, r.p90) for r in sketches.purchase_day_quantiles(curve).collect()}
    assert got == {1: (10, 0, 3), 2: (1, 7, 7), 3: (10, 180, 180)}


def test_heavy_events_cover_the_threshold(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    total = t.bookings.count()
    exact = {r.event_id: r.c for r in t.bookings.groupBy("event_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.event_id: r.est_rows for r in sketches.top_events_by_bookings(t.bookings).collect()}
    assert {e for e, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[e] >= 0.009 * total and abs(v - exact[e]) <= 0.001 * total for e, v in got.items())
