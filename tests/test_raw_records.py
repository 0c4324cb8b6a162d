"""Visits, takings and abandoned checkouts on small invented records, beside plain Python versions."""

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

from oracle import normalised
from pyspark.sql import functions as F
from sample_folders import data_dir

from ticketlens import schemas
from ticketlens.operators import takings, visits
from ticketlens.plans import rebuilds
from ticketlens.sources import load_tables
from ticketlens.streaming import checkouts, counts

MIDNIGHT = dt.datetime(2024, 3, 2)


def minutes(n, micros=0):
    return MIDNIGHT + dt.timedelta(minutes=n, microseconds=micros)


def hit(visitor, at, page="/", source=None):
    return visitor, at, "show", f"show.taquilla.example{page}", source


def test_visits_across_midnight_and_at_the_longest_pause(spark):
    rows = [
        hit(1, minutes(-30), source="b / x"), hit(1, minutes(-30), source="a / x"), hit(1, minutes(0)), hit(1, minutes(0)),
        hit(1, minutes(30, 1), source="late / x"),
        # A probe that never pauses, over three days.
        *[hit(2, minutes(5 * i), source="probe / x" if i == 700 else None) for i in range(864)],
        hit(3, minutes(0), "/odd path")]
    pages = visits.visit_pages(spark.createDataFrame(rows, schemas.PAGE_HITS))
    found = {(r.visitor_id, r.visit, r.source_medium, r.pageviews) for r in pages.collect()}
    assert found == {(1, 1, "a / x", 3), (1, 2, "late / x", 1), (2, 1, "probe / x", 864), (3, 1, visits.DIRECT, 1)}


def test_attribution_follows_each_path(spark):
    rows = [hit(1, minutes(0), source="a / x"), hit(1, minutes(100), "/finish", "b / x"), hit(1, minutes(200), "/finish"),
            hit(1, minutes(300), source="c / x"), hit(2, minutes(0), "/finish")]
    got = visits.source_attribution(visits.visit_pages(spark.createDataFrame(rows, schemas.PAGE_HITS)))
    assert {tuple(r)[1:] for r in got.collect()} == {
        ("a / x", 1, 2, 0, 2), ("b / x", 1, 0, 2, 2), ("c / x", 1, 0, 0, 0), (visits.DIRECT, 2, 1, 1, 2)}


def test_busiest_span_equals_trying_every_start(spark):
    rng = random.Random(5)
    # Whole minutes make many ties and spans that end exactly at a purchase.
    rows = [(i, rng.choice([1, 1, 1, 2]), minutes(rng.randrange(-40, 40)), None) for i in range(150)]
    expected = set()
    for event in (1, 2, None):
        times = sorted(at for _, e, at, _ in rows if event in (e, None))
        held = {t: sum(t <= u < t + dt.timedelta(minutes=10) for u in times) for t in times}
        peak = max(held.values())
        expected.add((event, len(times), peak, min(t for t in times if held[t] == peak)))
    got = takings.busiest_span(spark.createDataFrame(rows, schemas.BOOKINGS))
    assert {tuple(r) for r in got.collect()} == expected


def test_abandoned_checkouts_in_any_order_of_arrival(spark, scratch_dir):
    rows = [hit(1, minutes(0), "/pay"), hit(1, minutes(1), "/finish"), hit(1, minutes(9), "/pay"),
            hit(2, minutes(0), "/pay"), hit(2, minutes(0), "/finish"), hit(3, minutes(5), "/pay"), hit(3, minutes(5), "/pay"),
            hit(4, minutes(5), "/finish"), hit(5, minutes(5), "/pay?step=2")]
    for seed in range(2):
        table = os.path.join(scratch_dir, str(seed))
        random.Random(seed).shuffle(rows)
        for batch in [0, 1, 1, 2]:
            part = spark.createDataFrame(rows[batch::3], schemas.PAGE_HITS)
            counts.write_batch(checkouts.latest_steps()(part), table, batch)
        steps = counts.read_batches(spark, table, checkouts.STEPS_SCHEMA)
        left = {tuple(r) for r in checkouts.abandoned_checkouts(steps).collect()}
        assert left == {(1, "show", minutes(9), True), (3, "show", minutes(5), False)}


def test_rebuilt_catalog_changes_only_its_totals(spark, scratch_dir):
    t = load_tables(spark, data_dir("odd"))
    totals = rebuilds.catalog_totals(t, scratch_dir + "/out")
    catalog = spark.read.parquet(f"{scratch_dir}/out/event_catalog.parquet")
    assert catalog.dtypes == t.event_catalog.dtypes
    kept = [c for c in catalog.columns if c not in [*takings.TOTALS, "average_ticket_price"]]
    assert normalised(catalog.select(kept).collect()) == normalised(t.event_catalog.select(kept).collect())
    lines = spark.read.parquet(f"{scratch_dir}/out/unmatched_lines.parquet")
    known = lines.join(t.event_catalog, "event_id", "left_semi").count()
    assert totals.agg(F.sum("unmatched_lines")).first()[0] == known


def test_funnel_tables_add_up_to_the_distinct_hits(spark, scratch_dir):
    t = load_tables(spark, data_dir("odd"))
    rebuilds.funnel_tables(t, scratch_dir + "/out")
    built = load_tables(spark, scratch_dir + "/out")
    hits = t.page_hits.distinct().count()
    for name in ["funnel_pageviews", "funnel_by_medium", "funnel_by_source_medium"]:
        table = getattr(built, name)
        assert table.columns == schemas.TABLES[name].names
        assert table.agg(F.sum("pageviews")).first()[0] == hits


def test_takings_against_a_fixed_list_for_some_events(spark):
    events = load_tables(spark, data_dir("sf0.001")).event_catalog.orderBy("event_id").take(3)
    catalog = spark.createDataFrame(events, schemas.EVENT_CATALOG)
    ids = [e.event_id for e in events]
    sold = [(0, 0, 2, 10), (0, 3, 1, -10), (1, 0, 4, 30), (2, 0, 1, 5), (2, 1, 1, 15)]
    daily = spark.createDataFrame([(ids[e], day, tickets, Decimal(money)) for e, day, tickets, money in sold],
                                  "event_id long, days_on_sale long, tickets long, revenue decimal(38,2)")
    focal = spark.createDataFrame([(ids[0],)], "focal_id long")
    got = takings.compare_takings(daily, catalog, focal, peer_ids=[ids[1], ids[2]]).collect()
    assert Counter((r.cohort, r.days_on_sale, r.tickets, int(r.revenue_to_date), r.revenue_share) for r in got) == Counter([
        ("Este evento", 0, 2, 10, None), ("Este evento", 3, 1, 0, None),
        ("Similares", 0, 5, 35, 0.7), ("Similares", 1, 1, 50, 1.0)])
