"""What reports send between machines, and through the driver, stays small."""

import datetime as dt

import pytest
from catalog_rows import AS_OF, catalog_frame, catalog_row, random_catalog
from pyspark.sql import functions as F

from ticketlens.operators import peers, sales, takings


def plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def exchanges(df):
    return sum("Exchange hashpartitioning" in line for line in plan_lines(df))


def test_purchases_are_sent_once_for_the_busiest_span(spark):
    bought = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "event_id long, paid_at timestamp_ntz")
    assert exchanges(takings.busiest_span(bought)) == 2  # purchases, then one row for each event and slot


def test_daily_rows_are_sent_once_for_the_curve_gap(spark):
    compared = spark.createDataFrame([(1, "Similares", 0, 1)],
                                     "focal_id long, cohort string, days_on_sale long, purchases long")
    assert exchanges(sales.cumulative_curve_gap(compared)) == 1


@pytest.mark.parametrize("job", [peers.min_band_for_peers, peers.price_band_sensitivity])
def test_rows_of_all_bands_are_never_broadcast(spark, job):
    lines = plan_lines(job(catalog_frame(spark, random_catalog(2)), as_of=AS_OF))
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            assert not any("Generate explode" in x for x in lines[i:below])


def test_pairs_of_a_crowded_price_are_dealt_over_several_tasks(spark, monkeypatch):
    rows = random_catalog(3)
    whole = {(r.focal_id, r.event_id) for r in peers.similar_events(catalog_frame(spark, rows), as_of=AS_OF).collect()}
    monkeypatch.setattr(peers, "PAIRS_TOGETHER", 2, raising=False)
    pairs = peers.similar_events(catalog_frame(spark, rows), as_of=AS_OF)
    assert {(r.focal_id, r.event_id) for r in pairs.collect()} == whole
    assert pairs.rdd.getNumPartitions() > 10


def test_pairs_of_one_event_with_many_peers_are_dealt_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(peers, "PAIRS_TOGETHER", 4)
    catalog = catalog_frame(spark, [catalog_row(i, price="100.00") for i in range(1, 66)])
    pairs = peers.similar_events(catalog, peers.as_focal(spark, [1]), as_of=AS_OF)
    by_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 64
    assert max(by_task) < 32


def test_events_of_a_crowded_price_are_pooled_in_parts(spark, monkeypatch):
    catalog = catalog_frame(spark, random_catalog(5))
    ones = catalog.selectExpr("event_id", "1L as events")
    whole = {tuple(r) for r in peers.pool_over_peers(catalog, ones, [], ["events"], as_of=AS_OF).collect()}
    monkeypatch.setattr(peers, "CROWD", 1, raising=False)
    assert {tuple(r) for r in peers.pool_over_peers(catalog, ones, [], ["events"], as_of=AS_OF).collect()} == whole
