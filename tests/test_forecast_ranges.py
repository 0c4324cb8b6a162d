"""Ranges of expected demand on made-up catalogs: they hold for held-out events, group by group."""

import datetime as dt
import random

import pytest
from catalog_rows import AS_OF, catalog_frame, catalog_row

from ticketlens.operators.demand import presale_demand_range


def made_up_sales(n, seed=5):
    """Free shows draw few, concerts many; everything else is chance. Some events sell nothing."""
    rng = random.Random(seed)
    rows, sales = [], []
    for i in range(n):
        subcategory, price = rng.choice(["Teatro", "Concierto"]), rng.choice(["0.00", "80.00", "300.00", None])
        row = list(catalog_row(i, subcategory, rng.choice(["venue", "online"]), price))
        if i % 10 == 0:
            row[-1] = AS_OF + dt.timedelta(days=30)
        rows.append(tuple(row))
        demand = int(rng.lognormvariate(2 + 2 * (subcategory == "Concierto") - 1.5 * (price == "0.00"), 1))
        if demand:
            sales.append((i, 3, demand))
    return rows, sales


def frames(spark, rows, sales):
    return spark.createDataFrame(sales, "event_id long, days_on_sale long, purchases long"), catalog_frame(spark, rows)


def test_ranges_hold_in_every_group_and_follow_what_is_known(spark):
    rows, sales = made_up_sales(3000)
    found = {r.event_id: r for r in presale_demand_range(*frames(spark, rows, sales), AS_OF).collect()}
    assert len(found) == len(rows)
    assert all(0 <= r.low <= r.expected <= r.high for r in found.values())
    groups = {"all": lambda r: True, "Teatro": lambda r: r[2] == "Teatro", "Concierto": lambda r: r[2] == "Concierto",
              "venue": lambda r: r[6] == "venue", "online": lambda r: r[6] == "online",
              "free": lambda r: r[7] is not None and r[7] == 0}
    for name, member in groups.items():
        judged = [found[r[0]] for r in rows if member(r) and found[r[0]].actual is not None]
        assert 0.74 <= sum(r.low <= r.actual <= r.high for r in judged) / len(judged) <= 0.86, name
    middle = {s: sorted(found[r[0]].expected for r in rows if r[2] == s)[len(rows) // 4] for s in ("Teatro", "Concierto")}
    assert middle["Concierto"] > 3 * middle["Teatro"]


def test_an_event_is_not_judged_by_its_own_sales(spark):
    rows, sales = made_up_sales(400)
    changed = [(e, d, 100_000 if e == 7 else p) for e, d, p in sales if e != 7] + [(7, 3, 100_000)]
    before, after = ({r.event_id: r for r in presale_demand_range(*frames(spark, rows, s), AS_OF).collect()}
                     for s in (sales, changed))
    assert after[7].actual == 100_000
    assert (after[7].low, after[7].expected, after[7].high) == pytest.approx(
        (before[7].low, before[7].expected, before[7].high))


def test_without_history_the_estimates_are_zero(spark):
    future = [catalog_row(i, ended=dt.datetime(2030, 1, 1)) for i in range(3)]
    found = presale_demand_range(*frames(spark, future, []), AS_OF).collect()
    assert [(r.low, r.expected, r.high, r.actual) for r in found] == [(0, 0, 0, None)] * 3
