"""Small made-up catalogs and facts for property tests (no real events)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ticketlens import schemas

AS_OF = dt.datetime(2025, 1, 1)


def catalog_row(event_id, subcategory="Teatro", channel="venue", price="100.00", paid=5,
                ended=dt.datetime(2024, 6, 1), created=dt.datetime(2024, 1, 1, 12), planned=None,
                activated=None, started=dt.datetime(2024, 5, 31, 20), subdomain=None):
    return (event_id, f"Evento {event_id}", subcategory, "Ciudad", "Estado", subdomain or f"ev{event_id}", channel,
            None if price is None else Decimal(price), 10, 10, paid, Decimal("1000.00"),
            created, activated, planned, started, ended)


def catalog_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.EVENT_CATALOG)


def random_catalog(seed: int, n: int = 60):
    """Events in a few blocks with clustered prices, including odd rows."""
    rnd = random.Random(seed)
    subs = ["Teatro", "Teatro", "Concierto", "teatro ", None]
    chans = ["venue", "venue", "online", None]
    prices = ["100.00", "90.00", "110.00", "115.00", "99.99", "110.01", "0.00", "50.00", "55.00", "45.45",
              "120.00", "100.00", None, "-5.00"]
    ends = [dt.datetime(2024, 6, 1), dt.datetime(2025, 3, 1), None, dt.datetime(2024, 12, 31, 23, 59)]
    rows = []
    for i in range(n):
        rows.append(catalog_row(1000 + i, rnd.choice(subs), rnd.choice(chans), rnd.choice(prices),
                                rnd.choice([0, 3, 7]), rnd.choice(ends)))
    return rows


def random_facts(seed: int, event_ids, keys=("a", "b", None, "c")):
    rnd = random.Random(seed)
    rows = []
    for e in event_ids:
        for _ in range(rnd.randint(0, 4)):
            rows.append((e, rnd.choice(keys), rnd.randint(0, 9)))
    return rows
