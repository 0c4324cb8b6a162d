"""Peer matching and pooling against brute-force versions on small made-up catalogs."""

from collections import Counter, defaultdict

import pytest
from catalog_rows import AS_OF, catalog_frame, catalog_row, random_catalog, random_facts

from ticketlens.operators import graph, peers


def pairs_by_rule(rows, band="0.1"):
    """(focal, peer) pairs straight from the matching rules, in Python."""
    from decimal import Decimal
    t = Decimal(band)
    out = set()
    for f in rows:
        for e in rows:
            fid, fsub, fch, fp = f[0], f[2], f[6], f[7]
            eid, esub, ech, ep, epaid, eend = e[0], e[2], e[6], e[7], e[10], e[16]
            if fid == eid or None in (fsub, fch, fp, esub, ech, ep) or fsub != esub or fch != ech:
                continue
            if not (epaid > 0 and eend is not None and eend < AS_OF):
                continue
            if fp * (1 - t) <= ep <= fp * (1 + t):
                out.add((fid, eid))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_similar_events_match_rules(spark, seed):
    rows = random_catalog(seed)
    got = {(r.focal_id, r.event_id) for r in peers.similar_events(catalog_frame(spark, rows), as_of=AS_OF).collect()}
    assert got == pairs_by_rule(rows)


def test_band_edges_are_exact_decimals(spark):
    rows = [catalog_row(1, price="100.00"), catalog_row(2, price="90.00"), catalog_row(3, price="110.00"),
            catalog_row(4, price="89.99"), catalog_row(5, price="110.01"), catalog_row(6, price="100.00", paid=0),
            catalog_row(7, price="100.00", ended=None), catalog_row(8, price="115.00")]
    got = {r.event_id for r in peers.similar_events(catalog_frame(spark, rows), as_of=AS_OF).collect()
           if r.focal_id == 1}
    assert got == {2, 3}
    wide = {r.event_id for r in peers.similar_events(catalog_frame(spark, rows), band=0.15, as_of=AS_OF).collect()
            if r.focal_id == 1}
    assert 8 in wide


@pytest.mark.parametrize("seed,band", [(4, "0.1"), (5, "0.1"), (6, "0.1"), (4, "0.65"), (6, "1"), (5, "0.01")])
def test_pooling_equals_summing_over_pairs(spark, seed, band):
    rows = random_catalog(seed)
    catalog = catalog_frame(spark, rows)
    facts = spark.createDataFrame(random_facts(seed, [r[0] for r in rows]), "event_id long, key string, v long")
    pooled = peers.pool_over_peers(catalog, facts, ["key"], ["v"], band=band, as_of=AS_OF)
    got = Counter((r.focal_id, r.key, r.v, r.n) for r in pooled.collect())
    per_event = defaultdict(list)
    for e, k, v in [(r.event_id, r.key, r.v) for r in facts.collect()]:
        per_event[e].append((k, v))
    want = defaultdict(lambda: [0, 0])
    for f, e in pairs_by_rule(rows, band):
        for k, v in per_event[e]:
            want[(f, k)][0] += v
            want[(f, k)][1] += 1
    assert got == Counter((f, k, s, n) for (f, k), (s, n) in want.items())


def test_pooling_for_some_focal_events_equals_the_full_run(spark):
    rows = random_catalog(9)
    catalog = catalog_frame(spark, rows)
    facts = spark.createDataFrame(random_facts(9, [r[0] for r in rows]), "event_id long, key string, v long")
    full = {tuple(r) for r in peers.pool_over_peers(catalog, facts, ["key"], ["v"], as_of=AS_OF).collect()}
    focal = spark.createDataFrame([(1003,), (1010,), (1010,), (99999,)], "focal_id long")
    part = {tuple(r) for r in peers.pool_over_peers(catalog, facts, ["key"], ["v"], focal, as_of=AS_OF).collect()}
    assert part == {r for r in full if r[0] in (1003, 1010)}


def test_peer_counts_and_min_band_match_pairs(spark):
    rows = random_catalog(11, 80)
    catalog = catalog_frame(spark, rows)
    counts = {r.focal_id: (r.peers, r.min_peer_price, r.max_peer_price)
              for r in peers.peer_counts(catalog, as_of=AS_OF).collect()}
    prices = {r[0]: r[7] for r in rows}
    by_focal = defaultdict(list)
    for f, e in pairs_by_rule(rows):
        by_focal[f].append(prices[e])
    for r in rows:
        ps = by_focal.get(r[0], [])
        assert counts[r[0]] == (len(ps), min(ps) if ps else None, max(ps) if ps else None)
    bands = {r.event_id: (r.band, r.peers_at_band) for r in peers.min_band_for_peers(catalog, as_of=AS_OF).collect()}
    from decimal import Decimal
    band_list = [Decimal(5 * i) / 100 for i in range(1, 21)]
    per_band = {b: Counter(f for f, _ in pairs_by_rule(rows, str(b))) for b in band_list}
    for r in rows:
        sizes = [(b, per_band[b][r[0]]) for b in band_list]
        hit = next(((b, n) for b, n in sizes if n >= 5), None)
        want = (hit[0], hit[1]) if hit else (None, sizes[-1][1])
        got = bands[r[0]]
        assert (got[0], got[1]) == want


def test_fixed_peer_list_replaces_rules(spark):
    rows = [catalog_row(1), catalog_row(2, subcategory="Otro"), catalog_row(3, paid=0)]
    got = {(r.focal_id, r.event_id) for r in
           peers.resolve_peers(catalog_frame(spark, rows), peer_ids=[1, 3, 3, 404]).collect()}
    assert got == {(f, e) for f in (1, 2, 3) for e in (1, 3)}


@pytest.mark.parametrize("seed", [21, 22, 23])
def test_peer_groups_match_union_find(spark, seed):
    rows = random_catalog(seed, 70)
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs_by_rule(rows):
        parent[find(a)] = find(b)
    members = defaultdict(list)
    for r in rows:
        members[find(r[0])].append(r[0])
    want = {e: (min(ms), len(ms)) for ms in members.values() for e in ms}
    got = {r.event_id: (r.group_id, r.group_size)
           for r in graph.peer_groups_connected(catalog_frame(spark, rows), as_of=AS_OF).collect()}
    assert got == want


def test_similar_events_plan_avoids_block_nested_loops(spark):
    rows = random_catalog(3)
    plan = peers.similar_events(catalog_frame(spark, rows), as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_report_for_listed_focal_events_equals_the_full_run(spark, scratch_dir):
    import os

    from sample_folders import data_dir

    from ticketlens.plans import reports
    from ticketlens.sources import load_tables

    t = load_tables(spark, data_dir("sf0.001"))
    ids = [r.event_id for r in t.event_catalog.orderBy("event_id").limit(3).collect()]
    part = reports.sales_peer_report(t, os.path.join(scratch_dir, "part"), focal=ids, as_of=AS_OF)
    full = reports.sales_peer_report(t, os.path.join(scratch_dir, "full"), as_of=AS_OF)
    assert {tuple(r) for r in part.collect()} == {tuple(r) for r in full.collect() if r.focal_id in ids}


def test_band_sensitivity_matches_pairs(spark):
    from decimal import Decimal

    rows = random_catalog(31, 60)
    got = {(r.subcategory, r.band): (r.events, r.events_with_peers, r.mean_peers)
           for r in peers.price_band_sensitivity(catalog_frame(spark, rows), as_of=AS_OF).collect()}
    subs = defaultdict(list)
    for r in rows:
        subs[r[2]].append(r[0])
    for i in range(1, 11):
        band = Decimal(5 * i) / 100
        counts = Counter(f for f, _ in pairs_by_rule(rows, str(band)))
        for sub, ids in subs.items():
            n = [counts[e] for e in ids]
            events, with_peers, mean = got[(sub, band)]
            assert (events, with_peers) == (len(ids), sum(1 for c in n if c > 0))
            assert abs(mean - sum(n) / len(ids)) < 1e-12
