"""Stored tables rebuilt from raw records: page hits, purchases and ticket lines.

Each function writes its tables under ``out_dir`` and returns its summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators import peers, takings, visits
from ticketlens.sources import Tables


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def funnel_tables(tables: Tables, out_dir: str) -> DataFrame:
    """Write funnel_pageviews, funnel_by_medium and funnel_by_source_medium; returns views per page and source."""
    traffic = _write(visits.funnel_traffic(visits.visit_pages(tables.page_hits)), f"{out_dir}/traffic.parquet")
    for name, keys in [("funnel_pageviews", []), ("funnel_by_medium", ["medium"]),
                       ("funnel_by_source_medium", ["source_medium"])]:
        views = traffic.groupBy("subdomain", "page_path", *keys).agg(F.sum("pageviews").alias("pageviews"))
        _write(views, f"{out_dir}/{name}.parquet")
    return traffic


def catalog_totals(tables: Tables, out_dir: str) -> DataFrame:
    """Write event_catalog with totals from actual sales, and the ticket lines of no purchase; returns the totals."""
    catalog, lines = tables.event_catalog, tables.booking_items
    bought = _write(takings.purchases(tables.bookings, catalog), f"{out_dir}/purchases.parquet")
    totals = _write(takings.rebuilt_totals(catalog, bought, lines), f"{out_dir}/totals.parquet")
    _write(takings.with_totals(catalog, totals), f"{out_dir}/event_catalog.parquet")
    _write(takings.unmatched_lines(lines, bought), f"{out_dir}/unmatched_lines.parquet")
    return totals


def revenue_report(tables: Tables, out_dir: str, focal=None, band=peers.DEFAULT_BAND, peer_ids=None,
                   as_of=None) -> DataFrame:
    """Write tickets and revenue per event and day; returns each focal event's beside its comparable events'."""
    catalog = tables.event_catalog
    bought = takings.purchases(tables.bookings, catalog)
    daily = _write(takings.daily_takings(bought, tables.booking_items, catalog), f"{out_dir}/daily_takings.parquet")
    return takings.compare_takings(daily, catalog, peers.as_focal(tables.spark, focal), band, as_of, peer_ids)
