"""Ready-to-run jobs: each reads the tables under one folder and returns a DataFrame.

Every function here takes ``(spark, base)`` where ``base`` holds the input
tables as ``<name>.parquet``, and runs with the dashboard's standard settings:
every catalog event is focal, the peer band is 10%, peers must have ended
before 2025-01-01 00:00 UTC, days are counted in America/Mexico_City and the
sales window is 180 days. The operators they call take all of these as
parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticketlens import schemas
from ticketlens.plans import rebuilds, reports
from ticketlens.operators import (
    acceptance, audience, clashes, cleaning, curves, demand, editions, funnels, graph, headers, payments, peers, quality,
    rollups, sales, segments, sketches, takings, visits)
from ticketlens.session import new_run_dir
from ticketlens.sources import load_tables, read_stream
from ticketlens.streaming import bookings as bookings_streams
from ticketlens.streaming import checkouts, counts

AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
BAND = 0.1
# A sample configured peer list, as an organiser would set it.
FIXED_PEER_IDS = [100007, 100011, 100011, 100013, 99]


def similar_events(spark: SparkSession, base: str) -> DataFrame:
    """Every (event, comparable finished event) pair with the peer's descriptive columns."""
    t = load_tables(spark, base)
    return peers.similar_events(t.event_catalog, band=BAND, as_of=AS_OF)


def sales_curve_per_event(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per event per local day since sales opened, days 0 to 180."""
    t = load_tables(spark, base)
    return sales.sales_curve_per_event(t.bookings, t.event_catalog)


def compare_sales_curve(spark: SparkSession, base: str) -> DataFrame:
    """Each event's daily sales curve beside the pooled curve of its comparable events."""
    t = load_tables(spark, base)
    return sales.compare_sales_curve(t.bookings, t.event_catalog, band=BAND, as_of=AS_OF)


def bookings_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per event per local weekday of payment, with Spanish weekday labels."""
    t = load_tables(spark, base)
    return payments.bookings_by_weekday(t.bookings, t.event_catalog)


def compare_weekday_share(spark: SparkSession, base: str) -> DataFrame:
    """Weekday purchase shares of each event and of its pooled comparable events."""
    t = load_tables(spark, base)
    return payments.compare_weekday_share(t.bookings, t.event_catalog, band=BAND, as_of=AS_OF)


def bookings_by_payment_method(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per event per payment group, with Spanish labels."""
    t = load_tables(spark, base)
    return payments.bookings_by_payment_method(t.bookings, t.event_catalog)


def compare_payment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Payment-group counts of each event and its pooled peers, with legend labels and rank."""
    t = load_tables(spark, base)
    return payments.compare_payment_counts(t.bookings, t.event_catalog, band=BAND, as_of=AS_OF)


def compare_payment_share(spark: SparkSession, base: str) -> DataFrame:
    """Payment-group shares of each event and of its pooled peers."""
    return payments.compare_payment_share(compare_payment_counts(spark, base))


def payment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per event and cohort: total payments, most used method and number of methods."""
    return payments.payment_summary(compare_payment_counts(spark, base))


def payment_mix_by_subcategory(spark: SparkSession, base: str) -> DataFrame:
    """Payment-group mix pooled per subcategory, as counts and shares."""
    t = load_tables(spark, base)
    return payments.payment_mix_by_subcategory(t.bookings, t.event_catalog)


def sales_curve_by_subcategory(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark daily sales curve per subcategory, pooled over its events."""
    t = load_tables(spark, base)
    return sales.sales_curve_by_subcategory(t.bookings, t.event_catalog)


def cumulative_curve_gap(spark: SparkSession, base: str) -> DataFrame:
    """Per event and day, cumulative share of window sales of the event versus its peers."""
    return sales.cumulative_curve_gap(compare_sales_curve(spark, base))


def event_sales_days_to_half(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the days after opening at which it reached half and nine tenths of its sales."""
    return sales.event_sales_days_to_half(sales_curve_per_event(spark, base))


def on_sale_pace_vs_peers(spark: SparkSession, base: str) -> DataFrame:
    """For events on sale at the cut-off, sales so far against their peers' sales by the same day."""
    t = load_tables(spark, base)
    return sales.on_sale_pace_vs_peers(t.bookings, t.event_catalog, as_of=AS_OF, band=BAND)


def peer_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per event, how many comparable events it has and their price range."""
    t = load_tables(spark, base)
    return peers.peer_counts(t.event_catalog, band=BAND, as_of=AS_OF)


def min_band_for_peers(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the narrowest price band (5% steps) giving at least five comparable events."""
    t = load_tables(spark, base)
    return peers.min_band_for_peers(t.event_catalog, as_of=AS_OF)


def events_by_ids(spark: SparkSession, base: str) -> DataFrame:
    """Descriptive columns of the configured list of event ids."""
    t = load_tables(spark, base)
    return peers.events_by_ids(t.event_catalog, FIXED_PEER_IDS)


def resolve_peers_fixed_list(spark: SparkSession, base: str) -> DataFrame:
    """The configured peer list as every event's peers, replacing the matching rules."""
    t = load_tables(spark, base)
    return peers.resolve_peers(t.event_catalog, peer_ids=FIXED_PEER_IDS)


def funnel_pages(spark: SparkSession, base: str) -> DataFrame:
    """Purchase-flow pages of each site's traffic with their funnel stage."""
    t = load_tables(spark, base)
    return funnels.funnel_pages(t.funnel_pageviews).select("subdomain", "page_path", "stage", "stage_no", "pageviews")


def funnel_overall(spark: SparkSession, base: str) -> DataFrame:
    """Pageviews at the four funnel stages of each event's site, zero where absent."""
    t = load_tables(spark, base)
    return funnels.funnel_overall(t.funnel_pageviews, t.event_catalog)


def funnel_by_medium(spark: SparkSession, base: str) -> DataFrame:
    """Purchase-flow pageviews per event by stage and relabelled traffic medium."""
    t = load_tables(spark, base)
    return funnels.funnel_by_medium(t.funnel_by_medium, t.event_catalog)


def funnel_by_source_medium(spark: SparkSession, base: str) -> DataFrame:
    """Purchase-flow pageviews per event by stage and traffic source/medium."""
    t = load_tables(spark, base)
    return funnels.funnel_by_source_medium(t.funnel_by_source_medium, t.event_catalog)


def funnel_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Visitors, sales and conversion of each event's overall funnel."""
    return funnels.funnel_kpis(funnel_overall(spark, base))


def funnel_kpis_by_medium(spark: SparkSession, base: str) -> DataFrame:
    """Visitors, sales and conversion per event and traffic medium."""
    return funnels.funnel_kpis_by_segment(funnel_by_medium(spark, base), "medium")


def funnel_kpis_by_source_medium(spark: SparkSession, base: str) -> DataFrame:
    """Visitors, sales and conversion per event and traffic source/medium."""
    return funnels.funnel_kpis_by_segment(funnel_by_source_medium(spark, base), "source_medium")


def funnel_dropoff(spark: SparkSession, base: str) -> DataFrame:
    """Funnel chart series per event: stage counts and losses from the previous stage."""
    return funnels.funnel_dropoff(funnel_overall(spark, base))


def stage_reach(spark: SparkSession, base: str) -> DataFrame:
    """Each funnel stage's pageviews as a percentage of landing views, per event."""
    return funnels.stage_reach(funnel_overall(spark, base))


def medium_conversion_overall(spark: SparkSession, base: str) -> DataFrame:
    """Landing views, purchase views and conversion per medium across all sites."""
    t = load_tables(spark, base)
    return funnels.medium_conversion_overall(t.funnel_by_medium)


def subdomain_traffic_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Traffic no event claims, and events whose site has no purchase-flow traffic."""
    t = load_tables(spark, base)
    return funnels.subdomain_traffic_orphans(t.funnel_pageviews, t.event_catalog)


def conversion_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Per subcategory, the ten events with the best funnel conversion among those with real traffic."""
    t = load_tables(spark, base)
    return funnels.conversion_leaderboard(funnel_kpis(spark, base), t.event_catalog)


def top_segments(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the top five media and source/media by landing views."""
    t = load_tables(spark, base)
    return segments.top_segments(t.funnel_by_medium, t.funnel_by_source_medium, t.event_catalog)


def top_segment_funnels(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the four-stage funnel of each of its top five source/media."""
    t = load_tables(spark, base)
    return segments.top_segment_funnels(t.funnel_by_source_medium, t.event_catalog, "source_medium")


def medium_funnel_panel(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the overall funnel followed by the funnels of its top five media."""
    t = load_tables(spark, base)
    return segments.medium_funnel_panel(t.funnel_pageviews, t.funnel_by_medium, t.event_catalog)


def funnel_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the source/medium by stage matrix of mean pageviews."""
    t = load_tables(spark, base)
    return segments.funnel_pivot(t.funnel_by_source_medium, t.event_catalog)


def funnel_conversion_table(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the source/medium conversion table as text cells in long form."""
    return segments.funnel_conversion_table(funnel_pivot(spark, base))


def purchases_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Per event, purchases attributed to each source/medium."""
    return segments.purchases_by_segment(funnel_pivot(spark, base))


def top_sources_with_others(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the five source/media with most purchases plus one row for all others."""
    t = load_tables(spark, base)
    return segments.top_sources_with_others(t.funnel_by_source_medium, t.event_catalog)


def audience_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Buyer age-bracket rows of every catalog event, with the bracket's order."""
    t = load_tables(spark, base)
    return audience.audience_by_age(t.audience_age, t.event_catalog)


def audience_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Buyer gender rows of every catalog event, with Spanish labels."""
    t = load_tables(spark, base)
    return audience.audience_by_gender(t.audience_gender, t.event_catalog)


def audience_by_gender_age(spark: SparkSession, base: str) -> DataFrame:
    """Buyer gender-by-age rows of every catalog event, with Spanish gender labels."""
    t = load_tables(spark, base)
    return audience.audience_by_gender_age(t.audience_gender_age, t.event_catalog)


def bookings_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Per event, buyer cities ranked by bookings, without unknown cities."""
    t = load_tables(spark, base)
    return audience.bookings_by_city(t.audience_city, t.event_catalog)


def geocode_cities(spark: SparkSession, base: str) -> DataFrame:
    """Every audience city row with coordinates from the gazetteer."""
    t = load_tables(spark, base)
    return audience.geocode_cities(t.audience_city, t.city_gazetteer)


def city_reach_map(spark: SparkSession, base: str) -> DataFrame:
    """Total buyers and events per city across the catalog, with coordinates."""
    t = load_tables(spark, base)
    return audience.city_reach_map(t.audience_city, t.city_gazetteer)


def audience_age_vs_peers(spark: SparkSession, base: str) -> DataFrame:
    """Each event's buyer age mix beside the pooled mix of its comparable events."""
    t = load_tables(spark, base)
    return audience.audience_vs_peers(t.audience_age, t.event_catalog, "age_bracket", band=BAND, as_of=AS_OF)


def audience_gender_vs_peers(spark: SparkSession, base: str) -> DataFrame:
    """Each event's buyer gender mix beside the pooled mix of its comparable events."""
    t = load_tables(spark, base)
    return audience.audience_vs_peers(t.audience_gender, t.event_catalog, "gender", band=BAND, as_of=AS_OF,
                                      labels=audience.GENDER_LABELS)


def event_header(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the dashboard header: identity, local start and stored totals with labels."""
    t = load_tables(spark, base)
    return headers.event_header(t.event_catalog)


def demo_masked_header(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the header with identity masked and totals kept, for demos."""
    return headers.mask_event_header(event_header(spark, base))


def bookings_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per event id in bookings, counts of the row defects that change reported numbers."""
    t = load_tables(spark, base)
    path = f"{new_run_dir(spark, 'bookings-quality')}/report"
    quality.bookings_quality_report(t.bookings, t.event_catalog).write.parquet(path)
    return spark.read.parquet(path)


def catalog_totals_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the stored completed-bookings counter against the booking rows present."""
    t = load_tables(spark, base)
    return quality.catalog_totals_reconciliation(t.bookings, t.event_catalog)


def approx_distinct_booking_ids(spark: SparkSession, base: str) -> DataFrame:
    """Per event, booking rows and an estimate of distinct booking ids."""
    t = load_tables(spark, base)
    return sketches.approx_distinct_booking_ids(t.bookings)


def approx_purchase_day_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the median and 90th percentile of its purchases' sales day."""
    return sketches.purchase_day_quantiles(sales_curve_per_event(spark, base))


def approx_top_events_by_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Events holding at least 1% of all booking rows, with counts and shares."""
    t = load_tables(spark, base)
    return sketches.top_events_by_bookings(t.bookings)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bookings_ingest_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Stream the booking files into a fresh table partitioned by local payment date."""
    run = new_run_dir(spark, "bookings-ingest")
    stream = bookings_streams.bookings_stream(spark, base)
    _finish(bookings_streams.ingest_bookings(stream, f"{run}/table", f"{run}/checkpoint"))
    schema = T.StructType(list(schemas.BOOKINGS.fields) + [T.StructField("paid_date_local", T.DateType())])
    return spark.read.schema(schema).parquet(f"{run}/table")


def stream_dedup_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Stream the booking files, delivering each distinct whole row once."""
    run = new_run_dir(spark, "bookings-dedup")
    stream = bookings_streams.bookings_stream(spark, base)
    _finish(bookings_streams.dedup_bookings(stream, f"{run}/table", f"{run}/checkpoint"))
    return spark.read.schema(schemas.BOOKINGS).parquet(f"{run}/table")


def stream_sales_curve(spark: SparkSession, base: str) -> DataFrame:
    """Stream the booking files into a continuously updated daily sales curve table."""
    t = load_tables(spark, base)
    run = new_run_dir(spark, "sales-curve-stream")
    stream = bookings_streams.bookings_stream(spark, base)
    agg = bookings_streams.sales_curve_counts(t.event_catalog)
    keys = ["event_id", "days_on_sale"]
    _finish(bookings_streams.stream_partial_counts(stream, f"{run}/parts", f"{run}/checkpoint", agg))
    return bookings_streams.read_counts(spark, f"{run}/parts", keys, "purchases")


def stream_payment_mix(spark: SparkSession, base: str) -> DataFrame:
    """Stream the booking files into continuously updated payment-group counts."""
    t = load_tables(spark, base)
    run = new_run_dir(spark, "payment-mix-stream")
    stream = bookings_streams.bookings_stream(spark, base)
    agg = bookings_streams.payment_mix_counts(t.event_catalog)
    keys = ["event_id", "payment_code"]
    _finish(bookings_streams.stream_partial_counts(stream, f"{run}/parts", f"{run}/checkpoint", agg))
    counts = bookings_streams.read_counts(spark, f"{run}/parts", keys, "purchases")
    return bookings_streams.with_payment_labels(counts)


def stream_hourly_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Stream the booking files into per-event counts per local hour."""
    run = new_run_dir(spark, "hourly-bookings-stream")
    stream = bookings_streams.bookings_stream(spark, base)
    agg = bookings_streams.hourly_counts()
    keys = ["event_id", "window_start"]
    _finish(bookings_streams.stream_partial_counts(stream, f"{run}/parts", f"{run}/checkpoint", agg))
    return bookings_streams.read_counts(spark, f"{run}/parts", keys, "bookings")


def sales_peer_report(spark: SparkSession, base: str) -> DataFrame:
    """The sales page for every catalog event, detail tables written under a fresh run folder."""
    return reports.sales_peer_report(load_tables(spark, base), new_run_dir(spark, "sales-peer-report"),
                                     band=BAND, as_of=AS_OF)


def medium_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """The funnel-by-medium page for every event, tables written under a fresh run folder."""
    return reports.medium_funnel_report(load_tables(spark, base), new_run_dir(spark, "medium-funnel-report"))


def source_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """The traffic-sources page for every event, tables written under a fresh run folder."""
    return reports.source_funnel_report(load_tables(spark, base), new_run_dir(spark, "source-funnel-report"))


def audience_report(spark: SparkSession, base: str) -> DataFrame:
    """The audience page for every event, tables written under a fresh run folder."""
    return reports.audience_report(load_tables(spark, base), new_run_dir(spark, "audience-report"))


def peer_groups_connected(spark: SparkSession, base: str) -> DataFrame:
    """Groups of events connected by peer links, with each group's smallest id and size."""
    t = load_tables(spark, base)
    return graph.peer_groups_connected(t.event_catalog, band=BAND, as_of=AS_OF)


def nearest_curve_peers(spark: SparkSession, base: str) -> DataFrame:
    """Per finished event, the five same-subcategory events with the closest curve shape."""
    t = load_tables(spark, base)
    return curves.nearest_curve_peers(sales.sales_curve_per_event(t.bookings, t.event_catalog), t.event_catalog,
                                      as_of=AS_OF)


def event_curve_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Finished events clustered by the shape of their cumulative sales curves."""
    t = load_tables(spark, base)
    return curves.event_curve_clusters(sales.sales_curve_per_event(t.bookings, t.event_catalog), t.event_catalog,
                                       as_of=AS_OF)


def final_sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Day-180 purchases forecast for every event on sale at the cut-off."""
    t = load_tables(spark, base)
    return curves.final_sales_forecast(sales.sales_curve_per_event(t.bookings, t.event_catalog), t.event_catalog,
                                       as_of=AS_OF, band=BAND)


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Forecast errors on finished events cut at days 30, 60, 90 and 180."""
    t = load_tables(spark, base)
    return curves.forecast_backtest(sales.sales_curve_per_event(t.bookings, t.event_catalog), t.event_catalog,
                                    as_of=AS_OF, band=BAND)


def price_band_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Per subcategory and band (5% to 50%), events with comparable events and their mean count."""
    t = load_tables(spark, base)
    return peers.price_band_sensitivity(t.event_catalog, as_of=AS_OF)


def presale_demand_range(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the purchases to expect before its sales open, with a range that holds for four events in five."""
    t = load_tables(spark, base)
    return demand.presale_demand_range(sales.sales_curve_per_event(t.bookings, t.event_catalog), t.event_catalog,
                                       as_of=AS_OF)


def date_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Per event, how many others compete for its city's audience within a week of its date."""
    return clashes.date_clashes(load_tables(spark, base).event_catalog)


def monthly_sales_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per local month by subcategory and state, with subtotals and the year before."""
    t = load_tables(spark, base)
    return rollups.monthly_sales_rollup(t.bookings, t.event_catalog)


def bookings_clean_load(spark: SparkSession, base: str) -> DataFrame:
    """Write one row per purchase in its latest version, and unusable rows apart; returns the purchases."""
    t = load_tables(spark, base)
    clean, _ = cleaning.load_clean_bookings(t.bookings, t.event_catalog, f"{new_run_dir(spark, 'clean-bookings')}/rows")
    return clean


def catalog_label_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Write the catalog with one spelling per subcategory; returns each event's comparable events before and after."""
    catalog = load_tables(spark, base).event_catalog
    path = f"{new_run_dir(spark, 'clean-catalog')}/event_catalog.parquet"
    cleaning.clean_labels(catalog).write.parquet(path)
    return cleaning.label_cleanup_report(catalog, spark.read.parquet(path), band=BAND, as_of=AS_OF)


def extract_acceptance_report(spark: SparkSession, base: str) -> DataFrame:
    """Per table of a fresh extract: repeats, gaps, conflicting keys and rows of no known event."""
    return reports.extract_acceptance_report(load_tables(spark, base), new_run_dir(spark, "acceptance"))


def edition_growth(spark: SparkSession, base: str) -> DataFrame:
    """Per event that continues a series, its sales against the previous edition's by the same day."""
    t = load_tables(spark, base)
    return editions.edition_growth(sales.sales_curve_per_event(t.bookings, t.event_catalog), t.event_catalog, as_of=AS_OF)


def on_sale_watch_report(spark: SparkSession, base: str) -> DataFrame:
    """Events on sale, slowest sellers first, against matched peers and against the configured list."""
    return reports.on_sale_watch_report(load_tables(spark, base), new_run_dir(spark, "on-sale-watch"), FIXED_PEER_IDS,
                                        band=BAND, as_of=AS_OF)


def source_dropoff_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per event, where visitors from each of its top five source/media leave the purchase funnel."""
    return funnels.with_dropoff_and_reach(top_segment_funnels(spark, base), ["focal_id", "rank"]).select(
        "focal_id", "rank", "segment", "stage", "stage_no", "pageviews", "dropoff", "reach_pct")


def funnel_vs_peers(spark: SparkSession, base: str) -> DataFrame:
    """Each event's purchase funnel beside the summed funnel of its comparable events."""
    t = load_tables(spark, base)
    return funnels.funnel_vs_peers(t.funnel_pageviews, t.event_catalog, band=BAND, as_of=AS_OF)


def funnel_tables_build(spark: SparkSession, base: str) -> DataFrame:
    """Write the three funnel tables from raw page hits; returns page views by the source of their visit."""
    return rebuilds.funnel_tables(load_tables(spark, base), new_run_dir(spark, "funnel-tables"))


def source_attribution_report(spark: SparkSession, base: str) -> DataFrame:
    """Per site and traffic source, the purchases that it opened, closed or took part in."""
    return visits.source_attribution(visits.visit_pages(load_tables(spark, base).page_hits))


def funnel_by_sales_week(spark: SparkSession, base: str) -> DataFrame:
    """Per event and week since sales opened, the people who reached each purchase stage."""
    t = load_tables(spark, base)
    return visits.funnel_by_sales_week(t.page_hits, t.event_catalog)


def busiest_ten_minutes(spark: SparkSession, base: str) -> DataFrame:
    """The most purchases within any ten minutes, per event and for the whole platform."""
    t = load_tables(spark, base)
    return takings.busiest_span(takings.purchases(t.bookings, t.event_catalog))


def catalog_totals_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Write the catalog with totals and prices from actual sales; returns these figures per event."""
    return rebuilds.catalog_totals(load_tables(spark, base), new_run_dir(spark, "catalog-totals"))


def revenue_peer_report(spark: SparkSession, base: str) -> DataFrame:
    """Each event's daily tickets and revenue since opening beside those of its comparable events."""
    return rebuilds.revenue_report(load_tables(spark, base), new_run_dir(spark, "revenue"), band=BAND, as_of=AS_OF)


def stream_abandoned_checkouts(spark: SparkSession, base: str) -> DataFrame:
    """Stream page hits into the list of visitors who left at the payment page."""
    run = new_run_dir(spark, "abandoned-checkouts")
    stream = read_stream(spark, f"{base}/page_hits*.parquet", "page_hits")
    _finish(bookings_streams.stream_partial_counts(stream, f"{run}/steps", f"{run}/checkpoint", checkouts.latest_steps()))
    return checkouts.abandoned_checkouts(counts.read_batches(spark, f"{run}/steps", checkouts.STEPS_SCHEMA))
