"""Dashboard pages as batch jobs.

Each report reads the input tables with their declared schemas, writes its
detail tables under ``out_dir`` and returns its headline table read back from
what it wrote, so the headline is computed from the written tables rather than
by re-running their plans. ``focal`` (a DataFrame with ``focal_id``, or a
list of event ids) limits the run to some events; by default every catalog
event is focal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens import schemas
from ticketlens.functions.labels import OWN_COHORT, PEER_COHORT
from ticketlens.functions.stages import DEFAULT_HOST
from ticketlens.functions.timefns import LOCAL_TZ
from ticketlens.operators import acceptance, audience, funnels, headers, payments, peers, sales, segments
from ticketlens.sources import Tables


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def sales_peer_report(tables: Tables, out_dir: str, focal: DataFrame | None = None, band=peers.DEFAULT_BAND,
                      peer_ids=None, as_of=None, tz: str = LOCAL_TZ, horizon: int = sales.HORIZON) -> DataFrame:
    """Sales page: per (focal event, cohort) events, curve purchases, weekday bookings and payment summary.

    Writes: peers, event_header, sales_curve, weekday_share, payment_share.
    A cohort without events has no row; a cohort without kept payments gets
    0 payments, no top method and 0 methods.
    """
    catalog, bookings = tables.event_catalog, tables.bookings
    focal = peers.as_focal(tables.spark, focal)
    members = _write(peers.resolve_peers(catalog, focal, peer_ids, band, as_of), f"{out_dir}/peers")
    _write(headers.event_header(catalog, focal, tz), f"{out_dir}/event_header")
    # One scan of bookings yields the curve, weekday and payment facts.
    per_event_curve, per_event_weekday, per_event_mix = payments.booking_facts(bookings, catalog, tz, horizon)
    curve = sales.compare_sales_curve(bookings, catalog, focal, band, as_of, tz, horizon, peer_ids,
                                      curve=per_event_curve)
    curve = _write(curve, f"{out_dir}/sales_curve")
    weekday = _write(payments.compare_weekday_share(bookings, catalog, focal, band, as_of, tz, peer_ids,
                                                    weekdays=per_event_weekday),
                     f"{out_dir}/weekday_share")
    counts = payments.compare_payment_counts(bookings, catalog, focal, band, as_of, peer_ids, mix=per_event_mix)
    share = _write(payments.compare_payment_share(counts), f"{out_dir}/payment_share")

    own = peers.focal_events(catalog, focal).select(
        F.col("event_id").alias("focal_id"), F.lit(OWN_COHORT).alias("cohort"), F.lit(1).cast("long").alias("events"))
    peer_n = members.groupBy("focal_id").agg(F.count(F.lit(1)).alias("events")).select(
        "focal_id", F.lit(PEER_COHORT).alias("cohort"), "events")
    cohorts = own.unionByName(peer_n)
    curve_sum = curve.groupBy("focal_id", "cohort").agg(F.sum("purchases").alias("curve_purchases"))
    weekday_sum = weekday.groupBy("focal_id", "cohort").agg(F.sum("total_bookings").alias("weekday_bookings"))
    summary = payments.payment_summary(share)
    out = (cohorts.join(curve_sum, ["focal_id", "cohort"], "left")
           .join(weekday_sum, ["focal_id", "cohort"], "left")
           .join(summary, ["focal_id", "cohort"], "left"))
    return out.select(
        "focal_id", "cohort", "events",
        F.coalesce("curve_purchases", F.lit(0)).cast("long").alias("curve_purchases"),
        F.coalesce("weekday_bookings", F.lit(0)).cast("long").alias("weekday_bookings"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        "top_method", "top_method_purchases",
        F.coalesce("methods", F.lit(0)).cast("long").alias("methods"))


def medium_funnel_report(tables: Tables, out_dir: str, focal: DataFrame | None = None, host: str = DEFAULT_HOST,
                         k: int = 5) -> DataFrame:
    """Funnel-by-medium page: overall and top media funnels with drop-off and reach.

    Writes: kpis (visitors, sales, conversion per focal event and segment) and
    panel (the returned rows).
    """
    focal = peers.as_focal(tables.spark, focal)
    panel = segments.medium_funnel_panel(tables.funnel_pageviews, tables.funnel_by_medium, tables.event_catalog,
                                         focal, host, k)
    detailed = funnels.with_dropoff_and_reach(panel, ["focal_id", "rank"]).select(
        "focal_id", "rank", "segment", "stage", "stage_no", "pageviews", "dropoff", "reach_pct")
    written = _write(detailed, f"{out_dir}/panel")
    _write(funnels.kpis(written, ["focal_id", "rank", "segment"]), f"{out_dir}/kpis")
    return written


def source_funnel_report(tables: Tables, out_dir: str, focal: DataFrame | None = None, host: str = DEFAULT_HOST,
                         k: int = 5, n: int = 5) -> DataFrame:
    """Traffic-sources page: pie rows of purchases by top source/medium plus others.

    Writes: segment_funnels, segment_kpis, conversion_table, pie (returned).
    """
    catalog, traffic = tables.event_catalog, tables.funnel_by_source_medium
    focal = peers.as_focal(tables.spark, focal)
    funnel_rows = _write(segments.top_segment_funnels(traffic, catalog, "source_medium", focal, host, k),
                         f"{out_dir}/segment_funnels")
    _write(funnels.with_dropoff_and_reach(funnel_rows, ["focal_id", "rank"]), f"{out_dir}/segment_dropoff")
    _write(funnels.kpis(funnel_rows, ["focal_id", "rank", "segment"]), f"{out_dir}/segment_kpis")
    pivot = segments.funnel_pivot(traffic, catalog, focal, host)
    _write(segments.funnel_conversion_table(pivot), f"{out_dir}/conversion_table")
    return _write(segments.top_sources_with_others(traffic, catalog, focal, host, n), f"{out_dir}/pie")


def audience_report(tables: Tables, out_dir: str, focal: DataFrame | None = None) -> DataFrame:
    """Audience page: geocoded buyer cities per event (returned), with age, gender and gender-by-age tables.

    Writes: audience_by_age, audience_by_gender, audience_by_gender_age, cities.
    """
    catalog = tables.event_catalog
    focal = peers.as_focal(tables.spark, focal)
    _write(audience.audience_by_age(tables.audience_age, catalog, focal), f"{out_dir}/audience_by_age")
    _write(audience.audience_by_gender(tables.audience_gender, catalog, focal), f"{out_dir}/audience_by_gender")
    _write(audience.audience_by_gender_age(tables.audience_gender_age, catalog, focal),
           f"{out_dir}/audience_by_gender_age")
    cities = audience.geocode_cities(audience.bookings_by_city(tables.audience_city, catalog, focal),
                                     tables.city_gazetteer)
    return _write(cities.select("event_id", "city", "country", "total_bookings", "rank", "lat", "lon"),
                  f"{out_dir}/cities")


def extract_acceptance_report(tables: Tables, out_dir: str) -> DataFrame:
    """Check every input table against its declared schema and keys; writes and returns one row per table.

    ``tables`` may name a folder, a catalog schema or single tables of either
    kind. A column that is missing or has another type stops the report.
    """
    found = {name: tables.raw(name) for name in schemas.TABLES}
    acceptance.check_schemas(found)
    return _write(acceptance.acceptance_report({name: getattr(tables, name) for name in found}), f"{out_dir}/acceptance")


def on_sale_watch_report(tables: Tables, out_dir: str, peer_ids, band=peers.DEFAULT_BAND, as_of=None) -> DataFrame:
    """Write and return the watch list of events on sale, against matched peers and the list ``peer_ids``."""
    curve = sales.sales_curve_per_event(tables.bookings, tables.event_catalog)
    return _write(sales.on_sale_watch(curve, tables.event_catalog, as_of, peer_ids, band), f"{out_dir}/watch")


# DuckDB statements of the standard reports' returned tables, used as independent oracles in the tests.
SALES_PEER_REPORT_SQL = f"""
with peers as ({sales._PEERS_SQL}),
cur as ({sales.COMPARE_SALES_CURVE_SQL}),
wd as ({payments.COMPARE_WEEKDAY_SHARE_SQL}),
ps as ({payments.PAYMENT_SUMMARY_SQL}),
cohorts as (
  select event_id as focal_id, 'Este evento' as cohort, cast(1 as bigint) as events from event_catalog
  union all
  select focal_id, 'Similares', cast(count(*) as bigint) from peers group by focal_id
),
cs as (select focal_id, cohort, sum(purchases) as s from cur group by all),
ws as (select focal_id, cohort, sum(total_bookings) as s from wd group by all)
select c.focal_id, c.cohort, c.events,
  cast(coalesce(cs.s, 0) as bigint) as curve_purchases,
  cast(coalesce(ws.s, 0) as bigint) as weekday_bookings,
  cast(coalesce(ps.payments, 0) as bigint) as payments,
  ps.top_method, ps.top_method_purchases,
  cast(coalesce(ps.methods, 0) as bigint) as methods
from cohorts c
left join cs on cs.focal_id = c.focal_id and cs.cohort = c.cohort
left join ws on ws.focal_id = c.focal_id and ws.cohort = c.cohort
left join ps on ps.focal_id = c.focal_id and ps.cohort = c.cohort
"""

MEDIUM_FUNNEL_REPORT_SQL = f"""
with p as ({segments.MEDIUM_FUNNEL_PANEL_SQL}),
q as (
  select *, lag(pageviews) over (partition by focal_id, rank order by stage_no) as prev,
         max(pageviews) filter (where stage_no = 1) over (partition by focal_id, rank) as inicio
  from p
)
select focal_id, rank, segment, stage, stage_no, pageviews,
  cast(prev - pageviews as bigint) as dropoff,
  case when inicio = 0 then null else cast(printf('%.1f', 100 * pageviews / inicio) as double) end as reach_pct
from q
"""

SOURCE_FUNNEL_REPORT_SQL = segments.TOP_SOURCES_WITH_OTHERS_SQL

AUDIENCE_REPORT_SQL = f"""
select b.event_id, b.city, b.country, b.total_bookings, b.rank, g.lat, g.lon
from ({audience.BOOKINGS_BY_CITY_SQL}) b
left join (select distinct city, country, lat, lon from city_gazetteer) g on g.city = b.city and g.country = b.country
"""

SOURCE_DROPOFF_REACH_SQL = f"""
with p as ({segments.TOP_SEGMENT_FUNNELS_SQL}),
q as (
  select *, lag(pageviews) over (partition by focal_id, rank order by stage_no) as prev,
         max(pageviews) filter (where stage_no = 1) over (partition by focal_id, rank) as inicio
  from p
)
select focal_id, rank, segment, stage, stage_no, pageviews, cast(prev - pageviews as bigint) as dropoff,
       case when inicio = 0 then null else cast(printf('%.1f', 100 * pageviews / inicio) as double) end as reach_pct
from q
"""

EXTRACT_ACCEPTANCE_REPORT_SQL = acceptance.EXTRACT_ACCEPTANCE_REPORT_SQL

# The forecast is an estimate, so the statement leaves it out.
ON_SALE_WATCH_REPORT_SQL = f"""
with curve as ({sales.SALES_CURVE_PER_EVENT_SQL}), pace as ({sales.ON_SALE_PACE_VS_PEERS_SQL}),
listed as ({peers.EVENTS_BY_IDS_SQL}),
sets as (
  select *, 'matched' as peer_set from pace
  union all
  select focal_id, day_now, own_purchases, (select count(*) from listed),
         coalesce((select sum(purchases) from curve c join listed l on c.event_id = l.event_id where c.days_on_sale <= day_now), 0),
         'configured'
  from pace
),
rated as (select *, case when peer_purchases > 0 then own_purchases * peers / peer_purchases end as pace_ratio from sets)
select focal_id, peer_set, day_now, own_purchases, cast(peers as bigint) as peers,
       cast(peer_purchases as bigint) as peer_purchases, pace_ratio,
       cast(row_number() over (partition by peer_set order by pace_ratio nulls last, focal_id) as integer) as rank
from rated
"""
