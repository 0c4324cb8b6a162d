"""Buyer audience: age, gender and city breakdowns, geocoding and peer comparisons.

Audience tables arrive aggregated per event. Rows are passed through one for
one (extra columns included) unless a function says it sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.labels import GENDER_LABELS, relabel
from ticketlens.operators.payments import with_share
from ticketlens.operators.peers import DEFAULT_BAND, focal_events
from ticketlens.operators.sales import cohort_compare, own_facts, pooled_peer_facts
from ticketlens.session import materialize

UNKNOWN_CITY = "(not set)"


def _of_focal(df: DataFrame, catalog: DataFrame, focal: DataFrame | None) -> DataFrame:
    return df.join(focal_events(catalog, focal).select("event_id"), "event_id", "left_semi")


def audience_by_age(audience_age: DataFrame, catalog: DataFrame, focal: DataFrame | None = None) -> DataFrame:
    """Age-bracket rows of the focal events with ``bracket_order``.

    bracket_order is the position of the row's bracket among the event's
    distinct non-null brackets in ascending (binary) order; null brackets get null.
    """
    rows = _of_focal(audience_age, catalog, focal)
    w = Window.partitionBy("event_id").orderBy(F.asc_nulls_last("age_bracket"))
    order = F.when(F.col("age_bracket").isNotNull(), F.dense_rank().over(w)).cast("int")
    return rows.withColumn("bracket_order", order)


def audience_by_gender(audience_gender: DataFrame, catalog: DataFrame, focal: DataFrame | None = None,
                       labels: dict = GENDER_LABELS) -> DataFrame:
    """Gender rows of the focal events, gender relabelled, all columns kept."""
    return _of_focal(audience_gender, catalog, focal).withColumn("gender", relabel(F.col("gender"), labels))


def audience_by_gender_age(audience_gender_age: DataFrame, catalog: DataFrame, focal: DataFrame | None = None,
                           labels: dict = GENDER_LABELS) -> DataFrame:
    """Gender-by-age rows of the focal events, gender relabelled, all columns kept."""
    return _of_focal(audience_gender_age, catalog, focal).withColumn("gender", relabel(F.col("gender"), labels))


def bookings_by_city(audience_city: DataFrame, catalog: DataFrame, focal: DataFrame | None = None) -> DataFrame:
    """City rows of the focal events without unknown cities, ranked by bookings (ties share a rank)."""
    kept = (_of_focal(audience_city, catalog, focal)
            .where(F.col("city").isNotNull() & (F.col("city") != UNKNOWN_CITY)))
    w = Window.partitionBy("event_id").orderBy(F.desc("total_bookings"))
    return kept.withColumn("rank", F.rank().over(w).cast("int"))


def gazetteer_points(gazetteer: DataFrame) -> DataFrame:
    """One coordinate pair per exact (city, country)."""
    return gazetteer.select("city", "country", "lat", "lon").dropDuplicates(["city", "country"])


def geocode_cities(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Attach lat and lon by exact (city, country); a miss keeps its row with null coordinates.

    The gazetteer side is one row per key, so the left join never multiplies
    rows; adaptive execution broadcasts it when its measured size allows.
    """
    return df.join(gazetteer_points(gazetteer), ["city", "country"], "left").select(*df.columns, "lat", "lon")


def city_reach_map(audience_city: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Total buyers and events per (city, country) across all events, with coordinates."""
    kept = audience_city.where(F.col("city").isNotNull() & (F.col("city") != UNKNOWN_CITY))
    per_event = kept.groupBy("city", "country", "event_id").agg(F.sum("total_bookings").alias("total_bookings"))
    totals = per_event.groupBy("city", "country").agg(
        F.sum("total_bookings").alias("total_bookings"), F.count(F.lit(1)).alias("events"))
    return geocode_cities(totals, gazetteer)


def audience_vs_peers(table: DataFrame, catalog: DataFrame, key: str, focal: DataFrame | None = None,
                      band=DEFAULT_BAND, as_of=None, peer_ids=None, labels: dict | None = None) -> DataFrame:
    """Focal event's audience mix beside the pooled mix of its peers, with shares.

    Columns: focal_id, cohort, <key>, total_bookings, share_pct.
    """
    rows = table.join(catalog.select("event_id"), "event_id", "left_semi")
    if labels:
        rows = rows.withColumn(key, relabel(F.col(key), labels))
    facts = materialize(rows.groupBy("event_id", key).agg(F.sum("total_bookings").alias("total_bookings")))
    pooled = pooled_peer_facts(catalog, facts, [key], ["total_bookings"], focal, band, as_of, peer_ids)
    stacked = cohort_compare(own_facts(catalog, facts, focal), pooled, [key], ["total_bookings"])
    return with_share(stacked, "total_bookings", ["focal_id", "cohort"]).select(
        "focal_id", "cohort", key, "total_bookings", "share_pct")


# DuckDB statements of the standard jobs, used as independent oracles in the tests.
AUDIENCE_BY_AGE_SQL = """
select a.*, cast(case when a.age_bracket is null then null
  else dense_rank() over (partition by a.event_id order by a.age_bracket nulls last) end as integer) as bracket_order
from audience_age a where a.event_id in (select event_id from event_catalog)
"""

AUDIENCE_BY_GENDER_SQL = """
select event_id, case gender when 'female' then 'Mujeres' when 'male' then 'Hombres' else gender end as gender, total_bookings
from audience_gender where event_id in (select event_id from event_catalog)
"""

AUDIENCE_BY_GENDER_AGE_SQL = """
select event_id, case gender when 'female' then 'Mujeres' when 'male' then 'Hombres' else gender end as gender,
       age_bracket, total_bookings
from audience_gender_age where event_id in (select event_id from event_catalog)
"""

BOOKINGS_BY_CITY_SQL = """
select event_id, city, country, total_bookings,
       cast(rank() over (partition by event_id order by total_bookings desc) as integer) as rank
from audience_city
where event_id in (select event_id from event_catalog) and city is not null and city <> '(not set)'
"""

GEOCODE_CITIES_SQL = """
select a.event_id, a.city, a.country, a.total_bookings, g.lat, g.lon
from audience_city a left join (select distinct city, country, lat, lon from city_gazetteer) g
  on g.city = a.city and g.country = a.country
"""

CITY_REACH_MAP_SQL = """
select a.city, a.country, cast(sum(a.total_bookings) as bigint) as total_bookings,
       cast(count(distinct a.event_id) as bigint) as events, any_value(g.lat) as lat, any_value(g.lon) as lon
from audience_city a left join (select distinct city, country, lat, lon from city_gazetteer) g
  on g.city = a.city and g.country = a.country
where a.city is not null and a.city <> '(not set)'
group by a.city, a.country
"""

_PEERS_SQL = """
select f.event_id as focal_id, e.event_id
from event_catalog f
join event_catalog e
  on e.subcategory = f.subcategory and e.channel_type = f.channel_type
 and e.average_ticket_price between f.average_ticket_price * 0.9 and f.average_ticket_price * 1.1
 and e.event_id <> f.event_id
where e.tickets_sold_with_cost > 0 and e.ended_at < timestamp '2025-01-01 00:00:00'
"""


def _vs_peers_sql(table: str, key: str, key_expr: str) -> str:
    return f"""
with facts as (
  select event_id, {key_expr} as {key}, sum(total_bookings) as total_bookings
  from {table} where event_id in (select event_id from event_catalog) group by all
), peers as ({_PEERS_SQL}),
stacked as (
  select event_id as focal_id, 'Este evento' as cohort, {key}, cast(total_bookings as bigint) as total_bookings from facts
  union all
  select p.focal_id, 'Similares', f.{key}, cast(sum(f.total_bookings) as bigint)
  from peers p join facts f on f.event_id = p.event_id group by all
)
select *, round_even(100 * (total_bookings / sum(total_bookings) over (partition by focal_id, cohort) * 100), 0) / 100 as share_pct
from stacked
"""


AUDIENCE_AGE_VS_PEERS_SQL = _vs_peers_sql("audience_age", "age_bracket", "age_bracket")
AUDIENCE_GENDER_VS_PEERS_SQL = _vs_peers_sql(
    "audience_gender", "gender", "case gender when 'female' then 'Mujeres' when 'male' then 'Hombres' else gender end")
