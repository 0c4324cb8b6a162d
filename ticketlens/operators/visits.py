"""Visits rebuilt from raw page hits, and what they say about traffic sources and purchase stages.

A visit is a run of one visitor's hits on one site without a pause longer than
30 minutes. Repeated hits count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.stages import DEFAULT_HOST, STAGES, stage_no
from ticketlens.functions.timefns import LOCAL_TZ, local_date
from ticketlens.operators.sales import HORIZON, curve_anchor

PAUSE_MINUTES = 30
DIRECT = "(direct) / (none)"
VISITOR = ["subdomain", "visitor_id"]


def visit_pages(hits: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Page views per visit and page, with the source that brought the visit.

    Columns: subdomain, visitor_id, visit (1, 2, ... per visitor and site),
    source_medium, page_path, pageviews. The source is that of the visit's
    earliest hit that has one, the smallest at the same time. Hits without a
    time are left out.

    Hits are first joined into stretches within each calendar day, then
    stretches into visits. So no task sorts all hits of a visitor that never
    pauses, such as an uptime probe.
    """
    def continues(start: str, last: F.Column) -> F.Column:
        return F.col(start) <= last + F.expr(f"interval {int(pause_minutes)} minutes")

    day = [*VISITOR, "day"]
    rows = (hits.select(*VISITOR, "hit_at", "page_path", "source_medium", F.to_date("hit_at").alias("day"))
            .where("day is not null").repartition(*day).distinct())
    in_day = Window.partitionBy(*day).orderBy("hit_at")
    begins = F.when(continues("hit_at", F.lag("hit_at").over(in_day)), 0).otherwise(1)
    source = F.when(F.col("source_medium").isNotNull(), F.struct("hit_at", "source_medium"))
    # Hits at the same time never begin a stretch of their own, so any order among them gives the same stretches.
    pages = (rows.withColumn("begins", begins)
             .withColumn("stretch", F.sum("begins").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*day, "stretch", "page_path")
             .agg(F.count("*").alias("pageviews"), F.min("hit_at").alias("start"), F.max("hit_at").alias("end"),
                  F.min(source).alias("source")))
    stretches = pages.groupBy(*day, "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("source").alias("source"))
    in_order = Window.partitionBy(*VISITOR).orderBy("start")
    begins = F.when(continues("start", F.lag("end").over(in_order)), 0).otherwise(1)
    visits = (stretches.withColumn("begins", begins)
              .withColumn("visit", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("source", F.min("source").over(Window.partitionBy(*VISITOR, "visit")))
              .select(*day, "stretch", "visit",
                      F.coalesce("source.source_medium", F.lit(DIRECT)).alias("source_medium")))
    return (pages.join(visits, [*day, "stretch"]).groupBy(*VISITOR, "visit", "source_medium", "page_path")
            .agg(F.sum("pageviews").alias("pageviews")))


def funnel_traffic(pages: DataFrame) -> DataFrame:
    """Page views per site, page and source of the visit, from ``visit_pages``.

    Columns: subdomain, page_path, source_medium, medium (what follows the
    last ' / ' of the source), pageviews.
    """
    medium = F.when(F.col("source_medium").contains(" / "), F.substring_index("source_medium", " / ", -1))
    return (pages.groupBy("subdomain", "page_path", "source_medium").agg(F.sum("pageviews").alias("pageviews"))
            .select("subdomain", "page_path", "source_medium",
                    F.coalesce(medium, F.lit("(not set)")).alias("medium"), "pageviews"))


def source_attribution(pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Visits per site and source, and the purchases that the source opened, closed or took part in.

    A purchase is a visit that reaches the last stage; its path is that visit
    and all earlier ones of the visitor. Columns: subdomain, source_medium,
    visits, purchases_first, purchases_last (the latest source that is not a
    direct visit), purchases_any. A source takes part in every purchase from its
    first visit on, so paths are never written out.
    """
    bought = F.max(F.when(stage_no(F.col("subdomain"), F.col("page_path"), host) == len(STAGES), 1).otherwise(0))
    visits = pages.groupBy(*VISITOR, "visit", "source_medium").agg(bought.alias("bought"))
    so_far = Window.partitionBy(*VISITOR).orderBy("visit").rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy(*VISITOR).orderBy(F.desc("visit")).rowsBetween(Window.unboundedPreceding, 0)
    named = F.when(F.col("source_medium") != DIRECT, F.col("source_medium"))
    paths = visits.select(
        *VISITOR, "visit", "source_medium", "bought", F.sum("bought").over(from_here).alias("later"),
        F.coalesce(F.last(named, ignorenulls=True).over(so_far), F.lit(DIRECT)).alias("closing"))
    zero = F.lit(0).cast("long")
    opened = F.when(F.col("visit") == 1, F.col("later")).otherwise(zero)
    credits = F.inline(F.array(
        F.struct("source_medium", F.lit(1).alias("visits"), opened.alias("first"), zero.alias("last"), F.col("later").alias("any")),
        F.struct(F.col("closing").alias("source_medium"), F.lit(0).alias("visits"), zero.alias("first"),
                 F.col("bought").cast("long").alias("last"), zero.alias("any"))))
    per_visitor = paths.select(*VISITOR, credits).groupBy(*VISITOR, "source_medium").agg(
        F.sum("visits").alias("visits"), F.sum("first").alias("first"), F.sum("last").alias("last"), F.max("any").alias("any"))
    return per_visitor.groupBy("subdomain", "source_medium").agg(
        F.sum("visits").alias("visits"), F.sum("first").alias("purchases_first"),
        F.sum("last").alias("purchases_last"), F.sum("any").alias("purchases_any"))


def funnel_by_sales_week(hits: DataFrame, catalog: DataFrame, host: str = DEFAULT_HOST, tz: str = LOCAL_TZ,
                         horizon: int = HORIZON) -> DataFrame:
    """Visitors per event, week since sales opened and purchase stage.

    Columns: event_id, week, inicio, info, checkout, pago, conversion_pct. A
    visitor's hits of one local day and stage are one row before they meet the
    events: the latest of them tells whether any came after sales opened.
    """
    staged = hits.withColumn("stage_no", stage_no(F.col("subdomain"), F.col("page_path"), host)).where("stage_no is not null")
    days = (staged.groupBy(*VISITOR, "stage_no", local_date(F.col("hit_at"), tz).alias("date"))
            .agg(F.max("hit_at").alias("latest")))
    events = curve_anchor(catalog, tz).join(catalog.select("event_id", "subdomain"), "event_id")
    day = F.datediff("date", "anchor_date")
    seen = (days.join(events, "subdomain").where(F.col("latest") > F.col("anchor")).where(day.between(0, horizon))
            .select("event_id", "visitor_id", "stage_no", F.floor(day / 7).cast("int").alias("week")))
    names = [name.lower() for _, name, _ in STAGES]
    reached = seen.groupBy("event_id", "week", "visitor_id").agg(
        *[F.max(F.when(F.col("stage_no") == number, 1).otherwise(0)).alias(name.lower()) for _, name, number in STAGES])
    people = reached.groupBy("event_id", "week").agg(*[F.sum(name).alias(name) for name in names])
    share = F.when(F.col(names[0]) > 0, F.col(names[-1]) / F.col(names[0]) * 100)
    return people.withColumn("conversion_pct", share)


# DuckDB statements of the results over a page_hits table.
_VISITS_SQL = """
with h as (select distinct visitor_id, hit_at, subdomain, page_path, source_medium from page_hits),
marked as (
  select *, case when hit_at <= lag(hit_at) over w + interval 30 minutes then 0 else 1 end as begins
  from h window w as (partition by subdomain, visitor_id order by hit_at)
),
numbered as (
  select *, sum(begins) over (partition by subdomain, visitor_id order by hit_at range unbounded preceding) as visit from marked
),
credited as (
  select * exclude (source_medium), coalesce(first_value(source_medium) over (
    partition by subdomain, visitor_id, visit order by source_medium is null, hit_at, source_medium
    rows between unbounded preceding and unbounded following), '(direct) / (none)') as source_medium
  from numbered
)
"""

FUNNEL_TABLES_BUILD_SQL = _VISITS_SQL + """
select subdomain, page_path, source_medium,
       case when contains(source_medium, ' / ') then string_split(source_medium, ' / ')[-1] else '(not set)' end as medium,
       count(*) as pageviews
from credited group by all
"""

SOURCE_ATTRIBUTION_REPORT_SQL = _VISITS_SQL + """
, v as (
  select subdomain, visitor_id, visit, source_medium,
         bool_or(page_path = subdomain || '.taquilla.example/finish') as bought
  from credited group by all
),
paths as (
  select p.subdomain, p.visitor_id, p.visit, arg_min(e.source_medium, e.visit) as opening,
         coalesce(arg_max(e.source_medium, e.visit) filter (e.source_medium <> '(direct) / (none)'), '(direct) / (none)') as closing,
         list(distinct e.source_medium) as sources
  from v p join v e on p.subdomain = e.subdomain and p.visitor_id = e.visitor_id and e.visit <= p.visit
  where p.bought group by all
)
select subdomain, source_medium, count(*) as visits,
       (select count(*) from paths p where p.subdomain = v.subdomain and opening = v.source_medium) as purchases_first,
       (select count(*) from paths p where p.subdomain = v.subdomain and closing = v.source_medium) as purchases_last,
       (select count(*) from paths p where p.subdomain = v.subdomain and list_contains(sources, v.source_medium)) as purchases_any
from v group by subdomain, source_medium
"""

FUNNEL_BY_SALES_WEEK_SQL = """
with e as (
  select event_id, subdomain, coalesce(first_booking_intended_at, created_at) as anchor from event_catalog
),
h as (
  select event_id, visitor_id, substr(page_path, length(h.subdomain || '.taquilla.example') + 1) as page,
         date_diff('day', cast(timezone('America/Mexico_City', timezone('UTC', anchor)) as date),
                   cast(timezone('America/Mexico_City', timezone('UTC', hit_at)) as date)) as day
  from page_hits h join e on h.subdomain = e.subdomain
  where hit_at > anchor and page_path in (h.subdomain || '.taquilla.example/', h.subdomain || '.taquilla.example/info',
    h.subdomain || '.taquilla.example/pay', h.subdomain || '.taquilla.example/finish')
)
select event_id, cast(day // 7 as int) as week,
       count(distinct visitor_id) filter (page = '/') as inicio, count(distinct visitor_id) filter (page = '/info') as info,
       count(distinct visitor_id) filter (page = '/pay') as checkout, count(distinct visitor_id) filter (page = '/finish') as pago,
       pago / nullif(inicio, 0) * 100 as conversion_pct
from h where day between 0 and 180 group by event_id, week
"""
