"""Purchase funnels: four ordered stages of an event site's traffic.

Traffic tables arrive aggregated per subdomain. Events find their traffic by
subdomain, and several events of a series may share one, so the heavy work
(staging, summing) happens once per subdomain and the per-event rows come
from a final join on subdomain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.formatting import fixed_round, safe_ratio_pct
from ticketlens.functions.labels import MEDIUM_LABELS, SOURCE_MEDIUM_LABELS, relabel
from ticketlens.functions.stages import DEFAULT_HOST, stage_array, stage_name, stage_no
from ticketlens.operators.peers import DEFAULT_BAND, SIMILAR_EVENTS_SQL, focal_events
from ticketlens.operators.sales import cohort_compare, own_facts, pooled_peer_facts
from ticketlens.session import materialize

DIFF_SERIES = "Diferencia con etapa anterior"
CURRENT_SERIES = "Etapa actual"


def funnel_pages(traffic: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Purchase-flow rows of ``traffic`` with their stage; all other rows dropped.

    Rows pass one for one; every input column is kept and ``stage`` and
    ``stage_no`` are added.
    """
    staged = traffic.withColumn("stage_no", stage_no(F.col("subdomain"), F.col("page_path"), host))
    return staged.where(F.col("stage_no").isNotNull()).withColumn("stage", stage_name(F.col("stage_no")))


def focal_subdomains(catalog: DataFrame, focal: DataFrame | None = None) -> DataFrame:
    """focal_id and subdomain of each focal event."""
    return focal_events(catalog, focal).select(F.col("event_id").alias("focal_id"), "subdomain")


def funnel_overall(funnel_pageviews: DataFrame, catalog: DataFrame, focal: DataFrame | None = None,
                   host: str = DEFAULT_HOST) -> DataFrame:
    """Four stage rows per focal event: summed pageviews of its subdomain, 0 where absent.

    Columns: focal_id, stage, stage_no, pageviews.
    """
    staged = (funnel_pages(funnel_pageviews, host)
              .groupBy("subdomain", "stage_no").agg(F.sum("pageviews").alias("pageviews")))
    spine = focal_subdomains(catalog, focal).select("focal_id", "subdomain", F.inline(stage_array()))
    return (spine.join(staged, ["subdomain", "stage_no"], "left")
            .select("focal_id", "stage", "stage_no", F.coalesce("pageviews", F.lit(0)).cast("long").alias("pageviews")))


def segment_rows(traffic: DataFrame, catalog: DataFrame, segment: str, labels: dict, focal: DataFrame | None = None,
                 host: str = DEFAULT_HOST) -> DataFrame:
    """Purchase-flow rows of each focal event's subdomain by traffic segment, passed one for one.

    Columns: focal_id, stage, stage_no, <segment> (relabelled), pageviews.
    """
    staged = funnel_pages(traffic, host).select("subdomain", "stage", "stage_no",
                                                relabel(F.col(segment), labels).alias(segment), "pageviews")
    return focal_subdomains(catalog, focal).join(staged, "subdomain").select(
        "focal_id", "stage", "stage_no", segment, "pageviews")


def funnel_by_medium(funnel_medium: DataFrame, catalog: DataFrame, focal: DataFrame | None = None,
                     host: str = DEFAULT_HOST, labels: dict = MEDIUM_LABELS) -> DataFrame:
    return segment_rows(funnel_medium, catalog, "medium", labels, focal, host)


def funnel_by_source_medium(funnel_source_medium: DataFrame, catalog: DataFrame, focal: DataFrame | None = None,
                            host: str = DEFAULT_HOST, labels: dict = SOURCE_MEDIUM_LABELS) -> DataFrame:
    return segment_rows(funnel_source_medium, catalog, "source_medium", labels, focal, host)


def conversion_pct(sales, visitors):
    """sales / visitors * 100 rendered to two decimals and read back; 0 without visitors."""
    ratio = safe_ratio_pct(sales, visitors)
    return F.when(visitors == 0, F.lit(0.0)).otherwise(fixed_round(ratio, 2))


def kpis(stages: DataFrame, keys: list[str]) -> DataFrame:
    """Visitors (landing views), sales (purchase-page views) and conversion per key.

    Null pageviews add nothing; a missing stage counts 0.
    """
    visitors = F.coalesce(F.sum(F.when(F.col("stage_no") == 1, F.col("pageviews"))), F.lit(0)).cast("long")
    sales = F.coalesce(F.sum(F.when(F.col("stage_no") == 4, F.col("pageviews"))), F.lit(0)).cast("long")
    out = stages.groupBy(*keys).agg(visitors.alias("visitors"), sales.alias("sales"))
    return out.withColumn("conversion_pct", conversion_pct(F.col("sales"), F.col("visitors")))


def funnel_kpis(overall: DataFrame) -> DataFrame:
    """Visitors, sales and conversion of each focal event's overall funnel."""
    return kpis(overall, ["focal_id"])


def funnel_kpis_by_segment(rows: DataFrame, segment: str) -> DataFrame:
    """Visitors, sales and conversion per focal event and (non-null) segment."""
    return kpis(rows.where(F.col(segment).isNotNull()), ["focal_id", segment])


def funnel_dropoff(stages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Funnel chart series: each stage's count, and the loss from the previous stage.

    Seven rows per funnel; losses are not clamped and may be negative.
    """
    keys = keys or ["focal_id"]
    w = Window.partitionBy(*keys).orderBy("stage_no")
    diff = (F.lag("pageviews").over(w) - F.col("pageviews")).cast("long")
    with_diff = stages.select(*keys, "stage", "stage_no", "pageviews", diff.alias("diff"))
    series = F.array(
        F.struct(F.lit(CURRENT_SERIES).alias("series"), F.col("pageviews").alias("value")),
        F.struct(F.lit(DIFF_SERIES).alias("series"), F.col("diff").alias("value")))
    out = with_diff.select(*keys, "stage", "stage_no", F.inline(series))
    return (out.where((F.col("series") == CURRENT_SERIES) | (F.col("stage_no") > 1))
            .select(*keys, "series", "stage", "stage_no", F.col("value").alias("pageviews")))


def stage_reach(stages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each stage's pageviews as a percentage of the landing stage, to one decimal.

    Null for every stage of a funnel without landing views; not clamped.
    """
    keys = keys or ["focal_id"]
    inicio = F.max(F.when(F.col("stage_no") == 1, F.col("pageviews"))).over(Window.partitionBy(*keys))
    ratio = F.try_divide(F.lit(100.0) * F.col("pageviews").cast("double"), inicio.cast("double"))
    reach = F.when(inicio == 0, F.lit(None).cast("double")).otherwise(fixed_round(ratio, 1))
    return stages.withColumn("reach_pct", reach)


def with_dropoff_and_reach(stages: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``dropoff`` (previous stage minus this one, null at stage 1) and ``reach_pct``."""
    w = Window.partitionBy(*keys).orderBy("stage_no")
    out = stages.withColumn("dropoff", (F.lag("pageviews").over(w) - F.col("pageviews")).cast("long"))
    return stage_reach(out, keys)


def funnel_vs_peers(funnel_pageviews: DataFrame, catalog: DataFrame, focal: DataFrame | None = None, band=DEFAULT_BAND,
                    as_of=None, host: str = DEFAULT_HOST, peer_ids=None) -> DataFrame:
    """Each focal event's funnel beside the summed funnel of its comparable events, with each stage's reach.

    Every event brings its whole site's traffic. Events without peers have
    their own rows only. Columns: focal_id, cohort, stage, stage_no,
    pageviews, reach_pct.
    """
    stages = funnel_overall(funnel_pageviews, catalog, None, host).withColumnRenamed("focal_id", "event_id")
    stages = materialize(stages.select("event_id", "stage", "stage_no", "pageviews"))
    keys = ["stage", "stage_no"]
    pooled = pooled_peer_facts(catalog, stages, keys, ["pageviews"], focal, band, as_of, peer_ids)
    both = cohort_compare(own_facts(catalog, stages, focal), pooled, keys, ["pageviews"])
    return stage_reach(both, ["focal_id", "cohort"])


def medium_conversion_overall(funnel_medium: DataFrame, host: str = DEFAULT_HOST,
                              labels: dict = MEDIUM_LABELS) -> DataFrame:
    """Landing views, purchase views and conversion per relabelled medium across all sites."""
    staged = (funnel_pages(funnel_medium, host)
              .withColumn("medium", relabel(F.col("medium"), labels))
              .where(F.col("medium").isNotNull()))
    out = kpis(staged, ["medium"]).withColumnRenamed("visitors", "inicio").withColumnRenamed("sales", "pago")
    return out.select("medium", "inicio", "pago",
                      conversion_pct(F.col("pago"), F.col("inicio")).alias("conversion_pct"))


def subdomain_traffic_orphans(funnel_pageviews: DataFrame, catalog: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Traffic no catalog event claims, and catalog events without purchase-flow traffic.

    Columns: kind ('unclaimed_traffic' or 'no_traffic'), subdomain, event_id, pageviews.
    """
    claimed = catalog.select("subdomain").where(F.col("subdomain").isNotNull())
    unclaimed = (funnel_pageviews.groupBy("subdomain").agg(F.sum("pageviews").alias("pageviews"))
                 .join(claimed, "subdomain", "left_anti")
                 .select(F.lit("unclaimed_traffic").alias("kind"), "subdomain",
                         F.lit(None).cast("long").alias("event_id"), F.col("pageviews").cast("long")))
    with_flow = funnel_pages(funnel_pageviews, host).select("subdomain")
    silent = (catalog.select("event_id", "subdomain")
              .join(with_flow, "subdomain", "left_anti")
              .select(F.lit("no_traffic").alias("kind"), "subdomain", "event_id", F.lit(0).cast("long").alias("pageviews")))
    return unclaimed.unionByName(silent)


def conversion_leaderboard(kpi_rows: DataFrame, catalog: DataFrame, min_visitors: int = 100, top: int = 10) -> DataFrame:
    """Per subcategory, the events with the highest overall conversion among those with real traffic.

    The rank filter plans as a per-partition group limit, so even a dominant
    subcategory sends only its local top rows through the shuffle.
    """
    cands = (kpi_rows.join(catalog.select(F.col("event_id").alias("focal_id"), "subcategory"), "focal_id")
             .where(F.col("subcategory").isNotNull() & (F.col("visitors") >= min_visitors)))
    w = Window.partitionBy("subcategory").orderBy(F.desc("conversion_pct"), F.desc("visitors"), F.asc("focal_id"))
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("subcategory", "rank", F.col("focal_id").alias("event_id"), "visitors", "sales", "conversion_pct")


# DuckDB statements of the standard jobs, used as independent oracles in the tests.
_STAGE_CASE = """case
    when page_path = subdomain || '.taquilla.example/' then 1
    when page_path = subdomain || '.taquilla.example/info' then 2
    when page_path = subdomain || '.taquilla.example/pay' then 3
    when page_path = subdomain || '.taquilla.example/finish' then 4 end"""
_STAGE_NAME = "case stage_no when 1 then 'Inicio' when 2 then 'Info' when 3 then 'Checkout' when 4 then 'Pago' end"

FUNNEL_PAGES_SQL = f"""
select subdomain, page_path, {_STAGE_NAME} as stage, cast(stage_no as integer) as stage_no, pageviews
from (select *, {_STAGE_CASE} as stage_no from funnel_pageviews) t
where stage_no is not null
"""

FUNNEL_OVERALL_SQL = f"""
with staged as (
  select subdomain, stage_no, sum(pageviews) as pageviews
  from (select *, {_STAGE_CASE} as stage_no from funnel_pageviews) t
  where stage_no is not null group by all
),
spine as (select c.event_id, c.subdomain, s.stage_no from event_catalog c cross join (values (1), (2), (3), (4)) s(stage_no))
select sp.event_id as focal_id, {_STAGE_NAME.replace('stage_no', 'sp.stage_no')} as stage,
       cast(sp.stage_no as integer) as stage_no, cast(coalesce(st.pageviews, 0) as bigint) as pageviews
from spine sp left join staged st on st.subdomain = sp.subdomain and st.stage_no = sp.stage_no
"""

FUNNEL_BY_MEDIUM_SQL = f"""
select c.event_id as focal_id, {_STAGE_NAME} as stage, cast(stage_no as integer) as stage_no,
  case medium when '(none)' then 'Directo' when 'referral' then 'Referido' when 'organic' then 'Orgánico'
    when 'paid social' then 'Paid Social' when 'sendgrid' then 'Sendgrid' else medium end as medium,
  pageviews
from (select *, {_STAGE_CASE} as stage_no from funnel_by_medium) t
join event_catalog c on c.subdomain = t.subdomain
where stage_no is not null
"""

FUNNEL_BY_SOURCE_MEDIUM_SQL = f"""
select c.event_id as focal_id, {_STAGE_NAME} as stage, cast(stage_no as integer) as stage_no,
  case when source_medium = '(direct) / (none)' then 'directo' else source_medium end as source_medium,
  pageviews
from (select *, {_STAGE_CASE} as stage_no from funnel_by_source_medium) t
join event_catalog c on c.subdomain = t.subdomain
where stage_no is not null
"""

_CONV = "case when {v} = 0 then 0.0 else cast(printf('%.2f', {s} / {v} * 100) as double) end"

FUNNEL_KPIS_SQL = f"""
with o as ({FUNNEL_OVERALL_SQL}),
k as (
  select focal_id, cast(sum(pageviews) filter (where stage_no = 1) as bigint) as visitors,
         cast(sum(pageviews) filter (where stage_no = 4) as bigint) as sales
  from o group by focal_id
)
select focal_id, visitors, sales, {_CONV.format(s='sales', v='visitors')} as conversion_pct from k
"""

FUNNEL_KPIS_BY_MEDIUM_SQL = f"""
with r as ({FUNNEL_BY_MEDIUM_SQL}),
k as (
  select focal_id, medium,
         cast(coalesce(sum(pageviews) filter (where stage_no = 1), 0) as bigint) as visitors,
         cast(coalesce(sum(pageviews) filter (where stage_no = 4), 0) as bigint) as sales
  from r where medium is not null group by all
)
select focal_id, medium, visitors, sales, {_CONV.format(s='sales', v='visitors')} as conversion_pct from k
"""

FUNNEL_KPIS_BY_SOURCE_MEDIUM_SQL = f"""
with r as ({FUNNEL_BY_SOURCE_MEDIUM_SQL}),
k as (
  select focal_id, source_medium,
         cast(coalesce(sum(pageviews) filter (where stage_no = 1), 0) as bigint) as visitors,
         cast(coalesce(sum(pageviews) filter (where stage_no = 4), 0) as bigint) as sales
  from r where source_medium is not null group by all
)
select focal_id, source_medium, visitors, sales, {_CONV.format(s='sales', v='visitors')} as conversion_pct from k
"""

FUNNEL_DROPOFF_SQL = f"""
with o as ({FUNNEL_OVERALL_SQL})
select focal_id, 'Etapa actual' as series, stage, stage_no, pageviews from o
union all
select focal_id, 'Diferencia con etapa anterior', stage, stage_no,
       cast(lag(pageviews) over (partition by focal_id order by stage_no) - pageviews as bigint)
from o qualify stage_no > 1
"""

STAGE_REACH_SQL = f"""
with o as ({FUNNEL_OVERALL_SQL}),
r as (select *, max(pageviews) filter (where stage_no = 1) over (partition by focal_id) as inicio from o)
select focal_id, stage, stage_no, pageviews,
       case when inicio = 0 then null else cast(printf('%.1f', 100 * pageviews / inicio) as double) end as reach_pct
from r
"""

MEDIUM_CONVERSION_OVERALL_SQL = f"""
with s as (
  select case medium when '(none)' then 'Directo' when 'referral' then 'Referido' when 'organic' then 'Orgánico'
      when 'paid social' then 'Paid Social' when 'sendgrid' then 'Sendgrid' else medium end as medium,
    stage_no, pageviews
  from (select *, {_STAGE_CASE} as stage_no from funnel_by_medium) t where stage_no is not null
),
k as (
  select medium, cast(coalesce(sum(pageviews) filter (where stage_no = 1), 0) as bigint) as inicio,
         cast(coalesce(sum(pageviews) filter (where stage_no = 4), 0) as bigint) as pago
  from s where medium is not null group by medium
)
select medium, inicio, pago, {_CONV.format(s='pago', v='inicio')} as conversion_pct from k
"""

SUBDOMAIN_TRAFFIC_ORPHANS_SQL = f"""
select 'unclaimed_traffic' as kind, subdomain, cast(null as bigint) as event_id, cast(sum(pageviews) as bigint) as pageviews
from funnel_pageviews
where subdomain not in (select subdomain from event_catalog where subdomain is not null)
group by subdomain
union all
select 'no_traffic', c.subdomain, c.event_id, cast(0 as bigint)
from event_catalog c
where c.subdomain is null or c.subdomain not in (
  select subdomain from (select *, {_STAGE_CASE} as stage_no from funnel_pageviews) t where stage_no is not null)
"""

CONVERSION_LEADERBOARD_SQL = f"""
with k as ({FUNNEL_KPIS_SQL}),
c as (
  select e.subcategory, k.focal_id as event_id, k.visitors, k.sales, k.conversion_pct
  from k join event_catalog e on e.event_id = k.focal_id
  where e.subcategory is not null and k.visitors >= 100
),
r as (
  select *, cast(row_number() over (partition by subcategory order by conversion_pct desc, visitors desc, event_id) as integer) as rank
  from c
)
select subcategory, rank, event_id, visitors, sales, conversion_pct from r where rank <= 10
"""

FUNNEL_VS_PEERS_SQL = f"""
with o as ({FUNNEL_OVERALL_SQL}), pairs as ({SIMILAR_EVENTS_SQL}),
both_cohorts as (
  select focal_id, 'Este evento' as cohort, stage, stage_no, pageviews from o
  union all
  select p.focal_id, 'Similares', o.stage, o.stage_no, cast(sum(o.pageviews) as bigint)
  from pairs p join o on o.focal_id = p.event_id group by all
),
q as (select *, max(pageviews) filter (where stage_no = 1) over (partition by focal_id, cohort) as inicio from both_cohorts)
select focal_id, cohort, stage, stage_no, pageviews,
       case when inicio = 0 then null else cast(printf('%.1f', 100 * pageviews / inicio) as double) end as reach_pct
from q
"""
