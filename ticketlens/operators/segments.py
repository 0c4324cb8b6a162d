"""Traffic segments (media and source/media): rankings, segment funnels, pivots and pie rows.

Rankings, pivots and pie slices depend only on a subdomain's traffic, so they
are computed once per subdomain and attached to the focal events sharing it
by a final join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.formatting import fixed_round, safe_ratio_pct, shortest_text
from ticketlens.functions.labels import MEDIUM_LABELS, OTHERS_LABEL, SOURCE_MEDIUM_LABELS, relabel, tab_label
from ticketlens.functions.stages import DEFAULT_HOST, STAGES, stage_array
from ticketlens.operators.funnels import focal_subdomains, funnel_overall, funnel_pages

DIMENSIONS = {
    "medium": ("medium", MEDIUM_LABELS),
    "source_medium": ("source_medium", SOURCE_MEDIUM_LABELS),
}
CONVERSION_METRIC = "Tasa de conversión"


def staged_segments(traffic: DataFrame, segment: str, labels: dict, host: str = DEFAULT_HOST) -> DataFrame:
    """Purchase-flow rows per subdomain with the relabelled segment; null segments dropped."""
    return (funnel_pages(traffic, host)
            .select("subdomain", "stage_no", relabel(F.col(segment), labels).alias("segment"), "pageviews")
            .where(F.col("segment").isNotNull()))


def ranked_segments(staged: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` segments per subdomain by landing views; ties by segment name.

    A segment without any landing row never qualifies. Columns: subdomain,
    rank, segment, inicio.
    """
    per_segment = (staged.groupBy("subdomain", "segment")
                   .agg(F.count(F.when(F.col("stage_no") == 1, F.lit(1))).alias("landing_rows"),
                        F.coalesce(F.sum(F.when(F.col("stage_no") == 1, F.col("pageviews"))), F.lit(0)).cast("long")
                        .alias("inicio"))
                   .where(F.col("landing_rows") > 0))
    w = Window.partitionBy("subdomain").orderBy(F.desc("inicio"), F.asc("segment"))
    return (per_segment.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("subdomain", "rank", "segment", "inicio"))


def top_segments(funnel_medium: DataFrame, funnel_source_medium: DataFrame, catalog: DataFrame,
                 focal: DataFrame | None = None, host: str = DEFAULT_HOST, k: int = 5) -> DataFrame:
    """Top ``k`` media and top ``k`` source/media per focal event by landing views.

    Columns: focal_id, dimension, rank, segment, inicio.
    """
    parts = []
    for dimension, traffic in (("medium", funnel_medium), ("source_medium", funnel_source_medium)):
        column, labels = DIMENSIONS[dimension]
        ranked = ranked_segments(staged_segments(traffic, column, labels, host), k)
        parts.append(ranked.withColumn("dimension", F.lit(dimension)))
    both = parts[0].unionByName(parts[1])
    return focal_subdomains(catalog, focal).join(both, "subdomain").select(
        "focal_id", "dimension", "rank", "segment", "inicio")


def segment_funnels(staged: DataFrame, ranked: DataFrame) -> DataFrame:
    """Four stage rows per ranked segment: summed pageviews, 0 where a stage is absent."""
    sums = staged.groupBy("subdomain", "segment", "stage_no").agg(F.sum("pageviews").alias("pageviews"))
    spine = ranked.select("subdomain", "rank", "segment", F.inline(stage_array()))
    return (spine.join(sums, ["subdomain", "segment", "stage_no"], "left")
            .select("subdomain", "rank", "segment", "stage", "stage_no",
                    F.coalesce("pageviews", F.lit(0)).cast("long").alias("pageviews")))


def top_segment_funnels(traffic: DataFrame, catalog: DataFrame, dimension: str = "source_medium",
                        focal: DataFrame | None = None, host: str = DEFAULT_HOST, k: int = 5) -> DataFrame:
    """The funnels of each focal event's top ``k`` segments, in rank order.

    Columns: focal_id, rank, segment, stage, stage_no, pageviews.
    """
    column, labels = DIMENSIONS[dimension]
    staged = staged_segments(traffic, column, labels, host)
    funnels = segment_funnels(staged, ranked_segments(staged, k))
    return focal_subdomains(catalog, focal).join(funnels, "subdomain").select(
        "focal_id", "rank", "segment", "stage", "stage_no", "pageviews")


def medium_funnel_panel(funnel_pageviews: DataFrame, funnel_medium: DataFrame, catalog: DataFrame,
                        focal: DataFrame | None = None, host: str = DEFAULT_HOST, k: int = 5) -> DataFrame:
    """The overall funnel (rank 0, 'General') followed by the funnels of the top ``k`` media.

    'General' comes from the all-traffic table, not from summing media; the
    rank stays in the key because a medium could itself be called 'General'.
    """
    general = funnel_overall(funnel_pageviews, catalog, focal, host).select(
        "focal_id", F.lit(0).alias("rank"), F.lit("General").alias("segment"), "stage", "stage_no", "pageviews")
    media = top_segment_funnels(funnel_medium, catalog, "medium", focal, host, k)
    return general.unionByName(media)


def segment_pivot(staged: DataFrame) -> DataFrame:
    """Mean pageviews per (subdomain, segment) and stage, 0 where a stage has no row.

    Repeated (segment, stage) rows are averaged, not summed.
    """
    cols = [F.coalesce(F.avg(F.when(F.col("stage_no") == num, F.col("pageviews"))), F.lit(0.0)).alias(name.lower())
            for _, name, num in STAGES]
    return staged.groupBy("subdomain", "segment").agg(*cols)


def funnel_pivot(traffic: DataFrame, catalog: DataFrame, focal: DataFrame | None = None, host: str = DEFAULT_HOST,
                 dimension: str = "source_medium") -> DataFrame:
    """Segment x stage matrix of mean pageviews for each focal event.

    Columns: focal_id, segment, inicio, info, checkout, pago.
    """
    column, labels = DIMENSIONS[dimension]
    pivot = segment_pivot(staged_segments(traffic, column, labels, host))
    return focal_subdomains(catalog, focal).join(pivot, "subdomain").select(
        "focal_id", "segment", "inicio", "info", "checkout", "pago")


def funnel_conversion_table(pivot: DataFrame) -> DataFrame:
    """The pivot as text cells in long form, plus the conversion rate row.

    Five rows per (focal_id, segment). Means are written in shortest
    round-trip form; the rate is pago / inicio * 100 rounded to two places
    (ties to even on the double), followed by '%', and null without landing views.
    """
    rate = fixed_round(safe_ratio_pct(F.col("pago"), F.col("inicio")), 2)
    rate_text = F.when(F.col("inicio") == 0, F.lit(None).cast("string")).otherwise(F.concat(shortest_text(rate), F.lit("%")))
    cells = F.array(*[F.struct(F.lit(name).alias("metric"), shortest_text(F.col(name.lower())).alias("value"))
                      for _, name, _ in STAGES],
                    F.struct(F.lit(CONVERSION_METRIC).alias("metric"), rate_text.alias("value")))
    return pivot.select("focal_id", "segment", F.inline(cells))


def purchases_by_segment(pivot: DataFrame) -> DataFrame:
    """Purchases per segment: the purchase-stage mean, kept above 0, truncated to an integer."""
    return pivot.where(F.col("pago") > 0).select("focal_id", "segment", F.col("pago").cast("long").alias("purchases"))


def top_n_with_others(purchases: DataFrame, n: int = 5, keys: list[str] | None = None) -> DataFrame:
    """Top ``n`` segments by purchases plus one row summing the rest when that sum is above 0.

    Ties go to the segment name; each row carries a tab-separated label.
    Columns: keys..., rank, segment, purchases, label.
    """
    keys = keys or ["focal_id"]
    w = Window.partitionBy(*keys).orderBy(F.desc("purchases"), F.asc("segment"))
    ranked = purchases.withColumn("rank", F.row_number().over(w))
    top = ranked.where(F.col("rank") <= n).select(*keys, "rank", "segment", "purchases")
    rest = (ranked.where(F.col("rank") > n).groupBy(*keys).agg(F.sum("purchases").alias("purchases"))
            .where(F.col("purchases") > 0)
            .select(*keys, F.lit(n + 1).alias("rank"), F.lit(OTHERS_LABEL).alias("segment"), "purchases"))
    both = top.unionByName(rest)
    return both.withColumn("label", tab_label(F.col("segment"), F.col("purchases")))


def top_sources_with_others(traffic: DataFrame, catalog: DataFrame, focal: DataFrame | None = None,
                            host: str = DEFAULT_HOST, n: int = 5) -> DataFrame:
    """Pie rows per focal event: top ``n`` source/media by purchases plus 'others'.

    Computed per subdomain, then attached to the focal events.
    """
    column, labels = DIMENSIONS["source_medium"]
    pivot = segment_pivot(staged_segments(traffic, column, labels, host)).withColumnRenamed("subdomain", "focal_id")
    pie = top_n_with_others(purchases_by_segment(pivot), n).withColumnRenamed("focal_id", "subdomain")
    return focal_subdomains(catalog, focal).join(pie, "subdomain").select(
        "focal_id", "rank", "segment", "purchases", "label")


# DuckDB statements of the standard jobs, used as independent oracles in the tests.
_STAGE_CASE = """case
    when page_path = subdomain || '.taquilla.example/' then 1
    when page_path = subdomain || '.taquilla.example/info' then 2
    when page_path = subdomain || '.taquilla.example/pay' then 3
    when page_path = subdomain || '.taquilla.example/finish' then 4 end"""

_MEDIUM = """case medium when '(none)' then 'Directo' when 'referral' then 'Referido' when 'organic' then 'Orgánico'
    when 'paid social' then 'Paid Social' when 'sendgrid' then 'Sendgrid' else medium end"""
_SOURCE = "case when source_medium = '(direct) / (none)' then 'directo' else source_medium end"


def _ranked_sql(table: str, label: str) -> str:
    return f"""
select subdomain, segment, inicio, cast(row_number() over (partition by subdomain order by inicio desc, segment) as integer) as rank
from (
  select subdomain, segment, cast(coalesce(sum(pageviews) filter (where stage_no = 1), 0) as bigint) as inicio
  from (select subdomain, {label} as segment, pageviews, {_STAGE_CASE} as stage_no from {table}) t
  where stage_no is not null and segment is not null
  group by all having count(*) filter (where stage_no = 1) > 0
) s
qualify rank <= 5
"""


TOP_SEGMENTS_SQL = f"""
with m as ({_ranked_sql('funnel_by_medium', _MEDIUM)}), s as ({_ranked_sql('funnel_by_source_medium', _SOURCE)})
select c.event_id as focal_id, 'medium' as dimension, m.rank, m.segment, m.inicio from event_catalog c join m on m.subdomain = c.subdomain
union all
select c.event_id, 'source_medium', s.rank, s.segment, s.inicio from event_catalog c join s on s.subdomain = c.subdomain
"""


def _segment_funnels_sql(table: str, label: str) -> str:
    return f"""
with r as ({_ranked_sql(table, label)}),
sums as (
  select subdomain, segment, stage_no, sum(pageviews) as pageviews
  from (select subdomain, {label} as segment, pageviews, {_STAGE_CASE} as stage_no from {table}) t
  where stage_no is not null and segment is not null group by all
)
select c.event_id as focal_id, r.rank, r.segment,
  case s.n when 1 then 'Inicio' when 2 then 'Info' when 3 then 'Checkout' else 'Pago' end as stage,
  cast(s.n as integer) as stage_no, cast(coalesce(x.pageviews, 0) as bigint) as pageviews
from event_catalog c join r on r.subdomain = c.subdomain
cross join (values (1), (2), (3), (4)) s(n)
left join sums x on x.subdomain = r.subdomain and x.segment = r.segment and x.stage_no = s.n
"""


TOP_SEGMENT_FUNNELS_SQL = _segment_funnels_sql("funnel_by_source_medium", _SOURCE)

_PIVOT_SQL = f"""
select c.event_id as focal_id, p.segment, p.inicio, p.info, p.checkout, p.pago
from event_catalog c join (
  select subdomain, segment,
    coalesce(avg(pageviews) filter (where stage_no = 1), 0) as inicio,
    coalesce(avg(pageviews) filter (where stage_no = 2), 0) as info,
    coalesce(avg(pageviews) filter (where stage_no = 3), 0) as checkout,
    coalesce(avg(pageviews) filter (where stage_no = 4), 0) as pago
  from (select subdomain, {_SOURCE} as segment, pageviews, {_STAGE_CASE} as stage_no from funnel_by_source_medium) t
  where stage_no is not null and segment is not null group by all
) p on p.subdomain = c.subdomain
"""

FUNNEL_PIVOT_SQL = _PIVOT_SQL

PURCHASES_BY_SEGMENT_SQL = f"""
select focal_id, segment, cast(trunc(pago) as bigint) as purchases from ({_PIVOT_SQL}) p where pago > 0
"""

TOP_SOURCES_WITH_OTHERS_SQL = f"""
with p as ({PURCHASES_BY_SEGMENT_SQL}),
r as (select *, row_number() over (partition by focal_id order by purchases desc, segment) as rank from p),
u as (
  select focal_id, cast(rank as integer) as rank, segment, purchases from r where rank <= 5
  union all
  select focal_id, 6, 'otros fuentes/medios', cast(sum(purchases) as bigint) from r where rank > 5
  group by focal_id having sum(purchases) > 0
)
select *, segment || chr(9) || cast(purchases as varchar) as label from u
"""

FUNNEL_CONVERSION_TABLE_SQL = f"""
with p as ({_PIVOT_SQL})
select focal_id, segment, 'Inicio' as metric, cast(inicio as varchar) as value from p
union all select focal_id, segment, 'Info', cast(info as varchar) from p
union all select focal_id, segment, 'Checkout', cast(checkout as varchar) from p
union all select focal_id, segment, 'Pago', cast(pago as varchar) from p
union all select focal_id, segment, 'Tasa de conversión',
  case when inicio = 0 then null else cast(cast(printf('%.2f', pago / inicio * 100) as double) as varchar) || '%' end from p
"""

_GENERAL_SQL = f"""
with staged as (
  select subdomain, stage_no, sum(pageviews) as pageviews
  from (select *, {_STAGE_CASE} as stage_no from funnel_pageviews) t
  where stage_no is not null group by all
)
select c.event_id as focal_id, 0 as rank, 'General' as segment,
  case s.n when 1 then 'Inicio' when 2 then 'Info' when 3 then 'Checkout' else 'Pago' end as stage,
  cast(s.n as integer) as stage_no, cast(coalesce(st.pageviews, 0) as bigint) as pageviews
from event_catalog c cross join (values (1), (2), (3), (4)) s(n)
left join staged st on st.subdomain = c.subdomain and st.stage_no = s.n
"""

MEDIUM_FUNNEL_PANEL_SQL = f"""
select * from ({_GENERAL_SQL}) g
union all
select * from ({_segment_funnels_sql('funnel_by_medium', _MEDIUM)}) m
"""
