"""Visitors who left at the payment page, kept current while page hits stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.stages import DEFAULT_HOST, stage_no

CHECKOUT, PAID = 3, 4
KEYS = ["visitor_id", "subdomain"]


def latest_steps(host: str = DEFAULT_HOST):
    """Per batch, visitor and site: the latest hit on the payment page and on the page after paying."""
    def aggregate(hits: DataFrame) -> DataFrame:
        staged = hits.withColumn("stage_no", stage_no(F.col("subdomain"), F.col("page_path"), host))
        return (staged.where(F.col("stage_no").isin(CHECKOUT, PAID)).groupBy(*KEYS)
                .agg(F.max(F.when(F.col("stage_no") == CHECKOUT, F.col("hit_at"))).alias("checkout_at"),
                     F.max(F.when(F.col("stage_no") == PAID, F.col("hit_at"))).alias("paid_at")))
    return aggregate


def abandoned_checkouts(steps: DataFrame) -> DataFrame:
    """Visitors whose latest payment-page hit was not followed by a purchase, from the steps of all batches.

    Columns: visitor_id, subdomain, checkout_at, bought_before. Latest times
    do not depend on the order of arrival, so late and repeated hits are safe.
    """
    latest = steps.groupBy(*KEYS).agg(F.max("checkout_at").alias("checkout_at"), F.max("paid_at").alias("paid_at"))
    left = F.col("paid_at").isNull() | (F.col("paid_at") < F.col("checkout_at"))
    return latest.where(F.col("checkout_at").isNotNull() & left).select(
        *KEYS, "checkout_at", F.col("paid_at").isNotNull().alias("bought_before"))


STEPS_SCHEMA = "visitor_id long, subdomain string, checkout_at timestamp_ntz, paid_at timestamp_ntz"

# DuckDB statement of the list after all hits have arrived.
STREAM_ABANDONED_CHECKOUTS_SQL = """
with last as (
  select visitor_id, subdomain, max(hit_at) as checkout_at from page_hits
  where page_path = subdomain || '.taquilla.example/pay' group by all
),
paid as (select * from page_hits where page_path = subdomain || '.taquilla.example/finish')
select *, exists (select 1 from paid p where p.visitor_id = l.visitor_id and p.subdomain = l.subdomain) as bought_before
from last l
where not exists (select 1 from paid p where p.visitor_id = l.visitor_id and p.subdomain = l.subdomain and p.hit_at >= checkout_at)
"""
