"""How many purchases an event will draw, estimated before its sales open, as a range that can be relied on.

A linear model reads an event's text, price and times. Its errors on finished
events then give the range: within each group of like events, a tenth of the
actual figures lies below it and a tenth above. An event is never judged by its
own sales. The catalog is dealt into ``FOLDS`` parts, and each part is
estimated by a model fitted on the next part, with errors measured on the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.timefns import local_date
from ticketlens.operators.peers import as_of_column
from ticketlens.session import materialize

FOLDS = 4
#: Groups in which errors are alike, finest first; the first one with ``LEAST`` known errors is used.
GROUPS = [["subcategory", "channel_type", "free"], ["subcategory", "free"], ["channel_type", "free"], ["free"], []]
LEAST = 60


def demand_features(catalog: DataFrame) -> DataFrame:
    """event_id, the groups' columns, fold, and what is known of an event before its sales open.

    Missing values are a value of their own or zero. Nothing here comes from
    bookings or from the catalog's stored totals.
    """
    price = F.col("average_ticket_price").cast("double")
    opening = F.coalesce("first_booking_intended_at", "created_at")
    words = F.split(F.lower(F.trim(F.coalesce("name", F.lit("")))), r"[^\p{L}\p{N}]+")
    return catalog.select(
        "event_id", F.coalesce("subcategory", F.lit("?")).alias("subcategory"),
        F.coalesce("channel_type", F.lit("?")).alias("channel_type"),
        F.coalesce(price == 0, F.lit(False)).alias("free"),
        F.pmod(F.xxhash64("event_id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.coalesce("state", F.lit("?")).alias("state"),
        F.coalesce(F.log1p(F.greatest(price, F.lit(0.0))), F.lit(0.0)).alias("log_price"), price.isNull().alias("unpriced"),
        F.coalesce(F.datediff("started_at", opening), F.lit(0)).cast("double").alias("days_ahead"),
        F.coalesce(F.month(local_date(F.col("started_at"))).cast("string"), F.lit("?")).alias("month"),
        F.coalesce(F.weekday(local_date(F.col("started_at"))).cast("string"), F.lit("?")).alias("weekday"),
        words.alias("words"), "ended_at")


def _estimates(rows: DataFrame) -> DataFrame:
    """``rows`` with the array estimates: log demand by the model of each fold, zero from a fold without history."""
    hashed = FeatureHasher(
        inputCols=["subcategory", "channel_type", "free", "state", "log_price", "unpriced", "days_ahead", "month",
                   "weekday"], outputCol="facts", numFeatures=128)
    steps = [hashed, HashingTF(inputCol="words", outputCol="name", numFeatures=64, binary=True),
             VectorAssembler(inputCols=["facts", "name"], outputCol="features")]
    rows = Pipeline(stages=steps).fit(rows).transform(rows)
    known = {r.fold for r in rows.where("actual is not null").select("fold").distinct().collect()}
    for fold in range(FOLDS):
        if fold in known:
            history = rows.where((F.col("fold") == fold) & F.col("actual").isNotNull())
            model = LinearRegression(labelCol="log_demand", predictionCol=f"by_{fold}", regParam=1.0, solver="normal")
            rows = model.fit(history).transform(rows)
        else:
            rows = rows.withColumn(f"by_{fold}", F.lit(0.0))
    return rows.withColumn("estimates", F.array(*[f"by_{fold}" for fold in range(FOLDS)]))


def presale_demand_range(curve: DataFrame, catalog: DataFrame, as_of=None, within: float = 0.8) -> DataFrame:
    """Each event's expected window purchases, with a range that holds for the share ``within`` of events.

    ``curve`` has purchases per event and day. Finished events (ended before
    ``as_of``) are the history, those without purchases included. Columns:
    event_id, low, expected, high, and actual for finished events. With no
    history at all, the three estimates are zero.
    """
    demand = curve.groupBy("event_id").agg(F.sum("purchases").alias("demand"))
    actual = F.when(F.col("ended_at") < as_of_column(as_of), F.coalesce("demand", F.lit(0)).cast("long"))
    rows = (demand_features(catalog).join(demand, "event_id", "left")
            .withColumn("actual", actual).drop("demand", "ended_at").withColumn("log_demand", F.log1p("actual")))
    groups = sorted({c for g in GROUPS for c in g})
    rows = materialize(_estimates(materialize(rows)).select("event_id", *groups, "fold", "actual", "log_demand", "estimates"))

    # Which fold's estimates an event's error helps to judge: neither its own fold's nor those of the model fitted on it.
    judged = F.array(*[F.lit(k) for k in range(FOLDS)])
    judged = F.filter(judged, lambda k: (k != F.col("fold")) & ((k + 1) % FOLDS != F.col("fold")))
    errors = (rows.where("actual is not null").select(*groups, "log_demand", "estimates", F.explode(judged).alias("fold"))
              .withColumn("error", F.col("log_demand") - F.element_at("estimates", (F.col("fold") + 1) % FOLDS + 1)))
    marks = [(1 - within) / 2, 0.5, (1 + within) / 2]
    for i, group in enumerate(GROUPS):
        found = (errors.groupBy("fold", *group)
                 .agg(F.percentile_approx("error", marks, 10_000).alias(f"marks_{i}"), F.count("*").alias("n"))
                 .where(F.col("n") >= (LEAST if group else 1)).drop("n"))
        rows = rows.join(found, ["fold", *group], "left")
    marks = F.coalesce(*[f"marks_{i}" for i in range(len(GROUPS))])
    estimate = F.element_at("estimates", (F.col("fold") + 1) % FOLDS + 1)
    low, expected, high = (F.coalesce(F.greatest(F.expm1(estimate + marks[i]), F.lit(0.0)), F.lit(0.0)) for i in range(3))
    return rows.select("event_id", low.alias("low"), expected.alias("expected"), high.alias("high"), "actual")
