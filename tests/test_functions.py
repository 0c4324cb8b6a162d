"""Column expressions against their plain-Python definitions."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticketlens.functions import formatting, labels, stages, timefns


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=1, max_size=40))
def test_fixed_round_matches_printf_rendering(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    x = F.col("a") / F.col("b") * F.lit(100.0)
    rows = df.select("a", "b", formatting.fixed_round(x, 2).alias("r2"),
                     formatting.fixed_round(F.lit(100.0) * F.col("a") / F.col("b"), 1).alias("r1")).collect()
    for r in rows:
        assert r.r2 == float("%.2f" % (r.a / r.b * 100))
        assert r.r1 == float("%.1f" % (100 * r.a / r.b))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 10**12).map(float),
                          st.tuples(st.integers(0, 10**9), st.integers(1, 7)).map(lambda t: t[0] / t[1]),
                          st.floats(0.001, 1e15, allow_nan=False)), min_size=1, max_size=40))
def test_shortest_text_matches_python_repr(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", formatting.shortest_text(F.col("x")).alias("t")).collect():
        assert r.t == repr(r.x), (r.x, r.t)


def test_share_round_is_half_even_on_the_double(spark):
    df = spark.createDataFrame([(1, 32), (1, 8), (3, 8), (2, 3)], "a long, b long")
    got = [r.s for r in df.select(formatting.share_round(F.col("a") / F.col("b") * 100).alias("s")).collect()]
    assert got == [3.12, 12.5, 37.5, 66.67]


def test_local_days_cross_midnight_and_clock_changes(spark):
    rows = [(dt.datetime(2022, 7, 1, 4, 0), dt.datetime(2022, 7, 1, 6, 0)),  # 23:00 -> 01:00 local, UTC-5
            (dt.datetime(2023, 7, 1, 5, 0), dt.datetime(2023, 7, 1, 7, 0)),  # 23:00 -> 01:00 local, UTC-6
            (dt.datetime(2022, 1, 1, 12, 0), dt.datetime(2022, 1, 1, 13, 0))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(timefns.local_days_between(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [1, 1, 0]


def test_weekday_numbers_start_on_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 18, 0),), (dt.datetime(2024, 1, 8, 3, 0),)], "t timestamp_ntz")
    got = [(r.n, r.w) for r in df.select(timefns.weekday_no(F.col("t")).alias("n")).select(
        "n", timefns.weekday_name(F.col("n")).alias("w")).collect()]
    assert got == [(1, "Lunes"), (7, "Domingo")]


def test_payment_groups_are_exact(spark):
    methods = ["Pay::Banwire", "Payment::Cash::v2", "Legacy", "", "Pay::banwire", "Pay::Banwire ", "Pay::PosCard",
               "Pay::HouseDeposit", "Pay::Innova", None]
    df = spark.createDataFrame([(m,) for m in methods], "m string")
    got = [r.c for r in df.select(labels.payment_code(F.col("m")).alias("c")).collect()]
    assert got == ["Banwire", "Cash", "", "", "banwire", "Banwire ", "Insiders", "Inactivos", "Inactivos", None]


def test_only_exact_purchase_flow_paths_get_a_stage(spark):
    host = ".taquilla.example"
    paths = ["/", "/info", "/pay", "/finish", "/info?ref=x", "/pay/", "/FINISH", "/help/pay", "/boletos"]
    rows = [("ev1", "ev1" + host + p) for p in paths] + [("ev1", "www.ev1" + host + "/"), ("ev1", "ev1.taquilla-old.example/")]
    df = spark.createDataFrame(rows, "subdomain string, page_path string")
    got = [r.n for r in df.select(stages.stage_no(F.col("subdomain"), F.col("page_path")).alias("n")).collect()]
    assert got == [1, 2, 3, 4, None, None, None, None, None, None, None]
