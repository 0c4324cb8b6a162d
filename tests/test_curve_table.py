"""The maintained daily curve: batch merges, replays and interrupted merges."""

import os

import pytest
from sample_folders import data_dir
from oracle import normalised
from pyspark.sql import functions as F

from ticketlens.operators import sales
from ticketlens.plans import curve_table
from ticketlens.sources import load_tables


def test_merges_in_any_split_equal_the_whole(spark, scratch_dir):
    t = load_tables(spark, data_dir("sf0.001"))
    bucket = F.pmod(F.xxhash64("booking_id", "paid_at", "payment_method"), F.lit(3))
    table = os.path.join(scratch_dir, "curve")
    for i in [2, 0, 1, 0]:
        curve_table.merge_bookings_batch(spark, table, t.bookings.where(bucket == i), f"part-{i}", t.event_catalog)
    got = curve_table.read_curve_table(spark, table)
    want = sales.sales_curve_per_event(t.bookings, t.event_catalog)
    assert normalised(got.collect()) == normalised(want.collect())


def test_interrupted_merge_is_repeated(spark, scratch_dir):
    t = load_tables(spark, data_dir("sf0.001"))
    table = os.path.join(scratch_dir, "curve")
    half = F.pmod(F.col("booking_id"), F.lit(2)) == 0
    failing = t.bookings.where(half).withColumn("paid_at", F.expr(
        "if(booking_id > 0, cast(raise_error('stopped') as timestamp_ntz), paid_at)"))
    with pytest.raises(Exception, match="stopped"):
        curve_table.merge_bookings_batch(spark, table, failing, "first", t.event_catalog)
    assert curve_table.read_curve_table(spark, table).isEmpty()
    for name, rows in [("first", t.bookings.where(half)), ("2", t.bookings.where(~half))]:
        curve_table.merge_bookings_batch(spark, table, rows, name, t.event_catalog)
    got = curve_table.read_curve_table(spark, table)
    want = sales.sales_curve_per_event(t.bookings, t.event_catalog)
    assert normalised(got.collect()) == normalised(want.collect())


def test_batch_without_counted_rows(spark, scratch_dir):
    t = load_tables(spark, data_dir("sf0.001"))
    table = os.path.join(scratch_dir, "curve")
    curve_table.merge_bookings_batch(spark, table, t.bookings.limit(0), "none", t.event_catalog)
    assert curve_table.read_curve_table(spark, table).isEmpty()
