"""Streaming jobs: results after stops and restarts equal the batch answers."""

import os

from sample_folders import data_dir
from oracle import normalised
from pyspark.sql import functions as F

from ticketlens import schemas
from ticketlens.operators import sales
from ticketlens.sources import load_tables
from ticketlens.streaming import bookings as streams


def split_into_files(spark, base, folder, parts=4):
    """Write the sample bookings as several arrival files, oldest first."""
    rows = load_tables(spark, base).bookings.withColumn("part", F.pmod(F.xxhash64("booking_id", "paid_at"), F.lit(parts)))
    for i in range(parts):
        rows.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"landing-{i}"))
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    for i in range(parts):
        src = os.path.join(folder, f"landing-{i}")
        name = next(n for n in os.listdir(src) if n.endswith(".parquet"))
        os.link(os.path.join(src, name), os.path.join(landing, f"bookings-{i:04d}.parquet"))
    return landing


def run_in_two_sittings(spark, landing, run_dir, start_query):
    """First sitting sees half the files, second resumes from the checkpoint and sees the rest."""
    files = sorted(os.listdir(landing))
    first = os.path.join(run_dir, "arrivals")
    os.makedirs(first)
    for name in files[: len(files) // 2]:
        os.link(os.path.join(landing, name), os.path.join(first, name))
    q = start_query(streams.bookings_stream(spark, first, max_files_per_trigger=1))
    q.awaitTermination()
    for name in files[len(files) // 2:]:
        os.link(os.path.join(landing, name), os.path.join(first, name))
    q = start_query(streams.bookings_stream(spark, first, max_files_per_trigger=1))
    q.awaitTermination()


def test_curve_stream_survives_restart(spark, scratch_dir):
    base = data_dir("sf0.001")
    t = load_tables(spark, base)
    landing = split_into_files(spark, base, scratch_dir)
    table, ckpt = os.path.join(scratch_dir, "curve"), os.path.join(scratch_dir, "ckpt")
    agg = streams.sales_curve_counts(t.event_catalog)
    keys = ["event_id", "days_on_sale"]
    run_in_two_sittings(spark, landing, scratch_dir,
                        lambda s: streams.stream_partial_counts(s, table, ckpt, agg))
    got = streams.read_counts(spark, table, keys, "purchases")
    want = sales.sales_curve_per_event(t.bookings, t.event_catalog)
    assert normalised(got.collect()) == normalised(want.select(*got.columns).collect())


def test_dedup_and_ingest_survive_restart(spark, scratch_dir):
    base = data_dir("sf0.001")
    t = load_tables(spark, base)
    landing = split_into_files(spark, base, scratch_dir)
    dedup, ingest = os.path.join(scratch_dir, "dedup"), os.path.join(scratch_dir, "ingest")

    def start(stream):
        return streams.dedup_bookings(stream, dedup, os.path.join(scratch_dir, "ckpt-dedup"))

    run_in_two_sittings(spark, landing, os.path.join(scratch_dir, "a"), start)
    got = spark.read.schema(schemas.BOOKINGS).parquet(dedup)
    assert normalised(got.collect()) == normalised(t.bookings.distinct().collect())

    def start_ingest(stream):
        return streams.ingest_bookings(stream, ingest, os.path.join(scratch_dir, "ckpt-ingest"))

    run_in_two_sittings(spark, landing, os.path.join(scratch_dir, "b"), start_ingest)
    kept = spark.read.parquet(ingest).drop("paid_date_local").select(*t.bookings.columns)
    assert normalised(kept.collect()) == normalised(t.bookings.collect())
