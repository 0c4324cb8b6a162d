"""Jobs on tables of many files, after a stop, and with extreme or missing counts."""

import shutil

from pyspark.sql import functions as F
from sample_folders import data_dir

from ticketlens import jobs
from ticketlens.operators.curves import exact_l1_numerator
from ticketlens.operators.sales import sales_curve_per_event
from ticketlens.plans.curve_table import merge_bookings_batch, read_curve_table
from ticketlens.sources import load_tables


def test_streams_read_tables_of_many_files(spark, scratch_dir):
    base = data_dir("sf0.001")
    shutil.copy(f"{base}/event_catalog.parquet", scratch_dir)
    spark.read.parquet(f"{base}/bookings.parquet").repartition(3).write.parquet(f"{scratch_dir}/bookings.parquet")
    for job in (jobs.bookings_ingest_incremental, jobs.stream_dedup_bookings, jobs.stream_sales_curve,
                jobs.stream_payment_mix, jobs.stream_hourly_bookings):
        many, one = job(spark, scratch_dir), job(spark, base)
        assert many.count() == one.count() > 0
        assert many.exceptAll(one.select(many.columns)).isEmpty()


def test_distance_of_very_large_events(spark):
    rows = spark.createDataFrame([([0, 4 * 10**8], [4 * 10**8, 4 * 10**8], 4 * 10**8)] * 2,
                                 "a array<long>, b array<long>, total long")
    rows = rows.union(spark.createDataFrame([([0, 9 * 10**9], [9 * 10**9, 9 * 10**9], 9 * 10**9)], rows.schema))
    total = F.col("total")
    got = [r[0] for r in rows.select(exact_l1_numerator(F.col("a"), total, F.col("b"), total)).collect()]
    assert got == [16e16, 16e16, 81e18]


def test_what_a_stopped_merge_leaves_does_not_count(spark, scratch_dir):
    t = load_tables(spark, data_dir("sf0.001"))
    table = f"{scratch_dir}/curve"
    whole = sales_curve_per_event(t.bookings, t.event_catalog)
    # A stop leaves files in Spark's staging folder, or the batch's partition from an earlier attempt.
    for left in (".spark-staging-0/batch_id=b0", "batch_id=b0"):
        whole.limit(5).write.parquet(f"{table}/{left}")
    for _ in range(2):
        merge_bookings_batch(spark, table, t.bookings, "b0", t.event_catalog)
        found = read_curve_table(spark, table)
        assert found.count() == whole.count() > 5
        assert found.exceptAll(whole.select(found.columns)).isEmpty()
