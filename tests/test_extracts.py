"""Loading, cleaning and accepting extracts; all rows are made up or come from the sample tables."""

import datetime as dt
import random

import pytest
from catalog_rows import catalog_frame, catalog_row
from oracle import assert_same, normalised
from pyspark.sql import functions as F
from sample_folders import data_dir

from ticketlens import schemas
from ticketlens.operators import acceptance, cleaning
from ticketlens.operators.ranking import number_rows
from ticketlens.plans import reports
from ticketlens.sources import load_tables


def booking_rows(n=600, seed=3):
    rng = random.Random(seed)
    times = [None, dt.datetime(1970, 1, 1), dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)]
    return [(rng.randint(1, 40), rng.choice([1, 1, 1, 2, 99]), rng.choice(times), rng.choice([None, "", "A::b", "Z::ñ"]))
            for _ in range(n)]


def test_clean_purchases_and_quarantine_add_up_in_any_order(spark, scratch_dir):
    rows, catalog = booking_rows(), catalog_frame(spark, [catalog_row(1), catalog_row(2)])
    results = []
    for i, order in enumerate((rows, rows[::-1])):
        bookings = spark.createDataFrame(order, schemas.BOOKINGS).repartition(3)
        clean, apart = cleaning.load_clean_bookings(bookings, catalog, f"{scratch_dir}/{i}")
        results.append((normalised(clean.collect()), normalised(apart.collect())))
    assert results[0] == results[1]
    clean, apart = results[0]
    assert sum(r[4] for r in clean.elements()) + sum(apart.values()) == len(rows)

    created = dt.datetime(2024, 1, 1, 12)
    reasons = {"no_time": lambda r: r[2] is None, "unknown_event": lambda r: r[1] == 99, "before_creation": lambda r: r[2] <= created}
    expected, latest = [], {}
    for row in rows:
        reason = next((name for name, applies in reasons.items() if applies(row)), None)
        if reason:
            expected.append((*row, reason))
        else:
            version = (row[2], row[3] is not None, (row[3] or "").encode(), row)
            latest[row[:2]] = max(latest.get(row[:2], version), version)
    assert apart == normalised(expected)
    assert {r[:4] for r in clean} == {v[-1] for v in latest.values()}


def test_labels_are_cleaned_once_and_for_all(spark):
    spellings = ["Teatro", "teatro ", "TEATRO", "Teatro", " Ópera", "ópera", "Opera", None, " ", " b", "B"]
    catalog = catalog_frame(spark, [catalog_row(i, s) for i, s in enumerate(spellings)])
    cleaned = cleaning.clean_labels(catalog)
    found = {r.event_id: r.subcategory for r in cleaned.collect()}
    assert [found[i] for i in range(len(spellings))] == [
        "Teatro", "Teatro", "Teatro", "Teatro", "Ópera", "Ópera", "Opera", None, "", "B", "B"]
    assert cleaned.columns == catalog.columns
    assert normalised(cleaning.clean_labels(cleaned).collect()) == normalised(cleaned.collect())


def test_positions_in_a_large_group_cross_ranges(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "hot", "b", None]), rng.randint(0, 50), i) for i in range(3000)]
    frame = spark.createDataFrame(rows, "g string, x int, i int").repartition(5)
    found = {r.i: r.place for r in number_rows(frame, ["g"], ["x", "i"], "place").collect() if r.g is not None}
    for group in ("hot", "b"):
        ordered = sorted((x, i) for g, x, i in rows if g == group)
        assert [found[i] for _, i in ordered] == list(range(1, len(ordered) + 1))


def test_tables_load_by_catalog_name_and_by_path(spark, scratch_dir):
    base = data_dir("odd")
    spark.sql("create database if not exists extract_test")
    for name in schemas.TABLES:
        if name != "bookings":
            spark.read.parquet(f"{base}/{name}.parquet").createOrReplaceTempView(f"view_{name}")
            spark.sql(f"create or replace view extract_test.{name} as select * from parquet.`{base}/{name}.parquet`")
    tables = load_tables(spark, "extract_test", {"bookings": f"{base}/bookings.parquet", "audience_age": "view_audience_age"})
    report = reports.extract_acceptance_report(tables, f"{scratch_dir}/report")
    assert_same(report, base, acceptance.EXTRACT_ACCEPTANCE_REPORT_SQL)


def test_empty_tables_are_reported_and_wrong_types_named(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
    acceptance.check_schemas(tables)
    found = acceptance.acceptance_report(tables).collect()
    assert {r.table_name: tuple(r)[1:] for r in found} == {name: (0, 0, 0, 0, 0) for name in schemas.TABLES}
    tables["bookings"] = tables["bookings"].drop("paid_at").withColumn("event_id", F.lit("x"))
    with pytest.raises(ValueError, match="bookings: event_id is string, not bigint; bookings: paid_at is missing"):
        acceptance.check_schemas(tables)
