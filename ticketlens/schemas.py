"""Declared schemas of the input tables.

Timestamps are ``timestamp_ntz`` holding UTC wall time; money is
``decimal(18,2)``. Readers cast to these types and pass any extra columns
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EVENT_CATALOG = _schema(
    ("event_id", T.LongType()),
    ("name", T.StringType()),
    ("subcategory", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("subdomain", T.StringType()),
    ("channel_type", T.StringType()),
    ("average_ticket_price", MONEY),
    ("bookings_completed", T.LongType()),
    ("tickets_sold", T.LongType()),
    ("tickets_sold_with_cost", T.LongType()),
    ("total_ticket_sales", MONEY),
    ("created_at", TS),
    ("activated_at", TS),
    ("first_booking_intended_at", TS),
    ("started_at", TS),
    ("ended_at", TS),
)

BOOKINGS = _schema(
    ("booking_id", T.LongType()),
    ("event_id", T.LongType()),
    ("paid_at", TS),
    ("payment_method", T.StringType()),
)

FUNNEL_PAGEVIEWS = _schema(
    ("subdomain", T.StringType()),
    ("page_path", T.StringType()),
    ("pageviews", T.LongType()),
)

FUNNEL_BY_MEDIUM = _schema(
    ("subdomain", T.StringType()),
    ("page_path", T.StringType()),
    ("medium", T.StringType()),
    ("pageviews", T.LongType()),
)

FUNNEL_BY_SOURCE_MEDIUM = _schema(
    ("subdomain", T.StringType()),
    ("page_path", T.StringType()),
    ("source_medium", T.StringType()),
    ("pageviews", T.LongType()),
)

AUDIENCE_AGE = _schema(
    ("event_id", T.LongType()),
    ("age_bracket", T.StringType()),
    ("total_bookings", T.LongType()),
)

AUDIENCE_GENDER = _schema(
    ("event_id", T.LongType()),
    ("gender", T.StringType()),
    ("total_bookings", T.LongType()),
)

AUDIENCE_GENDER_AGE = _schema(
    ("event_id", T.LongType()),
    ("gender", T.StringType()),
    ("age_bracket", T.StringType()),
    ("total_bookings", T.LongType()),
)

AUDIENCE_CITY = _schema(
    ("event_id", T.LongType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("total_bookings", T.LongType()),
)

CITY_GAZETTEER = _schema(
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
)

BOOKING_ITEMS = _schema(
    ("booking_id", T.LongType()),
    ("event_id", T.LongType()),
    ("line_no", T.LongType()),
    ("zone", T.StringType()),
    ("tickets", T.LongType()),
    ("amount", MONEY),
)

PAGE_HITS = _schema(
    ("visitor_id", T.LongType()),
    ("hit_at", TS),
    ("subdomain", T.StringType()),
    ("page_path", T.StringType()),
    ("source_medium", T.StringType()),
)

# The tables that the dashboard pages read.
TABLES: dict[str, T.StructType] = {
    "event_catalog": EVENT_CATALOG,
    "bookings": BOOKINGS,
    "funnel_pageviews": FUNNEL_PAGEVIEWS,
    "funnel_by_medium": FUNNEL_BY_MEDIUM,
    "funnel_by_source_medium": FUNNEL_BY_SOURCE_MEDIUM,
    "audience_age": AUDIENCE_AGE,
    "audience_gender": AUDIENCE_GENDER,
    "audience_gender_age": AUDIENCE_GENDER_AGE,
    "audience_city": AUDIENCE_CITY,
    "city_gazetteer": CITY_GAZETTEER,
}

# The raw records from which totals and funnel tables are built.
RAW_TABLES: dict[str, T.StructType] = {"booking_items": BOOKING_ITEMS, "page_hits": PAGE_HITS}
ALL_TABLES = TABLES | RAW_TABLES
