"""Explicit schemas for every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(20, 3)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


WATCHLIST = _s(
    ("entry_no", LongType()),
    ("code", StringType()),
    ("market", StringType()),
    ("name_zh", StringType()),
    ("name_ko", StringType()),
    ("sector", StringType()),
)

FILING_PAGES = _s(
    ("path", StringType()),
    ("host_rank", IntegerType()),
    ("market", StringType()),
    ("period", DateType()),
    ("suffix", IntegerType()),
    ("status", IntegerType()),
    ("content", BinaryType()),
    ("fetched_at", TimestampType()),
)

API_RESPONSES = _s(
    ("request_id", LongType()),
    ("data_id", StringType()),
    ("start_date", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

REVENUE_STORE = _s(
    ("date", StringType()),
    ("code", StringType()),
    ("name_zh", StringType()),
    ("market", StringType()),
    ("revenue", AMOUNT),
    ("name_ko", StringType()),
    ("sector", StringType()),
)

FAVOURITE_EVENTS = _s(
    ("event_id", LongType()),
    ("user_id", LongType()),
    ("code", StringType()),
    ("action", StringType()),
    ("event_time", TimestampType()),
    ("received_at", TimestampType()),
)

MIRROR_HOSTS = _s(
    ("host_rank", IntegerType()),
    ("host", StringType()),
    ("role", StringType()),
)

TABLES = {
    "watchlist": WATCHLIST,
    "filing_pages": FILING_PAGES,
    "api_responses": API_RESPONSES,
    "revenue_store": REVENUE_STORE,
    "favourite_events": FAVOURITE_EVENTS,
    "mirror_hosts": MIRROR_HOSTS,
}

# The JSON body of one fallback API response.  Only the fields the ingest
# reads are declared; unknown fields are ignored by from_json.
API_RECORD = _s(
    ("date", StringType()),
    ("stock_id", StringType()),
    ("country", StringType()),
    ("revenue", DecimalType(38, 3)),
    ("revenue_month", IntegerType()),
    ("revenue_year", IntegerType()),
)
API_BODY = StructType(
    [
        StructField("msg", StringType(), True),
        StructField("status", IntegerType(), True),
        StructField("data", ArrayType(API_RECORD, True), True),
    ]
)
