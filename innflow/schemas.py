"""Declared layouts of the crawl feed, the typed offers and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Scalar fields of a crawl record, in feed order.
RECORD_FIELDS = (
    "uniq_id",
    "hotel_id",
    "hotel_name",
    "review_count",
    "rating_count",
    "default_rank",
    "price_rank",
    "ota",
    "checkin_date",
    "crawled_date",
)

# Fields of one room offer inside ``record.room_type``, in feed order.
ROOM_FIELDS = (
    "room_type_breakfast",
    "room_type_cancellation",
    "room_type_name",
    "room_type_occupancy",
    "room_type_price",
)

ROOM_SCHEMA = T.StructType(
    [
        T.StructField("room_type_breakfast", T.StringType()),
        T.StructField("room_type_cancellation", T.StringType()),
        T.StructField("room_type_name", T.StringType()),
        T.StructField("room_type_occupancy", T.LongType()),
        T.StructField("room_type_price", T.StringType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
    + [T.StructField("room_type", T.ArrayType(ROOM_SCHEMA))]
)

# One element of ``root.page`` in a crawl document.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("pageurl", T.StringType()),
        T.StructField("record", RECORD_SCHEMA),
    ]
)

# A whole crawl document: {"root": {"page": [...]}}.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "root",
            T.StructType([T.StructField("page", T.ArrayType(PAGE_SCHEMA))]),
        )
    ]
)

# Flattened offer columns (all raw text except occupancy), in output order.
OFFER_COLUMNS = ("pageurl",) + RECORD_FIELDS + ROOM_FIELDS

# The twelve columns kept in silver when the four rank/count fields are sparse.
SILVER_COLUMNS = (
    "pageurl",
    "uniq_id",
    "hotel_id",
    "hotel_name",
    "ota",
    "checkin_date",
    "crawled_date",
    "room_type_breakfast",
    "room_type_cancellation",
    "room_type_name",
    "room_type_occupancy",
    "room_type_price",
)


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


# Declared silver table layout (column order as declared).
SILVER_TABLE_SCHEMA = _fields(
    [
        ("pageurl", T.StringType()),
        ("uniq_id", T.StringType()),
        ("hotel_id", T.IntegerType()),
        ("hotel_name", T.StringType()),
        ("ota", T.StringType()),
        ("crawled_date", T.TimestampType()),
        ("checkin_date", T.DateType()),
        ("room_type_breakfast", T.StringType()),
        ("room_type_cancellation", T.StringType()),
        ("room_type_name", T.StringType()),
        ("room_type_occupancy", T.LongType()),
        ("room_type_price", T.FloatType()),
    ]
)

REVENUE_SCHEMA = _fields(
    [
        ("hotel_id", T.IntegerType()),
        ("hotel_name", T.StringType()),
        ("revenue", T.IntegerType()),
    ]
)

DEMAND_SCHEMA = _fields(
    [
        ("hotel_id", T.IntegerType()),
        ("hotel_name", T.StringType()),
        ("bookings", T.IntegerType()),
        ("month", T.IntegerType()),
        ("quarter", T.StringType()),
        ("month_quarter", T.StringType()),
        ("demand", T.IntegerType()),
    ]
)

ROOMS_SCHEMA = _fields(
    [
        ("hotel_id", T.IntegerType()),
        ("hotel_name", T.StringType()),
        ("breakfast", T.StringType()),
        ("cancelation", T.StringType()),
        ("room_name", T.StringType()),
        ("avg_price", T.IntegerType()),
        ("avg_num_persons", T.IntegerType()),
        ("bookings", T.IntegerType()),
        ("avg_days_dif", T.IntegerType()),
    ]
)

# Columns every stored table requires to be non-null.
REQUIRED_COLUMNS = ("hotel_id", "hotel_name")
