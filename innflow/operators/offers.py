"""Crawl pages to room offers: unnesting and lenient typing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.casts import lenient_float, lenient_int, offset_timestamp, strict_date
from innflow.operators.quality import deduplicate, distinct_rows, drop_null_rows
from innflow.schemas import OFFER_COLUMNS, RECORD_FIELDS, ROOM_FIELDS, SILVER_COLUMNS

# How each text column becomes its declared type; other columns are unchanged.
TYPE_CONVERSIONS = {
    "hotel_id": lenient_int,
    "review_count": lenient_float,
    "rating_count": lenient_float,
    "default_rank": lenient_int,
    "price_rank": lenient_int,
    "checkin_date": strict_date,
    "crawled_date": offset_timestamp,
    "room_type_price": lenient_float,
}


def _as_it_is(c: Column) -> Column:
    return c


def flatten_offers(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``record.room_type``, page and record fields repeated.

    A page whose room list is null or empty yields no row. Values are copied
    as they are. ``carry`` names page columns (such as ``file_path``) to keep
    in front of the offer columns.
    """
    exploded = pages.select(
        *carry,
        "pageurl",
        "record",
        F.explode(F.col("record.room_type")).alias("__room"),
    )
    return exploded.select(
        *carry,
        "pageurl",
        *[F.col("record")[f].alias(f) for f in RECORD_FIELDS],
        *[F.col("__room")[f].alias(f) for f in ROOM_FIELDS],
    )


def normalize_types(offers: DataFrame) -> DataFrame:
    """Give offers their declared types; unreadable text becomes null."""
    return offers.withColumns(
        {name: convert(F.col(name)) for name, convert in TYPE_CONVERSIONS.items()}
    )


def typed_offers(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flattened and typed offers in declared column order.

    The same rows as :func:`flatten_offers` with :func:`normalize_types`, but what the offers of a
    page share is converted once a page, before they are unnested.
    """
    def typed(source: str, names: Sequence[str]) -> list[Column]:
        return [TYPE_CONVERSIONS.get(f, _as_it_is)(F.col(source)[f]).alias(f) for f in names]

    shared = pages.select(*carry, "pageurl", *typed("record", RECORD_FIELDS), F.col("record.room_type").alias("__rooms"))
    kept = [*carry, "pageurl", *RECORD_FIELDS]
    offers = shared.select(*kept, F.explode("__rooms").alias("__room"))
    return offers.select(*kept, *typed("__room", ROOM_FIELDS)).select(*carry, *OFFER_COLUMNS)


def complete_offers(
    pages: DataFrame, carry: Sequence[str] = (), columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Distinct typed offers in the silver columns, without those that lack a value or have a NaN.

    Unlike the silver cleaning this needs no null profile, so it gives the same offers however
    the crawl is split. With ``carry``, copies count once for each of its values.
    ``columns`` names the silver columns that are needed; offers that differ elsewhere stay apart.
    """
    typed = typed_offers(pages, carry).select(*carry, *SILVER_COLUMNS)
    complete = drop_null_rows(typed, SILVER_COLUMNS)
    return deduplicate(complete) if columns == SILVER_COLUMNS else distinct_rows(complete, [*carry, *columns])


def cast_failures(pages: DataFrame) -> DataFrame:
    """Per converted column: raw values present, and how many failed to convert.

    Columns: column_name, raw_non_null, failed, failed_pct. One pass.
    """
    raw = flatten_offers(pages)
    aggs = []
    for name, convert in TYPE_CONVERSIONS.items():
        present = F.col(name).isNotNull()
        aggs.append(F.count_if(present).alias(f"{name}__present"))
        aggs.append(F.count_if(present & convert(F.col(name)).isNull()).alias(f"{name}__failed"))
    totals = raw.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__present").alias("raw_non_null"),
                    F.col(f"{name}__failed").alias("failed"),
                )
                for name in TYPE_CONVERSIONS
            ]
        )
    )
    return totals.select(stacked).withColumn(
        "failed_pct",
        F.when(
            F.col("raw_non_null") != 0,
            (F.col("failed") * F.lit(100)).cast("double") / F.col("raw_non_null"),
        ),
    )
