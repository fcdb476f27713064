"""The three hotel reports and the views derived from them.

"Bookings" and "revenue" are counts and price sums of crawled room offers.
Every report is one grouped aggregate with partial (map-side) aggregation,
so the hotel holding a large share of all offers sends only one partial row
per map task through the shuffle. The demand window runs over the
aggregated rows (at most 13 months per hotel name), never over raw offers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innflow.functions.calendar import month_quarter_label, quarter_label, utc_date, year_month
from innflow.functions.numeric import checked_int, price_sum, round_half_away
from innflow.operators.ranking import with_positions

HOTEL_KEYS = ["hotel_id", "hotel_name"]
ROOM_KEYS = ["hotel_id", "hotel_name", "room_type_breakfast", "room_type_cancellation", "room_type_name"]


def _keys_present(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def revenue_totals(offers: DataFrame) -> DataFrame:
    """Per exact (hotel_id, hotel_name): unrounded price sum and rounded INT revenue."""
    totals = (
        _keys_present(offers, HOTEL_KEYS)
        .groupBy(*HOTEL_KEYS)
        .agg(price_sum("room_type_price").alias("price_total"))
    )
    return totals.withColumn(
        "revenue", checked_int(round_half_away(F.col("price_total")), "revenue")
    )


def hotel_revenue(offers: DataFrame) -> DataFrame:
    """Rounded total offer price per hotel id and exact name."""
    return revenue_totals(offers).select("hotel_id", "hotel_name", "revenue")


def revenue_ranking(offers: DataFrame) -> DataFrame:
    """hotel_revenue with a gap-free position: highest unrounded total first.

    Ties go to the smaller hotel_id, then the smaller name (code-point order).
    """
    order = [F.col("price_total").desc(), F.col("hotel_id").asc(), F.col("hotel_name").asc()]
    return with_positions(revenue_totals(offers), order).select(
        "hotel_id", "hotel_name", "revenue", "position"
    )


def monthly_demand(offers: DataFrame) -> DataFrame:
    """Offers per hotel and check-in month (years pooled), with quarter labels.

    demand is this row's bookings minus the previous row's of the same
    hotel_id (months ascending with the missing month first, then name), or
    minus 0 for the hotel's first row. Missing months are not filled.
    """
    return demand_of(month_counts(offers))


def month_counts(offers: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Offers per exact hotel and check-in month (years pooled): hotel_id, hotel_name, month, n.

    ``apart`` names columns, put in front, whose values are counted apart.
    """
    months = _keys_present(offers, HOTEL_KEYS).withColumn("month", F.month("checkin_date"))
    return months.groupBy(*apart, *HOTEL_KEYS, "month").agg(F.count(F.lit(1)).alias("n"))


def demand_of(counts: DataFrame) -> DataFrame:
    """The demand report from :func:`month_counts`."""
    previous = Window.partitionBy("hotel_id").orderBy(
        F.col("month").asc_nulls_first(), F.col("hotel_name").asc()
    )
    quarter = quarter_label(F.col("month"))
    return counts.select(
        "hotel_id",
        "hotel_name",
        checked_int(F.col("n"), "bookings").alias("bookings"),
        "month",
        quarter.alias("quarter"),
        month_quarter_label(F.col("month"), quarter).alias("month_quarter"),
        checked_int(
            F.col("n") - F.coalesce(F.lag("n").over(previous), F.lit(0)), "demand"
        ).alias("demand"),
    )


def rooms_overview(offers: DataFrame) -> DataFrame:
    """Per hotel and room kind: rounded mean price, occupancy and lead time, offer count.

    One aggregate over the five keys; rows with a null key are left out.
    Lead time is days from the UTC date of the crawl to check-in.
    """
    lead_days = F.datediff(F.col("checkin_date"), utc_date(F.col("crawled_date")))
    grouped = (
        _keys_present(offers, ROOM_KEYS)
        .groupBy(*ROOM_KEYS)
        .agg(
            F.avg("room_type_price").alias("p"),
            F.avg("room_type_occupancy").alias("o"),
            F.count("crawled_date").alias("b"),
            F.avg(lead_days).alias("d"),
        )
    )
    return grouped.select(
        "hotel_id",
        "hotel_name",
        F.col("room_type_breakfast").alias("breakfast"),
        F.col("room_type_cancellation").alias("cancelation"),
        F.col("room_type_name").alias("room_name"),
        checked_int(round_half_away(F.col("p")), "avg_price").alias("avg_price"),
        checked_int(round_half_away(F.col("o")), "avg_num_persons").alias("avg_num_persons"),
        checked_int(F.col("b"), "bookings").alias("bookings"),
        checked_int(round_half_away(F.col("d")), "avg_days_dif").alias("avg_days_dif"),
    )


ROOM_SUMS = ("price_units", "price_rest", "priced", "persons", "with_persons", "bookings", "lead_days", "with_lead")


def room_sums(offers: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """The sums behind :func:`rooms_overview`, which add up over any split of the offers.

    Prices count in units of 2**-30, which most are whole multiples of, so their order changes
    nothing; ``price_rest`` takes those too large for such units. ``apart`` names columns, put in
    front, whose values are added up apart.
    """
    price = F.col("room_type_price").cast("double")
    units = (price * F.lit(float(2**30))).try_cast("decimal(28,0)")
    lead_days = F.datediff(F.col("checkin_date"), utc_date(F.col("crawled_date")))
    return (
        _keys_present(offers, ROOM_KEYS)
        .groupBy(*apart, *ROOM_KEYS)
        .agg(
            F.sum(units).alias("price_units"),
            F.sum(F.when(units.isNull(), price)).alias("price_rest"),
            F.count("room_type_price").alias("priced"),
            F.sum("room_type_occupancy").alias("persons"),
            F.count("room_type_occupancy").alias("with_persons"),
            F.count("crawled_date").alias("bookings"),
            F.sum(lead_days).alias("lead_days"),
            F.count(lead_days).alias("with_lead"),
        )
    )


def rooms_of(sums: DataFrame) -> DataFrame:
    """The room report from :func:`room_sums`; each mean is over single offers."""
    price = F.coalesce(F.col("price_units").cast("double") / F.lit(float(2**30)), F.lit(0.0)) + F.coalesce("price_rest", F.lit(0.0))

    def mean(total: Column, count: str, name: str) -> Column:
        return checked_int(round_half_away(F.when(F.col(count) > 0, total / F.col(count))), name).alias(name)

    return sums.select(
        "hotel_id",
        "hotel_name",
        F.col("room_type_breakfast").alias("breakfast"),
        F.col("room_type_cancellation").alias("cancelation"),
        F.col("room_type_name").alias("room_name"),
        mean(price, "priced", "avg_price"),
        mean(F.col("persons"), "with_persons", "avg_num_persons"),
        checked_int(F.col("bookings"), "bookings").alias("bookings"),
        mean(F.col("lead_days"), "with_lead", "avg_days_dif"),
    )


def demand_consistency(demand: DataFrame) -> DataFrame:
    """Per hotel_id: do the demand values add up to the last listed month's bookings?"""
    order_key = F.struct(F.coalesce(F.col("month"), F.lit(0)), F.col("hotel_name"))
    return (
        demand.groupBy("hotel_id")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.sum("demand").cast("bigint").alias("demand_sum"),
            F.max_by("bookings", order_key).cast("bigint").alias("last_bookings"),
        )
        .withColumn("consistent", F.col("demand_sum") == F.col("last_bookings"))
        .select("hotel_id", "months", "demand_sum", "last_bookings", "consistent")
    )


def hotel_name_conflicts(offers: DataFrame) -> DataFrame:
    """Hotel ids seen under two or more exact names, with the names and offer count."""
    per_name = offers.groupBy("hotel_id", "hotel_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_name.groupBy("hotel_id")
        .agg(
            F.count("hotel_name").alias("name_count"),
            F.sort_array(F.collect_list("hotel_name")).alias("names"),
            F.sum("n").cast("bigint").alias("offers"),
        )
        .where(F.col("name_count") >= 2)
        .select("hotel_id", "name_count", "names", "offers")
    )


def stale_revenue(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored revenue rows whose pair now has a different computed revenue."""
    cur = current.select(*HOTEL_KEYS, F.col("revenue").alias("current_revenue"))
    old = stored.select(*HOTEL_KEYS, F.col("revenue").alias("stored_revenue")).distinct()
    return (
        old.join(cur, HOTEL_KEYS, "inner")
        .where(~F.col("stored_revenue").eqNullSafe(F.col("current_revenue")))
        .select(
            *HOTEL_KEYS,
            "stored_revenue",
            "current_revenue",
            (F.col("current_revenue").cast("bigint") - F.col("stored_revenue").cast("bigint")).alias(
                "difference"
            ),
        )
    )


def orphan_pairs(stored: DataFrame, offers: DataFrame) -> DataFrame:
    """Stored (hotel_id, hotel_name) pairs that no offer holds any more, with their row count."""
    stored_pairs = stored.groupBy(*HOTEL_KEYS).agg(F.count(F.lit(1)).alias("stored_rows"))
    # One row per live pair (combined map-side), so a hotel holding many
    # offers does not pile its rows onto one task of the anti join.
    live = offers.select(*HOTEL_KEYS).distinct()
    return stored_pairs.join(live, HOTEL_KEYS, "left_anti")


def approx_hotels_by_month(offers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per check-in 'yyyy-MM': estimated distinct hotel ids and the exact offer count."""
    return (
        offers.where(F.col("checkin_date").isNotNull())
        .groupBy(year_month(F.col("checkin_date")).alias("month"))
        .agg(
            F.approx_count_distinct("hotel_id", rsd).alias("hotels"),
            F.count(F.lit(1)).alias("offers"),
        )
        .withColumn("exact", F.lit(False))
    )


def checkin_before_crawl(offers: DataFrame) -> DataFrame:
    """Per exact hotel: offers whose check-in precedes the UTC crawl date, and their share.

    Such offers were crawled after the stay began; a high share points at a
    crawl that lags behind its listings.
    """
    early = F.col("checkin_date") < utc_date(F.col("crawled_date"))
    return (
        _keys_present(offers, HOTEL_KEYS)
        .groupBy(*HOTEL_KEYS)
        .agg(F.count(F.lit(1)).alias("offers"), F.count_if(early).alias("early_offers"))
        .withColumn(
            "early_pct",
            F.when(F.col("offers") != 0, (F.col("early_offers") * F.lit(100)).cast("double") / F.col("offers")),
        )
        .select("hotel_id", "hotel_name", "offers", "early_offers", "early_pct")
    )


def site_prices(offers: DataFrame) -> DataFrame:
    """What each booking site asks at least for the same stay, next to the best price of all sites.

    A stay is one exact hotel, room kind and check-in date. Offers without a price, or with NaN,
    are left out. Prices are first reduced to one per stay and site, combined map-side; only those
    are compared within a stay.
    """
    stay = [*ROOM_KEYS, "checkin_date"]
    lowest = (
        offers.where(F.col("room_type_price").isNotNull() & ~F.isnan("room_type_price"))
        .groupBy(*stay, "ota")
        .agg(F.min("room_type_price").alias("lowest_price"))
    )
    same_stay = Window.partitionBy(*stay)
    return lowest.select(
        "hotel_id",
        "hotel_name",
        F.col("room_type_breakfast").alias("breakfast"),
        F.col("room_type_cancellation").alias("cancelation"),
        F.col("room_type_name").alias("room_name"),
        "checkin_date",
        "ota",
        "lowest_price",
        F.min("lowest_price").over(same_stay).alias("best_price"),
        F.count(F.lit(1)).over(same_stay).alias("ota_count"),
    )


def demand_calendar(offers: DataFrame) -> DataFrame:
    """Offers per exact hotel and calendar month, years apart and empty months included.

    Months run from the hotel's first to its last check-in month. demand is the change from the
    calendar month before, or from 0 in the first month. Offers without a check-in date are left
    out. Gaps are filled on the counted months, never on offers.
    """
    counts = (
        _keys_present(offers, [*HOTEL_KEYS, "checkin_date"])
        .groupBy(*HOTEL_KEYS, F.trunc("checkin_date", "month").alias("listed"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy(*HOTEL_KEYS).orderBy("listed")
    adjacent = F.lag("listed").over(in_order) == F.add_months("listed", -1)
    filled = counts.select(
        *HOTEL_KEYS,
        "listed",
        "n",
        F.when(adjacent, F.lag("n").over(in_order)).otherwise(0).alias("before"),
        F.coalesce(F.add_months(F.lead("listed").over(in_order), -1), F.col("listed")).alias("until"),
    ).select(*HOTEL_KEYS, "n", "before", F.posexplode(F.expr("sequence(listed, until, interval 1 month)")).alias("gap", "first_day"))
    bookings = F.when(F.col("gap") == 0, F.col("n")).otherwise(0)
    previous = F.when(F.col("gap") == 0, F.col("before")).when(F.col("gap") == 1, F.col("n")).otherwise(0)
    return filled.select(
        *HOTEL_KEYS,
        year_month(F.col("first_day")).alias("month"),
        quarter_label(F.month("first_day")).alias("quarter"),
        checked_int(bookings, "bookings").alias("bookings"),
        checked_int(bookings - previous, "demand").alias("demand"),
    )


def price_quantiles(offers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per exact hotel: approximate quartiles of offer prices (rank error about 1/accuracy).

    Quantile sketches are merged map-side, so a hotel with a large share of
    the offers does not gather its prices in one task.
    """
    q = F.percentile_approx("room_type_price", [0.25, 0.5, 0.75], accuracy)
    return (
        _keys_present(offers, HOTEL_KEYS)
        .where(F.col("room_type_price").isNotNull() & ~F.isnan("room_type_price"))
        .groupBy(*HOTEL_KEYS)
        .agg(F.count(F.lit(1)).alias("offers"), q.alias("q"), F.min("room_type_price").alias("min_price"),
             F.max("room_type_price").alias("max_price"))
        .select(
            "hotel_id",
            "hotel_name",
            "offers",
            "min_price",
            F.col("q")[0].alias("p25_price"),
            F.col("q")[1].alias("median_price"),
            F.col("q")[2].alias("p75_price"),
            "max_price",
        )
    )


ROOM_KIND_KEYS = ["hotel_id", "hotel_name", "room_type_breakfast", "room_type_cancellation", "room_type_name"]


def price_changes(offers_by_file: DataFrame, file_order: DataFrame) -> DataFrame:
    """Mean price per hotel room kind in each snapshot, and its change from the previous one.

    ``offers_by_file`` holds offers tagged with ``file_path``; ``file_order``
    gives each snapshot's ``snapshot_rank`` (1 = oldest). The window runs over
    aggregated rows: one per room kind and snapshot.
    """
    per_file = (
        _keys_present(offers_by_file, ROOM_KIND_KEYS)
        .where(F.col("room_type_price").isNotNull())
        .groupBy("file_path", *ROOM_KIND_KEYS)
        .agg(F.count(F.lit(1)).alias("offers"), F.avg("room_type_price").alias("mean_price"))
        .join(file_order.select("file_path", "snapshot_rank"), "file_path")
    )
    history = Window.partitionBy(*ROOM_KIND_KEYS).orderBy("snapshot_rank")
    previous = F.lag("mean_price").over(history)
    return per_file.select(
        "file_path",
        "snapshot_rank",
        *ROOM_KIND_KEYS,
        "offers",
        "mean_price",
        previous.alias("previous_mean_price"),
        (F.col("mean_price") - previous).alias("price_change"),
    )


def name_history(offers_by_file: DataFrame, file_order: DataFrame) -> DataFrame:
    """Per exact (hotel_id, hotel_name): first and last snapshot holding it, and how often.

    Offers are first counted per pair and snapshot (combined map-side), so a
    hotel with many offers sends one partial row per task and snapshot.
    """
    per_file = (
        _keys_present(offers_by_file, HOTEL_KEYS)
        .groupBy(*HOTEL_KEYS, "file_path")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(file_order.select("file_path", "snapshot_rank"), "file_path")
    )
    return per_file.groupBy(*HOTEL_KEYS).agg(
        F.min_by("file_path", "snapshot_rank").alias("first_snapshot"),
        F.max_by("file_path", "snapshot_rank").alias("last_snapshot"),
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("n").cast("bigint").alias("offers"),
    )
