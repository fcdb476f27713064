"""What an offer should cost, judged by the offers of other listings.

Prices are compared as logarithms, so that a room twice as dear as another counts the same in a
cheap hotel and in an expensive one. A hotel and a kind of room are each described by their mean;
together they say what the room should cost there, and the more other listings offer that very
room in that hotel, the more their own mean counts. Site, breakfast, cancellation, occupancy and
dates are left out: within one hotel and kind of room each explains less than a thousandth of
the differences in price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Logarithms are added up as whole millionths. That is exact, so taking a listing's own prices out
# of a sum leaves no trace of them.
_MILLION = 1_000_000
# How many offers the more general estimate counts for.
PRIOR = 0.3

_LEVELS = {"hotel": ["hotel_id"], "room": ["room"], "both": ["hotel_id", "room"]}


def _totals(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("n").alias(f"{name}_n"), F.sum("logs").alias(f"{name}_logs"))


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which nulls are equal; the keys stay once."""
    renamed = right.withColumnsRenamed({k: f"{k}__r" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"{k}__r")) for k in keys]
    return left.join(renamed, same, "left").drop(*[f"{k}__r" for k in keys])


def with_expected_price(offers: DataFrame) -> DataFrame:
    """Every offer with ``expected_price``, learned from all listings but its own.

    A listing is one exact ``uniq_id`` (offers without one count as one listing). Prices that are
    null, infinite, NaN or not above 0 teach nothing, but their offers get an expected price too.
    It is null only when no other listing has a usable price. Offers are first added up per
    listing, hotel and room, and hotels and rooms from those sums, so a hotel with very many
    offers is never gathered in one task.
    """
    price = F.col("room_type_price").cast("double")
    usable = (price > 0) & (price < float("inf")) & ~F.isnan(price)
    log = F.when(usable, F.round(F.ln(price) * _MILLION).cast("decimal(12,0)"))
    keyed = offers.withColumn("room", F.lower(F.trim("room_type_name")))
    keys = ["uniq_id", "hotel_id", "room"]
    sums = keyed.groupBy(*keys).agg(F.count(log).alias("n"), F.coalesce(F.sum(log), F.lit(0)).cast("decimal(28,0)").alias("logs"))

    everything = sums.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("logs"), F.lit(0))).first()
    found = sums.withColumns({"all_n": F.lit(everything[0]), "all_logs": F.lit(everything[1])})
    for name, level in _LEVELS.items():
        found = _join(found, _totals(sums, level, name), level)

    def others(name: str, level: list[str]) -> tuple[Column, Column]:
        """Number and sum of the other listings' logarithms."""
        own = Window.partitionBy("uniq_id", *level)
        n = F.col(f"{name}_n") - F.sum("n").over(own)
        logs = F.col(f"{name}_logs") - F.sum("logs").over(own)
        return n.cast("double"), logs.cast("double") / _MILLION

    others_of = {name: others(name, level) for name, level in {"all": [], **_LEVELS}.items()}
    found = found.select(*keys, *[c.alias(f"{name}_{part}") for name, pair in others_of.items() for part, c in zip(("n", "sum"), pair)])

    def mean(name: str, prior: Column) -> Column:
        return (F.col(f"{name}_sum") + PRIOR * prior) / (F.col(f"{name}_n") + PRIOR)

    usual = F.when(F.col("all_n") > 0, F.col("all_sum") / F.col("all_n"))
    expected = mean("both", mean("hotel", usual) + mean("room", usual) - usual)
    learned = found.select(*keys, F.exp(expected).alias("expected_price"))
    return _join(keyed, learned, keys).select(*offers.columns, "expected_price")
