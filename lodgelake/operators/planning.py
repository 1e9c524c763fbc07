"""Figures that help hosts plan: expected demand and the prices of comparable listings nearby."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.functions.parsing import month_start, review_day
from lodgelake.operators.cleaning import DEDUPLICATE_REVIEWS_SQL, LISTING_GRAIN_CTE, day_sql, deduplicate_reviews
from lodgelake.operators.quality import utc_date

EARTH_RADIUS_M = 6_371_000

# What makes listings one offer when they are compared.
_OFFER = ["room_type", "accommodates", "latitude", "longitude", "price"]
_PAIRS_AT_ONCE = 1 << 20


def demand_forecast(grain: DataFrame, reviews: DataFrame) -> DataFrame:
    """Expected reviews per neighbourhood for the 12 months from the month of the last arrival.

    A month is expected to repeat its count of a year earlier, times the neighbourhood's growth
    over the last two years.  Reviews dated after their arrival are ignored.  Counts are taken per
    listing before the join, so a listing with very many reviews joins as one row per month.
    """
    first = month_start(F.lit(reviews.agg(utc_date(F.max("arrived_at"))).first()[0]).cast("date"))
    dated = deduplicate_reviews(reviews).select("listing_id", review_day("date").alias("day"), utc_date("arrived_at").alias("arrived"))
    per_listing = dated.where("day <= arrived").groupBy("listing_id", month_start("day").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    counted = per_listing.join(grain.select("id", "neighbourhood_cleansed"), F.col("listing_id") == F.col("id"))
    monthly = counted.groupBy("neighbourhood_cleansed", "month").agg(F.sum("n").alias("n"))
    recent = (F.col("month") >= F.add_months(first, -12)) & (F.col("month") < first)
    before = (F.col("month") >= F.add_months(first, -24)) & (F.col("month") < F.add_months(first, -12))
    yearly = monthly.groupBy("neighbourhood_cleansed").agg(
        F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)).alias("recent"),
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).alias("before"),
        F.map_from_entries(F.collect_list(F.when(recent, F.struct("month", "n")))).alias("by_month"),
    )
    growth = F.when((F.col("recent") > 0) & (F.col("before") > 0), F.col("recent") / F.col("before")).otherwise(1.0)
    months = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.add_months(first, i))
    ahead = yearly.select("neighbourhood_cleansed", F.explode(months).alias("month"), growth.alias("growth"), "by_month")
    last_year = F.coalesce(F.try_element_at("by_month", F.add_months("month", -12)), F.lit(0)).cast("bigint")
    rank = F.dense_rank().over(Window.partitionBy("neighbourhood_cleansed").orderBy(F.desc("last_year"))).cast("int")
    return ahead.withColumn("last_year", last_year).select(
        "neighbourhood_cleansed", "month", "last_year", "growth",
        (F.col("last_year") * F.col("growth")).alias("expected"), rank.alias("peak_rank"),
    )


def _nearby_medians(metres: float) -> Callable[[pa.Table], pa.Table]:
    """Number and median price of the other listings around each offer whose home is the group's cube."""
    reach = (2 * EARTH_RADIUS_M * np.sin(min(metres / (2 * EARTH_RADIUS_M), np.pi / 2))) ** 2  # squared, straight through the ground

    def medians(table: pa.Table) -> pa.Table:
        table = table.sort_by("price")
        places = np.stack([table[c].to_numpy() for c in "xyz"])
        prices, listings = table["price"].to_numpy(), table["n"].to_numpy()
        home = np.flatnonzero(table["home"].to_numpy())
        totals, middles = np.zeros(len(home), np.int64), np.zeros(len(home))
        step = max(1, _PAIRS_AT_ONCE // len(prices))
        for first in range(0, len(home), step):
            own = home[first : first + step]
            apart = sum((axis[own, None] - axis) ** 2 for axis in places)
            near = np.where(apart <= reach, listings, 0)
            near[np.arange(len(own)), own] -= 1  # a listing isn't comparable to itself
            upto = near.cumsum(axis=1)
            total = upto[:, -1]
            low, high = (np.minimum((upto <= at[:, None]).sum(axis=1), len(prices) - 1) for at in ((total - 1) // 2, total // 2))
            totals[first : first + step], middles[first : first + step] = total, (prices[low] + prices[high]) / 2
        found = table.select(_OFFER).take(pa.array(home))
        return found.append_column("comparables", pa.array(totals)).append_column("median_price", pa.array(middles, mask=totals == 0))

    return medians


def comparable_listing_prices(grain: DataFrame, metres: float = 500) -> DataFrame:
    """Each priced listing against the median price of listings of its room type and size nearby.

    Listings that agree in position, type, size and price form one offer with a count, so a
    building full of equal flats is compared once.  Space is cut into cubes: an offer has its home in
    one cube and is also sent to the few others that its radius touches, so each cube holds all that
    its own offers are compared with.  Pairs are only ever made inside a task, some at a time.
    """
    priced = grain.where("price > 0").select("id", *_OFFER)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    reach = metres * 1.001 + 0.01  # a little more than the radius, against rounding
    side = 2 * reach
    sent = priced.groupBy(*_OFFER).agg(F.count(F.lit(1)).alias("n")).withColumns({c: EARTH_RADIUS_M * v for c, v in axes.items()})
    for c in axes:
        touched = F.sequence(F.floor((F.col(c) - reach) / side), F.floor((F.col(c) + reach) / side))
        sent = sent.withColumn(f"c{c}", F.explode(touched))
    home = reduce(and_, (F.col(f"c{c}") == F.floor(F.col(c) / side) for c in axes))
    types = "room_type string, accommodates int, latitude double, longitude double, price double, comparables long, median_price double"
    medians = sent.withColumn("home", home).groupBy("room_type", "accommodates", "cx", "cy", "cz").applyInArrow(_nearby_medians(metres), types)
    return priced.join(medians, _OFFER).select(
        "id", "price", "comparables", "median_price", (F.col("price") - F.col("median_price")).alias("difference"))


# --- The same results as SQL (DuckDB), over views named listings and reviews ---------------

DEMAND_FORECAST_SQL = f"""WITH {LISTING_GRAIN_CTE},
first AS (SELECT date_trunc('month', CAST(timezone('UTC', max(arrived_at)) AS DATE)) AS m0 FROM reviews),
counted AS (SELECT neighbourhood_cleansed, date_trunc('month', {day_sql('date')}) AS month
  FROM ({DEDUPLICATE_REVIEWS_SQL}) r JOIN listing_grain g ON g.id = r.listing_id
  WHERE {day_sql('date')} <= CAST(timezone('UTC', arrived_at) AS DATE)),
growth AS (SELECT neighbourhood_cleansed,
    count(*) FILTER (WHERE month >= m0 - INTERVAL 12 MONTH AND month < m0) AS recent,
    count(*) FILTER (WHERE month >= m0 - INTERVAL 24 MONTH AND month < m0 - INTERVAL 12 MONTH) AS before
  FROM counted, first GROUP BY 1),
ahead AS (SELECT g.*, m0 + to_months(CAST(i AS INTEGER)) AS month FROM growth g, first, range(12) t(i)),
expected AS (SELECT a.neighbourhood_cleansed, CAST(a.month AS DATE) AS month, count(c.month) AS last_year,
    CASE WHEN recent > 0 AND before > 0 THEN recent / before ELSE 1.0 END AS growth
  FROM ahead a LEFT JOIN counted c
    ON c.neighbourhood_cleansed = a.neighbourhood_cleansed AND c.month = a.month - INTERVAL 12 MONTH
  GROUP BY a.neighbourhood_cleansed, a.month, recent, before)
SELECT neighbourhood_cleansed, month, last_year, growth, last_year * growth AS expected,
  CAST(dense_rank() OVER (PARTITION BY neighbourhood_cleansed ORDER BY last_year DESC) AS INTEGER) AS peak_rank
FROM expected"""

COMPARABLE_LISTING_PRICES_SQL = f"""WITH {LISTING_GRAIN_CTE},
p AS (SELECT id, room_type, accommodates, latitude, longitude, price FROM listing_grain WHERE price > 0)
SELECT a.id, a.price, count(b.id) AS comparables, median(b.price) AS median_price, a.price - median(b.price) AS difference
FROM p a LEFT JOIN p b ON a.room_type = b.room_type AND a.accommodates = b.accommodates AND a.id <> b.id
  AND 2 * {EARTH_RADIUS_M} * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 500
GROUP BY a.id, a.price"""
