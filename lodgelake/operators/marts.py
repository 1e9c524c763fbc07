"""Market summaries over the listing grain and the review feed.

Listing statistics are computed on one clean row per listing (the latest scrape).
Review statistics de-duplicate review ids first.  Heavy inputs are pre-aggregated
before any join, so a listing that holds a large share of all reviews reaches the
join as a handful of rows (one per month, or one per reviewer) rather than as a hot
partition; partial aggregation absorbs hot groups map-side.  Windows run only over
aggregated rows, or carry a rank filter that Spark turns into a per-partition limit
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.functions.parsing import month_start, parse_money, parse_percent, review_day, zero_fill
from lodgelake.operators.cleaning import (
    LATEST_LISTING_SQL,
    LISTING_GRAIN_CTE,
    REVIEW_FACTS_CTE,
    day_sql,
    latest_listing_per_id,
    money_sql,
    percent_sql,
    fill_sql,
    require_columns,
    review_facts,
)

SEGMENT = ["neighbourhood_cleansed", "room_type"]


def _rated(rating: str = "review_scores_rating") -> Column:
    """A usable 0..10 rating: 0 means unknown and values above 10 are on another scale."""
    return (F.col(rating) > 0) & (F.col(rating) <= 10)


def _priced_mean(price: str = "price") -> Column:
    return F.avg(F.when(F.col(price) > 0, F.col(price)))


def _ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows under ``order`` with a gapless ``rank`` 1..k.

    ``orderBy().limit(k)`` is a per-partition top-k followed by one merge of k rows per
    partition; the rank is then numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def price_by_segment(grain: DataFrame) -> DataFrame:
    """Listings and mean nightly price per neighbourhood and room type (price 0 = unknown)."""
    return grain.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("price") > 0, 1)).alias("priced_listings"),
        _priced_mean().alias("mean_price"),
    )


def top_neighbourhoods(grain: DataFrame, k: int = 10) -> DataFrame:
    """The k neighbourhoods with the best mean rating among rated listings."""
    agg = grain.where(_rated()).groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("rated_listings"),
        F.avg("review_scores_rating").alias("mean_rating"),
    )
    order = [F.col("mean_rating").desc(), F.col("neighbourhood_cleansed").asc()]
    return _ranked(agg, order, k).select("rank", "neighbourhood_cleansed", "rated_listings", "mean_rating")


def _monthly_listing_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per (listing, month) for reviews with a valid day."""
    facts = review_facts(reviews).where(F.col("day").isNotNull() & F.col("listing_id").isNotNull())
    return facts.groupBy("listing_id", month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )


def demand_by_month(grain: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews, active listings and their mean availability per review month, with a dense
    rank of months by review count (1 = peak).  Reviews stand in for bookings."""
    per = _monthly_listing_reviews(reviews)
    j = per.join(grain.select("id", "availability_365"), per["listing_id"] == grain["id"])
    monthly = j.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.count(F.lit(1)).alias("active_listings"),
        F.avg("availability_365").alias("mean_availability"),
    )
    w = Window.orderBy(F.col("reviews").desc())
    return monthly.withColumn("rank", F.dense_rank().over(w).cast("int"))


def search_listings(
    grain: DataFrame,
    price: tuple[float, float] = (60.0, 120.0),
    room_types: Iterable[str] = ("Entire home/apt", "Private room"),
    box: tuple[float, float, float, float] | None = (44.95, 45.05, 6.05, 6.20),
    neighbourhoods: Iterable[str] | None = None,
) -> DataFrame:
    """Listings in a price range (inclusive, unknown price never matches), of the given
    room types, inside a latitude/longitude box ``(lat_lo, lat_hi, lon_lo, lon_hi)`` or,
    when ``neighbourhoods`` is given, in one of those neighbourhoods."""
    lo, hi = price
    cond = (F.col("price") > 0) & F.col("price").between(lo, hi) & F.col("room_type").isin(list(room_types))
    if neighbourhoods is not None:
        cond = cond & F.col("neighbourhood_cleansed").isin(list(neighbourhoods))
    elif box is not None:
        lat_lo, lat_hi, lon_lo, lon_hi = box
        cond = cond & F.col("latitude").between(lat_lo, lat_hi) & F.col("longitude").between(lon_lo, lon_hi)
    return grain.where(cond).select(
        "id", "neighbourhood_cleansed", "room_type", "price", "review_scores_rating",
        "latitude", "longitude", "reviews_per_month",
    )


SEARCH_COLUMNS = ["id", "neighbourhood_cleansed", "room_type", "price", "review_scores_rating",
                  "latitude", "longitude"]


def top_listings_per_segment(grain: DataFrame, k: int = 5) -> DataFrame:
    """The k best-rated listings of each neighbourhood and room type.

    The ``rank <= k`` filter over ``row_number`` becomes a per-partition group limit
    ahead of the shuffle, so a segment holding a large share of listings still sends
    at most k rows per map task.
    """
    w = Window.partitionBy(*SEGMENT).orderBy(
        F.col("review_scores_rating").desc(), F.col("reviews_per_month").desc(), F.col("id").asc()
    )
    return (
        grain.where(_rated())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*SEGMENT, "rank", "id", "review_scores_rating", "reviews_per_month")
    )


def recommend_listings(grain: DataFrame, k: int = 10, **search) -> DataFrame:
    """The k best-rated listings among those matching a search."""
    cands = search_listings(grain, **search).where(_rated())
    order = [F.col("review_scores_rating").desc(), F.col("reviews_per_month").desc(), F.col("id").asc()]
    return _ranked(cands, order, k).select(
        "rank", "id", "neighbourhood_cleansed", "room_type", "price", "review_scores_rating"
    )


def segment_trends(grain: DataFrame, reviews: DataFrame) -> DataFrame:
    """Monthly reviews per segment with the change since the segment's previous month with
    reviews (months without reviews are skipped, not zero-filled)."""
    per = _monthly_listing_reviews(reviews)
    j = per.join(grain.select("id", *SEGMENT), per["listing_id"] == grain["id"])
    monthly = j.groupBy(*SEGMENT, "month").agg(F.sum("n").cast("bigint").alias("reviews"))
    w = Window.partitionBy(*SEGMENT).orderBy("month")
    return (
        monthly.withColumn("prev_month", F.lag("month").over(w))
        .withColumn("prev_reviews", F.lag("reviews").over(w))
        .withColumn("change", F.col("reviews") - F.col("prev_reviews"))
    )


def review_activity_by_listing(reviews: DataFrame) -> DataFrame:
    """Per listing id: distinct reviews, distinct reviewers, first and last valid review day.

    Two-stage aggregation: (listing, reviewer) first, so a hot listing's rows spread over
    many reducers, then per listing over the much smaller result.
    """
    facts = review_facts(reviews).where(F.col("listing_id").isNotNull())
    s1 = facts.groupBy("listing_id", "reviewer_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("fd"), F.max("day").alias("ld")
    )
    return s1.groupBy("listing_id").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.count("reviewer_id").alias("reviewers"),
        F.min("fd").alias("first_review"),
        F.max("ld").alias("last_review"),
    )


PERFORMANCE_COLUMNS = ["id", "neighbourhood_cleansed", "room_type", "price", "review_scores_rating",
                       "availability_365", "reviews", "reviewers", "first_review", "last_review"]


def listing_performance(grain: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per listing, reviewed or not: rating, price, availability, distinct reviews
    and reviewers, first and last review day."""
    act = review_activity_by_listing(reviews)
    return attach_activity(grain, act)


def attach_activity(grain: DataFrame, act: DataFrame) -> DataFrame:
    """Left-join per-listing review activity to the listing grain (0 / NULL when none)."""
    j = grain.join(act, grain["id"] == act["listing_id"], "left")
    return j.select(
        grain["id"], "neighbourhood_cleansed", "room_type", "price", "review_scores_rating",
        "availability_365",
        F.coalesce(act["reviews"], F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(act["reviewers"], F.lit(0)).cast("bigint").alias("reviewers"),
        "first_review", "last_review",
    )


def neighbourhood_group_rollup(grain: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Listings and mean price per neighbourhood, per district and overall (one ROLLUP)."""
    hoods = neighbourhoods.select("neighbourhood", "neighbourhood_group")
    j = grain.join(hoods, grain["neighbourhood_cleansed"] == hoods["neighbourhood"], "left")
    agg = j.rollup("neighbourhood_group", "neighbourhood_cleansed").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("listings"),
        _priced_mean().alias("mean_price"),
    )
    level = (F.when(F.col("_g") == 0, "neighbourhood").when(F.col("_g") == 1, "group").otherwise("all"))
    return agg.select(
        level.alias("level"), "neighbourhood_group",
        F.col("neighbourhood_cleansed").alias("neighbourhood"), "listings", "mean_price",
    )


def host_summary(grain: DataFrame) -> DataFrame:
    """Each host's portfolio: listings, distinct neighbourhoods, mean price and rating."""
    return grain.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("neighbourhood_cleansed").alias("neighbourhoods"),
        _priced_mean().alias("mean_price"),
        F.count(F.when(_rated(), 1)).alias("rated_listings"),
        F.avg(F.when(_rated(), F.col("review_scores_rating"))).alias("mean_rating"),
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per guest: distinct reviews, distinct listings, repeat reviews of a listing, and the
    first and last valid review day."""
    facts = review_facts(reviews).where(F.col("reviewer_id").isNotNull())
    s1 = facts.groupBy("reviewer_id", "listing_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("fd"), F.max("day").alias("ld")
    )
    return s1.groupBy("reviewer_id").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.count("listing_id").alias("listings"),
        F.coalesce(F.sum(F.when(F.col("listing_id").isNotNull(), F.col("n") - 1)), F.lit(0))
        .cast("bigint").alias("repeat_reviews"),
        F.min("fd").alias("first_review"),
        F.max("ld").alias("last_review"),
    )


def response_band(rate: Column) -> Column:
    """Host response-rate band of a percent number; NULL is 'unknown'."""
    return (
        F.when(rate.isNull(), "unknown").when(rate < 50, "<50").when(rate < 90, "50-89")
        .when(rate < 100, "90-99").otherwise("100")
    )


def response_rate_vs_rating(listings: DataFrame) -> DataFrame:
    """Mean rating of rated listings per host response-rate band (rate read before filling)."""
    kept = require_columns(latest_listing_per_id(listings))
    rated = kept.select(
        response_band(parse_percent("host_response_rate")).alias("band"),
        zero_fill(F.col("review_scores_rating").cast("double")).alias("rating"),
    ).where(_rated("rating"))
    return rated.groupBy("band").agg(F.count(F.lit(1)).alias("listings"), F.avg("rating").alias("mean_rating"))


def reviewed_price_by_segment(grain: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean price of reviewed listings per segment; a listing counts once."""
    reviewed = reviews.where(F.col("listing_id").isNotNull()).select("listing_id").distinct()
    kept = grain.join(reviewed, grain["id"] == reviewed["listing_id"], "left_semi")
    return kept.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("listings"), _priced_mean().alias("mean_price"))


def occupancy_by_segment(grain: DataFrame) -> DataFrame:
    """Estimated booked nights (365 minus the nights still available) and yearly revenue
    (price times booked nights, priced listings only) per neighbourhood and room type."""
    booked = (F.lit(365) - F.least(F.greatest(F.col("availability_365"), F.lit(0)), F.lit(365))).cast("int")
    g = grain.withColumn("_booked", booked)
    revenue = F.when(F.col("price") > 0, F.col("price") * F.col("_booked"))
    return g.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("_booked").alias("mean_booked_nights"),
        (F.avg("_booked") / 365).alias("occupancy_rate"),
        F.count(revenue).alias("priced_listings"),
        F.avg(revenue).alias("mean_yearly_revenue"),
    )


def superhost_premium(listings: DataFrame) -> DataFrame:
    """Listings, mean price and mean rating of superhosts ('t'), other hosts ('f') and hosts
    of unknown status per room type, at listing grain."""
    latest = require_columns(latest_listing_per_id(listings))
    price = zero_fill(parse_money("price"))
    rating = zero_fill(F.col("review_scores_rating").cast("double"))
    rows = latest.select(
        "room_type", F.col("host_is_superhost").alias("superhost"), price.alias("price"), rating.alias("rating")
    )
    return rows.groupBy("room_type", "superhost").agg(
        F.count(F.lit(1)).alias("listings"),
        _priced_mean().alias("mean_price"),
        F.count(F.when(_rated("rating"), 1)).alias("rated_listings"),
        F.avg(F.when(_rated("rating"), F.col("rating"))).alias("mean_rating"),
    )


def listing_review_velocity(grain: DataFrame, reviews: DataFrame, days: int = 365) -> DataFrame:
    """Reviews per listing in the ``days`` up to the latest review day in the data, against
    the ``days`` before that: listings gaining or losing demand.

    Reviews dated after the day they arrived are ignored, so one mistyped year cannot move the
    window.  The anchor comes from a scan of two narrow columns; per-listing counts are a single
    aggregation of the de-duplicated reviews, joined to the listing grain afterwards.
    """
    arrived = F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone()))
    dated = reviews.where(F.col("listing_id").isNotNull() & (review_day("date") <= arrived))
    facts = review_facts(dated)
    anchor = dated.agg(F.max(review_day("date"))).first()[0]
    if anchor is None:
        return grain.select(
            "id", "neighbourhood_cleansed", "room_type", F.lit(0).cast("bigint").alias("recent_reviews"),
            F.lit(0).cast("bigint").alias("previous_reviews"), F.lit(0).cast("bigint").alias("change"),
            F.lit(None).cast("double").alias("growth"),
        ).where(F.lit(False))
    age = F.datediff(F.lit(anchor), F.col("day"))
    per = facts.groupBy("listing_id").agg(
        F.count(F.when(age < days, 1)).alias("recent_reviews"),
        F.count(F.when((age >= days) & (age < 2 * days), 1)).alias("previous_reviews"),
    ).where((F.col("recent_reviews") > 0) | (F.col("previous_reviews") > 0))
    j = grain.join(per, grain["id"] == per["listing_id"])
    return j.select(
        "id", "neighbourhood_cleansed", "room_type", "recent_reviews", "previous_reviews",
        (F.col("recent_reviews") - F.col("previous_reviews")).alias("change"),
        F.when(F.col("previous_reviews") > 0, F.col("recent_reviews") / F.col("previous_reviews")).alias("growth"),
    )


# --- Marts over model output ------------------------------------------------------------


def price_opportunities(price_predictions: DataFrame, grain: DataFrame) -> DataFrame:
    """Listings priced below the mean of their price predictions, with the gap."""
    mp = price_predictions.groupBy("listing_id").agg(F.avg("prediction").alias("mean_prediction"))
    j = grain.join(mp, grain["id"] == mp["listing_id"])
    return j.where((F.col("price") > 0) & (F.col("price") < F.col("mean_prediction"))).select(
        "id", "price", "mean_prediction", (F.col("mean_prediction") - F.col("price")).alias("gap"),
        "availability_365", "review_scores_rating",
    )


def predicted_price_by_segment(price_predictions: DataFrame, grain: DataFrame) -> DataFrame:
    """Mean actual and predicted price per neighbourhood and room type of hold-out rows.

    Predictions are summed per (listing, room type) before the join, so the join sees one
    row per listing whatever its review volume.
    """
    pre = price_predictions.groupBy("listing_id", "room_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("price") > 0, 1)).alias("np"),
        F.sum(F.when(F.col("price") > 0, F.col("price"))).alias("sp"),
        F.sum("prediction").alias("spred"),
    )
    hoods = grain.select("id", "neighbourhood_cleansed")
    j = pre.join(hoods, pre["listing_id"] == hoods["id"])
    agg = j.groupBy("neighbourhood_cleansed", "room_type").agg(
        F.sum("n").cast("bigint").alias("rows"), F.sum("np").alias("np"), F.sum("sp").alias("sp"),
        F.sum("spred").alias("spred"),
    )
    return agg.select(
        "neighbourhood_cleansed", "room_type", "rows",
        F.when(F.col("np") > 0, F.col("sp") / F.col("np")).alias("mean_price"),
        (F.col("spred") / F.col("rows")).alias("mean_prediction"),
    )


def booking_by_segment(booking_probabilities: DataFrame, grain: DataFrame) -> DataFrame:
    """Mean predicted booking probability and observed booking rate per segment."""
    pre = booking_probabilities.groupBy("listing_id", "room_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("probability").alias("sprob"), F.sum("reserved").alias("sres"),
    )
    hoods = grain.select("id", "neighbourhood_cleansed")
    j = pre.join(hoods, pre["listing_id"] == hoods["id"])
    agg = j.groupBy("neighbourhood_cleansed", "room_type").agg(
        F.sum("n").cast("bigint").alias("rows"), F.sum("sprob").alias("sprob"), F.sum("sres").alias("sres"),
    )
    return agg.select(
        "neighbourhood_cleansed", "room_type", "rows",
        (F.col("sprob") / F.col("rows")).alias("mean_probability"),
        (F.col("sres") / F.col("rows")).alias("observed_rate"),
    )


def sentiment_by_listing(sentiment_predictions: DataFrame, k: int = 20, min_comments: int = 5) -> DataFrame:
    """Listings with the highest share of comments predicted positive."""
    per = sentiment_predictions.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("comments"), F.avg("prediction").alias("positive_share")
    ).where(F.col("comments") >= min_comments)
    order = [F.col("positive_share").desc(), F.col("comments").desc(), F.col("listing_id").asc()]
    return _ranked(per, order, k).select("rank", "listing_id", "comments", "positive_share")


def price_rmse_by_segment(price_predictions: DataFrame) -> DataFrame:
    """Hold-out RMSE and mean price of the price model per room type."""
    return price_predictions.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("price")) ** 2)).alias("rmse"),
        F.avg("price").alias("mean_price"),
    )


# --- The same results as SQL (DuckDB), over views listings, reviews and neighbourhoods ----

_RATED_SQL = "review_scores_rating > 0 AND review_scores_rating <= 10"

PRICE_BY_SEGMENT_SQL = f"""WITH {LISTING_GRAIN_CTE}
SELECT neighbourhood_cleansed, room_type, count(*) AS listings,
  count(*) FILTER (WHERE price > 0) AS priced_listings,
  avg(price) FILTER (WHERE price > 0) AS mean_price
FROM listing_grain GROUP BY 1, 2"""

TOP_NEIGHBOURHOODS_SQL = f"""WITH {LISTING_GRAIN_CTE},
agg AS (SELECT neighbourhood_cleansed, count(*) AS rated_listings, avg(review_scores_rating) AS mean_rating
  FROM listing_grain WHERE {_RATED_SQL} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, neighbourhood_cleansed) AS INTEGER) AS rank,
  neighbourhood_cleansed, rated_listings, mean_rating
FROM agg ORDER BY rank LIMIT 10"""

_MONTHLY_CTE = f"""{REVIEW_FACTS_CTE},
per AS (SELECT listing_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n
  FROM facts WHERE day IS NOT NULL AND listing_id IS NOT NULL GROUP BY 1, 2)"""

DEMAND_BY_MONTH_SQL = f"""WITH {LISTING_GRAIN_CTE}, {_MONTHLY_CTE},
monthly AS (SELECT month, CAST(sum(n) AS BIGINT) AS reviews, count(*) AS active_listings,
  avg(g.availability_365) AS mean_availability
  FROM per JOIN listing_grain g ON per.listing_id = g.id GROUP BY month)
SELECT month, reviews, active_listings, mean_availability,
  CAST(dense_rank() OVER (ORDER BY reviews DESC) AS INTEGER) AS rank FROM monthly"""

SEARCH_LISTINGS_SQL = f"""WITH {LISTING_GRAIN_CTE}
SELECT id, neighbourhood_cleansed, room_type, price, review_scores_rating, latitude, longitude
FROM listing_grain
WHERE price > 0 AND price BETWEEN 60 AND 120 AND room_type IN ('Entire home/apt', 'Private room')
  AND latitude BETWEEN 44.95 AND 45.05 AND longitude BETWEEN 6.05 AND 6.20"""

TOP_LISTINGS_PER_SEGMENT_SQL = f"""WITH {LISTING_GRAIN_CTE},
r AS (SELECT neighbourhood_cleansed, room_type,
  CAST(row_number() OVER (PARTITION BY neighbourhood_cleansed, room_type
    ORDER BY review_scores_rating DESC, reviews_per_month DESC, id) AS INTEGER) AS rank,
  id, review_scores_rating, reviews_per_month
  FROM listing_grain WHERE {_RATED_SQL})
SELECT * FROM r WHERE rank <= 5"""

RECOMMEND_LISTINGS_SQL = f"""WITH {LISTING_GRAIN_CTE},
c AS (SELECT * FROM listing_grain
  WHERE price > 0 AND price BETWEEN 60 AND 120 AND room_type IN ('Entire home/apt', 'Private room')
  AND latitude BETWEEN 44.95 AND 45.05 AND longitude BETWEEN 6.05 AND 6.20 AND {_RATED_SQL})
SELECT CAST(row_number() OVER (ORDER BY review_scores_rating DESC, reviews_per_month DESC, id) AS INTEGER) AS rank,
  id, neighbourhood_cleansed, room_type, price, review_scores_rating
FROM c ORDER BY rank LIMIT 10"""

SEGMENT_TRENDS_SQL = f"""WITH {LISTING_GRAIN_CTE}, {_MONTHLY_CTE},
monthly AS (SELECT g.neighbourhood_cleansed, g.room_type, per.month, CAST(sum(n) AS BIGINT) AS reviews
  FROM per JOIN listing_grain g ON per.listing_id = g.id GROUP BY 1, 2, 3)
SELECT neighbourhood_cleansed, room_type, month, reviews,
  lag(month) OVER w AS prev_month, lag(reviews) OVER w AS prev_reviews,
  reviews - lag(reviews) OVER w AS change
FROM monthly WINDOW w AS (PARTITION BY neighbourhood_cleansed, room_type ORDER BY month)"""

_ACTIVITY_CTE = f"""{REVIEW_FACTS_CTE},
act AS (SELECT listing_id, count(*) AS reviews, count(DISTINCT reviewer_id) AS reviewers,
  min(day) AS first_review, max(day) AS last_review
  FROM facts WHERE listing_id IS NOT NULL GROUP BY listing_id)"""

LISTING_PERFORMANCE_SQL = f"""WITH {LISTING_GRAIN_CTE}, {_ACTIVITY_CTE}
SELECT g.id, g.neighbourhood_cleansed, g.room_type, g.price, g.review_scores_rating, g.availability_365,
  CAST(coalesce(a.reviews, 0) AS BIGINT) AS reviews, CAST(coalesce(a.reviewers, 0) AS BIGINT) AS reviewers,
  a.first_review, a.last_review
FROM listing_grain g LEFT JOIN act a ON g.id = a.listing_id"""

NEIGHBOURHOOD_GROUP_ROLLUP_SQL = f"""WITH {LISTING_GRAIN_CTE},
j AS (SELECT g.*, n.neighbourhood_group FROM listing_grain g
  LEFT JOIN neighbourhoods n ON g.neighbourhood_cleansed = n.neighbourhood)
SELECT CASE grouping(neighbourhood_group, neighbourhood_cleansed) WHEN 0 THEN 'neighbourhood'
    WHEN 1 THEN 'group' ELSE 'all' END AS level,
  neighbourhood_group, neighbourhood_cleansed AS neighbourhood, count(*) AS listings,
  avg(price) FILTER (WHERE price > 0) AS mean_price
FROM j GROUP BY ROLLUP (neighbourhood_group, neighbourhood_cleansed)"""

HOST_SUMMARY_SQL = f"""WITH {LISTING_GRAIN_CTE}
SELECT host_id, count(*) AS listings, count(DISTINCT neighbourhood_cleansed) AS neighbourhoods,
  avg(price) FILTER (WHERE price > 0) AS mean_price,
  count(*) FILTER (WHERE {_RATED_SQL}) AS rated_listings,
  avg(review_scores_rating) FILTER (WHERE {_RATED_SQL}) AS mean_rating
FROM listing_grain GROUP BY host_id"""

REVIEWER_ACTIVITY_SQL = f"""WITH {REVIEW_FACTS_CTE},
s1 AS (SELECT reviewer_id, listing_id, count(*) AS n, min(day) AS fd, max(day) AS ld
  FROM facts WHERE reviewer_id IS NOT NULL GROUP BY 1, 2)
SELECT reviewer_id, CAST(sum(n) AS BIGINT) AS reviews, count(listing_id) AS listings,
  CAST(coalesce(sum(n - 1) FILTER (WHERE listing_id IS NOT NULL), 0) AS BIGINT) AS repeat_reviews,
  min(fd) AS first_review, max(ld) AS last_review
FROM s1 GROUP BY reviewer_id"""

RESPONSE_RATE_VS_RATING_SQL = f"""WITH latest AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS _rn FROM listings) WHERE _rn = 1),
b AS (SELECT {percent_sql('host_response_rate')} AS rate,
  {fill_sql('CAST(review_scores_rating AS DOUBLE)')} AS rating
  FROM latest WHERE room_type IS NOT NULL AND host_id IS NOT NULL AND neighbourhood_cleansed IS NOT NULL)
SELECT CASE WHEN rate IS NULL THEN 'unknown' WHEN rate < 50 THEN '<50' WHEN rate < 90 THEN '50-89'
    WHEN rate < 100 THEN '90-99' ELSE '100' END AS band,
  count(*) AS listings, avg(rating) AS mean_rating
FROM b WHERE rating > 0 AND rating <= 10 GROUP BY 1"""

OCCUPANCY_BY_SEGMENT_SQL = f"""WITH {LISTING_GRAIN_CTE},
b AS (SELECT *, CAST(365 - least(greatest(availability_365, 0), 365) AS INTEGER) AS booked FROM listing_grain)
SELECT neighbourhood_cleansed, room_type, count(*) AS listings, avg(booked) AS mean_booked_nights,
  avg(booked) / 365 AS occupancy_rate, count(*) FILTER (WHERE price > 0) AS priced_listings,
  avg(price * booked) FILTER (WHERE price > 0) AS mean_yearly_revenue
FROM b GROUP BY 1, 2"""

SUPERHOST_PREMIUM_SQL = f"""WITH latest AS ({LATEST_LISTING_SQL}),
b AS (SELECT room_type, host_is_superhost AS superhost, {fill_sql(money_sql('price'))} AS price,
  {fill_sql('CAST(review_scores_rating AS DOUBLE)')} AS rating
  FROM latest WHERE room_type IS NOT NULL AND host_id IS NOT NULL AND neighbourhood_cleansed IS NOT NULL)
SELECT room_type, superhost, count(*) AS listings, avg(price) FILTER (WHERE price > 0) AS mean_price,
  count(*) FILTER (WHERE rating > 0 AND rating <= 10) AS rated_listings,
  avg(rating) FILTER (WHERE rating > 0 AND rating <= 10) AS mean_rating
FROM b GROUP BY 1, 2"""

LISTING_REVIEW_VELOCITY_SQL = f"""WITH {LISTING_GRAIN_CTE},
dated AS (SELECT id, listing_id, {day_sql('date')} AS day, arrived_at, source_file FROM reviews
  WHERE listing_id IS NOT NULL AND {day_sql('date')} <= CAST(timezone('UTC', arrived_at) AS DATE)),
v AS (SELECT listing_id, day FROM dated
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, source_file) = 1),
a AS (SELECT max(day) AS anchor FROM v),
per AS (SELECT listing_id,
    count(*) FILTER (WHERE anchor - day < 365) AS recent_reviews,
    count(*) FILTER (WHERE anchor - day >= 365 AND anchor - day < 730) AS previous_reviews
  FROM v, a GROUP BY listing_id)
SELECT g.id, g.neighbourhood_cleansed, g.room_type, p.recent_reviews, p.previous_reviews,
  p.recent_reviews - p.previous_reviews AS change,
  CASE WHEN p.previous_reviews > 0 THEN p.recent_reviews / p.previous_reviews END AS growth
FROM listing_grain g JOIN per p ON g.id = p.listing_id
WHERE p.recent_reviews > 0 OR p.previous_reviews > 0"""

REVIEWED_PRICE_BY_SEGMENT_SQL = f"""WITH {LISTING_GRAIN_CTE}
SELECT neighbourhood_cleansed, room_type, count(*) AS listings,
  avg(price) FILTER (WHERE price > 0) AS mean_price
FROM listing_grain WHERE id IN (SELECT listing_id FROM reviews WHERE listing_id IS NOT NULL)
GROUP BY 1, 2"""
