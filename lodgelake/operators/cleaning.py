"""Cleaning, de-duplication and the review-to-listing join (the silver step).

Every step is a projection, filter, aggregate or window that Catalyst can push
down and fuse; nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.functions.parsing import parse_money, parse_percent, review_day, zero_fill
from lodgelake.operators.skew import salted_join
from lodgelake.schemas import (
    CLEAN_LISTING_COLUMNS,
    FEED_COLUMNS,
    LISTING_COLUMNS,
    SILVER_REVIEW_COLUMNS,
    STAMP_COLUMNS,
)

# Columns a listing must have to be kept.
REQUIRED_LISTING_COLUMNS = ["room_type", "host_id", "neighbourhood_cleansed"]


def drop_stamps(df: DataFrame) -> DataFrame:
    """Remove the bronze processing-date stamp and partition columns."""
    return df.drop(*STAMP_COLUMNS)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection."""
    return df.withColumnsRenamed(dict(mapping))


def fill_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """NULL text becomes the empty string."""
    return df.fillna("", subset=list(columns))


def require_columns(df: DataFrame, columns: Iterable[str] = REQUIRED_LISTING_COLUMNS) -> DataFrame:
    """Keep rows where every given column is non-NULL.  Written as ``isNotNull``
    conjuncts so that the filter reaches the Parquet scan."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def clean_listings(listings: DataFrame, fill_price: bool = True, keep: Iterable[str] = ()) -> DataFrame:
    """Typed, filled listing rows as the silver table expects them, one per kept raw row.

    Rows without room type, host or neighbourhood are dropped.  Money columns lose every
    ``$`` and ``,``; the response rate loses ``%`` and spaces; unparseable text is NULL.
    NULL and NaN in the 13 numeric columns then become 0, so 0 means unknown.  Text
    columns are kept exactly as given.  With ``fill_price=False`` an unknown price stays
    NULL instead.  ``keep`` names further columns to carry along unchanged.
    """
    kept = require_columns(listings)
    price = parse_money("price")
    return kept.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("host_id").cast("bigint").alias("host_id"),
        "neighbourhood_cleansed",
        "room_type",
        (zero_fill(price) if fill_price else price).alias("price"),
        zero_fill(parse_money("cleaning_fee")).alias("cleaning_fee"),
        zero_fill(parse_money("security_deposit")).alias("security_deposit"),
        zero_fill(parse_money("extra_people")).alias("extra_people"),
        zero_fill(parse_percent("host_response_rate")).alias("host_response_rate"),
        zero_fill(F.col("review_scores_rating").cast("double")).alias("review_scores_rating"),
        zero_fill(F.col("reviews_per_month").cast("double")).alias("reviews_per_month"),
        F.coalesce(F.col("accommodates").try_cast("int"), F.lit(0)).alias("accommodates"),
        zero_fill(F.col("bedrooms").cast("double")).alias("bedrooms"),
        zero_fill(F.col("beds").cast("double")).alias("beds"),
        F.coalesce(F.col("availability_365").try_cast("int"), F.lit(0)).alias("availability_365"),
        zero_fill(F.col("latitude").cast("double")).alias("latitude"),
        zero_fill(F.col("longitude").cast("double")).alias("longitude"),
        *keep,
    )


def latest_listing_per_id(listings: DataFrame) -> DataFrame:
    """The current state of each listing: the row of its greatest ``last_scraped``.

    Rows sharing id and ``last_scraped`` are identical copies, so any one of them may be
    kept.  The ``row_number() = 1`` filter lets Spark insert a partial group limit before
    the shuffle, so re-scrapes and copies are dropped map-side.
    """
    w = Window.partitionBy("id").orderBy(F.col("last_scraped").desc())
    return (
        listings.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*LISTING_COLUMNS)
    )


def listing_grain(listings: DataFrame) -> DataFrame:
    """One clean row per listing: the latest scrape, cleaned and filtered."""
    return clean_listings(latest_listing_per_id(listings))


def deduplicate(df: DataFrame, keys: Iterable[str] | None = None,
                order_by: Iterable | None = None) -> DataFrame:
    """Remove exact copies, or keep the first row per key under ``order_by``."""
    if keys is None:
        return df.dropDuplicates()
    keys = list(keys)
    if not order_by:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id: the copy that arrived first, ties to the smallest file name."""
    return deduplicate(reviews, ["id"], [F.col("arrived_at").asc(), F.col("source_file").asc()])


def review_facts(reviews: DataFrame) -> DataFrame:
    """One row per review id (its first copy to arrive) with the values the marts need
    and its parsed day."""
    return deduplicate_reviews(reviews).select(
        "id", "listing_id", "reviewer_id", review_day("date").alias("day")
    )


def prepare_reviews(reviews: DataFrame) -> DataFrame:
    """Review side of silver: feed columns, ``id`` renamed ``review_id``, NULL comments ''."""
    feed = reviews.select(*FEED_COLUMNS)
    return fill_text(rename_columns(feed, {"id": "review_id"}), ["comments"]).select(
        *SILVER_REVIEW_COLUMNS
    )


def join_reviews(reviews: DataFrame, listings: DataFrame, split_hot: bool = True, **hot_options) -> DataFrame:
    """Inner equi-join of prepared reviews to clean listings on ``listing_id = id``.

    Both keys are kept.  A review matching k listing rows gives k rows.  With
    ``split_hot`` a listing holding a very large number of reviews has its reviews
    spread over several join buckets (see :mod:`lodgelake.operators.skew`); otherwise
    the join relies on adaptive execution to split skewed partitions.  No broadcast is
    forced: Spark broadcasts the listing side only under its measured size threshold.
    """
    cols = SILVER_REVIEW_COLUMNS + CLEAN_LISTING_COLUMNS
    if split_hot:
        return salted_join(reviews, listings, "listing_id", "id", ["review_id"], **hot_options).select(*cols)
    return reviews.join(listings, reviews["listing_id"] == listings["id"], "inner").select(
        *[reviews[c] for c in SILVER_REVIEW_COLUMNS], *[listings[c] for c in CLEAN_LISTING_COLUMNS]
    )


def silver_joined(listings: DataFrame, reviews: DataFrame, **join_options) -> DataFrame:
    """Silver rows: every review joined to every clean row of its listing."""
    return join_reviews(prepare_reviews(drop_stamps(reviews)), clean_listings(drop_stamps(listings)), **join_options)


def silver_deduplicated(listings: DataFrame, reviews: DataFrame, **join_options) -> DataFrame:
    """Silver with one row per review, joined to the current state of its listing."""
    return join_reviews(prepare_reviews(deduplicate_reviews(reviews)), listing_grain(listings), **join_options)


# ---------------------------------------------------------------------------------------
# The same steps as SQL (DuckDB), over views named listings and reviews.
# ---------------------------------------------------------------------------------------

NUMBER_RE_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z'"


def money_sql(c: str) -> str:
    t = f"trim(regexp_replace({c}, '[$,]', '', 'g'))"
    return f"(CASE WHEN regexp_matches({t}, {NUMBER_RE_SQL}) THEN CAST({t} AS DOUBLE) END)"


def percent_sql(c: str) -> str:
    t = f"regexp_replace({c}, '[% ]', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, {NUMBER_RE_SQL}) THEN CAST({t} AS DOUBLE) END)"


def fill_sql(expr: str) -> str:
    return f"(CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 0.0 ELSE {expr} END)"


def day_sql(c: str) -> str:
    t = f"trim({c})"
    return (rf"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


def clean_select_sql(src: str) -> str:
    """SELECT producing clean listing rows from relation ``src``."""
    return f"""SELECT CAST(id AS BIGINT) AS id, CAST(host_id AS BIGINT) AS host_id,
  neighbourhood_cleansed, room_type,
  {fill_sql(money_sql('price'))} AS price,
  {fill_sql(money_sql('cleaning_fee'))} AS cleaning_fee,
  {fill_sql(money_sql('security_deposit'))} AS security_deposit,
  {fill_sql(money_sql('extra_people'))} AS extra_people,
  {fill_sql(percent_sql('host_response_rate'))} AS host_response_rate,
  {fill_sql('CAST(review_scores_rating AS DOUBLE)')} AS review_scores_rating,
  {fill_sql('CAST(reviews_per_month AS DOUBLE)')} AS reviews_per_month,
  CAST(accommodates AS INTEGER) AS accommodates,
  {fill_sql('CAST(bedrooms AS DOUBLE)')} AS bedrooms,
  {fill_sql('CAST(beds AS DOUBLE)')} AS beds,
  CAST(availability_365 AS INTEGER) AS availability_365,
  {fill_sql('CAST(latitude AS DOUBLE)')} AS latitude,
  {fill_sql('CAST(longitude AS DOUBLE)')} AS longitude
FROM {src}
WHERE room_type IS NOT NULL AND host_id IS NOT NULL AND neighbourhood_cleansed IS NOT NULL"""


LATEST_LISTING_SQL = """SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS _rn FROM listings
) WHERE _rn = 1"""

# CTE prefix defining listing_grain (latest scrape per id, cleaned) for the marts.
LISTING_GRAIN_CTE = f"""latest AS ({LATEST_LISTING_SQL}),
listing_grain AS ({clean_select_sql('latest')})"""

CLEAN_LISTINGS_SQL = clean_select_sql("listings")

DEDUPLICATE_REVIEWS_SQL = """SELECT listing_id, id, date, reviewer_id, reviewer_name, comments, source_file, arrived_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, source_file) AS _rn FROM reviews)
WHERE _rn = 1"""

REVIEW_FACTS_CTE = f"""facts AS (
  SELECT id, listing_id, reviewer_id, {day_sql('date')} AS day FROM ({DEDUPLICATE_REVIEWS_SQL})
)"""

SILVER_JOINED_SQL = f"""WITH clean AS ({CLEAN_LISTINGS_SQL})
SELECT r.listing_id, r.id AS review_id, r.date, r.reviewer_id, r.reviewer_name,
  coalesce(r.comments, '') AS comments, c.*
FROM reviews r JOIN clean c ON r.listing_id = c.id"""

SILVER_DEDUPLICATED_SQL = f"""WITH {LISTING_GRAIN_CTE},
dedup AS ({DEDUPLICATE_REVIEWS_SQL})
SELECT r.listing_id, r.id AS review_id, r.date, r.reviewer_id, r.reviewer_name,
  coalesce(r.comments, '') AS comments, c.*
FROM dedup r JOIN listing_grain c ON r.listing_id = c.id"""

LATEST_LISTING_PER_ID_SQL = LATEST_LISTING_SQL
