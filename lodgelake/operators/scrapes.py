"""What repeated scrapes of the listings say over time: history, prices and their effect.

A scrape is one listing on one day.  Rows come from an archive of earlier scrapes and from the
listings table itself; where both hold the same listing and day, the listings table counts.
Everything per listing is bounded by the number of days on which it was scraped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.functions.parsing import month_start, parse_money, review_day
from lodgelake.operators.cleaning import REVIEW_FACTS_CTE, deduplicate_reviews, money_sql, review_facts
from lodgelake.operators.quality import utc_date
from lodgelake.operators.skew import salted_join

SHOWN = ["neighbourhood_cleansed", "room_type", "price"]


def scrape_rows(archive: DataFrame, listings: DataFrame) -> DataFrame:
    """All scrape rows of both tables, copies included; ``current`` marks those of ``listings``."""
    columns = ["id", "last_scraped", *SHOWN, "availability_365"]
    return archive.select(*columns, F.lit(False).alias("current")).union(
        listings.select(*columns, F.lit(True).alias("current"))
    )


def scrapes(archive: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per listing and scrape day, with the price as a number (NULL when unreadable)."""
    shown = F.struct("current", *SHOWN, "availability_365")
    rows = scrape_rows(archive, listings).groupBy("id", "last_scraped").agg(F.max(shown).alias("s"))
    return rows.select(
        "id", "last_scraped", F.to_date("last_scraped").alias("day"), "s.neighbourhood_cleansed", "s.room_type",
        parse_money("s.price").alias("price"), F.col("s.availability_365").cast("int").alias("availability_365"),
    )


def listing_history(scraped: DataFrame) -> DataFrame:
    """One row per listing and period in which it showed the same neighbourhood, room type and price.

    ``valid_to`` is the day on which the next version was first seen, NULL for the current one.
    """
    by_day = Window.partitionBy("id").orderBy("day")
    same = F.lit(True)
    for c in SHOWN:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_day))
    starts = F.when((F.row_number().over(by_day) > 1) & same, 0).otherwise(1)
    numbered = scraped.withColumn("starts", starts).withColumn("version", F.sum("starts").over(by_day).cast("int"))
    versions = numbered.groupBy("id", "version").agg(
        *[F.first(c).alias(c) for c in SHOWN],
        F.min("day").alias("valid_from"), F.count(F.lit(1)).alias("scrapes"),
    )
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", *SHOWN, "valid_from", until.alias("valid_to"), "scrapes")


def reviews_with_price_at_time(reviews: DataFrame, scraped: DataFrame, **hot_options) -> DataFrame:
    """Each review with what its listing showed at the last scrape on or before the review's day.

    The scrapes of a listing travel as one sorted array, so a review meets one row and never all
    of its listing's scrapes; listings with very many reviews are split over several tasks.
    """
    written = deduplicate_reviews(reviews).select(
        F.col("id").alias("review_id"), "listing_id", "reviewer_id", review_day("date").alias("review_day"),
        F.coalesce("comments", F.lit("")).alias("comments"),
    ).where("review_day IS NOT NULL AND listing_id IS NOT NULL")
    scrape = F.struct("day", "last_scraped", *SHOWN, "availability_365")
    timeline = scraped.groupBy("id").agg(F.sort_array(F.collect_list(scrape)).alias("timeline"))
    joined = salted_join(written, timeline, "listing_id", "id", ["review_id"], **hot_options)
    earlier = F.filter("timeline", lambda s: s["day"] <= F.col("review_day"))
    return joined.withColumn("s", F.try_element_at(earlier, F.lit(-1))).where("s IS NOT NULL").select(
        "review_id", "listing_id", "reviewer_id", "review_day", "comments", "s.last_scraped",
        *[f"s.{c}" for c in SHOWN], "s.availability_365",
    )


def last_of_month(rows: DataFrame) -> DataFrame:
    """The last scrape of each listing in each month, from rows that may hold copies."""
    month = month_start(F.to_date("last_scraped")).alias("month")
    last = F.max(F.struct("last_scraped", "current", "neighbourhood_cleansed", "price")).alias("s")
    return rows.groupBy("id", month).agg(last).select("id", "month", "s.*")


def neighbourhood_price_index(rows: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Listings and their median price per district and month; NULL is the district of
    listings whose neighbourhood is missing, unknown or unassigned."""
    priced = last_of_month(rows).withColumn("price", parse_money("price")).where("price != 0")
    districts = neighbourhoods.select(F.col("neighbourhood").alias("neighbourhood_cleansed"), "neighbourhood_group")
    return priced.join(districts, "neighbourhood_cleansed", "left").groupBy("neighbourhood_group", "month").agg(
        F.count(F.lit(1)).alias("listings"), F.median("price").alias("median_price"),
    )


def price_change_response(scraped: DataFrame, reviews: DataFrame, days: int = 90) -> DataFrame:
    """Reviews in the ``days`` before and after a listing changed its price, per room type.

    A change lies between two consecutive priced scrapes.  Changes whose later window is not
    over at the last arrival are left out.  Reviews are counted per listing and day first, so
    each change meets at most one row per day of its windows.
    """
    last_arrival = reviews.agg(utc_date(F.max("arrived_at"))).first()[0]
    by_day = Window.partitionBy("id").orderBy("day")
    changes = (
        scraped.where("price > 0").select("id", "day", "room_type", "price")
        .withColumn("before_day", F.lag("day").over(by_day)).withColumn("before_price", F.lag("price").over(by_day))
        .where((F.col("price") != F.col("before_price")) & (F.date_add("day", days) <= F.lit(last_arrival).cast("date")))
    )
    daily = review_facts(reviews).where("day IS NOT NULL AND listing_id IS NOT NULL").groupBy(
        "listing_id", F.col("day").alias("review_day")).agg(F.count(F.lit(1)).alias("n"))
    before = F.col("review_day").between(F.date_sub("before_day", days), F.date_sub("before_day", 1))
    after = F.col("review_day").between(F.date_add("day", 1), F.date_add("day", days))
    met = changes.join(daily, (F.col("id") == F.col("listing_id")) & (before | after), "left")
    direction = F.when(F.col("price") > F.col("before_price"), "up").otherwise("down")
    per_change = met.groupBy("id", "day", "room_type", direction.alias("direction")).agg(
        F.sum(F.when(before, F.col("n")).otherwise(0)).alias("before"),
        F.sum(F.when(after, F.col("n")).otherwise(0)).alias("after"),
    )
    totals = per_change.groupBy("room_type", "direction").agg(
        F.count(F.lit(1)).alias("changes"), F.sum("before").alias("reviews_before"), F.sum("after").alias("reviews_after"),
    )
    months = F.col("changes") * (days / 30)
    return totals.withColumn("rate_before", F.col("reviews_before") / months).withColumn(
        "rate_after", F.col("reviews_after") / months)


# --- The same results as SQL (DuckDB), over listings, listing_scrapes, reviews, neighbourhoods ---

SCRAPES_CTE = f"""scrapes AS (
  SELECT id, last_scraped, CAST(last_scraped AS DATE) AS day, neighbourhood_cleansed, room_type,
    {money_sql('price')} AS price, CAST(availability_365 AS INTEGER) AS availability_365
  FROM (SELECT *, row_number() OVER (PARTITION BY id, last_scraped ORDER BY source) AS n FROM (
    SELECT id, last_scraped, neighbourhood_cleansed, room_type, price, availability_365, 1 AS source FROM listings
    UNION ALL
    SELECT id, last_scraped, neighbourhood_cleansed, room_type, price, availability_365, 2 FROM listing_scrapes))
  WHERE n = 1)"""

LISTING_HISTORY_SQL = f"""WITH {SCRAPES_CTE},
marked AS (SELECT *, CASE WHEN row_number() OVER w > 1
    AND neighbourhood_cleansed IS NOT DISTINCT FROM lag(neighbourhood_cleansed) OVER w
    AND room_type IS NOT DISTINCT FROM lag(room_type) OVER w
    AND price IS NOT DISTINCT FROM lag(price) OVER w THEN 0 ELSE 1 END AS starts
  FROM scrapes WINDOW w AS (PARTITION BY id ORDER BY day)),
numbered AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY id ORDER BY day) AS INTEGER) AS version FROM marked)
SELECT id, version, neighbourhood_cleansed, room_type, price, min(day) AS valid_from,
  lead(min(day)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS scrapes
FROM numbered GROUP BY id, version, neighbourhood_cleansed, room_type, price"""

REVIEWS_WITH_PRICE_AT_TIME_SQL = f"""WITH {SCRAPES_CTE}, {REVIEW_FACTS_CTE},
texts AS (SELECT id, arg_min(coalesce(comments, ''), (arrived_at, source_file)) AS comments FROM reviews GROUP BY id)
SELECT f.id AS review_id, f.listing_id, f.reviewer_id, f.day AS review_day, t.comments, s.last_scraped,
  s.neighbourhood_cleansed, s.room_type, s.price, s.availability_365
FROM facts f ASOF JOIN scrapes s ON f.listing_id = s.id AND f.day >= s.day JOIN texts t ON t.id = f.id"""

NEIGHBOURHOOD_PRICE_INDEX_SQL = f"""WITH {SCRAPES_CTE},
monthly AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month,
    row_number() OVER (PARTITION BY id, date_trunc('month', day) ORDER BY day DESC) AS n FROM scrapes)
SELECT neighbourhood_group, month, count(*) AS listings, median(price) AS median_price
FROM monthly LEFT JOIN neighbourhoods ON neighbourhood = neighbourhood_cleansed
WHERE n = 1 AND price <> 0 GROUP BY ALL"""

PRICE_CHANGE_RESPONSE_SQL = f"""WITH {SCRAPES_CTE}, {REVIEW_FACTS_CTE},
steps AS (SELECT id, day, room_type, price, lag(day) OVER w AS before_day, lag(price) OVER w AS before_price
  FROM scrapes WHERE price > 0 WINDOW w AS (PARTITION BY id ORDER BY day)),
changes AS (SELECT * FROM steps WHERE price <> before_price
  AND day + 90 <= (SELECT CAST(timezone('UTC', max(arrived_at)) AS DATE) FROM reviews)),
counted AS (SELECT c.id, c.day, any_value(c.room_type) AS room_type,
    CASE WHEN any_value(c.price > c.before_price) THEN 'up' ELSE 'down' END AS direction,
    count(*) FILTER (WHERE f.day BETWEEN c.before_day - 90 AND c.before_day - 1) AS before,
    count(*) FILTER (WHERE f.day BETWEEN c.day + 1 AND c.day + 90) AS after
  FROM changes c LEFT JOIN facts f ON f.listing_id = c.id GROUP BY c.id, c.day)
SELECT room_type, direction, count(*) AS changes, CAST(sum(before) AS BIGINT) AS reviews_before,
  CAST(sum(after) AS BIGINT) AS reviews_after, sum(before) / count(*) / 3 AS rate_before, sum(after) / count(*) / 3 AS rate_after
FROM counted GROUP BY 1, 2"""
