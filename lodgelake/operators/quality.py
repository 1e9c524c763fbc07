"""Data-quality rules and audits of the listings source and the review feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.functions.parsing import parse_money, review_day
from lodgelake.operators.cleaning import day_sql, money_sql
from lodgelake.operators.skew import salted_join
from lodgelake.schemas import LISTING_COLUMNS

# Review rules in the order they are checked; a row reports the first one it breaks.
REVIEW_RULES = ["missing_listing", "bad_listing_id", "unknown_listing", "bad_date"]

# Listing rules reported by validate_listings, in report order.
LISTING_RULES = [
    "missing_room_type", "missing_host", "missing_neighbourhood", "unknown_neighbourhood",
    "missing_price", "unparseable_price", "rating_out_of_range", "exact_copy", "stale_scrape",
]


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def known_listing_ids(listings: DataFrame) -> DataFrame:
    """Distinct listing ids, as the known-listing side of :func:`review_reasons`."""
    return listings.select(F.col("id").alias("_known_id")).distinct().withColumn("_known", F.lit(True))


def review_reasons(reviews: DataFrame, listings: DataFrame, split_hot: bool = True,
                   known: DataFrame | None = None) -> DataFrame:
    """``reviews`` with a ``reason`` column: the first rule the row breaks, NULL if none.

    The known-listing check is a left join against the distinct listing ids (``known``,
    from :func:`known_listing_ids`, when already stored).  With ``split_hot`` (batch input
    only) the reviews of a listing holding a very large number of them are spread over
    several join buckets.
    """
    if known is None:
        known = known_listing_ids(listings)
    if split_hot:
        j = salted_join(reviews, known, "listing_id", "_known_id", ["id"], how="left")
    else:
        j = reviews.join(known, reviews["listing_id"] == known["_known_id"], "left")
    reason = (
        F.when(F.col("listing_id").isNull(), "missing_listing")
        .when(F.col("listing_id") <= 0, "bad_listing_id")
        .when(F.col("_known").isNull(), "unknown_listing")
        .when(review_day("date").isNull(), "bad_date")
    )
    return j.withColumn("reason", reason).drop("_known_id", "_known")


def quarantined_rows(flagged: DataFrame) -> DataFrame:
    """The rows of :func:`review_reasons` that break a rule, as a quarantine report."""
    return flagged.where(F.col("reason").isNotNull()).select("id", "listing_id", "source_file", "reason")


def passed_rows(flagged: DataFrame) -> DataFrame:
    """The rows of :func:`review_reasons` that break no rule, with their columns unchanged."""
    return flagged.where(F.col("reason").isNull()).drop("reason")


def validate_listings(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Number of listings rows breaking each rule (0 when none); a row may break several."""
    names = neighbourhoods.select(F.col("neighbourhood").alias("_hood")).distinct()
    j = listings.join(names, listings["neighbourhood_cleansed"] == names["_hood"], "left")
    rating = F.col("review_scores_rating")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    simple = j.agg(
        n(F.col("room_type").isNull()).alias("missing_room_type"),
        n(F.col("host_id").isNull()).alias("missing_host"),
        n(F.col("neighbourhood_cleansed").isNull()).alias("missing_neighbourhood"),
        n(F.col("neighbourhood_cleansed").isNotNull() & F.col("_hood").isNull()).alias("unknown_neighbourhood"),
        n(F.col("price").isNull()).alias("missing_price"),
        n(F.col("price").isNotNull() & parse_money("price").isNull()).alias("unparseable_price"),
        n((rating < 0) | (rating > 10)).alias("rating_out_of_range"),
    )
    copies = (
        listings.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("exact_copy"))
    )
    scrapes = listings.groupBy("id", "last_scraped").agg(F.count(F.lit(1)).alias("_n"))
    latest = F.max("last_scraped").over(Window.partitionBy("id"))
    stale = (
        scrapes.withColumn("_latest", latest)
        .agg(F.coalesce(F.sum(F.when(F.col("last_scraped") < F.col("_latest"), F.col("_n"))), F.lit(0))
             .cast("bigint").alias("stale_scrape"))
    )
    frames = [simple.unpivot([], LISTING_RULES[:7], "rule", "failing_rows"),
              copies.unpivot([], ["exact_copy"], "rule", "failing_rows"),
              stale.unpivot([], ["stale_scrape"], "rule", "failing_rows")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("rule", F.col("failing_rows").cast("bigint").alias("failing_rows"))


def redelivered_files_report(reviews: DataFrame) -> DataFrame:
    """Pairs (file F, earlier file E) of review files sharing review ids, where E arrived
    strictly earlier than F (files of equal arrival pair both ways).

    Each review id is reduced to its signature, the sorted set of files carrying it.
    Ids are then counted per distinct signature, and file pairs are generated from the
    few distinct signatures only, never per review id.  Ids that only one file carries, nearly
    all of them, are left out before any set is built.
    """
    per_file = reviews.select("id", "source_file", "arrived_at").distinct()
    repeated = reviews.groupBy("id").agg(F.min("source_file").alias("a"), F.max("source_file").alias("b")).where("a != b").select("id")
    file_ids = per_file.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_ids"))
    sig = (
        reviews.select("id", "source_file", "arrived_at").join(repeated, "id", "left_semi").groupBy("id")
        .agg(F.array_sort(F.collect_set(F.struct("arrived_at", "source_file"))).alias("files"))
        .where(F.size("files") > 1)
        .groupBy("files").agg(F.count(F.lit(1)).alias("ids"))
    )
    f = sig.select("files", "ids", F.explode("files").alias("f"))
    pairs = f.select("ids", "f", F.explode("files").alias("e")).where(
        (F.col("e.source_file") != F.col("f.source_file"))
        & (F.col("e.arrived_at") <= F.col("f.arrived_at"))
    )
    shared = pairs.groupBy(F.col("f.source_file").alias("file"), F.col("e.source_file").alias("earlier_file")).agg(
        F.sum("ids").cast("bigint").alias("shared_ids")
    )
    return shared.join(file_ids, shared["file"] == file_ids["source_file"]).select(
        "file", "earlier_file", "shared_ids", "file_ids"
    )


def late_review_audit(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Review rows whose arrival day (UTC) is more than ``days`` after their review day."""
    d = reviews.select(
        "id", "source_file", review_day("date").alias("review_day"), "arrived_at",
    ).where(F.col("review_day").isNotNull())
    late = F.datediff(utc_date("arrived_at"), F.col("review_day")).cast("int")
    return d.withColumn("days_late", late).where(F.col("days_late") > days)


def listing_price_changes(listings: DataFrame) -> DataFrame:
    """Listings whose parsed price differs between their earliest and latest scrape.

    One aggregation per id: ``min_by``/``max_by`` pick the prices of the first and last
    scrape (copies at one scrape are identical), with partial aggregation map-side.
    """
    per = listings.groupBy("id").agg(
        F.min("last_scraped").alias("first_scraped"),
        F.max("last_scraped").alias("latest_scraped"),
        F.min_by("price", "last_scraped").alias("_old"),
        F.max_by("price", "last_scraped").alias("_new"),
    ).where(F.col("first_scraped") < F.col("latest_scraped"))
    priced = per.select(
        "id", "first_scraped", "latest_scraped",
        parse_money("_old").alias("old_price"), parse_money("_new").alias("new_price"),
    )
    return priced.where(~F.col("old_price").eqNullSafe(F.col("new_price"))).withColumn(
        "change", F.col("new_price") - F.col("old_price")
    )


# --- The same results as SQL (DuckDB) ------------------------------------------------------

QUARANTINE_BAD_REVIEWS_SQL = f"""WITH known AS (SELECT DISTINCT id FROM listings),
f AS (SELECT r.id, r.listing_id, r.source_file,
  CASE WHEN r.listing_id IS NULL THEN 'missing_listing'
       WHEN r.listing_id <= 0 THEN 'bad_listing_id'
       WHEN r.listing_id NOT IN (SELECT id FROM known) THEN 'unknown_listing'
       WHEN {day_sql('r.date')} IS NULL THEN 'bad_date' END AS reason
  FROM reviews r)
SELECT * FROM f WHERE reason IS NOT NULL"""

VALIDATE_LISTINGS_SQL = f"""WITH l AS (SELECT * FROM listings),
c AS (SELECT
  count(*) FILTER (WHERE room_type IS NULL) AS missing_room_type,
  count(*) FILTER (WHERE host_id IS NULL) AS missing_host,
  count(*) FILTER (WHERE neighbourhood_cleansed IS NULL) AS missing_neighbourhood,
  count(*) FILTER (WHERE neighbourhood_cleansed IS NOT NULL
    AND neighbourhood_cleansed NOT IN (SELECT neighbourhood FROM neighbourhoods)) AS unknown_neighbourhood,
  count(*) FILTER (WHERE price IS NULL) AS missing_price,
  count(*) FILTER (WHERE price IS NOT NULL AND {money_sql('price')} IS NULL) AS unparseable_price,
  count(*) FILTER (WHERE review_scores_rating < 0 OR review_scores_rating > 10) AS rating_out_of_range,
  (SELECT count(*) FROM l) - (SELECT count(*) FROM (SELECT DISTINCT * FROM l)) AS exact_copy,
  (SELECT count(*) FROM l x WHERE x.last_scraped < (SELECT max(last_scraped) FROM l y WHERE y.id = x.id)) AS stale_scrape
  FROM l)
SELECT rule, CAST(failing_rows AS BIGINT) AS failing_rows FROM c
UNPIVOT (failing_rows FOR rule IN (missing_room_type, missing_host, missing_neighbourhood, unknown_neighbourhood,
  missing_price, unparseable_price, rating_out_of_range, exact_copy, stale_scrape))"""

REDELIVERED_FILES_REPORT_SQL = """WITH pf AS (SELECT DISTINCT id, source_file, arrived_at FROM reviews),
fc AS (SELECT source_file, count(*) AS file_ids FROM pf GROUP BY 1)
SELECT f.source_file AS file, e.source_file AS earlier_file, count(*) AS shared_ids, fc.file_ids
FROM pf f JOIN pf e ON f.id = e.id AND f.source_file <> e.source_file AND e.arrived_at <= f.arrived_at
JOIN fc ON fc.source_file = f.source_file
GROUP BY 1, 2, 4"""

LATE_REVIEW_AUDIT_SQL = f"""WITH d AS (SELECT id, source_file, {day_sql('date')} AS review_day, arrived_at FROM reviews)
SELECT id, source_file, review_day, arrived_at,
  CAST(CAST(timezone('UTC', arrived_at) AS DATE) - review_day AS INTEGER) AS days_late
FROM d WHERE review_day IS NOT NULL AND CAST(timezone('UTC', arrived_at) AS DATE) - review_day > 30"""

LISTING_PRICE_CHANGES_SQL = f"""WITH p AS (SELECT id, min(last_scraped) AS first_scraped, max(last_scraped) AS latest_scraped,
  arg_min_null(price, last_scraped) AS o, arg_max_null(price, last_scraped) AS n FROM listings GROUP BY id),
q AS (SELECT id, first_scraped, latest_scraped, {money_sql('o')} AS old_price, {money_sql('n')} AS new_price
  FROM p WHERE first_scraped < latest_scraped)
SELECT *, new_price - old_price AS change FROM q WHERE old_price IS DISTINCT FROM new_price"""
