"""Market reports over the listing grain and the review feed, read from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelake.config import work_path
from lodgelake.operators import cleaning, linkage, marts, recommend
from lodgelake.sources.files import read_table


def _grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.listing_grain(read_table(spark, data_dir, "listings"))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and filled listing rows, one per kept raw row."""
    return cleaning.clean_listings(read_table(spark, data_dir, "listings"))


def latest_listing_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest scrape of every listing, uncleaned."""
    return cleaning.latest_listing_per_id(read_table(spark, data_dir, "listings"))


def deduplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review row per review id, the first copy to arrive."""
    return cleaning.deduplicate_reviews(_reviews(spark, data_dir))


def price_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean price per neighbourhood and room type."""
    return marts.price_by_segment(_grain(spark, data_dir))


def top_neighbourhoods(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-rated neighbourhoods."""
    return marts.top_neighbourhoods(_grain(spark, data_dir), k)


def demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reviews, active listings and availability, months ranked by demand."""
    return marts.demand_by_month(_grain(spark, data_dir), _reviews(spark, data_dir))


def search_listings(spark: SparkSession, data_dir: str, **search) -> DataFrame:
    """Listings matching a price range, room types and an area."""
    return marts.search_listings(_grain(spark, data_dir), **search).select(*marts.SEARCH_COLUMNS)


def top_listings_per_segment(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k best-rated listings of every neighbourhood and room type."""
    return marts.top_listings_per_segment(_grain(spark, data_dir), k)


def recommend_listings(spark: SparkSession, data_dir: str, k: int = 10, **search) -> DataFrame:
    """The k best-rated listings matching a search."""
    return marts.recommend_listings(_grain(spark, data_dir), k, **search)


def segment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reviews per segment with the change since its previous month with reviews."""
    return marts.segment_trends(_grain(spark, data_dir), _reviews(spark, data_dir))


def listing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing with its review activity."""
    return marts.listing_performance(_grain(spark, data_dir), _reviews(spark, data_dir))


def neighbourhood_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean price per neighbourhood, district and overall."""
    return marts.neighbourhood_group_rollup(_grain(spark, data_dir), read_table(spark, data_dir, "neighbourhoods"))


def host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's portfolio."""
    return marts.host_summary(_grain(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each guest's review activity."""
    return marts.reviewer_activity(_reviews(spark, data_dir))


def response_rate_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per host response-rate band."""
    return marts.response_rate_vs_rating(read_table(spark, data_dir, "listings"))


def reviewed_price_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price of reviewed listings per segment."""
    return marts.reviewed_price_by_segment(_grain(spark, data_dir), _reviews(spark, data_dir))


def occupancy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated booked nights, occupancy and yearly revenue per segment."""
    return marts.occupancy_by_segment(_grain(spark, data_dir))


def superhost_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and rating of superhosts against other hosts per room type."""
    return marts.superhost_premium(read_table(spark, data_dir, "listings"))


def listing_review_velocity(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Reviews per listing in the last year of the data against the year before."""
    return marts.listing_review_velocity(_grain(spark, data_dir), _reviews(spark, data_dir), days)


def guest_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten listings for every returning guest that they haven't reviewed yet, learned from all guests' stays."""
    stays = recommend.guest_stays(_grain(spark, data_dir), _reviews(spark, data_dir))
    path = work_path(spark, "guest_recommendations")
    recommend.recommend_unseen_listings(stays, k).write.parquet(path)
    recommend.found_share(spark.read.parquet(path))
    return spark.read.parquet(path)


def same_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of listing ids that show the same flat."""
    return linkage.same_flats(cleaning.latest_listing_per_id(read_table(spark, data_dir, "listings")))
