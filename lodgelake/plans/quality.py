"""Quality reports, text statistics and sketches read from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelake.config import shared_root, work_path
from lodgelake.operators import approx, cleaning, quality, text
from lodgelake.plans.silver import silver_frame
from lodgelake.sources.catalog import write_version
from lodgelake.sources.files import read_table


def quarantine_bad_reviews(spark: SparkSession, data_dir: str, bronze_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Write passing review rows to bronze and failing rows, with the first rule they
    break, to a quarantine folder; returns the quarantined rows.  Each run's output replaces
    the last run's as the current version of its folder."""
    flagged = quality.review_reasons(read_table(spark, data_dir, "reviews"),
                                     read_table(spark, data_dir, "listings"))
    # Judge every row once, then write both outputs from the stored result.
    shared_root(spark)
    flagged = flagged.checkpoint()
    bronze_path = bronze_path or work_path(spark, "bronze_reviews")
    quarantine_path = quarantine_path or work_path(spark, "quarantine_reviews")
    write_version(quality.passed_rows(flagged), bronze_path)
    return spark.read.parquet(write_version(quality.quarantined_rows(flagged), quarantine_path))


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each listing rule."""
    return quality.validate_listings(read_table(spark, data_dir, "listings"),
                                     read_table(spark, data_dir, "neighbourhoods"))


def redelivered_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review files repeating reviews of earlier files."""
    return quality.redelivered_files_report(read_table(spark, data_dir, "reviews"))


def late_review_audit(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Review rows arriving more than ``days`` after their review day."""
    return quality.late_review_audit(read_table(spark, data_dir, "reviews"), days)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose price changed between first and latest scrape."""
    return quality.listing_price_changes(read_table(spark, data_dir, "listings"))


def comment_tokens(spark: SparkSession, data_dir: str, languages=("english",)) -> DataFrame:
    """Tokens and stop-word-free tokens per distinct review."""
    return text.comment_tokens(read_table(spark, data_dir, "reviews"), languages)


def comment_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term rows and occurrences over silver comments."""
    return text.comment_vocabulary(silver_frame(spark, data_dir))


def approx_distinct_reviewers_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct guests per listing."""
    return approx.approx_distinct_reviewers_by_listing(read_table(spark, data_dir, "reviews"))


def approx_monthly_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listings reviewed per month."""
    return approx.approx_monthly_active_listings(read_table(spark, data_dir, "reviews"))


def approx_price_quantiles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per segment."""
    grain = cleaning.listing_grain(read_table(spark, data_dir, "listings"))
    return approx.approx_price_quantiles_by_segment(grain)


def approx_top_reviewed_listings(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The listings with the most review rows, found with a frequent-items summary."""
    return approx.approx_top_reviewed_listings(read_table(spark, data_dir, "reviews"), k)
