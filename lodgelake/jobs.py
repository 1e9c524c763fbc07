"""Named batch jobs over a folder of tables, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgelake.plans import bronze, export, gold, quality, reports, scoring, silver, trends

# Job name -> function of (spark, folder holding listings, listing_scrapes, reviews and neighbourhoods).
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "clean_listings": reports.clean_listings,
    "latest_listing_per_id": reports.latest_listing_per_id,
    "deduplicate_reviews": reports.deduplicate_reviews,
    "price_by_segment": reports.price_by_segment,
    "top_neighbourhoods": reports.top_neighbourhoods,
    "demand_by_month": reports.demand_by_month,
    "search_listings": reports.search_listings,
    "top_listings_per_segment": reports.top_listings_per_segment,
    "recommend_listings": reports.recommend_listings,
    "segment_trends": reports.segment_trends,
    "listing_performance": reports.listing_performance,
    "neighbourhood_group_rollup": reports.neighbourhood_group_rollup,
    "host_summary": reports.host_summary,
    "reviewer_activity": reports.reviewer_activity,
    "response_rate_vs_rating": reports.response_rate_vs_rating,
    "reviewed_price_by_segment": reports.reviewed_price_by_segment,
    "occupancy_by_segment": reports.occupancy_by_segment,
    "superhost_premium": reports.superhost_premium,
    "listing_review_velocity": reports.listing_review_velocity,
    "guest_recommendations": reports.guest_recommendations,
    "same_flats": reports.same_flats,
    "listing_history": trends.listing_history,
    "reviews_with_price_at_time": trends.reviews_with_price_at_time,
    "neighbourhood_price_index": trends.neighbourhood_price_index,
    "price_change_response": trends.price_change_response,
    "demand_forecast": trends.demand_forecast,
    "comparable_listing_prices": trends.comparable_listing_prices,
    "build_silver_joined": silver.build_silver_joined,
    "build_silver_deduplicated": silver.build_silver_deduplicated,
    "publish_listing_summary": gold.publish_listing_summary,
    "quarantine_bad_reviews": quality.quarantine_bad_reviews,
    "validate_listings": quality.validate_listings,
    "redelivered_files_report": quality.redelivered_files_report,
    "late_review_audit": quality.late_review_audit,
    "listing_price_changes": quality.listing_price_changes,
    "comment_tokens": quality.comment_tokens,
    "comment_vocabulary": quality.comment_vocabulary,
    "approx_distinct_reviewers_by_listing": quality.approx_distinct_reviewers_by_listing,
    "approx_monthly_active_listings": quality.approx_monthly_active_listings,
    "approx_price_quantiles_by_segment": quality.approx_price_quantiles_by_segment,
    "approx_top_reviewed_listings": quality.approx_top_reviewed_listings,
    "price_model_selection": gold.price_model_selection,
    "price_model_listing_split": gold.price_model_listing_split,
    "booking_predictions": gold.booking_predictions,
    "booking_probability": gold.booking_probability,
    "rating_predictions": gold.rating_predictions,
    "sentiment_predictions": gold.sentiment_predictions,
    "sentiment_holdout_accuracy": gold.sentiment_holdout_accuracy,
    "booking_model_on_listings": gold.booking_model_on_listings,
    "price_linear_coefficients": gold.price_linear_coefficients,
    "sentiment_term_weights": gold.sentiment_term_weights,
    "price_ranges": scoring.price_ranges,
    "price_opportunities": gold.price_opportunities,
    "predicted_price_by_segment": gold.predicted_price_by_segment,
    "booking_by_segment": gold.booking_by_segment,
    "sentiment_by_listing": gold.sentiment_by_listing,
    "price_rmse_by_segment": gold.price_rmse_by_segment,
    "load_listings_to_database": bronze.load_listings_to_database,
    "ingest_listings_bronze": bronze.ingest_listings_bronze,
    "split_reviews_into_files": bronze.split_reviews_into_files,
    "export_gold_to_database": export.export_gold_to_database,
    "nightly_refresh": export.nightly_refresh,
}
