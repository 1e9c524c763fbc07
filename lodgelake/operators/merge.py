"""Incremental maintenance of current-state tables without recomputing them.

Both merges are idempotent: applying the same increment again finds nothing new and
leaves the tables as they are.  Membership tests join the stored keys against the
increment's distinct keys (the smaller side, broadcast when Spark measures it small),
never the other way round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.operators.cleaning import latest_listing_per_id, review_facts
from lodgelake.operators.marts import PERFORMANCE_COLUMNS, attach_activity
from lodgelake.schemas import LISTING_COLUMNS


def upsert_latest_listings(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a listings scrape into a one-row-per-id table: new ids are inserted, an id is
    replaced when its incoming ``last_scraped`` is later, else the stored row is kept."""
    incoming = latest_listing_per_id(incoming.select(*LISTING_COLUMNS))
    return latest_listing_per_id(current.select(*LISTING_COLUMNS).unionByName(incoming))


def new_review_facts(known_ids: DataFrame, increment: DataFrame) -> DataFrame:
    """Review facts of the increment whose id is not among ``known_ids`` (column ``id``)."""
    facts = review_facts(increment)
    seen = known_ids.join(facts.select("id").distinct(), "id", "left_semi")
    return facts.join(seen, "id", "left_anti")


def performance_state(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """State kept beside listing_performance: the review facts seen so far (one row per
    review id, also of reviews that name no listing) and the distinct (listing, reviewer) pairs seen so far."""
    facts = review_facts(reviews)
    pairs = facts.where(F.col("listing_id").isNotNull() & F.col("reviewer_id").isNotNull()).select("listing_id", "reviewer_id").distinct()
    return facts, pairs


def activity_delta(new_facts: DataFrame, known_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-listing change brought by new review facts, and the pairs to add to the state."""
    new_facts = new_facts.where(F.col("listing_id").isNotNull())
    cand = new_facts.where(F.col("reviewer_id").isNotNull()).select("listing_id", "reviewer_id").distinct()
    seen = known_pairs.join(cand, ["listing_id", "reviewer_id"], "left_semi")
    new_pairs = cand.join(seen, ["listing_id", "reviewer_id"], "left_anti")
    per_reviews = new_facts.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("d_reviews"), F.min("day").alias("d_first"), F.max("day").alias("d_last")
    )
    per_pairs = new_pairs.groupBy("listing_id").agg(F.count(F.lit(1)).alias("d_reviewers"))
    delta = per_reviews.join(per_pairs, "listing_id", "left").fillna(0, ["d_reviewers"])
    return delta, new_pairs


def apply_activity(performance: DataFrame, delta: DataFrame) -> DataFrame:
    """Add per-listing deltas to stored listing_performance rows."""
    j = performance.join(delta, performance["id"] == delta["listing_id"], "left")
    return j.select(
        "id", "neighbourhood_cleansed", "room_type", "price", "review_scores_rating", "availability_365",
        (F.col("reviews") + F.coalesce("d_reviews", F.lit(0))).cast("bigint").alias("reviews"),
        (F.col("reviewers") + F.coalesce("d_reviewers", F.lit(0))).cast("bigint").alias("reviewers"),
        F.least("first_review", "d_first").alias("first_review"),
        F.greatest("last_review", "d_last").alias("last_review"),
    ).select(*PERFORMANCE_COLUMNS)


def initial_performance(grain: DataFrame, facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """listing_performance computed from stored state."""
    per = facts.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("day").alias("first_review"), F.max("day").alias("last_review")
    )
    rv = pairs.groupBy("listing_id").agg(F.count(F.lit(1)).alias("reviewers"))
    act = per.join(rv, "listing_id", "left").fillna(0, ["reviewers"])
    return attach_activity(grain, act)
