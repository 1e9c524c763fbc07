"""Sketch-based approximations for the largest inputs.

Distinct counts use HyperLogLog sketches (DataSketches HLL, which stays exact while a
group is small and grows to a fixed size), quantiles use Spark's
Greenwald-Khanna percentile estimate, and the heavy-hitter search uses the mergeable
frequent-items summary.  Every sketch has a fixed size that does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.functions.parsing import month_start, review_day

# log2 of the HLL register count: 2^12 registers give a relative standard error of ~1.6%.
HLL_LG_K = 12


def _approx_distinct(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_distinct_reviewers_by_listing(reviews: DataFrame) -> DataFrame:
    """Estimated distinct guests per listing."""
    rows = reviews.where(F.col("listing_id").isNotNull() & F.col("reviewer_id").isNotNull())
    return rows.groupBy("listing_id").agg(
        F.greatest(_approx_distinct("reviewer_id"), F.lit(1)).cast("bigint").alias("reviewers")
    )


def approx_monthly_active_listings(reviews: DataFrame) -> DataFrame:
    """Estimated distinct listings reviewed per month (valid review days only)."""
    rows = reviews.select("listing_id", month_start(review_day("date")).alias("month")).where(
        F.col("month").isNotNull() & F.col("listing_id").isNotNull()
    )
    return rows.groupBy("month").agg(_approx_distinct("listing_id").cast("bigint").alias("active_listings"))


def approx_price_quantiles_by_segment(grain: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of known prices per segment; ``n`` is exact.

    ``percentile_approx`` returns actual prices whose rank error is at most n/accuracy.
    """
    priced = grain.where(F.col("price") > 0)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = priced.groupBy("neighbourhood_cleansed", "room_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "neighbourhood_cleansed", "room_type", "n",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def approx_top_reviewed_listings(reviews: DataFrame, k: int = 100, support: float = 0.001) -> DataFrame:
    """The k listings with the most review rows, without counting every listing.

    A frequent-items pass (a mergeable summary of at most 1/support counters per task)
    yields every listing holding more than ``support`` of the rows, possibly with a few
    false positives.  Only those candidates are then counted, through a join against a
    table whose size is bounded by 1/support, and the k largest are kept.
    """
    rows = reviews.where(F.col("listing_id").isNotNull()).select("listing_id")
    cands = rows.stat.freqItems(["listing_id"], support).select(
        F.explode("listing_id_freqItems").alias("cand")
    )
    counted = rows.join(F.broadcast(cands), rows["listing_id"] == cands["cand"], "left_semi")
    est = counted.groupBy("listing_id").agg(F.count(F.lit(1)).alias("estimate"))
    return est.orderBy(F.col("estimate").desc(), F.col("listing_id").asc()).limit(k)
