"""Joins that stay balanced when one key holds a large share of the rows.

A listing can hold a large share of all reviews.  Before joining review-scale rows on
``listing_id``, the hot keys are found with a frequent-items summary (at most 1/support
candidates, each counted exactly through a broadcast join).  Rows of a hot key are
spread over several salt buckets by a hash of a per-row column; the few rows on the other
side for that key are repeated once per bucket.  Keys that are not hot keep bucket 0, so
the rest of the join is an ordinary equi-join.  Rows without a key match nothing and are spread
over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest share of all rows that one key may send to one salt bucket.
HOT_SUPPORT = 0.001


def hot_keys(df: DataFrame, key: str, support: float = HOT_SUPPORT) -> DataFrame:
    """Keys of ``df`` holding more than the share ``support`` of its rows, with the number of
    buckets that brings each bucket down to that share.

    At most 1/support rows whose buckets add up to at most 2/support, at every size of
    ``df``: every key above the share is a candidate, and candidates are counted exactly.
    """
    keys = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    cands = keys.stat.freqItems(["_k"], support).select(F.explode("_k_freqItems").alias("_hk"))
    # Rows of all other keys share the group of the NULL candidate, so the sum is the total.
    counted = keys.join(F.broadcast(cands), F.col("_k") == F.col("_hk"), "left").groupBy("_hk").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / F.sum("_n").over(Window.partitionBy(F.lit(0)))
    return (
        counted.select("_hk", F.ceil(share / F.lit(support)).cast("int").alias("_buckets"))
        .where(F.col("_hk").isNotNull() & (F.col("_buckets") > 1))
    )


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, spread: Sequence[str],
                hot: DataFrame | None = None, how: str = "inner", **hot_options) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``big_key = small_key``, splitting hot keys.

    ``spread`` names columns of ``big`` whose hash spreads a hot key's rows over its
    buckets (a per-row id).  ``hot`` (columns ``_hk``, ``_buckets``) defaults to
    :func:`hot_keys` of ``big``.  ``how`` is ``inner`` or ``left`` (``big`` on the left).
    The hot table is broadcast: it holds at most 1/support rows.
    """
    if hot is None:
        hot = hot_keys(big, big_key, **hot_options)
    h = F.broadcast(hot)
    b = big.join(h, big[big_key] == h["_hk"], "left")
    spread_hash = F.xxhash64(*[b[c] for c in spread])
    b = b.withColumn("_salt", F.when(b[big_key].isNull(), F.pmod(spread_hash, F.lit(1 << 20)).cast("int")).when(F.col("_buckets").isNull(), F.lit(0))
                     .otherwise(F.pmod(spread_hash, F.col("_buckets")).cast("int"))).drop("_hk", "_buckets")
    s = small.join(h, small[small_key] == h["_hk"], "left")
    s = s.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
    s = s.drop("_hk", "_buckets").withColumnRenamed("_salt", "_salt_r")
    cond = (b[big_key] == s[small_key]) & (b["_salt"] == s["_salt_r"])
    return b.join(s, cond, how).drop("_salt", "_salt_r")
