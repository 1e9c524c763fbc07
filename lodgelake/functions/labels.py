"""Model labels and the deterministic train / hold-out split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_reserved(rate: str | Column = "reviews_per_month", above: float = 0.0) -> Column:
    """1 when the listing's review rate is above ``above`` (it is being booked), else 0."""
    c = F.col(rate) if isinstance(rate, str) else rate
    return F.coalesce((c > F.lit(above)).cast("int"), F.lit(0))


def label_sentiment(rating: str | Column = "review_scores_rating", above: float = 8.0) -> Column:
    """1 when the listing's rating is above ``above``, else 0: a stand-in comment label."""
    c = F.col(rating) if isinstance(rating, str) else rating
    return F.coalesce((c > F.lit(above)).cast("int"), F.lit(0))


# Hash prefixes below this bound train: 0xcccd / 0x10000 = 80.0%.
TRAIN_PREFIX_BOUND = "cccd"


def holdout_flag(key: str | Column, seed: int = 42) -> Column:
    """True for the ~20% of keys held out for evaluation.

    The split hashes ``seed:key`` with MD5 and compares the first four hex digits, so a
    key always falls in the same half regardless of partitioning, ordering or engine.
    """
    c = F.col(key) if isinstance(key, str) else key
    prefix = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string"))), 1, 4)
    return prefix >= F.lit(TRAIN_PREFIX_BOUND)
