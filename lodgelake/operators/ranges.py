"""Price ranges with a known share of prices inside, from a model's errors on listings it has not seen."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.config import shared_root
from lodgelake.operators.models import PRICE_FEATURES, SEED, feature_pipeline, price_forest

log = logging.getLogger("lodgelake.ranges")

FOLDS = 5


def price_ranges(grain: DataFrame, share: float = 0.9, seed: int = SEED) -> DataFrame:
    """id, price, low, high, opportunity and gap for every listing of ``grain`` with a known price.

    Listings are dealt into folds by a hash of their id. For each fold, a forest learns the
    logarithm of the price from half of the other listings. Its errors on the other half, between
    their outer quantiles, set how far below and above the prediction a range reaches. A listing's own
    price takes no part in its range. A price below the range is an opportunity, and ``gap`` says by
    how much. With fewer than about 50 priced listings the ranges are rough; where a part has
    none, there is nothing to learn from, and the range is the price that is known for none: 0 to
    infinity.
    """
    shared_root(grain.sparkSession)
    numbers = [c for c in PRICE_FEATURES if c != "room_type_index"]
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2 * FOLDS))
    priced = grain.where("price > 0").select("id", "price", "room_type", *numbers, F.log("price").alias("level"), draw.alias("part"))
    priced = priced.repartition(max(1, min(10_000, priced.count() // 20_000)), "id").sortWithinPartitions("id").checkpoint()
    found = None
    for fold in range(FOLDS):
        own, half = F.floor(F.col("part") / 2) == fold, F.col("part") % 2
        learned, judged, asked = priced.where(~own & (half == 0)), priced.where(~own & (half == 1)), priced.where(own)
        if learned.isEmpty() or judged.isEmpty():
            scored = asked.select("id", "price", F.lit(0.0).alias("low"), F.lit(float("inf")).alias("high"))
        else:
            prepared = feature_pipeline(learned, PRICE_FEATURES)
            model = price_forest("level", seed).fit(prepared.transform(learned))
            error = F.col("level") - F.col("prediction")
            below, above = model.transform(prepared.transform(judged)).agg(
                *(F.percentile(error, F.lit(q)) for q in ((1 - share) / 2, (1 + share) / 2))).first()
            scored = model.transform(prepared.transform(asked)).select(
                "id", "price", F.exp(F.col("prediction") + below).alias("low"), F.exp(F.col("prediction") + above).alias("high"))
        found = scored if found is None else found.union(scored)
    cheap = F.col("price") < F.col("low")
    return found.select("id", "price", "low", "high", cheap.alias("opportunity"), F.when(cheap, F.col("low") - F.col("price")).alias("gap"))


def share_inside(found: DataFrame) -> float | None:
    """The share of prices inside their range."""
    share = found.agg(F.avg(F.col("price").between(F.col("low"), F.col("high")).cast("double"))).first()[0]
    log.info("share of prices inside their range: %s", share)
    return share
