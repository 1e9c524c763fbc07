"""Price models that outlive the process that trained them, and price ranges for listings."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.config import work_path
from lodgelake.operators import cleaning, models, ranges
from lodgelake.sources.files import read_table
from lodgelake.sources.lake import Lake

log = logging.getLogger("lodgelake.scoring")

PRICE_MODELS = "price_models"


def price_model_versions(lake: Lake) -> dict[int, str]:
    """The folder of every stored price model by its version."""
    return {int(folder.split("/")[1].removeprefix("version-")): folder for folder in lake.datasets().get(PRICE_MODELS, [])}


def train_price_model(spark: SparkSession, root: str, silver: DataFrame) -> int:
    """Select a price model on ``silver`` and store it below ``root`` as the next version; earlier ones stay.

    A run that dies before its commit leaves no version behind, so the next one takes its number.
    """
    lake = Lake(spark, root)
    version = max(price_model_versions(lake), default=0) + 1
    folder = f"{PRICE_MODELS}/version-{version:06d}"
    models.price_model_selection(silver).model.write().overwrite().save(f"{lake.root}/{folder}")
    lake.commit(add={PRICE_MODELS: [folder]})
    log.info("stored price model version %d", version)
    return version


def score_listings(spark: SparkSession, root: str, listings: DataFrame, version: int | None = None) -> DataFrame:
    """Predicted prices of raw ``listings`` by a stored model, the newest if no ``version`` is given.

    One row per listing and scrape: id, last_scraped, price (0 if unknown), prediction, model_version.
    Rows that the listing cleaning drops are left out.
    """
    lake = Lake(spark, root)
    versions = price_model_versions(lake)
    version = max(versions, default=0) if version is None else version
    if version not in versions:
        raise KeyError(f"no price model version {version} below {lake.root}")
    model = PipelineModel.load(f"{lake.root}/{versions[version]}")
    rows = cleaning.clean_listings(cleaning.deduplicate(listings, ["id", "last_scraped"]), keep=["last_scraped"])
    return model.transform(rows).select("id", "last_scraped", "price", "prediction", F.lit(version).alias("model_version"))


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price range for every listing that nine in ten prices lie in, and the listings priced below theirs."""
    path = work_path(spark, "price_ranges")
    ranges.price_ranges(cleaning.listing_grain(read_table(spark, data_dir, "listings"))).write.parquet(path)
    found = spark.read.parquet(path)
    ranges.share_inside(found)
    return found
