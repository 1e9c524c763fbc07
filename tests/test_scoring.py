"""Stored price models, price ranges and reading only new database rows."""

import pytest
from pyspark.sql import functions as F

from lodgelake.operators import cleaning, ranges
from lodgelake.plans import scoring


def test_a_stored_model_scores_later_listings_in_another_session(spark, sf_mid, tmp_path):
    listings, reviews = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("listings", "reviews"))
    root = str(tmp_path)
    with pytest.raises(KeyError):
        scoring.score_listings(spark, root, listings)
    silver = cleaning.silver_joined(listings.where("last_scraped < '2026-06-03'"), reviews)
    assert scoring.train_price_model(spark, root, silver) == 1
    later = listings.where("last_scraped >= '2026-06-03'")
    odd = later.limit(1).withColumn("id", F.lit(-5).cast("long")).withColumn("room_type", F.lit("Tree house"))
    first = scoring.score_listings(spark.newSession(), root, later.union(odd)).collect()
    expected = cleaning.clean_listings(later.dropDuplicates(["id", "last_scraped"])).count() + odd.where("host_id is not null and neighbourhood_cleansed is not null").count()
    assert len(first) == expected == len({(r.id, r.last_scraped) for r in first})
    assert {r.model_version for r in first} == {1} and all(r.prediction is not None for r in first)
    assert scoring.train_price_model(spark, root, silver.where("price < 100")) == 2
    again = scoring.score_listings(spark, root, later.union(odd), version=1).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
    assert {r.model_version for r in scoring.score_listings(spark, root, later).collect()} == {2}


def test_price_ranges_hold_nine_in_ten_prices(spark, data_root):
    grain = cleaning.listing_grain(spark.read.parquet(f"{data_root}/sf0.1/listings.parquet"))
    found = ranges.price_ranges(grain).toPandas()
    assert len(found) == grain.where("price > 0").count() and found["id"].is_unique
    assert 0.88 <= ((found.low <= found.price) & (found.price <= found.high)).mean() <= 0.92
    assert (found.high - found.low).median() < found.price.quantile(0.95) - found.price.quantile(0.05)
    assert ((found.price < found.low) == found.opportunity).all() and found.gap.notna().equals(found.opportunity)


def test_price_ranges_without_other_listings(spark, sf_small):
    grain = cleaning.listing_grain(spark.read.parquet(f"{sf_small}/listings.parquet")).where("price > 0")
    one = ranges.price_ranges(grain.limit(1)).collect()
    assert [(r.low, r.high, r.opportunity, r.gap) for r in one] == [(0.0, float("inf"), False, None)]
    assert ranges.price_ranges(grain.where("false")).collect() == []


class GrowingDatabase:
    """Stands in for a database whose table grows, and notes from where it is read."""

    def __init__(self):
        self.rows, self.marks = None, []

    def read(self, spark, table, **options):
        self.marks.append(None)
        return self.rows

    def read_after(self, spark, table, column, value, *options):
        self.marks.append(value)
        return self.rows.where(F.col(column) > value)
