"""Jobs that run again on the same folders neither lose nor double rows."""

import os

from pyspark.sql import functions as F

from lodgelake.plans import maintenance
from lodgelake.plans.quality import quarantine_bad_reviews
from lodgelake.operators.cleaning import latest_listing_per_id
from lodgelake.sources.catalog import current_version
from lodgelake.sources.files import csv_chunks, read_table


def test_upsert_finds_current_listings_without_the_catalog(spark, sf_small, tmp_dir):
    listings = read_table(spark, sf_small, "listings")
    ids = listings.select("id").distinct().orderBy("id")
    few = listings.join(ids.limit(3), "id", "left_semi")
    maintenance.upsert_listing_snapshots(spark, "rerun_listings", tmp_dir, listings)
    spark.sql("DROP VIEW rerun_listings")  # as in a new process
    after = maintenance.upsert_listing_snapshots(spark, "rerun_listings", tmp_dir, few)
    assert after.count() == ids.count()


def test_quarantine_again_replaces_its_output(spark, sf_small, tmp_dir):
    paths = f"{tmp_dir}/good", f"{tmp_dir}/bad"
    first = quarantine_bad_reviews(spark, sf_small, *paths).count()
    assert quarantine_bad_reviews(spark, sf_small, *paths).count() == first
    kept = [spark.read.parquet(current_version(spark, p)).count() for p in paths]
    assert sum(kept) == read_table(spark, sf_small, "reviews").count()


def test_later_copy_of_a_review_without_listing_counts_once(spark, sf_small, tmp_dir):
    grain = latest_listing_per_id(read_table(spark, sf_small, "listings"))
    reviews = read_table(spark, sf_small, "reviews").where("listing_id is not null and listing_id > 0").limit(40)
    first = reviews.orderBy("id").limit(1)
    nameless = first.withColumn("listing_id", F.lit(None).cast("long"))
    store = maintenance.PerformanceStore(spark, tmp_dir, "rerun_performance")
    rest = reviews.join(first.select("id"), "id", "left_anti")
    before = store.create(grain, rest.unionByName(nameless)).agg(F.sum("reviews")).first()[0]
    later = first.withColumn("arrived_at", F.col("arrived_at") + F.expr("INTERVAL 1 DAY"))
    assert store.merge(later).agg(F.sum("reviews")).first()[0] == before


def test_chunk_files_have_own_names_in_order(spark, tmp_dir):
    csv_chunks(spark.range(95), f"{tmp_dir}/chunks", rows=10)
    files = sorted((name, os.path.basename(folder)) for folder, _, names in os.walk(f"{tmp_dir}/chunks") for name in names if name.endswith(".csv"))
    assert len({name for name, _ in files}) == 10
    assert [chunk for _, chunk in files] == [f"chunk={i:012d}" for i in range(10)]
