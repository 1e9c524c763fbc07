"""Incremental merges on the sf0.01 tables and on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from lodgelake.operators import cleaning, marts, merge
from lodgelake.plans import maintenance
from lodgelake.sources.files import read_table
from tests.helpers import assert_same_rows


def test_merged_performance_equals_full_computation(spark, sf_mid, tmp_dir):
    reviews = read_table(spark, sf_mid, "reviews")
    grain = cleaning.listing_grain(read_table(spark, sf_mid, "listings"))
    cut = F.lit("2024-01-01").cast("timestamp")
    store = maintenance.PerformanceStore(spark, f"{tmp_dir}/perf", prefix="perf_test")
    store.create(grain, reviews.where(F.col("arrived_at") < cut))
    later = reviews.where(F.col("arrived_at") >= cut)
    store.merge(later)
    once = store.merge(later).toPandas()
    full = marts.listing_performance(grain, reviews).toPandas()
    assert_same_rows(once, full)
    assert store.increment() == 2
    for view in ("perf_test", "perf_test_state", "perf_test_review_facts", "perf_test_reviewer_pairs"):
        spark.sql(f"DROP VIEW {view}")  # as in a new process with an empty catalog
    elsewhere = maintenance.PerformanceStore(spark.newSession(), f"{tmp_dir}/perf", prefix="perf_test")
    assert_same_rows(elsewhere.merge(later).toPandas(), full)


def test_merge_survives_a_run_that_stopped_before_its_commit(spark, tmp_dir):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    schema = ("listing_id bigint, id bigint, date string, reviewer_id bigint, reviewer_name string, "
              "comments string, source_file string, arrived_at timestamp")
    first = spark.createDataFrame([(1, 10, "2023-12-01", 5, "a", "x", "f0", t0)], schema)
    second = spark.createDataFrame([(1, 11, "2024-01-20", 6, "b", "y", "f1", t1),
                                    (1, 10, "2023-12-01", 5, "a", "x", "f1", t1)], schema)
    grain = spark.createDataFrame([(1, "Ravois", "Private room", 50.0, 9.0, 100)],
                                  "id bigint, neighbourhood_cleansed string, room_type string, price double, "
                                  "review_scores_rating double, availability_365 int")
    store = maintenance.PerformanceStore(spark, f"{tmp_dir}/perf", prefix="perf_crash")
    store.create(grain, first)
    # A merge that wrote increment 1's files but died before committing.
    store._write(spark.createDataFrame([(99, 1, 7, None)], "id bigint, listing_id bigint, reviewer_id bigint, "
                                                            "day date"), "facts", 1)
    assert store.increment() == 0
    out = store.merge(second).collect()
    assert [(r["reviews"], r["reviewers"], str(r["first_review"]), str(r["last_review"])) for r in out] == [
        (2, 2, "2023-12-01", "2024-01-20")]


def test_upsert_replaces_only_later_scrapes(spark, tmp_dir):
    from tests.test_cleaning import LISTING_SCHEMA, listing
    current = spark.createDataFrame([listing(id=1, last_scraped="2026-06-01", price="$10"),
                                     listing(id=2, last_scraped="2026-06-22", price="$20")], LISTING_SCHEMA)
    incoming = spark.createDataFrame([listing(id=1, last_scraped="2026-06-21", price="$11"),
                                      listing(id=2, last_scraped="2026-06-21", price="$19"),
                                      listing(id=3, last_scraped="2026-06-21", price="$30")], LISTING_SCHEMA)
    name = "upsert_test_listings"
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    maintenance.upsert_listing_snapshots(spark, name, f"{tmp_dir}/cur", current)
    maintenance.upsert_listing_snapshots(spark, name, f"{tmp_dir}/cur", incoming)
    again = maintenance.upsert_listing_snapshots(spark, name, f"{tmp_dir}/cur", incoming)
    assert sorted((r["id"], r["price"]) for r in again.collect()) == [(1, "$11"), (2, "$20"), (3, "$30")]
    assert merge.upsert_latest_listings(current, incoming).count() == 3
