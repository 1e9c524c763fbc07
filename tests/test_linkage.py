"""Listings that show the same flat; the small ones here are made up for the test."""

import os

from lodgelake.operators import cleaning, linkage

COLUMNS = "id long, name string, description string, latitude double, longitude double, property_type string, accommodates long, bedrooms double, host_id long"
FLAT = ("Loft at the old mill", "Two quiet rooms. River view. Bikes to borrow.", 45.0, 6.2, "Entire loft", 4, 2.0, 77)


def test_no_pair_among_different_flats(spark, sf_mid):
    grain = cleaning.latest_listing_per_id(spark.read.parquet(f"{sf_mid}/listings.parquet"))
    assert linkage.same_flats(grain).count() == 0


def test_a_flat_is_found_across_cell_borders_and_with_missing_values(spark, sf_mid):
    grain = cleaning.latest_listing_per_id(spark.read.parquet(f"{sf_mid}/listings.parquet")).select(*[c.split()[0] for c in COLUMNS.split(", ")])
    changed = [(0, *FLAT), (-1, *FLAT[:2], 45.0009, 6.2009, *FLAT[4:]), (-2, None, *FLAT[1:6], None, 77), (-3, *FLAT[:2], 45.01, *FLAT[3:]), (-4, *FLAT[:2], None, None, *FLAT[4:]),
               (-5, "", "", 45.0, 6.2, None, None, None, None)]
    found = linkage.same_flats(grain.union(spark.createDataFrame(changed, COLUMNS)))
    assert {(r["id"], r["other_id"]) for r in found.collect()} == {(-1, 0), (-2, 0), (-2, -1)}
    assert found.where("metres > 150 or probability < 0.9 or probability > 1").count() == 0


def test_empty_input(spark):
    assert linkage.same_flats(spark.createDataFrame([], COLUMNS)).collect() == []


def test_pairs_of_a_crowded_place_are_compared_but_not_stored(spark, sf_mid):
    grain = cleaning.latest_listing_per_id(spark.read.parquet(f"{sf_mid}/listings.parquet")).select(*[c.split()[0] for c in COLUMNS.split(", ")])
    crowd = [(-i, f"Room {i} of house {i + 7}", f"Door {i}. Floor {i % 9} of {i}.", 45.0 + i % 30 * 2e-5, 6.2, f"Kind {i % 11}", i % 6, float(i % 5), -i) for i in range(1, 701)]
    again = [(row[0] - 1000, *row[1:]) for row in crowd[::100]]

    def stored():
        return sum(os.path.getsize(f"{folder}/{file}") for folder, _, files in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")) for file in files)

    before = stored()
    found = linkage.same_flats(grain.union(spark.createDataFrame(crowd + again, COLUMNS))).collect()
    assert {(r["id"], r["other_id"]) for r in found} == {(row[0], row[0] + 1000) for row in again}
    assert stored() - before < 1_000_000  # the flats; 250,000 pairs would take several times as much
