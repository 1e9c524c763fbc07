"""Quality rules, audits and sketches on made-up rows and on the sf0.01 tables."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from lodgelake.operators import approx, cleaning, quality
from lodgelake.sources.files import read_table

REVIEW_SCHEMA = ("listing_id bigint, id bigint, date string, reviewer_id bigint, reviewer_name string, "
                 "comments string, source_file string, arrived_at timestamp")


def test_review_rules_order(spark):
    t = dt.datetime(2024, 1, 1)
    reviews = spark.createDataFrame([
        (None, 1, "bad", 1, "a", "x", "f1", t), (-1, 2, "bad", 1, "a", "x", "f1", t),
        (5, 3, "bad", 1, "a", "x", "f1", t), (1, 4, "2019-02-30", 1, "a", "x", "f1", t),
        (1, 5, " 2019-02-28 ", 1, "a", "x", "f1", t)], REVIEW_SCHEMA)
    listings = spark.createDataFrame([(1,)], "id bigint")
    flagged = quality.review_reasons(reviews, listings)
    got = {r["id"]: r["reason"] for r in flagged.collect()}
    assert got == {1: "missing_listing", 2: "bad_listing_id", 3: "unknown_listing", 4: "bad_date", 5: None}
    assert quality.quarantined_rows(flagged).count() + quality.passed_rows(flagged).count() == 5


def test_redelivered_report_matches_brute_force(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, i, "2023-12-01", 1, "a", "x", f, at) for f, at, ids in
            [("a.csv", t[0], [1, 2, 3]), ("a_resent.csv", t[1], [1, 2, 3]), ("b.csv", t[1], [3, 4]),
             ("c.csv", t[2], [4, 4, 5])] for i in ids]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    got = {(r["file"], r["earlier_file"]): (r["shared_ids"], r["file_ids"])
           for r in quality.redelivered_files_report(df).collect()}
    files = {}
    for _, i, _, _, _, _, f, at in rows:
        files.setdefault(f, (at, set()))[1].add(i)
    want = {}
    for (f, (fa, fi)), (e, (ea, ei)) in itertools.permutations(files.items(), 2):
        if ea <= fa and fi & ei:
            want[(f, e)] = (len(fi & ei), len(fi))
    assert got == want


def test_validate_listings_reports_every_rule(spark, sf_mid):
    out = quality.validate_listings(read_table(spark, sf_mid, "listings"), read_table(spark, sf_mid, "neighbourhoods"))
    assert [r["rule"] for r in out.collect()] == quality.LISTING_RULES


def test_sketches_meet_their_error_bounds(spark, sf_mid):
    reviews = read_table(spark, sf_mid, "reviews")
    est = approx.approx_distinct_reviewers_by_listing(reviews)
    exact = reviews.where("listing_id IS NOT NULL AND reviewer_id IS NOT NULL").groupBy("listing_id").agg(
        F.countDistinct("reviewer_id").alias("exact"))
    j = est.join(exact, "listing_id").toPandas()
    assert len(j) == exact.count() and (j["reviewers"] >= 1).all()
    assert ((j["reviewers"] - j["exact"]).abs() <= 0.1 * j["exact"]).mean() >= 0.95

    months = approx.approx_monthly_active_listings(reviews).toPandas()
    assert len(months) > 0

    top = approx.approx_top_reviewed_listings(reviews).toPandas()
    rows = reviews.where("listing_id IS NOT NULL")
    total = rows.count()
    true = rows.groupBy("listing_id").count().toPandas().set_index("listing_id")["count"]
    assert len(top) <= 100
    assert all(abs(true[r.listing_id] - r.estimate) <= 0.001 * total for r in top.itertuples())
    assert set(true[true > 0.01 * total].index) <= set(top["listing_id"])


def test_price_quantiles_are_ranked_prices(spark, sf_mid):
    grain = cleaning.listing_grain(read_table(spark, sf_mid, "listings"))
    q = approx.approx_price_quantiles_by_segment(grain).toPandas()
    prices = grain.where("price > 0").toPandas().groupby(["neighbourhood_cleansed", "room_type"])["price"]
    for r in q.itertuples():
        p = sorted(prices.get_group((r.neighbourhood_cleansed, r.room_type)))
        assert r.n == len(p) and r.p25 <= r.p50 <= r.p75
        for frac, val in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            import math
            target = math.ceil(frac * len(p))
            ranks = [i + 1 for i, x in enumerate(p) if x == val]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(p))
