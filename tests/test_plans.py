"""Physical-plan properties the jobs rely on at scale."""

from lodgelake.operators import cleaning, marts
from lodgelake.sources.files import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_row_per_key_limits_before_the_shuffle(spark, sf_mid):
    listings = read_table(spark, sf_mid, "listings")
    reviews = read_table(spark, sf_mid, "reviews")
    for df in (cleaning.latest_listing_per_id(listings), cleaning.deduplicate_reviews(reviews),
               marts.top_listings_per_segment(cleaning.listing_grain(listings))):
        assert "WindowGroupLimit" in plan_of(df)


def test_scans_read_only_needed_columns(spark, sf_mid):
    reviews = read_table(spark, sf_mid, "reviews")
    plan = plan_of(marts.reviewer_activity(reviews))
    assert "ReadSchema: struct<listing_id:bigint,id:bigint,date:string,reviewer_id:bigint" in plan
    assert "comments" not in plan and "reviewer_name" not in plan


def test_review_marts_have_no_python_in_the_plan(spark, sf_mid):
    grain = cleaning.listing_grain(read_table(spark, sf_mid, "listings"))
    reviews = read_table(spark, sf_mid, "reviews")
    for df in (marts.demand_by_month(grain, reviews), marts.segment_trends(grain, reviews),
               marts.listing_performance(grain, reviews), cleaning.silver_joined(read_table(spark, sf_mid, "listings"),
                                                                             reviews)):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
