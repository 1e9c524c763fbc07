"""Cleaning, de-duplication and the silver join on small made-up rows."""

from lodgelake.operators import cleaning
from lodgelake.schemas import CLEAN_LISTING_COLUMNS, LISTING_COLUMNS, SILVER_COLUMNS

LISTING_SCHEMA = (
    "id bigint, name string, description string, last_scraped string, host_id bigint, host_name string, "
    "host_since string, host_response_rate string, host_is_superhost string, neighbourhood_cleansed string, "
    "latitude double, longitude double, property_type string, room_type string, accommodates bigint, "
    "bedrooms double, beds double, price string, security_deposit string, cleaning_fee string, "
    "extra_people string, availability_365 bigint, review_scores_rating double, reviews_per_month double"
)
REVIEW_SCHEMA = ("listing_id bigint, id bigint, date string, reviewer_id bigint, reviewer_name string, "
                 "comments string, source_file string, arrived_at timestamp")


def listing(**kw):
    base = dict(id=1, name=" Nice  flat ", description=None, last_scraped="2026-06-01", host_id=10,
                host_name="Ana", host_since="2015-01-01", host_response_rate="96%", host_is_superhost="t",
                neighbourhood_cleansed="Ravois", latitude=45.0, longitude=6.1, property_type="Entire loft",
                room_type="Entire home/apt", accommodates=2, bedrooms=1.0, beds=1.0, price="$1,250.00",
                security_deposit=None, cleaning_fee=" 85.00 ", extra_people="$", availability_365=100,
                review_scores_rating=9.5, reviews_per_month=1.0)
    base.update(kw)
    return tuple(base[c] for c in LISTING_COLUMNS)


def test_clean_listings_parses_fills_and_filters(spark):
    rows = [listing(id=1), listing(id=2, price=None, review_scores_rating=float("nan")),
            listing(id=3, room_type=None), listing(id=4, host_id=None), listing(id=5, neighbourhood_cleansed=None),
            listing(id=6, host_response_rate="N/A", bedrooms=None)]
    out = cleaning.clean_listings(spark.createDataFrame(rows, LISTING_SCHEMA))
    assert out.columns == CLEAN_LISTING_COLUMNS
    got = {r["id"]: r for r in out.collect()}
    assert sorted(got) == [1, 2, 6]
    assert got[1]["price"] == 1250.0 and got[1]["cleaning_fee"] == 85.0 and got[1]["extra_people"] == 0.0
    assert got[1]["security_deposit"] == 0.0 and got[1]["host_response_rate"] == 96.0
    assert got[2]["price"] == 0.0 and got[2]["review_scores_rating"] == 0.0
    assert got[6]["host_response_rate"] == 0.0 and got[6]["bedrooms"] == 0.0
    assert dict(out.dtypes)["accommodates"] == "int" and dict(out.dtypes)["availability_365"] == "int"


def test_latest_listing_per_id(spark):
    rows = [listing(id=1, last_scraped="2026-06-01", price="$10"), listing(id=1, last_scraped="2026-06-21", price="$12"),
            listing(id=1, last_scraped="2026-06-21", price="$12"), listing(id=2)]
    out = cleaning.latest_listing_per_id(spark.createDataFrame(rows, LISTING_SCHEMA)).collect()
    assert sorted((r["id"], r["price"]) for r in out) == [(1, "$12"), (2, "$1,250.00")]


def test_deduplicate_reviews_keeps_first_arrival(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(1, 7, "2023-12-30", 5, "x", "late copy", "reviews_2_resent.csv", t1),
            (1, 7, "2023-12-30", 5, "x", "first", "reviews_2.csv", t0),
            (1, 7, "2023-12-30", 5, "x", "first", "reviews_2.csv", t0),
            (1, 8, None, None, None, None, "reviews_3.csv", t1)]
    out = cleaning.deduplicate_reviews(spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()
    assert sorted((r["id"], r["source_file"], r["comments"]) for r in out) == [
        (7, "reviews_2.csv", "first"), (8, "reviews_3.csv", None)]


def test_join_reviews_edge_cases(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    listings = spark.createDataFrame([listing(id=1), listing(id=1, last_scraped="2026-06-21"), listing(id=3)],
                                     LISTING_SCHEMA)
    reviews = spark.createDataFrame(
        [(None, 1, "2020-01-01", 1, "a", "ok", "f", t),  # NULL key
         (99, 2, "2020-01-01", 1, "a", "ok", "f", t),  # orphan
         (1, 3, "2020-01-01", 1, "a", None, "f", t)],  # listing present twice
        REVIEW_SCHEMA)
    out = cleaning.silver_joined(listings, reviews)
    assert out.columns == SILVER_COLUMNS
    got = out.collect()
    assert len(got) == 2 and {r["review_id"] for r in got} == {3} and all(r["comments"] == "" for r in got)


def test_filters_reach_the_scan(spark, sf_mid):
    from lodgelake.sources.files import read_table
    plan = cleaning.clean_listings(read_table(spark, sf_mid, "listings"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(room_type), IsNotNull(host_id), IsNotNull(neighbourhood_cleansed)]" in plan


def test_listing_grain_has_one_row_per_id(spark, sf_mid):
    from lodgelake.sources.files import read_table
    g = cleaning.listing_grain(read_table(spark, sf_mid, "listings"))
    assert g.count() == g.select("id").distinct().count()


def test_salted_join_equals_plain_join(spark, sf_mid):
    from lodgelake.operators.skew import hot_keys
    from lodgelake.sources.files import read_table
    listings, reviews = read_table(spark, sf_mid, "listings"), read_table(spark, sf_mid, "reviews")
    hot = hot_keys(reviews, "listing_id", support=0.01).collect()
    assert hot and max(r["_buckets"] for r in hot) > 1
    salted = cleaning.silver_joined(listings, reviews, support=0.01)
    plain = cleaning.silver_joined(listings, reviews, split_hot=False)
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_search_by_neighbourhood_list_and_recommend(spark):
    from lodgelake.operators import marts
    rows = [listing(id=1, price="$80", neighbourhood_cleansed="Ravois", review_scores_rating=9.0),
            listing(id=2, price="$80", neighbourhood_cleansed="Kestac", review_scores_rating=9.5),
            listing(id=3, price="$0", neighbourhood_cleansed="Ravois", review_scores_rating=9.9),
            listing(id=4, price="$80", neighbourhood_cleansed="Ravois", review_scores_rating=94.0)]
    grain = cleaning.listing_grain(spark.createDataFrame(rows, LISTING_SCHEMA))
    found = marts.search_listings(grain, neighbourhoods=["Ravois"]).select("id").collect()
    assert sorted(r[0] for r in found) == [1, 4]
    rec = marts.recommend_listings(grain, k=5, neighbourhoods=["Ravois", "Kestac"]).collect()
    assert [(r["rank"], r["id"]) for r in rec] == [(1, 2), (2, 1)]
