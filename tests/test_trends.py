"""Histories, price trends and planning figures on hand-computed rows (made up for the tests)."""

import datetime as dt

from lodgelake.operators import marts, planning, scrapes
from lodgelake.plans import trends

SCRAPE = "id long, last_scraped string, neighbourhood_cleansed string, room_type string, price string, availability_365 long"
REVIEW = ("listing_id long, id long, date string, reviewer_id long, reviewer_name string, comments string, "
          "source_file string, arrived_at timestamp")
GRAIN = "id long, room_type string, accommodates int, latitude double, longitude double, price double"


def day(text):
    return dt.date.fromisoformat(text)


def scrape(id, on, price, room="Private room"):
    return (id, on, "Old Town", room, price, 10)


def review(id, listing, on, arrived="2026-01-01"):
    return (listing, id, on, 7, "Ann", None, "reviews_1.csv", dt.datetime.fromisoformat(arrived))


def test_returning_values_form_a_new_version_and_listings_win(spark):
    archive = spark.createDataFrame(
        [scrape(1, "2025-01-01", "$50"), scrape(1, "2025-02-01", "$60"), scrape(1, "2025-02-01", "$60"),
         scrape(1, "2025-03-01", "$"), scrape(1, "2025-04-01", None), scrape(1, "2025-05-01", "$99")], SCRAPE)
    listings = spark.createDataFrame([scrape(1, "2025-05-01", "$50.00")], SCRAPE)
    history = scrapes.listing_history(scrapes.scrapes(archive, listings)).orderBy("version").collect()
    assert [(r.price, r.valid_from, r.valid_to, r.scrapes) for r in history] == [
        (50.0, day("2025-01-01"), day("2025-02-01"), 1), (60.0, day("2025-02-01"), day("2025-03-01"), 1),
        (None, day("2025-03-01"), day("2025-05-01"), 2), (50.0, day("2025-05-01"), None, 1)]


def test_reviews_take_the_scrape_of_their_day_also_when_the_listing_is_split(spark):
    seen = scrapes.scrapes(spark.createDataFrame([scrape(1, "2025-01-01", "$50"), scrape(1, "2025-02-01", "$60")], SCRAPE),
                           spark.createDataFrame([], SCRAPE))
    reviews = spark.createDataFrame(
        [review(1, 1, "2024-12-31"), review(2, 1, "2025-01-31"), review(3, 1, " 2025-02-01 "), review(4, None, "2025-02-02"),
         review(5, 1, "2025-02-30"), review(6, 2, "2025-02-02")], REVIEW)
    for options in ({}, {"support": 0.01}):
        rows = scrapes.reviews_with_price_at_time(reviews, seen, **options).orderBy("review_id").collect()
        assert [(r.review_id, r.last_scraped, r.price, r.comments) for r in rows] == [
            (2, "2025-01-01", 50.0, ""), (3, "2025-02-01", 60.0, "")]


def test_price_change_windows(spark):
    seen = scrapes.scrapes(
        spark.createDataFrame([scrape(1, "2025-05-01", "$50"), scrape(1, "2025-05-15", "$0"), scrape(1, "2025-06-01", "$60"),
                               scrape(2, "2025-05-01", "$50"), scrape(2, "2025-06-01", "$70"),
                               scrape(1, "2025-12-01", "$40")], SCRAPE), spark.createDataFrame([], SCRAPE))
    reviews = spark.createDataFrame(
        [review(1, 1, "2025-01-31"), review(2, 1, "2025-04-30"), review(3, 1, "2025-05-01"), review(4, 1, "2025-06-01"),
         review(5, 1, "2025-06-02"), review(6, 1, "2025-08-30"), review(7, 1, "2025-08-31")], REVIEW)
    rows = scrapes.price_change_response(seen, reviews).collect()
    assert [tuple(r) for r in rows] == [("Private room", "up", 2, 2, 2, 2 / 2 / 3, 2 / 2 / 3)]


def test_adding_a_scrape_again_changes_no_index_row(spark, tmp_dir):
    names = spark.createDataFrame([("Old Town", "Centre")], "neighbourhood string, neighbourhood_group string")
    first = spark.createDataFrame([scrape(1, "2025-01-01", "$50"), scrape(1, "2025-01-15", "$70"), scrape(2, "2025-01-01", "$90")], SCRAPE)
    later = spark.createDataFrame([scrape(1, "2025-02-01", "$10")], SCRAPE)
    none = spark.createDataFrame([], SCRAPE)
    for rows in (first, later, first, later):
        index = trends.extend_price_index(scrapes.scrape_rows(rows, none), names, f"{tmp_dir}/index")
    assert [tuple(r) for r in index.orderBy("month").collect()] == [
        ("Centre", day("2025-01-01"), 2, 80.0), ("Centre", day("2025-02-01"), 1, 10.0)]


def test_a_month_without_a_price_left_leaves_the_index(spark, tmp_dir):
    names = spark.createDataFrame([("Old Town", "Centre")], "neighbourhood string, neighbourhood_group string")
    none = spark.createDataFrame([], SCRAPE)
    for last in (scrape(1, "2025-01-03", "$80"), scrape(1, "2025-01-20", None)):
        rows = scrapes.scrape_rows(spark.createDataFrame([last], SCRAPE), none)
        index = trends.extend_price_index(rows, names, f"{tmp_dir}/index").collect()
        assert len(index) == (last[1] == "2025-01-03")


def test_forecast_repeats_last_year_with_growth(spark):
    grain = spark.createDataFrame([(1, "Old Town")], "id long, neighbourhood_cleansed string")
    days = ["2025-03-05", "2025-03-06", "2025-07-01", "2024-03-05", "2024-12-31", "2026-05-01"]
    rows = planning.demand_forecast(grain, spark.createDataFrame([review(i, 1, d) for i, d in enumerate(days)], REVIEW))
    rows = rows.orderBy("month").collect()
    assert [r.month for r in rows] == [dt.date(2026, m, 1) for m in range(1, 13)]
    assert {r.month.month: (r.last_year, r.growth, r.expected, r.peak_rank) for r in rows if r.last_year} == {
        3: (2, 1.5, 3.0, 1), 7: (1, 1.5, 1.5, 2)}


def test_comparables_leave_out_the_listing_itself_but_not_its_equals(spark):
    flat = ("Private room", 2)
    rows = [(1, *flat, 45.0, 6.0, 50.0), (2, *flat, 45.0, 6.0, 50.0), (3, *flat, 45.004, 6.0, 80.0), (4, *flat, 45.0, 6.1, 70.0),
            (5, "Private room", 3, 45.0, 6.0, 10.0), (6, *flat, 45.0, 6.0, 0.0)]
    out = planning.comparable_listing_prices(spark.createDataFrame(rows, GRAIN)).orderBy("id").collect()
    assert [tuple(r) for r in out] == [
        (1, 50.0, 2, 65.0, -15.0), (2, 50.0, 2, 65.0, -15.0), (3, 80.0, 2, 50.0, 30.0), (4, 70.0, 0, None, None), (5, 10.0, 0, None, None)]


def test_comparing_listings_joins_no_pairs(spark):
    found = planning.comparable_listing_prices(spark.createDataFrame([], GRAIN))
    # The one join gives each listing the figures of its offer.
    assert found._jdf.queryExecution().analyzed().toString().count("Join ") == 1


def test_a_review_dated_in_the_future_does_not_move_the_velocity_window(spark):
    grain = spark.createDataFrame([(1, "Old Town", "Private room")], "id long, neighbourhood_cleansed string, room_type string")
    reviews = spark.createDataFrame(
        [review(1, 1, "2025-12-01"), review(2, 1, "2025-11-01"), review(3, 1, "2024-11-01"), review(4, 1, "2203-01-01")], REVIEW)
    assert [tuple(r)[3:] for r in marts.listing_review_velocity(grain, reviews).collect()] == [(2, 1, 1, 2.0)]
