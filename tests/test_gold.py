"""Gold marts against brute-force recomputation from the published predictions, and the
bronze, export and nightly jobs as exact round trips."""

import numpy as np
import pandas as pd
import pytest

from lodgelake.operators import cleaning, marts
from lodgelake.plans import  gold
from lodgelake.plans.silver import silver_frame
from lodgelake.sources.files import read_table
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def grain_pdf(spark, sf_mid):
    return cleaning.listing_grain(read_table(spark, sf_mid, "listings")).toPandas()


@pytest.fixture(scope="module")
def price_preds(spark, sf_mid, tmp_path_factory):
    return gold.price_model_selection(spark, sf_mid, str(tmp_path_factory.mktemp("gold")))


def test_price_marts_match_brute_force(spark, sf_mid, price_preds, grain_pdf):
    preds = price_preds.toPandas()
    grain = cleaning.listing_grain(read_table(spark, sf_mid, "listings"))
    mp = preds.groupby("listing_id")["prediction"].mean().rename("mean_prediction").reset_index()
    j = grain_pdf.merge(mp, left_on="id", right_on="listing_id")
    j = j[(j.price > 0) & (j.price < j.mean_prediction)]
    want = pd.DataFrame({"id": j.id, "price": j.price, "mean_prediction": j.mean_prediction,
                         "gap": j.mean_prediction - j.price, "availability_365": j.availability_365,
                         "review_scores_rating": j.review_scores_rating})
    assert_same_rows(marts.price_opportunities(price_preds, grain).toPandas(), want)

    k = preds.merge(grain_pdf[["id", "neighbourhood_cleansed"]], left_on="listing_id", right_on="id")
    rows = []
    for (n, r), g in k.groupby(["neighbourhood_cleansed", "room_type"]):
        priced = g[g.price > 0].price
        rows.append((n, r, len(g), priced.mean() if len(priced) else None, g.prediction.mean()))
    want = pd.DataFrame(rows, columns=["neighbourhood_cleansed", "room_type", "rows", "mean_price", "mean_prediction"])
    assert_same_rows(marts.predicted_price_by_segment(price_preds, grain).toPandas(), want)

    rows = [(r, len(g), float(np.sqrt(np.mean((g.prediction - g.price) ** 2))), g.price.mean())
            for r, g in preds.groupby("room_type")]
    want = pd.DataFrame(rows, columns=["room_type", "rows", "rmse", "mean_price"])
    assert_same_rows(marts.price_rmse_by_segment(price_preds).toPandas(), want)


def test_booking_and_sentiment_marts_match_brute_force(spark, sf_mid, grain_pdf, tmp_path):
    grain = cleaning.listing_grain(read_table(spark, sf_mid, "listings"))
    probs = gold.booking_probability(spark, sf_mid, str(tmp_path))
    p = probs.toPandas().merge(grain_pdf[["id", "neighbourhood_cleansed"]], left_on="listing_id", right_on="id")
    rows = [(n, r, len(g), g.probability.mean(), g.reserved.mean())
            for (n, r), g in p.groupby(["neighbourhood_cleansed", "room_type"])]
    want = pd.DataFrame(rows, columns=["neighbourhood_cleansed", "room_type", "rows", "mean_probability",
                                       "observed_rate"])
    assert_same_rows(marts.booking_by_segment(probs, grain).toPandas(), want)

    sent = gold.sentiment_predictions(spark, sf_mid, str(tmp_path))
    s = sent.toPandas()
    per = s.groupby("listing_id").agg(comments=("prediction", "size"), positive_share=("prediction", "mean"))
    per = per[per.comments >= 5].reset_index()
    per = per.sort_values(["positive_share", "comments", "listing_id"], ascending=[False, False, True]).head(20)
    per.insert(0, "rank", range(1, len(per) + 1))
    got = marts.sentiment_by_listing(sent).toPandas()
    assert_same_rows(got, per[["rank", "listing_id", "comments", "positive_share"]])
    silver_counts = silver_frame(spark, sf_mid).groupBy("listing_id").count().toPandas().set_index("listing_id")
    assert all(silver_counts.loc[r.listing_id, "count"] == r.comments for r in got.itertuples())
