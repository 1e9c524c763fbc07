"""Model laws on the sf0.01 tables and model helpers on made-up rows."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from lodgelake.operators import models
from lodgelake.plans.silver import silver_frame


@pytest.fixture(scope="module")
def silver(spark, sf_mid):
    return silver_frame(spark, sf_mid).cache()


def _rmse(pdf, label):
    return float(np.sqrt(np.mean((pdf["prediction"] - pdf[label]) ** 2)))


def test_price_selection_beats_the_mean_and_repeats(silver):
    run = models.price_model_selection(silver)
    pdf = run.predictions.toPandas()
    assert list(pdf.columns) == ["listing_id", "room_type", "price", "prediction"]
    names = [n for n, _ in run.metrics["leaderboard"]]
    assert names == ["linear", "tree", "forest"]
    best = min(run.metrics["leaderboard"], key=lambda x: x[1])
    assert run.metrics["best"] == best[0]
    assert _rmse(pdf, "price") <= run.metrics["baseline_rmse"] + 1e-9
    total = silver.count()
    assert abs(len(pdf) / total - 0.2) < 0.02
    again = models.price_model_selection(silver).predictions.toPandas()
    assert np.allclose(np.sort(pdf["prediction"].values), np.sort(again["prediction"].values))


def test_listing_split_has_no_shared_listing(silver):
    run = models.price_model_selection(silver, key="listing_id")
    held = {r[0] for r in run.predictions.select("listing_id").distinct().collect()}
    trained = {r[0] for r in silver.where(~models.holdout_flag("listing_id")).select("listing_id").distinct().collect()}
    assert held and not held & trained
    assert run.metrics["holdout_listings"] == len(held)


def test_booking_laws(silver):
    run = models.booking_probability(silver)
    pdf = run.predictions.toPandas()
    assert pdf["probability"].between(0, 1).all()
    assert ((pdf["probability"] > 0.5) == (pdf["prediction"] == 1.0)).all()
    counts = run.metrics["class_counts"]
    majority = max(pdf["reserved"].mean(), 1 - pdf["reserved"].mean())
    assert (pdf["prediction"] == pdf["reserved"]).mean() >= majority - 0.01
    train_share = counts.get(1, 0) / sum(counts.values())
    assert abs(pdf["probability"].mean() - train_share) <= 0.05


def test_rating_tree_laws(silver):
    run = models.rating_predictions(silver)
    pdf = run.predictions.toPandas()
    train, _ = models.train_test_split(silver, "review_id")
    lo, hi, mean = train.agg(F.min("review_scores_rating"), F.max("review_scores_rating"),
                             F.avg("review_scores_rating")).first()
    assert pdf["prediction"].between(lo, hi).all()
    assert _rmse(pdf, "review_scores_rating") <= float(np.sqrt(np.mean((pdf["review_scores_rating"] - mean) ** 2)))


def test_sentiment_laws_and_one_class_rejected(spark, silver):
    run = models.sentiment_predictions(silver)
    pdf = run.predictions.toPandas()
    assert len(pdf) == silver.count()
    share = pdf["sentiment"].mean()
    assert (pdf["prediction"] == pdf["sentiment"]).mean() >= max(share, 1 - share) - 0.02
    one_class = silver.where(F.col("review_scores_rating") > 8)
    with pytest.raises(ValueError):
        models.sentiment_predictions(one_class)


def test_sentiment_learned_from_term_counts_equals_a_fit_on_all_comments(silver):
    rows = silver.select("comments", models.label_sentiment("review_scores_rating").alias("sentiment"))
    ours = models.learn_sentiment_model(rows, models.class_counts(rows, "sentiment"))
    fitted = models.sentiment_pipeline().fit(rows)

    def weights(model):
        return dict(zip(model.stages[2].vocabulary, model.stages[3].theta.toArray().T.tolist()))

    got, want = weights(ours), weights(fitted)
    assert got.keys() == want.keys() and np.allclose([got[t] for t in want], list(want.values()), rtol=1e-12)
    assert np.allclose(ours.stages[3].pi.toArray(), fitted.stages[3].pi.toArray(), rtol=1e-12)


def test_batches_of_comments_get_the_predictions_of_the_fitted_model(spark, silver):
    rows = silver.select("comments", models.label_sentiment("review_scores_rating").alias("sentiment"))
    model = models.learn_sentiment_model(rows, models.class_counts(rows, "sentiment"))
    few = rows.select("comments").union(spark.createDataFrame([("",), (" ",), ("unheard-of",), ("bad  BAD\tbad ",)], "comments string"))
    got = models.predict_sentiment(model, few).groupBy("comments", "prediction").count()
    want = model.transform(few).groupBy("comments", "prediction").count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sentiment_holdout_row(silver):
    row = models.sentiment_holdout(silver).first()
    assert row["train_rows"] + row["test_rows"] == silver.count()
    assert 0 <= row["accuracy"] <= 1 and 0.5 <= row["majority_share"] <= 1


def test_linear_coefficients_minimise_squared_error(silver):
    terms = models.price_linear_coefficients(silver)
    assert [t for t, _ in terms] == models.PRICE_FEATURES + ["intercept"]
    prep = models.feature_pipeline(silver, models.PRICE_FEATURES)
    pdf = prep.transform(silver).select("price", *models.PRICE_FEATURES).toPandas()
    x = np.column_stack([pdf[c].astype(float) for c in models.PRICE_FEATURES] + [np.ones(len(pdf))])
    y = pdf["price"].astype(float).values
    ours = np.array([c for _, c in terms])
    best, *_ = np.linalg.lstsq(x, y, rcond=None)

    def sse(b):
        return float(np.sum((x @ b - y) ** 2))

    assert sse(ours) <= sse(best) * (1 + 1e-6) + 1e-6


def test_select_best_model_keeps_the_first_on_a_tie(spark):
    df = spark.createDataFrame([(float(i), float(2 * i)) for i in range(20)], "x double, y double")
    from pyspark.ml.feature import VectorAssembler
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    a = LinearRegression(labelCol="y")
    b = LinearRegression(labelCol="y")
    name, _, board = models.select_best_model([("a", a), ("b", b)], data, data, "y")
    assert name == "a" and len(board) == 2


def test_index_category_order(spark):
    df = spark.createDataFrame([("c",), ("b",), ("a",), ("z",), ("z",)], "room_type string")
    model = models.index_category().fit(df)
    assert model.labels == ["z", "a", "b", "c"]
