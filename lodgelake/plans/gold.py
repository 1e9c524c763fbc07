"""Gold jobs: the four prediction datasets, the listing summary and the marts over them."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from lodgelake.config import work_path
from lodgelake.functions.labels import label_sentiment
from lodgelake.operators import cleaning, marts, models, text
from lodgelake.plans.silver import save_silver, silver_frame
from lodgelake.sources.files import read_table


# Gold datasets and the columns each publishes.
GOLD_COLUMNS = {
    "predictions_price": ["listing_id", "room_type", "price", "prediction"],
    "predictions_reserved": ["listing_id", "room_type", "price", "reserved", "prediction"],
    "predictions_rating": ["listing_id", "room_type", "review_scores_rating", "prediction"],
    "predictions_sentiment": ["listing_id", "comments", "sentiment", "prediction"],
}


def publish_predictions(spark: SparkSession, df: DataFrame, columns, path: str) -> DataFrame:
    """Overwrite a gold dataset with the given columns of a scored frame; read it back."""
    df.select(*columns).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _gold(spark: SparkSession, gold_dir: str | None, name: str) -> str:
    return f"{gold_dir.rstrip('/')}/{name}" if gold_dir else work_path(spark, name)


# --- Publishing from a silver frame ---------------------------------------------------------


def publish_price_predictions(spark: SparkSession, silver: DataFrame, path: str, key: str = "review_id") -> DataFrame:
    """Select the best price model on silver and publish its hold-out predictions."""
    run = models.price_model_selection(silver, key=key)
    return publish_predictions(spark, run.predictions, GOLD_COLUMNS["predictions_price"], path)


def publish_booking_predictions(spark: SparkSession, silver: DataFrame, path: str,
                                with_probability: bool = False) -> DataFrame:
    """Train the booking classifier on silver and publish its hold-out predictions."""
    run = models.booking_probability(silver)
    cols = GOLD_COLUMNS["predictions_reserved"]
    if with_probability:
        cols = ["listing_id", "room_type", "price", "reserved", "probability", "prediction"]
    return publish_predictions(spark, run.predictions, cols, path)


def publish_rating_predictions(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Train the rating tree on silver and publish its hold-out predictions."""
    run = models.rating_predictions(silver)
    return publish_predictions(spark, run.predictions, GOLD_COLUMNS["predictions_rating"], path)


def publish_sentiment_predictions(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Train the sentiment classifier on silver and publish a prediction per silver row."""
    run = models.sentiment_predictions(silver)
    return publish_predictions(spark, run.predictions, GOLD_COLUMNS["predictions_sentiment"], path)


# --- Jobs over a table folder -----------------------------------------------------------------


def price_model_selection(spark: SparkSession, data_dir: str, gold_dir: str | None = None) -> DataFrame:
    """Train the price candidates on silver, keep the best, publish hold-out predictions."""
    return publish_price_predictions(spark, silver_frame(spark, data_dir), _gold(spark, gold_dir, "predictions_price"))


def price_model_listing_split(spark: SparkSession, data_dir: str, gold_dir: str | None = None) -> DataFrame:
    """Price model selection with a hold-out of whole listings."""
    return publish_price_predictions(spark, silver_frame(spark, data_dir),
                                     _gold(spark, gold_dir, "predictions_price_by_listing"), key="listing_id")


def booking_probability(spark: SparkSession, data_dir: str, gold_dir: str | None = None) -> DataFrame:
    """Hold-out booking predictions with the booking probability."""
    return publish_booking_predictions(spark, silver_frame(spark, data_dir),
                                       _gold(spark, gold_dir, "booking_probability"), with_probability=True)


def booking_predictions(spark: SparkSession, data_dir: str, gold_dir: str | None = None) -> DataFrame:
    """Hold-out booking class predictions (gold predictions_reserved)."""
    return publish_booking_predictions(spark, silver_frame(spark, data_dir),
                                       _gold(spark, gold_dir, "predictions_reserved"))


def rating_predictions(spark: SparkSession, data_dir: str, gold_dir: str | None = None) -> DataFrame:
    """Hold-out predictions of the listing rating (gold predictions_rating)."""
    return publish_rating_predictions(spark, silver_frame(spark, data_dir), _gold(spark, gold_dir, "predictions_rating"))


def sentiment_predictions(spark: SparkSession, data_dir: str, gold_dir: str | None = None) -> DataFrame:
    """A sentiment prediction for every silver row (gold predictions_sentiment)."""
    return publish_sentiment_predictions(spark, silver_frame(spark, data_dir),
                                         _gold(spark, gold_dir, "predictions_sentiment"))


def sentiment_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment accuracy on held-out reviews."""
    return models.sentiment_holdout(silver_frame(spark, data_dir))


def booking_model_on_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking model over one row per listing, scored on held-out listings."""
    grain = cleaning.listing_grain(read_table(spark, data_dir, "listings"))
    run = models.booking_probability(grain, key="id", id_col="id")
    return run.predictions.select("id", "room_type", "price", "reserved", "probability", "prediction")


def price_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the least-squares price fit over all silver rows."""
    terms = models.price_linear_coefficients(silver_frame(spark, data_dir))
    return spark.createDataFrame(terms, "term string, coefficient double")


def sentiment_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-term naive Bayes weights of the sentiment model."""
    silver = silver_frame(spark, data_dir)
    labelled = silver.withColumn("sentiment", label_sentiment("review_scores_rating"))
    return text.term_class_weights(labelled)


def publish_listing_summary(spark: SparkSession, data_dir: str, gold_dir: str | None = None,
                            table: str = "silver_joined") -> DataFrame:
    """Copy the saved silver table unchanged into gold listing_summary."""
    saved = save_silver(spark, silver_frame(spark, data_dir), table)
    path = _gold(spark, gold_dir, "listing_summary")
    saved.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.listing_grain(read_table(spark, data_dir, "listings"))


def price_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings priced below the price model's predictions."""
    return marts.price_opportunities(price_model_selection(spark, data_dir), _grain(spark, data_dir))


def predicted_price_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and predicted hold-out price per segment."""
    return marts.predicted_price_by_segment(price_model_selection(spark, data_dir), _grain(spark, data_dir))


def booking_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean booking probability and observed booking rate per segment."""
    return marts.booking_by_segment(booking_probability(spark, data_dir), _grain(spark, data_dir))


def sentiment_by_listing(spark: SparkSession, data_dir: str, k: int = 20, min_comments: int = 5) -> DataFrame:
    """Listings with the highest share of comments predicted positive."""
    return marts.sentiment_by_listing(sentiment_predictions(spark, data_dir), k, min_comments)


def price_rmse_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of the chosen price model per room type."""
    return marts.price_rmse_by_segment(price_model_selection(spark, data_dir))
