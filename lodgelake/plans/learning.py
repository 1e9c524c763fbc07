"""A sentiment model that learns from new reviews without reading the earlier ones again.

Naive Bayes needs only how often each term occurs in each class. Every increment of reviews leaves
these counts below the lake folder; their sums give the model that training on all reviews would.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.functions.labels import label_sentiment
from lodgelake.operators import text
from lodgelake.sources.lake import Lake

log = logging.getLogger("lodgelake.learning")

COUNTS = "sentiment_counts"


def learn_sentiment(spark: SparkSession, root: str, increment: str, silver: DataFrame, above: float = 8.0, most_folders: int = 50) -> bool:
    """Add the silver rows of one increment to the sentiment model below ``root``.

    ``increment`` names the rows, such as a processing day. A name that was taken before adds
    nothing, so a run that failed or ended twice can simply be repeated; returns whether it was new.
    Counts of more than ``most_folders`` increments are summed into one folder.
    """
    lake = Lake(spark, root)
    if lake.knows(f"{COUNTS}/{increment}"):
        log.info("sentiment increment %s was learned before", increment)
        return False
    labelled = silver.select("comments", label_sentiment("review_scores_rating", above).alias("sentiment"))
    # The row without a term counts the comments of each class.
    comments = labelled.agg(F.lit(None).cast("string").alias("term"), F.count_if(F.col("sentiment") == 0).alias("n0"), F.count_if(F.col("sentiment") == 1).alias("n1"))
    lake.commit(add={COUNTS: [lake.write(text.term_class_counts(labelled).union(comments), f"{COUNTS}/{increment}")]})
    if len(lake.datasets()[COUNTS]) > most_folders:
        lake.commit(replace={COUNTS: [lake.write(sentiment_counts(lake), f"{COUNTS}/_merged")]})
    return True


def sentiment_counts(lake: Lake) -> DataFrame:
    """(term, n0, n1) summed over all increments; the row without a term counts comments."""
    return lake.read(COUNTS).groupBy("term").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def sentiment_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weight of each term in each class, as learned so far: term, class, count, log_prob."""
    return text.naive_bayes_weights(sentiment_counts(Lake(spark, root)).where("term is not null"))


def predict_sentiment(spark: SparkSession, root: str, reviews: DataFrame) -> DataFrame:
    """``reviews`` (id, comments) with the sentiment that the model learned so far gives them: id, prediction.

    One row per id; copies of a review count as one. Comments that are null or hold no known term
    get the class with more comments. At most as many terms as a vocabulary holds are broadcast.
    """
    known = sentiment_counts(Lake(spark, root)).where("term is null").first()
    if not known["n0"] or not known["n1"]:
        raise ValueError(f"all learned comments have one sentiment: {known['n0']} are 0 and {known['n1']} are 1")
    sign = F.when(F.col("class") == 1, F.col("log_prob")).otherwise(-F.col("log_prob"))
    leanings = sentiment_weights(spark, root).groupBy("term").agg(F.sum(sign).alias("leaning"))
    one = reviews.groupBy("id").agg(F.min("comments").alias("comments"))
    terms = text.comment_terms(one).select("id", F.explode_outer("filtered").alias("term"))
    prior = F.log(F.lit((known["n1"] + 1) / (known["n0"] + 1)))
    scored = terms.join(F.broadcast(leanings), "term", "left").groupBy("id").agg((F.coalesce(F.sum("leaning"), F.lit(0.0)) + prior).alias("score"))
    return scored.select("id", (F.col("score") > 0).cast("double").alias("prediction"))
