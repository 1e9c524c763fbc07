"""Price, booking, rating and comment-sentiment models with MLlib.

The split is a hash of a key (review or listing id) with a seed, so a row always falls
in the same half whatever the partitioning.  The room-type index is fitted on training
rows only, with unseen types mapped to the next index.  Training frames are narrow
(label and features only) and persisted for the iterative fits, then released.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, StopWordsRemover, StringIndexer, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from lodgelake.config import shared_root
from lodgelake.functions.labels import holdout_flag, label_reserved, label_sentiment
from lodgelake.operators.text import VOCABULARY_SIZE, split_words, stop_words, term_class_counts, vocabulary

log = logging.getLogger("lodgelake.models")

PRICE_FEATURES = ["room_type_index", "accommodates", "bedrooms", "beds", "cleaning_fee",
                  "security_deposit", "extra_people", "host_response_rate", "review_scores_rating"]
BOOKING_FEATURES = ["room_type_index", "price", "review_scores_rating", "availability_365"]
RATING_FEATURES = ["room_type_index", "price", "cleaning_fee", "security_deposit",
                   "host_response_rate", "reviews_per_month"]

SEED = 42


def index_category(col: str = "room_type", output: str | None = None) -> StringIndexer:
    """Index a category by descending frequency (ties alphabetical); unseen values get
    the next index instead of failing."""
    return StringIndexer(inputCol=col, outputCol=output or f"{col}_index",
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def assemble_features(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack ordered numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def feature_pipeline(train: DataFrame, columns: Sequence[str]) -> PipelineModel:
    """Fit the room-type index on training rows and assemble ``columns``."""
    return Pipeline(stages=[index_category(), assemble_features(columns)]).fit(train)


def train_test_split(df: DataFrame, key: str | None, seed: int = SEED, train: float = 0.8):
    """Split by a hash of ``key``: the same key always lands in the same half, whatever
    the partitioning.  Returns (train, hold-out).

    With ``key=None`` rows are split by ``randomSplit``, which depends on partitioning and
    row order; the hash split is fixed at 80% by its bound.
    """
    if key is None:
        tr, te = df.randomSplit([train, 1.0 - train], seed=seed)
        return tr, te
    if abs(train - 0.8) > 1e-9:
        raise ValueError("the hash split trains on 80% of keys")
    flagged = df.withColumn("_holdout", holdout_flag(key, seed))
    return flagged.where(~F.col("_holdout")).drop("_holdout"), flagged.where(F.col("_holdout")).drop("_holdout")


def rmse(scored: DataFrame, label: str, prediction: str = "prediction") -> float:
    """Root mean squared error of a prediction column."""
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse").evaluate(scored)


def accuracy(scored: DataFrame, label: str, prediction: str = "prediction") -> float:
    """Share of rows whose prediction equals the label."""
    ev = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, metricName="accuracy")
    return ev.evaluate(scored.withColumn(label, F.col(label).cast("double")))


def price_linear(label: str = "price") -> LinearRegression:
    """Least squares with an intercept and no penalty."""
    return LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True)


def price_tree(label: str = "price", seed: int = SEED) -> DecisionTreeRegressor:
    """Regression tree of depth 5 with 32 bins."""
    return DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=5, maxBins=32, seed=seed)


def price_forest(label: str = "price", seed: int = SEED) -> RandomForestRegressor:
    """Random forest of 20 bootstrapped trees of depth 5."""
    return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=20, maxDepth=5,
                                 maxBins=32, seed=seed)


def booking_model(label: str = "reserved") -> LogisticRegression:
    """Binary logistic regression, no penalty, up to 100 iterations, threshold 0.5."""
    return LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.0,
                              elasticNetParam=0.0, threshold=0.5, family="binomial")


def rating_model(label: str = "review_scores_rating", seed: int = SEED) -> DecisionTreeRegressor:
    """Regression tree for the listing rating."""
    return price_tree(label, seed)


@dataclass
class ModelRun:
    """Scored hold-out rows, what the run measured, and the model from clean rows to predictions."""

    predictions: DataFrame
    metrics: dict = field(default_factory=dict)
    model: PipelineModel | None = None


def _prepare(df: DataFrame, key: str, columns: Sequence[str], label: str, keep: Sequence[str], seed: int):
    """Narrow the input to the columns a model needs, flag the hold-out, and store that
    frame once (a reliable checkpoint), so that fitting, evaluating and scoring read it
    instead of recomputing the join behind ``df``."""
    shared_root(df.sparkSession)
    needed = list(dict.fromkeys([key, *keep, label, *[c for c in columns if c != "room_type_index"], "room_type"]))
    flagged = df.select(*needed).withColumn("_holdout", holdout_flag(key, seed)).checkpoint()
    train = flagged.where(~F.col("_holdout")).drop("_holdout")
    test = flagged.where(F.col("_holdout")).drop("_holdout")
    # Trees draw their samples by partition and place, so both must follow from the data alone.
    parts = min(10_000, flagged.count() // 20_000 + 1)
    train = train.repartition(parts, key).sortWithinPartitions(*needed)
    prep = feature_pipeline(train, columns)
    narrow = [label, "features"]
    tr = prep.transform(train).select(*narrow).persist(StorageLevel.MEMORY_AND_DISK)
    te = prep.transform(test).select(*keep, "features")
    return tr, te, prep, flagged


def select_best_model(candidates, train: DataFrame, test: DataFrame, label: str):
    """Fit each (name, estimator) in order and keep the lowest hold-out RMSE (the first
    listed wins a tie).  Returns (name, model, leaderboard as [(name, rmse)])."""
    board = []
    best = None
    for name, est in candidates:
        model = est.fit(train)
        score = rmse(model.transform(test), label)
        log.info("price candidate %s: hold-out RMSE %.6f", name, score)
        board.append((name, score))
        if best is None or score < best[2]:
            best = (name, model, score)
    return best[0], best[1], board


def price_model_selection(silver: DataFrame, key: str = "review_id", seed: int = SEED) -> ModelRun:
    """Train the three price candidates, keep the best on the hold-out, score the hold-out."""
    keep = ["listing_id", "room_type", "price"]
    train, test, prep, stored = _prepare(silver, key, PRICE_FEATURES, "price", keep, seed)
    candidates = [("linear", price_linear()), ("tree", price_tree(seed=seed)), ("forest", price_forest(seed=seed))]
    name, model, board = select_best_model(candidates, train, test, "price")
    mean = train.agg(F.avg("price")).first()[0]
    baseline = rmse(test.withColumn("_mean", F.lit(float(mean))), "price", "_mean")
    preds = model.transform(test).select(*keep, "prediction")
    metrics = {"leaderboard": board, "best": name, "baseline_rmse": baseline}
    if key == "listing_id":
        counts = class_counts(stored.select("listing_id", F.col("_holdout").cast("int")).distinct(), "_holdout")
        metrics["train_listings"], metrics["holdout_listings"] = counts.get(0, 0), counts.get(1, 0)
        log.info("price model listing split: %s training and %s hold-out listings",
                 metrics["train_listings"], metrics["holdout_listings"])
    train.unpersist()
    log.info("price model: best %s, leaderboard %s", name, board)
    return ModelRun(preds, metrics, PipelineModel([*prep.stages, model]))


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label value (a handful of numbers)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


def booking_probability(silver: DataFrame, key: str = "review_id", seed: int = SEED,
                        id_col: str = "listing_id") -> ModelRun:
    """Logistic booking model: hold-out class predictions and the booking probability."""
    labelled = silver.withColumn("reserved", label_reserved("reviews_per_month"))
    keep = [id_col, "room_type", "price", "reserved"]
    train, test, *_ = _prepare(labelled, key, BOOKING_FEATURES, "reserved", keep, seed)
    counts = class_counts(train, "reserved")
    log.info("booking classes in training rows: %s", counts)
    if len(counts) < 2:
        log.warning("booking labels have a single class %s; the model predicts it everywhere", counts)
    model = booking_model().fit(train)
    scored = model.transform(test)
    prob = vector_to_array("probability")[1]
    preds = scored.select(*keep, prob.alias("probability"),
                          F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"))
    acc = accuracy(preds.select("reserved", "prediction"), "reserved")
    train.unpersist()
    log.info("booking hold-out accuracy %.6f", acc)
    return ModelRun(preds, {"class_counts": counts, "accuracy": acc})


def rating_predictions(silver: DataFrame, key: str = "review_id", seed: int = SEED) -> ModelRun:
    """Rating tree: hold-out predictions of the listing rating."""
    keep = ["listing_id", "room_type", "review_scores_rating"]
    train, test, *_ = _prepare(silver, key, RATING_FEATURES, "review_scores_rating", keep, seed)
    model = rating_model(seed=seed).fit(train)
    preds = model.transform(test).select(*keep, "prediction")
    score = rmse(preds, "review_scores_rating")
    train.unpersist()
    log.info("rating hold-out RMSE %.6f", score)
    return ModelRun(preds, {"rmse": score})


def sentiment_pipeline(languages: Sequence[str] = ("english",), vocab: int = VOCABULARY_SIZE) -> Pipeline:
    """Tokens, stop words, raw term counts, then multinomial naive Bayes (smoothing 1)."""
    return Pipeline(stages=[
        Tokenizer(inputCol="comments", outputCol="_words"),
        StopWordsRemover(inputCol="_words", outputCol="_filtered", stopWords=stop_words(languages)),
        CountVectorizer(inputCol="_filtered", outputCol="features", vocabSize=vocab, minDF=1.0),
        NaiveBayes(featuresCol="features", labelCol="sentiment", smoothing=1.0, modelType="multinomial"),
    ])


def learn_sentiment_model(df: DataFrame, classes: dict[int, int], languages: Sequence[str] = ("english",),
                          vocab: int = VOCABULARY_SIZE) -> PipelineModel:
    """The model that :func:`sentiment_pipeline` fits, from one pass over the comments.

    Naive Bayes only needs how often each term occurs in each class, and how many comments a class
    has (``classes``). So it is fitted on two rows per class: one that holds all terms of the class,
    and an empty one that weighs as much as the other comments.
    """
    shared_root(df.sparkSession)
    counts = term_class_counts(df, languages=languages).withColumn("count", F.col("n0") + F.col("n1")).checkpoint()
    terms = vocabulary(counts, vocab).select(F.array("term").alias("_filtered"), F.col("n0").cast("double"), F.col("n1").cast("double"))
    tokenizer, remover, vectorizer, bayes = sentiment_pipeline(languages, vocab).getStages()
    vectors = vectorizer.fit(terms)
    total = Summarizer.metrics("sum")
    sums = vectors.transform(terms).select(*(total.summary(F.col("features"), F.col(n)).getField("sum") for n in ("n0", "n1"))).first()
    rows = [row for c, n in classes.items() for row in ((c, 1.0, sums[c]), (c, n - 1.0, Vectors.sparse(len(sums[c]), {})))]
    schema = StructType().add("sentiment", IntegerType()).add("weight", DoubleType()).add("features", VectorUDT())
    model = bayes.setWeightCol("weight").fit(df.sparkSession.createDataFrame(rows, schema))
    return PipelineModel([tokenizer, remover, vectors, model])


def predict_sentiment(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the ``prediction`` that a model of :func:`learn_sentiment_model` gives its ``comments``.

    The same as ``model.transform``, but whole batches of comments are scored at once. The
    vocabulary, which is bounded, is sent to every executor.
    """
    *_, vectors, bayes = model.stages
    learned = df.sparkSession.sparkContext.broadcast((pa.array(vectors.vocabulary), bayes.theta.toArray(), bayes.pi.toArray()))

    @F.arrow_udf("double")
    def predicted(lowered: pa.Array) -> pa.Array:
        vocab, theta, prior = learned.value
        words, rows = split_words(lowered)
        place = pc.index_in(words.dictionary, vocab.cast(words.dictionary.type))
        known, term = place.is_valid().to_numpy(zero_copy_only=False), place.fill_null(0).to_numpy()
        word = words.indices.to_numpy()
        no, yes = (prior[c] + np.bincount(rows, np.where(known, theta[c][term], 0.0)[word], len(lowered)) for c in (0, 1))
        return pa.array((yes > no).astype(float))

    return df.withColumn("prediction", predicted(F.lower("comments")))


def _sentiment_frame(silver: DataFrame, above: float) -> DataFrame:
    """The columns the sentiment model reads, stored once so that fitting the vocabulary,
    fitting the model and scoring do not each recompute the join behind ``silver``."""
    shared_root(silver.sparkSession)
    return silver.select(
        "listing_id", F.coalesce(F.col("comments"), F.lit("")).alias("comments"),
        label_sentiment("review_scores_rating", above).alias("sentiment"),
        *([c for c in ["review_id"] if c in silver.columns]),
    ).checkpoint()


def _require_two_classes(counts: dict[int, int]) -> None:
    if len(counts) < 2:
        raise ValueError(f"sentiment labels have a single class {counts}; naive Bayes needs both")


def sentiment_predictions(silver: DataFrame, above: float = 8.0,
                          languages: Sequence[str] = ("english",)) -> ModelRun:
    """Train on every silver row and predict every silver row."""
    df = _sentiment_frame(silver, above)
    counts = class_counts(df, "sentiment")
    _require_two_classes(counts)
    # Stored, so that measuring and publishing the predictions do not make them again.
    preds = predict_sentiment(learn_sentiment_model(df, counts, languages), df).select("listing_id", "comments", "sentiment", "prediction").checkpoint()
    acc = accuracy(preds, "sentiment")
    log.info("sentiment accuracy on training rows %.6f", acc)
    return ModelRun(preds, {"accuracy": acc, "class_counts": counts})


def sentiment_holdout(silver: DataFrame, above: float = 8.0, key: str = "review_id", seed: int = SEED,
                      languages: Sequence[str] = ("english",)) -> DataFrame:
    """Accuracy of the sentiment model on held-out reviews, as a one-row frame."""
    df = _sentiment_frame(silver, above)
    train, test = train_test_split(df, key, seed)
    counts = class_counts(train, "sentiment")
    _require_two_classes(counts)
    model = learn_sentiment_model(train, counts, languages)
    scored = predict_sentiment(model, test).select("sentiment", "prediction")
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum("sentiment").alias("pos"),
        F.sum((F.col("prediction") == F.col("sentiment").cast("double")).cast("int")).alias("hits"),
    )
    return test_stats.select(
        F.lit(sum(counts.values())).cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint"),
        (F.greatest(F.col("pos"), F.col("test_rows") - F.col("pos")) / F.col("test_rows")).alias("majority_share"),
        (F.col("hits") / F.col("test_rows")).alias("accuracy"),
    )


def price_linear_coefficients(silver: DataFrame) -> list[tuple[str, float]]:
    """(term, coefficient) of the least-squares price fit over every silver row.

    The columns it reads are stored once, so the join behind ``silver`` runs once."""
    shared_root(silver.sparkSession)
    rows = silver.select("price", "room_type", *PRICE_FEATURES[1:]).checkpoint()
    data = feature_pipeline(rows, PRICE_FEATURES).transform(rows).select("price", "features")
    model = price_linear().fit(data)
    return [*zip(PRICE_FEATURES, [float(x) for x in model.coefficients]), ("intercept", float(model.intercept))]
