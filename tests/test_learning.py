"""A sentiment model that grows with the reviews."""

import pytest

from lodgelake.functions.labels import label_sentiment
from lodgelake.operators import cleaning
from lodgelake.plans import learning


@pytest.fixture(scope="module")
def silver(spark, sf_mid):
    listings, reviews = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("listings", "reviews"))
    return cleaning.silver_deduplicated(listings, reviews).select("review_id", "comments", "review_scores_rating").checkpoint()


def test_one_sentiment_is_refused_and_odd_comments_get_the_common_class(spark, tmp_path):
    root = str(tmp_path)
    good = spark.createDataFrame([("lovely lovely flat", 9.0), ("great", 10.0), (None, 9.0)], "comments string, review_scores_rating double")
    learning.learn_sentiment(spark, root, "a", good)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "unheard"), (4, "dirty"), (4, "dirty"), (5, "lovely")], "id long, comments string")
    with pytest.raises(ValueError):
        learning.predict_sentiment(spark, root, odd)
    learning.learn_sentiment(spark, root, "b", spark.createDataFrame([("dirty dirty dirty", 2.0)], good.schema))
    assert dict(map(tuple, learning.predict_sentiment(spark, root, odd).collect())) == {1: 1.0, 2: 1.0, 3: 1.0, 4: 0.0, 5: 1.0}
