"""Stars read from the words of a review.

Words are hashed into a fixed number of columns, so no vocabulary is gathered
and every word counts.  Few words say anything about the stars, so the
regression is sparse: an absolute penalty leaves all others without weight.
Only the coefficients, one per column, live on the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import decoded_text
from reviewlens.operators.ranking import global_positions
from reviewlens.operators.ratings import mean_stars
from reviewlens.session import work_dir


def _word_vectors(reviews: DataFrame, columns: int) -> DataFrame:
    """Every distinct decoded text of a review as a sparse vector of its words."""
    texts = reviews.select("review_id", decoded_text("review_text").alias("text")).where(F.col("text").isNotNull()).distinct()
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+").transform(texts)
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=columns, binary=True).transform(words)
    return hashed.select("review_id", "features")


def text_rating_model(
    reviews: DataFrame, review_ratings: DataFrame, holdout_every: int = 5, columns: int = 1 << 15, penalty: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Learn stars from words; return scored held-out and scored unrated reviews.

    A review's label is the mean of its ratings.  The 1st, 6th, 11th, ...
    labelled review id in ascending order is held out.  A review stored with
    several texts is learned from each and gets the mean of their estimates.
    Without anything to learn from, the estimate is the middle of the scale.
    """
    spark = reviews.sparkSession
    # Written once, because every learning pass reads the vectors again.
    path = work_dir(spark, "review-words")
    _word_vectors(reviews, columns).write.parquet(path)
    vectors = spark.read.parquet(path)
    rated = vectors.select("review_id").distinct().join(mean_stars(review_ratings), "review_id")
    labels = global_positions(rated, ["review_id"]).select(
        "review_id", F.col("stars").alias("label"), (F.col("position") % holdout_every == 0).alias("held_out")
    )
    known = vectors.join(labels, "review_id", "left")
    training = known.where(~F.col("held_out"))
    if training.isEmpty():
        scored = known.withColumn("prediction", F.lit(3.0))
    else:
        regression = LinearRegression(labelCol="label", regParam=penalty, elasticNetParam=1.0, standardization=False, solver="l-bfgs", maxIter=25)
        scored = regression.fit(training).transform(known)
    stars = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.avg("prediction")))
    held_out = scored.where("held_out").groupBy("review_id", "label").agg(stars.alias("predicted_stars"))
    unrated = scored.where(F.col("label").isNull()).groupBy("review_id").agg(stars.alias("predicted_stars"))
    return held_out, unrated
