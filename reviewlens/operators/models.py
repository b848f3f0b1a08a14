"""Learned models over listings and reviews, built with Spark ML.

Training and scoring run as distributed Spark ML stages; only model
coefficients (bounded by the feature count) live on the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import category_list, decoded_text, null_if_missing, text_length
from reviewlens.operators.ranking import global_positions
from reviewlens.operators.topics import learn_topics, topic_mixtures
from reviewlens.session import work_dir

#: Columns that listing traits are hashed into; a fixed number, however many values there are.
PLACES = 4000


def business_location_clusters(businesses: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Group listings with coordinates into ``k`` k-means clusters.

    Returns one row per cluster: its id, centre (mean latitude and longitude
    of its members) and number of listing rows.  Rows without both
    coordinates are left out; 0.0 counts as a value, as it does for centroids.
    """
    placed = businesses.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(placed)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features)
    return assigned.groupBy("cluster").agg(
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
        F.count(F.lit(1)).alias("listings"),
    )


def star_rating_model(businesses: DataFrame, reviews: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Predict a listing's mean stars and score every ``holdout_every``-th listing.

    Label: mean non-null stars per business id.  Held out: the 1st, 6th, 11th,
    ... labelled id in ascending order; the model is fitted on the others
    only.  Features: categories, city, state and postal code, taken from all
    rows of the listing and hashed into ``PLACES`` columns so that no list of
    their values is ever gathered, coordinates, and the business's review
    volume and mean review length (aggregated per business before the join).
    """
    traits = F.concat(
        F.transform(F.coalesce(category_list("categories"), F.array().cast("array<string>")), lambda c: F.concat(F.lit("category "), c)),
        F.transform(
            F.array(
                F.concat(F.lit("city "), null_if_missing("city")),
                F.concat(F.lit("state "), null_if_missing("state")),
                F.concat(F.lit("postal "), null_if_missing("postal_code")),
                F.concat(F.lit("area "), F.substring(null_if_missing("postal_code"), 1, 3)),
            ),
            lambda t: t,
        ),
    )
    listing = businesses.groupBy("business_id").agg(
        F.avg("stars").alias("label"),
        F.array_distinct(F.array_compact(F.flatten(F.collect_set(traits)))).alias("traits"),
        F.avg("latitude").alias("lat"),
        F.avg("longitude").alias("lon"),
    ).where(F.col("label").isNotNull())
    activity = reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(text_length(decoded_text("review_text"))).alias("mean_length"),
    )
    data = (
        listing.join(activity, "business_id", "left")
        .select(
            "business_id",
            "label",
            "traits",
            F.coalesce("lat", F.lit(0.0)).alias("lat"),
            F.coalesce("lon", F.lit(0.0)).alias("lon"),
            F.log1p(F.coalesce("n_reviews", F.lit(0))).alias("log_reviews"),
            F.coalesce(F.col("mean_length") / 1000.0, F.lit(0.0)).alias("mean_length"),
        )
    )
    data = global_positions(data, ["business_id"])
    held_out = F.col("position") % holdout_every == 0
    train, test = data.where(~held_out), data.where(held_out)
    stages = [
        HashingTF(inputCol="traits", outputCol="trait_vec", numFeatures=PLACES, binary=True),
        VectorAssembler(inputCols=["trait_vec", "lat", "lon", "log_reviews", "mean_length"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, standardization=False),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select(
        "business_id",
        "label",
        F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction"))).alias("predicted_stars"),
    )


def review_text_topics(reviews: DataFrame, topics: int = 10, word_columns: int = 1 << 15, seed: int = 7) -> DataFrame:
    """Learn ``topics`` LDA topics from all decoded review texts.

    Returns each review with its topic mixture (an array summing to 1) and its
    dominant topic.  Words are hashed into ``word_columns`` columns, so every
    word counts and no vocabulary is gathered.  A text without words belongs to
    all topics alike; a review whose body does not decode has a null mixture.
    """
    spark = reviews.sparkSession
    texts = reviews.select("review_id", decoded_text("review_text").alias("text"))
    # No filter on the text here: it would decode every body a second time.
    texts = texts.select("review_id", F.col("text").isNotNull().alias("readable"), F.coalesce("text", F.lit("")).alias("text"))
    tokens = RegexTokenizer(inputCol="text", outputCol="raw_tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2)
    known = StopWordsRemover(inputCol="raw_tokens", outputCol="tokens").transform(tokens.transform(texts))
    counted = HashingTF(inputCol="tokens", outputCol="features", numFeatures=word_columns).transform(known)
    vector = F.unwrap_udt("features")
    # Written once, because every learning pass reads the word counts again.
    path = work_dir(spark, "review-topics")
    counted.select("review_id", "readable", vector["indices"].alias("words"), vector["values"].cast("array<int>").alias("counts")).write.parquet(path)
    vectors = spark.read.parquet(path)
    readable = vectors.where("readable")
    mixed = topic_mixtures(readable, learn_topics(readable, topics, word_columns, passes=10, seed=seed), "review_id")
    unread = vectors.where("not readable").select("review_id", F.lit(None).cast("array<double>").alias("topic_mixture"))
    return mixed.unionByName(unread).withColumn(
        "dominant_topic", F.array_position("topic_mixture", F.array_max("topic_mixture")).cast("int") - 1
    )
