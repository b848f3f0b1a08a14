"""Word of mouth: which friend's review of a business came just before one's own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import epoch_seconds, utc_timestamp
from reviewlens.operators.graph_algorithms import _checkpoint, shared_businesses

_DAY = 86_400
_PAIR = ["user_id", "business_id"]


def last_friend_review(reviews: DataFrame, edges: DataFrame) -> DataFrame:
    """Each review with the latest earlier review of its business by a friend of its author.

    Ties go to the least friend id, then the least review id; a review at the
    same second is not earlier, and reviews without such a friend are left out.

    Friends' reviews are gathered per author and business, so a busy business
    is spread over its authors.
    """
    dated = reviews.select("review_id", "user_id", "business_id", epoch_seconds("review_date").alias("second"))
    dated = _checkpoint(dated.dropna().distinct())
    times = _checkpoint(dated.groupBy(*_PAIR, "second").agg(F.min("review_id").alias("review_id")))
    friends = friend_reviews(times, edges).select(*_PAIR, "second", F.struct("friend_id", "friend_review_id").alias("value"))
    return dated.join(_last_before(friends, times), [*_PAIR, "second"]).select(
        "review_id",
        "user_id",
        "business_id",
        utc_timestamp("second").alias("review_time"),
        "last.value.friend_id",
        "last.value.friend_review_id",
        utc_timestamp(F.col("last.second")).alias("friend_review_time"),
    )


def friend_reviews(times: DataFrame, edges: DataFrame) -> DataFrame:
    """Reviews by friends of an author that may be the last before one of the author's own.

    ``times`` holds one review per user, business and second.  Of an author and
    a friend at one business, the one with fewer reviews decides the number of
    rows: either all of the friend's reviews, or for each of the author's own
    the friend's last one before it.  So a friend with thousands of reviews of
    one business does not repeat them for each of thousands of authors.
    """
    sizes = _checkpoint(times.groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("n")))
    of_friend = ["friend_id", "business_id"]
    shared = (
        shared_businesses(edges, sizes.select(*_PAIR))
        .select(F.col("src_user_id").alias("user_id"), F.col("dst_user_id").alias("friend_id"), "business_id")
        .join(sizes, _PAIR)
        .join(sizes.select(F.col("user_id").alias("friend_id"), "business_id", F.col("n").alias("n_friend")), of_friend)
    )
    shared = _checkpoint(shared)
    all_of_friend = shared.where("n_friend <= n").join(times.withColumnRenamed("user_id", "friend_id"), of_friend)
    own = shared.where("n_friend > n").join(times.select(*_PAIR, "second"), _PAIR)
    own = _checkpoint(own.select("user_id", "friend_id", "business_id", "second"))
    asked = own.select(F.col("friend_id").alias("user_id"), "business_id", "second").distinct()
    before = _last_before(times.withColumnRenamed("review_id", "value"), asked).withColumnRenamed("user_id", "friend_id")
    last_of_friend = own.join(before, [*of_friend, "second"])
    return all_of_friend.select(*_PAIR, "second", "friend_id", F.col("review_id").alias("friend_review_id")).unionByName(
        last_of_friend.select(*_PAIR, F.col("last.second").alias("second"), "friend_id", F.col("last.value").alias("friend_review_id"))
    )


def _last_before(events: DataFrame, asked: DataFrame) -> DataFrame:
    """For each user, business and second of ``asked``, the last of ``events`` before it, if any.

    ``last`` holds its second and its least ``value``.  Events are reduced to
    one per second and searched in two steps, first among earlier days and then
    within the day: no window holds more rows than there are seconds in a day
    or days in a history.
    """
    moments = (
        events.select(*_PAIR, "second", "value")
        .unionByName(asked.select(*_PAIR, "second"), allowMissingColumns=True)
        .groupBy(*_PAIR, "second")
        .agg(F.min("value").alias("value"))
        .withColumn("day", F.floor(F.col("second") / _DAY))
        .withColumn("seen", F.when(F.col("value").isNotNull(), F.struct("second", "value")))
    )
    moments = _checkpoint(moments)

    day = [*_PAIR, "day"]
    until_now = (Window.unboundedPreceding, -1)
    days = moments.groupBy(*day).agg(F.max("seen").alias("seen"))
    days = days.select(*day, F.last("seen", ignorenulls=True).over(Window.partitionBy(*_PAIR).orderBy("day").rowsBetween(*until_now)).alias("earlier_day"))
    same_day = F.last("seen", ignorenulls=True).over(Window.partitionBy(*day).orderBy("second").rowsBetween(*until_now))
    return (
        moments.withColumn("same_day", same_day)
        .join(days, day)
        .select(*_PAIR, "second", F.coalesce("same_day", "earlier_day").alias("last"))
        .where(F.col("last").isNotNull())
    )
