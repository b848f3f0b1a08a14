"""Competition between listings: who offers the same kind of thing within walking distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import category_list

EARTH_RADIUS_M = 6_371_000.0
#: Metres added to the search radius when cells are chosen; far above any rounding error.
MARGIN_M = 1.0
#: Groups of listings in one cell and category beyond which the cell is split.
CELL_GROUPS = 2_000


def great_circle_m(a: Column, b: Column) -> Column:
    """Metres between two ``latitude``, ``longitude`` structs on a sphere (haversine formula)."""
    rise = F.sin(F.radians(a["latitude"] - b["latitude"]) / 2)
    turn = F.sin(F.radians(a["longitude"] - b["longitude"]) / 2)
    part = rise * rise + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * turn * turn
    return F.asin(F.sqrt(F.least(part, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def _cells(place: Column, reach: float, side: float) -> Column:
    """The cubes of space, ``side`` wide, that a ball of radius ``reach`` around a place on the globe touches.

    Cubes have no seam at the 180th meridian and do not shrink towards the poles.
    """
    latitude, longitude = F.radians(place["latitude"]), F.radians(place["longitude"])
    axes = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    x, y, z = (F.sequence(F.floor((a * EARTH_RADIUS_M - reach) / side), F.floor((a * EARTH_RADIUS_M + reach) / side)) for a in axes)
    return F.flatten(F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(z, lambda k: F.struct(i.alias("x"), j.alias("y"), k.alias("z")))))))


def _listing_groups(businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listings with a position, and groups of those with the same positions and categories.

    A group is named by its least business id.  Comparing groups instead of
    listings keeps a place where very many are registered, such as the centre of
    a city or 0.0, 0.0, from being compared pair by pair.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    # Adding 0.0 makes the negative zero equal to the other one.
    place = F.struct((F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude"))
    listings = businesses.where("business_id IS NOT NULL").select("business_id", F.when(valid, place).alias("place"), category_list("categories").alias("categories"))
    listings = listings.groupBy("business_id").agg(
        F.sort_array(F.collect_set("place")).alias("places"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("categories")))).alias("categories")
    )
    listings = listings.where(F.size("places") > 0)
    groups = listings.groupBy("places", "categories").agg(F.min("business_id").alias("group"), F.count(F.lit(1)).alias("members"))
    return listings.join(groups, ["places", "categories"]).select("business_id", "group", "members", (F.size("categories") > 0).alias("competes")), groups


def _rivals(groups: DataFrame, radius_m: float) -> DataFrame:
    """Per group, how many listings of other groups compete with it, and the closest of them."""
    side = 2 * (radius_m + MARGIN_M)
    groups = groups.select("*", F.explode("places").alias("place")).select("*", F.explode("categories").alias("category"))
    here = groups.withColumn("cell", _cells(F.col("place"), 0.0, side)[0])
    around = groups.withColumn("cell", F.explode(_cells(F.col("place"), radius_m + MARGIN_M, side)))
    # The groups of a crowded cell are dealt to several tasks, each of which meets all that are near.
    crowded = here.groupBy("cell", "category").agg(F.ceil(F.count(F.lit(1)) / CELL_GROUPS).cast("int").alias("parts"))
    here = here.join(crowded, ["cell", "category"]).withColumn("part", F.pmod(F.hash("group"), F.col("parts")))
    around = around.join(crowded, ["cell", "category"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    a, b = around.alias("a"), here.alias("b")
    pairs = a.join(b, ["cell", "category", "part"]).where("a.group != b.group")
    # Groups that share several categories meet several times; only the first time counts.
    pairs = pairs.where(F.col("category") == F.array_intersect("a.categories", "b.categories")[0])
    pairs = pairs.withColumn("metres", great_circle_m(F.col("a.place"), F.col("b.place"))).where(F.col("metres") <= radius_m)
    several = (F.size("a.places") > 1) | (F.size("b.places") > 1)

    def closest(places: Column, others: Column) -> Column:
        def from_place(p: Column) -> Column:
            return F.array_min(F.transform(others, lambda q: F.struct(great_circle_m(p, q).alias("metres"), p.alias("p"), q.alias("q"))))

        return F.array_min(F.transform(places, from_place))

    best = closest(F.col("a.places"), F.col("b.places"))
    pairs = pairs.where(~several | ((best["p"] == F.col("a.place")) & (best["q"] == F.col("b.place"))))
    nearest = F.min(F.struct("metres", F.col("b.group").alias("id")))
    return pairs.groupBy(F.col("a.group").alias("group")).agg(F.sum("b.members").alias("rivals"), nearest.alias("nearest"))


def local_competition(businesses: DataFrame, radius_m: float = 1_000.0) -> DataFrame:
    """Competitors of every listing: others within ``radius_m`` that share a category.

    Distances run along the globe, also across the 180th meridian; a listing
    with several positions is as far away as its closest one.  Returns
    ``business_id``, ``competitor_count``, ``nearest_competitor`` (ties go to the
    least id) and ``nearest_m``; the last two are null without competitors.
    Listings without a valid position are left out.
    """
    listings, groups = _listing_groups(businesses)
    # Within a group, the closest other listing is the least one, or the second for the least itself.
    second = listings.where("business_id != group").groupBy("group").agg(F.min("business_id").alias("second"))
    twins = F.when(F.col("competes"), F.col("members") - 1).otherwise(0)
    twin = F.when(F.col("business_id") == F.col("group"), F.col("second")).otherwise(F.col("group"))
    nearest = F.least(F.col("nearest"), F.when(twins > 0, F.struct(F.lit(0.0).alias("metres"), twin.alias("id"))))
    found = listings.join(second, "group", "left").join(_rivals(groups, radius_m), "group", "left").withColumn("nearest", nearest)
    return found.select(
        "business_id",
        (F.coalesce("rivals", F.lit(0)) + twins).alias("competitor_count"),
        F.col("nearest.id").alias("nearest_competitor"),
        F.col("nearest.metres").alias("nearest_m"),
    )
