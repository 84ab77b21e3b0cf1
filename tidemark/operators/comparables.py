"""Prices of the nearest similar listings.

The nearest offers are searched once for each place and kind of listing, in cubes of a size that suits
how many there are around it, so that a crowded town and an empty county both compare few.  Of many
listings at one place only the first can be among anyone's nearest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.searches import EARTH_RADIUS_MILES, FIRST_LEVEL, cubes, haversine_miles

COMPARABLES = 10

# The smallest cubes have edges of 2 ** -24 earth radii, about a foot.
SMALLEST_LEVEL = 24

PLACE = ["kind", "lat", "lon"]
CUBE = ["kind", "level", "x", "y", "z"]


def nearest_offers(places: DataFrame, wanted: int) -> DataFrame:
    """(kind, lat, lon, near) with the ``wanted`` nearest offers of the same kind, those at the place included.

    ``places`` has distinct places with their ``offers`` (post_id, amount), at most ``wanted`` each.
    Offers at equal distance come in order of post_id.
    """
    cells = places.withColumn("level", F.explode(F.sequence(F.lit(FIRST_LEVEL), F.lit(SMALLEST_LEVEL))))
    cells = cells.select("*", *[cube.alias(axis) for axis, cube in zip("xyz", cubes(F.col("lat"), F.col("lon"), F.col("level")))])
    full = cells.groupBy(*CUBE).agg(F.sum(F.size("offers")).alias("n")).where(F.col("n") >= wanted).drop("n")
    smallest = cells.select(*PLACE, *CUBE[1:]).join(full.hint("merge"), CUBE).groupBy(*PLACE).agg(F.max("level").alias("level"))
    queries = places.select(*PLACE).join(smallest.hint("merge"), PLACE, "left").withColumn("level", F.coalesce("level", F.lit(FIRST_LEVEL))).checkpoint()
    of_place = ["kind", F.col("q_lat").alias("lat"), F.col("q_lon").alias("lon")]

    def search(queries: DataFrame, steps: list[int], within: Column) -> DataFrame:
        """The first offers for each query in the cubes that lie so many steps from its own along each axis."""
        around = queries.withColumnsRenamed({"lat": "q_lat", "lon": "q_lon"})
        for axis, cube in zip("xyz", cubes(F.col("q_lat"), F.col("q_lon"), F.col("level"))):
            around = around.withColumn(axis, F.explode(F.array(*[cube + step for step in steps])))
        miles = haversine_miles(F.col("q_lat"), F.col("q_lon"), F.col("lat"), F.col("lon"))
        # The cubes are many times as large as Spark expects, too large for a copy in every task.
        met = around.join(cells.hint("merge"), CUBE).withColumn("miles", miles).where(within)
        order = Window.partitionBy("kind", "q_lat", "q_lon").orderBy("miles", "post_id")
        offers = met.select("kind", "q_lat", "q_lon", "miles", F.inline("offers"))
        return offers.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted)

    # The offers in a place's own cube tell how far its nearest ones can be.  Only what lies within that reach is
    # then compared, in cubes whose edge is at least as long as the straight line to it.
    reach = F.when(F.count("*") == wanted, F.max("miles") * (1 + 1e-9) + 1e-9).alias("reach")
    near = search(queries, [0], F.lit(True)).groupBy(*of_place).agg(reach)
    line = 2 * F.sin(F.least(F.col("reach") / (2 * EARTH_RADIUS_MILES), F.lit(math.pi / 2))) * (1 + 1e-9)
    level = F.greatest(F.lit(FIRST_LEVEL), F.least(F.lit(SMALLEST_LEVEL), F.floor(-F.log2(line)))).cast("int")
    # Without enough offers in the largest cube, the whole globe is searched.
    near = near.withColumn("level", F.when(F.col("reach").isNull(), FIRST_LEVEL).otherwise(level)).checkpoint()
    found = search(near, [-1, 0, 1], F.col("reach").isNull() | (F.col("miles") <= F.col("reach")))
    return found.groupBy(*of_place).agg(F.array_sort(F.collect_list(F.struct("miles", "post_id", "amount"))).alias("near"))


def comparable_prices(listings: DataFrame) -> DataFrame:
    """Each listing with the count ``n`` of its comparables, their ``typical_amount`` and its ``ratio`` to that.

    ``listings`` has one row per post_id: link, category, bedrooms, amount, lat and lon.  Comparables
    are the ten nearest others with the same category and bedrooms, no category being one of its own;
    their typical amount is the lower median.  A listing without any has null for both figures.
    """
    def text(column: str):
        return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))

    listings = listings.withColumn("kind", F.concat(text("bedrooms"), F.lit("/"), text("category"))).checkpoint()
    # One more than needed, as a listing is no comparable of its own.
    order = Window.partitionBy(*PLACE).orderBy("post_id")
    offers = listings.select(*PLACE, "post_id", "amount", F.row_number().over(order).alias("place")).where(F.col("place") <= COMPARABLES + 1)
    places = offers.groupBy(*PLACE).agg(F.collect_list(F.struct("post_id", "amount")).alias("offers")).checkpoint()
    others = F.slice(F.filter("near", lambda x: x["post_id"] != F.col("post_id")), 1, COMPARABLES)
    amounts = F.array_sort(F.transform(others, lambda x: x["amount"]))
    priced = listings.join(nearest_offers(places, COMPARABLES + 1).hint("merge"), PLACE).withColumn("amounts", amounts)
    typical = F.get("amounts", F.expr("cast((size(amounts) + 1) div 2 - 1 as int)"))
    return priced.select("post_id", "link", "category", "bedrooms", "amount", F.size("amounts").cast("long").alias("n"),
                         typical.alias("typical_amount"), (F.col("amount").cast("double") / typical.cast("double")).alias("ratio"))
