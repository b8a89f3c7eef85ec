"""The nearest known places at any distance, and few requests that serve many places.

Both work within one day and on flat degrees, as the proximity join does.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spotcast.functions.geo import is_finite
from spotcast.operators.joins import checked_broadcast, shuffled
from spotcast.operators.proximity import DEFAULT_RADIUS, near_places
from spotcast.sources.tables import KEY_COLUMNS

# Side lengths, in degrees, of the squares that places are looked for in, one inside the other.
SQUARES = (32.0, 4.0, 0.5, 0.0625, 0.0078125)


def nearest_places(keys: DataFrame, places: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` places of the same day nearest to every key, at any distance; all, if a day has fewer.

    ``keys`` has ``lat``, ``lng``, ``obs_day``, without repeated rows; ``places`` has
    ``obs_day``, ``w_lat``, ``w_lng`` and any other columns. Adds ``rank`` from 1 and
    ``dist2``; ties go to the lowest ``w_lat``, then ``w_lng``. Rows with a null, NaN or infinite
    coordinate are left out.

    The search goes from large squares to small ones. A square is looked into only if
    its nearest corner or side is no farther than ``k`` places are for certain, so a key
    meets a few squares of each size and the places in the last of them.
    """
    lat, lng = F.col("lat"), F.col("lng")
    places = places.filter(is_finite(F.col("w_lat")) & is_finite(F.col("w_lng")))
    for level, side in enumerate(SQUARES, 1):
        places = places.withColumns({f"_x{level}": F.floor(F.col("w_lat") / side), f"_y{level}": F.floor(F.col("w_lng") / side)})
    own = Window.partitionBy(*KEY_COLUMNS)
    inside: list[str] = []
    search = keys.select(*KEY_COLUMNS).filter(is_finite(lat) & is_finite(lng))
    for level in range(1, len(SQUARES) + 1):
        square = [f"_x{level}", f"_y{level}"]
        boxes = places.groupBy("obs_day", *inside, *square).agg(
            F.count(F.lit(1)).alias("_n"), F.min("w_lat").alias("_s"), F.max("w_lat").alias("_e"),
            F.min("w_lng").alias("_w"), F.max("w_lng").alias("_o"))
        least = [F.greatest(F.col(a) - c, c - F.col(b), F.lit(0.0)) for c, a, b in ((lat, "_s", "_e"), (lng, "_w", "_o"))]
        most = [F.greatest(F.abs(c - F.col(a)), F.abs(c - F.col(b))) for c, a, b in ((lat, "_s", "_e"), (lng, "_w", "_o"))]
        # A day has few of the largest squares, and every key of it meets them all.
        found = search.join(shuffled(boxes) if inside else checked_broadcast(boxes), ["obs_day", *inside]).withColumns(
            {"_near": least[0] * least[0] + least[1] * least[1], "_far": most[0] * most[0] + most[1] * most[1]})
        within = F.sum("_n").over(own.orderBy("_far").rangeBetween(Window.unboundedPreceding, Window.currentRow))
        limit = F.min(F.when(F.col("_within") >= k, F.col("_far"))).over(own)
        search = (found.withColumn("_within", within).withColumn("_limit", limit)
                  .filter(F.col("_limit").isNull() | (F.col("_near") <= F.col("_limit")))
                  .select(*KEY_COLUMNS, *inside, *square))
        inside = [*inside, *square]
    dlat, dlng = lat - F.col("w_lat"), lng - F.col("w_lng")
    return (search.join(shuffled(places), ["obs_day", *inside]).drop(*inside)
            .withColumn("dist2", dlat * dlat + dlng * dlng)
            .withColumn("rank", F.row_number().over(own.orderBy("dist2", "w_lat", "w_lng"))).filter(F.col("rank") <= k))


def shared_requests(spark: SparkSession, keys: DataFrame, work: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """For every key, the place of a request of the same day within ``radius``, few requests in all.

    Requests are keys of which no two are near each other, and every other key is near
    one. Each round takes the undecided keys that come first, in a random order, among
    their undecided neighbours; these and their neighbours are then settled. Returns the keys with ``req_lat``
    and ``req_lng``; keys with an infinite coordinate are their own requests. Rounds are
    written below ``work``.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def turn(place: str):
        return F.struct(F.xxhash64("obs_day", place), place)

    open_keys = written(keys.select("obs_day", F.struct("lat", "lng").alias("node")).distinct(), "open_0")
    links = written(near_places(keys, radius), "links_0")
    for round_no in count(1):
        later = links.filter(turn("nbr") < turn("node")).select("obs_day", "node").distinct()
        chosen = written(open_keys.join(later, ["obs_day", "node"], "left_anti"), f"chosen_{round_no}")
        served = (links.join(chosen.withColumnRenamed("node", "nbr"), ["obs_day", "nbr"])
                  .groupBy("obs_day", "node").agg(F.min("nbr").alias("request")))
        settled = written(chosen.withColumn("request", F.col("node")).unionByName(served), f"settled/round={round_no}")
        open_keys = written(open_keys.join(settled, ["obs_day", "node"], "left_anti"), f"open_{round_no}")
        if open_keys.isEmpty():
            break
        links = written(links.join(open_keys, ["obs_day", "node"], "left_semi")
                        .join(open_keys.withColumnRenamed("node", "nbr"), ["obs_day", "nbr"], "left_semi"), f"links_{round_no}")
    return spark.read.parquet(f"{work}/settled").select(
        "node.lat", "node.lng", "obs_day", F.col("request.lat").alias("req_lat"), F.col("request.lng").alias("req_lng"))
