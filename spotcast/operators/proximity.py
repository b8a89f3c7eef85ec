"""Same-day proximity join and the clustering built on it.

Two places are near when, in double arithmetic, |dlat| <= r, |dlng| <= r and
dlat² + dlng² <= r², with flat degrees and no wrap at ±180.  Spark has no range
join, so both sides get grid buckets a little wider than 2 r; one side is repeated into
every bucket within its reach, four at most, and an equi-join on (day, bucket) finds
every candidate, after which the exact predicate is applied.  Each pair appears once.
Inputs are distinct snapped places, so a bucket holds a bounded number of them
(snapped places lie on a 0.001-degree lattice) and no key can flood a task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spotcast.functions.geo import is_finite
from spotcast.operators.joins import many_to_one_join, shuffled

DEFAULT_RADIUS = 0.01
# Width of a bucket in radii; above 2, so that a place reaches two buckets at most on each axis.
BUCKET_RADII = 2.2


def in_buckets(df: DataFrame, columns: tuple[str, str], radius: float, repeat: bool) -> DataFrame:
    """Rows with finite places in their own bucket or, if ``repeat``, in every bucket within ``radius``."""
    lat, lng = (F.col(c) for c in columns)
    width, reach = F.lit(radius * BUCKET_RADII), F.lit(radius * 1.01)
    placed = df.filter(is_finite(lat) & is_finite(lng))
    if not repeat:
        return placed.withColumns({"_bx": F.floor(lat / width), "_by": F.floor(lng / width)})
    for name, c in (("_bx", lat), ("_by", lng)):
        placed = placed.withColumn(name, F.explode(F.array_distinct(F.array(F.floor((c - reach) / width), F.floor((c + reach) / width)))))
    return placed


def radius_pairs(left: DataFrame, right: DataFrame, radius: float = DEFAULT_RADIUS,
                 on: tuple[str, ...] = ("obs_day",), left_cols=("lat", "lng"),
                 right_cols=("w_lat", "w_lng"), repeat_left: bool = False) -> DataFrame:
    """All pairs of ``left`` and ``right`` rows equal on ``on`` and within ``radius``.

    Adds ``dist2``.  Rows with a non-finite coordinate match nothing.  The right side is
    repeated into neighbouring buckets; choose ``repeat_left`` where the left is smaller.
    """
    if not radius > 0:
        raise ValueError("radius must be positive")
    la, lo = left_cols
    ra, ro = right_cols
    lhs = in_buckets(left, left_cols, radius, repeat_left)
    rhs = in_buckets(right, right_cols, radius, not repeat_left)
    dlat = F.col(la) - F.col(ra)
    dlng = F.col(lo) - F.col(ro)
    r2 = radius * radius
    return (lhs.join(rhs, [*on, "_bx", "_by"])
            .filter((F.abs(dlat) <= radius) & (F.abs(dlng) <= radius) & (dlat * dlat + dlng * dlng <= r2))
            .withColumn("dist2", dlat * dlat + dlng * dlng)
            .drop("_bx", "_by"))


def nearest_match(pairs: DataFrame, key=("lat", "lng", "obs_day"),
                  carry=("rainfall", "temp_f")) -> DataFrame:
    """One pair per key: least dist2, then lowest w_lat, then lowest w_lng."""
    order = F.struct("dist2", "w_lat", "w_lng", *carry)
    return (pairs.groupBy(*key).agg(F.min(order).alias("_m"))
            .select(*key, "_m.w_lat", "_m.w_lng", *[f"_m.{c}" for c in carry], "_m.dist2"))


def nearest_within(keys: DataFrame, places: DataFrame, radius: float = DEFAULT_RADIUS, few_keys: bool = False,
                   key=("lat", "lng", "obs_day"), carry=("rainfall", "temp_f")) -> DataFrame:
    """The :func:`nearest_match` of the :func:`radius_pairs` of distinct ``keys`` and ``places``, without keeping the pairs.

    A first pass over the buckets finds only how near the nearest place is, a second one
    which place that was, so what is sorted and shuffled grows with keys and places,
    however many of them are near each other. ``few_keys`` repeats keys into buckets
    instead of places.
    """
    if not radius > 0:
        raise ValueError("radius must be positive")
    bucket = ["obs_day", "_bx", "_by"]
    placed = shuffled(in_buckets(places, ("w_lat", "w_lng"), radius, not few_keys))
    dlat, dlng = F.col("lat") - F.col("w_lat"), F.col("lng") - F.col("w_lng")
    dist2 = dlat * dlat + dlng * dlng
    near = (F.abs(dlat) <= radius) & (F.abs(dlng) <= radius) & (dist2 <= radius * radius)
    own = [*key, "_bx", "_by"]
    least = (in_buckets(keys.select(*key), ("lat", "lng"), radius, few_keys).join(placed, bucket).filter(near)
             .groupBy(*own).agg(F.min(dist2).alias("dist2")))
    found = nearest_match(least.join(placed, bucket).filter(near & (dist2 == F.col("dist2"))), own, carry).drop("_bx", "_by")
    return nearest_match(found, key, carry) if few_keys else found


def near_places(keys: DataFrame, radius: float) -> DataFrame:
    """Pairs of different places of one day within ``radius``, each in both orders: ``obs_day``, ``node``, ``nbr``."""
    right = keys.select("obs_day", F.col("lat").alias("w_lat"), F.col("lng").alias("w_lng"))
    pairs = radius_pairs(keys.select("lat", "lng", "obs_day"), right, radius)
    return (pairs.filter((F.col("lat") != F.col("w_lat")) | (F.col("lng") != F.col("w_lng")))
            .select("obs_day", F.struct("lat", "lng").alias("node"),
                    F.struct(F.col("w_lat").alias("lat"), F.col("w_lng").alias("lng")).alias("nbr")))


def _follow(labels: DataFrame) -> DataFrame:
    """Replace each label by its own label: one pointer-jumping hop.

    Many places share a label, so the join is many-to-one and a large component
    concentrates on one key.  Adaptive execution splits such a skewed partition
    at run time (the many side of a left join may be split), which costs no
    extra job per hop; the final size join isolates hot labels explicitly.
    """
    hop = labels.select("obs_day", F.col("node").alias("label"), F.col("label").alias("_ll"))
    return (labels.join(hop, ["obs_day", "label"], "left")
            .withColumn("label", F.least("label", F.coalesce("_ll", "label"))).drop("_ll"))


def merged_places(keys: DataFrame, radius: float) -> DataFrame:
    """Distinct ``keys`` with the least place of their square as ``node``, if it is within ``radius``, else their own."""
    side = F.lit(radius * 0.7)
    square = Window.partitionBy("obs_day", F.floor(F.col("lat") / side), F.floor(F.col("lng") / side))
    dlat, dlng = F.col("lat") - F.col("node.lat"), F.col("lng") - F.col("node.lng")
    near = (F.abs(dlat) <= radius) & (F.abs(dlng) <= radius) & (dlat * dlat + dlng * dlng <= radius * radius)
    return (keys.select("lat", "lng", "obs_day").distinct().withColumn("node", F.min(F.struct("lat", "lng")).over(square))
            .withColumn("node", F.when(near, F.col("node")).otherwise(F.struct("lat", "lng"))))


def proximity_clusters(spark: SparkSession, keys: DataFrame, work: str, radius: float = DEFAULT_RADIUS,
                       max_rounds: int | None = None) -> DataFrame:
    """Connected components of same-day places linked by the proximity rule.

    Places in one small square are all near each other, so the least of them stands for
    all (:func:`merged_places`), and only links between different ones are kept.  Each of these points
    at a label, initially the least of itself and its neighbours.  Each round (i) takes the least label seen across each edge,
    (ii) hooks the root a label points to onto a smaller label seen across an
    edge, so whole label trees merge rather than single places, and (iii) follows
    labels two hops (pointer jumping).  Rounds stop when no label changes; the
    label is then the least (lat, lng) of the component.  Each round's labels
    are written to ``work`` and read back, which cuts the lineage completely (a
    checkpoint would keep the growing plan around for statistics).  With
    ``max_rounds``, labels that have not settled by then raise an error.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    places = written(merged_places(keys, radius), "places")
    nodes = places.select("obs_day", "node").distinct()
    right = places.select("obs_day", F.col("lat").alias("w_lat"), F.col("lng").alias("w_lng"), F.col("node").alias("nbr"))
    edges = written(radius_pairs(places, right, radius).filter("node != nbr").select("obs_day", "node", "nbr").distinct(), "edges")
    first = edges.groupBy("obs_day", "node").agg(F.min("nbr").alias("_m"))
    labels = written(nodes.join(first, ["obs_day", "node"], "left")
                     .select("obs_day", "node",
                             F.least(F.col("node"), F.coalesce(F.col("_m"), F.col("node"))).alias("label")),
                     "labels_0")
    for round_no in count(1):
        if max_rounds is not None and round_no > max_rounds:
            raise RuntimeError(f"clusters have not settled after {max_rounds} rounds")
        across = (edges
                  .join(labels.select("obs_day", "node", F.col("label").alias("_ln")), ["obs_day", "node"])
                  .join(labels.select("obs_day", F.col("node").alias("nbr"), F.col("label").alias("_lb")),
                        ["obs_day", "nbr"]))
        via_nbr = across.groupBy("obs_day", "node").agg(F.min("_lb").alias("_nl"))
        hooks = (across.filter(F.col("_lb") < F.col("_ln"))
                 .groupBy("obs_day", F.col("_ln").alias("node")).agg(F.min("_lb").alias("_hook")))
        step = (labels.join(via_nbr, ["obs_day", "node"], "left").join(hooks, ["obs_day", "node"], "left")
                .select("obs_day", "node", F.col("label").alias("_old"),
                        F.least("label", F.coalesce("_nl", "label"), F.coalesce("_hook", "label")).alias("label")))
        jumped = _follow(_follow(step))
        labels = written(jumped.withColumn("_changed", F.col("label") != F.col("_old")).drop("_old"),
                         f"labels_{round_no}")
        if labels.filter("_changed").limit(1).count() == 0:
            break
        labels = labels.drop("_changed")
    found = places.join(labels.drop("_changed"), ["obs_day", "node"])
    sizes = found.groupBy("obs_day", "label").agg(F.count(F.lit(1)).alias("comp_size"))
    return (many_to_one_join(found, sizes, ["obs_day", "label"], "inner")
            .select("lat", "lng", "obs_day",
                    F.col("label.lat").alias("comp_lat"), F.col("label.lng").alias("comp_lng"), "comp_size"))
