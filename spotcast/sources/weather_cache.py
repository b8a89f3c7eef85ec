"""Reader for the saved weather cache, stored as text fields.

Each row holds a place (lat, lng as decimal text), a day (``yyyyMMdd``) and two
measures as text.  Places are rounded to three decimals from their written
digits; measures are cleaned so they are never null.  A row with an unusable
place or day is quarantined with the first failing check; measures never cause a
rejection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from spotcast.functions.formatting import DAY_TEXT_FORMAT
from spotcast.functions.geo import snap_text
from spotcast.functions.text import clean_measure, is_decimal_text, strip_padding

DAY_PATTERN = r"^\d{8}$"
PARSED_COLUMNS = ["seq", "lat", "lng", "obs_day", "rainfall", "temp_f"]
REJECT_COLUMNS = ["seq", "lat", "lng", "obs_day", "reason"]


def text_day(c):
    """A real calendar date written as exactly eight digits, else null."""
    return F.when(F.coalesce(c.rlike(DAY_PATTERN), F.lit(False)), F.try_to_date(c, DAY_TEXT_FORMAT))


def classify_cache(cache: DataFrame) -> DataFrame:
    """All cache rows with a ``reason`` (null when accepted) and the parsed values."""
    day = text_day(F.col("obs_day"))
    reason = (F.when(~is_decimal_text(strip_padding(F.col("lat"))), F.lit("bad_lat"))
              .when(~is_decimal_text(strip_padding(F.col("lng"))), F.lit("bad_lng"))
              .when(day.isNull(), F.lit("bad_day")))
    return cache.select(
        "seq",
        reason.alias("reason"),
        F.col("lat").alias("lat_text"),
        F.col("lng").alias("lng_text"),
        F.col("obs_day").alias("day_text"),
        snap_text(F.col("lat")).alias("lat"),
        snap_text(F.col("lng")).alias("lng"),
        day.alias("obs_day"),
        clean_measure(F.col("rainfall")).alias("rainfall"),
        clean_measure(F.col("temp_f")).alias("temp_f"))


def accepted_cache(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_cache(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "seq", F.col("lat_text").alias("lat"), F.col("lng_text").alias("lng"),
        F.col("day_text").alias("obs_day"), "reason")


def parse_weather_cache(cache: DataFrame) -> DataFrame:
    return accepted_cache(classify_cache(cache))


def snap_text_coordinates(cache: DataFrame) -> DataFrame:
    """(seq, lat, lng) rounded from their text, for rows where both are decimal numbers."""
    return (cache.select("seq", snap_text(F.col("lat")).alias("lat"), snap_text(F.col("lng")).alias("lng"))
            .filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()))


def clean_cache_measures(cache: DataFrame) -> DataFrame:
    return cache.select("seq", clean_measure(F.col("rainfall")).alias("rainfall"),
                        clean_measure(F.col("temp_f")).alias("temp_f"))


def conflicts(parsed: DataFrame) -> DataFrame:
    """Places and days saved more than once with different measures, and the winning save."""
    return (parsed.groupBy("lat", "lng", "obs_day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct("rainfall", "temp_f")).alias("n_variants"),
                 F.max("seq").alias("winner_seq"),
                 F.min("temp_f").alias("min_temp"),
                 F.max("temp_f").alias("max_temp"))
            .filter(F.col("n_variants") >= 2))


def read_weather_text(spark, paths) -> DataFrame:
    """Read five-column cache lines ``lat,lng,yyyyMMdd,rainfall,temp_f`` as cache text fields.

    Blank lines are skipped; ``seq`` numbers the lines in the order of ``paths``, then
    of the file (later lines win when the cache is merged).  Name files one by one
    where their order matters: the files of a folder are read in no certain order.  The result feeds :func:`classify_cache`.
    """
    from spotcast.functions.text import is_blank

    files = [spark.read.text(p) for p in ([paths] if isinstance(paths, str) else paths)]
    lines = reduce(DataFrame.union, files).filter(~is_blank(F.col("value")))
    fields = F.split(F.col("value"), ",", -1)
    return lines.select(F.monotonically_increasing_id().alias("seq"),
                        *[F.get(fields, i).alias(name)
                          for i, name in enumerate(["lat", "lng", "obs_day", "rainfall", "temp_f"])])
