"""Writers for the project's text layouts and Parquet tables.

Text layouts are rendered with column expressions and written with the plain
text writer (the CSV writer would quote and trim values).  Every writer takes
its target path as an argument and, unless told to append, refuses a target
that already exists: jobs never delete data they did not write in the same run,
so each run writes to a new folder (by default a fresh one under the shared
checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spotcast.functions.formatting import day_text, double_text, number_or_null_text, time_text


def sighting_line(with_weather: bool = True):
    """The eight-column sighting line (six columns without weather); null numbers print ``null``."""
    parts = [F.col("encounter_id"), F.col("spawnpoint_id"), F.col("species_id").cast("string"),
             number_or_null_text(F.col("lat")), number_or_null_text(F.col("lng")), time_text(F.col("ts"))]
    if with_weather:
        parts += [number_or_null_text(F.col("rainfall")), number_or_null_text(F.col("temp_f"))]
    return F.concat_ws(",", *[F.coalesce(p, F.lit("null")) for p in parts])


def sightings_text(sightings: DataFrame, with_weather: bool = True) -> DataFrame:
    return sightings.select("encounter_id", sighting_line(with_weather).alias("line"))


def weather_text(cache: DataFrame) -> DataFrame:
    """The five-column cache line lat,lng,yyyyMMdd,rainfall,temp_f that the cache reader accepts."""
    line = F.concat_ws(",", double_text(F.col("lat")), double_text(F.col("lng")), day_text(F.col("obs_day")),
                       number_or_null_text(F.col("rainfall")), number_or_null_text(F.col("temp_f")))
    return cache.select("lat", "lng", "obs_day", line.alias("line"))


def point_lines(sightings: DataFrame) -> DataFrame:
    """Every distinct location as a ``[lat,lng],`` map point."""
    points = sightings.select("lat", "lng").distinct()
    line = F.concat(F.lit("["), double_text(F.col("lat")), F.lit(","), double_text(F.col("lng")), F.lit("],"))
    return points.select("lat", "lng", line.alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists", column: str = "line") -> None:
    lines.select(column).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def saved(spark: SparkSession, df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, cutting the lineage."""
    write_table(df, path, **kwargs)
    return spark.read.parquet(path)
