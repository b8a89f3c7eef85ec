"""Loading of the project's Parquet tables by name from a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SIGHTINGS = "sightings"
ENRICHED_LOG = "enriched_log"
SIGHTING_LINES = "sighting_lines"
SCANNER_FEED = "scanner_feed"
WEATHER_CACHE = "weather_cache"
WEATHER_RESPONSES = "weather_responses"
SPECIES = "species"
RARITY = "rarity"
SPECIES_LINES = "species_lines"
RARITY_LINES = "rarity_lines"

SIGHTING_COLUMNS = ["encounter_id", "spawnpoint_id", "species_id", "lat", "lng", "ts",
                    "rainfall", "temp_f"]
SIGHTING_SCHEMA = ("encounter_id string, spawnpoint_id string, species_id int, lat double, lng double, "
                   "ts timestamp_ntz, rainfall double, temp_f double")
BASE_COLUMNS = SIGHTING_COLUMNS[:6]
IDENTITY_COLUMNS = ["encounter_id", "spawnpoint_id", "species_id", "lat", "lng"]
KEY_COLUMNS = ["lat", "lng", "obs_day"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, in any file system that Spark can read."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()
