"""Map jobs: per-cell counts and temperatures, the temperature raster and its reports.

Each function takes a session and the folder holding the project's tables and
returns the result as a DataFrame.  ``*_SQL`` constants state the same result in
DuckDB SQL over the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spotcast.functions.geo import out_of_range, temperature_band
from spotcast.functions.species import FIRE_GROUP, WATER_GROUP
from spotcast.operators import cleaning as cleaning_ops
from spotcast.operators import grid, summaries
from spotcast.operators.joins import checked_broadcast
from spotcast.operators.species import rarest_ids
from spotcast.plans.sql_terms import (FIRE_IN, WATER_IN, band, cell_x, cell_y, finite, has_temp,
                                      in_grid, out_of_range as out_of_range_sql)
from spotcast.session import work_dir
from spotcast.sources.sinks import point_lines, read_lines, saved, write_lines
from spotcast.sources.tables import RARITY, SCANNER_FEED, SIGHTINGS, SPECIES, read_table
from spotcast.sources.versions import replaced

RAREST_COUNT = 10


def _sightings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SIGHTINGS)


# --- cell counts -----------------------------------------------------------------

def cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sightings per 0.1-degree map cell."""
    return grid.cell_counts(_sightings(spark, base_dir))


CELL_COUNTS_SQL = f"""
SELECT {cell_x()} AS x, {cell_y()} AS y, count(*) AS n
FROM sightings WHERE {finite('lat')} AND {finite('lng')} GROUP BY ALL
"""


def cell_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum daily maximum temperature per cell."""
    return grid.cell_temperature(_sightings(spark, base_dir))


CELL_TEMPERATURE_SQL = f"""
SELECT {cell_x()} AS x, {cell_y()} AS y, count(*) AS n, avg(temp_f) AS mean_temp,
       min(temp_f) AS min_temp, max(temp_f) AS max_temp
FROM sightings WHERE {has_temp()} AND {finite('lat')} AND {finite('lng')} GROUP BY ALL
"""


def daily_cell_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily maximum temperature per cell and day."""
    rows = grid.temperature_rows(_sightings(spark, base_dir).select("lat", "lng", "ts", "temp_f"))
    return (rows.groupBy("x", "y", F.to_date("ts").alias("obs_day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("temp_f").alias("mean_temp")))


DAILY_CELL_TEMPERATURE_SQL = f"""
SELECT {cell_x()} AS x, {cell_y()} AS y, CAST(ts AS DATE) AS obs_day, count(*) AS n,
       avg(temp_f) AS mean_temp
FROM sightings WHERE {has_temp()} AND {finite('lat')} AND {finite('lng')} GROUP BY ALL
"""


def _cell_species_counts(sightings: DataFrame) -> DataFrame:
    """Rows per (cell, species); the only pass over the raw rows, partially aggregated."""
    return (grid.with_cell(sightings.select("lat", "lng", "species_id"))
            .groupBy("x", "y", "species_id").agg(F.count(F.lit(1)).alias("n")))


def cell_species_diversity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct species, dominant species (ties to the lowest id) and its share per cell."""
    counts = _cell_species_counts(_sightings(spark, base_dir))
    return (counts.groupBy("x", "y")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_species"),
                 F.max(F.struct(F.col("n"), (-F.col("species_id")).alias("neg_id"))).alias("_top"))
            .select("x", "y", F.col("n").cast("bigint").alias("n"), "n_species",
                    (-F.col("_top.neg_id")).cast("int").alias("top_species"),
                    (F.col("_top.n") / F.col("n")).alias("top_share")))


CELL_SPECIES_DIVERSITY_SQL = f"""
WITH c AS (
  SELECT {cell_x()} AS x, {cell_y()} AS y, species_id, count(*) AS n
  FROM sightings WHERE {finite('lat')} AND {finite('lng')} GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY n DESC, species_id) AS rk,
         sum(n) OVER (PARTITION BY x, y) AS total, count(*) OVER (PARTITION BY x, y) AS n_species
  FROM c
)
SELECT x, y, CAST(total AS BIGINT) AS n, n_species, species_id AS top_species, n / total AS top_share
FROM r WHERE rk = 1
"""


def top_species_per_cell(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` most sighted species per cell, ranked by rows then species id.

    The ranking window runs over one row per (cell, species), after the
    aggregate, so its partitions are bounded by the number of species.
    """
    counts = _cell_species_counts(_sightings(spark, base_dir))
    rank = F.row_number().over(Window.partitionBy("x", "y").orderBy(F.col("n").desc(), F.col("species_id")))
    return (counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
            .select("x", "y", "rank", "species_id", "n"))


TOP_SPECIES_PER_CELL_SQL = f"""
SELECT x, y, CAST(rk AS INTEGER) AS rank, species_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY n DESC, species_id) AS rk FROM (
    SELECT {cell_x()} AS x, {cell_y()} AS y, species_id, count(*) AS n
    FROM sightings WHERE {finite('lat')} AND {finite('lng')} GROUP BY ALL))
WHERE rk <= 3
"""


def approx_distinct_spawnpoints_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct spawn points per cell estimated with HyperLogLog++ (2% relative error)."""
    rows = grid.with_cell(_sightings(spark, base_dir).select("lat", "lng", "spawnpoint_id"))
    return (rows.groupBy("x", "y")
            .agg(F.approx_count_distinct("spawnpoint_id", 0.02).cast("double").alias("n_spawnpoints_approx")))


def sighting_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sightings and encounters by region, map cell, day and species, with all subtotals in one table."""
    return summaries.sighting_subtotals(_sightings(spark, base_dir))


_SUBTOTAL_CELLS_SQL = f"""
SELECT *, CAST(floor(x / 100) AS INTEGER) AS region_x, CAST(floor(y / 100) AS INTEGER) AS region_y FROM (
  SELECT CASE WHEN {finite('lat')} AND {finite('lng')} THEN {cell_x()} END AS x,
         CASE WHEN {finite('lat')} AND {finite('lng')} THEN {cell_y()} END AS y,
         CAST(ts AS DATE) AS obs_day, species_id, encounter_id FROM sightings)
"""

SIGHTING_SUBTOTALS_SQL = " UNION ALL ".join(f"""
SELECT '{place}' AS place, {by_day} AS by_day, {by_species} AS by_species,
       {"region_x, region_y" if place != "world" else "CAST(NULL AS INTEGER) AS region_x, CAST(NULL AS INTEGER) AS region_y"},
       {"x, y" if place == "cell" else "CAST(NULL AS INTEGER) AS x, CAST(NULL AS INTEGER) AS y"},
       {"obs_day" if by_day else "CAST(NULL AS DATE) AS obs_day"}, {"species_id" if by_species else "CAST(NULL AS INTEGER) AS species_id"},
       count(*) AS n, count(DISTINCT encounter_id) AS n_encounters
FROM ({_SUBTOTAL_CELLS_SQL}) GROUP BY ALL HAVING count(*) > 0
""" for place in ("world", "region", "cell") for by_day in (False, True) for by_species in (False, True))


def weekly_active_spawnpoints(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Estimated distinct spawn points of each map cell over the week that ends with each of its days.

    One small summary per cell and day replaces ``output``; summaries can be merged, so
    they answer for any period without the sightings.
    """
    output = output or work_dir(spark, "weekly_active_spawnpoints")
    return summaries.active_lately(replaced(spark, summaries.daily_spawnpoints(_sightings(spark, base_dir)), output))


# --- the temperature map ---------------------------------------------------------

def _fire_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid.group_cell_means(_sightings(spark, base_dir), FIRE_GROUP)


def temperature_raster(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The map job: the pixel table of fire-group cells coloured by mean temperature.

    The raster is written to ``output`` (a new work folder by default) with the
    cells outside the grid and the overall mean beside it, and read back.
    """
    output = output or work_dir(spark, "temperature_raster")
    sightings = _sightings(spark, base_dir)
    cells = saved(spark, grid.group_cell_means(sightings, FIRE_GROUP), f"{output}/cells")
    pixels = saved(spark, grid.raster(spark, cells), f"{output}/raster")
    grid.out_of_grid(cells).write.mode("errorifexists").parquet(f"{output}/out_of_grid")
    grid.overall_temperature(sightings, FIRE_GROUP).write.mode("errorifexists").parquet(f"{output}/overall")
    return pixels


TEMPERATURE_RASTER_SQL = f"""
WITH cells AS (
  SELECT {cell_x()} AS x, {cell_y()} AS y, avg(temp_f) AS m
  FROM sightings
  WHERE species_id IN {FIRE_IN} AND {has_temp()} AND {finite('lat')} AND {finite('lng')}
  GROUP BY ALL
), drawn AS (
  SELECT x, y, {band('m')} AS colour FROM cells WHERE {in_grid()}
), axes AS (
  SELECT 900 AS x, CAST(i AS INTEGER) AS y FROM range(3600) t(i)
  UNION SELECT CAST(i AS INTEGER), 1800 FROM range(1800) t(i)
)
SELECT * FROM drawn
UNION ALL
SELECT a.x, a.y, 'white' FROM axes a WHERE NOT EXISTS (SELECT 1 FROM drawn d WHERE d.x = a.x AND d.y = a.y)
"""


def out_of_grid_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fire-group cells outside the 1800 by 3600 grid, which the map cannot draw."""
    return grid.out_of_grid(_fire_cells(spark, base_dir))


OUT_OF_GRID_CELLS_SQL = f"""
SELECT * FROM (
  SELECT {cell_x()} AS x, {cell_y()} AS y, count(*) AS n, avg(temp_f) AS mean_temp
  FROM sightings
  WHERE species_id IN {FIRE_IN} AND {has_temp()} AND {finite('lat')} AND {finite('lng')}
  GROUP BY ALL)
WHERE NOT {in_grid()}
"""


def overall_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sighting-weighted mean temperature of the fire group."""
    return grid.overall_temperature(_sightings(spark, base_dir), FIRE_GROUP)


OVERALL_TEMPERATURE_SQL = f"""
SELECT count(*) AS n, sum(temp_f) AS sum_temp,
       CASE WHEN count(*) > 0 THEN sum(temp_f) / count(*) END AS mean_temp
FROM sightings WHERE species_id IN {FIRE_IN} AND {has_temp()}
"""


def water_group_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Banded temperature cells of the water group, inside the grid."""
    cells = grid.group_cell_means(_sightings(spark, base_dir), WATER_GROUP)
    return grid.banded_cells(cells).select("x", "y", "n", "mean_temp", "band")


WATER_GROUP_TEMPERATURE_SQL = f"""
SELECT x, y, n, mean_temp, {band('mean_temp')} AS band FROM (
  SELECT {cell_x()} AS x, {cell_y()} AS y, count(*) AS n, avg(temp_f) AS mean_temp
  FROM sightings
  WHERE species_id IN {WATER_IN} AND {has_temp()} AND {finite('lat')} AND {finite('lng')}
  GROUP BY ALL)
WHERE {in_grid()}
"""


def group_temperature_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fire, water and other species share the sightings of each temperature band.

    The share window runs over the (band, group) aggregate: at most 4 x 3 rows.
    """
    group = (F.when(F.col("species_id").isin(list(FIRE_GROUP)), F.lit("fire"))
             .when(F.col("species_id").isin(list(WATER_GROUP)), F.lit("water"))
             .otherwise(F.lit("other")))
    counts = (_sightings(spark, base_dir).select("species_id", "temp_f").filter(grid.has_temperature())
              .groupBy(temperature_band(F.col("temp_f")).alias("band"), group.alias("species_group"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("band")))


GROUP_TEMPERATURE_SHARE_SQL = f"""
SELECT band, species_group, n, n / sum(n) OVER (PARTITION BY band) AS share FROM (
  SELECT {band('temp_f')} AS band,
         CASE WHEN species_id IN {FIRE_IN} THEN 'fire' WHEN species_id IN {WATER_IN} THEN 'water'
              ELSE 'other' END AS species_group,
         count(*) AS n
  FROM sightings WHERE {has_temp()} GROUP BY ALL)
"""


def rare_species_points(spark: SparkSession, base_dir: str, n: int = RAREST_COUNT) -> DataFrame:
    """Grid positions of every sighting of the ``n`` rarest listed species."""
    ids = checked_broadcast(rarest_ids(read_table(spark, base_dir, RARITY), read_table(spark, base_dir, SPECIES), n))
    rows = _sightings(spark, base_dir).select("species_id", "lat", "lng").join(ids, "species_id", "left_semi")
    return grid.with_cell(rows).select("x", "y", "species_id")


RARE_SPECIES_POINTS_SQL = f"""
SELECT {cell_x()} AS x, {cell_y()} AS y, species_id
FROM sightings
WHERE {finite('lat')} AND {finite('lng')}
  AND species_id IN (SELECT s.species_id FROM rarity r JOIN species s ON s.name = r.name
                     WHERE r.rarity_pos <= {RAREST_COUNT})
"""


def export_points(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Every distinct sighting location written as a ``[lat,lng],`` map point line."""
    output = output or work_dir(spark, "export_points")
    points = point_lines(_sightings(spark, base_dir))
    write_lines(points, output)
    written = read_lines(spark, output)
    parts = F.split(F.regexp_extract(F.col("line"), r"^\[(.*)\],$", 1), ",")
    return written.select(F.get(parts, 0).cast("double").alias("lat"),
                          F.get(parts, 1).cast("double").alias("lng"), "line")


def scanner_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per map cell, how many known spawn points no scanner reaches and how many sightings lie there.

    Sightings are reduced to one row per cell and spawn point before the scanned
    spawn points are looked up.
    """
    repaired = cleaning_ops.repair_coordinates(_sightings(spark, base_dir))
    usable = repaired.filter(~out_of_range(F.col("lat"), F.col("lng")) & ~F.isnan("lat") & ~F.isnan("lng"))
    points = grid.with_cell(usable).groupBy("x", "y", "spawnpoint_id").agg(F.count(F.lit(1)).alias("_n"))
    scanned = (read_table(spark, base_dir, SCANNER_FEED).select(F.col("spawn_id").alias("spawnpoint_id")).distinct()
               .withColumn("_scanned", F.lit(True)))
    missed = F.col("_scanned").isNull()
    return (points.join(scanned, "spawnpoint_id", "left").groupBy("x", "y")
            .agg(F.count(F.lit(1)).alias("n_spawnpoints"), F.count_if(missed).alias("n_missed"),
                 F.sum(F.when(missed, F.col("_n")).otherwise(0)).alias("missed_sightings"))
            .select("x", "y", "n_spawnpoints", "n_missed", (F.col("n_missed") / F.col("n_spawnpoints")).alias("missed_share"),
                    "missed_sightings"))


SCANNER_COVERAGE_GAPS_SQL = f"""
WITH repaired AS (
  SELECT spawnpoint_id, CASE WHEN {out_of_range_sql()} THEN lng ELSE lat END AS lat, CASE WHEN {out_of_range_sql()} THEN lat ELSE lng END AS lng
  FROM sightings
), points AS (
  SELECT {cell_x()} AS x, {cell_y()} AS y, spawnpoint_id,
         spawnpoint_id NOT IN (SELECT spawn_id FROM scanner_feed WHERE spawn_id IS NOT NULL) AS missed
  FROM repaired WHERE NOT {out_of_range_sql()} AND {finite('lat')} AND {finite('lng')}
)
SELECT x, y, count(DISTINCT spawnpoint_id) AS n_spawnpoints,
       count(DISTINCT spawnpoint_id) FILTER (missed) AS n_missed,
       count(DISTINCT spawnpoint_id) FILTER (missed) / count(DISTINCT spawnpoint_id) AS missed_share,
       count(*) FILTER (missed) AS missed_sightings
FROM points GROUP BY x, y
"""
