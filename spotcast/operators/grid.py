"""Map-grid operators: cells, per-cell statistics, colour bands and the pixel raster.

A cell is x = floor(lat*10 + 900), y = floor(lng*10) + 1800.  Coordinates are
used as stored (not repaired).  All statistics are plain ``groupBy`` aggregates,
so Spark combines partial counts and sums on the map side before shuffling and a
busy cell never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from spotcast.functions.geo import (GRID_X_CELLS, GRID_Y_CELLS, cell_x, cell_y, in_grid,
                                    is_finite, temperature_band)

AXIS_COLOUR = "white"


def finite_coordinates(df: DataFrame) -> DataFrame:
    return df.filter(is_finite(F.col("lat")) & is_finite(F.col("lng")))


def has_temperature(col: str = "temp_f") -> Column:
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def with_cell(df: DataFrame) -> DataFrame:
    """Add the grid cell (x, y) of each row with finite coordinates; drop the others.

    A coordinate too large for a cell number leaves both x and y null.
    """
    x, y = cell_x(F.col("lat")), cell_y(F.col("lng"))
    return finite_coordinates(df).withColumns({"x": F.when(y.isNotNull(), x), "y": F.when(x.isNotNull(), y)})


def in_group(ids) -> Column:
    return F.col("species_id").isin(list(ids))


def cell_counts(sightings: DataFrame) -> DataFrame:
    """Rows per cell, repeated rows counted, cells outside the grid included."""
    return with_cell(sightings.select("lat", "lng")).groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))


def temperature_rows(sightings: DataFrame) -> DataFrame:
    """Rows with a usable daily maximum and finite coordinates, with their cell."""
    return with_cell(sightings.filter(has_temperature()))


def cell_temperature(sightings: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum temperature per cell."""
    return (temperature_rows(sightings.select("lat", "lng", "temp_f"))
            .groupBy("x", "y")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("temp_f").alias("mean_temp"),
                 F.min("temp_f").alias("min_temp"),
                 F.max("temp_f").alias("max_temp")))


def group_cell_means(sightings: DataFrame, species_ids) -> DataFrame:
    """Count and mean temperature per cell for one species group."""
    rows = sightings.select("species_id", "lat", "lng", "temp_f").filter(in_group(species_ids))
    return (temperature_rows(rows)
            .groupBy("x", "y")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("temp_f").alias("mean_temp")))


def with_week_before(days: DataFrame) -> DataFrame:
    """``days``, a row with ``n`` per cell and day, with what the seven days before each held.

    Adds ``prev_7`` (the cell's own ``n``), ``near_prev_7`` (that of the eight cells around
    it, without wrapping) and ``days_since`` the cell's last earlier day. Each day's count is
    handed to its neighbours first, so one window per cell serves both sums.
    """
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1) if (i, j) != (0, 0)])
    handed = (days.select("x", "y", "obs_day", "n", F.explode(around).alias("_to"))
              .groupBy((F.col("x") + F.col("_to.i")).alias("x"), (F.col("y") + F.col("_to.j")).alias("y"), "obs_day")
              .agg(F.sum("n").alias("_near")))
    cell = Window.partitionBy("x", "y").orderBy(F.unix_date("obs_day"))
    week = cell.rangeBetween(-7, -1)
    earlier = F.max(F.when(F.col("n").isNotNull(), F.col("obs_day"))).over(cell.rangeBetween(Window.unboundedPreceding, -1))
    return (days.join(handed, ["x", "y", "obs_day"], "full")
            .withColumns({"prev_7": F.coalesce(F.sum("n").over(week), F.lit(0)),
                          "near_prev_7": F.coalesce(F.sum("_near").over(week), F.lit(0)),
                          "days_since": F.datediff("obs_day", earlier)})
            .filter("n IS NOT NULL").drop("_near"))


def banded_cells(cells: DataFrame) -> DataFrame:
    """Cells inside the grid with their colour band."""
    return (cells.filter(in_grid(F.col("x"), F.col("y")))
            .withColumn("band", temperature_band(F.col("mean_temp"))))


def out_of_grid(cells: DataFrame) -> DataFrame:
    """Cells that fall outside the 1800 by 3600 grid and are therefore not drawn."""
    return cells.filter(~in_grid(F.col("x"), F.col("y")))


def axis_pixels(spark: SparkSession) -> DataFrame:
    """The white axes: x = 900 for every y, and y = 1800 for every x (5,399 pixels)."""
    vertical = spark.range(GRID_Y_CELLS).select(F.lit(GRID_X_CELLS // 2).alias("x"),
                                                F.col("id").cast("int").alias("y"))
    horizontal = (spark.range(GRID_X_CELLS)
                  .filter(F.col("id") != GRID_X_CELLS // 2)
                  .select(F.col("id").cast("int").alias("x"), F.lit(GRID_Y_CELLS // 2).alias("y")))
    return vertical.unionByName(horizontal)


def raster(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Non-black pixels of the map: banded cells drawn over the white axes.

    Drawn cells and axis pixels are unioned and reduced per pixel, drawn cells
    winning; one shuffle, no join.
    """
    drawn = banded_cells(cells).select("x", "y", F.lit(1).alias("_layer"), F.col("band").alias("colour"))
    axes = axis_pixels(spark).select("x", "y", F.lit(0).alias("_layer"), F.lit(AXIS_COLOUR).alias("colour"))
    return (drawn.unionByName(axes)
            .groupBy("x", "y")
            .agg(F.max(F.struct("_layer", "colour")).alias("_top"))
            .select("x", "y", F.col("_top.colour").alias("colour")))


def overall_temperature(sightings: DataFrame, species_ids) -> DataFrame:
    """Sighting-weighted mean temperature of a group, whatever the coordinates."""
    rows = sightings.select("species_id", "temp_f").filter(in_group(species_ids) & has_temperature())
    return rows.agg(F.count(F.lit(1)).alias("n"), F.sum("temp_f").alias("sum_temp")).select(
        "n", "sum_temp",
        F.when(F.col("n") > 0, F.col("sum_temp") / F.col("n")).alias("mean_temp"))
