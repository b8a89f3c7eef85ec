"""Coordinate expressions: range checks, three-decimal snapping and grid cells."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from spotcast.functions.text import is_decimal_text, strip_padding

# Valid coordinate ranges in degrees; the bounds themselves are valid.
LAT_LIMIT = 90.0
LNG_LIMIT = 180.0

# The map grid: 10 cells per degree, 1800 rows of latitude by 3600 of longitude.
GRID_SCALE = 10
GRID_X_CELLS = 180 * GRID_SCALE
GRID_Y_CELLS = 360 * GRID_SCALE

# 2**27 + 1, Dekker's splitting constant for doubles.
_SPLITTER = 134217729.0
# From 2**43 on, neighbouring doubles are more than a thousandth apart.
_WHOLE_THOUSANDTHS = float(2 ** 43)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def out_of_range(lat: Column, lng: Column) -> Column:
    """True when lat lies outside [-90, 90] or lng outside [-180, 180].

    Comparisons with NaN are false, so a NaN coordinate never makes a row invalid.
    """
    bad_lat = ~F.isnan(lat) & ((lat > LAT_LIMIT) | (lat < -LAT_LIMIT))
    bad_lng = ~F.isnan(lng) & ((lng > LNG_LIMIT) | (lng < -LNG_LIMIT))
    return F.coalesce(bad_lat | bad_lng, F.lit(False))


def snap_exact(c: Column) -> Column:
    """Round a double to 3 decimals by its exact binary value, halves away from zero.

    ``round`` starts from the printed decimal and gets values such as the double
    nearest 1.0005 (slightly below it) wrong.  Dekker's exact product recovers the
    rounding error of ``|x| * 1000`` with plain double arithmetic, which decides
    ties exactly.  The result is the double nearest the rounded decimal.
    """
    a = F.abs(c)
    p = a * 1000.0
    k = F.floor(p).cast("double")
    split = a * _SPLITTER
    hi = split - (split - a)
    err = (hi * 1000.0 - p) + (a - hi) * 1000.0
    frac = p - k
    up = F.when((frac > 0.5) | ((frac == 0.5) & (err >= 0.0)), F.lit(1.0)).otherwise(F.lit(0.0))
    snapped = F.signum(c) * ((k + up) / 1000.0)
    return F.when(is_finite(c) & (a < _WHOLE_THOUSANDTHS), snapped).otherwise(c)


def snap_text(c: Column) -> Column:
    """Round decimal text to 3 decimals from its written digits, halves away from zero.

    Null when the stripped text is not a decimal number.  Numbers too large for 35
    digits before the point are taken as they are; three decimals cannot alter them.
    """
    t = strip_padding(c)
    return F.when(is_decimal_text(t), F.coalesce(t.try_cast("decimal(38,3)").cast("double"), t.try_cast("double")))


def cell_x(lat: Column) -> Column:
    """Grid row: floor(lat * 10 + 900), offset inside the floor; null beyond the integers."""
    return F.floor(lat * float(GRID_SCALE) + float(GRID_X_CELLS // 2)).try_cast("int")


def cell_y(lng: Column) -> Column:
    """Grid column: floor(lng * 10) + 1800, offset outside the floor; null beyond the integers."""
    return F.try_add(F.floor(lng * float(GRID_SCALE)), F.lit(GRID_Y_CELLS // 2)).try_cast("int")


def in_grid(x: Column, y: Column) -> Column:
    return (x >= 0) & (x < GRID_X_CELLS) & (y >= 0) & (y < GRID_Y_CELLS)


def temperature_band(mean: Column) -> Column:
    """Colour band of a mean daily maximum (°F): strict thresholds 80, 70, 60."""
    return (F.when(mean > 80.0, F.lit("red"))
            .when(mean > 70.0, F.lit("yellow"))
            .when(mean > 60.0, F.lit("green"))
            .otherwise(F.lit("blue")))
