"""Column expressions on small hand-built rows: snapping, cleaning, cells, bands, formats."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from spotcast.functions.formatting import double_text
from spotcast.functions.geo import cell_x, cell_y, out_of_range, snap_exact, snap_text, temperature_band
from spotcast.functions.text import clean_measure, is_blank


def _exact_round(x: float) -> float:
    return float(Decimal(x).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def test_snap_exact_matches_exact_decimal_rounding(spark):
    rng = random.Random(5)
    values = [1.0005, -1.0005, 0.0625, -0.0625, 37.5968974, 90.0, -180.0, 0.0, 2.0005, 179.9995]
    values += [rng.randint(-180000, 180000) / 1000 + 0.0005 for _ in range(3000)]
    values += [round(rng.uniform(-180, 180), rng.randint(4, 13)) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(snap_exact(F.col("x")).alias("s")).collect()]
    for v, s in zip(values, got):
        assert s == _exact_round(v), (v, s)


def test_snap_exact_keeps_nan_and_nearest_double_of_1_0005(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0005,)], "x double")
    a, b = [r.s for r in df.select(snap_exact(F.col("x")).alias("s")).collect()]
    assert math.isnan(a)
    assert b == 1.0


def test_snap_text_rounds_written_digits(spark):
    cases = {"1.0005": 1.001, "-1.0005": -1.001, "37.5968974": 37.597, "0.0625": 0.063,
             " \t1.5 ": 1.5, "abc": None, "": None, "NaN": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = [r.s for r in df.select(snap_text(F.col("t")).alias("s")).collect()]
    assert got == list(cases.values())


def test_clean_measure_never_null(spark):
    cases = [("T", 0.0), ("null", 0.0), ("NULL", 0.0), ("Null", 0.0), ("", 0.0), (None, 0.0),
             (" 81 ", 81.0), ("1.50", 1.5), ("nan", 0.0), ("1,5", 0.0), ("+2", 2.0), ("1e2", 100.0),
             ("Infinity", float("inf")), ("-Infinity", float("-inf")), ("inf", 0.0), ("\t0.25\r", 0.25)]
    df = spark.createDataFrame([(k,) for k, _ in cases], "t string")
    got = [r.v for r in df.select(clean_measure(F.col("t")).alias("v")).collect()]
    assert got == [v for _, v in cases]
    nan = spark.createDataFrame([("NaN",)], "t string").select(clean_measure(F.col("t"))).first()[0]
    assert math.isnan(nan)


def test_blank_lines(spark):
    df = spark.createDataFrame([("",), (" \t\r",), ("a",), (" x ",)], "t string")
    assert [r.b for r in df.select(is_blank(F.col("t")).alias("b")).collect()] == [True, True, False, False]


def test_grid_cells(spark):
    points = [(37.5968974, -77.3552527, 1275, 1026), (-90.0, -180.0, 0, 0), (-0.05, -0.05, 899, 1799),
              (-1e-15, -1e-15, 900, 1799), (90.0, 180.0, 1800, 3600)]
    df = spark.createDataFrame([p[:2] for p in points], "lat double, lng double")
    got = [(r.x, r.y) for r in df.select(cell_x(F.col("lat")).alias("x"), cell_y(F.col("lng")).alias("y")).collect()]
    assert got == [p[2:] for p in points]


def test_out_of_range_and_bands(spark):
    df = spark.createDataFrame([(-122.4, 37.8), (90.0, 180.0), (-77.3, 37.5), (10.0, 200.0),
                                (float("nan"), 500.0), (float("nan"), 0.0)], "lat double, lng double")
    got = [r.b for r in df.select(out_of_range(F.col("lat"), F.col("lng")).alias("b")).collect()]
    assert got == [True, False, False, True, True, False]
    bands = spark.createDataFrame([(60.0,), (70.0,), (80.0,), (80.5,)], "m double")
    assert [r.b for r in bands.select(temperature_band(F.col("m")).alias("b")).collect()] == \
        ["blue", "green", "yellow", "red"]


def test_double_text_layout(spark):
    values = [37.5968974, 90.0, 1e-4, 5e-4, 1e7, 0.001, 1234567.0, -0.0, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(double_text(F.col("v")).alias("t")).collect()]
    assert got == ["37.5968974", "90.0", "1.0E-4", "5.0E-4", "1.0E7", "0.001", "1234567.0", "-0.0", "NaN"]
