"""DuckDB expression snippets used to state, in plain SQL, what the jobs compute.

The reference SQL next to each job is assembled from these pieces; tests run
it with DuckDB over the same tables and compare with the Spark result.
"""

from __future__ import annotations

FIRE_IN = "(4, 5, 6, 37, 38, 58, 59, 77, 78, 105, 126, 136)"
WATER_IN = ("(7, 8, 9, 54, 55, 60, 61, 62, 72, 73, 79, 80, 86, 87, 90, 91, 98, 99, "
            "116, 117, 118, 119, 120, 121, 129, 130, 131, 134)")


# DuckDB orders NaN above every number and treats NaN = NaN as true.  Over a view
# of Parquet files it also folds NaN tests from column statistics, which do not
# record NaN; a text round trip of the value (exact for doubles) hides the
# statistics, so the tests below read every value as it is.
NAN = "CAST('NaN' AS DOUBLE)"
INF = "CAST('Infinity' AS DOUBLE)"


def _value(c: str) -> str:
    return f"CAST(CAST({c} AS VARCHAR) AS DOUBLE)"


def is_nan(c: str) -> str:
    return f"({_value(c)} = {NAN})"


def finite(c: str) -> str:
    v = _value(c)
    return f"coalesce({v} > -{INF} AND {v} < {INF}, false)"


def has_temp(c: str = "temp_f") -> str:
    return f"coalesce({_value(c)} < {NAN}, false)"


def cell_x(lat: str = "lat") -> str:
    return f"TRY_CAST(floor({lat} * 10.0 + 900.0) AS INTEGER)"


def cell_y(lng: str = "lng") -> str:
    return f"TRY_CAST(floor({lng} * 10.0) + 1800 AS INTEGER)"


def in_grid(x: str = "x", y: str = "y") -> str:
    return f"({x} >= 0 AND {x} < 1800 AND {y} >= 0 AND {y} < 3600)"


def band(m: str) -> str:
    return (f"CASE WHEN {m} > 80 THEN 'red' WHEN {m} > 70 THEN 'yellow' "
            f"WHEN {m} > 60 THEN 'green' ELSE 'blue' END")


def out_of_range(lat: str = "lat", lng: str = "lng") -> str:
    return (f"((NOT {is_nan(lat)} AND ({lat} > 90 OR {lat} < -90)) OR "
            f"(NOT {is_nan(lng)} AND ({lng} > 180 OR {lng} < -180)))")


def snap_exact(x: str) -> str:
    """Exact binary rounding to 3 decimals, halves away from zero (Dekker's product)."""
    a = f"abs({x})"
    p = f"({a} * 1000.0)"
    k = f"floor({p})"
    s = f"({a} * 134217729.0)"
    hi = f"({s} - ({s} - {a}))"
    err = f"(({hi} * 1000.0 - {p}) + ({a} - {hi}) * 1000.0)"
    up = f"(CASE WHEN {p} - {k} > 0.5 OR ({p} - {k} = 0.5 AND {err} >= 0) THEN 1.0 ELSE 0.0 END)"
    return f"(CASE WHEN NOT {finite(x)} THEN {x} ELSE sign({x}) * (({k} + {up}) / 1000.0) END)"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


DECIMAL_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def clean(c: str) -> str:
    t = strip(c)
    return (f"(CASE WHEN {c} IS NULL OR {t} = '' OR lower({t}) = 'null' THEN 0.0 "
            f"WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '[+]?Infinity') THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN {t} = '-Infinity' THEN CAST('-Infinity' AS DOUBLE) ELSE 0.0 END)")


def snap_text(c: str) -> str:
    t = strip(c)
    return (f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') "
            f"THEN CAST(CAST({t} AS DECIMAL(38, 3)) AS DOUBLE) END)")


def text_day(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END)"


PARSED_CACHE = f"""
SELECT seq, {snap_text('lat')} AS lat, {snap_text('lng')} AS lng, {text_day('obs_day')} AS obs_day,
       {clean('rainfall')} AS rainfall, {clean('temp_f')} AS temp_f
FROM weather_cache
WHERE regexp_full_match({strip('lat')}, '{DECIMAL_RE}')
  AND regexp_full_match({strip('lng')}, '{DECIMAL_RE}')
  AND {text_day('obs_day')} IS NOT NULL
"""

MERGED_CACHE = f"""
WITH src AS (
  SELECT lat, lng, obs_day, 0 AS src, seq, temp_f AS t, rainfall AS r, rainfall, temp_f
  FROM ({PARSED_CACHE})
  UNION ALL
  SELECT {snap_exact('lat')}, {snap_exact('lng')}, CAST(ts AS DATE), 1, NULL, temp_f, rainfall,
         rainfall, temp_f
  FROM enriched_log
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lat, lng, obs_day
    ORDER BY src DESC, seq DESC NULLS LAST, t DESC NULLS LAST, r DESC NULLS LAST) AS rn
  FROM src WHERE NOT {is_nan('lat')} AND NOT {is_nan('lng')}
)
SELECT lat, lng, obs_day, rainfall, temp_f FROM ranked WHERE rn = 1
"""

KEYS = f"""
SELECT {snap_exact('lat')} AS lat, {snap_exact('lng')} AS lng, CAST(ts AS DATE) AS obs_day,
       count(*) AS n_sightings
FROM sightings WHERE NOT {is_nan('lat')} AND NOT {is_nan('lng')}
GROUP BY ALL
"""

PAIRS = f"""
SELECT k.lat, k.lng, k.obs_day, c.lat AS w_lat, c.lng AS w_lng, c.rainfall, c.temp_f,
       (k.lat - c.lat) * (k.lat - c.lat) + (k.lng - c.lng) * (k.lng - c.lng) AS dist2
FROM ({KEYS}) k JOIN ({MERGED_CACHE}) c
  ON k.obs_day = c.obs_day
 AND abs(k.lat - c.lat) <= 1e-2 AND abs(k.lng - c.lng) <= 1e-2
 AND (k.lat - c.lat) * (k.lat - c.lat) + (k.lng - c.lng) * (k.lng - c.lng) <= 1e-2 * 1e-2
WHERE {finite('k.lat')} AND {finite('k.lng')} AND {finite('c.lat')} AND {finite('c.lng')}
"""

NEAREST = f"""
SELECT lat, lng, obs_day, w_lat, w_lng, rainfall, temp_f, dist2 FROM (
  SELECT *, row_number() OVER (PARTITION BY lat, lng, obs_day ORDER BY dist2, w_lat, w_lng) AS rn
  FROM ({PAIRS})) WHERE rn = 1
"""

LATEST_RESPONSES_TEMPLATE = """
SELECT lat, lng, obs_day, rainfall, temp_f FROM (
  SELECT *, row_number() OVER (PARTITION BY lat, lng, obs_day
                               ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM ({extracted})) WHERE rn = 1
"""
