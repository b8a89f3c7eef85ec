"""Streaming jobs over the sighting, scanner, text-line and response feeds.

Each job runs its stream to the end of the available input and returns the
final result table.  Outputs live under ``output``; the stream checkpoint is
``output/_checkpoint``, so calling a job again with the same ``output``
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spotcast.operators import activity, grid, weather
from spotcast.plans.enrichment import merge_weather_cache
from spotcast.session import sized_tasks, work_dir
from spotcast.sources import responses as response_source
from spotcast.sources import scanner, sighting_text
from spotcast.sources.tables import (BASE_COLUMNS, KEY_COLUMNS, SCANNER_FEED, SIGHTING_COLUMNS,
                                     SIGHTING_LINES, SIGHTINGS, WEATHER_RESPONSES, read_table)
from spotcast.sources.versions import replaced
from spotcast.streaming.common import batch_part, parts_before, read_parts, run_available, table_stream

MEASURES = ["rainfall", "temp_f"]
CELL_WINDOW_COLUMNS = ["window_start", "x", "y"]
# Batches between compactions of a stream's per-batch parts into a new base.
COMPACT_EVERY = 20


# --- windowed cell counts --------------------------------------------------------------

def _cell_window_counts(batch: DataFrame, duration: str, slide: str | None) -> DataFrame:
    rows = grid.with_cell(batch.select("lat", "lng", "ts"))
    window = F.window("ts", duration, slide) if slide else F.window("ts", duration)
    return (rows.groupBy(window.alias("w"), "x", "y").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), "x", "y", "n"))


def _current_counts(spark: SparkSession, output: str) -> DataFrame | None:
    """Counts so far: the newest compacted base plus the batch parts written after it."""
    bases, parts = read_parts(spark, f"{output}/base"), read_parts(spark, f"{output}/counts")
    newest = -1 if bases is None else bases.agg(F.max("batch")).first()[0]
    frames = []
    if bases is not None:
        frames.append(bases.filter(F.col("batch") == newest).select(*CELL_WINDOW_COLUMNS, "n"))
    if parts is not None:
        frames.append(parts.filter(F.col("batch") > newest).select(*CELL_WINDOW_COLUMNS, "n"))
    if not frames:
        return None
    union = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    return union.groupBy(*CELL_WINDOW_COLUMNS).agg(F.sum("n").cast("bigint").alias("n"))


def windowed_cell_counts(spark: SparkSession, base_dir: str, output: str, duration: str,
                         slide: str | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Per-window, per-cell sighting counts over event time, late rows included.

    Each batch writes its partial counts; the result adds the parts, so a row
    counts in its own window however late it arrives.  Every ``compact_every``
    batches the parts are added into a new base, so reads stay short.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _cell_window_counts(batch, duration, slide).write.mode("overwrite").parquet(
            batch_part(f"{output}/counts", batch_id))
        if (batch_id + 1) % compact_every == 0:
            _current_counts(spark, output).write.mode("overwrite").parquet(batch_part(f"{output}/base", batch_id))

    run_available(table_stream(spark, base_dir, SIGHTINGS), handle, f"{output}/_checkpoint")
    counts = _current_counts(spark, output)
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, x int, y int, n bigint")
    return counts


def stream_cell_counts_hourly(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Hourly sighting counts per map cell from a stream of sightings."""
    output = output or work_dir(spark, "stream_cell_counts_hourly")
    return windowed_cell_counts(spark, base_dir, output, "1 hour")


def stream_hot_cells_sliding(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """One-hour sighting counts per map cell, sliding every fifteen minutes."""
    output = output or work_dir(spark, "stream_hot_cells_sliding")
    return windowed_cell_counts(spark, base_dir, output, "1 hour", "15 minutes")


# --- continuous enrichment ----------------------------------------------------------------

def _by_day(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """``table`` written in one folder per ``obs_day``, so that readers of some days open only those."""
    table.repartitionByRange("obs_day", "lat", "lng").write.partitionBy("obs_day").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def stream_enrich(spark: SparkSession, sightings_stream: DataFrame, cache: DataFrame, responses: DataFrame,
                  output: str) -> DataFrame:
    """Enrich each arriving batch against a fixed cache and fixed stored responses.

    The cache and the latest response per key are written once for the run, by day,
    and a batch reads only its own days.  A batch's keys are matched like the batch
    job does, so the union of all batches equals a single batch run over the whole
    input.
    """
    fixed = work_dir(spark, "stream_enrich_lookups")
    fixed_cache = _by_day(spark, cache, f"{fixed}/cache")
    latest = _by_day(spark, response_source.latest_weather(responses), f"{fixed}/latest")
    rows_root = f"{output}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*BASE_COLUMNS).checkpoint(eager=True)
        keys = weather.space_time_keys(batch).checkpoint(eager=True)
        own_days = F.col("obs_day").isin([r[0] for r in keys.select("obs_day").distinct().collect()])
        matches = weather.nearest_weather(keys, fixed_cache.filter(own_days), few_keys=True)
        fetched = weather.fetch_missing(weather.cache_misses(keys, matches), latest.filter(own_days))
        resolved = (matches.select(*KEY_COLUMNS, *MEASURES).unionByName(fetched.select(*KEY_COLUMNS, *MEASURES))
                    .withColumnRenamed("lat", "k_lat").withColumnRenamed("lng", "k_lng"))
        key_counts = keys.withColumnRenamed("lat", "k_lat").withColumnRenamed("lng", "k_lng")
        joined = weather.attach(weather.with_key(batch), resolved, key_counts)
        joined.select(*SIGHTING_COLUMNS).write.mode("overwrite").parquet(batch_part(rows_root, batch_id))

    run_available(sightings_stream, handle, f"{output}/_checkpoint")
    parts = read_parts(spark, rows_root)
    if parts is None:
        return spark.createDataFrame([], sightings_stream.select(*SIGHTING_COLUMNS).schema)
    return parts.select(*SIGHTING_COLUMNS)


def stream_enrich_sightings(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Enrich sightings continuously as they arrive; restartable without loss or duplicates."""
    output = output or work_dir(spark, "stream_enrich_sightings")
    with sized_tasks(spark, read_table(spark, base_dir, SIGHTINGS).count()):
        return stream_enrich(spark, table_stream(spark, base_dir, SIGHTINGS), merge_weather_cache(spark, base_dir),
                             read_table(spark, base_dir, WEATHER_RESPONSES), output)


# --- file and feed ingestion ------------------------------------------------------------------

def stream_parse_sighting_files(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Parse sighting text files as they land, each line once, with a quarantine.

    Streaming deduplication remembers the lines seen, by file and line number, so a
    file that arrives again, or in several parts, gives each of its lines once.
    """
    output = output or work_dir(spark, "stream_parse_sighting_files")
    parsed_root, quarantine_root = f"{output}/parsed", f"{output}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = sighting_text.classify_lines(batch).checkpoint(eager=True)
        sighting_text.accepted_lines(classified).write.mode("overwrite").parquet(batch_part(parsed_root, batch_id))
        sighting_text.rejected_lines(classified).write.mode("overwrite").parquet(
            batch_part(quarantine_root, batch_id))

    lines = table_stream(spark, base_dir, SIGHTING_LINES).dropDuplicates(["file_name", "line_no"])
    run_available(lines, handle, f"{output}/_checkpoint")
    parts = read_parts(spark, parsed_root)
    return parts.select(*sighting_text.PARSED_COLUMNS)


def stream_scanner_ingest(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Ingest the scanner feed as a stream: convert, quarantine, and drop repeated scans.

    Repeated scans are dropped by streaming deduplication, whose state store
    (partitioned by the six sighting values and checkpointed) remembers every
    accepted sighting, so a repeat is caught however late it arrives and a batch
    costs only its own rows.  Accepted rows and the quarantine go to Parquet file
    sinks, which commit each batch exactly once.  Large deployments should run the
    RocksDB state store provider.
    """
    output = output or work_dir(spark, "stream_scanner_ingest")
    classified = scanner.classify_feed(table_stream(spark, base_dir, SCANNER_FEED))
    accepted = scanner.accepted_feed(classified).dropDuplicates(scanner.SIGHTING_TEXT_COLUMNS)
    sinks = [(accepted, "accepted"), (scanner.rejected_feed(classified), "quarantine")]
    for stream, name in sinks:
        (stream.writeStream.format("parquet").outputMode("append")
         .option("path", f"{output}/{name}")
         .option("checkpointLocation", f"{output}/_checkpoint_{name}")
         .trigger(availableNow=True)
         .start()
         .awaitTermination())
    return spark.read.parquet(f"{output}/accepted").select(*scanner.SIGHTING_TEXT_COLUMNS)


# --- weather cache kept current --------------------------------------------------------------

_CACHE_COLUMNS = [*KEY_COLUMNS, *MEASURES, "fetched_at", "response_id"]


def _latest_per_key(rows: DataFrame) -> DataFrame:
    """Latest fetch per key (then highest response id); rows from the merged cache carry
    no fetch time and lose to any fetched row.  The choice is commutative, so deltas
    can be combined in any order."""
    return (rows.groupBy(*KEY_COLUMNS)
            .agg(F.max(F.struct("fetched_at", "response_id", *MEASURES)).alias("_w"))
            .select(*KEY_COLUMNS, "_w.rainfall", "_w.temp_f", "_w.fetched_at", "_w.response_id"))


def current_cache(spark: SparkSession, output: str) -> DataFrame:
    """The cache as of the last committed batch: the newest base merged with later deltas."""
    bases = read_parts(spark, f"{output}/base")
    newest = bases.agg(F.max("batch")).first()[0]
    base = bases.filter(F.col("batch") == newest).select(*_CACHE_COLUMNS)
    deltas = parts_before(spark, f"{output}/delta", 2 ** 62)
    if deltas is not None:
        base = base.unionByName(deltas.filter(F.col("batch") > newest).select(*_CACHE_COLUMNS))
    return _latest_per_key(base)


def stream_weather_cache_upsert(spark: SparkSession, base_dir: str, output: str | None = None,
                                compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep the merged weather cache upserted as service responses stream in.

    Each batch writes only its delta: the latest response per key in the batch.
    The current cache is the merged cache with every delta applied, each key
    keeping the latest fetch (then highest response id), so an older fetch that
    arrives late never replaces a newer one.  Every ``compact_every`` batches the
    deltas are folded into a new base, so readers never combine many deltas.
    """
    output = output or work_dir(spark, "stream_weather_cache_upsert")
    if read_parts(spark, f"{output}/base") is None:
        (merge_weather_cache(spark, base_dir)
         .select(*KEY_COLUMNS, *MEASURES, F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                 F.lit(None).cast("bigint").alias("response_id"))
         .write.mode("overwrite").parquet(batch_part(f"{output}/base", -1)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fetched = response_source.extract_weather(batch).select(*_CACHE_COLUMNS)
        _latest_per_key(fetched).write.mode("overwrite").parquet(batch_part(f"{output}/delta", batch_id))
        if (batch_id + 1) % compact_every == 0:
            current_cache(spark, output).write.mode("overwrite").parquet(batch_part(f"{output}/base", batch_id))

    run_available(table_stream(spark, base_dir, WEATHER_RESPONSES), handle, f"{output}/_checkpoint")
    return current_cache(spark, output).select(*KEY_COLUMNS, *MEASURES)


# --- spawn-point sessions over a stream ------------------------------------------------------

def stream_spawnpoint_sessions(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Spawn-point sessions from a stream of sightings, late rows merged into their sessions.

    Each batch writes its per-(spawn point, second) activity; sessions are cut
    from the merged activity, so a late row joins (or bridges) the sessions
    around it exactly as if it had arrived in order.
    """
    output = output or work_dir(spark, "stream_spawnpoint_sessions")
    seconds_root = f"{output}/seconds"

    def handle(batch: DataFrame, batch_id: int) -> None:
        activity.per_second_activity(batch).write.mode("overwrite").parquet(batch_part(seconds_root, batch_id))

    with sized_tasks(spark, read_table(spark, base_dir, SIGHTINGS).count()):
        run_available(table_stream(spark, base_dir, SIGHTINGS), handle, f"{output}/_checkpoint")
    parts = read_parts(spark, seconds_root)
    if parts is None:
        return spark.createDataFrame([], "spawnpoint_id string, session_start timestamp_ntz, "
                                         "session_end timestamp_ntz, n bigint, n_species bigint")
    with sized_tasks(spark, parts.count()):
        return replaced(spark, activity.sessions_from_seconds(activity.merge_per_second(parts.drop("batch"))), f"{output}/sessions")


# --- what the streams must add up to, stated in DuckDB SQL over the whole tables ----------------

def _stream_sql():
    from spotcast.plans import enrichment, ingest
    from spotcast.plans.sql_terms import cell_x, cell_y, finite
    cells = f"""
SELECT ts, {cell_x()} AS x, {cell_y()} AS y FROM sightings WHERE {finite('lat')} AND {finite('lng')}
"""
    hourly = f"""
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, x, y, count(*) AS n FROM ({cells}) GROUP BY ALL
"""
    sliding = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, ts) - k * INTERVAL 15 MINUTE AS window_start, x, y, count(*) AS n
FROM ({cells}), range(4) t(k) GROUP BY ALL
"""
    from spotcast.plans import species_reports
    return (hourly, sliding, enrichment.ENRICH_SIGHTINGS_WEATHER_SQL, ingest.PARSE_SIGHTING_LINES_SQL,
            f"SELECT DISTINCT * FROM ({ingest.CONVERT_SCANNER_FEED_SQL})", enrichment.UPDATE_WEATHER_CACHE_SQL,
            species_reports.SPAWNPOINT_SESSIONS_SQL)


(STREAM_CELL_COUNTS_HOURLY_SQL, STREAM_HOT_CELLS_SLIDING_SQL, STREAM_ENRICH_SIGHTINGS_SQL,
 STREAM_PARSE_SIGHTING_FILES_SQL, STREAM_SCANNER_INGEST_SQL, STREAM_WEATHER_CACHE_UPSERT_SQL,
 STREAM_SPAWNPOINT_SESSIONS_SQL) = _stream_sql()
