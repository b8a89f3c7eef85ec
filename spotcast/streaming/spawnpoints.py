"""Streams that watch spawn points: alerts when one falls silent, and sightings matched with scans."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from spotcast.plans.ingest import CLASSIFIED_FEED_SQL
from spotcast.session import work_dir
from spotcast.sources import scanner
from spotcast.sources.tables import SCANNER_FEED, SIGHTINGS
from spotcast.streaming.common import batch_part, parts_before, read_parts, run_available, table_stream

SILENT_HOURS = 24
_MICROSECONDS = 3_600_000_000
_EPOCH = "1970-01-01 00:00:00"
_CHANGES = "spawnpoint_id string, last_us bigint, resumed_us bigint, gone boolean"
_KEPT = "is_scan boolean, encounter_id string, spawnpoint_id string, species_id int, ts timestamp_ntz"
_MATCHES = ("encounter_id string, spawnpoint_id string, species_id int, ts timestamp_ntz, scan_encounter_id string, "
            "scan_ts timestamp_ntz")
_ALERT_COLUMNS = ["spawnpoint_id", "last_ts", "alert_ts", "resumed_ts"]


def _joined(spans: np.ndarray, times: np.ndarray, gap: int) -> np.ndarray:
    """Spans of activity, as rows of first and last time, with ``times`` added; gaps below ``gap`` close."""
    both = np.concatenate([spans, np.column_stack([times, times])])
    both = both[np.argsort(both[:, 0], kind="stable")]
    reached = np.maximum.accumulate(both[:, 1])
    starts = np.flatnonzero(np.r_[True, both[1:, 0] - reached[:-1] >= gap])
    return np.column_stack([both[starts, 0], reached[np.r_[starts[1:] - 1, len(both) - 1]]])


def _silences(spans: np.ndarray) -> dict[int, int | None]:
    """When each span ended, and when the next one began."""
    return dict(zip(spans[:, 1].tolist(), [*spans[1:, 0].tolist(), None])) if len(spans) else {}


def silence_changes(stream: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """How the silences of each spawn point change with every batch of ``stream``.

    The state of a spawn point is its spans of activity, which number its silences plus
    one, so it stays small and takes rows however late: they lengthen, join or add spans.
    """
    def update(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        spans = np.array(state.get, np.int64).reshape(2, -1).T if state.exists else np.zeros((0, 2), np.int64)
        before = _silences(spans)
        for frame in frames:
            spans = _joined(spans, np.unique(frame["us"].to_numpy()), hours * _MICROSECONDS)
        state.update((spans[:, 0].tolist(), spans[:, 1].tolist()))
        after = _silences(spans)
        changed = [(key[0], last, resumed, False) for last, resumed in after.items() if last not in before or before[last] != resumed]
        changed += [(key[0], last, None, True) for last in before if last not in after]
        if changed:
            yield pd.DataFrame(changed, columns=["spawnpoint_id", "last_us", "resumed_us", "gone"]).astype({"resumed_us": "Int64"})

    times = stream.select("spawnpoint_id", F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("ts")).alias("us"))
    return times.groupBy("spawnpoint_id").applyInPandasWithState(
        update, _CHANGES, "first array<bigint>, last array<bigint>", "update", "NoTimeout")


def _current(changes: DataFrame, clock_us: int, hours: int) -> DataFrame:
    """The silences that stand by now: the newest change of each, once long enough at ``clock_us``."""
    newest = changes.groupBy("spawnpoint_id", "last_us").agg(F.max(F.struct("batch", "gone", "resumed_us")).alias("_c"))
    moment = lambda us: F.timestamp_add("MICROSECOND", us, F.lit(_EPOCH).cast("timestamp_ntz"))
    length = hours * _MICROSECONDS
    return (newest.filter(~F.col("_c.gone") & (F.col("_c.resumed_us").isNotNull() | (F.col("last_us") + length <= clock_us)))
            .select("spawnpoint_id", moment(F.col("last_us")).alias("last_ts"), moment(F.col("last_us") + length).alias("alert_ts"),
                    moment(F.col("_c.resumed_us")).alias("resumed_ts")))


def silent_spawnpoints(spark: SparkSession, sightings: DataFrame, output: str, hours: int = SILENT_HOURS) -> DataFrame:
    """Watch a stream of ``sightings`` for spawn points that fall silent; returns all silences.

    The latest sighting of all is the clock. Each batch appends to ``output``/alerts one row per
    silence that has become long enough, whether or not its spawn point was seen again;
    a silence is alerted once. It first writes its changes and its clock, in parts that
    a repeated batch replaces. To find what the clock alone makes due, a batch reads the
    changes of the days that it passed, not the whole history.
    """
    length = hours * _MICROSECONDS
    day = F.floor(F.col("last_us") / (24 * _MICROSECONDS)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("last_day", day).repartition("last_day").write.mode("overwrite").partitionBy("last_day").parquet(
            batch_part(f"{output}/changes", batch_id))
        changes = read_changes().filter(F.col("batch") <= batch_id)
        (changes.filter(F.col("batch") == batch_id).agg(F.max("last_us").alias("clock_us"))
         .write.mode("overwrite").parquet(batch_part(f"{output}/clock", batch_id)))
        clock = read_parts(spark, f"{output}/clock")
        now = clock.filter(F.col("batch") <= batch_id).agg(F.max("clock_us")).first()[0]
        if now is None:
            return
        then = clock.filter(F.col("batch") < batch_id).agg(F.max("clock_us")).first()[0]
        # Silences that this batch touched, or that the clock has made long enough since the last batch.
        touched = changes.filter(F.col("batch") == batch_id).select("spawnpoint_id", "last_us").distinct()
        passed = changes.filter(F.col("last_day") >= ((then or now) - length) // (24 * _MICROSECONDS)) if then else changes.limit(0)
        due = _current(changes.join(touched, ["spawnpoint_id", "last_us"], "left_semi").unionByName(passed).distinct(), now, hours)
        told = parts_before(spark, f"{output}/alerts", batch_id)
        if told is not None:
            due = due.join(told, ["spawnpoint_id", "last_ts"], "left_anti")
        due.select(*_ALERT_COLUMNS).write.mode("overwrite").parquet(batch_part(f"{output}/alerts", batch_id))

    def read_changes() -> DataFrame:
        return spark.read.schema(f"{_CHANGES}, batch bigint, last_day int").parquet(f"{output}/changes")

    run_available(silence_changes(sightings, hours), handle, f"{output}/_checkpoint", "update")
    clock = read_parts(spark, f"{output}/clock")
    now = clock.agg(F.max("clock_us")).first()[0] if clock is not None else None
    if now is None:
        return spark.createDataFrame([], "spawnpoint_id string, last_ts timestamp_ntz, alert_ts timestamp_ntz, resumed_ts timestamp_ntz")
    return _current(read_changes(), now, hours)


def stream_silent_spawnpoints(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Alert once when a spawn point falls silent for a day, as sightings stream in; returns all silences."""
    return silent_spawnpoints(spark, table_stream(spark, base_dir, SIGHTINGS), output or work_dir(spark, "stream_silent_spawnpoints"))


STREAM_SILENT_SPAWNPOINTS_SQL = f"""
SELECT spawnpoint_id, ts AS last_ts, ts + INTERVAL {SILENT_HOURS} HOUR AS alert_ts, next_ts AS resumed_ts FROM (
  SELECT *, lead(ts) OVER (PARTITION BY spawnpoint_id ORDER BY ts) AS next_ts
  FROM (SELECT DISTINCT spawnpoint_id, ts FROM sightings))
WHERE coalesce(next_ts, (SELECT max(ts) FROM sightings)) >= ts + INTERVAL {SILENT_HOURS} HOUR
"""


def matching_scans(sightings: DataFrame, scans: DataFrame) -> DataFrame:
    """Every sighting with every scan of its spawn point in the hour before it.

    Both meet by spawn point and hour, so a busy spawn point spreads over many tasks; a scan
    stands in its own hour and the next.
    """
    def hour(ts: str):
        return F.floor(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts)) / _MICROSECONDS)

    own = sightings.select("encounter_id", "spawnpoint_id", "species_id", "ts", hour("ts").alias("_hour"))
    reach = scans.select("spawnpoint_id", F.col("encounter_id").alias("scan_encounter_id"), F.col("ts").alias("scan_ts"),
                         F.explode(F.array(hour("ts"), hour("ts") + 1)).alias("_hour"))
    return (own.join(reach, ["spawnpoint_id", "_hour"]).filter("scan_ts < ts AND scan_ts >= ts - INTERVAL 1 HOUR")
            .select("encounter_id", "spawnpoint_id", "species_id", "ts", "scan_encounter_id", "scan_ts"))


def scanned_sightings(spark: SparkSession, sightings: DataFrame, scans: DataFrame, output: str, late: str | None = None) -> DataFrame:
    """Match streams of ``sightings`` and ``scans`` (``spawn_id``, ``scan_ts``, ``scan_encounter_id``); returns all matches.

    Each batch keeps its rows below ``output``/rows by day and appends the matches that it completes to
    ``output``/matches, in parts that a repeated batch replaces. Either side may arrive
    first: a batch reads the earlier rows of its own days and those beside them. By default the
    latest rows still find their partners. With ``late``, such as ``"2 days"``, rows that
    come later than that may go unmatched, and what no row in time can match is not read again.
    """
    both = (sightings.select(F.lit(False).alias("is_scan"), "encounter_id", "spawnpoint_id", "species_id", "ts")
            .unionByName(scans.select(F.lit(True).alias("is_scan"), F.col("scan_encounter_id").alias("encounter_id"),
                                      F.col("spawn_id").alias("spawnpoint_id"), F.lit(None).cast("int").alias("species_id"),
                                      F.col("scan_ts").alias("ts")))
            .filter("spawnpoint_id IS NOT NULL AND ts IS NOT NULL"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("day", F.to_date("ts")).repartition("day").write.mode("overwrite").partitionBy("day").parquet(
            batch_part(f"{output}/rows", batch_id))
        rows = spark.read.schema(f"{_KEPT}, batch bigint, day date").parquet(f"{output}/rows")
        new, old = rows.filter(F.col("batch") == batch_id), rows.filter(F.col("batch") < batch_id)
        days = [r[0] for r in new.select("day").distinct().collect()]
        near = sorted({day + timedelta(days=d) for day in days for d in (-1, 0, 1)})
        old = old.filter(F.col("day").isin(near)) if near else old.limit(0)
        if late:
            new.groupBy("is_scan").agg(F.max("ts").alias("latest")).write.mode("overwrite").parquet(batch_part(f"{output}/clock", batch_id))
            clock = parts_before(spark, f"{output}/clock", batch_id).groupBy("is_scan").agg(F.max("latest").alias("latest"))
            first = clock.agg(F.expr(f"min(latest) - INTERVAL '{late}' - INTERVAL 1 HOUR")).first()[0]
            old = old.filter(F.col("ts") >= F.lit(first)) if first else old
        matches = matching_scans(new.filter("NOT is_scan"), new.unionByName(old).filter("is_scan")).unionByName(
            matching_scans(old.filter("NOT is_scan"), new.filter("is_scan")))
        matches.write.mode("overwrite").parquet(batch_part(f"{output}/matches", batch_id))

    run_available(both, handle, f"{output}/_checkpoint")
    found = read_parts(spark, f"{output}/matches")
    return spark.createDataFrame([], _MATCHES) if found is None else found.drop("batch")


def stream_scanned_sightings(spark: SparkSession, base_dir: str, output: str | None = None, late: str | None = None) -> DataFrame:
    """Match sightings with the scans of their spawn point in the hour before, while both stream in.

    Matches are appended to ``output``/matches, each exactly once, also over restarts.
    """
    scans = scanner.scans(table_stream(spark, base_dir, SCANNER_FEED)).select(
        "spawn_id", "scan_ts", F.col("encounter_id").alias("scan_encounter_id"))
    return scanned_sightings(spark, table_stream(spark, base_dir, SIGHTINGS), scans,
                             output or work_dir(spark, "stream_scanned_sightings"), late)


STREAM_SCANNED_SIGHTINGS_SQL = f"""
SELECT s.encounter_id, s.spawnpoint_id, s.species_id, s.ts, c.encounter_id AS scan_encounter_id, c.scan_ts
FROM sightings s JOIN ({CLASSIFIED_FEED_SQL}) c
  ON s.spawnpoint_id = c.spawn_id AND c.scan_ts < s.ts AND c.scan_ts >= s.ts - INTERVAL 1 HOUR
"""
