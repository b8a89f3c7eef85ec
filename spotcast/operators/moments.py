"""Operators on moments and spans of time: the last event before a row, and spans alive at once.

Both reduce their input to one row per key and second first and work day by day, so no
task ever holds more than one key's seconds of one day. What reaches over midnight is
carried along the days of a key, of which there are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def last_before(rows: DataFrame, events: DataFrame, key: str, at: str, event_at: str, carry: str) -> DataFrame:
    """``rows`` with the latest event of their ``key`` earlier than ``at``, however long ago.

    Adds ``event_at`` and ``carry`` from ``events``, null without an earlier event. An
    event at exactly ``at`` doesn't count. Of several events at one moment, the one with
    the least ``carry`` stands. Every row is kept, repeated ones too.
    """
    asked = rows.select(key, F.col(at).alias("_at")).distinct()
    known = events.groupBy(key, F.col(event_at).alias("_at")).agg(F.min(carry).alias(carry))
    # At one moment, questions (0) come before events (1), which then lie behind them.
    marks = asked.select(key, "_at", F.lit(0).alias("_kind"), F.lit(None).cast(known.schema[carry].dataType).alias(carry)).unionByName(
        known.select(key, "_at", F.lit(1).alias("_kind"), carry)).withColumn("_day", F.to_date("_at"))
    event = F.when(F.col("_kind") == 1, F.struct(F.col("_at").alias(event_at), F.col(carry)))
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marks.groupBy(key, "_day").agg(F.max(event).alias("_latest"))
               .select(F.col(key).alias("_key"), F.col("_day").alias("_of"), F.max("_latest").over(earlier_days).alias("_carried")))
    same_day = Window.partitionBy(key, "_day").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    answers = (marks.withColumn("_found", F.last(event, ignorenulls=True).over(same_day)).filter("_kind = 0")
               .join(carried, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_day") == F.col("_of")), "left")
               .select(F.col(key).alias("_key"), "_at", F.coalesce("_found", "_carried").alias("_found")))
    return (rows.join(answers, (rows[key] == F.col("_key")) & (rows[at] == F.col("_at")), "left")
            .select(*[rows[c] for c in rows.columns], f"_found.{event_at}", f"_found.{carry}"))


def most_at_once(spans: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """The most ``spans`` alive at one moment, for each of ``keys`` and each day on which one is alive.

    A span is alive from ``start`` up to, but not including, ``end``, both whole seconds;
    spans that end no later than they start are left out. Returns the keys,
    ``obs_day``, ``n_alive`` (alive at any time of the day), ``peak`` and ``peak_start``,
    the first moment at which ``peak`` were alive.
    """
    alive = spans.filter(F.col(end) > F.col(start))
    # An end belongs to the last day on which its span is alive, so one at midnight ends the day before.
    last_second = F.timestamp_add("SECOND", F.lit(-1), F.col(end))
    marks = alive.select(*keys, F.col(start).alias("_at"), F.to_date(start).alias("obs_day"), F.lit(1).alias("_starts"), F.lit(0).alias("_ends")) \
        .unionByName(alive.select(*keys, F.col(end).alias("_at"), F.to_date(last_second).alias("obs_day"),
                                  F.lit(0).alias("_starts"), F.lit(1).alias("_ends")))
    seconds = marks.groupBy(*keys, "obs_day", "_at").agg(F.sum("_starts").alias("_starts"), F.sum("_ends").alias("_ends"))
    so_far = Window.partitionBy(*keys, "obs_day").orderBy("_at")
    days = (seconds.withColumn("_rise", F.sum(F.col("_starts") - F.col("_ends")).over(so_far))
            .groupBy(*keys, "obs_day")
            .agg(F.sum("_starts").alias("_starts"), F.sum(F.col("_starts") - F.col("_ends")).alias("_change"),
                 F.max("_rise").alias("_rise"), F.min_by("_at", F.struct(-F.col("_rise"), F.col("_at"))).alias("_first")))
    by_day = Window.partitionBy(*keys).orderBy("obs_day")
    midnight = F.col("obs_day").cast("timestamp_ntz")
    carried = F.coalesce(F.sum("_change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    busy = days.withColumn("_carried", carried).withColumn("_next", F.lead("obs_day").over(by_day))
    changing = busy.select(*keys, "obs_day", (F.col("_carried") + F.col("_starts")).alias("n_alive"),
                           (F.col("_carried") + F.greatest("_rise", F.lit(0))).alias("peak"),
                           F.when((F.col("_rise") > 0) | (F.col("_carried") == 0), F.col("_first")).otherwise(midnight).alias("peak_start"))
    left = F.col("_carried") + F.col("_change")
    quiet = (busy.filter((left > 0) & (F.datediff("_next", "obs_day") > 1))
             .withColumn("obs_day", F.explode(F.sequence(F.date_add("obs_day", 1), F.date_sub("_next", 1))))
             .select(*keys, "obs_day", left.alias("n_alive"), left.alias("peak"), midnight.alias("peak_start")))
    return changing.unionByName(quiet)
