"""History of the weather cache: what each enrichment run saved, and the cache as any run left it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spotcast.operators.weather import MEASURES
from spotcast.sources.responses import latest_weather
from spotcast.sources.tables import KEY_COLUMNS
from spotcast.sources.versions import extended, find_version, read_version


def _saves(responses: DataFrame, last_day, last_run: int) -> DataFrame:
    """What the runs after ``last_run`` saved; every later day of fetching is a run."""
    fetched = responses.withColumn("run_day", F.to_date("fetched_at"))
    if last_day is not None:
        fetched = fetched.filter(F.col("run_day") > F.lit(last_day))
    # One row per day of fetching, so a window over all of them stays small.
    runs = fetched.select("run_day").distinct().withColumn(
        "run", (F.row_number().over(Window.orderBy("run_day")) + last_run).cast("int"))
    saved = latest_weather(fetched, also=["run_day"])
    return saved.join(F.broadcast(runs), "run_day").select(*KEY_COLUMNS, "run", "run_day", *MEASURES)


def extend_history(spark: SparkSession, target: str, cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the runs that ``target`` does not hold yet; returns everything that any run saved.

    Run 0 is ``cache``, the state before the first run. Each calendar day on which
    ``responses`` were fetched is a run of its own, numbered in order; it saves the latest
    response of each of its keys, nulls included. Runs already stored are neither read
    again from the responses nor rewritten.
    """
    start = find_version(spark, target)
    if start is None:
        first = cache.select(*KEY_COLUMNS, F.lit(0).alias("run"), F.lit(None).cast("date").alias("run_day"), *MEASURES)
        return extended(spark, first.unionByName(_saves(responses, None, 0)), target, None)
    stored = read_version(spark, start)
    last = stored.agg(F.max("run").alias("run"), F.max("run_day").alias("day")).first()
    later = _saves(responses, last.day, last.run)
    return stored if later.isEmpty() else extended(spark, later, target, start)


def with_next_run(saves: DataFrame) -> DataFrame:
    """Every save with ``next_run``, the next run that saved the same place and day, or null."""
    return saves.withColumn("next_run", F.lead("run").over(Window.partitionBy(*KEY_COLUMNS).orderBy("run")))


def cache_after(saves: DataFrame, run: int) -> DataFrame:
    """The cache as ``run`` left it: the last save of every place and day up to then."""
    return (saves.filter(F.col("run") <= run).groupBy(*KEY_COLUMNS).agg(F.max(F.struct("run", *MEASURES)).alias("_w"))
            .select(*KEY_COLUMNS, *[f"_w.{m}" for m in MEASURES]))
