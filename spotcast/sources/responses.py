"""Reader for stored weather-service responses (one JSON body per request).

The service answers with ``history.dailysummary[0]`` holding ``precipi`` (rain,
inches) and ``maxtempi`` (daily maximum, °F) as strings.  The body is parsed by
the JVM JSON reader against a schema naming only those fields, so the many
other fields are skipped without materialising them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from spotcast.functions.text import clean_measure, strip_padding

SUMMARY_SCHEMA = "history struct<dailysummary: array<struct<precipi: string, maxtempi: string>>>"
KEY = ["lat", "lng", "obs_day"]


def _summary():
    # The JSON reader ignores what follows a complete value. The field behind the body is
    # reached only if the body is one value, and nothing in it closes what it stands in.
    wrapped = F.concat(F.lit('{"bodies":['), F.col("body"), F.lit('],"whole":true}'))
    parsed = F.from_json(wrapped, f"bodies array<struct<{SUMMARY_SCHEMA.replace(' ', ':', 1)}>>, whole boolean",
                         {"allowSingleQuotes": "false"})
    only = F.when(parsed.getField("whole") & (F.size(parsed.getField("bodies")) == 1), F.get(parsed.getField("bodies"), 0))
    return F.get(only.getField("history").getField("dailysummary"), 0)


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add the summary fields ``_p``, ``_m`` and the usability ``outcome`` of each response."""
    s = _summary()
    df = responses.withColumn("_s", s).withColumn("_p", F.col("_s.precipi")).withColumn("_m", F.col("_s.maxtempi"))
    p, m = F.col("_p"), F.col("_m")
    outcome = (F.when(F.col("_s").isNull(), F.lit("no_summary"))
               .when(p.isNull(), F.lit("no_precipi"))
               .when(m.isNotNull() & (strip_padding(m) == ""), F.lit("empty_maxtempi"))
               .when(m.isNull(), F.lit("no_maxtempi"))
               .when(strip_padding(p) == "T", F.lit("trace"))
               .otherwise(F.lit("ok")))
    return df.withColumn("outcome", outcome)


def extract_weather(responses: DataFrame) -> DataFrame:
    """Daily rainfall and maximum temperature per response.

    No usable summary or no ``precipi`` gives two nulls; an empty ``maxtempi``
    also gives two nulls; an absent ``maxtempi`` gives 0.0.  Values are cleaned
    as every reader of the project cleans measures (``T`` and empty give 0.0).
    """
    df = with_outcome(responses)
    usable = F.col("outcome").isin("trace", "ok", "no_maxtempi")
    rain = F.when(usable, clean_measure(F.col("_p")))
    temp = F.when(usable, F.when(F.col("_m").isNull(), F.lit(0.0)).otherwise(clean_measure(F.col("_m"))))
    keep = [c for c in responses.columns if c != "body"]
    return df.select(*keep, rain.alias("rainfall"), temp.alias("temp_f"))


def response_audit(responses: DataFrame) -> DataFrame:
    """Responses per usability outcome, and the distinct places and days they cover."""
    return (with_outcome(responses.select("lat", "lng", "obs_day", "body"))
            .groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct(F.struct(*KEY)).alias("n_keys")))


def latest_weather(responses: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One fetched row per place and day (and each of ``also``): the latest fetch, then the highest response id.

    A ``max`` over a struct is a partial aggregate, so repeated fetches of one
    place collapse on the map side.
    """
    extracted = extract_weather(responses.select("response_id", *KEY, *also, "fetched_at", "body"))
    return (extracted.groupBy(*KEY, *also)
            .agg(F.max(F.struct("fetched_at", "response_id", "rainfall", "temp_f")).alias("_w"))
            .select(*KEY, *also, "_w.rainfall", "_w.temp_f"))
