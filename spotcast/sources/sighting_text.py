"""Reader for headerless comma-separated sighting lines.

Layout: ``encounter_id,spawnpoint_id,species_id,lat,lng,yyyy-MM-dd HH:mm:ss[,rainfall[,temp_f]]``.
Lines made only of characters up to U+0020 are skipped.  One leading byte-order
mark is removed.  Trailing empty fields are dropped before counting, so a line
ending ``ts,,`` has six fields while ``ts,,70`` has eight.  Every other line is
either parsed or quarantined with the first failing check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from spotcast.functions.formatting import TIME_TEXT_FORMAT
from spotcast.functions.text import (clean_measure, is_blank, is_integer_text, parse_number,
                                     strip_padding)
from spotcast.operators.joins import checked_broadcast

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

PARSED_COLUMNS = ["file_name", "line_no", "encounter_id", "spawnpoint_id", "species_id", "lat",
                  "lng", "ts", "rainfall", "temp_f"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _field(fields, i: int):
    return F.get(fields, i)


def species_number(text: Column) -> Column:
    """The species id that a text field gives, null unless it is a whole number."""
    stripped = strip_padding(text)
    return F.when(is_integer_text(stripped), stripped.try_cast("int"))


def coordinate(text: Column) -> Column:
    """The degrees that a text field gives, null unless it is a number; ``NaN`` and ``Infinity`` are."""
    return parse_number(strip_padding(text))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-blank line; ``reason`` is null for accepted lines.

    Columns: file_name, line_no, line, reason and the parsed sighting columns.
    """
    body = F.regexp_replace(F.col("line"), r"^\uFEFF", "")
    fields = F.split(F.regexp_replace(body, r",+\z", ""), ",", -1)
    nf = F.size(fields)
    ts_t = strip_padding(_field(fields, 5))
    species = species_number(_field(fields, 2))
    lat = coordinate(_field(fields, 3))
    lng = coordinate(_field(fields, 4))
    ts_ok = F.coalesce(ts_t.rlike(TIME_PATTERN), F.lit(False)) & \
        F.try_to_timestamp(ts_t, F.lit(TIME_TEXT_FORMAT)).isNotNull()
    ts = F.when(ts_ok, F.to_timestamp_ntz(ts_t, F.lit(TIME_TEXT_FORMAT)))
    reason = (F.when(nf < 6, F.lit("too_few_fields"))
              .when(species.isNull(), F.lit("bad_species"))
              .when(lat.isNull(), F.lit("bad_lat"))
              .when(lng.isNull(), F.lit("bad_lng"))
              .when(ts.isNull(), F.lit("bad_ts")))
    return (lines.filter(~is_blank(F.col("line")))
            .select("file_name", "line_no", "line",
                    reason.alias("reason"),
                    _field(fields, 0).alias("encounter_id"),
                    _field(fields, 1).alias("spawnpoint_id"),
                    species.alias("species_id"),
                    lat.alias("lat"),
                    lng.alias("lng"),
                    ts.alias("ts"),
                    F.when(nf >= 7, clean_measure(_field(fields, 6))).alias("rainfall"),
                    F.when(nf >= 8, clean_measure(_field(fields, 7))).alias("temp_f")))


def accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def line_counts(lines: DataFrame) -> DataFrame:
    """Raw lines per file, and how many of them are blank."""
    return (lines.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(is_blank(F.col("line"))).alias("n_blank")))


def read_sighting_text(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read raw sighting text files into (file_name, line_no, line).

    Line numbers are 1-based within each file.  Several tasks share a large file: a
    line's number is its position in its block plus the lines of the blocks before.
    The lines are checkpointed first, so that all steps see the same blocks.  A final
    newline ends the last line rather than starting an empty one.
    """
    lines = (spark.read.option("lineSep", "\n").text(paths)
             .select(F.input_file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
             .checkpoint())
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1)
                      .alias("shift")))
    return (lines.join(checked_broadcast(blocks), ["file_name", "block"])
            .select("file_name", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line"))


def read_sightings(spark: SparkSession, paths: list[str] | str, on_error: str = "quarantine") -> DataFrame:
    """Read sighting text files into typed sightings with file name and line number.

    ``on_error="quarantine"`` leaves malformed lines out (``classify_lines`` and
    ``rejected_lines`` give them with reasons); ``on_error="fail"`` raises on the
    first malformed line instead.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    classified = classify_lines(read_sighting_text(spark, paths))
    if on_error == "fail":
        bad = rejected_lines(classified).limit(1).collect()
        if bad:
            row = bad[0]
            raise ValueError(f"{row.file_name}:{row.line_no}: {row.reason}")
    return accepted_lines(classified)
