"""Readers of the raw species and rarity files, given as numbered lines.

Both drop one leading byte-order mark and one final carriage return from a line and
skip lines made only of characters up to U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from spotcast.functions.species import UNKNOWN_ID
from spotcast.functions.text import is_blank, is_integer_text, strip_padding

SPECIES_ATTRIBUTES = ["stage", "height", "weight", "base_exp", "sort_order", "is_default"]


def _bodies(lines: DataFrame) -> DataFrame:
    body = F.regexp_replace(F.regexp_replace("line", r"\A\uFEFF", ""), r"\r\z", "")
    return lines.select("line_no", "line", body.alias("body")).filter(~is_blank(F.col("body")))


def _integer(text: Column, kind: str) -> Column:
    return F.when(is_integer_text(text), text.try_cast(kind))


def classify_species_lines(lines: DataFrame) -> DataFrame:
    """Every species line with its fields and a ``reason``, null for good lines."""
    fields = F.split(F.regexp_replace("body", r",+\z", ""), ",", -1)
    species = _integer(F.get(fields, 0), "int")
    return _bodies(lines).select(
        "line_no", "line",
        F.when(F.size(fields) < 2, F.lit("too_few_fields")).when(species.isNull(), F.lit("bad_species")).alias("reason"),
        species.alias("species_id"), F.get(fields, 1).alias("name"),
        *[_integer(strip_padding(F.get(fields, i)), "int").alias(c) for i, c in enumerate(SPECIES_ATTRIBUTES, 2)])


def read_species_lines(lines: DataFrame) -> DataFrame:
    """The species table: for each id its good line with the highest number."""
    columns = ["name", *SPECIES_ATTRIBUTES]
    return (classify_species_lines(lines).filter("reason IS NULL").groupBy("species_id")
            .agg(F.max_by(F.struct(*columns), "line_no").alias("_s")).select("species_id", "_s.*"))


def read_rarity_lines(lines: DataFrame, species_lines: DataFrame) -> DataFrame:
    """The rarity list in file order, each name with the species id of the last line that has exactly this name.

    The list names each species once or a few times, so numbering it in one task is fine.
    """
    named = (classify_species_lines(species_lines).filter("reason IS NULL")
             .groupBy("name").agg(F.max_by("species_id", "line_no").alias("species_id")))
    fields = F.split("body", ",", -1)
    entries = _bodies(lines).select(
        F.row_number().over(Window.orderBy("line_no")).alias("rarity_pos"), F.get(fields, 0).alias("name"),
        _integer(strip_padding(F.get(fields, 1)), "bigint").alias("n"))
    return (entries.join(named, "name", "left")
            .select("rarity_pos", "name", "n", F.coalesce("species_id", F.lit(UNKNOWN_ID)).alias("species_id")))
