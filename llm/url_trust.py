"""Allow or block web pages by their address: by rules, and else by what their host is linked to.

Trust starts at hosts with pages that rules allow and follows links to the hosts they
point at. Distrust starts at hosts with pages that rules block and follows links
backwards, to the hosts that point at them. Both are personalised PageRank: each step
passes on a share of what arrived, split by number of links. A host also exchanges
one link with the nearest domain above it that has pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spotcast.operators.joins import many_to_one_join, salted_join
from spotcast.session import work_dir
from spotcast.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# Verdicts and addresses, each the end of a host and the start of a path.
RULES = ((ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"), (ALLOW, "com/fr/"), (BLOCK, "com/de/"))
# Share of a host's score that goes on over its links, and the number of steps; 0.5 ** 12 is left then.
PASSED_ON, STEPS = 0.5, 12
# A host is blocked if distrust makes up this share of its score, counting one page's worth of doubt.
BLOCKED_SHARE = 0.75
# Longest name that the domain name system allows; longer ones have no parent domains here.
MAX_HOST = 253
_LINKED_HOST = r"""(?i)<a\s[^<>]*?href\s*+=\s*+["']?+\s*+(?:https?:)?+//([^\s"'<>/?#]++)"""


def _lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule fits its host and all hosts below it if the path starts with the rule's.
    """
    tests = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))
        tests.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Links between different hosts of ``hosts``: ``a``, ``b`` and ``n``, how many point from a to b.

    ``pages`` has ``host`` and ``html``. Links inside a host are none.
    """
    written = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)).alias("b"))
    written = written.withColumn("b", _lower("b")).filter("a != b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    known = hosts.select(F.col("host").alias("b"))
    dots = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))
    above = (hosts.filter((F.length("host") <= MAX_HOST) & (dots > 0))
             .select(F.col("host").alias("a"), F.explode(F.sequence(F.lit(1), dots)).alias("labels"))
             .withColumn("b", F.expr("substring_index(a, '.', -labels)"))
             .join(known, "b").groupBy("a").agg(F.max_by("b", "labels").alias("b")))
    both_ways = above.select("a", "b").unionByName(above.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (written.join(known, "b").select("a", "b", "n").unionByName(both_ways.withColumn("n", F.lit(1).cast("bigint")))
            .groupBy("a", "b").agg(F.sum("n").alias("n")))


def spread_trust(seeds: DataFrame, links: DataFrame, work: str, passed_on: float = PASSED_ON, steps: int = STEPS) -> DataFrame:
    """``trust`` and ``distrust`` of every host that any of it reaches.

    ``seeds`` has ``host`` and what both start with there. ``links`` has ``a``, ``b`` and
    ``n``. Every step is written below ``work``, so a lost executor costs one step.
    """
    spark = seeds.sparkSession
    ways = links.select(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to"), "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("b").alias("host"), F.col("a").alias("to"), "n"))
    whole = ways.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    (many_to_one_join(ways, whole, ["kind", "host"]).withColumn("share", passed_on * F.col("n") / F.col("all"))
     .select("kind", "host", "to", "share").write.parquet(f"{work}/ways"))
    ways = spark.read.parquet(f"{work}/ways")
    arrived = (seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust").cast("double"),
                                                           F.lit("distrust"), F.col("distrust").cast("double"))).alias("kind", "score"))
               .filter("score > 0").select("kind", "host", "score"))
    for step in range(steps + 1):
        arrived.write.parquet(f"{work}/scores/step={step}")
        arrived = spark.read.schema("kind string, host string, score double").parquet(f"{work}/scores/step={step}")
        if arrived.isEmpty():
            break
        arrived = (ways.join(arrived, ["kind", "host"]).groupBy("kind", F.col("to").alias("host"))
                   .agg(F.sum(F.col("score") * F.col("share")).alias("score")))
    scores = spark.read.schema("kind string, host string, score double, step int").parquet(f"{work}/scores")
    part = {kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)) for kind in ("trust", "distrust")}
    return scores.groupBy("host").agg(*[total.alias(kind) for kind, total in part.items()])


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Every page's ``verdict``: its rule's, else ``block`` if its host is distrusted, else ``allow``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Returns ``page_id``, ``host``,
    ``path``, ``rule`` (null if none fits), ``verdict``, and the host's ``trust`` and
    ``distrust``, counted in pages: those that rules allow or block, and what links bring.

    A url that is null or has no ``://`` has an empty host and path; no rule fits, nothing
    is known of it, and it is allowed. Pages without html have no links. Repeated pages
    count each time and each get a row; other columns are ignored.
    """
    spark = pages.sparkSession
    work = work_dir(spark, "url_trust")
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    judged = (placed.drop("html").withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
              .select("page_id", "host", "path", "fits.rule", F.col("fits.verdict").alias("ruled")))
    (judged.filter("host != ''").groupBy("host")
     .agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("ruled") == ALLOW).alias("trust"),
          F.count_if(F.col("ruled") == BLOCK).alias("distrust")).write.parquet(f"{work}/hosts"))
    hosts = spark.read.parquet(f"{work}/hosts")
    spread_trust(hosts, host_links(placed.filter("host != ''"), hosts), work).write.parquet(f"{work}/trust")
    counts = hosts.select("host", "pages")
    return (salted_join(judged, spark.read.parquet(f"{work}/trust"), ["host"], counts, "pages")
            .fillna(0.0, ["trust", "distrust"])
            .withColumn("doubtful", F.col("distrust") >= BLOCKED_SHARE * (F.col("trust") + F.col("distrust") + 1))
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("doubtful"), BLOCK).otherwise(ALLOW)).alias("verdict"), "trust", "distrust"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page of the pages table, allowed or blocked."""
    return judge_pages(read_table(spark, base_dir, "pages"))
