"""Recurring lines of different documents, found through a tree of line templates.

A line goes down a tree: by its number of words, then by its leading words, as many in
a large table as in a small one. Words with a digit count as variable from
the start. In a leaf, each line joins the template it agrees with in most places, and
the places where they differ become variable. A template that recurs in documents that
are otherwise different is boilerplate, and its lines are dropped. The longer a line,
the fewer documents it takes.

Copies of one document share their lines too, edited or not, and those are not
boilerplate.  So a template's texts are not counted one by one: a text of which
nearly every line resembles lines of ``n`` texts, itself included, counts ``1 / n``,
and a group of copies counts about one together.  Lines resemble each other if they
share runs of words, so an edited line still does.  A text with enough lines of its
own counts in full, however much boilerplate stands beside them.  Only texts that share
a template with enough others are compared in this way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from llm.text_arrays import distinct_per_text, mix, shingle_hashes, small_batches, word_hashes
from spotcast.operators.joins import checked_broadcast
from spotcast.session import work_dir
from spotcast.sources.tables import read_table

# Different documents in which a line must come, by its words; 8 bytes count as a word too,
# for scripts without spaces.
NEEDED_DOCUMENTS = ((50, 2), (25, 3), (3, 5), (0, 10))
BYTES_PER_WORD = 8
LEADING_WORDS = 3
# A line joins a template that it agrees with in so many places and in this share of all.
LEAST_FIXED_WORDS, LEAST_FIXED_SHARE = 6, 0.6
# Lines of several leaves that one task matches.
TASK_LINES = 50_000
# Numbers of dropped lines that are sent to all tasks at most; more are joined by shuffling texts.
SHIPPED_LINES = 2_000_000
# Runs of words that stand for a line, and words in each.
PIECES_PER_LINE = 8
WORDS_PER_PIECE = 5
# A text has lines of its own if more than one in so many resembles no other text's.
LINES_PER_OWN_LINE = 5
_WITH_DIGIT = r"[^ \t\v\f\r]*[0-9][^ \t\v\f\r]*"


def _needed(size: Column) -> Column:
    """Different documents in which a line of ``size`` words must come."""
    out = F.lit(NEEDED_DOCUMENTS[-1][1])
    for words, documents in reversed(NEEDED_DOCUMENTS[:-1]):
        out = F.when(size >= words, documents).otherwise(out)
    return out


def _sum_per_line(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[limits[1:]] - sums[limits[:-1]]


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that has words: its place, size, ``line`` (a hash of all words), ``leaf`` and ``words``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            split = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
            text, lines = pc.list_parent_indices(split).to_numpy(), split.flatten()
            words, limits = word_hashes(pc.replace_substring_regex(lines, _WITH_DIGIT, "0"))
            counts = np.diff(limits)
            place = (np.arange(len(words)) - np.repeat(limits[:-1], counts)).astype(np.uint64)
            placed = mix(words + place * np.uint64(0x9E3779B97F4A7C15))
            whole = mix(_sum_per_line(placed, limits) + counts.astype(np.uint64))
            leaf = mix(_sum_per_line(np.where(place < LEADING_WORDS, placed, 0).astype(np.uint64), limits) + counts.astype(np.uint64))
            firsts = np.searchsorted(text, np.arange(len(batch)))
            number = np.arange(len(text)) - firsts[text]
            size = np.maximum(counts, pc.binary_length(lines).to_numpy(zero_copy_only=False) // BYTES_PER_WORD)
            coded = pa.Array.from_buffers(pa.large_binary(), len(lines), [
                None, pa.py_buffer((limits * 2).astype(np.int64)), pa.py_buffer(words.astype(np.uint16))])
            owner = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(owner), batch["text_hash"].take(owner), pa.array(number.astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(whole.view(np.int64)), pa.array(leaf.view(np.int64)), coded.cast(pa.binary())],
                names=["doc_id", "text_hash", "line_no", "size", "line", "leaf", "words"]).filter(pa.array(counts > 0))

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        parse, "doc_id bigint, text_hash bigint, line_no int, size int, line bigint, leaf bigint, words binary")


def merged_lines(words: np.ndarray) -> np.ndarray:
    """For every row of a leaf, the row whose template it joined; its own if it began one.

    Rows are lines of one length, a number per word. Place by place, a template keeps
    what all its lines agree on. Agreeing in ``needed`` places means agreeing in one of any
    ``length - needed + 1``, so a line is compared only with the templates that began with
    one of its rarest words there.
    """
    needed = max(LEAST_FIXED_WORDS, int(np.ceil(LEAST_FIXED_SHARE * words.shape[1])))
    placed = words.astype(np.int64) * words.shape[1] + np.arange(words.shape[1])
    _, placed, held = np.unique(placed, return_inverse=True, return_counts=True)
    placed = placed.reshape(words.shape)
    rarest = np.argsort(held[placed], axis=1, kind="stable")[:, :max(0, words.shape[1] - needed + 1)]
    # Templates are known by the row that began them.
    fixed, out = np.ones(words.shape, bool), np.arange(len(words))
    began_with: dict[int, list[int]] = defaultdict(list)
    for i, looked_up in enumerate(np.take_along_axis(placed, rarest, 1).tolist()):
        near = sorted(set().union(*[began_with.get(word, ()) for word in looked_up]))
        if near:
            agree = (words[near] == words[i]) & fixed[near]
            places = agree.sum(1)
            best = int(places.argmax())
            if places[best] >= needed:
                out[i] = near[best]
                fixed[near[best]] = agree[best]
                continue
        for word in placed[i][held[placed[i]] > 1].tolist():
            began_with[word].append(i)
    return out


def line_templates(lines: DataFrame, work: str) -> DataFrame:
    """Lines that joined the template of another ``line``: ``line`` and ``template``.

    Every other line is its own template. Only leaves are matched that hold different
    lines of different texts, and enough of them for a template to recur.
    """
    spark = lines.sparkSession
    (lines.filter(F.length("words") >= 2 * LEAST_FIXED_WORDS).groupBy("leaf")
     .agg(F.min("line").alias("a"), F.max("line").alias("b"), F.min("text_hash").alias("c"), F.max("text_hash").alias("d"),
          F.count(F.lit(1)).alias("n"), _needed(F.max("size")).alias("needed"))
     .filter("a != b AND c != d AND n >= needed").select("leaf").write.parquet(f"{work}/met"))
    met = checked_broadcast(spark.read.parquet(f"{work}/met"))
    (lines.select("leaf", "line", "words").join(met, "leaf", "left_semi").groupBy("leaf", "line").agg(F.min("words").alias("words"), F.count(F.lit(1)).alias("n"))
     .write.parquet(f"{work}/leaves"))
    found = spark.read.parquet(f"{work}/leaves")
    tasks = found.count() // TASK_LINES + 1

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by([("node", "ascending"), ("n", "descending"), ("line", "ascending")])
        node, line = table["node"].to_numpy(), table["line"].to_numpy()
        words = [np.frombuffer(w, np.uint16) for w in table["words"].to_pylist()]
        template = line.copy()
        borders = np.flatnonzero(np.r_[True, node[1:] != node[:-1], True])
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if b - a > 1:
                template[a:b] = line[a:b][merged_lines(np.stack(words[a:b]))]
        joined = template != line
        return pa.table({"line": line[joined], "template": template[joined]})

    return (found.withColumn("node", F.xxhash64("leaf", F.length("words")))
            .withColumn("task", F.pmod("node", F.lit(tasks)))
            .select("task", "node", "line", "n", "words").groupBy("task").applyInArrow(match, "line bigint, template bigint"))


def _line_pieces(docs: DataFrame) -> DataFrame:
    """Per row its ``text_hash``, its different lines (``n_lines``) and a few runs of words of each (``pieces``)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            split = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
            text = pc.list_parent_indices(split).to_numpy()
            pieces, limits = distinct_per_text(*shingle_hashes(*word_hashes(split.flatten()), WORDS_PER_PIECE))
            sizes = np.diff(limits)
            line = np.repeat(np.arange(len(sizes)), sizes)
            least = np.arange(len(pieces)) - limits[line] < PIECES_PER_LINE
            pieces, line = pieces[least], line[least]
            # What a text repeats counts where it comes first.
            order = np.lexsort((line, pieces, text[line]))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(pieces[order]) != 0) | (np.diff(text[line[order]]) != 0)
            kept = np.sort(order[new])
            pieces, line = pieces[kept], line[kept]
            sizes = np.bincount(line, minlength=len(sizes))
            ends = np.searchsorted(text[line], np.arange(len(batch) + 1)).astype(np.int32)
            rows = pa.StructArray.from_arrays(
                [pa.array(line.astype(np.int32)), pa.array(sizes[line].astype(np.int32)), pa.array(pieces.view(np.int64))],
                names=["line", "size", "piece"])
            n_lines = np.bincount(text[sizes > 0], minlength=len(batch)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["text_hash"], pa.array(n_lines), pa.ListArray.from_arrays(pa.array(ends), rows)],
                names=["text_hash", "n_lines", "pieces"])

    return docs.select(F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketch, "text_hash bigint, n_lines int, pieces array<struct<line: int, size: int, piece: bigint>>")


def _once(sketches: DataFrame) -> DataFrame:
    """One sketch of every text. Only those of repeated texts move between tasks."""
    repeated = checked_broadcast(sketches.groupBy("text_hash").count().filter("count > 1").select("text_hash"))
    return sketches.join(repeated, "text_hash", "left_anti").unionByName(
        sketches.join(repeated, "text_hash", "left_semi").dropDuplicates(["text_hash"]))


def copied_texts(sketches: DataFrame) -> DataFrame:
    """Texts without enough lines of their own, and how many texts have lines like theirs (``alike``)."""
    # One number for a text's lines (29 bits), the line (30) and its pieces (4) keeps what is shuffled small.
    place = F.expr("shiftleft(bigint(n_lines), 34) + shiftleft(bigint(line), 4) + size")
    pieces = sketches.select("text_hash", "n_lines", F.inline("pieces")).select("text_hash", "piece", place.alias("place"))
    shared = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").withColumn("n", F.least("n", F.lit(2 ** 31 - 1)).cast("int"))
    # A few common phrases do not make lines alike, so a third of a line's pieces must be shared.
    lines = (pieces.join(shared, "piece").groupBy("text_hash", "place")
             .agg(F.sort_array(F.collect_list("n"), asc=False).alias("found"))
             .select("text_hash", F.expr("int(shiftright(place, 34))").alias("n_lines"),
                     F.get("found", F.expr("int((place & 15) div 3)")).alias("n")).filter("n IS NOT NULL"))
    own = F.col("n_lines") - F.size("found")
    return (lines.groupBy("text_hash", "n_lines").agg(F.sort_array(F.collect_list("n")).alias("found"))
            .withColumn("at", F.expr(f"n_lines div {LINES_PER_OWN_LINE}").cast("int") - own).filter("at >= 0")
            .select("text_hash", F.get("found", F.col("at")).alias("alike")))


def shared_templates(rows: DataFrame) -> DataFrame:
    """Texts of the templates that come in enough texts to recur: ``template``, ``needed`` and ``text_hash``.

    ``rows`` has ``template``, ``text_hash`` and ``size``, a row per line.
    """
    # Most templates come once; they go before anything is counted exactly.
    several = (rows.groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.min("text_hash").alias("a"), F.max("text_hash").alias("b"),
                                            _needed(F.min("size")).alias("needed"))
               .filter((F.col("n") >= F.col("needed")) & (F.col("a") != F.col("b"))).select("template", "needed"))
    return rows.select("template", "text_hash").join(several, "template").distinct()


def recurring_templates(texts: DataFrame, copied: DataFrame) -> DataFrame:
    """Templates of ``texts`` that recur in different documents, with their numbers of different documents and of texts."""
    alike = F.coalesce("alike", F.lit(1))
    # A line of one group of copies is kept: most of its texts have lines like theirs in much of the group.
    return (texts.join(copied, "text_hash", "left").groupBy("template", "needed")
            .agg(F.sum(1 / alike).alias("contexts"), F.count(F.lit(1)).alias("texts"), F.percentile_approx(alike, 0.5).alias("usual"))
            .filter((F.round("contexts", 6) >= F.col("needed")) & (0.8 * F.col("needed") * F.col("usual") <= F.col("texts"))))


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines of recurring templates taken out of ``text``, and ``n_dropped`` added.

    Every row stays, even if no line does.  Null texts stay null and empty texts
    empty.  Rows that repeat a document count once and lose the same lines.  A column
    that is already called ``n_dropped`` is replaced; any other names may occur.
    """
    spark = docs.sparkSession
    work = work_dir(spark, "line_templates")
    _lines(docs).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    line_templates(lines, work).write.parquet(f"{work}/templates")
    rows = (lines.select("doc_id", "text_hash", "line_no", "size", "line").join(spark.read.parquet(f"{work}/templates"), "line", "left")
            .withColumn("template", F.coalesce("template", "line")))
    shared_templates(rows).write.parquet(f"{work}/shared")
    texts = spark.read.parquet(f"{work}/shared")
    enough = texts.groupBy("template", "needed").agg(F.count(F.lit(1)).alias("n")).filter("n >= needed").select("template")
    # All copies that share such a template hold it, so only its texts need be compared with each other.
    texts.join(enough, "template", "left_semi").select("text_hash").distinct().write.parquet(f"{work}/compared")
    compared = checked_broadcast(spark.read.parquet(f"{work}/compared"))
    _line_pieces(docs).join(compared, "text_hash", "left_semi").write.parquet(f"{work}/pieces")
    copied = copied_texts(_once(spark.read.parquet(f"{work}/pieces")))
    recurring = recurring_templates(texts, copied).select("template")
    (rows.join(recurring, "template", "left_semi").groupBy("doc_id", "text_hash")
     .agg(F.collect_set("line_no").alias("lines")).write.parquet(f"{work}/dropped"))
    dropped = spark.read.parquet(f"{work}/dropped")
    if (dropped.agg(F.sum(F.size("lines"))).first()[0] or 0) <= SHIPPED_LINES:
        dropped = checked_broadcast(dropped)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, counts = batch["text"].to_pylist(), []
            for i, gone in enumerate(batch["n_dropped"].to_pylist()):
                counts.append(len(gone or ()))
                if gone:
                    gone = set(gone)
                    texts[i] = "\n".join(line for no, line in enumerate(texts[i].split("\n")) if no not in gone)
            columns = {**dict(zip(batch.schema.names, batch.columns)), "text": pa.array(texts, pa.string()), "n_dropped": pa.array(counts, pa.int32())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    columns = [docs[c] for c in docs.columns if c != "n_dropped"]
    joined = docs.join(dropped, (docs["doc_id"] == dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"]), "left")
    marked = joined.select(*columns, dropped["lines"].alias("n_dropped"))
    return marked.mapInArrow(cut, marked.withColumn("n_dropped", F.size("n_dropped")).schema)


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole documents table without recurring lines: ``doc_id``, ``n_dropped`` and ``text``."""
    return without_recurring_lines(read_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_dropped", "text")
