"""Near duplicates, exact copies and recurring lines against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from corpus_fixtures import make_docs, words
from llm.components import connected_components
from llm.exact_copies import EXACT_COPIES_SQL, copy_groups, directory, exact_copies
from llm.line_templates import merged_lines, without_recurring_lines
from llm.shingle_join import common_shingles, near_duplicates, representatives, shingle_sets, similar_sets, split_members
from spotcast.session import work_dir


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    sets = [(i, shingles(t)) for i, t in rows]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets}


def edited(text, rng, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10 ** 6)}"
    return " ".join(words)


def corpus(words):
    rng, texts = random.Random(4), [None, "", " \t\n", "one", "One", "two words", "a b c d e", "a b c d f", "x" * 100_000]
    passage = words(60)
    for _ in range(12):
        original = words(rng.choice([6, 30, 150]))
        texts += [original, original.upper(), *(edited(original, rng, e) for e in (1, 2, 4, 8))]
        texts.append(passage + " " + words(rng.choice([10, 40])))
    star = words(120)
    texts += [edited(star, rng, rng.choice([1, 2, 3])) for _ in range(60)]
    return list(enumerate(texts, 100))


def test_components_equal_brute_force(spark, words):
    rows = corpus(words)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("set_id", F.lit("clash"))
    expected = brute_components(rows)
    for options in ({}, {"group_limit": 7, "shingles_per_part": 500}, {"common_sets": 8}):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, **options).collect()}
        assert found == expected


def test_all_links_between_different_sets_are_returned(spark, words):
    rows = corpus(words)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sets = {frozenset(shingles(t)) for _, t in rows} - {frozenset()}
    linked = {frozenset((a, b)) for a in sets for b in sets if a != b and 100 * len(a & b) >= 80 * len(a | b)}
    texts = dict(rows)
    names = {r.set_id: frozenset(shingles(texts[r.doc_id])) for r in shingle_sets(docs).collect()}
    for options in ({}, {"group_limit": 7, "common_sets": 8}):
        found = [frozenset((names[r.a], names[r.b])) for r in similar_sets(docs, **options).collect()]
        assert len(found) == len(linked) and set(found) == linked
    assert similar_sets(docs.limit(0)).count() == 0


def test_common_shingles_are_those_of_many_texts(spark, words):
    notice = "all rights reserved by us"
    docs = spark.createDataFrame([(f"{words(20)} {notice}",) for _ in range(50)] + [(words(20),)] * 50, "text string")
    assert len(common_shingles(docs, sets=100, shingles=1900, width=5, common_sets=40)) == 1
    assert len(common_shingles(docs, sets=100, shingles=1900, width=5, common_sets=101)) == 0


def test_unlinked_members_of_a_large_group_are_searched_in_portions(spark):
    rng, rows = random.Random(5), []
    for i in range(1, 1001):
        shingles = np.array(sorted(rng.sample(range(1000), 20)), np.uint64).tobytes()
        rows.append((7, i, 20, bytearray(shingles), 10, i % 10))
    placed = spark.createDataFrame(
        rows, "grp bigint, set_id bigint, size bigint, shingles binary, blocks int, block int")
    roots = spark.createDataFrame([(1, 1), (2, 1)], "node bigint, root bigint")
    asked = split_members(placed, roots, percent=80, group_limit=100)
    assert max(r["count"] for r in asked.groupBy("grp", "block", "portion").count().collect()) <= 250
    met = asked.filter("asks").select("set_id", "block").distinct().groupBy("set_id").count().collect()
    assert len(met) == 998 and {r["count"] for r in met} == {9}


def test_representatives_keep_one_of_each_group(make_docs, words):
    text = words(50)
    docs = make_docs([text, text + " more", words(50), None, None])
    kept = representatives(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_connected_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 400), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.root for r in connected_components(spark, chain, work_dir(spark, "chain")).collect()}
    assert {k: v for k, v in found.items() if k != v} == {**{i: 1 for i in range(2, 201)}, 500: 400}


def test_copies_equal_sql(spark, odd_dir):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{odd_dir}/documents.parquet')")
    assert sorted(map(tuple, exact_copies(spark, odd_dir).collect())) == sorted(con.execute(EXACT_COPIES_SQL).fetchall())


def test_copies_with_colliding_keys(spark):
    rows = [(1, "a"), (2, "A"), (3, "a"), (4, None), (5, ""), (6, "b"), (7, "a "), (8, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("key", F.lit("clash"))
    colliding = lambda t: F.length(t) % 2 + F.lit(0).cast("bigint")
    found = copy_groups(docs, key=colliding, bucket_bytes=2).collect()  # so that each key has many pages
    assert sorted(found) == sorted(copy_groups(docs, key=colliding).collect())
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert {tuple(r) for r in found} == {(i, max(g), len(g), i == max(g), digest(t)) for t, g in groups.items() for i in g}
    assert copy_groups(docs.limit(0)).count() == 0


def test_directory_splits_only_overfull_buckets():
    assert directory({0: 5, 1: 5, 2: 1, 3: 1}, 2, 6) == [(0, 0), (1, 1), (2, 2), (3, 2)]


def test_recurring_lines_go_and_copies_stay(make_docs, words):
    own = [words(12) for _ in range(40)]
    copied = "\n".join(words(15) for _ in range(4))
    notice = "Printed by order of the town on day {} of the year"
    texts = [f"{own[2 * i]}\n{notice.format(i)}\n{own[2 * i + 1]}" for i in range(20)] + [copied] * 10 + [None, "", "ok"]
    result = without_recurring_lines(make_docs(texts)).orderBy("doc_id").collect()
    assert [r.text for r in result] == [f"{own[2 * i]}\n{own[2 * i + 1]}" for i in range(20)] + [copied] * 10 + [None, "", "ok"]
    assert [r.n_dropped for r in result] == [1] * 20 + [0] * 13
    assert without_recurring_lines(make_docs([])).count() == 0


def test_footers_of_two_lines_go_from_short_documents(make_docs, words):
    footers = [f"{words(12)}\n{words(12)}" for _ in range(8)]
    own = [words(12) for _ in range(160)]
    docs = make_docs([f"{line}\n{footers[i % 8]}" for i, line in enumerate(own)])
    assert [r.text for r in without_recurring_lines(docs).orderBy("doc_id").collect()] == own


def test_lines_of_edited_copies_stay(make_docs, words):
    rng, texts = random.Random(8), []
    for _ in range(6):
        original = [words(15) for _ in range(30)]
        texts += ["\n".join(edited(line, rng, rng.random() < 0.6) for line in original) for _ in range(12)]
    assert [r.text for r in without_recurring_lines(make_docs(texts)).orderBy("doc_id").collect()] == texts


def test_short_lines_and_lines_without_spaces_go_when_they_recur(make_docs, words):
    own = [words(12) for _ in range(60)]
    footers = ["Read more", "版权所有未经许可不得转载违者必究", "x", ""]
    docs = make_docs([f"{line}\n{footers[i % 4]}" for i, line in enumerate(own)]).withColumn("_lines", F.lit("clash"))
    got = without_recurring_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in got] == [f"{line}\n" if i % 4 == 3 else line for i, line in enumerate(own)]
    assert got[0].asDict()["_lines"] == "clash"


def test_long_passages_go_when_two_documents_share_them(make_docs, words):
    passage, shorter = words(55), words(20)
    texts = ["\n".join([words(15), line, words(15), words(15)]) for line in (passage, passage, shorter, shorter)]
    got = [r.text.split("\n") for r in without_recurring_lines(make_docs(texts)).orderBy("doc_id").collect()]
    assert [len(lines) for lines in got] == [3, 3, 4, 4] and passage not in got[0]


def test_footers_go_from_pages_that_have_copies(make_docs, words):
    rng, footer, texts = random.Random(3), words(12), []
    for _ in range(20):
        page = [words(15) for _ in range(12)]
        texts += ["\n".join([*(edited(line, rng, i == rng.randrange(12)) for i, line in enumerate(page)), footer]) for _ in range(6)]
    got = without_recurring_lines(make_docs(texts)).orderBy("doc_id").collect()
    assert [r.text + "\n" + footer for r in got] == texts


def test_places_where_lines_differ_become_variable(make_docs, words):
    lines = np.array([[1, 2, 3, 4, 5, 6, 7, 8, 9, 10]] * 5 + [[1, 2, 3, 40, 50, 60, 70, 80, 9, 10]], np.uint32)
    lines[1, 9], lines[2, 4], lines[3, 6], lines[4, 3:6] = 11, 12, 13, 14
    assert merged_lines(lines).tolist() == [0, 0, 0, 0, 4, 5]
    town = ["Ashford", "Bexley", "Corby", "Derby", "Ely", "Frome"]
    notice = "Printed by order of the mayor of {} on the first day of the month in the {} year"
    own = [words(12) for _ in town]
    docs = make_docs([f"{line}\n{notice.format(t, t[::-1])}" for line, t in zip(own, town)])
    assert [r.text for r in without_recurring_lines(docs).orderBy("doc_id").collect()] == own


def test_lines_join_the_same_templates_however_many_others_there_are():
    rng = np.random.default_rng(5)
    few = np.repeat(rng.integers(0, 40, (30, 10)), 20, 0)
    few[np.arange(600), rng.integers(0, 10, 600)] = rng.integers(0, 40, 600)
    needed, templates, expected = 6, {}, []
    for i, line in enumerate(few):
        agree = {began: fixed & (few[began] == line) for began, fixed in templates.items()}
        best = max(agree, key=lambda began: (agree[began].sum(), -began), default=i)
        best = best if agree and agree[best].sum() >= needed else i
        templates[best] = agree[best] if best != i else np.ones(10, bool)
        expected.append(best)
    many = np.concatenate([few, rng.integers(100, 60_000, (20_000, 10))]).astype(np.uint16)
    assert merged_lines(few.astype(np.uint16)).tolist() == expected
    assert merged_lines(many)[:600].tolist() == expected


def test_a_template_is_found_among_thousands_of_lines_with_its_leading_words(spark):
    # Made up: notices that differ in their fourth word, among lines that only begin like them.
    rng = random.Random(3)

    def made_up(n):
        return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))

    texts = ["\n".join([f"please note that {made_up(1)} offices close early on public holidays this year", *[made_up(15) for _ in range(6)]])
             for _ in range(12)]
    texts += ["\n".join(f"please note that {made_up(9)}" for _ in range(150)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    dropped = {r.doc_id: r.n_dropped for r in without_recurring_lines(docs).collect()}
    assert dropped == {i: int(i < 12) for i in range(32)}
