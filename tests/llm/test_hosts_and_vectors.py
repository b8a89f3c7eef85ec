"""Page verdicts, hard negatives and whitening, against brute force on rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import hard_negatives, url_trust, whitening
from llm.vectors import as_matrix, whole
from spotcast.session import work_dir

PAGES = "page_id bigint, url string, html string, host string, trust string"


def _page(no, url, *links):
    return (no, url, "".join(f'<p>x<a class="b" href="{link}">y</a>' for link in links), "clashing", "columns")


def test_rules_and_parts_of_addresses(spark):
    expected = {
        "http://Blog.Example.ORG/es/1?q": ("blog.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#x": ("example.org", "/en/17", "example.org/en/1", "block"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/fr/?://b": ("a.com", "/fr/", "com/fr/", "allow"),
        "http://a.com/FR/": ("a.com", "/FR/", None, "allow"),
        "http://a.com#/de/": ("a.com", "", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "a\nb://c.com/de/\n?": ("c.com", "/de/\n", "com/de/", "block"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, None, "c", "c") for i, u in enumerate([*expected, "http://org/"])], PAGES)
    got = url_trust.judge_pages(pages).orderBy("page_id").collect()
    assert [tuple(r[1:5]) for r in got] == [*expected.values(), expected["http://org/"]]
    assert url_trust.judge_pages(pages.limit(0)).count() == 0


def test_trust_follows_links_and_distrust_follows_them_back(spark):
    pages = [_page(i, "http://good.org/", "http://friend.net/a", "//Friend.net") for i in range(4)]
    pages += [_page(10 + i, "http://bad.com/de/", "http://friend.net") for i in range(8)]
    pages += [_page(20, "http://friend.net/"), _page(21, "http://farm.net/", "https://bad.com/de/1", "/inside"),
              _page(22, "http://deep.farm.net/"), _page(23, "http://bad.com/en/"), _page(24, "http://alone.net/", "http://unknown.net")]
    got = {r.page_id: r for r in url_trust.judge_pages(spark.createDataFrame(pages, PAGES)).collect()}
    assert {i: got[i].verdict for i in (0, 10, 20, 21, 22, 23, 24)} == {
        0: "allow", 10: "block", 20: "allow", 21: "block", 22: "allow", 23: "block", 24: "allow"}
    assert got[20].trust > 1.9 and got[20].distrust == 0 and got[24].trust == 0 and got[22].distrust > 0


def test_spread_equals_solving_for_the_scores(spark):
    rng = random.Random(2)
    hosts = [f"h{i}" for i in range(12)]
    links = {(a, b): rng.randint(1, 5) for a in hosts for b in hosts if a != b and rng.random() < 0.3}
    seeds = [(h, rng.randint(0, 3), rng.randint(0, 3)) for h in hosts]
    got = url_trust.spread_trust(
        spark.createDataFrame(seeds, "host string, trust bigint, distrust bigint"),
        spark.createDataFrame([(*k, n) for k, n in links.items()], "a string, b string, n bigint"),
        work_dir(spark, "test_spread"), steps=25).collect()
    m = np.array([[links.get((a, b), 0) for b in hosts] for a in hosts], float)
    for column, way in ((1, m), (2, m.T)):
        step = url_trust.PASSED_ON * way / np.maximum(way.sum(1, keepdims=True), 1)
        exact = np.linalg.solve(np.eye(12) - step.T, np.array([s[column] for s in seeds], float))
        assert {r.host: r[column] for r in got} == pytest.approx({h: e for h, e in zip(hosts, exact) if h in {r.host for r in got}}, abs=1e-5)


def test_link_pattern_takes_linear_time_on_odd_markup():
    pattern = re.compile(url_trust._LINKED_HOST)
    assert pattern.findall("<A  rel='x'\nHREF = 'HTTPS://A.b:8/c'><a href=//d><a href=/e><area href='//f'><a name=g>//h") == ["A.b:8", "d"]
    assert pattern.findall("<a " + "href " * 20_000) == []


VECTORS = "vec_id bigint, label int, x array<bigint>, score string"


def _vectors(rng, n, size=6):
    centres = rng.integers(-90, 90, (5, size))
    return [(int(i), int(rng.integers(0, 3)), (centres[i % 5] + rng.integers(-40, 40, size)).tolist(), "c") for i in range(n)]


def _mined(rows, divisor=5):
    """Every anchor's negatives by comparing all rows."""
    out = []
    rows = [r for r in rows if r[1] is not None and r[2] is not None and len(r[2]) == 6 and None not in r[2]]
    for a in (r for r in rows if r[0] % divisor == 0):
        scored = sorted((-int(np.dot(a[2], r[2])), r[0], r[1]) for r in rows if r[0] != a[0])
        for p, positive, _ in [s for s in scored if s[2] == a[1]][:5]:
            fits = [s for s in scored if s[2] != a[1] and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(a[0], positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHELF_VECTORS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    rows = _vectors(np.random.default_rng(1), 400)
    rows += [(1000 + i, i % 2, rows[0][2], "c") for i in range(200)]  # a group of equal vectors
    rows += [(2000, None, rows[0][2], "c"), (2005, 1, None, "c"), (2010, 1, [], "c"), (2015, 1, [1, None, 1, 1, 1, 1], "c"),
             (2020, 1, [9], "c"), (2025, 9, [50] * 6, "c"), (2030, 1, [0] * 6, "c")]
    items = spark.createDataFrame(rows, VECTORS)
    got = hard_negatives.hard_negatives(items, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == _mined(rows)
    assert hard_negatives.hard_negatives(items.limit(0), F.lit(True)).count() == 0


def test_walk_over_cells_stops_when_no_row_can_follow():
    rng = np.random.default_rng(4)
    centres = rng.integers(-900, 900, (8, 6))
    x = np.repeat(centres, 3000, 0) + rng.integers(-9, 9, (24_000, 6))
    cells, seen = hard_negatives.Cells(x), []
    bounds = [(bound, rows) for bound, rows in cells.visits(centres[0].astype(float))]
    assert sum(len(rows) for _, rows in bounds) == len(x)
    assert all((x[rows] @ centres[0] <= bound + 1e-3).all() for bound, rows in bounds)
    assert [b for b, _ in bounds] == sorted((b for b, _ in bounds), reverse=True)

    class Counted(hard_negatives.Cells):
        def visits(self, anchor):
            for bound, rows in super().visits(anchor):
                seen.append(len(rows))
                yield bound, rows
    hard_negatives._first_in_windows(Counted(x), x, np.arange(len(x)), np.ones(len(x), bool), centres[0], [(-2 ** 63, 2 ** 63 - 1)], 10)
    assert sum(seen) < len(x) / 2


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2000, (500, 12)) * np.arange(1, 13) + 100_000
    rows = [(i, v, "c") for i, v in enumerate(x.tolist())]
    odd = [(900, None, "c"), (901, [], "c"), (902, [None] * 12, "c"), (903, [1], "c")]
    schema = "vec_id bigint, x array<bigint>, n string"
    got = whitening.whiten(spark.createDataFrame(rows + odd, schema)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(500) for c in range(1, 9)]
    off = 500 * x - x.sum(0)
    assert [r.deviation for r in got[::8]] == (off ** 2).sum(1).tolist() and {r.n for r in got} == {500}
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (off / 500) @ directions[:, :-9:-1] / np.sqrt(values[:-9:-1])
    assert np.abs([r.whitened for r in got]).reshape(-1, 8) == pytest.approx(np.abs(white), abs=1e-9)
    assert [r.explained for r in got[:8]] == pytest.approx(values[:-9:-1] / values.sum()) and got[0].identity_error < 1e-9
    same = spark.createDataFrame([(i, [5, 5], "c") for i in range(4)] + odd, schema)
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 3, 2, 1, 1, 1, 1, 0.5, 0.1, 0], [1] * 12, [4, 1e-3] + [0] * 10, [7] + [1e-6] * 11])
def test_components_of_repeated_and_missing_eigenvalues(spectrum):
    q, _ = np.linalg.qr(np.random.default_rng(8).standard_normal((12, 12)))
    v = (q * np.array(spectrum, float)) @ q.T
    values, vectors = whitening.leading_components((v + v.T) / 2, 8)
    expected = [e for e in spectrum[:8] if e > 0]
    assert values == pytest.approx(expected, abs=1e-12) and v @ vectors == pytest.approx(vectors * values, abs=1e-10)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(expected)), abs=1e-10)
    assert whitening.values_above(whitening.tridiagonal(v), 0.7) == sum(e > 0.7 for e in spectrum)


def test_vectors_with_missing_components_are_not_whole(spark):
    rows = [([1.0, 2.0],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([],), (None,)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert as_matrix(table.filter(whole(F.col("v"))).toArrow()["v"]).tolist() == [[1.0, 2.0]]
