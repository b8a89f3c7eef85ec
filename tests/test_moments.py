"""Last event before a row and spans alive at once, against brute force on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from spotcast.operators.moments import last_before, most_at_once

START = datetime(2016, 8, 1)


def test_last_scan_equals_brute_force(spark):
    rng = random.Random(1)
    keys = ["a", "A", "a ", "", None]
    rows = [(i, rng.choice(keys), START + timedelta(minutes=rng.randrange(8000))) for i in range(600)]
    rows += rows[:50]
    events = [(rng.choice(keys[:4]), START + timedelta(minutes=rng.randrange(1000, 7000, 10)), rng.choice(["x", "é", "Z", "10", "9"]))
              for _ in range(120)]
    events += events[:20] + [("only here", START, "x"), (None, START, "x")]
    got = last_before(spark.createDataFrame(rows, "id int, place string, ts timestamp_ntz"),
                      spark.createDataFrame(events, "place string, seen timestamp_ntz, who string"), "place", "ts", "seen", "who")
    expected = []
    for no, key, ts in rows:
        earlier = [(at, who) for k, at, who in events if k == key and at < ts and key is not None]
        last = max((at for at, _ in earlier), default=None)
        expected.append((no, key, ts, last, min((who for at, who in earlier if at == last), default=None)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_most_at_once_equals_brute_force(spark):
    rng = random.Random(2)
    hour = timedelta(hours=1)
    spans = [(cell, START + hour * (first := rng.randrange(0, 24 * 12)), START + hour * (first + rng.choice([-1, 0, 1, 3, 24, 40, 90])))
             for cell in range(25) for _ in range(rng.randrange(1, 9))]
    spans += [(99, START + 23 * hour, START + 24 * hour), (98, START, START + 24 * hour), (97, START, START + 24 * 40 * hour)]
    alive = defaultdict(lambda: defaultdict(set))  # by cell and day: who is alive at which hour
    for no, (cell, start, end) in enumerate(spans):
        while start < end:
            alive[cell, start.date()][start].add(no)
            start += hour
    expected = []
    for (cell, day), hours in alive.items():
        peak = max(len(who) for who in hours.values())
        expected.append((cell, day, len(set().union(*hours.values())), peak, min(at for at, who in hours.items() if len(who) == peak)))
    got = most_at_once(spark.createDataFrame(spans, "cell int, born timestamp_ntz, gone timestamp_ntz"), ["cell"], "born", "gone")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
