"""Repetitions against a version that tries every period. All texts are made
up for the tests."""

import random

from gridiron.llm import periodic


def _every_period(words, least_words=6, least_repeats=4):
    found = {}
    for q in range(1, len(words)):
        start = 0
        while start + q < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            length = stop - start + q
            if stop > start and length >= max(least_words, least_repeats * q):
                found.setdefault((start, length), q)
            start = stop + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period():
    draw, total = random.Random(1), 0
    for k in range(1500):
        kinds = [b"%d" % i for i in range(draw.choice([1, 2, 3, 5]))]
        words = draw.choices(kinds, k=draw.randint(0, 60))
        if k % 3 == 0:
            words[9:9] = (draw.choices(kinds, k=draw.randint(1, 7)) * 9)[:draw.randint(5, 50)]
        for limits in [(6, 4), (5, 2), (200, 2)]:
            expected = _every_period(words, *limits)
            assert periodic.runs(words, *limits) == expected
            total += len(expected)
    assert total > 1000


def test_runs_with_very_long_periods():
    draw = random.Random(2)
    unit = [b"%d" % draw.randrange(900) for _ in range(500)]
    assert periodic.runs([b"x", *unit * 5, b"y"], least_words=300) == [(1, 2500, 500)]


def test_collapsed_texts(spark):
    loop = "go on and " * 6
    texts = [None, "", " \n ", "no loop here", "Well\n" + loop + "stop", "Well\n" + loop + "stop", "é " * 50_000,
             "one word " * 2]
    docs = spark.createDataFrame([(i, t, "r", "c") for i, t in enumerate(texts)],
                                 "doc_id int, text string, runs string, collapsed string")
    rows = periodic.with_runs(docs, docs.columns).orderBy("doc_id").collect()
    assert [r.collapsed for r in rows] == ["", "", "", "no loop here", "Well go on and stop", "Well go on and stop",
                                           "é", "one word one word"]
    assert [[tuple(run) for run in r.runs] for r in rows] == [[], [], [], [], [(1, 18, 3)], [(1, 18, 3)],
                                                              [(0, 50_000, 1)], []]
    assert [r.text for r in rows] == texts
    short = periodic.summary(periodic.with_runs(docs, ["doc_id"])).orderBy("doc_id").collect()
    assert (short[4].n_runs, short[4].start, short[4].length, short[4].period, short[4].exponent_milli) == (
        1, 1, 18, 3, 6000)
    assert (short[0].n_runs, short[0].start, short[0].exponent_milli) == (0, None, None)
    assert periodic.with_runs(docs.limit(0), ["doc_id"]).count() == 0


def test_longest_run_of_equal_ones_is_the_first(spark):
    text = "a a a a a a b c c c c c c"
    row = periodic.summary(periodic.with_runs(spark.createDataFrame([(text,)], "text string"), [])).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 6, 1)
