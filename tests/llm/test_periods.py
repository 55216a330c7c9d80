"""Periodic runs against comparing all words that are a period apart."""

import random

import pytest

from tessera.llm.periods import MIN_WORDS, periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + period - start >= max(MIN_WORDS, 4 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_matches_plain_search(spark):
    draw = random.Random(8)
    texts = [None, "", " \t", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "é x\x0by\rz"]
    for _ in range(400):  # nested and adjoining repetitions, made up for the test
        words = []
        while len(words) < draw.choice([5, 40, 200]):
            part = [draw.choice("abc"[: draw.randrange(1, 4)]) for _ in range(draw.randrange(1, 25))]
            words += part * draw.randrange(1, 8) + words[: draw.choice([0, 0, 60])]
        texts.append(" ".join(words))
    texts += texts[8:12]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].collapsed.encode().split(b" ") == collapsed([w.decode() for w in words], runs).encode().split(b" ")
    assert periodic_runs(docs.limit(0)).count() == 0


def test_very_long_texts_and_repeated_rows(spark):
    numbers = " ".join(map(str, range(70_000)))
    rows = [(1, " ".join([numbers] * 5)), (None, "x " * 500_000), (None, "x " * 500_000)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.runs[0].length, r.runs[0].period, len(r.runs)) for r in found) == [(350_000, 70_000, 1), (500_000, 1, 1), (500_000, 1, 1)]
    assert {r.collapsed for r in found} == {numbers, "x"}
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame(rows[:1], "doc_id long, text string"), repeats=2)
