"""Benchmark leaks and licence notices in texts made up for the test."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tessera.llm import leaks
from tessera.llm.leaks import find_leaks, without_leaks
from tessera.llm.licenses import HEADERS, NOTICES, find_licenses, templates
from tessera.llm.shingles import PUNCTUATION, find_words, text_steps


def words(draw, n):
    return [draw.choice(["the", "of", "and"]) if draw.random() < 0.4 else "".join(draw.choice("aeiournst") for _ in range(4)) for _ in range(n)]


def test_leaks_are_found_and_clean_documents_left(spark):
    draw = random.Random(8)
    items = [words(draw, draw.randrange(15, 60)) for _ in range(150)]
    docs, expected = [(None, None), (1000, ""), (1001, "?!"), (1002, "the")], set()
    for i in range(200):
        text = words(draw, draw.choice([5, 60, 400]))
        if i % 3 == 0:
            item = draw.randrange(150)
            leak = list(items[item])
            if i % 2:
                leak[2] = "changed"
            at = draw.randrange(len(text))
            text[at:at] = leak
            expected.add((i, item))
        elif i % 3 == 1:  # a few words or half an item are no leak
            text += items[i % 150][: len(items[i % 150]) // 2]
        docs.append((i, " ".join(text).upper() if i % 5 == 0 else ", ".join(text)))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame([(i, " ".join(x) + ".") for i, x in enumerate(items)] + [(900, None), (901, ""), (902, "...")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(table, bench).collect()} == expected
    assert without_leaks(table, bench).count() == len(docs) - len({d for d, _ in expected})
    assert find_leaks(table, bench.limit(0)).count() == find_leaks(table.limit(0), bench).count() == 0


def plain_retrieve(items, docs, width, threshold):
    """BM25 of every passage against every item, as a share of the item's own score."""
    holders = Counter(t for x in items for t in set(x))
    mean = sum(map(len, items)) / len(items)
    best = {}
    for i, item in enumerate(items):
        weight = {
            t: math.log(1 + (len(items) - holders[t] + 0.5) / (holders[t] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean))
            for t, n in Counter(item).items()
        }
        for d, doc in enumerate(docs):
            for at in range(0, len(doc), width):
                score = sum(weight.get(t, 0) for t in set(doc[at : at + 2 * width])) / sum(weight.values())
                if score >= threshold:
                    best[d, i] = max(best.get((d, i), 0), score)
    return best


@pytest.mark.parametrize("step", [1 << 22, 256])
def test_retrieval_equals_scoring_of_all_pairs(monkeypatch, step):
    monkeypatch.setattr(leaks, "STEP_POSTINGS", step)
    draw = random.Random(12)
    # Made-up items: most follow a template and differ in two words only.
    template = "which of these towns lies nearest to the river".split()
    items = [template + words(draw, 2) for _ in range(260)] + [words(draw, draw.randrange(3, 20)) for _ in range(60)]
    docs = [words(draw, 30) + draw.choice(items) + words(draw, draw.randrange(60)) for _ in range(40)] + [template, ["the"], words(draw, 200)]
    index = leaks.Index([" ".join(x) for x in items])
    ((_, _, data, offsets),) = text_steps(pa.array([" ".join(d) for d in docs]))
    found, _, _, at = find_words(data, offsets, PUNCTUATION)
    for threshold in (0.5, 0.75, 0.95):
        got = {(r, i): s for r, i, s in index.retrieve(found, at, threshold)}
        assert got == pytest.approx(plain_retrieve(items, docs, index.passage, threshold))
        assert got


def test_items_of_common_terms_only_are_found(spark):
    text = "which river runs through the old town? the farris brook"
    docs = spark.createDataFrame([(1, "so " + text + " indeed"), (2, "an old town")], "doc_id long, text string")
    for texts in ([text] * 3, [text, text + "!", text.upper()], [text] * 40 + [f"what is word{i}? it is term{i}" for i in range(80)]):
        bench = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
        equal = {(1, i) for i, x in enumerate(texts) if x.lower().startswith(text)}
        assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == equal


def test_licence_notices_and_their_places(spark):
    draw = random.Random(9)
    docs = [(-1, None), (-2, ""), (-3, "license"), (-4, "under the the MIT of")]
    for i, notice in enumerate(NOTICES.values()):
        docs.append((i, " ".join(words(draw, 50)) + "é. " + notice + " " + " ".join(words(draw, 30))))
    changed = "See: this work IS LICENSED\n under the terms of the GNU general public license -- version 3"
    docs.append((100, changed))
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, (name, notice) in enumerate(NOTICES.items()):
        text = dict(docs)[i].encode()
        assert (found[i].license, found[i].coverage) == (name, 1.0)
        assert text[found[i].start : found[i].end].decode() == notice.rstrip(".")
    assert found[100].license == "GPL-3.0" and changed[found[100].start :].startswith("this work")
    assert set(found) == {*range(len(NOTICES)), 100}


def test_whole_and_edited_licence_texts(spark):
    draw = random.Random(11)
    known, docs = templates(), []
    for i, (_, text) in enumerate(known):
        docs.append((i, " ".join(words(draw, 60)) + "\n" + text + "\n" + " ".join(words(draw, 60))))
        if i >= len(NOTICES) + len(HEADERS):  # one word in twelve changed and a paragraph added
            edited = [w if j % 12 else "changed" for j, w in enumerate(text.split())]
            edited[len(edited) // 2 : len(edited) // 2] = words(draw, 40)
            docs.append((1000 + i, " ".join(edited)))
    found = find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, known[i % 1000][0]) for i, _ in docs if i < 1000] + [(i, known[i % 1000][0]) for i, _ in docs if i >= 1000]
    assert all(r.coverage == 1 if r.doc_id < 1000 else 0.8 <= r.coverage < 1 for r in found)
    places = {r.doc_id: (r.start, r.end) for r in found}
    for i, (_, text) in enumerate(known):
        start, end = places[i]
        assert abs(end - start - len(text.strip().encode())) < 20
