"""Removal of repeated byte strings against counting all 200-byte strings."""

import random
from collections import Counter

from tessera.llm.repeats import WINDOW, remove_repeats


def plain(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - WINDOW + 1):
            if count[d[i : i + WINDOW]] > 1:
                gone[i : i + WINDOW] = b"\1" * WINDOW
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone)))
    return out


def test_matches_all_windows(spark):
    draw = random.Random(6)
    letters = lambda n: "".join(draw.choice("abcde é") for _ in range(n))
    passages = [letters(n) for n in (150, 198, 199, 200, 201, 260, 700)] + ["For " * 80, "a" * 250]
    texts = [None, "", "short", "b" * 199, "b" * 200, "c" * 201, "xyz " * 300]
    for _ in range(90):
        texts.append("".join(draw.choice([letters(draw.randrange(300)), draw.choice(passages)]) for _ in range(draw.randrange(1, 7))))
    texts += texts[10:14]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4)
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, (kept, gone) in enumerate(plain(texts)):
        assert bytes(found[i].kept) == kept, i
        assert sum(s.end - s.start for s in found[i].removed) == gone == found[i].n_bytes - len(kept)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_are_repeated_texts(spark):
    text = "".join(random.Random(7).choice("abcdef") for _ in range(300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[:150])], "doc_id long, text string")
    assert sorted((r.n_bytes, len(r.kept)) for r in remove_repeats(docs).collect()) == [(150, 150), (300, 0), (300, 0)]
