"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

from tessera.llm import spelling


def near(a, b):
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))}
    return a != b and (b in edits or a in {b[:i] + b[i + 1 :] for i in range(len(b))} or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def plain(texts, letters, least, times):
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    every = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= letters)
    n = {w: c for w, c in every.items() if c >= least}
    around = {w: [x for x in n if near(w, x)] for w in n}
    form = {w: min(xs, key=lambda x: (-n[x], x)) for w, xs in around.items() if xs}
    form = {w: x for w, x in form.items() if n[x] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(around[w]), n.get(form.get(w))) for w in n}


def rows_by_word(found):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}


def test_matches_comparing_all_words(spark, monkeypatch):
    draw = random.Random(9)
    # Made-up words over few letters, so that many are near each other; some longer than the comparison table.
    stems = ["".join(draw.choice("abé") for _ in range(draw.choice([3, 4, 5, 6, 40]))) for _ in range(60)]
    texts = [None, "", "123 --", "AbÉ abé ÀÿØ", "z" * 500 + " " + "z" * 499]
    for _ in range(500):
        word = draw.choice(stems[: draw.choice([4, 20, 60])])
        at = draw.randrange(len(word))
        texts.append(f"{word}, {word[:at] + word[at + 1:]}-{word.upper()} {word[:at] + draw.choice('abé') + word[at:]}\n" * draw.choice([1, 1, 6]))
    docs = spark.createDataFrame([(t, 0) for t in texts + texts[:3]], "text string, word int").repartition(5)
    expected = plain(texts + texts[:3], 3, 1, 2)
    assert sum(form is not None for form, *_ in expected.values()) > 50
    for subtree in (20_000, 30):  # one subtree, then many
        monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree)
        assert rows_by_word(spelling.spelling_variants(docs, least_letters=3, least_count=1, times=2)) == expected


def test_default_limits_and_empty_table(spark):
    rows = [("because " * 200 + "becuse " * 39 + "becuses " * 7 + "becauze " * 41 + "rare " * 50 + "seldom " * 4,)]
    docs = spark.createDataFrame(rows, "text string")
    assert rows_by_word(spelling.spelling_variants(docs)) == {
        "because": (None, "because", 200, 2, None),
        "becuse": ("because", "because", 39, 2, 200),
        "becuses": ("becuse", "because", 7, 1, 39),
        "becauze": (None, "becauze", 41, 1, None),
    }
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
