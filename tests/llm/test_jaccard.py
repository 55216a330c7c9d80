"""Jaccard join against comparing all pairs."""

import random

from tessera.llm.components import components
from tessera.llm.jaccard import one_of_each, similar_documents


def shingles(text, width=5):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c if c not in "\t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} if words else set()


def smallest_reachable(ids, links):
    top = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


def made_up_texts():
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(3))
    base = [[word() for _ in range(draw.choice([3, 20, 60, 150]))] for _ in range(25)]
    texts = [None, "", " \n", "One two", "one  TWO", "one two\xa0", "Ä b c d e f", "ä b c d e f"]
    for words in base:
        for _ in range(draw.randrange(1, 9)):
            changed = list(words)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
                changed[draw.randrange(len(changed))] = word()
            texts.append(" ".join(changed).upper() if draw.random() < 0.2 else "\t".join(changed))
    return texts


def test_components_match_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    top = smallest_reachable(sets, links)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x y", 1), (9, texts[9], 1)], "doc_id long, text string, n int").repartition(3)
    for rows in (512, 3):  # also with neighbourhoods of many blocks
        monkeypatch.setattr("tessera.llm.jaccard.BLOCK_ROWS", rows)
        found = similar_documents(docs).collect()
        assert len(found) == len(texts) + 2
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(sets[i]), top[i]) for i in sets}
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(top.values()))
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_chains(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(draw.randrange(100, 160), draw.randrange(100, 160)) for _ in range(40)]
    draw.shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for pair in links if pair[0] != pair[1] for x in pair}
    assert found == {k: v for k, v in smallest_reachable({x for p in links for x in p}, links).items() if k in nodes}
