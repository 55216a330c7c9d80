"""Toxicity on held-out texts, and the whole corpus pipeline on a small corpus."""

import os
import random

import numpy as np
import pytest

from tessera.llm import toxicity

#: Mild insults, made up for the test as the vocabulary of toxic texts.
INSULTS = ["blockhead", "dunderpate", "numbskull"]


def corpus():
    draw = random.Random(10)
    syllables = ["ta", "ner", "is", "lo", "van", "der", "mi", "con", "the", "ing"]
    rows = []
    for i in range(900):
        words = ["".join(draw.choice(syllables) for _ in range(draw.randrange(1, 4))) for _ in range(40)]
        toxic = i % 4 == 0
        if toxic:
            words[draw.randrange(40)] = draw.choice(INSULTS)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_and_disguises(spark):
    rows = corpus()
    odd = [(None, None), (2000, ""), (2001, "so a numbskull"), (2002, "so a n u m b s k u l l"), (2003, "so a numb5ku11"), (2004, "BLOOOOCKHEAD!!"), (2005, "call 0800 12 13"), (2006, "d.u.n.d.e.r.p.a.t.e")]
    joined = ["hey,numb5ku11", "you/numb5ku11", "a-b10ckhead", "hey!b10ckhead", "d" + "u" * 60 + "nderpate", "so,it,goes,on,and,on,with,many,more,words,numb5ku11"]
    odd += [(2100 + i, text) for i, text in enumerate(joined)]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    held_out = [r for r in rows if found[r[0]].held_out]
    assert 150 < len(held_out) < 300
    assert np.mean([found[i].predicted == toxic for i, _, toxic in held_out]) > 0.99
    assert {i: found[i].predicted for i, _ in odd} == {None: 0, 2000: 0, 2001: 1, 2002: 1, 2003: 1, 2004: 1, 2005: 0, 2006: 1} | {2100 + i: 1 for i in range(len(joined))}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert toxicity.score_toxicity(docs.limit(0), labels.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pipeline_keeps_clean_documents(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = corpus()
    item = "which river runs through the old town of larvik? the farris brook runs there"
    # The key is made up for the test.
    extra = [(5000, rows[1][1]), (5001, rows[2][1] + " " + item), (5002, rows[3][1][::-1] + " AKIAMADEUPMADEUP12"), (5003, None), (5004, "")]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 7}", len(t or "")) for i, t in [r[:2] for r in rows] + extra], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], 1, r[2]) for r in rows], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = docs
    for name, stage in pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.schema == docs.schema, name
    kept = {r.doc_id: r.text for r in table.collect()}
    assert set(kept) == {r[0] for r in rows if not r[2]} | {5002, 5003, 5004}
    assert kept[5002].endswith(" [SECRET]")
    assert {r.doc_id for r in pipeline.run(spark, str(tmp_path)).collect()} == set(kept)
