"""Quality counts against plain Python, and the rules that a text breaks."""

import random
import re
from collections import Counter

from tessera.llm.quality import RULES, Rule, judge_quality

BLANK = " \t\n\x0b\x0c\r"


def plain_counts(text):
    text = text or ""
    words = re.findall(f"[^{BLANK}]+", text)
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    phrases = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if phrases[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts_match_plain_python(spark):
    draw = random.Random(3)
    # Texts made up for the test: odd white space, symbols, repeated words and lines.
    words = ["a", "b", "the", "é😀", "#x", "|", "c d", " "]
    texts = [None, "", " \n\r\n\t", "one two", "a b c a b c", "a a a a", "x\nx\r\nx\n\nx", "word " * 30_000, "w" * 100_000]
    texts += ["".join(draw.choice(words) + draw.choice(BLANK) for _ in range(draw.randrange(80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r, expected = found[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text[:80]
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert r.kept == (not r.failed)
    assert judge_quality(docs.limit(0)).count() == 0


def test_verdict_names_the_broken_rules(spark):
    draw = random.Random(4)
    # Prose, a menu and a list of codes, made up for the test.
    noun = lambda: "".join(draw.choice("aeioulnrst") for _ in range(7))
    prose = " ".join(f"the {noun()} of {noun()} and a {noun()}." for _ in range(20))
    menu = " | ".join(noun() for _ in range(60))
    codes = " ".join(f"the {draw.randrange(10**6)} {draw.randrange(10**6)}" for _ in range(30))
    rows = [(1, prose), (1, prose), (None, menu), (3, codes)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.failed) for r in found] == [(1, []), (1, []), (None, ["symbols", "stop_words", "letters"]), (3, ["letters"])]
    strict = [*RULES, Rule("lines", "n_lines", "1", least=2)]
    assert judge_quality(spark.createDataFrame(rows[:1], "doc_id long, text string"), strict).first().failed == ["lines"]
