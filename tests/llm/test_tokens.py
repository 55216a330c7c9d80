"""Token counts and byte-level BPE against the tokenizer libraries."""

import os
import random

import pytest
import tiktoken

from tessera.llm import byte_bpe, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizer files")

#: Made up for the test: odd spacing, scripts, contractions, reserved strings, long runs.
TEXTS = [
    None, "", " ", "a", "The cat's  here, isn't it?\n\n\tYes!!'s", "x" * 3000, " \n" * 500 + "end", "ÄÖ été İstanbul é 中文字",
    "a<|endoftext|>b <|startoftext|> c", "1234 5678,90", "they'll we've 'tis 'v 'r", " \xa0wide　space", "\x1c\x85a b", "😀😀 ok",
    "word " * 40_000,
]


def test_counts_match_the_library(spark):
    path = os.path.join(FOLDER, token_counts.TOKENIZER_FILE)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    library = token_counts.load_counter(path).tokenizer
    for row in token_counts.count_tokens(docs, path, limit=7).collect():
        text = TEXTS[row.doc_id] or ""
        count = lambda x: len(library.encode(x, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), count(text))
        assert row.over_limit == (row.n_tokens > 7)
        assert count(text[: row.fitting_chars]) <= 7


def test_every_prefix_count_is_exact():
    counter = token_counts.load_counter(os.path.join(FOLDER, token_counts.TOKENIZER_FILE))
    draw = random.Random(5)
    words = ["internationalisation", "they'll!!'s", "größenwahnsinnig", "a1b22c", "thththerering", "中文字符", "--==>>"]
    words += ["".join(draw.choice("aeinrsth") for _ in range(25)) for _ in range(40)]
    for word in words:
        expected = [len(counter.tokenizer.encode(word[:k], add_special_tokens=False)) for k in range(len(word) + 1)]
        assert counter.inside(word) == expected, word
    odd = ["\u3000\u3000中文字符，中文\u3000\u3000字符", "cafe\u0301s re\u0301sume\u0301".replace(" ", "\xa0"), "ab<|endoftext|>cde", "\u1112\u1161\u11ab\u1100\u1173\u11afab", "İstanbul\u2003\u2003they'll"]
    for text in odd:
        expected = [len(counter.tokenizer.encode(text[:k], add_special_tokens=False)) for k in range(len(text) + 1)]
        found = counter.inside(text)
        assert len(found) == len(expected) and sum(n is None for n in found) <= 12, text
        assert all(n in (None, m) for n, m in zip(found, expected)), text


def test_texts_without_ascii_blanks_are_cut_at_the_limit():
    counter = token_counts.load_counter(os.path.join(FOLDER, token_counts.TOKENIZER_FILE))
    for text in ("\u3000\u3000" + "中文字符，" * 50, "cafe\u0301，" * 50, "<|endoftext|>" + "中文，" * 50):
        fits = counter.fitting(text, *counter.table(text), 40)
        count = lambda k: len(counter.tokenizer.encode(text[:k], add_special_tokens=False))
        assert count(fits) <= 40 < count(fits + 2)


def test_bytes_survive_encoding_and_ids_match_the_library(spark):
    path = os.path.join(FOLDER, byte_bpe.RANK_FILE)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_encoding(path)._mergeable_ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    found = byte_bpe.encode_decode(docs, path).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_cuts_do_not_change_tokens():
    encoding = byte_bpe.load_encoding(os.path.join(FOLDER, byte_bpe.RANK_FILE))
    draw = random.Random(3)
    for _ in range(300):
        text = "".join(draw.choice(["a", "B", " ", "  ", "\n", "'s", "1", "!", "\xa0", "\x1c", "\x85", "ß", " "]) for _ in range(60))
        pieces = list(byte_bpe.parts(text, 5))
        assert "".join(pieces) == text
        assert [i for x in pieces for i in encoding.encode_ordinary(x)] == encoding.encode_ordinary(text)


def test_very_long_white_space(spark):
    path = os.path.join(FOLDER, byte_bpe.RANK_FILE)
    encoding = byte_bpe.load_encoding(path)
    for space in (" ", "\t", "\n \xa0"):
        for before, after in (("", ""), ("a!", "b c"), ("", "'s  1"), ("x \x1c", "\x1f"), ("word  " * 20_000, "\u3000")):
            text = before + space * byte_bpe.LONG_SPACE + after + space * byte_bpe.LONG_SPACE
            assert byte_bpe.encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)
    texts = ["a" + " " * 3_000_000 + "b", "\t" * 3_000_000]
    rows = byte_bpe.encode_decode(spark.createDataFrame([(t, 1) for t in texts], "text string, doc_id int"), path).collect()
    assert sorted(bytes(r.decoded).decode() for r in rows) == sorted(texts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_decode(docs, os.path.join(FOLDER, byte_bpe.RANK_FILE)).count() == 0
    assert token_counts.count_tokens(docs, os.path.join(FOLDER, token_counts.TOKENIZER_FILE)).count() == 0
