"""Toxicity scores that see through disguised spelling.

Insults hide behind digits (1d10t), spacing (i d i o t) and repetition
(idiiiot).  Each disguised string is a lattice of the characters it may stand
for; the Viterbi path under a character language model of the whole corpus
restores it.  The restored words are then scored with words and word
beginnings learnt from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import text_steps
from tessera.session import materialize, read_table

#: Labelled documents that the word scores are learnt from, at most.
TRAINING_ROWS = 20_000

THRESHOLD = 0.3

#: Characters that disguised letters are written with, and what they may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}

#: Log-probability that a writer swaps a letter for a look-alike, or repeats one.
SWAP_COST = -2.0
REPEAT_COST = -3.0

#: Letters of the character model: 0 is anything else, which also bounds words.
LETTERS = " abcdefghijklmnopqrstuvwxyz"
_N = 32
_CODES = np.zeros(256, np.int32)
for _i, _c in enumerate(LETTERS[1:], 1):
    _CODES[[ord(_c), ord(_c.upper())]] = _i

_SPACED = re.compile(r"(?<![^\s.,;:_*-])[^\W_](?:[ .,_*-]{1,2}[\w@$!|+]){2,}(?![^\s.,;:!?_*-])")
_SEPARATORS = re.compile(r"[\s.,_*-]+")
_EDGES = "\"'.,;:!?()[]{}<>*_-#%&/\\…»«"
_TRIPLE = re.compile(r"(.)\1\1")
_DOUBLE = re.compile(r"(.)\1+")
_DISGUISE = re.compile("[" + re.escape("".join(STANDS_FOR)) + "._*-]")
_RUN = re.compile(r"(.)\1*", re.S)

#: What separates words within a string: any mark, or only those that stand for no letter.
_BETWEEN = re.compile(r"[^\w']+|_+"), re.compile(r"(?:(?![" + re.escape("".join(STANDS_FOR)) + r"'])[\W_])+")

#: A feature counts in a document if it has this share of the support of the best one there.
RIVAL = 0.4

#: Beginnings of a word that count as features beside the word itself.
STEMS = (4, 5, 6, 7)

#: Distinct strings whose scores a worker remembers before it starts afresh.
REMEMBERED = 1 << 20


class WordScores(NamedTuple):
    """What scoring needs: letter trigram log-probabilities, feature scores, score without any feature."""

    letters: np.ndarray
    features: Mapping[str, float]
    rest: float


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of each letter behind two others, counted over all texts.

    The table has 32 x 32 x 32 entries whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_N**3, np.int64)
        for batch in batches:
            for _, _, data, _ in text_steps(batch.column(0)):
                codes = _CODES[np.concatenate(([32, 32], data, [32]))]
                total += np.bincount((codes[:-2] * _N + codes[1:-1]) * _N + codes[2:], minlength=_N**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["gram", "n"])

    counts = np.zeros(_N**3)
    for row in docs.select(text_col).mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[row.gram] = row.n
    counts = counts.reshape(_N, _N, _N)
    size = len(LETTERS)
    pairs = counts.sum(0)
    lower = (pairs + 1) / (pairs.sum(1, keepdims=True) + size)
    return np.log((counts + 5 * lower) / (counts.sum(2, keepdims=True) + 5))


def restore(word: str, letters: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised lower-case word.

    Each run of one character may stand for one or two letters, and for any
    letter that it resembles.
    """
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # by last letters: score, path as (path before, letters)
    for run in _RUN.finditer(word):
        char, length = run[1], len(run[0])
        options = [(char, 0.0)] if char not in STANDS_FOR else [(c, SWAP_COST) for c in STANDS_FOR[char]]
        step: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, path) in best.items():
            for letter, cost in options:
                code = LETTERS.find(letter) if letter.isascii() else 0
                x, y, total = a, b, score + cost
                for copies in (1, 2):
                    if copies > length:
                        break
                    total += letters[x, y, max(code, 0)]
                    x, y = y, max(code, 0)
                    found = total + REPEAT_COST * (length - copies > 0)
                    if found > step.get((x, y), (-np.inf,))[0]:
                        step[x, y] = found, (path, letter * copies)
        best = step
    path = max(((score + letters[a, b, 0], path) for (a, b), (score, path) in best.items()), key=lambda x: x[0])[1]
    text = []
    while path:
        path, piece = path
        text.append(piece)
    return "".join(reversed(text))


def features(word: str) -> Iterator[str]:
    """A word (marked by a blank) and its beginnings."""
    yield word + " "
    for size in STEMS:
        if len(word) > size:
            yield word[:size]


class Scorer:
    """Scores texts and remembers the score of every string it has met."""

    def __init__(self, model: WordScores):
        self.model = model
        self.known: dict[str, float] = {}
        self.longest = max(map(len, model.features), default=1)

    def plain(self, word: str) -> float:
        return max(self.model.features.get(f, 0.0) for f in features(word))

    def score_string(self, raw: str) -> float:
        """Score of one string between blanks: as a whole and by the parts between its marks, as written and restored."""
        word = raw.strip(_EDGES)
        found = max(map(self.plain, re.split(r"[^\w']+", word)), default=0.0)
        parts = {part for between in _BETWEEN for part in between.split(raw)} - {"", raw, word}
        return max(found, self.restored(raw, found), *(self.restored(part, found) for part in parts))

    def restored(self, raw: str, found: float) -> float:
        """Score of the plain spelling of a string that looks disguised, or may beat ``found``; else 0."""
        word = raw.strip(_EDGES)
        disguised = _DISGUISE.search(raw) and any(map(str.isalpha, raw))
        if not (disguised or _TRIPLE.search(word) or self.model.features.get(_DOUBLE.sub(r"\1", word) + " ", 0) > found):
            return 0.0
        spellings = {_SEPARATORS.sub("", x) for x in (word, raw.rstrip(".,;:?") if disguised else word)}
        return max(self.plain(restore(x, self.model.letters)) for x in spellings)

    def score(self, text: str) -> float:
        text = text.lower()
        strings = set(text.split())
        for found in _SPACED.finditer(text):  # a short word before may have joined the letters
            joined = _SEPARATORS.sub("", found[0])
            runs = [run for run in _RUN.finditer(joined) if run.start() < max(1, len(joined) - 3)]
            # Each run gives a letter or more, so behind ``longest`` runs no learnt word can end.
            ends = [run.start() for run in runs[self.longest :]] + [len(joined)] * self.longest
            strings.update(joined[run.start() : end] for run, end in zip(runs, ends, strict=False))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, best = self.known, self.model.rest
        for x in strings:
            found = known.get(x)
            if found is None:
                found = known[x] = self.score_string(x)
            if found > best:
                best = found
        return best


def learn_words(training: DataFrame, letters: np.ndarray) -> WordScores:
    """Scores of the features that explain why documents are labelled toxic.

    ``training`` has ``text`` and ``toxic``.  Every toxic document votes for
    its best-supported features, so words that merely stand beside an insult
    get no score.  A feature's score is the share of toxic documents among
    those that have it.
    """

    def counted(rows: DataFrame, wanted: Mapping[str, tuple] | None, vote: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: Counter[str] = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    words = {x.strip(_EDGES) for x in (text or "").lower().split()}
                    found = {f for w in words for f in features(w) if wanted is None or f in wanted}
                    if vote and found:
                        worth = {f: wanted[f][0] / (1 + wanted[f][1]) for f in found}
                        found = {f for f in found if worth[f] >= RIVAL * max(worth.values())}
                    total.update(found)
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["f", "n"])

        return rows.select("text").mapInArrow(run, "f string, n long").groupBy("f").agg(F.sum("n").alias("n"))

    toxic, clean = training.where("toxic = 1"), training.where("toxic = 0")
    good = clean.count()
    support = {r.f: r.n for r in counted(toxic, None, False).where("n >= 3").collect()}
    against = {r.f: r.n for r in counted(clean, support, False).collect()}
    likely = {f: (n, against.get(f, 0)) for f, n in support.items() if n > 4 * against.get(f, 0)}
    votes = {r.f: r.n for r in counted(toxic, likely, True).where("n >= 3").collect()}
    share = {f: (likely[f][0] + 0.1) / (sum(likely[f]) + 0.5) for f in votes}
    return WordScores(letters, share, 0.1 / (good + 1))


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Text and label of at most ``most`` labelled documents outside the held-out quarter."""
    chosen = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    marked = F.broadcast(chosen.select(F.col("doc_id").alias("_id"), "toxic"))  # two numbers a row, bounded by ``most``
    return docs.select("doc_id", "text").join(marked, F.col("doc_id") == F.col("_id")).select("text", "toxic")


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> WordScores:
    """Character model of all texts and word scores of the labelled ones."""
    return learn_words(materialize(training_rows(docs, labels)), letter_model(docs))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every text, one row per row of ``docs``.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1
    from ``threshold`` up).  A null text counts as empty and gets the score of
    a text without any telling word.  Without labels nothing is toxic.
    """
    model = learn(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = pa.array([scorer.score(x.as_py() or "") for x in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    model = learn(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            texts = batch.column(batch.schema.names.index("text"))
            yield batch.filter(pa.array([scorer.score(x.as_py() or "") < threshold for x in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
