"""Benchmark items that leaked into training documents.

A BM25 index of the items answers one query for every passage of every
document and retrieves all items above a threshold, not the best few.  Items
lie in blocks with the largest weight of each term (block-max WAND): a block
whose bound stays below the threshold is skipped for that passage.  What is
retrieved counts only if the document holds the wording of both the question
and the answer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import PUNCTUATION, find_words, rolled, text_steps
from tessera.session import read_table

#: Share of an item's own BM25 score that a passage must reach.
MIN_SCORE = 0.75

#: Share of the word triples of the question, and of the answer, that the document must hold.
MIN_OVERLAP = 0.5
TRIPLE = 3

#: Items of one block of the index.
BLOCK_ITEMS = 64

#: Text of the items that one index holds, at most; more items make more indexes, used one after the other.
INDEX_CHARS = 32 << 20

#: Postings that one step of scoring meets, about.
STEP_POSTINGS = 1 << 22

K1, B = 1.2, 0.75


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def steps(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of consecutive entries whose sizes sum to about ``limit``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1)).tolist()
    return map(slice, cuts, [*cuts[1:], len(sizes)])


class Postings(NamedTuple):
    """For every term the owners (items or blocks) with their weights."""

    starts: np.ndarray
    owners: np.ndarray
    weights: np.ndarray

    def scores(self, passages: np.ndarray, terms: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, owner, score) over distinct pairs of passage and term."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = ranges(self.starts[terms], sizes)
        keys, inverse = np.unique(np.repeat(passages, sizes) * count + self.owners[at], return_inverse=True)
        return keys // count, keys % count, np.bincount(inverse, self.weights[at], len(keys))

    def reached(self, passages: np.ndarray, terms: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The same in steps of whole passages, sorted, that meet about STEP_POSTINGS each."""
        begins = np.flatnonzero(np.diff(passages, prepend=-1))
        if len(begins):
            ends = np.append(begins[1:], len(passages))
            for part in steps(np.add.reduceat(self.starts[terms + 1] - self.starts[terms], begins), STEP_POSTINGS):
                pairs = slice(begins[part.start], ends[part.stop - 1])
                yield self.scores(passages[pairs], terms[pairs], count)


def postings(terms: np.ndarray, owners: np.ndarray, weights: np.ndarray, size: int) -> Postings:
    """Postings by term; of equal (term, owner) pairs the largest weight stays."""
    order = np.lexsort((-weights, owners, terms))
    terms, owners, weights = terms[order], owners[order], weights[order]
    first = np.ones(len(terms), bool)
    first[1:] = (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1])
    return Postings(np.searchsorted(terms[first], np.arange(size + 1)), owners[first], weights[first])


class Index:
    """BM25 index of items; weights are shares of the score that an item gives itself."""

    def __init__(self, texts: list[str]):
        found = [find_words(d, o, PUNCTUATION)[0] for _, _, d, o in text_steps(pa.array(texts, pa.string()), 1)]
        self.words = [w[:0] if not len(w) else w for w in found]
        lengths = np.array([len(w) for w in found])
        self.count = len(texts)
        self.passage = max(16, int(lengths.max(initial=0)))  # windows of twice this length hold any item whole
        items = np.repeat(np.arange(self.count), lengths)
        self.vocabulary, terms = np.unique(np.concatenate(found), return_inverse=True)
        pairs, times = np.unique(terms * self.count + items, return_counts=True)
        terms, items = pairs // self.count, pairs % self.count
        holders = np.bincount(terms, minlength=len(self.vocabulary))
        rarity = np.log(1 + (self.count - holders + 0.5) / (holders + 0.5))
        weights = rarity[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[items] / lengths.mean()))
        weights /= np.bincount(items, weights, self.count)[items]
        # Terms that many items share come last: their weight is added to the bounds instead of being looked up.
        self.common = holders > max(2, self.count // 16)
        shared = np.bincount(items, weights * self.common[terms], self.count)
        self.blocks = -(-self.count // BLOCK_ITEMS)
        self.block_rest = np.array([shared[i : i + BLOCK_ITEMS].max() for i in range(0, self.count, BLOCK_ITEMS)])
        # Items are listed by term and block, so that a passage meets only the items of blocks that survive.
        self.cells, cell = np.unique(terms * self.blocks + items // BLOCK_ITEMS, return_inverse=True)
        self.by_cell = postings(cell, items, weights, len(self.cells))
        self.by_block = postings(terms, items // BLOCK_ITEMS, weights, len(self.vocabulary))
        middle = [self._answer(text, len(w)) for text, w in zip(texts, found, strict=True)]
        self.parts = [[self._triples(w[:m]), self._triples(w[m:])] for w, m in zip(found, middle, strict=True)]

    @staticmethod
    def _answer(text: str, words: int) -> int:
        """Words before the answer: up to the last question mark, or the first half."""
        question = text.rpartition("?")[0].encode()
        if question:
            data = np.frombuffer(question, np.uint8)
            return len(find_words(data, np.array([0, len(data)]), PUNCTUATION)[0])
        return (words + 1) // 2

    @staticmethod
    def _triples(words: np.ndarray) -> tuple[int, np.ndarray]:
        width = min(TRIPLE, len(words))
        return width, np.unique(rolled(words, width)) if width else words

    def retrieve(self, words: np.ndarray, at: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
        """(row, item, score) of all passages above the threshold, the best of each pair."""
        term = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[term] == words)
        term = term[known]
        row = np.searchsorted(at, known, "right") - 1
        first = np.concatenate(([0], np.cumsum(np.diff(at) // self.passage + 1)))  # passages before each row
        second = (known - at[row]) // self.passage
        own = first[row] + second
        passages, terms = np.concatenate((own, own[second > 0] - 1)), np.concatenate((term, term[second > 0]))
        pairs = np.unique(passages * len(self.vocabulary) + terms)
        passages, terms = pairs // len(self.vocabulary), pairs % len(self.vocabulary)
        best: dict[tuple[int, int], float] = {}
        for passage, item, score in self._scored(passages, terms, self._alive(passages, terms, threshold)):
            good = score >= threshold
            for p, i, s in zip(passage[good], item[good], score[good], strict=True):
                key = int(np.searchsorted(first, p, "right") - 1), int(i)
                best[key] = max(best.get(key, 0.0), float(s))
        for (r, i), s in best.items():
            yield r, i, s

    def _alive(self, passages: np.ndarray, terms: np.ndarray, threshold: float) -> np.ndarray:
        """Pairs of passage and block, as one number each, whose bound reaches the threshold."""
        rare = ~self.common[terms]
        alive = [passages[:0]]
        for passage, block, bound in self.by_block.reached(passages[rare], terms[rare], self.blocks):
            good = bound + self.block_rest[block] >= threshold
            alive.append(passage[good] * self.blocks + block[good])
        if (self.block_rest >= threshold).any():  # common terms alone may be enough: bound the passages by all their terms
            for passage, block, bound in self.by_block.reached(passages, terms, self.blocks):
                good = bound >= threshold
                alive.append(passage[good] * self.blocks + block[good])
        return np.unique(np.concatenate(alive))

    def _scored(self, passages: np.ndarray, terms: np.ndarray, alive: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(passage, item, score) of the items in surviving blocks, in steps of bounded size."""
        passage, block = alive // self.blocks, alive % self.blocks
        begins = np.searchsorted(passages, passage)
        sizes = np.searchsorted(passages, passage, "right") - begins
        for part in steps(sizes, STEP_POSTINGS // BLOCK_ITEMS) if len(alive) else ():
            met = ranges(begins[part], sizes[part])
            cell = terms[met] * self.blocks + np.repeat(block[part], sizes[part])
            rank = np.minimum(np.searchsorted(self.cells, cell), len(self.cells) - 1)
            held = self.cells[rank] == cell
            yield self.by_cell.scores(passages[met][held], rank[held], self.count)

    def overlaps(self, item: int, words: np.ndarray) -> list[float]:
        """Shares of the word triples of question and answer that a document holds."""
        shares = []
        for width, part in self.parts[item]:
            shares.append(float(np.isin(part, rolled(words, width)).mean()) if width else 1.0)
        return shares


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = MIN_SCORE,
    min_overlap: float = MIN_OVERLAP,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold.

    ``benchmark`` has ``item_id`` and ``text``, the question up to its last
    question mark and the answer behind it; without one, both halves must
    overlap.  Returns the id column, ``item_id``, ``score``,
    ``question_overlap`` and ``answer_overlap``.  Texts and items without
    words leak nothing; repeated rows give repeated pairs; equal items are all
    reported.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = -(-size // INDEX_CHARS) or 1
    kinds = docs.schema[id_col].dataType, benchmark.schema["item_id"].dataType
    schema = f"`{id_col}` {kinds[0].simpleString()}, item_id {kinds[1].simpleString()}, score double, question_overlap double, answer_overlap double"
    found = None
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).orderBy("item_id", "text").collect()
        rows = [r for r in rows if any(not PUNCTUATION[b] for b in r.text.encode())]
        part = docs.select(id_col, text_col).mapInArrow(_search(rows, id_col, min_score, min_overlap), schema)
        found = part if found is None else found.union(part)
    return found


def _search(rows: list, id_col: str, min_score: float, min_overlap: float):
    """The function that looks for these items in batches of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders: dict[str, list] = defaultdict(list)  # equal items are one entry of the index
        for r in rows:
            holders[r.text].append(r.item_id)
        index = Index(list(holders)) if rows else None
        ids = list(holders.values())
        for batch in batches:
            out = []
            for start, _, data, offsets in text_steps(batch.column(1)) if index else ():
                words, _, _, at = find_words(data, offsets, PUNCTUATION)
                if not len(words):
                    continue
                for row, item, score in index.retrieve(words, at, min_score):
                    shares = index.overlaps(item, words[at[row] : at[row + 1]])
                    if min(shares) >= min_overlap:
                        out += [(batch.column(0)[start + row].as_py(), item_id, score, *shares) for item_id in ids[item]]
            kinds = [batch.schema.field(0).type, pa.array([r.item_id for r in rows]).type if rows else pa.int64(), *[pa.float64()] * 3]
            names = [id_col, "item_id", "score", "question_overlap", "answer_overlap"]
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
