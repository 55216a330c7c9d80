"""Words of a corpus that are one letter away from a far more frequent word.

Two words differ by one inserted, deleted or replaced letter only if their
letter counts differ by one surplus and one deficit at most.  So words are
arranged in a trie by their counts of one letter group after the other:

1. The corpus gives every word with its number of occurrences.
2. The first levels of the trie deal the words out to tasks.  A word is stored
   in its own subtree and visits those that one surplus and one deficit reach.
3. In each subtree a depth-first search carries all visitors down at once and
   drops those that overspend.  Words that meet in a leaf are compared letter
   by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Letters that make words, after A-Z were lower-cased.
LETTERS = r"a-zÀ-ÿ"

#: The most frequent letters are groups of their own, the others share the rest of the groups.
SINGLE_GROUPS, GROUPS = 14, 20

#: Levels of the trie that may deal out words, and stored words of one subtree, at most unless all levels are used up.
DEALT_LEVELS, SUBTREE_WORDS = 12, 5_000

#: Trie nodes of so few words are compared with their visitors at once.
LEAF_WORDS = 16

#: Pairs that are compared at once; letters of a word that fit into the table for that.
STEP_PAIRS, TABLE_LETTERS = 1 << 18, 32


def word_counts(docs: DataFrame, least_letters: int, least_count: int, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of every frequent word: runs of letters, A-Z lower-cased."""
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def letter_groups(words: DataFrame) -> np.ndarray:
    """The group of each code point up to 255; frequent letters come first.

    Only the letters, 90 at most, come to the driver.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''")
    order = [r.letter for r in letters.groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()]
    groups = np.zeros(256, np.int64)
    for i, letter in enumerate(order):
        groups[ord(letter)] = i if i < SINGLE_GROUPS else SINGLE_GROUPS + i % (GROUPS - SINGLE_GROUPS)
    return groups


def group_counts(words: list[str], groups: np.ndarray) -> np.ndarray:
    """How many letters of each group every word has; more than 100 count as 100."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * GROUPS + groups[letters], minlength=len(words) * GROUPS)
    return np.minimum(counts, 100).reshape(-1, GROUPS).astype(np.int8)


def reachable(levels: int) -> np.ndarray:
    """All ways to spend one surplus and one deficit at most on the first levels."""
    one = np.vstack((np.zeros((1, levels), np.int8), np.eye(levels, dtype=np.int8)))
    return np.unique((one[:, None] - one[None, :]).reshape(-1, levels), axis=0)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes ``b`` out of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def one_edit_pairs(a: np.ndarray, b: np.ndarray, words: np.ndarray, table: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``one_edit`` for many pairs of word numbers; ``table`` holds the first letters of each word."""
    swap = sizes[a] > sizes[b]
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    differ = table[a] != table[b]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), TABLE_LETTERS)
    later = (table[a][:, :-1] != table[b][:, 1:]) & (np.arange(TABLE_LETTERS - 1) >= first[:, None])
    near = np.where(sizes[a] == sizes[b], differ.sum(axis=1) == 1, (sizes[b] - sizes[a] == 1) & ~later.any(axis=1))
    for i in np.flatnonzero(sizes[b] > TABLE_LETTERS):
        near[i] = one_edit(words[a[i]], words[b[i]])
    return near


def meetings(stored: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (visitor, stored row) whose counts differ by one surplus and one deficit at most.

    ``stored`` is sorted by its columns, so every node of the trie is a range of its rows.
    """
    none = np.zeros(len(visitors), bool)
    todo = [(0, 0, len(stored), np.arange(len(visitors)), none, none)]
    while todo:
        level, low, high, who, surplus, deficit = todo.pop()
        if not len(who):
            continue
        if high - low <= LEAF_WORDS or level == GROUPS:
            step = max(1, STEP_PAIRS // (high - low))
            for i in range(0, len(who), step):
                part = slice(i, i + step)
                over = visitors[who[part], None, level:] - stored[None, low:high, level:]
                more = np.maximum(over, 0).sum(axis=2) + surplus[part, None]
                less = np.maximum(-over, 0).sum(axis=2) + deficit[part, None]
                a, b = np.nonzero((more <= 1) & (less <= 1))
                yield who[part][a], b + low
            continue
        column = stored[low:high, level]
        edges = [0, *(np.flatnonzero(np.diff(column)) + 1), high - low]
        for start, end in zip(edges, edges[1:]):
            over = visitors[who, level] - column[start]
            fits = (over == 0) | ((over == 1) & ~surplus) | ((over == -1) & ~deficit)
            todo.append((level + 1, low + start, low + end, who[fits], (surplus | (over == 1))[fits], (deficit | (over == -1))[fits]))


def search_subtree(rows: pd.DataFrame, groups: np.ndarray) -> pd.DataFrame:
    """For each word of one subtree its near words here and the most frequent of them."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)  # a row number is a rank
    words, sizes = rows["word"].to_numpy(object), rows["word"].str.len().to_numpy()
    counts = group_counts(list(words), groups)
    own = np.flatnonzero(rows["own"])
    own = own[np.lexsort(counts[own, ::-1].T)]
    table = np.frombuffer("".join(w[:TABLE_LETTERS].ljust(TABLE_LETTERS, "\0") for w in words).encode("latin-1"), np.uint8).reshape(-1, TABLE_LETTERS)
    stored = np.zeros(len(rows), bool)
    stored[own] = True
    found, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(rows))
    for a, b in meetings(counts[own], counts) if len(own) else ():
        b = own[b]
        once = ~stored[a] | (a < b)  # two stored words meet twice
        a, b = a[once], b[once]
        for i in range(0, len(a), STEP_PAIRS):
            x, y = a[i : i + STEP_PAIRS], b[i : i + STEP_PAIRS]
            near = one_edit_pairs(x, y, words, table, sizes)
            for one, other in ((x[near], y[near]), (y[near], x[near])):
                np.add.at(found, one, 1)
                np.minimum.at(best, one, other)
    has = np.flatnonzero(found)
    return pd.DataFrame({"word": words[has], "n_near": found[has], "near": words[best[has]], "near_n": rows["n"].to_numpy()[best[has]]})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``near`` and ``near_n`` of every word that has near words among ``words``.

    ``words`` has distinct ``word`` and ``n``; ``near`` is the most frequent
    near word, the smallest in code-point order on a tie.
    """
    groups = letter_groups(words)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = group_counts(batch.column(0).to_pylist(), groups)[:, :DEALT_LEVELS]
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in counts], pa.binary())], ["head"])

    nodes = words.select("word").mapInArrow(heads, "head binary").groupBy("head").count()
    levels = F.explode(F.sequence(F.lit(1), F.lit(DEALT_LEVELS))).alias("level")
    sizes = nodes.select("head", "count", levels).groupBy("level", F.expr("substring(head, 1, level)").alias("node")).agg(F.sum("count").alias("size"))
    fitting = sizes.groupBy("level").agg(F.max("size").alias("size")).where(F.col("size") <= SUBTREE_WORDS)
    level = fitting.agg(F.min("level").alias("level")).first().level or DEALT_LEVELS
    ways = reachable(level)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = group_counts(batch.column(0).to_pylist(), groups)[:, :level]
            for way in ways:
                # Of two subtrees only the smaller one is visited.
                if (own := not way.any()) or way[np.flatnonzero(way)[0]] < 0:
                    there = counts + way
                    real = np.flatnonzero((there >= 0).all(axis=1))
                    keys = pa.array([row.tobytes() for row in there[real]], pa.binary())
                    some = batch.take(pa.array(real))
                    yield pa.RecordBatch.from_arrays([keys, some.column(0), some.column(1), pa.array(np.full(len(real), own))], ["node", "word", "n", "own"])

    dealt = words.select("word", "n").mapInArrow(deal, "node binary, word string, n long, own boolean")
    search = lambda rows: search_subtree(rows, groups)
    found = dealt.groupBy("node").applyInPandas(search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word that the chain of ``form`` leads to.

    Each pass doubles the steps taken.  A form is several times as frequent as
    its word, so chains are short and never close.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5, text_col: str = "text") -> DataFrame:
    """Every frequent word of the texts with the word that it is probably a variant of.

    Words are runs of the letters a-z and those from U+00C0 to U+00FF, A-Z
    lower-cased, with at least ``least_letters`` letters and ``least_count``
    occurrences ``n``.  ``form`` is the most frequent word one edit away if it
    is at least ``times`` (2 or more) as frequent, ``root`` the end of the
    chain of forms or the word itself, ``n_near`` the number of words one edit
    away.  Null and empty texts have no words; repeated rows count each time;
    other columns are ignored.
    """
    words = materialize(word_counts(docs, least_letters, least_count, text_col))
    near = near_words(words)
    joined = materialize(words.join(near, "word", "left"))
    takes = F.col("near_n") >= times * F.col("n")
    judged = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(takes, F.col("near")).alias("form"), F.when(takes, F.col("near_n")).alias("form_n")
    )
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
