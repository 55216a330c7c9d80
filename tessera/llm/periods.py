"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q that covers it four times
or more and that no neighbouring word extends.  Runs of any period are found
without comparing all pairs of places:

1. At each dyadic scale t every word position has the hash of its next t
   words.  A position is chosen if this hash, or the one t words on, is the
   smallest around, so equal surroundings are chosen alike (a string
   synchronising set).
2. Positions inside runs of a period up to t/4 are left out.  Those periods
   are known from smaller scales, and the smallest ones from direct comparison.
3. In a run of period q the chosen positions of scale t <= q < 2t come back q
   words later.  So neighbours with equal contexts of 2t words propose their
   distance as a period, and the words around them decide how far it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import mix

#: A run covers its period so often, and has so many words at least.
MIN_REPEATS, MIN_WORDS = 4, 6

#: Periods below this are found by comparing each word with the one a period earlier.
FIRST_SCALE = 4

#: Bytes of text that are searched at once (a longer text is searched by itself).
STEP_BYTES = 1 << 20

_FACTOR = np.uint64(0x9FB21C651E98DF25)
_NEVER = np.uint64(2**64 - 1)


def matching_stretch(codes: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``at`` in which words ``period`` apart are equal."""
    low, high, step = at, at, 4 * period
    while True:
        differ = np.flatnonzero(codes[high : high + step][: len(codes) - period - high] != codes[high + period : high + period + step])
        if len(differ) or high + step >= len(codes) - period:
            high = high + int(differ[0]) if len(differ) else len(codes) - period
            break
        high, step = high + step, 2 * step
    step = 4 * period
    while True:
        start = max(0, low - step)
        differ = np.flatnonzero(codes[start:low] != codes[start + period : low + period])
        if len(differ) or not start:
            low = start + int(differ[-1]) + 1 if len(differ) else 0
            break
        low, step = start, 2 * step
    return low, high + period


def synchronising_set(names: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Chosen positions of one scale; ``names`` are hashes of ``scale`` words, ``periodic`` tells which are left out."""
    keys = np.where(periodic, _NEVER, names)
    least, size = keys, 1
    while 2 * size <= scale + 1:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if rest := scale + 1 - size:
        least = np.minimum(least[:-rest], least[rest:])
    return np.flatnonzero((least != _NEVER) & ((least == keys[: len(least)]) | (least == keys[scale:])))


def find_runs(codes: np.ndarray, longest: int, repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (start, end, period) of all runs among word codes, by start and period.

    No run is longer than ``longest``; ``repeats`` is 4 or more.
    """
    found = []
    for period in range(1, min(FIRST_SCALE, len(codes))):
        same = np.concatenate(([False], codes[period:] == codes[:-period], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= (repeats - 1) * period]
        found += [(low, high + period, period) for low, high in edges.tolist()]
    names, size, scale = mix(codes.astype(np.uint64) + _FACTOR), 1, FIRST_SCALE
    double = lambda x, n: mix(x[:-n] * _FACTOR + x[n:])
    while repeats * scale <= longest:
        while size < scale:
            names, size = double(names, size), 2 * size
        context = double(names, scale)
        inside = np.zeros(len(codes) + 1, np.int64)
        known = np.array([(low, high) for low, high, period in found if MIN_REPEATS * period <= scale <= high - low], np.int64).reshape(-1, 2)
        np.add.at(inside, known[:, 0], 1)
        np.add.at(inside, known[:, 1] - scale + 1, -1)
        chosen = synchronising_set(names, scale, np.cumsum(inside)[: len(names)] > 0)
        chosen = chosen[np.argsort(context[chosen], kind="stable")]
        apart = np.diff(chosen)
        near = (apart >= scale) & (apart < 2 * scale) & (context[chosen[1:]] == context[chosen[:-1]])
        pairs = sorted(zip(apart[near].tolist(), chosen[:-1][near].tolist(), strict=True))
        last, end = 0, 0
        for period, at in pairs:
            if period == last and at + period < end:
                continue  # lies in the stretch just measured
            low, end = matching_stretch(codes, at, period)
            last = period
            if end - low >= repeats * period:
                found.append((low, end, period))
        names, size, scale = context, 2 * scale, 2 * scale
    smallest = {}
    for low, high, period in sorted(found, reverse=True):
        smallest[low, high] = period  # the smallest comes last
    return np.array(sorted((low, high, period) for (low, high), period in smallest.items()), np.int64).reshape(-1, 3)


def search_texts(texts: list[bytes], repeats: int, least: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """For every text its runs (start, length, period) and its words without the repetitions."""
    words = [text.split() for text in texts]
    numbers: dict[bytes, int] = {}
    codes = []
    for i, own in enumerate(words):
        codes += [numbers.setdefault(word, len(numbers)) for word in own]
        codes.append(-1 - i)  # equals nothing else, so runs end with their text
    sizes = np.array([len(own) for own in words])
    starts = np.cumsum(sizes + 1) - sizes - 1
    runs = find_runs(np.array(codes, np.int64), int(sizes.max()), repeats)
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    cuts = np.searchsorted(runs[:, 0], [*starts, len(codes)])
    for i, own in enumerate(words):
        mine = runs[cuts[i] : cuts[i + 1]] - [starts[i], starts[i], 0]
        if len(mine):
            again = np.zeros(len(own) + 1, np.int64)
            np.add.at(again, mine[:, 0] + mine[:, 2], 1)
            np.add.at(again, mine[:, 1], -1)
            own = [own[k] for k in np.flatnonzero(np.cumsum(again)[:-1] == 0)]
        yield np.column_stack((mine[:, 0], mine[:, 1] - mine[:, 0], mine[:, 2])), b" ".join(own)


def periodic_runs(
    docs: DataFrame, repeats: int = MIN_REPEATS, least_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All runs of every text, and the text with each run cut down to its first period.

    Words are separated by ASCII white space.  Returns one row per row of
    ``docs``: the id column, ``runs`` (start, length and period in words, by
    start and period) and ``collapsed`` (the kept words, joined by blanks).  A
    word goes if any run holds it after that run's first period.  Null and
    empty texts have no runs and collapse to empty text; ids may be null or
    repeat; other columns are left out.  ``repeats`` is 4 or more.
    """
    if repeats < MIN_REPEATS:
        raise ValueError(f"runs repeat their period {MIN_REPEATS} times or more")
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x.as_buffer() or b"") if x.is_valid else 0 for x in batch.column(1)])
            order = np.argsort(sizes, kind="stable")  # texts of like length need the same scales
            steps = np.cumsum(sizes[order]) // STEP_BYTES
            for rows in np.split(order, np.flatnonzero(np.diff(steps)) + 1):
                part = batch.take(pa.array(rows))
                texts = [x or b"" for x in part.column(1).to_pylist()]
                found, kept = zip(*search_texts(texts, repeats, least_words), strict=True)
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
                values = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found).T], fields=list(kind))
                columns = [part.column(0), pa.ListArray.from_arrays(offsets, values), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "runs", "collapsed"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one, and SHA-256 of all runs and of the collapsed text."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.withColumn("longest", longest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
