"""Licence notices in texts: which licence, how much of the notice, and where.

Winnowed word pairs of the notices form an inverted index.  Where a text holds
such a pair, the notice is aligned with the words around it within a narrow
band, which tolerates changed, missing and extra words.  Licence texts and the
headers of source files are long enough to be found by their word triples, and
are aligned without a band, so whole paragraphs may be missing or added.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files as files_of

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import PUNCTUATION, find_words, rolled, text_steps
from tessera.session import read_table

#: Common notices by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
}

_GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by "
    "the Free Software Foundation; either version {2} of the License, or (at your option) any later version. This {0} is distributed in the "
    "hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
    "PURPOSE. See the GNU {1}General Public License for more details."
)
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."

#: Standard headers of source files and works.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
    "implied. See the License for the specific language governing permissions and limitations under the License.",
    "GPL-2.0": _GNU.format("program", "", "2"),
    "GPL-3.0": _GNU.format("program", "", "3"),
    "LGPL-2.1": _GNU.format("library", "Lesser ", "2.1"),
    "LGPL-3.0": _GNU.format("library", "Lesser ", "3"),
    "AGPL-3.0": _GNU.format("program", "Affero ", "3"),
    "MPL-2.0": NOTICES["MPL-2.0"] + " If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "CC-BY-4.0": _CC.format("Attribution"),
    "CC-BY-SA-4.0": _CC.format("Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _CC.format("Attribution-NonCommercial"),
}

#: Share of a notice's words that a text must hold, in order.
MIN_COVERAGE = 0.8

#: Words of a fingerprint, and fingerprints of which the smallest is indexed.
GRAM = 2
WINNOW = 2

#: Words by which text and notice may drift apart.
BAND = 8

#: From this many words on, a notice is found by its word triples.
LONG = 32
TRIPLE = 3

#: Share of the triples that must be there.  A changed word breaks three, so 0.4 remain where a fifth of the words differ.
MIN_TRIPLES = 0.1


def templates() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of all notices, headers and licence texts."""
    files = sorted((files_of("tessera.llm") / "licence_texts").iterdir(), key=lambda file: file.name)
    return [*NOTICES.items(), *HEADERS.items(), *((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files)]


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in each run of ``window``."""
    if len(hashes) <= window:
        return np.array([int(hashes.argmin())]) if len(hashes) else np.zeros(0, np.int64)
    return np.unique([i + int(hashes[i : i + window].argmin()) for i in range(len(hashes) - window + 1)])


def align(notice: np.ndarray, words: np.ndarray, band: int = BAND) -> tuple[int, int, int]:
    """(words of the notice found in order, first, last matched word of the text).

    Longest common subsequence in a band around the diagonal; of equal ones
    the shortest stretch of text.
    """
    best: dict[int, tuple[int, int, int]] = {}  # by text position: (matches, start, end)
    nothing = (0, -len(words), 0)
    better = lambda x: (x[0], x[1] - x[2])
    for i, word in enumerate(notice.tolist()):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i - band), min(len(words), i + 2 * band + 1)):
            found = max(best.get(j, nothing), row.get(j - 1, nothing), key=better)
            if words[j] == word:
                before = best.get(j - 1, nothing)
                found = max(found, (before[0] + 1, before[1] if before[0] else j, j), key=better)
            row[j] = found
        best = row
    return max(best.values(), key=better, default=nothing)


def common_words(notice: list[int], words: list[int]) -> tuple[int, int]:
    """(length of the longest common subsequence, words of the shortest beginning of ``words`` that has it).

    Bit-parallel: the zero bits of the row mark where the length grows.
    """
    places: dict[int, int] = defaultdict(int)
    for j, word in enumerate(words):
        places[word] |= 1 << j
    every = (1 << len(words)) - 1
    row = every
    for word in notice:
        if found := row & places.get(word, 0):
            row = ((row + found) | (row - found)) & every
    grown = every & ~row
    return grown.bit_count(), grown.bit_length()


class LongNotices:
    """Index of the word triples that a long notice holds once."""

    def __init__(self, texts: list[np.ndarray]):
        self.texts = texts
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        self.least = np.zeros(len(texts))
        for k, words in enumerate(texts):
            if len(words) >= LONG:
                triples, first, times = np.unique(rolled(words, TRIPLE), return_index=True, return_counts=True)
                parts.append((triples[times == 1], first[times == 1], np.full((times == 1).sum(), k)))
                self.least[k] = MIN_TRIPLES * (times == 1).sum()
        triples, places, owners = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(triples, kind="stable")
        self.triples, self.places, self.owners = triples[order], places[order], owners[order]

    def find(self, words: np.ndarray, at: np.ndarray, min_coverage: float) -> Iterator[tuple[int, float, int, int, int, int]]:
        """(row, coverage, matches, first, last word, notice) of the long notices in a step of texts."""
        triples = rolled(words, TRIPLE)
        low, high = np.searchsorted(self.triples, triples), np.searchsorted(self.triples, triples, "right")
        sizes = high - low
        hits = np.repeat(np.arange(len(triples)), sizes)
        entry = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        places, owners = self.places[entry], self.owners[entry]
        pairs = (np.searchsorted(at, hits, "right") - 1) * len(self.texts) + owners
        order = np.argsort(pairs, kind="stable")
        hits, places, pairs = hits[order], places[order], pairs[order]
        lengths = np.array([len(x) for x in self.texts])[pairs % len(self.texts)]
        # A copy ends where the next one starts over, or where the text goes on without the notice.
        cut = (np.diff(pairs) != 0) | (np.diff(places) < -lengths[1:] / 2) | (np.diff(hits) > lengths[1:])
        edges = np.concatenate(([0], np.flatnonzero(cut) + 1, [len(hits)]))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if a == b or b - a < self.least[pairs[a] % len(self.texts)]:
                continue
            row, k = divmod(int(pairs[a]), len(self.texts))
            notice = self.texts[k]
            begin = max(int(at[row]), int(hits[a] - places[a]) - BAND)
            end = min(int(at[row + 1]), int(hits[b - 1] - places[b - 1]) + len(notice) + BAND)
            part = words[begin:end]
            if np.isin(notice, part).sum() < min_coverage * len(notice):
                continue
            matches, stop = common_words(notice.tolist(), part.tolist())
            if matches >= min_coverage * len(notice):
                size = common_words(notice[::-1].tolist(), part[:stop][::-1].tolist())[1]
                yield row, matches / len(notice), matches, begin + stop - size, begin + stop - 1, k


def find_licenses(
    docs: DataFrame, notices: Sequence[tuple[str, str]] | None = None, min_coverage: float = MIN_COVERAGE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licence notices of every text.

    ``notices`` are pairs of name and text, those of ``templates`` if not given.
    Returns one row per notice found: the id column, ``license``, ``coverage``
    (share of its words, in order) and ``start`` and ``end`` in bytes of UTF-8.
    Of notices that overlap, the one with most words found, less those missing, counts.  Texts that are null
    or hold no notice give no row; repeated rows give repeated results.
    """

    chosen = templates() if notices is None else list(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in chosen]
        texts = [find_words(d, o, PUNCTUATION)[0] for _, _, d, o in text_steps(pa.array([text for _, text in chosen], pa.string()), 1)]
        long = LongNotices(texts)
        index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, words in enumerate(texts):
            hashes = rolled(words if len(words) < LONG else words[:0], GRAM)
            for at in winnow(hashes, WINNOW).tolist():
                index[int(hashes[at])].append((k, at))
        wanted = np.array(sorted(index), np.uint64)
        for batch in batches:
            out = []
            for first, _, data, offsets in text_steps(batch.column(1)):
                words, starts, ends, at = find_words(data, offsets, PUNCTUATION)
                pairs = rolled(words, GRAM)
                if not len(pairs) or not len(wanted):
                    continue
                hits = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, pairs), len(wanted) - 1)] == pairs)
                rows = np.searchsorted(at, hits, "right") - 1
                regions = {(row, k, hit - place) for hit, row in zip(hits.tolist(), rows.tolist(), strict=True) for k, place in index[int(pairs[hit])]}
                found = set(long.find(words, at, min_coverage))
                for row, k, begin in regions:
                    low = max(int(at[row]), begin - BAND)
                    matches, a, b = align(texts[k], words[low : min(int(at[row + 1]), begin + len(texts[k]) + BAND)])
                    if matches and matches >= min_coverage * len(texts[k]):
                        found.add((row, matches / len(texts[k]), matches, low + a, low + b, k))
                taken: dict[int, list[tuple[int, int]]] = defaultdict(list)
                for row, coverage, _, a, b, k in sorted(found, key=lambda x: (x[0], len(texts[x[5]]) - 2 * x[2], -x[1], x[4] - x[3], x[3], x[5])):
                    if all(b < c or d < a for c, d in taken[row]):
                        taken[row].append((a, b))
                        base = int(offsets[row])
                        out.append((batch.column(0)[first + row].as_py(), names[k], coverage, int(starts[a]) - base, int(ends[b]) - base))
            kinds = [batch.schema.field(0).type, pa.string(), pa.float64(), pa.int64(), pa.int64()]
            columns = zip(*out, strict=True) if out else [[]] * 5
            fields = [id_col, "license", "coverage", "start", "end"]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], fields)

    rows = docs.select(F.col(id_col), F.col(text_col))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
