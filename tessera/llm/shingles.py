"""Word-shingle hashes of whole texts, computed for many documents at once.

Words are runs of bytes other than ASCII white space; A-Z count as a-z.  A
document's set holds the distinct shingles of ``width`` consecutive words, the
whole sequence where it has fewer words, and nothing where it has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

#: Bytes of text that one vectorised step takes (a longer document is one step of its own).
STEP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_FACTOR = 0xC2B2AE3D27D4EB4F
_INVERSE = pow(_BASE, -1, 2**64)


def byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit number for each byte; with ``fold_case`` A-Z share those of a-z."""
    codes = np.random.Generator(np.random.PCG64(20_240_229)).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal, different ones different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the hash base, grown to the longest step seen."""

    codes = byte_codes(fold_case=True)
    up = powers(_BASE, STEP_BYTES + 1)
    down = powers(_INVERSE, STEP_BYTES + 1)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            cls.up, cls.down = powers(_BASE, n), powers(_INVERSE, n)


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def text_steps(texts: pa.Array, most: int = STEP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into steps: (first row, row after the last, bytes, row offsets in them).

    Null texts count as empty.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    if texts.null_count:
        lengths = np.where(texts.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
        if lengths.sum() != offsets[-1] - offsets[0]:
            return (yield from text_steps(texts.fill_null(b""), most))
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


#: For texts that may differ in punctuation: only letters, digits and bytes beyond ASCII make words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def find_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends, number of words before each row and in all) of one step."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    _Tables.reach(n + 1)
    word = ~separators[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], word[:-1]))
    after = np.concatenate((word[1:], [False]))
    starts = np.flatnonzero(word & (~before | cut[:-1]))
    ends = np.flatnonzero(word & (~after | cut[1:])) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_Tables.codes[data] * _Tables.up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * _Tables.down[starts]), starts, ends, np.searchsorted(starts, offsets)


def rolled(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on."""
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k, factor in enumerate(powers(_FACTOR, width)):
        out += words[k : k + len(out)] * factor
    return mix(out)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in order."""
    factors = powers(_FACTOR, width)
    for first, end, data, offsets in text_steps(texts):
        words, _, _, at = find_words(data, offsets)
        every = rolled(words, width)
        for i in range(end - first):
            a, b = at[i], at[i + 1]
            if b - a >= width:
                yield np.unique(every[a : b - width + 1])
            elif b > a:
                yield mix((words[a:b] * factors[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
