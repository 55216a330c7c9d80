"""Removal of long byte strings that a corpus holds more than once.

Every byte that a 200-byte string covers goes if that string also starts
anywhere else.  Texts are far too long to sort all their suffixes, so only
promising ones take part:

1. In each 200-byte window the 64-byte string of the smallest hash is its
   anchor.  Equal windows have equal anchors, at one place in the window.
2. Anchors that occur once are dropped.  The surroundings of the others, just
   as long as their windows reach, meet by the hash of the anchor.
3. There the suffixes that start in these surroundings are merge-sorted by
   the hash of their first 200 bytes, which prefix polynomial hashes give at
   once.  Neighbours with equal hashes are compared byte by byte.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import byte_codes, mix, powers, text_steps
from tessera.session import read_table

WINDOW = 200
ANCHOR = 64

#: Anchors that one window chooses from.
CHOICE = WINDOW - ANCHOR + 1

#: Documents of one exchange unit.
UNIT_ROWS = 4096

#: Longest stretch that is searched for anchors at once; longer texts are taken in overlapping parts.
PART_BYTES = 1 << 24

#: Bytes of surroundings after which a task hands on what it has.
FLUSH_BYTES = 32 << 20

#: Bytes of surroundings whose suffixes are sorted at once, about.
SORT_BYTES = 2 << 20

_BASE = 0xD1342543DE82EF95
_CODES = byte_codes(fold_case=False)


class _Powers:
    up = powers(_BASE, 1 << 20)
    down = powers(pow(_BASE, -1, 2**64), 1 << 20)


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    if len(data) >= len(_Powers.up):
        _Powers.up, _Powers.down = powers(_BASE, len(data) + 1), powers(pow(_BASE, -1, 2**64), len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _Powers.up[: len(data)], out=total[1:])
    return mix((total[length:] - total[:-length]) * _Powers.down[: len(data) - length + 1])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, position, first window, last window) of each anchor of adjoining texts."""
    hashes = rolling(data, ANCHOR)
    starts = np.arange(len(data) - WINDOW + 1)
    if not len(starts) or len(data) > PART_BYTES:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    place = np.uint64(PART_BYTES - 1)
    least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= CHOICE:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(starts)], least[CHOICE - size :][: len(starts)])
    ends = offsets[np.searchsorted(offsets, starts, "right")]
    inside = starts + WINDOW <= ends
    chosen = np.where(inside, (least & place).astype(np.int64), -1)
    first = np.flatnonzero(np.diff(chosen, prepend=-2))
    last = np.append(first[1:], len(chosen)) - 1
    real = chosen[first] >= 0
    first, last = first[real], last[real]
    return mix(hashes[chosen[first]]), chosen[first], first, last  # mixed, as smallest hashes lie close together


def text_anchors(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, hashes, first windows, last windows) of every text."""
    for row, end, data, offsets in text_steps(texts):
        for shift in range(0, max(1, len(data) - WINDOW + 1), PART_BYTES - WINDOW + 1) if end == row + 1 else (0,):
            part = data[shift : shift + PART_BYTES]
            hashes, _, first, last = anchors(part, np.array([0, len(part)]) if end == row + 1 else offsets)
            cuts = np.searchsorted(first, offsets[1:-1])
            for i, (h, a, b) in enumerate(zip(np.split(hashes, cuts), np.split(first, cuts), np.split(last, cuts), strict=True)):
                if len(h):
                    yield row + i, h, a - offsets[i] + shift, b - offsets[i] + shift


def repeated_anchors(texts: DataFrame) -> DataFrame:
    """``key`` and ``windows`` (hash, first and last window of each repeated anchor) of texts that have any."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = np.uint64(2**64 // buckets + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for whole in batches:
            for start in range(0, len(whole), UNIT_ROWS):
                batch = whole.slice(start, UNIT_ROWS)
                found = [(h, np.full(len(h), row), a, b - a) for row, h, a, b in text_anchors(batch.column(1))]
                hashes, rows, first, more = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
                order = np.argsort(hashes)
                hashes = hashes[order].astype(np.uint64)
                places = ((first << 24) | (rows << 8) | more)[order].astype(np.int64)
                edges = np.searchsorted(hashes, np.arange(1, buckets, dtype=np.uint64) * step)
                head = np.asarray(batch.column(0), np.int64).tobytes()
                unit, number = (part << 32) + number, number + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(range(buckets), pa.int32()),
                        pa.array([unit] * buckets, pa.int64()),
                        pa.array([x.tobytes() for x in np.split(hashes, edges)], pa.binary()),
                        pa.array([x.tobytes() for x in np.split(places, edges)], pa.binary()),
                        pa.array([head] + [None] * (buckets - 1), pa.binary()),
                    ],
                    ["bucket", "unit", "hashes", "places", "head"],
                )

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        arrays = [np.frombuffer(x, np.uint64) for x in group["hashes"]]
        every = np.sort(np.concatenate(arrays))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        keep = [np.isin(x, twice, assume_unique=False) for x in arrays]
        places = [np.frombuffer(x, np.int64)[k].tobytes() for x, k in zip(group["places"], keep, strict=True)]
        hashes = [x[k].tobytes() for x, k in zip(arrays, keep, strict=True)]
        return pd.DataFrame({"unit": group["unit"], "hashes": hashes, "places": places, "head": group["head"]})

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(next(x for x in group["head"] if x is not None), np.int64)
        hashes = np.concatenate([np.frombuffer(x, np.int64) for x in group["hashes"]])
        places = np.concatenate([np.frombuffer(x, np.int64) for x in group["places"]])
        rows, first, more = (places >> 8) & 0xFFFF, places >> 24, places & 0xFF
        order = np.argsort(rows, kind="stable")
        table = np.stack((hashes, first, first + more), axis=1)[order]
        found, starts = np.unique(rows[order], return_index=True)
        return pd.DataFrame({"key": keys[found], "windows": [x.tobytes() for x in np.split(table, starts[1:])] if len(found) else []})

    packed = texts.select("key", "text").mapInArrow(cut, "bucket int, unit long, hashes binary, places binary, head binary")
    kept = packed.groupBy("bucket").applyInPandas(repeated, "unit long, hashes binary, places binary, head binary")
    return kept.groupBy("unit").applyInPandas(gather, "key long, windows binary")


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around repeated anchors; equal ones of a task become one row with all their places."""

    def rows(found: dict[tuple[int, bytes], list[int]]) -> pa.RecordBatch:
        places = [np.array(x, np.int64).tobytes() for x in found.values()]
        columns = [pa.array([k[0] for k in found], pa.int64()), pa.array([k[1] for k in found], pa.binary()), pa.array(places, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "bytes", "places"])

    found: dict[tuple[int, bytes], list[int]] = defaultdict(list)
    size = 0
    for batch in batches:
        names = batch.schema.names
        for key, text, windows in zip(*(batch.column(names.index(n)) for n in ("key", "text", "windows")), strict=True):
            data, key = text.cast(pa.binary()).as_py(), key.as_py()
            for anchor, first, last in np.frombuffer(windows.as_py(), np.int64).reshape(-1, 3).tolist():
                around = data[first : last + WINDOW]
                places = found[anchor, around]
                size += 16 if places else len(around) + 16
                places += key, first
            if size > FLUSH_BYTES:
                yield rows(found)
                found.clear()
                size = 0
    if found:
        yield rows(found)


def equal_windows(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the window at each position of adjoining surroundings starts anywhere else, too."""
    ends = np.cumsum(lengths)
    hashes = rolling(data, WINDOW)
    starts = np.flatnonzero(np.arange(len(hashes)) + WINDOW <= np.repeat(ends, lengths)[: len(hashes)])
    order = starts[np.argsort(hashes[starts], kind="stable")]
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    left, right = order[same], order[same + 1]
    # A pair that continues the pair one byte before it is equal if its last bytes are.
    partner = np.full(len(data) + 1, -2)
    partner[left] = right
    fresh = np.flatnonzero(partner[left - 1] != right - 1)
    equal = data[left + WINDOW - 1] == data[right + WINDOW - 1]
    views = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
    for i in range(0, len(fresh), 1 << 14):
        part = fresh[i : i + (1 << 14)]
        equal[part] = (views[left[part]] == views[right[part]]).all(axis=1)
    out = np.zeros(len(data), bool)
    out[left[equal]] = out[right[equal]] = True
    return out


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of all surroundings of a task; returns ``key`` and packed covered intervals."""
    table = pa.Table.from_batches(list(batches), pa.schema([("anchor", pa.int64()), ("bytes", pa.binary()), ("places", pa.binary())]))
    if not len(table):
        return
    table = table.sort_by("anchor")
    anchor = table["anchor"].to_numpy()
    sizes = np.array([len(x.as_py()) for x in table["bytes"]])
    total, first = np.cumsum(sizes), np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1 if anchor[0] > -(2**63) else 1))
    begin = 0
    covered: dict[int, list[int]] = defaultdict(list)
    while begin < len(table):
        after = np.searchsorted(total, (total[begin - 1] if begin else 0) + SORT_BYTES, "right")
        next_first = np.searchsorted(first, max(after, begin + 1))
        end = int(first[next_first]) if next_first < len(first) else len(table)  # an anchor stays whole
        part = table.slice(begin, end - begin)
        lengths = sizes[begin:end]
        found = equal_windows(np.frombuffer(b"".join(part["bytes"].to_pylist()), np.uint8), lengths)
        at = 0
        for length, places in zip(lengths.tolist(), part["places"].to_pylist(), strict=True):
            if len(places) > 16:  # the whole surroundings occur again within one task
                runs = [(0, length)]
            else:
                own = found[at : at + length]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist() if own.any() else []
                runs = [(a, b + WINDOW - 1) for a, b in zip(edges[::2], edges[1::2], strict=True)]
            at += length
            if runs:
                for key, start in np.frombuffer(places, np.int64).reshape(-1, 2).tolist():
                    for a, b in runs:
                        covered[key] += start + a, start + b
        begin = end
    columns = [pa.array(list(covered), pa.int64()), pa.array([np.array(x, np.int64).tobytes() for x in covered.values()], pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, ["key", "covered"])


def union(intervals: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and adjoining intervals joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(map(tuple, intervals.reshape(-1, 2).tolist())):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes of repeated 200-byte strings.

    Returns one row per row of ``docs``: the id column, ``n_bytes``,
    ``removed`` (array of start and end of each removed stretch, in bytes of
    UTF-8) and ``kept`` (the remaining bytes).  A null text counts as empty.
    Ids may be null; a repeated row is a repeated text like any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(id_col, text).alias("key"))
    windows = repeated_anchors(texts).dropDuplicates(["key"]).hint("shuffle_hash")
    around = texts.join(windows, "key").select("id", "key", "text", "windows")
    met = around.mapInArrow(surroundings, "anchor long, bytes binary, places binary").repartition("anchor")
    covered = met.mapInArrow(compare, "key long, covered binary").groupBy("key").agg(F.collect_list("covered").alias("covered"))
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, parts in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                data = text.as_py()
                spans = union(np.frombuffer(b"".join(parts.as_py() or []), np.int64))
                edges = [0, *(x for span in spans for x in span), len(data)]
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if spans else data)
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            sizes = pa.array([len(x) + sum(s["end"] - s["start"] for s in r) for x, r in zip(kept, removed, strict=True)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(removed, spans_type), pa.array(kept, pa.binary())], [id_col, "n_bytes", "removed", "kept"])

    joined = texts.join(covered.hint("shuffle_hash"), "key", "left").select("id", "text", "covered", "key")
    return joined.mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without repeated passages, as sizes and a digest."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
