"""Decision trees and forests for two classes, with exact thresholds on any number of rows.

All trees grow together, one level at a time.  A feature with few distinct
values is counted: every partition adds up its rows per value and class, and
each tree picks its splits from the sums.  A feature with many values is not,
as its counts would grow with the rows.  Instead a copy of the rows is kept in
the order of that feature.  Each partition then tries every threshold among its
own values, starting from the class counts of the partitions before it.

Nodes, classes and row weights are kept as sets of rows with one bit per row.
A feature with two values, such as an indicator, is counted by the bits that its
set shares with them.

Forests weigh each row in each tree by a Poisson draw with mean 1, the limit of
sampling with replacement.  The draw depends on the columns that identify the row,
so a fit does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Row weight for each 16-bit random number: Poisson distributed with mean 1.
POISSON = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)

#: Least number of tasks that choose splits from the sums of all partitions.
MERGE_PARTITIONS = 16

#: Information, in bits per row, that a split must gain beyond rounding errors.
LEAST_GAIN = 1e-9

BEST = "tree int, node int, feature int, threshold double, gain double, left0 double, left1 double, all0 double, all1 double"


@dataclass(frozen=True)
class TreeModel:
    """Nodes are listed level by level.  Rows above a node's threshold go right; at an infinite one all stay left."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    importances: tuple[float, ...]

    @property
    def depth(self) -> int:
        """Levels down to the lowest split."""
        used = np.flatnonzero(np.isfinite(self.thresholds).any(axis=0))
        return int(used[-1] + 1).bit_length() if len(used) else 0

    def probability(self, features: str = "features") -> Column:
        """Probability of class 1: the mean of its share in the leaves that a row reaches."""
        levels = self.leaves.shape[1].bit_length() - 1

        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            x = np.ascontiguousarray(np.stack(rows.to_numpy()).T) if len(rows) else np.zeros((1, 0))
            total = np.zeros(len(rows))
            for split, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
                total += leaf[_nodes(x, split, threshold, levels)]
            return pd.Series(total / len(self.leaves))

        return score(features)


def _nodes(x: np.ndarray, features: np.ndarray, thresholds: np.ndarray, level: int) -> np.ndarray:
    """Node of one tree's level that each column of ``x`` reaches."""
    node = np.zeros(x.shape[1], np.uint8 if level <= 8 else np.int64)
    for depth in range(level):
        right = np.zeros(x.shape[1], bool)
        for k in range(2**depth):
            split = 2**depth - 1 + k
            if thresholds[split] < math.inf:
                right |= (node == k) & (x[features[split]] > thresholds[split])
        node = 2 * node + right
    return node


def _weights(draw: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """Weight of each row in one tree, from the row's hash mixed with the tree's number."""
    z = draw + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z >>= np.uint64(48)
    return POISSON[z.view(np.int64)]


def _row_set(chosen: np.ndarray) -> np.ndarray:
    """Rows as bits of 64-bit words, for truth values in the last axis."""
    packed = np.packbits(chosen, axis=-1)
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    words[..., : packed.shape[-1]] = packed
    return words.view(np.uint64)


def _size(sets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sets).sum(axis=-1, dtype=np.int64)


def _bits(counts: np.ndarray) -> np.ndarray:
    """Entropy times the number of rows, for class counts in the last axis."""
    part = counts * np.log2(np.maximum(counts, 1))
    whole = counts.sum(-1)
    return whole * np.log2(np.maximum(whole, 1)) - part.sum(-1)


def _best_threshold(counts: np.ndarray, before: np.ndarray, total: np.ndarray, values: np.ndarray, upper: np.ndarray) -> tuple | None:
    """(gain, threshold, left counts) of the best split above one of the ``values``, or None if none gains.

    ``counts`` has the classes of each value, ``before`` those of all lower
    values; ``upper`` has the next value of any row, or the same one if it goes on elsewhere.
    """
    left = before + counts.cumsum(axis=0)
    right = total - left
    gain = np.where((left.sum(1) > 0) & (right.sum(1) > 0) & (upper > values), _bits(total) - _bits(left) - _bits(right), 0.0)
    at = int(gain.argmax())
    if gain[at] <= LEAST_GAIN * total.sum():
        return None
    return float(gain[at]), float((values[at] + upper[at]) / 2), left[at]


@dataclass(frozen=True)
class Level:
    """What a task needs to grow one level: the trees so far and the features that each node tries."""

    features: np.ndarray
    thresholds: np.ndarray
    tried: np.ndarray
    level: int
    seed: int | None


class Members:
    """The rows of a partition that each node of a tree holds, with their weights."""

    def __init__(self, now: Level, draw: np.ndarray, label: np.ndarray, x: np.ndarray):
        self.now, self.draw, self.x = now, draw, x
        self.classes = _row_set(np.stack((label == 0, label == 1)))
        self.right: dict[tuple[int, float], np.ndarray] = {}

    def above(self, feature: int, threshold: float) -> np.ndarray:
        """Rows on the right of a split; many trees share one."""
        key = int(feature), float(threshold)
        if key not in self.right:
            self.right[key] = _row_set(self.x[key[0]] > key[1])
        return self.right[key]

    def grow(self, tree: int) -> None:
        """Turn to another tree."""
        now = self.now
        self.weight = np.ones(len(self.draw), np.uint8) if now.seed is None else _weights(self.draw, tree, now.seed)
        self.digits = 2 ** np.arange(int(self.weight.max()).bit_length())
        # For each class and binary digit of the weight, the rows that have it.
        self.parts = self.classes[:, None] & _row_set(self.weight & self.digits.astype(np.uint8)[:, None])
        self.nodes = [np.bitwise_or.reduce(self.parts, axis=(0, 1))]
        for depth in range(now.level):
            splits = range(2**depth - 1, 2 ** (depth + 1) - 1)
            right = [self.above(now.features[tree, i], now.thresholds[tree, i]) for i in splits]
            self.nodes = [side for node, r in zip(self.nodes, right) for side in (node & ~r, node & r)]

    def totals(self, node: int) -> np.ndarray:
        """Weight of each class in a node."""
        return _size(self.parts & self.nodes[node]) @ self.digits

    def shared(self, node: int, sets: np.ndarray) -> np.ndarray:
        """Weight of each class in what a node shares with each of some sets of rows."""
        return _size(sets[:, None, None] & (self.parts & self.nodes[node])) @ self.digits

    def rows(self, node: int) -> np.ndarray:
        """Numbers of a node's rows, in order."""
        return np.flatnonzero(np.unpackbits(self.nodes[node].view(np.uint8), count=len(self.draw)).view(bool))


def _read(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...] | None:
    """Draw, label, order and features (one line each) of a partition."""
    found = [b for b in batches if len(b)]
    if not found:
        return None
    draw, label, by = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in found]) for c in range(3))
    x = np.concatenate([b.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1) for b in found])
    return draw.view(np.uint64), label, by, np.ascontiguousarray(x.T)


def _few_values(rows: DataFrame, most: int) -> dict[int, np.ndarray]:
    """Sorted distinct values of each feature that has at most ``most`` of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            x = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) if len(batch) else np.zeros((0, 0))
            for f, column in enumerate(x.T):
                if len(seen.get(f, ())) <= most:
                    seen[f] = np.union1d(seen.get(f, []), column)[: most + 1]
        for f, values in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), f)), pa.array(values)], ["feature", "value"])

    sets = rows.mapInArrow(run, "feature long, value double").groupBy("feature").agg(F.collect_set("value").alias("found"))
    return {r.feature: np.array(r.found) for r in sets.where(F.size("found") <= most).withColumn("found", F.sort_array("found")).collect()}


def _counted_splits(rows: DataFrame, now: Level, values: dict[int, np.ndarray], parts: int) -> list:
    """Best split of each node over the features with few values; feature -1 if none gains."""
    n_trees, n_nodes, _ = now.tried.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _read(batches)
        if read is None:
            return
        draw, label, _, x = read
        members = Members(now, draw, label, x)
        pairs = {f: i for i, f in enumerate(f for f, v in values.items() if len(v) == 2)}
        upper = _row_set(np.array([x[f] == values[f][1] for f in pairs])) if pairs else None
        cells = {f: 2 * np.searchsorted(v, x[f]) + label for f, v in values.items() if f not in pairs}
        for tree in range(n_trees):
            members.grow(tree)
            sums = []
            for k in range(n_nodes):
                total, tried = members.totals(k), now.tried[tree, k].tolist()
                sums.append(total)
                halves = [f for f in tried if f in pairs]
                high = dict(zip(halves, members.shared(k, upper[[pairs[f] for f in halves]]))) if halves else {}
                rows = members.rows(k) if any(f in cells for f in tried) else None
                for f in tried:
                    if f in high:
                        sums += [total - high[f], high[f]]
                    elif f in cells:
                        sums.append(np.bincount(cells[f][rows], members.weight[rows], 2 * len(values[f])))
            line = np.concatenate(sums).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.ListArray.from_arrays([0, len(line)], pa.array(line))], ["tree", "counts"])

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        tree, sums, at, found = int(group["tree"].iloc[0]), np.sum(np.stack(group["counts"].to_numpy()), axis=0).reshape(-1, 2), 0, []
        for k in range(n_nodes):
            total, at = sums[at], at + 1
            best = (0.0, math.inf, total)
            feature = -1
            for f in now.tried[tree, k]:
                if f in values:
                    v = values[f]
                    counts, at = sums[at : at + len(v)], at + len(v)
                    used = counts.any(axis=1)
                    split = _best_threshold(counts[used], np.zeros(2), total, v[used], np.append(v[1:], v[-1])[used]) if used.any() else None
                    if split and split[0] > best[0]:
                        best, feature = split, int(f)
            found.append((tree, k, feature, best[1], best[0], *best[2], *total))
        return pd.DataFrame(found, columns=[c.split()[0] for c in BEST.split(", ")])

    # A fixed number of partitions: the sums are small but take long to search, so they must not be merged into one task.
    sums = rows.mapInArrow(count, "tree int, counts array<double>").repartition(parts, "tree")
    return sums.groupBy("tree").applyInPandas(choose, BEST).collect()


def _ordered_splits(ordered: DataFrame, now: Level, many: list[int]) -> list:
    """Best split of each node over the features with many values, for nodes where one gains."""
    wanted = {f: [(int(t), int(k)) for t, k in np.argwhere((now.tried == f).any(axis=2))] for f in many}

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """For each feature in a partition: its values in order, the classes and the members of nodes."""
        read = _read(batches)
        if read is None:
            return
        draw, label, by, x = read
        for f in np.unique(by).tolist():
            mine = np.flatnonzero(by == f)
            mine = mine[x[f, mine].argsort(kind="stable")]
            part = x[:, mine]
            yield f, part[f], label[mine], Members(now, draw[mine], label[mine], part)

    def each(f: int, members: Members) -> Iterator[tuple[int, int]]:
        """The nodes that try a feature, after turning to their trees."""
        last = -1
        for tree, k in wanted[f]:
            if tree != last:
                members.grow(tree)
                last = tree
            yield tree, k

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for f, values, _, members in stretches(batches):
            sums = np.array([members.totals(k) for _, k in each(f, members)], float).ravel()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "feature": f, "low": values[0], "sums": sums}])

    before, total, after = {}, {}, {}
    sums = ordered.mapInArrow(add_up, "part long, feature long, low double, sums array<double>").collect()
    for r in sorted(sums, key=lambda r: (r.feature, r.part)):
        start = total.get(r.feature, np.zeros((len(wanted[r.feature]), 2)))
        before[r.part, r.feature] = start
        total[r.feature] = start + np.reshape(r.sums, (-1, 2))
    for r in sorted(sums, key=lambda r: (r.feature, -r.part)):
        after[r.part, r.feature] = after.get(r.feature, -math.inf)
        after[r.feature] = r.low

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = TaskContext.get().partitionId(), []
        for f, values, label, members in stretches(batches):
            # The next value after each row's own.
            upper = np.append(values, after[part, f])[np.searchsorted(values, values, "right")]
            for (tree, k), start, whole in zip(each(f, members), before[part, f], total[f]):
                # The lowest value is tried for every node, as its rows may all be in ``start``.
                rows = np.append(0, members.rows(k))
                weight = members.weight[rows].astype(float)
                weight[0] = 0
                first = np.flatnonzero(np.append(True, values[rows[1:]] != values[rows[:-1]]))
                counts = np.add.reduceat(np.column_stack((weight * (label[rows] == 0), weight * (label[rows] == 1))), first)
                split = _best_threshold(counts, start, whole, values[rows[first]], upper[rows[first]])
                if split:
                    found.append((tree, k, f, split[1], split[0], *split[2], *whole))
        if found:
            names = [c.split()[0] for c in BEST.split(", ")]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=names).astype(dict.fromkeys(names[:3], "int32")), preserve_index=False)

    order = F.struct("gain", -F.col("feature"), -F.col("threshold"))
    best = ordered.mapInArrow(scan, BEST).groupBy("tree", "node").agg(F.max_by(F.struct("*"), order).alias("best"))
    return best.select("best.*").collect()


def fit_trees(rows: DataFrame, n_features: int, n_trees: int = 1, depth: int = 4, n_tried: int | None = None,
              seed: int = 99, most_values: int = 1024) -> TreeModel:
    """Fit entropy trees on ``features`` (array of doubles without nulls) and ``label`` (0 or 1).

    One tree learns from all rows alike; several weigh them by random draws,
    for which the other columns of ``rows`` identify a row.  Each node tries
    ``n_tried`` features (all if None) and every threshold midway between
    neighbouring values.  ``rows`` are read once for each level, so they should
    be stored or cached; a task holds one partition of them.
    """
    parts = rows.rdd.getNumPartitions()
    keys = [c for c in rows.columns if c not in ("features", "label", "vec")]
    base = rows.select(F.xxhash64(*keys).alias("draw"), F.col("label").cast("long").alias("label"), F.lit(0).alias("by"), "features")
    values = _few_values(base, most_values)
    many = [f for f in range(n_features) if f not in values] if values or base.take(1) else []
    if many:
        copies = base.withColumn("by", F.explode(F.array(*map(F.lit, many)))).withColumn("value", F.col("features")[F.col("by")])
        ordered = copies.repartitionByRange(len(many) * parts, "by", "value", "draw").drop("value").persist()
    features, thresholds = np.zeros((n_trees, 2**depth - 1), np.int64), np.full((n_trees, 2**depth - 1), math.inf)
    leaves, gains = np.zeros((n_trees, 2**depth)), np.zeros((n_trees, n_features))
    for level in range(depth):
        chance = np.random.default_rng([seed, level]).random((n_trees, 2**level, n_features))
        tried = np.sort(chance.argsort(axis=2)[:, :, : n_tried or n_features], axis=2)
        now = Level(features.copy(), thresholds.copy(), tried, level, seed if n_trees > 1 else None)
        best = {(r.tree, r.node): r for r in _counted_splits(base, now, values, max(parts, MERGE_PARTITIONS))}
        for r in _ordered_splits(ordered, now, many) if many else ():
            old = best[r.tree, r.node]
            if (r.gain, -r.feature) > (old.gain, -old.feature):
                best[r.tree, r.node] = r
        for (tree, node), r in best.items():
            if r.feature >= 0:
                features[tree, 2**level - 1 + node], thresholds[tree, 2**level - 1 + node] = r.feature, r.threshold
                gains[tree, r.feature] += r.gain
            if level == depth - 1:
                right0, right1 = r.all0 - r.left0, r.all1 - r.left1
                leaves[tree, 2 * node] = r.left1 / max(r.left0 + r.left1, 1)
                leaves[tree, 2 * node + 1] = right1 / max(right0 + right1, 1)
    if many:
        ordered.unpersist()
    shares = (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
    return TreeModel(features, thresholds, leaves, tuple((shares / max(shares.sum(), 1e-300)).tolist()))
