"""Counts of points within a distance, without listing the pairs.

Where sites and points are both dense, the pairs of a site and a point near
it grow with the product of the two.  Only their number is asked for, so the
plane is cut into tiles, and the points of a tile are sorted into thin strips.
The part of a strip that lies well inside the circle around a site is counted
by two searches in the sorted points.  Only points next to the circle are
measured one by one, and the strips get thinner where points are dense.

A site goes to every tile that its circle touches, a point to its own one.
Equal points are counted first.  The rows of a crowded tile are dealt over
several groups, each part of the sites meeting each part of the points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Side of a tile, in units of the coordinates, unless the distance asks for a larger one.
TILE = 0.01

#: Points and sites that meet in one group, about.
POINTS_PER_GROUP = 2_000_000
SITES_PER_GROUP = 200_000

#: Strips, and points next to a circle, that are looked at in one step.
STEP = 1 << 17

_TILE = ["_tx", "_ty"]


def _measured(site: np.ndarray, first: np.ndarray, last: np.ndarray, sites: tuple, points: tuple, d: float) -> np.ndarray:
    """Per site the points at distance <= d among those from ``first`` to ``last``, tested one by one."""
    (sx, sy), (x, y, n) = sites, points
    found, size = np.zeros(len(sx)), last - first
    steps = np.flatnonzero(np.diff(np.cumsum(size) // STEP)) + 1
    for who, start, length in zip(*(np.split(a, steps) for a in (site, first, size))):
        at = np.arange(length.sum()) + np.repeat(start - (np.cumsum(length) - length), length)
        near = np.repeat(who, length)
        dx, dy = sx[near] - x[at], sy[near] - y[at]
        found += np.bincount(near, n[at] * (np.sqrt(dx * dx + dy * dy) <= d), len(sx))
    return found


def _counts(sx: np.ndarray, sy: np.ndarray, x: np.ndarray, y: np.ndarray, n: np.ndarray, d: float) -> np.ndarray:
    """Sum of ``n`` over the points (x, y) at distance <= d of each site (sx, sy)."""
    # Whatever is nearer to the circle than rounding can shift it is measured.
    slack = 1e-9 * d + 1e-12 * max(np.abs(a).max() for a in (sx, sy, x, y))
    box = max(np.ptp(x), 2 * d) * max(np.ptp(y), 2 * d)
    in_reach = len(x) * min(1.0, 4 * d * d / box) if box > 0 else len(x)
    height = max(2 * d / np.clip(np.sqrt(in_reach) / 4, 2, 256), slack, 1e-300)
    y0 = y.min()
    strip_of = lambda v: np.floor((v - y0) / height)
    order = np.lexsort((x, strip_of(y)))
    x, y, n = x[order], y[order], n[order]
    strips, strip = np.unique(strip_of(y), return_inverse=True)
    by_x, width, upto = np.sort(x), len(x) + 1, np.concatenate(([0], np.cumsum(n)))
    # Points are in the order of (strip, number of points further left).
    keys = strip * width + np.searchsorted(by_x, x)
    position = lambda s, v, side: np.searchsorted(keys, s * width + np.searchsorted(by_x, v, side))

    low = np.searchsorted(strips, strip_of(sy - d - slack))
    met = np.searchsorted(strips, strip_of(sy + d + slack), "right") - low
    found = np.zeros(len(sx))
    for block in np.split(np.arange(len(sx)), np.flatnonzero(np.diff(np.cumsum(met) // STEP)) + 1):
        bx, by, many = sx[block], sy[block], met[block]
        site = np.repeat(np.arange(len(block)), many)
        s = np.arange(many.sum()) + np.repeat(low[block] - (np.cumsum(many) - many), many)
        below = y0 + strips[s] * height - by[site] - slack
        above = below + height + 2 * slack
        least = np.maximum(0, np.maximum(below, -above))
        most = np.maximum(np.abs(below), np.abs(above))
        outer = np.sqrt(np.maximum((d + slack) ** 2 - least**2, 0)) + slack
        inner = np.sqrt(np.maximum((d - slack) ** 2 - most**2, 0)) - slack
        sure = (most < d - slack) & (inner > 0)
        first, last = position(s, bx[site] - outer, "left"), position(s, bx[site] + outer, "right")
        start = np.where(sure, position(s, bx[site] - inner, "left"), last)
        end = np.where(sure, position(s, bx[site] + inner, "right"), last)
        edges = np.concatenate((site, site)), np.concatenate((first, end)), np.concatenate((start, last))
        found[block] = np.bincount(site, upto[end] - upto[start], len(block)) + _measured(*edges, (bx, by), (x, y, n), d)
    return found.astype(np.int64)


def _parts(rows: DataFrame, most: int, name: str) -> DataFrame:
    """Crowded tiles and the number of parts that their rows are dealt to; there are fewer of them than rows / most."""
    parts = rows.groupBy(*_TILE).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))
    return F.broadcast(parts.where(F.col(name) > 1))


def count_within(sites: DataFrame, points: DataFrame, d: float, key: str) -> DataFrame:
    """Number of ``points`` (x, y) at planar distance <= d of the ``sites`` (``key``, x, y): ``key``, n.

    Coordinates are finite.  Sites without such points may be absent.  Equal
    points count each time, and sites of the same key add up.  d < 0 finds nothing.
    """
    sites = sites.select(key, "x", "y").where(F.lit(d >= 0))
    side = max(TILE, 4 * d)
    tile = lambda c, shift=0.0: F.floor((F.col(c) + shift) / side)
    reach = d * (1 + 1e-6) + 1e-9  # rounding must not cut off points at the very edge
    around = sites
    for t, c in zip(_TILE, "xy"):
        around = around.withColumn(t, F.explode(F.sequence(tile(c, -reach), tile(c, reach))))
    own_tile = {t: tile(c) for t, c in zip(_TILE, "xy")}
    distinct = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")).withColumns(own_tile)
    site_parts = _parts(around, SITES_PER_GROUP, "_sites")
    point_parts = _parts(points.select("x", "y").withColumns(own_tile), POINTS_PER_GROUP, "_points")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, for every part of the other side."""
        known = rows.join(site_parts, _TILE, "left").join(point_parts, _TILE, "left").fillna(1, ["_sites", "_points"])
        part = F.pmod(F.xxhash64(*rows.columns), F.col(own)).cast("int")
        return known.select(*rows.columns, part.alias(f"{own}_part"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_part"))

    def count(near: pa.Table, far: pa.Table) -> pa.Table:
        if not len(near) or not len(far):
            return pa.table({key: near[key][:0], "n": pa.array([], pa.int64())})
        columns = [t[c].to_numpy() for t, c in ((near, "x"), (near, "y"), (far, "x"), (far, "y"), (far, "n"))]
        return pa.table({key: near[key], "n": _counts(*columns, d)})

    group = [*_TILE, "_sites_part", "_points_part"]
    pairs = dealt(around, "_sites", "_points").groupBy(*group).cogroup(dealt(distinct, "_points", "_sites").groupBy(*group))
    kind = sites.schema[key].dataType.simpleString()
    return pairs.applyInArrow(count, f"`{key}` {kind}, n bigint").groupBy(key).agg(F.sum("n").alias("n"))
