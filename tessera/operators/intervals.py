"""Interval joins of positioned rows (samples) against [start, stop] intervals.

Joining on the recording key alone would pair every sample of a recording
with every interval of it.  Instead positions are cut into fixed buckets:
each interval is clipped to the positions present and sent to the buckets
it overlaps, each sample goes to its own bucket, and the join is an
equi-join on (key, bucket) plus the exact bounds test.  A key holding a
large share of all rows is spread over many buckets.  The interval side is
small; adaptive execution turns the join into a broadcast join at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Positions per bucket of the interval join.
BUCKET = 2048


def bucketed_intervals(points: DataFrame, intervals: DataFrame, keys: Sequence[str], pos: str = "sample_idx",
                       start: str = "start_sample", stop: str = "stop_sample", bucket: int = BUCKET,
                       bounds: DataFrame | None = None) -> DataFrame:
    """Intervals clipped to the positions present per key, one row per bucket they overlap.

    ``bounds`` (keys, ``_lo``, ``_hi``) gives the first and last position of
    each key where they are known; otherwise the points are read for them.

    Columns: ``_iv_<key>``..., ``_iv_start``, ``_iv_stop``, ``_b``.  Intervals
    with start after stop, or outside the positions present, produce no row.
    """
    if bounds is None:
        bounds = points.groupBy(*keys).agg(F.min(pos).alias("_lo"), F.max(pos).alias("_hi"))
    clipped = intervals.select(*keys, start, stop).where(F.col(start) <= F.col(stop)).join(bounds, list(keys))
    clipped = clipped.withColumns({
        "_from": F.greatest(F.col(start), F.col("_lo")),
        "_to": F.least(F.col(stop), F.col("_hi")),
    }).where(F.col("_from") <= F.col("_to"))
    spread = clipped.withColumn("_b", F.explode(F.sequence(F.floor(F.col("_from") / bucket),
                                                           F.floor(F.col("_to") / bucket))))
    return spread.select(*[F.col(k).alias(f"_iv_{k}") for k in keys], F.col(start).alias("_iv_start"),
                         F.col(stop).alias("_iv_stop"), "_b")


def merged_intervals(intervals: DataFrame, keys: Sequence[str], start: str = "start_sample", stop: str = "stop_sample") -> DataFrame:
    """The union of the intervals of each key as intervals that do not touch; start after stop covers nothing."""
    order = Window.partitionBy(*keys).orderBy(start, stop)
    reach = F.max(stop).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col(start) > reach + 1).cast("int"), F.lit(1))
    marked = intervals.where(F.col(start) <= F.col(stop)).withColumn("_opens", opens)
    part = F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("_part", part).groupBy(*keys, "_part").agg(F.min(start).alias(start), F.max(stop).alias(stop)).drop("_part")


def interval_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str], pos: str = "sample_idx",
                  start: str = "start_sample", stop: str = "stop_sample", how: str = "inner",
                  bucket: int = BUCKET, bounds: DataFrame | None = None) -> DataFrame:
    """Points with start <= pos <= stop of an interval sharing their keys.

    ``inner``: one row per (point, matching interval), point columns only.
    ``left``: the same plus one row per point in no interval, with a boolean
    ``matched`` column -- labelling in a single pass.  ``left_anti`` and
    ``left_semi``: points in no interval / in at least one.
    """
    iv = bucketed_intervals(points, intervals, keys, pos, start, stop, bucket, bounds)
    p = points.withColumn("_b", F.floor(F.col(pos) / bucket))
    cond = p["_b"] == iv["_b"]
    for k in keys:
        cond = cond & (p[k] == iv[f"_iv_{k}"])
    cond = cond & (p[pos] >= iv["_iv_start"]) & (p[pos] <= iv["_iv_stop"])
    joined = p.join(iv, cond, how)
    if how == "left":
        return joined.select(*points.columns, iv["_iv_start"].isNotNull().alias("matched"))
    return joined.select(*points.columns)
