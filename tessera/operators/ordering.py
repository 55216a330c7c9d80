"""Exact global numbering and seeded random order without a single-task sort.

An unpartitioned window runs in one task.  Instead, rows are put in buckets
by an order-preserving function of the sort key; a count per bucket gives
each bucket its offset (a running sum over the small bucket table), and a
row_number inside each bucket adds the rest.  Work is spread over all
buckets and the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Bits of the 64-bit hash used as the bucket of a seeded random order.
HASH_BUCKET_BITS = 16


def global_positions(df: DataFrame, order: Sequence[Column], buckets: Sequence[tuple[Column, bool]],
                     partition_by: Sequence[str] = (), name: str = "pos") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within ``partition_by``.

    ``buckets`` are (expression, ascending) pairs whose values never decrease
    along ``order``; rows with equal bucket values are numbered by a window
    over that bucket only.  ``order`` should be total unless tied rows are
    interchangeable.
    """
    bcols = [f"_bk{i}" for i in range(len(buckets))]
    keyed = df.withColumns({c: e for c, (e, _) in zip(bcols, buckets)})
    bucket_order = [F.col(c).asc() if asc else F.col(c).desc() for c, (_, asc) in zip(bcols, buckets)]
    counts = keyed.groupBy(*partition_by, *bcols).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*partition_by).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition_by, *bcols,
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    numbered = keyed.join(offsets, [*partition_by, *bcols])
    inside = Window.partitionBy(*partition_by, *bcols).orderBy(*order)
    return numbered.withColumn(name, (F.col("_off") + F.row_number().over(inside) - 1).cast("bigint")).drop(
        "_off", *bcols)


def seeded_hash(seed: int, *cols: str) -> Column:
    """A 64-bit hash of the key columns, fixed by the seed alone."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def seeded_positions(df: DataFrame, key: Sequence[str], seed: int, name: str = "pos") -> DataFrame:
    """Add ``name``: the position of each row in a random order fixed by ``seed``.

    The order is the hash of the key (ties broken by the key), so the same
    seed gives the same order under any partitioning or input order.
    """
    h = seeded_hash(seed, *key)
    hashed = df.withColumn("_h", h)
    order = [F.col("_h").asc()] + [F.col(c).asc() for c in key]
    out = global_positions(hashed, order, [(F.shiftright(F.col("_h"), 64 - HASH_BUCKET_BITS), True)], name=name)
    return out.drop("_h")
