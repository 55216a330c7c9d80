"""Tumbling blocks of consecutive rows and their per-channel statistics.

Rows are numbered within each key by position (see ``global_positions``),
block = number div size, and all five statistics of all channels come from
one groupBy over (key, block).  The spectral feature needs no FFT: the
variance of the DFT coefficients of a block equals the sum of squares minus
the square of its first value (Parseval), an ordinary aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import global_positions

#: Statistics of a block, in output order.
STATS = ["max", "mean", "std", "rms", "fft"]
#: Positions per numbering bucket.
POSITION_BUCKET = 100_000


def block_numbers(rows: DataFrame, keys: Sequence[str], pos: str, size: int = 200) -> DataFrame:
    """Add ``_rn`` (0-based row number by ``pos`` within keys) and ``block`` = _rn div size."""
    numbered = global_positions(rows, [F.col(pos).asc()], [(F.floor(F.col(pos) / POSITION_BUCKET), True)],
                                partition_by=keys, name="_rn")
    return numbered.withColumn("block", F.floor(F.col("_rn") / size).cast("bigint"))


def block_features(rows: DataFrame, keys: Sequence[str], channels: Sequence[str], pos: str, ts: str,
                   size: int = 200, more: Sequence[Column] = ()) -> DataFrame:
    """Per (keys, block): max, mean, sample std, rms and spectral variance of each channel,
    named ``<stat>_<i>`` for the i-th channel, ``timestamp`` = mean ts rounded half to even,
    and the aggregates of ``more``."""
    numbered = block_numbers(rows, keys, pos, size)
    aggs = []
    for stat in STATS:
        for i, c in enumerate(channels, start=1):
            v = F.col(c).cast("double")
            expr = {
                "max": F.max(v),
                "mean": F.avg(v),
                "std": F.stddev_samp(v),
                "rms": F.sqrt(F.avg(v * v)),
                "fft": F.sum(v * v) - F.pow(F.min_by(v, F.col("_rn")), 2),
            }[stat]
            aggs.append(expr.alias(f"{stat}_{i}"))
    aggs.append(F.bround(F.avg(F.col(ts)), 0).cast("bigint").alias("timestamp"))
    return numbered.groupBy(*keys, "block").agg(*aggs, *more)


def feature_names(n_channels: int = 8) -> list[str]:
    return [f"{s}_{i}" for s in STATS for i in range(1, n_channels + 1)]
