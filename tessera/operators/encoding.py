"""Category codes, indicator (one-hot) features and standardisation.

Fitted state -- category levels, means and deviations -- is small and is
read to the driver; applying it is a projection of built-in expressions,
with no join and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.profiling import melt


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and distinct non-null value: its 0-based sorted position and row count.

    Values sort by code point (binary string order), case-sensitive; each
    column is coded on its own.  Returns column, value, code, n.
    """
    counts = melt(df, cols).where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    code = F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1
    return counts.select("column", "value", code.cast("int").alias("code"), "n")


def fit_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column (the fitted dictionary).

    The list is as long as one row of indicators is wide.
    """
    rows = melt(df, cols).where(F.col("value").isNotNull()).select("column", "value").distinct().collect()
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        levels[r["column"]].append(r["value"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in levels.items()}


def code_column(col: str, levels: Sequence[str]) -> Column:
    """Position of the value among ``levels`` (null when absent), as an in-memory map lookup."""
    if not levels:
        return F.lit(None).cast("int")
    mapping = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i))])
    return F.try_element_at(mapping, F.col(col))


@dataclass(frozen=True)
class OneHot:
    """Indicator encoding: numeric columns as doubles, then one indicator per
    category level except the first in sorted order."""

    numeric: tuple[str, ...]
    levels: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def names(self) -> list[str]:
        out = list(self.numeric)
        for col, lv in self.levels:
            out += [f"{col}_{v}" for v in lv[1:]]
        return out

    def features(self) -> Column:
        parts = [F.col(c).cast("double") for c in self.numeric]
        for col, lv in self.levels:
            parts += [F.when(F.col(col) == F.lit(v), 1.0).otherwise(0.0) for v in lv[1:]]
        return F.array(*parts)


def fit_one_hot(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> OneHot:
    levels = fit_levels(df, categorical)
    return OneHot(tuple(numeric), tuple((c, tuple(levels[c])) for c in categorical))


@dataclass(frozen=True)
class Scaler:
    """Per-position mean and population deviation of an array column."""

    means: tuple[float, ...]
    sds: tuple[float, ...]

    def transform(self, col: str = "features") -> Column:
        means = F.array(*[F.lit(float(m)) for m in self.means])
        sds = F.array(*[F.lit(float(s)) for s in self.sds])
        return F.transform(F.col(col), lambda x, i: F.when(sds[i] > 0, (x - means[i]) / sds[i]).otherwise(0.0))


def fit_scaler(df: DataFrame, col: str = "features") -> Scaler:
    """Fit means and population deviations of every position of an array column without nulls.

    One pass with one summary row per task, however many positions there are.
    """
    summary = Summarizer.metrics("count", "mean", "variance").summary(array_to_vector(col)).alias("s")
    stats = df.groupBy(F.lit("all")).agg(summary).select("s.*").first()  # the summary of no rows at all is an error
    if stats is None:
        return Scaler((), ())
    n = stats["count"]
    return Scaler(tuple(map(float, stats["mean"])), tuple(sqrt(v * (n - 1) / n) for v in stats["variance"]))


def standardize_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each listed column becomes (value - mean) / population deviation; constants become 0."""
    row = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        m, s = row[f"_m{i}"], row[f"_s{i}"]
        out[c] = F.lit(0.0) if not s else (F.col(c) - F.lit(float(m))) / F.lit(float(s))
    return df.withColumns(out)
