"""Table profiles: types and nulls, marker counts, frequencies, shares, bins, box plots.

Every profile is one pass with partial aggregation.  Wide results are
produced by unpivoting a one-row aggregate, not by a pass per column.
Quantiles are computed from a (value, count) frequency table, whose size is
bounded by the number of distinct values rather than the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import strip_ws


def _unpivot_one_row(agg_row: DataFrame, items: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    structs = [F.struct(F.lit(label).alias(names[0]), *[v.alias(n) for v, n in zip(vals, names[1:])])
               for label, vals in items]
    return agg_row.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: column, dtype (simple type name), n_rows, non_null, nulls."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)]
    row = df.agg(*aggs)
    items = [(f.name, [F.lit(f.dataType.simpleString()), F.col("_n"), F.col(f"_nn{i}"),
                       F.col("_n") - F.col(f"_nn{i}")]) for i, f in enumerate(df.schema.fields)]
    return _unpivot_one_row(row, items, ["column", "dtype", "n_rows", "non_null", "nulls"])


def marker_counts(df: DataFrame, cols: Sequence[str], marker: str = "?") -> DataFrame:
    """Per column: how many values equal ``marker`` after stripping white space."""
    row = df.agg(*[F.count_if(strip_ws(F.col(c)) == marker).alias(f"_m{i}") for i, c in enumerate(cols)])
    return _unpivot_one_row(row, [(c, [F.col(f"_m{i}")]) for i, c in enumerate(cols)], ["column", "n"])


def melt(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), value_type: str = "string") -> DataFrame:
    """Long form (keep..., column, value) of the listed columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in cols])
    return df.select(*keep, F.inline(pairs))


def value_counts(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Frequencies of every value of every column, within each ``by`` class and overall.

    Returns column, <by>, value, n, rank; the overall rows have a null class.
    rank 1 is the most common value, ties broken by value ascending.
    """
    per_class = melt(df, cols, keep=[by]).groupBy("column", by, "value").agg(F.count(F.lit(1)).alias("n"))
    overall = per_class.groupBy("column", "value").agg(F.sum("n").alias("n")).select(
        "column", F.lit(None).cast("string").alias(by), "value", "n")
    both = per_class.select("column", by, "value", "n").unionByName(overall)
    rank = F.row_number().over(Window.partitionBy("column", by).orderBy(F.col("n").desc(), F.col("value").asc()))
    return both.withColumn("rank", rank.cast("int"))


def class_crosstab(df: DataFrame, row: str, col: str, classes: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per ``row`` value and a count column per class; absent pairs are null."""
    pivoted = df.groupBy(row).pivot(col, list(classes)).agg(F.count(F.lit(1)))
    return pivoted.select(row, *[F.col(f"`{c}`").alias(n) for c, n in zip(classes, names)])


def segment_shares(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Joint, conditional and marginal shares of (outer, inner) column pairs."""
    parts = []
    for outer, inner in pairs:
        parts.append(df.groupBy(F.col(outer).cast("string").alias("outer_value"),
                                F.col(inner).cast("string").alias("inner_value"))
                     .agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("pair", F.lit(f"{outer}:{inner}")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    total = F.sum("n").over(Window.partitionBy("pair"))
    outer_total = F.sum("n").over(Window.partitionBy("pair", "outer_value"))
    return counts.select("pair", "outer_value", "inner_value", "n",
                         (F.col("n") / total).alias("share_all"),
                         (F.col("n") / outer_total).alias("share_within"),
                         (outer_total / total).alias("outer_share"))


def binned_counts(df: DataFrame, col: str, edges: Sequence[float], by: str) -> DataFrame:
    """Histogram of ``col`` per ``by`` class with right-closed bins, empty bins at 0.

    Bins are (edges[i], edges[i+1]] and the last is (edges[-1], inf); values
    at or below edges[0], and nulls, fall in no bin.  Returns by, bin_low,
    bin_label, n.  One pass: a conditional count per bin, then unpivot.
    """
    v = F.col(col)
    conds = []
    for i, lo in enumerate(edges):
        hi = edges[i + 1] if i + 1 < len(edges) else None
        cond = (v > lo) if hi is None else ((v > lo) & (v <= hi))
        label = f"{_num(lo)}+" if hi is None else f"{_num(lo)}-{_num(hi)}"
        conds.append((lo, label, cond))
    per_class = df.groupBy(by).agg(*[F.count_if(c).alias(f"_b{i}") for i, (_, _, c) in enumerate(conds)])
    structs = [F.struct(F.lit(int(lo)).alias("bin_low"), F.lit(label).alias("bin_label"), F.col(f"_b{i}").alias("n"))
               for i, (lo, label, _) in enumerate(conds)]
    return per_class.select(by, F.inline(F.array(*structs)))


def _num(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


def _fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(1.5) * iqr, q3 + F.lit(1.5) * iqr


def box_summary(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Exact box-plot numbers per column and ``by`` class (null class = all rows).

    q1, median, q3 interpolate linearly between order statistics; low and
    high are the furthest values within 1.5 IQR of the quartiles; outliers
    counts values beyond them.  All work runs on the (value, count)
    frequency table, so memory is bounded by distinct values per group.
    """
    values = melt(df, cols, keep=[by], value_type="double").where(F.col("value").isNotNull())
    per_class = values.groupBy("column", by, "value").agg(F.count(F.lit(1)).alias("cnt"))
    overall = per_class.groupBy("column", "value").agg(F.sum("cnt").alias("cnt")).select(
        "column", F.lit(None).cast("string").alias(by), "value", "cnt")
    freq = per_class.unionByName(overall)
    q = F.percentile(F.col("value"), [0.25, 0.5, 0.75], F.col("cnt"))
    stats = freq.groupBy("column", by).agg(q.alias("_q")).select(
        "column", by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return _whiskers(freq, stats, by, weight="cnt")


def box_summary_approx(df: DataFrame, cols: Sequence[str], by: str, accuracy: int = 10_000) -> DataFrame:
    """Box-plot numbers from approximate quartiles (rank error about 1/accuracy).

    For columns with many distinct values, where a frequency table would be
    as large as the data.  Whiskers and outliers are exact for the returned
    quartiles: the small quartile table is joined back to the values.
    """
    groups = F.when(F.col(by).isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.array(by, F.lit(None)))
    values = melt(df, cols, keep=[by], value_type="double").where(F.col("value").isNotNull()).select(
        "column", F.explode(groups).alias(by), "value", F.lit(1).alias("cnt"))
    q = F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75], accuracy)
    stats = values.groupBy("column", by).agg(q.alias("_q")).select(
        "column", by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return _whiskers(values, F.broadcast(stats), by, weight="cnt")  # one row per column and class


def _whiskers(freq: DataFrame, stats: DataFrame, by: str, weight: str) -> DataFrame:
    lo_fence, hi_fence = _fences(F.col("q1"), F.col("q3"))
    s = stats.withColumns({"_lo": lo_fence, "_hi": hi_fence}).withColumnRenamed(by, "_by")
    joined = freq.join(s, (freq["column"] == s["column"]) & freq[by].eqNullSafe(s["_by"])).drop(s["column"])
    v = F.col("value")
    return joined.groupBy("column", "_by", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("high"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col(weight)).otherwise(0)).cast("bigint").alias("outliers"),
    ).select("column", F.col("_by").alias(by), "q1", "median", "q3", "low", "high", "outliers")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns: a, b, r.

    One aggregate pass computes every deviation and covariance; the single
    result row (bounded by the number of column pairs) becomes the k x k
    table.  r is null when either column is constant, and the diagonal is 1
    for non-constant columns.
    """
    aggs = [F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    aggs += [F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"_c{i}_{j}")
             for i, j in pairs]
    row = df.agg(*aggs).first()
    sd = [row[f"_s{i}"] for i in range(len(cols))]
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = 1.0 if sd[i] else None
            else:
                lo, hi = min(i, j), max(i, j)
                cov = row[f"_c{lo}_{hi}"]
                r = cov / (sd[i] * sd[j]) if sd[i] and sd[j] and cov is not None else None
            out.append((a, b, r))
    return df.sparkSession.createDataFrame(out, "a string, b string, r double")
