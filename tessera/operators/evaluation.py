"""Classifier quality: accuracy, per-class accuracy and precision/recall/F1 reports.

Each metric is one aggregate pass of conditional counts over the
predictions; nothing is collected but the handful of numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accuracy_by(preds: DataFrame, by: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per ``by`` value: n, correct and accuracy = correct / n."""
    return preds.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("n"))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def _per_class(preds: DataFrame, classes: Sequence[int], label: str, prediction: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in classes:
        aggs += [
            F.count_if(F.col(label) == c).alias(f"_a{c}"),
            F.count_if(F.col(prediction) == c).alias(f"_p{c}"),
            F.count_if((F.col(label) == c) & (F.col(prediction) == c)).alias(f"_t{c}"),
        ]
    return preds.agg(*aggs)


def classification_report(preds: DataFrame, classes: Sequence[int] = (0, 1), label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted averages.

    A ratio whose divisor is 0 is 0.  Returns entry, precision, recall,
    f1_score, support.
    """
    row = _per_class(preds, classes, label, prediction)
    entries, metrics = [], []
    for c in classes:
        p = _safe_div(F.col(f"_t{c}"), F.col(f"_p{c}"))
        r = _safe_div(F.col(f"_t{c}"), F.col(f"_a{c}"))
        f1 = _safe_div(2 * p * r, p + r)
        metrics.append((p, r, f1, F.col(f"_a{c}")))
        entries.append(F.struct(F.lit(str(c)).alias("entry"), p.alias("precision"), r.alias("recall"),
                                f1.alias("f1_score"), F.col(f"_a{c}").alias("support")))
    k = float(len(classes))
    macro = [sum((m[i] for m in metrics), F.lit(0.0)) / F.lit(k) for i in range(3)]
    weighted = [_safe_div(sum((m[i] * m[3] for m in metrics), F.lit(0.0)), F.col("_n")) for i in range(3)]
    for name, vals in (("macro avg", macro), ("weighted avg", weighted)):
        entries.append(F.struct(F.lit(name).alias("entry"), vals[0].alias("precision"), vals[1].alias("recall"),
                                vals[2].alias("f1_score"), F.col("_n").alias("support")))
    return row.select(F.inline(F.array(*entries)))


def weighted_summary(preds: DataFrame, classes: Sequence[int] = (0, 1), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row: accuracy, support-weighted precision, recall and F1, and the row count n."""
    row = _per_class(preds, classes, label, prediction)
    ps, rs, fs, ws = [], [], [], []
    for c in classes:
        p = _safe_div(F.col(f"_t{c}"), F.col(f"_p{c}"))
        r = _safe_div(F.col(f"_t{c}"), F.col(f"_a{c}"))
        ps.append(p)
        rs.append(r)
        fs.append(_safe_div(2 * p * r, p + r))
        ws.append(F.col(f"_a{c}"))
    n = F.col("_n")
    acc = _safe_div(sum((F.col(f"_t{c}") for c in classes), F.lit(0)), n)
    wavg = [_safe_div(sum((m * w for m, w in zip(ms, ws)), F.lit(0.0)), n) for ms in (ps, rs, fs)]
    return row.select(acc.alias("accuracy"), wavg[0].alias("precision"), wavg[1].alias("recall"),
                      wavg[2].alias("f1_score"), n.alias("n"))
