"""Gaussian naive Bayes: fitting as grouped aggregates, scoring inside each row.

Fitting is one groupBy: mean, sample variance and count per (group, class,
feature).  The model is small, so scoring hands it to every row as an array
of classes and adds the log densities there: the rows are neither melted nor
shuffled.  With ``group_by`` many independent models (one per subject, say)
are fitted in one pass, and each row gets the model of its group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.profiling import melt
from tessera.session import materialize


def nb_fit(train: DataFrame, features: Sequence[str], label: str = "label", group_by: Sequence[str] = (),
           variance_floor: float | None = None) -> DataFrame:
    """(group..., label, feature, mean, variance, n); variance is the sample form.

    With ``variance_floor`` no variance is below it or null, so a feature that
    is constant within a class, or seen once, still gives that class a score.
    """
    long = melt(train, features, keep=[*group_by, label], value_type="double")
    variance = F.var_samp("value")
    if variance_floor is not None:
        variance = F.greatest(variance, F.lit(variance_floor))
    return long.groupBy(*group_by, label, "column").agg(
        F.avg("value").alias("mean"), variance.alias("variance"), F.count("value").alias("n")
    ).withColumnRenamed("column", "feature")


def nb_fit_without_own(train: DataFrame, features: Sequence[str], group: str, n_groups: int, label: str = "label",
                       variance_floor: float = 1e-3) -> DataFrame:
    """For each group from 0 to ``n_groups`` - 1 a model of all other groups, from one pass over the rows.

    Counts, sums and sums of squares of a group are taken from those of all
    rows.  Returns (group, label, feature, mean, variance, n); no variance is
    below the floor.  Classes that only the group itself has are left out.
    """
    value = F.col("value")
    sums = materialize(melt(train, features, keep=[group, label], value_type="double").groupBy(group, label, "column").agg(
        F.count("value").alias("n"), F.sum("value").alias("s"), F.sum(value * value).alias("ss")))
    totals = sums.groupBy(label, "column").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "s", "ss")])
    every = totals.withColumn(group, F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    others = every.join(sums, [group, label, "column"], "left").select(
        group, label, F.col("column").alias("feature"), *[(F.col(f"all_{c}") - F.coalesce(c, F.lit(0))).alias(c) for c in ("n", "s", "ss")])
    mean = F.col("s") / F.col("n")
    variance = F.greatest(F.col("ss") / F.col("n") - mean * mean, F.lit(variance_floor))
    return others.where("n > 0").select(group, label, "feature", mean.alias("mean"), variance.alias("variance"), "n")


def _log_density(param: Column, x: Column) -> Column:
    v = param["variance"]
    return F.when(v > 0, -0.5 * F.log(F.lit(2 * math.pi) * v) - (x - param["mean"]) ** 2 / (2 * v))


def _with_scores(rows: DataFrame, model: DataFrame, features: Sequence[str], label: str, group_by: Sequence[str],
                 prior: float, skip_nulls: bool = False) -> DataFrame:
    """Add ``_scores``: an array of (class, score); null for groups without a model."""
    params = [F.max(F.when(F.col("feature") == f, F.struct("mean", "variance"))) for f in features]
    classes = model.groupBy(*group_by, F.col(label).alias("_class")).agg(F.array(*params).alias("_params"))
    models = classes.groupBy(*group_by).agg(F.collect_list(F.struct("_class", "_params")).alias("_model"))
    joined = rows.join(models, list(group_by), "left") if group_by else rows.withColumn("_model", models.scalar())
    values = F.array(*[F.col(f).cast("double") for f in features])

    def score(c: Column) -> Column:
        densities = F.zip_with(c["_params"], values, _log_density)
        known = F.filter(densities, lambda d: d.isNotNull()) if skip_nulls else densities
        return F.aggregate(known, F.lit(prior), lambda total, d: total + d)

    scores = F.transform("_model", lambda c: F.struct(c["_class"].alias("class"), score(c).alias("score")))
    return joined.withColumn("_scores", scores).drop("_model")


def nb_scores(rows: DataFrame, model: DataFrame, features: Sequence[str], ids: Sequence[str], label: str = "label",
              group_by: Sequence[str] = (), n_classes: int | None = None) -> DataFrame:
    """(ids..., label, score) with score = log prior + sum of log normal densities.

    The prior is uniform, log(1 / n_classes).  A zero or null variance, or a
    null feature value, gives a null score for that class.
    """
    prior = math.log(1.0 / n_classes) if n_classes else 0.0
    scored = _with_scores(rows, model, features, label, group_by, prior)
    return scored.select(*ids, F.inline("_scores").alias(label, "score"))


def nb_predict(rows: DataFrame, model: DataFrame, features: Sequence[str], label: str = "label",
               group_by: Sequence[str] = (), skip_nulls: bool = False) -> DataFrame:
    """``rows`` with ``prediction``: the class with the highest score, the lower class on ties.

    Rows for which no class has a score get a null prediction.  With
    ``skip_nulls`` the known features of a row decide alone.
    """
    scored = _with_scores(rows, model, features, label, group_by, 0.0, skip_nulls)
    known = F.filter("_scores", lambda s: s["score"].isNotNull())
    best = F.array_max(F.transform(known, lambda s: F.struct(s["score"].alias("score"), (-s["class"]).alias("minus"))))
    return scored.withColumn("prediction", -best["minus"]).drop("_scores")
