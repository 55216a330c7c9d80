"""Principal components of standardised features.

Features are standardised with their mean and population deviation
(constant features become 0), MLlib fits the components from the
distributed covariance matrix, and each component is signed so that its
entry of largest magnitude is positive.  Scores are plain column
expressions, so projecting stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PcaModel:
    features: tuple[str, ...]
    means: tuple[float, ...]
    sds: tuple[float, ...]
    loadings: tuple[tuple[float, ...], ...]  # one tuple of len(features) per component
    ratios: tuple[float, ...]

    def standardized(self, name: str) -> Column:
        i = self.features.index(name)
        return F.lit(0.0) if not self.sds[i] else (F.col(name) - F.lit(self.means[i])) / F.lit(self.sds[i])

    def score(self, k: int) -> Column:
        terms = [self.standardized(f) * F.lit(w) for f, w in zip(self.features, self.loadings[k])]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out


def fit_pca(df: DataFrame, features: Sequence[str], k: int = 5) -> PcaModel:
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).first()
    means = tuple(float(row[f"m{i}"] or 0.0) for i in range(len(features)))
    sds = tuple(float(row[f"s{i}"] or 0.0) for i in range(len(features)))
    partial = PcaModel(tuple(features), means, sds, (), ())
    std = df.select(*[partial.standardized(f).alias(f"_z{i}") for i, f in enumerate(features)])
    vec = VectorAssembler(inputCols=[f"_z{i}" for i in range(len(features))], outputCol="v").transform(std)
    fitted = PCA(k=k, inputCol="v", outputCol="p").fit(vec.select("v"))
    pc = fitted.pc.toArray()
    loadings = []
    for j in range(k):
        col = [float(v) for v in pc[:, j]]
        big = max(range(len(col)), key=lambda i: abs(col[i]))
        sign = 1.0 if col[big] >= 0 else -1.0
        loadings.append(tuple(sign * v for v in col))
    ratios = tuple(float(v) for v in fitted.explainedVariance.toArray())
    return PcaModel(tuple(features), means, sds, tuple(loadings), ratios)
