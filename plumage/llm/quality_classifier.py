"""Quality classifier: regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed document statistics.  Its
covariance is shrunk towards the diagonal of the pooled covariance, which keeps
it invertible when a measure never varies within a class.  The score is the
logistic function of the difference of the two log densities, computed from
Mahalanobis distances through the Cholesky factors, which are inverted once
and kept as constants of a Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.frames import Workspace
from plumage.llm.labels import agreed_labels, held_out
from plumage.llm.text_statistics import text_statistics

SHRINKAGE = 0.1
RIDGE = 1e-3
HELD_OUT = (3, 1)


def transformed() -> dict[str, Column]:
    """Measures of a text on scales where the classes are closer to normal.

    Each denominator is raised by a short text's worth of words, so that a few
    words do not make an extreme measure.
    """
    words, size = F.col("n_words") + 30, F.col("n_bytes") + 180
    return {
        "symbols": F.log1p(F.col("n_symbols") / words * 10),
        "upper": F.log1p(F.col("n_upper") / size * 10),
        "marks": F.log1p(F.col("n_marks") / words * 10),
        "stops": F.log1p(F.col("n_stops") / words * 10),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 3)),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "distinct": F.log((F.col("n_distinct_words") + 30) / words),
        "word_length": F.log((F.col("word_chars") + 150) / words),
    }


@dataclass(frozen=True)
class ClassDensity:
    """Mean, inverse Cholesky factor and log normaliser of one class."""

    mean: np.ndarray
    whitener: np.ndarray
    offset: float

    def log_density(self, measures: list[Column]) -> Column:
        total = F.lit(self.offset)
        for row in self.whitener:
            z = F.lit(float(-row @ self.mean))
            for weight, x in zip(row, measures, strict=True):
                if weight:
                    z = z + F.lit(float(weight)) * x
            total = total - z * z / 2
        return total


def fit_density(mean, covariance, pooled, prior: float, shrinkage: float = SHRINKAGE) -> ClassDensity:
    """A class density from its moments; ``pooled`` is the covariance over both classes."""
    target = np.diag(np.maximum(np.diag(pooled), RIDGE))
    factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target)
    offset = float(np.log(prior) - np.log(np.diag(factor)).sum())
    return ClassDensity(np.asarray(mean), np.linalg.inv(factor), offset)


def class_moments(rows: DataFrame, names: list[str]) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Count, mean and covariance per label, from sums that Spark adds up over all rows."""
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.avg(a).alias(f"m_{a}") for a in names),
        *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs),
    )
    out = {}
    for r in sums.collect():
        covariance = np.zeros((len(names), len(names)))
        for a, b in pairs:
            i, j = names.index(a), names.index(b)
            covariance[i, j] = covariance[j, i] = r[f"c_{a}_{b}"]
        out[r["label"]] = (r["n"], np.array([r[f"m_{a}"] for a in names]), covariance)
    return out


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every document.

    Learns from all labelled documents that are not held out.  A null or empty
    text is scored as a text without words.  If the labels name only one class
    or none, there is nothing to tell apart and every score is 0.5.
    """
    work = Workspace(documents.sparkSession, "quality-classifier")
    measures = transformed()
    names = list(measures)
    rows = work.save(text_statistics(documents).select("doc_id", *(m.alias(n) for n, m in measures.items())), "measures")
    known = agreed_labels(labels, "quality").where(~held_out("doc_id", *HELD_OUT))
    moments = class_moments(rows.join(known, "doc_id"), names)
    score = F.lit(0.5)
    if len(moments) == 2:
        total = sum(n for n, _, _ in moments.values())
        mean = sum(n * m for n, m, _ in moments.values()) / total
        pooled = sum(n * (c + np.outer(m - mean, m - mean)) for n, m, c in moments.values()) / total
        columns = [F.col(n) for n in names]
        density = {k: fit_density(m, c, pooled, n / total) for k, (n, m, c) in moments.items()}
        gap = density[1].log_density(columns) - density[0].log_density(columns)
        score = 1 / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), gap))))
    return rows.select(
        "doc_id", held_out("doc_id", *HELD_OUT).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
