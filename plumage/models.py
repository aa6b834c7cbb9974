"""Logistic models of review outcomes and of hybrid reporting, trained with Spark ML.

Features are built with Spark expressions and assembled into vectors on the
executors; ``LogisticRegression`` trains by distributed gradient steps, so the
training set is never gathered in one place.  Rows are split into training and
held-out sets by a hash of their id, so the split is the same on every run and
after any task retry, and each model is scored on its held-out rows.
"""

from __future__ import annotations

import math
import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.functions.counts import bird_number, is_present_only, is_valid_count

HOLDOUT_SHARE = 0.2
REGULARISATION = 0.01
MAX_ITERATIONS = 200


def holdout_flag(id_col: str, share: float = HOLDOUT_SHARE, seed: int = 17):
    """True for the rows held out from training, chosen by a hash of ``id_col``."""
    buckets = 1 << 20
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(buckets)) < int(share * buckets)


def _season(date_col: str):
    angle = 2 * math.pi * (F.dayofyear(date_col) - 1) / 365.25
    return F.sin(angle).alias("season_sin"), F.cos(angle).alias("season_cos")


def _fit(train: DataFrame, categorical: list[str], numeric: list[str], label: str, reg: float, max_iterations: int):
    """Fit indexers, encoders and a logistic regression; warns if it has not converged.

    The classes are not weighted, which keeps the probabilities true to their
    real shares, as the rate outputs need.
    """
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    if categorical:
        stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=encoded, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=numeric + encoded, outputCol="features", handleInvalid="keep"))
    stages.append(
        LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, maxIter=max_iterations)
    )
    model = Pipeline(stages=stages).fit(train)
    regression = model.stages[-1]
    if regression.hasSummary and regression.summary.totalIterations >= max_iterations:
        warnings.warn(f"the model of {label} has not converged after {max_iterations} iterations", stacklevel=3)
    return model


def _probability(pred: DataFrame) -> DataFrame:
    return pred.withColumn("p", vector_to_array("probability").getItem(1))


def holdout_auc(model, holdout: DataFrame, label: str) -> float | None:
    """Area under the ROC curve on held-out rows; None when one class is missing."""
    scored = model.transform(holdout)
    classes = scored.select(label).distinct().count()
    if classes < 2:
        return None
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return float(ev.evaluate(scored))


# ---- review outcome --------------------------------------------------------

REVIEW_CATEGORICAL = ["CATEGORY", "PROTOCOL_TYPE"]
REVIEW_NUMERIC = [
    "is_hybrid",
    "log_taxon_records",
    "log_observer_records",
    "log_birds",
    "present_only",
    "bad_count",
    "log_minutes",
    "minutes_missing",
    "NUMBER_OBSERVERS_f",
    "complete",
    "season_sin",
    "season_cos",
]


def review_features(records: DataFrame) -> DataFrame:
    """Per-record features for the review model.

    ``records`` are scoped records with sample, visit and species columns plus
    ``taxon_records`` (records of the taxon) and ``observer_records`` (records
    of the observer); both are aggregates joined on their keys.
    """
    s1, s2 = _season("OBSERVATION_DATE")
    return records.select(
        "*",
        F.coalesce(F.col("CATEGORY"), F.lit("none")).alias("CATEGORY_c"),
        F.coalesce((F.col("CATEGORY") == "hybrid").cast("double"), F.lit(0.0)).alias("is_hybrid"),
        F.coalesce(F.log1p(F.col("taxon_records")), F.lit(0.0)).alias("log_taxon_records"),
        F.coalesce(F.log1p(F.col("observer_records")), F.lit(0.0)).alias("log_observer_records"),
        F.coalesce(F.log1p(bird_number("OBSERVATION_COUNT").cast("double")), F.lit(0.0)).alias("log_birds"),
        is_present_only("OBSERVATION_COUNT").cast("double").alias("present_only"),
        (~is_valid_count("OBSERVATION_COUNT")).cast("double").alias("bad_count"),
        F.coalesce(F.log1p(F.greatest(F.col("DURATION_MINUTES").cast("double"), F.lit(0.0))), F.lit(0.0)).alias("log_minutes"),
        F.col("DURATION_MINUTES").isNull().cast("double").alias("minutes_missing"),
        F.coalesce(F.col("NUMBER_OBSERVERS").cast("double"), F.lit(1.0)).alias("NUMBER_OBSERVERS_f"),
        F.coalesce(F.col("ALL_SPECIES_REPORTED").cast("double"), F.lit(0.0)).alias("complete"),
        s1,
        s2,
    ).drop("CATEGORY").withColumnRenamed("CATEGORY_c", "CATEGORY").withColumn(
        "PROTOCOL_TYPE", F.coalesce(F.col("PROTOCOL_TYPE"), F.lit("none"))
    )


def review_rows(features: DataFrame) -> DataFrame:
    """What the review model reads: reviewed records, to learn from, and hybrid reports, to score."""
    used = ["GLOBAL_UNIQUE_IDENTIFIER", "SCIENTIFIC_NAME", "APPROVED", "REVIEWED", *REVIEW_CATEGORICAL, *REVIEW_NUMERIC]
    return features.where((F.col("REVIEWED") == 1) | (F.col("is_hybrid") == 1)).select(*used)


def review_model(
    features: DataFrame, reg: float = REGULARISATION, max_iterations: int = MAX_ITERATIONS
) -> tuple[DataFrame, float | None]:
    """Train on reviewed records; score unreviewed hybrid reports.

    Returns ``(GLOBAL_UNIQUE_IDENTIFIER, SCIENTIFIC_NAME, rejection_probability,
    holdout_auc)`` for each unreviewed hybrid record, and the held-out AUC.
    """
    labelled = features.where(F.col("REVIEWED") == 1).withColumn("rejected", (F.col("APPROVED") != 1).cast("double"))
    held = holdout_flag("GLOBAL_UNIQUE_IDENTIFIER")
    model = _fit(labelled.where(~held), REVIEW_CATEGORICAL, REVIEW_NUMERIC, "rejected", reg, max_iterations)
    auc = holdout_auc(model, labelled.where(held), "rejected")
    new = features.where((F.col("REVIEWED") != 1) & (F.col("is_hybrid") == 1))
    scored = _probability(model.transform(new))
    out = scored.select(
        "GLOBAL_UNIQUE_IDENTIFIER",
        "SCIENTIFIC_NAME",
        F.col("p").alias("rejection_probability"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )
    return out, auc


# ---- hybrid reporting -------------------------------------------------------

REPORTING_CATEGORICAL = ["PROTOCOL_TYPE", "STATE_PROVINCE"]
REPORTING_NUMERIC = [
    "log_minutes",
    "minutes_missing",
    "log_km",
    "NUMBER_OBSERVERS_f",
    "season_sin",
    "season_cos",
    "LATITUDE_f",
    "LONGITUDE_f",
    "year_f",
]

# The survey effort every checklist is rescaled to for effort-corrected rates.
STANDARD_EFFORT = {"log_minutes": math.log1p(60.0), "minutes_missing": 0.0, "log_km": math.log1p(1.0), "NUMBER_OBSERVERS_f": 1.0}


def reporting_features(visits: DataFrame) -> DataFrame:
    """Per complete checklist: effort, place and season, and whether a hybrid was reported."""
    s1, s2 = _season("OBSERVATION_DATE")
    return visits.select(
        "SAMPLING_EVENT_IDENTIFIER",
        F.coalesce(F.col("STATE_PROVINCE"), F.lit("none")).alias("STATE_PROVINCE"),
        F.year("OBSERVATION_DATE").cast("int").alias("year"),
        F.coalesce(F.col("has_hybrid").cast("double"), F.lit(0.0)).alias("has_hybrid"),
        F.coalesce(F.log1p(F.greatest(F.col("DURATION_MINUTES").cast("double"), F.lit(0.0))), F.lit(0.0)).alias("log_minutes"),
        F.col("DURATION_MINUTES").isNull().cast("double").alias("minutes_missing"),
        F.coalesce(F.log1p(F.greatest(F.col("EFFORT_DISTANCE_KM"), F.lit(0.0))), F.lit(0.0)).alias("log_km"),
        F.coalesce(F.col("NUMBER_OBSERVERS").cast("double"), F.lit(1.0)).alias("NUMBER_OBSERVERS_f"),
        F.coalesce(F.col("PROTOCOL_TYPE"), F.lit("none")).alias("PROTOCOL_TYPE"),
        s1,
        s2,
        F.coalesce(F.col("LATITUDE"), F.lit(0.0)).alias("LATITUDE_f"),
        F.coalesce(F.col("LONGITUDE"), F.lit(0.0)).alias("LONGITUDE_f"),
        F.coalesce(F.year("OBSERVATION_DATE").cast("double") - 2000.0, F.lit(0.0)).alias("year_f"),
    )


def reporting_model(
    features: DataFrame, reg: float = REGULARISATION, max_iterations: int = MAX_ITERATIONS
) -> tuple[DataFrame, float | None]:
    """Per (state, year): observed, modelled and effort-corrected hybrid reporting rates."""
    held = holdout_flag("SAMPLING_EVENT_IDENTIFIER")
    model = _fit(features.where(~held), REPORTING_CATEGORICAL, REPORTING_NUMERIC, "has_hybrid", reg, max_iterations)
    auc = holdout_auc(model, features.where(held), "has_hybrid")
    fitted = _probability(model.transform(features)).select(*features.columns, F.col("p").alias("p_fit"))
    standard = fitted.withColumns({c: F.lit(v) for c, v in STANDARD_EFFORT.items()})
    both = _probability(model.transform(standard)).withColumnRenamed("p", "p_std")
    out = both.groupBy("STATE_PROVINCE", "year").agg(
        F.count(F.lit(1)).alias("checklists"),
        F.avg("has_hybrid").alias("observed_rate"),
        F.avg("p_fit").alias("modelled_rate"),
        F.avg("p_std").alias("standard_effort_rate"),
    ).withColumn("holdout_auc", F.lit(auc).cast("double"))
    return out, auc
