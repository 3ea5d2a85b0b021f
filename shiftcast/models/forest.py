"""Random forest of the cumulative counter on calendar features, one model for all sites.

Labels are divided by each site's mean daily total, so one forest learns the shape of a day
for every site at once; predictions are scaled back per site. MLlib distributes the training.

Every feature is a calendar feature, so the distinct feature vectors are bounded by the calendar
(at most 24 a day of history), not by the number of readings or sites. Training rows are first
reduced, with map-side partial aggregation, to one row per distinct vector carrying the mean
label and the row count as its weight. Variance-impurity gains and leaf means computed from
(weight, weighted sum) equal those of the raw rows, so every split candidate is scored exactly
as on the raw rows; only the bootstrap differs, drawing whole calendar vectors instead of single
readings. The forest then trains on thousands of rows whatever the data size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import half_even, hour_floor
from shiftcast.operators.calendar import FEATURES, calendar_features, encode_features


@dataclass(frozen=True)
class ForestSpec:
    trees: int = 100
    seed: int = 42
    max_depth: int = 10
    max_bins: int = 64


def site_scale(days: DataFrame) -> DataFrame:
    """Mean daily total per site; 1 when it is 0."""
    return days.groupBy("site").agg(F.avg("total").alias("mean_total")).select(
        "site", F.when(F.col("mean_total") == 0, F.lit(1.0)).otherwise(F.col("mean_total")).alias("scale")
    )


def site_hours(clean: DataFrame) -> DataFrame:
    """One row per site and hour with readings: their mean level, their number and the last one.

    Readings that are dealt by site and ``date`` are not shuffled again.
    """
    days = clean if "date" in clean.columns else clean.withColumn("date", F.to_date("ts"))
    return days.groupBy("site", "date", hour_floor("ts").alias("hour_ts")).agg(
        F.avg("workable").alias("level"),
        F.count(F.lit(1)).alias("readings"),
        F.max("ts").alias("last_ts"),
        F.max_by("workable", "ts").alias("last"),
    ).drop("date")


def network_hours(hours: DataFrame, scales: DataFrame) -> DataFrame:
    """One row per hour of history over all sites: the mean of the scaled levels and the readings' number."""
    return hours.join(scales, "site").groupBy(F.col("hour_ts").alias("ts")).agg(
        (F.sum(F.col("level") / F.col("scale") * F.col("readings")) / F.sum("readings")).alias("workable"),
        F.sum("readings").cast("double").alias("weight"),
    )


def training_rows(hours: DataFrame, scales: DataFrame, holidays: DataFrame) -> DataFrame:
    """``weighted_rows`` of all sites' hours, labels divided by the site scale.

    Sites are merged per hour of history before features are looked up, so the holiday join and the
    encoding see calendar hours, not readings.
    """
    return calendar_rows(network_hours(hours, scales), holidays)


def calendar_rows(network: DataFrame, holidays: DataFrame) -> DataFrame:
    """``weighted_rows`` of ``network_hours``."""
    features = calendar_features(network.withColumn("site", F.lit("all")))
    return weighted_rows(encode_features(features, holidays).join(network.select("ts", "weight"), "ts"))


def weighted_rows(encoded: DataFrame) -> DataFrame:
    """One row per distinct feature vector: mean label ``target`` and total ``weight``."""
    weight = F.sum("weight")
    return encoded.groupBy(*FEATURES).agg(
        (F.sum(F.col("label") * F.col("weight")) / weight).alias("target"), weight.alias("weight")
    )


def fit_forest(train: DataFrame, spec: ForestSpec = ForestSpec()) -> PipelineModel:
    """Train on ``weighted_rows``."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="target",
        weightCol="weight",
        numTrees=spec.trees,
        maxDepth=spec.max_depth,
        maxBins=spec.max_bins,
        seed=spec.seed,
        featureSubsetStrategy="all",
    )
    return Pipeline(stages=[assembler, forest]).fit(train)


def predict_forest(model: PipelineModel, encoded_hours: DataFrame, grid: DataFrame, scales: DataFrame) -> DataFrame:
    """``even(max(0, prediction * scale))`` per ``(site, ts)`` of ``grid``; not forced to rise through the day.

    All features are the calendar's, so each hour is scored once for all sites.
    """
    hours = model.transform(encoded_hours).select("ts", "prediction")
    scored = grid.join(hours, "ts").join(scales, "site")
    return scored.select(
        "site", "ts", half_even(F.greatest(F.col("prediction") * F.col("scale"), F.lit(0.0)), 0).alias("value")
    )


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Importance of each feature, normalised to sum to one."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(FEATURES, [float(v) for v in importances])), "feature string, importance double")
