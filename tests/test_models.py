"""Models have no exact reference, so they are checked by planted signals, held-out accuracy
and the laws their outputs must obey."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from shiftcast.plans import model_jobs as MJ
from shiftcast.plans.common import clean


def _planted(spark, days=60):
    """Two made-up sites: a trend plus daily and weekly cycles, and a little noise."""
    rng = np.random.default_rng(7)
    start = datetime(2024, 1, 1)
    rows = []
    for site, level in (("A", 100.0), ("B", 400.0)):
        for i in range(days * 24):
            ts = start + timedelta(hours=i)
            daily = math.sin(2 * math.pi * ts.hour / 24)
            weekly = 0.3 * math.cos(2 * math.pi * (ts.weekday() * 24 + ts.hour) / 168)
            value = level * (1.0 + 0.002 * i / 24 + 0.5 * daily + weekly) + rng.normal(0, 2)
            rows.append((site, ts, value))
    return spark.createDataFrame(rows, "site string, hour_ts timestamp_ntz, increment double")


def test_seasonal_forecast_close_to_week_ago_stand_in(spark, sf001):
    hourly = MJ.hourly_increments(spark, sf001).cache()
    morning = (F.col("hour_ts") >= F.lit("2024-03-14 00:00:00").cast("timestamp_ntz")) & (
        F.col("hour_ts") < F.lit("2024-03-14 14:00:00").cast("timestamp_ntz")
    )
    actual = hourly.where(morning).select("site", F.col("hour_ts").alias("ts"), F.col("increment").alias("a"))
    week_ago = hourly.select("site", (F.col("hour_ts") + F.expr("INTERVAL 7 DAYS")).alias("ts"), F.col("increment").alias("w"))
    model = MJ.seasonal_forecast(spark, sf001)
    joined = actual.join(model, ["site", "ts"]).join(week_ago, ["site", "ts"], "left")
    row = joined.agg(
        F.avg(F.abs(F.col("y") - F.col("a"))).alias("model"),
        F.avg(F.abs(F.coalesce("w", F.lit(0.0)) - F.col("a"))).alias("naive"),
    ).first()
    assert row["model"] <= 1.2 * row["naive"]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forest_beats_hour_of_day_mean(spark, data_root, folder):
    """Over six days that their forest has not seen, and today's first 14 hours."""
    root = f"{data_root}/{folder}"
    forecast = MJ.forest_forecast(spark, root).cache()
    readings = clean(spark, root)
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz")
    actual = readings.groupBy("site", hour.alias("hour_ts")).agg(F.max_by("workable", "ts").alias("a"))
    level = readings.where("ts < timestamp_ntz'2024-03-08 00:00:00'").groupBy("site", F.hour("ts").alias("h")).agg(F.avg("workable").alias("m"))
    scored = forecast.where("ts < timestamp_ntz'2024-03-14 14:00:00'").withColumn("h", F.hour("ts"))
    row = scored.join(actual.withColumnRenamed("hour_ts", "ts"), ["site", "ts"]).join(level, ["site", "h"]).agg(
        F.avg(F.abs(F.col("value") - F.col("a"))).alias("forest"), F.avg(F.abs(F.col("m") - F.col("a"))).alias("mean")
    ).first()
    assert row["forest"] < row["mean"]
    assert forecast.where(F.col("value") < 0).count() == 0
    assert forecast.groupBy("site").count().where("count not in (48, 192)").count() == 0


def test_feature_importance_sums_to_one(spark, sf0001):
    rows = MJ.feature_importance(spark, sf0001).collect()
    assert len(rows) == 18
    assert all(r["importance"] >= 0 for r in rows)
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-6


def test_ensemble_lies_between_its_inputs(spark, sf0001):
    rows = MJ.ensemble_forecast(spark, sf0001).collect()
    assert rows
    for r in rows:
        low, high = sorted((r["baseline"], r["learned"]))
        assert low - 1e-9 <= r["value"] <= high + 1e-9
        assert math.isclose(r["value"], 0.63 * r["baseline"] + 0.37 * r["learned"], rel_tol=1e-9, abs_tol=1e-9)


def test_backtest_scores_every_forecaster(spark, sf0001):
    scores = MJ.backtest_forecasts(spark, sf0001)
    forecasters = {r["forecaster"] for r in scores.select("forecaster").distinct().collect()}
    assert forecasters == {"calendar", "week_ago", "autoregression"}
    assert scores.where((F.col("pairs") <= 0) | (F.col("mae") < 0)).count() == 0


def test_weighted_vectors_grow_the_same_tree_as_raw_rows(spark):
    """A single unbootstrapped tree on one weighted row per feature vector equals the tree on raw rows."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor

    from shiftcast.models.forest import weighted_rows
    from shiftcast.operators.calendar import FEATURES

    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        hour, month = int(rng.integers(0, 6)), int(rng.integers(1, 4))
        flags = [int(v) for v in rng.integers(0, 2, 2)] + [0] * (len(FEATURES) - 4)
        label = hour * 10.0 + month + 5.0 * flags[0] + float(rng.normal(0, 3))
        rows.append(("S" + str(i % 3), hour, month, *flags, label))
    schema = "site string, " + ", ".join(f"{f} int" for f in FEATURES) + ", label double"
    encoded = spark.createDataFrame(rows, schema)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    raw = assembler.transform(encoded.withColumnRenamed("label", "target"))
    reduced_rows = weighted_rows(encoded.withColumn("weight", F.lit(1.0)))
    assert reduced_rows.count() <= 72
    weighted = assembler.transform(reduced_rows)
    plain = DecisionTreeRegressor(labelCol="target", maxDepth=6, maxBins=64).fit(raw)
    reduced = DecisionTreeRegressor(labelCol="target", weightCol="weight", maxDepth=6, maxBins=64).fit(weighted)
    a = [r["prediction"] for r in plain.transform(raw).orderBy(*FEATURES).collect()]
    b = [r["prediction"] for r in reduced.transform(raw).orderBy(*FEATURES).collect()]
    assert np.allclose(a, b, rtol=1e-9, atol=1e-9)


def test_rolling_origin_autoregression_equals_one_fit_per_origin(spark, data_root):
    import os

    from shiftcast.models import baselines as BL

    root = os.path.join(data_root, "odd")
    hourly = MJ.hourly_increments(spark, root)
    origins = [datetime(2024, 3, 7) + timedelta(days=i) for i in range(7)]
    joint = {
        (r["site"], r["ts"]): r["y"]
        for r in BL.rolling_origin_autoregression(hourly, [o.date() for o in origins]).collect()
    }
    single = {}
    for origin in origins:
        for r in BL.seasonal_autoregression(hourly, origin).where(F.to_date("ts") == F.lit(origin.date())).collect():
            single[(r["site"], r["ts"])] = r["y"]
    assert joint.keys() == single.keys() and joint
    for key, value in single.items():
        assert math.isclose(joint[key], value, rel_tol=1e-6, abs_tol=1e-6), key


def test_forest_training_rows_are_bounded_by_the_calendar(spark, sf0001):
    """The forest sees at most one row per hour of history, however many sites and readings there are."""
    from shiftcast.models import forest as FR
    from shiftcast.operators import trends as T
    from shiftcast.operators.calendar import calendar_features, encode_features
    from shiftcast.plans.common import RUN_AS_OF

    readings = clean(spark, sf0001)
    history = readings.where(F.col("ts") < F.lit(RUN_AS_OF.replace(hour=0)).cast("timestamp_ntz"))
    holidays = spark.read.parquet(f"{sf0001}/holidays.parquet")
    scales = FR.site_scale(T.daily_totals(T.block_volumes(readings)))
    rows = FR.training_rows(FR.site_hours(history), scales, holidays).cache()
    days = history.select(F.to_date("ts")).distinct().count()
    assert rows.count() <= min(24 * days, history.count())
    # The same rows as from every reading's own features and scaled label.
    encoded = encode_features(calendar_features(history), holidays).join(scales, "site")
    want = FR.weighted_rows(encoded.withColumn("label", F.col("label") / F.col("scale")).withColumn("weight", F.lit(1.0)))
    both = rows.join(want.withColumnsRenamed({"target": "t", "weight": "w"}), FR.FEATURES)
    close = (F.col("weight") == F.col("w")) & (F.abs(F.col("target") - F.col("t")) < 1e-9)
    assert both.where(close).count() == rows.count() == want.count()


def test_forest_training_does_not_go_back_to_the_sites(spark, sf0001):
    """What the forests are trained on is one stored row per hour of history, not one per site and hour."""
    network, sites = MJ.forest_inputs(spark, sf0001)
    assert network.count() == network.select("ts").distinct().count()
    assert sites.count() == sites.select("site").distinct().count() > 1
    assert "Exchange" not in network._jdf.queryExecution().executedPlan().toString()
