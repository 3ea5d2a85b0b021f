"""Model jobs: calendar averages, seasonal autoregression, the additive seasonal models, the
random forest, their blend, and accuracy over rolling origins."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.functions import at_hour, ntz_lit
from shiftcast.models import baselines as BL
from shiftcast.models import forest as FR
from shiftcast.models import seasonal as SE
from shiftcast.models.evaluation import error_scores
from shiftcast.operators import calendar as C
from shiftcast.operators import increments as I
from shiftcast.operators import trends as T
from shiftcast.plans.common import RUN_AS_OF, clean, clean_by_day, raw_readings, today
from shiftcast.session import materialize, output_path, store_table
from shiftcast.sources.readings import usable
from shiftcast.sources.tables import read_table


def increment_runs(spark: SparkSession, root: str) -> DataFrame:
    """The hourly increment series of every site in runs, stored once per job: fits, baselines and scores
    all read it in several branches."""
    return store_table(I.hour_runs(I.day_increments(clean_by_day(spark, root)), "increment"))


def hourly_increments(spark: SparkSession, root: str) -> DataFrame:
    """``increment_runs`` with a row for each hour."""
    return I.run_hours(increment_runs(spark, root), "increment")


def calendar_baseline(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Hourly increments for today and tomorrow from weekday and monthly averages of history."""
    origin = today(as_of)
    days = [origin.date(), (origin + timedelta(days=1)).date()]
    return BL.calendar_baseline(hourly_increments(spark, root), days, origin)


def _origins(as_of: datetime, days: int) -> list:
    first = today(as_of) - timedelta(days=days)
    return [(first + timedelta(days=i)).date() for i in range(days)]


def forecast_error_scores(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, days: int = 7) -> DataFrame:
    """Accuracy of the calendar baseline re-fitted at each of the last ``days`` dates."""
    hourly = hourly_increments(spark, root)
    forecasts = BL.rolling_origin_baseline(hourly, _origins(as_of, days))
    actual = hourly.select("site", F.col("hour_ts").alias("ts"), F.col("increment").alias("actual"))
    return error_scores(forecasts.join(actual, ["site", "ts"]), ["site"])


def backtest_forecasts(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, days: int = 7) -> DataFrame:
    """Score several forecasters over rolling origins: the calendar baseline, the same hour a week
    earlier and the seasonal autoregression, each fitted only on history before its origin."""
    hourly = hourly_increments(spark, root)
    origins = _origins(as_of, days)
    actual = hourly.select("site", F.col("hour_ts").alias("ts"), F.col("increment").alias("actual"))
    calendar = BL.rolling_origin_baseline(hourly, origins).select("site", "ts", "y", F.lit("calendar").alias("forecaster"))
    first = datetime(origins[0].year, origins[0].month, origins[0].day)
    end = today(as_of)
    week_ago = hourly.where(
        (F.col("hour_ts") >= ntz_lit(first - timedelta(days=7))) & (F.col("hour_ts") < ntz_lit(end - timedelta(days=7)))
    ).select(
        "site",
        (F.col("hour_ts") + F.expr("INTERVAL 7 DAYS")).alias("ts"),
        F.col("increment").alias("y"),
        F.lit("week_ago").alias("forecaster"),
    )
    autoreg = BL.rolling_origin_autoregression(hourly, origins).select(
        "site", "ts", "y", F.lit("autoregression").alias("forecaster")
    )
    forecasts = calendar.unionByName(week_ago).unionByName(autoreg)
    return error_scores(forecasts.join(actual, ["site", "ts"]), ["site", "forecaster"])


#: The forecasters that ``forecaster_selection`` compares; of equally good ones the first is chosen.
FORECASTERS = ("last_week", "calendar", "autoregression", "seasonal")


def _next_day_forecasts(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Tomorrow's hours by the three forecasters that need no fitting in Python."""
    origin = today(as_of)
    day = (origin + timedelta(days=1)).date()
    calendar = BL.calendar_baseline(hourly, [day], origin)
    autoregression = BL.seasonal_autoregression(hourly, origin).where(F.to_date("ts") == F.lit(day))
    week_ago = hourly.where(F.to_date("hour_ts") == F.lit(day - timedelta(days=7))).select(
        "site", (F.col("hour_ts") + F.expr("INTERVAL 7 DAYS")).alias("ts"), "increment"
    )
    grid = _hours_grid(hourly.select("site").distinct(), origin + timedelta(days=1), 1)
    last_week = grid.join(week_ago, ["site", "ts"], "left").withColumn("y", F.coalesce("increment", F.lit(0.0)))
    named = [(last_week, "last_week"), (calendar, "calendar"), (autoregression, "autoregression")]
    frames = [frame.select("site", F.lit(name).alias("forecaster"), "ts", "y") for frame, name in named]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def forecaster_selection(
    spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, days: int = 45, min_days: int = 14, out: str | None = None
) -> DataFrame:
    """Which forecaster suits each site best, and what it says about tomorrow.

    Four forecasters predict each of the last ``days`` dates from the history before it: the same
    hour a week earlier, the calendar baseline, the seasonal autoregression and the additive
    seasonal model. A date counts for a site with ``min_days`` of readings before it. The site's
    forecaster with the smallest mean absolute error is chosen, and its hours of tomorrow are
    written to ``out`` as ``(site, forecaster, ts, y)``; a rerun replaces them.
    """
    out = out or output_path(spark, root, "chosen_forecast")
    runs = increment_runs(spark, root)
    hourly = I.run_hours(runs, "increment")
    origins = _origins(as_of, days)
    start = today(as_of) - timedelta(days=days)
    since = raw_readings(spark, root).where(usable()).groupBy("site").agg(F.min("ts").alias("first_ts"))
    week_ago = hourly.select(
        "site", (F.col("hour_ts") + F.expr("INTERVAL 7 DAYS")).alias("ts"), F.col("increment").alias("week_ago")
    )
    actual = (
        hourly.where((F.col("hour_ts") >= ntz_lit(start)) & (F.col("hour_ts") < ntz_lit(today(as_of))))
        .join(since, "site")
        .where(F.date_add(F.to_date("hour_ts"), -min_days).cast("timestamp_ntz") >= F.col("first_ts"))
        .select("site", F.col("hour_ts").alias("ts"), F.col("increment").alias("actual"))
    )
    ahead = (today(as_of).date(), (today(as_of) + timedelta(days=1)).date())
    seasonal = store_table(
        SE.rolling_origin_seasonal(runs, "increment", [*((d, d) for d in origins), ahead], SE.INCREMENT_MODEL)
    ).withColumn("forecaster", F.lit("seasonal"))
    past = [
        actual.join(week_ago, ["site", "ts"], "left").select(
            "site", F.lit("last_week").alias("forecaster"), "ts", F.coalesce("week_ago", F.lit(0.0)).alias("y")
        ),
        BL.rolling_origin_baseline(hourly, origins).select("site", F.lit("calendar").alias("forecaster"), "ts", "y"),
        BL.rolling_origin_autoregression(hourly, origins).select(
            "site", F.lit("autoregression").alias("forecaster"), "ts", "y"
        ),
        seasonal.where(F.col("origin") < F.lit(ahead[0])).select("site", "forecaster", "ts", "y"),
    ]
    forecasts = past[0].unionByName(past[1]).unionByName(past[2]).unionByName(past[3])
    scores = forecasts.join(actual, ["site", "ts"]).groupBy("site", "forecaster").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(F.col("y") - F.col("actual"))).alias("mae")
    )
    tomorrow = _next_day_forecasts(hourly, as_of).unionByName(
        seasonal.where(F.col("origin") == F.lit(ahead[0])).select("site", "forecaster", "ts", "y")
    ).groupBy("site", "forecaster").agg(F.sort_array(F.collect_list(F.struct("ts", "y")))["y"].alias("next_day"))
    order = F.array_position(F.array(*[F.lit(name) for name in FORECASTERS]), F.col("forecaster"))
    best = F.row_number().over(Window.partitionBy("site").orderBy("mae", order)) == 1
    result = materialize(
        scores.join(tomorrow, ["site", "forecaster"], "left").select(
            "site", "forecaster", "pairs", "mae", best.alias("chosen"), "next_day"
        )
    )
    chosen = result.where("chosen").select("site", "forecaster", F.posexplode("next_day").alias("hour", "y"))
    chosen.select("site", "forecaster", at_hour(F.lit(ahead[1]), F.col("hour")).alias("ts"), "y").write.mode(
        "overwrite"
    ).parquet(out)
    return result


def seasonal_autoregression(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return BL.seasonal_autoregression(hourly_increments(spark, root), today(as_of))


def fit_increment_model(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Coefficients of the additive increment model per site (changepoint prior 0.15)."""
    return SE.fit_seasonal(increment_runs(spark, root), "increment", today(as_of), SE.INCREMENT_MODEL)


def fit_level_model(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Coefficients of the additive level model per site (daily seasonality only, prior 0.05)."""
    levels = store_table(I.hour_runs(clean_by_day(spark, root), "workable", carry=True))
    return SE.fit_seasonal(levels, "workable", today(as_of), SE.LEVEL_MODEL)


def _hours_grid(sites: DataFrame, first: datetime, days: int) -> DataFrame:
    """Every hour of ``days`` days from ``first`` for each site."""
    dates = [(first + timedelta(days=i)).date() for i in range(days)]
    return sites.select("site", F.explode(F.array(*[F.lit(d) for d in dates])).alias("day")).select(
        "site", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "day"
    ).select("site", at_hour(F.col("day"), F.col("hour")).alias("ts"))


def _two_day_grid(sites: DataFrame, as_of: datetime) -> DataFrame:
    return _hours_grid(sites, today(as_of), 2)


def seasonal_forecast(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Hourly increment forecast for today and tomorrow from the fitted seasonal model."""
    coefficients = fit_increment_model(spark, root, as_of).cache()
    grid = _two_day_grid(coefficients.select("site"), as_of)
    return SE.predict_seasonal(coefficients, grid, SE.INCREMENT_MODEL)


def level_forecast(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Hourly level forecast for today and tomorrow from the fitted seasonal level model."""
    coefficients = fit_level_model(spark, root, as_of).cache()
    grid = _two_day_grid(coefficients.select("site"), as_of)
    return SE.predict_seasonal(coefficients, grid, SE.LEVEL_MODEL)


def forest_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """All sites' hours of history as one, and per site its label scale and first hour.

    The feed is read once. Both tables are small and stored, so that no step of the training goes back
    to the sites' hours.
    """
    hours = store_table(FR.site_hours(clean_by_day(spark, root)))
    closing = hours.select("site", F.col("last_ts").alias("ts"), F.col("last").alias("workable"))
    starts = hours.groupBy("site").agg(F.min("hour_ts").alias("first_hour"))
    sites = store_table(FR.site_scale(T.daily_totals(T.block_volumes(closing))).join(starts, "site"))
    return store_table(FR.network_hours(hours, sites)), sites


def _forest_before(network: DataFrame, holidays: DataFrame, first: datetime, spec: FR.ForestSpec) -> PipelineModel:
    """The forest that was trained on what came before ``first``."""
    rows = FR.calendar_rows(network.where(F.col("ts") < ntz_lit(first)), holidays)
    return FR.fit_forest(materialize(rows), spec)


def _forest_days(
    network: DataFrame, sites: DataFrame, holidays: DataFrame, first: datetime, days: int, spec: FR.ForestSpec
) -> DataFrame:
    """``days`` days from ``first``, scored by a forest that was trained on what came before them."""
    model = _forest_before(network, holidays, first, spec)
    every_site = holidays.sparkSession.range(1).select(F.lit("all").alias("site"))
    hours = _hours_grid(every_site, first, days).withColumn("workable", F.lit(None).cast("double"))
    trained = sites.where(F.col("first_hour") < ntz_lit(first))
    return FR.predict_forest(
        model, C.encode_features(C.calendar_features(hours), holidays), _hours_grid(trained, first, days), trained
    )


def forest_forecast(
    spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, test_days: int = 6, spec: FR.ForestSpec = FR.ForestSpec()
) -> DataFrame:
    """Forest forecast of the counter for every hour of today and tomorrow.

    The ``test_days`` before today are scored too, by a second forest that has not seen them, so that
    the forecast can be held against what really came. Both forests share the stored hours.
    """
    network, sites = forest_inputs(spark, root)
    holidays = read_table(spark, root, "holidays")
    ahead = _forest_days(network, sites, holidays, today(as_of), 2, spec)
    if not test_days:
        return ahead
    tested = _forest_days(network, sites, holidays, today(as_of) - timedelta(days=test_days), test_days, spec)
    return tested.unionByName(ahead)


def feature_importance(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """What the forest for today and tomorrow goes by."""
    network, _ = forest_inputs(spark, root)
    model = _forest_before(network, read_table(spark, root, "holidays"), today(as_of), FR.ForestSpec())
    return FR.feature_importance(spark, model)


def ensemble_forecast(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, weight: float = 0.63) -> DataFrame:
    """63% historical averages (cumulated to a level) and 37% forest, where both exist."""
    base = calendar_baseline(spark, root, as_of)
    day = Window.partitionBy("site", F.to_date("ts")).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    level = base.select("site", "ts", F.sum(F.coalesce("y", F.lit(0.0))).over(day).alias("baseline"))
    learned = forest_forecast(spark, root, as_of, test_days=0).select("site", "ts", F.col("value").alias("learned"))
    joined = level.join(learned, ["site", "ts"])
    return joined.select(
        "site", "ts", "baseline", "learned", (F.lit(weight) * F.col("baseline") + F.lit(1.0 - weight) * F.col("learned")).alias("value")
    )
