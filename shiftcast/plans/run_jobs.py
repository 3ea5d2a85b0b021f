"""End-to-end runs: assemble and publish snapshots, the model-driven forecast runs for every
site, and the narrative report."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import at_hour, ntz_lit
from shiftcast.models import baselines as BL
from shiftcast.models import seasonal as SE
from shiftcast.operators import reconcile as RC
from shiftcast.operators import trends as T
from shiftcast.operators.increments import run_hours
from shiftcast.plans import forecast_jobs as FJ
from shiftcast.plans import inputs as IN
from shiftcast.plans import model_jobs as MJ
from shiftcast.plans import shift_jobs as HJ
from shiftcast.plans import snapshot_jobs as SJ
from shiftcast.plans.common import RUN_AS_OF, clean, today, tomorrow
from shiftcast.plans.ledger_jobs import ledger_today
from shiftcast.plans.reading_jobs import prior_year_readings, year_earlier
from shiftcast.plans.trend_jobs import block_trends, block_volumes
from shiftcast.session import output_path, store_table
from shiftcast.sources import snapshots as SN
from shiftcast.sources.readings import day_actuals


def _run_readings(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    """The clean readings that a run looks at one by one, stored: those of the trends' lookback, of today
    and of the same dates a year earlier. Most of the history is not among them."""
    spans = [(today(as_of) - timedelta(days=45), as_of + timedelta(seconds=1))]
    for day in (today(as_of), tomorrow(as_of)):
        prior = datetime.combine(year_earlier(day.date()), datetime.min.time())
        spans.append((prior, prior + timedelta(days=1)))
    wanted = [(F.col("ts") >= ntz_lit(start)) & (F.col("ts") < ntz_lit(end)) for start, end in spans]
    return store_table(clean(spark, root).where(wanted[0] | wanted[1] | wanted[2]).select("site", "ts", "workable"))


def _history(blocks: DataFrame) -> DataFrame:
    """Weekday and block trends and the overall daily summary per site, as one struct."""
    cells = T.block_trends(blocks).groupBy("site").agg(
        F.sort_array(F.collect_list(F.struct("weekday", "block", "avg_long", "avg_short", "pct_change"))).alias("blocks")
    )
    totals = T.daily_totals(blocks)
    weekdays = T.weekday_trends(totals).groupBy("site").agg(
        F.sort_array(F.collect_list(F.struct("weekday", "avg_long", "avg_short", "last_volume", "pct_change"))).alias("weekdays")
    )
    return weekdays.join(cells, "site", "full_outer").join(T.overall_summary(totals), "site", "full_outer").select(
        "site", F.struct("weekdays", "blocks", "days", "mean_daily", "latest_rolling").alias("history")
    )


def _prior(prior: DataFrame, horizon: str) -> DataFrame:
    return prior.where(F.col("horizon") == horizon).select("site", "ts", F.col("workable").alias("value"))


def _publish(
    spark: SparkSession,
    root: str,
    as_of: datetime,
    curves: dict[str, DataFrame],
    out: str,
    readings: DataFrame,
    blocks: DataFrame,
    only: DataFrame | None = None,
) -> DataFrame:
    """Store the run slot's snapshots and return them as stored.

    ``readings`` are clean and ``blocks`` the block volumes of their lookback. ``only`` names the sites to
    publish. It is a semi join on each curve, which the optimizer moves below the aggregations towards
    the tables, so other sites cost next to nothing.
    """
    curves = dict(curves)
    prior = prior_year_readings(readings, as_of)
    curves["prior_year"] = _prior(prior, "today")
    curves["next_prior_year"] = _prior(prior, "tomorrow")
    curves["actuals"] = day_actuals(readings, as_of).select("site", "ts", F.col("workable").alias("value"))
    if only is not None:
        curves = {name: curve.join(only, "site", "left_semi") for name, curve in curves.items()}
    snapshots = SN.assemble_snapshots(
        curves["baseline"].select("site"),
        curves,
        IN.targets_for(spark, root, as_of),
        ledger_today(spark, root, as_of),
        _history(blocks),
        as_of,
    )
    SN.write_snapshots(snapshots, out)
    return spark.read.parquet(out).where(
        (F.col("run_date") == F.lit(as_of.date())) & (F.col("run_hour") == as_of.hour)
    ).select("doc_id", "site", "run_date", "run_hour", "stored_at", "body")


def publish_snapshots(
    spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, out: str | None = None, only: DataFrame | None = None
) -> DataFrame:
    """Assemble one snapshot per site for the run slot from the reconciled curves, actuals,
    ledger and trends, and store it; a rerun in the same slot replaces it.

    With ``out`` set to the ``snapshot_docs.parquet`` folder of a tables folder, the dashboard,
    labour and staffing jobs over that folder read what is published here.
    """
    curves = {
        "nowcast": FJ.nowcast(spark, root, as_of).drop("actual"),
        "baseline": FJ.baseline_forecast(spark, root, as_of),
        "next_day": FJ.next_day_forecast(spark, root, as_of),
        "extended": FJ.rolling_forecast(spark, root, as_of),
    }
    out = out or output_path(spark, root, "snapshots")
    return _publish(spark, root, as_of, curves, out, clean(spark, root), block_volumes(spark, root, as_of), only)


def _model_increments(spark: SparkSession, root: str, as_of: datetime, days: int = 3) -> DataFrame:
    """Hourly increments from the seasonal model for ``days`` days from the run date; sites
    with too little history for the model take the calendar baseline."""
    origin = today(as_of)
    runs = MJ.increment_runs(spark, root)
    hourly = run_hours(runs, "increment")
    coefficients = SE.fit_seasonal(runs, "increment", origin, SE.INCREMENT_MODEL)
    sites = runs.where(F.col("hour_ts") < ntz_lit(origin)).select("site").distinct()
    day_list = [(origin + timedelta(days=i)).date() for i in range(days)]
    grid = sites.select("site", F.explode(F.array(*[F.lit(d) for d in day_list])).alias("day")).select(
        "site", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "day"
    ).select("site", at_hour(F.col("day"), F.col("hour")).alias("ts"))
    model = SE.predict_seasonal(coefficients, grid, SE.INCREMENT_MODEL).withColumnRenamed("y", "model_y")
    calendar = BL.calendar_baseline(hourly, day_list, origin).select("site", "ts", F.col("y").alias("calendar_y"))
    return grid.join(model, ["site", "ts"], "left").join(calendar, ["site", "ts"], "left").select(
        "site", "ts", F.coalesce("model_y", "calendar_y", F.lit(0.0)).alias("y")
    )


def _store_curves(spark: SparkSession, curves: dict[str, DataFrame], as_of: datetime, out: str) -> DataFrame:
    """Store the run's curves in long form and return them as stored, so that whatever reads them next
    does not compute them again."""
    frames = [_long(kind, curve, as_of) for kind, curve in curves.items()]
    reduce(DataFrame.unionByName, frames).write.mode("overwrite").parquet(out)
    return spark.read.schema(frames[0].schema).parquet(out)


def _curve(stored: DataFrame, kind: str) -> DataFrame:
    return stored.where(F.col("kind") == kind).select("site", "ts", "value")


def _long(kind: str, frame: DataFrame, as_of: datetime) -> DataFrame:
    return frame.select("site", ntz_lit(as_of).alias("as_of"), F.lit(kind).alias("kind"), "ts", F.col("value").cast("double"))


def increment_forecast_run(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, out: str | None = None) -> DataFrame:
    """The hourly run on increments: fit the seasonal model per site, reconcile its forecast with
    targets, plan and actuals, publish the snapshot, and return every curve in long form."""
    out = out or output_path(spark, root, "increment_run")
    raw = store_table(_model_increments(spark, root, as_of))
    origin = today(as_of)

    def day(i: int) -> DataFrame:
        start = origin + timedelta(days=i)
        return raw.where((F.col("ts") >= ntz_lit(start)) & (F.col("ts") < ntz_lit(start + timedelta(days=1))))

    targets = IN.targets_for(spark, root, as_of)
    scaling = IN.soft(spark, root, as_of)
    readings = _run_readings(spark, root, as_of)
    actuals = day_actuals(readings, as_of)
    baseline = RC.baseline_forecast(day(0), targets)
    now = RC.nowcast(day(0), targets, actuals).drop("actual")
    nxt = RC.next_day_forecast(day(1), targets, scaling)
    end = as_of.replace(minute=0, second=0, microsecond=0) + timedelta(hours=48)
    extended = (
        RC.rest_of_day(day(0), actuals, as_of)
        .unionByName(nxt)
        .unionByName(RC.next_day_forecast(day(2), targets, scaling).where(F.col("ts") < ntz_lit(end)))
    )
    curves = {"raw": raw.withColumnRenamed("y", "value"), "baseline": baseline, "nowcast": now, "next_day": nxt, "extended": extended}
    stored = _store_curves(spark, curves, as_of, f"{out}/curves")
    published = {kind: _curve(stored, kind) for kind in ("nowcast", "baseline", "next_day", "extended")}
    blocks = store_table(T.block_volumes(T.lookback(readings, as_of)))
    _publish(spark, root, as_of, published, f"{out}/snapshots", readings, blocks)
    return stored


def level_forecast_run(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, out: str | None = None) -> DataFrame:
    """The hourly run on the counter level: the seasonal level model and the forest, blended
    with targets and same-day actuals, plus block trends and a published snapshot; every curve in
    long form."""
    out = out or output_path(spark, root, "level_run")
    origin = today(as_of)
    levels = MJ.level_forecast(spark, root, as_of).select("site", "ts", F.greatest(F.col("y"), F.lit(0.0)).alias("b"))
    levels = store_table(levels)
    b_today = levels.where(F.to_date("ts") == F.lit(origin.date()))
    b_next = levels.where(F.to_date("ts") == F.lit((origin + timedelta(days=1)).date()))
    targets = IN.targets_for(spark, root, as_of)
    strong = IN.strong(spark, root, as_of)
    readings = _run_readings(spark, root, as_of)
    actuals = day_actuals(readings, as_of)
    slopes = RC.same_day_slope(actuals, levels.select("site").distinct())
    forest = MJ.forest_forecast(spark, root, as_of, test_days=0)
    now = RC.weighted_nowcast(b_today, targets, actuals, slopes)
    baseline = RC.weighted_baseline(b_today, targets)
    extended = RC.rolling_level_forecast(b_today, strong, as_of)
    nxt = RC.rebased_next_day(b_next, strong)
    curves = {
        "level_model": levels.withColumnRenamed("b", "value"),
        "forest": forest,
        "weighted_nowcast": now,
        "weighted_baseline": baseline,
        "rolling_level": extended,
        "rebased_next_day": nxt,
    }
    stored = _store_curves(spark, curves, as_of, f"{out}/curves")
    kinds = {"nowcast": "weighted_nowcast", "baseline": "weighted_baseline", "next_day": "rebased_next_day", "extended": "rolling_level"}
    published = {name: _curve(stored, kind) for name, kind in kinds.items()}
    blocks = store_table(T.block_volumes(T.lookback(readings, as_of)))
    _publish(spark, root, as_of, published, f"{out}/snapshots", readings, blocks)
    T.block_trends(blocks).write.mode("overwrite").parquet(f"{out}/trends")
    return stored


def narrative_report(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Templated sentences per site on today, actuals so far, the next shift, the horizon, history and the model.

    Every figure comes from a job of this library; no text is generated any other way.
    """
    dev = SJ.target_deviation(spark, root, as_of).join(SJ.end_of_day_summary(spark, root, as_of).select("site", "nowcast_close"), "site")
    today_text = dev.select(
        "site",
        F.lit("today").alias("section"),
        F.when(
            F.col("nowcast_close").isNotNull(),
            F.format_string(
                "Today is forecast to close at %s units against a target of %s (%+.1f%%).",
                F.format_number("nowcast_close", 0),
                F.format_number(F.coalesce("target", F.lit(0.0)), 0),
                F.coalesce("nowcast_dev", F.lit(0.0)),
            ),
        ).otherwise(F.lit("No forecast of today's close is available.")).alias("text"),
    )
    yoy = HJ.yoy_shift(spark, root, as_of)
    shift_text = yoy.select(
        "site",
        F.lit("next_shift").alias("section"),
        F.concat(
            F.format_string("The next shift is forecast at %s units", F.format_number("volume", 0)),
            F.when(F.col("change_pct").isNotNull(), F.format_string(", %+.1f%% against the same shift last year.", F.col("change_pct"))).otherwise(F.lit(".")),
        ).alias("text"),
    )
    horizon = SJ.horizon_summary(spark, root, as_of)
    horizon_text = horizon.select(
        "site",
        F.lit("horizon").alias("section"),
        F.format_string(
            "From %s to %s the forecast adds %s units; the counter ends at %s.",
            F.date_format("first_ts", "MMM d HH:00"),
            F.date_format("last_ts", "MMM d HH:00"),
            F.format_number("increment_sum", 0),
            F.format_number("last_value", 0),
        ).alias("text"),
    )
    tracking_text = FJ.actual_tracking(spark, root, as_of).select(
        "site",
        F.lit("tracking").alias("section"),
        F.concat(
            F.format_string("At %s the site had received %s units", F.date_format("ts", "HH:mm"), F.format_number("actual", 0)),
            F.when(
                F.col("gap_pct").isNotNull(),
                F.format_string(", %+.1f%% against the %s forecast by then.", F.col("gap_pct"), F.format_number("forecast", 0)),
            ).otherwise(F.lit(".")),
        ).alias("text"),
    )
    trends = store_table(block_trends(spark, root, as_of))
    movers = T.notable_trends(trends).groupBy("site").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.struct("weekday", "block", "pct_change"), F.abs("pct_change")).alias("top"),
    )
    history_text = trends.select("site").distinct().join(movers, "site", "left").select(
        "site",
        F.lit("history").alias("section"),
        F.when(
            F.col("n") > 0,
            F.format_string(
                "%d weekday blocks moved more than 10%%; the largest is %s block %d at %+.1f%%.",
                F.col("n"),
                F.col("top.weekday"),
                F.col("top.block"),
                F.col("top.pct_change"),
            ),
        ).otherwise(F.lit("No weekday block moved more than 10%; volumes follow their usual week.")).alias("text"),
    )
    scores = MJ.forecast_error_scores(spark, root, as_of)
    model_text = scores.select(
        "site",
        F.lit("model").alias("section"),
        F.format_string(
            "Over the last week the calendar baseline missed by %s units an hour on average (MAPE %.1f%%).",
            F.format_number("mae", 0),
            F.coalesce("mape", F.lit(0.0)),
        ).alias("text"),
    )
    return today_text.unionByName(tracking_text).unionByName(shift_text).unionByName(horizon_text).unionByName(history_text).unionByName(model_text)
