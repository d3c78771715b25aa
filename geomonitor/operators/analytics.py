"""Quality reports, robust statistics, trends and learned models over fleet data."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import instrument_time
from .common import distinct_by, distinct_within
from .projects import RESISTIVITY, data_channel

GEOMETRY = ["a_pos_x", "b_pos_x", "m_pos_x", "n_pos_x"]
# Relative rank accuracy of the approximate percentiles (1/accuracy of the group size).
PERCENTILE_ACCURACY = 10_000


def approx_voltage_percentiles(series: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each site-day's voltages."""
    valid = series.where(F.col("voltage").isNotNull())
    p = F.percentile_approx("voltage", [0.05, 0.5, 0.95], accuracy)
    return (valid.groupBy("site_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_valid"), p.alias("p"))
            .select("site_id", "day", "n_valid", F.col("p")[0].alias("p05"), F.col("p")[1].alias("p50"),
                    F.col("p")[2].alias("p95")))


def approx_resistivity_quantiles(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of each task's apparent resistivities (datatype 2, channels 1..12)."""
    rho = distinct_within(readings.where((F.col("datatype_id") == RESISTIVITY) & data_channel()
                                         & F.col("data_value").isNotNull()), ["project_id", "task_id"])
    q = F.percentile_approx("data_value", [0.25, 0.5, 0.75], accuracy)
    return (rho.groupBy("project_id", "task_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("project_id", "task_id", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def distinct_geometries(dipoles: DataFrame) -> DataFrame:
    """Number of distinct ``(a, b, m, n)`` X positions per site, NULL counted as a value.

    Counted exactly in two aggregation steps: the first collapses each site's dipoles to its
    distinct geometries map-side, so only a few rows per site and partition are shuffled.
    """
    return (dipoles.groupBy("site_id", *GEOMETRY).agg(F.lit(1).alias("_one"))
            .groupBy("site_id").agg(F.count(F.lit(1)).alias("n_geometries")))


def resistivity_change_vs_baseline(first_per_day: DataFrame, readings: DataFrame, dipoles: DataFrame) -> DataFrame:
    """Mean apparent resistivity per site, geometry and day, relative to the geometry's first day."""
    tasks = first_per_day.select("site_id", "proj_date", "project_id", "task_id")
    rho = distinct_within(
        readings.where((F.col("datatype_id") == RESISTIVITY) & data_channel() & (F.col("data_value") >= 0))
        .join(tasks.select("project_id", "task_id"), ["project_id", "task_id"], "left_semi"),
        ["project_id", "dp_id"])
    d = distinct_by(dipoles, ["project_id", "dp_id"]).select("project_id", "dp_id", *GEOMETRY)
    per_task = (rho.join(d, ["project_id", "dp_id"]).groupBy("project_id", "task_id", *GEOMETRY)
                .agg(F.avg("data_value").alias("rho")))
    per_day = per_task.join(tasks, ["project_id", "task_id"]).select("site_id", *GEOMETRY, "proj_date", "rho")
    base = (per_day.groupBy("site_id", *GEOMETRY)
            .agg(F.min_by(F.struct("proj_date", "rho"), "proj_date").alias("b")))
    out = _join_null_safe(per_day, base, ["site_id", *GEOMETRY])
    return out.select("site_id", *GEOMETRY, "proj_date", "rho", F.col("b.proj_date").alias("baseline_date"),
                      F.col("b.rho").alias("baseline_rho"),
                      F.when(F.col("b.rho") != 0, F.col("rho") / F.col("b.rho")).alias("ratio"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL (geometry positions may be NULL)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def resistivity_temperature_fit(change: DataFrame, health: DataFrame, min_days: int = 3) -> DataFrame:
    """How resistivity follows temperature at each site and geometry: the line of ln(rho) over temperature.

    ``change`` gives the resistivity of each survey day, ``health`` the mean logged temperature of the
    day. Days without a temperature or a positive resistivity are left out. A geometry needs
    ``min_days`` days and two different temperatures. A steady slope points to the season, what
    departs from it to lasting change. ``r2`` is null if the resistivity never changed.
    """
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    temperatures = health.select("site_id", F.col("day").alias("proj_date"), F.col("mean_log_temp").alias("x")).where(finite("x"))
    days = change.where(finite("rho") & (F.col("rho") > 0)).join(temperatures, ["site_id", "proj_date"]).withColumn("y", F.ln("rho"))
    fit = days.groupBy("site_id", *GEOMETRY).agg(
        F.count(F.lit(1)).alias("n_days"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.when(F.min("rho") < F.max("rho"), F.regr_r2("y", "x")).alias("r2"), (F.min("x") < F.max("x")).alias("varies"))
    return fit.where(F.col("varies") & (F.col("n_days") >= min_days)).drop("varies")


def timelapse_rows(change: DataFrame) -> DataFrame:
    """A row per site and electrode geometry with its resistivity on each of the site's survey days, null where it has none.

    ``days`` names these days, the same for all rows of a site. Positions must be finite, resistivities also above 0.
    """
    finite = lambda c: F.abs(c) < float("inf")  # neither null nor NaN, which is above infinity
    usable = change.where(finite("rho") & (F.col("rho") > 0)).where(reduce(Column.__and__, map(finite, GEOMETRY)))
    days = usable.groupBy("site_id").agg(F.array_sort(F.collect_set("proj_date")).alias("days"))
    series = usable.groupBy("site_id", *GEOMETRY).agg(
        F.map_from_entries(F.collect_list(F.struct("proj_date", "rho"))).alias("by_day"), F.count(F.lit(1)).alias("n_values"))
    return series.join(days, "site_id").select(
        "site_id", *GEOMETRY, "n_values", F.transform("days", lambda day: F.try_element_at("by_day", day)).alias("rho"), "days")


def timelapse_lines(rows: DataFrame) -> DataFrame:
    """The rows of ``timelapse_rows`` as lines of text, under a line per site that names the columns."""
    def text(values):
        return F.transform(values, lambda v: F.coalesce(v.cast("string"), F.lit("nan")))

    head = (rows.groupBy("site_id").agg(F.first("days").alias("days"))
            .select("site_id", *[F.lit(None).cast("double").alias(g) for g in GEOMETRY], F.concat_ws(" ", F.lit("a b m n"), text("days")).alias("line")))
    return head.unionByName(rows.select("site_id", *GEOMETRY, F.concat_ws(" ", text(F.array(*GEOMETRY)), text("rho")).alias("line")))


def _blamed(group: pd.DataFrame) -> pd.DataFrame:
    """Electrodes of one site and month in the order in which they are blamed."""
    sizes = group["electrodes"].str.len().to_numpy()
    setup = np.repeat(np.arange(len(group)), sizes)
    positions, electrode = np.unique(np.concatenate(group["electrodes"].to_numpy()), return_inverse=True)
    left = group[["n_bad", "n_readings"]].to_numpy(np.int64, copy=True)
    found = []
    while True:
        n_bad, n_readings = (np.bincount(electrode, left[setup, k], len(positions)).astype(np.int64) for k in (0, 1))
        worst = int(n_bad.argmax())  # the lowest position among equals
        if n_bad[worst] == 0:
            break
        found.append((group["site_id"].iloc[0], group["month"].iloc[0], len(found) + 1, positions[worst], n_bad[worst], n_readings[worst]))
        left[setup[electrode == worst]] = 0
    return pd.DataFrame(found, columns=["site_id", "month", "place", "pos_x", "n_bad", "n_readings"])


def faulty_electrodes(projects: DataFrame, readings: DataFrame, dipoles: DataFrame) -> DataFrame:
    """Electrodes behind the negative resistivities of each site and month, the worst first.

    The electrode used by most negative readings is blamed and all readings that use it are set
    aside, until no negative reading is left. So sound electrodes are not blamed for readings that
    they share with a faulty one. Readings are counted by the electrodes they use before a site's
    month meets in one task, which thus holds a row per electrode setup, however often it was measured.
    """
    place = ["project_id", "dp_id"]
    position = F.explode(F.array(*[F.col(c) + F.lit(0.0) for c in GEOMETRY]))  # adding 0 makes -0.0 and 0.0 one position
    setups = (dipoles.select(*place, position.alias("pos_x")).where(F.col("pos_x").isNotNull() & ~F.isnan("pos_x"))
              .groupBy(*place).agg(F.array_sort(F.collect_set("pos_x")).alias("electrodes")))
    values = readings.where((F.col("datatype_id") == RESISTIVITY) & data_channel() & F.col("data_value").isNotNull() & ~F.isnan("data_value"))
    days = projects.select("project_id", "site_id", F.trunc("proj_date", "month").alias("month"))
    counted = (distinct_within(values.select(*place, "row_no", "data_value"), place)
               .groupBy(*place).agg(F.count_if(F.col("data_value") < 0).alias("n_bad"), F.count(F.lit(1)).alias("n_readings"))
               .join(setups, place).join(days, "project_id")
               .groupBy("site_id", "month", "electrodes").agg(F.sum("n_bad").alias("n_bad"), F.sum("n_readings").alias("n_readings")))
    return counted.groupBy("site_id", "month").applyInPandas(
        _blamed, "site_id string, month date, place int, pos_x double, n_bad bigint, n_readings bigint")


def _clip(values: pd.Series) -> pd.DataFrame:
    """Drop values beyond three standard deviations of the mean until none is left to drop."""
    out = []
    for kept in values:
        rounds = 0
        while True:
            mean, sd = kept.mean(), kept.std()
            near = np.abs(kept - mean) <= 3 * sd
            if near.all():
                break
            kept, rounds = kept[near], rounds + 1
            if not len(kept):
                mean = sd = None
                break
        out.append((len(kept), mean, sd, rounds))
    return pd.DataFrame(out, columns=["n_kept", "mean", "sd", "rounds"])


def robust_resistivity_baseline(change: DataFrame) -> DataFrame:
    """Outlier-resistant level per site and geometry by repeated three-sigma clipping.

    Each group holds one value per qualifying day of the geometry, so it is bounded by the
    calendar rather than by the data volume. A round costs one pass over the values left.
    """
    clip = F.pandas_udf(_clip, "n_kept bigint, mean double, sd double, rounds int")
    groups = (change.where(F.col("rho").isNotNull()).groupBy("site_id", *GEOMETRY)
              .agg(F.collect_list("rho").alias("vals")).withColumn("clipped", clip("vals")))
    return groups.select("site_id", *GEOMETRY, F.size("vals").cast("bigint").alias("n_values"),
                         F.col("clipped.n_kept").alias("n_kept"), F.col("clipped.mean").alias("mean_rho"),
                         F.col("clipped.sd").alias("sd_rho"), F.col("clipped.rounds").alias("n_rounds"))


def timed_tests(tests: DataFrame) -> DataFrame:
    """Distinct contact tests with a parseable time."""
    return distinct_by(tests, ["project_id", "row_no"]).withColumn("time", instrument_time("time_text")).where(
        F.col("time").isNotNull())


def contact_resistance_trend(tests: DataFrame) -> DataFrame:
    """Monthly tests, failures and exact median resistance per electrode position."""
    t = timed_tests(tests)
    return (t.groupBy("site_id", "switch_number", "switch_address", F.trunc("time", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_tests"),
                 F.count_if(F.col("test_status").isNotNull() & (F.col("test_status") != 0)).alias("n_bad"),
                 F.percentile("resistance_value", 0.5).alias("median_resistance")))


def electrode_failure_runs(tests: DataFrame) -> DataFrame:
    """Runs of consecutive failed tests per electrode position, ordered by time."""
    t = timed_tests(tests)
    key = ["site_id", "switch_number", "switch_address"]
    w = Window.partitionBy(*key).orderBy("time", "project_id", "test_id")
    bad = F.col("test_status").isNotNull() & (F.col("test_status") != 0)
    t = t.withColumn("_bad", bad).withColumn("_breaks", F.sum(F.when(~F.col("_bad"), 1).otherwise(0)).over(w))
    return (t.where("_bad").groupBy(*key, "_breaks")
            .agg(F.min_by(F.struct("project_id", "test_id"), F.struct("time", "project_id", "test_id")).alias("f"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                 F.count(F.lit(1)).alias("n_tests"))
            .select(*key, F.col("f.project_id").alias("first_project_id"), F.col("f.test_id").alias("first_test_id"),
                    "first_time", "last_time", "n_tests"))


def settings_drift(catalog: DataFrame, task_settings_map: DataFrame) -> DataFrame:
    """Settings that changed since the previous task of the same name at the same site."""
    empty = F.expr("cast(map() as map<string,string>)")
    t = (catalog.select("site_id", "project_id", "task_id", "task_name", "time_created")
         .join(task_settings_map, ["project_id", "task_id"], "left")
         .withColumn("settings", F.coalesce("settings", empty)))
    w = Window.partitionBy("site_id", "task_name").orderBy(F.col("time_created").asc_nulls_first(), "project_id", "task_id")
    t = (t.withColumn("prev_project_id", F.lag("project_id").over(w))
         .withColumn("prev_task_id", F.lag("task_id").over(w))
         .withColumn("prev_settings", F.lag("settings").over(w))
         .where(F.col("prev_task_id").isNotNull() | F.col("prev_project_id").isNotNull()))
    keys = F.array_distinct(F.concat(F.map_keys("settings"), F.map_keys("prev_settings")))
    def differs(k):
        presence = F.array_contains(F.map_keys("settings"), k) != F.array_contains(F.map_keys("prev_settings"), k)
        return presence | ~F.try_element_at("settings", k).eqNullSafe(F.try_element_at("prev_settings", k))

    changed = F.array_sort(F.filter(keys, differs))
    return t.select("site_id", "project_id", "task_id", "prev_project_id", "prev_task_id",
                    changed.alias("changed"), F.size(changed).alias("n_changed"))


def measurement_qc(tasks: DataFrame, readings: DataFrame, measures: DataFrame, nominal: DataFrame) -> DataFrame:
    """Per task: reading span, counts, resistivity completeness against the plan, negatives.

    Readings are first reduced to one row per measure, so the join to measures carries
    measure-sized input rather than every reading.
    """
    key = ["project_id", "task_id", "measure_id"]
    r = distinct_within(readings, key)
    rho = F.col("datatype_id") == RESISTIVITY
    per_measure = r.groupBy(*key).agg(
        F.min("row_no").alias("lo"), F.max("row_no").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.count_if(rho).alias("n_rho"), F.count_if(rho & (F.col("data_value") < 0)).alias("n_neg"))
    m = distinct_by(measures, ["project_id", "measure_id"]).select(
        "project_id", "measure_id", instrument_time("time_text").alias("time"), F.lit(True).alias("_joined"))
    pm = per_measure.join(m, ["project_id", "measure_id"], "left")
    per_task = pm.groupBy("project_id", "task_id").agg(
        F.min_by("time", F.when(F.col("_joined"), F.col("lo"))).alias("first_time"),
        F.max_by("time", F.when(F.col("_joined"), F.col("hi"))).alias("last_time"),
        F.sum("n").alias("n_readings"), F.sum("n_rho").alias("n_rho"), F.sum("n_neg").alias("n_negative_rho"))
    t = tasks.groupBy("project_id", "task_id").agg(F.min_by(F.struct("site_id", "task_name"), "row_no").alias("t"))
    per_project = t.groupBy("project_id").agg(F.count(F.lit(1)).alias("n_tasks"))
    out = (t.select("project_id", "task_id", "t.site_id", "t.task_name")
           .join(per_task, ["project_id", "task_id"], "left")
           .join(per_project, "project_id")
           .join(nominal, ["site_id", "task_name"], "left"))
    nom = F.coalesce("nominal", F.lit(0)).cast("bigint")
    n_rho = F.coalesce("n_rho", F.lit(0)).cast("bigint")
    return out.select("project_id", "task_id", "first_time", "last_time",
                      F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"), n_rho.alias("n_rho"),
                      F.coalesce("n_negative_rho", F.lit(0)).cast("bigint").alias("n_negative_rho"),
                      nom.alias("nominal"), F.when(nom != 0, n_rho / nom * 100.0).alias("rho_pct"),
                      (F.col("n_tasks") == 1).alias("contact_test_only"))


def battery_voltage_forecast(stats: DataFrame, half_life_days: int = 30, horizon_days: int = 7) -> DataFrame:
    """Linear trend of each site's daily minimum voltage over its whole history and the forecast
    minimum for the next ``horizon_days`` days.

    A day counts half as much as one ``half_life_days`` later, so the trend is a recent one. The
    weighted least-squares fit is an aggregate per site; the history is never collected anywhere.
    """
    valid = stats.where(F.col("voltage_min").isNotNull())
    last = valid.groupBy("site_id").agg(F.max("day").alias("last_day"))
    x, y = F.datediff("day", "last_day").cast("double"), F.col("voltage_min")
    w = F.pow(F.lit(0.5), -x / half_life_days)
    sums = valid.join(last, "site_id").groupBy("site_id", "last_day").agg(
        F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * y).alias("wy"), F.sum(w * x * x).alias("wxx"),
        F.sum(w * x * y).alias("wxy"), F.count(F.lit(1)).alias("n_days_fit"))
    slope = F.when(F.col("n_days_fit") > 1, (F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy"))
                   / (F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")))
    fit = sums.withColumn("slope_per_day", slope).withColumn(
        "intercept", (F.col("wy") - F.coalesce("slope_per_day", F.lit(0.0)) * F.col("wx")) / F.col("w"))
    steps = F.sequence(F.lit(1), F.lit(horizon_days))
    out = fit.select("site_id", "last_day", "slope_per_day", "intercept", "n_days_fit", F.explode(steps).alias("h"))
    return out.select("site_id", F.date_add("last_day", F.col("h")).alias("forecast_day"),
                      F.col("h").alias("horizon_days"),
                      F.coalesce(F.col("intercept") + F.col("slope_per_day") * F.col("h"), F.col("intercept")).alias(
                          "predicted_min_voltage"),
                      "slope_per_day", "n_days_fit")


# Reference SQL (DuckDB dialect) of the monthly contact resistance per electrode position.
CONTACT_RESISTANCE_TREND_SQL = """
WITH t AS (SELECT DISTINCT project_id, row_no, site_id, switch_number, switch_address, test_status,
                  resistance_value, try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS time
           FROM electrode_tests)
SELECT site_id, switch_number, switch_address, CAST(date_trunc('month', time) AS DATE) AS month,
       count(*) AS n_tests, count(*) FILTER (WHERE test_status IS NOT NULL AND test_status <> 0) AS n_bad,
       median(resistance_value) AS median_resistance
FROM t WHERE time IS NOT NULL GROUP BY ALL
"""
