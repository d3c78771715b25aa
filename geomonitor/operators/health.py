"""Site health views that combine the catalog with telemetry and event rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import instrument_time, trimmed_double
from ..sources.logs import BOOT_TEXT
from .acquisitions import filter_acquisitions
from .common import distinct_by
from .intervals import interval_totals
from .projects import TEMPERATURE


def temperature_series(tasks: DataFrame, events: DataFrame, readings: DataFrame, measures: DataFrame) -> DataFrame:
    """Temperature and supply voltage per site from event rows and temperature readings.

    Union, duplicates kept, of every event row of projects that have tasks (``source='log'``)
    and the datatype-13 readings of tasks whose name does not contain ``ecr``
    (``source='reading'``), each landed row once.
    """
    with_tasks = tasks.select("project_id").distinct()
    log = (distinct_by(events.join(with_tasks, "project_id", "left_semi"), ["project_id", "row_no"])
           .select("site_id", "project_id", F.lit("log").alias("source"), F.col("row_no").alias("source_row_no"),
                   instrument_time("time_text").alias("time"), trimmed_double("temp").alias("temp"),
                   trimmed_double("ext_power_volt").alias("ext_power_volt")))
    names = (tasks.groupBy("project_id", "task_id").agg(F.min_by("task_name", "row_no").alias("task_name"))
             .where(~F.coalesce(F.lower("task_name").contains("ecr"), F.lit(False))))
    m = distinct_by(measures, ["project_id", "measure_id"]).select(
        "project_id", "measure_id", instrument_time("time_text").alias("time"))
    rd = (distinct_by(readings.where(F.col("datatype_id") == TEMPERATURE), ["project_id", "row_no"])
          .join(names.select("project_id", "task_id"), ["project_id", "task_id"], "left_semi")
          .join(m, ["project_id", "measure_id"], "left")
          .select("site_id", "project_id", F.lit("reading").alias("source"), F.col("row_no").alias("source_row_no"),
                  "time", F.col("data_value").alias("temp"), F.lit(None).cast("double").alias("ext_power_volt")))
    return log.unionByName(rd)


def task_timeline(catalog: DataFrame) -> DataFrame:
    """Measuring interval of each started task and the idle time until the next start."""
    t = catalog.where(F.col("started").isNotNull()).select(
        "site_id", "project_id", "task_id", F.col("started").alias("start_ts"),
        F.coalesce("completed", "quit", "last_log_event").alias("end_ts"))
    w = Window.partitionBy("site_id").orderBy("start_ts", "project_id", "task_id")
    t = t.withColumn("next_start", F.lead("start_ts").over(w))
    idle = F.floor((F.unix_micros("next_start") - F.unix_micros("end_ts")) / 1_000_000).cast("bigint")
    return t.withColumn("idle_sec", idle)


def task_voltage_context(timeline: DataFrame, series: DataFrame) -> DataFrame:
    """Battery voltage and power state within each task's measuring interval."""
    counted = lambda condition: F.when(condition, 1).otherwise(0).cast("bigint")
    agg = interval_totals(series, timeline, ["site_id"], ["project_id", "task_id"], "ts", "start_ts", "end_ts", sums={
        "n": F.lit(1).cast("bigint"), "n_on": counted(F.col("power_on") == 0),
        "volts": F.col("voltage"), "n_volts": counted(F.col("voltage").isNotNull())}, lows={"voltage_min": F.col("voltage")})
    out = timeline.select("site_id", "project_id", "task_id").join(agg, ["project_id", "task_id"], "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return out.select("site_id", "project_id", "task_id", n.alias("n_samples"), "voltage_min",
                      F.try_divide("volts", "n_volts").alias("voltage_mean"),
                      F.when(n > 0, F.col("n_on") / n).alias("power_on_share"))


def site_daily_health(stats: DataFrame, catalog: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Battery range, surveys started, qualifying surveys and mean logged temperature per day."""
    started = (catalog.where(F.col("started").isNotNull())
               .groupBy("site_id", F.to_date("started").alias("day")).agg(F.count(F.lit(1)).alias("n_tasks_started")))
    qualifying = (filter_acquisitions(catalog).groupBy("site_id", F.col("proj_date").alias("day"))
                  .agg(F.count(F.lit(1)).alias("n_qualifying")))
    temps = (temperatures.where((F.col("source") == "log") & F.col("time").isNotNull())
             .groupBy("site_id", F.to_date("time").alias("day")).agg(F.avg("temp").alias("mean_log_temp")))
    days = stats.select("site_id", "day").unionByName(started.select("site_id", "day")).distinct()
    return (days.join(stats.select("site_id", "day", "voltage_min", "voltage_max"), ["site_id", "day"], "left")
            .join(started, ["site_id", "day"], "left").join(qualifying, ["site_id", "day"], "left")
            .join(temps, ["site_id", "day"], "left")
            .select("site_id", "day", "voltage_min", "voltage_max",
                    F.coalesce("n_tasks_started", F.lit(0)).cast("bigint").alias("n_tasks_started"),
                    F.coalesce("n_qualifying", F.lit(0)).cast("bigint").alias("n_qualifying"), "mean_log_temp"))


def incomplete_surveys(catalog: DataFrame, timeline: DataFrame, series: DataFrame, log: DataFrame, tests: DataFrame,
                       min_pct: float = 80.0) -> DataFrame:
    """Planned surveys that measured less than ``min_pct`` of their plan, with the evidence why.

    ``timeline`` gives the measuring interval; in it fall the site's lowest battery voltage (from the
    voltage ``series``) and its instrument boots (from the parsed ``log``). ``n_bad_contacts`` counts
    the project's contact tests with a bad verdict. A survey without an interval has neither voltage
    nor boots.
    """
    key = ["project_id", "task_id"]
    short = catalog.where((F.col("nominal") > 0) & (F.col("completed_pct") < min_pct)) \
        .select("site_id", *key, "completed_pct", F.col("quit").isNotNull().alias("was_quit"))
    intervals = timeline.join(short.select(*key), key, "left_semi")
    voltage = interval_totals(series, intervals, ["site_id"], key, "ts", "start_ts", "end_ts", lows={"min_voltage": F.col("voltage")})
    boots = interval_totals(log.where(F.col("log_text").contains(BOOT_TEXT)), intervals, ["site_id"], key, "log_time",
                            "start_ts", "end_ts", sums={"n_boots": F.lit(1).cast("bigint")})
    bad = distinct_by(tests.where(F.col("test_status") != 0), ["project_id", "row_no"]) \
        .groupBy("project_id").agg(F.count(F.lit(1)).alias("n_bad_contacts"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return short.join(voltage, key, "left").join(boots, key, "left").join(bad, "project_id", "left").select(
        "site_id", *key, "completed_pct", "was_quit", "min_voltage", count("n_boots"), count("n_bad_contacts"))


def survey_starts(series: DataFrame, log: DataFrame, catalog: DataFrame, max_wait: timedelta = timedelta(hours=24)) -> DataFrame:
    """What each start signal of a site's logger led to: a boot, a contact test, surveys.

    What happens between a signal and the site's next one, at most ``max_wait`` later, belongs to
    it. Signals and events meet by site and stretch of ``max_wait``, of which a signal touches two.
    """
    wait = max_wait // timedelta(microseconds=1)
    stretch = lambda ts: F.floor(F.unix_micros(ts) / F.lit(wait))
    signals = series.where(F.col("start_signal") & F.col("ts").isNotNull()).select("site_id", F.date_trunc("second", "ts").alias("signal_ts")).distinct()
    following = F.lead("signal_ts").over(Window.partitionBy("site_id").orderBy("signal_ts"))
    signals = signals.withColumn("span_end", F.least(following, F.timestamp_micros(F.unix_micros("signal_ts") + wait)))
    boots = log.where(F.col("log_text").contains(BOOT_TEXT)).select("site_id", F.col("log_time").alias("ts"), F.lit("boot").alias("what"), F.lit(None).cast("double").alias("pct"))
    tasks = catalog.select("site_id", F.col("started").alias("ts"), F.when(F.col("configuration") == "ecr", "test").otherwise("survey").alias("what"),
                           F.col("completed_pct").alias("pct"))
    events = boots.unionByName(tasks).where(F.col("ts").isNotNull()).withColumn("stretch", stretch(F.col("ts")))
    first = stretch(F.col("signal_ts"))
    led_to = (signals.withColumn("stretch", F.explode(F.array(first, first + 1))).join(events, ["site_id", "stretch"])
              .where((F.col("ts") >= F.col("signal_ts")) & (F.col("ts") < F.col("span_end")))
              .groupBy("site_id", "signal_ts")
              .agg(F.min(F.when(F.col("what") == "boot", F.col("ts"))).alias("boot_time"),
                   F.min(F.when(F.col("what") != "boot", F.col("ts"))).alias("first_task_start"),
                   F.count_if(F.col("what") == "survey").alias("n_surveys"),
                   F.max(F.when(F.col("what") == "survey", F.col("pct"))).alias("best_completed_pct")))
    outcome = (F.when(F.col("n_surveys") > 0, "survey").when(F.col("first_task_start").isNotNull(), "contact_test")
               .when(F.col("boot_time").isNotNull(), "boot").otherwise("none"))
    return (signals.drop("span_end").join(led_to, ["site_id", "signal_ts"], "left").fillna(0, ["n_surveys"])
            .select("site_id", "signal_ts", "boot_time", "first_task_start", "n_surveys", "best_completed_pct", outcome.alias("outcome")))
