"""Plans of the battery telemetry, health views and instrument-log lookups."""

from __future__ import annotations

from datetime import timedelta

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import health, instants, telemetry
from ..session import checkpoint_root
from ..sinks import publish_table
from ..sources import logs
from ..tables import FleetTables
from .catalog import task_catalog_of


def read_logger_lines(spark: SparkSession, root: str) -> DataFrame:
    return logs.read_logger_lines(FleetTables(spark, root).raw("logger_lines"))


def parse_instrument_log(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_instrument_log(FleetTables(spark, root).raw("logger_lines"))


def strip_comments(spark: SparkSession, root: str, separators=("#", "//")) -> DataFrame:
    return logs.strip_comments(FleetTables(spark, root).raw("logger_lines"), separators)


def series_of(f: FleetTables) -> DataFrame:
    return telemetry.voltage_series(f.raw("logger_lines"))


def build_voltage_series(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned battery series with unique times, power flag and start signals."""
    return series_of(FleetTables(spark, root))


def write_voltage_series(spark: SparkSession, root: str, table: str = "voltage_series") -> DataFrame:
    """Publish the series by site and month, and its rejected lines as ``<table>_rejects``."""
    f = FleetTables(spark, root)
    series = series_of(f).withColumn("month", F.date_format("ts", "yyyy-MM"))
    publish_table(logs.voltage_rejects(f.raw("logger_lines")), f"{table}_rejects", ["site_id"])
    return publish_table(series, table, ["site_id", "month"], ["file", "line_no"]).drop("month")


def build_daily_battery_stats(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.daily_battery_stats(series_of(FleetTables(spark, root)))


def write_daily_battery_stats(spark: SparkSession, root: str, table: str = "daily_battery_stats") -> DataFrame:
    """Publish the daily statistics by site."""
    return publish_table(build_daily_battery_stats(spark, root), table, ["site_id"], ["day"])


def voltage_charge_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Daily charge and discharge cycles of each site's battery."""
    return telemetry.charge_cycles(series_of(FleetTables(spark, root)))


def power_intervals(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.power_intervals(series_of(FleetTables(spark, root)))


def low_voltage_episodes(spark: SparkSession, root: str, threshold: float = 11.8) -> DataFrame:
    return telemetry.low_voltage_episodes(series_of(FleetTables(spark, root)), threshold)


def voltage_data_gaps(spark: SparkSession, root: str, max_gap: timedelta = timedelta(hours=2)) -> DataFrame:
    return telemetry.voltage_data_gaps(series_of(FleetTables(spark, root)), max_gap)


def build_temperature_series(spark: SparkSession, root: str) -> DataFrame:
    f = FleetTables(spark, root)
    return health.temperature_series(f.raw("survey_tasks"), f.raw("instrument_events"), f.raw("readings"),
                                     f.raw("survey_measures"))


def write_temperature_series(spark: SparkSession, root: str, table: str = "temperature_series") -> DataFrame:
    """Rebuild the whole temperature series, sorted by time (NULL times last)."""
    series = build_temperature_series(spark, root).orderBy(F.col("time").asc_nulls_last(), "project_id",
                                                           "source", "source_row_no")
    return publish_table(series, table)


def task_timeline(spark: SparkSession, root: str) -> DataFrame:
    return health.task_timeline(task_catalog_of(FleetTables(spark, root)))


def health_timeline(spark: SparkSession, root: str, span: str = "1w") -> DataFrame:
    f = FleetTables(spark, root)
    return telemetry.health_timeline(series_of(f), health.task_timeline(task_catalog_of(f)), span)


def task_voltage_context(spark: SparkSession, root: str) -> DataFrame:
    f = FleetTables(spark, root)
    return health.task_voltage_context(health.task_timeline(task_catalog_of(f)), series_of(f))


def incomplete_surveys(spark: SparkSession, root: str, min_pct: float = 80.0) -> DataFrame:
    """Surveys that fell short of their plan, with the evidence why. Runs the task catalog at once, as all else builds on it."""
    f = FleetTables(spark, root)
    checkpoint_root(spark)
    catalog = task_catalog_of(f).checkpoint()
    return health.incomplete_surveys(catalog, health.task_timeline(catalog), series_of(f), logs.parse_instrument_log(f.raw("logger_lines")),
                                     f.raw("electrode_tests"), min_pct)


def write_incomplete_surveys(spark: SparkSession, root: str, table: str = "incomplete_surveys", min_pct: float = 80.0) -> DataFrame:
    """Publish the report on surveys that fell short of their plan, by site."""
    return publish_table(incomplete_surveys(spark, root, min_pct), table, ["site_id"])


def trace_survey_starts(spark: SparkSession, root: str, table: str = "survey_starts", max_wait: timedelta = timedelta(hours=24)) -> DataFrame:
    """Publish what each start signal led to, and where failed starts stopped."""
    f = FleetTables(spark, root)
    log = logs.parse_instrument_log(f.raw("logger_lines"))
    return publish_table(health.survey_starts(series_of(f), log, task_catalog_of(f), max_wait), table, ["site_id"])


def site_daily_health(spark: SparkSession, root: str) -> DataFrame:
    f = FleetTables(spark, root)
    temps = health.temperature_series(f.raw("survey_tasks"), f.raw("instrument_events"), f.raw("readings"),
                                      f.raw("survey_measures"))
    return health.site_daily_health(telemetry.daily_battery_stats(series_of(f)), task_catalog_of(f), temps)


def _probe_inputs(f: FleetTables):
    probes = instants.start_signal_probes(series_of(f))
    parsed = logs.parse_instrument_log(f.raw("logger_lines"))
    return probes, parsed


def task_at(spark: SparkSession, root: str) -> DataFrame:
    f = FleetTables(spark, root)
    return instants.task_at(instants.start_signal_probes(series_of(f)), task_catalog_of(f))


def next_log_line(spark: SparkSession, root: str) -> DataFrame:
    probes, parsed = _probe_inputs(FleetTables(spark, root))
    return instants.next_log_line(probes, parsed)


def boot_anchor(spark: SparkSession, root: str) -> DataFrame:
    probes, parsed = _probe_inputs(FleetTables(spark, root))
    return instants.boot_anchor(instants.next_log_line(probes, parsed), parsed)


def log_context(spark: SparkSession, root: str) -> DataFrame:
    f = FleetTables(spark, root)
    probes, parsed = _probe_inputs(f)
    anchors = instants.boot_anchor(instants.next_log_line(probes, parsed), parsed)
    lines = logs.instrument_lines(f.raw("logger_lines")).select("file", "line_no", F.col("raw_line").alias("line"))
    return instants.log_context(anchors, parsed, lines)


def instant_explainer(spark: SparkSession, root: str) -> DataFrame:
    f = FleetTables(spark, root)
    probes, parsed = _probe_inputs(f)
    anchors = instants.boot_anchor(instants.next_log_line(probes, parsed), parsed)
    lines = logs.instrument_lines(f.raw("logger_lines")).select("file", "line_no", F.col("raw_line").alias("line"))
    context = instants.log_context(anchors, parsed, lines)
    at = instants.task_at(probes, task_catalog_of(f))
    return instants.instant_explainer(probes, at, anchors, context)


def write_instant_explainer(spark: SparkSession, root: str, table: str = "instant_explainer") -> DataFrame:
    """Publish what happened at each probed instant, by site."""
    return publish_table(instant_explainer(spark, root), table, ["site_id"])


def boot_sessions(spark: SparkSession, root: str) -> DataFrame:
    f = FleetTables(spark, root)
    lines = logs.instrument_lines(f.raw("logger_lines"))
    return instants.boot_sessions(lines, logs.parse_instrument_log(f.raw("logger_lines")))
