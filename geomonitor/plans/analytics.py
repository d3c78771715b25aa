"""Plans of quality reports, robust statistics, trends and models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import acquisitions as acq
from ..operators import analytics as an
from ..operators import catalog as cat
from ..operators import models, telemetry
from ..session import scratch_path
from ..sinks import keep_for_run, write_site_texts
from ..sources import listing
from ..tables import FleetTables
from .catalog import task_catalog_of
from .telemetry import site_daily_health


def measurement_qc(spark: SparkSession, root: str) -> DataFrame:
    f = FleetTables(spark, root)
    nominal = cat.nominal_sizes(listing.protocol_sizes(f.project_files))
    return an.measurement_qc(f.raw("survey_tasks"), f.raw("readings"), f.raw("survey_measures"), nominal)


def approx_voltage_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_voltage_percentiles(telemetry.voltage_series(FleetTables(spark, root).raw("logger_lines")))


def approx_resistivity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_resistivity_quantiles(FleetTables(spark, root).raw("readings"))


def approx_distinct_geometries(spark: SparkSession, root: str) -> DataFrame:
    return an.distinct_geometries(FleetTables(spark, root).raw("dipoles"))


def _change(f: FleetTables) -> DataFrame:
    first = acq.first_acquisition_per_day(acq.filter_acquisitions(task_catalog_of(f)))
    return an.resistivity_change_vs_baseline(first, f.raw("readings"), f.raw("dipoles"))


def resistivity_change_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    return _change(FleetTables(spark, root))


def robust_resistivity_baseline(spark: SparkSession, root: str) -> DataFrame:
    return an.robust_resistivity_baseline(_change(FleetTables(spark, root)))


def resistivity_temperature_fit(spark: SparkSession, root: str) -> DataFrame:
    """How resistivity follows temperature, by site and electrode geometry."""
    return an.resistivity_temperature_fit(_change(FleetTables(spark, root)), site_daily_health(spark, root))


def export_timelapse_data(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write each site's surveys as one data set for time-lapse inversion, ``<out_path>/<site_id>/timelapse.txt``; returns its rows."""
    change = keep_for_run(_change(FleetTables(spark, root)), "resistivity-change")
    rows = keep_for_run(an.timelapse_rows(change), "timelapse-rows")
    write_site_texts(an.timelapse_lines(rows), out_path or scratch_path(spark, "timelapse"), "timelapse.txt", an.GEOMETRY)
    return rows.drop("days")


def rank_faulty_electrodes(spark: SparkSession, root: str) -> DataFrame:
    """Electrodes behind each site's negative resistivities, by month."""
    f = FleetTables(spark, root)
    return an.faulty_electrodes(listing.accepted_projects(f.project_files), f.raw("readings"), f.raw("dipoles"))


def contact_resistance_trend(spark: SparkSession, root: str) -> DataFrame:
    return an.contact_resistance_trend(FleetTables(spark, root).raw("electrode_tests"))


def electrode_failure_runs(spark: SparkSession, root: str) -> DataFrame:
    return an.electrode_failure_runs(FleetTables(spark, root).raw("electrode_tests"))


def settings_drift(spark: SparkSession, root: str) -> DataFrame:
    f = FleetTables(spark, root)
    maps = cat.session_settings(f.raw("acq_settings"))
    task_maps = (cat.latest_session_of_tasks(f.raw("acq_sessions"))
                 .join(maps, ["project_id", "session_id"], "left").select("project_id", "task_id", "settings"))
    return an.settings_drift(task_catalog_of(f), task_maps)


def contact_status_classifier(spark: SparkSession, root: str, split_date: dt.date = models.DEFAULT_SPLIT_DATE,
                              model_path: str | None = None) -> DataFrame:
    """Train on tests before ``split_date``, store the model, predict the later tests."""
    f = FleetTables(spark, root)
    features = models.contact_test_features(f.raw("electrode_tests"), f.raw("acq_sessions"), f.raw("acq_settings"))
    model = models.train_contact_classifier(features, split_date)
    model.write().overwrite().save(model_path or scratch_path(spark, "contact-status-model"))
    return models.predict_contact_status(model, features, split_date).select("project_id", "test_id", "predicted_status")


def contact_status_accuracy(spark: SparkSession, root: str, split_date: dt.date = models.DEFAULT_SPLIT_DATE) -> DataFrame:
    f = FleetTables(spark, root)
    features = models.contact_test_features(f.raw("electrode_tests"), f.raw("acq_sessions"), f.raw("acq_settings"))
    model = models.train_contact_classifier(features, split_date)
    return models.accuracy(models.predict_contact_status(model, features, split_date))


def battery_voltage_forecast(spark: SparkSession, root: str, half_life_days: int = 30, horizon_days: int = 7) -> DataFrame:
    stats = telemetry.daily_battery_stats(telemetry.voltage_series(FleetTables(spark, root).raw("logger_lines")))
    return an.battery_voltage_forecast(stats, half_life_days, horizon_days)
