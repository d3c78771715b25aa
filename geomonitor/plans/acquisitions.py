"""Plans of the dashboard day views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import acquisitions as acq
from ..operators import telemetry
from ..sinks import publish_table
from ..sources import listing
from ..tables import FleetTables
from .catalog import task_catalog_of


def _qualifying(spark, root, config, min_pct):
    f = FleetTables(spark, root)
    catalog = task_catalog_of(f)
    return f, catalog, acq.filter_acquisitions(catalog, config, min_pct)


def filter_acquisitions(spark: SparkSession, root: str, config: str = acq.DEFAULT_CONFIG,
                        min_pct: float = acq.DEFAULT_MIN_PCT) -> DataFrame:
    _, _, q = _qualifying(spark, root, config, min_pct)
    return q.select("site_id", "project_id", "task_id", "proj_name", "proj_date", "configuration", "completed_pct")


def day_index(spark: SparkSession, root: str) -> DataFrame:
    return acq.day_index(task_catalog_of(FleetTables(spark, root)))


def acquisition_calendar(spark: SparkSession, root: str, config: str = acq.DEFAULT_CONFIG,
                         min_pct: float = acq.DEFAULT_MIN_PCT) -> DataFrame:
    _, catalog, q = _qualifying(spark, root, config, min_pct)
    return acq.acquisition_calendar(q, acq.day_index(catalog))


def missing_days(spark: SparkSession, root: str, config: str = acq.DEFAULT_CONFIG,
                 min_pct: float = acq.DEFAULT_MIN_PCT) -> DataFrame:
    _, _, q = _qualifying(spark, root, config, min_pct)
    return acq.missing_days(q)


def acquisition_neighbours(spark: SparkSession, root: str, config: str = acq.DEFAULT_CONFIG,
                           min_pct: float = acq.DEFAULT_MIN_PCT) -> DataFrame:
    _, catalog, q = _qualifying(spark, root, config, min_pct)
    return acq.acquisition_neighbours(q, acq.day_index(catalog))


def first_acquisition_per_day(spark: SparkSession, root: str, config: str = acq.DEFAULT_CONFIG,
                              min_pct: float = acq.DEFAULT_MIN_PCT) -> DataFrame:
    _, _, q = _qualifying(spark, root, config, min_pct)
    return acq.first_acquisition_per_day(q)


def inversion_images(spark: SparkSession, root: str, config: str = acq.DEFAULT_CONFIG,
                     min_pct: float = acq.DEFAULT_MIN_PCT) -> DataFrame:
    f, _, q = _qualifying(spark, root, config, min_pct)
    return acq.inversion_images(acq.first_acquisition_per_day(q), listing.image_files(f.project_files))


def acquisition_day_report(spark: SparkSession, root: str, config: str = acq.DEFAULT_CONFIG,
                           min_pct: float = acq.DEFAULT_MIN_PCT) -> DataFrame:
    f, catalog, q = _qualifying(spark, root, config, min_pct)
    first = acq.first_acquisition_per_day(q)
    index = acq.day_index(catalog)
    images = acq.inversion_images(first, listing.image_files(f.project_files))
    stats = telemetry.daily_battery_stats(telemetry.voltage_series(f.raw("logger_lines")))
    return acq.acquisition_day_report(first, index, acq.acquisition_neighbours(q, index), images, catalog, stats)


def write_acquisition_day_report(spark: SparkSession, root: str, table: str = "acquisition_day_report", **params) -> DataFrame:
    """Publish the report of each acquisition day, by site."""
    return publish_table(acquisition_day_report(spark, root, **params), table, ["site_id"], ["proj_date"])
