"""Plans of the inversion and summary exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import exports, telemetry
from ..session import scratch_path
from ..sinks import keep_for_run, write_documents, write_site_archives
from ..sources import listing
from ..sources.archives import archive_rows
from ..tables import FleetTables
from .catalog import build_task_catalog, task_catalog_of
from .telemetry import build_temperature_series, build_voltage_series


def _inversion_dat(spark: SparkSession, root: str, datatype: str = "resistivity", exclude_negative: bool = True) -> DataFrame:
    f = FleetTables(spark, root)
    return exports.inversion_dat_documents(f.raw("survey_tasks"), f.raw("readings"), f.raw("dipoles"),
                                           f.raw("survey_measures"), datatype, exclude_negative)


def _ohm(spark: SparkSession, root: str) -> DataFrame:
    f = FleetTables(spark, root)
    return exports.ohm_documents(f.raw("survey_tasks"), f.raw("readings"), f.raw("dipoles"), f.raw("survey_measures"),
                                 listing.read_topography(f.project_files))


def _info(spark: SparkSession, root: str) -> DataFrame:
    return exports.info_documents(task_catalog_of(FleetTables(spark, root)))


def write_inversion_dat(spark: SparkSession, root: str, out_path: str, **params) -> DataFrame:
    """Write every ``.dat`` document into a folder per site; returns the file manifest."""
    return write_documents(_inversion_dat(spark, root, **params), out_path)


def write_ohm_files(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    return write_documents(_ohm(spark, root), out_path)


def write_info_files(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    return write_documents(_info(spark, root), out_path)


def _exported(docs: DataFrame, name: str, out_path: str | None) -> DataFrame:
    """Store ``docs`` as a table, write the files from it and return it."""
    spark = docs.sparkSession
    stored = keep_for_run(docs, name)
    write_documents(stored, out_path or scratch_path(spark, name))
    return stored.drop("site_id")


def export_inversion_dat(spark: SparkSession, root: str, out_path: str | None = None, **params) -> DataFrame:
    """Write the ``.dat`` files below ``out_path`` (scratch space by default); returns the documents."""
    return _exported(_inversion_dat(spark, root, **params), "inversion-dat", out_path)


def export_ohm_files(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the ``.ohm`` files; returns the documents."""
    return _exported(_ohm(spark, root), "ohm-files", out_path)


def export_info_files(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the summary files; returns the documents."""
    return _exported(_info(spark, root), "info-files", out_path)


def export_feather_archives(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write each site's task catalog, temperatures, voltages and battery statistics as Feather files.

    They lie at ``<out_path>/<site_id>/<archive>.feather``. Returns a row per file, read back from it.
    """
    out = out_path or scratch_path(spark, "feather-archives")
    series = keep_for_run(build_voltage_series(spark, root), "voltage-series")
    archives = {
        "task_info": ("catalog", keep_for_run(build_task_catalog(spark, root), "task-catalog"), ["proj_date", "proj_name", "task_id"]),
        "temperature": ("temperature", keep_for_run(build_temperature_series(spark, root), "temperature-series"), ["Time"]),
        "supply_voltage": ("voltage", series, ["DateTime"]),
        "battery_stats": ("statistics", telemetry.daily_battery_stats(series), ["DateTime"]),
    }
    return reduce(DataFrame.unionByName, (
        write_site_archives(archive_rows(rows, kind), out, archive, order) for archive, (kind, rows, order) in archives.items()))
