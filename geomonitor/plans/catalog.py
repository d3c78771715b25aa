"""Plans of the task catalog and of the per-project queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as cat
from ..operators import projects as pj
from ..operators.common import keys_frame
from ..sinks import publish_table
from ..sources import listing
from ..tables import FleetTables


def fleet(spark: SparkSession, root: str) -> FleetTables:
    return FleetTables(spark, root)


def discover_projects(spark: SparkSession, root: str, min_date: dt.date | str = listing.DEFAULT_MIN_DATE) -> DataFrame:
    """Project database files of the listing with the accept/reject decision."""
    return listing.discover_projects(fleet(spark, root).project_files, min_date).select(
        "path", "site_id", "proj_name", "proj_date", "accepted", "reason")


def project_names(spark: SparkSession, root: str) -> DataFrame:
    return listing.project_names(fleet(spark, root).project_files)


def protocol_sizes(spark: SparkSession, root: str) -> DataFrame:
    return listing.protocol_sizes(fleet(spark, root).project_files)


def read_spreads(spark: SparkSession, root: str) -> DataFrame:
    return listing.read_spreads(fleet(spark, root).project_files)


def read_topography(spark: SparkSession, root: str) -> DataFrame:
    return listing.read_topography(fleet(spark, root).project_files).drop("line")


def late_project_arrivals(spark: SparkSession, root: str, late_hours: int = 48) -> DataFrame:
    return listing.late_project_arrivals(fleet(spark, root).project_files, late_hours)


def build_task_catalog(spark: SparkSession, root: str, min_date: dt.date | str = listing.DEFAULT_MIN_DATE,
                       nominal_protocols: dict | None = None, modes: dict | None = None) -> DataFrame:
    """The task catalog of every accepted project (lazy)."""
    f = fleet(spark, root)
    return task_catalog_of(f, min_date, nominal_protocols, modes)


def task_catalog_of(f: FleetTables, min_date=listing.DEFAULT_MIN_DATE, nominal_protocols=None,
                    modes=None, files: DataFrame | None = None) -> DataFrame:
    files = f.project_files if files is None else files
    projects = listing.accepted_projects(files, min_date)
    return cat.task_catalog(
        projects, f.raw("survey_tasks"), f.raw("task_settings"), f.raw("acq_sessions"), f.raw("acq_settings"),
        f.raw("readings"), f.raw("electrode_tests"), f.raw("instrument_events"),
        listing.protocol_sizes(f.project_files), nominal_protocols, modes)


def rejected_projects(spark: SparkSession, root: str, min_date=listing.DEFAULT_MIN_DATE) -> DataFrame:
    """Project files that give no catalog rows, with the reason: a failed listing rule, or
    ``no_tasks`` for an accepted file whose database holds no task (or could not be read)."""
    from pyspark.sql import functions as F
    f = fleet(spark, root)
    found = listing.discover_projects(f.project_files, min_date)
    with_tasks = f.raw("survey_tasks").select("project_id").distinct().withColumn("has_tasks", F.lit(True))
    out = found.join(with_tasks, "project_id", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("has_tasks").isNull(), F.lit("no_tasks")))
    return out.select("path", "site_id", "proj_name", "proj_date", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def write_task_catalog(spark: SparkSession, root: str, table: str = "task_catalog",
                       min_date: dt.date | str = listing.DEFAULT_MIN_DATE, **params) -> DataFrame:
    """Publish the catalog by site, and rejected project files as ``<table>_rejects``."""
    publish_table(rejected_projects(spark, root, min_date), f"{table}_rejects", ["site_id"])
    return publish_table(build_task_catalog(spark, root, min_date, **params), table, ["site_id"], ["project_id", "task_id"])


def task_list(spark: SparkSession, root: str, counts: bool = True) -> DataFrame:
    f = fleet(spark, root)
    return cat.task_list(f.raw("survey_tasks"), f.raw("task_settings"), f.raw("readings"),
                         f.raw("electrode_tests"), f.raw("instrument_events"), counts)


def session_settings(spark: SparkSession, root: str) -> DataFrame:
    return cat.session_settings(fleet(spark, root).raw("acq_settings"))


def waveform_settings(spark: SparkSession, root: str, modes: dict | None = None) -> DataFrame:
    f = fleet(spark, root)
    return cat.waveform_settings(f.raw("survey_tasks"), f.raw("acq_sessions"), f.raw("acq_settings"), modes)


def task_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return cat.task_lifecycle(fleet(spark, root).raw("instrument_events"))


def task_parameters(spark: SparkSession, root: str) -> DataFrame:
    return cat.task_parameters(build_task_catalog(spark, root))


def completion_by_month(spark: SparkSession, root: str) -> DataFrame:
    return cat.completion_by_month(build_task_catalog(spark, root))


def electrode_test_rows(spark: SparkSession, root: str, task_ids=None) -> DataFrame:
    return pj.electrode_test_rows(fleet(spark, root).raw("electrode_tests"), keys_frame(spark, task_ids, "task_id"))


def quadrupoles(spark: SparkSession, root: str, task_ids=None) -> DataFrame:
    return pj.quadrupoles(fleet(spark, root).raw("dipoles"), keys_frame(spark, task_ids, "task_id"))


def session_rows(spark: SparkSession, root: str, session_ids=None, task_ids=None) -> DataFrame:
    return pj.session_rows(fleet(spark, root).raw("acq_sessions"), keys_frame(spark, session_ids, "session_id"),
                           keys_frame(spark, task_ids, "task_id"))


def acquisition_settings(spark: SparkSession, root: str, session_ids=None, task_ids=None) -> DataFrame:
    f = fleet(spark, root)
    return pj.acquisition_settings(f.raw("acq_settings"), f.raw("acq_sessions"),
                                   keys_frame(spark, session_ids, "session_id"), keys_frame(spark, task_ids, "task_id"))


def resistance_readings(spark: SparkSession, root: str) -> DataFrame:
    f = fleet(spark, root)
    return pj.resistance_readings(f.raw("readings"), f.raw("dipoles"), f.raw("survey_measures"))


def task_readings(spark: SparkSession, root: str, task_ids=None) -> DataFrame:
    f = fleet(spark, root)
    return pj.task_readings(f.raw("readings"), f.raw("dipoles"), f.raw("survey_measures"),
                            keys_frame(spark, task_ids, "task_id")).drop("row_no")


def has_measurements(spark: SparkSession, root: str) -> DataFrame:
    f = fleet(spark, root)
    return pj.has_measurements(f.raw("survey_tasks"), f.raw("readings"))


def task_datapoints(spark: SparkSession, root: str) -> DataFrame:
    f = fleet(spark, root)
    return pj.task_datapoints(f.raw("survey_tasks"), f.raw("readings"))


def station_coords(spark: SparkSession, root: str) -> DataFrame:
    f = fleet(spark, root)
    return pj.station_coords(f.raw("survey_measures"), f.raw("acq_sessions"), f.raw("survey_tasks"))


def datatype_catalog(spark: SparkSession, root: str) -> DataFrame:
    return pj.datatype_catalog(fleet(spark, root).raw("datatypes"))


def condense_readings(spark: SparkSession, root: str) -> DataFrame:
    return pj.condense_readings(fleet(spark, root).raw("readings"))


def resolve_electrodes(spark: SparkSession, root: str) -> DataFrame:
    f = fleet(spark, root)
    spreads = listing.read_spreads(f.project_files, keep_raw=True)
    return pj.resolve_electrodes(f.raw("electrode_tests"), f.raw("task_settings"), spreads)


def electrode_contact_map(spark: SparkSession, root: str) -> DataFrame:
    """Latest contact resistance of each electrode per site, for field maintenance."""
    return pj.electrode_contact_map(fleet(spark, root).raw("electrode_tests"), resolve_electrodes(spark, root))


# Default ad hoc query: reading counts and mean value per site and datatype on a channel range.
DEFAULT_PROJECT_SQL = """
SELECT r.site_id, r.datatype_id, d.name AS datatype_name,
       count(*) AS n_readings, avg(r.data_value) AS mean_value
FROM readings r
LEFT JOIN (SELECT project_id, datatype_id, min(name) AS name FROM datatypes GROUP BY project_id, datatype_id) d
  ON r.project_id = d.project_id AND r.datatype_id = d.datatype_id
WHERE r.channel BETWEEN :min_channel AND :max_channel
GROUP BY r.site_id, r.datatype_id, d.name
"""
DEFAULT_PROJECT_SQL_ARGS = {"min_channel": 1, "max_channel": 12}

PROJECT_SQL_TABLES = (
    "project_files", "survey_tasks", "task_settings", "acq_sessions", "acq_settings", "readings", "electrode_tests",
    "instrument_events", "survey_measures", "dipoles", "datatypes",
)


def project_sql(spark: SparkSession, root: str, sql: str = DEFAULT_PROJECT_SQL, args: dict | None = None) -> DataFrame:
    """Parameterised Spark SQL over every landed table of the fleet (rows repeated in full
    count once), with named ``:parameters`` bound from ``args``."""
    f = fleet(spark, root)
    for name in PROJECT_SQL_TABLES:
        df = f.project_files if name == "project_files" else f.project_table(name)
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=DEFAULT_PROJECT_SQL_ARGS if args is None and sql is DEFAULT_PROJECT_SQL else args)
