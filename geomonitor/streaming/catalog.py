"""Incremental refresh of the task catalog.

A project whose folder is already in the stored catalog of its site is never read again;
projects that were rejected or had no tasks give no catalog rows and so are tried again on
the next batch run. A refresh reads the tables for its new projects only and inserts their
tasks into the stored catalog, a published table whose files stay as they are. The tasks of a
project are stored together, so an interrupted refresh leaves no project half stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.catalog import task_catalog
from ..session import scratch_path
from ..sinks import add_rows, publish_table
from ..sources import listing
from ..tables import FleetTables

PROJECT_SCHEMA = "project_id string, site_id string, proj_name string, proj_date date"


def new_projects(f: FleetTables, files: DataFrame, table: str, force: bool = False,
                 min_date=listing.DEFAULT_MIN_DATE) -> DataFrame:
    """Accepted projects in ``files`` that have tasks and whose folder the stored catalog lacks.

    They are stored, as every table is filtered by them.
    """
    spark = f.spark
    projects = listing.accepted_projects(files, min_date)
    if not force:
        stored = spark.table(table).select("site_id", "proj_name").distinct()
        projects = projects.join(stored, ["site_id", "proj_name"], "left_anti")
    path = scratch_path(spark, "new-projects")
    projects.join(f.raw("survey_tasks").select("project_id"), "project_id", "left_semi").write.parquet(path)
    return spark.read.schema(PROJECT_SCHEMA).parquet(path)


def catalog_rows(f: FleetTables, projects: DataFrame, nominal_protocols=None, modes=None) -> DataFrame:
    """Catalog rows of ``projects``, from their rows of each table alone."""
    ids = projects.select("project_id")
    own = [f.raw(name).join(ids, "project_id", "left_semi") for name in (
        "survey_tasks", "task_settings", "acq_sessions", "acq_settings", "readings", "electrode_tests", "instrument_events")]
    return task_catalog(projects, *own, listing.protocol_sizes(f.project_files), nominal_protocols, modes)


def ensure_catalog(f: FleetTables, table: str) -> None:
    """Publish an empty catalog as ``table`` unless there is one."""
    if not f.spark.catalog.tableExists(table):
        empty = catalog_rows(f, f.spark.createDataFrame([], PROJECT_SCHEMA))
        publish_table(f.spark.createDataFrame([], empty.schema), table, ["site_id"])


def refresh(f: FleetTables, files: DataFrame, table: str, force: bool = False,
            min_date=listing.DEFAULT_MIN_DATE, **params) -> None:
    """Add the tasks of the new projects in ``files`` to the stored catalog; ``force`` rebuilds it."""
    projects = new_projects(f, files, table, force, min_date)
    if force:
        publish_table(catalog_rows(f, projects, **params), table, ["site_id"], ["project_id", "task_id"])
    elif not projects.isEmpty():
        add_rows(catalog_rows(f, projects, **params), table, ["site_id", "project_id"])


def stored_catalog(f: FleetTables, table: str) -> DataFrame:
    """The stored catalog, its columns in the order of the task catalog."""
    return f.spark.table(table).select(*catalog_rows(f, f.spark.createDataFrame([], PROJECT_SCHEMA)).columns)


def refresh_batch(spark: SparkSession, root: str, table: str, force: bool = False, **params) -> DataFrame:
    """Refresh the catalog in ``table`` from everything landed under ``root`` and return it."""
    f = FleetTables(spark, root)
    ensure_catalog(f, table)
    refresh(f, f.project_files, table, force, **params)
    return stored_catalog(f, table)


class CatalogStream:
    """The refresh as a file stream over the landing listing: each micro-batch of listed
    files adds the tasks of its unseen projects. A replayed batch finds its projects already
    stored and adds nothing."""

    def __init__(self, spark: SparkSession, root: str, table: str, **params):
        self.fleet = FleetTables(spark, root)
        self.table = table
        self.params = params
        ensure_catalog(self.fleet, table)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        refresh(self.fleet, batch, self.table, **self.params)

    def start(self, listing_stream: DataFrame, checkpoint: str):
        return listing_stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
