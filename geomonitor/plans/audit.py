"""Plans of the checks on landed project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit
from ..sinks import keep_for_run, publish_table
from ..tables import PROJECT_TABLES, FleetTables


def audit_project_tables(spark: SparkSession, root: str, table: str = "project_table_audit") -> DataFrame:
    """Publish how many rows of each project refer to missing or ambiguous rows.

    Rows that refer to nothing, which joins would silently lose, go to ``<table>_quarantine``.
    """
    f = FleetTables(spark, root)
    tables = {name: f.raw(name) for name in PROJECT_TABLES}
    counts = keep_for_run(audit.reference_counts(tables), "reference-counts")
    orphaned = keep_for_run(audit.orphans(counts), "orphans")
    places = keep_for_run(audit.orphan_places(tables, orphaned), "orphan-places")
    publish_table(audit.orphaned_rows(tables, orphaned, places), f"{table}_quarantine", ["link"])
    return publish_table(audit.audit_report(counts), table)


def check_electrode_spacing(spark: SparkSession, root: str) -> DataFrame:
    """Electrode spacing implied by each survey's values, beside the stored one."""
    f = FleetTables(spark, root)
    return audit.electrode_spacing(f.raw("survey_tasks"), f.raw("readings"), f.raw("dipoles"))
