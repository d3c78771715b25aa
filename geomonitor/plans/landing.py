"""Jobs that land what the sites deliver as tables. Each returns the table it stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sinks import publish_table
from ..sources import deliveries, folders
from ..tables import FleetTables


def land_logger_files(spark: SparkSession, root: str, table: str = "landed_logger_lines") -> DataFrame:
    """Lines of the raw logger files in ``logger_deliveries``, by site; rejected deliveries go to ``<table>_rejects``."""
    delivered = FleetTables(spark, root).raw("logger_deliveries")
    rejected = publish_table(deliveries.rejected_deliveries(delivered), f"{table}_rejects")
    return publish_table(deliveries.delivered_lines(delivered, rejected), table, ["site_id"], ["file", "line_no"])


def land_file_listing(spark: SparkSession, fleet_dir: str, table: str = "landed_file_listing") -> DataFrame:
    """The listing of all files below ``fleet_dir``, as ``project_files``."""
    return publish_table(folders.list_landing_folders(spark, fleet_dir), table)
