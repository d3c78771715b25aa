"""Access to the landed tables of a fleet.

A table root is a folder holding one Parquet dataset per table (``<root>/<name>.parquet``).
Project tables may hold whole projects landed twice: such copies share ``(project_id, row_no)``
and count once. Logger lines are keyed by ``(file, line_no)`` in the same way.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .session import apply_defaults, ship_package

PROJECT_TABLES = (
    "survey_tasks", "task_settings", "acq_sessions", "acq_settings", "survey_measures",
    "dipoles", "readings", "electrode_tests", "instrument_events", "datatypes",
)

# Shuffled bytes that a task takes where partitions are put together. Rows of the project tables
# take some thirty times as much memory when they are grouped as they do compressed.
TASK_BYTES = "4m"
# Readings that a task takes at most on average, however many there are.
TASK_READINGS = 100_000
# Bytes of stored readings that a task reads. It holds its rows in memory, some ten times as large,
# until it has sorted them by partition.
READ_BYTES = "16m"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table as landed, copies included."""
    return spark.read.parquet(table_path(root, name))


def distinct_rows(df: DataFrame, key: tuple[str, ...] = ("project_id", "row_no")) -> DataFrame:
    """Collapse rows repeated in full to one, by their source key."""
    return df.dropDuplicates(list(key))


class FleetTables:
    """Lazily opened, copy-free views of every landed table under ``root``.

    Opening is cheap (metadata only); each property is a lazy plan that Catalyst prunes
    and pushes filters into.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
        ship_package(spark)
        self.root = root.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        table = read_raw(self.spark, self.root, name)
        if name == "readings":
            self._deal(table.count())
        return table

    def _deal(self, readings: int) -> None:
        """Read and shuffle in as many partitions as keep a task's share of ``readings`` small; few bytes are put together again."""
        parts = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-readings // TASK_READINGS))
        self.spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", parts)
        self.spark.conf.set("spark.sql.files.maxPartitionBytes", READ_BYTES)

    def project_table(self, name: str) -> DataFrame:
        return distinct_rows(self.raw(name))

    @cached_property
    def project_files(self) -> DataFrame:
        return self.raw("project_files")

    @cached_property
    def logger_lines(self) -> DataFrame:
        return distinct_rows(self.raw("logger_lines"), ("file", "line_no"))

    @cached_property
    def survey_tasks(self) -> DataFrame:
        return self.project_table("survey_tasks")

    @cached_property
    def task_settings(self) -> DataFrame:
        return self.project_table("task_settings")

    @cached_property
    def acq_sessions(self) -> DataFrame:
        return self.project_table("acq_sessions")

    @cached_property
    def acq_settings(self) -> DataFrame:
        return self.project_table("acq_settings")

    @cached_property
    def survey_measures(self) -> DataFrame:
        return self.project_table("survey_measures")

    @cached_property
    def dipoles(self) -> DataFrame:
        return self.project_table("dipoles")

    @cached_property
    def readings(self) -> DataFrame:
        return self.project_table("readings")

    @cached_property
    def electrode_tests(self) -> DataFrame:
        return self.project_table("electrode_tests")

    @cached_property
    def instrument_events(self) -> DataFrame:
        return self.project_table("instrument_events")

    @cached_property
    def datatypes(self) -> DataFrame:
        return self.project_table("datatypes")
