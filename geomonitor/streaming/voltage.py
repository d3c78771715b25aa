"""Streaming refresh of the voltage series and the daily battery statistics.

Each micro-batch of logger lines is parsed and appended to a raw store; the site-days it
touches are then recomputed from every stored line of those days, so a line arriving late,
in a later file, updates its own day and the millisecond offsets of its second. The stored
tables are replaced per partition: each new partition is the untouched days already stored
plus the recomputed days, staged first so no job reads the files it overwrites.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import telemetry
from ..session import checkpoint_root
from ..sinks import replace_partitions
from ..sinks.tables import path_exists
from ..sources import logs


SERIES_SCHEMA = ("site_id string, file string, line_no bigint, ts timestamp, voltage double, unit string, relay_state int, "
                 "comment string, power_on int, start_signal boolean, month string")
STATS_SCHEMA = ("site_id string, day date, voltage_min double, voltage_max double, voltage_mean double, voltage_std double, "
                "n_samples bigint, n_valid bigint")


class VoltageRefresh:
    """Tables kept under ``out``: ``raw`` (parsed lines, by site and month), ``series`` (by site and month),
    ``stats`` (by site), plus a private staging area."""

    def __init__(self, spark: SparkSession, out: str):
        checkpoint_root(spark)
        self.spark = spark
        self.out = out.rstrip("/")
        self.raw = f"{self.out}/raw"
        self.series = f"{self.out}/series"
        self.stats = f"{self.out}/stats"
        self.staging = f"{self.out}/_staging"

    def stored(self, path: str, schema: str) -> DataFrame:
        """A table as it is stored; empty before the first row."""
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        parsed = (logs.parsed_voltage_lines(batch).withColumn("day", F.to_date("base"))
                  .withColumn("month", F.date_format("base", "yyyy-MM")))
        if parsed.isEmpty():
            return
        # Appending again on a replay is harmless: recomputation removes copies by (file, line_no).
        parsed.repartition("site_id", "month").write.mode("append").partitionBy("site_id", "month").parquet(self.raw)
        touched = parsed.select("site_id", "day").distinct().checkpoint(eager=True)
        touched_sites = touched.select("site_id").distinct()
        months = touched.select("site_id", F.date_format("day", "yyyy-MM").alias("month")).distinct()
        raw = (spark.read.schema(parsed.schema).parquet(self.raw).join(months, ["site_id", "month"], "left_semi")
               .join(touched, ["site_id", "day"], "left_semi").drop("month"))
        recomputed = (telemetry.separate_equal_times(raw.dropDuplicates(["file", "line_no"]))
                      .select("site_id", "file", "line_no", "ts", "voltage", "unit", "relay_state", "comment",
                              telemetry.power_state(F.col("relay_state")).alias("power_on"),
                              F.coalesce(F.col("comment") == logs.START_COMMENT, F.lit(False)).alias("start_signal"),
                              "day"))
        tag = f"{batch_id}-{uuid.uuid4().hex}"

        new_series = recomputed.withColumn("month", F.date_format("day", "yyyy-MM"))
        kept = (self.stored(self.series, SERIES_SCHEMA).join(months, ["site_id", "month"], "left_semi")
                .withColumn("day", F.to_date("ts")).join(touched, ["site_id", "day"], "left_anti"))
        staged_series = f"{self.staging}/series-{tag}"
        new_series.unionByName(kept).drop("day").write.parquet(staged_series)
        replace_partitions(self.stored(staged_series, SERIES_SCHEMA), self.series, ["site_id", "month"])

        series_now = self.stored(self.series, SERIES_SCHEMA).join(months, ["site_id", "month"], "left_semi")
        day_stats = telemetry.daily_battery_stats(series_now).join(touched, ["site_id", "day"], "left_semi")
        kept_stats = (self.stored(self.stats, STATS_SCHEMA).join(touched_sites, "site_id", "left_semi")
                      .join(touched, ["site_id", "day"], "left_anti"))
        staged_stats = f"{self.staging}/stats-{tag}"
        day_stats.unionByName(kept_stats).write.parquet(staged_stats)
        replace_partitions(self.stored(staged_stats, STATS_SCHEMA), self.stats, ["site_id"])

    def start(self, lines_stream: DataFrame, checkpoint: str):
        voltage = lines_stream.where(F.col("file").contains(logs.VOLTAGE_MARK))
        return voltage.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
