"""Battery telemetry: the cleaned voltage series and what is derived from it.

Order-dependent steps (equal-time separation, runs, gaps) are windows partitioned by the
equal time or by the logger file, never by the whole site, so no task holds a site's history.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.logs import START_COMMENT, parsed_voltage_lines

SERIES_COLUMNS = ["site_id", "file", "line_no", "ts", "voltage", "unit", "relay_state", "comment",
                  "power_on", "start_signal"]


def separate_equal_times(parsed: DataFrame) -> DataFrame:
    """Make sample times unique per site without dropping rows.

    Of n samples with the same base time, the i-th in ``(file, line_no)`` order gains n - i
    milliseconds, so the last keeps its time.
    """
    w = Window.partitionBy("site_id", "base").orderBy(F.col("file").desc(), F.col("line_no").desc())
    offset = F.row_number().over(w) - 1
    return parsed.withColumn("ts", F.timestamp_add("MILLISECOND", offset, F.col("base")))


def power_state(relay: Column) -> Column:
    """Power flag from the relay state: -1 and 1 are unknown or off; 0 means on."""
    return F.when(~relay.isin(-1, 1), relay)


def voltage_series(lines: DataFrame) -> DataFrame:
    """Cleaned battery series: unique times, sentinel volts as NULL, power flag, start signals."""
    s = separate_equal_times(parsed_voltage_lines(lines))
    return s.select(
        "site_id", "file", "line_no", "ts", "voltage", "unit", "relay_state", "comment",
        power_state(F.col("relay_state")).alias("power_on"),
        F.coalesce(F.col("comment") == START_COMMENT, F.lit(False)).alias("start_signal"))


def daily_battery_stats(series: DataFrame) -> DataFrame:
    """Per site and UTC day: min, max, mean and sample deviation of the non-null volts."""
    return (series.groupBy("site_id", F.to_date("ts").alias("day"))
            .agg(F.min("voltage").alias("voltage_min"), F.max("voltage").alias("voltage_max"),
                 F.avg("voltage").alias("voltage_mean"), F.stddev_samp("voltage").alias("voltage_std"),
                 F.count(F.lit(1)).alias("n_samples"), F.count("voltage").alias("n_valid")))


def runs(series: DataFrame, member: Column, extra_aggs: list | None = None) -> DataFrame:
    """Maximal runs of consecutive samples of one file (by ``line_no``) where ``member`` holds."""
    w = Window.partitionBy("file").orderBy("line_no")
    tagged = series.withColumn("_in", F.coalesce(member, F.lit(False)))
    tagged = tagged.withColumn("_breaks", F.sum(F.when(~F.col("_in"), 1).otherwise(0)).over(w))
    return (tagged.where("_in").groupBy("site_id", "file", "_breaks")
            .agg(F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
                 F.min_by("ts", "line_no").alias("start_ts"), F.max_by("ts", "line_no").alias("end_ts"),
                 F.count(F.lit(1)).alias("n_samples"), *(extra_aggs or []))
            .drop("_breaks"))


def power_intervals(series: DataFrame) -> DataFrame:
    """Unbroken runs of known power state per logger file."""
    return runs(series, F.col("power_on").isNotNull()).select(
        "site_id", "file", "first_line_no", "last_line_no", "start_ts", "end_ts", "n_samples")


def low_voltage_episodes(series: DataFrame, threshold: float = 11.8) -> DataFrame:
    """Runs of consecutive samples with voltage strictly below ``threshold``."""
    return runs(series, F.col("voltage") < threshold, [F.min("voltage").alias("min_voltage")]).select(
        "site_id", "file", "first_line_no", "last_line_no", "start_ts", "end_ts", "n_samples", "min_voltage")


def voltage_data_gaps(series: DataFrame, max_gap: timedelta = timedelta(hours=2)) -> DataFrame:
    """Consecutive samples of a file further apart than ``max_gap``."""
    w = Window.partitionBy("file").orderBy("line_no")
    prev = series.select("site_id", "file", "line_no", "ts", F.lag("ts").over(w).alias("prev_ts"))
    micros = F.unix_micros("ts") - F.unix_micros("prev_ts")
    limit = int(max_gap.total_seconds() * 1_000_000)
    return prev.where(micros > limit).select(
        "site_id", "file", F.col("line_no").alias("after_line_no"), F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"), F.floor(micros / 1_000_000).cast("bigint").alias("gap_sec"))


def charge_cycles(series: DataFrame) -> DataFrame:
    """Charge and discharge hours of each site's battery, and its cycles, per UTC day with samples.

    An hour discharges if the instrument was on in it; else it charges if its highest voltage is
    above that of the site's latest earlier hour with a voltage. Other hours have no state and do not
    part their neighbours. A cycle is a run of charging hours followed by a discharge; it counts on
    the day the run began.
    """
    hours = series.groupBy("site_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.max("voltage").alias("level"), F.coalesce(F.bool_or(F.col("power_on") == 0), F.lit(False)).alias("discharges"))
    by_site = Window.partitionBy("site_id")
    earlier = by_site.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    rises = F.coalesce(F.col("level") > F.last("level", ignorenulls=True).over(earlier), F.lit(False))
    stated = hours.withColumn("charges", ~F.col("discharges") & rises)
    state = F.when(F.col("discharges") | F.col("charges"), F.col("charges"))
    begins = F.col("charges") & ~F.coalesce(F.last(state, ignorenulls=True).over(earlier), F.lit(False))
    ends = F.coalesce(F.max(F.when(F.col("discharges"), F.col("hour"))).over(by_site) > F.col("hour"), F.lit(False))
    return stated.withColumn("cycle", begins & ends).groupBy("site_id", F.to_date("hour").alias("day")).agg(
        F.count_if("cycle").alias("cycles"), F.count_if("charges").alias("charge_hours"), F.count_if("discharges").alias("discharge_hours"))


SPAN = re.compile(r"^([0-9]+)([dDwWmM])$")


def span_start(end: Column, span: str) -> Column:
    """Start of a trailing window ending at ``end``: N days, weeks or calendar months earlier
    for ``Nd``, ``Nw``, ``Nm`` (either case); anything else means one month."""
    m = SPAN.match(span or "")
    n, unit = (int(m.group(1)), m.group(2).lower()) if m and int(m.group(1)) > 0 else (1, "m")
    if unit == "d":
        return F.timestamp_add("DAY", F.lit(-n), end)
    if unit == "w":
        return F.timestamp_add("DAY", F.lit(-7 * n), end)
    return F.add_months(end.cast("date"), -n).cast("timestamp")


def health_timeline(series: DataFrame, timeline: DataFrame, span: str = "1w") -> DataFrame:
    """Voltage, power, start signals and measuring intervals of each site's trailing window."""
    ends = series.groupBy("site_id").agg(F.max("ts").alias("last_ts"))
    window_end = F.date_add(F.to_date("last_ts"), 1).cast("timestamp")
    bounds = ends.select("site_id", window_end.alias("w_end")).withColumn("w_start", span_start(F.col("w_end"), span))
    s = series.join(bounds, "site_id")
    rows = s.select("site_id", "ts", "voltage", "power_on", "start_signal", "w_start", "w_end")
    points = rows.select("site_id", "w_start", "w_end", F.explode(F.array(
        F.struct(F.lit("voltage").alias("series"), F.col("voltage").alias("value"), F.lit(True).alias("keep")),
        F.struct(F.lit("power_on").alias("series"), F.col("power_on").cast("double").alias("value"),
                 F.col("power_on").isNotNull().alias("keep")),
        F.struct(F.lit("start_signal").alias("series"), F.lit(0.0).alias("value"),
                 F.col("start_signal").alias("keep")),
    )).alias("p"), F.col("ts").alias("start_ts"))
    points = points.where("p.keep").select("site_id", "p.series", "start_ts", F.col("start_ts").alias("end_ts"),
                                           "p.value", "w_start", "w_end")
    intervals = timeline.join(bounds, "site_id").select(
        "site_id", F.lit("measuring").alias("series"), "start_ts", "end_ts", F.lit(0.0).alias("value"),
        "w_start", "w_end")
    both = points.unionByName(intervals)
    return both.where((F.col("start_ts") >= F.col("w_start")) & (F.col("start_ts") < F.col("w_end"))).select(
        "site_id", "series", "start_ts", "end_ts", "value")
