"""What was happening at an instant: the task in progress and the instrument log around it.

Probes are instants per site. Lookups use interval joins on time buckets and as-of joins
written as a union of probes and log lines under one window per log file, so a probe is
never paired with every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.logs import BOOT_TEXT
from .intervals import interval_join

# Lines shown around the probe: margin added on both sides, and the half-width used when
# the probe's day has no timed line.
CONTEXT_MARGIN = 10
FALLBACK_HALF_WIDTH = 90
# Bucket of line numbers for the range join of context blocks to raw lines.
LINE_BUCKET = 256


def start_signal_probes(series: DataFrame) -> DataFrame:
    """Distinct ``(site_id, probe_ts)`` at the second of each survey start signal."""
    return (series.where("start_signal")
            .select("site_id", F.date_trunc("second", "ts").alias("probe_ts")).distinct())


def task_at(probes: DataFrame, catalog: DataFrame) -> DataFrame:
    """The first catalog task (by proj_date, project_id, task_id) whose logged interval holds
    each probe, and the number of such tasks."""
    cand = catalog.select("site_id", "project_id", "task_id", "proj_date", "first_log_event", "last_log_event")
    pairs = interval_join(probes, cand, ["site_id"], "probe_ts", "first_log_event", "last_log_event")
    best = (pairs.groupBy("site_id", "probe_ts")
            .agg(F.min_by(F.struct("project_id", "task_id"), F.struct("proj_date", "project_id", "task_id")).alias("t"),
                 F.count(F.lit(1)).alias("n_matching")))
    return (probes.join(best, ["site_id", "probe_ts"], "left")
            .select("site_id", "probe_ts", "t.project_id", "t.task_id",
                    F.coalesce("n_matching", F.lit(0)).cast("bigint").alias("n_matching")))


def file_month(file_col: str = "file"):
    """``yyyyMM`` of an instrument log file name ``ls_<yyyyMM>[_uNN].log``."""
    return F.regexp_extract(F.substring_index(F.col(file_col), "/", -1), r"^ls_(\d{6})", 1)


def probe_files(probes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each probe paired with the instrument log files of its site and UTC month."""
    files = parsed.select("site_id", "file").distinct().withColumn("month", file_month())
    return probes.withColumn("month", F.date_format("probe_ts", "yyyyMM")).join(files, ["site_id", "month"]).drop("month")


def next_log_line(probes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Lowest line number, per probe and file, of a parsed line timed strictly after the probe.

    Probes and lines are merged in descending time order per file, probes first on equal
    times; the running minimum of line numbers before a probe is its answer.
    """
    pf = probe_files(probes, parsed)
    lines = parsed.where(F.col("log_time").isNotNull()).select(
        "site_id", "file", F.col("log_time").alias("t"), F.lit(1).alias("kind"), "line_no",
        F.lit(None).cast("timestamp").alias("probe_ts"))
    qs = pf.select("site_id", "file", F.col("probe_ts").alias("t"), F.lit(0).alias("kind"),
                   F.lit(None).cast("bigint").alias("line_no"), "probe_ts")
    w = (Window.partitionBy("file").orderBy(F.col("t").desc(), F.col("kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = lines.unionByName(qs).withColumn("next_line_no", F.min("line_no").over(w))
    return merged.where(F.col("kind") == 0).select("site_id", "probe_ts", "file", "next_line_no")


def boot_anchor(next_lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Highest boot line at or before each probe's next line (0 when none)."""
    q = next_lines.where(F.col("next_line_no").isNotNull())
    boots = parsed.where(F.col("log_text").contains(BOOT_TEXT)).select(
        "file", F.col("line_no").alias("pos"), F.lit(0).alias("kind"), F.col("line_no").alias("boot_line_no"),
        F.lit(None).cast("string").alias("site_id"), F.lit(None).cast("timestamp").alias("probe_ts"),
        F.lit(None).cast("bigint").alias("next_line_no"))
    qs = q.select("file", F.col("next_line_no").alias("pos"), F.lit(1).alias("kind"),
                  F.lit(None).cast("bigint").alias("boot_line_no"), "site_id", "probe_ts", "next_line_no")
    w = (Window.partitionBy("file").orderBy("pos", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = boots.unionByName(qs).withColumn("anchor", F.max("boot_line_no").over(w))
    return merged.where(F.col("kind") == 1).select(
        "site_id", "probe_ts", "file", "next_line_no",
        F.coalesce("anchor", F.lit(0)).cast("bigint").alias("anchor_line_no"))


def log_context(anchors: DataFrame, parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Block of raw lines around each anchored probe, with its size and the anchor's offset.

    The block spans the probe's UTC day of timed lines (or the anchor plus or minus 90 lines
    when that day has none), widened by 10 lines and clamped to the file; its upper end is
    excluded.
    """
    per_day = (parsed.where(F.col("log_time").isNotNull())
               .groupBy("file", F.to_date("log_time").alias("day"))
               .agg(F.min("line_no").alias("day_first"), F.max("line_no").alias("day_last")))
    n_lines = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n_file_lines"))
    a = (anchors.withColumn("day", F.to_date("probe_ts"))
         .join(per_day, ["file", "day"], "left").join(n_lines, "file", "left"))
    first = F.coalesce(F.col("day_first"), F.col("anchor_line_no") - FALLBACK_HALF_WIDTH)
    last = F.coalesce(F.col("day_last"), F.col("anchor_line_no") + FALLBACK_HALF_WIDTH)
    blocks = a.select("site_id", "probe_ts", "file", "anchor_line_no",
                      F.greatest(first - CONTEXT_MARGIN, F.lit(0)).cast("bigint").alias("lo"),
                      F.least(last + CONTEXT_MARGIN, F.col("n_file_lines") - 1).cast("bigint").alias("hi"))
    # Probes of one day share a block; it is read and put together once.
    valid = blocks.where(F.col("hi") > F.col("lo")).select("file", "lo", "hi").distinct()
    exploded = valid.select("file", "lo", "hi", F.explode(F.sequence(
        F.floor(F.col("lo") / LINE_BUCKET), F.floor((F.col("hi") - 1) / LINE_BUCKET))).alias("_b"))
    raw = lines.select("file", "line_no", "line", F.floor(F.col("line_no") / LINE_BUCKET).alias("_b"))
    picked = (exploded.join(raw, ["file", "_b"])
              .where((F.col("line_no") >= F.col("lo")) & (F.col("line_no") < F.col("hi"))))
    texts = (picked.groupBy("file", "lo", "hi")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                           lambda x: F.concat(x["line"], F.lit("\n"))), "").alias("text")))
    return (blocks.join(texts, ["file", "lo", "hi"], "left")
            .select("site_id", "probe_ts", "file", "lo", "hi", (F.col("hi") - F.col("lo")).alias("n_lines"),
                    (F.col("anchor_line_no") - F.col("lo")).alias("focus_offset"),
                    F.coalesce("text", F.lit("")).alias("text")))


def instant_explainer(probes: DataFrame, at: DataFrame, anchors: DataFrame, context: DataFrame) -> DataFrame:
    """One answer row per probe and log file (or one with NULL file when it has none)."""
    ctx = (context.select("site_id", "probe_ts", "file", "lo", "n_lines", "focus_offset")
           .join(anchors.select("site_id", "probe_ts", "file", "next_line_no", "anchor_line_no"),
                 ["site_id", "probe_ts", "file"], "left"))
    return (probes.join(at, ["site_id", "probe_ts"], "left").join(ctx, ["site_id", "probe_ts"], "left")
            .select("site_id", "probe_ts", "file", "project_id", "task_id", "n_matching", "next_line_no",
                    "anchor_line_no", "lo", "n_lines", "focus_offset"))


def boot_sessions(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Instrument runs between boots of each log file, with span, size and error count."""
    boots = parsed.where(F.col("log_text").contains(BOOT_TEXT)).select(
        "file", "line_no", F.lit(1).alias("is_boot"), F.col("log_time").alias("boot_time"))
    times = parsed.select("file", "line_no", "log_time")
    al = (lines.select("site_id", "file", "line_no", "line")
          .join(boots, ["file", "line_no"], "left").join(times, ["file", "line_no"], "left"))
    w = Window.partitionBy("file").orderBy("line_no")
    al = al.withColumn("session", F.sum(F.coalesce("is_boot", F.lit(0))).over(w))
    return (al.where(F.col("session") > 0).groupBy("site_id", "file", "session")
            .agg(F.min("line_no").alias("boot_line_no"), F.max("line_no").alias("last_line_no"),
                 F.min_by("boot_time", "line_no").alias("boot_time"), F.max("log_time").alias("last_time"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("line").startswith("Traceback")).alias("n_traceback"))
            .drop("session"))
