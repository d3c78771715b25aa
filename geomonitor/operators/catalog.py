"""The task catalog: one row per survey task of every valid project.

Each child table is aggregated to one row per ``(project_id, task_id)`` (or per session)
before any join, so the joins are between task-sized inputs; readings never meet the
settings or the event log row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import after_last, double_text, instrument_time, trimmed_double
from .common import latest, task_setting_values
from .projects import data_channel, distinct_tasks

# Acquisition settings reported in the catalog: (setting name, catalog column, typed as double).
REPORTED_SETTINGS = (
    ("Acq_DelaySec", "acq_delay_sec", True),
    ("Acq_TimeSec", "acq_time_sec", True),
    ("CurrentLimitHighAmpere", "current_limit_high_ampere", True),
    ("CurrentLimitLowAmpere", "current_limit_low_ampere", True),
    ("ElectrodeResistanceBadLimitHighOhm", "electrode_resistance_bad_limit_high_ohm", True),
    ("ElectrodeResistanceBadLimitLowOhm", "electrode_resistance_bad_limit_low_ohm", True),
    ("ElectrodeTestCurrentAmpere", "electrode_test_current_ampere", True),
    ("IP_OffTimeSec", "ip_off_time_sec", True),
    ("ElectrodeTest", "electrode_test", False),
    ("Fullwaveform", "fullwaveform", False),
    ("MeasureMode", "measure_mode", False),
)
SP_TIME_SETTING = "SP_TimeSec"

# Instrument measure-mode codes and the waveform they select.
DEFAULT_MODES = {"2": "Resistivity"}

# Protocol file whose Rx count is the planned size of a task, by exact task name.
DEFAULT_NOMINAL_PROTOCOLS = {"2x32gradientXL_1": "GRD2x32_std.xml", "2x32dipdip_1": "DD2x32_std.xml"}

# Log texts marking a task's start, completion and quit (case-sensitive substrings).
STARTED_TEXT, COMPLETED_TEXT, QUIT_TEXT = "Measuring Started", "Measuring done", "Quit"

CATALOG_COLUMNS = [
    "site_id", "project_id", "proj_name", "proj_date", "task_id", "task_name", "protocol",
    "configuration", "time_created", "n_ecr_data", "n_dipoles", "nominal", "completed_pct",
    "started", "completed", "quit", "acq_delay_sec", "acq_time_sec", "current_limit_high_ampere",
    "current_limit_low_ampere", "electrode_resistance_bad_limit_high_ohm",
    "electrode_resistance_bad_limit_low_ohm", "electrode_test_current_ampere", "ip_off_time_sec",
    "electrode_test", "fullwaveform", "measure_mode", "on_time_sec", "off_time_sec",
    "first_log_event", "last_log_event",
]


def reading_counts(readings: DataFrame) -> DataFrame:
    """``n_data`` and ``n_dipoles`` per task: distinct readings and dipoles on channels 1..12."""
    return (readings.where(data_channel()).groupBy("project_id", "task_id")
            .agg(F.count_distinct("reading_id").alias("n_data"), F.count_distinct("dp_id").alias("n_dipoles")))


def contact_test_counts(tests: DataFrame) -> DataFrame:
    return tests.groupBy("project_id", "task_id").agg(F.count_distinct("test_id").alias("n_ecr_data"))


def first_gps_fix(events: DataFrame) -> DataFrame:
    """GPS columns of each task's first event row (lowest ``row_no``)."""
    return (events.where(F.col("task_id").isNotNull()).groupBy("project_id", "task_id")
            .agg(F.min_by(F.struct("pos_latitude", "pos_longitude", "pos_quality"), "row_no").alias("g"))
            .select("project_id", "task_id", F.col("g.pos_latitude").alias("gps_latitude"),
                    F.col("g.pos_longitude").alias("gps_longitude"), F.col("g.pos_quality").alias("gps_quality")))


def task_list(tasks: DataFrame, task_settings: DataFrame, readings: DataFrame, tests: DataFrame,
              events: DataFrame, counts: bool = True) -> DataFrame:
    """Per-task listing with key settings, one GPS fix and counts; empty tasks included.

    With ``counts=False`` the readings are not touched and ``n_data``/``n_dipoles`` are
    left out.
    """
    t = distinct_tasks(tasks).select("project_id", "task_id", "task_name", "spacing_x", "array_code", "time_text")
    settings = task_setting_values(task_settings, ["ProtocolFile", "SpreadFile", "BaseReference"]).select(
        "project_id", "task_id", F.col("ProtocolFile").alias("protocol_file"),
        F.col("SpreadFile").alias("spread_file"), F.col("BaseReference").alias("base_reference"))
    out = (t.join(settings, ["project_id", "task_id"], "left")
           .join(contact_test_counts(tests), ["project_id", "task_id"], "left")
           .join(first_gps_fix(events), ["project_id", "task_id"], "left"))
    count_cols = []
    if counts:
        out = out.join(reading_counts(readings), ["project_id", "task_id"], "left")
        count_cols = [F.coalesce("n_data", F.lit(0)).cast("bigint").alias("n_data"),
                      F.coalesce("n_dipoles", F.lit(0)).cast("bigint").alias("n_dipoles")]
    return out.select("project_id", "task_id", "task_name", "spacing_x", "array_code", "time_text",
                      "protocol_file", "spread_file", "base_reference", *count_cols,
                      F.coalesce("n_ecr_data", F.lit(0)).cast("bigint").alias("n_ecr_data"),
                      "gps_latitude", "gps_longitude", "gps_quality")


def session_settings(acq: DataFrame) -> DataFrame:
    """Setting-to-value map of each session; for a repeated setting the latest row wins."""
    per_setting = (acq.groupBy("project_id", "session_id", "setting")
                   .agg(latest("value", "row_no").alias("value"), F.count_distinct("row_no").alias("n")))
    entry = F.when(F.col("setting").isNotNull(), F.struct("setting", "value"))
    return (per_setting.groupBy("project_id", "session_id")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("settings"),
                 F.sum("n").cast("bigint").alias("n_rows")))


def latest_session_of_tasks(sessions: DataFrame) -> DataFrame:
    """``(project_id, task_id, session_id)`` with each task's highest session id."""
    return sessions.groupBy("project_id", "task_id").agg(F.max("session_id").alias("session_id"))


def session_setting_columns(acq: DataFrame, names) -> DataFrame:
    """``(project_id, session_id, <name>...)``: each named setting, latest row winning."""
    return acq.groupBy("project_id", "session_id").agg(
        *[latest("value", "row_no", F.col("setting") == n).alias(n) for n in names])


def waveform_columns(sessions: DataFrame, acq: DataFrame, modes: dict | None = None) -> DataFrame:
    """``(project_id, task_id, ...)``: typed reported settings of each task's latest session,
    with the waveform's mode and on and off times (tasks with sessions only)."""
    modes = DEFAULT_MODES if modes is None else modes
    names = [s for s, _, _ in REPORTED_SETTINGS] + [SP_TIME_SETTING]
    joined = latest_session_of_tasks(sessions).join(session_setting_columns(acq, names),
                                                    ["project_id", "session_id"], "left")
    typed = {}
    for setting, column, is_double in REPORTED_SETTINGS:
        typed[column] = trimmed_double(F.col(setting)) if is_double else F.col(setting)
    mode = F.lit(None).cast("string")
    for code, name in modes.items():
        mode = F.when(F.col("MeasureMode") == code, F.lit(name)).otherwise(mode)
    typed["measure_mode"] = mode
    typed["ip_off_time_sec"] = F.when(mode == "IP", typed["ip_off_time_sec"]).otherwise(F.lit(0.0))
    on = (F.when(mode.isin("Resistivity", "IP"), typed["acq_delay_sec"] + typed["acq_time_sec"])
          .when(mode == "SP", F.lit(0.0)))
    off = (F.when(mode.isin("Resistivity", "IP"), typed["ip_off_time_sec"])
           .when(mode == "SP", trimmed_double(F.col(SP_TIME_SETTING))))
    return joined.select("project_id", "task_id", *[typed[c].alias(c) for _, c, _ in REPORTED_SETTINGS],
                         on.alias("on_time_sec"), off.alias("off_time_sec"))


WAVEFORM_COLUMNS = [c for _, c, _ in REPORTED_SETTINGS] + ["on_time_sec", "off_time_sec"]


def waveform_settings(tasks: DataFrame, sessions: DataFrame, acq: DataFrame,
                      modes: dict | None = None) -> DataFrame:
    """The reported settings of each task's latest session, typed, with the waveform's mode
    and on and off times.

    ``modes`` maps measure-mode codes (exact text) to ``Resistivity``, ``IP`` or ``SP``.
    Resistivity: on = delay + acquisition time, off = the IP off time, which is 0 outside IP.
    SP: on 0, off the SP time. An unknown code gives NULL mode and times; a task without a
    session gets NULL settings and an IP off time of 0.
    """
    t = tasks.select("project_id", "task_id").distinct()
    out = t.join(waveform_columns(sessions, acq, modes), ["project_id", "task_id"], "left")
    return out.select("project_id", "task_id", *[
        F.coalesce(c, F.lit(0.0)).alias(c) if c == "ip_off_time_sec" else F.col(c) for c in WAVEFORM_COLUMNS])


def task_lifecycle(events: DataFrame) -> DataFrame:
    """Start, completion, quit and first and last log event of each task, by row order."""
    t = instrument_time("time_text")
    what = F.col("what")
    return (events.where(F.col("task_id").isNotNull())
            .select("project_id", "task_id", "row_no", "what", t.alias("t"))
            .groupBy("project_id", "task_id")
            .agg(latest("t", "row_no", what.contains(STARTED_TEXT)).alias("started"),
                 latest("t", "row_no", what.contains(COMPLETED_TEXT)).alias("completed"),
                 latest("t", "row_no", what.contains(QUIT_TEXT)).alias("quit"),
                 F.min_by("t", "row_no").alias("first_log_event"),
                 F.max_by("t", "row_no").alias("last_log_event"),
                 F.count_distinct("row_no").alias("n_events")))


def configuration_of(name) -> F.Column:
    """Survey configuration from the task name, tested in order: ecr, gradient, dipdip."""
    n = F.lower(name)
    return (F.when(n.contains("ecr"), "ecr").when(n.contains("gradient"), "gradient")
            .when(n.contains("dipdip"), "dipdip").otherwise("other"))


def nominal_sizes(protocol_sizes: DataFrame, nominal_protocols: dict | None = None) -> DataFrame:
    """``(site_id, task_name, nominal)``: planned size of each named task at each site."""
    nominal_protocols = DEFAULT_NOMINAL_PROTOCOLS if nominal_protocols is None else nominal_protocols
    spark = protocol_sizes.sparkSession
    names = spark.createDataFrame(list(nominal_protocols.items()), "task_name string, file_name string")
    # One row per (task name, protocol); bounded by the mapping, so broadcasting is safe.
    return (protocol_sizes.join(F.broadcast(names), "file_name")
            .groupBy("site_id", "task_name").agg(F.max("nominal").alias("nominal")))


def task_catalog(projects: DataFrame, tasks: DataFrame, task_settings: DataFrame, sessions: DataFrame,
                 acq: DataFrame, readings: DataFrame, tests: DataFrame, events: DataFrame,
                 protocol_sizes: DataFrame, nominal_protocols: dict | None = None,
                 modes: dict | None = None) -> DataFrame:
    """The catalog: accepted projects' tasks with settings, completeness and timing.

    ``projects`` holds ``(project_id, site_id, proj_name, proj_date)`` of accepted projects.
    """
    cols = ["project_id", "task_id", "row_no", "site_id", "task_name", "time_text"]
    t = distinct_tasks(tasks.select(*cols)).join(
        projects.select("project_id", "proj_name", "proj_date"), "project_id")
    protocol = (task_setting_values(task_settings, ["ProtocolFile"])
                .select("project_id", "task_id", after_last(F.col("ProtocolFile"), "\\").alias("protocol")))
    counts = reading_counts(readings).select("project_id", "task_id", "n_dipoles")
    out = (t.join(protocol, ["project_id", "task_id"], "left")
           .join(contact_test_counts(tests), ["project_id", "task_id"], "left")
           .join(counts, ["project_id", "task_id"], "left")
           .join(task_lifecycle(events).drop("n_events"), ["project_id", "task_id"], "left")
           .join(waveform_columns(sessions, acq, modes), ["project_id", "task_id"], "left")
           .join(nominal_sizes(protocol_sizes, nominal_protocols), ["site_id", "task_name"], "left"))
    n_dip = F.coalesce("n_dipoles", F.lit(0)).cast("bigint")
    nominal = F.coalesce("nominal", F.lit(0)).cast("bigint")
    pct = F.coalesce(F.try_divide(n_dip, nominal) * 100.0, F.lit(0.0))
    return out.withColumn("ip_off_time_sec", F.coalesce("ip_off_time_sec", F.lit(0.0))).select(
        "site_id", "project_id", "proj_name", "proj_date", "task_id", "task_name", "protocol",
        configuration_of(F.col("task_name")).alias("configuration"),
        instrument_time("time_text").alias("time_created"),
        F.coalesce("n_ecr_data", F.lit(0)).cast("bigint").alias("n_ecr_data"),
        n_dip.alias("n_dipoles"), nominal.alias("nominal"), pct.cast("double").alias("completed_pct"),
        *CATALOG_COLUMNS[13:])


def task_parameters(catalog: DataFrame) -> DataFrame:
    """Each catalog row as ``(position, parameter, value)`` text rows in column order."""
    types = dict(catalog.dtypes)
    entries = []
    for pos, name in enumerate(CATALOG_COLUMNS, start=1):
        if name in ("project_id", "task_id"):
            continue
        c = F.col(name)
        if types[name] == "timestamp":
            text = F.regexp_replace(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.?0+$", "")
        elif types[name] == "date":
            text = F.date_format(c, "yyyy-MM-dd")
        elif types[name] == "double":
            text = double_text(c)
        else:
            text = c.cast("string")
        entries.append(F.struct(F.lit(pos).alias("position"), F.lit(name).alias("parameter"), text.alias("value")))
    return (catalog.select("project_id", "task_id", F.explode(F.array(*entries)).alias("p"))
            .select("project_id", "task_id", "p.position", "p.parameter", "p.value"))


def completion_by_month(catalog: DataFrame) -> DataFrame:
    """Tasks run, fully completed and mean completion per site, month and configuration."""
    return (catalog.groupBy("site_id", F.trunc("proj_date", "month").alias("month"), "configuration")
            .agg(F.count(F.lit(1)).alias("n_tasks"),
                 F.count_if(F.col("completed_pct") >= 100).alias("n_complete"),
                 F.avg("completed_pct").alias("mean_completed_pct")))


# Reference SQL (DuckDB dialect) of the task lifecycle, by row order.
TASK_LIFECYCLE_SQL = """
WITH e AS (SELECT DISTINCT project_id, row_no, task_id, what,
                  try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS t
           FROM instrument_events WHERE task_id IS NOT NULL)
SELECT project_id, task_id,
       arg_max_null(t, row_no) FILTER (WHERE contains(what, 'Measuring Started')) AS started,
       arg_max_null(t, row_no) FILTER (WHERE contains(what, 'Measuring done')) AS completed,
       arg_max_null(t, row_no) FILTER (WHERE contains(what, 'Quit')) AS quit,
       arg_min_null(t, row_no) AS first_log_event, arg_max_null(t, row_no) AS last_log_event,
       count(DISTINCT row_no) AS n_events
FROM e GROUP BY project_id, task_id
"""
