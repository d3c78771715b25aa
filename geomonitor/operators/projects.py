"""Queries over the landed project tables of all projects at once.

Integer ids are local to one project file, so every join and group carries ``project_id``.
Inputs are the landed tables, copies included; each operator removes copies on the key it
groups or joins by, so no table is de-duplicated twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import after_last, clean_double, instrument_time
from .common import distinct_by, distinct_within, earliest, latest, select_keys

POSITIONS = [f"{e}_pos_{a}" for e in "abmn" for a in "xyz"]
XZ_POSITIONS = [f"{e}_pos_{a}" for e in "abmn" for a in "xz"]

# Standard datatype codes of the instrument's readings table, code: name.
STANDARD_DATATYPES = {
    1: "SP", 2: "rho_app", 3: "IP", 4: "SNR", 5: "R", 6: "I", 7: "delta_U", 8: "m",
    9: "IP_delta_U", 10: "Avg", 11: "Signal", 12: "IPSP", 13: "Temp",
}

# Symbols in datatype names and their plain replacements.
SYMBOL_REPLACEMENTS = (("ρ", "rho_"), ("Δ", "d"), ("Ω", "Ohm"))

RESISTIVITY, RESISTANCE, TEMPERATURE = 2, 5, 13


def data_channel(c: str = "channel"):
    return F.col(c).between(1, 12)


def electrode_test_rows(tests: DataFrame, task_keys: DataFrame | None = None) -> DataFrame:
    """Contact-test rows of all tasks, or of the selected ``(project_id, task_id)``."""
    cols = ["project_id", "test_id", "task_id", "station_id", "switch_number", "switch_address",
            "pos_x", "pos_y", "pos_z", "resistance_value", "current_value", "test_status",
            "user_setting", "tx_status"]
    rows = distinct_by(select_keys(tests, task_keys, "task_id"), ["project_id", "test_id"])
    return rows.select(*cols, instrument_time("time_text").alias("time"))


def quadrupoles(dipoles: DataFrame, task_keys: DataFrame | None = None) -> DataFrame:
    """Electrode geometry (A, B, M, N positions) of the dipoles of the selected tasks."""
    rows = distinct_by(select_keys(dipoles, task_keys, "task_id"), ["project_id", "dp_id"])
    return rows.select("project_id", "dp_id", "task_id", *POSITIONS)


def session_rows(sessions: DataFrame, session_keys: DataFrame | None = None,
                 task_keys: DataFrame | None = None) -> DataFrame:
    """Sessions: those with the given ids, else those of the given tasks, else all."""
    if session_keys is not None:
        rows = select_keys(sessions, session_keys, "session_id")
    else:
        rows = select_keys(sessions, task_keys, "task_id")
    return distinct_by(rows, ["project_id", "session_id"]).select("project_id", "session_id", "task_id")


def acquisition_settings(acq: DataFrame, sessions: DataFrame, session_keys: DataFrame | None = None,
                         task_keys: DataFrame | None = None) -> DataFrame:
    """Acquisition setting rows of the chosen sessions or tasks (through their sessions), once each."""
    if session_keys is not None:
        rows = select_keys(acq, session_keys, "session_id")
    elif task_keys is not None:
        chosen = select_keys(sessions, task_keys, "task_id").select("project_id", "session_id")
        rows = acq.join(chosen.distinct(), ["project_id", "session_id"], "left_semi")
    else:
        rows = acq
    return distinct_by(rows, ["project_id", "row_no"]).select(
        "project_id", "row_no", "session_id", "key1", "setting", "value")


def _measure_context(measures: DataFrame, cols: list) -> DataFrame:
    return distinct_by(measures, ["project_id", "measure_id"]).select("project_id", "measure_id", *cols)


def resistance_readings(readings: DataFrame, dipoles: DataFrame, measures: DataFrame) -> DataFrame:
    """Resistance readings (datatype 5, any channel) with geometry and measure context."""
    r = distinct_by(readings.where(F.col("datatype_id") == RESISTANCE), ["project_id", "reading_id"])
    d = distinct_by(dipoles, ["project_id", "dp_id"]).select("project_id", "dp_id", *POSITIONS)
    m = _measure_context(measures, [
        instrument_time("time_text").alias("time"),
        clean_double("pos_latitude").alias("latitude"), clean_double("pos_longitude").alias("longitude"),
        "pos_quality", clean_double("int_power_volt").alias("int_power_volt"),
        clean_double("ext_power_volt").alias("ext_power_volt"), clean_double("temp").alias("temp")])
    return (r.join(d, ["project_id", "dp_id"]).join(m, ["project_id", "measure_id"])
            .select("project_id", "reading_id", "task_id", F.col("data_value").alias("value"),
                    F.col("data_sdev").alias("sdev"), *POSITIONS, "time", "latitude", "longitude",
                    "pos_quality", "int_power_volt", "ext_power_volt", "temp"))


def task_readings(readings: DataFrame, dipoles: DataFrame, measures: DataFrame,
                  task_keys: DataFrame | None = None) -> DataFrame:
    """All readings of the selected tasks with geometry, session and measure time."""
    r = distinct_by(select_keys(readings, task_keys, "task_id"), ["project_id", "reading_id"])
    d = distinct_by(dipoles, ["project_id", "dp_id"]).select("project_id", "dp_id", *XZ_POSITIONS)
    m = _measure_context(measures, ["session_id", instrument_time("time_text").alias("time")])
    return (r.join(d, ["project_id", "dp_id"]).join(m, ["project_id", "measure_id"])
            .select("project_id", "reading_id", "task_id", "measure_id", "dp_id", "channel", "seq_num",
                    "datatype_id", "m_cycles", "data_value", "data_sdev", "session_id", *XZ_POSITIONS,
                    "time", "row_no"))


def distinct_tasks(tasks: DataFrame) -> DataFrame:
    """One row per ``(project_id, task_id)``: the task row with the lowest ``row_no``."""
    cols = [c for c in tasks.columns if c not in ("project_id", "task_id", "row_no")]
    picked = tasks.groupBy("project_id", "task_id").agg(
        F.min_by(F.struct("row_no", *cols), "row_no").alias("_t"))
    return picked.select("project_id", "task_id", *[F.col(f"_t.{c}").alias(c) for c in ["row_no", *cols]])


def has_measurements(tasks: DataFrame, readings: DataFrame) -> DataFrame:
    """Whether each task, and its project as a whole, has any reading."""
    per_task = readings.groupBy("project_id", "task_id").agg(F.lit(True).alias("task_has_data"))
    per_project = per_task.groupBy("project_id").agg(F.lit(True).alias("any_reading"))
    t = tasks.select("project_id", "task_id").distinct()
    out = t.join(per_task, ["project_id", "task_id"], "left").join(per_project, "project_id", "left")
    task_flag = F.coalesce(F.col("task_has_data"), F.lit(False))
    return out.select("project_id", "task_id", task_flag.alias("task_has_data"),
                      F.coalesce(F.col("any_reading"), F.lit(False)).alias("project_has_data"))


def task_datapoints(tasks: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct ``(measure_id, channel)`` data points per task on channels 1..12."""
    n = (readings.where(data_channel()).groupBy("project_id", "task_id")
         .agg(F.count_distinct("measure_id", "channel").alias("ndat")))
    t = tasks.select("project_id", "task_id").distinct()
    return t.join(n, ["project_id", "task_id"], "left").select(
        "project_id", "task_id", F.coalesce("ndat", F.lit(0)).cast("bigint").alias("ndat"))


def station_coords(measures: DataFrame, sessions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Mean GPS position of each station over its good-fix measures, with its task."""
    good = distinct_within(measures.where(F.col("pos_quality") == 3), ["project_id", "station_id"])
    s = distinct_by(sessions, ["project_id", "session_id"]).select("project_id", "session_id", "task_id")
    per_station = (good.join(s, ["project_id", "session_id"], "left")
                   .groupBy("project_id", "station_id")
                   .agg(F.avg(clean_double("pos_latitude")).alias("latitude"),
                        F.avg(clean_double("pos_longitude")).alias("longitude"),
                        F.count(F.lit(1)).alias("n_fixes"),
                        F.min("task_id").alias("task_id")))
    names = distinct_tasks(tasks).select("project_id", "task_id", "task_name")
    return (per_station.join(names, ["project_id", "task_id"], "left")
            .select("project_id", "station_id", "task_id", "task_name", "latitude", "longitude", "n_fixes"))


def datatype_catalog(datatypes: DataFrame) -> DataFrame:
    """Datatype dimension per project with symbol-free names and the standard code name."""
    standard = F.create_map(*[x for code, name in STANDARD_DATATYPES.items() for x in (F.lit(code), F.lit(name))])
    name = F.col("name")
    for symbol, plain in SYMBOL_REPLACEMENTS:
        name = F.replace(name, F.lit(symbol), F.lit(plain))
    std = F.try_element_at(standard, F.col("datatype_id").cast("int"))
    return (distinct_by(datatypes, ["project_id", "datatype_id"])
            .select("project_id", "datatype_id", F.coalesce(name, std).alias("name"),
                    std.alias("standard_name"), "unit"))


def condense_readings(readings: DataFrame) -> DataFrame:
    """Wide form: one row per measure and data channel, one value and deviation column per
    standard datatype that occurs exactly once in the group (zero or several give NULL)."""
    group = ["project_id", "measure_id", "channel"]
    rows = distinct_within(readings.where(data_channel()), group)
    aggs = [F.min_by(F.struct("task_id", "dp_id", "seq_num", "m_cycles"), "row_no").alias("_first")]
    for code, name in STANDARD_DATATYPES.items():
        col = name.lower()
        is_code = F.col("datatype_id") == code
        once = F.count_if(is_code) == 1
        aggs.append(F.when(once, F.max(F.when(is_code, F.col("data_value")))).alias(col))
        aggs.append(F.when(once, F.max(F.when(is_code, F.col("data_sdev")))).alias(f"{col}_sdev"))
    out = rows.groupBy(*group).agg(*aggs)
    value_cols = [c for name in STANDARD_DATATYPES.values() for c in (name.lower(), f"{name.lower()}_sdev")]
    return out.select(*group, "_first.task_id", "_first.dp_id", "_first.seq_num", "_first.m_cycles", *value_cols)


def spread_file_of_tasks(task_settings: DataFrame) -> DataFrame:
    """``(project_id, task_id, spread_file)``: the file name of each task's SpreadFile setting."""
    return (task_settings.groupBy("project_id", "task_id")
            .agg(latest("value", "row_no", F.col("setting") == "SpreadFile").alias("spread_value"))
            .select("project_id", "task_id", after_last(F.col("spread_value"), "\\").alias("spread_file")))


def resolve_electrodes(tests: DataFrame, task_settings: DataFrame, spreads: DataFrame) -> DataFrame:
    """Electrode id of each contact-test position in the spread file named by its task.

    Matching compares the spread's raw, space-padded texts: by X (and Y when known), each
    rounded half-to-even; else by switch address on switch 1. The first element in document
    order wins. The lookup is an equi-join on a match key, never a pairing of all electrodes.
    """
    t = distinct_by(tests, ["project_id", "test_id"]).select(
        "project_id", "test_id", "task_id", "site_id", "pos_x", "pos_y", "switch_number", "switch_address")
    t = t.join(spread_file_of_tasks(task_settings), ["project_id", "task_id"], "left")

    def padded(c):
        return F.concat(F.lit(" "), F.bround(c, 0).cast("bigint").cast("string"), F.lit(" "))

    kind = (F.when(F.col("pos_x").isNotNull() & F.col("pos_y").isNotNull(), "xy")
            .when(F.col("pos_x").isNotNull(), "x")
            .when((F.col("switch_number") == 1) & F.col("switch_address").isNotNull(), "s"))
    k1 = F.when(F.col("pos_x").isNotNull(), padded(F.col("pos_x"))).otherwise(
        F.concat(F.lit(" "), F.col("switch_address").cast("string"), F.lit(" ")))
    k2 = F.when(kind == "xy", padded(F.col("pos_y"))).otherwise(F.lit(""))
    probes = t.select("project_id", "test_id", "site_id", "spread_file",
                      kind.alias("kind"), k1.alias("k1"), k2.alias("k2"))

    e = spreads.select("site_id", F.col("file_name").alias("spread_file"), "position", "electrode_id",
                       "x_text", "y_text", "switch_address_text")
    keyed = e.select("site_id", "spread_file", "position", "electrode_id", F.explode(F.array(
        F.struct(F.lit("xy").alias("kind"), F.col("x_text").alias("k1"), F.col("y_text").alias("k2")),
        F.struct(F.lit("x").alias("kind"), F.col("x_text").alias("k1"), F.lit("").alias("k2")),
        F.struct(F.lit("s").alias("kind"), F.col("switch_address_text").alias("k1"), F.lit("").alias("k2")),
    )).alias("k")).select("site_id", "spread_file", "position", "electrode_id", "k.kind", "k.k1", "k.k2")
    keyed = keyed.where(F.col("k1").isNotNull() & F.col("k2").isNotNull())

    matched = (probes.where(F.col("kind").isNotNull())
               .join(keyed, ["site_id", "spread_file", "kind", "k1", "k2"])
               .groupBy("project_id", "test_id")
               .agg(F.min_by("electrode_id", "position").alias("electrode_id")))
    return (probes.select("project_id", "test_id", "spread_file")
            .join(matched, ["project_id", "test_id"], "left")
            .select("project_id", "test_id", "spread_file", "electrode_id"))


def electrode_contact_map(tests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Latest contact test of every electrode of a site that has a time and a resistance.

    ``resolved`` holds the electrode ids of ``resolve_electrodes``. At equal times the greatest
    ``project_id``, then the greatest ``test_id`` wins.
    """
    rows = distinct_by(tests, ["project_id", "test_id"]).select(
        "site_id", "project_id", "test_id", "pos_x", "pos_y", clean_double("resistance_value").alias("resistance_value"),
        "test_status", instrument_time("time_text").alias("tested_at"))
    known = resolved.where(F.col("electrode_id").isNotNull())
    rows = rows.where(F.col("tested_at").isNotNull() & F.col("resistance_value").isNotNull()).join(known, ["project_id", "test_id"])
    columns = ["tested_at", "project_id", "test_id", "spread_file", "pos_x", "pos_y", "resistance_value", "test_status"]
    return (rows.groupBy("site_id", "electrode_id").agg(F.max(F.struct(*columns)).alias("last"))
            .select("site_id", "electrode_id", "last.*"))


def inversion_rows(readings: DataFrame, dipoles: DataFrame, measures: DataFrame, tasks: DataFrame,
                   datatype: str = "resistivity", exclude_negative: bool = True) -> DataFrame:
    """Rows of an inversion input document: scaled X positions, unscaled Z, the value.

    ``resistivity`` takes datatype 2 on any channel; ``resistance`` datatype 5 with
    ``channel > 0``. X positions are multiplied by the task's ``spacing_x``.
    """
    if datatype == "resistivity":
        cond = F.col("datatype_id") == RESISTIVITY
    elif datatype == "resistance":
        cond = (F.col("datatype_id") == RESISTANCE) & (F.col("channel") > 0)
    else:
        raise ValueError(f"unknown datatype {datatype!r}")
    rows = task_readings(readings.where(cond), dipoles, measures)
    if exclude_negative:
        rows = rows.where(F.col("data_value") >= 0)
    spacing = distinct_tasks(tasks).select("project_id", "task_id", "spacing_x")
    rows = rows.join(spacing, ["project_id", "task_id"], "left")
    scaled = [(F.col(f"{e}_pos_x") * F.col("spacing_x")).alias(f"{e}_x") for e in "abmn"]
    return rows.select("project_id", "task_id", "row_no", *scaled,
                       *[F.col(f"{e}_pos_z").alias(f"{e}_z") for e in "abmn"],
                       F.lit(4).alias("n_elec"), F.col("data_value").alias("value"))


# Reference SQL (DuckDB dialect, one view per landed table) of the simpler project queries.
TASK_DATAPOINTS_SQL = """
WITH t AS (SELECT DISTINCT project_id, task_id FROM survey_tasks),
     n AS (SELECT project_id, task_id, count(DISTINCT (measure_id, channel)) AS ndat
           FROM readings WHERE channel BETWEEN 1 AND 12 AND measure_id IS NOT NULL GROUP BY ALL)
SELECT t.project_id, t.task_id, coalesce(n.ndat, 0) AS ndat
FROM t LEFT JOIN n USING (project_id, task_id)
"""

HAS_MEASUREMENTS_SQL = """
WITH t AS (SELECT DISTINCT project_id, task_id FROM survey_tasks),
     rt AS (SELECT DISTINCT project_id, task_id FROM readings),
     rp AS (SELECT DISTINCT project_id FROM readings)
SELECT t.project_id, t.task_id,
       EXISTS (SELECT 1 FROM rt WHERE rt.project_id = t.project_id AND rt.task_id = t.task_id) AS task_has_data,
       EXISTS (SELECT 1 FROM rp WHERE rp.project_id = t.project_id) AS project_has_data
FROM t
"""

SESSION_ROWS_SQL = "SELECT DISTINCT project_id, session_id, task_id FROM acq_sessions"

QUADRUPOLES_SQL = """
SELECT DISTINCT project_id, dp_id, task_id, a_pos_x, a_pos_y, a_pos_z, b_pos_x, b_pos_y, b_pos_z,
       m_pos_x, m_pos_y, m_pos_z, n_pos_x, n_pos_y, n_pos_z
FROM dipoles
"""

DATATYPE_CATALOG_SQL = """
WITH d AS (SELECT DISTINCT project_id, datatype_id, name, unit FROM datatypes),
     s AS (SELECT * FROM (VALUES (1, 'SP'), (2, 'rho_app'), (3, 'IP'), (4, 'SNR'), (5, 'R'), (6, 'I'),
                                 (7, 'delta_U'), (8, 'm'), (9, 'IP_delta_U'), (10, 'Avg'), (11, 'Signal'),
                                 (12, 'IPSP'), (13, 'Temp')) v(code, standard_name))
SELECT d.project_id, d.datatype_id,
       coalesce(replace(replace(replace(d.name, 'ρ', 'rho_'), 'Δ', 'd'), 'Ω', 'Ohm'), s.standard_name) AS name,
       s.standard_name, d.unit
FROM d LEFT JOIN s ON s.code = d.datatype_id
"""
