"""Inversion input documents, one per survey task.

A document is assembled per task from its rows in reverse reading order; a task's rows are
bounded by its planned measurements, so each document is built by one aggregation over
that task alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import double_text
from .projects import RESISTIVITY, distinct_tasks, inversion_rows, task_readings

DAT_MEASUREMENT_LINE = "Type of measurement (0=app.resistivity, 1=resistance)"
# Fixed header values of the .dat layout: the array type code, and the two flags after the count.
DAT_ARRAY_TYPE = "11"
DAT_AFTER_COUNT = ("2", "0")
DAT_TRAILER_LINES = 12


def project_folder(project_id) -> F.Column:
    """Folder of a project file below ``projects/``."""
    return F.regexp_extract(project_id, r"^[^/]+/projects/(.*)/[^/]*$", 1)


def _lines_desc(rows: DataFrame, key: list[str], line: F.Column) -> DataFrame:
    """``key`` plus the rows' text lines joined in descending ``row_no`` order, and their count."""
    return (rows.select(*key, "row_no", line.alias("_line")).groupBy(*key)
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(-F.col("row_no"), F.col("_line")))),
                                          lambda s: s["_line"]), "\n").alias("body"),
                 F.count(F.lit(1)).alias("n_rows")))


def _or_nan(c: str, text: F.Column) -> F.Column:
    """``text`` of a column, or ``nan`` for a missing value, so that every row keeps its fields."""
    return F.when(F.col(c).isNull(), "nan").otherwise(text)


def _fmt6(c: str) -> F.Column:
    return _or_nan(c, F.format_string("%.6f", F.col(c)))


def inversion_dat_documents(tasks: DataFrame, readings: DataFrame, dipoles: DataFrame, measures: DataFrame,
                            datatype: str = "resistivity", exclude_negative: bool = True) -> DataFrame:
    """One ``.dat`` document per task; a task without rows gets a document with count 0."""
    rows = inversion_rows(readings, dipoles, measures, tasks, datatype, exclude_negative)
    line = F.concat_ws(" ", F.lit("4"), *[_fmt6(c) for c in ["a_x", "a_z", "b_x", "b_z", "m_x", "m_z", "n_x", "n_z",
                                                              "value"]])
    bodies = _lines_desc(rows, ["project_id", "task_id"], line)
    t = distinct_tasks(tasks).select("project_id", "task_id", "site_id", "spacing_x", "array_code")
    out = t.join(bodies, ["project_id", "task_id"], "left")
    n = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    flag = "0" if datatype == "resistivity" else "1"
    missing = F.lit("nan")
    header = F.concat_ws("\n", F.col("project_id"), F.coalesce(F.when(F.col("spacing_x").isNotNull(), F.format_string("%.2f", F.col("spacing_x"))), missing), F.lit(DAT_ARRAY_TYPE),
                         F.coalesce(F.col("array_code").cast("string"), missing), F.lit(DAT_MEASUREMENT_LINE), F.lit(flag), n.cast("string"),
                         *[F.lit(v) for v in DAT_AFTER_COUNT])
    trailer = F.lit("\n".join(["0"] * DAT_TRAILER_LINES))
    doc = F.concat_ws("\n", header, F.col("body"), trailer)
    name = F.concat(project_folder(F.col("project_id")), F.lit("_"), F.col("task_id").cast("string"), F.lit(".dat"))
    return out.select("project_id", "task_id", "site_id", name.alias("file_name"), n.alias("n_rows"),
                      doc.alias("document"))


def topography_blocks(topography: DataFrame) -> DataFrame:
    """``(site_id, n_sensors, topo_text)``: each site's topography lines as ``x z``."""
    line = F.concat_ws(" ", F.col("x").cast("string"), F.col("z").cast("string"))
    return (topography.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("n_sensors"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", line.alias("l")))),
                                          lambda s: s["l"]), "\n").alias("topo_text")))


def ohm_documents(tasks: DataFrame, readings: DataFrame, dipoles: DataFrame, measures: DataFrame,
                  topography: DataFrame) -> DataFrame:
    """One ``.ohm`` document per task with resistivity readings: sensors (topography), then data.

    A task whose readings are all negative gets a document with no data lines; readings without a
    task give no document. A missing position is written as ``nan``.
    """
    resistivity = readings.where(F.col("datatype_id") == RESISTIVITY)
    measured = resistivity.select("project_id", "task_id").distinct()
    rows = task_readings(resistivity, dipoles, measures)
    rows = rows.where(F.col("data_value") >= 0)
    line = F.concat_ws(" ", *[_or_nan(c, double_text(F.col(c))) for c in ("a_pos_x", "b_pos_x", "m_pos_x", "n_pos_x", "data_value")])
    bodies = _lines_desc(rows, ["project_id", "task_id"], line)
    sites = distinct_tasks(tasks).select("project_id", "task_id", "site_id")
    out = measured.join(sites, ["project_id", "task_id"]).join(bodies, ["project_id", "task_id"], "left") \
        .withColumn("n_rows", F.coalesce("n_rows", F.lit(0))).join(topography_blocks(topography), "site_id", "left")
    n_sensors = F.coalesce("n_sensors", F.lit(0)).cast("bigint")
    doc = F.concat_ws("\n", F.concat(n_sensors.cast("string"), F.lit("# Number of sensors")), F.lit("#x z"),
                      F.col("topo_text"), F.concat(F.col("n_rows").cast("string"), F.lit("# Number of data")),
                      F.lit("#a b m n R"), F.col("body"))
    name = F.concat(project_folder(F.col("project_id")), F.lit("_"), F.col("task_id").cast("string"), F.lit(".ohm"))
    return out.select("project_id", "task_id", "site_id", name.alias("file_name"), n_sensors.alias("n_sensors"),
                      F.col("n_rows").cast("bigint").alias("n_data"), doc.alias("document"))


def info_documents(catalog: DataFrame) -> DataFrame:
    """Three-line summary per non-contact-test catalog task: file name, protocol, completion."""
    c = catalog.where(F.col("configuration") != "ecr")
    name = F.concat(F.col("proj_name"), F.lit("_"), F.col("task_id").cast("string"), F.lit("_infos.inf"))
    doc = F.concat_ws("\n", name, F.coalesce(F.col("protocol"), F.lit("No protocol")), double_text(F.col("completed_pct")))
    return c.select("project_id", "task_id", "site_id", name.alias("file_name"), doc.alias("document"))
