"""Checks of the landed project tables: references between them, and stored electrode spacings."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import distinct_by, distinct_within
from .projects import RESISTANCE, RESISTIVITY

# Referring table -> its columns, each with the table whose column of the same name it refers to.
LINKS = {
    "task_settings": {"task_id": "survey_tasks"},
    "acq_sessions": {"task_id": "survey_tasks"},
    "dipoles": {"task_id": "survey_tasks"},
    "electrode_tests": {"task_id": "survey_tasks"},
    "instrument_events": {"task_id": "survey_tasks"},
    "acq_settings": {"session_id": "acq_sessions"},
    "survey_measures": {"session_id": "acq_sessions"},
    "readings": {"task_id": "survey_tasks", "measure_id": "survey_measures", "dp_id": "dipoles", "datatype_id": "datatypes"},
}
REFERENCE = ["project_id", "link", "value"]
# Rows of a table that is sent whole to every task; longer tables are joined by sorting both sides.
MOST_SENT = 100_000


def _references(rows: DataFrame, table: str, *kept: Column | str) -> DataFrame:
    """A row per link of each row of ``table``: what it refers to. Events without a task carry task 0."""
    def value(column):
        return F.nullif(F.col(column), F.lit(0)) if table == "instrument_events" else F.col(column)

    links = [F.struct(F.lit(f"{table}.{c}").alias("link"), value(c).cast("bigint").alias("value")) for c in LINKS[table]]
    return rows.select("project_id", *kept, F.inline(F.array(*links)))


def reference_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many rows refer to each value of each link, and how many parents the value has.

    Rows are counted by value before they meet their parents, so no value is too frequent for a task.
    """
    key = ["project_id", "row_no"]
    used = [_references(distinct_by(tables[t].select(*key, *LINKS[t]), key), t).groupBy(*REFERENCE).agg(F.count(F.lit(1)).alias("n"))
            for t in LINKS]
    parents = []
    for column, parent in sorted({pair for links in LINKS.values() for pair in links.items()}):
        links = [f"{t}.{column}" for t, refers in LINKS.items() if column in refers]
        counted = distinct_by(tables[parent].select(*key, column), key).groupBy("project_id", F.col(column).cast("bigint").alias("value"))
        parents.append(counted.agg(F.count(F.lit(1)).alias("n_parents")).withColumn("link", F.explode(F.array(*map(F.lit, links)))))
    return reduce(DataFrame.unionByName, used).join(reduce(DataFrame.unionByName, parents), REFERENCE, "left")


def is_orphan() -> Column:
    return F.col("value").isNotNull() & F.col("n_parents").isNull()


def audit_report(counts: DataFrame) -> DataFrame:
    """Rows of each project and link: all, without a value, without a parent, with several parents."""
    def rows_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return counts.groupBy("project_id", "link").agg(
        F.sum("n").alias("n_rows"), rows_where(F.col("value").isNull()).alias("n_null"),
        rows_where(is_orphan()).alias("n_orphans"), rows_where(F.col("n_parents") > 1).alias("n_ambiguous"))


def orphans(counts: DataFrame) -> DataFrame:
    """The references of each project that have no parent."""
    return counts.where(is_orphan()).select(*REFERENCE)


def _found_in(rows: DataFrame, stored: DataFrame, on: Column | list[str]) -> DataFrame:
    """Rows with a counterpart in a ``stored`` table, which goes to every task where it is short, so that no row moves."""
    return rows.join(stored.hint("broadcast" if stored.count() <= MOST_SENT else "merge"), on, "left_semi")


def orphan_places(tables: Mapping[str, DataFrame], orphaned: DataFrame) -> DataFrame:
    """Table, project and number of the rows that make one of the stored references ``orphaned``."""
    used = [_references(tables[t], t, "row_no", F.lit(t).alias("table")) for t in LINKS]
    return _found_in(reduce(DataFrame.unionByName, used), orphaned, REFERENCE).select("table", "project_id", "row_no").distinct()


def orphaned_rows(tables: Mapping[str, DataFrame], orphaned: DataFrame, places: DataFrame) -> DataFrame:
    """Rows that refer to nothing, once per such link, with the whole row as JSON.

    ``places`` is the stored result of ``orphan_places``: only these rows are written as JSON and compared again.
    """
    def set_aside(table):
        at = places.where(F.col("table") == table).select(F.col("project_id").alias("project"), F.col("row_no").alias("number"))
        rows = _found_in(tables[table], at, (F.col("project_id") == F.col("project")) & F.col("row_no").eqNullSafe(F.col("number")))
        return _references(rows.withColumn("row", F.to_json(F.struct("*"))), table, "site_id", "row_no", "row")

    return distinct_by(_found_in(reduce(DataFrame.unionByName, map(set_aside, LINKS)), orphaned, REFERENCE), ["project_id", "link", "row_no"])


def electrode_spacing(tasks: DataFrame, readings: DataFrame, dipoles: DataFrame) -> DataFrame:
    """Electrode spacing that each task's resistances and resistivities imply, beside the stored one.

    Electrode positions count in steps of the spacing, so a resistivity is 2 pi R / g times the
    spacing, g being the geometry's sum of inverse distances. The median over all pairs of a
    resistivity and a resistance of the same measurement is taken. Measurements stored several
    times, values that are not finite and positive, and ambiguous or degenerate geometries do not count.
    """
    def usable(c):
        return (F.col(c) > 0) & (F.col(c) < float("inf"))  # NaN is above infinity

    def value_of(datatype):
        return F.max(F.when(F.col("datatype_id") == datatype, F.col("data_value")))

    def rows_of(datatype):
        return F.count_if(F.col("datatype_id") == datatype)

    place = ["project_id", "dp_id"]
    measurement = [*place, "task_id", "measure_id", "channel", "seq_num"]
    pairs = (distinct_within(readings.where(F.col("datatype_id").isin(RESISTIVITY, RESISTANCE)).dropna(subset=measurement), place)
             .groupBy(*measurement)
             .agg(value_of(RESISTIVITY).alias("rho"), value_of(RESISTANCE).alias("r"),
                  rows_of(RESISTIVITY).alias("n_rho"), rows_of(RESISTANCE).alias("n_r"))
             .where((F.col("n_rho") == 1) & (F.col("n_r") == 1) & usable("rho") & usable("r")))
    distances = {p + q: F.abs(F.col(f"{p}_pos_x") - F.col(f"{q}_pos_x")).alias(p + q) for p in "ab" for q in "mn"}
    geometry = (distinct_within(dipoles, place).groupBy(*place)
                .agg(F.count(F.lit(1)).alias("n_rows"), *[F.first(f"{e}_pos_x").alias(f"{e}_pos_x") for e in "abmn"])
                .where("n_rows = 1").select(*place, *distances.values())
                .where(reduce(Column.__and__, map(usable, distances)))
                .select(*place, F.abs(1 / F.col("am") - 1 / F.col("bm") - 1 / F.col("an") + 1 / F.col("bn")).alias("g"))
                .where((F.col("g") >= 1e-9) & ~F.isnan("g")))
    implied = (pairs.join(geometry, place).groupBy("project_id", "task_id")
               .agg(F.count(F.lit(1)).alias("n_pairs"), F.median(F.col("rho") * F.col("g") / (2 * pi * F.col("r"))).alias("implied_spacing")))
    stored = tasks.groupBy("project_id", "task_id").agg(F.min_by("spacing_x", "row_no").alias("spacing_x"))
    return implied.join(stored, ["project_id", "task_id"], "left").select("project_id", "task_id", "n_pairs", "implied_spacing", "spacing_x")


ELECTRODE_SPACING_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings WHERE datatype_id IN (2, 5)),
     p AS (SELECT project_id, task_id, dp_id, max(data_value) FILTER (datatype_id = 2) AS rho,
                  max(data_value) FILTER (datatype_id = 5) AS r
           FROM r WHERE task_id IS NOT NULL AND measure_id IS NOT NULL AND channel IS NOT NULL
                    AND seq_num IS NOT NULL AND dp_id IS NOT NULL
           GROUP BY project_id, task_id, measure_id, channel, seq_num, dp_id
           HAVING count(*) FILTER (datatype_id = 2) = 1 AND count(*) FILTER (datatype_id = 5) = 1),
     d AS (SELECT project_id, dp_id, any_value(abs(a_pos_x - m_pos_x)) AS am, any_value(abs(b_pos_x - m_pos_x)) AS bm,
                  any_value(abs(a_pos_x - n_pos_x)) AS an, any_value(abs(b_pos_x - n_pos_x)) AS bn
           FROM (SELECT DISTINCT * FROM dipoles) GROUP BY ALL HAVING count(*) = 1),
     g AS (SELECT project_id, dp_id, abs(1 / am - 1 / bm - 1 / an + 1 / bn) AS g FROM d
           WHERE am > 0 AND bm > 0 AND an > 0 AND bn > 0
             AND isfinite(am) AND isfinite(bm) AND isfinite(an) AND isfinite(bn)),
     i AS (SELECT project_id, task_id, count(*) AS n_pairs, median(rho * g / (2 * pi() * r)) AS implied_spacing
           FROM p JOIN g USING (project_id, dp_id)
           WHERE g >= 1e-9 AND rho > 0 AND r > 0 AND isfinite(rho) AND isfinite(r) GROUP BY ALL),
     t AS (SELECT project_id, task_id, first(spacing_x ORDER BY row_no) AS spacing_x FROM survey_tasks GROUP BY ALL)
SELECT project_id, task_id, n_pairs, implied_spacing, spacing_x FROM i LEFT JOIN t USING (project_id, task_id)
"""

AUDIT_REPORT_SQL = """
WITH used AS (
""" + "  UNION ALL\n".join(
    f"  SELECT project_id, '{table}.{column}' AS link, '{parent}.{column}' AS parent, "
    f"{'nullif(task_id, 0)' if table == 'instrument_events' else column} AS value\n"
    f"  FROM (SELECT DISTINCT project_id, row_no, {column} FROM {table})\n"
    for table, links in LINKS.items() for column, parent in links.items()) + """),
parents AS (
""" + "  UNION ALL\n".join(
    f"  SELECT project_id, '{parent}.{column}' AS parent, {column} AS value, count(*) AS n_parents\n"
    f"  FROM (SELECT DISTINCT project_id, row_no, {column} FROM {parent}) GROUP BY ALL\n"
    for column, parent in sorted({pair for links in LINKS.values() for pair in links.items()})) + """)
SELECT project_id, link, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value IS NOT NULL AND n_parents IS NULL) AS n_orphans, count(*) FILTER (n_parents > 1) AS n_ambiguous
FROM used LEFT JOIN parents USING (project_id, parent, value) GROUP BY ALL
"""
