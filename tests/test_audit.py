"""References between landed rows: what is counted, and what is set aside."""

import json

import pytest

from geomonitor.operators import audit as operators
from geomonitor.plans import audit


def test_orphaned_rows_are_counted_and_set_aside_whole(spark, tables):
    at = {"project_id": "p", "site_id": "s"}
    dipole = {**at, "row_no": 1, "dp_id": 9, "task_id": 7}  # landed twice
    tables.add("survey_tasks", [{**at, "row_no": 1, "task_id": 1}, {**at, "row_no": 2, "task_id": 2}, {**at, "row_no": 3, "task_id": 2}])
    tables.add("dipoles", [dipole, dipole, {**at, "row_no": 2, "dp_id": 3, "task_id": 2}, {**at, "row_no": 3, "dp_id": 4}, {**at, "project_id": "q", "row_no": 1, "dp_id": 1, "task_id": 1}])
    tables.add("instrument_events", [{**at, "row_no": k, "task_id": k} for k in range(3)])
    report = audit.audit_project_tables(spark, tables.complete(), "audit_of_small_tables")
    assert sorted(map(tuple, report.collect())) == [
        ("p", "dipoles.task_id", 3, 1, 1, 1), ("p", "instrument_events.task_id", 3, 1, 0, 1), ("q", "dipoles.task_id", 1, 0, 1, 0)]
    quarantine = spark.table("audit_of_small_tables_quarantine").orderBy("project_id").collect()
    assert [(r["project_id"], r["link"], r["row_no"], r["value"]) for r in quarantine] == [("p", "dipoles.task_id", 1, 7), ("q", "dipoles.task_id", 1, 1)]
    assert json.loads(quarantine[0]["row"]) == dipole


@pytest.mark.parametrize(("most_sent", "moves"), [(100_000, False), (0, True)])
def test_rows_only_move_for_a_long_list_of_orphans(spark, monkeypatch, most_sent, moves):
    monkeypatch.setattr(operators, "MOST_SENT", most_sent)
    tables = {t: spark.createDataFrame([("p", "s", 1, *(5 for _ in links)), ("p", "s", None, *(6 for _ in links)), ("p", "s", 3, *(None for _ in links))],
                                       ", ".join(["project_id string, site_id string, row_no bigint", *(f"{c} bigint" for c in links)]))
              for t, links in operators.LINKS.items()}
    orphaned = spark.createDataFrame([("p", "dipoles.task_id", 5), ("p", "readings.dp_id", 6)], "project_id string, link string, value bigint")
    places = operators.orphan_places(tables, orphaned)
    found = operators.orphaned_rows(tables, orphaned, places)
    assert sorted((r["link"], r["row_no"], r["value"]) for r in found.collect()) == [("dipoles.task_id", 1, 5), ("readings.dp_id", None, 6)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert ("SortMergeJoin" in plan) == moves
