"""Values of the project queries on small tables."""

import datetime as dt

from conftest import rows
from pyspark.sql import functions as F

from geomonitor.operators import projects as pj
from geomonitor.operators.common import distinct_within
from geomonitor.plans import catalog as cat
from geomonitor.tables import FleetTables

P, Q = "s1/projects/220314_01/p.db", "s1/projects/220315_01/q.db"


def _test(project, test_id, time, resistance, **more):
    return {"project_id": project, "site_id": "s1", "row_no": test_id, "test_id": test_id, "task_id": 1, "pos_x": 1.0,
            "time_text": time, "resistance_value": resistance, **more}


def test_contact_map_takes_the_latest_usable_test(spark, tables):
    day = "2022-03-14 10:00:00"
    tests = [_test(P, 1, day, 5.0), _test(P, 2, day, 6.0, test_status=1), _test(P, 2, day, 6.0, test_status=1),
             _test(P, 3, "2022-03-15 10:00:00", None), _test(P, 4, "2022-03-15 10:00:00", float("nan")), _test(P, 5, "soon", 7.0),
             _test(Q, 1, day, 8.0, pos_x=None), _test(Q, 2, day, 9.0)]
    tables.add("electrode_tests", tests)
    found = spark.createDataFrame([(P, k, "a.xml", 7) for k in range(1, 6)] + [(Q, 1, "b.xml", 7), (Q, 2, "b.xml", None)],
                                  "project_id string, test_id bigint, spread_file string, electrode_id bigint")
    got = rows(pj.electrode_contact_map(cat.fleet(spark, tables.complete()).raw("electrode_tests"), found))
    assert got == [{"site_id": "s1", "electrode_id": 7, "tested_at": dt.datetime(2022, 3, 14, 10), "project_id": Q, "test_id": 1,
                    "spread_file": "b.xml", "pos_x": None, "pos_y": None, "resistance_value": 8.0, "test_status": None}]


def test_contact_test_rows_of_chosen_tasks(spark, tables):
    root = tables.add("electrode_tests", [_test(P, 1, "2022-03-14 10:00:00", 5.0), _test(P, 2, "bad", 6.0, task_id=2),
                                          _test(P, 1, "2022-03-14 10:00:00", 5.0), _test(Q, 1, None, 7.0)]).complete()
    every = rows(cat.electrode_test_rows(spark, root), ["project_id", "test_id"])
    assert [(r["project_id"], r["test_id"], r["resistance_value"], r["time"]) for r in every] == [
        (P, 1, 5.0, dt.datetime(2022, 3, 14, 10)), (P, 2, 6.0, None), (Q, 1, 7.0, None)]
    chosen = rows(cat.electrode_test_rows(spark, root, task_ids=[(P, 2)]))
    assert [(r["project_id"], r["test_id"]) for r in chosen] == [(P, 2)]


def test_settings_of_chosen_sessions_and_tasks(spark, tables):
    tables.add("acq_sessions", [{"project_id": P, "site_id": "s1", "row_no": k, "session_id": k, "task_id": t} for k, t in ((1, 1), (2, 2))])
    tables.add("acq_settings", [{"project_id": P, "site_id": "s1", "row_no": k, "session_id": s, "setting": "Gain", "value": v}
                                for k, s, v in ((1, 1, "a"), (1, 1, "a"), (2, 2, "b"), (3, 9, "c"))])
    root = tables.complete()
    values = lambda **keys: sorted(r["value"] for r in rows(cat.acquisition_settings(spark, root, **keys)))
    assert values() == ["a", "b", "c"]
    assert values(session_ids=[(P, 9)]) == ["c"]
    assert values(task_ids=[(P, 2)]) == ["b"]


def test_tasks_that_group_rows_stay_small(spark, tables):
    FleetTables(spark, tables.complete())
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        numbers = spark.range(1_500_000).select("id", *(F.rand(k).alias(f"v{k}") for k in range(12)))  # some 150 MB
        assert distinct_within(numbers, ["id"], ["id"]).rdd.getNumPartitions() > 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
