import datetime as dt

import pytest
from conftest import rows

from geomonitor.plans import analytics as an
from geomonitor.plans import catalog as cat
from geomonitor.tables import FleetTables

P1 = "s1/projects/210627_01/project.db"
P2 = "s1/projects/210628_01/project.db"


def listing(*paths):
    return [{"path": f"/fleet/{p}", "site_id": p.split("/")[0], "size_bytes": 10,
             "modified_at": dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc)} for p in paths]


def test_discover_rules(spark, tables):
    files = listing("s1/projects/210625_01/a.db", "s1/projects/210626_01/a.db", "s1/projects/test_01/a.db",
                    "s1/projects/210701_01/1/a.db", "s1/projects/219931_01/a.db", "s1/projects/root.db",
                    "s1/projects/210626_01/a.db-wal")
    files.append({**listing("s1/projects/210627_02/a.db")[0], "size_bytes": 0})
    root = tables.add("project_files", files).complete()
    got = {r["path"].split("projects/")[1]: r for r in rows(cat.discover_projects(spark, root))}
    assert {k for k, r in got.items() if r["accepted"]} == {"210626_01/a.db"}
    assert got["210625_01/a.db"]["reason"] == "too_old"
    assert got["test_01/a.db"]["reason"] == "bad_name"
    assert got["210701_01/1/a.db"]["reason"] == "bad_name" and got["210701_01/1/a.db"]["proj_name"] is None
    assert got["219931_01/a.db"]["reason"] == "bad_date"
    assert got["root.db"]["reason"] == "bad_name"
    assert got["210627_02/a.db"]["reason"] == "empty_file"
    assert "210626_01/a.db-wal" not in got


def test_lifecycle_by_row_order(spark, tables):
    ev = [
        {"project_id": P1, "site_id": "s1", "row_no": 1, "task_id": 1, "time_text": "2021-06-27 10:00:00",
         "what": "Measuring Started"},
        {"project_id": P1, "site_id": "s1", "row_no": 2, "task_id": 1, "time_text": "2021-06-27 09:00:00",
         "what": "Measuring Started"},
        {"project_id": P1, "site_id": "s1", "row_no": 3, "task_id": 1, "time_text": "2021-06-27 11:00:00", "what": "Quit"},
        {"project_id": P1, "site_id": "s1", "row_no": 3, "task_id": 1, "time_text": "2021-06-27 11:00:00", "what": "Quit"},
        {"project_id": P2, "site_id": "s1", "row_no": 1, "task_id": 1, "time_text": "bad", "what": "measuring done"},
    ]
    root = tables.add("instrument_events", ev).complete()
    got = {r["project_id"]: r for r in rows(cat.task_lifecycle(spark, root))}
    a = got[P1]
    assert a["started"] == dt.datetime(2021, 6, 27, 9) and a["completed"] is None
    assert a["quit"] == dt.datetime(2021, 6, 27, 11) and a["first_log_event"] == dt.datetime(2021, 6, 27, 10)
    assert a["n_events"] == 3
    assert got[P2]["completed"] is None and got[P2]["first_log_event"] is None


def test_task_list_counts(spark, tables):
    t = [{"project_id": P1, "site_id": "s1", "row_no": 1, "task_id": 1, "task_name": "2x32gradientXL_1"},
         {"project_id": P2, "site_id": "s1", "row_no": 1, "task_id": 1, "task_name": "ECR_1"}]
    rd = [{"project_id": P1, "site_id": "s1", "row_no": i, "reading_id": i, "task_id": 1, "measure_id": 1,
           "dp_id": dp, "channel": ch, "datatype_id": 2} for i, (dp, ch) in enumerate([(1, 1), (1, 2), (2, 0), (3, 13)])]
    rd.append(dict(rd[0]))
    tests = [{"project_id": P1, "site_id": "s1", "row_no": i, "test_id": i, "task_id": 1} for i in range(3)]
    settings = [{"project_id": P1, "site_id": "s1", "row_no": 1, "task_id": 1, "setting": "ProtocolFile", "value": "a"},
                {"project_id": P1, "site_id": "s1", "row_no": 2, "task_id": 1, "setting": "ProtocolFile", "value": "b"}]
    root = (tables.add("survey_tasks", t).add("readings", rd).add("electrode_tests", tests)
            .add("task_settings", settings).complete())
    got = {r["project_id"]: r for r in rows(cat.task_list(spark, root))}
    assert (got[P1]["n_data"], got[P1]["n_dipoles"], got[P1]["n_ecr_data"]) == (2, 1, 3)
    assert got[P1]["protocol_file"] == "b"
    assert (got[P2]["n_data"], got[P2]["n_dipoles"], got[P2]["n_ecr_data"]) == (0, 0, 0)


def _catalog_tables(tables, n_dipoles, name="2x32gradientXL_1", nominal_rx=5, mode="2"):
    files = listing(P1) + [{**listing("s1/protocols/GRD2x32_std.xml")[0],
                            "content": "<P>" + "<M><Rx>1</Rx></M>" * nominal_rx + "</P>"}]
    t = [{"project_id": P1, "site_id": "s1", "row_no": 1, "task_id": 7, "task_name": name,
          "time_text": "2021-06-27 10:00:00"}]
    rd = [{"project_id": P1, "site_id": "s1", "row_no": i, "reading_id": i, "task_id": 7, "measure_id": 1,
           "dp_id": i, "channel": 1, "datatype_id": 2} for i in range(n_dipoles)]
    sess = [{"project_id": P1, "site_id": "s1", "row_no": 1, "session_id": 3, "task_id": 7},
            {"project_id": P1, "site_id": "s1", "row_no": 2, "session_id": 4, "task_id": 7}]
    acq = [{"project_id": P1, "site_id": "s1", "row_no": i, "session_id": s, "setting": k, "value": v}
           for i, (s, k, v) in enumerate([(4, "MeasureMode", mode), (4, "Acq_DelaySec", " 0.5"), (4, "Acq_TimeSec", "1,5"),
                                          (4, "Acq_TimeSec", "1.5"), (3, "MeasureMode", "9")])]
    return (tables.add("project_files", files).add("survey_tasks", t).add("readings", rd)
            .add("acq_sessions", sess).add("acq_settings", acq).complete())


def test_completion_and_waveform(spark, tables):
    root = _catalog_tables(tables, 6)
    (r,) = rows(cat.build_task_catalog(spark, root))
    assert r["nominal"] == 5 and r["completed_pct"] == 120.0 and r["configuration"] == "gradient"
    assert r["measure_mode"] == "Resistivity" and r["acq_time_sec"] == 1.5 and r["on_time_sec"] == 2.0
    assert r["off_time_sec"] == 0.0 and r["proj_name"] == "210627_01"


def test_completion_without_nominal(spark, schemas):
    from conftest import TableSet
    root = _catalog_tables(TableSet(schemas), 6, name="Gradient_night", mode=" 2")
    (r,) = rows(cat.build_task_catalog(spark, root))
    assert r["nominal"] == 0 and r["completed_pct"] == 0.0
    assert r["measure_mode"] is None and r["on_time_sec"] is None and r["ip_off_time_sec"] == 0.0


def test_session_settings_latest_wins(spark, tables):
    acq = [{"project_id": P1, "site_id": "s1", "row_no": 1, "session_id": 1, "setting": "A", "value": "x"},
           {"project_id": P1, "site_id": "s1", "row_no": 5, "session_id": 1, "setting": "A", "value": None},
           {"project_id": P1, "site_id": "s1", "row_no": 3, "session_id": 1, "setting": None, "value": "z"},
           {"project_id": P2, "site_id": "s1", "row_no": 1, "session_id": 1, "setting": "A", "value": "y"}]
    root = tables.add("acq_settings", acq).complete()
    got = {r["project_id"]: r for r in rows(cat.session_settings(spark, root))}
    assert got[P1]["settings"] == {"A": None} and got[P1]["n_rows"] == 3
    assert got[P2]["settings"] == {"A": "y"}


def test_condense_repeated_datatype_gives_null(spark, tables):
    rd = [{"project_id": P1, "site_id": "s1", "row_no": i, "reading_id": i, "task_id": 1, "measure_id": 1,
           "dp_id": 9, "channel": 1, "datatype_id": d, "data_value": float(i)} for i, d in enumerate([2, 3, 3, 5])]
    rd.append({**rd[0], "project_id": P2})
    root = tables.add("readings", rd).complete()
    got = {r["project_id"]: r for r in rows(cat.condense_readings(spark, root))}
    assert got[P1]["rho_app"] == 0.0 and got[P1]["r"] == 3.0 and got[P1]["ip"] is None
    assert got[P2]["rho_app"] == 0.0 and got[P2]["r"] is None


@pytest.mark.parametrize("plan", [an.measurement_qc, cat.condense_readings])
def test_tasks_stay_small_however_many_readings(spark, tables, monkeypatch, plan):
    monkeypatch.setattr("geomonitor.tables.TASK_READINGS", 10)
    root = tables.add("readings", [{"project_id": f"p{k % 7}", "row_no": k, "task_id": 1, "measure_id": k, "channel": 1} for k in range(95)]).complete()
    option = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    try:
        plan(spark, root)
        assert int(spark.conf.get(option)) == 10
    finally:
        spark.conf.unset(option)


def test_large_files_of_readings_are_read_in_pieces(spark, tables, monkeypatch):
    monkeypatch.setattr("geomonitor.tables.READ_BYTES", "1000")
    root = tables.add("readings", [{"project_id": f"p{k}", "row_no": k, "reading_id": k, "channel": 1} for k in range(500)]).complete()
    try:
        assert FleetTables(spark, root).raw("readings").rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
