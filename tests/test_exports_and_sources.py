import datetime as dt
import os
import sqlite3
import tempfile

import pandas as pd
from conftest import rows

from geomonitor.operators import exports
from geomonitor.plans import catalog as cat
from geomonitor.sources import archives

P1 = "s1/projects/210627_01/project.db"


def test_dat_document_layout(spark, tables):
    t = [{"project_id": P1, "site_id": "s1", "row_no": 1, "task_id": 1, "spacing_x": 0.5, "array_code": 11}]
    rd = [{"project_id": P1, "site_id": "s1", "row_no": i, "reading_id": i, "task_id": 1, "measure_id": 1,
           "dp_id": i, "channel": 1, "datatype_id": 2, "data_value": v} for i, v in enumerate([10.0, -1.0, 0.0])]
    dp = [{"project_id": P1, "site_id": "s1", "row_no": i, "dp_id": i, "task_id": 1, "a_pos_x": float(x),
           "b_pos_x": 0.0, "m_pos_x": 0.0, "n_pos_x": 0.0, "a_pos_z": 0.0, "b_pos_z": 0.0, "m_pos_z": 0.0, "n_pos_z": 0.0}
          for i, x in enumerate([2, 4, 6])]
    ms = [{"project_id": P1, "site_id": "s1", "row_no": 1, "measure_id": 1, "session_id": 1}]
    root = tables.add("survey_tasks", t).add("readings", rd).add("dipoles", dp).add("survey_measures", ms).complete()
    from geomonitor.plans import exports as ex
    (d,) = rows(ex.export_inversion_dat(spark, root))
    lines = d["document"].split("\n")
    assert d["file_name"] == "210627_01_1.dat" and d["n_rows"] == 2
    assert lines[1] == "0.50" and lines[6] == "2"
    assert [float(x) for x in lines[9].split()][1] == 3.0 and float(lines[9].split()[-1]) == 0.0
    assert [float(x) for x in lines[10].split()][1] == 1.0 and float(lines[10].split()[-1]) == 10.0
    assert lines[11:] == ["0"] * 12
    (o,) = rows(ex.export_ohm_files(spark, root))
    assert o["n_data"] == 2 and o["n_sensors"] == 0
    assert o["document"].split("\n")[:2] == ["0# Number of sensors", "#x z"]


def test_info_document(spark):
    c = spark.createDataFrame([("s1", "p", 3, "210627_01", None, "gradient", 100.0),
                               ("s1", "p", 1, "210627_01", "x.xml", "ecr", 0.0)],
                              "site_id string, project_id string, task_id long, proj_name string, protocol string, "
                              "configuration string, completed_pct double")
    (d,) = rows(exports.info_documents(c))
    assert d["document"] == "210627_01_3_infos.inf\nNo protocol\n100.0"


def test_documents_are_written_whole(spark):
    from geomonitor.sinks import write_documents

    out = tempfile.mkdtemp(prefix="docs-")
    docs = spark.createDataFrame([("s1", "a.inf", "x\ny"), ("s2", "b.inf", "z")], "site_id string, file_name string, document string")
    manifest = rows(write_documents(docs, out + "/files"))
    assert len(manifest) == 2
    with open(os.path.join(out, "files", "s1", "a.inf")) as fh:
        assert fh.read() == "x\ny"


def test_protocols_spreads_and_topography(spark, tables):
    ts = dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc)
    files = [
        {"path": "/fleet/s1/protocols/a.xml", "site_id": "s1", "size_bytes": 1, "modified_at": ts,
         "content": '<?xml version="1.0"?>\n<P><M><Rx>1</Rx><Rx/></M><Rx>3</Rx><Rxx/></P>'},
        {"path": "/fleet/s1/protocols/bad.xml", "site_id": "s1", "size_bytes": 1, "modified_at": ts, "content": "<P><Rx>"},
        {"path": "/fleet/s1/spreads/s.xml", "site_id": "s1", "size_bytes": 1, "modified_at": ts,
         "content": "<S><Electrode><Id> 7 </Id><X> 3 </X><Y> 0 </Y><SwitchAddress> 9 </SwitchAddress></Electrode>"
                    "<Electrode><Id>x</Id><X> 4 </X></Electrode></S>"},
        {"path": "/fleet/s1/topo/topography.txt", "site_id": "s1", "size_bytes": 1, "modified_at": ts,
         "content": "0\t100.5\n\n1\tbad\n2\t101\t9\n"},
    ]
    root = tables.add("project_files", files).complete()
    sizes = {r["file_name"]: r["nominal"] for r in rows(cat.protocol_sizes(spark, root))}
    assert sizes == {"a.xml": 3, "bad.xml": None}
    sp = rows(cat.read_spreads(spark, root), ["position"])
    assert [(r["position"], r["electrode_id"], r["x"], r["switch_address"]) for r in sp] == [(1, 7, 3.0, 9), (2, None, 4.0, None)]
    topo = rows(cat.read_topography(spark, root), ["position"])
    assert [(r["x"], r["z"]) for r in topo] == [(0.0, 100.5), (1.0, None), (None, None)]


def _make_db(path, wal=False, rows_=3):
    conn = sqlite3.connect(path)
    if wal:
        conn.execute("PRAGMA journal_mode=WAL")
    conn.execute('CREATE TABLE "Tasks" ("ID", "Name", "SpacingX", "Time")')
    conn.execute('CREATE TABLE "DPV" ("ID", "TaskID", "MeasureID", "DPID", "Channel", "DatatypeID", "DataValue")')
    conn.execute('INSERT INTO "Tasks" VALUES (1, \'ECR_1\', 0.5, \'2021-06-27 10:00:00\')')
    for i in range(rows_):
        conn.execute('INSERT INTO "DPV" VALUES (?, 1, 1, ?, 1, 2, ?)', (i, i, float(i) - 1))
    conn.commit()
    return conn


def test_feather_archive_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    os.makedirs(os.path.join(folder, "s1"))
    frame = pd.DataFrame({"DateTime": [dt.date(2024, 1, 1), dt.date(2024, 1, 2)], "Voltage_min": [12.0, 11.5],
                          "Voltage_max": [13.0, 12.5], "Voltage_mean": [12.5, 12.0], "Voltage_std": [0.1, None]})
    frame.to_feather(os.path.join(folder, "s1", "stats.feather"))
    got = rows(archives.read_feather_archives(spark, folder, "statistics"), ["day"])
    assert [(r["day"], r["voltage_min"], r["voltage_std"]) for r in got] == [(dt.date(2024, 1, 1), 12.0, 0.1),
                                                                              (dt.date(2024, 1, 2), 11.5, None)]


def test_timelapse_data_have_a_value_or_gap_for_every_day(spark):
    from geomonitor.operators.analytics import GEOMETRY, timelapse_lines, timelapse_rows
    from geomonitor.sinks import write_site_texts

    inf = float("inf")
    change = [("s", 10.0, 1, 5.0), ("s", 10.0, 3, 6.5), ("s", 9.0, 2, 4.0), ("s", 9.0, 4, -1.0), ("s", inf, 5, 1.0), ("s", None, 5, 1.0), ("s", 9.0, 6, inf), ("t", 1.0, 9, 2.0)]
    frame = spark.createDataFrame([(site, a, 1.0, 2.0, 3.0, dt.date(2024, 1, day), rho) for site, a, day, rho in change],
                                  "site_id string, a_pos_x double, b_pos_x double, m_pos_x double, n_pos_x double, proj_date date, rho double")
    got = timelapse_rows(frame)
    assert [(r["site_id"], r["a_pos_x"], r["n_values"], r["rho"]) for r in rows(got, ["site_id", "a_pos_x"])] == [
        ("s", 9.0, 1, [None, 4.0, None]), ("s", 10.0, 2, [5.0, None, 6.5]), ("t", 1.0, 1, [2.0])]
    out = tempfile.mkdtemp(prefix="timelapse-")
    assert write_site_texts(timelapse_lines(got), out, "timelapse.txt", GEOMETRY).count() == 2
    with open(f"{out}/s/timelapse.txt") as file:
        assert file.read() == ("a b m n 2024-01-01 2024-01-02 2024-01-03\n9.0 1.0 2.0 3.0 nan 4.0 nan\n10.0 1.0 2.0 3.0 5.0 nan 6.5\n")
