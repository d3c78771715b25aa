import datetime as dt

from conftest import rows
from pyspark.sql import functions as F

from geomonitor.operators import instants
from geomonitor.sources import logs

LOG = "/fleet/s1/logs/ls_202403.log"


def parsed_of(spark, texts):
    ll = spark.createDataFrame([(LOG, i, "s1", t) for i, t in enumerate(texts)],
                               "file string, line_no long, site_id string, line string")
    return ll, logs.parse_instrument_log(ll)


def probes_of(spark, *ts):
    return spark.createDataFrame([("s1", t) for t in ts], "site_id string, probe_ts timestamp")


def test_next_line_and_boot_anchor(spark):
    _, parsed = parsed_of(spark, ["2024-03-30 08:00:00(GMT) GO SCRIPT STARTED", "2024-03-30 09:00:00(GMT) x",
                                  "2024-03-30 10:00:00(GMT) GO SCRIPT STARTED"])
    nxt = instants.next_log_line(probes_of(spark, dt.datetime(2024, 3, 30, 9)), parsed)
    (a,) = rows(instants.boot_anchor(nxt, parsed))
    assert (a["next_line_no"], a["anchor_line_no"]) == (2, 2)


def test_next_line_follows_file_order_against_brute_force(spark):
    times = ["10:00:00", "09:00:00", "11:00:00", "09:30:00", "09:30:00", "12:00:00", "08:00:00"]
    texts = [f"2024-03-30 {t}(GMT) line" for t in times]
    _, parsed = parsed_of(spark, texts)
    probes = [dt.datetime(2024, 3, 30, h, m) for h, m in [(9, 0), (9, 30), (10, 0), (11, 59), (12, 0), (7, 0)]]
    got = {r["probe_ts"]: r["next_line_no"] for r in rows(instants.next_log_line(probes_of(spark, *probes), parsed))}
    parsed_times = [dt.datetime.strptime("2024-03-30 " + t, "%Y-%m-%d %H:%M:%S") for t in times]
    for p in probes:
        expected = min((i for i, t in enumerate(parsed_times) if t > p), default=None)
        assert got[p] == expected


def test_log_context_block(spark):
    texts = ["untimed"] * 5 + [f"2024-03-30 {i // 60:02d}:{i % 60:02d}:00(GMT) x" for i in range(91)] + ["u"] * 4
    ll, parsed = parsed_of(spark, texts)
    anchors = spark.createDataFrame([("s1", dt.datetime(2024, 3, 30, 12), LOG, 30, 20)],
                                    "site_id string, probe_ts timestamp, file string, next_line_no long, anchor_line_no long")
    (c,) = rows(instants.log_context(anchors, parsed, ll.select("file", "line_no", "line")))
    assert (c["lo"], c["hi"], c["n_lines"], c["focus_offset"]) == (0, 99, 99, 20)
    assert c["text"].count("\n") == 99 and c["text"].startswith("untimed\n")


def test_task_at_matches_naive_join(spark):
    cat = spark.createDataFrame([
        ("s1", "p1", 1, dt.date(2024, 3, 1), dt.datetime(2024, 3, 30, 8), dt.datetime(2024, 3, 30, 11)),
        ("s1", "p0", 2, dt.date(2024, 3, 1), dt.datetime(2024, 3, 30, 9), dt.datetime(2024, 3, 31, 2)),
        ("s1", "p2", 3, dt.date(2024, 2, 1), dt.datetime(2024, 3, 30, 12), dt.datetime(2024, 3, 30, 10)),
        ("s2", "p3", 4, dt.date(2024, 2, 1), dt.datetime(2024, 3, 30, 8), dt.datetime(2024, 3, 30, 20)),
    ], "site_id string, project_id string, task_id long, proj_date date, first_log_event timestamp, "
       "last_log_event timestamp")
    probes = probes_of(spark, dt.datetime(2024, 3, 30, 10), dt.datetime(2024, 3, 30, 23), dt.datetime(2024, 3, 30, 7))
    got = {r["probe_ts"]: r for r in rows(instants.task_at(probes, cat))}
    assert (got[dt.datetime(2024, 3, 30, 10)]["project_id"], got[dt.datetime(2024, 3, 30, 10)]["n_matching"]) == ("p0", 2)
    assert got[dt.datetime(2024, 3, 30, 23)]["task_id"] == 2
    assert got[dt.datetime(2024, 3, 30, 7)]["n_matching"] == 0 and got[dt.datetime(2024, 3, 30, 7)]["task_id"] is None


def test_boot_sessions(spark):
    ll, parsed = parsed_of(spark, ["pre", "2024-03-30 08:00:00(GMT) GO SCRIPT STARTED", "Traceback (most recent", "x",
                                   "2024-03-30 09:00:00(GMT) GO SCRIPT STARTED", "2024-03-30 09:30:00(GMT) ok"])
    got = rows(instants.boot_sessions(ll.withColumn("line", F.col("line")), parsed), ["boot_line_no"])
    assert [(r["boot_line_no"], r["last_line_no"], r["n_lines"], r["n_traceback"]) for r in got] == [(1, 3, 3, 1),
                                                                                                    (4, 5, 2, 0)]
    assert got[1]["last_time"] == dt.datetime(2024, 3, 30, 9, 30)
