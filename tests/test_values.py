"""Values of operators on small rows worked out by hand. All rows are made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from conftest import data_dir, rows

from geomonitor.operators import acquisitions as acq
from geomonitor.operators import analytics as an
from geomonitor.operators import catalog, health, telemetry
from geomonitor.plans import analytics as an_plans
from geomonitor.plans import catalog as cat
from geomonitor.plans import exports as ex
from geomonitor.sources import listing

P, Q = "s1/projects/220314_01/p.db", "s1/projects/220315_01/q.db"


def at(hour: int, minute: int = 0, day: int = 14) -> dt.datetime:
    return dt.datetime(2022, 3, day, hour, minute)


def text(hour: int, minute: int = 0) -> str:
    return f"{at(hour, minute)}"


def landed(project: str, **values) -> dict:
    return {"project_id": project, "site_id": "s1", **values}


@pytest.fixture
def survey(tables):
    """Two projects whose local ids are the same; some rows repeat in full, some point nowhere."""
    readings = [
        landed(P, row_no=1, reading_id=1, task_id=1, measure_id=1, dp_id=1, channel=1, datatype_id=5, data_value=3.0, data_sdev=0.1),
        landed(P, row_no=1, reading_id=1, task_id=1, measure_id=1, dp_id=1, channel=1, datatype_id=5, data_value=3.0, data_sdev=0.1),
        landed(P, row_no=2, reading_id=2, task_id=1, measure_id=1, dp_id=1, channel=1, datatype_id=2, data_value=40.0),
        landed(P, row_no=3, reading_id=3, task_id=1, measure_id=2, dp_id=2, channel=2, datatype_id=2, data_value=-4.0),
        landed(P, row_no=4, reading_id=4, task_id=1, measure_id=9, dp_id=1, channel=1, datatype_id=5, data_value=5.0),
        landed(P, row_no=5, reading_id=5, task_id=1, measure_id=2, dp_id=None, channel=0, datatype_id=13, data_value=7.5),
        landed(Q, row_no=1, reading_id=1, task_id=1, measure_id=1, dp_id=1, channel=0, datatype_id=5, data_value=8.0)]
    measures = [
        landed(P, row_no=1, measure_id=1, station_id=1, session_id=1, time_text=text(10), pos_quality=3, pos_latitude=60.0, pos_longitude=10.0, ext_power_volt=12.5),
        landed(P, row_no=2, measure_id=2, station_id=1, session_id=1, time_text=text(11), pos_quality=3, pos_latitude=62.0, pos_longitude=float("nan")),
        landed(P, row_no=3, measure_id=3, station_id=2, session_id=1, time_text=text(12), pos_quality=1, pos_latitude=1.0, pos_longitude=1.0),
        landed(Q, row_no=1, measure_id=1, station_id=1, session_id=1, time_text=text(13), pos_quality=3, pos_latitude=70.0, pos_longitude=20.0)]
    dipoles = [landed(p, row_no=k, dp_id=k, task_id=1, a_pos_x=a, b_pos_x=1.0, m_pos_x=2.0, n_pos_x=3.0, a_pos_z=0.5)
               for p, k, a in ((P, 1, 0.0), (P, 2, None), (Q, 1, 9.0))]
    tasks = [landed(P, row_no=1, task_id=1, task_name="2x32gradientXL_1", spacing_x=2.0, array_code=11),
             landed(P, row_no=2, task_id=2, task_name="ECR_1"), landed(Q, row_no=1, task_id=1, task_name="ECR_1")]
    sessions = [landed(p, row_no=1, session_id=1, task_id=1) for p in (P, Q)]
    return tables.add("readings", readings).add("survey_measures", measures).add("dipoles", dipoles) \
        .add("survey_tasks", tasks).add("acq_sessions", sessions)


def test_resistance_readings(spark, survey):
    got = rows(cat.resistance_readings(spark, survey.complete()), ["project_id", "reading_id"])
    assert [(r["project_id"], r["reading_id"], r["value"], r["sdev"], r["a_pos_x"], r["time"], r["latitude"], r["ext_power_volt"]) for r in got] == [
        (P, 1, 3.0, 0.1, 0.0, at(10), 60.0, 12.5), (Q, 1, 8.0, None, 9.0, at(13), 70.0, None)]


def test_task_readings(spark, survey):
    root = survey.complete()
    got = rows(cat.task_readings(spark, root, task_ids=[(P, 1)]), ["reading_id"])
    assert [(r["reading_id"], r["datatype_id"], r["data_value"], r["session_id"], r["a_pos_x"], r["a_pos_z"], r["time"]) for r in got] == [
        (1, 5, 3.0, 1, 0.0, 0.5, at(10)), (2, 2, 40.0, 1, 0.0, 0.5, at(10)), (3, 2, -4.0, 1, None, 0.5, at(11))]
    assert cat.task_readings(spark, root).count() == 4


def test_station_coords(spark, survey):
    got = rows(cat.station_coords(spark, survey.complete()), ["project_id"])
    assert [tuple(r.values()) for r in got] == [(P, 1, 1, "2x32gradientXL_1", 61.0, 10.0, 2), (Q, 1, 1, "ECR_1", 70.0, 20.0, 1)]


def test_measurement_qc(spark, survey):
    survey.add("project_files", [{"path": "/fleet/s1/protocols/GRD2x32_std.xml", "site_id": "s1", "size_bytes": 9,
                                  "modified_at": at(0).replace(tzinfo=dt.timezone.utc), "content": "<p><Rx/><Rx/><Rx/><Rx/></p>"}])
    got = rows(an_plans.measurement_qc(spark, survey.complete()), ["project_id", "task_id"])
    assert [tuple(r.values()) for r in got] == [
        (P, 1, at(10), at(11), 5, 2, 1, 4, 50.0, False), (P, 2, None, None, 0, 0, 0, 0, None, False), (Q, 1, at(13), at(13), 1, 0, 0, 0, None, True)]


def test_missing_positions_keep_their_place_in_exports(spark, survey):
    readings = [landed(P, row_no=k, reading_id=k, task_id=1, measure_id=1, dp_id=k, channel=1, datatype_id=2, data_value=v) for k, v in ((1, 40.0), (2, 5.0))]
    root = survey.add("readings", readings).complete()
    (ohm,) = rows(ex.export_ohm_files(spark, root))
    assert [[float(x) for x in line.split()] for line in ohm["document"].split("\n")[-1:]] == [[0.0, 1.0, 2.0, 3.0, 40.0]]
    a, *others = map(float, ohm["document"].split("\n")[-2].split())
    assert math.isnan(a) and others == [1.0, 2.0, 3.0, 5.0]
    dat = next(r for r in rows(ex.export_inversion_dat(spark, root)) if r["task_id"] == 1 and r["project_id"] == P)
    line = [float(x) for x in dat["document"].split("\n")[9].split()]
    assert len(line) == 10 and math.isnan(line[1]) and line[3] == 2.0 and line[-1] == 5.0


def test_resolve_electrodes(spark, tables):
    spread = "<S>" + "".join(f"<Electrode><Id> {i} </Id><X> {x} </X><Y> {y} </Y><SwitchAddress> {s} </SwitchAddress></Electrode>"
                             for i, x, y, s in ((7, 2, 0, 5), (8, 2, 1, 6), (9, 2, 1, 6))) + "</S>"
    tables.add("project_files", [{"path": "/fleet/s1/spreads/a.xml", "site_id": "s1", "size_bytes": 9,
                                  "modified_at": at(0).replace(tzinfo=dt.timezone.utc), "content": spread}])
    tables.add("task_settings", [landed(P, row_no=k, task_id=1, setting="SpreadFile", value=v) for k, v in ((1, r"C:\old.xml"), (2, r"C:\x\a.xml"))])
    probes = [(2.5, 1.0, 1, 5), (2.5, None, 1, 5), (None, None, 1, 6), (None, None, 2, 6), (3.5, 1.0, 1, 6)]
    tables.add("electrode_tests", [landed(P, row_no=k, test_id=k, task_id=1, pos_x=x, pos_y=y, switch_number=n, switch_address=s)
                                   for k, (x, y, n, s) in enumerate(probes)])
    got = rows(cat.resolve_electrodes(spark, tables.complete()), ["test_id"])
    assert [(r["electrode_id"], r["spread_file"]) for r in got] == [(8, "a.xml"), (7, "a.xml"), (8, "a.xml"), (None, "a.xml"), (None, "a.xml")]


def catalog_rows(spark, *tasks):
    columns = "task_id bigint, started timestamp, completed timestamp, quit timestamp, last_log_event timestamp"
    return spark.createDataFrame([("s1", P, *t) for t in tasks], f"site_id string, project_id string, {columns}")


def test_task_timeline(spark):
    tasks = catalog_rows(spark, (1, at(8), at(9), at(10), at(11)), (2, at(9, 30), None, at(9), at(11)), (3, None, at(9), None, None), (4, at(12), None, None, at(13)))
    assert [(r["task_id"], r["start_ts"], r["end_ts"], r["idle_sec"]) for r in rows(health.task_timeline(tasks), ["task_id"])] == [
        (1, at(8), at(9), 1800), (2, at(9, 30), at(9), 10800), (4, at(12), at(13), None)]


def voltages(spark, *samples):
    return spark.createDataFrame([("s1", *s, False) for s in samples], "site_id string, ts timestamp, voltage double, power_on int, start_signal boolean")


def test_task_voltage_context(spark):
    series = voltages(spark, (at(8), 12.0, 0), (at(8, 30), None, None), (at(9), 13.0, 0), (at(9, 1), 1.0, 0))
    timeline = spark.createDataFrame([("s1", P, 1, at(8), at(9)), ("s1", P, 2, at(9), at(8)), ("s2", Q, 1, at(8), at(9))],
                                     "site_id string, project_id string, task_id bigint, start_ts timestamp, end_ts timestamp")
    got = rows(health.task_voltage_context(timeline, series), ["project_id", "task_id"])
    assert [tuple(r.values()) for r in got] == [("s1", P, 1, 3, 12.0, 12.5, 2 / 3), ("s1", P, 2, 0, None, None, None), ("s2", Q, 1, 0, None, None, None)]


def test_health_timeline(spark):
    series = voltages(spark, (at(8, day=1), 11.0, 0), (at(8), 12.0, 0), (at(9), None, None)) \
        .unionByName(spark.createDataFrame([("s1", at(10), 13.0, None, True)], "site_id string, ts timestamp, voltage double, power_on int, start_signal boolean"))
    timeline = spark.createDataFrame([("s1", at(7), at(8)), ("s1", at(7, day=1), at(8))], "site_id string, start_ts timestamp, end_ts timestamp")
    got = rows(telemetry.health_timeline(series, timeline, "1d"), ["series", "start_ts"])
    assert [tuple(r.values())[1:] for r in got] == [
        ("measuring", at(7), at(8), 0.0), ("power_on", at(8), at(8), 0.0), ("start_signal", at(10), at(10), 0.0),
        ("voltage", at(8), at(8), 12.0), ("voltage", at(9), at(9), None), ("voltage", at(10), at(10), 13.0)]


def test_temperature_series(spark, survey):
    survey.add("instrument_events", [landed(P, row_no=1, time_text=text(9), temp=" 3.5 ", ext_power_volt="n/a"),
                                     landed(P, row_no=1, time_text=text(9), temp=" 3.5 ", ext_power_volt="n/a"),
                                     {"project_id": "s1/projects/none/x.db", "site_id": "s1", "row_no": 1, "temp": "9"}])
    f = cat.fleet(spark, survey.complete())
    got = rows(health.temperature_series(f.raw("survey_tasks"), f.raw("instrument_events"), f.raw("readings"), f.raw("survey_measures")), ["source"])
    assert [tuple(r.values()) for r in got] == [("s1", P, "log", 1, at(9), 3.5, None), ("s1", P, "reading", 5, at(11), 7.5, None)]


def test_first_acquisition_per_day(spark):
    day = dt.date(2022, 3, 14)
    tasks = spark.createDataFrame([("s1", "b", 1, "b", day), ("s1", "a", 3, "a", day), ("s1", "a", 2, "a", day), ("s2", "c", 1, "c", day), ("s1", "c", 1, "c", dt.date(2022, 3, 15))],
                                  "site_id string, project_id string, task_id bigint, proj_name string, proj_date date") \
        .selectExpr("*", "100D completed_pct", "'gradient' configuration", "1L n_dipoles", "1L nominal")
    got = rows(acq.first_acquisition_per_day(tasks), ["site_id", "proj_date"])
    assert [(r["site_id"], r["project_id"], r["task_id"]) for r in got] == [("s1", "a", 2), ("s1", "c", 1), ("s2", "c", 1)]


def test_task_parameters(spark, survey):
    survey.add("project_files", [{"path": f"/fleet/{P}", "site_id": "s1", "size_bytes": 9, "modified_at": at(0).replace(tzinfo=dt.timezone.utc)}])
    survey.add("instrument_events", [landed(P, row_no=1, task_id=1, time_text=text(9), what="Measuring Started")])
    got = {r["parameter"]: r["value"] for r in rows(cat.task_parameters(spark, survey.complete())) if r["task_id"] == 1}
    assert len(got) == len(catalog.CATALOG_COLUMNS) - 2
    assert [got[k] for k in ("proj_date", "n_dipoles", "completed_pct", "started", "completed", "configuration")] == [
        "2022-03-14", "2", "0.0", "2022-03-14 09:00:00", None, "gradient"]


def test_project_sql(spark, survey):
    root = survey.complete()
    got = rows(cat.project_sql(spark, root, "SELECT count(*) n, max(data_value) high FROM readings WHERE datatype_id = :code", {"code": 5}))
    assert got == [{"n": 3, "high": 8.0}]
    default = rows(cat.project_sql(spark, root), ["datatype_id"])
    assert [(r["datatype_id"], r["n_readings"], r["mean_value"]) for r in default] == [(2, 2, 18.0), (5, 2, 4.0)]


def test_project_rejects(spark, survey):
    paths = {P: 9, "s1/projects/test_01/a.db": 9, "s1/projects/219931_01/a.db": 9, "s1/projects/210101_01/a.db": 9, "s1/projects/220316_01/a.db": 0, "s1/projects/220317_01/a.db": 9}
    survey.add("project_files", [{"path": f"/fleet/{p}", "site_id": "s1", "size_bytes": n, "modified_at": at(0).replace(tzinfo=dt.timezone.utc)} for p, n in paths.items()])
    got = {r["path"].split("/")[4]: r["reason"] for r in rows(cat.rejected_projects(spark, survey.complete()))}
    assert got == {"test_01": "bad_name", "219931_01": "bad_date", "210101_01": "too_old", "220316_01": "empty_file", "220317_01": "no_tasks"}


def test_images_in_subfolders_do_not_count(spark):
    files = spark.createDataFrame([("/fleet/s1/images/a.png", "s1"), ("/fleet/s1/images/old/b.png", "s1"), ("/fleet/s2/images/c.png", "s1")], "path string, site_id string")
    assert [r["image"] for r in rows(listing.image_files(files))] == ["a.png"]


def test_settings_drift(spark):
    tasks = spark.createDataFrame([("s1", P, k, name, at(hour)) for k, name, hour in ((1, "a", 8), (2, "a", 9), (3, "a", 10), (4, "b", 11))],
                                  "site_id string, project_id string, task_id bigint, task_name string, time_created timestamp")
    maps = spark.createDataFrame([(P, 1, {"x": "1", "y": None}), (P, 2, {"x": "2", "z": None}), (P, 3, {"x": "2", "z": None})],
                                 "project_id string, task_id bigint, settings map<string,string>")
    got = rows(an.settings_drift(tasks, maps), ["task_id"])
    assert [(r["task_id"], r["prev_task_id"], r["changed"], r["n_changed"]) for r in got] == [(2, 1, ["x", "y", "z"], 3), (3, 2, [], 0)]


def test_electrode_failure_runs(spark, tables):
    status = [1, 2, 0, 1, None, 2]
    tests = [landed(P, row_no=k, test_id=k, switch_number=1, switch_address=4, time_text=text(8 + k), test_status=s) for k, s in enumerate(status)]
    root = tables.add("electrode_tests", tests + tests[:1]).complete()
    got = rows(an_plans.electrode_failure_runs(spark, root), ["first_test_id"])
    assert [(r["first_test_id"], r["first_time"], r["last_time"], r["n_tests"]) for r in got] == [(0, at(8), at(9), 2), (3, at(11), at(11), 1), (5, at(13), at(13), 1)]


def test_site_daily_health(spark):
    day = dt.date(2022, 3, 14)
    stats = spark.createDataFrame([("s1", day, 11.0, 13.0)], "site_id string, day date, voltage_min double, voltage_max double")
    tasks = spark.createDataFrame([("s1", day, at(8), "gradient", 100.0), ("s1", day, at(9, day=15), "gradient", 1.0)],
                                  "site_id string, proj_date date, started timestamp, configuration string, completed_pct double")
    temperatures = spark.createDataFrame([("s1", "log", at(8), 4.0), ("s1", "log", at(9), 6.0), ("s1", "reading", at(9), 90.0)], "site_id string, source string, time timestamp, temp double")
    got = rows(health.site_daily_health(stats, tasks, temperatures), ["day"])
    assert [tuple(r.values()) for r in got] == [("s1", day, 11.0, 13.0, 1, 1, 5.0), ("s1", dt.date(2022, 3, 15), None, None, 1, 0, None)]


def test_resistivity_change_and_temperature_fit(spark):
    days = [dt.date(2022, 3, k) for k in range(1, 6)]
    rho = [math.exp(2 - 0.1 * t) for t in (0, 5, 10)] + [7.0, -1.0]
    change = spark.createDataFrame([("s1", None, 1.0, 2.0, 3.0, d, r) for d, r in zip(days, rho)] + [("s1", 9.0, 1.0, 2.0, 3.0, d, 5.0) for d in days[:3]]
                                   + [("s1", 8.0, 1.0, 2.0, 3.0, d, 5.0) for d in days[:2]],
                                   "site_id string, a_pos_x double, b_pos_x double, m_pos_x double, n_pos_x double, proj_date date, rho double")
    daily = spark.createDataFrame([("s1", d, t) for d, t in zip(days, (0.0, 5.0, 10.0, None, 3.0))], "site_id string, day date, mean_log_temp double")
    null, constant = rows(an.resistivity_temperature_fit(change, daily), ["a_pos_x"])[::-1]
    assert (null["a_pos_x"], null["n_days"], constant["n_days"], constant["r2"]) == (None, 3, 3, None)
    assert (null["slope"], null["intercept"], null["r2"], constant["slope"]) == pytest.approx((-0.1, 2.0, 1.0, 0.0))


def test_resistivity_change_vs_baseline(spark, survey):
    """Negative readings do not count; a day is the mean of its readings."""
    values = [(P, 1, 1, 40.0), (P, 2, 1, 60.0), (P, 3, 2, -4.0), (Q, 1, 1, 25.0)]
    survey.add("readings", [landed(p, row_no=k, reading_id=k, task_id=1, measure_id=1, dp_id=d, channel=1, datatype_id=2, data_value=v) for p, k, d, v in values])
    survey.add("dipoles", [landed(p, row_no=k, dp_id=k, task_id=1, a_pos_x=None, b_pos_x=float(k), m_pos_x=2.0, n_pos_x=3.0) for p, k in ((P, 1), (P, 2), (Q, 1))])
    f = cat.fleet(spark, survey.complete())
    days = [dt.date(2022, 3, 14), dt.date(2022, 3, 15)]
    first = spark.createDataFrame([("s1", P, 1, days[0]), ("s1", Q, 1, days[1])], "site_id string, project_id string, task_id bigint, proj_date date")
    got = rows(an.resistivity_change_vs_baseline(first, f.raw("readings"), f.raw("dipoles")), ["proj_date"])
    assert [(r["b_pos_x"], r["proj_date"], r["rho"], r["baseline_date"], r["ratio"]) for r in got] == [(1.0, days[0], 50.0, days[0], 1.0), (1.0, days[1], 25.0, days[0], 0.5)]


def test_contact_status_model_learns_the_verdict(spark):
    (got,) = rows(an_plans.contact_status_accuracy(spark, f"{data_dir()}/sf0.01"))
    assert max(v for v in got.values() if isinstance(v, float)) >= 0.95


def test_faulty_electrodes_equal_a_plain_search(spark):
    rng = random.Random(4)
    days = {f"p{k}": (f"s{k % 2}", dt.date(2024, 1 + k // 4, 3 + k)) for k in range(8)}
    dipoles = [(p, d, *(rng.choice([None, float("nan"), 0.0, -0.0, *map(float, range(1, 9))]) for _ in range(4))) for p in days for d in range(12)]
    dipoles += [("p0", 1, 1.0, 2.0, 3.0, 20.0)]  # a second row for the same dipole
    readings = [(p, row, 2, rng.choice([1, 12, 13]), rng.randrange(13), rng.choice([None, float("nan"), -1.0, 0.0, 1.0, 2.0])) for p in [*days, "other"] for row in range(80)]
    want = []
    for site, month in {(s, d.replace(day=1)) for s, d in days.values()}:
        own = {p for p, (s, d) in days.items() if (s, d.replace(day=1)) == (site, month)}
        left = [({x + 0.0 for q, e, *xs in dipoles if (q, e) == (p, d) for x in xs if x is not None and x == x}, v)
                for p, _, _, channel, d, v in readings if p in own and channel <= 12 and v is not None and v == v]
        for place in range(1, 99):
            bad = Counter(x for used, v in left if v < 0 for x in used)
            if not bad:
                break
            worst = min(bad, key=lambda x: (-bad[x], x))
            want.append((site, month, place, worst, bad[worst], sum(worst in used for used, _ in left)))
            left = [(used, v) for used, v in left if worst not in used]
    got = an.faulty_electrodes(
        spark.createDataFrame([(p, s, d) for p, (s, d) in days.items()], "project_id string, site_id string, proj_date date"),
        spark.createDataFrame(readings + readings[:50], "project_id string, row_no bigint, datatype_id int, channel int, dp_id bigint, data_value double"),
        spark.createDataFrame(dipoles, "project_id string, dp_id bigint, a_pos_x double, b_pos_x double, m_pos_x double, n_pos_x double"))
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
