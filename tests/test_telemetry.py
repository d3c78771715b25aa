import datetime as dt

from conftest import rows

from geomonitor.plans import telemetry as tel

F1 = "/fleet/s1/logs/supply_voltage_202403.dat"
F2 = "/fleet/s1/logs/supply_voltage_202404.dat"


def lines(file, texts, start=0):
    return [{"file": file, "line_no": start + i, "site_id": "s1", "line": t} for i, t in enumerate(texts)]


def test_equal_times_get_millisecond_offsets(spark, tables):
    ll = lines(F1, ["2024-03-30 12:00:00(+0000); 12.0; V; 0; a", "2024-03-30 14:00:00(+02:00); 12.1; V; 0; b",
                    "2024-03-30 12:00:00(+0000); 12.2; V; 0; c", "garbage", "2024-03-30 12:00:00(+0000); 1; V"])
    ll.append(dict(ll[0]))
    root = tables.add("logger_lines", ll).complete()
    got = rows(tel.build_voltage_series(spark, root), ["line_no"])
    assert [r["line_no"] for r in got] == [0, 1, 2]
    base = dt.datetime(2024, 3, 30, 12)
    assert [r["ts"] for r in got] == [base + dt.timedelta(milliseconds=2), base + dt.timedelta(milliseconds=1), base]
    assert got[0]["comment"] == " a"


def test_sentinel_power_flag_and_start(spark, tables):
    ll = lines(F1, ["2024-03-30 10:00:00(+0000); -90.0; V; 0; start_ls_measure",
                    "2024-03-30 10:01:00(+0000); -90.1; V; -1;", "2024-03-30 10:02:00(+0000); 12; V; 1;start_ls_measure"])
    root = tables.add("logger_lines", ll).complete()
    got = rows(tel.build_voltage_series(spark, root), ["line_no"])
    assert [r["voltage"] for r in got] == [-90.0, None, 12.0]
    assert [r["power_on"] for r in got] == [0, None, None]
    assert [r["start_signal"] for r in got] == [True, False, False]
    assert got[1]["comment"] is None


def test_daily_stats(spark, tables):
    ll = lines(F1, [f"2024-03-30 1{i}:00:00(+0000); {v}; V; 0;" for i, v in enumerate([12, 13, 14, -99.9])])
    ll += lines(F2, ["2024-03-31 23:30:00(-01:00); -99.9; V; 0;"])
    root = tables.add("logger_lines", ll).complete()
    got = {r["day"]: r for r in rows(tel.build_daily_battery_stats(spark, root))}
    a = got[dt.date(2024, 3, 30)]
    assert (a["voltage_min"], a["voltage_max"], a["voltage_mean"], a["voltage_std"]) == (12, 14, 13, 1)
    assert (a["n_samples"], a["n_valid"]) == (4, 3)
    b = got[dt.date(2024, 4, 1)]
    assert b["voltage_min"] is None and b["n_samples"] == 1


def test_power_runs_skip_rejected_lines(spark, tables):
    relays = ["0", "0", "-1", "0", "1"]
    texts = [f"2024-03-30 10:0{i}:00(+0000); 12; V; {r};" for i, r in enumerate(relays)]
    texts.insert(1, "broken line")
    root = tables.add("logger_lines", lines(F1, texts)).complete()
    got = rows(tel.power_intervals(spark, root), ["first_line_no"])
    assert [(r["first_line_no"], r["last_line_no"], r["n_samples"]) for r in got] == [(0, 2, 2), (4, 4, 1)]


def test_low_voltage_and_gaps(spark, tables):
    texts = ["2024-03-30 10:00:00(+0000); 11.5; V; 0;", "2024-03-30 10:15:00(+0000); 11.7; V; 0;",
             "2024-03-30 13:00:00(+0000); 11.8; V; 0;", "2024-03-30 12:00:00(+0000); 11.0; V; 0;"]
    root = tables.add("logger_lines", lines(F1, texts)).complete()
    eps = rows(tel.low_voltage_episodes(spark, root), ["first_line_no"])
    assert [(r["first_line_no"], r["last_line_no"], r["min_voltage"]) for r in eps] == [(0, 1, 11.5), (3, 3, 11.0)]
    gaps = rows(tel.voltage_data_gaps(spark, root))
    assert [(r["after_line_no"], r["gap_sec"]) for r in gaps] == [(2, 9900)]


def test_trailing_window_spans(spark, tables):
    from geomonitor.operators.telemetry import span_start
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(dt.datetime(2024, 3, 31),)], "e timestamp")
    got = df.select(*[span_start(F.col("e"), s).alias(s) for s in ("2W", "1m", "junk", "3d")]).collect()[0]
    assert got["2W"] == dt.datetime(2024, 3, 17) and got["1m"] == dt.datetime(2024, 2, 29)
    assert got["junk"] == dt.datetime(2024, 2, 29) and got["3d"] == dt.datetime(2024, 3, 28)


def test_instrument_log_parsing(spark, tables):
    f = "/fleet/s1/logs/ls_202403.log"
    texts = ["2024-03-30 08:00:00(GMT) GO SCRIPT STARTED", "untimed", "2024-03-30 09:00:0", "\x002024-03-3x 09:00:00(GMT) x",
             "2024-03-30 09:00:00(UTC) Relay # on // off"]
    root = tables.add("logger_lines", lines(f, texts)).complete()
    got = rows(tel.parse_instrument_log(spark, root), ["line_no"])
    assert [r["line_no"] for r in got] == [0, 3, 4]
    assert got[0]["log_text"] == " GO SCRIPT STARTED" and got[0]["tz"] == "(GMT)"
    assert got[1]["log_time"] is None
    stripped = {r["line_no"]: r["text"] for r in rows(tel.strip_comments(spark, root))}
    assert stripped[4] == "2024-03-30 09:00:00(UTC) Relay" and stripped[1] == "untimed"


def test_charge_cycles(spark, tables):
    # Per hour from 20:00: voltage and relay state; 0 means that the instrument is on, -99 that no voltage is known.
    hours = [(12.0, 1), (12.5, 1), (-99.0, 1), (12.6, 1), (12.4, 0), (12.3, 1), (12.4, 1), (12.4, 1), (12.0, 0), (12.9, 1)]
    start = dt.datetime(2024, 3, 30, 20)
    texts = [f"{start + dt.timedelta(hours=h)}(+0000); {v}; V; {relay};" for h, (v, relay) in enumerate(hours)]
    root = tables.add("logger_lines", lines(F1, texts)).complete()
    assert [tuple(r.values()) for r in rows(tel.voltage_charge_cycles(spark, root), ["day"])] == [
        ("s1", dt.date(2024, 3, 30), 1, 2, 0), ("s1", dt.date(2024, 3, 31), 1, 2, 2)]
