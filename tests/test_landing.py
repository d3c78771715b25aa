"""Landing of logger deliveries and folder listings, and archives written for other tools."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pandas as pd
from conftest import data_dir, rows

from geomonitor.plans import exports, landing, telemetry
from geomonitor.plans import catalog as cat
from geomonitor.sources.archives import read_feather_archives
from geomonitor.sources.deliveries import CHUNK_BYTES, delivered_lines, rejected_deliveries, text_lines

UTC = dt.timezone.utc
DAT = "/fleet/s1/logs/supply_voltage_202401.dat"
ZIP = "/fleet/s1/logs/ls_202401.zip"


def lines_of(content: bytes) -> list[str]:
    return list(text_lines(lambda: io.BytesIO(content)))


def test_line_ends_and_character_sets():
    assert lines_of(b"a\r\nb\rc\n\nd") == ["a", "b", "c", "", "d"]
    assert lines_of(b"a\r\0\nb\0\n") == ["a", "b"]
    assert lines_of(b"") == lines_of(b"\0") == [] and lines_of(b"\r") == [""]
    assert lines_of("5 °C\x85x".encode()) == ["5 °C\x85x"] and lines_of(b"5 \xb0C") == ["5 °C"]
    # A line end and a letter of several bytes that fall on the border of two chunks.
    long = b"x" * (CHUNK_BYTES - 1)
    assert lines_of(long + b"\r\ny") == [long.decode(), "y"] and lines_of(long + "é".encode()) == [long.decode() + "é"]


def archive(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, content in members.items():
            z.writestr(name, content)
    return out.getvalue()


def test_latest_readable_delivery_counts(spark):
    """Deliveries made up for the test; two of them are damaged on purpose."""
    whole = archive({"ls_202401.log": b"one\r\ntwo", "old/ls_202401.log": b"older", "b.log": b""})
    damaged = bytearray(archive({"ls_202401.log": b"three" * 50}))
    damaged[45] ^= 255
    sent = [(1, DAT, 5, b"a\nb\n"), (2, DAT, 3, b"later id, earlier"), (3, DAT, 9, None), (4, DAT, 5, b"a\nb\nc"),
            (5, ZIP, 1, whole), (6, ZIP, 2, whole[:-30]), (7, ZIP, 3, bytes(damaged))]
    deliveries = spark.createDataFrame([(i, p, "s1", dt.datetime(2024, 1, day, tzinfo=UTC), bytearray(c) if c is not None else None) for i, p, day, c in sent],
                                       "delivery_id bigint, path string, site_id string, arrived_at timestamp, content binary")
    rejected = rejected_deliveries(deliveries)
    assert {r["delivery_id"]: r["reason"].split(":")[0] for r in rows(rejected)} == {3: "no content", 6: "unreadable archive", 7: "unreadable archive"}
    got = [tuple(r.values()) for r in rows(delivered_lines(deliveries, rejected), ["file", "line_no"])]
    assert got == [(f"{ZIP}/ls_202401.log", 0, "s1", "one"), (f"{ZIP}/ls_202401.log", 1, "s1", "two"),
                   (DAT, 0, "s1", "a"), (DAT, 1, "s1", "b"), (DAT, 2, "s1", "c")]


def test_rejects_are_stored_beside_the_lines(spark):
    landed = landing.land_logger_files(spark, os.path.join(data_dir(), "odd"), "lines_of_odd_files")
    assert landed.columns == ["file", "line_no", "site_id", "line"] and landed.count() > 1000
    assert landed.groupBy("file", "line_no").count().where("count > 1").isEmpty()
    assert "reason" in spark.table("lines_of_odd_files_rejects").columns


def test_every_file_at_any_depth_is_listed(spark):
    fleet = tempfile.mkdtemp(prefix="fleet-")
    files = {"/s1/projects/a/.hidden.db": b"", "/s1/_logs/x/y/z.txt": " ä\r\n".encode(), "/s2/a b%20#.XML": b"x", "/s2/c.xml": b"\xb0", "/top.txt": b"t"}
    for path, content in files.items():
        os.makedirs(os.path.dirname(fleet + path), exist_ok=True)
        with open(fleet + path, "wb") as file:
            file.write(content)
        os.utime(fleet + path, (1_700_000_000.9, 1_700_000_000.9))
    os.makedirs(fleet + "/s3/empty")
    got = {r["path"]: r for r in rows(landing.land_file_listing(spark, fleet))}
    assert {p: (r["site_id"], r["size_bytes"], r["content"]) for p, r in got.items()} == {
        "/fleet/s1/projects/a/.hidden.db": ("s1", 0, None), "/fleet/s1/_logs/x/y/z.txt": ("s1", 5, " ä\r\n"),
        "/fleet/s2/a b%20#.XML": ("s2", 1, None), "/fleet/s2/c.xml": ("s2", 1, "°"), "/fleet/top.txt": (None, 1, "t")}
    assert {r["modified_at"].replace(tzinfo=None) for r in got.values()} == {dt.datetime.fromtimestamp(1_700_000_000)}


def test_feather_archives_are_read_back(spark):
    root, out = os.path.join(data_dir(), "sf0.001"), tempfile.mkdtemp(prefix="feather-")
    files = rows(exports.export_feather_archives(spark, root, out))
    per_site = lambda df: {r["site_id"]: r["count"] for r in df.groupBy("site_id").count().collect()}
    built = {"task_info": cat.build_task_catalog(spark, root), "temperature": telemetry.build_temperature_series(spark, root),
             "supply_voltage": telemetry.build_voltage_series(spark, root), "battery_stats": telemetry.build_daily_battery_stats(spark, root)}
    assert {(f["site_id"], f["archive"]): f["n_rows"] for f in files} == {(s, a): n for a, df in built.items() for s, n in per_site(df).items()}
    site = next(f["site_id"] for f in files if f["archive"] == "temperature")
    temperature = pd.read_feather(f"{out}/{site}/temperature.feather")
    assert list(temperature.columns) == ["Time", "Temp", "ExtPowerVolt"] and temperature["Time"].dropna().is_monotonic_increasing
    tasks = next(f["site_id"] for f in files if f["archive"] == "task_info")
    info = pd.read_feather(f"{out}/{tasks}/task_info.feather")
    assert info["proj_date"].min().date() and len(info.columns) == 29
    columns = ["proj_name", "task_id", "started", "first_log_event", "completed_pct", "on_time_sec"]
    stored = read_feather_archives(spark, out, "catalog", "task_info.feather").select(*columns)
    assert stored.exceptAll(built["task_info"].select(*columns)).isEmpty() and stored.count() == built["task_info"].count()
