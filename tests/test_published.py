"""Jobs that store their result: what they return, what they leave in storage, reruns."""

import glob
import os
import tempfile
import uuid

import pandas as pd
import pytest
from conftest import data_dir, rows

from geomonitor.plans import acquisitions, catalog, exports, telemetry
from geomonitor.sinks import publish_table
from geomonitor.sources import archives


@pytest.mark.parametrize("job, build", [
    (catalog.write_task_catalog, catalog.build_task_catalog),
    (telemetry.write_voltage_series, telemetry.build_voltage_series),
    (telemetry.write_daily_battery_stats, telemetry.build_daily_battery_stats),
    (telemetry.write_temperature_series, telemetry.build_temperature_series),
    (telemetry.write_instant_explainer, telemetry.instant_explainer),
    (acquisitions.write_acquisition_day_report, acquisitions.acquisition_day_report),
])
def test_stored_result_equals_the_built_one(spark, job, build):
    root, table = os.path.join(data_dir(), "sf0.001"), f"published_{uuid.uuid4().hex}"
    built = build(spark, root)
    want = sorted(map(str, built.collect()))
    for _ in range(2):  # the second run replaces the first
        stored = job(spark, root, table)
        assert stored.dtypes == built.dtypes and sorted(map(str, stored.collect())) == want
        assert spark.table(table).count() == len(want)


def test_readers_keep_the_rows_they_opened(spark):
    table = f"published_{uuid.uuid4().hex}"
    publish_table(spark.range(3).selectExpr("id", "'007' site_id"), table, ["site_id"])
    opened = spark.table(table)
    publish_table(spark.range(5).selectExpr("id", "'008' site_id"), table, ["site_id"])
    assert [r["site_id"] for r in opened.collect()] == ["007"] * 3 and spark.table(table).count() == 5


def test_exported_files_hold_the_documents(spark):
    out = tempfile.mkdtemp(prefix="exported-")
    docs = rows(exports.export_inversion_dat(spark, os.path.join(data_dir(), "sf0.001"), out))
    written = {os.path.basename(p): open(p, encoding="utf-8", newline="").read() for p in glob.glob(f"{out}/*/*.dat")}
    assert docs and all(written[d["file_name"]] == d["document"] for d in docs)


def test_catalog_archive_with_text_times_and_a_broken_archive(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    pd.DataFrame({"proj_name": ["p", "q"], "task_id": [1, 2], "time_created": ["2024-01-02 03:04:05", "none"],
                  "first_log_event": ["2024-01-02 03:04:06", None]}).to_feather(os.path.join(folder, "tasks.feather"))
    with open(os.path.join(folder, "zz.feather"), "wb") as f:
        f.write(b"made up for this test: not an archive")
    good, other, broken = rows(archives.read_feather_archives(spark, folder, "catalog"), ["task_id"])
    assert str(good["time_created"]) == "2024-01-02 03:04:05" and str(good["first_log_event"]) == "2024-01-02 03:04:06"
    assert other["time_created"] is None and good["error"] is None
    assert broken["error"] and broken["archive"].endswith("zz.feather") and broken["task_id"] is None
