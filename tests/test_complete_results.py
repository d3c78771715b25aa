"""Jobs keep every row they should: odd values and empty parts do not shorten a result."""

import datetime as dt
import os
import tempfile

from conftest import rows

from geomonitor.operators import analytics as an
from geomonitor.operators.exports import inversion_dat_documents, ohm_documents
from geomonitor.sources.listing import project_names
from geomonitor.tables import FleetTables

P = "s1/projects/220314_01/p.db"


def test_documents_of_tasks_with_negative_or_missing_values(spark, tables):
    tables.add("survey_tasks", [{"project_id": P, "site_id": "s1", "row_no": 0, "task_id": 1}])
    tables.add("readings", [{"project_id": P, "site_id": "s1", "row_no": 0, "task_id": 1, "measure_id": 1, "dp_id": 1, "channel": 1,
                             "datatype_id": 2, "data_value": -1.0}])
    f = FleetTables(spark, tables.complete())
    topography = spark.createDataFrame([], "site_id string, position int, x double, z double")
    (ohm,) = rows(ohm_documents(f.survey_tasks, f.readings, f.dipoles, f.survey_measures, topography))
    assert ohm["n_data"] == 0 and ohm["document"].split("\n")[-2:] == ["0# Number of data", "#a b m n R"]
    (dat,) = rows(inversion_dat_documents(f.survey_tasks, f.readings, f.dipoles, f.survey_measures))
    assert dat["document"].split("\n")[1:4] == ["nan", "11", "nan"] and len(dat["document"].split("\n")) == 21


def test_names_need_a_project_folder(spark):
    files = spark.createDataFrame([("/fleet/s1/projects/a/p.db", "s1", None), ("/fleet/s1/projects/p.db", "s1", None)], "path string, site_id string, content string")
    assert [r["path"] for r in rows(project_names(files))] == ["/fleet/s1/projects/a/p.db"]


def test_forecast_uses_the_whole_history(spark):
    days = [("s1", dt.date(2023, 1, 1) + dt.timedelta(days=k), 13 - 0.01 * k) for k in range(100)]
    out = rows(an.battery_voltage_forecast(spark.createDataFrame(days, "site_id string, day date, voltage_min double")), ["horizon_days"])
    assert out[0]["n_days_fit"] == 100 and abs(out[0]["slope_per_day"] + 0.01) < 1e-9 and abs(out[-1]["predicted_min_voltage"] - 11.94) < 1e-6


def test_clipping_takes_several_rounds_over_many_values(spark):
    values = [10 + 0.001 * (k % 10) for k in range(2000)] + [20.0, 1000.0]
    change = spark.createDataFrame([("s1", 0.0, 1.0, 2.0, 3.0, v) for v in values], ["site_id", *an.GEOMETRY, "rho"])
    (out,) = rows(an.robust_resistivity_baseline(change))
    assert (out["n_values"], out["n_kept"], out["n_rounds"]) == (2002, 2000, 2) and abs(out["mean_rho"] - 10.0045) < 1e-9
