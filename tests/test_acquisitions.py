import datetime as dt

from conftest import rows

from geomonitor.operators import acquisitions as acq


def catalog(spark, entries):
    return spark.createDataFrame(
        [("s1", f"p{i}", 1, f"{d:%y%m%d}_01", d, cfg, pct, 4, 5) for i, (d, cfg, pct) in enumerate(entries)],
        "site_id string, project_id string, task_id long, proj_name string, proj_date date, configuration string, "
        "completed_pct double, n_dipoles long, nominal long")


def test_day_index_gaps_and_neighbours(spark):
    d = dt.date
    c = catalog(spark, [(d(2021, 7, 1), "ecr", 0.0), (d(2021, 7, 2), "gradient", 80.0),
                        (d(2021, 7, 5), "gradient", 100.0), (d(2021, 7, 6), "gradient", 79.9)])
    q = acq.filter_acquisitions(c)
    idx = acq.day_index(c)
    cal = {r["proj_date"]: r for r in rows(acq.acquisition_calendar(q, idx))}
    assert {k: v["proj_date_id"] for k, v in cal.items()} == {d(2021, 7, 2): 1, d(2021, 7, 5): 4}
    assert cal[d(2021, 7, 2)]["label"] == "2021-07-02"
    assert [r["missing_date"] for r in rows(acq.missing_days(q), ["missing_date"])] == [d(2021, 7, 3), d(2021, 7, 4)]
    nb = {r["proj_date"]: r for r in rows(acq.acquisition_neighbours(q, idx))}
    assert nb[d(2021, 7, 2)]["prev_date"] == d(2021, 7, 2) and nb[d(2021, 7, 2)]["next_date_id"] == 4
    assert nb[d(2021, 7, 5)]["next_date"] == d(2021, 7, 5)


def test_summary_labels(spark):
    df = spark.createDataFrame([(4, 5, dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 2, 2, 5, 59), None, None),
                                (1, 2, None, None, 12.25, 13.35)],
                               "n_dipoles long, nominal long, started timestamp, completed timestamp, "
                               "voltage_min double, voltage_max double")
    got = rows(acq.summary_labels(df), ["n_dipoles"])
    assert (got[1]["points_label"], got[1]["duration_label"], got[1]["battery_label"]) == ("4/5", "26h 05min", "---")
    assert (got[0]["duration_label"], got[0]["battery_label"]) == ("---", "12.3V - 13.4V")


def test_images_prefer_one_step(spark):
    first = spark.createDataFrame([("s1", dt.date(2021, 7, 2), "a"), ("s1", dt.date(2021, 7, 3), "b"),
                                   ("s1", dt.date(2021, 7, 4), "c")], "site_id string, proj_date date, proj_name string")
    images = spark.createDataFrame([("s1", "a_grad_1s.png"), ("s1", "a_grad_2s.png"), ("s1", "b_grad_2s.png"),
                                    ("s2", "c_grad_1s.png")], "site_id string, image string")
    got = {r["proj_name"]: r["image"] for r in rows(acq.inversion_images(first, images))}
    assert got == {"a": "a_grad_1s.png", "b": "b_grad_2s.png", "c": "no_inversion.png"}
