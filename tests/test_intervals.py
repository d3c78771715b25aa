"""Joins of instants with intervals against pairing everything."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from geomonitor.operators import health
from geomonitor.operators.intervals import blocks_between, interval_join, interval_totals

UTC = dt.timezone.utc


def moment(hours: float) -> dt.datetime:
    return dt.datetime(2021, 7, 1, tzinfo=UTC) + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def sets(spark):
    rng = random.Random(4)
    points = [(rng.choice("ab"), moment(rng.uniform(-500, 500)), rng.choice([None, 11.0, 12.5, 13.0])) for _ in range(300)]
    points += [("a", moment(0), 9.0), ("a", moment(3), 8.0), ("a", None, 1.0), ("b", dt.datetime(1960, 2, 3, tzinfo=UTC), 2.0)]
    bounds = [(0, 0), (0, 3), (0, 3.5), (-0.5, 700_000), (-600_000, 1), (5, 4), (None, 3), (2, None)]
    bounds += [(a, a + rng.choice([0.1, 1, 2, 30, 400])) for a in (rng.uniform(-500, 500) for _ in range(60))]
    intervals = [(rng.choice("ab"), k, *(None if x is None else moment(x) for x in b)) for k, b in enumerate(bounds)]
    return (spark.createDataFrame(points, "site string, ts timestamp, volts double"), points,
            spark.createDataFrame(intervals, "site string, id int, since timestamp, until timestamp"), intervals)


def inside(point, interval):
    return point[0] == interval[0] and None not in (point[1], *interval[2:]) and interval[2] <= point[1] <= interval[3]


def test_pairs_and_totals_equal_pairing_everything(sets):
    points, p, intervals, i = sets
    got = interval_join(points, intervals, ["site"], "ts", "since", "until").groupBy("id").count().collect()
    want = {b[1]: [a for a in p if inside(a, b)] for b in i}
    assert {r.id: r["count"] for r in got} == {k: len(v) for k, v in want.items() if v}
    totals = interval_totals(points, intervals, ["site"], ["id"], "ts", "since", "until",
                             sums={"n": F.lit(1)}, lows={"low": F.col("volts")}).collect()
    assert {r.id: (r.n, r.low) for r in totals} == {
        k: (len(v), min((a[2] for a in v if a[2] is not None), default=None)) for k, v in want.items() if v}


def test_long_intervals_stay_few_blocks(spark):
    bounds = [(0, 1), (5, 5), (-7, 9), (3, 2_000_000), (-17_000_000, 70_000_000)]
    rows = spark.createDataFrame(bounds, "a bigint, b bigint").select("a", "b", blocks_between(F.col("a"), F.col("b")).alias("blocks")).collect()
    for r in rows:
        spans = sorted((x["at"] << x["size"], (x["at"] + 1) << x["size"]) for x in r.blocks)
        assert len(spans) <= 54 and sum(e - s for s, e in spans) == r.b - r.a
        assert not spans or (spans[0][0] == r.a and spans[-1][1] == r.b and all(x[1] == y[0] for x, y in zip(spans, spans[1:])))


def test_incomplete_surveys_gather_their_evidence(spark):
    catalog = spark.createDataFrame([
        ("s", "p", 1, 100, 50.0, None), ("s", "p", 2, 100, 80.0, None), ("s", "p", 3, 0, 0.0, None), ("s", "q", 1, 10, 0.0, moment(1))],
        "site_id string, project_id string, task_id bigint, nominal bigint, completed_pct double, quit timestamp")
    timeline = spark.createDataFrame([("s", "p", 1, moment(0), moment(30)), ("s", "q", 1, moment(2), None)],
                                     "site_id string, project_id string, task_id bigint, start_ts timestamp, end_ts timestamp")
    series = spark.createDataFrame([("s", moment(h), v) for h, v in ((-1, 1.0), (0, 12.0), (7, 11.0), (8, None), (30, 10.5), (30.1, 2.0))] + [("t", moment(1), 3.0)],
                                   "site_id string, ts timestamp, voltage double")
    log = spark.createDataFrame([("s", moment(h), t) for h, t in ((1, "GO SCRIPT STARTED"), (30, "x GO SCRIPT STARTED"), (2, "go script started"), (31, "GO SCRIPT STARTED"))],
                                "site_id string, log_time timestamp, log_text string")
    tests = spark.createDataFrame([("p", 1, 1), ("p", 1, 1), ("p", 2, 2), ("p", 3, 0), ("p", 4, None)], "project_id string, row_no bigint, test_status int")
    got = health.incomplete_surveys(catalog, timeline, series, log, tests).collect()
    assert sorted(map(tuple, got)) == [("s", "p", 1, 50.0, False, 10.5, 2, 2), ("s", "q", 1, 0.0, True, None, 0, 0)]


def test_survey_starts_are_followed_to_their_surveys(spark):
    series = spark.createDataFrame([("s", moment(h), on) for h, on in ((0, True), (0.0001, True), (5, False), (10, True), (60, True), (100, True))] + [("t", moment(1), True)],
                                   "site_id string, ts timestamp, start_signal boolean")
    log = spark.createDataFrame([("s", moment(h), t) for h, t in ((0, "GO SCRIPT STARTED"), (1, "GO SCRIPT STARTED"), (11, "go script started"), (60.5, "GO SCRIPT STARTED"), (34, "GO SCRIPT STARTED"))],
                                "site_id string, log_time timestamp, log_text string")
    catalog = spark.createDataFrame([("s", moment(2), "ecr", 0.0), ("s", moment(9.9), "dipdip", 50.0), ("s", moment(3), "other", 70.0), ("s", moment(10), "ecr", 0.0),
                                     ("s", moment(84), "dipdip", 100.0), ("s", None, "dipdip", 100.0)],
                                    "site_id string, started timestamp, configuration string, completed_pct double")
    got = sorted(map(tuple, health.survey_starts(series, log, catalog).collect()))
    plain = lambda h: moment(h).replace(tzinfo=None)
    assert got == [("s", plain(0), plain(0), plain(2), 2, 70.0, "survey"), ("s", plain(10), None, plain(10), 0, None, "contact_test"),
                   ("s", plain(60), plain(60.5), None, 0, None, "boot"), ("s", plain(100), None, None, 0, None, "none"), ("t", plain(1), None, None, 0, None, "none")]
