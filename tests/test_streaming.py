import datetime as dt
import os
import statistics
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import data_dir
from pyspark.sql import functions as F

from geomonitor.plans import catalog as cat
from geomonitor.streaming.catalog import CatalogStream, refresh_batch, stored_catalog

F1 = "/fleet/s1/logs/supply_voltage_202403.dat"
F2 = "/fleet/s1/logs/supply_voltage_202404.dat"


def _chunk(folder, name, lines_):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("file", pa.string()), ("line_no", pa.int64()), ("site_id", pa.string()), ("line", pa.string())])
    cols = {k: [r[i] for r in lines_] for i, k in enumerate(["file", "line_no", "site_id", "line"])}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, name))


def test_catalog_refresh_adds_nothing_on_rerun(spark):
    root = os.path.join(data_dir(), "sf0.001")
    table = f"catalog_{uuid.uuid4().hex}"
    first = refresh_batch(spark, root, table).count()
    again = refresh_batch(spark, root, table).count()
    full = cat.build_task_catalog(spark, root).count()
    assert first == again == full


def test_catalog_refresh_in_batches_equals_one_build(spark):
    root = os.path.join(data_dir(), "sf0.01")
    table = f"catalog_{uuid.uuid4().hex}"
    stream = CatalogStream(spark, root, table)
    files = stream.fleet.project_files
    folder = F.regexp_replace("path", "/[^/]*$", "")
    with_tasks = cat.build_task_catalog(spark, root).select("project_id").distinct()
    folders = sorted(r[0] for r in files.where("path like '%.db'").join(
        with_tasks, F.col("path").endswith(F.col("project_id")), "left_semi").select(folder).distinct().collect())
    assert len(folders) >= 3
    added = []
    for batch in (0, 1, 1, 2):  # the second batch is replayed
        before = set(spark.table(table).inputFiles())
        stream.process(files.where(folder.isin(folders[batch::3])), batch)
        after = set(spark.table(table).inputFiles())
        assert before <= after
        added.append(len(after - before) > 0)
    assert added == [True, True, False, True]
    stored, built = stored_catalog(stream.fleet, table), cat.build_task_catalog(spark, root)
    assert stored.columns == built.columns
    assert stored.exceptAll(built).isEmpty() and built.exceptAll(stored).isEmpty()
    rebuilt = refresh_batch(spark, root, table, force=True)
    assert rebuilt.exceptAll(built).isEmpty() and rebuilt.count() == built.count()


def test_catalog_refresh_without_projects_is_empty(spark, tables):
    table = f"catalog_{uuid.uuid4().hex}"
    root = tables.complete()
    assert refresh_batch(spark, root, table).count() == 0
    assert refresh_batch(spark, root, table, force=True).count() == 0


def _latencies(root):
    """Arrivals and first later appearances in the catalog, worked out in plain Python."""
    table = {n: pq.read_table(os.path.join(root, f"{n}.parquet")).to_pylist() for n in ("survey_tasks", "catalog_commits")}
    with_tasks = {r["project_id"] for r in table["survey_tasks"]}
    stored = {}
    for r in table["catalog_commits"]:
        if r["committed_at"]:
            stored.setdefault(r["project_id"], []).append(r["committed_at"])
    sites = {}

    def add(path, site, arrived):
        project = path.removeprefix("/fleet/")
        if project in with_tasks:
            after = [t for t in stored.get(project, []) if t >= arrived]
            sites.setdefault(site, []).append((min(after) - arrived) // dt.timedelta(seconds=1) if after else None)

    return sites, add
