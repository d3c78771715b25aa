"""Shared fixtures: one local Spark session and builders of small table sets.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd`` table sets; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from geomonitor.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("local[4]", "geomonitor-tests", shuffle_partitions=4,
                      extra={"spark.default.parallelism": "4", "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-")})
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(autouse=True)
def own_partitions():
    """Partitions fitted to the readings of one test don't carry over to the next."""
    yield
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        session.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(scope="session")
def schemas() -> dict:
    root = os.path.join(data_dir(), "sf0.001")
    return {n[:-8]: pq.read_schema(os.path.join(root, n)) for n in os.listdir(root) if n.endswith(".parquet")}


class TableSet:
    """A folder of small landed tables built from Python rows; missing columns are NULL."""

    def __init__(self, schemas: dict):
        self.schemas = schemas
        self.root = tempfile.mkdtemp(prefix="geomonitor-test-")

    def add(self, name: str, rows: list[dict]) -> TableSet:
        schema = self.schemas[name]
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(self.root, f"{name}.parquet"))
        return self

    def complete(self) -> str:
        for name in self.schemas:
            path = os.path.join(self.root, f"{name}.parquet")
            if not os.path.exists(path):
                self.add(name, [])
        return self.root


@pytest.fixture
def tables(schemas):
    return TableSet(schemas)


def rows(df, order=None):
    out = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        out.sort(key=lambda r: tuple((r[k] is None, r[k]) for k in order))
    return out
