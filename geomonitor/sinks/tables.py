"""Table writers with the replacement guarantees the jobs need.

* ``publish_table``: a full rebuild is saved as a catalog table of its own, then the view that
  readers use is switched to it in one step of the catalog. Readers see the old rows or the new
  ones, never half a table. Earlier tables stay until their owner drops them.
* ``add_rows``: new rows are inserted into the published table; nothing stored is read or
  written again.
* ``replace_partitions``: dynamic partition overwrite; only partitions present in the new
  rows are replaced.
* ``keep_for_run``: an intermediate result in scratch space, without a name.

Published tables outlast the session where it has a lasting catalog, such as a Hive metastore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

# Property of a published view: the table that holds its rows.
STORED_IN = "stored_in"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _fs(spark, path)
    return fs.exists(folder)


def arrow_location(spark: SparkSession, path: str) -> tuple[str, str]:
    """``path`` with the scheme of its file system, and the same place as Arrow names it.

    Tasks reach files through Arrow's file systems, so any storage that Spark uses will do.
    """
    fs, folder = _fs(spark, path)
    root = fs.makeQualified(folder).toString()
    # Arrow names two file systems differently.
    if root.startswith("file:/") and not root.startswith("file://"):
        return root, root.replace("file:/", "file:///", 1)
    return root, root.replace("s3a://", "s3://", 1)


def _arranged(df: DataFrame, partition_by: list[str] | None, sort_within: list[str] | None) -> DataFrame:
    """Rows of one partition may be spread over several tasks where it is large."""
    out = df.hint("rebalance", *partition_by) if partition_by else df
    return out.sortWithinPartitions(*(partition_by or []), *sort_within) if sort_within else out


def publish_table(df: DataFrame, table: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> DataFrame:
    """Make the rows of ``df`` the new content of ``table`` and return them as stored."""
    spark = df.sparkSession
    stored = f"{table}_{uuid.uuid4().hex}"
    _arranged(df, partition_by, sort_within).write.saveAsTable(stored, format="parquet", partitionBy=partition_by)
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('{STORED_IN}' = '{stored}') AS SELECT * FROM {stored}")
    return spark.table(stored).select(*df.columns)


def stored_in(spark: SparkSession, table: str) -> str:
    """Name of the catalog table that holds the rows of the published ``table``."""
    return spark.sql(f"SHOW TBLPROPERTIES {table} ('{STORED_IN}')").first()["value"]


def table_location(spark: SparkSession, table: str) -> str:
    """Folder of the rows of the published ``table``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {stored_in(spark, table)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def add_rows(df: DataFrame, table: str, whole: list[str]) -> None:
    """Insert ``df`` into the published ``table``.

    Rows that agree in ``whole`` (which includes the table's partition columns) go into one
    file. Files appear one by one but each at once, so after an interrupted run such a group is
    stored completely or not at all.
    """
    stored = stored_in(df.sparkSession, table)
    columns = df.sparkSession.table(stored).columns
    df.select(*columns).repartition(*whole).write.insertInto(stored)


def keep_for_run(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to scratch space and read back, so that what follows does not compute it again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions that occur in ``df``."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


MANIFEST_SCHEMA = "folder string, file_name string, path string, n_bytes bigint"


def write_documents(docs: DataFrame, path: str, folder_col: str = "site_id") -> DataFrame:
    """Write each document to ``<path>/<folder>/<file_name>`` exactly as its text.

    ``docs`` has ``folder_col``, ``file_name`` and ``document``. The files are written by the
    tasks that hold the documents, through Arrow's file system layer (local, HDFS or object
    stores), so nothing passes through the driver. Returns the manifest of written files.
    """
    root, uri = arrow_location(docs.sparkSession, path)

    def write(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(uri)
        for pdf in batches:
            rows = []
            for folder, name, text in zip(pdf["folder"], pdf["file_name"], pdf["document"]):
                folder_path = f"{base}/{folder}"
                filesystem.create_dir(folder_path, recursive=True)
                data = (text or "").encode("utf-8")
                with filesystem.open_output_stream(f"{folder_path}/{name}") as out:
                    out.write(data)
                rows.append((folder, name, f"{root}/{folder}/{name}", len(data)))
            yield pd.DataFrame(rows, columns=["folder", "file_name", "path", "n_bytes"])

    manifest = (docs.select(F.col(folder_col).alias("folder"), "file_name", "document")
                .mapInPandas(write, MANIFEST_SCHEMA))
    # Running the manifest write runs the document writes exactly once.
    manifest_path = f"{root}/_manifest/{uuid.uuid4().hex}"
    manifest.write.mode("errorifexists").parquet(manifest_path)
    return docs.sparkSession.read.parquet(manifest_path)
