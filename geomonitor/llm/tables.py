"""Reading corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import apply_defaults, scratch_path, ship_package
from ..tables import read_raw


def prepared(spark: SparkSession) -> SparkSession:
    """The session with the options and the executors with the code that the operators need."""
    ship_package(apply_defaults(spark))
    return spark


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table under ``root``."""
    return read_raw(prepared(spark), root, name)


def never_null(column: str) -> Column:
    """A column's value as text, with a value of its own for null: a key for plain joins and windows."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    The result has no lineage: losing an executor costs a read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
