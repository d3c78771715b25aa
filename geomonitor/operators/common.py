"""Helpers shared by operators: copy removal, key selections, per-key latest values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_KEY = ("project_id", "row_no")


def distinct_within(df: DataFrame, group_cols: Sequence[str], key: Sequence[str] = SOURCE_KEY) -> DataFrame:
    """Drop full copies of source rows so that a following aggregation on ``group_cols``
    needs no second shuffle.

    The rows are hash-partitioned on ``group_cols`` once; removing copies by
    ``group_cols + key`` and then grouping by ``group_cols`` both reuse that partitioning.
    """
    cols = list(dict.fromkeys([*group_cols, *key]))
    return df.repartition(*group_cols).dropDuplicates(cols)


def distinct_by(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key``; rows sharing it are copies of one source row."""
    return df.dropDuplicates(list(key))


def keys_frame(spark: SparkSession, keys, id_name: str) -> DataFrame | None:
    """A selection parameter as a ``(project_id, <id_name>)`` DataFrame.

    ``keys`` is ``None`` (no selection), a DataFrame with those two columns, or an iterable
    of ``(project_id, id)`` pairs. A literal list is small by construction.
    """
    if keys is None:
        return None
    if isinstance(keys, DataFrame):
        return keys.select("project_id", F.col(id_name).cast("bigint").alias(id_name))
    rows = [(str(p), int(i)) for p, i in keys]
    return F.broadcast(spark.createDataFrame(rows, f"project_id string, {id_name} bigint"))


def select_keys(df: DataFrame, keys: DataFrame | None, id_col: str, key_name: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``(project_id, id_col)`` is among ``keys`` (all rows when None)."""
    if keys is None:
        return df
    key_name = key_name or id_col
    k = keys.select("project_id", F.col(key_name).alias(id_col)).distinct()
    return df.join(k, ["project_id", id_col], "left_semi")


def latest(value: Column | str, order: Column | str, when: Column | None = None) -> Column:
    """Value of the row with the highest ``order`` (optionally among rows where ``when``)."""
    order = F.col(order) if isinstance(order, str) else order
    return F.max_by(value, order if when is None else F.when(when, order))


def earliest(value: Column | str, order: Column | str, when: Column | None = None) -> Column:
    order = F.col(order) if isinstance(order, str) else order
    return F.min_by(value, order if when is None else F.when(when, order))


def task_setting_values(task_settings: DataFrame, names: Iterable[str]) -> DataFrame:
    """``(project_id, task_id, <name>...)``: each named TaskSettings value, latest row winning."""
    aggs = [latest("value", "row_no", F.col("setting") == n).alias(n) for n in names]
    return task_settings.groupBy("project_id", "task_id").agg(*aggs)


def first_per_key(df: DataFrame, key: Sequence[str], order: str = "row_no") -> DataFrame:
    """The row with the lowest ``order`` for each key (copies collapse), as flat columns."""
    others = [c for c in df.columns if c not in key and c != order]
    picked = df.groupBy(*key).agg(F.min_by(F.struct(order, *others), order).alias("_r"))
    return picked.select(*key, *[F.col(f"_r.{c}").alias(c) for c in [order, *others]])
