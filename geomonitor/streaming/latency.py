"""How long project files wait before their tasks appear in the task catalog.

Three streams tell of a project: the listing when its file arrived, the landed tasks that it has
any, and the catalog's log when they were stored. They arrive in any order, so each is reduced to
dated facts about a project, and a site's figures are worked out again from all its facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.listing import discover_projects
from .aggregates import bucket_of

LATENCY_SCHEMA = "bucket int, site_id string, n_appeared bigint, n_pending bigint, median_sec double, max_sec bigint"

ARRIVED, HAS_TASKS, STORED = "arrived", "has_tasks", "stored"


def project_facts(files: DataFrame, tasks: DataFrame, commits: DataFrame) -> DataFrame:
    """Dated facts about projects from the listing, the landed tasks and the log of the catalog.

    All three may be streams. Files that are no valid projects and failed attempts to store tasks
    give nothing.
    """
    fact = lambda rows, kind, at: rows.select(
        bucket_of(F.substring_index("project_id", "/", 1)).alias("bucket"), "site_id", "project_id", F.lit(kind).alias("kind"), at.cast("timestamp").alias("at"))
    return fact(discover_projects(files).where("accepted"), ARRIVED, F.col("modified_at")) \
        .unionByName(fact(tasks, HAS_TASKS, F.lit(None))) \
        .unionByName(fact(commits.where("committed_at is not null"), STORED, F.col("committed_at")))


def catalog_latency(facts: DataFrame) -> DataFrame:
    """Per site, its project files with tasks: how many have appeared in the catalog, and how fast.

    A file appears when its project's tasks are first stored after its arrival. Repeated facts
    change nothing.
    """
    project = ["bucket", "project_id"]
    of = lambda kind: F.when(F.col("kind") == kind, F.col("at"))
    arrival = F.min(of(ARRIVED)).over(Window.partitionBy(*project))
    files = facts.withColumn("arrival", arrival).groupBy(*project).agg(
        F.min(F.when(F.col("kind") == ARRIVED, F.col("site_id"))).alias("site_id"), F.min("arrival").alias("arrival"),
        F.min(F.when(F.col("at") >= F.col("arrival"), of(STORED))).alias("appeared"),
        F.bool_or(F.col("kind") == HAS_TASKS).alias("has_tasks")).where("arrival is not null and has_tasks")
    seconds = F.floor((F.unix_micros("appeared") - F.unix_micros("arrival")) / 1_000_000).cast("bigint")
    return files.withColumn("sec", seconds).groupBy("bucket", "site_id").agg(
        F.count("sec").alias("n_appeared"), F.count_if(F.col("sec").isNull()).alias("n_pending"),
        F.median("sec").alias("median_sec"), F.max("sec").alias("max_sec"))
