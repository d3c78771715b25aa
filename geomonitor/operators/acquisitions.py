"""Dashboard day views over the catalog: qualifying acquisitions, calendars and neighbours.

Calendars are per site; their windows are keyed by ``site_id`` and hold one row per project
date, which stays small (a few hundred dates per site and year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import half_up_1dp, hours_minutes

DEFAULT_CONFIG = "gradient"
DEFAULT_MIN_PCT = 80.0


def filter_acquisitions(catalog: DataFrame, config: str = DEFAULT_CONFIG,
                        min_pct: float = DEFAULT_MIN_PCT) -> DataFrame:
    """Catalog tasks of one configuration whose completion reaches ``min_pct``."""
    return catalog.where((F.col("configuration") == config) & (F.col("completed_pct") >= min_pct))


def day_index(catalog: DataFrame) -> DataFrame:
    """Days since the site's earliest catalog date (gaps counted), per catalog date."""
    dates = catalog.select("site_id", "proj_date").where(F.col("proj_date").isNotNull()).distinct()
    first = dates.groupBy("site_id").agg(F.min("proj_date").alias("first_date"))
    return (dates.join(first, "site_id")
            .select("site_id", "proj_date", F.datediff("proj_date", "first_date").cast("int").alias("proj_date_id")))


def qualifying_dates(qualifying: DataFrame) -> DataFrame:
    return qualifying.select("site_id", "proj_date").where(F.col("proj_date").isNotNull()).distinct()


def acquisition_calendar(qualifying: DataFrame, index: DataFrame) -> DataFrame:
    """Distinct qualifying dates with their day index; the first and last are labelled."""
    dates = qualifying_dates(qualifying)
    ends = dates.groupBy("site_id").agg(F.min("proj_date").alias("lo"), F.max("proj_date").alias("hi"))
    is_end = (F.col("proj_date") == F.col("lo")) | (F.col("proj_date") == F.col("hi"))
    return (dates.join(ends, "site_id").join(index, ["site_id", "proj_date"], "left")
            .select("site_id", "proj_date", "proj_date_id",
                    F.when(is_end, F.date_format("proj_date", "yyyy-MM-dd")).otherwise("").alias("label")))


def missing_days(qualifying: DataFrame) -> DataFrame:
    """Dates between a site's first and last qualifying date with no qualifying acquisition."""
    dates = qualifying_dates(qualifying)
    span = dates.groupBy("site_id").agg(F.min("proj_date").alias("lo"), F.max("proj_date").alias("hi"))
    every = span.select("site_id", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    return every.join(dates.withColumnRenamed("proj_date", "missing_date"), ["site_id", "missing_date"], "left_anti")


def acquisition_neighbours(qualifying: DataFrame, index: DataFrame) -> DataFrame:
    """Previous and next qualifying date of each qualifying date, clamped to itself."""
    dates = qualifying_dates(qualifying)
    w = Window.partitionBy("site_id").orderBy("proj_date")
    nb = dates.select("site_id", "proj_date",
                      F.coalesce(F.lag("proj_date").over(w), F.col("proj_date")).alias("prev_date"),
                      F.coalesce(F.lead("proj_date").over(w), F.col("proj_date")).alias("next_date"))
    prev_idx = index.select("site_id", F.col("proj_date").alias("prev_date"), F.col("proj_date_id").alias("prev_date_id"))
    next_idx = index.select("site_id", F.col("proj_date").alias("next_date"), F.col("proj_date_id").alias("next_date_id"))
    return (nb.join(prev_idx, ["site_id", "prev_date"], "left").join(next_idx, ["site_id", "next_date"], "left")
            .select("site_id", "proj_date", "prev_date", "next_date", "prev_date_id", "next_date_id"))


def first_acquisition_per_day(qualifying: DataFrame) -> DataFrame:
    """The first qualifying task of each site and date by ``(project_id, task_id)``."""
    first = (qualifying.groupBy("site_id", "proj_date")
             .agg(F.min_by(F.struct("project_id", "task_id", "proj_name", "n_dipoles", "nominal"),
                           F.struct("project_id", "task_id")).alias("f")))
    earliest = first.groupBy("site_id").agg(F.min("proj_date").alias("d0"))
    return (first.join(earliest, "site_id")
            .select("site_id", "proj_date", "f.project_id", "f.task_id", "f.proj_name", "f.n_dipoles",
                    "f.nominal", (F.col("proj_date") == F.col("d0")).alias("is_default")))


def inversion_images(first_per_day: DataFrame, images: DataFrame) -> DataFrame:
    """Image shown for a day: the one-step image, else the two-step image, else a placeholder."""
    one = images.select("site_id", F.col("image").alias("img1"), F.lit(True).alias("has1"))
    two = images.select("site_id", F.col("image").alias("img2"), F.lit(True).alias("has2"))
    d = first_per_day.select("site_id", "proj_date", "proj_name",
                             F.concat("proj_name", F.lit("_grad_1s.png")).alias("img1"),
                             F.concat("proj_name", F.lit("_grad_2s.png")).alias("img2"))
    out = d.join(one, ["site_id", "img1"], "left").join(two, ["site_id", "img2"], "left")
    image = (F.when(F.col("has1"), F.col("img1")).when(F.col("has2"), F.col("img2"))
             .otherwise(F.lit("no_inversion.png")))
    return out.select("site_id", "proj_date", "proj_name", image.alias("image"))


def summary_labels(df: DataFrame) -> DataFrame:
    """Points, duration and battery-range labels of a day report row."""
    secs = F.col("completed").cast("long") - F.col("started").cast("long")
    duration = F.when(F.col("started").isNotNull() & F.col("completed").isNotNull() & (secs >= 0),
                      hours_minutes(secs)).otherwise("---")
    battery = F.when(F.col("voltage_min").isNotNull() & F.col("voltage_max").isNotNull(),
                     F.concat(half_up_1dp("voltage_min"), F.lit("V - "), half_up_1dp("voltage_max"), F.lit("V"))
                     ).otherwise("---")
    points = F.concat(F.col("n_dipoles").cast("string"), F.lit("/"), F.col("nominal").cast("string"))
    return df.withColumns({"points_label": points, "duration_label": duration, "battery_label": battery})


def acquisition_day_report(first_per_day: DataFrame, index: DataFrame, neighbours: DataFrame,
                           images: DataFrame, catalog: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Day view of every site and qualifying date."""
    times = catalog.select("project_id", "task_id", "started", "completed")
    stats = daily_stats.select("site_id", F.col("day").alias("proj_date"), "voltage_min", "voltage_max")
    out = (first_per_day
           .join(index, ["site_id", "proj_date"], "left")
           .join(neighbours.select("site_id", "proj_date", "prev_date", "next_date"), ["site_id", "proj_date"], "left")
           .join(images.select("site_id", "proj_date", "image"), ["site_id", "proj_date"], "left")
           .join(times, ["project_id", "task_id"], "left")
           .join(stats, ["site_id", "proj_date"], "left"))
    return summary_labels(out).select(
        "site_id", "proj_date", "proj_date_id", "project_id", "task_id", "prev_date", "next_date", "image",
        "points_label", "duration_label", "battery_label")
