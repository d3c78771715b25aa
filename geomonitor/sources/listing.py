"""The landing listing: one row per file under ``/fleet/<site_id>/``.

Small text and XML files carry their content inline; project databases and images are
listed only. Everything here is a projection or a filter of the listing, plus the XML
helpers for protocols and spreads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import trimmed_double
from .xmldocs import count_rx, electrodes

# Earliest project date kept: older folders predate the installation.
DEFAULT_MIN_DATE = dt.date(2021, 6, 26)


def site_prefix(folder: str) -> Column:
    """``/fleet/<site_id>/<folder>/`` for the row's own site."""
    return F.concat(F.lit("/fleet/"), F.col("site_id"), F.lit(f"/{folder}/"))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def project_id_of(path: Column) -> Column:
    """Project key of a project file: site plus path below ``/fleet/``."""
    return F.regexp_replace(path, "^/fleet/", "")


def project_db_files(files: DataFrame) -> DataFrame:
    """Listed paths ending exactly in ``.db`` below the site's ``projects/`` folder."""
    return files.where(F.col("path").startswith(site_prefix("projects")) & F.col("path").endswith(".db"))


def discover_projects(files: DataFrame, min_date: dt.date | str = DEFAULT_MIN_DATE) -> DataFrame:
    """Decide which project files are valid projects.

    The folder between ``projects/`` and the file is the project name; it may hold only
    digits and ``_`` (so nested and root-level files fail), its first six characters are
    the date ``yyMMdd``, dates before ``min_date`` are dropped and empty files are
    rejected. ``reason`` names the first failing rule.
    """
    below = F.expr("substring(path, length(concat('/fleet/', site_id, '/projects/')) + 1)")
    rel_folder = F.regexp_extract(below, r"^(.*)/[^/]*$", 1)
    date = F.try_to_date(F.substring(F.col("rel_folder"), 1, 6), "yyMMdd")
    name_ok = F.col("rel_folder").rlike(r"^[0-9_]+$")
    reason = (F.when(~name_ok, "bad_name")
              .when(F.col("proj_date").isNull(), "bad_date")
              .when(F.col("proj_date") < F.lit(str(min_date)).cast("date"), "too_old")
              .when(~(F.col("size_bytes") > 0), "empty_file"))
    return (project_db_files(files)
            .select("path", "site_id", "size_bytes", "modified_at", rel_folder.alias("rel_folder"))
            .withColumn("proj_date", date)
            .withColumn("reason", reason)
            .select("path", "site_id",
                    F.when(name_ok, F.col("rel_folder")).alias("proj_name"),
                    "proj_date",
                    F.col("reason").isNull().alias("accepted"),
                    "reason",
                    project_id_of(F.col("path")).alias("project_id"),
                    "modified_at"))


def accepted_projects(files: DataFrame, min_date: dt.date | str = DEFAULT_MIN_DATE) -> DataFrame:
    """``(project_id, site_id, proj_name, proj_date)`` of accepted project files."""
    return (discover_projects(files, min_date).where("accepted")
            .select("project_id", "site_id", "proj_name", "proj_date"))


def project_names(files: DataFrame, explicit: DataFrame | None = None) -> DataFrame:
    """Display name of each project file.

    An explicit ``(path, name)`` wins, else the unchanged, non-empty content of the
    ``<stem>_name.txt`` sidecar in the same folder, else NULL.
    """
    in_folder = F.col("path").rlike(r"^/fleet/[^/]+/projects/[^/]+/")
    dbs = project_db_files(files).where(in_folder).select(
        "path", F.regexp_replace("path", r"\.db$", "_name.txt").alias("sidecar"))
    sidecars = files.select(F.col("path").alias("sidecar"), F.col("content").alias("sidecar_text"))
    out = dbs.join(sidecars, "sidecar", "left")
    name = F.when(F.length("sidecar_text") > 0, F.col("sidecar_text"))
    if explicit is not None:
        out = out.join(explicit.select("path", F.col("name").alias("explicit_name")), "path", "left")
        name = F.coalesce(F.col("explicit_name"), name)
    return out.select("path", name.alias("display_name"))


def protocol_sizes(files: DataFrame) -> DataFrame:
    """Planned measurement count of each protocol: its number of ``Rx`` elements."""
    return (files.where(F.col("path").startswith(site_prefix("protocols")) & F.col("path").endswith(".xml"))
            .select("path", "site_id", file_name(F.col("path")).alias("file_name"),
                    count_rx(F.col("content")).alias("nominal")))


def read_spreads(files: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Electrode table of every spread file, in document order (``position`` from 1)."""
    spreads = files.where(F.col("path").startswith(site_prefix("spreads")) & F.col("path").endswith(".xml"))
    out = (spreads
           .select("site_id", file_name(F.col("path")).alias("file_name"),
                   electrodes(F.col("content")).alias("e"))
           .select("site_id", "file_name", F.posexplode("e").alias("pos", "e"))
           .select("site_id", "file_name", (F.col("pos") + 1).cast("int").alias("position"),
                   F.trim("e.id_text").try_cast("bigint").alias("electrode_id"),
                   trimmed_double(F.col("e.x_text")).alias("x"),
                   trimmed_double(F.col("e.y_text")).alias("y"),
                   F.trim("e.switch_address_text").try_cast("int").alias("switch_address"),
                   F.col("e.x_text").alias("x_text"), F.col("e.y_text").alias("y_text"),
                   F.col("e.switch_address_text").alias("switch_address_text")))
    if not keep_raw:
        out = out.drop("x_text", "y_text", "switch_address_text")
    return out


def read_topography(files: DataFrame) -> DataFrame:
    """Topography points of each site: non-empty lines of ``topo/topography.txt``, ``x<TAB>z``."""
    topo = files.where(F.col("path") == F.concat(site_prefix("topo"), F.lit("topography.txt")))
    lines = topo.select("site_id", F.posexplode(F.split(F.col("content"), "\n")).alias("i", "line"))
    # A trailing newline leaves an empty last piece; blank lines are not points either.
    lines = lines.where(F.length(F.regexp_replace("line", "\r$", "")) > 0)
    lines = lines.withColumn("position", (F.col("i") + 1).cast("int"))
    fields = F.split(F.regexp_replace("line", "\r$", ""), "\t")
    two = F.size(fields) == 2
    return lines.select(
        "site_id", "position",
        F.when(two, trimmed_double(fields.getItem(0))).alias("x"),
        F.when(two, trimmed_double(fields.getItem(1))).alias("z"),
        F.regexp_replace("line", "\r$", "").alias("line"))


def image_files(files: DataFrame) -> DataFrame:
    """``(site_id, image)`` of files listed directly in the site's ``images/`` folder."""
    return (files.where(F.col("path") == F.concat(site_prefix("images"), file_name(F.col("path"))))
            .select("site_id", file_name(F.col("path")).alias("image"),
                    F.col("path").alias("image_path")))


def late_project_arrivals(files: DataFrame, late_hours: int = 48,
                          min_date: dt.date | str = DEFAULT_MIN_DATE) -> DataFrame:
    """Hours from the project date (00:00 UTC) to the file's arrival, flagging late ones."""
    accepted = discover_projects(files, min_date).where("accepted")
    seconds = F.col("modified_at").cast("long") - F.col("proj_date").cast("timestamp").cast("long")
    hours = F.floor(seconds / 3600).cast("bigint")
    return (accepted.select("path", "site_id", "proj_date", "modified_at", hours.alias("arrival_hours"))
            .withColumn("late", F.col("arrival_hours") > late_hours))
