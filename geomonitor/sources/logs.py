"""Logger text files: numbered lines of battery loggers and of the instrument's own log.

Lines arrive landed as ``(file, line_no, site_id, line)``; a line repeated in full (same
``file`` and ``line_no``) is one line. NUL bytes written by the loggers are removed before
any parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import trimmed_double, trimmed_int
from ..operators.common import distinct_by

VOLTAGE_MARK = "/logs/supply_voltage_"
INSTRUMENT_MARK = "/logs/ls_"
NUL = "\u0000"

# Comment the battery logger writes when a survey starts (leading space included).
START_COMMENT = " start_ls_measure"
# Text of the instrument log line written when the instrument boots.
BOOT_TEXT = "GO SCRIPT STARTED"

# Battery line time: local time followed by its UTC offset, (+hhmm) or (+hh:mm).
VOLTAGE_TIME = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\(([+-]\d{2}):?(\d{2})\)$"
# Volts below this are the logger's missing-value sentinel.
SENTINEL_BELOW = -90.0


def without_nul(c: Column) -> Column:
    return F.replace(c, F.lit(NUL), F.lit(""))


def log_kind(file: Column) -> Column:
    return (F.when(file.contains(VOLTAGE_MARK), "voltage")
            .when(file.contains(INSTRUMENT_MARK), "instrument").otherwise("other"))


def read_logger_lines(lines: DataFrame) -> DataFrame:
    """Distinct, NUL-free lines of every logger file with their log kind."""
    d = distinct_by(lines, ["file", "line_no"])
    return d.select("file", "line_no", "site_id", log_kind(F.col("file")).alias("kind"),
                    without_nul(F.col("line")).alias("line"), F.col("line").contains(NUL).alias("had_nul"))


def instrument_lines(lines: DataFrame) -> DataFrame:
    """Distinct, NUL-free lines of instrument log files."""
    d = distinct_by(lines.where(F.col("file").contains(INSTRUMENT_MARK)), ["file", "line_no"])
    return d.select("site_id", "file", "line_no", without_nul(F.col("line")).alias("line"),
                    F.col("line").alias("raw_line"))


def parse_instrument_log(lines: DataFrame) -> DataFrame:
    """Timed instrument lines: time ``[0:19]`` (UTC), zone label ``[19:24]``, text ``[24:]``.

    Only lines starting with ``20`` and at least 24 characters long are rows; the others keep
    their line numbers but give no row.
    """
    il = instrument_lines(lines)
    timed = il.where(F.col("line").startswith("20") & (F.length("line") >= 24))
    return timed.select(
        "site_id", "file", "line_no",
        F.try_to_timestamp(F.substring("line", 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")).alias("log_time"),
        F.substring("line", 20, 5).alias("tz"),
        F.expr("substring(line, 25)").alias("log_text"))


def strip_comments(lines: DataFrame, separators: Sequence[str] = ("#", "//")) -> DataFrame:
    """Instrument lines cut before each separator in turn, then trimmed."""
    il = instrument_lines(lines)
    text = F.col("line")
    for sep in separators:
        text = F.substring_index(text, sep, 1)
    return il.select("file", "line_no", F.regexp_replace(text, r"^\s+|\s+$", "").alias("text"))


def voltage_fields(lines: DataFrame) -> DataFrame:
    """Battery lines split into their five fields, with the UTC base time or a reject reason."""
    d = distinct_by(lines.where(F.col("file").contains(VOLTAGE_MARK)), ["file", "line_no"])
    clean = without_nul(F.col("line"))
    fields = F.split(clean, ";", -1)
    f1 = fields.getItem(0)
    local = F.regexp_extract(f1, VOLTAGE_TIME, 1)
    offset = F.concat(F.regexp_extract(f1, VOLTAGE_TIME, 2), F.lit(":"), F.regexp_extract(f1, VOLTAGE_TIME, 3))
    base = F.when(f1.rlike(VOLTAGE_TIME),
                  F.try_to_timestamp(F.concat(local, offset), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
    out = d.select("site_id", "file", "line_no", "line", F.size(fields).alias("n_fields"),
                   fields.alias("fields"), base.alias("base"))
    reason = F.when(F.col("n_fields") != 5, "field_count").when(F.col("base").isNull(), "bad_time")
    return out.withColumn("reason", reason)


def voltage_rejects(lines: DataFrame) -> DataFrame:
    """Battery lines that give no sample, with the reason."""
    return voltage_fields(lines).where(F.col("reason").isNotNull()).select(
        "site_id", "file", "line_no", "line", "reason")


def parsed_voltage_lines(lines: DataFrame) -> DataFrame:
    """Accepted battery lines with typed fields and the UTC base time (before de-duplication
    of equal times)."""
    f = voltage_fields(lines).where(F.col("reason").isNull())
    volts = trimmed_double(F.col("fields").getItem(1))
    relay = trimmed_int(F.col("fields").getItem(3))
    comment = F.col("fields").getItem(4)
    return f.select(
        "site_id", "file", "line_no", "base",
        F.when(volts >= SENTINEL_BELOW, volts).alias("voltage"),
        F.trim(F.col("fields").getItem(2)).alias("unit"),
        relay.alias("relay_state"),
        F.when(comment != "", comment).alias("comment"))


# Reference SQL (DuckDB dialect) of the numbered, NUL-free logger lines.
READ_LOGGER_LINES_SQL = """
SELECT DISTINCT file, line_no, site_id,
       CASE WHEN contains(file, '/logs/supply_voltage_') THEN 'voltage'
            WHEN contains(file, '/logs/ls_') THEN 'instrument' ELSE 'other' END AS kind,
       replace(line, chr(0), '') AS line, contains(line, chr(0)) AS had_nul
FROM logger_lines
"""
