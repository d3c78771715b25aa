"""Joins of instants with ``[start, end]`` intervals of any length.

Time is cut into hours, pairs of hours, pairs of those and so on. An interval is a few such blocks,
at most two of each size, even if a wrong clock makes it decades long; an instant lies in one block
of each size. So both meet in an equi-join, and each pair meets once. What is only summed up over an
interval is summed up for every block first, and single instants are read for its two ends alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3600
#: Sizes of blocks; the largest holds all hours from year 1 to 9999 on one side of 1970.
SIZES = 27
#: Hours (as a power of two) whose blocks are summed up by one task.
_CHUNK = 10


def hour_of(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / HOUR).cast("bigint")


def _halved(number: Column, times: Column | int) -> Column:
    """``number`` divided by a power of two, rounded down."""
    return F.call_function("shiftright", number, times if isinstance(times, Column) else F.lit(times))


def blocks_of(hour: Column) -> Column:
    """The block of each size that an hour lies in."""
    return F.transform(F.sequence(F.lit(0), F.lit(SIZES - 1)), lambda size: F.struct(size.alias("size"), _halved(hour, size).alias("at")))


def blocks_between(first: Column, stop: Column) -> Column:
    """The fewest blocks that hold the hours from ``first`` to before ``stop``, and no others."""

    def ends(size: Column) -> Column:
        low, high = -_halved(-first, size), _halved(stop, size)
        block = lambda bound, at: F.when((low < high) & (bound.bitwiseAND(F.lit(1)) == 1), F.struct(size.alias("size"), at.alias("at")))
        return F.array_compact(F.array(block(low, low), block(high, high - 1)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(SIZES - 1)), ends))


def _valid(intervals: DataFrame, start: str, end: str) -> DataFrame:
    return intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))


def interval_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point_ts: str, start: str, end: str) -> DataFrame:
    """Pairs of ``points`` and ``intervals`` with equal ``keys`` and ``start <= point_ts <= end``.

    Intervals with a NULL bound or ``end < start`` match nothing. Every point becomes ``SIZES`` rows,
    so the points should be few; for sums over many points see ``interval_totals``.
    """
    cut = _valid(intervals, start, end).withColumn("_block", F.explode(blocks_between(hour_of(F.col(start)), hour_of(F.col(end)) + 1)))
    placed = points.where(F.col(point_ts).isNotNull()).withColumn("_block", F.explode(blocks_of(hour_of(F.col(point_ts)))))
    return placed.join(cut, [*keys, "_block"]).where(F.col(point_ts).between(F.col(start), F.col(end))).drop("_block")


def interval_totals(points: DataFrame, intervals: DataFrame, keys: Sequence[str], interval_key: Sequence[str], point_ts: str,
                    start: str, end: str, sums: Mapping[str, Column] | None = None, lows: Mapping[str, Column] | None = None) -> DataFrame:
    """Sums and least values over the points in each interval: ``interval_key`` and a column for each.

    A point lies in an interval as in ``interval_join``. Intervals without points give no row.
    ``interval_key`` must be unique among the intervals.
    """
    sums, lows = sums or {}, lows or {}
    names = [*sums, *lows]
    merged = [F.sum(n).alias(n) for n in sums] + [F.min(n).alias(n) for n in lows]
    values = points.where(F.col(point_ts).isNotNull()).select(
        *keys, F.col(point_ts).alias("_ts"), hour_of(F.col(point_ts)).alias("_hour"), *(c.alias(n) for n, c in {**sums, **lows}.items()))
    hourly = values.groupBy(*keys, "_hour").agg(*merged)
    # Neighbouring hours go to one task, which sums up most blocks before they are sent on.
    blocks = hourly.withColumn("_chunk", _halved(F.col("_hour"), _CHUNK)).repartition(*keys, "_chunk") \
        .withColumn("_block", F.explode(blocks_of(F.col("_hour")))).groupBy(*keys, "_block").agg(*merged)
    valid = _valid(intervals, start, end).select(*dict.fromkeys([*keys, *interval_key]), F.col(start).alias("_start"), F.col(end).alias("_end")) \
        .withColumn("_first", hour_of(F.col("_start"))).withColumn("_last", hour_of(F.col("_end")))
    whole = valid.withColumn("_block", F.explode(blocks_between(F.col("_first") + 1, F.col("_last")))).join(blocks, [*keys, "_block"])
    ends = valid.withColumn("_hour", F.explode(F.array_distinct(F.array("_first", "_last")))).join(values, [*keys, "_hour"]) \
        .where(F.col("_ts").between(F.col("_start"), F.col("_end")))
    return whole.select(*interval_key, *names).unionByName(ends.select(*interval_key, *names)).groupBy(*interval_key).agg(*merged)
