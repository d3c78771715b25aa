"""Exact links between items that share a bucket.

Hashing schemes put similar items into common buckets. This module compares the members of
every bucket and returns, per item, how many others it is linked to and which item leads its
group there. No table of pairs is built: a bucket with m members gives at most m rows, and a
bucket with more than ``limit`` members is split into a triangle of block pairs that separate
tasks compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

COLUMNS_AT_ONCE = 4096


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of some sets have in common."""
    size = len(sets)
    lengths = [len(s) for s in sets]
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(size), lengths)
    common = seen[column] > 1
    if not common.any():
        return np.zeros((size, size), np.float32)
    number = np.cumsum(seen > 1) - 1
    column, owner = number[column[common]], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    counts = np.zeros((size, size), np.float32)
    for low in range(0, int(column[-1]) + 1, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + COLUMNS_AT_ONCE])
        part = np.zeros((size, min(COLUMNS_AT_ONCE, int(column[-1]) + 1 - low)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        counts += part @ part.T
    return counts


def jaccard_at_least(threshold: float) -> Callable[[list[bytes]], np.ndarray]:
    """Comparison of sets of 32-bit values, given as bytes, by exact Jaccard similarity."""

    def same(payloads: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(p, np.uint32) for p in payloads]
        both = shared_counts(sets).astype(np.float64)
        size = np.array([len(s) for s in sets], np.float64)
        return both >= threshold * (size[:, None] + size[None, :] - both) - 1e-9

    return same


def _groups(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each index reaches through a symmetric link matrix."""
    label = np.arange(len(linked))
    while True:
        low = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1))
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _compare(cell: list[tuple], same: Callable) -> list[tuple]:
    """Links found in one cell: ``(node, leading node, weight of the partners first met here)``."""
    (bucket, i, j), _, *_ = cell[0]
    linked = same([row[4] for row in cell])
    np.fill_diagonal(linked, False)
    if i != j:
        side = np.array([row[5] for row in cell])
        linked &= side[:, None] != side[None, :]
    found = np.flatnonzero(linked.any(axis=1))
    if not len(found):
        return []
    linked = linked[np.ix_(found, found)]
    earlier = [np.array([k for k in cell[f][3] if k < bucket], np.int64) for f in found]
    first_met = linked & (shared_counts(earlier) == 0) if any(map(len, earlier)) else linked
    weights = np.array([cell[f][2] for f in found], np.float64)
    partners = np.where(first_met, weights[None, :], 0).sum(axis=1)
    lead = _groups(linked)
    return [(cell[f][1], cell[found[g]][1], int(p)) for f, g, p in zip(found, lead, partners)]


def _compare_cells(same: Callable, node_type: pa.DataType) -> Callable:
    schema = pa.schema([("node", node_type), ("lead", node_type), ("links", pa.int64())])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], schema[k].type) for k in range(3)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell: list[tuple] = []
        for part in batches:
            out: list[tuple] = []
            columns = [part.column(n).to_pylist() for n in ("bucket", "i", "j", "node", "weight", "buckets", "payload", "block")]
            for bucket, i, j, node, weight, buckets, payload, block in zip(*columns):
                key = (bucket, i, j)
                if cell and cell[0][0] != key:
                    out += _compare(cell, same) if len(cell) > 1 else []
                    cell = []
                if not cell or cell[-1][1] != node:
                    cell.append((key, node, weight, buckets, payload, block))
            if out:
                yield batch(out)
        if len(cell) > 1 and (out := _compare(cell, same)):
            yield batch(out)

    return run


def bucket_links(members: DataFrame, payloads: DataFrame, same: Callable[[list[bytes]], np.ndarray],
                 on: tuple[str, ...] = ("node",), limit: int = 1000) -> DataFrame:
    """Link the items that share a bucket and pass ``same``.

    ``members`` holds one row per item: ``node``, ``weight`` (how many equal rows it stands
    for) and ``keys`` (its buckets, bigint array). ``payloads`` holds what ``same`` compares,
    as binary ``payload``, and joins ``members`` on the columns ``on``. ``same`` takes the
    payloads of some items and returns a symmetric Boolean matrix.

    Returns ``(node, lead, links)``: a row per item and cell in which it has a link. The sum of
    ``links`` per node is the weight of all its partners, each counted once however many buckets
    the two share; the links ``node``-``lead`` connect all linked items.
    """
    keys = members.select("node", F.explode("keys").alias("bucket"))
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("p"),
                                       F.bit_xor(F.xxhash64("node", F.lit(1))).alias("q")).where("n > 1")
    # Buckets with the same members would find the same links; one of them is enough.
    kept = sizes.groupBy("n", "p", "q").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    wanted = keys.join(kept, "bucket").groupBy("node").agg(F.collect_set(F.struct("bucket", "n")).alias("in"))
    blocks = F.ceil(F.col("cell.n") / limit).cast("int")
    block = F.pmod(F.hash("node"), F.col("blocks"))
    cells = (
        members.drop("keys").join(wanted, "node").join(payloads.select(*on, "payload"), list(on))
        .select("node", "weight", "payload", F.col("in.bucket").alias("buckets"), F.explode("in").alias("cell"))
        .select("*", F.col("cell.bucket").alias("bucket"), blocks.alias("blocks"))
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                "node", "weight", "buckets", "payload", "block")
    )
    dealt = cells.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "node")
    kind = dict(members.dtypes)["node"]
    run = _compare_cells(same, {"binary": pa.binary(), "bigint": pa.int64()}[kind])
    return stored(dealt.mapInArrow(run, f"node {kind}, lead {kind}, links bigint"), "bucket-links")
