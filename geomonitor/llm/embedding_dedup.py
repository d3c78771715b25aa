"""Near-duplicate embeddings through a forest of random-projection trees.

Every tree splits the vectors of a label again and again at the median of a random
projection. Vectors close to a split go to both sides, so close pairs rarely part. Splitting
ends when a leaf is small, or when the spill would put most of it on both sides: then its
vectors are near-duplicates of each other already. Vectors are compared within leaves, by
exact cosine in double precision, and links are united into components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bucket_links import bucket_links
from .components import components
from .tables import stored


def _usable(vector: list | None) -> np.ndarray | None:
    """The vector in double precision, or None if no cosine is defined for it."""
    if not vector or any(x is None for x in vector):
        return None
    out = np.asarray(vector, np.float64)
    return out if np.isfinite(out).all() and out.any() else None


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _project(trees: int, depth: int, seed: int) -> Callable:
    """Map vectors to a key of their value, and their projection for every tree and level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            size = batch.num_rows
            keys: list[bytes | None] = [None] * size
            values: list[bytes | None] = [None] * size
            projections: list[list | None] = [None] * size
            by_width: dict[int, list[int]] = {}
            vectors = [_usable(v) for v in batch.column("vector").to_pylist()]
            for k, vector in enumerate(vectors):
                if vector is not None:
                    values[k] = vector.tobytes()
                    keys[k] = hashlib.blake2b(values[k], digest_size=16).digest()
                    by_width.setdefault(len(vector), []).append(k)
            for width, rows in by_width.items():
                if width not in directions:
                    directions[width] = np.random.default_rng([seed, width]).standard_normal((width, trees * depth))
                found = _unit(np.stack([vectors[k] for k in rows])) @ directions[width]
                for k, row in zip(rows, found.astype(np.float32).reshape(-1, trees, depth)):
                    projections[k] = row.tolist()
            width = [None if v is None else len(v) for v in vectors]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(keys, pa.binary()), pa.array(width, pa.int32()),
                 pa.array(values, pa.binary()), pa.array(projections, pa.list_(pa.list_(pa.float32())))],
                names=["vec_id", "label", "value_key", "width", "payload", "projections"])

    return run


def cosine_at_least(threshold: float) -> Callable[[list[bytes]], np.ndarray]:
    """Comparison of vectors, given as bytes of doubles, by cosine."""

    def same(payloads: list[bytes]) -> np.ndarray:
        unit = _unit(np.stack([np.frombuffer(p, np.float64) for p in payloads]))
        return unit @ unit.T >= threshold

    return same


def _forest(classes: DataFrame, trees: int, depth: int, leaf_size: int, spill: float) -> DataFrame:
    """``(node, keys)``: the leaves of every vector in all trees."""
    rows = stored(classes.select("node", F.posexplode("projections").alias("tree", "p"), "label", "width")
                  .select("node", F.xxhash64("tree", "label", "width").alias("leaf"), "p"), "forest")
    for level in range(depth):
        large = rows.groupBy("leaf").agg(
            F.count("*").alias("n"), F.percentile_approx(F.col("p")[level], [0.25, 0.5, 0.75], 1000).alias("q")).where(F.col("n") > leaf_size)
        if large.isEmpty():
            break
        cut = F.col("q")[1]
        splits = large.where((F.col("q")[0] < cut - spill) & (F.col("q")[2] > cut + spill)).select("leaf", cut.alias("cut"))
        here = F.col("p")[level]
        sides = F.when(F.col("cut").isNull(), F.array("leaf")).when(here < F.col("cut") - spill, F.array(F.xxhash64("leaf", F.lit(0)))) \
            .when(here > F.col("cut") + spill, F.array(F.xxhash64("leaf", F.lit(1)))) \
            .otherwise(F.array(F.xxhash64("leaf", F.lit(0)), F.xxhash64("leaf", F.lit(1))))
        rows = stored(rows.join(splits, "leaf", "left").select("node", F.explode(sides).alias("leaf"), "p"), "forest")
    return rows.groupBy("node").agg(F.collect_set("leaf").alias("keys"))


def similar_vectors(vectors: DataFrame, threshold: float = 0.98, trees: int = 6, depth: int = 16,
                    leaf_size: int = 500, seed: int = 7) -> DataFrame:
    """Link vectors of equal, non-null ``label`` whose cosine is ``threshold`` or more.

    ``vectors`` needs ``vec_id`` (bigint), ``embedding`` (array of floats or doubles) and
    ``label``; other columns are ignored. Returns a row per row of ``vectors``: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable
    by links, itself included) and ``kept`` (it is that smallest one).

    Vectors that are null, empty or zero, or hold null or non-finite components, and vectors
    without a label link with nothing; so do vectors of different length. Equal vectors are
    compared once and count as linked to each other.
    """
    # Two vectors at the threshold are this far apart on the unit sphere.
    distance = math.sqrt(2 - 2 * threshold)
    source = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                            F.col("embedding").cast("array<double>").alias("vector"))
    table = stored(
        source.mapInArrow(_project(trees, depth, seed), "vec_id bigint, label string, value_key binary, width int, payload binary, projections array<array<float>>")
        .withColumn("node", F.when(F.col("label").isNotNull() & F.col("value_key").isNotNull(), F.unhex(F.md5(F.concat("value_key", F.encode("label", "UTF-8"))))))
        .drop("value_key"), "vectors")
    pick = F.xxhash64("vec_id")
    classes = table.where("node is not null").groupBy("node").agg(
        F.count("*").alias("weight"), F.min(pick).alias("pick"), F.min("vec_id").alias("first_id"),
        F.first("label").alias("label"), F.first("width").alias("width"), F.first("projections").alias("projections"))
    leaves = _forest(classes, trees, depth, leaf_size, distance / 2)
    links = bucket_links(classes.select("node", "weight", "pick").join(leaves, "node"),
                         table.select("node", pick.alias("pick"), "payload"), cosine_at_least(threshold), on=("node", "pick"))
    groups = components(links, "node", "lead")
    partners = links.groupBy("node").agg(F.sum("links").alias("links"))
    single = classes.select("node", "weight", "first_id").join(partners, "node", "left").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    lead = single.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = single.join(lead, "component").select("node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    rows = table.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return rows.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
