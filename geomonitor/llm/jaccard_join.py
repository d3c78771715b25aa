"""Similarity join of documents on the Jaccard similarity of their word n-grams.

The candidate search follows the chosen-path method. A document is its set of n-grams. In
every run, sets are split into buckets by one n-gram that a random function of the bucket's
path chooses from each set; two sets of similarity s choose the same one with probability s.
Buckets that are still too large are split again by the next choice. The remaining buckets
are compared in full, with exact similarities. Runs are repeated until a pair at the threshold
is found with at least the wanted recall, even where every bucket had to be split to the
greatest depth.

Documents with equal n-gram sets are one class and are compared once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bucket_links import bucket_links, jaccard_at_least
from .components import components
from .tables import never_null, stored
from .words import hash_shingles, hash_words, mix, shingle_sets, text_slices


def runs_needed(threshold: float, recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met in a bucket with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth)))


def chosen_paths(sets: list[np.ndarray], runs: int, depth: int) -> np.ndarray:
    """Bucket of each non-empty set after every choice: an array ``(sets, runs, depth)``."""
    values = np.concatenate(sets).astype(np.uint64)
    lengths = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    out = np.empty((len(sets), runs, depth), np.uint64)
    for run in range(runs):
        path = np.full(len(sets), mix(np.array([run + 1], np.uint64))[0])
        for level in range(depth):
            rank = (values + np.repeat(path, lengths)) * np.uint64(0xD6E8FEB86659FD93)
            rank ^= rank >> np.uint64(32)
            rank *= np.uint64(0xD6E8FEB86659FD93)
            path = mix(np.minimum.reduceat(rank, starts) + path)
            out[:, run, level] = path
    return out.view(np.int64)


def _sketch(n: int, runs: int, depth: int) -> Callable:
    """Map documents to the key of their n-gram set and its paths; no key without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                sets = shingle_sets(hash_shingles(hash_words(texts), n))
                full = [k for k, s in enumerate(sets) if len(s)]
                keys: list[bytes | None] = [None] * len(sets)
                paths: list[list | None] = [None] * len(sets)
                if full:
                    for k, path in zip(full, chosen_paths([sets[k] for k in full], runs, depth)):
                        keys[k] = hashlib.blake2b(sets[k].tobytes(), digest_size=16).digest()
                        paths[k] = path.tolist()
                rows = batch.slice(start, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array(keys, pa.binary()),
                     pa.array(paths, pa.list_(pa.list_(pa.int64())))],
                    names=["doc_id", "text_key", "node", "paths"])

    return run


def _payload(n: int) -> Callable:
    """Map documents to their n-gram set as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                sets = [s.tobytes() for s in shingle_sets(hash_shingles(hash_words(texts), n))]
                keys = [hashlib.blake2b(s, digest_size=16).digest() if s else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.binary()), batch.column("pick").slice(start, len(sets)), pa.array(sets, pa.binary())],
                    names=["node", "pick", "payload"])

    return run


def _leaves(classes: DataFrame, depth: int, bucket_size: int) -> DataFrame:
    """Per class, the bucket that each run ends in: split while more than ``bucket_size`` share it."""
    runs = classes.select("node", F.explode("paths").alias("path"))
    large = runs.select(F.explode("path").alias("leaf")).groupBy("leaf").count().where(F.col("count") > bucket_size).select("leaf", F.lit(True).alias("large"))
    leaves = runs.withColumn("leaf", F.col("path")[0])
    for level in range(1, depth):
        leaves = leaves.join(large, "leaf", "left").select("node", "path", F.when(F.col("large"), F.col("path")[level]).otherwise(F.col("leaf")).alias("leaf"))
    return leaves.groupBy("node").agg(F.collect_set("leaf").alias("keys"))


def similar_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.99,
                      depth: int = 3, bucket_size: int = 1000) -> DataFrame:
    """Find every pair of documents whose sets of ``n``-word grams have Jaccard similarity
    ``threshold`` or more.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns a row per
    row of ``docs``:

    * ``doc_id``, and ``text_key`` (hash of the text), which tell rows of one id apart;
    * ``class_id``: smallest ``doc_id`` among the documents reachable by links, itself included;
    * ``n_links``: number of other documents that this one is directly linked to;
    * ``kept``: whether the row stands for its class (copies with the same id and text all do).

    A null or empty text, or one without words, links with nothing and is kept. Texts of fewer
    than ``n`` words link when all their words are equal. Rows repeated in full count as copies.
    Where a whole class has null ids, ``class_id`` is null and one text stands for the class.
    """
    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    runs = runs_needed(threshold, recall, depth)
    sketches = stored(source.mapInArrow(_sketch(n, runs, depth), "doc_id bigint, text_key bigint, node binary, paths array<array<bigint>>"), "sketches")
    pick = F.xxhash64("doc_id")
    classes = sketches.where("node is not null").groupBy("node").agg(
        F.count("*").alias("weight"), F.min(pick).alias("pick"), F.first("paths").alias("paths"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unset"), "doc_id", "text_key")).alias("first"))
    members = classes.select("node", "weight", "pick").join(_leaves(classes.select("node", "paths"), depth, bucket_size), "node")
    payloads = source.select("text", pick.alias("pick")).mapInArrow(_payload(n), "node binary, pick bigint, payload binary")
    links = bucket_links(members, payloads, jaccard_at_least(threshold), on=("node", "pick"))
    groups = components(links, "node", "lead")
    partners = links.groupBy("node").agg(F.sum("links").alias("links"))
    single = classes.drop("paths", "pick").join(partners, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # The group's smallest id, and for ties or null ids its smallest text, stand for the group.
    lead = single.groupBy("component").agg(F.min("first").alias("lead"))
    found = single.join(lead, "component").select("node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "lead")
    return sketches.drop("paths").join(found, "node", "left").select(
        "doc_id", "text_key",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("lead.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("node").isNull() | (F.col("doc_id").eqNullSafe(F.col("lead.doc_id")) & (F.col("text_key") == F.col("lead.text_key")))).alias("kept"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near-duplicates: one row of each group found by ``similar_documents``."""
    # The join and the window use the same keys, so the texts move once.
    kept = similar_documents(docs, **options).where("kept").select(never_null("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), never_null("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    one = Window.partitionBy("id", "key").orderBy(F.lit(0))
    return rows.join(kept, ["id", "key"], "left_semi").withColumn("copy", F.row_number().over(one)).where("copy = 1").select("row.*")
