"""MinHash fingerprints of texts.

A fingerprint keeps, for each of a set of universal hash functions, the smallest hash of the
text's five-word runs. The share of equal places in two fingerprints estimates the Jaccard
similarity of the texts. Fingerprints are written as hexadecimal text, four digits a place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bucket_links import bucket_links, jaccard_at_least
from .words import Words, hash_shingles, hash_words, mix, shingle_sets, text_slices

PLACES = 128
_rng = np.random.default_rng(2024)
_FACTORS = _rng.integers(0, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(0, 2**63, PLACES, dtype=np.uint64)


def minhashes(shingles: Words) -> np.ndarray:
    """One row of ``PLACES`` 16-bit values per text; all 65535 for a text without words."""
    out = np.full((len(shingles.offsets) - 1, PLACES), 65535, np.uint16)
    full = np.flatnonzero(np.diff(shingles.offsets))
    if len(full):
        starts = shingles.offsets[:-1][full]
        values = np.empty_like(shingles.hashes)
        for place in range(PLACES):
            np.multiply(shingles.hashes, _FACTORS[place], out=values)
            values += _TERMS[place]
            out[full, place] = (mix(np.minimum.reduceat(values, starts)) >> np.uint64(48)).astype(np.uint16)
    return out


def fingerprints_of(texts: list[str], n: int = 5) -> np.ndarray:
    return minhashes(hash_shingles(hash_words(pa.array(texts, pa.large_string())), n))


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of texts from rows of their minhashes, 0 to 1."""
    return (a == b).mean(axis=-1)


def as_text(rows: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in rows]


def fingerprint(docs: DataFrame, n: int = 5) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each text of ``docs``; a null text counts as empty.

    Equal texts have equal fingerprints, and so have all texts without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                rows = minhashes(hash_shingles(hash_words(texts), n))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(rows)), pa.array(as_text(rows))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, fingerprint string")


def _class_rows(n: int, rows_per_band: int) -> Callable:
    """Map documents to the bytes of their shingle set and the hashes of their signature bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                shingles = hash_shingles(hash_words(texts), n)
                rows = minhashes(shingles).astype(np.uint64).reshape(len(texts), -1, rows_per_band)
                bands = np.zeros(rows.shape[:2], np.uint64) + np.arange(rows.shape[1], dtype=np.uint64)
                for k in range(rows_per_band):
                    bands = mix(bands * np.uint64(65599) + rows[:, :, k] + np.uint64(1))
                sets = [s.tobytes() for s in shingle_sets(shingles)]
                keys = [b if s else None for b, s in zip(bands.view(np.int64).tolist(), sets)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "payload", "keys"])

    return run


def similar_by_fingerprint(docs: DataFrame, threshold: float = 0.8, n: int = 5, rows_per_band: int = 8) -> DataFrame:
    """Links between documents whose signatures agree in a band and whose exact Jaccard
    similarity is ``threshold`` or more.

    Returns ``(node, lead, links)`` as ``bucket_links`` does, with ``doc_id`` as the node. Each
    ``doc_id`` must be unique and not null. Texts without words link with nothing.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _class_rows(n, rows_per_band), "node bigint, payload binary, keys array<bigint>").where("keys is not null")
    return bucket_links(rows.select("node", F.lit(1).cast("bigint").alias("weight"), "keys"), rows.select("node", "payload"), jaccard_at_least(threshold))
