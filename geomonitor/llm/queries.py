"""Queries that apply the corpus operators to the tables of a table root.

Each takes ``(spark, root)``, works on the whole table and returns a DataFrame.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .embedding_dedup import similar_vectors
from .fill_in_middle import fill_in_middle, restored_text
from .fingerprints import as_text, fingerprints_of, likeness
from .jaccard_join import similar_documents
from .language_id import identify_languages, language_samples
from .license_templates import scan_licenses
from .paragraph_dedup import repeated_passages
from .personal_data import BASE_KINDS, find_personal_data, spans_as_text
from .sequence_packing import pack_documents
from .source_mixing import mix_sources
from .successors import with_next
from .tables import corpus_table
from .text_scoring import score_texts
from .tokens import default_tokenizer


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its class of near-copies and the number of documents it is linked to."""
    return similar_documents(corpus_table(spark, root, "documents")).drop("text_key")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding, its component of near-duplicates within its label."""
    return similar_vectors(corpus_table(spark, root, "embeddings"))


def _fold(divisor: int):
    """Remainder that sets documents aside for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the labels of three quarters of them."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    samples = language_samples(docs.where(~held_out))
    return identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to a mix of sources with set weights."""
    return mix_sources(corpus_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses of every document: a complete wording scores 1, a sentence naming a license 0.75, a phrase alone 0.5."""
    found = scan_licenses(corpus_table(spark, root, "documents"))
    places, notices = F.col("phrase_places"), F.col("notice_labels")
    return found.select(
        "doc_id", "n_words", F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", notices)), ",").alias("labels"),
        F.when(F.size("license_labels") > 0, 1.0).when(F.size(notices) > 0, 0.75).when(F.size(places) > 0, 0.5).otherwise(0.0).alias("score"))


def _edit_and_compare(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, following)]
    own, other, after = (fingerprints_of(t) for t in (texts, edited, following))
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array(as_text(own)), pa.array(as_text(other)), pa.array(likeness(own, other)), pa.array(likeness(own, after)),
    ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def edit_robustness(spark: SparkSession, root: str) -> DataFrame:
    """How a document's fingerprint holds when the last quarter of its text is overwritten.

    The new end comes from the start of the next document by id.
    """
    return with_next(corpus_table(spark, root, "documents"), _edit_and_compare,
                     "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def token_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(corpus_table(spark, root, "documents"), default_tokenizer())


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and places by form, and all places found."""
    found = find_personal_data(corpus_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(spans_as_text("base"), 256).alias("base_sha256"), spans_as_text("spans").alias("spans"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document under a model of six sevenths of them."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that stand in several documents, by document."""
    return repeated_passages(corpus_table(spark, root, "documents"))


def middle_filling(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for training on its middle, and its text rebuilt from the result."""
    rows = fill_in_middle(corpus_table(spark, root, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"))
