"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)`` and returns a DataFrame;
all but the last return the columns of ``docs``. ``run`` applies them to the ``documents``
table, storing each result before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomonitor.llm.jaccard_join import keep_one_of_each
from geomonitor.llm.language_id import keep_identified, language_samples
from geomonitor.llm.personal_data import mask_personal_data
from geomonitor.llm.sequence_packing import pack_documents
from geomonitor.llm.source_mixing import apply_mix
from geomonitor.llm.tables import corpus_table, prepared, stored
from geomonitor.llm.tokens import default_tokenizer


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters."""
    prepared(spark)
    return keep_identified(docs, language_samples(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    prepared(spark)
    return keep_one_of_each(docs)


def mask_identities(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in texts by its kind; every document stays."""
    prepared(spark)
    return mask_personal_data(docs)


def weigh_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their share of the words."""
    prepared(spark)
    return apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    prepared(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("keep_known_languages", keep_known_languages),
    ("drop_near_copies", drop_near_copies),
    ("mask_identities", mask_identities),
    ("weigh_sources", weigh_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
