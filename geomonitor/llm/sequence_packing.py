"""Packing of tokenized documents into training sequences of fixed capacity."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .packing import plan_sequences, seat, seats
from .tables import stored
from .tokens import word_ids
from .words import text_slices


def _pieces(definition: Broadcast, capacity: int, end_id: int, keep_ids: bool) -> Callable:
    end = np.array([end_id], "<u4").tobytes()
    size = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(definition.value).encode
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for start, texts in text_slices(batch.column("text")):
                rows = []
                for doc_id, text in zip(doc_ids[start:], texts.cast(pa.large_binary()).to_pylist()):
                    ids = encode(text) + end
                    for piece, at in enumerate(range(0, len(ids), size)):
                        own = ids[at:at + size]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), own if keep_ids else None))
                columns = zip(*rows)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Pack all documents of ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    A document is its token ids and ``end_id``; a null text is empty and gives ``end_id`` alone.
    Only documents above the capacity are cut, into pieces of ``capacity`` and a last shorter
    one. ``tokenizer_path`` is a tokenizer definition on the machine that starts the job.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (place in the sequence,
    without gaps). With ``keep_ids``, ``ids`` holds the piece's ids as little-endian 32-bit
    values. Repeated rows are packed as often as they occur. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    pieces = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _pieces(definition, capacity, end_id, keep_ids),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"), "pieces")
    # Pieces of one length are numbered part by part, so a frequent length is no single task's work.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)).cast("int"))
    by_part = stored(dealt.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    before = by_part.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    # At most one row per length, and lengths end at the capacity.
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    table = spark.sparkContext.broadcast(seats(plan_sequences(counts, capacity)))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = seat(table.value, length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32", "start")
    numbered = dealt.withColumn("number", F.row_number().over(order) - 1).join(before, ["length", "part"]) \
        .withColumn("at", place("length", F.col("before") + F.col("number")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"]
    return numbered.select(*columns, *["ids"] * keep_ids)
