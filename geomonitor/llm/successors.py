"""Each document together with the one that follows it by id.

The documents are dealt into ranges of ids and sorted there. The first document of a range is
also sent to the range before it, so no task needs more than its own range and nothing is
ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_next(docs: DataFrame, function: Callable[[list, list[str], list[str]], pa.RecordBatch], schema: str, batch_chars: int = 1 << 20) -> DataFrame:
    """Apply ``function(ids, texts, next_texts)`` to all documents, some at a time.

    The order is by ``doc_id``, nulls first, then by a hash of the text; the first document
    follows the last one. Null texts count as empty. ``docs`` needs ``doc_id`` and ``text``.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.where("doc_id is not null").approxQuantile("place", [k / parts for k in range(1, parts)], 0.25 / parts)
    ranges = Bucketizer(splits=[float("-inf"), *sorted(set(cuts)), float("inf")], inputCol="place", outputCol="range")
    ranged = ranges.transform(rows).withColumn("range", F.col("range").cast("int")).drop("place")
    # At most one row per range.
    first = ranged.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("set"), "doc_id")).alias("first")).orderBy("range").collect()
    before = {row.range: first[k - 1].range for k, row in enumerate(first)}
    heads = docs.sparkSession.createDataFrame(
        [(row.range, row.first.doc_id, before[row.range]) for row in first],
        T.StructType([T.StructField("head_range", T.IntegerType()), T.StructField("head_id", T.LongType()), T.StructField("before", T.IntegerType())]))
    is_head = (F.col("range") == F.col("head_range")) & F.col("doc_id").eqNullSafe(F.col("head_id"))
    own = F.struct(F.col("range").alias("at"), F.lit(False).alias("ahead"))
    dealt = ranged.join(F.broadcast(heads), is_head, "left").select(
        "doc_id", "text", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("before").alias("at"), F.lit(True).alias("ahead"))))).alias("to")) \
        .select("to.at", "to.ahead", "doc_id", "text")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        at, waiting, closed = None, None, False
        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("at", "ahead", "doc_id", "text"))):
                if row[0] != at:
                    at, waiting, closed = row[0], None, False
                if closed:
                    continue
                if waiting:
                    yield waiting[2], waiting[3], row[3]
                waiting, closed = row, row[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, chars = [], 0
        for triple in pairs(batches):
            some.append(triple)
            chars += len(triple[1])
            if chars >= batch_chars:
                yield function(*map(list, zip(*some)))
                some, chars = [], 0
        if some:
            yield function(*map(list, zip(*some)))

    return dealt.repartition("at").sortWithinPartitions("at", "ahead", F.col("doc_id").asc_nulls_first(), F.xxhash64("text")).mapInArrow(run, schema)
