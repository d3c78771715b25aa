"""Groups of spelling variants in the vocabulary of a corpus.

Two words are near if one edit, a letter inserted, deleted or replaced, turns one into the other.
A word that has a much more frequent near word is taken as a variant of it.

One of the two halves of a word survives an edit. So every word is filed by its first letters and,
read backwards, by its last ones, and is compared only with words filed alike: each block of files
becomes an index of suffix ranks (see ``suffix_ranks``), in which the words are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .suffix_ranks import WordIndex
from .tables import stored

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
#: Letters that words are filed by, at most. Short words are filed by fewer.
FILED_BY = 4
#: Words in one index, on average, and words looked up together.
BLOCK_WORDS = 50_000
LOOKED_UP = 10_000


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters of whole texts, A to Z in lower case.

    Null texts have none. Repeated rows count as often as they occur.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def vocabulary(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Distinct words of at least ``min_length`` letters and how often they occur (``n``), if at least ``min_count`` times."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _filing_length(length: Column) -> Column:
    """Letters that a word of this length is filed by: no more than survive an edit of a word one letter shorter."""
    return F.greatest(F.least(F.floor((length - 1) / 2), F.lit(FILED_BY)), F.lit(0)).cast("int")


def _blocks(words: DataFrame) -> DataFrame:
    """Every word once in the index of a block, and once for each block where it is looked up.

    All that is filed alike is one file; a file with too many words for one block is dealt over
    several, and its words are looked up in each.
    """
    both = words.select(F.explode(F.array(
        F.struct(F.lit(False).alias("mirrored"), F.col("word").alias("read")),
        F.struct(F.lit(True).alias("mirrored"), F.reverse("word").alias("read")))).alias("way"), "word", "n") \
        .select("way.mirrored", "way.read", "word", "n").withColumn("length", F.char_length("read"))
    file = lambda length: F.substring(F.col("read"), F.lit(1), _filing_length(length))
    filed = both.withColumn("file", file(F.col("length")))
    # At most one row for every BLOCK_WORDS words.
    large = filed.groupBy("mirrored", "file").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK_WORDS) \
        .select("mirrored", "file", F.ceil(F.col("size") / BLOCK_WORDS).cast("int").alias("shares"))
    n_blocks = max(1, 2 * words.count() // BLOCK_WORDS)
    block = F.pmod(F.xxhash64("mirrored", "file", "share"), F.lit(n_blocks)).cast("int")
    shares = F.coalesce("shares", F.lit(1))
    indexed = filed.join(F.broadcast(large), ["mirrored", "file"], "left") \
        .withColumn("share", F.pmod(F.xxhash64("word"), shares).cast("int"))
    # Words one letter shorter, as long, or one letter longer may be filed by fewer or more letters.
    files = F.array_distinct(F.array(*(file(F.col("length") + k) for k in (-1, 0, 1))))
    sought = both.withColumn("file", F.explode(files)).join(F.broadcast(large), ["mirrored", "file"], "left") \
        .withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))
    columns = ["mirrored", "read", "word", "n"]
    return indexed.select(block.alias("block"), F.lit(False).alias("sought"), *columns).unionByName(
        sought.select(block.alias("block"), F.lit(True).alias("sought"), *columns).distinct())


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words found in each block: their number, and the most frequent one for each word."""

    def runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = list(zip(*(batch.column(name).to_pylist() for name in ("block", "mirrored", "sought"))))
            start = 0
            for key, same in groupby(keys):
                size = sum(1 for _ in same)
                yield key, batch.slice(start, size)
                start += size

    for (_, mirrored), own in groupby(runs(), lambda run: run[0][:2]):
        index = None
        for sought, some in groupby(own, lambda run: run[0][2]):
            if not sought:
                table = pa.Table.from_batches([batch for _, batch in some]).combine_chunks()
                index, names = WordIndex(table["read"].combine_chunks()), table["word"].combine_chunks()
                counts, order = table["n"].to_numpy(), np.empty(len(names), np.int64)
                order[pc.array_sort_indices(names).to_numpy()] = np.arange(len(names))
            elif index:
                for _, batch in some:
                    for start in range(0, len(batch), LOOKED_UP):
                        words = batch.slice(start, LOOKED_UP)
                        query, near = index.one_edit_away(words.column("read"), mirrored)
                        pairs = pd.DataFrame({"query": query, "near": near, "n": counts[near], "order": order[near]}) \
                            .sort_values(["query", "n", "order"], ascending=[True, False, True]).groupby("query")
                        best = pairs.first()
                        yield pa.RecordBatch.from_arrays(
                            [words.column("word").take(pa.array(best.index.to_numpy())), pa.array(pairs.size().to_numpy(), pa.int64()),
                             names.take(pa.array(best["near"].to_numpy())), pa.array(best["n"].to_numpy(), pa.int64())],
                            names=["word", "n_near", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Words of ``words`` (``word``, ``n``) that have near words: their number, and the most frequent one.

    Of equally frequent ones, the first in code-point order counts. ``word`` must be distinct.
    """
    dealt = _blocks(words).repartition("block", "mirrored").sortWithinPartitions("block", "mirrored", "sought")
    found = dealt.mapInArrow(_look_up, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the end. Each step at least doubles the count, so steps are few."""
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "links")
    while True:
        beyond = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(links.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "links")
        links = further.drop("moved")
        if further.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Group the spelling variants among ``words`` (a row with ``word`` for each occurrence).

    Words with at least ``min_length`` letters that occur at least ``min_count`` times count. A
    word's ``form`` is its most frequent near word, if that is at least ``times`` (2 or more) as
    frequent as the word, else null; of equally frequent ones, the first in code-point order.
    ``root`` is reached by going from form to form, and is the word itself if it has no form.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (number of near words) and ``form_n``
    (how often the form occurs). Null words are ignored, and so are other columns.
    """
    counted = stored(vocabulary(words, min_length, min_count), "vocabulary")
    is_form = F.col("near_n") >= times * F.col("n")
    forms = stored(counted.join(near_words(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
