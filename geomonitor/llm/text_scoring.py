"""Log-likelihood of whole documents under a language model of the corpus.

A recurrent model predicts the frequent words and the event of any other word; which other word
it is follows its frequency in the whole training corpus. So every text has a probability.
The model learns from all training texts: tasks train copies of it on their own texts, and the
copies are averaged after each round.
Word counts stay in a distributed table: documents are dealt into blocks, each block asks for the
counts of its distinct words, and these meet the block's texts again in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .recurrent_lm import MEMBERS, RecurrentModel, score, train
from .tables import stored
from .words import ALL_BUT_SPACE, hash_words, text_slices

#: Stands for the end of a text in counts. No word has this hash but by a chance of 1 in 2^64.
END = 0
OTHER = 1
#: Parameters of the model that are averaged together.
CHUNK = 4096


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of each text with its end after them, and where each text starts."""
    words = hash_words(texts, ALL_BUT_SPACE)
    offsets = words.offsets + np.arange(len(words.offsets))
    out = np.full(offsets[-1], END, np.int64)
    inner = np.ones(len(out), bool)
    inner[offsets[1:] - 1] = False
    out[inner] = words.hashes.view(np.int64)
    return out, offsets


def _all_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [_tokens(texts) for _, texts in text_slices(column)]
    if not parts:
        return np.empty(0, np.int64), np.zeros(1, np.int64)
    lengths = np.concatenate([np.diff(offsets) for _, offsets in parts])
    return np.concatenate([t for t, _ in parts]), np.concatenate([[0], np.cumsum(lengths)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, n = np.unique(_all_tokens(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word, by its hash, occurs in ``texts``; text ends count as ``END``."""
    return stored(texts.select("text").mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")


class Vocabulary:
    """Numbers of the frequent words (2 and up), of the text end (0) and of all others (1)."""

    def __init__(self, words: list[int]):
        self.words = np.sort(np.array(words, np.int64))

    def numbers(self, tokens: np.ndarray, by_rank: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.where(tokens == END, 0, OTHER)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(tokens == END, 0, np.where(self.words[at] == tokens, by_rank[at], OTHER))


def _fit(shared: Broadcast, vocabulary: Vocabulary, by_rank: np.ndarray, rate: float) -> Callable:
    """Train a copy of the shared model on a task's texts and return it in chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = RecurrentModel(*(p.copy() for p in shared.value.parameters()))
        used = train(model, (vocabulary.numbers(_tokens(texts)[0], by_rank) for batch in batches for _, texts in text_slices(batch.column("text"))), rate)
        if used:
            flat = np.concatenate([p.ravel() for p in model.parameters()])
            chunks = [flat[k:k + CHUNK].tobytes() for k in range(0, len(flat), CHUNK)]
            yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(len(chunks)), pa.int32()), "words": pa.array([used] * len(chunks), pa.int64()), "data": chunks})

    return run


def _average(copies: pa.Table) -> pa.Table:
    """One chunk of the averaged model; each copy counts by the words it has seen."""
    words = copies.column("words").to_numpy()
    total = sum(np.frombuffer(d.as_py(), np.float32) * (n / words.sum()) for d, n in zip(copies.column("data"), words))
    return pa.table({"chunk": copies.column("chunk").slice(0, 1), "words": pa.array([words.sum()], pa.int64()), "data": [total.astype(np.float32).tobytes()]})


def fit_model(training: DataFrame, vocabulary: Vocabulary, by_rank: np.ndarray, frequencies: np.ndarray, rounds: int = 3,
              units: int = 32) -> tuple[RecurrentModel, int]:
    """A model trained on every text of ``training``, and the number of words it was trained on.

    Each round takes its share of the texts, so the rounds together take each text once.
    """
    model, used = RecurrentModel.start(frequencies, units, 3), 0
    share = F.pmod(F.xxhash64("text", F.lit(5)), F.lit(rounds))
    for k in range(rounds):
        texts = training.select("text").where(share == k)
        shared = training.sparkSession.sparkContext.broadcast(model)
        schema = "chunk int, words bigint, data binary"
        found = texts.mapInArrow(_fit(shared, vocabulary, by_rank, 0.005 * (1 - k / rounds)), schema).groupBy("chunk").applyInArrow(_average, schema).collect()
        shared.unpersist()
        if found:
            flat = np.concatenate([np.frombuffer(r.data, np.float32) for r in sorted(found, key=lambda r: r.chunk)])
            ends = np.cumsum([p.size for p in model.parameters()])
            model = RecurrentModel(*(x.reshape(p.shape) for x, p in zip(np.split(flat, ends[:-1]), model.parameters())))
            used += found[0].words
    return model, used


def score_texts(docs: DataFrame, training: DataFrame, frequent: int = 64 * MEMBERS, block_chars: int = 24_000_000) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``; null: empty) with a model of ``training``.

    Word counts and the recurrent part cover all of ``training``. Words are runs without white space, in ASCII lower case; each text has one more token for its end.

    Returns a row per row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (all training tokens), ``base_score`` (log10 probability under word frequencies
    with one added to each count and one unseen word) and ``score`` (log10 probability under the
    model). Without training texts every word is unseen.
    """
    spark = docs.sparkSession
    counts = word_counts(training)
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(frequent - 2).collect()
    ends = counts.where(F.col("word") == END).first()
    vocabulary = Vocabulary([r.word for r in top])
    rank = {r.word: k + 2 for k, r in enumerate(top)}
    by_rank = np.array([rank[w] for w in vocabulary.words.tolist()], np.int64)
    other = totals[0] - sum(r.n for r in top) - (ends.n if ends else 0)
    frequencies = np.array([ends.n if ends else 1, other + 1, *(r.n for r in top)], np.float64)
    other_types = totals[1] - len(top) - (1 if ends else 0)

    model, _ = fit_model(training, vocabulary, by_rank, frequencies)
    shared = spark.sparkContext.broadcast(model)

    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    # The partitions grow with the blocks, so that few blocks meet in one task.
    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(size / block_chars))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text") \
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int")).repartition(4 * blocks, "block")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("block").to_numpy()
            for b in np.unique(block):
                words = np.unique(_all_tokens(batch.column("text").filter(pa.array(block == b)))[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), b, np.int32)), pa.array(words)], names=["block", "word"])

    known = rows.mapInArrow(ask, "block int, word bigint").distinct().join(counts, "word").select("block", "word", "n")
    base_total, other_total = math.log10(totals[0] + totals[1] + 1), math.log10(other + other_types + 1)
    train_tokens = int(totals[0])

    def rate(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, offsets = _all_tokens(texts.column("text").combine_chunks())
        words, n = answers.column("word").to_numpy(), answers.column("n").to_numpy()
        order = np.argsort(words)
        words, n = np.append(words[order], np.iinfo(np.int64).max), np.append(n[order], 0)
        at = np.searchsorted(words, tokens)
        seen = np.where(words[at] == tokens, n[at], 0)
        frequency = np.log10(seen + 1)
        numbers = vocabulary.numbers(tokens, by_rank)
        add = lambda values: np.add.reduceat(values, offsets[:-1])
        found = score(shared.value, numbers, offsets) / math.log(10) + add(np.where(numbers == OTHER, frequency - other_total, 0.0))
        return pa.table({
            "doc_id": texts.column("doc_id"), "n_tokens": np.diff(offsets), "n_known": add((seen > 0).astype(np.int64)),
            "train_tokens": np.full(len(found), train_tokens), "base_score": add(frequency - base_total), "score": found})

    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        rate, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
