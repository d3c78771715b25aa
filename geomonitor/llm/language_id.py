"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's sample text. The
better the language fits, the longer the phrases and the fewer of them are needed. Phrases
are followed in a suffix automaton of the sample, for many stretches of text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import text_slices

UNDETERMINED = "und"
STRETCH = 256

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def _symbols(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of lower-cased text with every run of other characters as one space; their positions."""
    letter = _LETTER[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    where = np.flatnonzero(keep)
    return np.where(letter[where], data[where], 32), where


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``text``; state 0 starts."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    return moves


class _Parser:
    """Counts phrases against one language's sample."""

    def __init__(self, sample: str):
        text, _ = _symbols(np.frombuffer(sample.lower().encode(), np.uint8))
        moves = suffix_automaton(text.astype(np.uint8).tobytes())
        known = np.unique(text)
        # Column 0 stands for the end of a stretch, the last one for symbols the sample lacks.
        self.column = np.full(256, len(known) + 1, np.int32)
        self.column[known] = np.arange(1, len(known) + 1)
        self.width = len(known) + 2
        fresh = np.zeros(self.width, np.int32)
        for symbol, state in moves[0].items():
            fresh[self.column[symbol]] = state * self.width
        table = np.tile(-1 - fresh, (len(moves), 1))
        states = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        symbols = np.fromiter((s for m in moves for s in m), np.int64)
        table[states, self.column[symbols]] = np.fromiter((t for m in moves for t in m.values()), np.int64) * self.width
        table[:, 0] = np.arange(len(moves)) * self.width
        self.table = table.ravel().astype(np.int32)
        self.cost = float(np.log2(max(len(text), 2)))

    def phrases(self, stretches: np.ndarray) -> np.ndarray:
        """Phrases of each column of ``stretches`` (symbols from top to bottom, 0 after the end)."""
        state = np.zeros(stretches.shape[1], np.int32)
        count = np.ones(stretches.shape[1], np.int64)
        columns = self.column[stretches]
        columns[stretches == 0] = 0
        for row in columns:
            state = self.table[state + row]
            broken = state < 0
            count += broken
            state = np.where(broken, -1 - state, state)
        return count


@lru_cache(maxsize=2)
def _parsers(samples: tuple[str, ...]) -> list[_Parser]:
    return [_Parser(s) for s in samples]


def _costs(texts: pa.Array, parsers: list[_Parser]) -> np.ndarray:
    """Description length of each text under each sample: an array ``(texts, samples)``."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]] if ends[-1] > ends[0] else np.empty(0, np.uint8)
    symbols, where = _symbols(data)
    ends = np.searchsorted(where, ends - ends[0])
    parts = -(-np.diff(ends) // STRETCH)
    owner = np.repeat(np.arange(len(texts)), parts)
    first = np.concatenate([[0], np.cumsum(parts)])[:-1]
    starts = ends[owner] + (np.arange(len(owner)) - first[owner]) * STRETCH
    at = starts[None, :] + np.arange(STRETCH)[:, None]
    stretches = np.where(at < ends[owner + 1][None, :], symbols[np.minimum(at, max(len(symbols) - 1, 0))], 0) if len(owner) else np.empty((STRETCH, 0), np.int64)
    return np.stack([np.bincount(owner, p.phrases(stretches), len(texts)) * p.cost for p in parsers], axis=1)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _labels(texts: pa.Array, languages: list[str], parsers: list[_Parser]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text of a slice."""
    known = [_has_letter(t.as_py()) for t in texts]
    if not parsers:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    costs = _costs(pc.utf8_lower(texts), parsers)
    every = np.arange(len(texts))
    best = costs.argmin(axis=1)
    low = costs[every, best]
    costs[every, best] = np.inf
    rest = costs.min(axis=1)
    margin = np.where(np.isfinite(rest), 1 - low / np.maximum(rest, 1e-9), 1.0)
    return [languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, np.clip(margin, 0, 1), 0.0)


def language_samples(labelled: DataFrame, sample_rows: int = 300, sample_chars: int = 40_000) -> dict[str, str]:
    """Sample text per language, from ``doc_id``, ``text`` and ``lang`` of labelled documents.

    About ``sample_rows`` random documents per language are looked at, and whole texts of them
    are taken until ``sample_chars`` characters are reached; a text above an eighth of that is
    used only where shorter ones do not suffice. Both bounds hold at any input size.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", F.col("lang").alias("language"))
    counts = usable.groupBy("language").count()
    draw = (F.xxhash64("doc_id", F.lit(1)) / F.lit(2.0**64) + 0.5).alias("draw")
    chance = F.broadcast(counts.select("language", (F.lit(float(sample_rows)) / F.col("count")).alias("chance")))
    drawn = usable.select("*", draw).join(chance, "language").where("draw <= chance").dropDuplicates(["language", "text"])
    order = Window.partitionBy("language").orderBy(F.length("text") > sample_chars // 8, "draw", "text")
    taken = drawn.withColumn("before", F.sum(F.length("text")).over(order) - F.length("text")).where(F.col("before") < sample_chars)
    samples: dict[str, str] = {}
    for row in taken.orderBy("language", "before").select("language", F.substring("text", 1, sample_chars).alias("text")).collect():
        samples[row.language] = (samples.get(row.language, "") + "\n" + row.text)[:sample_chars]
    return samples


def identify_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Language of every text of ``docs``: ``doc_id``, ``lang_pred`` and ``score``.

    ``samples`` holds text per language (see ``language_samples``). The language that describes
    the text with the fewest phrases, weighted by the logarithm of its sample's length, wins; for
    ties, the first by name. ``score`` is the share of that cost which the runner-up adds, 0 to 1
    (1 with a single language). A text that is null or has no letter is ``und`` with score 0, as
    is every text when there are no samples. Other columns are ignored.
    """
    languages = sorted(samples)
    texts = tuple(samples[k] for k in languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, own in text_slices(batch.column("text")):
                names, scores = _labels(own, languages, _parsers(texts))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(own)), pa.array(names), pa.array(scores)],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """The rows of ``docs`` whose text has a language; ``und`` texts go.

    ``samples`` must not be empty unless ``docs`` has no labelled text; then every row stays.
    """
    if not samples:
        return docs
    languages = sorted(samples)
    texts = tuple(samples[k] for k in languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, own in text_slices(batch.column("text")):
                names, _ = _labels(own, languages, _parsers(texts))
                yield batch.slice(start, len(own)).filter(pa.array([n != UNDETERMINED for n in names]))

    return docs.mapInArrow(run, docs.schema)
