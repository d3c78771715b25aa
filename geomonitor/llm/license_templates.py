"""Licenses found by templates with optional and replaceable parts.

A template is a wording with markup: ``<<optional>>...<<end>>`` may be missing, and
``<<any:n>>`` stands for up to ``n`` words of any kind, such as a version or a holder's name.
Templates are compiled into automata over words. A text carries a wording where an automaton
accepts: all of it outside the markup is there, word for word. A license whose terms were changed
is therefore not taken for the original. Sentences that only name a license are told apart from it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_texts import LICENSE_TEXTS
from .words import hash_words, text_slices, word_hash

#: Label and wording of sentences that name the license of something.
REFERENCES = (
    ("apache-2.0", "licensed under the apache license <<optional>>version<<end>> 2.0"),
    ("apache", "under the <<optional>>terms of the<<end>> apache license"),
    ("mit", "under the <<optional>>terms of the<<end>> mit license"),
    ("gpl", "under the <<optional>>terms of the<<end>> gnu general public license"),
    ("gpl", "under the <<optional>>terms of the<<end>> gpl"),
    ("lgpl", "under the <<optional>>terms of the<<end>> gnu <<optional>>lesser<<end>> <<optional>>library<<end>> general public license <<optional>>version<<end>> <<any:3>> lgpl"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("bsd", "under the <<optional>>terms of the<<end>> <<any:3>> bsd license"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc0", "creative commons <<optional>>cc0<<end>> <<any:3>> public domain dedication"),
    ("cc-by-nc", "licensed under <<optional>>a<<end>> <<optional>>the<<end>> cc by nc"),
    ("cc-by-sa", "licensed under <<optional>>a<<end>> <<optional>>the<<end>> cc by sa"),
    ("cc-by", "creative commons attribution <<any:3>> license"),
    ("proprietary", "copyright <<any:8>> all rights reserved"),
)

#: Phrases that count on their own, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

_MARK = re.compile(r"<<(optional|end|any:\d+)>>|([a-z0-9]+)")


@dataclass
class Automaton:
    """States 0 to ``accept``; ``moves[s]`` maps a word's hash (None: any word) to later states."""

    moves: list[dict[int | None, set[int]]]
    accept: int

    def accepts(self, words: np.ndarray, start: int, end: int) -> bool:
        """Whether the wording starts at word ``start`` and is complete before ``end``."""
        states = {0}
        for at in range(start, end):
            word = int(words[at])
            states = {t for s in states for key in (word, None) for t in self.moves[s].get(key, ())}
            if self.accept in states or not states:
                return bool(states)
        return False


def compile_template(template: str) -> Automaton:
    """The automaton of a template; it must start and end with a mandatory word."""
    steps: list[tuple[int | None, int, bool]] = []
    spans: list[tuple[int, int]] = []
    opened = 0
    for mark, word in _MARK.findall(template.lower()):
        if word:
            steps.append((word_hash(word), len(steps), False))
        elif mark == "optional":
            opened = len(steps)
        elif mark == "end":
            spans.append((opened, len(steps)))
        else:
            for _ in range(int(mark[4:])):
                spans.append((len(steps), len(steps) + 1))
                steps.append((None, len(steps), True))
    skips: list[set[int]] = [{s} for s in range(len(steps) + 1)]
    for state in reversed(range(len(steps))):
        for a, b in spans:
            if a == state:
                skips[state] |= skips[b]
    moves: list[dict[int | None, set[int]]] = [{} for _ in range(len(steps) + 1)]
    for state in range(len(steps)):
        for s in skips[state]:
            if s < len(steps):
                moves[state].setdefault(steps[s][0], set()).add(s + 1)
    return Automaton(moves, len(steps))


def _places(words: np.ndarray, phrase: tuple[int, ...]) -> np.ndarray:
    """Where the words of a phrase stand one after the other."""
    size = len(words) - len(phrase) + 1
    if size <= 0:
        return np.empty(0, np.int64)
    found = words[:size] == np.uint64(phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        found &= words[k:k + size] == np.uint64(word)
    return np.flatnonzero(found)


@lru_cache(maxsize=4)
def _compiled(licenses: tuple, references: tuple) -> dict[int, list[tuple[tuple[str, bool], Automaton]]]:
    """Automata by the hash of the word they start with, each with its label and whether it is a license."""
    by_first: dict[int, list[tuple[tuple[str, bool], Automaton]]] = {}
    for templates, whole in ((licenses, True), (references, False)):
        for label, template in templates:
            automaton = compile_template(template)
            (first,) = automaton.moves[0]
            by_first.setdefault(first, []).append(((label, whole), automaton))
    return by_first


def _scan(licenses: tuple, references: tuple, phrases: tuple) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = _compiled(licenses, references)
        wanted = [(tuple(word_hash(w) for w in phrase.split()), label) for phrase, label in phrases]
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                words = hash_words(texts)
                ends = words.offsets[1:]
                places: dict[int, list[tuple[int, str]]] = {}
                for phrase, label in wanted:
                    for at in _places(words.hashes, phrase).tolist():
                        doc = int(np.searchsorted(ends, at, side="right"))
                        if at + len(phrase) <= ends[doc]:
                            places.setdefault(doc, []).append((at - int(words.offsets[doc]), label))
                notices: dict[int, set[tuple[str, bool]]] = {}
                for first, own in automata.items():
                    # Most words go on to a wrong second word, which is ruled out for all places at once.
                    second = np.array(sorted({k for _, a in own for k in a.moves[1] if k is not None}), np.uint64)
                    at = np.flatnonzero(words.hashes[:-1] == np.uint64(first)) if len(words.hashes) else np.empty(0, np.int64)
                    if all(None not in a.moves[1] for _, a in own):
                        at = at[np.isin(words.hashes[at + 1], second)]
                    for place in at.tolist():
                        doc = int(np.searchsorted(ends, place, side="right"))
                        found = {label for label, a in own if a.accepts(words.hashes, place, int(ends[doc]))}
                        if found:
                            notices.setdefault(doc, set()).update(found)
                size = len(texts)
                base = [sorted(places.get(d, ())) for d in range(size)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, size), pa.array(np.diff(words.offsets)),
                    pa.array([[p for p, _ in b] for b in base], pa.list_(pa.int64())),
                    pa.array([sorted({label for _, label in b}) for b in base], pa.list_(pa.string())),
                    pa.array([sorted({label for label, _ in notices.get(d, ())}) for d in range(size)], pa.list_(pa.string())),
                    pa.array([sorted(label for label, whole in notices.get(d, ()) if whole) for d in range(size)], pa.list_(pa.string())),
                ], names=["doc_id", "n_words", "phrase_places", "phrase_labels", "notice_labels", "license_labels"])

    return run


def scan_licenses(docs: DataFrame, licenses: tuple = LICENSE_TEXTS, references: tuple = REFERENCES, phrases: tuple = PHRASES) -> DataFrame:
    """Licenses, references to them and phrases in every text of ``docs`` (``doc_id``, ``text``; null: empty).

    Returns ``doc_id``, ``n_words``, ``phrase_places`` (first word of every phrase found, from 0,
    ascending), ``phrase_labels``, ``notice_labels`` (licenses and references) and ``license_labels`` (those whose
    complete wording is there), all distinct and sorted. Words are compared
    without regard to ASCII case and to what stands between them. Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _scan(licenses, references, phrases), "doc_id bigint, n_words bigint, phrase_places array<bigint>, phrase_labels array<string>, "
                                              "notice_labels array<string>, license_labels array<string>")
