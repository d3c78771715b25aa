"""Fill-in-the-middle training texts.

A document is cut into units, letter runs and single other characters, at two random places.
The model sees what stands before and after the middle, and learns to write the middle. The
places and the form depend on a seed and the document's id alone, so every run gives the same
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A unit; units may not be split.
UNIT = "([A-Za-z]+|[^A-Za-z])"
#: Ends each unit while a text is being cut. No UTF-8 text holds this byte.
_END = b"\xff"

SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def _draw(seed: int, number: int) -> Column:
    """One of the eight 32-bit random numbers of a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")


def _joined(units: pa.Array, keep: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The kept units of all texts, joined again text by text; text ``k`` has ``counts[k]`` of them."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), units.filter(pa.array(keep)))
    return pc.binary_join(lists, b"").view(pa.string())


def _rearrange(doc_ids: pa.Array, texts: pa.Array, form: pa.Array, draws: list[np.ndarray]) -> pa.RecordBatch:
    ended = pc.replace_substring_regex(texts, pattern=UNIT, replacement=b"\\1" + _END)
    lists = pc.split_pattern(ended.view(pa.binary()), pattern=_END)
    # Each list ends with an empty unit, which falls to the suffix.
    n = pc.list_value_length(lists).to_numpy().astype(np.int64) - 1
    low, high = np.sort([draw % (n + 1) for draw in draws], axis=0)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    ordinal = np.arange(len(units)) - (np.cumsum(n + 1) - n - 1)[parents]
    before, after = ordinal < low[parents], ordinal >= high[parents]
    prefix, suffix = _joined(units, before, low), _joined(units, after, n + 1 - high)
    middle = _joined(units, ~(before | after), high - low)
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    plain = pc.equal(form, "plain")
    unless_plain = lambda part: pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(n), form, unless_plain(prefix), unless_plain(middle),
         pc.if_else(plain, texts, pc.if_else(pc.equal(form, "spm"), spm, psm))],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            rows = batch.slice(start, len(texts))
            yield _rearrange(rows.column("doc_id"), texts.cast(pa.string()), rows.column("form"),
                             [rows.column(name).to_numpy() for name in ("first", "second")])


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange whole texts of ``docs`` (``doc_id``, ``text``) for training on their middle.

    Of 100 documents, ``rearranged`` are cut in three; of 100 of those, ``suffix_first`` take the
    form ``spm``, suffix before prefix, and the others ``psm``. The rest stay ``plain``, and so do
    null texts (taken as empty), empty texts and texts that hold one of the marks. A piece may be
    empty. Repeated rows give repeated results; a null ``doc_id`` draws as an id without digits.

    Returns per row ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars``
    (null if plain) and ``output``. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (_draw(seed, 2) % 100 >= rearranged), "plain")
            .when(_draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm"))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), form.alias("form"),
                       _draw(seed, 0).alias("first"), _draw(seed, 1).alias("second")).mapInArrow(_run, SCHEMA)


def restored_text(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The original text of an output of ``fill_in_middle``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    first, second, third = (F.get(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1), F.lit(k)) for k in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, third, second))
            .when(form == "spm", F.concat(second, third, first)).otherwise(output))
