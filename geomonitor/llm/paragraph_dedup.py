"""Passages that repeat across documents, whole or nearly so.

Paragraphs are lines; very long lines are also cut at places that the words themselves decide, so
that a passage is cut alike wherever it stands. Paragraphs whose MinHash signatures agree in a band
are compared by exact Jaccard similarity, and links are united into clusters. This finds near copies.

Equal text inside other text is found by anchors: runs of ``GRAM`` words whose hash is the smallest
of ``SPAN`` in a row. Texts that have ``GRAM + SPAN - 1`` words in common have an anchor in common
there. From the outer anchors of a passage it grows word by word, as long as another document goes on alike.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bucket_links import bucket_links, jaccard_at_least
from .components import components
from .tables import stored
from .words import Words, hash_runs, hash_shingles, hash_words, mix, shingle_sets, text_slices

REACH = 64
LONG_LINE = 256
NEWLINE = 10
GRAM = 9
SPAN = 17
# Equal text that goes on for more words than this has another anchor there.
BESIDE = SPAN - 1
# Bytes by which a word beside an anchor is told from others.
MARK = 3


def bands_needed(threshold: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` values after which a pair at the threshold collides with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``size`` values in a row."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def cut_paragraphs(texts: pa.Array, words: Words) -> tuple[Words, np.ndarray]:
    """The ``words`` of some texts by paragraph, and the text of each paragraph.

    A paragraph starts with each line. In lines of more than ``LONG_LINE`` words one also starts at
    each word whose hash, taken with the next word's, is the smallest within ``REACH`` words to both sides.
    """
    size = len(words.hashes)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]] if size else np.empty(0, np.uint8)
    opens = np.zeros(size, bool)
    lines = np.searchsorted(words.starts, np.flatnonzero(data == NEWLINE))
    opens[lines[lines < size]] = True
    opens[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    starts = np.flatnonzero(opens)
    for low, high in zip(starts, np.append(starts, size)[1:]):
        if high - low > LONG_LINE:
            rank = mix(words.hashes[low:high - 1] + words.hashes[low + 1:high] * np.uint64(3))
            lowest = _sliding(np.minimum, rank, 2 * REACH + 1)
            opens[low + REACH + np.flatnonzero(rank[REACH:-REACH] == lowest)] = True
    starts = np.flatnonzero(opens)
    owner = np.searchsorted(words.offsets, starts, side="right") - 1
    return Words(words.hashes, np.append(starts, size), words.starts, words.stops), owner


def find_anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every anchor of some texts."""
    last = len(words.hashes) - GRAM - SPAN + 2
    if last <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    first = np.arange(len(words.hashes) - GRAM + 1)
    grams = hash_runs(words, first, first + GRAM)
    lowest = _sliding(np.minimum, grams, SPAN)
    # Rows of grams that reach into the next text do not count.
    within = np.repeat(words.offsets[1:], np.diff(words.offsets))[:last] >= np.arange(last) + GRAM + SPAN - 1
    edge = np.zeros(SPAN - 1, np.uint64)
    chosen = _sliding(np.maximum, np.concatenate([edge, np.where(within, lowest, np.uint64(0)), edge]), SPAN)
    first = np.flatnonzero((chosen == grams) & (grams > 0))
    return first, grams[first]


def _bands(shingles: Words, bands: int, rows: int) -> np.ndarray:
    """Band hashes of each paragraph's signature; every paragraph has a shingle."""
    out = np.zeros((len(shingles.offsets) - 1, bands), np.uint64)
    for place in range(bands * rows):
        low = np.minimum.reduceat(mix(shingles.hashes + np.uint64(place * 0x9E3779B97F4A7C15 % 2**64)), shingles.offsets[:-1])
        out[:, place // rows] = mix(out[:, place // rows] * np.uint64(31) + low + np.uint64(place // rows))
    return out.view(np.int64)


def _signatures(n: int, bands: int, rows: int, threshold: float) -> Callable:
    """Map documents to their anchors and to the signature bands of their paragraphs.

    ``place`` is the first word of an anchor, and -1, -2, ... for the paragraphs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                words = hash_words(texts)
                if not len(words.hashes):
                    continue
                parts, owner = cut_paragraphs(texts, words)
                shingles = hash_shingles(parts, n)
                size = np.diff(shingles.offsets)
                # So small a set only passes the threshold with its equal, which any one band finds.
                used = np.where(size / (size + 1) < threshold - 1e-9, 1, bands)
                keys = _bands(shingles, bands, rows)[np.arange(bands) < used[:, None]]
                number = np.searchsorted(owner, owner) - np.arange(len(owner)) - 1
                anchors, grams = find_anchors(words)
                text = np.searchsorted(words.offsets, anchors, side="right") - 1
                own = batch.column("doc_id").slice(start, len(texts)), batch.column("text_key").slice(start, len(texts))
                rows_of = pa.array(np.concatenate([np.repeat(owner, used), text]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": own[0].take(rows_of), "text_key": own[1].take(rows_of),
                    "place": pa.array(np.concatenate([np.repeat(number, used), anchors - words.offsets[text]]).astype(np.int32)),
                    "key": pa.array(np.concatenate([keys, grams.view(np.int64)]))})

    return run


def _spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All indices of some ranges laid end to end, and where each range begins among them."""
    offsets = np.append(0, np.cumsum(lengths))
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of a byte matrix as binary values."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}
DETAILS = {"doc_id": "bigint", "text_key": "bigint", "first_doc_id": "bigint", "key": "bigint", "back": "boolean", "beside": "binary", "run": "int",
           "word": "int", "at": "array<int>", "words": "int", "keys": "array<bigint>", "node": "binary", "payload": "binary"}
SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in DETAILS.items()])
DETAILS_DDL = ", ".join(f"{name} {kind}" for name, kind in DETAILS.items())


def _details(n: int) -> Callable:
    """Map documents with the places that they share (``wanted``) to what the comparisons need.

    An anchor gives a row for each direction (``back``): ``beside`` marks the next ``BESIDE`` words
    there. Close to the ends of a run of anchors, ``at`` tells where the passage ends if it takes in
    0, 1, 2, ... of them. A paragraph gives a row with its place and its set of shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                words = hash_words(texts)
                parts, owner = cut_paragraphs(texts, words)
                data = np.frombuffer(texts.buffers()[2], np.uint8)
                ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
                chars = np.append(0, np.cumsum((data[ends[0]:ends[-1]] & 0xC0) != 0x80))
                origin = chars[ends[:-1] - ends[0]]
                own = {c: batch.column(c).slice(start, len(texts)) for c in ("doc_id", "text_key", "wanted")}
                owners = np.repeat(np.arange(len(texts)), own["wanted"].value_lengths().to_numpy(zero_copy_only=False))
                wanted = own["wanted"].flatten()
                places, keys, lows = (wanted.field(c).to_numpy(zero_copy_only=False) for c in ("place", "key", "low"))

                def rows(text: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
                    made = {"doc_id": own["doc_id"].take(pa.array(text)), "text_key": own["text_key"].take(pa.array(text))} | columns
                    return pa.RecordBatch.from_arrays([made.get(f.name, pa.nulls(len(text), f.type)) for f in SCHEMA], schema=SCHEMA)

                near = places < 0
                if near.any():
                    text, place, key = owners[near], places[near], keys[near]
                    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (place[1:] != place[:-1])))
                    text = text[first]
                    part = np.searchsorted(owner, text) - place[first] - 1
                    shingles = hash_shingles(parts, n)
                    take, offsets = _spread(shingles.offsets[part], np.diff(shingles.offsets)[part])
                    sets = [s.tobytes() for s in shingle_sets(Words(shingles.hashes[take], offsets))]
                    low, high = parts.offsets[part], parts.offsets[part + 1]
                    at = np.stack([chars[words.starts[low]] - origin[text], chars[words.stops[high - 1]] - origin[text]], axis=1)
                    yield rows(text, key=pa.array(key[first]), word=pa.array((low - words.offsets[text]).astype(np.int32)), words=pa.array((high - low).astype(np.int32)),
                               at=pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * len(text) + 1, 2, dtype=np.int32)), pa.array(at.ravel().astype(np.int32))),
                               keys=pa.ListArray.from_arrays(pa.array(np.append(first, len(key)).astype(np.int32)), pa.array(key)),
                               node=pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()), payload=pa.array(sets, pa.binary()))
                if near.all():
                    continue
                text, key = owners[~near], pa.array(keys[~near])
                anchor = words.offsets[text] + places[~near]
                opens = np.append(True, (text[1:] != text[:-1]) | (np.diff(anchor) > SPAN))
                runs = np.cumsum(opens) - 1
                borders = np.append(np.flatnonzero(opens), len(text))
                lowest = pa.array(np.minimum.reduceat(lows[~near], borders[:-1])[runs])
                marks = np.append(words.hashes, np.uint64(0)).view(np.uint8).reshape(-1, 8)[:, :MARK]
                for back in (True, False):
                    edge = anchor if back else anchor + GRAM
                    room = np.minimum(edge - words.offsets[text] if back else words.offsets[text + 1] - edge, BESIDE)
                    step = np.arange(BESIDE)
                    beside = np.where(step < room[:, None], edge[:, None] + (-1 - step if back else step), len(words.hashes))
                    # Text shared with one document may end past an anchor that is shared with another.
                    asks = (anchor - anchor[borders[runs]] if back else anchor[borders[runs + 1] - 1] - anchor) < SPAN
                    number, offsets = _spread(np.zeros(len(edge), np.int64), np.where(asks, room + 1, 0))
                    border = np.repeat(edge, np.diff(offsets)) + (-number if back else number)
                    at = (chars[words.starts[border]] if back else chars[words.stops[border - 1]]) - np.repeat(origin[text], np.diff(offsets))
                    yield rows(text, first_doc_id=lowest, key=key, back=pa.array(np.full(len(text), back)), beside=_binary(marks[beside].reshape(len(text), -1)),
                               run=pa.array(runs.astype(np.int32)), word=pa.array((edge - words.offsets[text]).astype(np.int32)),
                               at=pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(at.astype(np.int32))))

    return run


def _alike(marks: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words rows ``a`` and ``b`` have in common before the first that differs."""
    differs = (marks[a] != marks[b]).reshape(len(a), BESIDE, MARK).any(axis=2)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), BESIDE)


def _grow(rows: pa.RecordBatch, done: int, last: bool) -> tuple[pa.RecordBatch, int]:
    """Sorted rows of ``_details`` with the ends of their passages set; and the number of rows that are settled.

    Among rows sorted by the words beside an anchor, none goes on alike for longer than the nearest
    ones of another document. The first ``done`` rows only serve for comparison.
    """
    kind = rows.column("back").cast(pa.int8()).fill_null(2).to_numpy(zero_copy_only=False)
    key, doc = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("key", "doc_id"))
    group = np.append(True, (key[1:] != key[:-1]) | (kind[1:] != kind[:-1]))
    starts = np.flatnonzero(group | np.append(True, doc[1:] != doc[:-1]))
    settled = len(key) if last else int(starts[-1])
    borders = np.append(starts, len(key))
    at = rows.column("at")
    lengths = at.value_lengths().to_numpy(zero_copy_only=False)
    taken = np.arange(done, settled)
    ends = taken[(kind[taken] < 2) & (lengths[taken] > 0)]
    marks = np.frombuffer(b"".join(rows.column("beside").fill_null(bytes(BESIDE * MARK)).to_pylist()), np.uint8).reshape(len(key), -1)
    run = np.searchsorted(starts, ends, side="right") - 1
    before, after = borders[run] - 1, borders[run + 1]
    more = np.zeros(len(ends), np.int64)
    for other, met in ((before, ~group[borders[run]]), (after, ~np.append(group, True)[after])):
        more[met] = np.maximum(more[met], _alike(marks, ends[met], other[met]))
    more = np.minimum(more, lengths[ends] - 1)
    offsets = np.append(0, np.cumsum(lengths))
    place = at.flatten().take(pa.array(offsets[ends] + more))
    word = rows.column("word").to_numpy(zero_copy_only=False)[ends] + np.where(kind[ends] == 1, -more, more)
    grown = rows.take(pa.array(ends))
    new = {"word": pa.array(word.astype(np.int32)), "at": pa.ListArray.from_arrays(pa.array(np.arange(len(ends) + 1, dtype=np.int32)), place),
           "beside": pa.nulls(len(ends), pa.binary())}
    grown = pa.RecordBatch.from_arrays([new.get(f.name, grown.column(f.name)) for f in SCHEMA], schema=SCHEMA)
    paragraphs = rows.take(pa.array(taken[kind[taken] == 2]))
    return pa.Table.from_batches([grown, paragraphs.cast(SCHEMA)]).combine_chunks(), settled


def _grow_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set the ends of passages in rows sorted by ``key``, ``back``, ``beside`` and ``doc_id``."""
    held, done = SCHEMA.empty_table(), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(SCHEMA)]).combine_chunks()
        found, settled = _grow(held.to_batches()[0], done, False)
        yield from found.to_batches()
        # The row before the open ones stays for comparison.
        done = min(settled, 1)
        held = held.slice(settled - done)
    if held.num_rows:
        yield from _grow(held.combine_chunks().to_batches()[0], done, True)[0].to_batches()


def repeated_passages(docs: DataFrame, threshold: float = 0.8, n: int = 5, least_words: int = 25,
                      rows: int = 2, recall: float = 0.95) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that stand in other documents too.

    Returns a row per passage and document: ``doc_id``, ``start`` and ``end`` (characters from 0,
    end exclusive), ``words``, ``first_doc_id`` (smallest id of a document that shares a part of it)
    and ``removed``: false for the passage's first place, which would stay, true for the others.
    Passages of fewer than ``least_words`` words, and documents without repeated passages, give no
    row. A text repeated within one document only does not count. Rows with a null id or text are
    left out; rows repeated in full count once.
    """
    # Rows of one id with different texts are told apart by the text.
    text = ["doc_id", "text_key"]
    source = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    signatures = source.mapInArrow(_signatures(n, bands_needed(threshold, rows, recall), rows, threshold), "doc_id bigint, text_key bigint, place int, key bigint")
    sharing = Window.partitionBy("key")
    shared = signatures.withColumn("low", F.min("doc_id").over(sharing)).withColumn("high", F.max("doc_id").over(sharing)).where("low < high")
    # Stored, so that the signatures leave the disk before the texts move.
    wanted = stored(shared.groupBy(*text).agg(F.sort_array(F.collect_set(F.struct("place", "key", "low"))).alias("wanted")), "wanted-places")
    details = source.join(wanted, text).dropDuplicates(text).mapInArrow(_details(n), DETAILS_DDL)
    # Anchors with different words beside them have nothing in common there, so other tasks may take them.
    dealt = details.repartition("key", "back", F.substring("beside", 1, MARK))
    found = stored(dealt.sortWithinPartitions("key", "back", "beside", "doc_id").mapInArrow(_grow_all, DETAILS_DDL), "shared-places")
    equal = found.where("node is null").groupBy(*text, "run").agg(
        F.min("first_doc_id").alias("first_doc_id"), F.min(F.col("at")[0]).alias("start"), F.max(F.col("at")[0]).alias("end"), F.min("word").alias("low"), F.max("word").alias("high"))

    parts = found.where("node is not null")
    pick = F.xxhash64(*text, "word")
    classes = parts.groupBy("node").agg(F.count("*").alias("weight"), F.min(pick).alias("pick"), F.first("keys").alias("keys"))
    links = bucket_links(classes, parts.select("node", pick.alias("pick"), "payload"), jaccard_at_least(threshold), on=("node", "pick"))
    clusters = components(links, "node", "lead")
    placed = parts.select(*text, "node", "at", "word", "words").join(clusters, "node", "left").withColumn("cluster", F.coalesce("component", "node"))
    spread = placed.groupBy("cluster").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")).where("first_doc_id < last_doc_id")
    near = placed.join(spread, "cluster").select(*text, "first_doc_id", F.col("at")[0].alias("start"), F.col("at")[1].alias("end"), F.col("word").alias("low"), (F.col("word") + F.col("words")).alias("high"))

    order = Window.partitionBy(*text).orderBy("low", "high")
    ahead = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = equal.drop("run").unionByName(near).withColumn("opens", F.coalesce(F.col("low") > ahead, F.lit(True)).cast("int")) \
        .withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*text, "run").agg(
        F.min("start").cast("bigint").alias("start"), F.max("end").cast("bigint").alias("end"), (F.max("high") - F.min("low")).cast("bigint").alias("words"), F.min("first_doc_id").alias("first_doc_id")) \
        .where(F.col("words") >= least_words).select("doc_id", "start", "end", "words", "first_doc_id", (F.col("doc_id") != F.col("first_doc_id")).alias("removed"))
