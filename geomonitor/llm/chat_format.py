"""Conversations as training texts, with the parts that the model learns to write marked.

A template turns a conversation into text. Its control strings mark the turns; where a message
itself holds one, the string is escaped, so that no message can open or close a turn and every
message can be read back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chat_template import compile_template

TURN, SAYS, END = "<turn>", "<says>", "</turn>"
DEFAULT_TEMPLATE = (
    "{% for message in messages %}" + TURN + "{{ message.role | escape }}" + SAYS
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    + "{% else %}{{ message.text | escape }}{% endif %}" + END + "\n{% endfor %}")

# A control string with any number of backslashes after its bracket. Escaping adds one, so no
# escaped text holds a control string, and taking one away gives the text back.
_ESCAPABLE = re.compile(r"<(?=\\*(?:turn>|says>|/turn>))")
_ESCAPED = re.compile(r"<\\(?=\\*(?:turn>|says>|/turn>))")
_WRITTEN_TURN = re.compile(f"{TURN}(.*?){SAYS}(.*?){END}", re.DOTALL)

SCHEMA = "conv_id bigint, part int, formatted string, learned array<struct<start: bigint, stop: bigint>>"


def escape(text: str | None) -> str:
    return _ESCAPABLE.sub(r"<\\", text or "")


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a text written with the default template."""
    return [(unescape(role), unescape(text)) for role, text in _WRITTEN_TURN.findall(formatted)]


@lru_cache(maxsize=8)
def _compiled(template: str):
    return compile_template(template, {"escape": escape, "trim": lambda text: (text or "").strip()})


def _parts(messages: Iterable[dict], template: str, part_chars: int) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """The text of one conversation, cut between turns once a part has ``part_chars``."""
    pieces, learned, size, written = [], [], 0, False
    for piece in _compiled(template)({"messages": messages}):
        if piece is None:
            if size >= part_chars:
                yield "".join(pieces), learned
                pieces, learned, size, written = [], [], 0, True
            continue
        text, learns = piece
        pieces.append(text)
        if learns:
            learned.append((size, size + len(text)))
        size += len(text)
    if pieces or not written:
        yield "".join(pieces), learned


def format_conversations(conversations: DataFrame, template: str = DEFAULT_TEMPLATE, part_chars: int = 1 << 20) -> DataFrame:
    """The training text of each conversation of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, nulls first, then by role and text; each row is a turn, repeated
    ones too. A null text or role counts as empty. Rows without ``conv_id`` form one conversation.
    Other columns are ignored. ``template`` sees ``messages`` with ``role``, ``text`` and ``turn``
    (see ``chat_template``).

    Returns a row per conversation: ``formatted`` and the character ranges of it that the model
    ``learned``. Turns are written as they are read, so a conversation of any length takes little
    memory; from ``part_chars`` characters on it goes on in a further row (``part``, from 0), which
    begins with a new turn. The rows of a conversation follow each other in one partition.
    """
    compile_template(template, {"escape": escape, "trim": escape})  # reports a faulty template here

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()),
                            ("learned", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
        some, chars = [], 0
        for conv_id, turns in groupby(rows(batches), itemgetter(0)):
            messages = ({"turn": turn, "role": role, "text": text} for _, turn, role, text in turns)
            for part, (text, learned) in enumerate(_parts(messages, template, part_chars)):
                some.append({"conv_id": conv_id, "part": part, "formatted": text, "learned": [{"start": a, "stop": b} for a, b in learned]})
                chars += len(text)
                if chars >= part_chars:
                    yield pa.RecordBatch.from_pylist(some, schema)
                    some, chars = [], 0
        if some:
            yield pa.RecordBatch.from_pylist(some, schema)

    filled = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SCHEMA)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the texts of ``format_conversations`` hold, read back from them, for comparing runs.

    Returns per ``conv_id`` the number of turns, a hash of their roles and texts, length and hash
    of the texts that the model learned, and the length of the whole. ``formatted`` must come
    straight from ``format_conversations``, in the default template.
    """

    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(parts, itemgetter("conv_id")):
            turns, learned, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for part in own:
                text = part["formatted"]
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in part["learned"]:
                    said = unescape(text[span["start"]:span["stop"]])
                    learned.update(said.encode())
                    loss_chars += len(said)
                chars += len(text)
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(digests(batches), 1000):
            columns = [pa.array(values, pa.string() if name.endswith("sha256") else pa.int64()) for name, values in zip(names, zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return formatted.mapInArrow(run, ", ".join(f"{name} {'string' if name.endswith('sha256') else 'bigint'}" for name in names))
