"""Rebuild chats from their event logs and format them as training text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.session import ship_package

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings that some tokenizer reads as a mark, whoever wrote them.
CONTROL = [TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

_REST = "|".join(re.escape(mark[1:]) for mark in CONTROL)
_PLAIN = re.compile(rf"([<\[]\\*)(?={_REST})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\(?={_REST})")
_MESSAGE = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)

LEARNED_ROLE = "assistant"
EVENTS = ["seq", "turn", "kind", "role", "text"]
CHATS = "n_turns bigint, formatted string, learned array<struct<start: bigint, end: bigint>>"
DIGESTS = "struct<turns_sha256: string, loss_chars: bigint, loss_sha256: string, formatted_chars: bigint>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
BATCH_CHARS = 4 << 20

Message = tuple[str, str]


def escape(text: str) -> str:
    """``text`` with a backslash after the first character of each control string, behind any that stand there."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def fold(events: Iterable[tuple]) -> list[Message]:
    """Role and text of each message that is left after ``events`` (the columns ``EVENTS``, in order)."""
    order: list[int] = []
    messages: dict[int, tuple[str, list[str]]] = {}
    before = None
    for event in events:
        if event == before:
            continue
        before = event
        _, turn, kind, role, text = event
        if turn is None:
            turn = order[-1] if order else 0
        if kind in ("message", "regenerate"):
            while order and order[-1] > turn - (kind == "message"):
                del messages[order.pop()]
        if kind == "message":
            order.append(turn)
            messages[turn] = (role or "", [text or ""])
        elif turn in messages:
            if kind in ("edit", "regenerate"):
                messages[turn][1].clear()
            if kind in ("edit", "regenerate", "delta"):
                messages[turn][1].append(text or "")
    return [(role, "".join(parts)) for role, parts in map(messages.get, order)]


def render(messages: list[Message]) -> tuple[str, list[dict[str, int]]]:
    """One text of all messages, and the spans of code points that a model learns to write."""
    parts, learned, size = [], [], 0
    for role, text in messages:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == LEARNED_ROLE:
            learned.append({"start": size + len(head), "end": size + len(head) + len(body)})
        parts += head, body, END
        size += len(head) + len(body) + len(END)
    return "".join(parts), learned


def parse(formatted: str) -> list[Message]:
    """The messages that :func:`render` was given."""
    return [(unescape(role), unescape(text)) for role, text in _MESSAGE.findall(formatted)]


def _chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = None

    def events() -> Iterator[tuple]:
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def packed() -> pa.RecordBatch:
        ids, many, texts, learned = zip(*ready, strict=True)
        return pa.record_batch([pa.array(ids, kind), pa.array(many, pa.int64()), pa.array(texts), pa.array(learned, SPANS)], ["conv_id", "n_turns", "formatted", "learned"])

    ready, size = [], 0
    for conv_id, own in groupby(events(), itemgetter(0)):
        messages = fold(event[1:] for event in own)
        text, learned = render(messages)
        ready.append((conv_id, len(messages), text, learned))
        size += len(text)
        if size > BATCH_CHARS:
            yield packed()
            ready, size = [], 0
    if ready:
        yield packed()


def format_chats(events: DataFrame) -> DataFrame:
    """One training text for each conversation in an event log.

    ``events`` holds ``conv_id``, ``seq`` (the order within a conversation), ``turn``, ``kind``, ``role`` and
    ``text``. By ``kind``, an event

    - ``message`` opens a turn with its role and first text; the conversation branches there, so turns from it on go;
    - ``delta`` adds text to the turn, as it is streamed;
    - ``edit`` puts another text in place of the turn's;
    - ``regenerate`` does so too, and later turns go, since they answered the old text.

    Events of other kinds, and those for a turn that has gone, change nothing. An event that was delivered twice
    counts once. Without a ``turn`` it belongs to the latest one; a null role or text is empty; events without
    ``conv_id`` form one conversation.

    Returns ``conv_id``, ``n_turns``, ``formatted`` and ``learned``, the spans of code points with the assistant's
    texts. A task reads sorted events as a stream and holds one conversation at a time, which is one row of the result.
    """
    ship_package(events.sparkSession)
    conv_id = events.schema["conv_id"].dataType.simpleString()
    ordered = events.select("conv_id", *EVENTS).repartition("conv_id").sortWithinPartitions("conv_id", *EVENTS)
    return ordered.mapInArrow(_chats, f"conv_id {conv_id}, {CHATS}")


def _digests(chats: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for formatted, learned in chats:
        rows = []
        for text, spans in zip(formatted.to_pylist(), learned.to_pylist(), strict=True):
            turns = sha256("".join(f"{role}\n{said}\n" for role, said in parse(text)).encode()).hexdigest()
            said = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
            rows.append((turns, len(said), sha256(said.encode()).hexdigest(), len(text)))
        names = ["turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64()] * 2, strict=True)], names)


def chat_digests(chats: DataFrame) -> DataFrame:
    """What can be read back from formatted chats: digests of all turns and of the learned text, with their sizes."""
    read = F.arrow_udf(_digests, DIGESTS)
    return chats.select("conv_id", "n_turns", read("formatted", "learned").alias("read")).select("conv_id", "n_turns", "read.*")
