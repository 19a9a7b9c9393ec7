"""Training texts of chats, rebuilt from the log of events that made them.

Streamed replies reach a log in pieces; users edit messages, and replies are generated anew. The
log is partitioned by conversation, sorted by sequence, and folded into final messages, which are
then rendered by a template. A mask marks what a model should learn, the assistant's words.

A rendered turn is ``<|role|>``, a line end, the text, ``</s>`` and a line end. Control strings
inside a text get a backslash after their first character, and one more if they have some
already, so that no text can end its turn or open another, and every text can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Strings with a meaning in this or other common templates. No first character recurs in the rest of any.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
#: Characters after which a long conversation goes on in the next part.
PART = 1 << 16
_TEXT = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
_ROLE = re.compile(r"\|\\*>")
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)


def escape(text: str, controls: re.Pattern[str] = _TEXT) -> str:
    """The text without control strings."""
    return controls.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str, controls: re.Pattern[str] = _TEXT) -> str:
    """The text that ``escape`` was given."""
    return controls.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


def fold(events: Iterator[tuple[str | None, str | None, str | None]]) -> tuple[str, str]:
    """Final role and text of a message from its (kind, role, text) events in order.

    An ``edit`` or ``regenerate`` replaces what was there by its own text, and all other
    events add theirs to the end. The last role given holds.
    """
    role, pieces = "", []
    for kind, named, text in events:
        role = role if named is None else named
        if kind in ("edit", "regenerate"):
            pieces = []
        pieces.append(text or "")
    return role, "".join(pieces)


def _by_key(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Groups of consecutive rows that agree in the first columns, as key and iterator of the rest."""
    from itertools import groupby

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for key, group in groupby(rows, lambda row: row[:width]):
        yield key, (row[width:] for row in group)


def format_conversations(events: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Rendered conversations: conv_id, part, turns, formatted, and the spans to learn.

    ``events`` has conv_id, turn (the place of a message in its conversation), message (what
    tells messages of one turn apart), seq (the order of a message's events), kind, role and
    text; see ``fold``. ``learned`` holds ``start`` and ``end`` of each text of the given roles,
    counted in characters of ``formatted``.

    A conversation longer than ``PART`` characters goes on in further parts, which come in
    ascending order and break between turns, so that a giant one is spread over many tasks.
    A null turn, message or seq comes first, a null role counts as empty, and so does a null
    text. Events that agree in their order are taken by kind and text. Other columns are ignored.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        held: list[str] = []
        spans: list[dict[str, int]] = []
        size = total = turns = 0
        current = None
        for (conv_id, _, _), log in _by_key(batches, 3):
            if held and (conv_id != current or size >= PART):
                rows.append((current, part, turns, "".join(held), spans))
                held, spans, part, total, size, turns = [], [], part + 1, total + size, 0, 0
                if total >= 16 * PART:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=kind)
                    rows, total = [], 0
            role, text = fold((kind, role, text) for _, kind, role, text in log)
            head, body = f"<|{escape(role, _ROLE)}|>\n", escape(text)
            if role in learned:
                spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
            held += [head, body, "</s>\n"]
            size += len(head) + len(body) + 5
            turns += 1
            current = conv_id
        if held:
            rows.append((current, part, turns, "".join(held), spans))
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=kind)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("turns", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(span))])
    names = kind.names
    log = events.select(F.col("conv_id").cast("long"), "turn", "message", "seq", "kind", "role", "text")
    spread = log.repartitionByRange("conv_id", "turn", "message").sortWithinPartitions("conv_id", "turn", "message", "seq", "kind", "text")
    return spread.mapInArrow(render, "conv_id long, part long, turns long, formatted string, learned array<struct<start:long,end:long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a rendered part."""
    return [(unescape(role, _ROLE), unescape(text)) for role, text in _TURN.findall(formatted)]


def digest_conversations(parts: DataFrame) -> DataFrame:
    """What rendered conversations hold, read back from them, one row for each conversation.

    conv_id; n_turns and turns_sha256 over role, line end, text and line end of every turn;
    loss_chars and loss_sha256 over the texts to learn; formatted_chars.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[dict] = []
        for (conv_id,), rows in _by_key(batches, 1):
            turns, loss, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for _, formatted, spans in rows:
                for role, text in read_turns(formatted):
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in spans:
                    text = unescape(formatted[span["start"] : span["end"]])
                    loss.update(text.encode())
                    loss_chars += len(text)
                chars += len(formatted)
            values = [conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            found.append(dict(zip(schema.names, values, strict=True)))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found, schema=kind)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=kind)

    schema = T.StructType.fromDDL("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    kind = pa.schema([(f.name, pa.string() if f.dataType == T.StringType() else pa.int64()) for f in schema])
    ordered = parts.select("conv_id", "part", "formatted", "learned").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(digest, schema)
