"""Chat formatting of conversations whose turns hold typed content parts.

A visitor flattens each turn's parts, in order, into text: text parts are escaped, and each
image, audio clip and document becomes a placeholder that a model expands to a known number of
tokens. The placeholder's place, its source and that number are recorded beside the text.

    <turn>assistant
    text with <|image|> in it</turn>

Control strings inside texts and roles are broken by a backslash, and backslashes are doubled,
so the parts can be read back unchanged. A line break in a role becomes a control string, as the
first line break ends the role. Turns stay separate rows: a conversation is its turns
in order, however many there are. The loss mask of a turn is the span of its text if the
assistant wrote it.

Defined results: NULL texts and roles are empty; turns without parts are empty; NULL parts are left
out; a part of an unknown or NULL kind becomes a placeholder of no tokens; repeated turns are all kept, in the order of turn, role and text; an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
#: Stands for a line break in a role.
BREAK = "<|break|>"
_TURN = re.compile(r"<turn>([^\n]*)\n(.*)</turn>\n", re.DOTALL)
#: Side of an image patch in pixels, audio tokens per second, tokens per document page.
PATCH, PER_SECOND, PER_PAGE = 14, 25, 1_024

PARTS = "array<struct<kind:string,text:string,source:string,width:int,height:int,seconds:double,pages:int>>"
_FORMATTED = (
    "conv_id long, turn long, formatted string, loss_from int, loss_to int, "
    "attachments array<struct<kind:string,source:string,at:int,tokens:int>>"
)


def text_part(text: Column) -> Column:
    """A turn that is one text part, in the type of ``parts``."""
    part = F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("source"),
        *[F.lit(None).cast("int").alias(c) for c in ("width", "height")],
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"),
    )
    return F.array(part)


def escape(text: str) -> str:
    """Break control strings by a backslash after their first character; double backslashes."""
    return re.sub(r"\\|<(?=/?turn>|\|)", lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"([\\<])\\", r"\1", text)


class Flattener:
    """Visits the parts of a turn and gathers its text and attachments."""

    def __init__(self, at: int):
        self.at, self.pieces, self.attachments = at, [], []

    def visit(self, part: dict) -> None:
        visitors: dict[str, Callable[[dict], None]] = {
            "text": self.text, "image": self.image, "audio": self.audio, "document": self.document
        }
        visitors.get(part["kind"], self.other)(part)

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.at += len(piece)

    def _attach(self, part: dict, tokens: int, name: str | None = None) -> None:
        self.attachments.append({"kind": part["kind"], "source": part["source"], "at": self.at, "tokens": tokens})
        self._add(f"<|{name or part['kind']}|>")

    def text(self, part: dict) -> None:
        self._add(escape(part["text"] or ""))

    def image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / PATCH) * math.ceil((part["height"] or 0) / PATCH))

    def audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * PER_SECOND))

    def document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * PER_PAGE)

    def other(self, part: dict) -> None:
        self._attach(part, 0, "other")


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    """The text of one turn, its loss span and its attachments."""
    head = OPEN + escape(role or "").replace("\n", BREAK) + "\n"
    body = Flattener(len(head))
    for part in parts or []:
        if part is not None:
            body.visit(part)
    learnt = role == "assistant"
    return {
        "formatted": head + "".join(body.pieces) + CLOSE, "attachments": body.attachments,
        "loss_from": len(head) if learnt else 0, "loss_to": body.at if learnt else 0,
    }


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders stay as they are."""
    found = _TURN.fullmatch(formatted)
    if not found:
        raise ValueError("not a formatted turn")
    return unescape(found[1].replace(BREAK, "\n")), unescape(found[2])


_FORMATTED_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_from", pa.int32()), ("loss_to", pa.int32()),
     ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("source", pa.string()), ("at", pa.int32()), ("tokens", pa.int32())])))]
)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [{"conv_id": r["conv_id"], "turn": r["turn"], **format_turn(r["role"], r["parts"])} for r in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, schema=_FORMATTED_SCHEMA)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format turns (conv_id, turn, role, parts); one row per turn."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", F.col("parts").cast(PARTS).alias("parts")
    )
    return rows.mapInArrow(_format, _FORMATTED)


class _Digest:
    """What one conversation reads back as, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss, self.chars = conv_id, 0, 0, 0
        self.all, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, row: dict) -> None:
        role, text = read_turn(row["formatted"])
        self.turns += 1
        self.chars += len(row["formatted"])
        self.all.update(f"{role}\n{text}\n".encode())
        learnt = unescape(row["formatted"][row["loss_from"] : row["loss_to"]])
        self.loss += len(learnt)
        self.learnt.update(learnt.encode())

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(), "loss_chars": self.loss,
            "loss_sha256": self.learnt.hexdigest(), "formatted_chars": self.chars,
        }


_DIGEST_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now is None or now.conv_id != row["conv_id"]:
                done += [now.row()] if now else []
                now = _Digest(row["conv_id"])
            now.add(row)
        yield pa.RecordBatch.from_pylist(done, schema=_DIGEST_SCHEMA)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], schema=_DIGEST_SCHEMA)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and of its text under the loss mask.

    Turns stream through a task in order, so a long conversation never lies in memory whole.
    """
    order = ["conv_id", "turn", "formatted"]
    return formatted.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
