"""Chat training texts that can be read back exactly.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. A text
may itself hold such control strings, by accident or to pass for another turn. So every
rendered turn is parsed again and compared with its source, and what doesn't come back the
same is escaped: a backslash goes after the ``<`` of each control string, escaped ones
included, and parsing takes one away. Content without conflicts stays as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelling.llm.batches import extended, together

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<\|im_(?:start|end)\|>")
_MARKED = re.compile(r"<(\\*)(\|im_(?:start|end)\|>)")
_ESCAPED = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")
_ROLE_CODES = {"\\": "\\\\", "\n": "\\n"}


def escape(text: str) -> str:
    return _MARKED.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def escape_role(role: str) -> str:
    """Like ``escape``; line breaks, which end a role, become ``\\n``."""
    return escape(re.sub(r"[\\\n]", lambda m: _ROLE_CODES[m[0]], role))


def unescape_role(role: str) -> str:
    return re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


def parse(rendered: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn, with the place of its written text; ValueError where a turn is malformed."""
    at = 0
    while at < len(rendered):
        head = at + len(START)
        role_end = rendered.find("\n", head)
        close = _CONTROL.search(rendered, head)
        if not rendered.startswith(START, at) or role_end < 0 or not close or close[0] != END or close.start() <= role_end:
            raise ValueError(f"no turn at character {at}")
        if rendered[close.end():close.end() + 1] != "\n":
            raise ValueError(f"no line break after the turn at character {at}")
        yield unescape_role(rendered[head:role_end]), unescape(rendered[role_end + 1:close.start()]), role_end + 1, close.start()
        at = close.end() + 1


def _comes_back(rendered: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse(rendered)] == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """A turn that ``parse`` reads back as exactly this role and text."""
    rendered = f"{START}{role}\n{text}{END}\n"
    if not _comes_back(rendered, role, text):
        rendered = f"{START}{escape_role(role)}\n{escape(text)}{END}\n"
        if not _comes_back(rendered, role, text):
            raise ValueError(f"a turn of role {role!r} can't be written so that it reads back the same")
    return rendered


def format_conversations(turns: DataFrame, learned_role: str = "assistant", max_chars: int = 1 << 20, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Conversations as training texts: the id, ``piece`` (from 0), ``text`` and ``loss``, the spans to learn from.

    ``loss`` lists (start, end), in characters of ``text``, of the texts of ``learned_role``. A conversation is one piece unless it is
    longer than ``max_chars``; then a new piece starts after the turn that passes that length, so memory stays level for any number of
    turns. Turns are ordered by ``turn_col``, nulls first, then role and text; repeated rows are turns of their own. Null roles and
    texts are empty, and rows without an id form one conversation without an id. Other columns are ignored; no rows give no rows.
    The pieces of a conversation stand together and in order.
    """
    source = turns.select(turns[f"`{id_col}`"].alias("id"), turns[f"`{turn_col}`"].alias("turn"),
                          *(F.coalesce(turns[f"`{c}`"].cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    ordered = together(source, "id", "turn", "role", "text")
    schema = extended(source.select(F.col("id").alias(id_col)).schema, "piece int, text string, loss array<struct<start:int,end:int>>")
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, kind = [], pa.int64()
        conv, piece, parts, loss, size, waiting = None, 0, [], [], 0, 0

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (kind, pa.int32(), pa.string(), spans))],
                                              [id_col, "piece", "text", "loss"])

        for batch in batches:
            kind = batch.column(0).type
            for new, role, text in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if parts and (new != conv or size >= max_chars):
                    done.append((conv, piece, "".join(parts), loss))
                    waiting += size
                    piece, parts, loss, size = piece + 1, [], [], 0
                    if waiting >= 4 * max_chars:
                        yield batch_of(done)
                        done, waiting = [], 0
                if new != conv:
                    conv, piece = new, 0
                rendered = render(role, text)
                if role == learned_role:
                    start, end = next(parse(rendered))[2:]
                    loss.append({"start": size + start, "end": size + end})
                parts.append(rendered)
                size += len(rendered)
        if parts:
            done.append((conv, piece, "".join(parts), loss))
        if done:
            yield batch_of(done)

    return ordered.mapInArrow(form, schema)


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and return one row for each: counts and digests of what they say.

    ``turns_sha256`` covers role, line break, text and line break of every turn, ``loss_sha256`` the unescaped text to learn from. Takes
    the rows as ``format_conversations`` returns them, whose first column is the id, with the pieces of a conversation in order.
    """
    id_col = formatted.columns[0]
    names = [id_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, open_row, done = pa.int64(), None, []

        def batch_of(rows: list) -> pa.RecordBatch:
            columns = zip(*((conv, n, said.hexdigest(), chars, learned.hexdigest(), size) for conv, n, said, chars, learned, size in rows))
            types = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)

        for batch in batches:
            kind = batch.column(0).type
            for conv, piece, text, loss in zip(*(column.to_pylist() for column in batch.columns)):
                if piece == 0:
                    if open_row:
                        done.append(open_row)
                    open_row = [conv, 0, sha256(), 0, sha256(), 0]
                for role, said, _, _ in parse(text):
                    open_row[1] += 1
                    open_row[2].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    learned = unescape(text[span["start"]:span["end"]])
                    open_row[3] += len(learned)
                    open_row[4].update(learned.encode())
                open_row[5] += len(text)
            if done:
                yield batch_of(done)
                done = []
        if open_row:
            yield batch_of([open_row])

    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(read, extended(formatted.select(id_col).schema, columns))
