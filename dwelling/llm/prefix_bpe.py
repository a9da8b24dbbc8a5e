"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can end its encoding: the token
whose own bytes encode to itself and which may follow the last token of the rest. A
table of these last tokens gives the encoding by walking back from the end. Appending
bytes extends the table, and after an edit only the part behind the edit is computed
anew; both give exactly what encoding from scratch gives.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from dwelling.llm.batches import extended, slices, utf8

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as Unicode defines it, for a character class.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_KEPT = 400_000  # encodings a worker remembers before it starts afresh
_NEVER = 1 << 62  # above every rank


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 text and a number."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class PrefixEncoder:
    """Encodes byte strings by tables of last tokens, one entry per prefix."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        # A state is the longest end of the bytes read so far that some token starts with.
        starts = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self._texts = [b"", *starts]
        self._states = {text: state for state, text in enumerate(self._texts)}
        self._longest = max(map(len, ranks), default=1)
        self._next: dict[int, int] = {}  # state * 256 + byte, filled as needed
        self._ending: list[list[tuple[int, int]] | None] = [None] * len(self._texts)
        self._edges: dict[int, tuple[list, list] | None] = {}
        self._follows: dict[int, bool] = {}

    def _grown(self, token: int) -> tuple[list, list] | None:
        """How the first and the last part of a token grow while its bytes are merged.

        Each is a list of (bytes, rank of the merge that takes them up); None if merging
        the token's bytes doesn't end in the token.
        """
        if token not in self._edges:
            data = self.bytes_of[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            first, last = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            whole = (data, _NEVER)
            self._edges[token] = ([*first, whole], [*last, whole]) if len(parts) == 1 else None
        return self._edges[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` can come after ``left`` (-1: the start) in an encoding.

        It can't if, at some time while both are merged from their bytes, the parts at
        the border merge with each other before either is taken up on its own side.
        """
        known = self._follows.get(left << 32 | right)
        if known is None:
            known = self._grown(right) is not None
            if known and left >= 0:
                ends, starts, i, j = self._grown(left)[1], self._grown(right)[0], 0, 0
                while known:
                    (a, taken_left), (b, taken_right) = ends[i], starts[j]
                    across = self.ranks.get(a + b, _NEVER)
                    known = not (across < taken_left and across <= taken_right and across < _NEVER)
                    if taken_left == taken_right == _NEVER:
                        break
                    if taken_left <= taken_right:
                        i += 1
                    else:
                        j += 1
            if len(self._follows) >= 1_000_000:
                self._follows.clear()
            self._follows[left << 32 | right] = known
        return known

    def _step(self, key: int) -> int:
        """The state after a state and a byte, with the tokens that end there, longest first."""
        text = self._texts[key >> 8] + bytes([key & 255])
        while text not in self._states:
            text = text[1:]
        state = self._next[key] = self._states[text]
        if self._ending[state] is None:
            ends = (text[start:] for start in range(len(text)))
            self._ending[state] = [(self.ranks[end], len(end)) for end in ends if end in self.ranks]
        return state

    def extend(self, data: bytes, last: list[int], states: list[int] | None = None) -> list[int]:
        """Fill the table of last tokens from ``len(last)`` up to the end of ``data``, in place.

        ``states``, if given, holds the state after each byte of the table and is filled too.
        """
        after, ending, follows = self._next.get, self._ending, self._follows.get
        table = [-1, *last]  # by length of the prefix
        if states is None:
            states, state = [], 0
            for byte in data[max(0, len(last) - self._longest):len(last)]:
                key = state << 8 | byte
                state = after(key)
                if state is None:
                    state = self._step(key)
        else:
            state = states[-1] if states else 0
        for end in range(len(table), len(data) + 1):
            key = state << 8 | data[end - 1]
            state = after(key)
            if state is None:
                state = self._step(key)
            states.append(state)
            for token, size in ending[state]:  # the longest is most often the one
                before = table[end - size]
                known = follows(before << 32 | token)
                if known or known is None and self.may_follow(before, token):
                    table.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")
        last[:] = table[1:]
        return last

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding that a full table of last tokens stands for."""
        found, end = [], len(last)
        while end:
            token = last[end - 1]
            found.append(token)
            end -= len(self.bytes_of[token])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        return self.tokens(self.extend(data, []))

    def edited(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:stop]`` by ``new``; the table up to ``start`` is used again."""
        changed = data[:start] + new + data[stop:]
        return changed, self.extend(changed, last[:start])


class TextEncoder(dict):
    """Encodes texts; maps a run of text to its ids as little-endian 32-bit integers.

    A text is first cut into runs at places where every split pattern with optional
    leading spaces cuts too: before the last white space in front of a word. Runs and
    pieces repeat often, so a worker remembers a bounded number of both.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.prefixes = PrefixEncoder(ranks)
        self.pieces: dict[str, bytes] = {}
        self.split = regex.compile(pattern).findall
        self.runs = re.compile(f"[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]?[^{_SPACE}]+").findall

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode pieces in order; each goes on from the table of what it shares with the one before."""
        before, last, states = b"", [], []
        for piece in sorted(pieces):
            shared = 0
            for x, y in zip(before, piece):
                if x != y:
                    break
                shared += 1
            del last[shared:], states[shared:]
            before, last = piece, self.prefixes.extend(piece, last, states)
            ids = self.prefixes.tokens(last)
            self.pieces[piece.decode()] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        for kept in (self, self.pieces):
            if len(kept) > _KEPT:
                kept.clear()
        cut = [self.runs(text) for text in texts]
        new = {run: self.split(run) for run in set(chain.from_iterable(cut)).difference(self)}
        self._learn([piece.encode() for piece in set(chain.from_iterable(new.values())).difference(self.pieces)])
        for run, pieces in new.items():
            self[run] = self.pieces[pieces[0]] if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))
        return [b"".join(map(self.__getitem__, runs)) for runs in cut]


_encoders: dict[tuple[int, str], TextEncoder] = {}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
                     ids_col: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace the text column by ``ids_col``: token ids packed as little-endian 32-bit integers.

    Other columns stay, except one already named ``ids_col``, which is replaced. A null or
    empty text has no ids (empty binary). Repeated rows each get their ids. Texts of any
    length are encoded whole.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary
    kept = [c for c in docs.columns if c not in (text_col, ids_col)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (len(shared.value), pattern)
        encoder = _encoders.get(key)
        if encoder is None or encoder.prefixes.ranks != shared.value:
            encoder = _encoders[key] = TextEncoder(shared.value, pattern)
        for batch in slices(batches, 4 << 20):
            ids = encoder.encode([x or "" for x in batch.column(len(kept)).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], [*kept, ids_col])

    source = docs.select(*[docs[f"`{c}`"] for c in kept], docs[f"`{text_col}`"])
    schema = extended(source.drop(text_col).schema, f"`{ids_col}` binary")
    return source.mapInArrow(encode, schema)


def decode_documents(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids",
                     bytes_col: str = "text_bytes") -> DataFrame:
    """Add ``bytes_col``: the bytes that the packed ids stand for (null ids: empty).

    A column already named ``bytes_col`` is replaced. An id outside the vocabulary fails.
    """
    shared = tokens.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    kept = [c for c in tokens.columns if c != bytes_col]
    at = kept.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in slices(batches):
            texts = [b"".join(map(token, memoryview(ids).cast("I"))) for ids in utf8(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*kept, bytes_col])

    source = tokens.select(*[tokens[f"`{c}`"] for c in kept])
    return source.mapInArrow(decode, extended(source.schema, f"`{bytes_col}` binary"))
