"""Periodic runs: stretches of text that repeat the same few words over and over.

A run has a period q when words q apart are identical throughout. It is found from a
harmonic grid: a run of at least four periods holds three multiples of q in a row whose words
equal those q further on, so for every q only its multiples are looked at. How far such a
place extends in both directions is the longest common extension of two positions, which a
run-length grammar answers exactly.

The grammar comes from recompression. Steps alternate: equal neighbours are joined to a
block, then pairs of one left and one right symbol are joined, where a hash splits the symbols
into left and right. Equal stretches are thus compressed alike wherever they stand, and two
positions are compared by climbing to ever longer symbols while both agree and descending
from where they differ. Symbols are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwelling.llm.batches import extended, slices, utf8

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_TOO = np.uint64(0xBF58476D1CE4E5B9)


def _hashed(a: np.ndarray, b: np.ndarray | int, step: int) -> np.ndarray:
    """A new name for each pair of a symbol and a symbol or count."""
    x = (a ^ a >> np.uint64(31)) * _MIX + np.asarray(b, np.uint64) * _MIX_TOO + np.uint64(2 * step + 1)
    x = (x ^ x >> np.uint64(29)) * _MIX_TOO
    return (x ^ x >> np.uint64(32)) * _MIX


class Grammar:
    """Run-length grammar of a sequence; ``extension`` compares what follows any two positions."""

    def __init__(self, symbols: np.ndarray):
        """``symbols`` must be distinct unsigned 64-bit numbers for distinct words and end with one that occurs once."""
        names, steps = symbols, 0
        self.names, self.firsts = [names], []
        while len(names) > 1 and steps < 400:
            if steps % 2 == 0:
                starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
                sizes = np.diff(starts, append=len(names))
                joined = names[starts]
                several = sizes > 1
                joined[several] = _hashed(joined[several], sizes[several], steps)
            else:
                left = (_hashed(names, 0, steps) >> np.uint64(63)).astype(bool)
                pairs, mirrored = left[:-1] & ~left[1:], ~left[:-1] & left[1:]
                if np.count_nonzero(mirrored) > np.count_nonzero(pairs):
                    pairs = mirrored
                starts = np.flatnonzero(np.append(True, ~pairs))
                joined = names[starts]
                paired = np.append(pairs, False)[starts]
                joined[paired] = _hashed(joined[paired], names[starts[paired] + 1], steps)
            self.firsts.append(np.append(starts, len(names)))
            self.names.append(joined)
            names, steps = joined, steps + 1

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from each position in ``a`` equal those from the position in ``b``, which must be greater."""
        found = np.zeros(len(a), np.int64)
        levels, parked = len(self.firsts), []
        query, x, y = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        for level in range(levels):
            if not len(query):
                parked.append(None)
                continue
            names, firsts = self.names[level], self.firsts[level]
            x, y, differs = self._step(level, x, y)
            up_x, up_y = np.searchsorted(firsts, x), np.searchsorted(firsts, y)
            stop = differs | (y >= len(names)) | (firsts[up_x] != x) | (firsts[np.minimum(up_y, len(firsts) - 1)] != y)
            parked.append((query[stop], x[stop], y[stop]))
            query, x, y = query[~stop], up_x[~stop], up_y[~stop]
        for level in range(levels - 1, -1, -1):
            firsts = self.firsts[level]
            x, y = firsts[x], firsts[y]
            if len(x):
                x, y = self._shared(level, x, y)
            if parked[level]:
                query, x, y = (np.append(old, new) for old, new in zip((query, x, y), parked[level]))
        found[query] = x - a[query]
        return found

    def _inside(self, level: int, x: np.ndarray) -> np.ndarray:
        """How many symbols are left from ``x`` to the end of the longer symbol it lies in; 0 at the end of the text."""
        firsts = self.firsts[level]
        return firsts[np.minimum(np.searchsorted(firsts, x, "right"), len(firsts) - 1)] - x

    def _step(self, level: int, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Move positions that lie inside a longer symbol to the next one; tells where the texts differ before that."""
        names, firsts = self.names[level], self.firsts[level]
        last = len(names) - 1
        differs = (y > last) | (names[np.minimum(x, last)] != names[np.minimum(y, last)])
        inner = ~differs & ((firsts[np.searchsorted(firsts, x)] != x) | (firsts[np.searchsorted(firsts, y)] != y))
        if inner.any():
            if level % 2:  # both symbols are the right half of a pair or stand alone
                x, y = x + inner, y + inner
            else:
                left_x, left_y = self._inside(level, x), self._inside(level, y)
                equal = np.where(inner, np.minimum(left_x, left_y), 0)
                x, y = x + equal, y + equal
                differs |= inner & (left_x != left_y)
        return x, y, differs

    def _shared(self, level: int, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Move past what two different longer symbols have in common at their start."""
        names = self.names[level]
        last = len(names) - 1
        same = (y <= last) & (names[np.minimum(x, last)] == names[np.minimum(y, last)])
        if level % 2:
            return x + same, y + same
        equal = np.where(same, np.minimum(self._inside(level, x), self._inside(level, y)), 0)
        return x + equal, y + equal


def _candidates(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, first, last): stretches of the grid whose words equal those one period on, at least three times in a row."""
    found = []
    for period in range(1, longest + 1):
        grid = words[::period]
        equal = grid[1:] == grid[:-1]
        if len(equal) < 3:
            break
        three = equal[:-2] & equal[1:-1]
        three &= equal[2:]
        if three.any():
            edges = np.flatnonzero(np.diff(three.astype(np.int8), prepend=0, append=0))
            found.append(np.stack([np.full(len(edges) // 2, period), edges[::2] * period, (edges[1::2] - 1) * period]))
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 3


def find_runs(words: np.ndarray, longest: int, min_words: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run of at least ``min_words`` words and four periods, by start, then period.

    ``words`` are numbers; ``longest`` is the greatest period to look for. No other number may equal the last one.
    """
    period, at, last = _candidates(words, longest)
    none = np.zeros(0, np.int64)
    if not len(period):
        return none, none, none
    ahead = Grammar(words.astype(np.uint64))
    back = Grammar(np.append(words[-2::-1], words[-1]).astype(np.uint64))
    size, runs = len(words) - 1, []
    while len(period):
        more = ahead.extension(at, at + period)
        before = back.extension(size - at - period, size - at)
        runs.append(np.stack([at - before, before + more + period, period]))
        at = -(-(at + more + 1) // period) * period
        left = at <= last
        period, at, last = period[left], at[left], last[left]
    start, length, period = np.concatenate(runs, axis=1)
    enough = length >= np.maximum(min_words, 4 * period)
    start, length, period = start[enough], length[enough], period[enough]
    order = np.lexsort((period, length, start))  # of equal stretches, the smallest period comes first
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _runs_of_texts(texts: list[bytes], min_words: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """(words, start, length, period) of each text; all texts are searched at once, with a number of its own after each."""
    table, split, numbers = {}, [text.split() for text in texts], []
    for words in split:
        numbers.extend([table.setdefault(word, len(table)) for word in words])
        numbers.append(-1)
    numbers = np.array(numbers, np.int64)
    breaks = np.flatnonzero(numbers < 0)
    numbers[breaks] = len(table) + np.arange(len(breaks))
    start, length, period = find_runs(numbers, max(map(len, split), default=0) // 4, min_words)
    begins = np.append(0, breaks[:-1] + 1)
    cuts = np.searchsorted(start, np.append(begins, len(numbers)))
    for words, begin, low, high in zip(split, begins.tolist(), cuts.tolist(), cuts[1:].tolist()):
        yield words, start[low:high] - begin, length[low:high], period[low:high]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6) -> DataFrame:
    """The periodic runs of every text, and the text with one period left of each.

    Words are what spaces, tabs and line breaks separate. A run is a stretch of at least ``min_words`` words and four times its smallest
    period that can't be extended. Returns one row per input row: the id, ``runs`` (start, length, period in words, by start, then period)
    and ``text``, the words that are left, joined by single spaces: a word goes if it lies in a run after the run's first period. Null and
    empty texts have no runs and become empty. Texts are handled whole, a few megabytes of short ones at a time.
    """
    source = docs.select(docs[f"`{id_col}`"].alias("id"), docs[f"`{text_col}`"].cast("string").alias("text"))
    schema = extended(source.select("id").schema, "runs array<struct<start:long,length:long,period:long>>, text string")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            left, ends, runs = [], [0], []
            for words, start, length, period in _runs_of_texts(utf8(batch.column(1)), min_words):
                if len(start):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, start + period, 1)
                    np.add.at(edges, start + length, -1)
                    words = [word for word, gone in zip(words, np.cumsum(edges).tolist()) if not gone]
                    runs.append(np.stack([start, length, period]))
                ends.append(ends[-1] + len(start))
                left.append(b" ".join(words))
            flat = np.concatenate(runs, axis=1) if runs else np.zeros((3, 0), np.int64)
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.StructArray.from_arrays(list(map(pa.array, flat)), ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), listed, pa.array(left, pa.binary()).cast(pa.string())], ["id", "runs", "text"])

    return source.mapInArrow(collapse, schema).withColumnRenamed("id", id_col)
