"""Near-duplicate detection by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found with a hierarchical index: they are sorted
by their rank in the Gray code, which puts similar ones side by side, and grouped into
nodes. A node holds the bits that all its fingerprints share and its parents don't hold
yet. A search adds up differences from the top and drops a whole node once they exceed the
limit.

To split the work, fingerprints are dealt out by parts of their bits. With ``max_bits + 2``
parts, two near fingerprints agree on at least two of them, so each pair meets in the
group of some two parts, and a group holds only fingerprints that agree on about a third of
their bits or more. Equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelling.llm.batches import extended, slices, utf8
from dwelling.llm.components import connected_components
from dwelling.session import materialize

SEED = 42
_FANOUT = 8
_PAIRS = 2 << 20  # candidate pairs that a search follows at once
_ROWS = 1 << 18  # fingerprints that a task indexes at once


def fingerprints_of(texts: list[bytes], words: int = 3) -> np.ndarray:
    """SimHash of each text over runs of ``words`` words; 0 for a text without words."""
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    hashes, ends = [], []
    for text in texts:
        found = text.lower().split()
        if len(found) > words:
            hashes.extend(map(digest, map(b" ".join, zip(*(found[k:] for k in range(words))))))
        elif found:
            hashes.append(digest(b" ".join(found)))
        ends.append(len(hashes))
    return _majority(np.array(hashes, np.uint64), np.array(ends, np.int64))


def _majority(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per run of hashes, the bits set in more than half of them."""
    result = np.zeros(len(ends), np.uint64)
    sizes = np.diff(ends, prepend=0)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    starts = (ends - sizes)[full]
    parts = [np.arange(a, a + n, 255) for a, n in zip(starts, sizes[full])]  # a byte counts up to 255
    cuts, first = np.concatenate(parts), np.cumsum([0, *map(len, parts)])[:-1]
    lanes = np.uint64(0x0101010101010101)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & lanes, cuts).view(np.uint8).reshape(-1, 8)
        sums = np.add.reduceat(sums.astype(np.int64), first, axis=0)
        for byte in range(8):
            result[full] |= (2 * sums[:, byte] > sizes[full]).astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order where neighbours differ in one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Hierarchical index over groups of fingerprints, each group in Gray order."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        """``groups`` numbers the groups from 0 in the order in which their codes stand."""
        self.codes, self.groups = codes, groups
        ones, zeros, of, levels = codes, ~codes, groups, []
        child = np.arange(len(codes) + 1)
        last = np.arange(len(codes))
        levels.append((codes, np.full(len(codes), ~np.uint64(0)), child, last))
        while len(of) > groups[-1] + 1:
            new = np.append(True, of[1:] != of[:-1])
            place = np.arange(len(of)) - np.maximum.accumulate(np.where(new, np.arange(len(of)), 0))
            starts = np.flatnonzero(place % _FANOUT == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            ends = np.append(starts[1:], len(of))
            of, last = of[starts], last[ends - 1]
            levels.append((ones, ones | zeros, np.append(starts, ends[-1]), last))
        self.levels = levels[::-1]

    def links(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(i, j) of every later code j in the group of query i within ``max_bits`` bits."""
        query, node = queries, self.groups[queries]
        spent = np.zeros(len(queries), np.int64)
        for (_, held, children, _), (bits, own, _, last) in zip(self.levels, self.levels[1:]):
            first, many = children[node], np.diff(children)[node]
            parent, query, spent = np.repeat(node, many), np.repeat(query, many), np.repeat(spent, many)
            node = np.arange(len(query)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
            ahead = np.flatnonzero(last[node] > query)
            query, node, parent, spent = query[ahead], node[ahead], parent[ahead], spent[ahead]
            spent = spent + np.bitwise_count((self.codes[query] ^ bits[node]) & own[node] & ~held[parent])
            near = np.flatnonzero(spent <= max_bits)
            query, node, spent = query[near], node[near], spent[near]
        later = node > query
        return query[later], node[later]

    def joined(self, max_bits: int) -> np.ndarray:
        """For each code, one code that links reach from it: the first of its group's linked set."""
        root = np.arange(len(self.codes))
        work = np.cumsum(np.bincount(self.groups)[self.groups])
        for batch in np.split(root.copy(), np.flatnonzero(np.diff(work // _PAIRS)) + 1):
            a, b = self.links(batch, max_bits)
            while True:
                x, y = root[a], root[b]
                apart = x != y
                if not apart.any():
                    break
                a, b, x, y = a[apart], b[apart], x[apart], y[apart]
                np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
                while (up := root[root]).tobytes() != root.tobytes():
                    root = up
        return root


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values at ``max_bits`` or fewer differing bits.

    Codes that several links would connect get only as many as it takes.
    """
    parts = max_bits + 2
    bounds = [64 * k // parts for k in range(parts + 1)]
    masks = [sum((1 << high) - (1 << low) for low, high in pair) for pair in combinations(zip(bounds, bounds[1:]), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    code = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", 1))
    dealt = fingerprints.select("rank", F.explode(F.array(*[
        F.struct(F.lit(k).alias("parts"), code.bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)])).alias("g"))
    dealt = dealt.repartition("g").sortWithinPartitions("g", "rank").select("g.parts", "g.bits", "rank")

    def connect(parts: np.ndarray, bits: np.ndarray, ranks: np.ndarray) -> pa.RecordBatch:
        new = np.append(True, (parts[1:] != parts[:-1]) | (bits[1:] != bits[:-1]))
        several = ~(new & np.append(new[1:], True))
        codes = (ranks ^ ranks >> np.uint64(1))[several]
        if not len(codes):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, ["a", "b"])
        root = GrayIndex(codes, np.cumsum(new[several]) - 1).joined(max_bits)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(codes[x].view(np.int64)) for x in (moved, root[moved])], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append([batch.column(k).to_numpy() for k in range(3)])
            rows += batch.num_rows
            if rows >= _ROWS:
                parts, bits, ranks = map(np.concatenate, zip(*held))
                open_group = np.flatnonzero((parts != parts[-1]) | (bits != bits[-1]))
                cut = open_group[-1] + 1 if len(open_group) else 0
                if cut:
                    yield connect(parts[:cut], bits[:cut], ranks[:cut].view(np.uint64))
                held, rows = [[parts[cut:], bits[cut:], ranks[cut:]]], 0
        if held:
            parts, bits, ranks = map(np.concatenate, zip(*held))
            if len(parts):
                yield connect(parts, bits, ranks.view(np.uint64))

    return dealt.mapInArrow(search, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                   max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    that links reach. Texts are lower-cased (A-Z) and compared whole; null and empty texts have fingerprint 0 and
    form a group like any other. A null id is kept but never names a group unless all ids of the group are null.
    """
    source = docs.select(docs[f"`{id_col}`"].alias("id"), docs[f"`{text_col}`"].alias("text"))

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            ranks = gray_rank(fingerprints_of(utf8(batch.column(1)), words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranks.view(np.int64))], ["id", "rank"])

    marked = materialize(source.mapInArrow(fingerprint, extended(source.select("id").schema, "rank long")), "fingerprints")
    code = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", 1))
    distinct = materialize(marked.groupBy("rank").agg(F.min("id").alias("low")), "distinct-fingerprints")
    nodes = connected_components(near_links(distinct, max_bits))
    linked = distinct.withColumn("node", code).join(nodes, "node")
    lowest = linked.groupBy("component").agg(F.min("low").alias("lowest"))
    linked = linked.join(lowest, "component").select("rank", "lowest")
    groups = distinct.join(linked, "rank", "left").select("rank", F.coalesce("lowest", "low").alias("component_id"))
    return marked.join(groups, "rank").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex(code), 16, "0")).alias("fingerprint"), "component_id")
