"""A trie over conversations: which beginnings several conversations share.

Training on a trie computes every shared beginning once. A prefix is known by a digest that
chains its turns. Most prefixes belong to one conversation, and a count-min sketch proves
that without moving them: the sketch never counts too little, so an estimate of one means a
single conversation, whose remaining turns form a chain of their own and become nodes where
they are. Only prefixes that the sketch can't rule out are shuffled and grouped exactly.

The sums over subtrees need no walk through the trie. A node is owned by its smallest
conversation, which then owns all nodes below it on its own path. So each node is counted in
the path of one conversation, and a sum over a subtree is a sum over the conversations in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelling.llm.batches import together
from dwelling.session import materialize

_CHUNK = 20  # log2 of the sketch cells that one row of the table of counts covers
_FREQUENT = 1 << 16  # prefixes held by at least this part of all rows are looked up by broadcast
_WORD = r"[^\x20\x09-\x0D]+"
_EMPTY = sha256(b"").hexdigest()


def chain_prefixes(turns: DataFrame) -> DataFrame:
    """One row per prefix from (conv, turn, digest, words): its own digest, its parent's, and words before its last turn."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv", "depth", "digest", "parent", "before", "words", "last"]
        conv, depth, digest, before, held = None, 0, b"", 0, None
        for batch in batches:
            rows = []
            for new, turn, words in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if held:
                    rows.append((*held, new != conv))
                if new != conv:
                    conv, depth, digest, before = new, 0, b"", 0
                parent, digest, depth = digest, blake2b(digest + turn, digest_size=16).digest(), depth + 1
                held = (conv, depth, digest, parent, before, words)
                before += words
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*held, True)], names)

    ordered = together(turns.select("conv", "turn", "digest", "words"), "conv", "turn", "digest")
    return ordered.mapInArrow(chain, "conv long, depth long, digest binary, parent binary, before long, words long, last boolean")


def _cells(digests: pa.Array, bits: int) -> np.ndarray:
    """The cell of each 16-byte digest in either row of the sketch."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)
    return (halves >> np.uint64(64 - bits)).astype(np.int64) + np.array([0, 1 << bits])


def repeated_cells(prefixes: DataFrame, bits: int) -> np.ndarray:
    """A bit for each of the ``2 << bits`` cells of the count-min sketch: whether it counts two or more prefixes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, n = np.unique(_cells(batch.column(0), bits), return_counts=True)
            chunks, starts = np.unique(cells >> _CHUNK, return_index=True)
            offsets = pa.array(np.append(starts, len(cells)), pa.int32())
            within = pa.array((cells & (1 << _CHUNK) - 1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(chunks), pa.ListArray.from_arrays(offsets, within),
                                              pa.ListArray.from_arrays(offsets, pa.array(n > 1))], ["chunk", "cells", "several"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([np.packbits(counts > 1).tobytes()])], ["chunk", "bits"])

        chunk, counts = None, np.zeros(1 << _CHUNK, np.uint8)
        for batch in batches:
            for k, new in enumerate(batch.column(0).to_pylist()):
                if new != chunk:
                    if chunk is not None:
                        yield packed()
                    chunk, counts = new, np.zeros(1 << _CHUNK, np.uint8)
                cells = batch.column(1)[k].values.to_numpy()
                several = batch.column(2)[k].values.to_numpy(zero_copy_only=False)
                counts[cells] = np.minimum(counts[cells] + 1 + several, 2)
        if chunk is not None:
            yield packed()

    counted = prefixes.select("digest").mapInArrow(count, "chunk long, cells array<int>, several array<boolean>")
    merged = counted.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(merge, "chunk long, bits binary")
    bitmap = np.zeros((2 << bits) // 8, np.uint8)
    for row in merged.toLocalIterator():
        start = row["chunk"] << _CHUNK - 3
        held = np.frombuffer(row["bits"], np.uint8)
        bitmap[start:start + len(held)] = held[:len(bitmap) - start]
    return bitmap


def screen_prefixes(prefixes: DataFrame, max_bits: int) -> DataFrame:
    """Mark prefixes: ``maybe`` shared, ``head`` (the first of a conversation that surely isn't) or neither."""
    rows = prefixes.count()
    bits = min(max(_CHUNK, (4 * rows).bit_length()), max_bits)
    shared = prefixes.sparkSession.sparkContext.broadcast(repeated_cells(prefixes, bits))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value

        def maybe(digests: pa.Array) -> np.ndarray:
            cells = _cells(digests, bits)
            return (bitmap[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).all(axis=1)

        for batch in batches:
            known = maybe(batch.column("digest"))
            first = batch.column("depth").to_numpy() == 1
            above = first.copy()
            above[~first] = maybe(batch.column("parent").filter(pa.array(~first)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(known), pa.array(~known & above)], [*batch.schema.names, "maybe", "head"])

    return prefixes.mapInArrow(screen, "conv long, depth long, digest binary, parent binary, before long, words long, last boolean, "
                                       "maybe boolean, head boolean")


def _digest_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ascending, comma-joined ids (conv) of each key. A key's ids are spread over many tasks, which join them to
    pieces of text; one task then hashes the pieces in order and holds one at a time."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = {}
            for key, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(key, []).append(conv)
            yield pa.RecordBatch.from_arrays([pa.array(list(texts), pa.binary()), pa.array([x[0] for x in texts.values()], pa.int64()),
                                              pa.array([",".join(map(str, x)) for x in texts.values()], pa.string())], ["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, done = None, None, []
        for batch in batches:
            for new, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if new != key:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = new, sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), ["key", "ends"])
                done = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends"])

    pieces = (ends.select("key", "conv").repartitionByRange("key", "conv").sortWithinPartitions("key", "conv")
              .mapInArrow(join, "key binary, first long, ids string"))
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends string")


def _with_owner(rows: DataFrame, shared: DataFrame, total: int) -> DataFrame:
    """``rows`` with the smallest conversation that holds each one's prefix, and whether any goes on after it."""
    frequent = F.col("n") * _FREQUENT >= total  # at most _FREQUENT prefixes, as their counts add up to the total
    marked = rows.join(F.broadcast(shared.where(frequent)), "digest", "left")
    rest = marked.where("n is null").drop("n", "low", "longer").join(shared.where(~frequent).hint("merge"), "digest", "left")
    owned = marked.where("n is not null").unionByName(rest).drop("n")
    return (owned.withColumns({"low": F.coalesce("low", "conv"), "longer": F.coalesce("longer", ~F.col("last"))})
            .withColumn("own", F.col("low") == F.col("conv")))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text", max_bits: int = 27) -> DataFrame:
    """The nodes of the trie of all conversations, one per distinct beginning, the empty one included.

    ``turns`` has one row per turn; ``conversations`` may name ids (integers) that need not have turns. Turns are ordered by
    ``turn_col``, nulls first; ties have a fixed but arbitrary order, and repeated rows are turns of their own. Null roles and
    texts are empty. Rows without an id belong to no conversation and are left out. With no conversation there is no node.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (words that the subtree holds more than once)
    and ``ends_sha256`` over the ids of the conversations that end there. The sketch has two rows of up to ``2 ** max_bits`` cells,
    one bit each when it is sent to the tasks; beyond that size more prefixes are grouped exactly.
    """
    role, text = (F.coalesce(turns[f"`{c}`"].cast("string"), F.lit("")) for c in (role_col, text_col))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    light = turns.select(turns[f"`{id_col}`"].cast("long").alias("conv"), turns[f"`{turn_col}`"].alias("turn"),
                         F.unhex(F.md5(content)).alias("digest"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    prefixes = materialize(chain_prefixes(light.where("conv is not null")), "prefixes")
    screened = materialize(screen_prefixes(prefixes, max_bits), "screened-prefixes")

    starts = prefixes.where("depth = 1").select("conv")
    turnless = prefixes.select("conv").limit(0)
    if conversations is not None:
        given = conversations.select(conversations[f"`{id_col}`"].cast("long").alias("conv")).where("conv is not null").distinct()
        turnless = materialize(given.join(starts.hint("merge"), "conv", "left_anti"), "conversations-without-turns")
    members, root = starts.unionByName(turnless).agg(F.count("*"), F.min("conv")).first()

    maybe = screened.where("maybe").drop("parent", "maybe", "head")
    shared = maybe.groupBy("digest").agg(F.count("*").alias("n"), F.min("conv").alias("low"), F.max(~F.col("last")).alias("longer"))
    shared = materialize(shared.where("n > 1"), "shared-prefixes")
    placed = materialize(_with_owner(maybe, shared, maybe.count()), "placed-prefixes")
    lost = ~F.col("own")
    paths = materialize(placed.groupBy("conv").agg(
        F.count_if(lost).alias("skipped"), F.coalesce(F.sum(F.when(lost, F.col("words"))), F.lit(0)).alias("repeated"),
        F.max_by("low", F.when(lost, F.col("depth"))).alias("above"),
        F.coalesce(F.max(F.when(F.col("last"), F.col("own") & ~F.col("longer"))), F.lit(True)).alias("leaf")), "conversation-paths")

    def parent(skipped: Column, above: Column) -> Column:
        return F.when(F.col("depth") == 1, F.lit(root)).when(skipped == F.col("depth") - 1, above).otherwise(F.col("conv"))

    grouped = placed.join(paths.hint("merge"), "conv").groupBy("digest").agg(
        F.min("low").alias("conv_id"), F.min("depth").alias("depth"),
        F.max(F.when(F.col("own"), parent(F.col("skipped"), F.col("above")))).alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.count_if(~F.col("last") & (F.col("skipped") <= F.col("depth"))).alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("repeated") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    ends = _digest_of_ids(placed.where("last").select(F.col("digest").alias("key"), "conv"))
    grouped = grouped.join(ends.hint("merge"), F.col("digest") == F.col("key"), "left").drop("digest", "key")

    def single(rows: DataFrame, above: Column) -> DataFrame:
        return rows.select(
            F.col("conv").alias("conv_id"), "depth", above.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
            (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
            F.when(F.col("last"), F.sha2(F.col("conv").cast("string").cast("binary"), 256)).alias("ends"))

    heads = screened.where("head and depth > 1").join(paths.hint("merge"), "conv")
    nodes = (grouped.unionByName(single(heads, parent(F.col("skipped"), F.col("above"))))
             .unionByName(single(screened.where("head and depth = 1"), F.lit(root)))
             .unionByName(single(screened.where("not maybe and not head"), F.col("conv"))))
    nodes = materialize(nodes, "trie-nodes")
    top = nodes.where("depth = 1").agg(F.count("*").alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
                                       F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    ended = _digest_of_ids(turnless.select(F.lit(b"").alias("key"), "conv")).agg(F.max("ends").alias("ends"))
    top = top.crossJoin(F.broadcast(ended)).where(F.lit(members > 0)).select(
        F.lit(root).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(members).cast("long").alias("n_convs"), "n_children", "n_leaves", "saved_tokens", "ends")
    return nodes.unionByName(top).withColumn("ends_sha256", F.coalesce("ends", F.lit(_EMPTY))).drop("ends")
