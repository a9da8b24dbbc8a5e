"""Removal of passages that repeat across or within documents.

A text is cut into sentences and their clauses. A span is a run of them, or a single one,
with at least ``min_words`` words. The shortest span from each clause and the shortest one
up to it are hashed and joined over the whole corpus; together they cover every clause of
any longer span. A clause goes if any repeated span but the first one covers it. The first
is that of the smallest document id, then of the earliest place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelling.llm.batches import extended, slices, utf8
from dwelling.session import materialize

_ENDS = ".!?;:,\n…。！？；：，、"
_CLAUSE = re.compile(f"[{_ENDS}\\s]*[^{_ENDS}]+[{_ENDS}\\s]*")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def clauses(text: str) -> list[str]:
    """Sentences and clauses with what separates them; joined, they are the text again."""
    return _CLAUSE.findall(text) or ([text] if text else [])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]), dtype=np.uint64)


def spans(texts: list[list[str]], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of two spans for every clause: the shortest from it and the shortest up to it.

    End 0: too few words, or a span up to a clause that is also the shortest from its start. Starts and ends
    count clauses through all texts. Upper case and punctuation between words don't matter.
    """
    hashes, words, sizes = [], [], []
    for text in texts:
        for clause in text:
            found = clause.lower().strip(_ENDS + " \t\r").split()
            hashes.append(xxhash.xxh64_intdigest(" ".join(found)))
            words.append(len(found))
        sizes.append(len(text))
    n = len(hashes)
    upto = np.append(0, np.cumsum(words, dtype=np.int64))
    terms = np.array(hashes, np.uint64) * _powers(_INVERSE, n)[:n]
    sums = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
    last = np.cumsum(sizes, dtype=np.int64)
    start, end = np.arange(2 * n) // 2, np.arange(2 * n) // 2 + 1
    end[::2] = np.searchsorted(upto, upto[:-1] + min_words)
    end[::2][end[::2] > np.repeat(last, sizes)] = 0
    start[1::2] = np.searchsorted(upto, upto[1:] - min_words, "right") - 1
    short = start[1::2] < np.repeat(last - sizes, sizes)
    start[1::2][short] = 0
    end[1::2][short | (end[::2][start[1::2]] == end[1::2])] = 0
    return (sums[end] - sums[start]) * _powers(_BASE, n)[start], start, end


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = 12) -> DataFrame:
    """``docs`` with repeated passages cut out of the text column, and ``removed_clauses`` (int).

    All rows and other columns stay (one already named ``removed_clauses`` is replaced); a text that only
    repeats others becomes empty. Null texts stay null. Rows that agree in id and text count as one, so none
    of them repeats the others.
    """
    key: list[Column] = [docs[f"`{id_col}`"].alias("id"), F.xxhash64(docs[f"`{text_col}`"]).alias("digest")]
    source = docs.select(*key, docs[f"`{text_col}`"].alias("text")).where("text is not null")

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [clauses(x.decode("utf-8", "replace")) for x in utf8(batch.column(2))]
            found, _, end = spans(texts, min_words)
            offsets = np.append(0, np.cumsum([2 * len(x) for x in texts])).astype(np.int32)
            hashes = pa.array(found.view(np.int64), mask=end == 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.ListArray.from_arrays(pa.array(offsets), hashes)],
                                             ["id", "digest", "spans"])

    schema = extended(source.drop("text").schema, "spans array<long>")
    hashed = materialize(source.mapInArrow(hash_spans, schema).dropDuplicates(["id", "digest"]), "sentence-spans")
    placed = hashed.select("id", "digest", F.posexplode("spans").alias("place", "span")).where("span is not null")
    repeated = (placed.groupBy("span").agg(F.count("*").alias("n"), F.min(F.struct("id", "digest", "place")).alias("first"))
                .where("n > 1").select("span", "first"))
    # Written first, so that the join shuffles both sides itself and Spark can split a passage found very often.
    repeated = materialize(repeated, "repeated-spans").hint("merge")
    again = (placed.join(repeated, "span").where(~F.struct("id", "digest", "place").eqNullSafe(F.col("first")))
             .groupBy("id", "digest").agg(F.collect_list("place").alias("_repeated")))

    kept = [c for c in docs.columns if c != "removed_clauses"]
    here = docs.select(*[docs[f"`{c}`"] for c in kept], key[1].alias("_digest"))
    joined = here.join(again, here[f"`{id_col}`"].eqNullSafe(again["id"]) & (here["_digest"] == again["digest"]), "left")
    joined = joined.select(*[here[f"`{c}`"] for c in kept], "_repeated")
    at = kept.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, removed = batch.column(at).to_pylist(), np.zeros(batch.num_rows, np.int32)
            for row, places in enumerate(batch.column(len(kept)).to_pylist()):
                if places:
                    parts = clauses(texts[row])
                    _, start, end = spans([parts], min_words)
                    edges = np.zeros(len(parts) + 1, np.int64)
                    np.add.at(edges, start[places], 1)
                    np.add.at(edges, end[places], -1)
                    stays = np.cumsum(edges[:-1]) == 0
                    texts[row] = "".join(part for part, stay in zip(parts, stays) if stay)
                    removed[row] = len(parts) - stays.sum()
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], [*kept, "removed_clauses"])

    return joined.mapInArrow(cut, extended(joined.drop("_repeated").schema, "removed_clauses int"))
