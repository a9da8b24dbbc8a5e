"""Removal of lines that recur over a host's documents, and quality rules.

Navigation, notices and other boilerplate stand in many documents of one host. Lines are
normalised and hashed, and for each host the distinct documents that hold a line are
counted. Lines above the limits are cut out of the texts; a document that has too little
else is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelling.llm.batches import extended, slices, utf8
from dwelling.session import materialize

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\f"
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated 3-word windows."""
    words = text.split()
    spaces = len(text) - len(text.translate(None, _SPACE))
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        edges = np.zeros(len(words) + 1, np.int64)
        again = np.fromiter((counts[x] > 1 for x in windows), bool, len(windows)).nonzero()[0]
        np.add.at(edges, again, 1)
        np.add.at(edges, again + 3, -1)
        repeated = int(np.count_nonzero(np.cumsum(edges)))
    return (len(words), len(text.decode("utf-8", "replace")) - spaces, len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def _hashed(line: bytes) -> int:
    """Signed hash of a line, whatever its spacing and upper case; 0 for one without words."""
    words = line.lower().split()
    value = xxhash.xxh64_intdigest(b" ".join(words)) if words else 0
    return value - (1 << 64) if value >> 63 else value


def without_lines(text: bytes, common: set[int]) -> tuple[bytes, float]:
    """The text without its ``common`` lines, and the share of its characters other than space that stays."""
    whole = len(text.translate(None, _SPACE))
    kept = b"\n".join(line for line in text.split(b"\n") if _hashed(line) not in common) if common else text
    return kept, 1 - (whole - len(kept.translate(None, _SPACE))) / whole if whole else 0.0


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    min_documents: int = 20, max_share: float = 0.01, min_own: float = 0.5) -> DataFrame:
    """Text without its host's common lines, word statistics and verdict for every row.

    A line is boilerplate in a host where at least ``min_documents`` distinct texts, and over ``max_share`` of
    the host's distinct texts, hold it. Exact copies count as one text. ``own_share`` is the share of a document's
    characters in other lines; below ``min_own`` the document is depleted.

    Returns one row per input row: the id, the text that is left, the statistics of the whole text, ``base_failed``
    (under 50 words, or over half of them in repeated windows), ``own_share`` and ``kept``. Null texts stay null and
    count as empty; null hosts are one host.
    """
    text, host = docs[f"`{text_col}`"], docs[f"`{host_col}`"].cast("string")
    source = docs.select(docs[f"`{id_col}`"].alias("id"), text.alias("text"), F.coalesce(F.concat(F.lit("h"), host), F.lit("")).alias("host"),
                         F.xxhash64(F.coalesce(text, F.lit(""))).alias("digest"))

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = [list({_hashed(line) for line in x.split(b"\n")} - {0}) for x in utf8(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(lines, pa.list_(pa.int64()))], ["host", "digest", "lines"])

    texts = source.select("host", "digest", "text").mapInArrow(hash_lines, "host string, digest long, lines array<long>")
    texts = materialize(texts.groupBy("host", "digest").agg(F.first("lines").alias("lines")), "text-lines")
    totals = texts.groupBy("host").agg(F.count("*").alias("texts"))
    placed = texts.select("host", "digest", F.explode("lines").alias("line"))
    common = placed.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    common = materialize(common.join(totals, "host").where(F.col("n") > F.col("texts") * max_share).select("host", "line"), "common-lines")
    found = placed.join(common, ["host", "line"]).groupBy("host", "digest").agg(F.collect_list("line").alias("common"))
    # One plan at every size: the lines to cut grow with the corpus, so they are never sent to all tasks.
    joined = source.join(found.hint("merge"), ["host", "digest"], "left").select("id", "text", "common")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = utf8(batch.column(1))
            left, own = zip(*(without_lines(x, set(lines or ())) for x, lines in zip(texts, batch.column(2).to_pylist())))
            left = pa.array(left, pa.binary(), mask=batch.column(1).is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), left, *(pa.array(x, pa.int64()) for x in zip(*map(statistics, texts))), pa.array(own, pa.float64())],
                ["id", "text", *_STATISTICS, "own_share"])

    schema = extended(joined.drop("common").schema, ", ".join([*(f"{x} long" for x in _STATISTICS), "own_share double"]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return joined.mapInArrow(measure, schema).select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), *_STATISTICS, failed.alias("base_failed"), "own_share",
        (~failed & (F.col("own_share") >= min_own)).alias("kept"))
