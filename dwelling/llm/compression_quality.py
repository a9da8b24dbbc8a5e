"""Text quality from compression with two dictionaries.

One Zstandard dictionary holds text labelled good, the other text labelled bad. A text
compresses better with the one it resembles; the difference of both sizes per byte is
turned into a probability by a logistic curve fitted to labelled texts that are in neither
dictionary. Texts are compressed whole but in short pieces, each on its own: a long text
would otherwise serve as its own dictionary and hide the difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelling.llm.batches import extended, slices, utf8

_LEVEL = 9
_PIECE = 600  # bytes compressed at once
_CUT = 110  # bytes of a text that stand together in a dictionary, at most
_SHORT = 100  # bytes added to a text's length, so that a few words don't decide much


@dataclass
class CompressionModel:
    """The two dictionaries, and slope and offset of the logistic curve."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def compressors(self) -> list:
        made = [zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for x in (self.good, self.bad)]
        for each in made:
            each.precompute_compress(level=_LEVEL)
        return [zstandard.ZstdCompressor(level=_LEVEL, dict_data=x, write_content_size=False, write_dict_id=False) for x in made]

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """(bad size - good size) per byte of each text."""
        good, bad = ([sum(len(c.compress(x[k:k + _PIECE])) for k in range(0, len(x), _PIECE)) for x in texts]
                     for c in self.compressors())
        return (np.array(bad, float) - np.array(good, float)) / (np.fromiter(map(len, texts), float, len(texts)) + _SHORT)

    def scores(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.offset, -50, 50)))


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """An equal share of each text, up to ``size`` bytes: its start, and short cuts at hashed places up to its end."""
    share = max(1, size // max(1, len(texts)))
    many = -(-share // _CUT)
    cuts = []
    for x in texts:
        if len(x) <= share:
            cuts.append(x)
            continue
        width, edges = share // many, [len(x) * k // many for k in range(many + 1)]
        for k, (low, high) in enumerate(zip(edges, edges[1:])):
            at = low + xxhash.xxh64_intdigest(x, seed=k) % (high - low - width + 1) if k else 0
            cuts.append(x[at:at + width])
    return b"\n".join(cuts)[:size] or b"\n" * 8


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method with a weak pull towards zero slope."""
    scale = max(float(np.std(x)), 1e-9)
    design, weights = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -50, 50)))
        slope = design.T @ (p - y) + 1e-2 * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope)
        weights -= np.clip(step, -5, 5)
    return float(weights[0] / scale), float(weights[1])


def fit_compression_model(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", per_label: int = 1500,
                          max_bytes: int = 100_000, dictionary_bytes: int = 110_000, seed: int = 0) -> CompressionModel:
    """Fit on a bounded sample of labelled texts.

    Takes up to ``per_label`` texts of each label (1 good, 0 bad), chosen by a hash of the text, among those of at
    most ``max_bytes`` bytes. Other labels, and null or empty texts, take no part. A third of the sample fills the
    dictionaries, the rest fits the curve. If a label has no text, every score is the share of good texts.
    """
    rows = labelled.select(labelled[f"`{text_col}`"].alias("text"), labelled[f"`{label_col}`"].cast("int").alias("label"))
    rows = rows.where(F.octet_length("text").between(1, max_bytes))
    digest = F.xxhash64(F.lit(seed), "text").alias("digest")
    texts = {}
    for label in (1, 0):
        # Only digests are sorted; each task would otherwise send that many texts to be merged.
        digests = rows.where(F.col("label") == label).select(digest).distinct().orderBy("digest").limit(per_label)
        sample = rows.where(F.col("label") == label).withColumn("digest", digest).join(F.broadcast(digests), "digest")
        texts[label] = [x.text.encode() for x in sample.dropDuplicates(["digest"]).orderBy("digest").collect()]
    parts = {label: (found[::3], [x for k, x in enumerate(found) if k % 3] or found) for label, found in texts.items()}
    model = CompressionModel(*(_dictionary(parts[label][0], dictionary_bytes) for label in (1, 0)))
    y = np.repeat([1.0, 0.0], [len(parts[1][1]), len(parts[0][1])])
    if texts[1] and texts[0]:
        model.slope, model.offset = _logistic(model.differences(parts[1][1] + parts[0][1]), y)
    elif len(y):
        model.offset = 50.0 if texts[1] else -50.0
    return model


def score_quality(docs: DataFrame, model: CompressionModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add ``score_col``: the probability that a text is good.

    An existing column of that name is replaced. Null texts count as empty: the score is the curve's
    value at no difference. Whole texts are compressed, whatever their length.
    """
    kept = [c for c in docs.columns if c != score_col]
    at = kept.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shared.value.scores(shared.value.differences(utf8(batch.column(at))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*kept, score_col])

    source = docs.select(*[docs[f"`{c}`"] for c in kept])
    return source.mapInArrow(score, extended(source.schema, f"`{score_col}` double"))
