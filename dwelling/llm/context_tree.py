"""Language-model scores by context-tree weighting over bytes.

The model predicts each byte of a text as eight binary choices. For every choice and
every context length from none to ``DEPTH`` bytes it keeps a Krichevsky-Trofimov estimate
from the training texts, and mixes all lengths by how well each has coded the corpus.
A text's score is the log10 probability of its bytes and its end.

The model is a table with one row for every context and next byte that occur in any text,
so it grows with the corpus. Contexts that share their last two bytes are mixed by one task;
what lies above them has at most 65,536 nodes and is mixed at once. Rows that make up at
least 1/``max_frequent_codes`` of all bytes are at most that many and go to every task; the
others are joined, where none has many rows.

Beside it, ``base_score`` is an add-one unigram model over words, whose counts are split
into frequent and rare ones in the same way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelling.llm.batches import extended, slices, utf8
from dwelling.session import materialize

DEPTH = 5
_EDGE = 255  # no UTF-8 text holds this byte; it stands before the start and for the end
_STEP = 2 << 20  # positions that a task works on at once
_WORDS = 300_000  # word counts that a task gathers before it sends them on
_CODES = 4_000_000  # byte counts, likewise
_GROUPED = 500_000  # codes that a task mixes at once; a group of contexts stays whole
_TOP = 2  # contexts equal in so many last bytes are mixed by one task
END = b""  # the token after a text's last word; no word is empty


def _stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts with edge marks between them, and where each one's first byte stands."""
    mark = bytes([_EDGE]) * DEPTH
    joined = np.frombuffer(mark + mark.join(texts) + mark, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + DEPTH
    return joined, np.cumsum(lengths) - lengths + DEPTH


def _codes(stream: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(position, codes, which count) for runs of positions.

    A code holds the bytes before a position and its own. Only the first edge mark
    after a text is predicted; the others just set off the next one.
    """
    counts = np.ones(len(stream), bool)
    for k in range(1, DEPTH):
        counts[np.append(starts[1:], len(stream)) - k] = False
    for at in range(DEPTH, len(stream), _STEP):
        end = min(at + _STEP, len(stream))
        codes = np.zeros(end - at, np.int64)
        for k in range(DEPTH, -1, -1):
            codes <<= 8
            codes |= stream[at - k:end - k]
        yield at, codes, counts[at:end]


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, int)
    return codes[first], np.add.reduceat(counts[order], first) if len(codes) else counts


def count_corpus(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """How often the lower-cased texts hold each word (``word``) and each byte after its context (``code``).

    ``n`` counts rows where ``training`` is true, ``seen`` all rows; words are counted in training rows only.
    A null text counts as empty: it holds an end only.
    """
    names = ["word", "code", "n", "seen"]

    def words_out(words: Counter) -> pa.RecordBatch:
        n = pa.array(words.values(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), n, n], names)

    def codes_out(codes: np.ndarray, counts: np.ndarray, known: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.nulls(len(codes), pa.binary()), pa.array(codes), pa.array(counts * known), pa.array(counts)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        words, found = Counter(), {True: none, False: none}
        for batch in slices(batches):
            texts = {True: [], False: []}
            for text, known in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                texts[known].append(text.lower())
            words[END] += len(texts[True])
            for text in texts[True]:
                words.update(text.split())
            if len(words) > _WORDS:
                yield words_out(words)
                words = Counter()
            for known in (k for k in found if texts[k]):
                for _, codes, real in _codes(*_stream(texts[known])):
                    codes = np.sort(codes[real])
                    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, int)
                    new = codes[first], np.diff(np.append(first, len(codes)))
                    found[known] = _summed(*(np.concatenate(pair) for pair in zip(found[known], new)))
                if len(found[known][0]) > _CODES:
                    yield codes_out(*found[known], known)
                    found[known] = none
        yield words_out(words)
        for known in found:
            yield codes_out(*found[known], known)

    rows = docs.select(docs[f"`{text_col}`"], F.coalesce(training, F.lit(False))).mapInArrow(count, "word binary, code long, n long, seen long")
    return rows.groupBy("word", "code").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x > 0: Stirling's series at x + 8, brought back by recursion."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3)) - np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))


def _log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _mixed(level: int, deepest: int, top: int, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
           below: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Mix the estimates of one binary choice over context lengths from ``top`` to ``deepest``.

    ``nodes`` are the longest contexts, each followed by the ``level`` bits already chosen, with their counts and the
    log probability ``below`` of what even longer contexts would code, if there are any. Returns for each node the
    probability of a one from these lengths, the weight left to longer ones, and the nodes of the shortest length.
    """
    steps, parent = [], None
    for depth in range(deepest, top - 1, -1):
        if depth < deepest:
            nodes, parent = np.unique(nodes & (1 << 8 * depth + level) - 1, return_inverse=True)
            zeros, ones, below = (np.bincount(parent, x) for x in (zeros, ones, weighted))
        own = _log_block(zeros, ones)
        weighted = own if below is None else np.logaddexp(own, below) - np.log(2)
        stop = np.ones(len(own)) if below is None else np.exp(np.minimum(0, own - np.log(2) - weighted))
        steps.append((parent, stop, (ones + 0.5) / (zeros + ones + 1)))
    one, left = 0.0, 1.0
    for parent, stop, estimate in reversed(steps):
        one, left = one + left * stop * estimate, left * (1 - stop)
        if parent is not None:
            one, left = one[parent], left[parent]
    return one, left, (nodes, zeros, ones, weighted)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows (code, n, seen) in large pieces that never part codes of one group; rows arrive group by group."""
    rows, waiting, size = np.zeros((3, 0), np.int64), [], 0
    for batch in batches:
        waiting.append(np.stack([c.to_numpy() for c in batch.columns]))
        size += batch.num_rows
        if size > max(_GROUPED, rows.shape[1]):
            rows, waiting, size = np.concatenate([rows, *waiting], axis=1), [], 0
            group = rows[0] >> 8 & (1 << 8 * _TOP) - 1
            cut = len(group) - np.argmax(group[::-1] != group[-1]) if group[0] != group[-1] else 0
            if cut:
                yield rows[:, :cut]
                rows = rows[:, cut:]
    rows = np.concatenate([rows, *waiting], axis=1)
    if rows.shape[1]:
        yield rows


def fit_context_tree(counts: DataFrame) -> DataFrame:
    """(code, seen, log10p): the log10 probability of every counted byte after its context, from ``count_corpus``.

    With no training counts all bytes are equally likely.
    """
    def deep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["code", "seen", "chosen", "level", "node", "zeros", "ones", "below"]
        for codes, n, seen in _whole_groups(batches):
            chosen = np.empty((len(codes), 8), np.float32)
            for level in range(8):
                bit = codes >> 7 - level & 1
                nodes, at = np.unique(codes >> 8 - level, return_inverse=True)
                one, _, top = _mixed(level, DEPTH, _TOP, nodes, np.bincount(at, n * (1 - bit)), np.bincount(at, n * bit))
                chosen[:, level] = np.where(bit, one[at], 1 - one[at])
                size = len(top[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(size, pa.int64()), pa.nulls(size, pa.int64()), pa.nulls(size, pa.list_(pa.float32())),
                     pa.array(np.full(size, level, np.int32)), pa.array(top[0] & (1 << 8 * (_TOP - 1) + level) - 1), *map(pa.array, top[1:])], names)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, 8 * len(codes) + 1, 8, dtype=np.int32)), pa.array(chosen.ravel()))
            rest = [pa.nulls(len(codes), t) for t in (pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(seen), lists, *rest], names)

    group = F.shiftright("code", 8).bitwiseAND((1 << 8 * _TOP) - 1)
    codes = counts.where("code is not null").select("code", "n", "seen").repartition(group).sortWithinPartitions(group)
    parts = materialize(codes.mapInArrow(deep, "code long, seen long, chosen array<float>, level int, node long, zeros double, ones double, "
                                               "below double"), "context-groups")
    tops = (parts.where("node is not null").groupBy("level", "node")
            .agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toPandas())  # at most 255 nodes for each last byte
    short = []
    for level in range(8):
        here = tops[tops["level"] == level].sort_values("node")
        one, left = np.zeros((2, 256 << level))
        if len(here):
            nodes = here["node"].to_numpy()
            one[nodes], left[nodes], _ = _mixed(level, _TOP - 1, 0, nodes, *(here[c].to_numpy() for c in ("zeros", "ones", "below")))
        short.append((one, left))
    shared = parts.sparkSession.sparkContext.broadcast(short)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, chosen = batch.column(0).to_numpy(), batch.column(2).flatten().to_numpy().reshape(-1, 8)
            total = np.zeros(len(code))
            for level, (one, left) in enumerate(shared.value):
                at = (code & 65535) >> 8 - level
                from_short = np.where(code >> 7 - level & 1, one[at], 1 - left[at] - one[at])
                total += np.log10(from_short + left[at] * chosen[:, level])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(total)], ["code", "seen", "log10p"])

    return parts.where("code is not null").select("code", "seen", "chosen").mapInArrow(finish, "code long, seen long, log10p double")


def _known_scores(texts: list[bytes], index: pd.Index, logs: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Per text, the summed log10 probability of its frequent codes, and a list of the others. ``logs`` ends with a zero."""
    stream, starts = _stream(texts)
    total, rare, owners = np.zeros(len(texts)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, codes, real in _codes(stream, starts):
        found = index.get_indexer(codes)
        first = np.searchsorted(starts, at, "right") - 1
        inner = starts[first + 1:np.searchsorted(starts, at + len(codes))] - at
        sums = np.add.reduceat(logs[found] * real, np.append(0, inner))
        total[first:first + len(sums)] += sums
        unknown = np.flatnonzero((found < 0) & real)
        rare.append(codes[unknown])
        owners.append(np.searchsorted(starts, unknown + at, "right") - 1)
    ends = np.cumsum(np.bincount(np.concatenate(owners), minlength=len(texts)))
    return total, pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(np.concatenate(rare)))


def _split(rows: DataFrame, weight: str, at_most: int) -> tuple[pd.DataFrame, DataFrame]:
    """Rows that make up at least 1/``at_most`` of the total weight, on the Spark driver, and the others."""
    total = rows.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    frequent = F.col(weight) * at_most >= total
    return rows.where(frequent).toPandas(), rows.where(~frequent)


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                    max_frequent_codes: int = 1 << 23, max_frequent_words: int = 1 << 19) -> DataFrame:
    """Score every text by models learnt from the rows where ``training`` is true.

    Returns one row per input row: the id, ``n_tokens`` (words and one end), ``n_known`` (of these, seen in
    training), ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities of the text. Null texts
    are scored as empty; repeated rows count and are scored each; a null ``training`` counts as false. With no
    training rows both models are uniform.
    """
    counts = materialize(count_corpus(docs, training, text_col), "corpus-counts")
    words = counts.where("word is not null and n > 0").select("word", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent_words, rare_words = _split(words, "n", max_frequent_words)
    frequent_codes, rare_codes = _split(materialize(fit_context_tree(counts), "context-tree"), "seen", max_frequent_codes)
    shared = docs.sparkSession.sparkContext.broadcast(
        (dict(zip(map(bytes, frequent_words["word"]), np.log10(frequent_words["n"] + 1.0).tolist())),
         frequent_codes["code"].to_numpy(np.int64), np.append(frequent_codes["log10p"].to_numpy(float), 0.0)))
    names = ["id", "n_tokens", "n_known", "base", "score", "rare_words", "rare_codes"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_logs, codes, code_logs = shared.value
        index = pd.Index(codes)
        for batch in slices(batches):
            texts = [x.lower() for x in utf8(batch.column(1))]
            n_tokens, n_known, base, rare = [], [], [], []
            for text in texts:
                found = text.split()
                found.append(END)
                known = [x for x in map(word_logs.get, found) if x is not None]
                n_tokens.append(len(found))
                n_known.append(len(known))
                base.append(sum(known))
                rare.append([x for x in found if x not in word_logs] if len(known) < len(found) else [])
            scores, unknown = _known_scores(texts, index, code_logs)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(scores), pa.array(rare, pa.list_(pa.binary())), unknown], names)

    source = docs.select(docs[f"`{id_col}`"].alias("id"), docs[f"`{text_col}`"].alias("text"))
    schema = extended(source.select("id").schema, "n_tokens long, n_known long, base double, score double, rare_words array<binary>, "
                                                  "rare_codes array<long>")
    scored = materialize(source.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    more_words = (scored.select("row", F.explode("rare_words").alias("word")).join(rare_words.hint("merge"), "word")
                  .select("row", F.lit(1).alias("known"), F.log10(F.col("n") + 1.0).alias("word_log"), F.lit(0.0).alias("code_log")))
    more_codes = (scored.select("row", F.explode("rare_codes").alias("code")).join(rare_codes.hint("merge"), "code")
                  .select("row", F.lit(0).alias("known"), F.lit(0.0).alias("word_log"), F.col("log10p").alias("code_log")))
    more = more_words.unionByName(more_codes).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("known", "word_log", "code_log")])
    unit = float(np.log10(total + distinct + 1.0))
    return scored.join(more.hint("merge"), "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("word_log", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("score") + F.coalesce("code_log", F.lit(0.0))).alias("score"))
