"""Corpus operators on small rows made up for the tests, against plain Python versions."""

from __future__ import annotations

import functools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from dwelling.llm import (
    compression_quality,
    context_tree,
    license_rules,
    license_scan,
    line_frequency,
    posting_lists,
    prefix_bpe,
    queries,
    sentence_spans,
    simhash,
    source_mixing,
    warc,
)
from dwelling.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, score string"
WORDS = "river stone letter cloud winter garden paper silver mountain window bridge candle forest".split()


def prose(seed: int, n: int) -> str:
    """Invented sentences of three to nine words."""
    draw = random.Random(seed)
    words, text = 0, []
    while words < n:
        size = draw.randint(3, 9)
        text.append(" ".join(draw.choice(WORDS) + str(draw.randint(0, 60)) for _ in range(size)).capitalize() + ".")
        words += size
    return " ".join(text)


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, copies and repeated rows."""
    texts = [prose(k, 60 + 5 * k) for k in range(12)]
    texts += [None, "", " \n ", "one", "Über 漢字 \x00 naïve\tword\r\n", prose(1, 65), prose(3, 30_000), texts[0] + " Extra end."]
    rows = [(k, t, "en", f"s{k % 3}", None, "clash", None) for k, t in enumerate(texts)]
    return [*rows, rows[2], rows[2], (None, texts[4], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def ranks():
    return queries.tokenizer_ranks()


PER_ROW = {
    "statistics": line_frequency.judge_documents,
    "licences": license_scan.scan_licenses,
    "groups": simhash.simhash_groups,
    "passages": sentence_spans.remove_repeated_spans,
    "language": lambda docs: context_tree.score_documents(docs, queries.fold("doc_id", 7) != 2),
    "quality": lambda docs: compression_quality.score_quality(docs, compression_quality.CompressionModel(b"good", b"bad")),
    "tokens": lambda docs: prefix_bpe.encode_documents(docs, {bytes([k]): k for k in range(256)}),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row_for_odd_and_empty_tables(odd, name):
    assert sorted(PER_ROW[name](odd).select("doc_id").toPandas()["doc_id"].fillna(-1)) == sorted(
        -1 if x[0] is None else x[0] for x in odd_rows())
    assert PER_ROW[name](odd.limit(0)).count() == 0


def test_tokens_equal_tiktoken_also_after_edits(spark, odd, ranks):
    reference = tiktoken.Encoding("reference", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = prefix_bpe.decode_documents(prefix_bpe.encode_documents(odd.select("doc_id", "text", F.col("text").alias("kept")), ranks), ranks)
    for row in tokens.collect():
        text = row.kept or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row.text_bytes) == text.encode()
    whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    encoder, draw = prefix_bpe.PrefixEncoder(ranks), random.Random(5)
    for _ in range(200):
        data = "".join(draw.choices("the anding 's12é\n ", k=30))
        table = encoder.extend(data.encode(), [])
        longer = data + " and then"
        assert encoder.tokens(encoder.extend(longer.encode(), list(table))) == whole.encode_ordinary(longer)
        changed, table = encoder.edited(longer.encode(), encoder.extend(longer.encode(), []), 5, 6, b"xyz")
        assert encoder.tokens(table) == encoder.encode(changed)


def test_fingerprints_and_groups_equal_brute_force(spark):
    """Near copies differ in a word or two; a chain of small changes forms one group."""
    texts = [prose(k, 400) for k in range(30)]
    for k in range(30):
        words = texts[k % 5].split()
        words[10 * k % 300] = "changed"
        texts.append(" ".join(words))
    texts += ["", "a b", "A  B", None]
    rows = simhash.simhash_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas().set_index("doc_id")
    codes = []
    for text in texts:
        words = (text or "").lower().split()
        runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(codes)))
    for _ in codes:
        group = [min(group[j] for j in range(len(codes)) if (codes[i] ^ codes[j]).bit_count() <= 3) for i in range(len(codes))]
    assert rows.loc[range(len(codes)), "fingerprint"].tolist() == [f"{c:016x}" for c in codes]
    assert rows.loc[range(len(codes)), "component_id"].tolist() == group
    assert len(set(group)) < 45


def test_index_finds_all_links_in_a_dense_group():
    draw = np.random.default_rng(2)
    flips = draw.integers(0, 38, (600, 3)).astype(np.uint64)
    codes = np.bitwise_xor.reduce(np.uint64(1) << flips, axis=1)
    codes = np.unique(codes)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    a, b = simhash.GrayIndex(codes, np.zeros(len(codes), np.int64)).links(np.arange(len(codes)), 3)
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 3
    assert set(zip(a.tolist(), b.tolist())) == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}}


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.integers(-3, 4, (700, 8)).astype(float)
    vectors[::9] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    bad = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, None] * 4), (1004, [1.0]), (None, [1.0] * 8), rows[20]]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = posting_lists.search(frame, F.col("vec_id") % 20 == 0, k=10, list_size=100).toPandas()
    live = [k for k, v in enumerate(vectors) if v.any()]
    hits = 0
    for query, part in found.groupby("query_id"):
        best = sorted((-(vectors[query] @ vectors[k]), k) for k in live if k != query)[:10]
        part = part.sort_values("rank")
        assert part["score"].tolist() == [vectors[query] @ vectors[k] for k in part["vec_id"]]
        assert sorted(zip(-part["score"], part["vec_id"])) == list(zip(-part["score"], part["vec_id"]))
        hits += len({k for _, k in best} & set(part["vec_id"]))
    assert found["query_id"].nunique() == len([k for k in live if k % 20 == 0])
    assert hits >= 0.9 * len(found) and len(found) == 10 * found["query_id"].nunique()
    assert posting_lists.search(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_passages_stay_once(spark):
    passage = prose(99, 55)
    rows = [(k, f"{prose(k, 40)} and so {passage} Then {prose(200 + k, 40)}") for k in range(6)] + [(9, prose(300, 80))]
    kept = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept[0].text == rows[0][1] and kept[9].text == rows[-1][1]
    middle = passage.split(". ")[2]
    for k in range(1, 6):
        assert middle not in kept[k].text and prose(k, 40)[:-1] in kept[k].text and prose(200 + k, 40).split(". ", 1)[1] in kept[k].text


def test_common_lines_of_a_host_deplete_documents(spark):
    notice = "Please accept all of our cookies now"
    rows = [(k, f"{notice}\n{prose(k, 60)}", "a") for k in range(30)]
    rows += [(100 + k, f"{notice}\n{notice}\nshort text {k}\n" + " ".join(f"w{k}x{j}" for j in range(2)), "a") for k in range(5)]
    rows += [(200, f"{notice}\n{prose(900, 60)}", "b")]
    judged = {r.doc_id: r for r in line_frequency.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_documents=10).collect()}
    assert judged[200].own_share == 1 and judged[3].kept and judged[3].own_share < 1
    assert not judged[101].kept and judged[101].own_share < 0.5 and judged[101].n_dup_lines == 1
    assert line_frequency.statistics(b"a b c a b c\n\nx # x") == (9, 9, 1, 0, 6)


def test_archives_give_back_every_payload(spark):
    rows = [(k, f"http://h/{k}", x) for k, x in enumerate(["<p>é</p>", "same", "same", None, "", "x" * 300_000, "same"])]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2))
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {k: (r.type, r.refers) for k, r in found.items()} == {
        0: ("response", None), 1: ("response", None), 2: ("revisit", "1"), 3: ("response", None), 4: ("revisit", "3"),
        5: ("response", None), 6: ("revisit", "1")}
    for k, _, html in rows:
        assert found[k].digest == warc.payload_digest((html or "").encode())
        assert found[k].payload is None or bytes(found[k].payload) == (html or "").encode()
    assert warc.read_records(index.where("page_id = 5")).count() == 1


def test_licence_phrases_and_rules(spark):
    texts = ["Under the MIT License, mit_license; the GNU Lesser General Public License, version 2.1.", "ACC BY me, cc-by!",
             "Licensed under the Apache License, Version 2.0 and CC BY-NC 4.0.", "Apache License", "no words on it", "GNU General\nPublic License"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(rows[k].n_base, rows[k].first_word, rows[k].last_word, rows[k].base_labels) for k in range(6)] == [
        (2, 2, 4, "mit"), (1, 3, 3, "cc-by"), (2, 3, 9, "apache,cc-by"), (1, 0, 0, "apache"), (0, None, None, ""), (1, 0, 0, "gpl")]
    assert rows[0].labels == "lgpl-2.1,mit" and rows[2].labels == "apache,apache-2.0,cc-by,cc-by-nc-4.0"
    assert [rows[k].score for k in (2, 3, 4)] == [1.0, 0.5, 0.0]
    assert len(license_rules.rules()) > 200
    assert all(r.keyword in r.pattern for r in license_rules.rules())


def test_quality_model_tells_held_out_texts_apart(spark):
    """Bad texts are invented shouting."""
    rows = [(prose(k, 80), 1) if k % 3 else (prose(k, 80).upper().replace(" ", "!! "), 0) for k in range(150)]
    model = compression_quality.fit_compression_model(spark.createDataFrame(rows[:100] + [(None, 1), ("", 0), ("x", None)], "text string, quality int"))
    scores = compression_quality.score_quality(spark.createDataFrame(rows[100:], "text string, quality int"), model).toPandas()
    assert ((scores["quality_score"] >= 0.5) == (scores["quality"] == 1)).mean() > 0.95


def test_language_scores(spark):
    rows = [(k, prose(k, 120)) for k in range(40)] + [(50, None), (51, "qqqq zzzz")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in context_tree.score_documents(frame, F.col("doc_id") % 2 == 0, max_frequent_words=50).collect()}
    counts = Counter(w for k, t in rows if k % 2 == 0 for w in [*(t or "").lower().split(), ""])
    total = sum(counts.values())
    for k, text in rows:
        words = [*(text or "").lower().split(), ""]
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(found[k].base_score, expected, rel_tol=1e-9)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
    per_byte = {k: found[k].score / (len(t or "") + 1) for k, t in rows}
    assert per_byte[51] < min(per_byte[k] for k in range(40))


def plain_context_tree(training, text):
    """log10 probability of ``text``, from counts in dictionaries and one recursion over context lengths."""
    depth = context_tree.DEPTH
    edge = b"\xff" * depth
    seen = Counter()
    for t in training:
        padded = edge + t + b"\xff"
        for at in range(depth, len(padded)):
            bits = f"{padded[at]:08b}"
            seen.update((padded[at - d:at], bits[:k + 1]) for d in range(depth + 1) for k in range(8))
    longer = {}
    for context, bits in seen:
        longer.setdefault((context[1:], bits[:-1]), set()).add(context) if context else None

    def estimated(context, chosen):
        a, b = seen[context, chosen + "0"], seen[context, chosen + "1"]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def weighted(context, chosen):
        if len(context) == depth:
            return estimated(context, chosen)
        return np.logaddexp(estimated(context, chosen), sum(weighted(c, chosen) for c in longer.get((context, chosen), ()))) - math.log(2)

    def likely(context, chosen, bit, d=0):
        here = context[depth - d:]
        own = (seen[here, chosen + bit] + 0.5) / (seen[here, chosen + "0"] + seen[here, chosen + "1"] + 1)
        stop = math.exp(estimated(here, chosen) - math.log(2) - weighted(here, chosen)) if d < depth else 1
        return stop * own + ((1 - stop) * likely(context, chosen, bit, d + 1) if d < depth else 0)

    padded = edge + text + b"\xff"
    return sum(math.log10(likely(padded[at - depth:at], f"{padded[at]:08b}"[:k], f"{padded[at]:08b}"[k]))
               for at in range(depth, len(padded)) for k in range(8))


@pytest.mark.parametrize("frequent", [3, 1 << 22])
def test_byte_model_equals_a_plain_one(spark, frequent):
    """With few frequent codes almost every byte is looked up by a join."""
    rows = [(1, "the cat sat on the mat"), (2, "The hat, the bat"), (3, None), (4, ""), (5, "été 漢字 the"), (6, "zebra the cat"), (6, "zebra the cat")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    training = [(t or "").encode().lower() for k, t in rows if k < 5]
    for r, t in zip(sorted(context_tree.score_documents(frame, F.col("doc_id") < 5, max_frequent_codes=frequent).collect()), [t for _, t in rows]):
        assert math.isclose(r.score, plain_context_tree(training, (t or "").encode().lower()), rel_tol=1e-5)
    untrained = context_tree.score_documents(frame, F.lit(None).cast("boolean"), max_frequent_codes=frequent).where("doc_id = 4").first()
    assert math.isclose(untrained.score, -math.log10(256), rel_tol=1e-6)


def test_groups_of_contexts_stay_whole(monkeypatch):
    monkeypatch.setattr(context_tree, "_GROUPED", 10)
    group = np.repeat([1, 2, 3, 4], [3, 25, 1, 8])
    batches = [pa.RecordBatch.from_arrays([pa.array(part << 8), pa.array(part), pa.array(part)], ["code", "n", "seen"])
               for part in np.array_split(group, 9)]
    pieces = [set(rows[1]) for rows in context_tree._whole_groups(iter(batches))]
    assert len(pieces) > 1 and sum(map(len, pieces)) == 4


def test_mixing_follows_the_rates(spark):
    rows = [(k, "x" * 10, "big" if k % 10 else "small") for k in range(4000)] + [(9000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    rates = {r.source: r.rate for r in source_mixing.repetition_rates(docs, weights).collect()}
    assert math.isclose(rates["big"], 5 / 9) and math.isclose(rates["small"], 5) and rates[None] == 1
    mixed = source_mixing.mix_sources(docs, source_mixing.repetition_rates(docs, weights))
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["big"] / 2000 - 1) < 0.1 and abs(sizes["small"] / 2000 - 1) < 0.1
    per_doc = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    per_doc += [0] * (400 - len(per_doc))
    assert abs(np.var(per_doc) / 5 - 1) < 0.3
    assert mixed.exceptAll(source_mixing.mix_sources(docs, source_mixing.repetition_rates(docs, weights))).count() == 0


def poisson_draw(rate: float, share: float) -> int:
    """The smallest k with P(X <= k) > share, summed term by term from the middle outwards."""
    spread = int(40 * math.sqrt(rate) + 60)
    low = max(0, int(rate) - spread)
    upto = 0.0
    for k in range(low, int(rate) + spread):
        upto += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if upto > share:
            return k
    return k


@pytest.mark.parametrize("rate", [0.02, 0.7, 3.0, 45.5, 1800.0])
def test_draws_equal_an_inverted_distribution(spark, rate):
    docs = spark.createDataFrame([(k, None, "s") for k in range(300)], "doc_id long, text string, source string")
    rates = spark.createDataFrame([("s", rate)], "source string, rate double")
    found = {r.doc_id: r["count"] for r in source_mixing.mix_sources(docs, rates, seed=5).groupBy("doc_id").count().collect()}
    for key in range(300):
        first = xxhash.xxh64_intdigest(str(key).encode(), seed=42)
        seeded = spark_long_hash(first, spark_int_hash(5))
        assert found.get(key, 0) == poisson_draw(rate, (seeded >> 11) / 2 ** 53)


def spark_int_hash(value: int) -> int:
    return xxhash.xxh64_intdigest(value.to_bytes(4, "little"), seed=42)


def spark_long_hash(value: int, seed: int) -> int:
    return xxhash.xxh64_intdigest(value.to_bytes(8, "little"), seed=seed)


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    rows = [(None, f"text {k}", None if k % 2 else "s", "clash", 1) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, draw string, copy int")
    rates = spark.createDataFrame([("s", 1.0), (None, 2.0)], "source string, rate double")
    for seed in range(3):
        mixed = source_mixing.mix_sources(docs, rates, seed=seed)
        assert mixed.columns == docs.columns and abs(mixed.count() / 6000 - 1) < 0.05
    again = docs.limit(1).union(docs.limit(1))  # a repeated row
    assert source_mixing.mix_sources(again, rates).count() % 2 == 0
    assert source_mixing.mix_sources(docs.limit(0), rates).count() == 0


def test_a_rate_of_a_million(spark):
    docs = spark.createDataFrame([(k, "x", "s") for k in range(3)], "doc_id long, text string, source string")
    rates = spark.createDataFrame([("s", 1e6)], "source string, rate double")
    assert abs(source_mixing.mix_sources(docs, rates).count() / 3e6 - 1) < 0.005


def test_pipeline_stages(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {name: F.lit("clash") for name in ("doc", "row", "copy", "quality", "draw")})
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        if name != "tokens":
            assert after.columns == docs.columns
            assert after.count() > 0.5 * docs.count()
        docs = after
    assert docs.where("n_tokens > 0").count() > 0


def test_different_texts_without_an_id_or_with_the_same_one_all_stay(spark):
    import corpus_pipeline

    texts = [prose(k, 300) for k in range(40)]
    rows = [(None if k < 30 else 7, t, "en", "s", len(t)) for k, t in enumerate(texts)]
    rows += [rows[0], rows[35], (3, texts[1], "en", "s", None), (5, texts[1], "en", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id or 0) for r in kept.collect()) == sorted(
        (t, 3 if k == 1 else 0 if k < 30 else 7) for k, t in enumerate(texts))
    weights = [r["count"] for r in corpus_pipeline.mix_to_weights(spark, kept, "").where("doc_id is null").groupBy("text").count().collect()]
    assert 10 < len(weights) < 29 and len(set(weights)) > 1


def test_nearest_vectors_are_found_among_many_lists(spark):
    """Random directions, the hardest case: neighbours of a vector are spread over many lists."""
    vectors = np.random.default_rng(4).normal(size=(12_000, 48))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = posting_lists.search(frame, F.col("vec_id") % 40 == 0, k=10, list_size=40).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        products = vectors @ vectors[query]
        products[query] = -9
        hits += len(set(np.argsort(-products)[:10]) & set(part["vec_id"]))
    assert len(found) == 3000 and hits >= 0.9 * len(found)


def test_common_lines_are_cut_out_of_texts(spark):
    notice = "Please accept all of  our cookies now"
    rows = [(k, f"{notice}\n{prose(k, 60)}\n\n{notice.upper()}", "a") for k in range(30)] + [(50, notice, "b"), (51, None, "a")]
    judged = {r.doc_id: r for r in line_frequency.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_documents=10).collect()}
    assert [judged[k].text for k in range(30)] == [prose(k, 60) + "\n" for k in range(30)]
    assert judged[50].text == notice and judged[51].text is None


def test_repeated_passages_leave_no_ends(spark):
    """Clauses of 5, 8 and 2 words, and one long clause, between different neighbours."""
    passage = "one two three four five, six seven eight nine ten eleven twelve thirteen, fourteen fifteen."
    long = " ".join(f"word{k}" for k in range(50)) + "."
    texts = [f"{prose(k, 30)} {x} {prose(50 + k, 30)}" for k, x in enumerate([passage, passage, long, long])] + [long, prose(9, 5), prose(9, 5)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(frame).collect()}
    assert [kept[k] for k in (0, 2, 5, 6)] == [texts[k] for k in (0, 2, 5, 6)]
    assert [kept[k] for k in (1, 3)] == [f"{prose(k, 30)} {prose(50 + k, 30)}" for k in (1, 3)] and kept[4] == ""


def test_dictionaries_hold_text_from_all_over_a_document():
    texts = [b"%03d" % k + b"a" * 2000 + b"b" * 2000 + b"c" * 2000 for k in range(50)]
    made = compression_quality._dictionary(texts, 20_000)
    assert len(made) <= 20_000 and min(made.count(x) for x in (b"a", b"b", b"c")) > 4000
    assert compression_quality._dictionary([b"short", b"texts"], 1000) == b"short\ntexts"
