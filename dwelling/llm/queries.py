"""The corpus operators applied to the tables of one folder.

Each function takes the session and the folder that holds ``documents``, ``embeddings``,
``pages`` and ``labels`` as Parquet datasets, works on whole tables and returns one row per
input row unless it says otherwise. The last two take their rows as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelling.llm import (
    chat_template,
    compression_quality,
    context_tree,
    license_scan,
    line_frequency,
    periodic_runs,
    posting_lists,
    prefix_bpe,
    sentence_spans,
    simhash,
    source_mixing,
    warc,
)
from dwelling.session import materialize
from dwelling.sources.tables import read_table

LABELLED = 1500  # documents of each quality label that the quality model learns from
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def tokenizer_ranks(path: str | None = None) -> dict[bytes, int]:
    """Ranks from a vocabulary file; by default the multilingual one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)) as lines:
        return prefix_bpe.read_ranks(lines)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, by a checksum of its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return posting_lists.search(vectors, F.col("vec_id") % 20 == 0)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    docs = read_table(spark, sf_dir, "documents")
    return source_mixing.mix_sources(docs, source_mixing.repetition_rates(docs))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document already holds."""
    return sentence_spans.remove_repeated_spans(read_table(spark, sf_dir, "documents"))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics of every document, whether to keep it, and how long it is without its host's common lines."""
    judged = line_frequency.judge_documents(read_table(spark, sf_dir, "documents"))
    return judged.withColumn("own_chars", F.length("text").cast("long")).drop("text")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each record."""
    index = warc.write_archives(read_table(spark, sf_dir, "pages"))
    records = warc.read_records(index)
    size = F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes"))
    return records.select("page_id", size.alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                          F.col("type").alias("record_type"), F.col("refers").cast("long").alias("refers_to"), "file", "offset", "length")


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names."""
    return license_scan.scan_licenses(read_table(spark, sf_dir, "documents"))


def tokenize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document to token ids, decode them again, and return digests of both."""
    ranks = tokenizer_ranks()
    tokens = prefix_bpe.encode_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    return prefix_bpe.decode_documents(tokens, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))


def quality_model(spark: SparkSession, sf_dir: str, docs: DataFrame) -> compression_quality.CompressionModel:
    """The quality model, learnt from up to ``LABELLED`` documents of each label out of two thirds of the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 3) != 1).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = [labels.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED) for label in (1, 0)]
    drawn = F.broadcast(drawn[0].union(drawn[1]))  # at most twice LABELLED rows
    texts = materialize(docs.select("doc_id", "text").join(drawn, "doc_id"), "labelled-texts")
    return compression_quality.fit_compression_model(texts, per_label=LABELLED)


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read_table(spark, sf_dir, "documents")
    scored = compression_quality.score_quality(docs.select("doc_id", "text"), quality_model(spark, sf_dir, docs), score_col="score")
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read_table(spark, sf_dir, "documents"))


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document under models learnt from six sevenths of them."""
    docs = read_table(spark, sf_dir, "documents")
    scored = context_tree.score_documents(docs, fold("doc_id", 7) != 2)
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write conversations with the chat template, read them back and return counts and digests of each."""
    return chat_template.summarize_formatted(chat_template.format_conversations(turns))


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, its longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    ranked = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumns({"longest": ranked, "lines": F.array_join(lines, "")})
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
