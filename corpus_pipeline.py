"""A training corpus from raw documents: filter, deduplicate, mix, tokenize.

Every stage reads what the one before it wrote, so a lost job starts again from the last
finished stage. ``STAGES`` lists them in order; ``run`` applies them to the documents of a
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelling.llm import compression_quality, prefix_bpe, queries, sentence_spans, simhash, source_mixing
from dwelling.session import materialize
from dwelling.sources.tables import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def packed(docs: DataFrame) -> DataFrame:
    """Each document as one column, ``doc``, beside its id and text, so that columns of any name can be added."""
    return docs.select("doc_id", "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Null and empty texts are scored like others."""
    model = queries.quality_model(spark, sf_dir, docs)
    score = free_name(docs, "quality")
    return compression_quality.score_quality(docs, model, score_col=score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; of rows that share it, one stays.

    Rows are told apart by id and content, so different texts without an id, or with the same one, are
    documents of their own. Rows without an id stay only if no row of their group has one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"), F.xxhash64("doc").alias("all"))
    keyed = packed(docs).withColumn("row", row)
    first = simhash.simhash_groups(keyed, id_col="row").where("row = component_id").select("row").distinct()
    return keyed.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages; those that held nothing else go."""
    cleaned = sentence_spans.remove_repeated_spans(docs).where("removed_clauses = 0 or trim(text) != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated by their source's rate, shuffled; those without an id are drawn by their content."""
    copy = free_name(docs, "copy")
    return source_mixing.mix_sources(docs, source_mixing.repetition_rates(docs), copy_col=copy).drop(copy)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of texts; null and empty texts have none."""
    tokens = prefix_bpe.encode_documents(docs, queries.tokenizer_ranks())
    return tokens.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("source mixing", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the tokenized corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
