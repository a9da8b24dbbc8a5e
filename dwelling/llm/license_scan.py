"""Licence detection by ordered signature rules, in Spark expressions only.

Few documents name a licence. A cheap search over the raw text finds those that may; only
they are normalised and searched for the rules' keywords, and only rules whose keyword
occurs are tried. Detections are word intervals. One inside another is dropped unless its
rule has a better rank, so "GNU Lesser General Public License" isn't also the plain one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelling.llm.license_rules import GATE, Rule, rules

#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.6}
_INTERVALS = "array<struct<first:int,last:int,text:string>>"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _intervals(text: Column, pattern: Column) -> Column:
    """Places where whole words match, as (first word, word after the last, matched text)."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    pairs = F.arrays_zip(F.split(text, whole).alias("before"), F.regexp_extract_all(text, whole, F.lit(0)).alias("match"))
    start = F.struct(F.lit(-1).alias("at"), F.array().cast(_INTERVALS).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + _spaces(pair["before"])
        last = first + _spaces(pair["match"])
        one = F.struct(first.alias("first"), (last + 1).alias("last"), pair["match"].alias("text"))
        return F.struct(last.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    return F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), start, add, lambda s: s["found"])


def _kept(found: Column) -> Column:
    """Labels and best rank of the detections that no better or equal one contains.

    Detections come sorted by start, the longest first, so one pass with the furthest end of each rank is enough.
    """
    start = F.struct(F.array(*[F.lit(-1)] * 3).alias("ends"), F.array().cast("array<string>").alias("labels"), F.lit(9).alias("best"))

    def add(state: Column, x: Column) -> Column:
        inside = F.exists(F.slice(state["ends"], 1, x["rank"]), lambda end: end >= x["last"])
        ends = F.transform(state["ends"], lambda end, k: F.when(k + 1 == x["rank"], F.greatest(end, x["last"])).otherwise(end))
        return F.when(inside, state).otherwise(F.struct(
            ends.alias("ends"), F.array_union(state["labels"], F.array(x["label"])).alias("labels"), F.least(state["best"], x["rank"]).alias("best")))

    return F.aggregate(found, start, add)


def _rule_table(table: list[Rule]) -> Column:
    return F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(r.rank).alias("rank"),
                              F.lit(k).alias("order"), F.lit(r.pattern).alias("pattern")) for k, r in enumerate(table)])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table: list[Rule] | None = None) -> DataFrame:
    """Licences that each text names.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places of ``PHRASES``), ``first_word`` and
    ``last_word`` (their first and last start; null without any), ``base_labels``, ``labels`` (with the rules' own;
    sorted, comma-joined) and ``score`` (confidence of the best detection). Null texts count as empty.
    """
    table = table or rules()
    text = F.coalesce(docs[f"`{text_col}`"], F.lit(""))
    words = F.regexp_count(text, F.lit(_WORD)).cast("long")
    plain = F.concat(F.lit(" "), F.regexp_replace(F.translate(text, _UPPER, _LOWER), _BETWEEN, " "), F.lit(" "))
    plain = F.regexp_replace(plain, "^ +| +$", " ")
    marked = docs.select(docs[f"`{id_col}`"].alias("id"), words.alias("n_words"), F.when(text.rlike(GATE), plain).alias("plain"))

    keywords = "|".join(sorted({r.keyword for r in table}))
    present = F.array_distinct(F.regexp_extract_all("plain", F.lit(f"(?<= )(?:{keywords})(?= )"), F.lit(0)))
    tried = F.filter(_rule_table(table), lambda r: F.array_contains("present", r["keyword"]))
    hits = F.flatten(F.transform(tried, lambda r: F.transform(_intervals(F.col("plain"), r["pattern"]), lambda x: F.struct(
        x["first"].alias("first"), (-x["last"]).alias("minus_last"), r["rank"].alias("rank"), r["order"].alias("order"),
        x["last"].alias("last"), r["label"].alias("label")))))
    base_label = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    found = (marked.withColumn("present", present)
             .withColumn("base", F.when(F.col("plain").isNotNull(), _intervals(F.col("plain"), F.lit("|".join(PHRASES)))))
             .withColumn("own", F.when(F.size("present") > 0, _kept(F.array_sort(hits)))))
    base_labels = F.array_distinct(F.transform("base", lambda x: base_label[x["text"]]))
    nothing = F.array().cast("array<string>")
    found = found.withColumn("base_labels", F.coalesce(base_labels, nothing))
    confidence = F.create_map(*[F.lit(x) for pair in _CONFIDENCE.items() for x in pair])[F.col("own.best")]
    return found.select(
        F.col("id").alias(id_col), "n_words", F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda x: x["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda x: x["first"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.coalesce(F.col("own.labels"), nothing))), ",").alias("labels"),
        F.coalesce(confidence, F.when(F.size("base") > 0, F.lit(0.5)), F.lit(0.0)).alias("score"))
