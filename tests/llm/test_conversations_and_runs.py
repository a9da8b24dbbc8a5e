"""Prefix trie, chat template and periodic runs on small rows made up for the tests, against plain Python versions."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dwelling.llm import chat_template, periodic_runs, prefix_trie, queries

# The columns after the first four clash with names that the operators use inside.
TURNS = "conv_id long, turn long, role string, text string, digest string, conv string, id string, words string"


def invented_turns(seed: int, conversations: int = 60) -> list[tuple]:
    """Made-up chats that often begin alike, with nulls, missing ids, repeated rows and one long conversation."""
    draw = random.Random(seed)
    rows = [(None, 0, "user", "no id", "x", None, None, None)] * 2
    for conv in range(-3, conversations):
        for turn in range(40 if conv == 7 else draw.randint(1, 5)):
            text = draw.choice(["hello there", "hello", "", None, f"{conv} alone"] if turn else ["hello there"] * 4 + ["hi"])
            rows.append((conv, turn or None, "user" if turn % 2 else None, text, None, "x", "y", None))
    return [*rows, rows[5], rows[5]]


def plain_conversations(rows: list[tuple]) -> dict:
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in found.items()}


def plain_trie(conversations: dict) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].split()) if path else 0
    ends = {path: ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path)) for path, convs in members.items()}
    return {(min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path], leaves[path], saved[path],
             sha256(ends[path].encode()).hexdigest()) for path, convs in members.items()}


@pytest.mark.parametrize("max_bits", [27, 4])  # with 32 cells nearly every prefix may be shared
def test_trie_equals_plain_version(spark, max_bits):
    rows = invented_turns(1)
    conversations = {c: t for c, t in plain_conversations(rows).items() if c is not None} | {900: [], -900: []}
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(900,), (-900,), (5,), (5,), (None,)], "conv_id long")
    found = prefix_trie.prefix_nodes(turns, ids, max_bits=max_bits).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(conversations)


def parted_turns(spark):
    """Made-up turns as a union of two tables that are each dealt by conversation already."""
    turns = spark.createDataFrame([(c, k, "user", f"text {c % 3} {k}") for c in range(300) for k in range(6)],
                                  "conv_id long, turn long, role string, text string")
    later = turns.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn"))).where("place > 1").drop("place")
    return later.unionByName(turns.where("turn = 0").dropDuplicates(["conv_id"]))


def test_conversations_of_a_union_stay_whole(spark):
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")  # few rows already make partitions of different sizes
    try:
        root = prefix_trie.prefix_nodes(parted_turns(spark)).where("depth = 0").first()
        formatted = chat_template.format_conversations(parted_turns(spark)).collect()
    finally:
        spark.conf.set(setting, before)
    assert (root.n_convs, root.n_children, root.n_leaves) == (300, 3, 3)
    assert len(formatted) == 300 and all(row.text.count("<|im_start|>") == 6 for row in formatted)


def test_trie_of_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_nodes(none).count() == 0
    alone = prefix_trie.prefix_nodes(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(x) for x in alone] == [(3, 0, None, 2, 0, 1, 0, sha256(b"3,4").hexdigest())]


PIECES = st.lists(st.sampled_from(["<", "\\", "|im_start|>", "|im_end|>", "<|im_end|>", "\n", "assistant", "n", ">", "é", "|"]), max_size=9)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(PIECES.map("".join), PIECES.map("".join)), max_size=4))
def test_rendered_turns_come_back(turns):
    rendered = "".join(chat_template.render(role, text) for role, text in turns)
    assert [turn[:2] for turn in chat_template.parse(rendered)] == turns


def test_plain_content_is_not_escaped_and_malformed_text_is_refused():
    assert chat_template.render("user", "a \\ b <|x|>") == "<|im_start|>user\na \\ b <|x|><|im_end|>\n"
    for text in ("hello", "<|im_start|>user\nhi", "<|im_start|>user\n<|im_start|>hi<|im_end|>\n", "<|im_start|>user<|im_end|>\n"):
        with pytest.raises(ValueError):
            list(chat_template.parse(text))


@pytest.mark.parametrize("max_chars", [1 << 20, 50])
def test_formatted_conversations_equal_their_source(spark, max_chars):
    rows = invented_turns(2)
    rows += [(500, k, "assistant", "made up <|im_end|>\n<|im_start|>assistant\nok", None, None, None, None) for k in range(3)]
    formatted = chat_template.format_conversations(spark.createDataFrame(rows, TURNS).repartition(5), max_chars=max_chars)
    found = chat_template.summarize_formatted(formatted).collect()
    expected = {}
    for conv, turns in plain_conversations(rows).items():
        learned = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv] = (len(turns), sha256(said.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest())
    assert len(found) == len(expected) and {r.conv_id: tuple(r)[1:5] for r in found} == expected
    longest = formatted.groupBy("conv_id").count().agg({"count": "max"}).first()[0]
    assert longest == 1 if max_chars > 50 else longest > 10


def test_formatting_no_turns(spark):
    assert queries.format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def periodic_words(draw: random.Random) -> list[str]:
    words = [str(draw.randrange(draw.choice([1, 2, 3, 30]))) for _ in range(draw.choice([0, 1, 5, 6, 7, 30, 150]))]
    for _ in range(draw.randrange(3) if words else 0):
        start, period = draw.randrange(len(words)), draw.randint(1, 12)
        for at in range(start + period, min(len(words), start + draw.randint(1, 8) * period)):
            words[at] = words[at - period]
    return words


def test_runs_equal_plain_version(spark):
    draw = random.Random(3)
    texts = [" ".join(periodic_words(draw)) for _ in range(600)] + [None, "", " \n ", "a " * 5000, "漢字\t" * 7]
    rows = [(k, text, "clash") for k, text in enumerate(texts)] + [(None, "b " * 9, None), (3, texts[3], None)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    expected = []
    for key, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        expected.append((key, runs, " ".join(word for at, word in enumerate(words) if at not in gone)))
    order = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in found), key=order) == sorted(expected, key=order)


def test_report_of_runs(spark):
    docs = spark.createDataFrame([(1, "x y " + "a b c " * 5 + "z z z z z z"), (2, "plain words"), (3, None)], "doc_id long, text string")
    first, second, third = queries.report_periodic_runs(docs).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 2, 15, 3, 5000)
    assert first.runs_sha256 == sha256(b"2,15,3\n17,6,1\n").hexdigest() and first.collapsed_sha256 == sha256(b"x y a b c z").hexdigest()
    assert tuple(second)[1:6] == (0, None, None, None, None) and second.collapsed_sha256 == sha256(b"plain words").hexdigest()
    assert third.runs_sha256 == third.collapsed_sha256 == sha256(b"").hexdigest()
    assert queries.report_periodic_runs(docs.limit(0)).count() == 0
