"""Fill-in-the-middle, conversation tries and licence scans against plain versions of themselves."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripwise.llm import licenses, prefix_trie
from tripwise.llm.fill_in_middle import fill_in_middle, original_texts
from tripwise.llm.licenses import Template, scan_licenses
from tripwise.llm.prefix_trie import conversation_trie

TEXTS = [None, "", "\n", "one line", "a\n\nb\nc", "é\nçà\n漢字\n😀", "has <P> in it\nx", "<\n<\nP>\n", "x\n" * 5000, "y" * 300_000]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_gaps_are_cut_between_lines_and_restored(spark):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(TEXTS * 6)] + [(1, "same\nrow\n", "", "")] * 2 + [(None, "a\nb", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form string").repartition(3)
    found = original_texts(fill_in_middle(docs)).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in found), key=repr) == sorted(((r[0], r[1] or "") for r in rows), key=repr)
    forms = set()
    for row in found:
        text, output = row["text"], row["output"]
        forms.add(row["form"])
        assert row["output_sha256"] == sha(output)
        assert row["n_lines"] == len(re.findall(r"[^\n]*\n|[^\n]+", text))
        if not text or "<P>" in text:
            assert (row["form"], output, row["prefix_chars"], row["middle_chars"]) == ("plain", text, None, None)
            continue
        first, second = row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        expected = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        assert output == expected[row["form"]]
        assert all(end in (0, len(text)) or text[end - 1] == "\n" for end in (first, second))
    assert forms == {"plain", "psm", "spm"}


def test_share_of_rearranged_documents(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    forms = {r["form"]: r["count"] for r in fill_in_middle(docs, rate=40, spm=25).groupBy("form").count().collect()}
    assert forms["plain"] == pytest.approx(1200, abs=100)
    assert forms["spm"] == pytest.approx(200, abs=60)
    assert fill_in_middle(docs, rate=0).where("form <> 'plain'").count() == 0
    assert original_texts(fill_in_middle(docs.limit(0))).count() == 0


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
        if path:
            children[path[:-1]].append(path)
    return {
        (
            members[path][0],
            len(path),
            members[path[:-1]][0] if path else None,
            len(members[path]),
            len(children[path]),
            leaves[path],
            saved[path],
            sha(",".join(str(c) for c in members[path] if len(conversations[c]) == len(path))),
        )
        for path in members
    }


def as_turns(spark, conversations):
    rows = [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    return turns.repartition(5), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("width", [3, 4096])
def test_trie_equals_the_plain_one(spark, monkeypatch, width):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", width)
    draw = random.Random(4)
    # Made-up turns: few different ones, so that conversations share beginnings; a third of them are copies.
    conversations = {
        c: [("user", "hé")] * 3 if c % 3 == 0 else [(draw.choice(["user", "tool"]), draw.choice(["", "a", "bb", "ç"])) for _ in range(draw.randrange(6))]
        for c in draw.sample(range(-50, 4000), 300)
    }
    found = conversation_trie(*as_turns(spark, conversations)).collect()
    assert {tuple(r) for r in found} == plain_trie(conversations)
    assert len(found) == len(plain_trie(conversations))


def test_trie_of_odd_turns(spark):
    turns = [(7, None, "user", None), (7, 1, None, "b"), (8, 5, "user", ""), (8, 5, "user", ""), (None, 1, "user", "lost"), (9, None, "user", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    expected = {7: [("user", ""), ("", "b")], 8: [("user", "")] * 2, 9: [("user", "")]}
    assert {tuple(r) for r in conversation_trie(df).collect()} == plain_trie(expected)
    long = {1: [("user", str(i)) for i in range(3000)], 2: [("user", str(i)) for i in range(2999)]}
    assert {tuple(r) for r in conversation_trie(*as_turns(spark, long)).collect()} == plain_trie(long)
    assert conversation_trie(df.limit(0)).count() == 0


def plain_matches(text: str, templates, threshold: float) -> set[tuple]:
    split = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), s))
    words, out = split(text or ""), set()
    for i, template in enumerate(templates):
        wanted = split(template.text)
        step = 1
        while step < len(wanted):
            step *= 2
        for first in range(0, len(words), step):
            share = len(set(words[first : first + 2 * step]) & set(wanted)) / len(set(wanted))
            places = [w for w in range(first, min(first + step, len(words))) if words[w : w + len(wanted)] == wanted]
            if share >= threshold:
                out.add((i, first, round(share, 9), tuple(places)))
    return out


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_license_blocks_equal_a_full_comparison(spark, threshold):
    draw = random.Random(9)
    vocabulary = sorted(set(" ".join(t.text for t in licenses.TEMPLATES).replace(",", "").split())) + ["É", "été", "x1"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(120))) for _ in range(150)]
    texts += [t.text.upper() + "\n(" + t.text.replace(" ", " -- ") + ")" for t in licenses.TEMPLATES]
    texts += [None, "", "...", "MIT", "mit license " * 3000, "the general\npublic\tlicense", "mit licenses", "permit license"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, matches int").repartition(3)
    for row in scan_licenses(docs, threshold=threshold).collect():
        found = {(m["template"], m["first_word"], round(m["containment"], 9), tuple(m["places"])) for m in row["matches"]}
        assert found == plain_matches(texts[row["doc_id"]], licenses.TEMPLATES, threshold), texts[row["doc_id"]]
        assert len(found) == len(row["matches"])


def test_license_scan_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "b a")], "doc_id long, text string")
    found = scan_licenses(docs, [Template("ab", "a b"), Template("none", "...")]).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], [m["places"] for m in r["matches"]]) for r in found) == [(0, 2, [[]]), (1, 2, [[0]]), (1, 2, [[0]])]
    assert all(r["matches"] == [] for r in scan_licenses(docs, []).collect())
    assert scan_licenses(docs.limit(0)).count() == 0
