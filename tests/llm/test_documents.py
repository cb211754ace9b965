"""Document operators against brute force on small tables with odd rows."""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripwise.llm import near_dup, packing, quality, repeats, sharding, toxicity
from tripwise.llm.components import components_of_copies
from tripwise.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, shard string, component string"
LONG = " ".join(f"w{i}" for i in range(3000))
PASSAGE = " ".join(f"p{i}" for i in range(40))
#: Made-up rows: null id, null, blank, short, repeated and very long texts, and column names that operators use too.
ROWS = [
    (1, LONG, "x", None),
    (2, LONG.replace("w5 ", "W5 ").replace("w7 ", "changed "), "x", None),
    (3, None, None, None),
    (4, "", None, None),
    (5, " \t\n", None, None),
    (6, "one two", None, None),
    (7, "ONE two", None, None),
    (8, f"before {PASSAGE} after", None, None),
    (9, f"other\n{PASSAGE}\nend", None, None),
    (9, f"other\n{PASSAGE}\nend", None, None),
    (None, "no id here", None, None),
    (10, "again " * 60, None, None),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_near_duplicates(docs):
    found = {r["doc_id"]: r for r in near_dup.near_duplicates(docs, 5, 80).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8, 10: 10, None: None}
    assert found[3]["n_shingles"] == found[5]["n_shingles"] == 0 and found[6]["n_shingles"] == 1
    assert found[None]["kept"] and found[8]["kept"] and not found[9]["kept"]


def test_repeated_passages(docs):
    width, starts = 35, {}
    for row, (_, text, *_) in enumerate(ROWS):
        for i in range(len(words(text)) - width + 1):
            starts.setdefault(tuple(words(text)[i : i + width]), []).append((row, i))
    expected = []
    for row, (doc, text, *_) in enumerate(ROWS):
        gone = {i + k for places in starts.values() if len(places) > 1 for r, i in places if r == row for k in range(width)}
        expected.append((doc, [w for i, w in enumerate(words(text)) if i not in gone], len(gone)))
    result = repeats.remove_repeats(docs, width)
    assert result.columns[:4] == docs.columns
    got = [(r["doc_id"], words(r["text"]), r["_n_removed"]) for r in result.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_packing_covers_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in ROWS)
    assert sum(r["length"] for r in rows) == total
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64 and len(filled) <= -(-total // 64) + 1


def test_shards_balance_bytes(spark, docs):
    many = spark.range(5000).selectExpr("id doc_id", "if(id < 2000, 'same text', repeat('x', cast(id % 90 as int))) text")
    rows = sharding.shard_documents(many, 8).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 200
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(docs, 8).count() == len(ROWS)


def test_classifiers_learn_and_take_odd_rows(spark, docs):
    made_up = [(i, ("plain words in a row " if i % 2 else "JUNK!! $$$ ### ") * (3 + i % 5) + ("grumblefoo" if i % 3 == 0 else "")) for i in range(600)]
    train = spark.createDataFrame(made_up, "doc_id long, text string")
    good = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, label int")
    scored = quality.score_quality(train, quality.fit_quality(train, good)).where("doc_id >= 400").collect()
    assert all((r["quality_score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in scored)
    rude = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, label int")
    model = toxicity.fit_toxicity(train, rude)
    assert all(r["toxic"] == (r["doc_id"] % 3 == 0) for r in toxicity.score_toxicity(train, model).where("doc_id >= 400").collect())
    assert toxicity.score_toxicity(docs, model).where("toxic").count() == 0
    assert quality.score_quality(docs, quality.fit_quality(docs, good.limit(0))).count() == len(ROWS)


def test_empty_tables(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = (near_dup.near_duplicates(none), repeats.remove_repeats(none), packing.pack_documents(none, path), sharding.shard_documents(none, 8))
    assert [r.count() for r in results] == [0, 0, 0, 0]


@pytest.mark.parametrize("percent", [10, 30, 50, 60, 80, 85, 95, 100])
def test_pairs_at_the_threshold_share_a_band(percent):
    rows, bands = near_dup.band_layout(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 2e-6


def test_near_duplicates_at_a_low_threshold(spark):
    # made up: pairs that share 60 of 100 words, so 60 % of all one-word shingles
    text = lambda pair, side: " ".join([f"s{pair}x{i}" for i in range(60)] + [f"o{pair}{side}{i}" for i in range(20)])
    pairs = spark.createDataFrame([(2 * p + s, text(p, "ab"[s])) for p in range(200) for s in (0, 1)], "doc_id long, text string")
    found = near_dup.near_duplicates(pairs, width=1, percent=60).collect()
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in found)


def test_repeated_rows_share_one_list_of_passages(spark):
    many = spark.createDataFrame([(None, PASSAGE)] * 20 + [(1, f"{PASSAGE} more")], "doc_id long, text string")
    with Scratch(spark, "passages") as scratch:
        found = repeats.repeated_passages(many, 35, scratch).collect()
    assert len(found) == 2 and all(len(r["passages"]) == len(set(r["passages"])) for r in found)


@pytest.mark.parametrize("width", range(1, 9))
def test_short_repeats(spark, width):
    texts = ["a b c d e f g h i j", "x a b c d e f g h y", "a b x c d", "c d e", "lone", None, "", "z z z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    starts = {}
    for row, text in enumerate(texts):
        for i in range(len(words(text)) - width + 1):
            starts.setdefault(tuple(words(text)[i : i + width]), []).append((row, i))
    gone = {(r, i + k) for places in starts.values() if len(places) > 1 for r, i in places for k in range(width)}
    for row in repeats.remove_repeats(docs, width).collect():
        kept = [w for i, w in enumerate(words(texts[row["doc_id"]])) if (row["doc_id"], i) not in gone]
        assert words(row["text"]) == kept


def test_few_labels_condemn_nothing(spark):
    # made up: more than half of the few labelled texts are toxic, but no word tells them apart
    docs = spark.createDataFrame([(i, f"plain text number {i} of many") for i in range(100)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 4)) for i in range(7)], "doc_id long, label int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    assert {(r["severity"], r["toxic"]) for r in scored.collect()} == {(0.0, False)}
    one_kind = quality.fit_quality(docs, labels.where("label = 0"))
    assert {r["quality_score"] for r in quality.score_quality(docs, one_kind).collect()} == {0.5}


def test_quality_margins_equal_explicit_pair_sums():
    texts = pa.record_batch({"text": ["some words, SOME words 12", "", None, "x"], "n_chars": pa.array([25, 0, None, -3], pa.int64())})
    rows, draw = quality.quality_features(texts), np.random.default_rng(1)
    model = quality.FactorisationMachine(
        np.array([0.3]), draw.normal(size=quality.N_FEATURES), draw.normal(size=(quality.N_FEATURES, quality.RANK))
    )
    for row, margin in enumerate(model.margins(rows)):
        part = slice(rows.offsets[row], rows.offsets[row + 1])
        features = list(zip(rows.ids[part].tolist(), rows.values[part].tolist()))
        expected = 0.3 + sum(model.weights[i] * x for i, x in features)
        expected += sum(model.factors[i] @ model.factors[j] * x * y for (i, x), (j, y) in combinations(features, 2))
        assert margin == pytest.approx(expected)


def test_severity_grades(spark):
    # made-up texts whose marked words say how severe they are
    marks = ["", "mild1 mild2", "harsh1 harsh2", "vile1 vile2"]
    docs = spark.createDataFrame([(i, f"words {i % 7} and {marks[i % 4]} more") for i in range(800)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 4) for i in range(600)], "doc_id long, label int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id >= 600").collect()
    assert all(r["toxic"] == (r["doc_id"] % 4 > 0) for r in scored)
    mean = [np.mean([r["severity"] for r in scored if r["doc_id"] % 4 == grade]) for grade in range(4)]
    assert mean == sorted(mean) and mean[3] - mean[1] > 1


def test_packed_pieces_equal_the_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, expected = Tokenizer.from_file(path), []
    for doc_id, text, *_ in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        short = (len(ids) - 1) % 64 + 1
        for piece, (start, end) in enumerate(zip([0, *range(short, len(ids), 64)], range(short, len(ids) + 1, 64))):
            expected.append((doc_id, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4"))))
    names = ("doc_id", "piece", "start", "length", "ids_crc32")
    found = [tuple(r[n] for n in names) for r in packing.pack_documents(docs, path, capacity=64).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("percent", [60, 80])
def test_near_duplicates_equal_brute_force(spark, percent):
    draw, texts = np.random.default_rng(percent), []
    for group in range(12):  # made-up texts, each with variants that differ in more and more words
        base = [f"g{group}w{i}" for i in range(60)]
        texts += [" ".join(w if draw.random() > change else "new" for w in base) for change in np.linspace(0, 0.2, 12)]
    shingles = [{tuple(words(t)[i : i + 5]) for i in range(56)} for t in texts]
    root = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingles[i] & shingles[j]) >= percent * len(shingles[i] | shingles[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["component_id"] for r in near_dup.near_duplicates(docs, 5, percent).collect()}
    assert [found[i] for i in range(len(texts))] == root


def test_copies_stay_out_of_the_graph(spark, tmp_path):
    # made up: 1,000 copies of one item, one item in two groups, and a chain between groups
    rows = [(i, 10) for i in range(10, 1010)] + [(2000, 2000), (2001, 2000), (2001, 1500), (1500, 1500), (3000, 3000), (3001, 3000), (4000, 4000)]
    members = spark.createDataFrame(rows, "item long, first long")
    links = spark.createDataFrame([(2000, 10), (3000, 3000)], "a long, b long")
    with Scratch(spark, "copies") as scratch:
        found = components_of_copies(members, links, scratch, "linked").collect()
    expected = {i: 10 for i in [*range(10, 1010), 1500, 2000, 2001]} | {3000: 3000, 3001: 3000, 4000: 4000}
    assert len(found) == len(expected) and {r["item"]: r["component"] for r in found} == expected


def test_shards_measure_whole_texts(docs):
    rows = sharding.shard_documents(docs, 3).collect()
    expected = [(doc_id, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc_id, text, *_ in ROWS]
    assert sorted(((r["doc_id"], r["size"], r["text_crc32"]) for r in rows), key=repr) == sorted(expected, key=repr)
