"""Passages that occur more than once in a corpus, found with prefix-partitioned suffix trees.

Every run of ``width`` words is the start of a suffix. A suffix can only repeat
if its prefix does, so suffixes are grouped by a short prefix taken from inside
the run: its word n-gram with the smallest hash, which equal runs share. Prefixes
that occur once are dropped. The rest are packed into memory-sized groups, each
of which builds the upper levels of its suffix tree by doubling the depth; a node
at full depth with two leaves is a repeat. Prefixes shared by too many suffixes
for one group are lengthened to the whole run, which makes each group one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm import words as W
from tripwise.llm.names import free_names
from tripwise.llm.scratch import Scratch

#: Words in the short prefix, or as many as the run has.
PREFIX_WORDS = 8
#: Runs stored together in one stretch of words at most.
STRETCH = 64
#: Stretches in one suffix-tree group; a prefix with more of them is lengthened.
GROUP_STRETCHES = 20_000


def _smallest(values: np.ndarray, width: int, reduce=np.minimum) -> np.ndarray:
    """Minimum (or maximum) of each run of ``width`` values."""
    have = 1
    while have < width and len(values) >= width - have + 1:
        step = min(have, width - have)
        values = reduce(values[:-step], values[step:])
        have += step
    return values if have == width else values[:0]


class _Runs:
    """All runs of ``width`` words in a block of texts, by their first word."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = W.split_words(texts)
        self.offsets, self.hashes = words.offsets, words.hashes()
        #: Places at which a run's prefix may stand.
        self.span = max(width - PREFIX_WORDS, 0) + 1
        self.grams = W.ngram_hashes(self.hashes, width - self.span + 1) >> np.uint64(10)
        self.prefix = _smallest(self.grams, self.span)
        self.text = np.repeat(np.arange(len(texts)), words.counts)[: len(self.prefix)]
        self.whole = np.arange(len(self.prefix)) + width <= self.offsets[self.text + 1]


def _pack(text: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    return text.astype(np.uint64) << np.uint64(54) | prefix.astype(np.uint64)


def _prefixes(width: int):
    """Per text: the prefixes of its runs, and at how many places each stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch):
                runs = _Runs(block.column("text"), width)
                if not runs.whole.any():
                    continue
                span = runs.span
                reach = np.zeros(len(runs.grams) + span - 1, dtype=np.uint64)
                reach[span - 1 : span - 1 + len(runs.prefix)] = np.where(runs.whole, runs.prefix, 0)
                chosen = np.flatnonzero(_smallest(reach, span, np.maximum) == runs.grams)
                text = np.searchsorted(runs.offsets, chosen, "right") - 1
                packed, places = np.unique(_pack(text, runs.grams[chosen]), return_counts=True)
                yield pa.record_batch(
                    {
                        "key": block.column("key").take(pa.array((packed >> np.uint64(54)).astype(np.int64))),
                        "prefix": (packed & np.uint64((1 << 54) - 1)).astype(np.int64),
                        "places": pa.array(places, pa.int64()),
                    }
                )

    return run, "key long, prefix long, places long"


def _stretches(width: int):
    """Cut the runs with repeated prefixes out of their texts; neighbours with one prefix stay together."""
    powers = W.powers(STRETCH + width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch):
                runs, known = _Runs(block.column("text"), width), block.column("prefixes")
                wanted = np.sort(_pack(pc.list_parent_indices(known).to_numpy(), known.flatten().to_numpy()))
                packed = _pack(runs.text, runs.prefix)
                at = np.minimum(np.searchsorted(wanted, packed), len(wanted) - 1)
                found = np.flatnonzero(runs.whole & (wanted[at] == packed))
                if not len(found):
                    continue
                new = np.append(True, (np.diff(found) != 1) | (packed[found[1:]] != packed[found[:-1]]))
                first = np.flatnonzero(new)
                since = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
                first = np.flatnonzero(since % STRETCH == 0)
                start, lengths = found[first], np.diff(np.append(first, len(found))) + width - 1
                inner = W.runs(np.zeros_like(start), lengths)
                cut = runs.hashes[np.repeat(start, lengths) + inner]
                ends = np.cumsum(lengths)
                content = W.mix(np.add.reduceat(cut * powers[inner], ends - lengths) + lengths.astype(np.uint64))
                offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32))
                short = pa.py_buffer((cut >> np.uint64(32)).astype(np.uint32))
                yield pa.record_batch(
                    {
                        "key": block.column("key").take(pa.array(runs.text[start])),
                        "start": start - runs.offsets[runs.text[start]],
                        "prefix": runs.prefix[start].view(np.int64),
                        "content": content.view(np.int64),
                        "words": pa.Array.from_buffers(pa.binary(), len(start), [None, offsets, short]),
                    }
                )

    return run, "key long, start long, prefix long, content long, words binary"


def _deep_nodes(width: int):
    """Build the suffix tree of one group down to ``width`` words; return the runs under its repeated nodes.

    Suffixes are ranked by their first word, then by 2, 4, 8 ... words: each step
    joins the ranks of two halves, so equal ranks mean one node of that depth.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        words = table["words"].to_pylist()
        lengths = np.array([len(w) // 4 for w in words])
        _, rank = np.unique(np.frombuffer(b"".join(words), dtype=np.uint32), return_inverse=True)
        depth = 1
        while depth < width:
            step = min(depth, width - depth)
            joined = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
            _, rank = np.unique(joined, return_inverse=True)
            depth += step
        starts = np.cumsum(lengths) - lengths
        count = lengths - width + 1
        suffix, stretch = W.runs(starts, count), np.repeat(np.arange(len(words)), count)
        node = rank[suffix]
        leaves = np.bincount(node, weights=table["times"].to_numpy()[stretch])
        found = np.flatnonzero(leaves[node] > 1)
        if not len(found):
            return pa.table({"content": pa.array([], pa.int64()), "first": pa.array([], pa.int64()), "last": pa.array([], pa.int64())})
        new = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(stretch[found]) != 0)))
        last = np.append(new[1:], len(found)) - 1
        inner = suffix - starts[stretch]
        return pa.table(
            {
                "content": table["content"].to_numpy()[stretch[found[new]]],
                "first": inner[found[new]],
                "last": inner[found[last]],
            }
        )

    return run, "content long, first long, last long"


def _repeated_runs(stretches: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Which runs of each distinct stretch occur more than once in the corpus."""
    distinct = scratch.save(
        stretches.groupBy("content").agg(
            F.count("*").alias("times"), F.min("prefix").alias("prefix"), F.first("words").alias("words")
        ),
        "distinct",
    )
    crowded = distinct.groupBy("prefix").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_STRETCHES).select("prefix")
    groups = distinct.count() // GROUP_STRETCHES + 1
    trees = (
        distinct.join(crowded, "prefix", "left_anti")
        .groupBy(F.pmod(F.xxhash64("prefix"), F.lit(groups)).alias("group"))
        .applyInArrow(*_deep_nodes(width))
    )
    # a prefix as long as the run is itself the node: its leaves need only be counted
    runs = F.sequence(F.lit(0), (F.length("words") / 4).cast("int") - width)
    leaves = (
        distinct.join(crowded, "prefix", "left_semi")
        .select("content", "times", "words", F.explode(runs).alias("first"))
        .select("content", "times", "first", F.xxhash64(F.expr(f"substring(words, 4 * first + 1, {4 * width})")).alias("node"))
    )
    nodes = leaves.groupBy("node").agg(F.sum("times").alias("leaves")).where("leaves > 1")
    counted = leaves.join(nodes, "node").select("content", F.col("first").cast("long"), F.col("first").cast("long").alias("last"))
    return trees.union(counted)


def _row_key() -> Column:
    """Rows that agree in doc_id and text share a key, and so all their repeats."""
    return F.xxhash64(F.col("doc_id").cast("string"), F.col("text").cast("string"))


def repeated_passages(docs: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Maximal word spans of each text whose every run of ``width`` words occurs elsewhere too.

    Returns (key, passages), the key being that of ``_row_key`` and passages an array of (first, last) word
    numbers from 0, unordered and possibly overlapping, each once however many rows
    share the key; texts without any have no row.
    """
    texts = docs.select(_row_key().alias("key"), F.col("text").cast("string").alias("text"))
    seen = scratch.save(texts.mapInArrow(*_prefixes(width)), "prefixes")
    often = seen.groupBy("prefix").agg(F.sum("places").alias("n")).where("n > 1").select("prefix")
    lists = scratch.save(seen.join(often, "prefix").groupBy("key").agg(F.collect_set("prefix").alias("prefixes")), "lists")
    scratch.drop("prefixes")
    stretches = scratch.save(texts.join(lists, "key").mapInArrow(*_stretches(width)), "stretches")
    spans = stretches.select("content", "key", "start").join(_repeated_runs(stretches, width, scratch), "content")
    return scratch.save(
        spans.groupBy("key").agg(
            F.collect_set(
                F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + width - 1).alias("last"))
            ).alias("passages")
        ),
        "passages",
        keep=True,
    )


def _cut(text: str | None, passages: list | None) -> tuple[str | None, int, int]:
    """Drop the words of the passages, each with the white space after it; count all words and the dropped ones."""
    if text is None:
        return None, 0, 0
    words = W.split_words(pa.array([text]))
    gone = np.zeros(len(words.starts) + 1, dtype=np.int64)
    for passage in passages or ():
        gone[passage["first"]] += 1
        gone[passage["last"] + 1] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    if not gone.any():
        return text, len(gone), 0
    until = np.append(words.starts[1:], len(words.data))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True]))))
    kept = [words.data[words.starts[a] : until[b - 1]].tobytes() for a, b in edges.reshape(-1, 2)]
    lead = words.data[: words.starts[0]].tobytes() if not gone[0] else b""
    return (lead + b"".join(kept)).decode("utf-8", "replace"), len(gone), int(gone.sum())


def _remove(passages: str, n_words: str, n_removed: str):
    """Cut the passages named by one column out of the texts, and count words in two new ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [_cut(t.as_py(), p.as_py()) for t, p in zip(batch.column("text"), batch.column(passages))]
            text, words, removed = zip(*cut) if cut else ((), (), ())
            columns = {n: batch.column(n) for n in batch.schema.names if n != passages}
            columns |= {"text": pa.array(text, pa.string())}
            columns |= {n_words: pa.array(words, pa.int64()), n_removed: pa.array(removed, pa.int64())}
            yield pa.record_batch(columns)

    return run


def remove_repeats(
    docs: DataFrame, width: int = 35, n_words: str = "_n_words", n_removed: str = "_n_removed"
) -> DataFrame:
    """Remove every passage of ``width`` or more words that occurs more than once in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through. A word is
    a run of non-blank characters, taken as it is. It goes if it lies in a run of
    ``width`` words (at least 1) that also starts anywhere else, in the same text or
    another, so all copies of a passage go. White space between the remaining words stays.

    Returns the rows of ``docs`` with the shortened text and two more columns,
    ``n_words`` (before) and ``n_removed``, which replace columns of these names. A null
    text stays null with zero words; a text that is all repeats becomes empty. Repeated
    rows are copies of each other like any other texts. An empty table gives an empty result.
    """
    docs = docs.drop(n_words, n_removed)
    with Scratch(docs.sparkSession, "repeats") as scratch:
        found = repeated_passages(docs, width, scratch)
    key, passages = free_names(docs, "row_key", "row_passages")
    joined = docs.withColumns({key: _row_key(), "text": F.col("text").cast("string")})
    joined = joined.join(found.toDF(key, passages), key, "left").drop(key)
    count = F.lit(0).cast("long")
    schema = joined.drop(passages).withColumns({n_words: count, n_removed: count}).schema
    return joined.mapInArrow(_remove(passages, n_words, n_removed), schema)
