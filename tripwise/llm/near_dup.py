"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

Each document becomes the set of its word shingles. Banded MinHash samples say
which documents may be alike; an odd sketch, a bitmap in which every sample
flips one bit, then tells high similarities apart by counting the bits in which
two documents differ; the pairs that remain are compared on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm import words as W
from tripwise.llm.components import components_of_copies, connected_components
from tripwise.llm.scratch import Scratch

#: Chance at most that two sets whose similarity is just the threshold share no band.
MISS = 2e-6
#: MinHash samples per document, unless bands of a single sample already need more.
MOST_SAMPLES = 192
#: Bits of an odd sketch.
SKETCH_BITS = 256
#: Documents and shingles that one comparison task holds on each side.
TILE_DOCS, TILE_SHINGLES = 2_000, 1_500_000


def band_layout(percent: int) -> tuple[int, int]:
    """Samples per band and number of bands for a threshold: the longest bands that keep to ``MISS``."""

    def bands(rows: int) -> int:
        apart = 1 - (percent / 100) ** rows
        return math.ceil(math.log(MISS) / math.log(apart)) if apart > 0 else 1

    rows = 1
    while (rows + 1) * bands(rows + 1) <= MOST_SAMPLES:
        rows += 1
    return rows, bands(rows)


def _factors(samples: int) -> np.ndarray:
    """The odd factors that tell MinHash samples apart."""
    return np.random.default_rng(7).integers(1, 1 << 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class ShingleSets:
    """The distinct shingles of several texts: text t has ``items[offsets[t]:offsets[t + 1]]``, sorted."""

    items: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Sets of ``width``-word shingles, hashed to 54 bits, of at most ``BLOCK_TEXTS`` texts.

    A text with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    words = W.split_words(texts, lower=True)
    hashes, counts, offsets = words.hashes(), words.counts, words.offsets
    grams = W.ngram_hashes(hashes, width)
    full = np.maximum(counts - width + 1, 0)
    items = [grams[W.runs(offsets[:-1], full)]]
    owner = [np.repeat(np.arange(len(counts)), full)]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        if len(short):
            same = hashes[W.runs(offsets[short], counts[short])]
            items.append(W.mix(W.ngram_hashes(same, n)[::n] + np.uint64(n)))
            owner.append(short)
    packed = np.concatenate(owner).astype(np.uint64) << np.uint64(54) | np.concatenate(items) >> np.uint64(10)
    packed.sort()
    if len(packed):
        packed = packed[np.concatenate(([True], packed[1:] != packed[:-1]))]
    at = np.searchsorted(packed, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(54))
    return ShingleSets(packed & np.uint64((1 << 54) - 1), at)


def minhash(sets: ShingleSets, factors: np.ndarray) -> np.ndarray:
    """MinHash samples of non-empty sets, one row per factor."""
    items, starts = W.mix(sets.items), sets.offsets[:-1]
    out = np.empty((len(factors), len(starts)), dtype=np.uint64)
    work = np.empty_like(items)
    for i, factor in enumerate(factors):
        np.multiply(items, factor, out=work)
        np.minimum.reduceat(work, starts, out=out[i])
    return W.mix(out)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold samples into bitmaps of parities: each sample flips the bit that its number and value choose."""
    rows = np.arange(samples.shape[1])
    out = np.zeros((samples.shape[1], SKETCH_BITS // 64), dtype=np.uint64)
    for i, sample in enumerate(samples):
        bit = W.mix(sample + np.uint64(i)) % np.uint64(SKETCH_BITS)
        out[rows, (bit >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit & np.uint64(63))
    return out


def most_differing_bits(similarity: float, samples: int, sigmas: float = 6.0) -> int:
    """Sketch bits in which two sets of at least this similarity may differ, but for chances below 1e-8.

    The samples in which the sets disagree are binomial; each flips two bits at
    random, which leaves n/2 * (1 - exp(-2 * flips / n)) odd ones on average, with
    a deviation of at most sqrt(n) / 2.
    """
    odd = lambda differ: SKETCH_BITS / 2 * (1 - np.exp(-4 * min(differ, samples) / SKETCH_BITS))
    usual = samples * (1 - similarity)
    many = odd(usual + sigmas * np.sqrt(usual * similarity))
    return int(np.ceil(max(many + 2 * np.sqrt(many), odd(usual) + sigmas * np.sqrt(SKETCH_BITS) / 2)))


def _signatures(width: int, percent: int):
    rows, n_bands = band_layout(percent)
    factors = _factors(rows * n_bands)
    numbers = np.arange(n_bands, dtype=np.uint64)[:, None]
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch):
                sets = shingle_sets(block.column("text"), width)
                sizes, some = sets.sizes, np.flatnonzero(sets.sizes)
                at = np.append(sets.offsets[some], len(sets.items))
                marks = np.zeros((2, len(sizes)), dtype=np.uint64)
                bands, sketches = [None] * len(sizes), [None] * len(sizes)
                if len(some):
                    filled = ShingleSets(sets.items, at)
                    for row, seed in zip(marks, (1, 2)):
                        row[some] = np.add.reduceat(W.mix(sets.items + np.uint64(seed << 60)), at[:-1])
                    samples = minhash(filled, factors)
                    keys = samples.reshape(n_bands, rows, -1)
                    keys = W.mix((keys * factors[:rows, None]).sum(axis=1) + numbers)
                    for t, key, sketch in zip(some, keys.T.astype(np.int64), odd_sketches(samples)):
                        bands[t], sketches[t] = key, sketch.tobytes()
                yield pa.record_batch(
                    {
                        "doc_id": block.column("doc_id"),
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "set_a": marks[0].view(np.int64),
                        "set_b": marks[1].view(np.int64),
                        "bands": pa.array(bands, pa.list_(pa.int64())),
                        "sketch": pa.array(sketches, pa.binary()),
                    }
                )

    return run, schema


def _linked_pairs(sets: ShingleSets, sketches: np.ndarray, side: np.ndarray, percent: int, cross: bool) -> list[tuple[int, int]]:
    """A spanning forest of the links among some sets, each link confirmed on the full sets.

    ``side`` splits the sets in two; with ``cross``, only pairs across count. A
    pair already connected through other links needs no comparison, so a group
    of copies costs about one comparison each.
    """
    sizes, n = sets.sizes, len(sets.sizes)
    label, found = np.arange(n), []
    _, local = np.unique(sets.items, return_inverse=True)
    marked = np.zeros(len(sets.items) + 1, dtype=bool)
    most = most_differing_bits(percent / 100, math.prod(band_layout(percent)))
    for i in range(n - 1):
        rest = np.arange(i + 1, n)
        able = (label[i + 1 :] != label[i]) & (100 * np.minimum(sizes[i + 1 :], sizes[i]) >= percent * np.maximum(sizes[i + 1 :], sizes[i]))
        if cross:
            able &= side[i + 1 :] != side[i]
        rest = rest[able]
        if not len(rest):
            continue
        odd = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1)
        rest = rest[np.argsort(odd, kind="stable")][: int((odd <= most).sum())]
        if not len(rest):
            continue
        own = local[sets.offsets[i] : sets.offsets[i + 1]]
        marked[own] = True
        step = 8
        while len(rest):
            some, rest = rest[:step], rest[step:]
            lengths = sizes[some]
            hits = marked[local[W.runs(sets.offsets[some], lengths)]]
            shared = np.add.reduceat(hits, np.cumsum(lengths) - lengths, dtype=np.int64)
            for j in some[100 * shared >= percent * (lengths + sizes[i] - shared)]:
                if label[j] != label[i]:
                    found.append((i, int(j)))
                    label[label == label[j]] = label[i]
            rest, step = rest[label[rest] != label[i]], min(4 * step, 512)
        marked[own] = False
    return found


def _confirm(width: int, percent: int):
    """Compare the documents of one group key, class by class."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("class", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        items, sizes = [], []
        for batch in table.select(["text"]).to_batches():
            for block in W.blocks(batch):
                sets = shingle_sets(block.column("text"), width)
                items.append(sets.items)
                sizes.append(sets.sizes)
        items, sizes = np.concatenate(items), np.concatenate(sizes)
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        ids, classes = table["doc_id"].to_numpy(), table["class"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
        side, cross = table["tile"].to_numpy(), table["cross"].to_numpy()
        pairs: list[tuple[int, int]] = []
        edges = np.concatenate(([0], np.flatnonzero(np.diff(classes)) + 1, [len(ids)]))
        for a, b in zip(edges[:-1], edges[1:]):
            part = ShingleSets(items[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            pairs += [(a + i, a + j) for i, j in _linked_pairs(part, sketches[a:b], side[a:b], percent, bool(cross[a]))]
        left, right = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[left], "b": ids[right]})

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100 (1 to 100).

    The bands fit the threshold: of the pairs with just that similarity, at most 2
    in a million (``MISS``) are not compared, and fewer of those more alike.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are lower-cased (A-Z) runs of non-blank characters. Returns one row per
    input row: doc_id, n_shingles (set size), component_id (smallest doc_id
    reachable through links, itself included) and kept (doc_id = component_id).

    A null, empty or blank text has no shingles and links with nothing. Rows that
    share a doc_id count as one document that has all their links; a null doc_id
    links with nothing, has a null component_id and is kept. An empty table gives
    an empty result.

    Equal sets are grouped by fingerprint first, so any number of copies costs
    one row each. The others meet in MinHash bands; the classes that bands
    connect are compared in tiles of bounded size, which emit only a spanning
    forest of confirmed links, never all pairs.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with Scratch(spark, "near-duplicates") as scratch:
        signed = scratch.save(texts.mapInArrow(*_signatures(width, percent)), "signatures")
        some = signed.where("n_shingles > 0 and doc_id is not null")
        firsts = scratch.save(
            some.groupBy("set_a", "set_b", "n_shingles")
            .agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("first"))
            .select("set_a", "set_b", "n_shingles", "first.*"),
            "distinct",
        )
        members = some.join(firsts.select("set_a", "set_b", F.col("doc_id").alias("first")), ["set_a", "set_b"])
        members = scratch.save(members.select(F.col("doc_id").alias("item"), "first"), "members")

        banded = firsts.select("doc_id", F.explode("bands").alias("band"))
        meeting = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
        maybe = banded.join(meeting, "band").select(F.col("doc_id").alias("a"), "b")
        classes = scratch.save(connected_components(maybe, scratch, "maybe"), "classes")

        links = _confirmed_links(texts, firsts, classes, width, percent)
        found = components_of_copies(members, links, scratch, "linked")
        result = signed.join(found, signed.doc_id == found.item, "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
        return scratch.save(result, "result", keep=True)


def _confirmed_links(texts: DataFrame, firsts: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Spread each class over comparison tasks; return the links that hold on the full sets.

    Small classes share a task. A class beyond the tile limits is dealt into
    tiles, and every two tiles meet in one task.
    """
    members = firsts.join(classes, firsts.doc_id == classes.node).select(
        "doc_id", "n_shingles", "sketch", F.col("component").alias("class")
    )
    tiles = F.greatest(F.ceil(F.count("*") / TILE_DOCS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES))
    sizes = members.groupBy("class").agg(tiles.alias("tiles"), F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    total = sizes.where("tiles = 1").agg(F.sum("docs"), F.sum("shingles")).first()
    bins = int(max((total[0] or 0) // TILE_DOCS, (total[1] or 0) // TILE_SHINGLES)) + 1
    tile = F.pmod(F.xxhash64("doc_id"), "tiles")
    members = members.join(sizes, "class").select(
        "doc_id",
        "class",
        "sketch",
        tile.alias("tile"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"),
        F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("class"), F.lit(bins))).otherwise(F.col("class")).alias("bin"),
        (F.col("tiles") > 1).alias("tiled"),
    )
    return (
        texts.join(members, "doc_id")
        .select(
            "doc_id",
            "text",
            "class",
            "sketch",
            "tile",
            F.least("tile", "other").alias("low"),
            F.greatest("tile", "other").alias("high"),
            "bin",
            "tiled",
        )
        .withColumn("cross", F.col("low") != F.col("high"))
        .groupBy("tiled", "bin", "low", "high")
        .applyInArrow(_confirm(width, percent), "a long, b long")
    )
