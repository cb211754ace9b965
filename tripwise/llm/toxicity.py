"""Severity of toxic language by cumulative-link ordinal regression.

A text's severity lies on one scale, a weighted sum of its sparse word features.
Ordered thresholds cut the scale into grades, so all grades share the weights. The
score is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm import words as W
from tripwise.llm.labelled import Adam, SparseRows, pick_labelled, sigmoid, sparse_rows
from tripwise.llm.names import free_names

#: Buckets for hashed words and word beginnings.
BUCKETS = 1 << 20
#: Bytes of a word's beginning that count as features beside the whole word; they catch inflected forms.
BEGINNINGS = (4, 5, 6, 7)
#: Labelled documents that the model is fitted on at most.
SAMPLE_ROWS = 20_000
#: A feature needs this many standard errors between toxic and other texts to get a weight.
LEAST_Z = 5.0


def _features(words: W.Words, known: np.ndarray | None) -> SparseRows:
    """The distinct words and word beginnings of each text, only those marked in ``known`` if given.

    Each text's values have unit length, so that one clear word in a short remark
    weighs as much as many in a long rant.
    """
    owner, packed = np.repeat(np.arange(len(words.counts)), words.counts), []
    for i, size in enumerate((None, *BEGINNINGS)):
        ids = (W.mix(words.hashes(size) + np.uint64(i)) % np.uint64(BUCKETS)).astype(np.int64)
        some = slice(None) if known is None else known[ids]
        packed.append(owner[some] << 20 | ids[some])
    packed = np.unique(np.concatenate(packed))
    offsets = np.searchsorted(packed, np.arange(len(words.counts) + 1) << 20)
    counts = np.diff(offsets)
    values = np.repeat(1 / np.sqrt(np.maximum(counts, 1)), counts)
    return SparseRows((packed & (BUCKETS - 1)).astype(np.int32), values.astype(np.float32), offsets)


@dataclass
class OrdinalRegression:
    """Weights shared by all grades, and the rising thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, rows: SparseRows) -> np.ndarray:
        """The chance that each text's grade is above 0, above 1 and so on."""
        return sigmoid(rows.sums(self.weights[rows.ids] * rows.values)[:, None] - self.thresholds)

    @staticmethod
    def fit(rows: SparseRows, grades: np.ndarray, steps: int = 1500, shrink: float = 1e-3) -> OrdinalRegression:
        """Maximise the likelihood of the grades (0, 1, 2 ...); without rows there is no threshold, and no grade above 0."""
        if not len(grades):
            return OrdinalRegression(np.zeros(BUCKETS), np.empty(0))
        top = int(grades.max(initial=1))
        weights = np.zeros(BUCKETS)
        used, ids = np.unique(rows.ids, return_inverse=True)
        rows = SparseRows(ids, rows.values, rows.offsets)
        own, first, gaps = np.zeros(len(used)), np.zeros(1), np.zeros(top - 1)
        each = np.repeat(np.arange(len(rows)), np.diff(rows.offsets))
        adam = Adam(0.05, own, first, gaps)
        for _ in range(steps):
            thresholds = first + np.append(0, np.cumsum(np.exp(gaps)))
            place_on_scale = rows.sums(own[rows.ids] * rows.values)
            above = np.column_stack((np.ones(len(grades)), sigmoid(place_on_scale[:, None] - thresholds), np.zeros(len(grades))))
            at = np.arange(len(grades))
            low, high = above[at, grades], above[at, grades + 1]
            chance = np.maximum(low - high, 1e-12) * len(grades)
            slope = above * (1 - above) / chance[:, None]  # of either side of the text's own grade
            pull = slope[at, grades + 1] - slope[at, grades]
            push = np.zeros_like(above)
            push[at, grades] += slope[at, grades]
            push[at, grades + 1] -= slope[at, grades + 1]
            cut = push[:, 1:-1].sum(axis=0)
            weight = np.bincount(rows.ids, weights=pull[each] * rows.values, minlength=len(used))
            later = np.cumsum(cut[::-1])[::-1]
            adam.update(weight + shrink * own / max(len(used), 1), np.array([cut.sum()]), later[1:] * np.exp(gaps))
        weights[used] = own
        return OrdinalRegression(weights, first + np.append(0, np.cumsum(np.exp(gaps))))


def telling_features(sample: DataFrame) -> np.ndarray:
    """Marks the features whose share among toxic texts is clearly above their share among the others."""

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch):
                rows = _features(W.split_words(block.column("text"), lower=True), None)
                toxic = np.repeat(block.column("label").to_numpy() > 0, np.diff(rows.offsets))
                ids, at = np.unique(rows.ids, return_inverse=True)
                bad = np.bincount(at, weights=toxic, minlength=len(ids)).astype(np.int64)
                yield pa.record_batch({"id": ids.astype(np.int64), "bad": bad, "good": np.bincount(at, minlength=len(ids)) - bad})

    n = sample.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") > 0)).first()
    good, bad = max(n[0], 1), max(n[1], 1)
    pooled = (F.col("good") + F.col("bad")) / (good + bad)
    error = F.sqrt(pooled * (1 - pooled) * (1 / good + 1 / bad))
    counted = sample.mapInArrow(hits, "id long, bad long, good long").groupBy("id").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    clear = counted.where((F.col("bad") >= 5) & (F.col("bad") / bad - F.col("good") / good > LEAST_Z * error))
    known = np.zeros(BUCKETS, dtype=bool)
    known[[r[0] for r in clear.select("id").collect()]] = True
    return known


def grade_by_extent(rows: SparseRows, toxic: np.ndarray) -> np.ndarray:
    """Turn 0/1 labels into grades: 0 not toxic, 1 toxic, 2 toxic with more telling features than half of the toxic texts."""
    places = np.diff(rows.offsets)
    usual = np.median(places[toxic > 0]) if (toxic > 0).any() else 0
    return np.where(toxic > 0, 1 + (places > usual), 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> OrdinalRegression:
    """Learn severity from documents with labels (doc_id, label), from at most ``most_rows`` of them.

    Labels are grades from 0; if they are only 0 and 1, ``grade_by_extent`` splits
    the toxic ones in two. Without labels, every text has severity 0 and is not toxic.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = pick_labelled(texts, labels, most_rows)
    known = telling_features(sample)
    rows, grades = sparse_rows(sample, lambda block: _features(W.split_words(block.column("text"), lower=True), known))
    return OrdinalRegression.fit(rows, grade_by_extent(rows, grades) if grades.max(initial=0) <= 1 else grades)


def score_toxicity(
    docs: DataFrame, model: OrdinalRegression, severity: str = "severity", toxic: str = "toxic"
) -> DataFrame:
    """Add the expected grade as ``severity``, and as ``toxic`` whether a grade above 0 is likelier than not.

    ``docs`` needs ``text``; all columns pass through, but for those with one of the
    two names, which are replaced. Texts without any telling feature, null and empty
    ones among them, have severity 0 and are not toxic, however many of the labelled texts were.
    """
    used = np.flatnonzero(model.weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, model.weights[used], model.thresholds))

    names, [text] = docs.columns, free_names(docs, "text_to_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values, thresholds = shared.value
        model = OrdinalRegression(np.zeros(BUCKETS), thresholds)
        model.weights[used] = values
        known = model.weights != 0
        for batch in batches:
            for block in W.blocks(batch, text):
                rows = _features(W.split_words(block.column(text), lower=True), known)
                above = model.exceed(rows) * (np.diff(rows.offsets) > 0)[:, None]
                columns = {n: block.column(n) for n in names}
                yield pa.record_batch(columns | {severity: above.sum(axis=1), toxic: (above[:, :1] >= 0.5).any(axis=1)})

    schema = docs.withColumns({severity: F.lit(0.0), toxic: F.lit(True)}).schema
    return docs.withColumn(text, F.col("text").cast("string")).mapInArrow(run, schema)
