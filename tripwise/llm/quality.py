"""Text quality scored by a factorisation machine.

The model weighs hashed words, statistics of a text's structure and its recorded
length, and every pair of them through low-rank factors. The sum over all pairs
is half the difference between the squared sum and the sum of squares of the
factors, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm import words as W
from tripwise.llm.labelled import Adam, SparseRows, pick_labelled, sigmoid, sparse_rows
from tripwise.llm.names import free_names

#: Buckets for hashed words; structure and metadata follow, one feature per statistic and bin.
WORD_BUCKETS, BINS = 1 << 16, 16
RANK = 8
#: Labelled documents that the model is fitted on at most.
SAMPLE_ROWS = 8_000

_CLASS = np.full(256, 5)  # upper case, lower case, digit, white space, other ASCII, beyond ASCII
_CLASS[:128] = 4
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[ord("a") : ord("z") + 1] = 1
_CLASS[ord("A") : ord("Z") + 1] = 0


def _structure(words: W.Words, hashes: np.ndarray, at: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
    """Binned statistics of each text, one row per text, plus the bin of its recorded length."""
    texts = len(at) - 1
    share = lambda hits, of: np.append(0, np.cumsum(hits))[of[1:]] - np.append(0, np.cumsum(hits))[of[:-1]]
    size, count = np.maximum(np.diff(at), 1), np.maximum(words.counts, 1)
    kinds = _CLASS[words.data]
    stats = [share(kinds == k, at) / size for k in range(5)]
    owner = np.repeat(np.arange(texts, dtype=np.uint64), words.counts)
    distinct = np.unique(owner << np.uint64(54) | hashes >> np.uint64(10)) >> np.uint64(54)
    stats.append(np.bincount(distinct.astype(np.int64), minlength=texts) / count)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) if len(hashes) else np.empty(0, dtype=bool)
    stats.append(share(again, words.offsets) / count)
    last = words.data[words.ends - 1] if len(hashes) else np.empty(0, dtype=np.uint8)
    stats.append(share(_CLASS[last] == 4, words.offsets) / count)
    binned = [np.minimum(np.sqrt(s) * BINS, BINS - 1).astype(np.int64) for s in stats]
    binned.append(np.minimum(size / count, BINS - 1).astype(np.int64))
    binned.append(np.minimum(np.log2(words.counts + 1), BINS - 1).astype(np.int64))
    binned.append(np.where(n_chars < 0, BINS - 1, np.minimum(np.log2(np.maximum(n_chars, 0) + 1), BINS - 2)).astype(np.int64))
    return np.stack(binned, axis=1)


N_FEATURES = WORD_BUCKETS + 11 * BINS


def quality_features(block: pa.RecordBatch) -> SparseRows:
    """Word frequencies scaled to unit length, and one feature per statistic, of ``text`` and ``n_chars``."""
    words = W.split_words(block.column("text"), lower=False)
    _, at = W.text_bytes(block.column("text"))
    hashes = words.hashes()
    chars = block.column("n_chars").fill_null(-1).to_numpy(zero_copy_only=False)
    structure = _structure(words, hashes, at, chars)
    structure += WORD_BUCKETS + BINS * np.arange(structure.shape[1])
    owner = np.repeat(np.arange(block.num_rows, dtype=np.int64), words.counts)
    packed, times = np.unique(owner << 17 | (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    owner = packed >> 17
    length = np.sqrt(np.bincount(owner, weights=times.astype(float) ** 2, minlength=block.num_rows))
    n = structure.shape[1]
    order = np.argsort(np.concatenate((owner, np.repeat(np.arange(block.num_rows), n))), kind="stable")
    ids = np.concatenate((packed & ((1 << 17) - 1), structure.ravel()))[order]
    values = np.concatenate((times / length[owner], np.full(structure.size, 0.5)))[order]
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=block.num_rows) + n))
    return SparseRows(ids.astype(np.int32), values.astype(np.float32), offsets)


@dataclass
class FactorisationMachine:
    """Bias, one weight and ``RANK`` factors per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        return self._margins(rows)[0]

    def _margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.factors[rows.ids] * rows.values[:, None]
        total = rows.sums(scaled)
        pairs = (total**2).sum(axis=1) - rows.sums((scaled**2).sum(axis=1))
        return self.bias[0] + rows.sums(self.weights[rows.ids] * rows.values) + pairs / 2, total

    @staticmethod
    def fit(rows: SparseRows, labels: np.ndarray, epochs: int = 6, batch: int = 400, shrink: float = 1e-5) -> FactorisationMachine:
        """Minimise the logistic loss; the result depends only on the rows and their order.

        Unless both labels occur, all margins are zero.
        """
        if len(np.unique(labels)) < 2:
            return FactorisationMachine(np.zeros(1), np.zeros(N_FEATURES), np.zeros((N_FEATURES, RANK)))
        random = np.random.default_rng(0)
        start = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        model = FactorisationMachine(
            np.array([start]), np.zeros(N_FEATURES), random.normal(0, 0.01, (N_FEATURES, RANK))
        )
        steps = Adam(0.02, model.bias, model.weights, model.factors)
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), batch):
                part = rows.take(order[at : at + batch])
                margin, total = model._margins(part)
                error = (sigmoid(margin) - labels[order[at : at + batch]]) / len(part)
                each = np.repeat(np.arange(len(part)), np.diff(part.offsets))
                push = error[each] * part.values
                pull = push[:, None] * (total[each] - model.factors[part.ids] * part.values[:, None])
                slope = np.bincount(part.ids, weights=push, minlength=N_FEATURES)
                turn = np.stack([np.bincount(part.ids, weights=c, minlength=N_FEATURES) for c in pull.T], axis=1)
                steps.update(np.array([error.sum()]), slope + shrink * model.weights, turn + shrink * model.factors)
        return model


def _scored_columns(docs: DataFrame) -> list[Column]:
    """The text and the recorded length, which are all that a score may use."""
    chars = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return [F.col("text").cast("string"), chars]


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Learn quality from documents with labels (doc_id, label 0 or 1), from at most ``most_rows`` of them.

    Unless both labels occur, every text scores one half.
    """
    text, chars = _scored_columns(docs)
    texts = docs.select("doc_id", text.alias("text"), chars.alias("n_chars"))
    return FactorisationMachine.fit(*sparse_rows(pick_labelled(texts, labels, most_rows), quality_features))


def score_quality(docs: DataFrame, model: FactorisationMachine, name: str = "quality_score") -> DataFrame:
    """Add the probability that a text is of good quality.

    ``docs`` needs ``text``; ``n_chars`` is used if there. All columns pass
    through, but one called ``name`` is replaced. Null and empty texts are scored as
    texts without words.
    """
    narrow = FactorisationMachine(model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32))
    shared = docs.sparkSession.sparkContext.broadcast(narrow)

    names, (text, chars) = docs.columns, free_names(docs, "text_to_score", "n_chars_to_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, text):
                scored = pa.record_batch({"text": block.column(text), "n_chars": block.column(chars)})
                scores = sigmoid(shared.value.margins(quality_features(scored)))
                columns = {n: block.column(n) for n in names}
                yield pa.record_batch(columns | {name: pa.array(scores, pa.float64())})

    return docs.withColumns(dict(zip((text, chars), _scored_columns(docs)))).mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)
