"""Labelled samples for the text classifiers, as sparse feature rows on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm import words as W


@dataclass
class SparseRows:
    """Row r has the values ``values[offsets[r]:offsets[r + 1]]`` of the features ``ids[...]``."""

    ids: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = np.diff(self.offsets)[rows]
        at = W.runs(self.offsets[rows], lengths)
        return SparseRows(self.ids[at], self.values[at], np.append(0, np.cumsum(lengths)))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Add up one term per stored value, or one row of terms, within each row."""
        total = np.zeros((len(terms) + 1, *terms.shape[1:]))
        np.cumsum(terms, axis=0, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


Features = Callable[[pa.RecordBatch], SparseRows]


def pick_labelled(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """At most ``most_rows`` labelled documents, picked by a hash of their id, with an int ``label``.

    ``labels`` has doc_id and label; null labels and ids without a document are
    skipped. The sample is the same for any layout of the tables.
    """
    picked = labels.where("label is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    return docs.join(F.broadcast(picked), "doc_id").withColumn("label", F.col("label").cast("int"))


def sparse_rows(sample: DataFrame, features: Features) -> tuple[SparseRows, np.ndarray]:
    """Bring the features and labels of a bounded sample to the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch):
                rows = features(block)
                at = pa.array(rows.offsets, pa.int32())
                yield pa.record_batch(
                    {
                        "doc_id": block.column("doc_id"),
                        "label": block.column("label"),
                        "ids": pa.ListArray.from_arrays(at, pa.array(rows.ids, pa.int32())),
                        "values": pa.ListArray.from_arrays(at, pa.array(rows.values, pa.float32())),
                    }
                )

    schema = f"doc_id {dict(sample.dtypes)['doc_id']}, label int, ids array<int>, values array<float>"
    table = sample.mapInArrow(extract, schema).toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
    if not table.num_rows:
        return SparseRows(np.empty(0, np.int32), np.empty(0, np.float32), np.zeros(1, np.int64)), np.empty(0, np.int64)
    lists = table["ids"].combine_chunks()
    lengths = pa.compute.list_value_length(lists).to_numpy()
    rows = SparseRows(
        lists.flatten().to_numpy(), table["values"].combine_chunks().flatten().to_numpy(), np.append(0, np.cumsum(lengths))
    )
    return rows, table["label"].to_numpy().astype(np.int64)


class Adam:
    """Gradient steps scaled by each parameter's own history."""

    def __init__(self, rate: float, *parameters: np.ndarray) -> None:
        self.rate, self.parameters, self.step = rate, parameters, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]

    def update(self, *gradients: np.ndarray) -> None:
        self.step += 1
        for p, g, (m, v) in zip(self.parameters, gradients, self.moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.999**self.step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
