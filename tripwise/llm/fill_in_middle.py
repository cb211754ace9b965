"""Fill-in-the-middle training texts, built as piece tables.

A document is a list of descriptors, each a stretch of an immutable buffer: the
document's own bytes, or the sentinels'. Cutting a document splits descriptors
and arranging it permutes them; its bytes are copied once, when the result is
written out. The output is read back the same way, with the permutation undone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.words import blocks, text_bytes

#: What stands before prefix, suffix and middle. Sentinels must differ and not overlap, so that outputs can be read back.
SENTINELS = ("<P>", "<S>", "<M>")
#: Order of prefix (0), suffix (1) and middle (2) in each form.
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
PLAIN = "plain"


class Piece(NamedTuple):
    """A stretch of a buffer."""

    buffer: memoryview
    start: int
    end: int

    @property
    def bytes(self) -> memoryview:
        return self.buffer[self.start : self.end]


def cut(piece: Piece, places: Sequence[int]) -> list[Piece]:
    """Split a piece at ascending places, counted from its start."""
    edges = [piece.start, *(piece.start + place for place in places), piece.end]
    return [Piece(piece.buffer, start, end) for start, end in zip(edges, edges[1:])]


def arrange(prefix: Piece, middle: Piece, suffix: Piece, form: str, marks: Sequence[Piece]) -> list[Piece]:
    """The pieces of a form, each behind its sentinel."""
    parts = (prefix, suffix, middle)
    return [piece for part in ORDERS[form] for piece in (marks[part], parts[part])]


def restore(output: bytes, form: str, sentinels: Sequence[bytes]) -> list[Piece]:
    """The pieces of the original text, found in an output whose text holds no sentinel."""
    whole = Piece(memoryview(output), 0, len(output))
    if form == PLAIN:
        return [whole]
    order, places, at = ORDERS[form], [], 0
    for part in order:
        at = output.index(sentinels[part], at)
        places += [at, at + len(sentinels[part])]
        at = places[-1]
    found = dict(zip(order, cut(whole, places)[2::2]))
    return [found[0], found[2], found[1]]


def _digest(pieces: Sequence[Piece]) -> str:
    sha = hashlib.sha256()
    for piece in pieces:
        sha.update(piece.bytes)
    return sha.hexdigest()


def _as_text(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.large_binary()).view(pa.large_string())


_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("output", pa.large_string()),
        ("output_sha256", pa.string()),
        ("n_lines", pa.int64()),
        ("form", pa.string()),
        ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
    ]
)


def fill_in_middle(
    docs: DataFrame, rate: int = 100, spm: int = 50, seed: int = 7, sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """Move the middle of documents behind their end, so that a model learns to fill gaps.

    A document is cut at two places between its lines, drawn from the seed and its
    doc_id. ``rate`` percent of the documents are rearranged, ``spm`` percent of
    those with the suffix first; the others, empty texts and texts that hold a
    sentinel stay as they are (form 'plain'). Returns doc_id, output, output_sha256,
    n_lines, form ('plain', 'psm' or 'spm'), and prefix_chars and middle_chars, which
    are null for plain texts; other columns are left out. A null text is empty. A
    null doc_id draws as the text 'null' does. Repeated rows give repeated results,
    and an empty table an empty one.
    """
    marks = [Piece(memoryview(mark.encode()), 0, len(mark.encode())) for mark in sentinels]
    forbidden = [mark.encode() for mark in sentinels]

    def shape(doc_id: int | None, text: np.ndarray, newlines: np.ndarray) -> tuple[list[Piece], tuple]:
        drawn = hashlib.sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
        one, two, moved, first = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
        ends = newlines + 1
        if len(text) and (not len(ends) or ends[-1] < len(text)):
            ends = np.append(ends, len(text))
        whole, n = Piece(memoryview(text), 0, len(text)), len(ends)
        raw = text.tobytes()
        if not n or moved % 100 >= rate or any(mark in raw for mark in forbidden):
            return [whole], (n, PLAIN, None, None)
        form = "spm" if first % 100 < spm else "psm"
        places = [int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), two % (n + 1)))]
        parts = cut(whole, places)
        # A byte that continues a character has the bits 10 in front.
        chars = [int(np.count_nonzero((text[p.start : p.end] & 0xC0) != 0x80)) for p in parts[:2]]
        return arrange(*parts, form, marks), (n, form, *chars)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                data, at = text_bytes(block.column("text"))
                newlines = np.flatnonzero(data == 0x0A)
                edges = np.searchsorted(newlines, at)
                outputs, digests, rows = [], [], []
                for i, doc_id in enumerate(block.column("doc_id").to_pylist()):
                    pieces, row = shape(doc_id, data[at[i] : at[i + 1]], newlines[edges[i] : edges[i + 1]] - at[i])
                    outputs.append(b"".join(piece.bytes for piece in pieces))
                    digests.append(_digest(pieces))
                    rows.append(row)
                columns = [block.column("doc_id"), _as_text(outputs), pa.array(digests), *map(pa.array, zip(*rows))]
                yield pa.record_batch([c.cast(f.type) for c, f in zip(columns, _RESULT)], schema=_RESULT)

    schema = (
        "doc_id long, output string, output_sha256 string, n_lines long, form string, prefix_chars long, middle_chars long"
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def original_texts(outputs: DataFrame, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Rebuild the documents from ``output`` and ``form`` alone: every column of ``outputs``, and ``text``.

    A column ``text`` that is already there is replaced.
    """
    marks = [mark.encode() for mark in sentinels]
    rows = outputs.drop("text")
    schema = rows.select("*", F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "output"):
                data, at = text_bytes(block.column("output"))
                texts = []
                for i, form in enumerate(block.column("form").to_pylist()):
                    pieces = restore(data[at[i] : at[i + 1]].tobytes(), form, marks)
                    texts.append(b"".join(piece.bytes for piece in pieces))
                yield pa.RecordBatch.from_arrays([*block.columns, _as_text(texts)], [*block.schema.names, "text"])

    return rows.mapInArrow(run, schema)

