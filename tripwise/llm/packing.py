"""Pack tokenised documents into fixed-length training sequences.

The plan is made on the histogram of piece lengths, which has at most one entry
per length however many documents there are. Pieces then take the planned slots
by their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm import words as W
from tripwise.llm.byte_bpe import byte_encoder
from tripwise.llm.ranks import TASK_ROWS, number_rows
from tripwise.llm.scratch import Scratch


def token_pieces(path: str, length: int, end_id: int):
    """Tokenise texts and cut them into pieces of at most ``length`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(path)
        for batch in batches:
            for block in W.blocks(batch):
                ids, offsets = encoder.encode(block.column("text"))
                offsets += np.arange(len(offsets))  # each text gets an end id
                ids = np.insert(ids, offsets[1:] - np.arange(1, len(offsets)), end_id).astype("<u4")
                total = np.diff(offsets)
                pieces = -(-total // length)
                text = np.repeat(np.arange(len(total)), pieces)
                piece = W.runs(np.zeros_like(pieces), pieces)
                short = (total - 1) % length + 1  # the first piece takes what the full ones leave
                start = np.where(piece > 0, short[text] + (piece - 1) * length, 0)
                size = np.where(piece > 0, length, short[text])
                begin = offsets[text] + start
                yield pa.record_batch(
                    {
                        "doc_id": block.column("doc_id").take(pa.array(text)),
                        "piece": piece.astype(np.int32),
                        "start": start,
                        "length": size,
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begin, begin + size)], pa.int64()),
                    }
                )

    return run, "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place pieces, longest first, into the fullest sequences that still have room, all equal ones at once.

    Returns slots (length, first rank, last rank, sequence, per sequence, offset):
    piece r of that length goes to ``sequence + (r - first) // per_sequence``, at
    ``offset + (r - first) % per_sequence * length``. The plan depends on the
    number of different lengths, not on the number of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free ids: runs (first sequence, number of sequences)
    free, plan, sequences = 0, [], 0  # free: bit r is set when some sequence has r ids left
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            fits = free >> length
            if fits:
                space = length + (fits & -fits).bit_length() - 1
                first, number = room[space].pop()
                if not room[space]:
                    free &= ~(1 << space)
            else:
                space, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            each = min(space // length, left)
            used = min(number, left // each)
            plan.append((length, rank, rank + used * each - 1, first, each, capacity - space))
            rank, left = rank + used * each, left - used * each
            for rest, begin, n in ((space - each * length, first, used), (space, first + used, number - used)):
                if n and rest:
                    room.setdefault(rest, []).append((begin, n))
                    free |= 1 << rest
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece (column ``length``, 1 to ``capacity``) a sequence_id and an offset in it."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(
        best_fit_plan(counts, capacity),
        "length long, first long, last long, sequence long, each long, base long",
    )
    parts = spark.createDataFrame([(n, -(-c // TASK_ROWS)) for n, c in counts.items()], "length long, parts long")
    dealt = pieces.join(F.broadcast(parts), "length")
    ranked = number_rows(dealt, "length", F.col("parts"), ["doc_id", "piece"], "rank")
    placed = ranked.join(F.broadcast(slots), "length").where("rank between first and last")
    return placed.select(
        *pieces.columns,
        F.expr("sequence + (rank - first) div each").alias("sequence_id"),
        F.expr("base + (rank - first) % each * length").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole documents and pack them into as few sequences as best fit finds.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a byte-level BPE file, readable on every
    executor. Each document's ids end with ``end_id``. Only documents longer than
    ``capacity`` are cut, into full pieces but for the first.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the document
    before it), length, ids_crc32 (of the ids as little-endian 32-bit integers),
    sequence_id and offset. A null or empty text is the end id alone. Repeated
    rows, also of a null doc_id, are packed once each; an empty table gives an
    empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with Scratch(docs.sparkSession, "packing") as scratch:
        pieces = scratch.save(texts.mapInArrow(*token_pieces(tokenizer, capacity, end_id)), "pieces")
        return scratch.save(pack(pieces, capacity), "packed", keep=True)
