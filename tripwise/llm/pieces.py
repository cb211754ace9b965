"""SentencePiece encoding and decoding of whole text columns, in numpy.

Words of equal length advance together, one character at a time: at each place
the substrings that end there are looked up by hash among the sorted pieces, the
best admissible one is kept as a back pointer, and the way back gives the ids.

The vocabularies at hand merge pairs by rank. Their segmentation is the only one
in which no two neighbours would have merged differently, so a piece is admissible
after another if encoding the two together gives just them; among admissible
pieces the vectorised maximum picks the longest, and there is exactly one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripwise.llm import words as W
from tripwise.llm.byte_bpe import UnitMemory

SPACE = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A SentencePiece vocabulary that merges by rank and spells unknown characters in bytes."""

    #: Remembered pairs have 2**22 places; a newer pair takes the place of an older one.
    SLOT_BITS = 22
    #: Beginnings of the sorted keys are marked in 2**20 places, so that most substrings without a piece need no search.
    MARK_BITS = 20

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        self.id_of = {model.id_to_piece(i): i for i in range(self.size) if not special(i)}
        self.rank = {piece: -model.get_score(i) for piece, i in self.id_of.items()}
        self.text_of = {i: piece for piece, i in self.id_of.items()}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.uint32)
        self.longest = max(map(len, self.id_of))
        self.neighbours = np.unique(np.array([ord(a) << 21 | ord(b) for p in self.id_of for a, b in zip(p, p[1:])], dtype=np.int64))
        self.edges = {i: edges for p, i in self.id_of.items() if (edges := self._grow(p))}
        whole = sorted((_hash(self.text_of[i]), i) for i in self.edges)
        self.keys = np.array([k for k, _ in whole], dtype=np.uint64)
        self.values = np.array([i for _, i in whole])
        self.marks = np.zeros(1 << self.MARK_BITS, dtype=bool)
        self.marks[self.keys >> np.uint64(64 - self.MARK_BITS)] = True
        self.pairs, self.fits = np.full(1 << self.SLOT_BITS, -1, dtype=np.int64), np.zeros(1 << self.SLOT_BITS, dtype=bool)
        spelled = [b""] * self.size
        for piece, i in self.id_of.items():
            spelled[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            spelled[i] = bytes([b])
        self.lengths = np.array([len(s) for s in spelled])
        self.starts, self.spelled = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(spelled), dtype=np.uint8)

    def _grow(self, piece: str) -> tuple[list, list] | None:
        """Merge a piece from its characters: the parts that were its left and its right edge, and what rank ended each.

        None if its characters merge into something else.
        """
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[best] == np.inf:
                return None
            if best == 0:
                left.append((parts[0], ranks[best]))
            if best == len(parts) - 2:
                right.append((parts[-1], ranks[best]))
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return [*left, (piece, np.inf)], [*right, (piece, np.inf)]

    def _stay_apart(self, before: int, after: int) -> bool:
        """Whether two pieces side by side grow without a merge across their border."""
        ends, begins, i, j = self.edges[before][1], self.edges[after][0], 0, 0
        while True:
            (a, until_a), (b, until_b) = ends[i], begins[j]
            across = self.rank.get(a + b, np.inf)
            if across < until_a and across <= until_b and across < np.inf:
                return False
            if until_a == until_b == np.inf:
                return True
            if until_a <= until_b:
                i += 1
            else:
                j += 1

    def admissible(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether each second piece may follow the first; -1 is the start, ``size`` an unknown character."""
        free = (before < 0) | (before == self.size) | (after == self.size)
        pairs = (before.astype(np.int64) * self.size + after)[~free]
        slot = ((pairs.astype(np.uint64) * _FACTOR) >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        fits, missing = self.fits[slot], self.pairs[slot] != pairs
        if missing.any():
            new, which = np.unique(pairs[missing], return_inverse=True)
            fits[missing] = np.array([self._stay_apart(*divmod(p, self.size)) for p in new.tolist()])[which]
            self.pairs[slot[missing]], self.fits[slot[missing]] = pairs[missing], fits[missing]
        free[~free] = fits
        return free

    def may_merge(self, chars: np.ndarray) -> np.ndarray:
        """Whether each character and the next one stand side by side in any piece; no merge crosses them otherwise."""
        pairs = chars[:-1].astype(np.int64) << 21 | chars[1:]
        at = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        return self.neighbours[at] == pairs

    def _ending(self, chars: np.ndarray) -> np.ndarray:
        """The piece of each size that ends at each character; -1 if there is none, ``size`` for an unknown character."""
        length, n = chars.shape
        found = np.full((min(self.longest, length), length, n), -1, dtype=np.int32)
        codes = chars.astype(np.uint64) + np.uint64(1)
        sums = np.zeros((length + 1, n), dtype=np.uint64)
        for size, power in enumerate(W.powers(len(found)), start=1):
            sums = sums[:-1] + codes[size - 1 :] * power
            keys = W.mix(sums * _FACTOR)
            maybe = np.nonzero(self.marks[keys >> np.uint64(64 - self.MARK_BITS)])
            keys = keys[maybe]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found[size - 1, size - 1 :][maybe] = np.where(self.keys[at] == keys, self.values[at], -1)
        found[0][found[0] < 0] = self.size
        return found

    def segment(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of equally long words, given as one column of code points each, and their number per word."""
        length, n = chars.shape
        found, every = self._ending(chars), np.arange(n)
        ending = np.full((length + 1, n), -1, dtype=np.int32)  # the piece that ends at each place
        back = np.zeros((length + 1, n), dtype=np.int32)  # and its size
        for place in range(1, length + 1):
            sizes = np.arange(1, min(place, len(found)) + 1, dtype=np.int32)
            piece, before = found[: len(sizes), place - 1], ending[place - sizes]
            which, words = np.nonzero((piece >= 0) & ((before >= 0) | (sizes == place)[:, None]))
            reach = np.zeros(piece.shape, dtype=np.int32)
            reach[which, words] = sizes[which] * self.admissible(before[which, words], piece[which, words])
            back[place] = reach.max(axis=0)
            ending[place] = np.where(back[place] > 0, piece[back[place] - 1, every], -1)
        out, place = np.full((n, length), -1, dtype=np.int64), np.full(n, length)
        while len(every):
            out[every, place - 1] = ending[place, every]
            place = place - back[place, every]
            every, place = every[place > 0], place[place > 0]
        return self._spell_unknown(out, chars.T)

    def _spell_unknown(self, ids: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Drop the gaps (-1) between the ids of each row, and put the bytes of a character where it has no piece."""
        unknown = ids == self.size
        width = (ids >= 0).astype(np.int64)
        code = chars[unknown]
        width[unknown] += (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
        flat = np.repeat(ids.ravel(), width.ravel())
        spelled = code.astype("<u4").tobytes().decode("utf-32-le").encode()
        flat[flat == self.size] = self.byte_ids[np.frombuffer(spelled, dtype=np.uint8)]
        return flat, width.sum(axis=1)


def _hash(piece: str) -> int:
    """The key of a piece: its code points weighted by place, scattered."""
    codes = np.array([*map(ord, piece)], dtype=np.uint64) + np.uint64(1)
    return int(W.mix((codes * W.powers(len(codes))).sum(keepdims=True) * _FACTOR)[0])


class PieceEncoder(UnitMemory):
    """Encodes texts like the SentencePiece library, for vocabularies without pieces across a space."""

    #: Characters of equally long words that are segmented together.
    CELLS = 200_000

    def __init__(self, path: str) -> None:
        super().__init__()
        self.pieces = Pieces(path)

    def encode_units(self, pieces: list[bytes], leading: int) -> tuple[np.ndarray, np.ndarray]:
        """Segment distinct words, the parts of one length together.

        A word is parted where no merge can cross, which keeps texts without spaces in short parts.
        """
        text = b"".join(pieces)
        chars = np.frombuffer(text.decode().encode("utf-32-le"), dtype="<u4")
        chars = np.where(chars == ord(" "), ord(SPACE), chars)
        begins_char = (np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80
        word_begins = np.append(0, np.cumsum(begins_char)[np.cumsum([len(p) for p in pieces]) - 1])
        apart = np.concatenate(([True], ~self.pieces.may_merge(chars), [True]))
        apart[word_begins] = True
        edges = np.flatnonzero(apart)
        ends, lengths = edges[1:], np.diff(edges)
        order = np.argsort(lengths, kind="stable")
        ordered = lengths[order]
        ids, counts, first = [], np.zeros(len(lengths), dtype=np.int64), 0
        while first < len(order):
            length = ordered[first]
            last = min(np.searchsorted(ordered, length, "right"), first + max(self.CELLS // length, 1))
            parts = order[first:last]
            found, counts[parts] = self.pieces.segment(chars[(ends - lengths)[parts] + np.arange(length)[:, None]])
            ids.append(found)
            first = last
        begins = np.empty_like(counts)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        per_word = np.add.reduceat(counts, np.searchsorted(edges, word_begins[:-1]))
        return np.concatenate(ids)[W.runs(begins, counts)].astype(np.uint32), per_word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text; null and empty texts have none."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, at = W.text_bytes(texts)
        first = np.zeros(len(data) + 1, dtype=bool)
        space = data == 0x20
        first[1:-1] = space[1:] & ~space[:-1]
        first[at] = True
        starts = np.flatnonzero(first[:-1])
        return super().encode(W.Words(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, at)))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that ids stand for, without the space that encoding puts first."""
        p = self.pieces
        data = p.spelled[W.runs(p.starts[ids], p.lengths[ids])]
        ends = np.append(0, np.cumsum(p.lengths[ids]))[offsets]
        texts = [data[a + 1 : b].tobytes().decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder for a file, kept with its memory for the next task of the same worker."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Encode every text and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``path`` is
    a SentencePiece model, readable on every executor. Returns doc_id, ids and
    decoded, one row per input row. Null and empty texts have no ids and an empty
    decoded text. The decoded text equals the input but for U+2581, the mark that
    stands for a space, which becomes one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            for block in W.blocks(batch):
                ids, offsets = encoder.encode(block.column("text"))
                yield pa.record_batch(
                    {
                        "doc_id": block.column("doc_id"),
                        "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                        "decoded": encoder.decode(ids, offsets),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
