"""Token ids of whole text columns under a byte-level BPE vocabulary.

The ids equal those of the ``tokenizers`` library for the same file. They are
found per distinct text unit, a stretch that starts at a lone space: such a
vocabulary never joins the two sides of one. Units are looked up by hash, all
units of a block at once, and only unseen ones are encoded. The file's added
tokens, such as an end-of-text mark, have one id wherever a text spells them out,
and what stands between them is encoded as texts of their own.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tripwise.llm import words as W

#: How this family of vocabularies splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer units are encoded by ``tokenizers``: the faster library fails on a million blanks in a row.
LONG_UNIT = 250_000
#: Units and ids remembered at most; beyond that, the memory starts anew.
UNITS, IDS = 3_000_000, 15_000_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Read the vocabulary of a byte-level BPE file as bytes and their ids.

    The file writes each byte as one printable character: itself if it is
    printable in Latin-1, else the next free one from 256.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in content.get("added_tokens", ())}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


def load_added_tokens(path: str) -> dict[str, int]:
    """The tokens that a byte-level BPE file adds to its vocabulary, and their ids."""
    with open(path, encoding="utf-8") as file:
        added = json.load(file).get("added_tokens") or ()
    for token in added:
        if any(token.get(option) for option in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"added token {token['content']!r} depends on its surroundings, which is not supported")
    return {token["content"]: token["id"] for token in added}


def _units(texts: pa.Array) -> W.Words:
    """Cut texts before each lone space that stands between two visible characters.

    White space beyond ASCII is recognised by its first byte, C2 or E1 to E3;
    a space next to any character of those groups is not used as a cut.
    """
    data, at = W.text_bytes(texts)
    padded = np.concatenate((np.zeros(3, dtype=np.uint8), data, np.zeros(1, dtype=np.uint8)))
    space = np.flatnonzero(data == 0x20)
    after, before = padded[space + 4], padded[space + 2]
    wide = np.isin(np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3))
    ok = (after > 0x20) & ~wide[after] & (before > 0x20)
    ok &= (before < 0x80) | ~((padded[space + 1] == 0xC2) | wide[padded[space]])
    first = np.zeros(len(data) + 1, dtype=bool)
    first[space[ok]] = True
    first[at] = True
    starts = np.flatnonzero(first[:-1])
    return W.Words(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, at))


class UnitMemory:
    """Encodes texts unit by unit, remembering the ids of units seen before."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.begin, self.count = np.empty((2, 0), dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def encode_units(self, pieces: list[bytes], leading: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct units in a row, and their number per unit; the first ``leading`` ones begin a text."""
        raise NotImplementedError

    def _learn(self, units: W.Words, hashes: np.ndarray) -> None:
        fresh, where = np.unique(hashes, return_index=True)
        at = np.searchsorted(self.known, fresh)
        new = np.ones(len(fresh), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != fresh[inside]
        fresh, where, at = fresh[new], where[new], at[new]
        if not len(fresh):
            return
        leading = np.isin(where, units.offsets)
        order = np.concatenate((np.flatnonzero(leading), np.flatnonzero(~leading)))
        pieces = [units.data[units.starts[i] : units.ends[i]].tobytes() for i in where[order]]
        ids, found = self.encode_units(pieces, int(leading.sum()))
        counts, begin = np.empty((2, len(fresh)), dtype=np.int64)
        counts[order], begin[order] = found, len(self.ids) + np.cumsum(found) - found
        self.ids = np.concatenate((self.ids, ids))
        self.known = np.insert(self.known, at, fresh)
        self.begin = np.insert(self.begin, at, begin)
        self.count = np.insert(self.count, at, counts)

    def encode(self, units: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text."""
        hashes = units.hashes()
        if len(self.known) > UNITS or len(self.ids) > IDS:
            self._forget()
        self._learn(units, hashes)
        at = np.searchsorted(self.known, hashes)
        counts = self.count[at]
        offsets = np.append(0, np.cumsum(counts))[units.offsets]
        return self.ids[W.runs(self.begin[at], counts)], offsets


class Encoder(UnitMemory):
    """Encodes texts with the vocabulary of a byte-level BPE file; a null text has no ids."""

    def __init__(self, path: str) -> None:
        super().__init__()
        ranks = load_ranks(path)
        self.bpe = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.path = path
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.token_bytes[i] = len(token)
        self.added = load_added_tokens(path)
        self.any_added = "|".join(re.escape(token) for token in sorted(self.added, key=len, reverse=True))

    def _together(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = np.array(self.bpe.encode_ordinary(b"".join(pieces).decode()), dtype=np.uint32)
        ends = np.cumsum(self.token_bytes[joined])
        upto = np.searchsorted(ends, np.cumsum([len(p) for p in pieces]), "right")
        return joined, np.diff(upto, prepend=0)

    def _alone(self, piece: bytes) -> tuple[np.ndarray, np.ndarray]:
        if len(piece) <= LONG_UNIT:
            return self._together([piece])
        ids = np.array(Tokenizer.from_file(self.path).encode(piece.decode(), add_special_tokens=False).ids, dtype=np.uint32)
        return ids, np.array([len(ids)])

    def encode_units(self, pieces: list[bytes], leading: int) -> tuple[np.ndarray, np.ndarray]:
        """Units cut at a space are encoded in one go; one that begins a text could merge with what precedes it."""
        parts = []
        for alone, some in groupby(enumerate(pieces), key=lambda unit: unit[0] < leading or len(unit[1]) > LONG_UNIT):
            some = [piece for _, piece in some]
            parts += [self._alone(piece) for piece in some] if alone else [self._together(some)]
        return np.concatenate([i for i, _ in parts]), np.concatenate([c for _, c in parts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text."""
        if not self.added or not pc.any(pc.match_substring_regex(texts, self.any_added)).as_py():
            return super().encode(_units(texts))
        parts = [re.split(f"({self.any_added})", text or "") for text in texts.to_pylist()]  # every second part is an added token
        tokens = [i % 2 == 1 for text in parts for i in range(len(text))]
        flat = [part for text in parts for part in text]
        ids, offsets = super().encode(_units(pa.array(["" if t else part for part, t in zip(flat, tokens)], pa.large_string())))
        ids = np.insert(ids, offsets[:-1][tokens], [self.added[part] for part, t in zip(flat, tokens) if t])
        offsets = offsets + np.append(0, np.cumsum(tokens))
        return ids, offsets[np.append(0, np.cumsum([len(text) for text in parts]))]


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> Encoder:
    """The encoder for a file, kept with its memory for the next task of the same worker."""
    return Encoder(path)
