"""Licence texts in documents, found by an exact set-similarity join.

Blocks of a document's words are joined with the words of licence templates: a
block matches if it holds a given share of a template's distinct words. The
words of all templates are ordered by their frequency in the corpus. A match must
hold one of a template's rarest words, so only blocks with one are looked at, and of
those only the ones with enough template words, enough of them no rarer than the
word found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.words import Words, blocks, runs, split_words


class Template(NamedTuple):
    """A text that tells a licence; a phrase is one that names it."""

    label: str
    text: str
    phrase: bool = False


#: How licences are named, and the sentences by which texts are put under them.
TEMPLATES = (
    Template("mit", "MIT License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("gpl", "General Public License", phrase=True),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    Template("apache", "you may not use this file except in compliance with the License"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc", "licensed under CC BY 4.0"),
    Template("cc", "licensed under CC BY-SA 4.0"),
    Template("cc", "licensed under CC BY-NC 4.0"),
)

#: Words are runs of ASCII letters, digits and non-ASCII characters.
_PARTS = np.array([not (chr(b).isalnum() or b >= 0x80) for b in range(256)])


class _Index:
    """Templates as sets of words that are numbered from the rarest to the most frequent."""

    def __init__(self, templates: Sequence[Template], threshold: float, counts: dict[int, int]) -> None:
        found = [_words(pa.array([t.text])).hashes().tolist() for t in templates]
        order = sorted({word for words in found for word in words}, key=lambda word: (counts.get(word, 0), word))
        rank = {word: i for i, word in enumerate(order)}
        self.hashes = np.array(sorted(order), dtype=np.uint64)
        self.ranks = np.array([rank[word] for word in self.hashes.tolist()], dtype=np.int64)
        #: The words of each template as they stand there, and the template's set.
        self.texts = [np.array([rank[word] for word in words], dtype=np.int64) for words in found]
        self.sets = [np.unique(text) for text in self.texts]
        #: A block must share so many words.
        self.needed = [math.ceil(threshold * len(words) - 1e-9) for words in self.sets]
        #: Blocks begin every so many words, and are twice as long: any text as long as the template lies in one.
        self.steps = [1 << (len(text) - 1).bit_length() if len(text) else 1 for text in self.texts]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where template words stand, and their numbers."""
        hashes = words.hashes()
        if not len(self.hashes):
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        places = np.flatnonzero(self.hashes[at] == hashes)
        return places, self.ranks[at[places]]


def _words(texts: pa.Array) -> Words:
    return split_words(texts, lower=True, blank=_PARTS)


def word_counts(docs: DataFrame, templates: Sequence[Template]) -> dict[int, int]:
    """How often the words of the templates stand in all documents, by word hash.

    The driver receives one number per template word.
    """
    index = _Index(templates, 1.0, {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.hashes), dtype=np.int64)
        for batch in batches:
            for block in blocks(batch):
                _, found = index.find(_words(block.column("text")))
                total += np.bincount(found, minlength=len(total))
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word long, n long")
    totals = {word: n for word, n in counted.groupBy("word").agg(F.sum("n")).collect()}
    return {hash_: totals.get(rank, 0) for hash_, rank in zip(index.hashes.tolist(), index.ranks.tolist())}


def matching_blocks(index: _Index, template: int, words: Words, places: np.ndarray, ranks: np.ndarray) -> list[tuple[int, int, int]]:
    """Every block that holds enough words of a template: its text, first word and number of shared words."""
    wanted, needed, step = index.sets[template], index.needed[template], index.steps[template]
    if not needed:
        return []
    rare = wanted[: len(wanted) - needed + 1]
    hits = np.flatnonzero(np.isin(ranks, rare))
    text = np.searchsorted(words.offsets, places[hits], "right") - 1
    block = (places[hits] - words.offsets[text]) // step
    # A word lies in two blocks. The rarest one found comes first, and stands for its block.
    pairs = np.concatenate([np.stack([text, block - back, ranks[hits]]) for back in (0, 1)], axis=1)
    pairs = pairs[:, pairs[1] >= 0]
    pairs = pairs[:, np.lexsort(pairs[::-1])]
    new = np.ones(pairs.shape[1], dtype=bool)
    new[1:] = (pairs[:2, 1:] != pairs[:2, :-1]).any(axis=0)
    text, block, rarest = pairs[:, new]

    start = words.offsets[text] + block * step
    end = np.minimum(start + 2 * step, words.offsets[text + 1])
    low, high = np.searchsorted(places, start), np.searchsorted(places, end)
    long = high - low >= needed
    text, block, rarest, low, high = (x[long] for x in (text, block, rarest, low, high))
    of = np.repeat(np.arange(len(text)), high - low)
    found = ranks[runs(low, high - low)]
    common = found >= rarest[of]
    possible = np.bincount(of[common], minlength=len(text)) >= needed
    shared = common & possible[of] & np.isin(found, wanted)
    distinct = np.unique(of[shared] * len(index.hashes) + found[shared]) // len(index.hashes)
    n_shared = np.bincount(distinct, minlength=len(text))
    good = n_shared >= needed
    return list(zip(text[good].tolist(), (block[good] * step).tolist(), n_shared[good].tolist()))


def _verbatim(index: _Index, template: int, at: dict[int, int], first: int, last: int, end: int) -> list[int]:
    """Words from ``first`` to before ``last`` at which the template's text begins, ending before ``end``."""
    text = index.texts[template].tolist()
    return [w for w in range(first, min(last, end - len(text) + 1)) if all(at.get(w + i) == word for i, word in enumerate(text))]


_MATCH = pa.struct(
    [
        ("template", pa.int32()),
        ("label", pa.string()),
        ("phrase", pa.bool_()),
        ("first_word", pa.int64()),
        ("containment", pa.float64()),
        ("places", pa.list_(pa.int64())),
    ]
)
_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("matches", pa.list_(_MATCH))])


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Find every block of a document that holds ``threshold`` or more of a template's distinct words.

    Blocks are twice as long as the template, rounded up to a power of two, and
    overlap by half. Returns doc_id, n_words and matches, one for each block and
    template: template (its position in ``templates``), label, phrase, first_word of
    the block, containment (the share of the template's words) and places, the
    words at which the template stands verbatim; each place is listed once. Words
    count from 0. Null and empty texts have no words, repeated rows give repeated
    results, other columns are ignored, and an empty table gives an empty result. The
    texts are read twice.
    """
    counts = word_counts(docs, templates)
    index = _Index(templates, threshold, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = _words(block.column("text"))
                places, ranks = index.find(words)
                at = dict(zip(places.tolist(), ranks.tolist()))
                matches: list[list[dict]] = [[] for _ in range(block.num_rows)]
                for i, template in enumerate(templates):
                    for text, first, shared in matching_blocks(index, i, words, places, ranks):
                        begin, end = int(words.offsets[text]), int(words.offsets[text + 1])
                        stands = _verbatim(index, i, at, begin + first, begin + first + index.steps[i], end)
                        matches[text].append(
                            {
                                "template": i,
                                "label": template.label,
                                "phrase": template.phrase,
                                "first_word": first,
                                "containment": shared / len(index.sets[i]),
                                "places": [w - begin for w in stands],
                            }
                        )
                yield pa.record_batch(
                    [block.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(matches, _FOUND.field("matches").type)],
                    schema=_FOUND,
                )

    kind = "array<struct<template:int,label:string,phrase:boolean,first_word:long,containment:double,places:array<long>>>"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, n_words long, matches {kind}")
