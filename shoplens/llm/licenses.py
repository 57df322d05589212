"""Find license notices in texts by an exact set-similarity join with templates.

A text block matches a template if it is no longer than the template and holds
a given share of the template's distinct words. The words of each template are
ordered from rare to common over the whole corpus. A block that holds enough of
them must hold one of the rarest few (prefix filter), enough template words at
all (length filter), and enough that are no rarer than the rarest it has
(positional filter); only blocks that pass all three are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import hashed_words, letters_and_digits, text_blocks


@dataclass(frozen=True)
class Template:
    """A notice to look for.

    ``percent`` of its distinct words must stand in a block as long as itself;
    with ``exact``, its words must stand there one after another.
    """

    label: str
    text: str
    percent: int = 100
    exact: bool = False


#: Phrases that name a license outright.
PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

#: Short names, in any word order, and the opening words of license texts and notices, also where some words were changed.
NOTICES = (
    Template("apache-2", "apache 2 0"),
    Template("bsd", "bsd license"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("gpl", "gnu general public license"),
    Template("gpl", "gnu gpl"),
    Template("mit", "mit license"),
    Template("mpl-2", "mozilla public license"),
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
        80,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        80,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation",
        80,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software",
        80,
    ),
)


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return hashed_words(letters_and_digits(data), np.array([0, len(data)]))[0]


def _corpus_words(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, words per text, and text, place and vocabulary index of each known word, block by block."""
    for first, data, offsets in text_blocks(column):
        hashes, text = hashed_words(letters_and_digits(data), offsets)
        counts = np.bincount(text, minlength=len(offsets) - 1)
        index = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[index] == hashes)
        yield first, counts, text[known], known, index[known]


def word_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the (sorted, hashed) vocabulary occurs in all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for *_, index in _corpus_words(batch.column(0), vocabulary):
                total += np.bincount(index, minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    frequencies = np.zeros(len(vocabulary), dtype=np.int64)
    for word, n in rows:
        frequencies[word] = n
    return frequencies


class _Sought:
    """A template with its distinct words ranked from the rarest to the most common."""

    def __init__(self, template: Template, vocabulary: np.ndarray, frequencies: np.ndarray) -> None:
        self.template = template
        self.words = np.searchsorted(vocabulary, _words(template.text))
        distinct = np.unique(self.words)
        self.needed = max(1, -(-template.percent * len(distinct) // 100))
        self.size = len(distinct)
        self.rank = np.full(len(vocabulary), -1, dtype=np.int64)
        self.rank[distinct[np.lexsort((distinct, frequencies[distinct]))]] = np.arange(len(distinct))

    def blocks(self, text: np.ndarray, place: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first word, and share of the template's words, of each matching block that begins with one of them."""
        rank = self.rank[word]
        length = len(self.words)
        # Only words within a block's length of one of the rarest can belong to a match.
        rare = place[(rank >= 0) & (rank <= self.size - self.needed)]
        if not len(rare):
            return rare, np.empty(0)
        after = np.searchsorted(rare, place)
        close = (rare[np.minimum(after, len(rare) - 1)] - place < length) & (after < len(rare)) | (place - rare[np.maximum(after - 1, 0)] < length) & (after > 0)
        mine = np.flatnonzero((rank >= 0) & close)
        text, place, word, rank = text[mine], place[mine], word[mine], rank[mine]

        begin = np.arange(len(mine))
        end = np.minimum(np.searchsorted(place, place + length), np.searchsorted(text, text, side="right"))
        begin, end = begin[end - begin >= self.needed], end[end - begin >= self.needed]
        if not len(begin):
            return begin, np.empty(0)
        rarest = np.minimum.reduceat(np.append(rank, self.size), np.stack([begin, end], 1).ravel())[::2]
        possible = self.size - rarest >= self.needed
        begin, end = begin[possible], end[possible]

        if self.template.exact:
            # The block's words are the template's in order: all known, side by side.
            whole = begin[end - begin == length]
            same = (word[whole[:, None] + np.arange(length)] == self.words).all(1)
            return place[whole[same]], np.ones(int(same.sum()))
        return self._compared(begin, end, place, rank)

    def _compared(self, begin: np.ndarray, end: np.ndarray, place: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The blocks with enough distinct words; a word counts where the block holds it first."""
        order = np.lexsort((np.arange(len(rank)), rank))
        before = np.full(len(rank), -1)
        again = rank[order[1:]] == rank[order[:-1]]
        before[order[1:][again]] = order[:-1][again]
        shared = np.empty(len(begin), dtype=np.int64)
        step = max(1, (1 << 20) // len(self.words))
        for low in range(0, len(begin), step):
            b, size = begin[low : low + step], (end - begin)[low : low + step]
            offsets = np.cumsum(size) - size
            member = np.repeat(b - offsets, size) + np.arange(size.sum())
            shared[low : low + step] = np.add.reduceat((before[member] < np.repeat(b, size)).astype(np.int64), offsets)
        match = shared >= self.needed
        return place[begin[match]], shared[match] / self.size


_FOUND = "array<struct<label: string, exact: boolean, first_word: long, n_words: int, share: double>>"


def find_notices(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Every text block that matches a template: doc_id, n_words and ``found`` of each document.

    ``found`` lists label, exact (the template's kind), first_word (from 0),
    n_words and share (of the template's distinct words) of every matching block
    that begins with a template word, by template and place. Words are runs of
    letters and digits, A-Z in lower case. Null and empty texts have no words
    and an empty list; an empty table gives an empty one; repeated rows are
    judged one by one; other columns are ignored.
    """
    vocabulary = np.unique(np.concatenate([_words(t.text) for t in templates]))
    frequencies = word_frequencies(docs, vocabulary)
    sought = [_Sought(t, vocabulary, frequencies) for t in templates]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, text, place, word in _corpus_words(batch.column(1), vocabulary):
                begins = np.cumsum(counts) - counts
                found: list[list[dict]] = [[] for _ in counts]
                for one in sought:
                    where, share = one.blocks(text, place, word)
                    owner = np.searchsorted(begins, where, side="right") - 1
                    for row, start, part in zip(owner.tolist(), (where - begins[owner]).tolist(), share.tolist(), strict=True):
                        found[row].append({"label": one.template.label, "exact": one.template.exact, "first_word": start, "n_words": len(one.words), "share": part})
                kind = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()), ("n_words", pa.int32()), ("share", pa.float64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(counts)), pa.array(counts), pa.array(found, kind)], names=["doc_id", "n_words", "found"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scanned, f"doc_id long, n_words long, found {_FOUND}")


def license_labels(notices: DataFrame) -> DataFrame:
    """Labels of each document from :func:`find_notices`: those of phrases (``base_labels``) and all (``labels``).

    Also returns how many phrases the document holds (``n_base``), where the
    first and last begin (null without any), and the best share as ``score``
    (0 without a match).
    """
    phrases = F.filter("found", lambda x: x["exact"])
    listed = lambda blocks: F.array_join(F.sort_array(F.array_distinct(F.transform(blocks, lambda x: x["label"]))), ",")
    places = F.transform(phrases, lambda x: x["first_word"])
    return notices.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(phrases).alias("base_labels"),
        listed(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
