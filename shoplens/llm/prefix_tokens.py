"""Exact byte-level BPE token counts of texts and of all their prefixes.

The last token of a prefix is the only one that ends there and keeps its
boundary with the last token of the prefix before it. So the counts of all
prefixes follow from one pass over a word, without encoding any of them again,
and say how long a text may be under a token limit.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE cuts a text into words before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words remembered by one worker before it starts afresh.
REMEMBERED_WORDS = 500_000
_NEVER = 1 << 60


class PrefixCounter:
    """Counts tokens as the vocabulary in a tokenizer's .json file defines them."""

    def __init__(self, tokenizer: str) -> None:
        given = json.loads(tokenizer)
        model = given["model"]
        splitter = given["pre_tokenizer"] or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or given["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer or a first space is supported")
        # Printable bytes stand for themselves in the file; the others for code points from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        spelled = lambda token: bytes(byte[c] for c in token)
        special = [t["content"] for t in given["added_tokens"]]
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        #: Rank of the merge that makes each token; single bytes are there from the start.
        self.made = {bytes([b]): -1 for b in range(256)}
        self.merges: dict[tuple[bytes, bytes], int] = {}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = map(spelled, merge.split(" ") if isinstance(merge, str) else merge)
            self.merges[left, right] = self.made[left + right] = rank
            self.parts[left + right] = left, right
        self.longest = max(map(len, self.made))
        self.sides: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.known: dict[str, int] = {}

    def _side(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at one edge of a token while it is merged, and the rank of the merge that ends each."""
        found = self.sides.get((token, side))
        if found is None:
            found, inner, until = [], token, _NEVER
            while True:
                found.append((inner, until))
                if inner not in self.parts:
                    break
                until, inner = self.made[inner], self.parts[inner][side]
            found.reverse()
            self.sides[token, side] = found
        return found

    def _keeps_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge crosses the boundary of two neighbouring tokens."""
        found = self.apart.get((left, right))
        if found is None:
            a, b, i, j = self._side(left, 1), self._side(right, 0), 0, 0
            while True:
                (x, x_until), (y, y_until) = a[i], b[j]
                crossing = self.merges.get((x, y), _NEVER)
                if crossing < x_until and crossing <= y_until:
                    found = False
                    break
                if x_until == y_until == _NEVER:
                    found = True
                    break
                if x_until <= y_until:
                    i += 1
                else:
                    j += 1
            if len(self.apart) >= REMEMBERED_WORDS:
                self.apart.clear()
            self.apart[left, right] = found
        return found

    def prefix_counts(self, word: bytes) -> list[int]:
        """Number of tokens of every prefix of a word, from no byte to all."""
        last, counts = [b""], [0]
        made, longest, apart = self.made, self.longest, self._keeps_apart
        for end in range(1, len(word) + 1):
            for begin in range(max(0, end - longest), end):
                token = word[begin:end]
                if token in made and (not begin or apart(last[begin], token)):
                    break
            last.append(token)
            counts.append(counts[begin] + 1)
        return counts

    def word_counts(self, text: str) -> tuple[list[str], list[int]]:
        """The words of a text and the number of tokens of each; a special token is one word."""
        if self.special and self.special.search(text):
            words, counts = [], []
            for place, part in enumerate(self.special.split(text)):
                if place % 2:
                    words.append(part)
                    counts.append(1)
                elif part:
                    more = self._plain(part)
                    words += more[0]
                    counts += more[1]
            return words, counts
        return self._plain(text)

    def _plain(self, text: str) -> tuple[list[str], list[int]]:
        words = SPLIT.findall(text)
        known = self.known
        try:
            return words, [known[w] for w in words]
        except KeyError:
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            for word in {w for w in words if w not in known}:
                known[word] = self.prefix_counts(word.encode())[-1]
            return words, [known.get(w) or self.prefix_counts(w.encode())[-1] for w in words]

    def count(self, text: str) -> int:
        return sum(self.word_counts(text)[1])

    def count_and_fit(self, text: str, limit: int) -> tuple[int, int]:
        """Number of tokens, and length of the longest prefix with at most ``limit`` tokens."""
        words, counts = self.word_counts(text)
        total = sum(counts)
        if total <= limit:
            return total, len(text)
        reached = list(accumulate(counts, initial=0))
        place = next(i for i, n in enumerate(reached) if n > limit) - 1
        fit = self._fit_within(words, counts, reached, place, limit)
        if words[place].isspace() and place + 1 < len(words):
            # White space is cut before the word that follows it, and may take fewer tokens when a text ends in it.
            fit = max(fit, self._fit_within(words, counts, reached, place + 1, limit))
        return total, fit

    def _fit_within(self, words: list[str], counts: list[int], reached: list[int], place: int, limit: int) -> int:
        """Length of the longest prefix that ends in one word and has at most ``limit`` tokens, or 0."""
        word = words[place]
        if len(word) <= 16:
            # A cut can change how the characters around it are split into words.
            first = max(0, place - 2)
            before, spent = "".join(words[first:place]), sum(counts[first:place])
            inner = [self.count(before + word[:n]) - spent for n in range(len(word))]
        else:
            by_byte = self.prefix_counts(word.encode())
            inner = [by_byte[n] for n in accumulate((len(c.encode()) for c in word[:-1]), initial=0)]
        fits = [n for n, more in enumerate(inner) if reached[place] + more <= limit]
        return sum(map(len, words[:place])) + fits[-1] if fits else 0


@lru_cache(maxsize=2)
def _loaded(tokenizer: str) -> PrefixCounter:
    return PrefixCounter(tokenizer)


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer's .json file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes, n_tokens, over_limit and fit_chars.

    ``fit_chars`` is the number of characters up to which the text has at most
    ``limit`` tokens. Strings of special tokens in a text count as one token
    each. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _loaded(shared.value)
        for batch in batches:
            found = [counter.count_and_fit(t or "", limit) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([c for _, c in found], pa.int64()), batch.column(2)], names=["doc_id", "n_tokens", "fit_chars", "n_bytes"])

    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes")
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), size).mapInArrow(counted, "doc_id long, n_tokens long, fit_chars long, n_bytes long")
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fit_chars")
