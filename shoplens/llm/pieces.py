"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

Words are flat arrays of symbols. Each round finds the best-ranked pair of every
word, merges it from the left in all words at once, and drops finished words,
until no pair remains. Distinct words are encoded once and remembered. Long
unspaced texts are merged in short parts, so that their cost grows in
proportion to their length.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
#: Words remembered by one worker before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Characters of distinct words merged in one call.
MERGE_CHARS = 2_000_000
#: Characters of the parts that longer words are merged in; half of it is a multiple of most lengths that repeated pieces have.
PART_CHARS = 480
_NONE = np.iinfo(np.int64).max
codecs.register_error("one-for-each-byte", lambda error: ("\ufffd" * (error.end - error.start), error.end))
_WORD = re.compile(" *[^ ]+| +")


class PieceModel:
    """Vocabulary of a BPE model with byte fallback, read from a .model file's bytes."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = proto.SentencePiece
        norm = proto.normalizer_spec
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or not norm.escape_whitespaces:
            raise ValueError("only models that keep texts as they are, with a space put before them, are supported")
        if any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("user-defined pieces are not supported")
        self.unknown, self.end = proto.trainer_spec.unk_id, proto.trainer_spec.eos_id
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("pieces that span words are not supported")
        self.bytes = np.full(256, self.unknown)
        texts = []
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
                texts.append(bytes([int(p.piece[1:-1], 16)]))
            else:
                texts.append(p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b" \xe2\x81\x87 " if p.type == kinds.UNKNOWN else b"")
        self.texts = np.array([*texts, b""], dtype=object)[:-1]
        self.names = np.array([*map(str, range(len(texts))), ""], dtype=object)[:-1]
        self.lengths = np.array([len(p.piece) for p in proto.pieces])
        self.is_byte = np.array([p.type == kinds.BYTE for p in proto.pieces])
        self.is_control = np.array([p.type == kinds.CONTROL for p in proto.pieces])
        # Ranks order pieces by falling score; symbols are piece ids, or code points beyond them.
        scores = np.array([p.score for p in proto.pieces])
        rank = np.empty(len(scores), np.int64)
        rank[np.lexsort([np.arange(len(scores)), -scores])] = np.arange(len(scores))
        self.rank_to_id = np.argsort(rank)
        self.size = len(texts)
        symbol = lambda s: normal.get(s, self.size + ord(s) if len(s) == 1 else -1)
        pairs: dict[int, int] = {}
        #: Pieces after whose making no better pair can arise, so that all their occurrences merge at once.
        self.settled = np.ones(self.size, dtype=bool)
        for text, piece in normal.items():
            for cut in range(1, len(text)):
                left, right = symbol(text[:cut]), symbol(text[cut:])
                if left >= 0 and right >= 0:
                    pairs[(left << 22) | right] = rank[piece]
                    for part in (left, right):
                        if part < self.size and rank[piece] < rank[part]:
                            self.settled[part] = False
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.singles = np.arange(self.size, self.size + 0x110000)
        for text, piece in normal.items():
            if len(text) == 1:
                self.singles[ord(text)] = piece
        self._forget()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 22) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of all words (non-empty, with spaces as U+2581), and the word of each."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.singles[points]
        rank = np.full(len(symbols), _NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        done_symbols, done_words = [], []
        while len(symbols):
            begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(begins, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, begins), lengths)
            open_ = best < _NONE
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            symbols, word, rank, best = symbols[open_], word[open_], rank[open_], best[open_]
            if not len(symbols):
                break
            hit = np.flatnonzero(rank == best)
            piece = self.rank_to_id[rank[hit]]
            # Of overlapping pairs the leftmost merges: every second one of a run.
            fresh = np.concatenate([[True], np.diff(hit) != 1])
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            taken = (np.arange(len(hit)) - run) % 2 == 0
            first = np.concatenate([[True], word[hit[1:]] != word[hit[:-1]]])
            taken &= first | self.settled[piece]
            hit, piece = hit[taken], piece[taken]
            symbols[hit] = piece
            stays = np.ones(len(symbols), dtype=bool)
            stays[hit + 1] = False
            place = np.cumsum(stays) - 1
            symbols, word, rank = symbols[stays], word[stays], rank[stays]
            hit = place[hit]
            near = np.zeros(len(symbols) + 1, dtype=bool)
            near[hit] = near[hit - 1] = True
            changed = np.flatnonzero(near[:-1])
            last = changed == len(symbols) - 1
            rank[changed[last]] = _NONE
            changed = changed[~last]
            together = word[changed] == word[changed + 1]
            rank[changed] = np.where(together, self._ranks(symbols[changed], symbols[changed + 1]), _NONE)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merged_in_parts(self, word: str, size: int = PART_CHARS) -> np.ndarray:
        """Symbols left of one long word.

        The word is merged twice in parts, cut at other places the second time.
        Symbols are right if every two neighbours are what their own text gives,
        which holds for neighbours inside a part. So the result changes from one
        cutting to the other at symbols that both have, before each cut. Where
        they share none between two cuts, longer parts are tried.
        """
        if len(word) <= 2 * size:
            return self._merged([word])[0]
        half = size // 2
        cuttings = []
        for begin in (0, half):
            cuts = [0, *range(begin or size, len(word), size), len(word)]
            symbols, _ = self._merged([word[a:b] for a, b in zip(cuts, cuts[1:])])
            lengths = np.where(symbols < self.size, self.lengths[np.minimum(symbols, self.size - 1)], 1)
            cuttings.append((symbols, np.cumsum(lengths) - lengths, lengths))
        (_, begins, lengths), (_, other_begins, other_lengths) = cuttings
        longest = self.lengths.max() + 1
        shared = begins[np.isin(begins * longest + lengths, other_begins * longest + other_lengths)]
        # One change between every two cuts; the first cut is made in the second cutting.
        middles = np.arange(half, len(word) - half, half) + half // 2
        changes = shared[np.minimum(np.searchsorted(shared, middles), len(shared) - 1)] if len(shared) else middles - size
        if (changes // half != middles // half).any():
            return self._merged_in_parts(word, size * 4)
        edges = [0, *changes.tolist(), len(word)]
        out = []
        for number, (a, b) in enumerate(zip(edges, edges[1:])):
            symbols, places, _ = cuttings[number % 2]
            out.append(symbols[slice(*np.searchsorted(places, [a, b]))])
        return np.concatenate(out)

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words (non-empty, with spaces as U+2581), and their number in each."""
        if len(words) == 1:
            symbols = self._merged_in_parts(words[0])
            word = np.zeros(len(symbols), np.int64)
        else:
            symbols, word = self._merged(words)
        counts = np.ones(len(symbols), np.int64)
        strange = np.flatnonzero(symbols >= self.size)
        spelled = [self.bytes[list(chr(p - self.size).encode())] for p in symbols[strange].tolist()]
        counts[strange] = [len(x) for x in spelled]
        ids, word = np.repeat(symbols, counts), np.repeat(word, counts)
        if spelled:
            ids[ids >= self.size] = np.concatenate(spelled)
        return ids.astype(np.int32), np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, each text's end id last, and where each text begins."""
        words, counts = [], []
        for text in texts:
            found = _WORD.findall(" " + text.replace(SPACE, " ")) if text else []
            words += found
            counts.append(len(found))
        if len(self.places) > REMEMBERED_WORDS:
            self._forget()
        self._learn(list({w for w in words if w not in self.places}))
        place = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        lengths = self.ends[place] - self.ends[place - 1]
        word_ends = np.cumsum(lengths)
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(self.ends[place] - word_ends, lengths)]
        text_ends = np.concatenate([[0], word_ends])[np.cumsum(counts)]
        begins = np.concatenate([[0], text_ends + np.arange(1, len(texts) + 1)])
        return np.insert(ids, text_ends, self.end), begins

    def _forget(self) -> None:
        # Place 0 stands for no word, so that every word's ids begin where the place before it ends.
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, fresh: list[str]) -> None:
        begin = size = 0
        ids, ends = [self.ids], [self.ends]
        # Long words last, each merged by itself.
        fresh.sort(key=len)
        for end, word in enumerate(fresh, 1):
            size += len(word)
            if size >= MERGE_CHARS or end == len(fresh) or len(fresh[end]) > 2 * PART_CHARS:
                found, counts = self.merged([x.replace(" ", SPACE) for x in fresh[begin:end]])
                ids.append(found)
                ends.append(np.cumsum(counts) + ends[-1][-1])
                begin, size = end, 0
        self.places.update(zip(fresh, range(len(self.ends), len(self.ends) + len(fresh)), strict=True))
        self.ids, self.ends = np.concatenate(ids), np.concatenate(ends)

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece ids; broken byte sequences become U+FFFD, one for each byte."""
        ids = ids[~self.is_control[ids]]
        if not len(ids):
            return ""
        data = b"".join(self.texts[ids])
        if data[:1] == b" " and not self.is_byte[ids[0]] and ids[0] != self.unknown:
            data = data[1:]
        return data.decode("utf-8", "one-for-each-byte")


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def read_model(path: str | None = None) -> bytes:
    """Bytes of a .model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and the piece ids (array of int, end id last) of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(shared.value)
        for batch in batches:
            for part in row_parts(batch):
                ids, begins = coder.encode([t or "" for t in part.column(1).to_pylist()])
                values = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), values], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, "doc_id long, ids array<int>")


def row_parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with few rows, so that what is derived from them stays small."""
    for begin in range(0, batch.num_rows, rows):
        yield batch.slice(begin, rows)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and the text of every row's ``ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(shared.value)
        for batch in batches:
            for part in row_parts(batch):
                texts = [coder.decode(x.values.to_numpy()) if x.is_valid else "" for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def piece_digests(encoded: DataFrame, model: bytes) -> DataFrame:
    """Number and SHA-256 of every row's ids (in decimal, one space between), and SHA-256 of the decoded text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(shared.value)
        for batch in batches:
            ids = [x.values.to_numpy() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(" ".join(coder.names[x]).encode()).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(coder.decode(x).encode()).hexdigest() for x in ids], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.select("doc_id", "ids").mapInArrow(digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
