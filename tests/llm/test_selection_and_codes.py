"""Resampling, vector codes and license notices against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import licenses, resampling, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
#: Made-up texts that are awkward to cut into words.
ODD = [None, "", " ", "--", "a", "İstanbul É—x", "日本語 😀 ok", "x" * 5000, "y" * 129 + " " + "Z" * 64, "A1-b2\x00c3"]


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _features(text):
    words = _words(text)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_checksums_of_spans_equal_zlib():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 70_000).astype(np.uint8)
    lengths = np.concatenate([np.arange(1, 300), [4095, 4096, 4097, 60_000]])
    starts = rng.integers(0, 10_000, len(lengths))
    found = resampling.crc32_of_spans(data, starts, lengths)
    assert found.tolist() == [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths)]


def _resampled(docs, target, percent, min_words):
    """doc_id -> (n_features, weight, score, rank), worked out text by text."""
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    source = Counter(bucket(f) for _, t in docs for f in _features(t))
    wanted = Counter(bucket(f) for t in target for f in _features(t))
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    rows = {}
    for doc_id, text in docs:
        gains = [gain(bucket(f)) for f in _features(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = (len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    order = sorted((-rows[i][2], i) for i, t in docs if len(_words(t)) >= min_words)
    ranks = {i: place for place, (_, i) in enumerate(order[: percent * len(order) // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_resampling_equals_brute_force(spark):
    rng = random.Random(2)
    texts = ODD + [" ".join(f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(rng.choice([5, 19, 20, 60]))) for _ in range(3000)]
    docs = list(enumerate(texts))
    target = [None, *(" ".join(f"W{rng.randrange(40)}" for _ in range(30)) for _ in range(20))]
    # A column named as one of the results must not get in the way.
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, weight int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(table, wanted).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == _resampled(docs, target, 25, 20)
    assert len(found) == len(docs)


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert resampling.resample(none, one).collect() == []
    assert [r["rank"] for r in resampling.resample(one, none, percent=100).collect()] == [1]


def _compressed(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = np.floor(1024 * vectors).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((whole[:, :, None, :] - books[None]) ** 2).sum(-1)
        codes = distance.argmin(2)
        for part in range(0 if last else parts):
            for entry in set(codes[:, part].tolist()):
                held = whole[codes[:, part] == entry, part]
                books[part, entry] = held.sum(0) // len(held)
    return codes, distance.min(2).sum(1), books


@pytest.mark.parametrize(("n", "scale", "digits"), [(900, 1.0, 9), (900, 1.0, 1), (40, 1.0, 9), (300, 100_000.0, 0)])
def test_vector_codes_equal_brute_force(spark, n, scale, digits):
    # Few digits make many ties and equal entries; large components leave the range of exact floats.
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = np.round((centres[rng.integers(0, 12, n)] + rng.normal(scale=0.1, size=(n, 8))) / 4 * scale, digits).clip(-131_000, 131_000)
    labels = [None if i % 3 == 0 else i % 5 for i in range(n)]
    rows = [(i, v.tolist(), x) for i, (v, x) in enumerate(zip(vectors, labels, strict=True))]
    left_out = [(-1, None, 1), (-2, [], 1), (-3, [None] * 8, 1), (-4, [math.nan] * 8, 1), (-5, [math.inf] + [0.0] * 7, None)]
    table = spark.createDataFrame(rows + left_out, "vec_id long, embedding array<double>, label int").repartition(3)
    codes, books = vector_codes.compress_vectors(table, entries=64)
    found = {r["vec_id"]: r for r in vector_codes.with_label_errors(codes).collect()}
    want_codes, want_errors, want_books = _compressed(vectors, 4, 64, 4)
    assert books.tolist() == want_books.tolist()
    by_label = Counter()
    for label, error in zip(labels, want_errors.tolist(), strict=True):
        by_label[label] += error
    assert {i: (r["code"], r["error"], r["label_error"]) for i, r in found.items()} == {
        i: (bytes(c.tolist()).hex(), e, by_label[x]) for i, (c, e, x) in enumerate(zip(want_codes, want_errors.tolist(), labels, strict=True))
    }


def test_vector_codes_of_unusable_tables(spark):
    kind = "vec_id long, embedding array<double>, label int"
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1)], kind))
    assert vector_codes.with_label_errors(codes).collect() == []
    assert vector_codes.codebook_digest(books) == hashlib.sha256(b"").hexdigest()
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 4, 1), (2, [1.0] * 8, 1)], kind))


def _blocks(words, template):
    """Matching blocks that begin with a template word, found by looking at every block."""
    sought = _words(template.text)
    needed = max(1, math.ceil(template.percent * len(set(sought)) / 100))
    found = []
    for first, word in enumerate(words):
        block = words[first : first + len(sought)]
        shared = len(set(block) & set(sought))
        if word in sought and (block == sought if template.exact else shared >= needed):
            found.append((template.label, template.exact, first, len(sought), shared / len(set(sought))))
    return found


def test_license_notices_equal_brute_force(spark):
    rng = random.Random(4)
    templates = licenses.PHRASES + licenses.NOTICES
    common = [w for t in templates for w in _words(t.text)]
    texts = ODD + ["Under the MIT license. Under THE mit-license!", "cc by nc cc by nc", "license version 2 apache"]
    for _ in range(400):
        words = [rng.choice(common) if rng.random() < 0.6 else f"w{rng.randrange(50)}" for _ in range(rng.randrange(60))]
        for template in rng.sample(templates, 2):
            # Made-up damage: some words of the notice are changed or left out.
            notice = [w if rng.random() > 0.12 else rng.choice(common) for w in _words(template.text) if rng.random() > 0.05]
            place = rng.randrange(len(words) + 1)
            words[place:place] = notice
        texts.append(" ".join(words))
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string").repartition(3)
    notices = licenses.find_notices(table)
    found = {r["doc_id"]: (r["n_words"], sorted(tuple(x) for x in r["found"])) for r in notices.collect()}
    expected = {i: (len(_words(t)), sorted(b for x in templates for b in _blocks(_words(t), x))) for i, t in enumerate(texts)}
    assert found == expected
    assert sum(not b[1] and b[4] < 1 for _, blocks in expected.values() for b in blocks) > 50

    labels = {r["doc_id"]: tuple(r)[1:] for r in licenses.license_labels(notices).collect()}
    assert labels[0] == (0, 0, None, None, "", "", 0.0)
    assert labels[len(ODD)] == (8, 2, 0, 4, "mit", "mit", 1.0)
    assert labels[len(ODD) + 1][1:5] == (2, 0, 3, "cc-by-nc")
    assert labels[len(ODD) + 2][1:6] == (0, None, None, "", "")


def test_license_notices_of_an_empty_table(spark):
    assert licenses.license_labels(licenses.find_notices(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
