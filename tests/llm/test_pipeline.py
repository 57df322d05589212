"""The corpus pipeline: every stage by itself on odd rows, and all of them in a row."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import pieces

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of tokenizers")

QUESTION = "Which of the seven old bridges over the river carries the railway line to the northern harbour today?"
#: Made-up words of two languages.
WORDS = {"en": "the that with river house which bridge thing when there water other".split(), "de": "der und nicht zwischen straße über schön können auch nach sich für".split()}


def _text(rng, lang, words=60):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "e"]) for _ in range(words))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Documents 0 to 39 are plain; the others each have something that a stage must see."""
    rng = random.Random(8)
    texts = [_text(rng, "de" if i % 2 else "en") for i in range(40)]
    texts += [
        texts[0],
        texts[1] + " auch",
        f"{_text(rng, 'en')} {QUESTION} {_text(rng, 'en')}",
        # Made-up personal data.
        f"{_text(rng, 'en')} Kevin Brown, +14155550123 {_text(rng, 'en')}",
        None,
        "",
        "12345 67890",
        _text(rng, "en", 60_000),
    ]
    rows = [(i, t, None if t is None else "de" if i in (41, *range(1, 40, 2)) else "en", "s", len(t or ""), "own") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_entities string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


#: Documents that each stage drops when it is given all of them.
DROPPED = {"language": {44, 45, 46}, "near duplicates": {40, 41}, "benchmark": {42}, "personal data": set(), "tokens": set()}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage(spark, corpus_dir, name, stage):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    kept = stage(spark, docs, corpus_dir)
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert rows.keys() == set(range(48)) - DROPPED[name]
    if name == "tokens":
        assert len(rows[44]["ids"]) == len(rows[45]["ids"]) == 1
    else:
        assert kept.columns == docs.columns
        changed = {r["doc_id"] for r in docs.collect() if r["doc_id"] in rows and r != rows[r["doc_id"]]}
        assert changed == ({43} if name == "personal data" else set())
    assert stage(spark, docs.where("false"), corpus_dir).count() == 0


def test_all_stages(spark, corpus_dir):
    found = corpus_pipeline.run(spark, corpus_dir)
    texts = {r["doc_id"]: r["text"] for r in pieces.decode_pieces(found, pieces.read_model()).collect()}
    assert texts.keys() == set(range(48)) - set().union(*DROPPED.values())
    given = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").where(F.col("doc_id").isin(list(texts))).collect()}
    assert {i for i in texts if texts[i] != given[i]} == {43}
    assert "Brown" not in texts[43] and "4155550123" not in texts[43]
