"""Every corpus operator against brute force, an exact round trip or held-out accuracy, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import chat, contamination, language, near_duplicates, neighbours, pieces, prefix_tokens, site_quality, surrogates
from shoplens.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizers")

#: Made-up texts that are awkward to cut, encode or escape.
ODD = [None, "", " ", "\n\t", "a", "a b", "▁ x▁", "\x00\x85 　", "é́ ﬁ ①", "日本語 😀", "a" * 3000, "  two  spaces ", "<|endoftext|>it's</s>", "x  \n y's 12"]


def _docs(spark, texts, langs=None, sources=None):
    langs, sources = langs or [None] * len(texts), sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, x, s, None) for i, (t, x, s) in enumerate(zip(texts, langs, sources, strict=True))], DOCS)


def _edited(rng, words, share):
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in words)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 40, 300]))]
        texts += [_edited(rng, base, rng.choice([0, 0.01, 0.05, 0.12])) for _ in range(rng.randrange(1, 14))]
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()})
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = near_duplicates.near_duplicate_components(_docs(spark, texts), shingle_words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))
    }


def test_near_duplicates_of_a_text_with_thousands_of_edited_copies(spark):
    # Every copy is linked to the original (0.83) and hardly any to another copy (0.71).
    rng = random.Random(6)
    base = [f"w{i}" for i in range(201)]
    texts = [" ".join(base)]
    for i in range(20_000):
        copy = list(base)
        for place in rng.sample(range(1, 200, 2), 9):
            copy[place] = f"new{i}x{place}"
        texts.append(" ".join(copy))
    found = near_duplicates.near_duplicate_components(_docs(spark, texts), shingle_words=2)
    assert found.where("component_id <> 0").count() == 0


def test_near_duplicates_of_nothing(spark):
    empty = _docs(spark, ["x"]).where("false")
    assert near_duplicates.near_duplicate_components(empty).count() == 0
    assert near_duplicates.keep_one_of_each(_docs(spark, [None, None, "b", "b"])).count() == 3


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 99}


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"en": ["the", "house", "with", "night"], "fr": ["le", "château", "très", "où"], "de": ["der", "straße", "über", "nicht"]}
    make = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(12)) + " 123!"
    langs = [rng.choice(list(words)) for _ in range(90)]
    docs = _docs(spark, [make(x) for x in langs], langs)
    model = language.learn_languages(docs.where("doc_id < 60"))
    assert all(r["lang_pred"] == langs[r["doc_id"]] and 0 <= r["score"] <= 1 for r in language.predict_language(docs.where("doc_id >= 60"), model).collect())
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(_docs(spark, [None, "", "12 !", "où"]), model).collect()}
    assert odd == {0: "und", 1: "und", 2: "und", 3: "fr"}
    assert language.keep_known_languages(_docs(spark, [None, "12", "le château"]), model).count() == 1
    unlearned = language.learn_languages(docs.where("false"))
    assert {r["lang_pred"] for r in language.predict_language(docs, unlearned).collect()} == {"und"}


def test_chat_turns_come_back_as_they_were(spark):
    said = [t for t in ODD if t != "\x00\x85 　"] + ["\\### Assistant: </turn> ok", "<turn user>\n\\"]
    rows = [(i % 3 if i < 12 else None, i // 3, "assistant" if i % 2 else "us>er\\", t) for i, t in enumerate(said)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(turns).collect()
    for conv in {r[0] for r in rows}:
        parts = [r for r in found if r["conv_id"] == conv]
        given = sorted(((t, role, text or "") for c, t, role, text in rows if c == conv))
        assert [x for p in parts for x in chat.read_turns(p["formatted"])] == [(role, text) for _, role, text in given]
        spoken = [chat.unescaped(p["formatted"][s["begin"] : s["end"]]) for p in parts for s in p["loss"]]
        assert spoken == [text for _, role, text in given if role == "assistant"]
    assert chat.conversation_digests(chat.format_conversations(turns.where("false"))).count() == 0


@needs_tokenizers
def test_prefix_counts_equal_the_library(spark):
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    found = prefix_tokens.count_tokens(_docs(spark, ODD), prefix_tokens.read_tokenizer(), limit=3).collect()
    for row in found:
        text = ODD[row["doc_id"]] or ""
        assert (row["n_tokens"], row["n_bytes"], row["over_limit"]) == (count(text), len(text.encode()), count(text) > 3)
        if len(text) < 100:
            assert row["fit_chars"] == max(n for n in range(len(text) + 1) if count(text[:n]) <= 3)


@needs_tokenizers
def test_pieces_equal_the_library(spark):
    rng = random.Random(2)
    letters = [*"abehtnoi .,\n", "▁", "é", "日", "😀", "  ", "the", "=="]
    texts = ODD + ["".join(rng.choice(letters) for _ in range(40)) for _ in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    model = pieces.read_model()
    encoded = pieces.encode_pieces(_docs(spark, texts), model)
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert ids == {i: [*library.encode(t or ""), library.eos_id()] for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in pieces.decode_pieces(encoded, model).collect()} == {i: library.decode(x) for i, x in ids.items()}


@needs_tokenizers
def test_long_unspaced_texts_equal_the_library():
    rng = random.Random(3)
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    coder = pieces.PieceModel(pieces.read_model())
    texts = ["".join(rng.choices("etaoinshrdlu", k=1_000_000)), "the" * 30_000, "abcdefg" * 5_000, "日本語のテキスト" * 5_000]
    for letters in ("ab", "ACGT", "-=_ab", "▁ab", "in ", "0123456789"):
        texts += ["".join(rng.choices(letters, k=rng.randrange(900, 4000))), "".join(rng.choices(letters, k=13)) * 200]
    ids, begins = coder.encode(texts)
    for text, begin, end in zip(texts, begins, begins[1:]):
        assert ids[begin:end].tolist() == [*library.encode(text), library.eos_id()]


@needs_tokenizers
def test_piece_digests_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    model = pieces.read_model()
    found = pieces.piece_digests(pieces.encode_pieces(_docs(spark, ODD), model), model)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = [[*library.encode(t or ""), library.eos_id()] for t in ODD]
    expected = [(i, len(x), digest(" ".join(map(str, x))), digest(library.decode(x))) for i, x in enumerate(ids)]
    assert sorted(map(tuple, found.collect())) == expected
    assert pieces.piece_digests(pieces.encode_pieces(_docs(spark, ODD).where("false"), model), model).count() == 0


#: Made-up personal data, each an entity of its own.
PERSONAL = [
    "+33 1 23 45 67 89", "01 23 45 67 89", "+49 30 12345678", "+14155550123", "(415)555-0123", "612 34 56 78", "+44 20 7946 0958", "Kevin Brown", "Anna van Dyke", "Dr Xaver Müller",
    "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "2001:db8::8a2e:370:7334", "10.0.0.1", "123-45-6789", "4111-1111-1111-1111", "3782 822463 10005",
]
#: Numbers and words that look like personal data and are none.
HARMLESS = ["978-3-16-148410-0", "9783161484100", "1700000000000", "4111 1111 1111 1112", "version 1.2.3.4", "v1.2.3.4", "Mr President", "12:30:45", "std::sort a::b", "2024-01-15 10:20", "17 000 000", "DE88 3704 0044 0532 0130 00"]


def test_surrogates_know_personal_data_from_other_numbers():
    made = surrogates.Surrogates("key")
    for text in PERSONAL:
        found, count = made.replace(f"see {text}, and go")
        assert count == 1 and text not in found and len(found.split(", ")) == 2, text
        # A surrogate is itself valid personal data of its kind.
        assert made.replace(found)[1] == 1, found
    for text in HARMLESS:
        assert made.replace(f"see {text}, and go") == (f"see {text}, and go", 0)
    assert made.replace("+33 1 23 45 67 89")[0][4:] == made.replace("01 23 45 67 89")[0][1:].rjust(13)
    assert len({made.ssn(f"{area:03}-01-0001") for area in (1, 665, 667, 899)}) == 4


def test_surrogates_keep_columns_and_use_a_private_key(spark):
    docs = _docs(spark, ["Kevin Brown " * 20_000, None, ""]).withColumn("n_entities", F.lit("own"))
    found = surrogates.replace_personal_data(docs, "key", count_as=None)
    assert found.columns == docs.columns and {r["n_entities"] for r in found.collect()} == {"own"}
    assert surrogates.replace_personal_data(docs.where("false"), "key").count() == 0
    assert surrogates.session_key(spark) != surrogates.session_key(spark)
    known = surrogates.replace_personal_data(_docs(spark, ["Xenia Brown"]), "key", given_names=[["Xenia", "Yara"]]).first()
    assert known["text"].startswith("Yara ") and known["n_entities"] == 1


def test_surrogates_keep_form_distinctness_and_reference(spark):
    # Made-up identities.
    texts = [
        "Dr. Anna Smith wrote to mr.x@mail.example.com, Smith said.", "Anna Smith, 10.0.0.1, card 4111 1111 1111 1111", "call +1 (663) 555-6869", "password=b7db7aa4a5fcc78305", None, "", "clean text, 12 cats",
    ]
    found = {r["doc_id"]: r for r in surrogates.replace_personal_data(_docs(spark, texts), "key").collect()}
    assert [found[i]["n_entities"] for i in range(7)] == [3, 3, 1, 1, 0, 0, 0]
    assert [found[i]["text"] for i in (4, 5, 6)] == texts[4:]
    name = found[1]["text"].split(",")[0]
    assert name in found[0]["text"] and name.split()[1] + " said" in found[0]["text"] and "Smith" not in found[0]["text"]
    assert name.split()[0] in surrogates.GIVEN_NAMES[0]
    card = [int(c) for c in found[1]["text"].split("card")[1] if c.isdigit()]
    assert sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(card[-2::-1])) % 10 == -card[-1] % 10
    made = surrogates.Surrogates("key")
    for size in (2, 7, 100):
        assert sorted(made.other(i, size, "t") for i in range(size)) == list(range(size))
        assert all(made.other(i, size, "t") != i for i in range(size))


def test_quality_uses_form_and_site(spark):
    rng = random.Random(4)
    good = [rng.random() < (0.95 if i % 4 else 0.1) for i in range(400)]
    texts = [" ".join(f"{rng.choice('abcdefgh')}x{rng.choice('rstu')}" + ("" if g else "$$%") for _ in range(20)) for g in good]
    docs = _docs(spark, [*texts, None, ""], ["en"] * 402, [f"host{i % 4}" for i in range(402)])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good[:200])], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in site_quality.judge_quality(docs, labels, docs["source"], docs["lang"]).collect()}
    assert len(found) == 402 and np.mean([found[i]["kept"] == good[i] for i in range(200, 400)]) > 0.95
    assert found[0]["site_quality"] < found[1]["site_quality"]
    assert site_quality.judge_quality(docs, labels.where("false"), docs["source"], docs["lang"]).count() == 402


def test_leaks_are_found_with_other_numbers_and_names(spark):
    item = "Then Bob has 5 apples and gives 5 apples to Anna who has 12 km to walk home today."
    docs = [item, f"before it {item.upper()}", item.replace("5", "7").replace("12 km", "13km").replace("Anna", "Eve"), item.replace("gives 5", "gives 6"), "Bob has apples", None, ""]
    bench = spark.createDataFrame([(1, item), (2, "two words"), (3, None), (4, " ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in contamination.leaked_items(_docs(spark, docs), bench).collect()}
    assert found.keys() >= {(0, 1), (1, 1), (2, 1)} and found[2, 1] and not found[0, 1] and not found[1, 1]
    assert not {3, 4, 5, 6} & {doc for doc, _ in found}
    assert contamination.leaked_items(_docs(spark, docs), bench.where("false")).count() == 0


def test_windows_are_hashed_as_columns(spark):
    texts = _docs(spark, ["the old red mill by the river", "too short"]).select("doc_id", "text")
    windows = contamination._windows(texts, "doc_id", 5, short=False)
    words = "the old red mill by the river".split()
    hashed = spark.createDataFrame([(i + 1, *words[i : i + 5]) for i in range(3)], "place int, a string, b string, c string, d string, e string")
    expected = hashed.select("place", F.xxhash64(*(F.xxhash64(c) for c in "abcde")).alias("window"))
    assert sorted(windows.select("place", "window").collect()) == sorted(expected.collect())
    # Functions of list elements are not compiled: only the words themselves may be hashed by one, once in each of three forms.
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lambdafunction(") == 3


def test_placeholders_alone_are_no_leak(spark):
    items = ["What Is The Capital Of France", "Which Planet Is Known As The Red Planet", "2 4 6 8 10 12 14", "Who Is the President of France"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = [
        "She wrote for The New York Times Sunday Book Review last year.", "3 7 9 12 15 18 21", "She Read the Times of London",
        f"A quiz: {items[0]} or Spain?", "count 2 4 6 8 10 12 14 on", items[1].lower(),
    ]
    found = {(r["doc_id"], r["item_id"]) for r in contamination.leaked_items(_docs(spark, docs), bench).collect()}
    assert found == {(3, 0), (4, 2), (5, 1)}


def test_leaks_are_found_beside_variants_of_the_same_question(spark):
    item = "On Monday she bought 5 apples at the market and then she gave 5 apples away to a friend."
    variant = "Earlier she bought 7 apples at the market and then she gave 9 apples away"
    docs = [f"{variant}. {item}", f"{variant}. {item.replace('5', '8')} {variant}", variant]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r["doc_id"]: r["changed"] for r in contamination.leaked_items(_docs(spark, docs), bench).collect()}
    assert found == {0: False, 1: True}


def test_leaks_are_found_with_other_names_at_the_start_of_sentences(spark):
    item = "Tom has 5 apples. Tom gives 2 apples to his sister. Tom eats one. How many are left?"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = [item.replace("Tom", "Eve"), item.lower(), item.replace("Tom gives", "Eve gives").replace("Tom eats", "Ann eats")]
    found = {r["doc_id"]: r["changed"] for r in contamination.leaked_items(_docs(spark, docs), bench).collect()}
    assert found == {0: True, 1: False}


def test_short_and_unspaced_questions_are_found_inside_documents(spark):
    bench = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "小明有五个苹果他吃了两个还剩几个"), (3, "Add 5 apples")], "item_id long, text string")
    docs = ["A quiz: who wrote Hamlet? Nobody knew.", "问题:小明有五个苹果他吃了两个还剩几个?请回答", "Add 7 apples to the bowl", "Add 7 apples", "他吃了苹果"]
    found = {(r["doc_id"], r["item_id"]) for r in contamination.leaked_items(_docs(spark, docs), bench).collect()}
    assert found == {(0, 1), (1, 2), (3, 3)}


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[1:40] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2100, [0.0] * 12), (2200, [float("nan")] * 12), (2300, [None] * 12)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 100 = 0").collect()
    wide, hits = vectors.astype(float), 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((wide - wide[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort([np.arange(1500), distance])[:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[0] for r in own] == list(range(1, 11)) and all(math.isclose(distance[v], s) for _, v, s in own)
        hits += len(set(best) & {v for _, v, _ in own})
    assert hits >= 0.9 * 150 and len(found) == 150
