"""Find benchmark questions in documents, also where their numbers or names were changed.

Texts are turned into templates: numbers, units after them and names become typed
placeholders. As a name that begins a sentence looks like any other word there,
templates are made with and without these words. Windows of template words, and
of the plain words in lower case, are hashed and
joined; a document that holds most windows of an item is a leak if, in one place
or over the whole text, one item value always stands for one document value, or
if most windows are word for word the same. Placeholders alone are no evidence:
an item is sought with other values only if enough of its words are not replaced.
DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
LEAST_PERCENT = 80
#: Benchmarks with up to this many windows are copied to every executor; beyond it both sides are shuffled.
BROADCAST_WINDOWS = 2_000_000
#: Up to this many ids are sent to all executors to pick out texts.
BROADCAST_IDS = 2_000_000
#: Different words that an item must keep in its template to be sought with other values.
LEAST_LITERALS = 4
#: Words by which the parts of one copy may be moved against the item.
DRIFT = 16
#: Letters of scripts that are written without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

NUMBER, UNIT, NAME = "\u0001n", "\u0001u", "\u0001p"
UNITS = ["%", "€", "£", "°C", "°F", "cm", "km", "mm", "kg", "mg", "ml", "miles", "meters", "metres", "feet", "inches", "pounds", "grams", "liters", "litres", "dollars", "euros", "cents", "seconds", "minutes", "hours", "days", "weeks", "months", "years"]


def template(text: Column) -> Column:
    """The text with placeholders; every word stays one word, in its own case.

    Numbers and units are sought by the character that they begin with or follow,
    so that most characters are passed over at once.
    """
    named = F.regexp_replace(text, r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+", NAME)
    counted = F.regexp_replace(named, r"[$€£\d](?:(?<=\d)|(?=\d))\d*(?:[.,:/]\d+)*", NUMBER)
    return F.regexp_replace(counted, f"{NUMBER} ?(?<=[ n])(?:{'|'.join(UNITS)})(?![\\p{{L}}])", f"{NUMBER} {UNIT}")


def _cut(text: str) -> Column:
    """The text with single spaces between words, and every letter of a script without spaces as a word of its own."""
    whole = F.col(text).cast("string")
    # Plain ASCII holds none of these letters and need not be searched.
    apart = F.when(F.octet_length(whole) == F.length(whole), whole).otherwise(F.regexp_replace(whole, UNSPACED, " $0 "))
    return F.trim(F.regexp_replace(apart, r"[ \t\n\x0B\f\r](?:[ \t\n\x0B\f\r]+|(?<! ))", " ")).alias(text)


def _words(text: Column) -> Column:
    return F.split(F.lower(text), " ")


def _windows(texts: DataFrame, key: str, size: int, short: bool, sought: bool = False) -> DataFrame:
    """Rows (key, place, name, level, window) for every run of ``size`` words.

    ``window`` is the hash of the plain words (level 0), of the template (1) or
    of the template in which every capitalised word is a name (2); equal ones
    come once. ``name`` is the hash of the template. With ``short``, templates
    count only in texts of exactly ``size`` words, as a few words with
    placeholders say too little; plain words count everywhere. With ``sought``,
    templates that keep too few words are left out, as are windows that keep none.
    """
    texts = texts.select(key, "text", template("text").alias("template"))
    words = texts.select(
        key,
        _words(F.col("template")).alias("words"),
        _words(F.regexp_replace("template", r"(?<!\p{L})\p{Lu}\p{Ll}+", NAME)).alias("loose"),
        _words(_spaced("text")).alias("given"),
    )
    # Every word is hashed once; windows are hashed from these numbers.
    each = lambda form: F.transform(form, lambda word: F.xxhash64(word)).alias(f"{form}_hashes")
    words = words.select(key, *(["words", "loose"] if sought else []), *map(each, ["words", "loose", "given"]))
    last = F.size("words_hashes") - (size - 1)
    kept = lambda words: F.filter(words, lambda w: ~w.contains(NAME[0]))
    telling = lambda form, place: (F.size(F.array_distinct(kept(F.col(form)))) >= min(LEAST_LITERALS, size - 1)) & (F.size(kept(F.slice(form, place, size))) > 0)

    # The words of a window become columns, by laying the list beside itself, each time moved by a word:
    # Spark hashes columns in compiled code, but calls a function of list elements step by step.
    places = F.sequence(F.lit(1), last)
    moved = {"plain": "given", "name": "words", "loose": "loose"}
    lists = [places.alias("place"), *(F.slice(f"{form}_hashes", i + 1, last).alias(f"{name}_{i}") for name, form in moved.items() for i in range(size))]
    if sought:
        lists += [F.transform(places, lambda at: telling("words", at)).alias("name_tells"), F.transform(places, lambda at: telling("loose", at)).alias("loose_tells")]
    alone = F.lit(not short) | (F.size("words_hashes") == size)
    found = words.select(key, alone.alias("alone"), F.inline(F.when(last >= 1, F.arrays_zip(*lists))))
    window = [F.xxhash64(*(f"{name}_{i}" for i in range(size))).alias(name) for name in moved]
    found = found.select(key, "alone", "place", *window, *(["name_tells", "loose_tells"] if sought else []))
    hashed = lambda level, name: F.struct(F.lit(level).alias("level"), F.col(name).alias("window"))
    forms = F.when(~F.col("alone"), F.array(hashed(0, "plain")))
    forms = forms.when((F.col("plain") == F.col("name")) & (F.col("name") == F.col("loose")), F.array(hashed(0, "plain")))
    forms = forms.when(F.col("plain") == F.col("name"), F.array(hashed(0, "plain"), hashed(2, "loose")))
    forms = forms.when(F.col("name") == F.col("loose"), F.array(hashed(0, "plain"), hashed(1, "name")))
    forms = forms.otherwise(F.array(hashed(0, "plain"), hashed(1, "name"), hashed(2, "loose")))
    if sought:
        forms = F.filter(forms, lambda f: F.when(f["level"] == 1, F.col("name_tells")).when(f["level"] == 2, F.col("loose_tells")).otherwise(True))
    return found.select(key, "place", "name", F.explode(forms).alias("form")).select(key, "place", "name", "form.*")


def _with_slots(hits: DataFrame, texts: DataFrame, key: str, place: str, slots: str, size: int) -> DataFrame:
    """Add the plain words of each hit's window, cut from those of the original texts that have any."""
    wanted = hits.select(key).distinct()
    if wanted.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        texts = texts.join(F.broadcast(wanted), key, "left_semi")
    given = texts.select(key, _cut("text")).select(key, _words(_spaced("text")).alias("given"))
    return hits.join(given, key).withColumn(slots, F.slice("given", F.col(place), size)).drop("given")


def _spaced(text: str) -> Column:
    """The original text cut into the same words as its template: units written onto a number stand apart."""
    return F.regexp_replace(text, f"(\\d)({'|'.join(UNITS)})(?![\\p{{L}}])", "$1 $2")


def leaked_items(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Benchmark items that documents hold.

    Returns one row per doc_id and item_id with n_windows (distinct template
    windows of the item), n_found (those in the document) and changed (whether
    words under placeholders differ). Items shorter than a window are
    sought word for word, and with other values only in documents that say nothing
    else. Scripts without spaces are compared letter by letter. Null and empty texts match nothing, null ids are left out.
    """
    items = benchmark.select(F.col("item_id").cast("long"), _cut("text")).where("item_id is not null and trim(text) <> ''")
    texts = docs.select(F.col("doc_id").cast("long"), _cut("text")).where("doc_id is not null and text is not null")
    words = F.size(_words(template("text")))
    lengths = sorted(row[0] for row in items.select(F.least(words, F.lit(window_words))).distinct().collect())
    found = None
    for size in lengths:
        own = items.where(words == size if size < window_words else words >= size)
        short = size < window_words
        sought = _windows(own, "item_id", size, short, sought=True)
        sought = sought.select("item_id", "window", F.col("name").alias("item_window"), F.col("level").alias("item_level"), F.col("place").alias("item_place"))
        totals = sought.groupBy("item_id").agg(F.countDistinct("item_window").alias("n_windows"))
        small = sought.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
        hits = _windows(texts, "doc_id", size, short).select("doc_id", "place", "level", "window")
        hits = hits.join(F.broadcast(sought) if small else sought, "window").drop("window").checkpoint()
        # Most hits are phrases that many texts share. Only a document with enough windows of an item can hold it.
        held = hits.select("doc_id", "item_id", "item_window").distinct().groupBy("doc_id", "item_id").agg(F.count("*").alias("n"))
        held = held.join(totals, "item_id").where(F.col("n") * 100 >= F.col("n_windows") * least_percent).select("doc_id", "item_id")
        hits = hits.join(held, ["doc_id", "item_id"], "left_semi").checkpoint()
        hits = _with_slots(hits, docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "place", "slots", size)
        hits = _with_slots(hits, benchmark.select(F.col("item_id").cast("long"), "text"), "item_id", "item_place", "item_slots", size).checkpoint()
        differs = F.coalesce(F.lower(F.array_join("slots", " ")) != F.lower(F.array_join("item_slots", " ")), F.lit(False))
        per_window = hits.withColumn("run", F.explode(_runs())).groupBy("doc_id", "item_id", "run", "item_window")
        per_window = per_window.agg(F.min(F.struct(differs.alias("differs"), "slots", "item_slots")).alias("pair"))
        counts = per_window.groupBy("doc_id", "item_id", "run").agg(
            F.count("*").alias("n_found"), F.count_if(~F.col("pair.differs")).alias("n_equal"), F.collect_list("pair").alias("pairs")
        )
        whole = counts.join(totals, "item_id").where(F.col("n_found") * 100 >= F.col("n_windows") * least_percent)
        whole = whole.withColumn("verbatim", F.col("n_equal") * 100 >= F.col("n_windows") * least_percent)
        found = whole if found is None else found.union(whole.select(found.columns))
    if found is None:
        return texts.select("doc_id", F.col("doc_id").alias("item_id"), F.lit(0).cast("long").alias("n_windows"), F.lit(0).cast("long").alias("n_found"), F.lit(False).alias("changed")).where("false")
    return _consistent(found)


def _runs() -> Column:
    """The runs of windows that a hit belongs to: one copy without and with moved words, and the whole document.

    Each counts once without the windows that match only if every capitalised word is a name.
    """
    moved = F.col("place") - F.col("item_place")
    near = [F.floor((moved + shift) / (2 * DRIFT)) for shift in (0, DRIFT)]
    run = lambda loose: F.array(
        *[F.struct(F.lit(loose).alias("loose"), F.lit(i).alias("kind"), x.cast("long").alias("at")) for i, x in enumerate([moved, *near, F.lit(0)])]
    )
    return F.when(F.greatest("level", "item_level") < 2, F.concat(run(False), run(True))).otherwise(run(True))


def _consistent(found: DataFrame) -> DataFrame:
    """Keep the items with a verbatim run, or one in which equal item values stand for equal document values."""
    values = F.flatten(
        F.transform(
            F.filter("pairs", lambda p: p["slots"].isNotNull() & p["item_slots"].isNotNull()),
            lambda p: F.arrays_zip(p["item_slots"].alias("sought"), p["slots"].alias("written")),
        )
    )
    named = F.array_distinct(F.transform(values, lambda v: F.struct(F.lower(v["sought"]).alias("sought"), F.lower(v["written"]).alias("written"))))
    matched = found.withColumn("values", named)
    consistent = F.size("values") <= F.size(F.array_distinct(F.transform("values", lambda v: v["sought"])))
    changed = ~F.col("verbatim") & F.exists("values", lambda v: v["sought"] != v["written"])
    judged = matched.select("doc_id", "item_id", "n_windows", "n_found", F.when(F.col("verbatim") | consistent, changed).alias("changed"))
    judged = judged.groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.max("n_found").alias("n_found"), F.min("changed").alias("changed"))
    return judged.where("changed is not null")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows and columns stay as they are."""
    leaks = leaked_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
