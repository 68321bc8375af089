"""Documents that hold benchmark passages, also with other numbers, names or units.

A text becomes a template: numbers, names (capitalised words inside a sentence, but not nouns that follow a German
determiner) and units after a number turn into typed placeholders, the rest into lower-case words. Windows of five template words
are hashed and joined with those of the benchmark; so are windows of the words as they stand, which find
exact copies where a passage has few plain words, and of a template in which capitalised words at the start
of a sentence are names too. Windows of one passage that meet at about the same
place are counted together; where they cover enough of the passage, the values that fill its
placeholders are compared: one value of the passage must stand for one value in the document
throughout, as it does in a copy and in a question asked again with other values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofdesk.llm.rows import free_name
from proofdesk.session import small_side, stored

WINDOW = 5
# Share of a passage's windows that a document must hold, and of its placeholders that must agree.
LEAST_COVER = 0.5
LEAST_AGREED = 0.9
# Windows of a passage count together if the starts they imply are within this many words.
SLACK = 16
# At least so many words of a window are plain words; placeholders alone match too much.
LEAST_PLAIN = 3

UNITS = ("kg", "g", "mg", "km", "m", "cm", "mm", "miles?", "feet", "inch(?:es)?", "pounds?", "ounces?", "litres?", "liters?",
         "ml", "hours?", "minutes?", "seconds?", "days?", "weeks?", "months?", "years?", "dollars?", "euros?", "cents?", "percent")
# How a passage is read: as a template, as one where each capitalised word is a name, or word for word.
TEMPLATE, CAPITALS, LITERAL = 0, 1, 2
# Private-use characters that open a placeholder's value in a marked text.
NUMBER, NAME, UNIT, OPENING = "", "", "", ""
MARKS = NUMBER + NAME + UNIT + OPENING


def _words(text: Column) -> Column:
    """Lower-case runs of letters, digits and marks; a point, colon or slash between digits belongs to its word."""
    kept = rf"\p{{L}}0-9{MARKS}"
    return F.array_remove(F.split(F.lower(text), rf"(?:[^{kept}.:/]|[.:/](?![0-9])|(?<![0-9])[.:/])++"), "")


# German writes every noun with a capital. One that follows a determiner, with or without an adjective between, is no name.
DETERMINER = (r"(?i:d(?:er|ie|as|e[nms])|(?:k?ein|[mds]ein|ihr|unser|euer|welch|dies|jed|jen|all|viel|wenig|manch|solch|einig|mehrer|beid)"
              r"(?:e[nmrs]?)?|im|zum|zur|vom|beim|ins)")
NO_NOUN = rf"(?=\p{{Ll}})(?<!(?<!\p{{L}}){DETERMINER} (?:\p{{Ll}}{{2,20}}e[nmrs]? )?\p{{Lu}})"
# Each pattern starts with what is rare in prose and looks back from there, which keeps scans fast.
A_NAME = rf"\p{{Lu}}(?<=[\p{{L}}0-9,;] \p{{Lu}}){NO_NOUN}\p{{Ll}}++(?!\p{{L}})"
AN_OPENING = rf"\p{{Lu}}(?<![\p{{L}}0-9{MARKS}]\p{{Lu}}){NO_NOUN}\p{{Ll}}++(?!\p{{L}})"
# Units may follow their number without a blank.
A_UNIT = rf"(?i:{'|'.join(UNITS)})(?![\p{{L}}0-9])"
A_NUMBER = r"[0-9](?<![\p{L}0-9][0-9])[0-9]*+(?:[.:/][0-9]++)*+(?:(?!\p{L})|(?=" + A_UNIT + "))"


def filled(text: Column) -> Column:
    """The words of a text, with a mark before each number, name, unit and other capitalised word."""
    text = F.regexp_replace(text, r",(?<=[0-9],)(?=[0-9])", "")
    text = F.regexp_replace(text, A_NUMBER, f"{NUMBER}$0")
    text = F.regexp_replace(text, rf"({NUMBER}[0-9]++(?:[.:/][0-9]++)*+) ?({A_UNIT})", f"$1 {UNIT}$2")
    text = F.regexp_replace(text, A_NAME, f"{NAME}$0")
    return _words(F.regexp_replace(text, AN_OPENING, f"{OPENING}$0"))


def template(words: Column, capitals: bool = False) -> Column:
    """``filled`` words with the bare mark in place of each number, name and unit. ``capitals``: whether other
    capitalised words are names too."""
    def bare(word: Column) -> Column:
        first = F.substring(word, 1, 1)
        return (F.when(word < NUMBER, word).when(first.isin(NUMBER, NAME, UNIT), first)
                 .when(first == OPENING, F.lit(NAME) if capitals else F.substring(word, 2, 1 << 30)).otherwise(word))
    return F.transform(words, bare)


def literal(words: Column) -> Column:
    """``filled`` words without the marks."""
    return F.transform(words, lambda w: F.when(w < NUMBER, w).when(F.substring(w, 1, 1).isin(*MARKS), F.substring(w, 2, 1 << 30)).otherwise(w))


def _windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``texts`` with a row for each word of its text in each reading: the reading's words, the word's position (at)
    and the hash of the window that starts there (window); shortN is the hash of N words as they stand for each N of
    ``lengths``. Hashes past the end are null. Words are picked by position, so no window is built as an array."""
    words = F.col("filled")
    readings = F.array(*(F.struct(F.lit(reading).alias("reading"), read.alias("words")) for reading, read in (
        (TEMPLATE, template(words)), (CAPITALS, template(words, True)), (LITERAL, literal(words)))))
    exploded = (texts.withColumn("filled", filled(F.col("text"))).select(*texts.columns, F.inline(readings))
                     .select("*", F.posexplode("words").alias("at", "_")))

    def window(length: int) -> Column:
        picked = [F.get("words", F.col("at") + i) for i in range(length)]
        return F.when(F.col("at") + length <= F.size("words"), F.xxhash64("reading", *picked))

    return exploded.select(*texts.columns, "reading", "words", "at", window(WINDOW).alias("window"),
                           *(F.when(F.col("reading") == LITERAL, window(n)).alias(f"short{n}") for n in lengths))


def passages(benchmark: DataFrame) -> DataFrame:
    """(item_id, reading, item_at, length, window, n_windows) for the windows of ``benchmark`` (item_id, text): as
    templates those with enough plain words, word for word all, or all words of a passage that is shorter than a
    window; of passages with equal words, the one with the least id stands for all."""
    once = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    shorter = list(range(1, WINDOW))
    marks = F.size(F.filter(F.slice("words", F.col("at") + 1, WINDOW), lambda w: w.isin(NUMBER, NAME, UNIT)))
    whole = F.coalesce(*(F.when((F.col("at") == 0) & (F.size("words") == n), F.col(f"short{n}")) for n in shorter))
    cut = stored(_windows(once, shorter).where((F.col("reading") == LITERAL) | (marks <= WINDOW - LEAST_PLAIN)).select(
        "item_id", "reading", F.col("at").alias("item_at"), F.least(F.size("words"), F.lit(WINDOW)).alias("length"),
        F.coalesce("window", whole).alias("window")).where("window is not null"), "benchmark-windows")
    return cut.join(cut.groupBy("item_id", "reading").agg(F.count("*").alias("n_windows")), ["item_id", "reading"])


def _with_agreement(covered: DataFrame) -> DataFrame:
    """``covered`` (hits of a passage in a text, with the words of both as asked and told) with agreed:
    of the passage's placeholder values, the share that stands for one value throughout."""
    marked = F.when(F.col("reading") == CAPITALS, MARKS).otherwise(NUMBER + NAME + UNIT)
    passage = ["key", "item_id", "reading", "n_windows", "start", "held"]
    aligned = covered.withColumn("hit", F.explode("hits")).select(
        *passage, F.filter(F.arrays_zip(
            F.slice("asked", F.col("hit.item_at") + 1, WINDOW).alias("asked"),
            F.slice("told", F.col("hit.at") + 1, WINDOW).alias("told")),
            lambda v: F.contains(marked, F.substring(v["asked"], 1, 1))).alias("values"))
    # A name is the same one at the start of a sentence and inside.
    alike = F.transform(F.flatten(F.collect_set("values")), lambda v: F.struct(
        F.translate(v["asked"], OPENING, NAME).alias("asked"), v["told"].alias("told")))
    pairs = aligned.groupBy(*passage).agg(F.array_distinct(alike).alias("pairs"))
    asked = F.size(F.array_distinct(F.transform("pairs", lambda v: v["asked"])))
    return pairs.withColumn("agreed", F.when(F.size("pairs") > 0, asked / F.size("pairs")).otherwise(1.0))


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, item_id, first_word, cover, agreed) for each document and each passage that it holds:
    where the passage starts, the share of its windows found, and the share of its placeholder values
    that stand for one value throughout (1 if it has none).

    Passages under five words are found word for word. Null and empty texts hold nothing; rows with a null
    key are left out. Repeated rows count once. Other columns are ignored.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), "text")
    known = stored(passages(benchmark), "benchmark-passages")
    lengths = sorted(r["length"] for r in known.where(F.col("length") < WINDOW).select("length").distinct().collect())
    cut = _windows(docs, lengths)
    if lengths:
        cut = cut.select("key", "at", F.explode(F.array("window", *(f"short{n}" for n in lengths))).alias("window"))
    hits = cut.select("key", "at", "window").join(small_side(known), "window").select(
        "key", "item_id", "reading", "n_windows", "item_at", "at", (F.col("at") - F.col("item_at")).alias("start"))
    # Overlapping stretches, so that windows up to SLACK words apart meet in at least one of them.
    near = hits.withColumn("stretch", F.explode(F.array(F.floor(F.col("start") / (2 * SLACK)) * 2,
                                                        F.floor((F.col("start") + SLACK) / (2 * SLACK)) * 2 + 1)))
    covered = stored(near.groupBy("key", "item_id", "reading", "n_windows", "stretch").agg(
        F.min("start").alias("start"), F.collect_set(F.struct("item_at", "at")).alias("hits")).withColumn(
        "held", F.size(F.array_distinct(F.transform("hits", lambda h: h["item_at"])))).where(
        F.col("held") >= LEAST_COVER * F.col("n_windows")), "covered-passages")
    asked = benchmark.select("item_id", filled(F.col("text")).alias("asked"))
    # Hits grow with the texts, so they meet them in a shuffle, which takes only texts with hits, copies once.
    keys = stored(covered.select("key").distinct(), "covered-keys")
    texts = docs.join(small_side(keys), "key", "left_semi").groupBy("key").agg(F.collect_set("text").alias("texts"))
    # Both texts' words are columns before the hits are exploded, so each is split once.
    told = texts.select("key", F.explode("texts").alias("text")).select("key", literal(filled(F.col("text"))).alias("told"))
    compared = _with_agreement(told.join(covered.hint("merge"), "key").join(small_side(asked), "item_id"))
    cover = F.col("held") / F.col("n_windows")
    best = F.max_by(F.struct("start", cover.alias("cover"), "agreed"), F.struct(cover, "agreed", -F.col("start")))
    return (compared.where(F.col("agreed") >= LEAST_AGREED)
                    .groupBy("key", "item_id").agg(best.alias("best"))
                    .select(F.col("key").alias(key), "item_id",
                            F.greatest("best.start", F.lit(0)).cast("long").alias("first_word"),
                            F.col("best.cover").alias("cover"), F.col("best.agreed").alias("agreed")))


def clean_rows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage; columns are unchanged. Null
    and empty texts hold none and stay; so does every row of a repeated clean text."""
    digest = F.unhex(F.sha2(F.col("text"), 256))
    found = leaks(docs.select(digest.alias("digest"), "text"), benchmark, "digest")
    name = free_name(docs, "leaked")
    leaked = stored(found.select(F.col("digest").alias(name)).distinct(), "leaked-texts")
    return docs.join(small_side(leaked), digest == F.col(name), "left_anti")
