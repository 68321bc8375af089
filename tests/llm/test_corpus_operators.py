"""Corpus operators on small tables made up for the tests, against brute force, and on odd rows."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from proofdesk.llm import (decontamination, language, licenses, mixing, neighbours, pages, secrets, sharding, simhash,
                           toxicity)

DOCS = "doc_id long, text string, lang string, source string, ID string"


def words(draw, number, kind="abcdefgh"):
    return " ".join("".join(draw.choices(kind, k=draw.randint(2, 7))) for _ in range(number))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty and very long texts, repeated rows, copies, another column."""
    draw = random.Random(5)
    long_text, copy = words(draw, 30_000), words(draw, 80)
    rows = [(1, None, "en", "a", "x"), (2, "", None, None, None), (3, long_text, "en", "a", "y"), (4, copy, "en", "b", "y"),
            (4, copy, "en", "b", "y"), (5, copy, None, "b", None), (None, copy, "en", None, "z"), (None, None, None, None, None)]
    rows += [(10 + i, words(draw, draw.randint(1, 200)), draw.choice(["en", "de"]), draw.choice("abc"), "x") for i in range(60)]
    return spark.createDataFrame(rows, DOCS)


def test_position_groups_hold_any_equal_positions():
    for least in (2, 4, 6):
        groups = [set(g) for g in simhash.position_groups(least)]
        assert all(any(g <= set(equal) for g in groups) for equal in combinations(range(8), least))


@pytest.mark.parametrize("long_list", [3, 10_000])
def test_fingerprint_links_equal_brute_force(spark, long_list):
    draw = random.Random(1)
    center = draw.getrandbits(64)
    near = {center ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6))) for _ in range(60)}
    prints = sorted(near | {draw.getrandbits(64) for _ in range(30)})
    label = {p: p for p in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (a ^ b).bit_count() <= 4:
                label[a] = label[b] = min(label[a], label[b])
    groups = {}
    for p, root in label.items():
        groups.setdefault(root, set()).add(simhash._signed(p))
    df = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fp long")
    found = {}
    for node, component in simhash.components_of_edges(simhash.links(df, 4, long_list)).collect():
        found.setdefault(component, set()).add(node)
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_one_of_each_group_stays(odd_docs):
    kept = simhash.keep_one_per_group(odd_docs, 4, 4)
    assert kept.columns == odd_docs.columns
    copies = kept.where(F.length("text") > 100).groupBy("text").count()
    assert copies.where("count > 1").isEmpty()
    assert kept.where("doc_id = 4").count() == 1 and kept.where("doc_id in (1, 2)").count() == 1


def test_mix_comes_near_targets_and_repeats(odd_docs):
    mixed = mixing.mix(odd_docs).toPandas()
    assert len(mixed) == odd_docs.count() and (mixed.taken <= 3 * mixed["size"]).all()
    assert abs(mixed.taken.sum() - mixed["size"].sum()) <= mixed["size"].max() * 4
    again = mixing.mix(odd_docs).toPandas()
    assert sorted(map(str, again.values.tolist())) == sorted(map(str, mixed.values.tolist()))
    assert mixing.mixed_rows(odd_docs).columns == odd_docs.columns


def test_targets_share_what_limits_cut(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, size long")
    found = {r["source"]: round(r["target"], 6) for r in mixing.targets(sizes).collect()}
    assert found == {"a": 30.0, "b": round(970 * 2 / 3, 6), "c": round(970 / 3, 6), None: 0.0}


def test_shards_are_even_and_slots_have_no_gaps(odd_docs):
    found = sharding.shard(odd_docs.where("doc_id <> 3"), 6).toPandas()
    by_shard = found.groupby("shard")
    assert all(sorted(g) == list(range(len(g))) for _, g in by_shard.slot)
    assert by_shard["size"].sum().max() - by_shard["size"].sum().min() <= found["size"].max()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect() if r["doc_id"]}
    assert all(zlib.crc32(texts[int(i)].encode()) == c for i, c in zip(found.doc_id, found.text_crc32))
    assert sharding.sharded_rows(odd_docs, 6).count() == odd_docs.count()


def test_asked_again_with_other_values(spark):
    # made-up question, the same with other values, one with values that don't fit together, and odd rows
    asked = spark.createDataFrame([(7, "Tom has 3 apples, and Ann gave Tom 12 kg of pears in the yard; how many does Tom hold?"), (8, None), (9, "Too short")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "So, Bob has 7 apples, and Eve gave Bob 5 kg of pears in the yard; how many does Bob hold?"),
        (2, "So, Bob has 7 apples, and Eve gave Dan 5 kg of pears in the yard; how many does Zed hold?"),
        (3, "Tom has a yard. Too short. Pears and apples are many."), (4, None), (5, ""), (None, "x")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.leaks(docs, asked).orderBy("doc_id").collect()] == [(1, 7), (3, 9)]
    assert {r.doc_id for r in decontamination.clean_rows(docs, asked).collect()} == {2, 4, 5, None}


def leaked(spark, asked, *texts):
    """Which of ``texts`` hold the passage ``asked``."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    passage = spark.createDataFrame([(1, asked)], "item_id long, text string")
    return sorted(r.doc_id for r in decontamination.leaks(docs, passage).collect())


def test_copy_after_glued_numbers(spark):
    # made-up question after numbers that letters follow
    asked = "When Tom met Ann near the old mill, what did Tom give to Ann and why?"
    assert leaked(spark, asked, *(f"It was {n} then. {asked}" for n in ("1.5kg", "10:30am", "10:00:00Z", "2.5x 3,5y"))) == [0, 1, 2, 3]


def test_exact_copies_with_few_plain_words(spark):
    # made-up sums and a short question
    asked = "What is 15 + 27 - 8 * 3?"
    assert leaked(spark, asked, f"Sums: {asked} Think.", "Sums: What is 14 + 26 - 7 * 2? Think.", asked) == [0, 2]
    assert leaked(spark, "Who is Ann?", "Now, who is Ann? Nobody knows.", "Who is Bob?", "who is") == [0]


def test_names_that_open_sentences(spark):
    # made-up question, asked again with another name, and with names that don't fit together
    asked = "Tom has 5 apples. Tom buys 3 more. Tom eats 2. How many does Tom have?"
    assert leaked(spark, asked, "Now. Bob has 7 apples. Bob buys 4 more. Bob eats 1. How many does Bob have?", asked.lower(),
                  "Now. Bob has 7 apples. Eve buys 4 more. Dan eats 1. How many does Zed have?") == [0, 1]


def test_units_glued_to_numbers(spark):
    # made-up question, asked again with other quantities
    asked = "Mix 12kg of sand with 30ml of oil, then carry it 5km to the mill."
    assert leaked(spark, asked, "So: mix 9 kg of sand with 45ml of oil, then carry it 1.5KM to the mill.") == [0]


def test_german_nouns_are_no_names(spark):
    # made-up questions: another one of the same build, the same with another name, an exact copy
    asked = "Welche Stadt ist die Hauptstadt von Frankreich und wie viele Menschen wohnen dort?"
    assert leaked(spark, asked, "Welche Farbe ist die Lieblingsfarbe von Paul und wie viele Hunde wohnen dort?",
                  asked.replace("Frankreich", "Spanien"), f"Zum Nachdenken. {asked} Mehr im Buch.") == [1, 2]


def test_licence_expressions():
    assert licenses.evaluate("MIT OR GPL-2.0-only AND BSD-3-Clause") == [frozenset({"mit"}), frozenset({"gpl", "bsd"})]
    assert licenses.evaluate("(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0") == [
        frozenset({"mit", "gpl"}), frozenset({"apache", "gpl"})]
    assert licenses.evaluate("MIT OR") is None and licenses.evaluate("(MIT") is None


def test_open_choice_among_many():
    groups = [f"(MIT OR Closed{i}) AND (Apache-2.0 OR Shut{i})" for i in range(9)]
    finder = licenses.automaton(licenses.PHRASES)
    for expression, is_open in ((" AND ".join(groups), True), (" AND ".join([*groups, "GPL-2.0"]), False)):
        assert licenses.scan_text(f"SPDX-License-Identifier: {expression}", licenses.PHRASES, finder)["open"] is is_open


def test_licence_places(odd_docs, spark):
    texts = spark.createDataFrame([("The MIT-License mit license. SPDX-License-Identifier: Apache-2.0",), (None,), ("",)], "text string")
    rows = [r.found for r in texts.select(licenses.scan(texts).alias("found")).collect()]
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels, rows[0].labels) == (2, 1, 3, "mit", "apache,mit")
    assert [(r.n_words, r.labels, r.score) for r in rows[1:]] == [(0, "", 0.0)] * 2


def test_language_by_dictionary(spark):
    draw = random.Random(2)
    made = {"aa": ["tion", "the", "ing", "ver"], "bb": ["sch", "ung", "keit", "ein"]}
    def text(lang, n):
        return " ".join("".join(draw.choices(made[lang], k=3)) for _ in range(n))
    known = language.dictionaries(spark.createDataFrame([(text(k, 60), k) for k in made for _ in range(40)], "text string, lang string"))
    asked = [(text(k, 30), k) for k in made for _ in range(20)] + [(None, "und"), ("12 3!", "und")]
    df = spark.createDataFrame(asked, "text string, lang string").select("lang", language.language(F.col("text"), known).alias("f"))
    assert all(r.lang == r.f.lang and r.f.accepted == (r.lang != "und") for r in df.collect())


def test_language_of_many_copies_keeps_its_passages(spark):
    # made-up texts: one is copied 60,000 times in a language with 30 others
    others = [f"text{i}" for i in range(30)]
    rows = spark.range(60_000).selectExpr("'copied' text", "'aa' lang").union(spark.createDataFrame([(t + "x" * i, "aa") for i, t in enumerate(others)], "text string, lang string"))
    assert len(language.dictionaries(rows)["aa"].split()) == 60


def test_marginals_equal_all_labellings():
    draw = np.random.default_rng(0)
    emission, follows = draw.standard_normal((1, 5)), draw.standard_normal((2, 2))
    total, toxic = 0.0, np.zeros(5)
    for code in range(32):
        labels = [code >> t & 1 for t in range(5)]
        weight = np.exp(sum(emission[0][t] * y for t, y in enumerate(labels)) + sum(follows[a, b] for a, b in zip(labels, labels[1:])))
        total, toxic = total + weight, toxic + weight * np.array(labels)
    assert np.allclose(toxicity.toxic_only(emission, follows)[0], toxic / total)
    assert np.allclose(toxicity.marginals(emission, follows)[0][0], toxic / total)


def test_toxic_documents_are_found():
    draw = random.Random(3)
    def text(bad):  # "grumblefink" is a made-up insult
        return words(draw, 60) + (" you grumblefink " if bad else " ") + words(draw, 20)
    labels = [i % 3 == 0 for i in range(240)]
    model = toxicity.fit([text(b) for b in labels[:180]], labels[:180])
    found = toxicity.score_texts([text(b) for b in labels[180:]] + [None, ""], model)
    assert [r["score"] >= toxicity.THRESHOLD for r in found] == labels[180:] + [False, False]


def test_article_is_told_from_the_rest():
    draw = random.Random(4)
    def page():  # made-up pages
        return ("<html><body><nav><ul><li><a href='/'>{}</a></li></ul></nav><article><h1>{}</h1><p>{}<p>{} &amp; more</article>"
                "<footer>{}</footer><script>var a = '<p>';</script></body></html>").format(*(words(draw, n) for n in (2, 5, 40, 30, 6)))
    labeller = pages.fit([page() for _ in range(60)])
    assert pages.extract([None, "", "<script>x</script>"], labeller) == ["", "", ""]
    for html in [page() for _ in range(20)]:
        article = [b.text for b in pages.blocks_of(html) if "<article>" in b.path]
        assert len(article) == 3 and pages.extract([html], labeller) == ["\n".join(article)]


def test_secrets_are_told_from_numbers(spark):
    draw = random.Random(6)
    rows = []  # made-up keys and order numbers
    for i in range(60):
        key, order = "".join(draw.choices("0123456789abcdef", k=40)), "".join(draw.choices("0123456789", k=18))
        rows.append((i, f'{words(draw, 9)} token = "{key}" {words(draw, 5)} order {order} {words(draw, 4)}', "src"))
    docs = spark.createDataFrame(rows + [(99, None, None), (98, "", "src")], "doc_id long, text string, source string")
    found = secrets.secrets(docs).collect()
    assert sorted(r.doc_id for r in found) == list(range(60)) and all(len(r.value) == 40 for r in found)


def test_assigned_values_of_any_kind_are_secrets(spark):
    draw = random.Random(8)
    made_up = ['password = "Summer2024!"', "pwd=correct-horse-battery", "'passwd': 'two words'"]  # made-up passwords
    rows = [(i, f"{words(draw, 9)} {made_up[i % 3]} {words(draw, 5)} order {draw.randrange(10**17, 10**18)} x", "src") for i in range(60)]
    found = secrets.secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    values = ["Summer2024!", "correct-horse-battery", "two words"]
    assert sorted((r.doc_id, r.value) for r in found) == [(i, values[i % 3]) for i in range(60)]


def test_fillers_are_dropped_and_keys_that_stand_alone_found(spark):
    draw = random.Random(9)
    def key():
        return "".join(draw.choices("0123456789abcdef", k=40))
    # made-up keys, a filler assigned to telling and to other names, and keys without a name
    rows = [(i, f'{words(draw, 9)} token = "{key()}" {words(draw, 5)} colour = None order {draw.randrange(10**17, 10**18)}') for i in range(60)]
    rows += [(100 + i, f"{words(draw, 9)} password = None {words(draw, 5)}") for i in range(5)]
    rows += [(200 + i, f"{words(draw, 9)} {key()} {words(draw, 5)}") for i in range(5)]
    found = secrets.secrets(spark.createDataFrame([(*r, "src") for r in rows], "doc_id long, text string, source string")).collect()
    assert sorted(r.doc_id for r in found) == [*range(60), *range(200, 205)]


def test_dictionary_counts_all_texts_but_no_copies(spark):
    draw = random.Random(10)
    texts = [f"{words(draw, 3)} common {i}" for i in range(600)] + ["repeated filler"] * 300 + [None, ""]
    known = secrets.dictionary(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert "common" in known and not known & {"repeated", "filler"}


def test_equal_rows_without_id_are_split(spark):
    records = spark.range(4000).select(F.col("id").alias("row"), F.lit(10).cast("long").alias("size"), F.lit(False).alias("large"),
                                       F.when(F.col("id") < 3000, 7).otherwise(F.xxhash64("id")).cast("long").alias("order"),
                                       F.lit(42).cast("long").alias("tie"))
    placed = sharding._placed(records, 4)
    assert placed.count() == 4000
    assert placed.groupBy("range", "part").count().agg(F.max("count")).first()[0] < 1000


@pytest.mark.parametrize("size", [1.0, 1e-7])
def test_nearest_vectors_against_brute_force(spark, size):
    draw = np.random.default_rng(7)
    centers = draw.standard_normal((12, 16))
    table = np.round(centers[draw.integers(0, 12, 5000)] + 0.5 * draw.standard_normal((5000, 16)), 3)
    table[100:140] = table[100]  # ties
    table *= size
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(5001, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 20).toPandas()
    hits, groups = 0, dict(list(found.groupby("query_id")))
    assert len(groups) == 250 and all(len(g) == 20 for g in groups.values())
    for query, group in groups.items():
        scores = (table * table[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(5000), -scores))[:20]) & set(group.vec_id))
    assert hits >= 0.9 * 250 * 20


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (simhash.near_duplicates(none), mixing.mix(none), sharding.shard(none), secrets.secrets(none),
                  decontamination.leaks(none, none.select(F.col("doc_id").alias("item_id"), "text")),
                  neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)):
        assert found.count() == 0


def test_tags_on_one_line_and_prose_after_a_tag():
    finder, tag = licenses.automaton(licenses.PHRASES), "SPDX-License-Identifier:"
    def labels(text):
        return licenses.scan_text(text, licenses.PHRASES, finder)["labels"]
    assert labels(f"{tag} MIT {tag} Apache-2.0") == "apache,mit" and labels(f"{tag} see below") == "" and labels(f"{tag} Zlib") == "zlib"


def test_places_of_many_notices():
    text = "x mit license and " * 30_000
    found = licenses.scan_text(text, licenses.PHRASES, licenses.automaton(licenses.PHRASES))
    assert (found["n_base"], found["first_word"], found["last_word"]) == (30_000, 1, 4 * 29_999 + 1)


def test_number_signs_are_no_letters():
    assert language.letters("½ ² 3") == b"" and language.letters("½ É") == "½ é".encode()


def test_places_of_toxic_words_behind_letters_that_grow():
    # "grumblefink" is a made-up insult; İ has two characters in lower case
    model = toxicity.fit(["grumblefink", "fine"] * 60, [True, False] * 60)
    assert toxicity.score_texts(["İİ. Grumblefink"], model)[0]["spans"][-1]["end"] == 15


def test_stray_quotes_and_unclosed_tags():
    for html, texts in (("<p title=it's>one</p><p>it's two</p>", ["one", "it's two"]), ('<p a="x>y" b=\'<i>\'>one</p>', ["one"]),
                        ('<a href=">one</a>two', ["onetwo"])):
        assert [b.text for b in pages.blocks_of(html)] == texts
    assert "end" in pages.blocks_of("<p " * 40_000 + "end")[-1].text


def test_hits_of_passages_are_not_broadcast(spark):
    # made-up passage and documents; one text is repeated under one id, and one id has two texts
    passage = "the quiet baker sold seven warm loaves before the old bridge opened again"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {passage}"), (1, f"so {passage}"), (2, "nothing here"), (3, passage), (3, "other words"), (4, None)],
                                 "doc_id long, text string")
    found = decontamination.leaks(docs, benchmark)
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found.collect()) == [(1, 1, 1), (3, 1, 0)]
    joins = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [key" in joins
