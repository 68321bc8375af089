"""Packing, aligning and the filter audit on small tables made up for the tests, against brute force and on odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from proofdesk.llm import alignment, filter_audit, packing

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, name) for name in ("word_bpe_49k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
# Made-up texts: null, blanks of all kinds, special tokens as text, other scripts, a character that pieces write for a blank.
ODD = [None, "", " ", "  x  ", "a▁b c", "It's  a test\x1c of Ünï <|endoftext|> x<|startoftext|>y </s> <0x41>", "tab\tx \n\n y",
       "x\x00y z\x85w 漢字かな 🙂🙂 \r\n a\x0bb   c　 d ", "DON'T don't 12 345,6 ﬁ① ΣΑΣ İ", "ab" * 3000]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    made = [" ".join("".join(draw.choices(["th", "er", "on", "é", "X", "!", "7"], k=draw.randint(1, 5))) for _ in range(draw.randint(1, 90)))
            for _ in range(60)]
    return ODD + made + made[:7] + ["long " * 9000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "x") for i, t in enumerate(texts)] + [(3, texts[3], None, None), (None, texts[20], "de", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, piece string")


def test_tokens_of_words_are_those_of_texts(texts):
    whole = Tokenizer.from_file(WORDS)
    for text, ids in zip(texts, packing.token_ids(pa.array(texts, pa.string()), WORDS)):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_round_trip(docs, texts):
    whole = Tokenizer.from_file(WORDS)
    placed = packing.pack(packing.pieces(docs, WORDS, length=64), length=64).toPandas()
    assert len(placed[placed.doc_id.isna()]) == -(-(len(whole.encode(texts[20], add_special_tokens=False).ids) + 1) // 64)
    for number, text in enumerate(texts):
        own = placed[placed.doc_id == number].sort_values(["piece", "sequence_id"])
        copies = 2 if number == 3 else 1
        ids = np.frombuffer(b"".join(own.ids[::copies]), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert (own.length[:-copies] == 64).all() and (own.start == own.piece * 64).all()
    in_order = placed.sort_values(["sequence_id", "offset"])
    ends = in_order.groupby("sequence_id").length.cumsum()
    assert (ends - in_order.length == in_order.offset).all() and ends.max() <= 64


def test_fillings_use_every_document_and_little_room():
    draw = np.random.default_rng(1)
    for lengths, most in ((draw.integers(1, 101, 3000), 1.02), (np.full(50, 30), 1.12), (np.array([60, 40, 35, 25, 20, 20]), 1.0), (np.array([]), 1)):
        counts = dict(Counter(map(int, lengths)))
        plan, back = list(packing.fillings(counts, 100)), Counter()
        for times, used in plan:
            assert times > 0 and 0 < sum(s * n for s, n in used.items()) <= 100
            back.update({s: n * times for s, n in used.items()})
        assert dict(back) == counts
        assert sum(times for times, _ in plan) <= np.ceil(lengths.sum() / 100 * most)


def test_two_documents_replace_the_shortest():
    # 60 and 30 leave 10 free; in place of 30, 25 and 15 leave none
    assert list(packing.fillings({60: 1, 30: 1, 25: 1, 15: 1}, 100))[0] == (1, {60: 1, 25: 1, 15: 1})


def aligned_by_hand(texts):
    """Per text its figures, from whole texts and a walk over both sides' bytes."""
    a_side, b_side = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    table, found, counts = alignment.ByteTokens(BYTES).sizes, [], Counter()
    for text in texts:
        a, b = (a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups, own, other, x, y = [], [], [], 0, 0
        if text and b"".join(b_bytes) == f" {text}".encode():
            rest = list(zip(b, b_bytes))
            for i in a:
                own.append(i)
                x += table[i]
                while y < x:
                    j, spelled = rest.pop(0)
                    other.append(j)
                    y += len(spelled)
                if x == y:
                    groups.append((own, other))
                    own, other = [], []
        linked = Counter((i, j) for own, other in groups for i in own for j in other)
        counts.update(linked.keys())
        found.append((groups, linked))
    highest = Counter()
    for (i, _), count in counts.items():
        highest[i] = max(highest[i], count)
    for groups, linked in found:
        text = ";".join(",".join(map(str, own)) + "|" + ",".join(map(str, other)) for own, other in groups)
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(linked.values()),
               hashlib.sha256(text.encode()).hexdigest() if text else "",
               sum(n for p, n in linked.items() if counts[p] == highest[p[0]]), sum(counts[p] * n for p, n in linked.items()))


@pytest.mark.parametrize("chars", [500, alignment.CHUNK_CHARS])
def test_alignment_equals_a_walk_over_bytes(spark, texts, chars):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in alignment.alignment(docs, BYTES, PIECES, chars).collect()}
    assert found == dict(enumerate(aligned_by_hand(texts)))


def audit_by_hand(rows):
    """{(part, order, step): figures} from rows of (doc_id, text, part, good, toxic), a row at a time."""
    least, masks, found, shapley = {}, [], {}, Counter()
    for doc_id, text, *_ in rows:
        least[text] = min(least.get(text, np.inf), np.inf if doc_id is None else doc_id)
    for doc_id, text, part, *marks in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        masks.append((part, marks, (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                                    bool(re.search("[#$%&*|]", text)), (np.inf if doc_id is None else doc_id) > least[text])))
    for part in {m[0] for m in masks}:
        mine = [m for m in masks if m[0] == part]
        for order in permutations(range(5)):
            left = mine
            for step, i in enumerate(order, 1):
                gone, left = [m for m in left if m[2][i]], [m for m in left if not m[2][i]]
                shapley[part, i] += len(gone)
                found[part, "".join("ABCDE"[j] for j in order), step] = [
                    i, len(left), len(gone), sum(m[2][i] for m in mine) - len(gone), sum(m[2][i] and sum(m[2]) == 1 for m in mine),
                    *(sum(m[1][k] for m in gone) for k in (0, 1))]
    return {key: (*row[1:], shapley[key[0], row[0]]) for key, row in found.items()}


def test_filter_audit_equals_all_orders_by_hand(spark):
    draw = random.Random(3)
    pool = ["", "A# a", " ".join(f"w{i}" for i in range(250)), "same " * 300, "tab\tand\nline " * 120, "UP " + "x" * 90]
    rows = [(i, draw.choice(pool) + draw.choice(["", "", " $", " Q"]), draw.choice(["en", "de", ""]), draw.random() < .4, draw.random() < .2)
            for i in range(150)]
    rows += [(7, *rows[7][1:]), (None, pool[2], "en", False, False)]
    docs = spark.createDataFrame([(i, t or None, p or None, "x") for i, t, p, *_ in rows], "doc_id long, text string, lang string, mask string")
    labels = spark.createDataFrame([(i, int(g), int(t)) for i, _, _, g, t in rows if i is not None] + [(9999, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.document_cells(docs, labels), "ABCDE", ["good", "toxic"]).collect()
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in found} == audit_by_hand(rows)
    assert all(r["filter"] == r.filter_order[r.step - 1] for r in found) and len(found) == 3 * 600


def test_equal_nodes_are_kept_once():
    diagram = filter_audit.Diagram("ABCDEF", {mask: (1,) for mask in range(64)})
    for level in filter_audit.swaps(6):
        diagram.swap(level)
    assert len(diagram.children) == 7


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert packing.pack(packing.pieces(none, WORDS)).count() == 0
    assert alignment.alignment(none, BYTES, PIECES).count() == 0
    assert filter_audit.audit(filter_audit.document_cells(none, labels), "ABCDE", ["good", "toxic"]).count() == 0
    blank = docs.where("text is null or text = ''").withColumn("text", F.lit(None).cast("string"))
    assert {tuple(r)[1:] for r in alignment.alignment(blank, BYTES, PIECES).collect()} == {(0, 0, 0, 0, "", 0, 0)}
