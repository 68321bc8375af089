"""Aligning the tokens of two tokenizers by the bytes that they cover.

Each token is a range of bytes. Within a text, an as-of merge finds for every start of a token the other side's token that
covers it; both directions together give all overlaps. Where two overlapping tokens end at the same byte, a group
ends: the tokens of both sides since the last such byte spell the same text. Tokens of one group are linked.

Neither tokenizer lets a token reach over a single blank between two other characters, so the stretches between such blanks
are aligned like texts of their own, each once however often its part of the table repeats it.

How many documents hold a pair of linked tokens is counted over all documents. Documents travel in chunks: a chunk sends
each pair that it holds once, with the number of its documents, and gets back the count of all. So the rows that are
shuffled follow the pairs of a chunk, not the links of its documents.
"""

from __future__ import annotations

import base64
import hashlib
import os
import pickle
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofdesk.llm.arrays import distinct, range_places, range_sums
from proofdesk.session import stored

# How the byte-level tokenizer cuts a text into words before it looks for tokens.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK = re.compile(r"(?<=\S) (?=\S)")
# Characters of the documents that are aligned and counted together.
CHUNK_CHARS = 1 << 21
# A pair of token ids is one number: the first id times this, plus the second.
PAIR = 1 << 24


class ByteTokens:
    """A byte-level tokenizer, from a file of its tokens in order of rank."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self.sizes = pc.binary_length(self.bytes).to_numpy()

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """The tokens of each text with a blank before it."""
        return [self.encoding.encode_ordinary(f" {text}") for text in texts]


class PieceTokens:
    """A tokenizer of word pieces, which puts the blank before a text itself."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.processor.get_piece_size())
        self.bytes = pa.array([bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()
                               for i, piece in zip(ids, map(self.processor.id_to_piece, ids))], pa.binary())
        self.sizes = pc.binary_length(self.bytes).to_numpy()

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self.processor.encode(list(texts), num_threads=1)


@lru_cache(maxsize=2)
def tokenizers(bytes_path: str, pieces_path: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(bytes_path), PieceTokens(pieces_path)


def _joined(texts: pa.Array, cuts: np.ndarray, separator: str) -> pa.Array:
    """The texts between neighbouring ``cuts``, each lot joined to one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), texts), pa.scalar(separator, texts.type))


def _tokens(encoded: list[list[int]]) -> pd.DataFrame:
    """The tokens (text, id) of all texts in order."""
    return pd.DataFrame({"text": np.repeat(np.arange(len(encoded)), [len(e) for e in encoded]),
                         "id": np.fromiter(chain.from_iterable(encoded), dtype=np.int64)})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Every pair (a, b) of row numbers of tokens that share bytes of a text, with their ends."""
    def covering(starts: pd.DataFrame, tokens: pd.DataFrame, names: list[str]) -> pd.DataFrame:
        held = tokens.assign(other=np.arange(len(tokens)), other_end=tokens["end"])[["text", "start", "other", "other_end"]]
        found = pd.merge_asof(starts.assign(own=np.arange(len(starts))), held, on="start", by="text")
        return found[["own", "other", "end", "other_end"]].set_axis(names, axis=1)

    both = pd.concat([covering(a, b, ["a", "b", "a_end", "b_end"]), covering(b, a, ["b", "a", "b_end", "a_end"])])
    return both.drop_duplicates(["a", "b"])


def align(texts: Sequence[str], a_side: ByteTokens, b_side: PieceTokens) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """(tokens of a, tokens of b, whether each text is aligned): tokens have text, id and group, numbered over all texts.

    A text whose tokens on either side don't spell it out, with a blank before it, has none.
    """
    a, b = (_tokens(side.encode(texts)) for side in (a_side, b_side))
    written = pa.array([f" {text}".encode() for text in texts], pa.binary())
    right = np.array([text != "" for text in texts], dtype=bool)
    for tokens, side in ((a, a_side), (b, b_side)):
        spelled_out = _joined(side.bytes.take(pa.array(tokens["id"])), np.searchsorted(tokens["text"], range(len(texts) + 1)), "")
        right &= pc.equal(spelled_out, written).to_numpy(zero_copy_only=False)
    # Texts lie one behind the other, so both sides count bytes alike.
    a, b = (tokens[right[tokens["text"]]] for tokens in (a, b))
    a, b = (tokens.assign(end=side.sizes[tokens["id"]].cumsum(), start=lambda t: t["end"] - side.sizes[t["id"]])
            for tokens, side in ((a, a_side), (b, b_side)))
    shared = overlaps(a, b)
    closing = np.unique(shared["a_end"][shared["a_end"] == shared["b_end"]])
    return (*(side.assign(group=np.searchsorted(closing, side["end"])) for side in (a, b)), right)


def spelled(a: pd.DataFrame, b: pd.DataFrame, count: int) -> pa.Array:
    """The groups of each of ``count`` texts: ids joined by commas, sides by a bar, groups by semicolons."""
    groups, first = np.unique(a["group"], return_index=True)
    sides = [_joined(pa.array(side["id"]).cast(pa.string()), np.append(np.searchsorted(side["group"], groups), len(side)), ",")
             for side in (a, b)]
    return _joined(pc.binary_join_element_wise(*sides, "|"), np.searchsorted(a["text"].to_numpy()[first], range(count + 1)), ";")


def links(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """(text, pair, times) in order of text: the id pairs linked in each group, and by how many pairs of tokens."""
    own, own_times = np.unique(a["group"].to_numpy() * PAIR + a["id"].to_numpy(), return_counts=True)
    other, other_times = np.unique(b["group"].to_numpy() * PAIR + b["id"].to_numpy(), return_counts=True)
    first, last = (np.searchsorted(other // PAIR, own // PAIR, side) for side in ("left", "right"))
    size = last - first
    left = np.repeat(np.arange(len(own)), size)
    right = np.arange(len(left)) + np.repeat(first - np.cumsum(size) + size, size)
    text = a["text"].to_numpy()[np.searchsorted(a["group"], own[left] // PAIR)]
    return pd.DataFrame({"text": text, "pair": own[left] % PAIR * PAIR + other[right] % PAIR,
                         "times": own_times[left] * other_times[right]})


def _aligned_chunk(chunk: int, docs: list[tuple[int | None, str | None]], sides: tuple[ByteTokens, PieceTokens]) -> dict:
    """One row for a chunk of documents: their figures, the pairs that they hold, and how to add up counts of pairs."""
    known: dict[str, int] = {}
    number = known.setdefault
    parts = [[number(s, len(known)) for s in BLANK.split(text)] if text else [] for _, text in docs]
    a, b, right = align(list(known), *sides)
    linked = links(a, b)
    pairs, place = np.unique(linked["pair"], return_inverse=True)
    cuts = np.searchsorted(linked["text"], np.arange(len(known) + 1))
    # A document with a stretch that isn't spelled out has no tokens.
    doc = np.repeat(np.arange(len(docs)), [len(p) for p in parts])
    parts = np.fromiter(chain.from_iterable(parts), dtype=np.int64, count=len(doc))
    whole = ~np.isin(doc, doc[~right[parts]])
    doc, parts = doc[whole], parts[whole]
    doc_cuts = np.searchsorted(doc, np.arange(len(docs) + 1))
    groups = a["text"].to_numpy()[np.unique(a["group"], return_index=True)[1]]
    sizes = [np.bincount(texts, minlength=len(known)) for texts in (a["text"], b["text"], groups)]
    sizes.append(range_sums(linked["times"].to_numpy(), cuts))
    written = _joined(spelled(a, b, len(known)).take(pa.array(parts)), doc_cuts, ";")
    digests = [hashlib.sha256(text.as_buffer()).hexdigest() if text.as_py() else "" for text in written]
    # Each pair once per document: first the distinct stretches of documents, then the pairs of these.
    doc_of, part_of = np.divmod(distinct(doc * len(known) + parts), max(len(known), 1))
    size = np.diff(cuts)[part_of]
    held = distinct(np.repeat(doc_of, size) * len(pairs) + place[range_places(cuts[part_of], size)])
    recipe = (parts.astype(np.int32), doc_cuts, place.astype(np.int32), linked["times"].to_numpy(np.int32), cuts)
    rows = zip((doc_id for doc_id, _ in docs), *(range_sums(s[parts], doc_cuts).tolist() for s in sizes), digests)
    return {"chunk": chunk, "docs": [dict(zip(DOC_FIELDS, row)) for row in rows], "pairs": pairs,
            "holding": np.bincount(held % max(len(pairs), 1), minlength=len(pairs)),
            "recipe": zstandard.compress(pickle.dumps(recipe))}


DOC_FIELDS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
DOC_SCHEMA = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'long'}" for name in DOC_FIELDS)


def _summed(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a chunk with the counts of their links added up."""
    words, word_cuts, place, times, cuts = pickle.loads(zstandard.decompress(chunk["recipe"][0].as_py()))
    count, best = (np.zeros(len(chunk["pairs"][0]), dtype=np.int64) for _ in range(2))
    at = counts["at"].to_numpy()
    count[at], best[at] = counts["count"].to_numpy(), counts["best"].to_numpy()
    docs = pa.Table.from_struct_array(chunk["docs"].combine_chunks().flatten())
    for name, value in (("n_best", best), ("count_sum", count)):
        docs = docs.append_column(name, pa.array(range_sums(range_sums(value[place] * times, cuts)[words], word_cuts)))
    return docs


def alignment(docs: DataFrame, byte_tokens: str, piece_tokens: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum) for every row of ``docs`` (doc_id, text).

    Side a is the byte-level tokenizer whose tokens the file ``byte_tokens`` lists by rank, side b the one of word
    pieces in ``piece_tokens``; both read the text with a blank before it, and special tokens as plain text. Links are the
    pairs of an a token and a b token of one group; the count of an id pair is the number of documents with such a link.
    ``count_sum`` adds up the counts of a document's links, ``n_best`` is the number of links whose count is the highest that
    their a id has with any b id. ``groups_sha256`` is the hash of the groups as ``spelled`` writes them.

    Texts that are null, empty, or not spelled out by the tokens of a side have no tokens: zeros, and an empty hash.
    Repeated rows count as documents of their own. Other columns are ignored. ``chunk_chars`` bounds what a task holds at
    once, beside a single text.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = tokenizers(byte_tokens, piece_tokens)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows, chars = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                rows.append((doc_id.as_py(), text.as_py()))
                chars += len(rows[-1][1] or "")
                if chars >= chunk_chars:
                    yield made(_aligned_chunk(chunk, rows, sides))
                    rows, chars, chunk = [], 0, chunk + 1
            if rows:
                yield made(_aligned_chunk(chunk, rows, sides))
                chunk += 1

    def made(row: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([row], schema=schema)

    doc = pa.struct([(name, pa.string() if name == "groups_sha256" else pa.int64()) for name in DOC_FIELDS])
    schema = pa.schema([("chunk", pa.int64()), ("docs", pa.list_(doc)), ("pairs", pa.list_(pa.int64())),
                        ("holding", pa.list_(pa.int64())), ("recipe", pa.binary())])
    chunks = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        aligned, f"chunk long, docs array<struct<{DOC_SCHEMA.replace(' ', ':').replace(',:', ',')}>>, pairs array<long>, holding array<long>, recipe binary"),
        "alignment-chunks")
    sent = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "holding")).alias("at", "held")).select(
        "chunk", "at", "held.pairs", "held.holding")
    counts = sent.groupBy("pairs").agg(F.sum("holding").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.floor(F.col("pairs") / PAIR)))
    counts = counts.withColumn("best", (F.col("count") == highest).cast("long"))
    back = sent.join(counts, "pairs").select(F.col("chunk").alias("home"), "at", "count", "best")
    return chunks.select("chunk", "docs", "pairs", "recipe").groupBy("chunk").cogroup(back.groupBy("home")).applyInArrow(
        _summed, f"{DOC_SCHEMA}, n_best long, count_sum long")
