"""Packing tokenized documents into as few sequences of a fixed length as possible.

Best-two-fit: a sequence is filled greedily, the longest document that still fits first. Then its shortest document
is replaced by two unpacked ones if these fit the gap that it leaves more tightly. Only lengths matter to this, and there
are no more lengths than tokens in a sequence; so the plan is made from the number of documents of each length, and a filling
is repeated for as long as the same lengths last. Documents then take their places by their rank among those of equal
length, wherever they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from proofdesk.llm.arrays import range_places
from proofdesk.session import small_side, stored

# Words whose tokens a worker remembers.
KNOWN_WORDS = 800_000
# Documents that are turned into tokens at a time.
DOCS_AT_ONCE = 2000


class WordTokens:
    """The tokens of texts under a tokenizer that drops white space and marks the ends of words. It treats each word by
    itself, and most words of a corpus are repeats, so each is tokenized once and remembered."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Tokenize new words. Those of letters alone have one end each, so many fit in one text, which is faster."""
        plain, apart = [], []
        for word in words:
            (plain if word.lower().isalpha() else apart).append(word)
        for start in range(0, len(plain), 1000):
            some = plain[start:start + 1000]
            ids = self._encoded([" ".join(some)])[0]
            ends = [0, *(4 * (np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 1)).tolist()]
            if len(ends) == len(some) + 1:
                self.known.update(zip(some, (ids[first:end] for first, end in zip(ends, ends[1:]))))
            else:
                apart += some
        self.known.update(zip(apart, self._encoded(apart)))

    def of_words(self, words: list[str]) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned numbers of 32 bits."""
        new = [w for w in words if w not in self.known]
        if new:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
                new = words
            self._learn(new)
        return [self.known[w] for w in words]


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The token ids of each text; a null text has none."""
    # ASCII white space parts words under any tokenizer that drops white space; other blanks stay inside words.
    words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    coded = words.flatten().dictionary_encode()
    ids = word_tokens(path).of_words(coded.dictionary.to_pylist())
    flat = np.frombuffer(b"".join(ids), dtype="<u4")
    sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
    firsts = np.cumsum(sizes) - sizes
    codes, bounds = coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
    for first, end in zip(bounds[:-1], bounds[1:]):
        own = codes[first:end]
        yield flat[range_places(firsts[own], sizes[own])]


def pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids) for every row of ``docs`` (doc_id, text): its tokens with ``end`` behind them.

    Only documents of more than ``length`` tokens are cut, into pieces of that length and a last one. ``start`` counts the
    document's tokens before the piece; ``ids`` holds the tokens as little-endian unsigned numbers of 32 bits. ``tokenizer``
    is the path of a tokenizer file that drops white space. Null and empty texts are one piece with the end token
    alone. Repeated rows and null ids are documents like others.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCS_AT_ONCE)):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), token_ids(batch["text"], tokenizer)):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                for number, start in enumerate(range(0, len(ids), length)):
                    own = ids[start:start + length]
                    rows.append((doc_id, number, start, len(own), own.tobytes()))
                if len(rows) >= 1000:
                    yield made(rows)
                    rows = []
            yield made(rows)

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fillings(counts: dict[int, int], length: int) -> Iterator[tuple[int, dict[int, int]]]:
    """(times, {document length: documents}) of the sequences that best-two-fit makes from ``counts`` of documents by length."""
    left = np.zeros(length + 1, dtype=np.int64)
    for size, count in counts.items():
        left[size] = count
    while len(sizes := np.flatnonzero(left)):
        used: dict[int, int] = {}
        gap, at = length, len(sizes) - 1
        while at >= 0:
            size = int(sizes[at])
            used[size] = int(min(gap // size, left[size]))
            gap -= used[size] * size
            at = min(at, int(np.searchsorted(sizes, gap, "right"))) - 1
        least = min(used)
        times = min(int(left[s]) // n for s, n in used.items())
        if pair := _tighter(left, used, least, gap + least):
            used[least] -= 1
            for size in pair:
                used[size] = used.get(size, 0) + 1
            used = {s: n for s, n in used.items() if n}
            times = min(times, *(int(left[s]) // n for s, n in used.items()))
        for size, count in used.items():
            left[size] -= count * times
        yield times, used


def _tighter(left: np.ndarray, used: dict[int, int], least: int, room: int) -> tuple[int, int] | None:
    """The two lengths of unpacked documents that fill ``room`` best, if better than one of length ``least``."""
    free = left[:room].copy()
    for size, count in used.items():
        if size < room:
            free[size] -= count
    sizes = np.flatnonzero(free > 0)
    if not len(sizes) or least == room:
        return None
    other = np.searchsorted(sizes, room - sizes, "right") - 1
    # A length with one document left can't stand on both sides.
    other -= (other == np.arange(len(sizes))) & (free[sizes] < 2)
    sums = np.where(other >= 0, sizes + sizes[other], 0)
    best = int(sums.argmax())
    return (int(sizes[best]), int(sizes[other[best]])) if sums[best] > least else None


def pack(cut: DataFrame, length: int = 4096) -> DataFrame:
    """``cut`` with sequence_id and offset: a place for every row in sequences of at most ``length`` tokens.

    Rows have a column length, from 1 to ``length``; all other columns are kept. Sequences have no gaps. Rows of equal
    length are interchangeable.
    """
    rows = stored(cut.withColumn("_row", F.monotonically_increasing_id()), "pack-pieces")
    # A row's rank among those of its length: its place in its own part of the table, after the parts before.
    part = F.shiftright("_row", 33).alias("_part")
    sums = rows.groupBy(part, "length").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")
    ahead = stored(sums.select("_part", "length", before.alias("_before")), "pack-ranks")
    counts = {r["length"]: r["rows"] for r in sums.groupBy("length").agg(F.sum("count").alias("rows")).collect()}
    slots, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for times, used in fillings(counts, length):
        offset = 0
        for size, count in used.items():
            slots.append((size, taken[size], count, sequence, offset))
            taken[size] += count * times
            offset += count * size
        sequence += times
    size, first, count, sequence_id, offset = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T
    # One ascending key for (length, rank): the ranks of a length follow those of shorter ones.
    base = np.zeros(length + 2, dtype=np.int64)
    base[[s + 1 for s in counts]] = list(counts.values())
    base = np.cumsum(base)
    keys = base[size] + first

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def seat(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        sizes, ranks = sizes.to_numpy(), ranks.to_numpy()
        slot = np.searchsorted(keys, base[sizes] + ranks, "right") - 1
        nth = ranks - first[slot]
        return pa.StructArray.from_arrays([pa.array(sequence_id[slot] + nth // count[slot]),
                                           pa.array(offset[slot] + nth % count[slot] * sizes)], ["sequence_id", "offset"])

    within = F.row_number().over(Window.partitionBy("_part", "length").orderBy("_row")) - 1
    ranked = rows.withColumn("_part", F.shiftright("_row", 33)).withColumn("_nth", within).join(
        small_side(ahead), ["_part", "length"])
    seated = ranked.withColumn("_seat", seat(F.col("length"), F.col("_nth") + F.col("_before")))
    return seated.select(*cut.columns, "_seat.sequence_id", "_seat.offset")
