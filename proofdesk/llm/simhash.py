"""Near-duplicate documents by SimHash and a byte-position inverted index.

A document's fingerprint has 64 bits; each is the majority vote of that bit over the hashes of the
document's word shingles. Two fingerprints that differ in at most d bits differ in at most d of
their 8 bytes, so at least 8 - d positions hold equal bytes. The inverted index lists every
distinct fingerprint under groups of byte positions, chosen so that any pair with the guaranteed
number of equal bytes shares a group. Pairs that meet in a list are tallied (how many positions
hold equal bytes), pairs below the guaranteed number are dropped, the rest is verified bit by bit.

Groups of three positions keep a list at one in 2**24 of unrelated fingerprints. Very long lists,
as from thousands of slightly different copies, are not compared pair by pair: their fingerprints
are joined through meeting points, values that are at most d/2 bits away from both sides. Two
fingerprints share such a point exactly when they are at most d bits apart.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofdesk.llm.rows import numbered_rows
from proofdesk.operators.graph import components_of_edges
from proofdesk.session import stored

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SEED = 42
# Hashes voted on at a time, which bounds the memory of a very long text.
VOTES = 1 << 16


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The fingerprint as an unsigned integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = zip(*(words[i:] for i in range(width)))
    hashed = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles),
                         dtype=">u8", count=len(words) - width + 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashed), VOTES):
        part = hashed[start:start + VOTES].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashed)).view(">u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column as a (signed) long; a null text counts as empty."""
    @F.arrow_udf("long")
    def vote(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint_of(t.as_py(), shingle) for t in texts], dtype=np.uint64)
        return pa.array(values.view(np.int64))
    return vote(text)


def position_groups(min_equal: int) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any ``min_equal`` of the 8 positions hold a whole group.

    For 4 or more equal bytes these are 20 triples: the positions fall into three classes, and any
    four positions hold three of one class, or two of one class and one of the next.
    """
    if min_equal < 4:
        return list(combinations(range(8), min_equal))
    def listed(triple):
        n = [sum(p % 3 == c for p in triple) for c in range(3)]
        return 3 in n or any(n[c] == 2 and n[(c + 1) % 3] == 1 for c in range(3))
    return [t for t in combinations(range(8), 3) if listed(t)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _mask(positions: tuple[int, ...]) -> int:
    return _signed(sum(0xFF << (8 * p) for p in positions))


def _meeting_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a value within half of ``max_bits`` of both."""
    flips = [_signed(sum(1 << b for b in bits))
             for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    points = prints.select("fp", F.explode(F.transform(
        F.lit(flips), lambda flip: F.col("fp").bitwiseXOR(flip))).alias("point"))
    least = points.groupBy("point").agg(F.min("fp").alias("other"))
    return (points.join(least, "point")
                  .where((F.col("fp") != F.col("other"))
                         & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits))
                  .select("fp", "other").distinct())


def links(prints: DataFrame, max_bits: int, long_list: int) -> DataFrame:
    """(fp, other) for distinct fingerprints ``prints`` (column fp): every pair at most ``max_bits``
    bits apart is linked, directly or, within lists over ``long_list`` entries, through others."""
    if not 0 < max_bits < 8 or max_bits % 2:
        raise ValueError("max_bits must be 2, 4 or 6")
    groups = position_groups(8 - max_bits)
    masks = [_mask(g) for g in groups]
    index = prints.select("fp", F.posexplode(F.array(
        *[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("slot", "held"))
    crowded = stored(index.groupBy("slot", "held").count().where(F.col("count") > long_list)
                          .select("slot", "held"), "simhash-lists")
    extra = None
    if not crowded.isEmpty():
        members = stored(index.join(crowded, ["slot", "held"], "left_semi").select("fp").distinct(),
                         "simhash-crowded")
        extra = _meeting_links(members, max_bits)
        index = index.join(crowded, ["slot", "held"], "left_anti")
    left, right = index.alias("l"), index.alias("r")
    differ = F.col("l.fp").bitwiseXOR(F.col("r.fp"))
    equal_bytes = sum(F.when(differ.bitwiseAND(F.lit(_mask((p,)))) == 0, 1).otherwise(0) for p in range(8))
    first_slot = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    # A pair shares several lists; without crowded lists it counts in the first of them only.
    once = F.lit(True) if extra is not None else F.col("l.slot") == first_slot
    found = left.join(right, (F.col("l.slot") == F.col("r.slot")) & (F.col("l.held") == F.col("r.held"))
                      & (F.col("l.fp") < F.col("r.fp")) & once & (equal_bytes >= 8 - max_bits)
                      & (F.bit_count(differ) <= max_bits)).select(
        F.col("l.fp").alias("fp"), F.col("r.fp").alias("other"))
    return found if extra is None else found.unionByName(extra)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5,
                    max_bits: int = 4, long_list: int = 4096) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``: its fingerprint as a signed long and
    the least id among all documents reachable over links of at most ``max_bits`` bits.

    Null and empty texts have fingerprint 0 and are linked like others. Repeated rows stay
    repeated. A null id never names a component; one made of null ids only has a null
    component_id. Other columns of ``docs`` are ignored, whatever their names.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")),
                    "simhash-prints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    grouped = components_of_edges(links(distinct.select("fp"), max_bits, long_list))
    members = distinct.join(grouped.withColumnRenamed("node", "fp"), "fp")
    named = members.groupBy("component").agg(F.min("least").alias("named"))
    linked = stored(members.join(named, "component").select("fp", "named"), "simhash-components")
    # Each fingerprint's own least id, unless links lead to a lower one.
    resolved = distinct.join(linked, "fp", "left").select("fp", F.coalesce("named", "least").alias("component_id"))
    return prints.join(resolved, "fp").select("doc_id", "fp", "component_id")


def hex_digits(fp: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def keep_one_per_group(docs: DataFrame, shingle: int = 5, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the one with the least doc_id
    (a null id last), and one of several equal ids. All columns are returned unchanged."""
    numbered, row = numbered_rows(docs)
    ids = numbered.select(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"),
                                   F.col(row).alias("row")).alias("key"), "text")
    groups = near_duplicates(ids, "key", "text", shingle, max_bits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)
