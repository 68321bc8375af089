"""Putting records into shards of nearly equal size by sampled splitters.

Records are ordered by the hash of their text, so shards are a random split and copies of a text
lie side by side. A sample in which a record's chance follows its size gives the quantile
boundaries, and records are dealt to the ranges between them. Ranges are then weighed exactly;
one that holds too much, because of a very frequent text, is subdivided by a hash of the row's number, as ids may repeat. Running sums
within each part, on top of the sums of the parts before it, place every record exactly.

Records above the mean size go first; the rest fills what each shard lacks. So shards differ by
about one small record, not by one large one.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofdesk.llm.rows import free_name, numbered_rows
from proofdesk.session import stored

# Aims of the sampling: records per range, ranges per shard at least, and samples per range.
RANGE_ROWS = 1_000_000
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 16


def record_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 (null: none) plus 8 for the record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def _bin(value: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    held = F.lit(bounds)
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(held, at + step - 1) <= value), at + step).otherwise(at))


def _ranged(records: DataFrame, shards: int) -> DataFrame:
    """``records`` (order, tie, size, large) with the range and part that each lies in."""
    rows, total = records.agg(F.count("*"), F.sum("size")).first()
    ranges = max(RANGES_PER_SHARD * shards, -(-rows // RANGE_ROWS))
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total or 0, 1))
    draw = F.shiftrightunsigned(F.xxhash64("tie", "order", F.lit("draw")), 11) / F.lit(float(1 << 53))
    sample = records.where(draw < chance)
    cuts = sample.agg(F.percentile_approx("order", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    return records.withColumn("range", _bin(F.col("order"), sorted(set(cuts or []))))


def _placed(records: DataFrame, shards: int) -> DataFrame:
    """``records`` with their part of a range (column part) and the bytes up to their middle, over
    all records of their class (``large`` or not)."""
    dealt = _ranged(records, shards)
    weighed = dealt.groupBy("large", "range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    by_class = Window.partitionBy("large")
    parts = F.greatest(F.ceil(F.col("bytes") / F.avg("bytes").over(by_class) / 2),
                       F.ceil(F.col("rows") / (2 * RANGE_ROWS))).cast("long")
    split = stored(weighed.select("large", "range", parts.alias("parts")), "shard-ranges")
    dealt = stored(dealt.join(split, ["large", "range"]).withColumn(
        "part", F.pmod(F.xxhash64("row"), "parts")).drop("parts"), "shard-records")
    cell = ["large", "range", "part"]
    ahead = Window.partitionBy("large").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(dealt.groupBy(*cell).agg(F.sum("size").alias("bytes")).select(
        *cell, F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("before")), "shard-parts")
    within = Window.partitionBy(*cell).orderBy("order", "tie").rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.withColumn("upto", F.sum("size").over(within))
                 .withColumn("nth", F.row_number().over(within))
                 .join(before, cell)
                 .withColumn("middle", F.col("before") + F.col("upto") - F.col("size") / 2)
                 .drop("before", "upto"))


def _shards(records: DataFrame, shards: int) -> DataFrame:
    """``records`` (row, order, tie, size and others) with their shard and slot."""
    mean = records.agg(F.avg("size")).first()[0] or 0.0
    placed = stored(_placed(records.withColumn("large", F.col("size") > mean), shards), "shard-placed")
    sums = {r["large"]: r["bytes"] for r in placed.groupBy("large").agg(F.sum("size").alias("bytes")).collect()}
    large, small = sums.get(True, 0), sums.get(False, 0)
    into = _bin(F.col("middle"), [large * s / shards for s in range(1, shards)])
    loads = {r["shard"]: r["bytes"] for r in placed.where("large").groupBy(into.alias("shard"))
                                                   .agg(F.sum("size").alias("bytes")).collect()}
    lacking = [max((large + small) / shards - loads.get(s, 0), 0) for s in range(shards)]
    scale = small / (sum(lacking) or 1)
    fill = _bin(F.col("middle"), [scale * x for x in accumulate(lacking)][:-1])
    sharded = placed.withColumn("shard", F.when(F.col("large"), into).otherwise(fill))
    # A shard's records follow each other within a part: their slots are counted part by part.
    cell = ["shard", "large", "range", "part"]
    ahead = Window.partitionBy("shard").orderBy("large", "range", "part").rowsBetween(Window.unboundedPreceding, -1)
    first = stored(sharded.groupBy(*cell).agg(F.count("*").alias("rows"), F.min("nth").alias("first")).select(
        *cell, (F.coalesce(F.sum("rows").over(ahead), F.lit(0)) - F.col("first")).alias("shift")), "shard-slots")
    return sharded.join(first, cell).withColumn("slot", F.col("nth") + F.col("shift"))


def shard(docs: DataFrame, shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs``.

    Law ``bytes``: shards hold nearly equal sums of sizes. Slots count from 0 in each shard without
    gaps. A null text has no bytes and the checksum of an empty one. Rows equal in id and text are
    interchangeable. Reruns over the same files agree. ``grown_shard`` is null, as one more shard moves records between
    all shards. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    records = stored(docs.select("doc_id", record_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                                 F.xxhash64(text).alias("order"), F.xxhash64("doc_id").alias("tie"),
                                 F.monotonically_increasing_id().alias("row")), "shard-sizes")
    return _shards(records, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def sharded_rows(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` with all columns, and the shard and slot of each row.

    Columns that ``docs`` has under these names, in any case, are replaced. Null texts count as empty; equal rows are
    interchangeable.
    """
    numbered, row = numbered_rows(docs)
    place = free_name(numbered, "place")
    records = stored(numbered.select(F.col(row).alias("row"), record_size(F.col("text")).alias("size"),
                                     F.xxhash64(F.coalesce("text", F.lit(""))).alias("order"),
                                     F.xxhash64("doc_id").alias("tie")), "shard-sizes")
    found = _shards(records, shards).select(F.col("row").alias(row), F.struct("shard", "slot").alias(place))
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return numbered.join(found, row).select(*kept, F.col(f"{place}.shard").cast("int").alias("shard"), F.col(f"{place}.slot").alias("slot"))
