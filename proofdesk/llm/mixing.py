"""Mixing sources to target weights by hash thresholds.

Every source gets a budget of words. A source whose budget is r times its size is taken whole
floor(r) times, and once more for the documents whose hash lies below a threshold. The threshold
comes from histograms: words are summed by source and hash bucket, the bucket in which the budget
runs out is found, and only that bucket is split into finer ones, three times over. No rows are
sorted, and what a smaller budget takes is always part of what a larger one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofdesk.llm.rows import free_name
from proofdesk.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
# A hash has LEVELS * BUCKET_BITS bits; each level splits one bucket into 2**BUCKET_BITS.
BUCKET_BITS = 12
LEVELS = 3


def word_count(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def position(doc_id: Column, text: Column) -> Column:
    """A document's place in its source, from 0 to 2**36 - 1; a function of id and text alone."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - LEVELS * BUCKET_BITS)


def targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, size).

    Sources by code point, null last, weigh 5, 2, 1, repeating. They share the sum of all sizes by
    weight; no target exceeds 3 times its source's size, and what is cut is shared by weight among
    the rest. In order of size per weight, the sources that are cut come first; the first that
    isn't sets the words per weight of all that follow.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit(list(WEIGHTS)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1)
    limit = F.col("source_size") * float(MOST_REPEATS)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    shared = (sources.withColumn("weight", weight)
                     .withColumn("rate", left / F.sum("weight").over(onward))
                     .withColumn("rate", F.when(limit >= F.col("rate") * F.col("weight"), F.col("rate")))
                     .withColumn("order", F.row_number().over(by_limit)))
    rate = F.min_by("rate", F.when(F.col("rate").isNotNull(), F.col("order"))).over(everything)
    return shared.select("source", "source_size",
                         F.least(limit, F.coalesce(rate * F.col("weight"), limit)).alias("target"))


def thresholds(sized: DataFrame) -> DataFrame:
    """(source, source_size, target, whole, below) from ``sized`` (source, size, position): each
    document is taken ``whole`` times, and once more where its position is less than ``below``."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stored(targets(sized).withColumn("whole", whole).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("below")), "mix-targets")
    for level in range(1, LEVELS + 1):
        bucket = F.shiftright("position", (LEVELS - level) * BUCKET_BITS)
        known = state.select(F.col("source").alias("_source"), "below", "budget")
        sums = (sized.withColumn("bucket", bucket)
                     .join(known, F.col("source").eqNullSafe(F.col("_source"))
                           & (F.shiftright("bucket", BUCKET_BITS) == F.col("below")))
                     .groupBy("_source", "budget", "bucket").agg(F.sum("size").alias("size")))
        running = sums.withColumn("reached", F.sum("size").over(Window.partitionBy("_source").orderBy("bucket")))
        cut = (running.where(F.col("reached") > F.col("budget")).groupBy("_source")
                      .agg(F.min("bucket").alias("bucket"),
                           F.min_by("size", "bucket").alias("inside"), F.min("reached").alias("reached")))
        state = stored(
            state.drop("inside").join(cut, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .select("source", "source_size", "target", "whole",
                         F.coalesce(F.col("budget") - (F.col("reached") - F.col("inside")), F.lit(0.0)).alias("budget"),
                         F.coalesce("bucket", F.shiftleft("below", BUCKET_BITS)).alias("below"),
                         F.coalesce("inside", F.lit(0)).alias("inside")), f"mix-level{level}")
    # The last bucket is one document or copies of it; take it if that comes nearer to the target.
    nearer = (F.col("budget") * 2 > F.col("inside")) & (F.col("whole") < MOST_REPEATS)
    return state.select("source", "source_size", "target", "whole",
                        (F.col("below") + F.when(nearer, 1).otherwise(0)).alias("below"))


def copies(place: Column) -> Column:
    """How often a document at ``place`` is taken, beside its source's ``whole`` and ``below``."""
    return F.col("whole") + F.when(place < F.col("below"), 1).otherwise(0)


def mix(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``: its words, those of
    its source, the source's target, and the words that the mix takes of it, repeats counted.

    Null and empty texts have no words; null is a source of its own. Rows equal in id and text are
    taken alike. Reruns agree. Other columns are ignored.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               position(F.col("doc_id"), F.col("text")).alias("position")), "mix-sizes")
    found = thresholds(sized).withColumnRenamed("source", "_source")
    return (sized.join(found, F.col("source").eqNullSafe(F.col("_source")))
                 .select("doc_id", "size", "source_size", "target",
                         (F.col("size") * copies(F.col("position"))).cast("long").alias("taken")))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows repeated or left out, columns unchanged. Rows without
    words, null texts among them, weigh nothing; they follow the same thresholds. Equal rows are taken alike."""
    place = position(F.col("doc_id"), F.col("text"))
    sized = stored(docs.select("source", word_count(F.col("text")).alias("size"), place.alias("position")),
                   "mix-sizes")
    limits = free_name(docs, "limits")
    found = stored(thresholds(sized), "mix-thresholds").select(F.struct("source", "whole", "below").alias(limits))
    taken = F.col(f"{limits}.whole") + F.when(place < F.col(f"{limits}.below"), 1).otherwise(0)
    return (docs.join(found, docs["source"].eqNullSafe(F.col(f"{limits}.source")))
                .withColumn(limits, F.explode(F.array_repeat(F.lit(0), taken.cast("int"))))
                .select(*docs.columns))
