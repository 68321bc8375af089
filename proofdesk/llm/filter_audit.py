"""What filters do to each other: the rows that each removes, in every order of applying them.

Every row has a failure mask, one bit per filter. The rows of a part are counted by mask, so a part is a few
numbers whatever its size. From these a decision diagram is built: each level asks one filter, a node's two
children hold the rows that pass and fail it, leaves hold counts, and equal nodes are kept once. Swapping
two neighbouring levels gives the diagram of another order, so a chain of such swaps visits all orders. In each,
the path of rows that pass everything shows, step by step, how many are left and how many go.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What the filters of documents ask: words, their variety, capitals and symbols.
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
DOCUMENT_FILTERS = "ABCDE"


class Diagram:
    """A decision diagram over failure masks whose leaves are tuples of counts; ``order`` names its levels."""

    def __init__(self, filters: Sequence[str], counts: dict[int, tuple[int, ...]]):
        self.order = list(filters)
        self.children: list[tuple] = []
        self.totals: list[tuple[int, ...]] = []
        self._known: dict[tuple, int] = {}
        nothing = tuple(0 for _ in next(iter(counts.values())))

        def built(level: int, mask: int) -> int:
            if level == len(filters):
                return self._kept(("leaf", counts.get(mask, nothing)))
            return self._kept((built(level + 1, mask), built(level + 1, mask | 1 << level)))
        self.root = built(0, 0)

    def _kept(self, node: tuple) -> int:
        """The number of a node; equal nodes have one number."""
        if node not in self._known:
            self._known[node] = len(self.children)
            self.children.append(node)
            leaf = node[0] == "leaf"
            self.totals.append(node[1] if leaf else tuple(map(sum, zip(*(self.totals[n] for n in node)))))
        return self._known[node]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next; nodes below stay as they are."""
        done: dict[tuple[int, int], int] = {}

        def turned(node: int, above: int) -> int:
            if (node, above) not in done:
                passed, failed = self.children[node]
                if above:
                    done[node, above] = self._kept((turned(passed, above - 1), turned(failed, above - 1)))
                else:
                    done[node, above] = self._kept(tuple(
                        self._kept(pair) for pair in zip(self.children[passed], self.children[failed])))
            return done[node, above]
        self.root = turned(self.root, level)
        self.order[level:level + 2] = reversed(self.order[level:level + 2])

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """(filter, counts kept, counts removed) along the path of rows that pass."""
        node = self.root
        for name in self.order:
            node, failed = self.children[node]
            yield name, self.totals[node], self.totals[failed]


def swaps(number: int) -> Iterator[int]:
    """Levels to swap with the next, one after the other, so that ``number`` levels take every order once: the last
    one travels to and fro through each order of the others."""
    if number < 2:
        return
    down = True
    for between in [*swaps(number - 1), None]:
        yield from range(number - 2, -1, -1) if down else range(number - 1)
        if between is not None:
            yield between + down
        down = not down


def _audited(cells: pd.DataFrame, filters: Sequence[str], marks: Sequence[str]) -> pd.DataFrame:
    """All orders and steps of one part from its counts by mask."""
    counts = {int(mask): tuple(map(int, row)) for mask, *row in cells[["mask", "rows", *marks]].itertuples(index=False)}
    diagram = Diagram(filters, counts)
    rows = []
    for level in [None, *swaps(len(filters))]:
        if level is not None:
            diagram.swap(level)
        order = "".join(diagram.order)
        rows += [(order, step, name, kept[0], *removed) for step, (name, kept, removed) in enumerate(diagram.steps(), 1)]
    found = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", *(f"{m}_lost" for m in marks)])
    # A filter that comes first removes all that fail it; one that comes last, those that fail nothing else.
    fails = found[found.step == 1].groupby("filter").removed.first()
    found["redundant"] = found["filter"].map(fails) - found.removed
    found["unique_fails"] = found["filter"].map(found[found.step == len(filters)].groupby("filter").removed.first())
    found["shapley"] = found.groupby("filter").removed.transform("sum")
    return found.assign(part=cells["part"].iloc[0])


def audit(cells: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of ``filters`` (one letter each) and step.

    ``cells`` holds part, mask (bit i: fails filter i), rows, and for each of ``marks`` the marked rows among them;
    a (part, mask) may repeat. Returns part, filter_order, step (from 1), filter, kept (rows left after the step), removed,
    redundant (fail this filter but went earlier), unique_fails (fail no other filter), ``<mark>_lost`` (marked
    rows removed here) and shapley (what the filter removes, summed over all orders). Null is a part of its own. A part
    needs a row of ``cells``, if only with zero rows. The number of orders is the factorial of that of filters.
    """
    summed = cells.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("rows", *marks)])
    counts = ["kept", "removed", "redundant", "unique_fails", *(f"{m}_lost" for m in marks), "shapley"]
    schema = f"part string, filter_order string, step int, filter string, {', '.join(f'{c} long' for c in counts)}"
    names = [c.split()[0] for c in schema.split(", ")]
    return summed.groupBy("part").applyInPandas(lambda part: _audited(part, filters, marks)[names], schema)


def text_failures(text: Column) -> Column:
    """The failure mask of a text under the first four filters: few words, few distinct words, many capitals, symbols."""
    words = F.filter(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), lambda w: w != "")
    found = F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    def mask(counted):
        fails = (counted["words"] < LEAST_WORDS,
                 100 * counted["distinct"] < LEAST_DISTINCT_PERCENT * counted["words"],
                 100 * capitals > MOST_CAPITALS_PERCENT * F.length(text),
                 text.rlike(SYMBOLS))
        return sum(F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails))
    return F.transform(F.array(found), mask)[0]


def document_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part (their language, null as empty text) and failure mask, as ``audit`` takes them.

    The fifth filter removes copies: texts that a smaller doc_id has too, in any part. A null text is an empty one. A
    null doc_id counts as greater than all others; rows that share the smallest id of a text all pass. ``labels`` (doc_id,
    quality, toxic) mark good and toxic documents; of several labels of a document any may mark it. Extra columns
    are ignored.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("text_key"),
                       text_failures(text).alias("mask")).join(marks, "doc_id", "left")
    # Copies are counted before they meet: first by id, then by text and kind, so no text gathers all its rows.
    kind = ["text_key", "mask", "part", "good", "toxic"]
    place = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"))
    by_kind = (rows.groupBy(*kind, "doc_id").count()
                   .groupBy(*kind).agg(F.min(place).alias("first"), F.min_by("count", place).alias("at_first"),
                                       F.sum("count").alias("all")))
    least = F.min("first").over(Window.partitionBy("text_key"))
    originals = F.when(F.col("first") == least, F.col("at_first")).otherwise(0)
    copy = 1 << DOCUMENT_FILTERS.index("E")
    sides = F.array(F.struct(F.col("mask"), F.col("originals").alias("rows")),
                    F.struct((F.col("mask") + copy).alias("mask"), (F.col("all") - F.col("originals")).alias("rows")))
    counted = by_kind.withColumn("originals", originals).select("part", "good", "toxic", F.explode(sides).alias("side"))
    marked = lambda name: F.when(F.col(name), F.col("side.rows")).otherwise(0).alias(name)
    return counted.select("part", "side.mask", "side.rows", marked("good"), marked("toxic"))
