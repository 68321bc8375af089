"""Secrets in texts, with a random forest to tell them from other long tokens.

Every run of 16 or more characters that keys and tokens are made of, with a digit in it, is a candidate, and
so is every value that is assigned to a name such as password, whatever its length and characters.
A random forest judges it by its length, its changes between kinds of characters, how much of it
dictionary words cover, the path of its document and the words around it, and so removes
order numbers, identifiers, encoded words and fillers such as None from the findings.

Without reviewed findings, the forest learns from the names that values are assigned to, but never sees
those names: it learns what such values look like, so it also finds keys that stand alone.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofdesk.session import stored

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=\-]{16,}")
AROUND = 40
# Bounds of what the forest learns from: findings of each kind, and values of each text that are assigned to other names.
SAMPLE_FINDINGS, SAMPLE_OTHERS = 4000, 20
# A dictionary word makes up at least this share of all words, so there are at most 100,000, ...
LEAST_SHARE = 1e-5
# ... and stands in texts of at least so many of 64 classes by hash, which copies of one text can't fill.
LEAST_CLASSES = 3
TREES, DEPTH = 30, 6
# A leaf holds more than two findings in both forms, so that single wrong labels decide nothing.
LEAF = 6
LEAST_CHANCE = 0.5

NAMES = ("token", "secret", "password", "passwd", "pwd", "api_key", "apikey", "api-key", "access_key", "private_key", "auth",
         "credential", "bearer")
ASSIGNED = re.compile(rf"(?:{'|'.join(NAMES)})[\"']?\s*(?:=>|[:=])\s*[\"']?$", re.IGNORECASE)
# A value after a colon or equals sign: in quotes, or up to a blank or closing mark. It is only looked at, so that a
# value that is an assignment itself is searched too.
VALUE = re.compile(r"""[:=]>?(?=\s*(?:"([^"\n]+)"|'([^'\n]+)'|((?!=)[^\s"',;)\]}<>]*[^\s"',;)\]}<>.])))""")
TRIAL_PATHS = re.compile(r"test|example|sample|mock|fixture|doc|spec|demo", re.IGNORECASE)
FOUND = pa.list_(pa.struct([("start", pa.int64()), ("value", pa.string()), ("before", pa.string()), ("after", pa.string()),
                            ("judged", pa.bool_())]))


def candidates_in(text: str | None) -> list[dict]:
    """The candidates of a text, and some values assigned to other names, which are not ``judged`` but learned from."""
    text = text or ""
    ends = {m.start(): m.end() for m in CANDIDATE.finditer(text) if any("0" <= c <= "9" for c in m[0])}
    others = {}
    for m in VALUE.finditer(text):
        start, end = m.span(m.lastindex)
        (ends if ASSIGNED.search(text[max(0, start - AROUND):start]) else others)[start] = end
    drawn = sorted(others.keys() - ends.keys(), key=lambda at: (zlib.crc32(text[at:others[at]].encode()), at))[:SAMPLE_OTHERS]
    return [{"start": start, "value": text[start:end], "before": text[max(0, start - AROUND):start],
             "after": text[end:end + AROUND], "judged": start in ends}
            for start, end in sorted((ends | {at: others[at] for at in drawn}).items())]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, path, start, value, before, after, judged) for what ``candidates_in`` finds in the whole texts of ``docs``."""
    @F.arrow_udf("array<struct<start: bigint, value: string, before: string, after: string, judged: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([candidates_in(t.as_py()) for t in texts], FOUND)
    return (docs.select("doc_id", F.col(path).alias("path"), find(F.col("text")).alias("found"))
                .where(F.size("found") > 0).select("doc_id", "path", F.inline("found")))


def assigned_to_secret(before: Column) -> Column:
    """1 where a value is assigned to a name such as token or password, else 0: the label of a finding where no
    reviewed ones are at hand."""
    return before.rlike("(?i)" + ASSIGNED.pattern).cast("double")


def dictionary(docs: DataFrame) -> frozenset[str]:
    """Words of 4 to 12 letters that are common in the texts of ``docs``."""
    in_class = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("text"), F.lit(64)).cast("int"))
    words = docs.where("text is not null").select(in_class.alias("class"), F.explode(
        F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\p{L})(\p{L}{4,12}+)(?!\p{L})"))).alias("word"))
    counts = stored(words.groupBy("word").agg(F.count("*").alias("places"), F.bit_or("class").alias("classes"))
                         .where(F.bit_count("classes") >= LEAST_CLASSES).select("word", "places"), "word-counts")
    total = counts.agg(F.sum("places")).first()[0] or 0
    return frozenset(r["word"] for r in counts.where(F.col("places") >= LEAST_SHARE * total).collect())


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def measure(value: str, path: str | None, before: str, after: str, words: frozenset[str], named: bool) -> list[float]:
    """What the forest sees of a candidate. ``named``: whether it sees the words around it."""
    size, kinds = len(value), [_kind(c) for c in value]
    changes = Counter(zip(kinds, kinds[1:]))
    lowered, covered, at = value.lower(), 0, 0
    while at < size:
        step = next((n for n in range(12, 3, -1) if lowered[at:at + n] in words), 0)
        covered, at = covered + step, at + (step or 1)
    counts = Counter(value).values()
    # The assignment itself, its name and quotes, is left out: it may have made the label.
    near = f"{ASSIGNED.sub('', before)} {after}".lower()
    around = [float(any(n in near for n in NAMES)), float(bool(TRIAL_PATHS.search(near)))] if named else [-1.0, -1.0]
    return [float(size), kinds.count(0) / size, kinds.count(1) / size, kinds.count(2) / size,
            sum(n for (a, b), n in changes.items() if a != b) / size, changes[0, 1] / size, changes[1, 1] / size,
            -sum(n / size * math.log2(n / size) for n in counts), covered / size,
            float(bool(path and TRIAL_PATHS.search(path))), float((path or "").count("/")), *around]


def measured(found: DataFrame, words: frozenset[str], named: Column) -> DataFrame:
    """``found`` with a vector of measures (column features)."""
    @F.arrow_udf("array<double>")
    def measures(value: pa.Array, path: pa.Array, before: pa.Array, after: pa.Array, named: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (value, path, before, after, named)))
        return pa.array([measure(v, p, b, a, words, n) for v, p, b, a, n in rows], pa.list_(pa.float64()))
    return found.withColumn("features", array_to_vector(measures("value", F.col("path").cast("string"), "before", "after", named)))


def train(labelled: DataFrame, words: frozenset[str]) -> RandomForestClassificationModel | None:
    """A forest from ``labelled`` findings (value, path, before, after, label 1.0 or 0.0), at most SAMPLE_FINDINGS of each
    label. Each is shown with and without the words around it, so that neither decides alone. None if a label is missing."""
    order = F.xxhash64("value", "before")
    kinds = [labelled.where(F.col("label") == k).orderBy(order, "value", "before", "after").limit(SAMPLE_FINDINGS) for k in (0.0, 1.0)]
    sample = stored(measured(kinds[0].unionByName(kinds[1]).withColumn("named", F.explode(F.lit([True, False]))),
                             words, F.col("named")).select("features", "label"), "secret-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=LEAF, seed=1).fit(sample)


def secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """(doc_id, start, value, chance) for every secret in ``docs`` (doc_id, text and a path): its offset in characters and
    the forest's chance that it is one.

    ``labelled`` are reviewed findings as in ``train``; without any, candidates assigned to telling names are
    taken as real, other candidates and values assigned to other names as false. If these are all of one kind, candidates keep that label. Null
    and empty texts have no findings; repeated rows repeat theirs.
    """
    found = stored(candidates(docs, path), "secret-candidates")
    own = found.withColumn("label", assigned_to_secret(F.col("before")))
    words = dictionary(docs)
    forest = train(own if labelled is None else labelled, words)
    if forest is None:
        judged = own.where("judged").withColumn("chance", F.col("label"))
    else:
        judged = forest.transform(measured(found.where("judged"), words, F.lit(True))).withColumn("chance", vector_to_array("probability")[1])
    return judged.where(F.col("chance") >= LEAST_CHANCE).select("doc_id", "start", "value", "chance")
