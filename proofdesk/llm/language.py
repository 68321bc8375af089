"""The language of a text, by compression.

For each language, a few hundred passages are the raw-content dictionary of a Zstandard compressor.
A text is encoded with every dictionary; the language whose dictionary makes it smallest explains it
best. Long texts are encoded in blocks, so that a text does not become its own dictionary. If the
runner-up comes near, a slower search for matches decides; if it still is, the text is rejected.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofdesk.session import stored

# Bound of the sample that dictionaries are made of: passages per language and characters of each.
PASSAGES = 400
PASSAGE_CHARS = 300
BLOCK = 2048
FAST, THOROUGH = zstandard.STRATEGY_GREEDY, zstandard.STRATEGY_BTLAZY2
UNKNOWN = "und"
# Least lead over the runner-up, as a share of the smallest size, for a text to be accepted.
LEAST_MARGIN = 0.002

NOT_LETTERS = re.compile(r"[\W\d_]+")
RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("margin", pa.float64()), ("accepted", pa.bool_())])


def letters(text: str | None) -> bytes:
    """Lower-case words of letters, one blank between them."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Signs such as ½ count as parts of words, but are no letters.
    return words.encode("utf-8", "surrogatepass") if any(map(str.isalpha, words)) else b""


def dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary per language from ``labelled`` (text, lang): distinct passages picked by their hash, at most
    PASSAGES of PASSAGE_CHARS characters each. Rows with a null are left out."""
    rows = labelled.where("text is not null and lang is not null")
    # Copies count once, or a language of many copies would get few passages.
    passages = stored(rows.select("lang", F.substring("text", 1, PASSAGE_CHARS).alias("passage")).distinct()
                          .withColumn("pick", F.shiftrightunsigned(F.xxhash64("passage"), 11) / F.lit(float(1 << 53))), "language-passages")
    sizes = passages.groupBy("lang").count()
    # Twice the passages wanted are drawn, so that the exact choice works on few rows.
    drawn = passages.join(F.broadcast(sizes), "lang").where(F.col("pick") * F.col("count") < 2 * PASSAGES + 20)
    first = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "passage"))
    chosen = drawn.withColumn("nth", first).where(F.col("nth") <= PASSAGES).orderBy("lang", "nth").collect()
    found: dict[str, list[bytes]] = {}
    for row in chosen:
        found.setdefault(row["lang"], []).append(letters(row["passage"]))
    return {lang: b" ".join(parts) for lang, parts in found.items() if any(parts)}


def compressors(known: dict[str, bytes], strategy: int) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    settings = zstandard.ZstdCompressionParameters(
        strategy=strategy, min_match=4, window_log=18, chain_log=16, hash_log=16, search_log=3, target_length=16,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    for lang, content in known.items():
        content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=settings)
        made[lang] = zstandard.ZstdCompressor(dict_data=content, compression_params=settings)
    return made


def _encoded(plain: bytes, coders: dict[str, zstandard.ZstdCompressor]) -> tuple[list[tuple[int, str]], float]:
    """The size with each language's dictionary, least first, and the lead of the first."""
    blocks = [plain[i:i + BLOCK] for i in range(0, len(plain), BLOCK)]
    sizes = sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders.items())
    return sizes, (sizes[1][0] - sizes[0][0]) / sizes[0][0] if len(sizes) > 1 else 1.0


def classify_text(text: str | None, coders: list[dict[str, zstandard.ZstdCompressor]], least_margin: float) -> dict:
    """One row of ``RESULT`` for a text; ``coders`` from the fastest to the most thorough."""
    plain = letters(text)
    if not plain or not coders[0]:
        return {"lang": UNKNOWN, "score": 0.0, "margin": 0.0, "accepted": False}
    for search in coders:
        sizes, margin = _encoded(plain, search)
        if margin >= 10 * least_margin:
            break
    score = 1 / sum(math.exp(-50 * (size / sizes[0][0] - 1)) for size, _ in sizes)
    return {"lang": sizes[0][1], "score": score, "margin": margin, "accepted": margin >= least_margin}


def language(text: Column, known: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> Column:
    """A struct for each text: lang, the language that explains it best; score from 0 to 1; margin, the lead
    over the runner-up; accepted, false if that is too narrow. A null text or one without letters is ``und``
    and not accepted. Ties go to the first language by name."""
    @F.arrow_udf("struct<lang: string, score: double, margin: double, accepted: boolean>")
    def classify(texts: pa.Array) -> pa.Array:
        coders = [compressors(known, s) for s in (FAST, THOROUGH)]
        return pa.array([classify_text(t.as_py(), coders, least_margin) for t in texts], RESULT)
    return classify(text)


def held_out() -> Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def accepted_rows(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language is unknown or too close to another, null and empty texts among
    them; columns unchanged. Equal texts are treated alike."""
    known = dictionaries(docs.where(~held_out()))
    return docs.where(language(F.col("text"), known)["accepted"])
