"""The corpus operators applied to whole tables; each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofdesk.llm import (alignment, decontamination, filter_audit, language, licenses, mixing, neighbours, packing, pages, secrets, sharding,
                           simhash, toxicity)
from proofdesk.sources.tables import scan_table


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint over 4-word shingles and its group of near duplicates."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    return groups.select("doc_id", simhash.hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    return mixing.mix(scan_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of 24 and the slot in it for each document; shards hold nearly equal bytes."""
    return sharding.shard(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]), shards=24)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages that documents hold, word for word or with other values filled in."""
    return decontamination.leaks(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                                 scan_table(spark, tables_dir, "benchmark"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices and identifier tags of every document."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return docs.select("doc_id", licenses.scan(docs).alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four in five of them."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    known = language.dictionaries(docs.where(~language.held_out()))
    found = docs.select("doc_id", language.held_out().alias("held_out"), language.language(F.col("text"), known).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin",
                        "found.accepted")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document and its offending passages, learned from three in four labels."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = scan_table(spark, tables_dir, "labels", ["doc_id", "toxic"])
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    found = docs.select("doc_id", toxicity.held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score",
                        F.when(F.col("found.score") >= toxicity.THRESHOLD, 1).otherwise(0).alias("predicted"), "found.spans")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    vectors = scan_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, wanted=20)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    table = scan_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    found = table.select("page_id", "url", pages.main_text(F.col("html"), pages.train(table)).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets that documents hold, without order numbers and other long tokens."""
    return secrets.secrets(scan_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place for every document, cut where it is longer, in sequences of 4096 tokens."""
    docs = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    cut = packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), length=4096, end=1)
    return packing.pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), length=4096)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove, by language, in each of their 120 orders."""
    cells = filter_audit.document_cells(scan_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"]),
                                        scan_table(spark, tables_dir, "labels", ["doc_id", "quality", "toxic"]))
    return filter_audit.audit(cells, filter_audit.DOCUMENT_FILTERS, ["good", "toxic"])


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer match in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.alignment(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                               os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
