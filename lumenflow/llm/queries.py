"""The corpus jobs with their production settings: ``(spark, data_dir) -> DataFrame``.

Each runs one operator over a whole table of the data folder and returns one
row per document, page or answer. Large outputs (texts, ids, payloads) stand
in the result as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm.contamination import find_contamination
from lumenflow.llm.languages import fit_languages, language_of
from lumenflow.llm.licences import scan_licences
from lumenflow.llm.minhash import similar_document_groups
from lumenflow.llm.mixing import count_words, mix_sources
from lumenflow.llm.nearest import nearest_vectors
from lumenflow.llm.repeated_passages import remove_repeated_passages
from lumenflow.llm.simhash import near_duplicate_groups
from lumenflow.llm.token_files import count_tokens, read_token_shards, write_token_shards
from lumenflow.llm.token_rollups import TokenLedger
from lumenflow.llm.web_archives import read_archives, write_archives
from lumenflow.sources.tables import read_table

# Shares of forms of text and of languages in the training mix.
MIX_WEIGHTS = {"form": {"note": 1.0, "article": 3.0, "book": 2.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_levels() -> dict[str, Column]:
    """The mixing tree: form of text by length, then language, then source."""
    size = F.length("text")
    form = F.when(size < 1_000, "note").when(size < 10_000, "article").when(size.isNotNull(), "book")
    return {"form": form, "lang": F.col("lang"), "source": F.col("source")}


def held_out(key: str = "doc_id") -> Column:
    """The fifth of the documents that no language model learns from."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5)) == 0


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals by source, language and tokenizer version.

    Documents are loaded with their count of words, then revised to the ids
    of the BPE tokenizer. Documents without any text are deleted.
    """
    docs = read_table(spark, data_dir, "documents")
    path = tokenizer_path()
    changes = docs.select(F.col("doc_id").alias("key"), "source", "lang", "text")
    ledger = TokenLedger(spark)
    ledger.apply("load", changes.select("*", F.lit("insert").alias("op"), F.lit("words").alias("version"), count_words("text").alias("tokens")))
    ledger.apply("upgrade", changes.select("*", F.lit("revise").alias("op"), F.lit("word_bpe_49k").alias("version"), count_tokens(path, "text").alias("tokens")))
    ledger.apply("clean", changes.filter("text is null or text = ''").select("*", F.lit("delete").alias("op"), F.lit(None).cast("string").alias("version"), F.lit(0).alias("tokens")))
    return ledger.totals()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, with a digest of the items' ids."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages as web archive records, after a round trip through packages."""
    records = read_archives(write_archives(read_table(spark, data_dir, "pages")))
    return records.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its passages of 35 words or more that occur elsewhere, as a digest."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the token-id shards, read back from the files."""
    shards = write_token_shards(read_table(spark, data_dir, "documents"), tokenizer_path())
    return read_token_shards(shards).withColumnRenamed("key", "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the training mix, with how often each is read."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, mix_levels(), MIX_WEIGHTS)
    return mixed.select("doc_id", *[level.alias(name) for name, level in mix_levels().items()], count_words("text").alias("n_words"), "epochs")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language_of(fit_languages(docs.filter(~held_out())), "text")
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.shares").alias("shares"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of documents that share at least 80 % of their two-word shingles."""
    return similar_document_groups(read_table(spark, data_dir, "documents"))
