"""From raw documents to token-id shards of the training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of
the table ``documents`` and ``sf_dir`` is the data folder with further tables.
All stages but the last return rows of the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm.contamination import drop_contaminated
from lumenflow.llm.languages import UNKNOWN, fit_languages, language_of
from lumenflow.llm.mixing import mix_sources
from lumenflow.llm.queries import MIX_WEIGHTS, held_out, mix_levels, tokenizer_path
from lumenflow.llm.simhash import drop_near_duplicates
from lumenflow.llm.stored import stored, take_small_batches
from lumenflow.llm.token_files import read_token_shards, write_token_shards
from lumenflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents in which no language is found; those in several languages stay, whatever their shares.

    Null texts and texts without a letter go. Every row is judged alone, repeated ones too.
    """
    take_small_batches(spark)
    found = language_of(fit_languages(docs.filter(~held_out())), "text")
    kept = docs.select(F.struct("*").alias("doc"), found.alias("found")).filter(F.col("found.lang") != UNKNOWN)
    return kept.select("doc.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, and of repeated rows one."""
    take_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark; without any benchmark all stay."""
    take_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents to the target weights; one that is read in several epochs has a row for each.

    A group without a target weight, null among them, has weight 1.
    """
    copies = "_epochs"
    while copies in docs.columns:
        copies += "_"
    mixed = mix_sources(docs, mix_levels(), MIX_WEIGHTS, copies=copies)
    return mixed.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).drop(copies)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token-id shards; returns each document's place in them. Null texts have an end id only."""
    take_small_batches(spark)
    return read_token_shards(write_token_shards(docs, tokenizer_path())).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", identify_language),
    ("near duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mix", mix),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
