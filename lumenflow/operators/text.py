"""Corpus analysis: token tables, postings, English terms and title fingerprints.

A document table ``(id, field, text)`` becomes a token table ``(id, field,
term, position, start_offset, end_offset, type)``. Offsets are code-point
offsets into the field, derived from the running length of the separators
and tokens before each token; positions count tokens from 0, a token longer
than the maximum length being cut into pieces that each take a position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenflow.functions import porter
from lumenflow.functions.text import (ENGLISH_STOP_WORDS, MAX_TOKEN_LENGTH, TOKEN_PATTERN,
                                      fold_accents, separator_list, strip_possessive)


def fields_long(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """``(id, field, text)`` rows, one per document and field."""
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("text"))
                                  for f in fields]))
    return docs.select(F.col(id_col), stacked.alias("_f")).select(id_col, "_f.field", "_f.text")


def task_count(spark: SparkSession) -> int:
    """Tasks for work that is slow per row: the configured shuffle partitions, and one per core at least."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def tokenize_standard(docs: DataFrame, id_col: str, max_length: int = MAX_TOKEN_LENGTH) -> DataFrame:
    """Standard tokens of ``(id, field, text)`` rows, with positions, offsets and types."""
    pairs = docs.select(
        id_col, "field",
        F.arrays_zip(F.regexp_extract_all(F.col("text"), F.lit(TOKEN_PATTERN), 0).alias("tok"),
                     F.slice(separator_list(F.col("text")), 1,
                             F.greatest(F.size(separator_list(F.col("text"))) - 1, F.lit(0))).alias("sep"))
        .alias("_pairs"))
    toks = pairs.select(id_col, "field", F.posexplode("_pairs").alias("_i", "_p")).select(
        id_col, "field", "_i", F.col("_p.tok").alias("tok"),
        (F.char_length("_p.sep") + F.char_length("_p.tok")).alias("_span"),
        F.char_length("_p.tok").alias("_len"))
    w = Window.partitionBy(id_col, "field").orderBy("_i")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    pieces = F.ceil(F.col("_len") / max_length).cast("int")
    located = toks.select(
        id_col, "field", "tok", "_len",
        (F.sum("_span").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_len")).alias("_start"),
        F.coalesce(F.sum(pieces).over(before), F.lit(0)).alias("_pos0"),
        pieces.alias("_np"))
    cut = located.select(id_col, "field", "tok", "_len", "_start", "_pos0",
                         F.explode(F.sequence(F.lit(0), F.col("_np") - 1)).alias("_k"))
    term = F.lower(F.substring("tok", F.col("_k") * max_length + 1, max_length))
    start = F.col("_start") + F.col("_k") * max_length
    return cut.select(
        id_col, "field", term.alias("term"),
        (F.col("_pos0") + F.col("_k")).cast("int").alias("position"),
        start.cast("int").alias("start_offset"),
        F.least(start + max_length, F.col("_start") + F.col("_len")).cast("int").alias("end_offset"),
        F.when(term.rlike("^[0-9]+$"), F.lit("<NUM>")).otherwise(F.lit("<ALPHANUM>")).alias("type"))


def build_postings(tokens: DataFrame, id_col: str) -> DataFrame:
    """The term-to-document table with frequencies, positions and corpus statistics.

    One row per (field, term, id): tf, sorted positions, field_length, df,
    doc_count and avg_field_length. Per-field statistics are a tiny table
    (one row per field); field lengths and document frequencies are
    aggregates of the per-document rows, joined on (id, field) and (field, term).
    The per-document rows are checkpointed (an action) before the joins.
    """
    per_doc = tokens.groupBy("field", "term", id_col).agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.sort_array(F.collect_list("position")).alias("positions"))
    # three consumers read the per-document rows; checkpointing them to the shared
    # checkpoint folder tokenizes the corpus once instead of three times
    per_doc = per_doc.checkpoint()
    lengths = per_doc.groupBy(id_col, "field").agg(F.sum("tf").cast("int").alias("field_length"))
    field_stats = lengths.groupBy("field").agg(F.count(F.lit(1)).alias("doc_count"),
                                               F.avg("field_length").alias("avg_field_length"))
    dfs = per_doc.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    return (per_doc.join(lengths, [id_col, "field"])
            .join(dfs, ["field", "term"])
            .join(F.broadcast(field_stats), "field")
            .select("field", "term", id_col, "tf", "positions", "field_length", "df", "doc_count",
                    "avg_field_length"))


def write_postings(postings: DataFrame, path: str) -> None:
    """Store postings range-partitioned and sorted by (field, term).

    Sorted files let term lookups skip row groups by their min/max statistics.
    """
    (postings.repartitionByRange("field", "term").sortWithinPartitions("field", "term")
     .write.parquet(path))


def english_terms(tokens: DataFrame, id_col: str,
                  stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """English analysis: possessives removed, stop words dropped (positions keep gaps), stemmed.

    Stemming runs once per distinct word of the vocabulary and is joined back.
    """
    words = (tokens.select(id_col, "position", strip_possessive(F.col("term")).alias("word"))
             .where(~F.col("word").isin(*stop_words)))
    vocab = words.select("word").distinct()
    stems = vocab.select("word", porter.stem_udf("word").alias("term"))
    return words.join(stems, "word").select(id_col, "position", "term")


def remove_stopwords(tokens: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Drop stop-word tokens; the remaining tokens keep their positions."""
    return tokens.where(~F.col("term").isin(*stop_words))


def fingerprint_groups(docs: DataFrame, id_col: str, field: str) -> DataFrame:
    """Group records whose field shares a fingerprint.

    Fingerprint: lower-case, fold accents, tokenize, de-duplicate, sort in
    code-point order and join with one space. Records without tokens are
    skipped.
    """
    folded = fold_accents(F.lower(F.col(field)))
    toks = F.array_sort(F.array_distinct(
        F.regexp_extract_all(folded, F.lit(TOKEN_PATTERN), 0)))
    keyed = (docs.select(id_col, F.array_join(F.transform(toks, lambda t: F.lower(t)), " ").alias("fingerprint"))
             .where(F.col("fingerprint") != ""))
    return keyed.groupBy("fingerprint").agg(
        F.sort_array(F.collect_list(id_col)).alias(f"{id_col}s"),
        F.count(F.lit(1)).alias("cnt"))


# Presets of the pattern tokenizer: how a field is split into tokens.
PATTERN_PRESETS = {
    "simple": r"\p{L}+",
    "whitespace": r"\S+",
    "pattern": r"[^\W_]+|_+",
}


def tokenize_pattern(docs: DataFrame, id_col: str, preset: str = "pattern", pattern: str | None = None,
                     lowercase: bool = True) -> DataFrame:
    """Tokens of ``(id, field, text)`` rows by a preset or a separator pattern, with positions.

    'simple' keeps letter runs, 'whitespace' splits on white space,
    'keyword' keeps the whole value as one token, 'pattern' splits on
    ``pattern`` (default: runs of non-word characters). Simple and pattern
    tokens are lower-cased unless ``lowercase`` is False.
    """
    text = F.col("text")
    if preset == "keyword":
        toks = F.array(text)
    elif pattern is not None or preset == "pattern":
        sep = pattern or r"\W+"
        toks = F.filter(F.split(text, sep, -1), lambda t: t != "")
    else:
        toks = F.regexp_extract_all(text, F.lit(PATTERN_PRESETS[preset]), 0)
    if lowercase and preset != "keyword" and preset != "whitespace":
        toks = F.transform(toks, lambda t: F.lower(t))
    return docs.select(id_col, "field", F.posexplode(toks).alias("position", "term")).select(
        id_col, "field", "term", F.col("position").cast("int"))


def strip_html(text):
    """Character filter: drop tags and decode the common entities."""
    no_tags = F.regexp_replace(F.regexp_replace(text, r"(?is)<(script|style)[^>]*>.*?</\1>", " "), r"<[^>]*>", " ")
    out = no_tags
    for entity, ch in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                       ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(ch))
    return out


def analyze_corpus(docs: DataFrame, id_col: str, strip_tags: bool = True,
                   stop_words: Sequence[str] = ENGLISH_STOP_WORDS, synonyms: DataFrame | None = None) -> DataFrame:
    """Char filter, standard tokenizer, then lower-case, stop-word and synonym filters, in that order.

    ``synonyms`` is a ``(term, synonym)`` table; each synonym is added at its
    term's position.
    """
    if strip_tags:
        docs = docs.withColumn("text", strip_html(F.col("text")))
    toks = remove_stopwords(tokenize_standard(docs, id_col), stop_words)
    if synonyms is None:
        return toks
    extra = toks.join(synonyms, "term").select(id_col, "field", F.col("synonym").alias("term"), "position",
                                          "start_offset", "end_offset", F.lit("SYNONYM").alias("type"))
    return toks.unionByName(extra)
