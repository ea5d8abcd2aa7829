"""Ranked search over a postings table.

Scoring operators return ``(id, score)`` DataFrames that compose by joins and
unions. A postings table (see ``text.build_postings``) holds one row per
(field, term, id) with tf, positions, field_length, df, doc_count and
avg_field_length, so a query reads only the rows of its own terms (a filter
pushed into the scan of term-sorted files) and never the documents.

BM25 per field, summed over matched query terms:

    idf   = ln(1 + (doc_count - df + 0.5) / (df + 0.5))
    score = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * field_length / avg_field_length))

with k1 = 1.2 and b = 0.75 (Robertson and Zaragoza, 2009).
"""

from __future__ import annotations

import fnmatch
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenflow.functions.text import MAX_TOKEN_LENGTH, TOKEN_PATTERN

K1 = 1.2
B = 0.75

_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def analyze(text: str) -> list[str]:
    """Standard analysis of a query string (lower-cased tokens, long ones cut)."""
    out = []
    for tok in _TOKEN_RE.findall(text or ""):
        tok = tok.lower()
        out.extend(tok[i:i + MAX_TOKEN_LENGTH] for i in range(0, len(tok), MAX_TOKEN_LENGTH))
    return out


def _unique(seq):
    seen, out = set(), []
    for x in seq:
        if x not in seen:
            seen.add(x)
            out.append(x)
    return out


def idf_expr() -> Column:
    return F.log(1 + (F.col("doc_count") - F.col("df") + 0.5) / (F.col("df") + 0.5))


def bm25_expr() -> Column:
    tf = F.col("tf")
    norm = 1 - B + B * F.col("field_length") / F.col("avg_field_length")
    return idf_expr() * tf * (K1 + 1) / (tf + K1 * norm)


def term_scores(postings: DataFrame, id_col: str, field_name: str, terms: Sequence[str]) -> DataFrame:
    """One row per (document, matched term) with the parts of its BM25 score."""
    hits = postings.where((F.col("field") == field_name) & F.col("term").isin(*terms))
    return hits.select(id_col, "term", "tf", "df", "doc_count", "field_length", "avg_field_length",
                       idf_expr().alias("idf"), bm25_expr().alias("term_score"))


def required_matches(n_terms: int, operator: str = "or", minimum_should_match: float | None = None) -> int:
    if operator == "and":
        return n_terms
    if minimum_should_match is not None:
        return max(1, math.floor(minimum_should_match * n_terms))
    return 1


def match(postings: DataFrame, id_col: str, field_name: str, text: str, operator: str = "or",
          minimum_should_match: float | None = None) -> DataFrame:
    """Documents matching an analysed query on one field, with their BM25 score."""
    terms = _unique(analyze(text))
    if not terms:
        return postings.sparkSession.createDataFrame([], f"{id_col} string, score double")
    need = required_matches(len(terms), operator, minimum_should_match)
    scored = (term_scores(postings, id_col, field_name, terms).groupBy(id_col)
              .agg(F.sum("term_score").alias("score"), F.count(F.lit(1)).alias("_m")))
    return scored.where(F.col("_m") >= need).select(id_col, "score")


def explain_match(postings: DataFrame, id_col: str, field_name: str, text: str, operator: str = "or",
                  minimum_should_match: float | None = None) -> DataFrame:
    """The per-term rows behind :func:`match`, for the documents it returns."""
    terms = _unique(analyze(text))
    parts = term_scores(postings, id_col, field_name, terms)
    matched = match(postings, id_col, field_name, text, operator, minimum_should_match).select(id_col)
    return parts.join(matched, id_col, "left_semi")


def top_hits(scores: DataFrame, id_col: str, size: int = 10, group: Sequence[str] = ()) -> DataFrame:
    """Best ``size`` rows by score (ties by id) with rank 1..size, per group if given."""
    order = [F.col("score").desc(), F.col(id_col)]
    if not group:
        top = scores.orderBy(*order).limit(size)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*group).orderBy(*order)
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= size)


def constant_score(docs: DataFrame, id_col: str, condition: Column | None = None,
                   boost: float = 1.0) -> DataFrame:
    """A fixed score for every document passing a filter (``match_all`` when no filter)."""
    kept = docs if condition is None else docs.where(condition)
    return kept.select(id_col, F.lit(float(boost)).alias("score"))


# ------------------------------------------------------------------ phrases

def _query_positions(postings, id_col, field_name, terms):
    """Per document holding every distinct query term: a term -> positions map."""
    distinct = _unique(terms)
    hits = postings.where((F.col("field") == field_name) & F.col("term").isin(*distinct))
    grouped = hits.groupBy(id_col).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "positions"))).alias("_pos"),
        F.count(F.lit(1)).alias("_n"))
    return grouped.where(F.col("_n") == len(distinct)).drop("_n")


def _has_match(start: int, lists: list[list[int]], terms: list[str], slop: int) -> bool:
    """Whether positions can be chosen with the first at ``start`` within ``slop``."""
    k = len(lists)
    for low in range(start - slop, start + 1):
        high = low + slop
        cands = [[p for p in lists[i] if low <= p - i <= high] for i in range(k)]
        cands[0] = [start] if start in cands[0] else []
        if any(not c for c in cands):
            continue
        # distinct positions for repeated terms: bipartite matching by augmenting paths
        owner: dict[tuple[str, int], int] = {}

        def assign(i, seen):
            for p in cands[i]:
                key = (terms[i], p)
                if key in seen:
                    continue
                seen.add(key)
                if key not in owner or assign(owner[key], seen):
                    owner[key] = i
                    return True
            return False

        if all(assign(i, set()) for i in range(k)):
            return True
    return False


def _phrase_counter(terms: list[str], slop: int):
    @F.pandas_udf(T.LongType())
    def count_matches(pos: pd.Series) -> pd.Series:
        out = []
        for m in pos:
            d = dict(m) if not isinstance(m, dict) else m
            lists = [sorted(int(p) for p in d[t]) for t in terms]
            out.append(sum(1 for s in lists[0] if _has_match(s, lists, terms, slop)))
        return pd.Series(out, dtype="int64")
    return count_matches


def phrase(postings: DataFrame, id_col: str, field_name: str, text: str, slop: int = 0) -> DataFrame:
    """Documents holding the query terms in order within ``slop`` moves; ``matches`` per document.

    Slop 0 is checked with array expressions per start position; a positive
    slop needs a small search over candidate positions per document, done in
    an Arrow-batched function over the positions of the query terms only.
    """
    terms = analyze(text)
    if not terms:
        return postings.sparkSession.createDataFrame([], f"{id_col} string, matches long")
    docs = _query_positions(postings, id_col, field_name, terms)
    if slop == 0:
        starts = docs.select(id_col, "_pos", F.explode(F.col("_pos")[terms[0]]).alias("_p0"))
        cond = F.lit(True)
        for i, t in enumerate(terms[1:], start=1):
            cond = cond & F.array_contains(F.col("_pos")[t], F.col("_p0") + i)
        return starts.where(cond).groupBy(id_col).agg(F.count(F.lit(1)).alias("matches"))
    counted = docs.select(id_col, _phrase_counter(terms, slop)(F.col("_pos")).alias("matches"))
    return counted.where(F.col("matches") > 0)


# -------------------------------------------------------------------- fuzzy

def auto_edits(term: str) -> int:
    n = len(term)
    return 0 if n <= 2 else 1 if n <= 5 else 2


def fuzzy(postings: DataFrame, id_col: str, field_name: str, term: str, edits: int | None = None) -> DataFrame:
    """Documents holding vocabulary terms within ``edits`` edits of ``term``."""
    term = term.lower()
    edits = auto_edits(term) if edits is None else edits
    vocab = postings.where(F.col("field") == field_name).select("term", id_col)
    near = vocab.where(F.abs(F.char_length("term") - len(term)) <= edits).withColumn(
        "distance", F.levenshtein(F.col("term"), F.lit(term), edits))
    return (near.where(F.col("distance") >= 0)
            .select(id_col, F.col("term").alias("matched_term"), F.col("distance").cast("int")))


# -------------------------------------------------------------- multi-field

def expand_fields(boosts: dict[str, float], available: Sequence[str]) -> dict[str, float]:
    """Resolve wildcard field names against the available fields."""
    out: dict[str, float] = {}
    for pattern, boost in boosts.items():
        for f in available:
            if fnmatch.fnmatchcase(f, pattern):
                out[f] = boost
    return out


def combine_clauses(scored: Sequence[tuple[DataFrame, float]], id_col: str, mode: str,
                    tie_breaker: float = 0.0) -> DataFrame:
    """Combine clause scores per document: 'sum', or 'best' (max + t * rest)."""
    parts = [df.select(id_col, (F.col("score") * boost).alias("score")) for df, boost in scored]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    agg = union.groupBy(id_col).agg(F.max("score").alias("_mx"), F.sum("score").alias("_sum"))
    if mode == "sum":
        return agg.select(id_col, F.col("_sum").alias("score"))
    return agg.select(id_col, (F.col("_mx") + tie_breaker * (F.col("_sum") - F.col("_mx"))).alias("score"))


def multi_match(postings: DataFrame, id_col: str, text: str, boosts: dict[str, float],
                available: Sequence[str], mode: str = "best_fields", tie_breaker: float = 0.0) -> DataFrame:
    fields = expand_fields(boosts, available)
    scored = [(match(postings, id_col, f, text), b) for f, b in fields.items()]
    return combine_clauses(scored, id_col, "sum" if mode == "most_fields" else "best", tie_breaker)


def cross_fields(postings: DataFrame, id_col: str, text: str, fields: Sequence[str],
                 operator: str = "or") -> DataFrame:
    """Score the fields as one: each query term takes its best field score.

    Term statistics are blended across fields by using the largest df of the
    term among them, so a term rare in one field but common in another is
    not over-weighted. With operator 'and' every term must occur in some field.
    """
    terms = _unique(analyze(text))
    hits = postings.where(F.col("field").isin(*fields) & F.col("term").isin(*terms))
    # one row per query term, so broadcasting it is bounded by the query length
    largest_df = hits.groupBy("term").agg(F.max("df").alias("_bdf"))
    blended = hits.join(F.broadcast(largest_df), "term").withColumn("df", F.col("_bdf"))
    per_term = (blended.withColumn("_s", bm25_expr()).groupBy(id_col, "term")
                .agg(F.max("_s").alias("_s")))
    need = len(terms) if operator == "and" else 1
    return (per_term.groupBy(id_col).agg(F.sum("_s").alias("score"), F.count(F.lit(1)).alias("_m"))
            .where(F.col("_m") >= need).select(id_col, "score"))


# ------------------------------------------------------------------- prefix

def prefix_expansions(postings: DataFrame, field_name: str, prefix: str, max_expansions: int = 50) -> list[str]:
    """The first ``max_expansions`` vocabulary terms of a field starting with ``prefix``."""
    vocab = (postings.where((F.col("field") == field_name) & F.col("term").startswith(prefix))
             .select("term").distinct().orderBy("term").limit(max_expansions))
    return [r[0] for r in vocab.collect()]


def prefix_match(postings: DataFrame, id_col: str, field_name: str, text: str,
                 mode: str = "phrase_prefix", max_expansions: int = 50) -> DataFrame:
    """Documents matching a query whose last term is a prefix."""
    terms = analyze(text)
    if not terms:
        return postings.sparkSession.createDataFrame([], f"{id_col} string")
    *head, last = terms
    expansions = prefix_expansions(postings, field_name, last, max_expansions)
    if not expansions and (mode != "bool_prefix" or not head):
        return postings.sparkSession.createDataFrame([], f"{id_col} string")
    in_field = postings.where(F.col("field") == field_name)
    if mode == "bool_prefix" or not head:
        wanted = _unique(head + expansions)
        return in_field.where(F.col("term").isin(*wanted)).select(id_col).distinct()
    hits = in_field.where(F.col("term").isin(*_unique(head + expansions)))
    docs = hits.groupBy(id_col).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "positions"))).alias("_pos"))
    for t in _unique(head):
        docs = docs.where(F.col("_pos")[t].isNotNull())
    starts = docs.select(id_col, "_pos", F.explode(F.col("_pos")[head[0]]).alias("_p0"))
    cond = F.lit(True)
    for i, t in enumerate(head[1:], start=1):
        cond = cond & F.array_contains(F.col("_pos")[t], F.col("_p0") + i)
    last_at = F.col("_p0") + len(head)
    tail = F.exists(F.array(*[F.lit(e) for e in expansions]),
                    lambda e: F.coalesce(F.array_contains(F.col("_pos")[e], last_at), F.lit(False)))
    return starts.where(cond & tail).select(id_col).distinct()


# --------------------------------------------------------------- compound

@dataclass
class Clause:
    """A scored sub-query: a match on one field, or a nested boolean query."""
    field: str | None = None
    text: str | None = None
    operator: str = "or"
    boost: float = 1.0
    bool: "BoolQuery | None" = None

    def scores(self, postings: DataFrame, id_col: str) -> DataFrame:
        if self.bool is not None:
            return self.bool.scores(postings, id_col)
        return match(postings, id_col, self.field, self.text, self.operator)


@dataclass
class BoolQuery:
    must: list[Clause] = field(default_factory=list)
    should: list[Clause] = field(default_factory=list)
    filter: list[Clause] = field(default_factory=list)
    must_not: list[Clause] = field(default_factory=list)
    minimum_should_match: int | None = None

    def scores(self, postings: DataFrame, id_col: str) -> DataFrame:
        """Qualifying documents and their summed clause scores.

        Clause results are tagged and unioned, then one aggregate per document
        counts matched clauses of each kind and sums the boosted scores of
        must and should clauses.
        """
        tagged = []
        for kind, clauses in (("must", self.must), ("should", self.should),
                              ("filter", self.filter), ("must_not", self.must_not)):
            for i, c in enumerate(clauses):
                s = c.scores(postings, id_col)
                tagged.append(s.select(id_col, F.lit(kind).alias("_kind"), F.lit(i).alias("_i"),
                                       (F.col("score") * c.boost).alias("score")))
        msm = self.minimum_should_match
        if msm is None:
            msm = 0 if (self.must or self.filter) else 1
        if msm <= 0 and not (self.must or self.filter):
            # Nothing has to match: every document qualifies unless a must_not clause meets it.
            tagged.append(postings.select(id_col, F.lit("any").alias("_kind"), F.lit(0).alias("_i"),
                                          F.lit(0.0).alias("score")).distinct())
        union = tagged[0]
        for t in tagged[1:]:
            union = union.unionByName(t)
        per_doc = union.groupBy(id_col).agg(
            F.count_distinct(F.when(F.col("_kind") == "must", F.col("_i"))).alias("_must"),
            F.count_distinct(F.when(F.col("_kind") == "filter", F.col("_i"))).alias("_filter"),
            F.count_distinct(F.when(F.col("_kind") == "should", F.col("_i"))).alias("_should"),
            F.count_distinct(F.when(F.col("_kind") == "must_not", F.col("_i"))).alias("_not"),
            F.coalesce(F.sum(F.when(F.col("_kind").isin("must", "should"), F.col("score"))),
                       F.lit(0.0)).alias("score"))
        return per_doc.where(
            (F.col("_must") == len(self.must)) & (F.col("_filter") == len(self.filter))
            & (F.col("_not") == 0) & (F.col("_should") >= msm)).select(id_col, "score")


def demote(positive: DataFrame, negative: DataFrame, id_col: str, factor: float = 0.5) -> DataFrame:
    """Positive matches, their score times ``factor`` when they also match the negative query."""
    neg = negative.select(id_col, F.lit(True).alias("_neg")).distinct()
    return positive.join(neg, id_col, "left").select(
        id_col, F.when(F.col("_neg"), F.col("score") * factor).otherwise(F.col("score")).alias("score"))


def dis_max(clauses: Sequence[DataFrame], id_col: str, tie_breaker: float = 0.0) -> DataFrame:
    return combine_clauses([(c, 1.0) for c in clauses], id_col, "best", tie_breaker)


# ----------------------------------------------------------------- rescoring

_MODIFIERS = {
    "none": lambda x: x,
    "log": lambda x: F.log10(x),
    "log1p": lambda x: F.log10(1 + x),
    "log2p": lambda x: F.log10(2 + x),
    "ln": lambda x: F.log(x),
    "ln1p": lambda x: F.log(1 + x),
    "ln2p": lambda x: F.log(2 + x),
    "square": lambda x: x * x,
    "sqrt": lambda x: F.sqrt(x),
    "reciprocal": lambda x: F.try_divide(F.lit(1.0), x),
}


def field_value_score(base: DataFrame, values: DataFrame, id_col: str, value: str, factor: float = 1.0,
                      modifier: str = "log1p", missing: float = 0.0, max_boost: float | None = None,
                      boost_mode: str = "multiply") -> DataFrame:
    """Rescore ``base`` by a numeric field: modifier(factor * value), capped, then combined.

    Where the modifier has no value (the reciprocal or logarithm of 0), it counts as 0.
    """
    joined = base.join(values.select(id_col, value), id_col, "left")
    x = F.coalesce(F.col(value).cast("double"), F.lit(float(missing))) * factor
    fv = F.coalesce(_MODIFIERS[modifier](x), F.lit(0.0))
    if max_boost is not None:
        fv = F.least(fv, F.lit(float(max_boost)))
    s = F.col("score")
    combined = {"multiply": s * fv, "sum": s + fv, "min": F.least(s, fv), "max": F.greatest(s, fv),
                "replace": fv, "avg": (s + fv) / 2}[boost_mode]
    return joined.select(id_col, combined.alias("score"))


def decay_score(docs: DataFrame, id_col: str, value: str, origin: float, scale: float,
                offset: float = 0.0, decay: float = 0.5, curve: str = "gauss") -> DataFrame:
    """Score 1 at the origin, ``decay`` at ``scale`` beyond the offset, by a chosen curve."""
    dist = F.greatest(F.abs(F.col(value) - origin) - offset, F.lit(0.0))
    if curve == "gauss":
        sigma2 = -scale * scale / (2 * math.log(decay))
        s = F.exp(-dist * dist / (2 * sigma2))
    elif curve == "exp":
        s = F.exp(math.log(decay) / scale * dist)
    else:
        s = F.greatest(F.lit(0.0), (scale / (1 - decay) - dist) / (scale / (1 - decay)))
    return docs.where(F.col(value).isNotNull()).select(id_col, value, s.alias("score"))


def random_score(docs: DataFrame, id_col: str, seed: int) -> DataFrame:
    """A stable pseudo-random score in [0, 1) from MD5 of ``seed:id``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    high = F.conv(F.substring(digest, 1, 16), 16, 10).cast("decimal(20,0)")
    two_64 = F.lit("18446744073709551616").cast("decimal(20,0)")
    return docs.select(id_col, (high / two_64).cast("double").alias("score"))


# -------------------------------------------------------------- many queries

def batch_match(postings: DataFrame, id_col: str, queries: DataFrame) -> DataFrame:
    """Run match queries ``(query_id, field, text, size)`` together; each query's ranked hits.

    Query texts are analysed in Spark, so the query table can be as large as
    needed: one join of query terms with postings, one aggregate per
    (query, document), one ranking per query.
    """
    from lumenflow.functions.text import token_list
    terms = (queries.select("query_id", "field", "size",
                            F.explode(F.array_distinct(token_list(F.col("text")))).alias("term")))
    hits = terms.join(postings, ["field", "term"]).withColumn("_s", bm25_expr())
    scored = hits.groupBy("query_id", id_col, "size").agg(F.sum("_s").alias("score"))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(id_col))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("size"))
            .select("query_id", id_col, "score", "rank"))
