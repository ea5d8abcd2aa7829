"""Catalog jobs over the raw movie export (``movie_catalog``).

The export is all text. ``typed_catalog`` turns it into documents (title,
year, genre list, votes, availability); ``catalog_documents`` keeps one per
movie id; the token and postings tables derived from those documents feed
every search job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.functions import coerce
from lumenflow.operators import aggregates, relational, search, text, udfs
from lumenflow.sources.paths import fresh_dir
from lumenflow.sources.tables import read_table

ID = "movie_id"
SEARCH_FIELDS = ("title", "description")
NO_GENRES = "(no genres listed)"


def raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_catalog")


# ------------------------------------------------------------------- ingest

def typed_catalog_of(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed documents from raw export rows; identical repeated rows count once."""
    content = F.trim(F.col("content"))
    dated = content.rlike(r"\(\d{4}\)$")
    year = F.when(dated, F.regexp_extract(content, r"\((\d{4})\)$", 1).cast("long"))
    title = F.when(dated, F.trim(F.regexp_replace(content, r"\(\d{4}\)$", ""))).otherwise(content)
    genre = F.when(F.col("genres") == NO_GENRES, F.array().cast("array<string>")).otherwise(
        F.split(F.col("genres"), r"\|", -1))
    rows = raw.distinct() if distinct else raw
    return rows.select(
        ID, title.alias("title"), year.alias("year"), genre.alias("genre"),
        coerce.to_long(F.col("votes")).alias("votes"),
        coerce.to_boolean(F.col("available")).alias("available"), "description")


def typed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_catalog_of(raw_catalog(spark, data_dir))


def catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed document per movie id; if rows share an id, the greatest content wins.

    The result stays hash-partitioned by movie id, so per-document windows
    over it (token positions and offsets) need no further shuffle.
    """
    raw = raw_catalog(spark, data_dir)
    cols = raw.columns
    one = (raw.groupBy(ID).agg(F.max(F.struct("content", *[c for c in cols if c not in (ID, "content")]))
                               .alias("_r"))
           .select(ID, *[F.col(f"_r.{c}").alias(c) for c in cols if c != ID]))
    return typed_catalog_of(one.select(*cols), distinct=False)


def ingest_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed catalog as a table (helper columns dropped) and read it back."""
    out = fresh_dir(spark, "typed_catalog")
    typed_catalog(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


INGEST_MOVIE_CATALOG_SQL = r"""
SELECT movie_id,
       CASE WHEN regexp_matches(trim(content), '\(\d{4}\)$') THEN trim(regexp_replace(trim(content), '\(\d{4}\)$', '')) ELSE trim(content) END AS title,
       CASE WHEN regexp_matches(trim(content), '\(\d{4}\)$') THEN CAST(regexp_extract(trim(content), '\((\d{4})\)$', 1) AS BIGINT) END AS year,
       CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genre,
       TRY_CAST(trim(votes) AS BIGINT) AS votes,
       CASE WHEN lower(trim(available)) IN ('true', 'on', 'yes', 'y', '1') THEN true
            WHEN lower(trim(available)) IN ('false', 'off', 'no', 'n', '0') THEN false END AS available,
       description
FROM (SELECT DISTINCT * FROM movie_catalog)
"""


def catalog_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed column: total, blank, converted and failed raw values (one scan)."""
    return coerce.coercion_report(raw_catalog(spark, data_dir),
                                  {"votes": coerce.to_long, "available": coerce.to_boolean})


CATALOG_COERCION_REPORT_SQL = """
SELECT 'votes' AS column_name, count(*) AS total,
       count(*) FILTER (WHERE votes IS NULL OR trim(votes) = '') AS blank,
       count(*) FILTER (WHERE TRY_CAST(trim(votes) AS BIGINT) IS NOT NULL) AS converted,
       count(*) FILTER (WHERE NOT (votes IS NULL OR trim(votes) = '') AND TRY_CAST(trim(votes) AS BIGINT) IS NULL) AS failed
FROM movie_catalog
UNION ALL
SELECT 'available', count(*),
       count(*) FILTER (WHERE available IS NULL OR trim(available) = ''),
       count(*) FILTER (WHERE lower(trim(available)) IN ('true', 'on', 'yes', 'y', '1', 'false', 'off', 'no', 'n', '0')),
       count(*) FILTER (WHERE NOT (available IS NULL OR trim(available) = '')
                        AND lower(trim(available)) NOT IN ('true', 'on', 'yes', 'y', '1', 'false', 'off', 'no', 'n', '0'))
FROM movie_catalog
"""


# -------------------------------------------------------------- aggregates

def description_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count of descriptions split on single spaces, every row counted."""
    return aggregates.word_count(raw_catalog(spark, data_dir), "description", " ")


DESCRIPTION_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (SELECT unnest(string_split(description, ' ')) AS word FROM movie_catalog)
WHERE word <> '' GROUP BY word
"""


def vote_weighted_year_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote-weighted mean release year per genre, by integer division toward zero."""
    rows = (typed_catalog(spark, data_dir)
            .where(F.col("year").isNotNull() & F.col("votes").isNotNull())
            .select(F.explode("genre").alias("genre"), "year", "votes"))
    return rows.groupBy("genre").agg(
        udfs.weighted_average_expr(F.col("year"), F.col("votes")).alias("weighted_year"))


VOTE_WEIGHTED_YEAR_BY_GENRE_SQL = """
WITH t AS (""" + INGEST_MOVIE_CATALOG_SQL + """),
g AS (SELECT unnest(genre) AS genre, year, votes FROM t WHERE year IS NOT NULL AND votes IS NOT NULL)
SELECT genre, CASE WHEN sum(votes) <> 0 THEN CAST(trunc(sum(CAST(year AS HUGEINT) * votes) / sum(votes)) AS BIGINT) END AS weighted_year
FROM g GROUP BY genre
"""


# ----------------------------------------------------------------- filters

def genre_term_filter(spark: SparkSession, data_dir: str, values=("Comedy",)) -> DataFrame:
    docs = typed_catalog(spark, data_dir)
    return relational.term_filter(docs, "genre", list(values)).select(ID, "title", "genre")


GENRE_TERM_FILTER_SQL = ("WITH t AS (" + INGEST_MOVIE_CATALOG_SQL + ") "
                         "SELECT movie_id, title, genre FROM t WHERE list_contains(genre, 'Comedy')")


def exact_genre_set(spark: SparkSession, data_dir: str, values=("Comedy",)) -> DataFrame:
    docs = typed_catalog(spark, data_dir)
    return relational.exact_set_filter(docs, "genre", list(values)).select(ID, "title", "genre")


EXACT_GENRE_SET_SQL = ("WITH t AS (" + INGEST_MOVIE_CATALOG_SQL + ") "
                       "SELECT movie_id, title, genre FROM t WHERE list_sort(list_distinct(genre)) = ['Comedy']")


def votes_range_filter(spark: SparkSession, data_dir: str, gt=None, gte=100, lt=None, lte=1000,
                       exists_only: bool = False) -> DataFrame:
    docs = typed_catalog(spark, data_dir)
    if exists_only:
        return docs.where(F.col("votes").isNotNull()).select(ID, "votes")
    return relational.range_filter(docs, "votes", gt, gte, lt, lte).select(ID, "votes")


VOTES_RANGE_FILTER_SQL = ("WITH t AS (" + INGEST_MOVIE_CATALOG_SQL + ") "
                          "SELECT movie_id, votes FROM t WHERE votes >= 100 AND votes <= 1000")


def genre_exists_filter(spark: SparkSession, data_dir: str, negate: bool = False) -> DataFrame:
    docs = typed_catalog(spark, data_dir).select(ID, relational.exists_flag("genre").alias("exists"))
    return docs.where(~F.col("exists")) if negate else docs


GENRE_EXISTS_FILTER_SQL = ("WITH t AS (" + INGEST_MOVIE_CATALOG_SQL + ") "
                           "SELECT movie_id, coalesce(len(list_filter(genre, lambda x: x IS NOT NULL)) > 0, false) AS exists FROM t")


def title_pattern_filter(spark: SparkSession, data_dir: str, kind: str = "prefix",
                         pattern: str = "ma") -> DataFrame:
    toks = catalog_token_table(spark, data_dir).where(F.col("field") == "title")
    return toks.where(relational.pattern_match(F.col("term"), kind, pattern)).select(ID, "term").distinct()


def paginate_catalog(spark: SparkSession, data_dir: str, start: int = 0, size: int = 10,
                     condition: Column | None = None) -> DataFrame:
    docs = typed_catalog(spark, data_dir)
    if condition is not None:
        docs = docs.where(condition)
    page = relational.paginate(docs, [F.col("votes").desc_nulls_last(), F.col(ID)], start, size)
    return page.select(ID, "title", "votes", "position", "total_hits")


PAGINATE_CATALOG_SQL = ("WITH t AS (" + INGEST_MOVIE_CATALOG_SQL + ") "
                        "SELECT movie_id, title, votes, row_number() OVER (ORDER BY votes DESC NULLS LAST, movie_id) - 1 AS position, "
                        "count(*) OVER () AS total_hits FROM t ORDER BY votes DESC NULLS LAST, movie_id LIMIT 10")


def genre_terms_lookup(spark: SparkSession, data_dir: str, lookup_id: str | None = None) -> DataFrame:
    """Documents sharing a genre with the lookup document (default: the smallest movie id)."""
    docs = typed_catalog(spark, data_dir)
    target = (F.lit(lookup_id) if lookup_id is not None
              else docs.agg(F.min(ID)).scalar())
    lookup = docs.where(F.col(ID) == target).select(F.explode("genre").alias("g")).distinct()
    # the lookup values are one document's genres, a small bounded set
    hits = docs.select(ID, F.explode("genre").alias("g")).join(F.broadcast(lookup), "g", "left_semi")
    return hits.select(ID).distinct()


GENRE_TERMS_LOOKUP_SQL = ("WITH t AS (" + INGEST_MOVIE_CATALOG_SQL + "), "
                          "l AS (SELECT DISTINCT unnest(genre) AS g FROM t WHERE movie_id = (SELECT min(movie_id) FROM t)) "
                          "SELECT DISTINCT movie_id FROM (SELECT movie_id, unnest(genre) AS g FROM t) WHERE g IN (SELECT g FROM l)")


# -------------------------------------------------------- tokens, postings

def catalog_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard tokens of the title and description of every catalog document.

    Tokenizing is CPU-bound per document, so the documents are spread over
    the cluster's cores by id first (a shuffle of the documents, not of their
    tokens); adaptive execution would otherwise pack a small catalog into one
    task.
    """
    docs = catalog_documents(spark, data_dir).repartition(text.task_count(spark), ID)
    return text.tokenize_standard(text.fields_long(docs, ID, SEARCH_FIELDS), ID)


def catalog_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_token_table(spark, data_dir).select(
        ID, "field", "term", "position", "start_offset", "end_offset", "type")


def postings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.build_postings(catalog_token_table(spark, data_dir), ID)


def catalog_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the postings and store them ordered by term; returns the stored table."""
    out = fresh_dir(spark, "catalog_postings")
    text.write_postings(postings_of(spark, data_dir), out)
    return spark.read.parquet(out)


def catalog_english_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = catalog_token_table(spark, data_dir).where(F.col("field") == "description")
    return text.english_terms(toks, ID)


def title_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = catalog_documents(spark, data_dir)
    return text.fingerprint_groups(docs, ID, "title")


# ------------------------------------------------------------------ search

DEFAULT_QUERY = "wuri rariloha"


def match_search(spark: SparkSession, data_dir: str, field: str = "description",
                 query: str = DEFAULT_QUERY, operator: str = "or",
                 minimum_should_match: float | None = None, size: int = 10) -> DataFrame:
    scores = search.match(postings_of(spark, data_dir), ID, field, query, operator, minimum_should_match)
    return search.top_hits(scores, ID, size).select(ID, "score", "rank")


def explain_match_score(spark: SparkSession, data_dir: str, field: str = "description",
                        query: str = DEFAULT_QUERY, operator: str = "or",
                        minimum_should_match: float | None = None) -> DataFrame:
    return search.explain_match(postings_of(spark, data_dir), ID, field, query, operator,
                                minimum_should_match)


def phrase_search(spark: SparkSession, data_dir: str, field: str = "description",
                  query: str = "niyoqu wuri", slop: int = 0) -> DataFrame:
    return search.phrase(postings_of(spark, data_dir), ID, field, query, slop)


def fuzzy_search(spark: SparkSession, data_dir: str, field: str = "description",
                 term: str = "niyoku", edits: int | None = None) -> DataFrame:
    return search.fuzzy(postings_of(spark, data_dir), ID, field, term, edits)


def multi_field_search(spark: SparkSession, data_dir: str, query: str = "the wuri",
                       boosts: dict[str, float] | None = None, mode: str = "best_fields",
                       tie_breaker: float = 0.0, size: int = 10) -> DataFrame:
    boosts = boosts or {"title": 2.0, "description": 1.0}
    scores = search.multi_match(postings_of(spark, data_dir), ID, query, boosts, SEARCH_FIELDS,
                                mode, tie_breaker)
    return search.top_hits(scores, ID, size).select(ID, "score", "rank")


def cross_fields_search(spark: SparkSession, data_dir: str, query: str = "the wuri",
                        operator: str = "or", size: int = 10) -> DataFrame:
    scores = search.cross_fields(postings_of(spark, data_dir), ID, query, SEARCH_FIELDS, operator)
    return search.top_hits(scores, ID, size).select(ID, "score", "rank")


def prefix_search(spark: SparkSession, data_dir: str, field: str = "title", query: str = "the ma",
                  mode: str = "phrase_prefix", max_expansions: int = 50) -> DataFrame:
    return search.prefix_match(postings_of(spark, data_dir), ID, field, query, mode, max_expansions)


def default_bool_query() -> search.BoolQuery:
    C = search.Clause
    return search.BoolQuery(must=[C("description", "wuri")], should=[C("title", "the", boost=2.0)],
                            must_not=[C("description", "zolo")])


def bool_search(spark: SparkSession, data_dir: str, query: search.BoolQuery | None = None,
                size: int = 10) -> DataFrame:
    scores = (query or default_bool_query()).scores(postings_of(spark, data_dir), ID)
    return search.top_hits(scores, ID, size).select(ID, "score", "rank")


def boosting_demote(spark: SparkSession, data_dir: str, positive: str = "wuri", negative: str = "niyoqu",
                    field: str = "description", negative_boost: float = 0.5) -> DataFrame:
    p = postings_of(spark, data_dir)
    return search.demote(search.match(p, ID, field, positive), search.match(p, ID, field, negative),
                         ID, negative_boost)


def dis_max_search(spark: SparkSession, data_dir: str, query: str = "the wuri",
                   tie_breaker: float = 0.0) -> DataFrame:
    p = postings_of(spark, data_dir)
    return search.dis_max([search.match(p, ID, f, query) for f in SEARCH_FIELDS], ID, tie_breaker)


def votes_rescore(spark: SparkSession, data_dir: str, query: str | None = None, field: str = "description",
                  factor: float = 1.0, modifier: str = "log1p", max_boost: float | None = None,
                  boost_mode: str = "multiply") -> DataFrame:
    """Rescore matches (or every document) by vote count."""
    docs = catalog_documents(spark, data_dir)
    base = (search.match(postings_of(spark, data_dir), ID, field, query) if query
            else search.constant_score(docs, ID))
    return search.field_value_score(base, docs, ID, "votes", factor, modifier, 0.0, max_boost, boost_mode)


VOTES_RESCORE_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY content DESC, genres DESC, votes DESC, available DESC, description DESC) AS rn
                         FROM movie_catalog) WHERE rn = 1)
SELECT movie_id, 1.0 * log10(1 + coalesce(TRY_CAST(trim(votes) AS DOUBLE), 0)) AS score FROM t
"""


def year_decay_score(spark: SparkSession, data_dir: str, origin: int = 2000, scale: float = 10.0,
                     offset: float = 0.0, decay: float = 0.5, curve: str = "gauss") -> DataFrame:
    docs = catalog_documents(spark, data_dir)
    return search.decay_score(docs, ID, "year", origin, scale, offset, decay, curve)


def random_order_score(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return search.random_score(catalog_documents(spark, data_dir), ID, seed)


RANDOM_ORDER_SCORE_SQL = """
SELECT DISTINCT movie_id, CAST(('0x' || left(md5('42:' || movie_id), 16))::UBIGINT AS DOUBLE) / 18446744073709551616.0 AS score
FROM movie_catalog
"""


# ------------------------------------------------------------- suggestions

def description_vocabulary(spark: SparkSession, data_dir: str, postings: DataFrame | None = None) -> DataFrame:
    from lumenflow.operators import suggest
    return suggest.vocabulary(postings if postings is not None else postings_of(spark, data_dir), "description")


def term_suggestions_for(spark: SparkSession, data_dir: str, inputs: DataFrame, mode: str = "missing",
                         size: int = 5, postings: DataFrame | None = None) -> DataFrame:
    """Spelling suggestions from the description vocabulary for a table of input texts."""
    from lumenflow.operators import suggest
    return suggest.suggest_terms(description_vocabulary(spark, data_dir, postings), inputs, "text", mode, size)


def phrase_suggestions_for(spark: SparkSession, data_dir: str, phrases: DataFrame, max_errors: int = 2,
                           confidence: float = 1.0, size: int = 3) -> DataFrame:
    """Whole-phrase corrections of ``(phrase_id, phrase)`` rows against the descriptions."""
    from lumenflow.operators import suggest
    tokens = catalog_token_table(spark, data_dir)
    return suggest.suggest_phrases(description_vocabulary(spark, data_dir), tokens, ID, "description",
                                   phrases, max_errors, confidence, size)


def title_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion entries: typed titles with their genres as contexts and votes as weight."""
    docs = typed_catalog(spark, data_dir)
    return docs.select(F.col(ID).alias("id"), F.col("title").alias("input"),
                       F.array_distinct("genre").alias("contexts"), F.col("votes").alias("weight"))


def title_completion_for(spark: SparkSession, data_dir: str, requests: DataFrame, n: int = 5) -> DataFrame:
    """Titles completing each (prefix, context) request, best ``n`` by votes."""
    from lumenflow.operators import suggest
    out = suggest.complete_prefix(title_entries(spark, data_dir), requests, n)
    return out.select("prefix", "context", F.col("id").alias(ID), F.col("input").alias("title"),
                      F.col("rank").cast("int"))


def batch_search_for(spark: SparkSession, data_dir: str, queries: DataFrame,
                     postings: DataFrame | None = None) -> DataFrame:
    """Ranked hits of many match queries ``(query_id, field, text, size)`` at once."""
    return search.batch_match(postings if postings is not None else postings_of(spark, data_dir), ID, queries)


# Reference SQL for the token, postings and search jobs: the documents, the
# standard tokens (positions only) and the postings, as DuckDB statements.
CATALOG_POSTINGS_CTE = r"""
WITH docs AS (
  SELECT movie_id, CASE WHEN regexp_matches(trim(content), '\(\d{4}\)$') THEN trim(regexp_replace(trim(content), '\(\d{4}\)$', ''))
                        ELSE trim(content) END AS title, description
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY content DESC, genres DESC, votes DESC,
                                     available DESC, description DESC) AS rn FROM movie_catalog) WHERE rn = 1),
fields AS (SELECT movie_id, 'title' AS field, title AS txt FROM docs UNION ALL
           SELECT movie_id, 'description', description FROM docs),
toks AS (SELECT movie_id, field, list_transform(regexp_extract_all(txt, '[\p{L}\p{N}_]+(?:[''’.][\p{L}\p{N}_]+)*'), x -> lower(x)) AS t FROM fields),
tokens AS (SELECT movie_id, field, unnest(t) AS term, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position FROM toks),
per_doc AS (SELECT field, term, movie_id, CAST(count(*) AS INTEGER) AS tf, list_sort(list(position)) AS positions
            FROM tokens GROUP BY ALL),
lengths AS (SELECT movie_id, field, CAST(sum(tf) AS INTEGER) AS field_length FROM per_doc GROUP BY ALL),
stats AS (SELECT field, count(*) AS doc_count, avg(field_length) AS avg_field_length FROM lengths GROUP BY field),
dfs AS (SELECT field, term, count(*) AS df FROM per_doc GROUP BY ALL),
postings AS (SELECT p.field, p.term, p.movie_id, p.tf, p.positions, l.field_length, d.df, s.doc_count, s.avg_field_length
             FROM per_doc p JOIN lengths l USING (movie_id, field) JOIN dfs d USING (field, term) JOIN stats s USING (field)),
scored AS (SELECT *, ln(1 + (doc_count - df + 0.5) / (df + 0.5)) AS idf,
                  ln(1 + (doc_count - df + 0.5) / (df + 0.5)) * tf * 2.2
                  / (tf + 1.2 * (0.25 + 0.75 * field_length / avg_field_length)) AS term_score FROM postings)
""".replace("x -> lower(x)", "lambda x: lower(x)")

CATALOG_POSTINGS_SQL = CATALOG_POSTINGS_CTE + """
SELECT field, term, movie_id, tf, positions, field_length, df, doc_count, avg_field_length FROM postings
"""

MATCH_SEARCH_SQL = CATALOG_POSTINGS_CTE + """
SELECT movie_id, score, CAST(row_number() OVER (ORDER BY score DESC, movie_id) AS INTEGER) AS rank FROM (
  SELECT movie_id, sum(term_score) AS score FROM scored
  WHERE field = 'description' AND term IN ('wuri', 'rariloha') GROUP BY movie_id)
ORDER BY score DESC, movie_id LIMIT 10
"""

EXPLAIN_MATCH_SCORE_SQL = CATALOG_POSTINGS_CTE + """
SELECT movie_id, term, tf, df, doc_count, field_length, avg_field_length, idf, term_score FROM scored
WHERE field = 'description' AND term IN ('wuri', 'rariloha')
"""

FUZZY_SEARCH_SQL = CATALOG_POSTINGS_CTE + """
SELECT movie_id, term AS matched_term, CAST(levenshtein(term, 'niyoku') AS INTEGER) AS distance FROM postings
WHERE field = 'description' AND levenshtein(term, 'niyoku') <= 2
"""

PHRASE_SEARCH_SQL = CATALOG_POSTINGS_CTE + """
SELECT a.movie_id, count(*) AS matches FROM tokens a JOIN tokens b
  ON a.movie_id = b.movie_id AND a.field = b.field AND b.position = a.position + 1
WHERE a.field = 'description' AND a.term = 'niyoqu' AND b.term = 'wuri' GROUP BY a.movie_id
"""

TITLE_PATTERN_FILTER_SQL = CATALOG_POSTINGS_CTE + """
SELECT DISTINCT movie_id, term FROM tokens WHERE field = 'title' AND starts_with(term, 'ma')
"""

DIS_MAX_SEARCH_SQL = CATALOG_POSTINGS_CTE + """
SELECT movie_id, max(s) AS score FROM (
  SELECT movie_id, field, sum(term_score) AS s FROM scored WHERE term IN ('the', 'wuri') GROUP BY ALL)
GROUP BY movie_id
"""

MULTI_FIELD_SEARCH_SQL = CATALOG_POSTINGS_CTE + """
SELECT movie_id, score, CAST(row_number() OVER (ORDER BY score DESC, movie_id) AS INTEGER) AS rank FROM (
  SELECT movie_id, max(s * CASE field WHEN 'title' THEN 2.0 ELSE 1.0 END) AS score FROM (
    SELECT movie_id, field, sum(term_score) AS s FROM scored WHERE term IN ('the', 'wuri') GROUP BY ALL)
  GROUP BY movie_id)
ORDER BY score DESC, movie_id LIMIT 10
"""

BOOSTING_DEMOTE_SQL = CATALOG_POSTINGS_CTE + """
SELECT p.movie_id, CASE WHEN n.movie_id IS NOT NULL THEN p.s * 0.5 ELSE p.s END AS score FROM
  (SELECT movie_id, sum(term_score) AS s FROM scored WHERE field = 'description' AND term = 'wuri' GROUP BY 1) p
  LEFT JOIN (SELECT DISTINCT movie_id FROM scored WHERE field = 'description' AND term = 'niyoqu') n USING (movie_id)
"""


def page_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed terms of raw web pages: tags stripped, standard tokens, English stop words dropped."""
    pages = read_table(spark, data_dir, "pages").repartition(text.task_count(spark), "page_id")
    docs = text.fields_long(pages, "page_id", ["html"])
    return text.analyze_corpus(docs, "page_id").select("page_id", "term", "position", "start_offset",
                                                       "end_offset", "type")
