"""Analysis and scoring on small hand-made documents with known results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lumenflow.functions.porter import stem
from lumenflow.operators import search, text

SENTENCE = "The 2 QUICK Brown-Foxes jumped over the lazy dog's bone."


def tokens_of(spark, rows, max_length=255):
    docs = spark.createDataFrame(rows, "id string, body string")
    return text.tokenize_standard(text.fields_long(docs, "id", ["body"]), "id", max_length)


def test_standard_tokens_terms_positions_offsets(spark):
    toks = tokens_of(spark, [("1", SENTENCE)]).orderBy("position").collect()
    assert [t.term for t in toks] == ["the", "2", "quick", "brown", "foxes", "jumped", "over", "the",
                                      "lazy", "dog's", "bone"]
    assert [t.position for t in toks] == list(range(11))
    for t in toks:
        assert SENTENCE[t.start_offset:t.end_offset].lower() == t.term
    assert toks[1].type == "<NUM>" and toks[0].type == "<ALPHANUM>"


def test_long_tokens_are_cut_into_pieces(spark):
    toks = tokens_of(spark, [("1", "ab jumped x")], max_length=5).orderBy("position").collect()
    assert [t.term for t in toks] == ["ab", "jumpe", "d", "x"]
    assert [(t.start_offset, t.end_offset) for t in toks] == [(0, 2), (3, 8), (8, 9), (10, 11)]
    assert [t.position for t in toks] == [0, 1, 2, 3]


def test_english_analysis_drops_stop_words_and_stems(spark):
    toks = tokens_of(spark, [("1", SENTENCE)])
    out = text.english_terms(toks, "id").orderBy("position").collect()
    assert [t.term for t in out] == ["2", "quick", "brown", "fox", "jump", "over", "lazi", "dog", "bone"]
    assert [t.position for t in out] == [1, 2, 3, 4, 5, 6, 8, 9, 10]


@pytest.mark.parametrize("word,expected", [
    ("caresses", "caress"), ("ponies", "poni"), ("cats", "cat"), ("feed", "feed"), ("agreed", "agre"),
    ("plastered", "plaster"), ("motoring", "motor"), ("hopping", "hop"), ("filing", "file"),
    ("happy", "happi"), ("relational", "relat"), ("conditional", "condit"), ("generalization", "gener"),
    ("electrical", "electr"), ("adjustment", "adjust"), ("controlling", "control"), ("rate", "rate")])
def test_porter_stems(word, expected):
    assert stem(word) == expected


def ranking_postings(spark):
    docs = spark.createDataFrame([
        ("1", "Quick brown rabbits", "Brown rabbits are commonly seen."),
        ("2", "Keeping pets healthy", "My quick brown fox eats rabbits on a regular basis.")],
        "id string, title string, body string")
    return text.build_postings(text.tokenize_standard(text.fields_long(docs, "id", ["title", "body"]), "id"), "id")


def test_bm25_reproduces_recorded_scores(spark):
    p = ranking_postings(spark)
    summed = search.combine_clauses([(search.match(p, "id", "title", "Brown fox"), 1.0),
                                     (search.match(p, "id", "body", "Brown fox"), 1.0)], "id", "sum")
    scores = {r.id: r.score for r in summed.collect()}
    assert scores["1"] == pytest.approx(0.90425634, abs=1e-6)
    assert scores["2"] == pytest.approx(0.77041256, abs=1e-6)
    best = search.dis_max([search.match(p, "id", "title", "Brown fox"),
                           search.match(p, "id", "body", "Brown fox")], "id")
    dm = {r.id: r.score for r in best.collect()}
    assert dm["1"] == pytest.approx(0.693147, abs=1e-6)
    assert dm["2"] == pytest.approx(0.770412, abs=1e-6)


def test_explain_parts_sum_to_match_score(spark):
    p = ranking_postings(spark)
    parts = search.explain_match(p, "id", "body", "brown rabbits fox").groupBy("id").agg(F.sum("term_score").alias("s"))
    total = {r.id: r.score for r in search.match(p, "id", "body", "brown rabbits fox").collect()}
    for r in parts.collect():
        assert r.s == pytest.approx(total[r.id])


def test_and_operator_needs_every_term(spark):
    p = ranking_postings(spark)
    assert {r.id for r in search.match(p, "id", "body", "brown fox", "and").collect()} == {"2"}


def brute_phrase_matches(words, query, slop):
    import itertools
    k = len(query)
    pos = [[i for i, w in enumerate(words) if w == q] for q in query]
    starts = set()
    for choice in itertools.product(*pos):
        if len(set(choice)) < k:
            continue
        d = [p - i for i, p in enumerate(choice)]
        if max(d) - min(d) <= slop:
            starts.add(choice[0])
    return len(starts)


@pytest.mark.parametrize("slop", [0, 1, 2])
def test_phrase_matches_equal_brute_force(spark, slop):
    # made-up sentences for the test
    rows = [("1", "a b c a b c b a"), ("2", "b a c"), ("3", "a x b y a b"), ("4", "c c c"), ("5", "a a b b")]
    docs = spark.createDataFrame(rows, "id string, body string")
    p = text.build_postings(text.tokenize_standard(text.fields_long(docs, "id", ["body"]), "id"), "id")
    for q in ["a b", "a b a", "b a", "a a"]:
        got = {r.id: r.matches for r in search.phrase(p, "id", "body", q, slop).collect()}
        want = {i: brute_phrase_matches(t.split(), q.split(), slop) for i, t in rows}
        assert got == {i: n for i, n in want.items() if n > 0}, q


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_matches_equal_brute_force(spark):
    # made-up documents for the test
    rows = [("1", "quick quack quicker"), ("2", "quik brown"), ("3", "uqick"), ("4", "qu")]
    docs = spark.createDataFrame(rows, "id string, body string")
    p = text.build_postings(text.tokenize_standard(text.fields_long(docs, "id", ["body"]), "id"), "id")
    got = {(r.movie_id if hasattr(r, "movie_id") else r.id, r.matched_term, r.distance)
           for r in search.fuzzy(p, "id", "body", "quick").collect()}
    want = {(i, w, levenshtein(w, "quick")) for i, t in rows for w in set(t.split()) if levenshtein(w, "quick") <= 1}
    assert got == want


def test_random_score_is_stable_and_bounded(spark):
    docs = spark.createDataFrame([(str(i),) for i in range(50)], "id string")
    a = {r.id: r.score for r in search.random_score(docs, "id", 3).collect()}
    b = {r.id: r.score for r in search.random_score(docs, "id", 3).collect()}
    assert a == b and all(0 <= s < 1 for s in a.values())
    import hashlib
    d = hashlib.md5(b"3:7").digest()
    assert a["7"] == pytest.approx(int.from_bytes(d[:8], "big") / 2 ** 64)


def test_field_value_factor_log1p_and_cap(spark):
    base = spark.createDataFrame([("a", 2.0), ("b", 2.0), ("c", 2.0)], "id string, score double")
    votes = spark.createDataFrame([("a", 0), ("b", 100), ("c", 1000000)], "id string, votes long")
    out = {r.id: r.score for r in search.field_value_score(base, votes, "id", "votes", max_boost=5.0).collect()}
    assert out["a"] == 0.0
    assert out["b"] == pytest.approx(2 * math.log10(101))
    assert out["c"] == pytest.approx(2 * 5.0)


@pytest.mark.parametrize("preset,expected", [
    ("simple", "the quick brown foxes jumped over the lazy dog s bone"),
    ("pattern", "the 2 quick brown foxes jumped over the lazy dog s bone"),
    ("whitespace", "The 2 QUICK Brown-Foxes jumped over the lazy dog's bone."),
])
def test_pattern_presets_match_recorded_terms(spark, preset, expected):
    docs = spark.createDataFrame([("1", SENTENCE)], "id string, body string")
    out = text.tokenize_pattern(text.fields_long(docs, "id", ["body"]), "id", preset).orderBy("position")
    assert " ".join(r.term for r in out.collect()) == expected


def test_keyword_and_custom_pattern(spark):
    docs = spark.createDataFrame([("1", "John_Smith@foo-bar.com")], "id string, body string")
    f = text.fields_long(docs, "id", ["body"])
    kw = [r.term for r in text.tokenize_pattern(f, "id", "keyword").collect()]
    assert kw == ["John_Smith@foo-bar.com"]
    custom = [r.term for r in text.tokenize_pattern(f, "id", pattern=r"\W|_").orderBy("position").collect()]
    assert custom == ["john", "smith", "foo", "bar", "com"]


def test_stop_filter_keeps_position_gaps(spark):
    docs = spark.createDataFrame([("1", SENTENCE)], "id string, body string")
    toks = text.tokenize_pattern(text.fields_long(docs, "id", ["body"]), "id", "simple")
    out = text.remove_stopwords(toks, ["the", "over"]).orderBy("position").collect()
    assert [r.term for r in out] == ["quick", "brown", "foxes", "jumped", "lazy", "dog", "s", "bone"]
    assert [r.position for r in out] == [1, 2, 3, 4, 7, 8, 9, 10]


def test_analysis_chain_strips_html_and_adds_synonyms(spark):
    # made-up page markup for the test
    docs = spark.createDataFrame([("1", "<p>The <b>quick</b> fox &amp; the dog</p><script>x=1</script>")],
                                 "id string, body string")
    syn = spark.createDataFrame([("quick", "fast")], "term string, synonym string")
    out = text.analyze_corpus(text.fields_long(docs, "id", ["body"]), "id", synonyms=syn)
    got = sorted((r.position, r.term) for r in out.collect())
    assert got == [(1, "fast"), (1, "quick"), (2, "fox"), (4, "dog")]
