"""Licences, rollups, archives, vectors, mixing and languages on small made-up tables."""

from __future__ import annotations

import io
import random
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from lumenflow.llm.languages import CELLS, LanguageModel, _grams, fit_languages, language_of
from lumenflow.llm.licences import scan_licences
from lumenflow.llm.mixing import count_words, mix_sources
from lumenflow.llm.nearest import nearest_vectors
from lumenflow.llm.perfect_hash import PerfectHash
from lumenflow.llm.stored_zip import StoredZip
from lumenflow.llm.token_files import Encoder
from lumenflow.llm.token_rollups import TokenLedger
from lumenflow.llm.web_archives import payload_digest, read_archives, write_archives


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple(map(str, r)))


def test_licences_need_their_sentences_in_order(spark):
    grant = "Redistribution and use in source and binary forms, with or without modification,\nare permitted provided that the following conditions are met:\n"
    source = "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
    binary = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n"
    rows = [
        (1, "A tale.\nLicensed under the Apache License, Version 2.0."), (2, "Released under the MIT License. Licensed under CC BY-NC 4.0."),
        (3, grant + source.removeprefix("1. ") + binary), (4, binary + grant), (5, None), (6, ""), (7, "The licence of poets."),
        (8, "This work is licensed under the GNU General Public License, version 3.\nAll rights reserved.\nAll rights reserved.")]
    found = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["CC-BY-NC-4.0", "MIT"], 3: ["BSD-2-Clause"], 4: [], 5: [], 6: [], 7: [], 8: ["All-Rights-Reserved", "GPL-3"]}


LICENCE_NOTICES = [
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""),
    ("GPL-3-or-later", """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""),
    ("GPL-2-or-later", """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
"""),
    ("LGPL-2.1-or-later", """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
Lesser General Public License for more details.
"""),
    ("LGPL-3-or-later", """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""),
    ("GPL-3", "This work is licensed under the GNU General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC0-1.0", "Licensed under CC0 1.0."),
    ("All-Rights-Reserved", "All rights reserved."),
]


def test_licences_are_found_in_their_original_wording(spark):
    rows = [(i, f"A tale.\n\n{notice}\nIts end.") for i, (_, notice) in enumerate(LICENCE_NOTICES)]
    found = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(LICENCE_NOTICES)}


def test_licences_in_comments_tags_and_longer_sentences(spark):
    apache = next(notice for name, notice in LICENCE_NOTICES if name == "Apache-2.0")
    marked = [apache.replace("\n", "\n" + mark) for mark in ("# ", "// ", " * ", "-- ")]
    rows = [(0, ["Apache-2.0"], mark) for mark in marked] + [
        (1, ["MIT"], "# SPDX-License-Identifier: MIT\nimport os"),
        (2, ["Apache-2.0", "GPL-2.0-only"], "/* spdx-license-identifier: (GPL-2.0-only WITH Linux-syscall-note) OR Apache-2.0 */"),
        (3, ["MIT"], "It is licensed under the MIT license."),
        (4, [], "It is not licensed under the MIT license."),
        (5, ["Apache-2.0"], "Copyright 2020 A. Nobody\nLicensed under the Apache License,\nVersion 2.0"),
        (6, ["GPL-3"], "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble"),
        (7, [], "Unlicensed under the MIT licenses"), (8, ["EPL-2.0"], "made available under the terms of the Eclipse Public License v2.0")]
    docs = spark.createDataFrame([(i, text, "x", names) for i, names, text in rows],
                                 "doc_id long, text string, found string, licences array<string>")
    assert ordered(scan_licences(docs).select("doc_id", "licences").collect()) == ordered([r[:2] for r in rows])
    assert scan_licences(docs.filter("false")).collect() == []


def test_rollups_take_each_batch_once(spark):
    schema = "op string, key long, source string, lang string, version string, tokens long"
    change = lambda *rows: spark.createDataFrame(rows, schema)
    ledger = TokenLedger(spark)
    assert ledger.totals().collect() == []
    first = change(("insert", 1, "a", "en", "v1", 10), ("insert", 2, "a", None, "v1", 5), ("insert", 3, "b", "en", "v1", None), ("insert", None, "b", "en", "v1", 7))
    assert ledger.apply("one", first)
    assert not ledger.apply("one", first)
    assert ordered(ledger.totals().collect()) == ordered([("a", "en", "v1", 1, 10), ("a", None, "v1", 1, 5), ("b", "en", "v1", 2, 7)])
    ledger.apply("two", change(("revise", 1, "a", "en", "v2", 12), ("delete", 2, None, None, None, None), ("delete", 9, None, None, None, None)))
    again = TokenLedger(spark, ledger.folder)
    assert not again.apply("two", first)
    assert ordered(again.totals().collect()) == ordered([("a", "en", "v2", 1, 12), ("b", "en", "v1", 2, 7)])


def test_archives_round_trip(spark):
    rows = [(3, "http://x/3", "same"), (1, "http://x/1", "same"), (1, "http://x/1", "same"), (2, None, ""), (4, "u", None), (None, "u", "ä\r\n\r\nb"), (9, "a b", "lone" * 5000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, row int")
    found = read_archives(write_archives(pages)).collect()
    got = [(r.key, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in found]
    text = lambda key, kind, to, payload: (key, kind, to, len(payload.encode()), payload_digest(payload.encode()))
    assert ordered(got) == ordered([
        text("1", "response", None, "same"), text("1", "revisit", "1", "same"), text("3", "revisit", "1", "same"), text("2", "response", None, ""),
        text("4", "revisit", "2", ""), text(None, "response", None, "ä\r\n\r\nb"), text("9", "response", None, "lone" * 5000)])
    assert {r.payload for r in found if r.record_type == "response"} == {"same", "", "ä\r\n\r\nb", "lone" * 5000}
    assert read_archives(write_archives(pages.filter("false"))).collect() == []


class Bytes:
    def __init__(self, data):
        self.data = data

    def size(self):
        return len(self.data)

    def read_at(self, length, at):
        return self.data[at:at + length]


def test_zip_directories_with_and_without_64_bit_records(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as package:
            package.comment = b"made up for this test"
            package.writestr("a.txt", "first member")
            package.writestr("b/ö.bin", bytes(range(200)))
            package.writestr("c.txt", "packed " * 50, zipfile.ZIP_DEFLATED)
        found = StoredZip(Bytes(out.getvalue()))
        assert found.read("a.txt") == b"first member" and found.read("b/ö.bin", 10, 5) == bytes(range(10, 15))
        with pytest.raises(ValueError):
            found.read("c.txt")
    with pytest.raises(ValueError):
        StoredZip(Bytes(b"no package"))


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(2).integers(-2**62, 2**62, 5000))
    assert sorted(PerfectHash.build(keys).lookup(keys).tolist()) == list(range(len(keys)))
    assert PerfectHash.build(keys[:0]).lookup(keys).tolist() == [-1] * len(keys)


def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)).round(3)
    vectors[1000:1900] = vectors[7]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0, None]), (5400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, answers in found.items():
        gaps = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort([np.arange(3000), gaps]) if i != query][:10]
        assert sorted(answers) == list(range(1, 11))
        assert all(score == pytest.approx(gaps[i], abs=1e-12) for i, score in answers.values())
        hits += len({i for i, _ in answers.values()} & set(order))
    assert hits >= 0.9 * 10 * len(found)
    few = nearest_vectors(table.filter("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert len(few) == 3 and nearest_vectors(table.filter("false"), F.lit(True)).collect() == []


def test_mix_meets_weights_and_passes_on_shortages(spark):
    rows = [(i, "w " * 10, lang, source) for i, (lang, source) in enumerate(
        [("en", "a")] * 600 + [("en", "b")] * 10 + [("en", "c")] * 600 + [("de", "a")] * 600 + [(None, "a")] * 5)] + [(9000, None, "en", "a"), (9001, "", "en", "d")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, epochs int")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mix_sources(docs, levels, {"lang": {"en": 3.0, "de": 1.0}}, share=0.5, epochs=2, seed=1)
    assert mixed.columns == docs.columns
    got = {tuple(r)[:2]: r[2] for r in mixed.groupBy("lang", "source").agg(F.sum(count_words("text") * F.col("epochs"))).collect()}
    total = 0.5 * 18150
    rest = total - 100  # what the node without a language holds in two epochs
    assert got[None, "a"] == 100 and got["en", "b"] == 200
    assert got["de", "a"] == pytest.approx(rest / 4, abs=10)
    assert got["en", "a"] == pytest.approx((rest * 3 / 4 - 200) / 2, abs=10) and got["en", "c"] == pytest.approx(got["en", "a"], abs=10)
    again = mix_sources(docs.repartition(5), levels, {"lang": {"en": 3.0, "de": 1.0}}, share=0.5, epochs=2, seed=1)
    assert ordered(again.collect()) == ordered(mixed.collect())
    assert mix_sources(docs.filter("false"), levels, {}).collect() == []


def test_languages_of_plain_and_mixed_texts(spark):
    rng = random.Random(4)
    speech = {"aa": ["kala", "moki", "tana", "sulo", "pika"], "bb": ["strch", "wrent", "glomp", "thrind", "fleck"]}
    say = lambda lang, n: " ".join(rng.choice(speech[lang]) for _ in range(n))
    labelled = spark.createDataFrame([(say(lang, 40), lang) for lang in speech for _ in range(30)] + [(None, "aa"), ("kala", None)], "text string, lang string")
    model = fit_languages(labelled)
    rows = [(1, say("aa", 50)), (2, say("bb", 50)), (3, say("aa", 70) + " " + say("bb", 30)), (4, None), (5, ""), (6, "12 34 ?!"), (7, "Kala")]
    found = {r.doc_id: r.f for r in spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", language_of(model, "text").alias("f")).collect()}
    assert [found[i].lang for i in range(1, 8)] == ["aa", "bb", "aa", "und", "und", "und", "aa"]
    assert set(found[1].shares) == {"aa"} and found[3].shares["bb"] == pytest.approx(0.3, abs=0.02)
    assert found[4].score == 0 and found[4].shares == {}
    unlearned = fit_languages(labelled.filter("false"))
    assert labelled.select(language_of(unlearned, "text").lang.alias("lang")).distinct().collect() == [("und",)]


def test_texts_in_many_languages_stay_in_the_corpus(spark):
    rng = random.Random(5)
    speech = {"aa": ["kala", "moki", "tana", "sulo"], "bb": ["strch", "wrent", "glomp", "thrind"], "cc": ["éüöß", "üßäé", "öäüé", "ßéäö"]}
    say = lambda lang, n: " ".join(rng.choice(speech[lang]) for _ in range(n))
    learned = [(i, say(lang, 40), lang) for i, lang in enumerate([*speech] * 30)]
    mixed = [(1000, " ".join(say(lang, 50) for lang in speech), None), (1001, "12 34 ?!", None), (1002, None, None)]
    docs = spark.createDataFrame(learned + mixed, "doc_id long, text string, lang string")
    kept = identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(90), 1000]


def test_ids_are_those_of_the_tokenizer(tokenizer_file, monkeypatch):
    """Special tokens are told by case; some letters change with their neighbours or with the order of normalisation."""
    monkeypatch.setattr(Encoder, "REMEMBERED", 2000)
    encoder, rng = Encoder(tokenizer_file), random.Random(2)
    texts = ["One <|ENDOFTEXT|> two.", "One <|endoftext|> two.", "x<|EndOfText|>y", "One TWO.", "ANKARA VALİSİ.", "ΣΑΣ. Σ", "I'LL don't.", "é. à!", "", None]
    pool = "aAbBzZéÉßẞİıΣσςᾼᾴ\u0307\u0301\u0345ǅ½²Ⅷ漢か\u0870\u1c89𐐀'’.,;:!?|<>-_ \t\n\u00a0\u200b12٣"
    texts += ["".join(rng.choice(pool) for _ in range(rng.randrange(1, 30))) for _ in range(8000)]
    texts += ["".join(chr(rng.randrange(32, rng.choice([0x600, 0x3000, 0xD800]))) for _ in range(rng.randrange(1, 12))) for _ in range(8000)]
    for at in range(0, len(texts), 1000):
        part = texts[at:at + 1000]
        ids, bounds = encoder.encode(pa.array(part))
        wanted = encoder.tokenizer.encode_batch_fast([text or "" for text in part], add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [found.ids for found in wanted]


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(0, "mola keta", "aa"), (1, "½ ²", None), (2, "Ⅷ", None), (3, "a", None)], "doc_id long, text string, lang string")
    found = docs.select("doc_id", language_of(fit_languages(docs), "text").alias("found")).filter("found.lang = 'und'")
    assert sorted(r.doc_id for r in found.collect()) == [1, 2]


def test_a_text_can_be_in_six_languages():
    speech = ["kalamoki", "strchwrent", "éüößüß", "ioaeiou", "xyzzyqxz", "nbnbmnbm"]
    model = LanguageModel([*"abcdef"], np.full((6, CELLS), np.log(1e-5), np.float32))
    for row, word in enumerate(speech):
        model.logs[row, _grams(pa.array([word]))[0]] = np.log(0.1)
    assert (model.shares(pa.array([" ".join(speech * 40), speech[2]])) > 0.1).sum(axis=1).tolist() == [6, 1]


def test_equal_vectors_all_answer_though_one_of_them_repeats(spark):
    rows = [(1, [9.0, 1.0])] + [(5, [1.0, 1.0])] * 12 + [(6, [1.0, 1.0]), (7, [1.0, 1.0]), (8, [5.0, 5.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1, 4)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [8, 5, 6, 7]


def test_a_revision_without_a_key_changes_nothing(spark):
    ledger, kind = TokenLedger(spark), "op string, key string, source string, lang string, version string, tokens long"
    ledger.apply("a", spark.createDataFrame([("insert", None, "s", "l", "v", 5), ("insert", "k", "s", "l", "v", 7)], kind))
    ledger.apply("b", spark.createDataFrame([("revise", None, "s", "l", "v", 50), ("revise", "k", "s", "l", "v", 1)], kind))
    assert [tuple(r) for r in ledger.totals().collect()] == [("s", "l", "v", 2, 6)]
