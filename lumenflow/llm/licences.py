"""Licences stated in texts, recognised sentence by sentence.

Each sentence is normalised and searched for known licence sentences, so that
one also counts after a copyright line or inside a longer sentence. The
identifiers found, in text order, are matched against rules: a rule names a
licence and the sentences that state it, in their order. Where several rules
fit, the longest is met, and a sentence counts for one rule only. An
``SPDX-License-Identifier`` tag states each licence of its expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences in normal form: lower case, words only, each version number as "#".
# The GNU notices hold colons and semicolons, which end a sentence; version 2 has more of them than version 3.
SENTENCES = {
    "mit-short": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-short": "licensed under the apache license version #",
    "apache-the-license": "licensed under the apache license version # the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "gpl-work": "this work is licensed under the gnu general public license version #",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl-terms-later": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version # of the license or at your option any later version",
    "lgpl-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "lgpl-terms-later": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version # of the license or at your option any later version",
    "later-version": "either version # of the license or at your option any later version",
    "program-warranty": "this program is distributed in the hope that it will be useful but without any warranty",
    "library-warranty": "this library is distributed in the hope that it will be useful but without any warranty",
    "implied-warranty": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "agpl-terms": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    "agpl-terms-later": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version # of the license or at your option any later version",
    "gpl-numbered": "under the terms of the gnu general public license version # as published by the free software foundation",
    "this-version": "version # of the license",
    "gpl-title": "gnu general public license version # # june #",
    "gpl-old-title": "gnu general public license version # june #",
    "lgpl-title": "gnu lesser general public license version # # june #",
    "lgpl-old-title": "gnu lesser general public license version # february #",
    "agpl-title": "gnu affero general public license version # # november #",
    "apache-title": "apache license version # january #",
    "apache-number": "licensed under the apache license #",
    "apache-number-first": "licensed under the apache # license",
    "mit-terms": "under the terms of the mit license",
    "mit-distributed": "distributed under the mit license",
    "boost-short": "distributed under the boost software license version #",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "eclipse-terms": "made available under the terms of the eclipse public license #",
    "eclipse-v-terms": "made available under the terms of the eclipse public license v#",
    "mpl-form": "this source code form is subject to the terms of the mozilla public license v",
    "cc-by": "licensed under cc by #",
    "cc-by-sa": "licensed under cc by sa #",
    "cc-by-nc": "licensed under cc by nc #",
    "cc0": "licensed under cc0 #",
    "all-rights": "all rights reserved",
}

# Licence and the sentences that state it, in order. "#" takes the version from the first sentence that has one.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("Apache-#", ["apache-the-license", "apache-comply", "apache-copy"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-#-or-later", ["gpl-terms", "later-version"]),
    ("LGPL-#-or-later", ["lgpl-terms", "later-version"]),
    ("GPL-#-or-later", ["gpl-terms-later"]),
    ("LGPL-#-or-later", ["lgpl-terms-later"]),
    ("Apache-#", ["apache-the-license"]),
    ("Apache-#", ["apache-short"]),
    ("GPL-#", ["gpl-work"]),
    ("AGPL-#-or-later", ["agpl-terms", "later-version"]),
    ("AGPL-#-or-later", ["agpl-terms-later"]),
    ("GPL-#", ["gpl-terms", "this-version"]),
    ("GPL-#", ["gpl-numbered"]),
    ("GPL-#", ["gpl-title"]),
    ("GPL-#", ["gpl-old-title"]),
    ("LGPL-#", ["lgpl-title"]),
    ("LGPL-#", ["lgpl-old-title"]),
    ("AGPL-#", ["agpl-title"]),
    ("Apache-#", ["apache-title"]),
    ("Apache-#", ["apache-number"]),
    ("Apache-#", ["apache-number-first"]),
    ("MIT", ["mit-terms"]),
    ("MIT", ["mit-distributed"]),
    ("BSL-#", ["boost-short"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense"]),
    ("EPL-#", ["eclipse-terms"]),
    ("EPL-#", ["eclipse-v-terms"]),
    ("MPL-2.0", ["mpl-form"]),
    ("ISC", ["isc-grant"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("CC-BY-#", ["cc-by"]),
    ("CC-BY-SA-#", ["cc-by-sa"]),
    ("CC-BY-NC-#", ["cc-by-nc"]),
    ("CC0-#", ["cc0"]),
    ("All-Rights-Reserved", ["all-rights"]),
    ("#", ["spdx-tag"]),
]

_NUMBER = r"[0-9]+(?:\.[0-9]+)*"
# Ends a sentence: a line without words, a colon or semicolon (but that of a tag), or a full stop before white space.
_BREAK = r"\n[^\p{L}\p{N}\n]*\n|(?<!(?i:Identifier))[:;!?]+(?:\s+|$)|\.+(?:\s+|$)"
# A tag and its expression: names joined by AND, OR and WITH.
_TAG = r"(?i:SPDX-License-Identifier):[ \t]*\(*([\w.+-]+(?:[ ()]+(?:AND|OR|WITH)[ ()]+[\w.+-]+)*)"
# Only sentences with one of these are normalised.
_HINTS = r"(?i)licen[sc]|permission|warrant|redistribut|copyright|rights reserved|endorse|public domain"


def normal_form(sentence: Column) -> Column:
    """Lower-cased words and version numbers joined by one space; comment marks go with the punctuation."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"(?:[^\p{L}0-9.]|\.(?![0-9])|(?<![0-9])\.)+", " "))


def _phrase_pattern() -> str:
    """Any known sentence as whole words, the longest first; what is "not licensed" or "not released" so is none."""
    longest = sorted(SENTENCES.values(), key=len, reverse=True)
    return rf"(?<![\p{{L}}0-9.]|\bnot )(?:{'|'.join(longest).replace('#', _NUMBER)})(?![\p{{L}}0-9])"


def recognise(text: str) -> Column:
    """Known sentences of ``text`` in order, as ``id``, ``version``; a tag has the licence as its version."""
    known = F.create_map(*[F.lit(x) for name, words in SENTENCES.items() for x in (words, name)])
    likely = F.filter(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), _BREAK), lambda s: s.rlike(_HINTS))

    def phrases(sentence: Column) -> Column:
        return F.transform(F.regexp_extract_all(normal_form(sentence), F.lit(_phrase_pattern()), F.lit(0)), lambda p: F.struct(
            F.element_at(known, F.regexp_replace(p, rf"(?<![a-uw-z0-9.]){_NUMBER}", "#")).alias("id"),
            F.regexp_extract(p, rf"(?<![a-uw-z0-9.]){_NUMBER}", 0).alias("version")))

    def tags(sentence: Column) -> Column:
        names = F.flatten(F.transform(F.regexp_extract_all(sentence, F.lit(_TAG), F.lit(1)),
                                      lambda e: F.split(F.regexp_replace(e, r"WITH[ ()]+[\w.+-]+", ""), "[ ()]+")))
        return F.transform(F.filter(names, lambda n: ~n.isin("", "AND", "OR")),
                           lambda n: F.struct(F.lit("spdx-tag").alias("id"), n.alias("version")))

    return F.flatten(F.transform(likely, lambda s: F.concat(tags(s), phrases(s))))


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, the ``licences`` stated, and ``sentences``, the ids of all known sentences in order.

    A licence stated twice is listed once. Sentences that complete no rule
    show in ``sentences`` only. Null and empty texts state nothing; an empty
    table gives an empty result; other columns are not read. Rows that repeat
    a key each keep a row.
    """
    names = F.create_map(*[F.lit(x) for name, ids in reversed(RULES) for x in ("".join(f" {i}@" for i in ids), name)])
    # The ids as one string, each as " id@version", from which the rules cut their sentences.
    found = F.array_join(F.transform("found", lambda s: F.concat(F.lit(" "), s.id, F.lit("@"), s.version)), "")
    rules = sorted(("".join(rf" {i}@\S*" for i in ids) for _, ids in RULES), key=lambda rule: -rule.count("@"))
    met = F.regexp_extract_all(found, F.lit("|".join(rules)), F.lit(0))
    licences = F.transform(met, lambda m: F.replace(F.element_at(names, F.regexp_replace(m, r"@\S*", "@")), F.lit("#"),
                                                    F.regexp_extract(m, r"@(\S+)", 1)))
    rows = docs.select(F.col(key), recognise(text).alias("found"))
    return rows.select(key, F.array_sort(F.array_distinct(licences)).alias("licences"), F.col("found.id").alias("sentences"))
