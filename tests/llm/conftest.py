"""Small made-up texts shared by the corpus tests."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, shared passages, odd blanks, nulls, a repeated and a null key."""
    rng = random.Random(3)
    words = [a + b for a in ("ba", "Ko", "né", "ßu", "tri", "Σa", "7x") for b in ("", "lo", "mi.", "ra,", "st'", "ng", "ül")]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, rows = make(60), []
    for i in range(60):
        rows.append((i, f"{make(rng.randrange(5, 90))}\n{passage}\t {make(20)}" if i % 7 == 0 else make(rng.randrange(1, 150))))
    long = make(3000)
    rows += [(100, long), (101, long + " end"), (102, long), (103, " ".join(long.split())), (104, f"{passage} {passage}")]
    return rows + [(200, None), (201, ""), (202, " \n\t "), (203, "12 34 !?"), (5, make(40)), (5, rows[5][1]), (None, passage), (204, "one"), (205, "ONE  two")]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts, with extra columns whose names operators also use inside."""
    rows = [(i, t, "x", j, "y", 1) for j, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, row long, cell string, n long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("false")
