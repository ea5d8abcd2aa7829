"""Text analysis expressions: the standard token pattern, stop words, folding.

Everything here is a Spark column expression, so analysis runs inside the
JVM on whole partitions; only stemming (see ``porter``) runs in Python, and
then once per distinct word rather than once per token.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word: letters, digits and underscores, with inner apostrophes or dots
# joining parts ("dog's", "u.s"). Valid in Java and RE2 syntax alike.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+(?:['’.][\p{L}\p{N}_]+)*"

MAX_TOKEN_LENGTH = 255

# Default English stop words, in alphabetical order.
ENGLISH_STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it",
    "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there", "these",
    "they", "this", "to", "was", "will", "with",
)


def token_list(text: Column) -> Column:
    """The standard tokens of ``text``, in order and lower-cased (no length cut)."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def separator_list(text: Column) -> Column:
    """The text between tokens: one more element than :func:`token_list`."""
    return F.split(text, TOKEN_PATTERN, -1)


def strip_possessive(term: Column) -> Column:
    """Remove a trailing 's or ’s."""
    return F.regexp_replace(term, "['’]s$", "")


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def fold_accents_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_fold)


def fold_accents(text: Column) -> Column:
    """Canonical decomposition (NFD) with combining marks removed.

    Spark SQL has no Unicode normalisation function, so this is an
    Arrow-batched pandas UDF; apply it to short fields or distinct values.
    """
    return fold_accents_udf(text)
