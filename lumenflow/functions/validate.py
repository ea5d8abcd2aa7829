"""Value checks: e-mail and IP address formats, and record constraints.

All checks are Spark column expressions evaluated in one scan per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One '@'; local part of letters, digits and . _ % + -; two or more dot-separated
# labels of letters, digits and hyphens, the last of two or more letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}$"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"

_H = "[0-9A-Fa-f]{1,4}"
_V4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
# Textual IPv6: full form, every '::' compression, and an embedded IPv4 tail.
IPV6_PATTERN = ("^(?:"
                f"(?:{_H}:){{7}}{_H}"
                f"|(?:{_H}:){{1,7}}:"
                f"|(?:{_H}:){{1,6}}:{_H}"
                f"|(?:{_H}:){{1,5}}(?::{_H}){{1,2}}"
                f"|(?:{_H}:){{1,4}}(?::{_H}){{1,3}}"
                f"|(?:{_H}:){{1,3}}(?::{_H}){{1,4}}"
                f"|(?:{_H}:){{1,2}}(?::{_H}){{1,5}}"
                f"|{_H}:(?::{_H}){{1,6}}"
                f"|:(?:(?::{_H}){{1,7}}|:)"
                f"|(?:{_H}:){{6}}{_V4}"
                f"|::(?:{_H}:){{0,5}}{_V4}|"
                + "|".join(f"(?:{_H}:){{{n}}}:(?:{_H}:){{0,{5 - n}}}{_V4}" for n in range(1, 6))
                + ")$")


# Two or more labels joined by dots, each of letters, digits and inner hyphens, the last of two or more letters.
DOMAIN_PATTERN = r"(?:[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}"
URL_PATTERN = rf"^(?:[Hh][Tt][Tt][Pp][Ss]?|[Ff][Tt][Pp])://{DOMAIN_PATTERN}(?::[0-9]+)?(?:[/?#][^\s]*)?\z"


def is_integer(col: Column) -> Column:
    """An optional sign and digits, within 32 bits."""
    number = F.when(col.rlike(r"^[+-]?[0-9]+\z"), F.regexp_replace(col, r"^([+-]?)0+(?=[0-9])", "$1"))
    return number.try_cast("int").isNotNull()


def is_date(col: Column) -> Column:
    """A day of the calendar as dd/MM/yyyy."""
    return F.when(col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_timestamp(col, F.lit("dd/MM/yyyy"))).isNotNull()


def has_domain(col: Column) -> Column:
    """The text after the last "@" is a domain."""
    return col.rlike(rf"@{DOMAIN_PATTERN}\z")


def is_url(col: Column) -> Column:
    return col.rlike(URL_PATTERN)


def is_email(col: Column) -> Column:
    return col.rlike(EMAIL_PATTERN)


def is_ip(col: Column) -> Column:
    return col.rlike(IPV4_PATTERN) | col.rlike(IPV6_PATTERN)


CHECKS = {"email": is_email, "ip": is_ip}


def format_report(items: Sequence[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Blank, valid and invalid counts per (table, column, check)."""
    parts = []
    for table, column, check, df in items:
        c = F.col(column)
        blank = c.isNull() | (c == "")
        valid = F.coalesce(CHECKS[check](c), F.lit(False))
        parts.append(df.agg(F.count_if(blank).alias("blank"),
                            F.count_if(~blank & valid).alias("valid"),
                            F.count_if(~blank & ~valid).alias("invalid"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             F.lit(check).alias("check_name"), "blank", "valid", "invalid"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_formats(df: DataFrame, table: str, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Blank, valid and invalid values per check ``(column, name, holds)``, counted in one scan of ``df``.

    Null values and those of white space alone are blank, whatever the check says.
    """
    counts = []
    for column, name, holds in checks:
        blank = F.coalesce(F.col(column).cast("string").rlike(r"^\s*\z"), F.lit(True))
        holds = F.coalesce(holds, F.lit(False))
        counts.append(F.struct(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(name).alias("check_name"),
            F.count_if(blank).alias("blank"), F.count_if(~blank & holds).alias("valid"), F.count_if(~blank & ~holds).alias("invalid")))
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def violations(df: DataFrame, id_col: str, rules: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """One row per (record, broken rule): ``rules`` are (name, holds, offending value)."""
    found = F.array_compact(F.array(*[
        F.when(~F.coalesce(holds, F.lit(True)), F.struct(F.lit(name).alias("rule"),
                                                         value.cast("string").alias("value")))
        for name, holds, value in rules]))
    return df.select(id_col, F.explode(found).alias("_v")).select(id_col, "_v.rule", "_v.value")


def rule_totals(found: DataFrame, names: Sequence[str]) -> DataFrame:
    """Violations per rule, rules without violations included with 0."""
    counts = found.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    all_rules = found.sparkSession.createDataFrame([(n,) for n in names], "rule string")
    return all_rules.join(counts, "rule", "left").select("rule", F.coalesce("violations", F.lit(0)).alias("violations"))
