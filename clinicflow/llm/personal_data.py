"""Personal data with a fixed form, and locating and replacing spans of text, in plain SQL terms."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    arrays_zip,
    col,
    concat,
    exists,
    forall,
    ifnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    when,
)

_CHARS_PER_PAGE = 512


class PiiType(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."), lambda part: ifnull(part.try_cast("int"), lit(256)) < 256
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        term = digit.cast("int") * (place % 2 + 1)
        return when(term > 9, term - 9).otherwise(term)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    return when(
        F.length(_extract_digits(value)).between(16, 19), passes_luhn
    ).otherwise(False)


# Look-behinds and possessive repeats change no match. They keep the search linear, and off the
# stack, in long runs of letters or digits.
PII_TYPES = {
    "email": PiiType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": PiiType(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": PiiType(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": PiiType(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}


def may_contain_personal_data(text: Column) -> Column:
    """A quick test that every text with personal data passes, and few others."""
    long_number = r"[0-9](?:(?:\.[0-9]++){3}|(?:[ -]?[0-9]){15})"
    return text.contains("@") | text.contains("+") | text.rlike(long_number)


def has_personal_data(text: Column) -> Column:
    def has(kind: PiiType) -> Column:
        return exists(regexp_extract_all(text, lit(kind.pattern), 0), kind.is_valid)

    return may_contain_personal_data(text) & reduce(or_, map(has, PII_TYPES.values()))


def find_personal_data(texts: DataFrame) -> DataFrame:
    """``doc_id, start, end, value, kind`` of the valid matches of each of the `KINDS`."""
    found = [
        find_regex_spans(texts, kind.pattern)
        .filter(kind.is_valid(col("value")))
        .withColumn("kind", lit(name))
        for name, kind in PII_TYPES.items()
    ]
    return reduce(DataFrame.union, found)


def find_regex_spans(texts: DataFrame, pattern: str) -> DataFrame:
    """``doc_id, start, end, value`` of the leftmost matches that do not overlap, in code points.

    A match ends where all matches up to it and the gaps before them do.
    """
    matches = arrays_zip(
        regexp_extract_all("text", lit(pattern), 0).alias("value"),
        split("text", pattern).alias("gap"),
    )
    steps = (
        texts.select("doc_id", posexplode(matches).alias("place", "match"))
        .select("doc_id", "place", "match.value", F.length("match.gap").alias("gap"))
        .dropna()
    )
    so_far = (
        Window.partitionBy("doc_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ends = steps.withColumn(
        "end", F.sum(col("gap") + F.length("value")).over(so_far).cast("int")
    )
    return ends.select(
        "doc_id", (col("end") - F.length("value")).alias("start"), "end", "value"
    )


def apply_replacements(text: Column, edits: Column) -> Column:
    """The text after ordered ``edits``, each keeping ``kept_from`` to ``start`` before its ``mark``.

    A text can only be indexed by counting from its beginning, so the pieces are cut from pages.
    """

    def rewrite(pages: Column) -> Column:
        def piece(edit: Column) -> Column:
            length = edit["start"] - edit["kept_from"]
            first, count = (
                (at / _CHARS_PER_PAGE).cast("int") for at in (edit["kept_from"], length)
            )
            around = array_join(F.slice(pages, first + 1, count + 2), "")
            return concat(
                substring(around, edit["kept_from"] % _CHARS_PER_PAGE + 1, length),
                edit["mark"],
            )

        return array_join(transform(edits, piece), "")

    pages = regexp_extract_all(text, lit(f"(?s).{{1,{_CHARS_PER_PAGE}}}+"), 0)
    rest = substr(text, array_max(edits["end"]) + 1)
    # As the one element of an array, the pages are made once and not for every edit.
    return concat(transform(array(pages), rewrite)[0], rest)
