"""Helpers for whitespace handling, CSV parsing and quoting, and strict numeric parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    btrim,
    coalesce,
    concat,
    flatten,
    lit,
    ltrim,
    nanvl,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Possessive quantifiers prevent backtracking, keeping matching linear even for long or malformed fields.
_CSV_FIELD_REGEX = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'
_RECORD_FIELD_REGEX = r'(?:"(?:[^"]++|"")*+"(?=[,\n])|[^,\n]*+)'
_CSV_RECORD_REGEX = rf"({_RECORD_FIELD_REGEX}(?:,{_RECORD_FIELD_REGEX})*+)\n"
_INTEGER_REGEX = r"\A[ \t]*+[+-]?[0-9]++[ \t]*+\z"
_WHOLE_NUMBER_REGEX = r"\A[ \t]*+[+-]?[0-9]++(?=(?:\.0)?[ \t]*+\z)"
_DECIMAL_REGEX = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)


def strip_space(text: Column) -> Column:
    """Cast to string and trim Unicode whitespace from both ends, preserving nulls."""
    return btrim(text.cast("string"), lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only Unicode whitespace."""
    return ltrim(text, lit(WHITE_SPACE)) == ""


def count_line_feeds(text: Column) -> Column:
    """Count the line feeds in text."""
    return (octet_length(text) - octet_length(replace(text, lit("\n")))).cast("bigint")


def split_records(text: Column) -> Column:
    """Split LF-terminated CSV text on line feeds outside quoted fields. An unclosed quote is treated as a literal.

    A multiline record is padded with one empty entry per extra line, so array positions track line numbers.
    """

    def pad_record(record: Column) -> Column:
        return array_prepend(
            array_repeat(lit(""), count_line_feeds(record).cast("int")), record
        )

    records = flatten(
        transform(regexp_extract_all(text, lit(_CSV_RECORD_REGEX)), pad_record)
    )
    return when(text.contains('"'), records).otherwise(split(text, "\n"))


def split_fields(line: Column) -> Column:
    """Split a CSV record on commas outside double quotes, stripping enclosing quotes and unescaping doubled ones."""
    # Decoded exports contain no carriage returns, so CR is safe to use as a temporary delimiter.
    delimited = regexp_replace(concat(lit(","), line), _CSV_FIELD_REGEX, "\r$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\r")).otherwise(split(line, ","))


def csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoting it and doubling inner quotes as needed. Null becomes an empty string."""
    quoted_text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes(text), quoted_text).otherwise(coalesce(text, lit("")))


def needs_quotes(text: Column) -> Column:
    """Check whether text contains a comma, double quote or line break."""
    return (
        text.contains(",")
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null so missing text has a single representation."""
    return nullif(text, lit(""))


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return text if it contains a match for the pattern, otherwise null.

    The regex is evaluated once. Inside a higher-order array function, `regexp_substr` and `nullif` evaluate it twice.
    """
    return when(text.rlike(pattern), text)


def is_bigint(text: Column) -> Column:
    """Check for an optionally signed ASCII integer that fits in 64 bits. Space and tab padding is allowed."""
    return text.rlike(_INTEGER_REGEX) & text.try_cast("bigint").isNotNull()


def is_decimal(text: Column) -> Column:
    """Check whether text is a finite decimal number. Space and tab padding is allowed."""
    return text.rlike(_DECIMAL_REGEX) & (F.abs(text.try_cast("double")) < math.inf)


def parse_whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer. Return null on invalid input or overflow.

    Space and tab padding is allowed, as is the `.0` suffix that spreadsheets append.
    """
    return substring_index(
        null_unless_matches(text, _WHOLE_NUMBER_REGEX), ".", 1
    ).try_cast(data_type)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number such as `12.` or `1.5e1`. Return null for anything else, such as `NaN` or `1d`.

    Space and tab padding is allowed.
    """
    # Modulo infinity preserves finite values and maps infinite ones to NaN. A comparison would parse the text again.
    return nanvl(
        null_unless_matches(text, _DECIMAL_REGEX).try_cast("double") % math.inf,
        lit(None).cast("double"),
    )
