"""Column steps that turn one raw line into typed fields.

A line is split at every tab (no quoting), empty fields at the end are
dropped, each field is trimmed of control characters and spaces, and the
literal token ``null`` means missing. Numbers are read leniently: a value
that does not parse becomes NULL and the row survives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: what a JVM String.trim() removes.
TRIM_CHARACTERS = "".join(chr(c) for c in range(0x21))

# A decimal number with optional sign, fraction, exponent and d/f suffix.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"

TAB = "\t"


def split_fields(line: Column) -> Column:
    """Tab-separated tokens with trailing empty tokens removed.

    ``split`` keeps trailing empty strings, so they are cut from the line
    first. A line made only of tabs has no tokens at all, while an empty line
    has one empty token.
    """
    stripped = F.regexp_replace(line, r"\t+\z", "")
    return F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, TAB, -1)
    )


def trim_field(token: Column) -> Column:
    """Strip characters up to U+0020 from both ends (spaces, tabs, CR, ...)."""
    return F.btrim(token, F.lit(TRIM_CHARACTERS))


def field_at(tokens: Column, position: int) -> Column:
    """Trimmed token at a zero-based position; NULL past the end."""
    return trim_field(F.get(tokens, position))


#: Spark's cast alone also takes control characters around the digits.
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"


def clean_null(field: Column) -> Column:
    """The exact token ``null`` means missing; ``NULL`` and '' are kept."""
    return F.nullif(field, F.lit("null"))


def lenient_int(field: Column) -> Column:
    """A signed ASCII integer that fits in 32 bits, else NULL."""
    return F.when(field.rlike(SIGNED_INTEGER), field.try_cast("int"))


def lenient_long(field: Column) -> Column:
    """A signed ASCII integer that fits in 64 bits, else NULL."""
    return F.when(field.rlike(SIGNED_INTEGER), field.try_cast("bigint"))


def lenient_double(field: Column) -> Column:
    """A decimal number (exponent and d/f suffix allowed), else NULL.

    The pattern rejects what a bare cast would also accept but the source
    format never means: ``nan``, ``inf`` and hexadecimal floats.
    """
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def date_parts(date_field: Column) -> tuple[Column, Column, Column]:
    """Day, month and year sliced from ``MMddyyyy`` text, without validation.

    Slicing happens before null cleaning, so the token ``null`` gives month
    ``nu``, day ``ll`` and an empty year; a short date gives short parts.
    """
    day = F.substring(date_field, 3, 2)
    month = F.substring(date_field, 1, 2)
    year = F.substring(date_field, 5, 4)
    return day, month, year


def hour_bucket(line: Column) -> Column:
    """A repeatable two-digit hour, 00-23, hashed from the line text.

    The hour only spreads rows of one load; hashing instead of drawing at
    random means a retried task or a reload gives every row the same hour.
    The hash is the first 32 bits of the line's MD5, a rule any SQL engine
    can reproduce.
    """
    head = F.conv(F.substring(F.md5(line), 1, 8), 16, 10).cast("bigint")
    return F.lpad(F.pmod(head, F.lit(24)).cast("string"), 2, "0")
