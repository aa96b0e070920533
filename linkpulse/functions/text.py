"""Text rules shared by link validation and catalog checks.

Spark's ``trim`` removes only spaces, ``length`` counts code points and
``rlike`` lets ``$`` match before a trailing newline; the helpers here state
the intended rules exactly with Java regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes that would shadow the front end's own pages.
RESERVED_CODES = ("not-found-url", "expired", "password")
# Longest allowed short code, in UTF-16 code units.
MAX_CODE_LENGTH = 30
# Digits of generated codes, least significant symbol first: 0-9, a-z, A-Z.
BASE62_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def is_blank(col: Column) -> Column:
    """True for an empty or white-space-only string (null stays null)."""
    return col.rlike(r"\A\p{javaWhitespace}*\z")


def null_or_blank(col: Column) -> Column:
    return col.isNull() | is_blank(col)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(col, r"\A\p{javaWhitespace}+|\p{javaWhitespace}+\z", "")


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as Java counts string length."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def has_bad_code_chars(col: Column) -> Column:
    """True if the code has any character outside A-Z, a-z, 0-9, '_' and '-'."""
    return ~col.rlike(r"\A[A-Za-z0-9_-]*\z")


def is_reserved_code(col: Column) -> Column:
    return col.isin(*RESERVED_CODES)


def base62(column: str) -> Column:
    """Base-62 digits of a long column (0-9a-zA-Z, no padding); '' for values <= 0.

    Eleven digit positions cover every positive long.  Each digit is
    ``(v div 62^i) mod 62`` in exact integer arithmetic; leading zeros are
    trimmed afterwards.
    """
    v = f"CAST(`{column}` AS BIGINT)"
    symbols = [
        F.substring(F.lit(BASE62_ALPHABET), F.expr(f"CAST(pmod({v} div {62 ** i}, 62) + 1 AS INT)"), 1)
        for i in range(10, -1, -1)
    ]
    text = F.regexp_replace(F.concat(*symbols), "^0+", "")
    return F.when(F.expr(v) > 0, text).otherwise(F.lit(""))
