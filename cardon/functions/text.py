"""Text cleaning and matching keys as Column expressions.

Everything runs in the JVM except Unicode NFC composition, which Spark SQL has
no function for; that one goes through an Arrow-batched pandas UDF, and only
for values that hold a character outside Latin-1 (NFC cannot change text made
of Latin-1 characters alone, so other values never reach Python).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters with the Unicode White_Space property, as a Java regex class:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITE_SPACE_CLASS = r"\t\n\x0B\f\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WHITE_SPACE = f"[{WHITE_SPACE_CLASS}]"

# Hyphen characters removed from programme codes: hyphen-minus, hyphen,
# non-breaking hyphen.
HYPHENS = r"\-\u2010\u2011"

# Accented capitals folded when matching province names; Ñ is kept.
ACCENTED_CAPITALS = "ÁÉÍÓÚÜ"
PLAIN_CAPITALS = "AEIOUU"


@F.pandas_udf(StringType())
def _nfc_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def nfc(col: Column) -> Column:
    """Unicode NFC composition (decomposed accents become precomposed)."""
    outside_latin1 = col.rlike("[^\\x00-\\xFF]")
    return F.when(outside_latin1, _nfc_batch(F.when(outside_latin1, col))).otherwise(col)


def collapse_space(col: Column) -> Column:
    """Every run of Unicode white space becomes one space; ends are trimmed."""
    return F.trim(F.regexp_replace(col, WHITE_SPACE + "+", " "))


def strip_space(col: Column) -> Column:
    """Leading and trailing Unicode white space removed; inner text unchanged."""
    return F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def blank_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def clean_text(col: Column) -> Column:
    """Collapse and trim white space, compose accents (NFC), keep case, '' to NULL."""
    return blank_to_null(nfc(collapse_space(col)))


def clean_document(col: Column) -> Column:
    """A document number with all white space and dots removed; hyphens stay."""
    return blank_to_null(F.regexp_replace(col, f"[{WHITE_SPACE_CLASS}.]", ""))


def document_key(col: Column) -> Column:
    """Matching key of a document number: no white space, dots or hyphens."""
    return blank_to_null(F.regexp_replace(col, f"[{WHITE_SPACE_CLASS}.{HYPHENS}]", ""))


def fold_name(col: Column) -> Column:
    """Matching key of a place name.

    White space collapsed and trimmed, NFC, upper case, acute accents and
    diaeresis on vowels dropped (Ñ kept); an empty result is NULL.
    """
    upper = F.upper(nfc(collapse_space(col)))
    folded = F.translate(upper, ACCENTED_CAPITALS, PLAIN_CAPITALS)
    # A vowel followed by a combining acute or diaeresis that NFC left alone.
    folded = F.regexp_replace(folded, "([AEIOU])[\\u0301\\u0308]", "$1")
    return blank_to_null(folded)


def programme_key(col: Column) -> Column:
    """Matching key of a programme code: upper case without white space or hyphens."""
    return F.upper(F.regexp_replace(col, f"[{WHITE_SPACE_CLASS}{HYPHENS}]", ""))
