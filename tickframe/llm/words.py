"""Words, white space and ASCII case as column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Array of the words of a text, in order; empty for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other character alone."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
