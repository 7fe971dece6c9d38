"""Column expressions on raw text that the corpus operators share.

White space means the six ASCII characters blank, tab, line feed, vertical tab,
form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
#: Runs of white space other than a single blank, which is already normal.
_UNEVEN = rf"{SPACE}(?:(?<=[\x09-\x0D])|(?={SPACE})){SPACE}*+"


def filled(text: Column | str) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def one_blank(text: Column | str) -> Column:
    """The text with every run of white space replaced by one blank."""
    return F.regexp_replace(filled(text), _UNEVEN, " ")


def words(text: Column | str) -> Column:
    """The words of a text, in order; a text without any has one empty string."""
    return F.split(F.trim(filled(text), F.lit(SPACES)), f"{SPACE}+")


def word_count(text: Column | str) -> Column:
    """Number of words as a long; 0 for null."""
    found = words(text)
    return F.when(F.trim(filled(text), F.lit(SPACES)) == "", F.lit(0)).otherwise(F.size(found)).cast("long")
