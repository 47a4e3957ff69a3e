"""Words of texts as Spark expressions.

A word is a longest run of characters other than the blank and the control
characters tab to carriage return. A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANKS = " \t\n\x0b\x0c\r"
_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order."""
    inner = F.btrim(text, F.lit(_BLANKS))
    return F.when(inner != "", F.split(inner, _GAP)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    inner = F.btrim(text, F.lit(_BLANKS))
    return F.when(inner != "", F.size(F.split(inner, _GAP))).otherwise(0).cast("long")


def words_with_gaps(text: Column) -> Column:
    """The words, each with the white space behind it, so that joined slices keep the layout."""
    inner = F.btrim(text, F.lit(_BLANKS))
    return F.when(inner != "", F.split(inner, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")).otherwise(
        F.array().cast("array<string>")
    )
