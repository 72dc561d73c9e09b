"""Column expressions for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    The optimiser may inline a plain column referenced inside a lambda, causing it to be recomputed
    for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    # Splitting on a single literal character avoids the regex engine.
    return F.array_remove(F.split(text, " "), "")


def count_chars(characters: str, text: Column) -> Column:
    """Count the total occurrences of the given ASCII characters in a text."""
    remaining = text
    for character in characters:
        remaining = F.replace(remaining, F.lit(character), F.lit(""))
    return F.octet_length(text) - F.octet_length(remaining)
