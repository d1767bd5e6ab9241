"""Column functions on text that the corpus operators share.

White space is the six ASCII characters space, tab, newline, vertical tab, form feed and carriage
return; a word is a run of other characters. Python's `bytes.split()` cuts at the same six.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, also where lambdas inside `body` use it again."""
    return F.transform(F.array(value), body)[0]


def whole(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text as an array; none for null, empty and blank texts."""
    inner = F.btrim(whole(text), F.lit(WHITE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[\\x20\\x09-\\x0D]+"))


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def without(text: Column, characters: str) -> Column:
    """The text without the given characters."""
    return F.translate(text, characters, "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; all other characters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_key(text: Column) -> Column:
    """A hash that tells rows apart which share an id but not their text."""
    return F.xxhash64(text)
