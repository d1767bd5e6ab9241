"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

`measures` computes the counts of a text, `RULES` bounds ratios of them, and `verdict` turns both
into a single struct column. There are no joins, shuffles or user functions, so the filter runs in
the scan that feeds it and at any size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.llm.text import let, whole, without, words

SYMBOLS = "#*$%&|<>"
#: Languages that have stop words below; the rule on them says nothing about texts in others.
LANGUAGES = ("en", "de", "fr", "es")
#: Words so common that running text in these languages always has some.
STOP_WORDS = (
    "the of and to in is was it for on with as by at be this that are or an from not "
    "der die das und in den von zu mit auf für ist im nicht ein eine als auch es dem des "
    "le la les de des et en un une du que qui dans pour par sur pas au est avec "
    "el la los las de y en que un una por con para se del no es su al lo"
).split()


class Rule(NamedTuple):
    """A text passes if low <= above / below <= high; a null bound is open."""

    name: str
    above: str
    below: str
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.04, None),
    Rule("exclamations", "n_exclamations", "n_words", None, 0.2),
    Rule("capitals", "n_capitals", "word_chars", None, 0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
)


def n_repeated_words(word_list: Column) -> Column:
    """How many words lie in a window of three words that the text has twice or more.

    Windows are compared by their 64-bit hashes. Most texts repeat none, which a hash set shows;
    only the others sort their windows to find the places of the repeated ones.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda s: F.filter(
            s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def counted(w: Column) -> Column:
        return let(windows(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return let(word_list, lambda w: F.when(F.size(w) < 4, 0).otherwise(counted(w)))


def measures(text: Column) -> Column:
    """The counts of a whole text as a struct of longs; null counts as empty."""
    text = whole(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    marks = F.regexp_replace(text, "[^A-Z!#*$%&|<>]+", "")  # short, so counting in it costs little
    stop_words = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]

    def by_word(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            n_repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(*stop_words))).cast("long").alias("n_stop_words"),
        )

    def by_line(rows: Column) -> Column:
        return F.struct(
            F.size(rows).cast("long").alias("n_lines"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        )

    def together(w: Column, rows: Column, marks: Column) -> Column:
        def count(characters: str) -> Column:
            return (F.length(marks) - F.length(without(marks, characters))).cast("long")

        return F.struct(
            w["n_words"].alias("n_words"),
            w["word_chars"].alias("word_chars"),
            count(SYMBOLS).alias("n_symbols"),
            rows["n_dup_lines"].alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            rows["n_lines"].alias("n_lines"),
            w["n_stop_words"].alias("n_stop_words"),
            count("!").alias("n_exclamations"),
            count("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        )

    return let(let(words(text), by_word), lambda w: let(
        let(lines, by_line), lambda rows: let(marks, lambda m: together(w, rows, m))))


def verdict(
    text: Column, rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeated: float = 0.5, language: Column | None = None,
) -> Column:
    """A struct with the measures of `text`, `base_failed`, `broken` (names of the broken rules) and `kept`.

    base_failed: fewer than `min_words` words, or over `max_repeated` of them in repeated windows.
    kept: neither that nor a broken rule. `language` holds codes such as en or pt-BR; rules on stop words
    leave out texts in a language without a list, and judge those whose language is not stated. Null, empty and blank texts fail the base. Being a column,
    it works beside any other columns, whatever their names, and gives equal rows equal verdicts.
    """

    def judged(m: Column) -> Column:
        base_failed = (m["n_words"] < min_words) | (m["n_repeat_words"] > max_repeated * m["n_words"])
        broken = []
        for rule in rules:
            above, below = m[rule.above], m[rule.below]
            outside = F.lit(False)
            if rule.low is not None:
                outside = outside | (above < rule.low * below)
            if rule.high is not None:
                outside = outside | (above > rule.high * below)
            if language is not None and "n_stop_words" in (rule.above, rule.below):
                code = F.lower(F.regexp_extract(language, "^[A-Za-z]+", 0))
                outside = outside & F.coalesce(code.isin("", *LANGUAGES), F.lit(True))
            broken.append(F.when(outside, F.lit(rule.name)))
        names = F.array_compact(F.array(*broken))
        return F.struct(m.alias("measures"), base_failed.alias("base_failed"), names.alias("broken"),
                        (~base_failed & (F.size(names) == 0)).alias("kept"))

    return let(measures(text), judged)
