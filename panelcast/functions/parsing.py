"""Parsing rules for the raw feed text.

The feed arrives as text exactly as exported, so every cast is guarded: Spark's
own ``cast`` accepts forms the feed must reject (``12d``, ``NaN``,
``Infinity``) and under ANSI mode throws on junk. The rules are kept short: Java does
not compile the code that Spark generates for a whole feed once it gets too long,
and then runs it several times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that surrounds a value and is ignored (the characters of a regex ``\s``).
WHITE_SPACE = " \t\n\x0b\f\r"
_DAY = r"\A\s*(\d{4}-\d{2}-\d{2})(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\s*\z"
# Characters a plain decimal number may contain; anything else (a comma, a letter,
# an inner space) makes the text unusable.
_NUMBER = r"\A\s*+[0-9+\-.eE]++\s*+\z"

# Dup-flag spellings that mark a report as a re-sent copy (after stripping and lower-casing).
TRUTHY_FLAGS = ("1", "true", "yes", "y")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space, tabs and line breaks included (``trim`` alone only strips spaces)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def _ends_with_digit(text: Column) -> Column:
    return F.substring(text, -1, 1).between("0", "9")


def parse_day(c: Column | str) -> Column:
    """Text to ``date``: an existing ``YYYY-MM-DD``, alone or followed by one space and a valid
    ``HH:MM:SS``, surrounding white space ignored; anything else is null.

    A bare day, as nearly every row has it, is known by its hyphens and last digit and cast as it is.
    Only other text is matched with a pattern.
    """
    text = _col(c)
    bare = (
        (F.octet_length(text) == 10)
        & (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
        & _ends_with_digit(text)
    )
    return F.when(bare, text.try_cast("date")).otherwise(F.try_to_date(F.regexp_extract(text, _DAY, 1), "yyyy-MM-dd"))


def parse_number(c: Column | str) -> Column:
    """Text to ``double``: the one finite decimal number the whole text spells, else null.

    Optional sign, digits with an optional fraction, optional exponent;
    surrounding white space ignored. Text with any other character (thousands
    separators, inner spaces, words, ``NaN``, ``Infinity``, a ``d`` suffix) is
    null. Within those characters Spark's cast accepts exactly that grammar.
    """
    text = _col(c)
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    # An exponent can overflow to infinity; such values are not usable numbers.
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def is_truthy(c: Column | str) -> Column:
    """True when the flag, stripped and lower-cased, is a truthy spelling; null flags are false."""
    return F.coalesce(F.lower(strip_space(c)).isin(*TRUTHY_FLAGS), F.lit(False))


def region_key(c: Column | str) -> Column:
    """Grouping key of a region name: surrounding white space removed and lower-cased."""
    return F.lower(strip_space(c))


def clip_non_negative(c: Column | str) -> Column:
    """Negatives become 0; null stays null (``greatest`` would turn null into 0)."""
    col = _col(c)
    return F.when(col < 0, F.lit(0.0)).otherwise(col)


def round_count(c: Column | str) -> Column:
    """A forecast count as a non-negative integer, halves rounded to even (32.5 -> 32).

    Counts beyond the largest double that fits a bigint become that number.
    """
    known = F.greatest(F.coalesce(_col(c), F.lit(0.0)), F.lit(0.0))
    return F.bround(F.least(known, F.lit(float(2**63 - 1024))), 0).cast("long")
