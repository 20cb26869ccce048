"""Splitting, trimming and strict number parsing for raw text records.

Raw topic lines are split the way ``String.split`` does it: trailing empty
fields are dropped, inner and leading empty fields are kept, an empty line
is one empty field and a line made only of separators has no fields.
Trimming removes every character up to U+0020 (spaces, tabs, carriage
returns and other control characters), unlike Spark's ``trim``, which only
removes spaces.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: U+0000 to U+0020.
_EDGE_CTRL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# An optionally signed run of ASCII decimal digits. Patterns end in \z, not
# $, because Java's $ also matches before a final line terminator.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ctrl(c: Column | str) -> Column:
    """Remove characters up to U+0020 at both ends."""
    return F.regexp_replace(_col(c), _EDGE_CTRL, "")


def java_split(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty pieces.

    ``'a,,b,,'`` gives ``[a, '', b]``; ``''`` gives ``['']``; ``',,'``
    gives ``[]``; null stays null.
    """
    c = _col(c)
    quoted = re.escape(sep)
    body = F.regexp_replace(c, f"(?:{quoted})+\\z", "")
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when((body == "") & (c != ""), F.array().cast("array<string>"))
            .otherwise(F.split(body, quoted)))


def field_at(parts: Column, i: int) -> Column:
    """The i-th (0-based) element, or null when the array is shorter."""
    return F.get(parts, i)


def is_bigint_text(c: Column) -> Column:
    """True when the text is a signed decimal integer that fits in 64 bits."""
    return c.rlike(_INTEGER_TEXT) & c.try_cast("bigint").isNotNull()


def is_int_text(c: Column) -> Column:
    """True when the text is a signed decimal integer that fits in 32 bits."""
    return c.rlike(_INTEGER_TEXT) & c.try_cast("int").isNotNull()


def to_bigint(c: Column) -> Column:
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def to_int(c: Column) -> Column:
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))
