"""Column expressions for the text of extracted tables.

All of these are built-in Spark expressions (higher-order functions over
arrays), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Unicode (and Python's str.isspace) treats as white
# space: tab, line feed, vertical tab, form feed, carriage return, the ASCII
# file/group/record/unit separators U+001C..U+001F, space, U+0085, U+00A0,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = "".join(chr(c) for c in range(0x10000) if chr(c).isspace())

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_cells(c: Column | str) -> Column:
    """Strip every element of a string array; NULL elements stay NULL."""
    return F.transform(_col(c), lambda x: F.btrim(x, F.lit(WHITESPACE)))


def lower_ascii(c: Column | str) -> Column:
    """Lower only the ASCII letters A-Z; other letters are never folded."""
    return F.translate(_col(c), _UPPER, _LOWER)


def title_key(c: Column | str) -> Column:
    """The key under which titles feed one named table: stripped, ASCII-lowered."""
    return lower_ascii(strip_text(c))


def unique_headers(c: Column | str) -> Column:
    """Rename the n-th occurrence (n >= 2) of an equal header to ``name_n``.

    Comparison is case-sensitive and generated names are not checked again,
    so ``a, b, a, a`` becomes ``a, b, a_2, a_3`` and ``a, a, a_2`` becomes
    ``a, a_2, a_2``.
    """
    h = _col(c)

    def rename(x: Column, i: Column) -> Column:
        n = F.size(F.filter(F.slice(h, 1, i + 1), lambda y: y == x))
        return F.when(n <= 1, x).otherwise(F.concat(x, F.lit("_"), n.cast("string")))

    return F.transform(h, rename)


def has_header_collision(c: Column | str) -> Column:
    """True when two headers are equal ignoring ASCII case, or one is ``id``."""
    lowered = F.transform(_col(c), lambda x: lower_ascii(x))
    return (F.size(F.array_distinct(lowered)) < F.size(lowered)) | F.array_contains(lowered, "id")
