"""Text column functions used while cleaning sources and labelling terms.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_keys(c) -> Column:
    """Lower-case a join key so differently cased sources agree."""
    return F.lower(_col(c))


def detect_pattern(c, pattern: str) -> Column:
    """Unanchored, case-sensitive regular-expression test (null stays null)."""
    return _col(c).rlike(pattern)


def replace_first(c, pattern: str, replacement: str = "") -> Column:
    """Replace only the first match of ``pattern``; text without a match passes.

    ``regexp_replace`` would replace every match, so the first match is cut
    out with ``overlay`` at its ``regexp_instr`` position.
    """
    x = _col(c)
    start = F.regexp_instr(x, F.lit(pattern))
    found = F.regexp_substr(x, F.lit(pattern))
    replaced = F.overlay(x, F.lit(replacement), start, F.length(found))
    return F.when(start > 0, replaced).otherwise(x)


def replace_all(c, pattern: str, replacement: str = "") -> Column:
    """Replace every match of ``pattern``."""
    return F.regexp_replace(_col(c), pattern, replacement)


def clean_numeric(c, to: str = "double") -> Column:
    """Read formatted number text: drop ``,`` and ``%``, cast, bad text is null.

    Percent signs are only removed, so percentages stay on the 0-100 scale:
    ``'1,234'`` gives 1234, ``'7.5%'`` gives 7.5 and ``'n/a'`` gives null.
    """
    stripped = F.regexp_replace(_col(c).cast("string"), "[,%]", "")
    return stripped.try_cast(to)


def label_terms(c, replacements: dict[str, str] | None = None, title: bool = True) -> Column:
    """Turn a column name into a display label.

    Underscores become spaces, each ``{pattern: text}`` replacement is
    applied to its first match, and the result is title-cased.
    """
    x = F.regexp_replace(_col(c), "_", " ")
    for pattern, text in (replacements or {}).items():
        x = replace_first(x, pattern, text)
    return F.initcap(x) if title else x
