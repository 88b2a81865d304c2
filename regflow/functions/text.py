"""String and number cleaning as Spark Column expressions.

Spark's ``trim`` removes only spaces; the inputs are cleaned with the
white-space rules of Python's ``str.strip``, so ``strip_ws`` uses a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# ASCII separators 0x1c-0x1f.
_WS = r"[\s\x1c-\x1f\x85\xa0]"
_LEAD_TRAIL_WS = rf"(?U)^{_WS}+|{_WS}+$"


# A finite decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Python ``strip`` semantics)."""
    return F.regexp_replace(_col(c), _LEAD_TRAIL_WS, "")


def strip_quotes(c: Column | str) -> Column:
    """Remove every leading and trailing double quote (Python ``strip('"')``)."""
    return F.regexp_replace(_col(c), r'^"+|"+$', "")


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN doubles (``NaN > 0`` is true in Spark, so NaN must not survive)."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def split_list(c: Column | str, separator_regex: str) -> Column:
    """Split a delimited cell into an array; NULL cell gives NULL."""
    return F.split(_col(c), separator_regex, -1)


def tokens(c: Column | str, separator_regex: str, trim: bool) -> Column:
    """Split a cell and drop blank tokens; ``trim`` strips each kept token.

    A token counts as blank when it is empty after stripping white space,
    whether or not the kept token is stripped. A NULL cell gives an empty array.
    """
    parts = F.coalesce(split_list(c, separator_regex), F.array().cast("array<string>"))
    if trim:
        parts = F.transform(parts, lambda t: strip_ws(t))
        return F.filter(parts, lambda t: F.length(t) > 0)
    return F.filter(parts, lambda t: F.length(strip_ws(t)) > 0)


def to_int_program(c: Column | str) -> Column:
    """Read program text such as ``7`` or ``7.0`` as a number, truncated to int; NULL if not a number."""
    # Spark's cast also reads Java suffixes such as ``7d``.
    return F.when(_col(c).rlike(DECIMAL_NUMBER), _col(c).try_cast("double")).try_cast("int")


def literal_ci_pattern(term: str) -> str:
    """A Java regex matching ``term`` literally, ignoring case with Unicode rules."""
    quoted = "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return "(?iu)" + quoted


def literal_replacement(text: str) -> str:
    """Escape ``\\`` and ``$`` so a regex replacement inserts ``text`` literally."""
    return text.replace("\\", "\\\\").replace("$", "\\$")
