"""Field parsing for delimited text lines, as column expressions.

Two rules exist for the same files:

* the *strict* rule of the hand-written jobs: split at every separator, drop
  trailing empty fields, and refuse a line with fewer than two fields;
* the *lenient* rule of a delimited external table: every line is a row,
  empty fields stay empty strings, missing fields and the marker ``\\N`` are
  null.

Everything is built from ``substring_index``/``rtrim``/``instr`` so that it
stays inside whole-stage code generation; no regular expression is needed to
split a line.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that delimited tables read as SQL NULL.
NULL_MARK = "\\N"

# An optional sign and ASCII digits, nothing else (no white space, no
# other Unicode digits).  ``\z`` rather than ``$`` so a trailing line break
# cannot slip through.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


class StrictFields(NamedTuple):
    ok: Column
    first: Column
    second: Column


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(line: Column | str, sep: str, i: int) -> Column:
    """The ``i``-th (1-based) field of ``line`` split at ``sep``.

    Only meaningful when the line has at least ``i - 1`` separators; callers
    check that themselves.
    """
    line = _col(line)
    if i == 1:
        return F.substring_index(line, sep, 1)
    return F.substring_index(F.substring_index(line, sep, i), sep, -1)


def strict_fields(line: Column | str, sep: str) -> StrictFields:
    """Split like ``String.split(sep)``: trailing empty fields are dropped and
    at least two fields must remain.

    Returns ``ok`` (the line is accepted) and the first two fields, verbatim.
    A null line is refused.
    """
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(sep))
    ok = F.coalesce(F.instr(trimmed, sep) > 0, F.lit(False))
    return StrictFields(ok, field(trimmed, sep, 1), field(trimmed, sep, 2))


def null_marker(value: Column) -> Column:
    """``\\N`` becomes null, anything else is kept."""
    return F.when(value == F.lit(NULL_MARK), F.lit(None)).otherwise(value)


def lenient_field(line: Column | str, sep: str, i: int) -> Column:
    """Field ``i`` as a delimited text table reads it.

    Missing fields are null, ``\\N`` is null, an empty field is the empty
    string.  A blank line has one empty first field.
    """
    line = _col(line)
    if i == 1:
        return null_marker(field(line, sep, 1))
    # The line holds field i only if it has at least i - 1 separators.
    seps = F.size(F.split(line, _regex_quote(sep), -1)) - 1
    present = seps >= (i - 1) if i > 2 else F.instr(line, sep) > 0
    return F.when(present, null_marker(field(line, sep, i)))


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in sep)


def parse_int32(text: Column) -> Column:
    """``Integer.parseInt`` restricted to ASCII: an optional sign and digits in
    the signed 32-bit range, else null."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def parse_int64(text: Column) -> Column:
    """An optional sign and ASCII digits in the signed 64-bit range, else null.

    Spark's own cast trims white space and would accept ``" 42"``; the
    pattern check refuses it as the text table rules require.
    """
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))
