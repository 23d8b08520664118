"""Text column expressions: physical lines, case folding, pattern deletion and
tokens.

All of these are JVM built-ins (``split``, ``lower``, ``regexp_replace``,
``regexp_extract_all``) so a word count never leaves whole-stage code
generation for Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters of ``java.util.StringTokenizer``: space, tab, LF, CR and
# form feed.  Vertical tab and no-break space stay inside tokens, so ``\s``
# must not be used here.
TOKEN_PATTERN = "[^ \t\n\r\f]+"

# A line ends at CRLF, LF or CR (CRLF is one break).
LINE_BREAK = "\r\n|\r|\n"
FINAL_BREAK = "(?:\r\n|\r|\n)\\z"

# Nested regexp_replace calls in one expression.  A much longer chain gets deep
# enough to overflow the JVM stack during code generation.
CHAINED_PATTERNS = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def physical_lines(value: Column | str) -> Column:
    """Split a stored text value into the lines a text reader would return.

    A break at the very end ends the last line without adding an empty one;
    an empty value is one empty line.
    """
    value = _col(value)
    return F.split(F.regexp_replace(value, FINAL_BREAK, ""), LINE_BREAK, -1)


def fold_case(text: Column | str) -> Column:
    """Lower-case with full Unicode rules (final sigma, dotted capital I)."""
    return F.lower(_col(text))


def strip_patterns(text: Column | str, patterns: Sequence[str]) -> Column:
    """Delete every match of each pattern in turn, first pattern first.

    The patterns are Java regular expressions.  Each one is applied to the
    output of the one before, so a deletion can create or destroy a later
    match; they are never merged into one alternation.  Empty patterns match
    only the empty string and are skipped.
    """
    text = _col(text)
    active = [p for p in patterns if p != ""]
    chains = [active[i : i + CHAINED_PATTERNS] for i in range(0, len(active), CHAINED_PATTERNS)]
    if len(chains) <= 1:
        return _strip_chain(text, active)

    # A long list is applied chain by chain.  Every pattern has an expression of its
    # own, so each task compiles it once and not again for every line.
    def strip_next(stripped: Column, step: Column) -> Column:
        branches = F.when(step == 0, _strip_chain(stripped, chains[0]))
        for i, chain in enumerate(chains[1:], 1):
            branches = branches.when(step == i, _strip_chain(stripped, chain))
        return branches

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(chains) - 1)), text, strip_next)


def _strip_chain(text: Column, patterns: Sequence[str]) -> Column:
    for p in patterns:
        text = F.regexp_replace(text, p, "")
    return text


def tokens(text: Column | str) -> Column:
    """All tokens of ``text`` in reading order, as an array."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def clean(text: Column | str, patterns: Sequence[str], case_sensitive: bool = False) -> Column:
    """The text a cleaned word count tokenizes: optionally lower-cased, then
    stripped of every skip-pattern match."""
    text = _col(text)
    if not case_sensitive:
        text = fold_case(text)
    return strip_patterns(text, patterns)
