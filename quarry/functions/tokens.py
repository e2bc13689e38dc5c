"""Token rules for word counting, written as Spark column expressions.

The rules reproduce the JVM ``String.split`` behaviour rather than Spark's
``split``: an empty line yields one empty token, trailing separators are
dropped first, a line made only of separators yields no token, and leading
separators yield a leading empty token.

Whitespace means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return; the no-break space and the byte order
mark are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters, and the same set as a Java regex class.
ASCII_WS_CHARS = " \t\n\x0b\f\r"
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"
# A word under the lower-case word rule: ASCII letters, digits, underscore.
WORD_CHARS = "[a-z0-9_]+"

PROFILES = ("space", "whitespace", "lower_whitespace", "nonword")


def _empty() -> Column:
    return F.array().cast("array<string>")


def java_split(col: Column, trim_chars: str, sep_regex: str) -> Column:
    """Tokens of ``col`` split on ``sep_regex`` with JVM ``String.split``
    rules.  Trailing separators (any of ``trim_chars``) are removed with
    ``rtrim``, which is linear in the line length; only the split itself
    uses a regular expression."""
    stripped = F.rtrim(col, F.lit(trim_chars))
    return (F.when(col.isNull(), _empty())
            .when(col == "", F.array(F.lit("")))
            .when(stripped == "", _empty())
            .otherwise(F.split(stripped, sep_regex, -1)))


def tokens_space(col: Column) -> Column:
    """Split on each single U+0020; case, tabs and punctuation are kept."""
    return java_split(col, " ", " ")


def tokens_whitespace(col: Column) -> Column:
    """Split on runs of ASCII whitespace; case kept."""
    return java_split(col, ASCII_WS_CHARS, ASCII_WS + "+")


def tokens_lower_whitespace(col: Column) -> Column:
    """Lower-case (full Unicode mapping), then split on runs of ASCII whitespace."""
    return java_split(F.lower(col), ASCII_WS_CHARS, ASCII_WS + "+")


def tokens_nonword(col: Column) -> Column:
    """Lower-case, then maximal runs of a-z, 0-9 and underscore; never empty."""
    return F.coalesce(F.regexp_extract_all(F.lower(col), F.lit(WORD_CHARS), 0), _empty())


def tokens(col: Column, profile: str) -> Column:
    """Token array of ``col`` under a named profile."""
    rules = {
        "space": tokens_space,
        "whitespace": tokens_whitespace,
        "lower_whitespace": tokens_lower_whitespace,
        "nonword": tokens_nonword,
    }
    if profile not in rules:
        raise ValueError(f"unknown token profile {profile!r}; expected one of {PROFILES}")
    return rules[profile](col)


def token_count(col: Column, profile: str) -> Column:
    """Number of tokens of ``col`` under ``profile`` without materialising rows."""
    return F.size(tokens(col, profile))
